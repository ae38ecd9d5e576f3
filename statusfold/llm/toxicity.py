"""Toxicity scores that see through obfuscated spelling.

Obfuscated stretches (``1d10t``, ``i d i o t``, ``idiooot``) are restored first: a noisy channel lists the
letters each sign may stand for, and Viterbi search picks the most likely spelling under a character model.
Plain and restored words are then scored by learned word beginnings.

The learner is fitted on all labelled documents outside the held-out third. It takes word beginnings that
mark many toxic documents, then those that explain most of the remaining ones. Near copies count as one document
(they share the smallest hash of five neighbouring words), so a copied toxic document does not teach its harmless words.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statusfold.llm.text_arrays import IS_SPACE, Texts, hash_between, lower_accents, shingles_of, slices, words_of
from statusfold.session import checkpointed

#: Lengths in bytes of the word beginnings that serve as evidence.
LENGTHS = (4, 5, 6, 8)
#: Toxic documents that a beginning must explain, and the share of toxic ones among all that hold it.
MIN_SUPPORT, MIN_PRECISION = 3, 0.8
#: From here on a beginning is taken whatever else explains its documents.
SURE_SUPPORT, SURE_PRECISION = 8, 0.9
THRESHOLD = 0.7

#: Letters that a sign may stand for.
SIGNS = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t",
}
SEPARATORS = " .-_*"

_bytes = np.arange(256)
_ASCII_LETTER = (_bytes >= 97) & (_bytes <= 122)
_LETTER = _ASCII_LETTER | (_bytes >= 128)
_DIGIT = (_bytes >= 48) & (_bytes <= 57)
_SIGN = np.isin(_bytes, [ord(sign) for sign in SIGNS])
_MARK = (_bytes == ord("!")) | (_bytes == ord("|"))
_SEPARATOR = np.isin(_bytes, [ord(sign) for sign in SEPARATORS])


def _beginnings(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length: which of the words are long enough, and the hashes of their beginnings."""
    sums = texts.running_hash()
    for length in LENGTHS:
        long_enough = np.flatnonzero(ends - starts >= length)
        at = starts[long_enough]
        yield long_enough, hash_between(sums, at, at + length) ^ np.uint64(length)


class CharacterModel:
    """Letter trigrams with add-one smoothing; 26 stands for a word's border."""

    def __init__(self, counts: np.ndarray):
        counts = counts.reshape(27, 27, 27) + 0.1
        self.log = np.log(counts / counts.sum(axis=2, keepdims=True))

    def restore(self, seen: str) -> str:
        """The likeliest letters behind ``seen``; separators vanish and repeats may shrink to one letter."""
        states: dict[tuple[int, int], tuple[float, str]] = {(26, 26): (0.0, "")}
        for sign, run in itertools.groupby(sign for sign in seen if sign not in SEPARATORS):
            repeats = min(len(list(run)), 3)
            lengths = (1, 2) if repeats > 1 else (1,)
            following: dict[tuple[int, int], tuple[float, str]] = {}
            for letter in SIGNS.get(sign, sign if "a" <= sign <= "z" else ""):
                code = ord(letter) - 97
                for (before, last), (score, text) in states.items():
                    for length in lengths:
                        now, state = score - 1.0 * (length != min(repeats, 2)), (before, last)
                        for _ in range(length):
                            now += self.log[state[0], state[1], code]
                            state = (state[1], code)
                        if state not in following or now > following[state][0]:
                            following[state] = (now, text + letter * length)
            states = following or states
        return max((score + self.log[a, b, 26], text) for (a, b), (score, text) in states.items())[1]


def obfuscated(texts: Texts) -> list[tuple[int, str]]:
    """(document, stretch) for words that mix letters with signs or triple a letter, and for spelled-out words."""
    data = texts.data
    if len(data) < 3:
        return []
    spot = np.zeros(len(data), bool)
    spot[:-1] = _SIGN[data[:-1]] & _ASCII_LETTER[data[1:]]
    # Behind a letter, an exclamation mark or a bar is more often just that.
    spot[1:] |= _ASCII_LETTER[data[:-1]] & _SIGN[data[1:]] & ~_MARK[data[1:]]
    spot[2:] |= (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]) & _ASCII_LETTER[data[2:]]
    found = []
    starts, ends, _ = texts.spans(~IS_SPACE[data])
    if spot.any():
        words = np.unique(np.searchsorted(starts, np.flatnonzero(spot), "right") - 1)
        for word in words:
            letters = np.flatnonzero(_LETTER[data[starts[word] : ends[word]]] | _DIGIT[data[starts[word] : ends[word]]])
            if len(letters):
                found.append((starts[word], starts[word] + letters[-1] + 1))
    # A spelled-out word: at least four single letters or signs, two of them letters, with up to three separators between.
    first, last, bounds = texts.spans(_LETTER[data] | _SIGN[data])
    others = np.concatenate(([0], np.cumsum(~_SEPARATOR[data])))
    single = last - first == 1
    near = (first[1:] - last[:-1] <= 3) & (others[first[1:]] == others[last[:-1]]) & single[1:] & single[:-1]
    inner = bounds[(bounds > 0) & (bounds < len(first))]
    near[inner - 1] = False
    chain = np.concatenate(([False], near, [False]))
    begin, end = np.flatnonzero(chain[1:] & ~chain[:-1]), np.flatnonzero(~chain[1:] & chain[:-1])
    letters = np.concatenate(([0], np.cumsum(_LETTER[data[first]])))
    far = (end - begin >= 3) & (letters[end + 1] - letters[begin] >= 2) if len(begin) else np.zeros(0, bool)
    found += list(zip(first[begin[far]], last[end[far]], strict=True))
    rows = np.searchsorted(texts.offsets, [first for first, _ in found], "right") - 1
    return [
        (int(row), bytes(data[first : min(last, texts.offsets[row + 1])]).decode("utf-8", "ignore"))
        for row, (first, last) in zip(rows, found, strict=True)
    ]


def evidence(column: pa.Array, restore: Callable[[str], str] | None = None) -> Iterator[tuple[Texts, np.ndarray, np.ndarray]]:
    """Per slice of texts: document numbers and the hashes of word beginnings found in them."""
    for texts in slices(column):
        texts = lower_accents(texts)
        starts, ends, bounds = texts.spans(_LETTER[texts.data])
        owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
        parts = [(owner[words], hashes) for words, hashes in _beginnings(texts, starts, ends)]
        hidden = [(row, restore(text)) for row, text in obfuscated(texts)] if restore else []
        if hidden:
            rows = np.array([row for row, _ in hidden])
            for spelled in slices(pa.array([text for _, text in hidden], pa.large_string())):
                starts = np.arange(len(spelled.data))
                which = np.searchsorted(spelled.offsets, starts, "right") - 1
                for letters, hashes in _beginnings(spelled, starts, spelled.offsets[which + 1]):
                    parts.append((rows[spelled.first + which[letters]], hashes))
        yield texts, np.concatenate([rows for rows, _ in parts]), np.concatenate([hashes for _, hashes in parts])


@dataclass
class ToxicityModel:
    """Sorted beginnings, how likely each marks a toxic document, and what is likely without any."""

    beginnings: np.ndarray
    chances: np.ndarray
    base: float
    letters: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """The chance that each text is toxic: one minus the chance that all its evidence misleads."""
        result = np.full(len(column), self.base)
        restore = lru_cache(100_000)(CharacterModel(self.letters).restore)
        if not len(self.beginnings):
            return result
        for texts, rows, hashes in evidence(column, restore):
            at = np.minimum(np.searchsorted(self.beginnings, hashes), len(self.beginnings) - 1)
            hit = self.beginnings[at] == hashes
            pairs = np.unique(np.stack((rows[hit], at[hit])), axis=1)
            clear = np.ones(len(texts))
            np.multiply.at(clear, pairs[0], 1 - self.chances[pairs[1]])
            part = slice(texts.first, texts.first + len(texts))
            result[part] = 1 - (1 - result[part]) * clear
        return result


def _letters_of(column: pa.Array) -> np.ndarray:
    total = np.zeros(27**3, np.int64)
    for texts in slices(column):
        code = np.where(_ASCII_LETTER[texts.data], texts.data.astype(np.int64) - 97, 26)
        code = np.concatenate(([26, 26], code, [26]))
        before = np.where(code[1:-1] == 26, 26, code[:-2])
        total += np.bincount((before * 27 + code[1:-1]) * 27 + code[2:], minlength=27**3)
    return total


#: What a counted row is about: a beginning of words, three letters in a row, all documents, or a beginning in a family of toxic ones.
BEGINNING, LETTERS, DOCUMENTS, HELD = 0, 1, 2, 3
COUNTED = "kind int, family long, item long, toxic long, uses long"


def _counted(kind: int, items: np.ndarray, toxic: np.ndarray, uses: np.ndarray, families: np.ndarray | None = None) -> pa.RecordBatch:
    kinds = pa.array(np.full(len(items), kind, np.int32))
    families = np.zeros(len(items), np.int64) if families is None else families
    return pa.RecordBatch.from_arrays(
        [kinds, *map(pa.array, (families, items, toxic, uses))], names=["kind", "family", "item", "toxic", "uses"]
    )


def _held(column: pa.Array) -> Iterator[pa.RecordBatch]:
    """The beginnings in toxic texts with the family of each text; item 0 stands for the text itself."""
    for texts, rows, hashes in evidence(column):
        shingles = shingles_of(words_of(texts), 5)
        parts = np.split(shingles.hashes, shingles.bounds[1:-1])
        families = np.array([one.min() if len(one) else 0 for one in parts], np.uint64).view(np.int64)
        owner = np.concatenate((np.arange(len(texts)), rows))
        items = np.concatenate((np.zeros(len(texts), np.int64), hashes.view(np.int64)))
        ones = np.ones(len(items), np.int64)
        yield _counted(HELD, items, ones, ones, families[owner])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letters, documents = np.zeros(27**3, np.int64), 0
    for batch in batches:
        documents += len(batch)
        letters += _letters_of(batch.column("text"))
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
        for texts, rows, hashes in evidence(batch.column("text")):
            pairs = np.unique(np.stack((hashes, rows.astype(np.uint64))), axis=1)
            unique, place = np.unique(pairs[0], return_inverse=True)
            bad = np.bincount(place, toxic[texts.first + pairs[1].astype(np.int64)], len(unique)).astype(np.int64)
            yield _counted(BEGINNING, unique.view(np.int64), bad, np.bincount(place, minlength=len(unique)))
        yield from _held(batch.filter(batch.column("toxic").cast(pa.bool_())).column("text"))
    yield _counted(LETTERS, np.arange(27**3), np.zeros(27**3, np.int64), letters)
    yield _counted(DOCUMENTS, np.zeros(1, np.int64), np.zeros(1, np.int64), np.array([documents]))


def _chance(explained: int, clean: int) -> float:
    return (explained + 0.5) / (explained + clean + 1)


def _choose(families: list[tuple[frozenset[int], int]], clean: dict[int, int]) -> tuple[dict[int, float], int]:
    """Beginnings that, one by one, explain most of what is left, and how many families none explains.

    ``families`` holds each set of beginnings once, with the number of families that hold it.
    """
    chosen, left = {}, families
    while left:
        explained: Counter[int] = Counter()
        for held, number in left:
            for one in held:
                explained[one] += number
        best = max(explained, key=lambda one: (explained[one] - 5 * clean[one], one), default=None)
        if best is None or explained[best] < MIN_SUPPORT:
            break
        chosen[best] = _chance(explained[best], clean[best])
        left = [(held, number) for held, number in left if best not in held]
    return chosen, sum(number for _, number in left)


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit on all rows (text, toxic 0/1); rows without a label don't count.

    First come beginnings that hold in so many families of toxic texts that chance is ruled out. Only the families that
    these leave unexplained reach the driver, equal ones as one. Without toxic rows the model gives every text the same low score.
    """
    rows = labelled.filter("toxic IS NOT NULL").select("text", "toxic")
    counted = rows.mapInArrow(_count, COUNTED).groupBy("kind", "family", "item").agg(F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses"))
    marks_toxic = (F.col("toxic") >= MIN_SUPPORT) & (F.col("toxic") >= MIN_PRECISION * F.col("uses"))
    kept = checkpointed(counted.filter((F.col("kind") != BEGINNING) | marks_toxic))
    counted = kept.filter(F.col("kind") != HELD).select("kind", "item", "toxic", "uses").toPandas()
    uses, letters = counted[counted["kind"] == BEGINNING], counted[counted["kind"] == LETTERS]
    documents = int(counted.loc[counted["kind"] == DOCUMENTS, "uses"].sum())
    spelled = np.zeros(27**3)
    spelled[letters["item"].to_numpy(np.int64)] = letters["uses"]
    beginnings = uses["item"].to_numpy(np.int64)
    clean = dict(zip(beginnings.tolist(), (uses["uses"] - uses["toxic"]).tolist(), strict=True))

    telling = kept.filter(F.col("kind") == BEGINNING).select("item", F.col("item").alias("one"))
    held = kept.filter(F.col("kind") == HELD).select("family", "item").join(telling, "item", "left").select("family", "one")
    support = {row["one"]: row["count"] for row in held.filter("one IS NOT NULL").groupBy("one").count().collect()}
    chosen = {one: _chance(n, clean[one]) for one, n in support.items() if n >= SURE_SUPPORT and _chance(n, clean[one]) >= SURE_PRECISION}
    sure = held.sparkSession.createDataFrame([(one,) for one in chosen], "one long")
    left = held.join(held.join(sure, "one").select("family").distinct(), "family", "left_anti")
    sets = left.groupBy("family").agg(F.array_sort(F.collect_set("one")).alias("held")).groupBy("held").count()
    more, unexplained = _choose([(frozenset(row["held"]), row["count"]) for row in sets.collect()], clean)
    chosen |= more
    order = np.argsort(np.array(list(chosen), np.int64).view(np.uint64))
    base = (unexplained + 0.5) / (documents + 10)
    return ToxicityModel(
        np.array(list(chosen), np.int64).view(np.uint64)[order], np.array(list(chosen.values()), float)[order],
        min(base, THRESHOLD / 2), spelled,
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document's labels are kept from the learner: a third of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts and labels of all labelled documents outside the held-out third."""
    usable = labels.filter(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    # Labels grow with the corpus, so they are not broadcast.
    texts = docs.filter(~held_out(F.col("doc_id"))).select("doc_id", "text")
    return texts.join(usable.hint("merge"), "doc_id").select("text", "toxic")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """A row (doc_id, score) for each row of ``docs``; NULL and empty texts get the base score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.scores(batch.column("text")))], names=["doc_id", "score"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold`` under a model fitted on ``labels``."""
    model = fit_toxicity(labelled_texts(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch.column("text")) < threshold))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of the ``documents`` table, learned from the ``labels`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_toxicity(labelled_texts(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
