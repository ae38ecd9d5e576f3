"""Scoring texts with a probabilistic suffix tree over their signs, and with word frequencies.

A text is a row of words and its end. It is spelled sign by sign after a context: the signs before, which may lie in
words before, or any shorter suffix of them. A longer context is kept only where it was seen often enough and what follows it
differs from what follows its longest kept suffix; its counts are smoothed with that suffix's. A text's probability is the
product of each sign's chance after the longest context kept.

Contexts of up to ``DEPTH`` signs are counted and chosen in Spark, and those kept go to every task. Longer ones reach back to
their word's beginning and grow with the corpus. They are counted and used where the words with the same beginning lie together, so no task needs all of them.
Documents are scored in blocks of bounded size; a block asks for the scores of its own words only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statusfold.llm.text_arrays import IS_SPACE, SLICE_BYTES, Texts, binary_parts, expand, hash_between, slices, texts_of, whole_keys, words_of
from statusfold.session import checkpointed

#: Signs in the longest context that every task knows.
DEPTH = 4
#: Uses a context needs, and the divergence in bits from its longest kept suffix.
LEAST_USES, LEAST_DIVERGENCE = 2, 0.01
#: A short context must save more bits than its counts cost: for each sign seen after it, this share of the bits of its uses.
COST = 0.5
#: Counts that a context borrows from its shorter suffix: few where it has seen a lot.
BORROWED, BORROWED_LONG = 5.0, 1.0
BLOCK_BYTES = 16_000_000
#: The sign between words, which no word holds. A second one ends a text.
BORDER = 0x20


def _codes(signs: np.ndarray) -> np.ndarray:
    """Each sign with the ``DEPTH`` signs before it as one number, whatever words they lie in; borders precede the first."""
    padded = np.concatenate((np.full(DEPTH, BORDER), signs))
    return sum(padded[DEPTH - back : len(padded) - back] << 8 * back for back in range(DEPTH + 1))


@dataclass
class Row:
    """Documents as one row of signs: a border after each word, and ``DEPTH`` more after each document, the first of which ends it."""

    codes: np.ndarray
    words: np.ndarray  # where each word begins
    sizes: np.ndarray
    documents: np.ndarray  # where each document begins, and the end


def _row_of(texts: Texts) -> Row:
    inside = ~IS_SPACE[texts.data]
    starts, ends, bounds = texts.spans(inside)
    edges = np.concatenate(([0], np.cumsum(ends - starts)))
    borders = np.concatenate((edges[1:], np.repeat(edges[bounds[1:]], DEPTH)))
    number = np.arange(len(bounds))
    words = edges[:-1] + np.arange(len(starts)) + DEPTH * np.repeat(number[:-1], np.diff(bounds))
    return Row(_codes(np.insert(texts.data[inside], borders, BORDER)), words, ends - starts, edges[bounds] + bounds + DEPTH * number)


def _count_signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column("text"), SLICE_BYTES // 2):
            row = _row_of(texts)
            counted = np.ones(len(row.codes), bool)
            counted[(row.documents[1:, None] - np.arange(1, DEPTH)).ravel()] = False
            yield pa.RecordBatch.from_arrays([pa.array(one) for one in np.unique(row.codes[counted], return_counts=True)], names=["code", "uses"])


@dataclass
class Level:
    """Kept contexts of one length. ``log`` belongs to ``strings``, a context and a sign seen after it; ``rest`` to any other sign."""

    strings: np.ndarray
    log: np.ndarray
    contexts: np.ndarray
    rest: np.ndarray


def _find(sorted_values: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of those ``values`` that ``sorted_values`` holds, in both."""
    at = np.searchsorted(sorted_values, values)
    found = np.flatnonzero(np.append(sorted_values, -1)[at] == values)
    return found, at[found]


@dataclass
class SuffixTree:
    """Chances of a sign after no context (``root``) and after the kept contexts of each length."""

    root: np.ndarray
    levels: list[Level]

    def chances(self, codes: np.ndarray) -> np.ndarray:
        """log10 chance of each code's last sign after the longest kept suffix of the signs before."""
        distinct = np.unique(codes)
        log = self.root[distinct & 255]
        for depth, level in enumerate(self.levels, 1):
            strings = distinct & (256 ** (depth + 1) - 1)
            known, at = _find(level.contexts, strings >> 8)
            log[known] += level.rest[at]
            seen, at = _find(level.strings, strings)
            log[seen] = level.log[at]
        return log[np.searchsorted(distinct, codes)]


def _kept(tree: SuffixTree, strings: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
    """Those ``strings``, all with the same contexts, whose contexts tell more than their longest suffix in ``tree``."""
    parent = 10 ** tree.chances(strings)
    _, of = np.unique(strings >> 8, return_inverse=True)
    total, signs = np.bincount(of, count), np.bincount(of)
    rest = BORROWED / (total + BORROWED)
    own = count / (total + BORROWED)[of] + rest[of] * parent
    # Signs never seen after a context all lose the same share of their chance.
    unseen = np.maximum(0, 1 - np.bincount(of, parent))
    divergence = np.bincount(of, own * np.log2(own / parent)) + unseen * rest * np.log2(rest)
    kept = ((total >= LEAST_USES) & (divergence >= LEAST_DIVERGENCE) & (total * divergence >= COST * signs * np.log2(total + 1)))[of]
    columns = [pa.array(one[kept]) for one in (strings, np.log10(own), np.log10(rest)[of])]
    return pa.RecordBatch.from_arrays(columns, names=["string", "log", "rest"])


def _level(kept: pa.Table) -> Level:
    kept = kept.sort_by("string")
    strings, log, rest = (column.to_numpy() for column in kept.columns)
    contexts, first = np.unique(strings >> 8, return_index=True)
    return Level(strings, log, contexts, rest[first])


def _grow(tree: SuffixTree) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_keys(batches, 4_000_000):
            yield _kept(tree, batch.column("string").to_numpy(), batch.column("uses").to_numpy())

    return run


def grow_tree(counts: DataFrame) -> SuffixTree:
    """Keep contexts, shorter ones first, that are frequent and diverge from their suffix.

    ``counts`` (code, uses) stay in Spark, where a context's signs lie together; only what is kept comes back.
    """
    signs = counts.groupBy(F.col("code").bitwiseAND(255).alias("sign")).agg(F.sum("uses").alias("uses")).toArrow()
    root = np.bincount(signs["sign"].to_numpy(), signs["uses"].to_numpy(), 256) + 0.5
    tree = SuffixTree(np.log10(root / root.sum()), [])
    for depth in range(1, DEPTH + 1):
        strings = counts.groupBy(F.col("code").bitwiseAND(256 ** (depth + 1) - 1).alias("string")).agg(F.sum("uses").alias("uses"))
        together = strings.withColumn("key", F.shiftright("string", 8)).repartition("key").sortWithinPartitions("key", "string")
        tree.levels.append(_level(together.mapInArrow(_grow(tree), "string long, log double, rest double").toArrow()))
    return tree


def spell(tree: SuffixTree, words: Texts, uses: np.ndarray) -> np.ndarray:
    """log10 probability of each word's signs and end after its first ``DEPTH`` signs, which depend on the words before.

    ``words`` hold all words with their beginnings; ``uses`` counts them in training.
    """
    sizes = np.diff(words.offsets)
    # Each context from a word's beginning, longer than the short ones, and what follows it: one more sign or the end.
    deep = np.maximum(sizes - DEPTH + 1, 0)
    word = np.repeat(np.arange(len(words)), deep)
    length = expand(np.full(len(words), DEPTH), deep)
    start = words.offsets[word]
    _, context = np.unique(hash_between(words.running_hash(), start, start + length), return_inverse=True)
    seen = np.bincount(context, uses[word]) if len(context) else np.empty(0)
    last = length == sizes[word]
    follows = np.where(last, uses[word], seen[np.minimum(context[np.minimum(np.arange(len(word)) + 1, len(word) - 1)], len(seen) - 1)]) if len(word) else seen
    # With a border after each word, a word's signs move on by the words before it.
    short = tree.chances(_codes(np.insert(words.data, words.offsets[1:], BORDER))[start + word + length])
    total = seen[context]
    own = (follows + BORROWED_LONG * 10**short) / (total + BORROWED_LONG)
    # Divergence of a context from its suffix: a term for each different continuation, and one for all unseen ones.
    after = np.where(last, -1, words.data[np.minimum(start + length, len(words.data) - 1)]) if len(word) else length
    _, one = np.unique(context * 257 + after, return_index=True)
    one = one[follows[one] > 0]
    terms = np.bincount(context[one], own[one] * (np.log2(own[one]) - short[one] * np.log2(10)), len(seen))
    unseen = np.maximum(0, 1 - np.bincount(context[one], 10 ** short[one], len(seen)))
    share = BORROWED_LONG / (seen + BORROWED_LONG)
    kept = (seen >= LEAST_USES) & (terms + unseen * share * np.log2(share) >= LEAST_DIVERGENCE)
    chance = np.where(kept[context], np.log10(own), short)
    return np.bincount(word, chance, len(words))


def _beginnings(tree: SuffixTree, texts: Texts) -> np.ndarray:
    """log10 probability of the first ``DEPTH`` signs of all words of each text, and of its end, after the signs before them."""
    row = _row_of(texts)
    scored = np.concatenate((expand(row.words, np.minimum(row.sizes + 1, DEPTH)), row.documents[1:] - DEPTH))
    log = np.zeros(len(row.codes))
    log[scored] = tree.chances(row.codes[scored])
    sums = np.concatenate(([0.0], np.cumsum(log)))[row.documents]
    return np.diff(sums)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each slice with their uses in training texts."""
    for batch in batches:
        training = batch.column("training").to_numpy(zero_copy_only=False)
        for texts in slices(batch.column("text")):
            starts, ends, bounds = texts.spans(~IS_SPACE[texts.data])
            hashes, first, at = np.unique(hash_between(texts.running_hash(), starts, ends), return_index=True, return_inverse=True)
            taught = np.repeat(training[texts.first : texts.first + len(texts)], np.diff(bounds))
            uses = np.bincount(at, taught, len(hashes)).astype(np.int64)
            text = binary_parts(texts.data, starts[first], (ends - starts)[first])
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), text, pa.array(uses)], names=["word", "text", "uses"])


def _spell(tree: SuffixTree) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_keys(batches, 4_000_000):
            scores = spell(tree, texts_of(batch.column("text")), batch.column("uses").to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("uses"), pa.array(scores)], names=["word", "uses", "score"])

    return run


def _list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each block; a block lies in one partition."""
    words: dict[int, np.ndarray] = {}
    for batch in batches:
        block = batch.column("block").to_numpy(zero_copy_only=False)
        for one in np.unique(block).tolist():
            part = batch.filter(pa.array(block == one)).column("text")
            found = [np.unique(words_of(texts).hashes) for texts in slices(part)]
            words[one] = np.unique(np.concatenate([*found, words.get(one, found[0][:0])]))
    for one, hashes in words.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(hashes), one)), pa.array(hashes.view(np.int64))], names=["block", "word"]
        )


SCORED = "doc_id long, words long, known long, word_log double, score double"


def _score_block(tree: SuffixTree, docs: pa.Table, vocabulary: pa.Table) -> pa.Table:
    known = vocabulary.column("word").to_numpy().view(np.uint64)
    order = np.argsort(known)
    known, uses, score = known[order], vocabulary.column("uses").to_numpy()[order], vocabulary.column("score").to_numpy()[order]
    parts = []
    for chunk in docs.column("text").chunks:
        for texts in slices(chunk, SLICE_BYTES // 2):
            words = words_of(texts)
            at = np.searchsorted(known, words.hashes)
            sums = [np.concatenate(([0.0], np.cumsum(one[at]))) for one in (uses > 0, np.log10(uses + 0.5), score)]
            low, high = words.bounds[:-1], words.bounds[1:]
            counts, logs, scores = (one[high] - one[low] for one in sums)
            parts.append((high - low, counts, logs, scores + _beginnings(tree, texts)))
    counts, seen, logs, scores = (np.concatenate(part) for part in zip(*parts, strict=True)) if parts else [np.empty(0)] * 4
    return pa.table(
        [docs.column("doc_id"), pa.array(counts.astype(np.int64)), pa.array(seen.astype(np.int64)), pa.array(logs), pa.array(scores)],
        names=["doc_id", "words", "known", "word_log", "score"],
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 1, F.lit(False))


def score_texts(docs: DataFrame) -> DataFrame:
    """Word-frequency and suffix-tree scores of each row of ``docs`` (doc_id, text).

    Both learn from the documents that ``held_out`` leaves. Every text ends with one more token, its end; case
    and the kind of white space do not count. NULL and empty texts are just that end. Repeated rows are scored each.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    training = ~held_out(F.col("doc_id"))
    size, ends = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if(training)).first()
    words = docs.select("text", training.alias("training")).mapInArrow(_count_words, "word long, text binary, uses long")
    words = checkpointed(words.groupBy("word").agg(F.first("text").alias("text"), F.sum("uses").alias("uses")))
    totals = words.agg(F.coalesce(F.sum("uses"), F.lit(0)), F.count_if(F.col("uses") > 0)).first()
    tokens, distinct = totals[0] + ends, totals[1] + (ends > 0)

    signs = docs.where(training).select("text").mapInArrow(_count_signs, "code long, uses long")
    tree = grow_tree(checkpointed(signs.groupBy("code").agg(F.sum("uses").alias("uses"))))
    beginning = F.xxhash64(F.substring("text", 1, DEPTH)).alias("key")
    by_beginning = words.select(beginning, "word", "text", "uses").repartition("key").sortWithinPartitions("key")
    vocabulary = by_beginning.mapInArrow(_spell(tree), "word long, uses long, score double")

    number = max(1, -(-size // BLOCK_BYTES))
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(number))).repartition(number, "block")
    asked = dealt.mapInArrow(_list_words, "block long, word long")
    known = asked.join(vocabulary, "word").select("block", "word", "uses", "score")
    scored = dealt.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(lambda docs, vocabulary: _score_block(tree, docs, vocabulary), SCORED)
    per_token = float(np.log10(tokens + 0.5 * (distinct + 1)))
    end = float(np.log10(ends + 0.5))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), (F.col("words") + 1).alias("n_tokens"),
        (F.col("known") + int(ends > 0)).alias("n_known"), F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("word_log") + end - (F.col("words") + 1) * per_token).alias("base_score"), "score",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every text of the ``documents`` table."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"))
