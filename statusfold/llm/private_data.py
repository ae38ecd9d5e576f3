"""Finding personal data: fixed patterns first, then contexts learned from what they found.

E-mail addresses, IPv4 addresses, card numbers and phone numbers are matched by form. They are the seeds of
a bootstrap: the words before a seed make a pattern, a pattern is as good as the share of known values
among what follows it, and a value is as likely personal as its patterns together suggest. After a few rounds over this
graph, values in contexts of high confidence count as identifiers although no form matched them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statusfold.session import checkpointed

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
#: What may be an identifier: digits written in groups, a word with a digit, or whatever follows a label such as ``user:``.
_CANDIDATE = re.compile(
    r"(?<!\S)[+(]?[0-9]++(?:[ ().-]{1,2}[0-9]++)++(?![^\s.,;:!?)])|(?<!\S)[^\s0-9]*+[0-9]\S*+|(?<=[:=#] )[^\s0-9]++"
)

ROUNDS = 4
#: Distinct seed values that a context must have preceded, and the confidence it must reach.
MIN_SEEDS, CONFIDENCE = 3, 0.8


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from their @ signs so that time stays linear."""
    free, at = 0, text.find("@")
    while at >= 0:
        local = text[free:at]
        start = free + len(local.rstrip(_LOCAL))
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by kind and then by place."""
    spans = [("email", *span) for span in emails(text)]
    if not _DIGIT.search(text):
        return spans
    for found in _IP.finditer(text):
        parts = [part.lstrip("0") for part in found[0].split(".")]
        if all(len(part) < 4 and int(part or "0") <= 255 for part in parts):
            spans.append(("ip", *found.span()))
    for found in _CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *found.span()))
    for found in _PHONE.finditer(text):
        if 9 <= sum("0" <= sign <= "9" for sign in found[0]) <= 15:
            spans.append(("phone", *found.span()))
    return spans


def _written(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _context(text: str, start: int) -> str:
    """The two words before a place, in lower case; enough to tell ``id no.`` from running text."""
    return " ".join(text[max(0, start - 60) : start].lower().split()[-2:])


def contexts(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[str, str, int, int, bool]]:
    """(context, value, start, end, known) of base spans and of other values that may be identifiers."""
    found = [(_context(text, start), text[start:end], start, end, True) for _, start, end in spans]
    taken = sorted((start, end) for _, start, end in spans)
    at = 0
    for value in _CANDIDATE.finditer(text):
        start = value.start()
        end = start + len(value[0].rstrip(".,;:!?"))
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        overlaps = at < len(taken) and taken[at][0] < end
        if not overlaps and start < end:
            found.append((_context(text, start), text[start:end], start, end, False))
    return [one for one in found if one[0]]


FOUND = (
    "doc_id long, row long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, base string, "
    "contexts array<struct<context:string,value:string,start:int,end:int,known:boolean>>"
)
_CONTEXT = pa.struct([
    ("context", pa.string()), ("value", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("known", pa.bool_()),
])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in FOUND.split(", ")]
    for batch in batches:
        spans = [base_spans(text or "") for text in batch.column("text").to_pylist()]
        written = [_written(one) for one in spans]
        counts = [pa.array([sum(kind == one for one, *_ in row) for row in spans], pa.int64()) for kind in KINDS]
        around = [
            [dict(zip(("context", "value", "start", "end", "known"), one, strict=True)) for one in contexts(text or "", row)]
            for text, row in zip(batch.column("text").to_pylist(), spans, strict=True)
        ]
        digests = [hashlib.sha256(one.encode()).hexdigest() for one in written]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row"), *counts, pa.array(digests), pa.array(written), pa.array(around, pa.list_(_CONTEXT))],
            names=names,
        )


def trusted_contexts(seen: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Contexts that mark identifiers, from rows (context, value, known) of the whole corpus.

    Contexts and values form a graph. In each round a context is as good as the mean of its values,
    and an unknown value as good as one minus the chance that all its contexts mislead.
    """
    edges = checkpointed(seen.groupBy("context", "value").agg(F.max("known").alias("known")))
    score = edges.select("context", "value", "known", F.col("known").cast("double").alias("likely"))
    for _ in range(rounds):
        good = score.groupBy("context").agg(F.avg("likely").alias("good"), F.count_if("known").alias("seeds"))
        good = good.filter(F.col("seeds") >= MIN_SEEDS)
        joined = edges.join(good, "context")
        likely = joined.groupBy("value").agg(
            (1 - F.exp(F.sum(F.log1p(-F.least(F.col("good"), F.lit(0.999)))))).alias("likely"), F.max("known").alias("sure")
        )
        likely = likely.select("value", F.when(F.col("sure"), 1.0).otherwise(F.col("likely")).alias("likely"))
        score = checkpointed(joined.select("context", "value", "known").join(likely, "value"))
    good = score.groupBy("context").agg(F.avg("likely").alias("good"), F.count_if("known").alias("seeds"))
    return good.filter((F.col("seeds") >= MIN_SEEDS) & (F.col("good") >= CONFIDENCE)).select("context", "good")


def find_private_data(docs: DataFrame) -> DataFrame:
    """Personal data in each row of ``docs`` (doc_id, text).

    Returns the counts of each kind, a digest of the base spans and all spans as text,
    ``kind:start:end`` by kind and place; learned spans have kind ``id`` and come last. NULL and empty
    texts have no spans. Repeated rows are reported each.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), "text")
    found = checkpointed(rows.mapInArrow(_scan, FOUND))
    seen = found.select("row", F.explode("contexts").alias("one")).select("row", "one.*")
    learned = seen.filter("NOT known").join(trusted_contexts(seen), "context")
    span = F.struct("start", F.concat_ws(":", F.lit("id"), "start", "end").alias("text"))
    learned = learned.groupBy("row").agg(F.array_sort(F.collect_set(span)).alias("more"))
    more = F.transform(F.coalesce("more", F.array().cast("array<struct<start:int,text:string>>")), lambda one: one["text"])
    return found.join(learned, "row", "left").select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256",
        F.array_join(F.concat(F.filter(F.array("base"), lambda text: text != ""), more), ",").alias("spans"),
        F.size(more).cast("long").alias("n_id"),
    )


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every text of the ``documents`` table."""
    return find_private_data(spark.read.parquet(f"{folder}/documents.parquet"))
