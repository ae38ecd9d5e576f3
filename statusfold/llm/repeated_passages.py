"""Removing repeated passages: a string of 100 bytes stays only where it occurs first.

A suffix array brings equal strings together, but a corpus has one suffix for each byte. Most are settled before
anything is sorted. In every string of full length the 32 bytes with the smallest hash are its mark, so equal
strings have equal marks in equal places. Neighbouring strings with one mark form a stretch of text.

1. A stretch that is equal to an earlier one is repeated as a whole, and a stretch whose mark occurs nowhere else is new.
2. For the others, all strings with the same mark are sorted as suffixes. Two suffixes are compared by the
   hashes of their beginnings: binary search finds how far they agree, then one byte decides. Strings that agree in
   full are compared byte by byte, and all but the first are repeated.

Frequent passages spread: tasks settle repeats among their own documents before any shuffle, and
strings with a very frequent mark are dealt by their whole content instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statusfold.llm.text_arrays import SLICE_BYTES, Texts, binary_parts, expand, hash_between, mix, slices, texts_of, whole_keys

LENGTH = 100
#: Stretches of one mark that a task sorts together, and those a batch of documents may hold before they are dealt by content.
TOGETHER, IN_BATCH = 20_000, 1000
#: What is known of a stretch: nothing, repeated, to be sorted, to be sorted by content, and nothing but that its mark is frequent.
ASKED, REPEATED, OPEN, SCATTERED, FREQUENT = range(5)

#: Place of documents without an id: behind all others.
NO_ID = 2**63 - 1

_POSITION = np.uint64((1 << 24) - 1)
_STRETCH = "key long, context long, place long, version int, start long, count int, lead int, state int"
_SORTED = "key long, place long, version int, start long, count int, lead int, state int, text binary"
_SPAN = "place long, version int, start long, end long"


def _pieces(column: pa.Array, length: int, size: int) -> Iterator[tuple[int, Texts]]:
    """Slices of texts with the place each begins at; longer documents come in pieces that overlap by one string."""
    for texts in slices(column, size, lower=False):
        if len(texts.data) <= 2 * size:
            yield 0, texts
            continue
        for start in range(0, len(texts.data), size):
            data = texts.data[start : start + size + length - 1]
            yield start, Texts(texts.first, data, np.array([0, len(data)]))


def stretches(texts: Texts, length: int) -> list[np.ndarray]:
    """Columns key, context, document, start, count and lead of the stretches in ``texts``.

    ``count`` strings begin in a stretch; its mark lies ``lead`` bytes after its start.
    """
    gram = max(1, length // 3)
    valid = np.maximum(np.diff(texts.offsets) - length + 1, 0)
    starts = expand(texts.offsets[:-1], valid)
    if not len(starts):
        return [np.empty(0, np.int64)] * 6
    sums = texts.running_hash()
    places = np.arange(len(texts.data) - gram + 1)
    grams = hash_between(sums, places, places + gram)
    least, size, width = (grams & ~_POSITION) | places.astype(np.uint64), 1, length - gram + 1
    while size < width:
        step = min(size, width - size)
        least, size = np.minimum(least[:-step], least[step:]), size + step
    least = least[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (least[1:] != least[:-1]) | (starts[1:] != starts[:-1] + 1)
    new[(np.cumsum(valid) - valid)[valid > 0]] = True
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(starts)))
    starts, mark = starts[first], (least[first] & _POSITION).astype(np.int64)
    context = hash_between(sums, starts, starts + counts + length - 1)
    document = np.searchsorted(texts.offsets, starts, "right") - 1
    return [
        grams[mark].view(np.int64), context.view(np.int64), document + texts.first, starts - texts.offsets[document], counts, mark - starts,
    ]


def _settle(key: np.ndarray, context: np.ndarray, place: np.ndarray, start: np.ndarray, most: int = IN_BATCH) -> tuple[np.ndarray, np.ndarray]:
    """States and keys of the stretches of one batch; settled ones get keys of their own, which spread them."""
    order = np.lexsort((start, place, context, key))
    keys = key[order]
    new_key = np.append(True, keys[1:] != keys[:-1])
    new = new_key | np.append(True, context[order][1:] != context[order][:-1])
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    state = np.where((place[order] == place[first]) & (start[order] == start[first]), ASKED, REPEATED)
    group = np.cumsum(new_key) - 1
    frequent = np.bincount(group, new)[group] > most
    state[frequent & (state == ASKED)] = SCATTERED
    state[frequent & new_key] = FREQUENT
    settled = (state == REPEATED) | (state == SCATTERED)
    states, dealt = np.empty_like(state), key.copy()
    states[order] = state
    own = mix(place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + start.astype(np.uint64) + np.uint64(1)).view(np.int64)
    at = order[settled]
    dealt[at] = own[at]
    return states, dealt


def _sample(length: int, most: int, size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, versions = (batch.column(name).to_numpy() for name in ("place", "version"))
            found = []
            for shift, texts in _pieces(batch.column("text"), length, size):
                found.append(stretches(texts, length))
                found[-1][3] = found[-1][3] + shift
            if not found:
                continue
            key, context, row, start, count, lead = (np.concatenate(part) for part in zip(*found, strict=True))
            states, dealt = _settle(key, context, places[row], start, most)
            columns = [dealt, context, places[row], versions[row], start, count.astype(np.int32), lead.astype(np.int32), states.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(one) for one in columns], names=[part.split()[0] for part in _STRETCH.split(", ")])

    return run


def _marks(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, Callable[[str], np.ndarray]]:
    """Row numbers and fields of a column of lists of structs."""
    lists = batch.column(name)
    rows = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
    values = pc.list_flatten(lists)
    return rows, lambda field: values.field(field).to_numpy(zero_copy_only=False)


def _cut(length: int) -> Callable:
    """The texts of stretches that must be sorted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in _SORTED.split(", ")]
        for batch in batches:
            rows, field = _marks(batch, "marks")
            key, start, count, lead, state = (field(name) for name in ("key", "start", "count", "lead", "state"))
            column = batch.column("text").cast(pa.large_string())
            offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset :]
            data = np.frombuffer(column.buffers()[2], np.uint8)
            for wanted in (OPEN, SCATTERED):
                chosen = np.flatnonzero(state == wanted)
                for part in np.array_split(chosen, 1 + len(chosen) // 20_000):
                    if not len(part):
                        continue
                    row, begin, counts, leads, keys = rows[part], start[part], count[part].astype(np.int64), lead[part], key[part]
                    if wanted == SCATTERED:
                        row, begin, leads = np.repeat(row, counts), expand(begin, counts), np.zeros(counts.sum(), np.int32)
                        counts = np.ones(len(row), np.int64)
                    sizes = counts + length - 1
                    binary = binary_parts(data, offsets[row] + begin, sizes)
                    states = np.full(len(row), wanted)
                    if wanted == SCATTERED:
                        texts = texts_of(binary)
                        keys = hash_between(texts.running_hash(), texts.offsets[:-1], texts.offsets[1:]).view(np.int64)
                        # Of equal strings in a batch only the first takes part.
                        place = batch.column("place").to_numpy()[row]
                        states, keys = _settle(keys, keys, place, begin)
                        states = np.where(states == REPEATED, REPEATED, wanted)
                    picked = pa.array(row)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys), batch.column("place").take(picked), batch.column("version").take(picked), pa.array(begin),
                        pa.array(counts.astype(np.int32)), pa.array(leads.astype(np.int32)), pa.array(states.astype(np.int32)), binary,
                    ], names=names)

    return run


def agreement(sums: np.ndarray, one: np.ndarray, other: np.ndarray, length: int) -> np.ndarray:
    """How many bytes, up to ``length``, the suffixes that begin at ``one`` and ``other`` have in common."""
    low, high = np.zeros(len(one), np.int64), np.full(len(one), length)
    whole = hash_between(sums, one, one + length) == hash_between(sums, other, other + length)
    low[whole] = length
    todo = np.flatnonzero(~whole)
    high[todo] -= 1
    while len(todo):
        middle = (low[todo] + high[todo] + 1) // 2
        a, b = one[todo], other[todo]
        same = hash_between(sums, a, a + middle) == hash_between(sums, b, b + middle)
        low[todo[same]] = middle[same]
        high[todo[~same]] = middle[~same] - 1
        todo = todo[low[todo] < high[todo]]
    return low


def sort_suffixes(data: np.ndarray, sums: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Order in which the first ``length`` bytes of the suffixes at ``starts`` are sorted within each of ``groups``.

    A merge sort of all groups at once; equal numbers in ``groups`` are neighbours. Equal suffixes keep their order.
    """
    count = len(starts)
    new = np.append(True, groups[1:] != groups[:-1])
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    last = np.append(first[1:][new[1:]], count)[np.cumsum(new) - 1]
    order, within, width = np.arange(count), np.arange(count) - first, 1
    while width < (last - first).max(initial=0):
        left = within // width % 2 == 0
        partner = np.where(left, within - within % width + width, within - within % width - width) + first
        low, high = np.minimum(partner, last), np.minimum(partner + width, last)
        begin = low.copy()
        todo = np.flatnonzero(low < high)
        while len(todo):
            middle = (low[todo] + high[todo]) // 2
            own, other = starts[order[todo]], starts[order[middle]]
            shared = agreement(sums, own, other, length)
            inside = np.minimum(shared, length - 1)
            before = np.where(shared == length, ~left[todo], data[other + inside] < data[own + inside])
            low[todo[before]] = middle[before] + 1
            high[todo[~before]] = middle[~before]
            todo = todo[low[todo] < high[todo]]
        to = np.where(left, np.arange(count), np.arange(count) - width) + (low - begin)
        merged = np.empty_like(order)
        merged[to] = order
        order, width = merged, 2 * width
    return order


def _same_bytes(data: np.ndarray, one: np.ndarray, other: np.ndarray, length: int) -> np.ndarray:
    same = np.ones(len(one), bool)
    for step in range(length):
        same &= data[one + step] == data[other + step]
    return same


def _resolve(length: int) -> Callable:
    """Spans of the strings that occur earlier too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_keys(batches, 2_000_000):
            key, place, start, count, lead, state = (
                batch.column(name).to_numpy() for name in ("key", "place", "start", "count", "lead", "state")
            )
            texts = texts_of(batch.column("text"))
            data, offsets = texts.data, texts.offsets
            counts = count.astype(np.int64)
            row, starts = np.repeat(np.arange(len(key)), counts), expand(offsets[:-1], counts)
            step = starts - offsets[row]
            position, mark = start[row] + step, lead[row] - step
            # Suffixes are sorted where key and place of the mark agree; the first document comes first among equal ones.
            order = np.lexsort((position, place[row], mark, key[row]))
            new = np.ones(len(order), bool)
            new[1:] = (key[row[order[1:]]] != key[row[order[:-1]]]) | (mark[order[1:]] != mark[order[:-1]])
            sums = texts.running_hash()
            order = order[sort_suffixes(data, sums, starts[order], np.cumsum(new), length)]
            one, other = starts[order[:-1]], starts[order[1:]]
            equal = ~new[1:] & (hash_between(sums, one, one + length) == hash_between(sums, other, other + length))
            at = np.flatnonzero(equal)
            equal[at] = _same_bytes(data, one[at], other[at], length)
            first = order[np.flatnonzero(np.append(True, ~equal))[np.cumsum(np.append(True, ~equal)) - 1]]
            repeated = np.zeros(len(order), bool)
            repeated[order] = (place[row[order]] != place[row[first]]) | (position[order] != position[first])
            repeated |= state[row] == REPEATED
            inner = np.append(False, repeated[:-1]) & (row == np.append(-1, row[:-1]))
            begins = np.flatnonzero(repeated & ~inner)
            follows = np.append(repeated[1:] & (row[1:] == row[:-1]), False)
            ends = np.flatnonzero(repeated & ~follows)
            picked = pa.array(row[begins])
            yield pa.RecordBatch.from_arrays([
                batch.column("place").take(picked), batch.column("version").take(picked), pa.array(position[begins]), pa.array(position[ends] + length),
            ], names=["place", "version", "start", "end"])

    return run


def _remove(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, field = _marks(batch, "marks")
            whole = field("state") == REPEATED
            more, span = _marks(batch, "spans")
            row = np.concatenate((rows[whole], more))
            begin = np.concatenate((field("start")[whole], span("start")))
            end = np.concatenate((field("start")[whole] + field("count")[whole] + length - 1, span("end")))
            order = np.argsort(row, kind="stable")
            row, begin, end = row[order], begin[order], end[order]
            for texts in slices(batch.column("text"), lower=False):
                low, high = np.searchsorted(row, [texts.first, texts.first + len(texts)])
                base = texts.offsets[row[low:high] - texts.first]
                depth = np.zeros(len(texts.data) + 1, np.int32)
                np.add.at(depth, base + begin[low:high], 1)
                np.subtract.at(depth, base + end[low:high], 1)
                removed = np.cumsum(depth[:-1], dtype=np.int32) > 0
                starts, ends, bounds = texts.spans(removed)
                kept = np.concatenate(([0], np.cumsum(~removed)))[texts.offsets]
                data = texts.data[~removed]
                document = np.repeat(texts.offsets[:-1], np.diff(bounds))
                spans = pa.StructArray.from_arrays([pa.array(starts - document), pa.array(ends - document)], names=["start", "end"])
                binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(texts.first, len(texts)), pa.array(np.diff(texts.offsets)), binary.cast(pa.binary()),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), spans),
                ], names=["doc_id", "n_bytes", "kept", "removed"])

    return run


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` (doc_id, text) without the bytes of repeated strings: doc_id, n_bytes, kept, removed.

    A string of ``length`` UTF-8 bytes is repeated where it also begins in a document of smaller id, or earlier in the
    same one. All bytes of repeated strings go, whatever else goes. ``kept`` holds the remaining bytes, which may end within
    a sign, and ``removed`` the spans (start, end) that went. NULL texts count as empty and shorter ones stay whole.
    NULL ids come last. Rows with one id begin at equal places, so none is earlier, and repeated rows stay alike.
    """
    # Rows that share an id are told apart by a hash of their text.
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("place"),
        F.hash("text").alias("version"), F.coalesce("text", F.lit("")).alias("text"),
    )
    found = texts.mapInArrow(_sample(length, IN_BATCH, SLICE_BYTES), _STRETCH).repartition("key")
    of_context = Window.partitionBy("key", "context").orderBy("place", "start")
    found = found.withColumn("first", F.rank().over(of_context) == 1)
    weight = F.when(F.col("state") == FREQUENT, TOGETHER + 1).when(F.col("first"), 1).otherwise(0)
    found = found.withColumn("others", F.sum(weight).over(Window.partitionBy("key")))
    state = (
        F.when((F.col("state") == REPEATED) | ~F.col("first"), REPEATED)
        .when((F.col("state") == SCATTERED) | (F.col("others") > TOGETHER), SCATTERED).when(F.col("others") > 1, OPEN)
    )
    row = ["place", "version"]
    marks = found.withColumn("state", state).filter("state IS NOT NULL").groupBy(*row).agg(
        F.collect_set(F.struct(F.when(F.col("state") == REPEATED, 0).otherwise(F.col("key")).alias("key"), "start", "count", "lead", "state")).alias("marks")
    )
    # Both uses of this join need the same columns and rows, so the texts are shuffled once.
    marked = texts.join(marks, row, "left")
    opened = marked.mapInArrow(_cut(length), _SORTED).repartition("key").sortWithinPartitions("key")
    spans = opened.mapInArrow(_resolve(length), _SPAN).groupBy(*row).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    doc_id = F.when(F.col("place") != NO_ID, F.col("place")).alias("doc_id")
    return marked.join(spans, row, "left").select(doc_id, "text", "marks", "spans").mapInArrow(
        _remove(length), "doc_id long, n_bytes long, kept binary, removed array<struct<start:long,end:long>>"
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What the ``documents`` table loses as repeated passages, with a digest of what stays."""
    cleaned = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cleaned.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
