"""Near duplicates: an exact Jaccard join on word shingles with light and heavy sides.

Small sets: two sets that overlap enough share a subset of a fixed size, so small sets list
all such subsets and meet on equal ones. Large sets: every set files its rarest shingles in
inverted lists; sets that are alike enough meet in at least one list. The size that parts
small from large is the one with the least total cost over the sizes found in the data.

Long lists hold near copies by the thousand. Comparing them pair by pair in a join would write
a row for each pair, so a long list only names its most typical set as hub; the sets of a hub are
then compared in blocks, and a block returns just enough links to keep its members connected.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from math import ceil, comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statusfold.llm.components import components
from statusfold.llm.text_arrays import Words, distinct, mix, shingles_of, slices, words_of
from statusfold.session import checkpointed

WIDTH = 5
#: The similarity asked for, as a fraction: 100 * intersection >= 80 * union.
NUMERATOR, DENOMINATOR = 80, 100
#: Sets above this size are never small; subsets of larger sets are too many at any similarity of use.
LARGEST_SMALL = 24
#: Shingles are counted in this many buckets to tell frequent ones; the table's size is fixed.
BUCKETS = 1 << 20
PARTS = 16
#: A list with more sets than this is compared in blocks.
LONG_LIST = 64
#: Bits of a set's outline, a power of two.
BITS = 2048
BLOCK = 1024


def least_overlap(a, b):
    """Shared shingles that sets of sizes ``a`` and ``b`` need at least."""
    return -((-NUMERATOR * (a + b)) // (NUMERATOR + DENOMINATOR))


def partner_sizes(size: int) -> range:
    """Sizes a set can link with."""
    return range(-((-NUMERATOR * size) // DENOMINATOR), DENOMINATOR * size // NUMERATOR + 1)


def prefix_length(size):
    """How many of its rarest shingles a set must file: any partner shares one of them."""
    return size - (-((-NUMERATOR * size) // DENOMINATOR)) + 1


def subset_count(size: int) -> int:
    return sum(comb(size, least_overlap(size, other)) for other in partner_sizes(size))


def small_boundary(sizes: dict[int, int], cost_of_posting: float = 4.0) -> int:
    """The largest small size: subsets cost a row each, postings a row and their share of comparisons."""
    best, boundary, gain = 0.0, 0, 0.0
    for size in range(1, LARGEST_SMALL + 1):
        gain += sizes.get(size, 0) * (cost_of_posting * prefix_length(size) - subset_count(size))
        if gain > best:
            best, boundary = gain, size
    return boundary


def shingle_slices(column: pa.Array) -> Iterator[Words]:
    """The sorted distinct shingles of each text, for some megabytes of texts at a time."""
    for texts in slices(column):
        yield distinct(shingles_of(words_of(texts), WIDTH))


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    for sets in shingle_slices(column):
        yield from np.split(sets.hashes, sets.bounds[1:-1])


def identities(sets: Words) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(sets.hashes))))
    sizes = np.diff(sets.bounds).astype(np.uint64)
    return mix(sums[sets.bounds[1:]] - sums[sets.bounds[:-1]] + sizes).view(np.int64)


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def outlines(sets: Words) -> np.ndarray:
    """``BITS`` bits for each set; a bit flips with every shingle that falls on it.

    Two outlines differ in no more bits than their sets differ in shingles.
    """
    sizes = np.diff(sets.bounds)
    bit = np.repeat(np.arange(len(sizes)) * BITS, sizes) + (sets.hashes & np.uint64(BITS - 1)).astype(np.int64)
    flips = np.bincount(bit, minlength=len(sizes) * BITS) & 1
    return np.packbits(flips.astype(np.uint8).reshape(len(sizes), BITS), axis=1)


SUMMARY = pa.schema([
    ("doc_id", pa.int64()), ("set_id", pa.int64()), ("size", pa.int64()), ("outline", pa.binary()),
    ("part", pa.int32()), ("counts", pa.binary()),
])


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row (doc_id, set_id, size, outline) for each document, then the task's bucket counts in parts."""
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        ids, sizes, shapes = [], [], []
        for sets in shingle_slices(batch.column("text")):
            ids.append(identities(sets))
            sizes.append(np.diff(sets.bounds))
            shapes += [shape.tobytes() for shape in outlines(sets)]
            np.add.at(counts, _bucket(sets.hashes), 1)
        if ids:
            none = pa.nulls(len(batch))
            columns = [batch.column("doc_id").cast(pa.int64()), pa.array(np.concatenate(ids)), pa.array(np.concatenate(sizes))]
            yield pa.record_batch([*columns, pa.array(shapes, pa.binary()), none.cast(pa.int32()), none.cast(pa.binary())], schema=SUMMARY)
    none = pa.nulls(PARTS)
    blobs = pa.array([part.tobytes() for part in np.split(counts, PARTS)], pa.binary())
    yield pa.record_batch([*[none.cast(pa.int64())] * 3, none.cast(pa.binary()), pa.array(range(PARTS), pa.int32()), blobs], schema=SUMMARY)


def _add_counts(rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(blob, np.int64) for blob in rows["counts"])
    return pd.DataFrame({"part": rows["part"].iloc[:1], "counts": [total.tobytes()]})


def rarity_levels(counts: np.ndarray) -> np.ndarray:
    """0 for buckets as full as chance explains, else a level that grows with the bucket's excess."""
    mean = counts.mean()
    excess = np.maximum(counts - mean, 1)
    usual = counts <= mean + 6 * np.sqrt(mean) + 3
    return np.where(usual, 0, np.log2(excess).astype(np.int64) + 1).astype(np.uint8)


def _owned_sets(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    for sets in shingle_slices(column):
        owners = identities(sets).tolist()
        for owner, shingles in zip(owners, np.split(sets.hashes, sets.bounds[1:-1]), strict=True):
            yield len(shingles), owner, shingles


POSTING = "key long, set_id long, size int, place int"
#: Places of subset keys: for sets of the smaller of the two sizes that a key is made for, and of the larger.
SMALLER, LARGER = -2, -1


def _file_sets(levels: bytes, boundary: int):
    """Postings of large sets and subset keys (negative places) of small ones; copies within a task file once."""
    level_of = np.frombuffer(levels, np.uint8)
    smallest_listed = ceil(NUMERATOR * (boundary + 1) / DENOMINATOR)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners, lengths, places = [], [], [], []

            def file(values, owner, size, place):
                keys.append(values.view(np.int64))
                owners.append(np.full(len(values), owner, np.int64))
                lengths.append(np.full(len(values), size, np.int32))
                places.append(place)

            seen = set()
            for size, owner, shingles in _owned_sets(batch.column("text")):
                if not size or owner in seen:
                    continue
                seen.add(owner)
                if size <= boundary:
                    for other in partner_sizes(size):
                        if other <= boundary:
                            subsets = np.array(list(itertools.combinations(shingles, least_overlap(size, other))), np.uint64)
                            low, high = sorted((size, other))
                            values = mix(mix(subsets).sum(axis=1) + np.uint64(low * 1000 + high))
                            file(values, owner, size, np.full(len(values), SMALLER if size == low else LARGER, np.int32))
                if size >= smallest_listed:
                    level = level_of[_bucket(shingles)]
                    rarest = np.lexsort((shingles, level))[: prefix_length(size)]
                    file(shingles[rarest], owner, size, np.arange(len(rarest), dtype=np.int32))
            if keys:
                columns = [np.concatenate(part) for part in (keys, owners, lengths, places)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "set_id", "size", "place"])

    return run


MEETING = "kind string, a long, b long"


def _meetings(kind: str, a, b) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([kind] * len(a), pa.string()), pa.array(np.asarray(a, np.int64)), pa.array(np.asarray(b, np.int64))],
        names=["kind", "a", "b"],
    )


def _pairs_of_list(sets: np.ndarray, sizes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a short list that can still link.

    Shingles filed before the first shared one are in one set only, and a linked pair
    differs in (1 - t) / (1 + t) of its sizes' sum at most.
    """
    x, y = np.triu_indices(len(sets), 1)
    both = sizes[x] + sizes[y]
    near = (places[x] + places[y] <= both - 2 * least_overlap(sizes[x], sizes[y])) & (sets[x] != sets[y])
    near &= DENOMINATOR * np.minimum(sizes[x], sizes[y]) >= NUMERATOR * np.maximum(sizes[x], sizes[y])
    return np.minimum(sets[x], sets[y])[near], np.maximum(sets[x], sets[y])[near]


def _scan_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan lists that arrive sorted by key and place; only the open list's start is held.

    Gives kind ``link`` for small sets, ``pair`` for pairs to compare, and ``hub`` for the
    members of long lists.
    """
    held = np.empty((4, 0), np.int64)
    hub_key, hub = None, 0
    for batch in itertools.chain(batches, [None]):
        if batch is None:
            rows, last = held, None
        else:
            fresh = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4)])
            rows = np.concatenate((held, fresh), axis=1)
            last = rows[0, -1] if rows.shape[1] else None
        edges = np.flatnonzero(np.diff(rows[0])) + 1
        bounds = np.concatenate(([0], edges, [rows.shape[1]]))
        lengths = np.diff(bounds)
        found = {"link": ([], []), "pair": ([], []), "hub": ([], [])}
        held = np.empty((4, 0), np.int64)
        for at in np.flatnonzero((lengths > 1) | (np.arange(len(lengths)) >= len(lengths) - 1) | (np.arange(len(lengths)) == 0)):
            key, sets, sizes, places = rows[:, bounds[at] : bounds[at + 1]]
            if not len(key):
                continue
            if key[0] == hub_key:
                found["hub"][0].append(np.full(len(sets), hub))
                found["hub"][1].append(sets)
            elif key[0] == last and len(key) <= LONG_LIST:
                held = rows[:, bounds[at] :]
            elif places[0] < 0:
                # Sets of the smaller size link with each other and with all of the larger size. They come first;
                # without one, the sets of the larger size share too little to link by this key.
                if places[0] == SMALLER:
                    if key[0] == last:
                        held = rows[:, bounds[at] : bounds[at] + 1]
                    found["link"][0].append(np.full(len(sets), sets[0]))
                    found["link"][1].append(sets)
            elif len(key) > LONG_LIST:
                hub_key, hub = key[0], sets[0]
                found["hub"][0].append(np.full(len(sets), hub))
                found["hub"][1].append(sets)
            else:
                a, b = _pairs_of_list(sets, sizes, places)
                found["pair"][0].append(a)
                found["pair"][1].append(b)
        for kind, (a, b) in found.items():
            if a:
                a, b = np.concatenate(a), np.concatenate(b)
                other = (a != b) | (kind == "hub")
                if other.any():
                    pairs = np.unique(np.stack((a[other], b[other])), axis=1)
                    yield _meetings(kind, pairs[0], pairs[1])


def _linked(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return DENOMINATOR * shared >= NUMERATOR * (len(a) + len(b) - shared)


def _compare_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop pairs whose outlines differ in more bits than linked sets differ in shingles."""
    for batch in batches:
        if not len(batch):
            continue
        a, b = (np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint64).reshape(len(batch), -1) for name in ("outline_a", "outline_b"))
        size_a, size_b = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("size_a", "size_b"))
        allowed = size_a + size_b - 2 * least_overlap(size_a, size_b)
        near = np.bitwise_count(a ^ b).sum(axis=1) <= allowed
        yield batch.select(["a", "b"]).filter(pa.array(near))


def _compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        both = zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b")), strict=True)
        linked = pa.array([_linked(a, b) for a, b in both], pa.bool_())
        yield batch.select(["a", "b"]).filter(linked)


def _compare_block(table: pa.Table) -> pa.Table:
    """Links that connect the members of a block, found from one product of membership matrices.

    Only shingles that two members share can count, so the others stay out of the matrix.
    """
    table = table.combine_chunks()
    members = table.column("b").to_numpy()
    texts = table.column("text_b").combine_chunks()
    sets = list(shingle_sets(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts))
    sizes = np.array([len(one) for one in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = uses[column] > 1
    owner, column = owner[common], column[common]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], np.unique(column[order], return_inverse=True)[1]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, (first, first + width))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[low:high], column[low:high] - first] = 1
        shared += held @ held.T
    near = DENOMINATOR * shared >= NUMERATOR * (sizes[:, None] + sizes[None, :] - shared)
    reached, links = np.zeros(len(sets), bool), []
    for start in range(len(sets)):
        if reached[start]:
            continue
        reached[start], front = True, [start]
        while front:
            at = front.pop()
            new = np.flatnonzero(near[at] & ~reached)
            reached[new] = True
            front.extend(new)
            links.extend((members[at], members[one]) for one in new)
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _blocks(meetings: DataFrame) -> DataFrame:
    """Deal the members of each hub to chunks; every two chunks, and each chunk alone, form a block."""
    members = meetings.filter("kind = 'hub'").select("a", "b").distinct()
    chunks = members.groupBy("a").agg(F.ceil(F.count("*") * 2 / BLOCK).cast("int").alias("chunks"))
    mine = F.pmod(F.xxhash64("b"), F.col("chunks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other")
    return members.join(chunks, "a").select("a", "b", mine.alias("mine"), other).select(
        "a", "b", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high")
    )


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """One row per document (doc_id, text): doc_id, n_shingles, component_id.

    Words are lower-cased (A-Z) and parted by white space. Documents with fewer than five words have
    one shingle, documents without words none and no links. component_id is the smallest doc_id that links reach.
    Equal sets are linked, rows that repeat an id too. A NULL id is reported but never a component's id unless alone.
    """
    docs = docs.select("doc_id", "text")
    summaries = checkpointed(docs.mapInArrow(
        _summaries, "doc_id long, set_id long, size long, outline binary, part int, counts binary"
    ))
    sets = summaries.filter("part IS NULL").select("doc_id", "set_id", "size")
    counts = summaries.filter("part IS NOT NULL").select("part", "counts")
    counts = counts.groupBy("part").applyInPandas(_add_counts, "part int, counts binary").orderBy("part").collect()
    levels = rarity_levels(np.concatenate([np.frombuffer(row["counts"], np.int64) for row in counts] or [np.zeros(1)]))
    small = sets.filter(F.col("size").between(1, LARGEST_SMALL)).groupBy("size").count().collect()
    boundary = small_boundary({row["size"]: row["count"] for row in small})

    postings = docs.mapInArrow(_file_sets(levels.tobytes(), boundary), POSTING)
    lists = postings.repartition("key").sortWithinPartitions("key", "place", "size", "set_id")
    meetings = checkpointed(lists.mapInArrow(_scan_lists, MEETING).distinct())

    outlined = summaries.filter("size > 0").select("set_id", "size", "outline").dropDuplicates(["set_id"])
    side = lambda name: outlined.select(*[
        F.col(old).alias(new) for old, new in (("set_id", name), ("size", f"size_{name}"), ("outline", f"outline_{name}"))
    ])
    pairs = meetings.filter("kind = 'pair'").select("a", "b").join(side("a"), "a").join(side("b"), "b")
    pairs = checkpointed(pairs.mapInArrow(_compare_outlines, "a long, b long"))
    blocks = _blocks(meetings)
    owners = sets.filter("size > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    asked = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).unionByName(
        meetings.filter("kind = 'hub'").select(F.col("b").alias("set_id"))
    ).distinct()
    texts = checkpointed(docs.join(owners.join(asked, "set_id"), "doc_id").select("set_id", "text"))
    text_a = texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a"))
    text_b = texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b"))
    links = (
        pairs.join(text_a, "a").join(text_b, "b").mapInArrow(_compare_pairs, "a long, b long")
        .unionByName(blocks.join(text_b, "b").groupBy("a", "low", "high").applyInArrow(_compare_block, "a long, b long"))
        .unionByName(meetings.filter("kind = 'link'").select("a", "b"))
    )
    roots = components(links)
    grouped = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "doc_id", "size", F.coalesce("root", "set_id").alias("root")
    )
    named = grouped.filter("size > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("members"))
    named = named.filter("members > 1").select("root", "component_id")
    return grouped.join(named, "root", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents without those that links join to a document with a smaller id."""
    dropped = near_copy_groups(docs).filter("component_id < doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy groups of the ``documents`` table."""
    return near_copy_groups(spark.read.parquet(f"{folder}/documents.parquet"))
