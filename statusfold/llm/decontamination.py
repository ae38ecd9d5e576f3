"""Finding benchmark items in documents by greedy string tiling.

Words that a document shares with a benchmark item are covered with tiles: the longest common
passage is marked first, then the next longest among unmarked words, down to ``MIN_TILE`` words. The share
of an item's words under tiles tells how much of it leaked, in whatever order its passages stand.
Common passages start at equal Karp-Rabin hashes of ``MIN_TILE`` words; only documents that share such a hash
are tiled.

The benchmark is the query set: it goes to the tasks in blocks of bounded size, and every
block scans all documents once.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statusfold.llm.text_arrays import IS_WORD, Words, lower_accents, shingles_of, slices, words_of

#: Shortest tile in words.
MIN_TILE = 5
#: Share of an item's words under tiles from which a document counts as contaminated.
THRESHOLD = 0.5
#: Benchmark characters that one scan of the documents carries.
BLOCK_CHARS = 8_000_000

RESULT = "doc_id long, item_id long, covered long, item_words long, coverage double"


class Block:
    """Words of some benchmark items and an index of their word sequences."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [item for item, _ in items]
        self.items: list[np.ndarray] = []
        grams, owners, places = [], [], []
        first = 0
        for texts in slices(pa.array([text for _, text in items], pa.large_string())):
            words = words_of(lower_accents(texts), IS_WORD)
            for own in np.split(words.hashes, words.bounds[1:-1]):
                self.items.append(own)
                width = min(MIN_TILE, len(own))
                if width:
                    alone = shingles_of(Words(own, np.array([0, len(own)])), MIN_TILE).hashes
                    grams.append(alone)
                    owners.append(np.full(len(alone), first))
                    places.append(np.arange(len(alone)))
                first += 1
        none = [np.empty(0, np.uint64)]
        order = np.argsort(np.concatenate(grams or none), kind="stable")
        self.grams = np.concatenate(grams or none)[order]
        self.owners = np.concatenate(owners or none)[order].astype(np.int64)
        self.places = np.concatenate(places or none)[order].astype(np.int64)


def tile(runs: list[tuple[int, int, int]], shortest: int = MIN_TILE) -> int:
    """Words of an item that greedy tiling covers.

    ``runs`` are maximal common passages (document place, item place, length). The longest goes first;
    of equal ones the first in the document. A passage that meets marked words is cut to
    its free stretches, which compete again.
    """
    queue = [(-length, at, place) for at, place, length in runs if length >= shortest]
    heapq.heapify(queue)
    in_doc: set[int] = set()
    in_item: set[int] = set()
    while queue:
        length, at, place = heapq.heappop(queue)
        free = [at + i not in in_doc and place + i not in in_item for i in range(-length)]
        if all(free):
            in_doc.update(range(at, at - length))
            in_item.update(range(place, place - length))
            continue
        start = None
        for i, one in enumerate([*free, False]):
            if one and start is None:
                start = i
            elif not one and start is not None:
                if i - start >= shortest:
                    heapq.heappush(queue, (start - i, at + start, place + start))
                start = None
    return len(in_item)


def _runs(doc_places: np.ndarray, item_places: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """Join seeds that follow each other on one diagonal into maximal passages."""
    order = np.lexsort((doc_places, doc_places - item_places))
    at, place = doc_places[order], item_places[order]
    new = np.flatnonzero(np.concatenate(([True], (np.diff(at) != 1) | (np.diff(place) != 1))))
    lengths = np.diff(np.append(new, len(at))) + width - 1
    return list(zip(at[new].tolist(), place[new].tolist(), lengths.tolist(), strict=True))


def leaks(block: Block, column: pa.Array, threshold: float) -> Iterator[tuple[int, int, int, int]]:
    """(row, item number, covered words, item words) for texts that hold enough of an item."""
    if not len(block.grams):
        return
    for texts in slices(column):
        words = words_of(lower_accents(texts), IS_WORD)
        grams = shingles_of(words, MIN_TILE)
        low = np.searchsorted(block.grams, grams.hashes)
        hits = np.flatnonzero(block.grams[np.minimum(low, len(block.grams) - 1)] == grams.hashes)
        rows = np.searchsorted(grams.bounds, hits, "right") - 1
        high = np.searchsorted(block.grams, grams.hashes[hits], "right")
        seeds: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
        for hit, row, first, last in zip(hits, rows, low[hits], high, strict=True):
            for one in range(first, last):
                seeds[int(row), int(block.owners[one])].append((hit - grams.bounds[row], block.places[one]))
        for (row, item), found in seeds.items():
            size = len(block.items[item])
            width = min(MIN_TILE, size)
            places = np.array(found)
            covered = tile(_runs(places[:, 0], places[:, 1], width), width)
            if covered >= threshold * size:
                yield texts.first + row, item, covered, size


def blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[Block]:
    """The items (item_id, text) in blocks of at most ``block_chars`` characters, read one at a time."""
    held, size = [], 0
    for row in benchmark.select("item_id", "text").filter("text IS NOT NULL").toLocalIterator():
        if held and size + len(row["text"]) > block_chars:
            yield Block(held)
            held, size = [], 0
        held.append((row["item_id"], row["text"]))
        size += len(row["text"])
    yield Block(held)


def _report(block: Block, threshold: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            rows = [
                (ids[row].as_py(), block.ids[item], covered, size, covered / size)
                for row, item, covered, size in leaks(block, batch.column("text"), threshold)
            ]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = (pa.int64(),) * 4 + (pa.float64(),)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, kinds, strict=True)],
                names=["doc_id", "item_id", "covered", "item_words", "coverage"],
            )

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Documents (doc_id, text) that hold benchmark items (item_id, text), with the share covered.

    One row per document and item at or above ``threshold``; clean documents give none. Case, white
    space and ASCII signs don't matter. Items shorter than a tile must occur as the whole document. NULL and empty
    texts or items match nothing. Repeated rows are reported each.
    """
    docs = docs.select("doc_id", "text")
    scans = [docs.mapInArrow(_report(block, threshold), RESULT) for block in blocks(benchmark)]
    return reduce(DataFrame.unionByName, scans)


def _keep_clean(block: Block, threshold: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = np.ones(len(batch), bool)
            clean[[row for row, *_ in leaks(block, batch.column("text"), threshold)]] = False
            yield batch.filter(pa.array(clean))

    return run


def drop_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that hold no benchmark item; each block filters what the one before left."""
    for block in blocks(benchmark):
        docs = docs.mapInArrow(_keep_clean(block, threshold), docs.schema)
    return docs


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the ``documents`` table."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), benchmark).select(
        "doc_id", "item_id", F.col("covered"), "item_words", "coverage"
    )
