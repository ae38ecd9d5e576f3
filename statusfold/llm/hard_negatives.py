"""Mining hard negatives: rows of another label that are nearly as similar to an anchor as its positives.

All searches are exact. Anchors are clustered by direction. The angle between a row and a cluster's centre, less the widest
angle of the cluster, bounds the row's inner product with any member from above, so each cluster sorts the rows
once by that bound. Every member walks down this list until the bound certifies that no later row can matter.

Rows are dealt into blocks of bounded size and anchors visit every block; only a block's best rows leave it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Anchors whose directions the centres are fitted on at most: those with the smallest hashed ids. Centres only affect speed.
SAMPLE, CENTRES = 10_000, 64
#: Rows of a block: small tables are cut into blocks of the least size, until there is one for each core.
LEAST_BLOCK, MOST_BLOCK = 2000, 50_000
#: Rows of a list and members of a cluster that are compared at a time.
STEP, MEMBERS = 1024, 256
LARGEST = 1 << 20
_NONE = -(2**62)


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.sqrt((vectors * vectors).sum(1))
    return vectors / np.maximum(lengths, 1e-300)[:, None], lengths


def _angles(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(_directions(vectors)[0] @ centres.T, -1, 1))


def fit_centres(vectors: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Unit vectors that the directions of ``vectors`` gather around."""
    points = _directions(vectors)[0]
    centres = points[np.linspace(0, len(points) - 1, count).astype(int)]
    for _ in range(rounds):
        nearest = np.argmax(points @ centres.T, 1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        lengths = np.sqrt((sums * sums).sum(1))
        centres = np.where(lengths[:, None] > 1e-9, sums / np.maximum(lengths, 1e-300)[:, None], centres)
    return centres


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), size)


def _assign(centres: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = _angles(_matrix(batch.column("vector"), centres.shape[1]), centres)
            nearest = np.argmin(angles, 1)
            columns = [*(batch.column(name) for name in ("vec_id", "label", "vector")), pa.array(nearest.astype(np.int32)), pa.array(angles.min(1))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "vector", "cluster", "angle"])

    return run


@dataclass
class Block:
    """Rows that anchors are compared with."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def __post_init__(self) -> None:
        order = np.argsort(self.ids, kind="stable")
        if len(order) > 1 and (np.diff(self.ids[order]) == 0).any():
            order = np.lexsort((*self.vectors.T[::-1], self.labels, self.ids))
        order = order[np.append(True, np.diff(self.ids[order]) != 0)[: len(order)]]
        self.ids, self.labels, self.vectors = self.ids[order], self.labels[order], self.vectors[order]

    def shared_list(self, centre: np.ndarray, widest: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows by falling upper bound on their inner product with any unit vector within ``widest`` of ``centre``."""
        angle = np.maximum(0, _angles(self.vectors, centre[None])[:, 0] - widest - 1e-7)
        bounds = _directions(self.vectors)[1] * np.cos(angle)
        order = np.argsort(-bounds, kind="stable")
        return order, bounds[order]


@dataclass
class Found:
    """The best rows so far of each (member, band), as flat columns in falling order."""

    most: int
    query: np.ndarray
    score: np.ndarray
    row: np.ndarray

    def add(self, query: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        query, score, row = (np.concatenate(pair) for pair in ((self.query, query), (self.score, score), (self.row, row)))
        order = np.lexsort((row, -score, query))
        query = query[order]
        first = np.searchsorted(query, query)
        kept = np.arange(len(query)) - first < self.most
        self.query, self.score, self.row = query[kept], score[order][kept], row[order][kept]

    def least(self, queries: int) -> np.ndarray:
        """The score a further row must reach, for each query."""
        least = np.full(queries, _NONE)
        full = np.flatnonzero(np.bincount(self.query, minlength=queries) >= self.most)
        least[full] = self.score[np.searchsorted(self.query, full, "right") - 1]
        return least


def walk(
    block: Block, order: np.ndarray, bounds: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray,
    low: np.ndarray, high: np.ndarray, most: int, same_label: bool,
) -> Found:
    """Best rows of ``block`` for each member and each of its bands, which ``low`` and ``high`` hold as columns."""
    bands = low.shape[1]
    found = Found(most, *(np.empty(0, np.int64) for _ in range(3)))
    lengths = _directions(vectors)[1]
    active = np.arange(len(ids))
    needed = low.copy()
    # Products of whole numbers are exact as doubles up to 2 ** 53.
    exact = lengths.max(initial=0) * np.abs(bounds).max(initial=0) * 4 >= 2**53 or lengths.max(initial=0) * _directions(block.vectors)[1].max(initial=0) >= 2**52
    kind = np.int64 if exact else np.float64
    for start in range(0, len(order), STEP):
        bound = bounds[start] * lengths[active]
        bound = bound + np.abs(bound) * 1e-9 + 1e-6
        active = active[((bound[:, None] >= needed[active]) & (low[active] <= high[active])).any(1)]
        if not len(active):
            break
        rows = order[start : start + STEP]
        scores = np.rint(vectors[active].astype(kind) @ block.vectors[rows].T.astype(kind)).astype(np.int64)
        fits = ((labels[active][:, None] == block.labels[rows]) == same_label) & (ids[active][:, None] != block.ids[rows])
        for band in range(bands):
            member, column = np.nonzero(fits & (scores >= needed[active, band][:, None]) & (scores <= high[active, band][:, None]))
            # Rows of a block are sorted by id, so their numbers decide ties.
            found.add(active[member] * bands + band, scores[member, column], rows[column])
        needed = np.maximum(low, found.least(len(ids) * bands).reshape(-1, bands))
    return found


def _visit(centres: np.ndarray, widest: np.ndarray, most: int, same_label: bool) -> Callable:
    size = centres.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current, block, shared = [], None, None, {}
        for batch in batches:
            numbers = batch.column("block").to_numpy() * (CENTRES + 1) + batch.column("cluster").to_numpy() + 1
            edges = np.flatnonzero(np.append(True, np.diff(numbers) != 0)) if len(numbers) else []
            for first, last in zip(edges, [*edges[1:], len(numbers)], strict=True):
                part = batch.slice(first, last - first)
                number, cluster = part.column("block")[0].as_py(), part.column("cluster")[0].as_py()
                if number != current:
                    held, current, block, shared = [], number, None, {}
                if cluster < 0:
                    held.append((part.column("vec_id").to_numpy(), part.column("label").to_numpy(), _matrix(part.column("vector"), size)))
                    continue
                if block is None and held:
                    block, held = Block(*map(np.concatenate, zip(*held, strict=True))), []
                if block is None:
                    continue
                if cluster not in shared:
                    shared = {cluster: block.shared_list(centres[cluster], widest[cluster])}
                for start in range(0, part.num_rows, MEMBERS):
                    members = part.slice(start, MEMBERS)
                    ids = members.column("vec_id").to_numpy()
                    low, high = (_padded(members.column(name), fill) for name, fill in (("low", 1), ("high", 0)))
                    found = walk(
                        block, *shared[cluster], ids, members.column("label").to_numpy(), _matrix(members.column("vector"), size),
                        low, high, most, same_label,
                    )
                    member, band = np.divmod(found.query, low.shape[1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[member]), pa.array(band.astype(np.int32)), pa.array(found.score), pa.array(block.ids[found.row])],
                        names=["anchor_id", "band", "score", "vec_id"],
                    )

    return run


def _padded(lists: pa.Array, fill: int) -> np.ndarray:
    sizes = lists.value_lengths().to_numpy()
    wide = np.full((len(sizes), max(1, sizes.max(initial=0))), fill, np.int64)
    wide[np.arange(wide.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return wide


def _search(rows: DataFrame, anchors: DataFrame, visit: Callable, most: int, blocks: int) -> DataFrame:
    """The ``most`` best rows for each band of ``anchors`` (vec_id, label, vector, cluster, low, high)."""
    none = F.lit(None).cast("array<long>")
    dealt = rows.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(-1).alias("cluster"),
        "vec_id", "label", "vector", none.alias("low"), none.alias("high"),
    )
    visits = anchors.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "cluster", "vec_id", "label", "vector", "low", "high"
    )
    both = dealt.unionByName(visits).repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "cluster")
    found = both.mapInArrow(visit, "anchor_id long, band int, score long, vec_id long")
    order = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def whole_numbers(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``rows`` (vec_id, label, embedding) with each component times ``scale`` rounded down, as ``vector``.

    Rows without an id, label or vector take no part, nor do those with a component that is NULL, not finite or of a
    million and more.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    rows = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(usable, F.lit(False)))
    return rows.select(
        F.col("vec_id").cast("long"), F.col("label").cast("int"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
    )


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """Hard negatives among ``rows`` for ``anchors``; both have vec_id, label and vector (whole numbers).

    An anchor's positives are the ``positives`` other rows of its label with the highest inner products. For each, the
    ``negatives`` best rows of other labels are returned whose score is ``low`` to ``high`` per cent of the
    positive's: anchor_id, positive_id, rank, negative_id, positive_score, negative_score. Smaller ids win ties. Anchors or
    positives without such rows give none, and neither do negative scores. Shorter vectors are filled up with zeros. Of rows
    that share an id the one of smallest label and vector counts.
    """
    spark = rows.sparkSession
    count, size = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    size = max(1, size)
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector"))).alias("vector")
    rows, anchors = (frame.select("vec_id", "label", filled) for frame in (rows, anchors))
    anchors = anchors.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("one")).select("vec_id", "one.*")
    sample = anchors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toPandas()["vector"]
    vectors = np.array(sample.tolist(), np.float64).reshape(-1, size) if len(sample) else np.zeros((1, size))
    centres = fit_centres(vectors, min(CENTRES, 1 + len(vectors) // 16))
    clustered = anchors.mapInArrow(_assign(centres), "vec_id long, label int, vector array<long>, cluster int, angle double")
    widest = np.zeros(len(centres))
    for cluster, angle in clustered.groupBy("cluster").agg(F.max("angle")).collect():
        widest[cluster] = angle
    blocks = max(1, -(-count // MOST_BLOCK), min(-(-count // LEAST_BLOCK), spark.sparkContext.defaultParallelism))

    every = clustered.drop("angle").withColumns({"low": F.array(F.lit(_NONE)), "high": F.array(F.lit(-_NONE))})
    best = _search(rows, every, _visit(centres, widest, positives, True), positives, blocks).filter("score >= 0")
    best = best.select("anchor_id", (F.col("rank") - 1).alias("band"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    bands = best.groupBy("anchor_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("band", "positive_score"))), lambda one: one["positive_score"]).alias("scores"))
    asking = clustered.join(bands, F.col("vec_id") == F.col("anchor_id")).select(
        "vec_id", "label", "vector", "cluster",
        F.transform("scores", lambda score: F.floor((score * low + 99) / 100).cast("long")).alias("low"),
        F.transform("scores", lambda score: F.floor(score * high / 100).cast("long")).alias("high"),
    )
    hard = _search(rows, asking, _visit(centres, widest, negatives, False), negatives, blocks)
    return hard.join(best, ["anchor_id", "band"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
