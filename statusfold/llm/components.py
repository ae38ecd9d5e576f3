"""Connected components of an edge table, by hooking every node to its smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statusfold.session import checkpointed


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``edges`` (a, b); root is the component's smallest node.

    Alternates two steps until nothing changes: larger neighbours move to a node's
    smallest neighbour, then smaller ones do. Both keep components, and the number of rounds grows with
    the logarithm of a component's size. Smallest neighbours come from an aggregation, so a node with many
    edges needs no group in memory.
    """
    edges = checkpointed(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = larger.filter("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = checkpointed(smaller.filter("a != b").unionByName(least.select("a", F.col("root").alias("b"))).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root"))
            ).distinct()
        before = state
