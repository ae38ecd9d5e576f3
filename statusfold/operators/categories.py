"""Category dictionaries: the sorted distinct values of coded columns and their level numbers.

Published tables are made light by storing coded text columns as
dictionaries (value → level). Levels are 1-based ranks among a column's
distinct non-NULL values in code-point order. The ranking uses a
range-partitioned sort, so no column's values ever meet in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statusfold.operators.ordering import numbered_partitions, partition_offsets


def category_levels(df: DataFrame, columns: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """One row per (group..., column, value) for each distinct non-NULL value, with its level."""
    group = list(group)
    long = df.select(*group, *columns).unpivot(group, list(columns), "column", "value")
    return levels_of_long(long, group)


def levels_of_long(long: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Levels of a long frame of (group..., column, value) rows."""
    group = list(group)
    keys = [*group, "column"]
    distinct = long.where(F.col("value").isNotNull()).distinct()
    order = [F.col(c).asc() for c in keys] + [F.col("value").asc()]
    ranged, counts = numbered_partitions(distinct, order, count_by=keys)
    # Values per coded column, in the same code-point order as the sort, give the
    # number of values before each column; one small row per partition and column.
    per_column: dict[tuple, int] = {}
    for r in counts:
        k = tuple(r[c] for c in keys)
        per_column[k] = per_column.get(k, 0) + r["_n"]
    before, running = [], 0
    for k in sorted(per_column, key=lambda t: tuple(str(v).encode("utf-8") for v in t)):
        before.append((*k, running))
        running += per_column[k]
    schema = ", ".join(f"`{c}` string" for c in keys) + ", _before long"
    spark = long.sparkSession
    before_table = F.broadcast(spark.createDataFrame(before or [tuple([""] * len(keys)) + (0,)], schema))
    placed = ranged.join(partition_offsets(spark, counts), "_part").join(before_table, keys)
    level = F.col("_off") + F.col("_local") + F.lit(1) - F.col("_before")
    return placed.select(*group, "column", "value", level.cast("int").alias("level"))
