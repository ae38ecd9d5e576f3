"""Join operators: statuses to taxa, patches to the registry, facts to regions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_full_merge(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join of ``frames`` on ``keys``, where NULL matches NULL.

    Keys are coalesced after each join, a key held by several rows on both
    sides yields every pairing, and columns missing on a side are NULL.
    """
    keys = list(keys)
    merged = frames[0]
    for other in frames[1:]:
        left = merged.select(*[F.col(k).alias(f"_l_{k}") for k in keys], *[c for c in merged.columns if c not in keys])
        right = other.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in other.columns if c not in keys])
        cond = None
        for k in keys:
            c = F.col(f"_l_{k}").eqNullSafe(F.col(f"_r_{k}"))
            cond = c if cond is None else cond & c
        joined = left.join(right, cond, "full")
        rest = [c for c in joined.columns if not c.startswith("_l_") and not c.startswith("_r_")]
        merged = joined.select(
            *[F.coalesce(F.col(f"_l_{k}"), F.col(f"_r_{k}")).alias(k) for k in keys], *rest
        )
    return merged


def resolve_names(lines: DataFrame, names: DataFrame, key: str = "CD_NOM", known: str | None = None) -> DataFrame:
    """Add ``CD_REF``, the accepted id of each line's name, from ``names`` (``_name``, ``CD_REF``).

    ``names`` holds one row per registry name (the registry, or the part of
    it the lines cite). Every line is kept; a name it does not hold gets a
    NULL ``CD_REF``. With ``known`` set, that column tells whether the
    registry holds the name at all.
    """
    joined = lines.join(names, F.col(key) == F.col("_name"), "left")
    if known is not None:
        joined = joined.withColumn(known, F.col("_name").isNotNull())
    return joined.drop("_name")


def attach_departments(facts: DataFrame, lines: DataFrame, label: str = "LB_ADM_TR") -> DataFrame:
    """Left-join facts to every territory line (``dep``, ``anc_reg``, ``reg``) whose department is the label.

    A department listed on k lines pairs k times; an unknown label keeps one
    row with NULL ``anc_reg`` and ``reg``.
    """
    lines = lines.select(F.col("dep").alias("_dep"), "anc_reg", "reg")
    return facts.join(lines, facts[label] == F.col("_dep"), "left").drop("_dep")


def lookup_unique(facts: DataFrame, key: str, lookup: DataFrame, lookup_key: str, how: str = "left") -> DataFrame:
    """Join ``facts`` to ``lookup``, whose ``lookup_key`` values are unique (``how``: left or inner).

    Facts with a NULL key match nothing but stay in a left join, where they would all meet
    in one task. Each gets a salt from a hash of its own columns (stable when a task is repeated), so they
    spread out. Frequent other keys are split by Spark's skew handling, as both sides are plain shuffles.
    """
    salt = F.when(F.col(key).isNull(), F.xxhash64(*[F.col(c) for c in facts.columns])).otherwise(F.lit(0).cast("long"))
    salted = facts.withColumn("_salt", salt)
    single = lookup.withColumn("_lookup_salt", F.lit(0).cast("long"))
    matches = (F.col(key) == F.col(lookup_key)) & (F.col("_salt") == F.col("_lookup_salt"))
    return salted.join(single, matches, how).drop("_salt", "_lookup_salt")
