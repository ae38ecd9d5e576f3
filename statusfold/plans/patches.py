"""Patch lists: newer regional red lists that the status registry does not hold yet.

Patches cite names (``CD_NOM``), which may be synonyms or unknown to the
registry; each line is resolved to its accepted taxon through the full
registry. Lines are never merged, so two names of one taxon stay two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statusfold.functions.text import whole_number
from statusfold.operators.aggregates import union_by_name
from statusfold.operators.joins import resolve_names
from statusfold.sources.tables import Inputs

PATCHES = ("redlist_patch_aura", "bird_patch_aura", "bird_patch_paca")
BIRD_PATCH_VALUES = ("LRR_N", "LRR_N_det", "LRR_H", "LRR_H_det", "LRR_P", "LRR_P_det")


def paca_key_coercion(bird_patch_paca: DataFrame) -> DataFrame:
    """The PACA patch's typed name-id text, and that text read as a whole number."""
    return bird_patch_paca.select(
        "ord",
        F.col("CD_NOM").alias("CD_NOM_text"),
        whole_number(F.col("CD_NOM")).alias("CD_NOM"),
    )


def patch_lines(inputs: Inputs, patch: str) -> DataFrame:
    """Lines of one patch with a numeric ``CD_NOM`` (the PACA text key parsed) and ``name_text``."""
    df = inputs.table(patch)
    if patch == "bird_patch_paca":
        return df.withColumn("name_text", F.col("CD_NOM")).withColumn("CD_NOM", whole_number(F.col("CD_NOM")))
    return df.withColumn("name_text", F.col("CD_NOM").cast("string"))


def _cited_names(inputs: Inputs) -> DataFrame:
    cited = union_by_name([patch_lines(inputs, p).select("CD_NOM") for p in PATCHES])
    return cited.where(F.col("CD_NOM").isNotNull()).distinct()


def _cited_registry(inputs: Inputs) -> DataFrame:
    # Registry rows of the names the patches cite: the cited set (small, in memory
    # when bounded) filters the registry scan, so the registry is never shuffled.
    cited = inputs.dimension("patch_cited_names", _cited_names)
    return inputs.taxa.select(F.col("CD_NOM").alias("_name"), "CD_REF").join(
        cited, F.col("_name") == F.col("CD_NOM"), "left_semi"
    )


def patch_names(inputs: Inputs) -> DataFrame:
    """(``_name``, ``CD_REF``) for every registry name a patch cites, computed once per run."""
    return inputs.dimension("patch_names", _cited_registry)


def resolved_patch(inputs: Inputs, patch: str) -> DataFrame:
    """Lines of one patch with ``CD_REF`` resolved through the registry and ``name_known``."""
    return resolve_names(patch_lines(inputs, patch), patch_names(inputs), "CD_NOM", known="name_known")


def resolve_patch_synonyms(inputs: Inputs) -> DataFrame:
    """Every patch line with its accepted id and whether the cited name is a synonym."""
    frames = []
    for patch in PATCHES:
        r = resolved_patch(inputs, patch)
        frames.append(
            r.select(
                F.lit(patch).alias("patch"),
                "ord",
                "CD_NOM",
                "CD_REF",
                (F.col("CD_NOM") != F.col("CD_REF")).alias("is_synonym"),
            )
        )
    return union_by_name(frames)


def unresolved_patch_names(inputs: Inputs) -> DataFrame:
    """Patch lines whose name cannot be tied to an accepted taxon, with the reason."""
    frames = []
    for patch in PATCHES:
        r = resolved_patch(inputs, patch).where(F.col("CD_REF").isNull())
        reason = (
            F.when(F.col("CD_NOM").isNull(), "unreadable")
            .when(~F.col("name_known"), "unknown")
            .otherwise("no_accepted_id")
        )
        frames.append(
            r.select(
                F.lit(patch).alias("patch"),
                "ord",
                F.col("name_text").alias("name_id"),
                "LB_NOM",
                reason.alias("reason"),
            )
        )
    return union_by_name(frames)


def duplicate_patch_taxa(inputs: Inputs) -> DataFrame:
    """Accepted taxa held by two or more lines of one patch."""
    resolved = resolve_patch_synonyms(inputs).where(F.col("CD_REF").isNotNull())
    return (
        resolved.groupBy("patch", "CD_REF")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.array_sort(F.collect_list("ord")).alias("ords"),
            F.countDistinct("CD_NOM").alias("names"),
        )
        .where(F.col("lines") >= 2)
    )
