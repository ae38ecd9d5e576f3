"""The territory hierarchy: department → former region → current region.

Status facts are labelled with a territory *name* of any level. Regional jobs
need, for each former region, the labels under which a fact reaches it. The
hierarchy is a small fixed dimension (about a hundred lines), so these
operators build it once as a DataFrame and the fact side joins to it with a
size-checked broadcast; no loop over regions is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statusfold import config

REGION_SCOPE = "region"
DEPARTMENT_SCOPE = "department"


def region_hierarchy(territories: DataFrame) -> DataFrame:
    """One row per former region: its first current region (lowest ``ord``) and its departments.

    Departments are distinct and sorted in code-point order; a repeated line adds nothing.
    """
    return territories.groupBy(F.col("anc_reg").alias("REGION")).agg(
        F.min_by("reg", "ord").alias("reg"),
        F.array_sort(F.collect_set("dep")).alias("departments"),
    )


def region_label_bridge(territories: DataFrame) -> DataFrame:
    """Distinct (REGION, label, scope) under which a fact reaches a former region.

    Scope ``region``: the former region's own name and its current region's
    name (once when they are equal). Scope ``department``: each of its departments.
    """
    scopes = F.array(
        F.when(F.col("via_region"), F.lit(REGION_SCOPE)),
        F.when(F.col("via_department"), F.lit(DEPARTMENT_SCOPE)),
    )
    return region_bridge(territories).select(
        "REGION", "label", F.explode(F.array_compact(scopes)).alias("scope")
    )


def _routing_columns(region: Column, reg: Column) -> list[Column]:
    aura = F.coalesce(reg == F.lit(config.AURA_REGION), F.lit(False))
    paca = F.coalesce(region == F.lit(config.PACA_REGION), F.lit(False))
    return [
        F.when(paca, "paca_patch").when(aura, "aura_patch").otherwise("registry").alias("bird_source"),
        F.when(aura, "aura_override").otherwise("registry").alias("lrr_source"),
    ]


def region_bridge(territories: DataFrame) -> DataFrame:
    """Distinct (REGION, label) with reach flags and the region's routing, in one aggregation.

    ``via_region``: the label is the former region's or its current region's
    name; ``via_department``: the label is one of its departments. Each row
    also carries ``reg``, ``bird_source`` and ``lrr_source`` of its region.
    """
    h = region_hierarchy(territories)
    own = F.array_distinct(F.array("REGION", "reg"))
    staged = h.select(
        "REGION", "reg", *_routing_columns(F.col("REGION"), F.col("reg")),
        own.alias("_own"), F.col("departments").alias("_deps"),
    )
    exploded = staged.select(
        "*", F.explode(F.array_distinct(F.concat("_own", "_deps"))).alias("label")
    )
    return exploded.select(
        "REGION",
        "label",
        F.array_contains("_own", F.col("label")).alias("via_region"),
        F.array_contains("_deps", F.col("label")).alias("via_department"),
        "reg",
        "bird_source",
        "lrr_source",
    )


def bird_source_routing(territories: DataFrame) -> DataFrame:
    """Which source supplies each former region's regional red lists.

    ``bird_source``: the PACA patch for the former region of that name, else
    the AURA patch when the current region is Auvergne-Rhône-Alpes, else the
    registry (first match wins). ``lrr_source``: the newer AURA list for
    Auvergne-Rhône-Alpes former regions, else the registry.
    """
    h = region_hierarchy(territories)
    return h.select("REGION", "reg", *_routing_columns(F.col("REGION"), F.col("reg")))
