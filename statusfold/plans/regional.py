"""Regional status tables: one row per former region and taxon.

A status fact is labelled with a territory name of any level. It reaches a
former region when the label is the region's own name or its current
region's name; natural-areas facts also reach it through its departments.
Departmental plant protections are rolled up per department first.

All families of one table are folded in one aggregation keyed by
(REGION, CD_REF), which already gives the merged row of the families that
have at most one row per key. Patch lines are not merged: each gives rows of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statusfold import config
from statusfold.functions.text import blank_to_null, label_value
from statusfold.operators.aggregates import Part, codes, flag, fold_ordered, remarks, union_by_name
from statusfold.operators.filters import (
    add_constants,
    is_in,
    is_other_value,
    is_value,
    local_statuses,
    outside_override_scope,
)
from statusfold.operators.hierarchy import bird_source_routing, region_bridge
from statusfold.operators.joins import attach_departments
from statusfold.plans.patches import BIRD_PATCH_VALUES, resolved_patch
from statusfold.sources.tables import Inputs

KEYS = ("REGION", "CD_REF")
BIRD_COLUMNS = ("LRR_N", "LRR_N_det", "LRR_H", "LRR_H_det", "LRR_P", "LRR_P_det")
#: Tasks over which the red-list lines of one taxon are dealt to be paired with its bird lines.
PAIR_SHARES = 16


def bridge(inputs: Inputs) -> DataFrame:
    """The region bridge of this release (labels, reach flags, routing), computed once."""
    return inputs.dimension("region_bridge", lambda i: region_bridge(i.territories))


def routing(inputs: Inputs) -> DataFrame:
    """One row per former region with the sources of its red lists."""
    return inputs.dimension("routing", lambda i: bird_source_routing(i.territories))


def scoped_facts(inputs: Inputs, kingdoms: Sequence[str], types: Sequence[str]) -> DataFrame:
    """Facts of ``kingdoms`` and status ``types``, each paired once with every region it reaches."""
    facts = local_statuses(inputs.statuses.where(is_in("REGNE", kingdoms)), types)
    b = bridge(inputs)
    return facts.join(b, facts["LB_ADM_TR"] == b["label"], "inner").drop("label")


# Row conditions of the regional families, over scoped facts.
def _type(label: str) -> Column:
    return is_value("LB_TYPE_STATUT", label)


def _via_region() -> Column:
    return F.col("via_region")


def pr_condition() -> Column:
    return _type(config.PR) & _via_region()


def lrr_registry_condition() -> Column:
    """Registry red-list facts outside the AURA override: non-birds with a known class."""
    return (
        _type(config.LRR)
        & _via_region()
        & is_value("lrr_source", "registry")
        & is_other_value("CLASSE", config.BIRD_CLASS)
    )


def lrr_aura_registry_condition() -> Column:
    """Registry red-list facts the newer AURA list does not re-assess."""
    return _type(config.LRR) & _via_region() & is_value("lrr_source", "aura_override") & outside_override_scope()


def birds_registry_condition() -> Column:
    """Registry red-list facts of birds, for regions without a bird patch."""
    return (
        _type(config.LRR)
        & _via_region()
        & is_value("bird_source", "registry")
        & is_value("CLASSE", config.BIRD_CLASS)
    )


def znieff_condition() -> Column:
    return _type(config.ZNIEFF)


def pr_parts(det_sep: str) -> list[Part]:
    return [codes("PR", "PR", F.col("CODE_STATUT")), remarks("PR_det", "PR", F.col("RQ_STATUT"), det_sep)]


def lrr_parts() -> list[Part]:
    return [codes("LRR", "LRR", F.col("CODE_STATUT")), remarks("LRR_det", "LRR", F.col("RQ_STATUT"))]


def bird_registry_parts() -> list[Part]:
    return [codes("LRR_N", "LRR_N", F.col("CODE_STATUT")), remarks("LRR_N_det", "LRR_N", F.col("RQ_STATUT"))]


def znieff_parts() -> list[Part]:
    return [
        flag("ZNIEFF", "ZNIEFF", config.ZNIEFF_FLAG),
        remarks("ZNIEFF_det", "ZNIEFF", F.col("RQ_STATUT"), " ; ", distinct=True),
    ]


def _fold(inputs: Inputs, facts: DataFrame, families: dict[str, Column], parts: list[Part]) -> DataFrame:
    return fold_ordered(
        facts, KEYS, "ord", families, parts,
    )


def _single(inputs: Inputs, kingdom: str, types: Sequence[str], cond: Column, name: str, parts: list[Part]) -> DataFrame:
    facts = scoped_facts(inputs, [kingdom], types)
    return _fold(inputs, facts.where(cond), {name: None}, parts)


def pr_fauna_by_region(inputs: Inputs) -> DataFrame:
    """Regional protection per former region and animal taxon (remarks joined by ' , ')."""
    return _single(inputs, config.ANIMALIA, [config.PR], pr_condition(), "PR", pr_parts(" , "))


def pr_flora_by_region(inputs: Inputs) -> DataFrame:
    """Regional protection per former region and plant taxon."""
    return _single(inputs, config.PLANTAE, [config.PR], pr_condition(), "PR", pr_parts(", "))


def lrr_flora_by_region(inputs: Inputs) -> DataFrame:
    """Regional red list per former region and plant taxon."""
    cond = _type(config.LRR) & _via_region()
    return _single(inputs, config.PLANTAE, [config.LRR], cond, "LRR", lrr_parts())


def lrr_fauna_other_regions(inputs: Inputs) -> DataFrame:
    """Regional red list of non-bird animals in former regions outside Auvergne-Rhône-Alpes."""
    return _single(inputs, config.ANIMALIA, [config.LRR], lrr_registry_condition(), "LRR", lrr_parts())


def lrr_birds_other_regions(inputs: Inputs) -> DataFrame:
    """Registry red list of birds, as breeding status, for former regions without a bird patch."""
    folded = _single(
        inputs, config.ANIMALIA, [config.LRR], birds_registry_condition(), "LRR_N", bird_registry_parts()
    )
    return _with_blank_seasons(folded).select(*KEYS, *BIRD_COLUMNS)


def _with_blank_seasons(df: DataFrame) -> DataFrame:
    # Registry lists do not split wintering and passage birds: those columns stay empty.
    return add_constants(df, {c: None for c in ("LRR_H", "LRR_H_det", "LRR_P", "LRR_P_det")})


def _znieff(inputs: Inputs, kingdom: str) -> DataFrame:
    return _single(inputs, kingdom, [config.ZNIEFF], znieff_condition(), "ZNIEFF", znieff_parts())


def znieff_fauna_by_region(inputs: Inputs) -> DataFrame:
    """Natural-areas determinance of animal taxa per former region, with distinct remarks."""
    return _znieff(inputs, config.ANIMALIA)


def znieff_flora_by_region(inputs: Inputs) -> DataFrame:
    """Natural-areas determinance of plant taxa per former region, with distinct remarks."""
    return _znieff(inputs, config.PLANTAE)


def _patch_rows(inputs: Inputs, patch: str, column: str, value: str, values: Sequence[str]) -> DataFrame:
    """Resolved lines of ``patch``, one copy per former region routed to it."""
    lines = resolved_patch(inputs, patch).select("CD_REF", *values, F.lit(value).alias("_source"))
    routed = routing(inputs).select("REGION", F.col(column).alias("_source"))
    return lines.join(routed, "_source").select("REGION", "CD_REF", *values)


def lrr_aura_patch_rows(inputs: Inputs) -> DataFrame:
    """Every line of the newer AURA red list, for each AURA former region."""
    return _patch_rows(inputs, "redlist_patch_aura", "lrr_source", "aura_override", ["LRR", "LRR_det"])


def lrr_fauna_aura(inputs: Inputs) -> DataFrame:
    """AURA former regions: registry red-list facts outside the override scope plus the newer list."""
    registry = _single(
        inputs, config.ANIMALIA, [config.LRR], lrr_aura_registry_condition(), "LRR", lrr_parts()
    )
    return union_by_name([registry, lrr_aura_patch_rows(inputs)])


def lrr_birds_aura(inputs: Inputs) -> DataFrame:
    """The AURA bird patch, per AURA former region (not PACA), names resolved."""
    return _patch_rows(inputs, "bird_patch_aura", "bird_source", "aura_patch", BIRD_PATCH_VALUES)


def lrr_birds_paca(inputs: Inputs) -> DataFrame:
    """The PACA bird patch for the PACA former region, typed keys parsed and names resolved."""
    return _patch_rows(inputs, "bird_patch_paca", "bird_source", "paca_patch", BIRD_PATCH_VALUES)


def scoped_fauna_facts(inputs: Inputs) -> DataFrame:
    """Animal facts of all regional families, each paired once with every region it reaches."""
    return scoped_facts(inputs, [config.ANIMALIA], [config.LRR, config.PR, config.ZNIEFF])


def fauna_families() -> dict[str, Column]:
    """The column of the regional fauna table that each scoped animal fact feeds."""
    return {
        "PR": pr_condition(),
        "LRR": lrr_registry_condition() | lrr_aura_registry_condition(),
        "LRR_N": birds_registry_condition(),
        "ZNIEFF": znieff_condition(),
    }


def fauna_regional_statuses(inputs: Inputs) -> DataFrame:
    """Regional fauna table: protection, red lists by season and determinance, patches applied.

    One pass over the status lines folds, per (REGION, CD_REF), the families that have one row per key.
    Lines of the newer red list go through the same fold as arrays. A taxon then has a row for each pair of a red-list
    line (its registry facts, and every line of the newer list) and a bird line.
    """
    red_lines = lrr_aura_patch_rows(inputs).select(*KEYS, F.struct("LRR", "LRR_det").alias("_red_line"))
    bird_lines = union_by_name([lrr_birds_aura(inputs), lrr_birds_paca(inputs)])
    at_start = F.lit(0).cast("long").alias("ord")
    facts = union_by_name([
        scoped_fauna_facts(inputs),
        red_lines.select("*", at_start),
        bird_lines.select(*KEYS, at_start, F.lit(True).alias("_has_birds")),
    ])
    # The last family has no column: it gives taxa that only a bird line names a row.
    families = {**fauna_families(), "_birds": F.col("_has_birds")}
    parts = pr_parts(" , ") + lrr_parts() + bird_registry_parts() + znieff_parts()
    folded = fold_ordered(facts, KEYS, "ord", families, parts, lists={"_red_list": F.col("_red_line")})

    registry = F.when(F.col("LRR").isNotNull(), F.array(F.struct("LRR", "LRR_det"))).otherwise(F.expr("array()"))
    rest = [c for c in folded.columns if c not in ("LRR", "LRR_det", "_red_list")]
    rows = folded.select(*rest, F.posexplode_outer(F.concat(registry, "_red_list")).alias("_line", "_one")).select(*rest, "_line", "_one.*")
    return blank_to_null(_with_bird_lines(_with_blank_seasons(rows), bird_lines).select(*config.FAUNA_REGION_COLUMNS))


def fauna_regional_values(inputs: Inputs) -> DataFrame:
    """Rows with the keys of the regional fauna table and, for each key, the same values in each column.

    The table pairs the red-list and bird lines of a taxon. What only asks which values a column holds needs no
    pairs: here the registry facts of a taxon and each of its patch lines are rows of their own, so rows grow as the lines do.
    """
    parts = pr_parts(" , ") + lrr_parts() + bird_registry_parts() + znieff_parts()
    registry = fold_ordered(scoped_fauna_facts(inputs), KEYS, "ord", fauna_families(), parts)
    rows = union_by_name([_with_blank_seasons(registry), lrr_aura_patch_rows(inputs), lrr_birds_aura(inputs), lrr_birds_paca(inputs)])
    return blank_to_null(rows.select(*config.FAUNA_REGION_COLUMNS))


def _with_bird_lines(rows: DataFrame, bird_lines: DataFrame) -> DataFrame:
    """Pair each of ``rows`` with every bird line of its key; without one it keeps its registry birds.

    Lines whose names the registry lacks all share the NULL taxon, where the pairs are many and each carries the
    taxon's remarks. So a key's rows are dealt over several tasks by ``_line``, and a merge join hands pairs on one row at a time.
    """
    shares = F.explode(F.sequence(F.lit(0), F.lit(PAIR_SHARES - 1)))
    lines = bird_lines.select(
        F.col("REGION").alias("_region"), F.col("CD_REF").alias("_ref"), F.struct(*BIRD_COLUMNS).alias("_bird"), shares.alias("_share"),
    )
    same_key = (F.col("REGION") == F.col("_region")) & F.col("CD_REF").eqNullSafe(F.col("_ref"))
    dealt = F.coalesce(F.col("_line"), F.lit(0)) % PAIR_SHARES
    paired = rows.join(lines.hint("merge"), same_key & (dealt == F.col("_share")), "left")
    # No region has birds from both its patch and the registry.
    has_line = F.col("_bird").isNotNull()
    return paired.withColumns({c: F.when(has_line, F.col(f"_bird.{c}")).otherwise(F.col(c)) for c in BIRD_COLUMNS})


def territory_lines(inputs: Inputs) -> DataFrame:
    """Every territory line as (department, former region, current region), computed once."""
    return inputs.dimension("territory_lines", lambda i: i.territories.select("dep", "anc_reg", "reg"))


def department_facts_with_regions(inputs: Inputs) -> DataFrame:
    """Departmental plant protections, each paired with every territory line of its department."""
    facts = inputs.statuses.where(is_value("REGNE", config.PLANTAE) & _type(config.PD))
    return attach_departments(facts, territory_lines(inputs)).select("ord", "CD_REF", "LB_ADM_TR", "anc_reg", "reg")


def flora_department_fragments(inputs: Inputs) -> DataFrame:
    """One labelled fragment of protection codes per former region, department and plant taxon."""
    facts = inputs.statuses.where(is_value("REGNE", config.PLANTAE) & _type(config.PD))
    paired = attach_departments(facts, territory_lines(inputs)).where(F.col("anc_reg").isNotNull())
    paired = paired.select(F.col("anc_reg").alias("REGION"), F.col("LB_ADM_TR").alias("dep"), "CD_REF", "ord",
                           "CODE_STATUT", "RQ_STATUT")
    folded = fold_ordered(
        paired,
        ["REGION", "dep", "CD_REF"],
        "ord",
        {"PD": None},
        [codes("codes", "PD", F.col("CODE_STATUT"), " , "), remarks("fragment_det", "PD", F.col("RQ_STATUT"))],
    )
    return folded.select(
        "REGION", "dep", "CD_REF", label_value(F.col("dep"), F.col("codes")).alias("fragment"), "fragment_det"
    )


def pd_flora_by_region(inputs: Inputs) -> DataFrame:
    """Departmental protections rolled up per former region, fragments in department-name order."""
    fragments = flora_department_fragments(inputs)
    return fold_ordered(
        fragments,
        KEYS,
        "dep",
        {"PD": None},
        [
            Part("PD", "PD", F.col("fragment"), ", ", None),
            remarks("PD_det", "PD", F.col("fragment_det")),
        ],
    )


def flora_reach(inputs: Inputs) -> DataFrame:
    """Labels under which plant facts reach a region: departments for departmental protections, the bridge for others."""
    by_scope = bridge(inputs).select("label", "REGION", "via_region", F.lit(False).alias("departmental"))
    lines = territory_lines(inputs).where(F.col("anc_reg").isNotNull())
    by_department = lines.select(F.col("dep").alias("label"), F.col("anc_reg").alias("REGION"), F.lit(False).alias("via_region"), F.lit(True).alias("departmental"))
    return by_scope.unionByName(by_department)


def scoped_flora_facts(inputs: Inputs, reach: DataFrame) -> DataFrame:
    """Plant facts of all regional families, paired with every region that ``reach`` gives their label.

    ``dep`` is the department of departmental protections, else NULL.
    """
    types = [config.LRR, config.PR, config.ZNIEFF, config.PD]
    facts = local_statuses(inputs.statuses.where(is_value("REGNE", config.PLANTAE)), types)
    same_kind = reach["departmental"] == (facts["LB_TYPE_STATUT"] == config.PD)
    scoped = facts.join(reach, (facts["LB_ADM_TR"] == reach["label"]) & same_kind)
    return scoped.withColumn("dep", F.when(F.col("departmental"), F.col("label")))


def flora_families() -> dict[str, Column]:
    """The column of the regional flora table that each scoped plant fact feeds."""
    return {
        "PR": pr_condition(),
        "LRR": _type(config.LRR) & _via_region(),
        "ZNIEFF": znieff_condition(),
        "PD": _type(config.PD),
    }


def flora_regional_statuses(inputs: Inputs) -> DataFrame:
    """Regional flora table: protection, red list, departmental protections and determinance.

    One pass over the status lines: facts are folded per region, taxon and, for departmental protections,
    department; the few rows of each taxon are then joined, departments in name order.
    """
    scoped = scoped_flora_facts(inputs, inputs.dimension("flora_reach", flora_reach))
    parts = pr_parts(", ") + lrr_parts() + znieff_parts() + [
        codes("PD", "PD", F.col("CODE_STATUT"), " , "), remarks("PD_det", "PD", F.col("RQ_STATUT")),
    ]
    folded = fold_ordered(scoped, [*KEYS, "dep"], "ord", flora_families(), parts)
    departments = F.array_sort(F.collect_list(F.when(F.col("dep").isNotNull(), F.struct("dep", "PD", "PD_det"))))
    # All other families lie in the one row without a department.
    others = [c for c in config.FLORA_REGION_COLUMNS if c not in (*KEYS, "PD", "PD_det")]
    merged = folded.groupBy(*KEYS).agg(*[F.max(c).alias(c) for c in others], departments.alias("deps"))
    fragments = F.transform("deps", lambda one: label_value(one["dep"], one["PD"]))
    notes = F.filter(F.transform("deps", lambda one: one["PD_det"]), lambda text: text != "")
    merged = merged.withColumns({"PD": F.array_join(fragments, ", "), "PD_det": F.array_join(notes, ", ")})
    return blank_to_null(merged.select(*config.FLORA_REGION_COLUMNS))
