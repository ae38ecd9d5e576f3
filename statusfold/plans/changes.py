"""What a new registry release changes: accepted names, and the four published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statusfold.operators.aggregates import distinct_values, union_by_name
from statusfold.plans import checklists, regional
from statusfold.sources.tables import Inputs

#: Published tables: (dataset, layer, the plan that gives each key's values).
PUBLISHED = (
    ("fauna", "Liste", checklists.fauna_checklist),
    ("fauna", "Region", regional.fauna_regional_values),
    ("flora", "Liste", checklists.flora_checklist),
    ("flora", "Region", regional.flora_regional_statuses),
)


def registry_name_changes(taxa: DataFrame, previous: DataFrame) -> DataFrame:
    """One row per name whose standing changed between two releases of the registry.

    ``change`` is new, withdrawn, merged (no longer accepted), restored (accepted again) or
    moved (a synonym of another taxon than before, or of none).
    """
    new = taxa.select("CD_NOM", F.col("LB_NOM").alias("new_name"), F.col("CD_REF").alias("new_ref"), F.lit(True).alias("is_new"))
    old = previous.select("CD_NOM", F.col("LB_NOM").alias("old_name"), F.col("CD_REF").alias("old_ref"), F.lit(True).alias("is_old"))
    is_accepted = F.coalesce(F.col("new_ref") == F.col("CD_NOM"), F.lit(False))
    was_accepted = F.coalesce(F.col("old_ref") == F.col("CD_NOM"), F.lit(False))
    change = (
        F.when(F.col("is_old").isNull(), "new")
        .when(F.col("is_new").isNull(), "withdrawn")
        .when(was_accepted & ~is_accepted, "merged")
        .when(is_accepted & ~was_accepted, "restored")
        .when(~F.col("old_ref").eqNullSafe(F.col("new_ref")), "moved")
    )
    name = F.when(F.col("is_new"), F.col("new_name")).otherwise(F.col("old_name"))
    rows = new.join(old, "CD_NOM", "full").select("CD_NOM", name.alias("LB_NOM"), "old_ref", "new_ref", change.alias("change"))
    return rows.where(F.col("change").isNotNull())


def table_changes(new: DataFrame, old: DataFrame, keys: list[str]) -> DataFrame:
    """Keys added and removed, and each changed value: ``keys``, change, field, old_value, new_value.

    NULL keys match each other. Several rows of one key count as one whose values are the distinct
    ones, so repeated rows and row order change nothing.
    """
    fields = [name for name in new.columns if name not in keys]
    both = new.withColumn("_new", F.lit(True)).unionByName(old.withColumn("_new", F.lit(False)))
    sides = both.groupBy(*keys).agg(
        F.max("_new").alias("_in_new"), F.min("_new").alias("_only_new"),
        *[distinct_values(F.when(~F.col("_new"), F.col(name))).alias(f"old_{name}") for name in fields],
        *[distinct_values(F.when(F.col("_new"), F.col(name))).alias(f"new_{name}") for name in fields],
    )

    def entry(change: str, field: str | None, before, after):
        return F.struct(
            F.lit(change).alias("change"), F.lit(field).cast("string").alias("field"),
            before.cast("string").alias("old_value"), after.cast("string").alias("new_value"),
        )

    changed = F.array_compact(F.array(*[
        F.when(
            ~F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}")),
            entry("changed", name, F.col(f"old_{name}"), F.col(f"new_{name}")),
        )
        for name in fields
    ]))
    none = F.lit(None)
    entries = (
        F.when(F.col("_only_new"), F.array(entry("added", None, none, none)))
        .when(~F.col("_in_new"), F.array(entry("removed", None, none, none)))
        .otherwise(changed)
    )
    return sides.select(*keys, F.inline(entries))


def checklist_release_diff(new: Inputs, old: Inputs) -> DataFrame:
    """Every difference between the four published tables of two releases."""
    reports = []
    for dataset, layer, build in PUBLISHED:
        keys = ["REGION", "CD_REF"] if layer == "Region" else ["CD_REF"]
        report = table_changes(build(new), build(old), keys)
        region = F.col("REGION") if layer == "Region" else F.lit(None).cast("string").alias("REGION")
        reports.append(report.select(
            F.lit(dataset).alias("dataset"), F.lit(layer).alias("layer"), region, "CD_REF", "change", "field", "old_value", "new_value",
        ))
    return union_by_name(reports)
