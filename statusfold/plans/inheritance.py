"""Legal protections that taxa take over from higher taxa.

Laws often protect a species or a genus without naming what lies below it. Values travel down the
registry's tree one level at a time, all taxa at once. A taxon with a value of its own keeps it
and passes that one on, so every other taxon is reached once, by the nearest value above it.
Pointers that run in a circle need no special care: a circle with a value stops at its holder,
and one without any is never entered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statusfold import config
from statusfold.operators.aggregates import union_by_name
from statusfold.operators.joins import lookup_unique
from statusfold.plans.national import fold_families, national_fauna_facts, national_flora_facts
from statusfold.plans.species_lists import listed_taxa
from statusfold.session import checkpointed
from statusfold.sources.tables import Inputs

PROTECTIONS = ("PN", "DH", "DO")


def own_protections(inputs: Inputs) -> DataFrame:
    """dataset, field, CD_REF and value of every taxon that a protection names itself."""
    out = []
    for dataset, facts, families in (
        ("fauna", national_fauna_facts(inputs.statuses), config.FAUNA_NATIONAL),
        ("flora", national_flora_facts(inputs.statuses), config.FLORA_NATIONAL),
    ):
        families = [f for f in families if f.code_col in PROTECTIONS]
        fields = [f.code_col for f in families]
        rows = fold_families(facts, families).select("CD_REF", *fields).unpivot(["CD_REF"], fields, "field", "value")
        out.append(rows.where((F.col("value") != "") & F.col("CD_REF").isNotNull()).withColumn("dataset", F.lit(dataset)))
    return union_by_name(out)


def parent_links(taxa: DataFrame) -> DataFrame:
    """(child, parent) of every registry name whose higher taxon is known; a synonym there leads to its accepted taxon."""
    higher = taxa.select(F.col("CD_NOM").alias("_higher"), F.col("CD_REF").alias("parent")).where("parent IS NOT NULL")
    links = lookup_unique(taxa.select(F.col("CD_NOM").alias("child"), "CD_SUP"), "CD_SUP", higher, "_higher", how="inner")
    return links.select("child", "parent")


def inherited_protections(inputs: Inputs) -> DataFrame:
    """Each checklist taxon and protection field with its own value, or that of the nearest higher taxon.

    ``source_ref`` is the taxon the value belongs to and ``steps`` how many levels above it lies (0: its own).
    """
    own = checkpointed(own_protections(inputs))
    # Only ids travel down; the texts, which can be long, are joined once at the end.
    reached = own.select("dataset", "field", "CD_REF", F.col("CD_REF").alias("source_ref"), F.lit(0).alias("steps"))
    held = reached.groupBy(F.col("CD_REF").alias("child")).agg(F.collect_set(F.struct("dataset", "field")).alias("held"))
    links = checkpointed(parent_links(inputs.taxa).join(held, "child", "left"))

    levels = []
    while not reached.isEmpty():
        levels.append(reached)
        below = reached.join(links, F.col("CD_REF") == F.col("parent"))
        has_own = F.coalesce(F.array_contains("held", F.struct("dataset", "field")), F.lit(False))
        reached = checkpointed(below.where(~has_own).select(
            "dataset", "field", F.col("child").alias("CD_REF"), "source_ref", (F.col("steps") + 1).alias("steps"),
        ))
    found = union_by_name(levels or [reached])
    listed = found.join(listed_taxa(inputs.taxa), ["dataset", "CD_REF"], "left_semi")
    values = own.withColumnRenamed("CD_REF", "source_ref")
    return listed.join(values, ["dataset", "field", "source_ref"]).select("dataset", "CD_REF", "field", "value", "source_ref", "steps")
