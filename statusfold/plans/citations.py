"""Bibliography of the published tables: the documents behind each taxon's statuses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statusfold import config
from statusfold.operators.aggregates import union_by_name
from statusfold.plans import regional
from statusfold.plans.national import family_condition, national_fauna_facts, national_flora_facts
from statusfold.plans.species_lists import listed_taxa
from statusfold.sources.tables import Inputs

CITED = ("dataset", "REGION", "CD_REF", "field", "CD_DOC")


def _cited_lines(facts: DataFrame, dataset: str, families: Mapping[str, Column], region: Column) -> DataFrame:
    """Lines per document and the column they feed; each line belongs to one family at most."""
    field = F.coalesce(*[F.when(condition, name) for name, condition in families.items()])
    rows = facts.select(F.lit(dataset).alias("dataset"), region.alias("REGION"), "CD_REF", field.alias("field"), "CD_DOC")
    return rows.where(F.col("field").isNotNull()).groupBy(*CITED).agg(F.count("*").alias("lines"))


def published_status_sources(inputs: Inputs) -> DataFrame:
    """One row per published taxon, region, status column and document, with the number of status lines.

    National statuses have a NULL region and cover the taxa of the checklists; regional ones cover every
    taxon, an unknown (NULL) one included. Patch lists and national bird lists name no document. A document is cited in
    the words of its first status line.
    """
    nowhere = F.lit(None).cast("string")
    national = union_by_name([
        _cited_lines(facts, dataset, {f.code_col: family_condition(f) for f in families}, nowhere)
        for dataset, facts, families in (
            ("fauna", national_fauna_facts(inputs.statuses), config.FAUNA_NATIONAL),
            ("flora", national_flora_facts(inputs.statuses), config.FLORA_NATIONAL),
        )
    ]).join(listed_taxa(inputs.taxa), ["dataset", "CD_REF"], "left_semi")
    # A department that the territory file repeats must not count its lines twice.
    flora_facts = regional.scoped_flora_facts(inputs, regional.flora_reach(inputs).distinct())
    local = union_by_name([
        _cited_lines(regional.scoped_fauna_facts(inputs), "fauna", regional.fauna_families(), F.col("REGION")),
        _cited_lines(flora_facts, "flora", regional.flora_families(), F.col("REGION")),
    ])
    citations = inputs.statuses.groupBy("CD_DOC").agg(F.min_by("FULL_CITATION", "ord").alias("FULL_CITATION"))
    return union_by_name([national, local]).join(citations, "CD_DOC", "left").select(*CITED, "FULL_CITATION", "lines")
