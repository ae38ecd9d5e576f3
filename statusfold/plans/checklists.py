"""National checklists: accepted taxa of mainland France with their national statuses.

Fauna: species down to forms, each given a display group by ordered rules;
taxa without a group are left out. Flora: the same ranks plus genera and
families, no grouping. Each taxon is matched on ``CD_REF`` to the folded
families (one aggregation for all families of a checklist), then every
``''`` in a text column becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statusfold import config
from statusfold.functions.text import blank_to_null
from statusfold.operators.filters import checklist_taxa, drop_ungrouped, project_columns
from statusfold.operators.ordering import SortKey, with_position
from statusfold.plans.national import (
    fold_bird_lists,
    fold_families,
    national_fauna_facts,
    national_flora_facts,
)
from statusfold.sources.tables import Inputs

TAXON_COLUMNS = (
    "CD_REF", "LB_NOM", "NOM_COMPLET", "NOM_VERN", "CLASSE", "ORDRE", "FAMILLE", "GROUP2_INPN", "HABITAT",
)


def fauna_checklist_taxa(taxa: DataFrame) -> DataFrame:
    """Accepted animal species and infraspecific taxa present in mainland France."""
    return checklist_taxa(taxa, config.ANIMALIA, config.FAUNA_RANKS).select(*TAXON_COLUMNS)


def flora_checklist_taxa(taxa: DataFrame) -> DataFrame:
    """Accepted plant taxa of mainland France, species down to forms plus genera and families."""
    return checklist_taxa(taxa, config.PLANTAE, config.FLORA_RANKS).select(*TAXON_COLUMNS)


def attach_statuses(taxa: DataFrame, summaries: list[DataFrame]) -> DataFrame:
    """Left-join each per-taxon summary on CD_REF: every taxon stays, one row each.

    Summaries hold one row per CD_REF (their NULL-key row matches no taxon),
    and are already hash-partitioned on CD_REF by their fold.
    """
    out = taxa
    for summary in summaries:
        out = out.join(summary, "CD_REF", "left")
    return out


def fauna_group() -> Column:
    """Display group of an animal taxon: the first rule that holds, else NULL.

    Columns are expected with ``''`` already turned into NULL; a comparison
    with NULL does not hold, so the rule falls through.
    """
    expr = None
    for group, order_is, class_is, order_not, habitats, vern_group in config.FAUNA_GROUP_RULES:
        cond = F.lit(True)
        if order_is is not None:
            cond = cond & (F.col("ORDRE") == F.lit(order_is))
        if class_is is not None:
            cond = cond & (F.col("CLASSE") == F.lit(class_is))
        if order_not is not None:
            cond = cond & (F.col("ORDRE") != F.lit(order_not))
        if habitats is not None:
            cond = cond & F.col("HABITAT").isin(list(habitats))
        if vern_group is not None:
            cond = cond & (F.col("GROUP2_INPN") == F.lit(vern_group))
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr.otherwise(F.lit(None).cast("string"))


def fauna_group_classification(taxa: DataFrame) -> DataFrame:
    """CD_REF and display group of each fauna checklist taxon."""
    rows = blank_to_null(fauna_checklist_taxa(taxa))
    return rows.select("CD_REF", fauna_group().alias("Groupe"))


def fauna_rows_with_ord(inputs: Inputs) -> DataFrame:
    """Fauna checklist rows with the taxon's registry ``ord`` kept for ordering."""
    taxa = checklist_taxa(inputs.taxa, config.ANIMALIA, config.FAUNA_RANKS).select(
        "ord", *TAXON_COLUMNS
    )
    national = fold_families(
        national_fauna_facts(inputs.statuses),
        config.FAUNA_NATIONAL,
    )
    birds = fold_bird_lists(inputs.bird_redlists)
    cleaned = blank_to_null(attach_statuses(taxa, [national, birds]))
    grouped = drop_ungrouped(cleaned.withColumn("Groupe", fauna_group()))
    return project_columns(grouped, [*config.FAUNA_LIST_COLUMNS, "ord"])


def flora_rows_with_ord(inputs: Inputs) -> DataFrame:
    """Flora checklist rows with the taxon's registry ``ord`` kept for ordering."""
    taxa = checklist_taxa(inputs.taxa, config.PLANTAE, config.FLORA_RANKS).select("ord", *TAXON_COLUMNS)
    national = fold_families(
        national_flora_facts(inputs.statuses),
        config.FLORA_NATIONAL,
    )
    cleaned = blank_to_null(attach_statuses(taxa, [national]))
    return project_columns(cleaned, [*config.FLORA_LIST_COLUMNS, "ord"])


def fauna_checklist(inputs: Inputs) -> DataFrame:
    """National fauna checklist, one row per grouped accepted animal taxon."""
    return fauna_rows_with_ord(inputs).select(*config.FAUNA_LIST_COLUMNS)


def flora_checklist(inputs: Inputs) -> DataFrame:
    """National flora checklist, one row per accepted plant taxon."""
    return flora_rows_with_ord(inputs).select(*config.FLORA_LIST_COLUMNS)


def fauna_publication_order() -> list[SortKey]:
    """By group, then common name with unnamed taxa last, then registry order (code-point text)."""
    return [SortKey("Groupe", nulls_last=True), SortKey("NOM_VERN", nulls_last=True), SortKey("ord")]


def flora_publication_order() -> list[SortKey]:
    """By scientific name, unnamed last, then registry order."""
    return [SortKey("LB_NOM", nulls_last=True), SortKey("ord")]


def grouped_fauna_taxa(taxa: DataFrame) -> DataFrame:
    """The taxa of the fauna checklist with group and registry order; statuses take no part in either."""
    rows = checklist_taxa(taxa, config.ANIMALIA, config.FAUNA_RANKS).select("ord", *TAXON_COLUMNS)
    return drop_ungrouped(blank_to_null(rows).withColumn("Groupe", fauna_group()))


def fauna_checklist_order(inputs: Inputs) -> DataFrame:
    """CD_REF and publication position of each fauna checklist row."""
    rows = grouped_fauna_taxa(inputs.taxa).select("CD_REF", "Groupe", "NOM_VERN", "ord")
    return with_position(rows, fauna_publication_order()).select("CD_REF", "position")


def flora_checklist_order(inputs: Inputs) -> DataFrame:
    """CD_REF and publication position of each flora checklist row."""
    rows = checklist_taxa(inputs.taxa, config.PLANTAE, config.FLORA_RANKS).select("CD_REF", "LB_NOM", "ord")
    return with_position(blank_to_null(rows), flora_publication_order()).select("CD_REF", "position")


__all__ = [
    "fauna_checklist",
    "fauna_checklist_order",
    "fauna_checklist_taxa",
    "fauna_group",
    "fauna_group_classification",
    "flora_checklist",
    "flora_checklist_order",
    "flora_checklist_taxa",
    "grouped_fauna_taxa",
]
