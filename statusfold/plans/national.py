"""National status families: one row per taxon with codes and remarks of each family.

The fauna checklist takes national protection, the national red list (birds
excluded, since they have seasonal lists), the Habitats and Birds Directives
and the three seasonal bird red lists. The flora checklist takes protection,
red list and Habitats Directive, from any territory. Every family is a
configuration of :func:`statusfold.operators.aggregates.fold_ordered`; the
families of one checklist are folded together in one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statusfold import config
from statusfold.config import Family
from statusfold.operators.aggregates import Part, codes, fold_ordered, remarks
from statusfold.operators.filters import (
    exclude_value,
    filter_kingdom,
    is_in,
    is_other_value,
    is_value,
    national_statuses,
)

FACT_COLUMNS = ("ord", "CD_REF", "LB_TYPE_STATUT", "LB_ADM_TR", "CODE_STATUT", "RQ_STATUT")


def national_fauna_facts(statuses: DataFrame) -> DataFrame:
    """Animal status lines of the four national families, in mainland France or France."""
    return national_statuses(
        filter_kingdom(statuses, config.ANIMALIA),
        [f.status_type for f in config.FAUNA_NATIONAL],
        config.NATIONAL_TERRITORIES,
    )


def national_flora_facts(statuses: DataFrame) -> DataFrame:
    """Plant status lines of the three national families, whatever the territory."""
    return national_statuses(filter_kingdom(statuses, config.PLANTAE), [f.status_type for f in config.FLORA_NATIONAL])


def family_condition(family: Family) -> Column:
    """Rows of ``family`` among national facts."""
    cond = is_value("LB_TYPE_STATUT", family.status_type)
    if family.exclude_birds:
        cond = cond & is_other_value("CLASSE", config.BIRD_CLASS)
    return cond


def family_parts(family: Family) -> list[Part]:
    """The code and remark columns of ``family``."""
    return [
        codes(family.code_col, family.code_col, F.col("CODE_STATUT"), family.code_sep, family.distinct_codes),
        remarks(family.det_col, family.code_col, F.col("RQ_STATUT"), family.det_sep),
    ]


def fold_families(facts: DataFrame, families: Sequence[Family]) -> DataFrame:
    """One row per CD_REF having a row of any family, with each family's two columns."""
    parts: list[Part] = []
    for family in families:
        parts += family_parts(family)
    return fold_ordered(
        facts,
        ["CD_REF"],
        "ord",
        {f.code_col: family_condition(f) for f in families},
        parts,
    )


def single_family(facts: DataFrame, family: Family) -> DataFrame:
    """One row per CD_REF among the rows of one family (NULL CD_REF is a row of its own)."""
    rows = facts.where(family_condition(family))
    return fold_ordered(
        rows, ["CD_REF"], "ord", {family.code_col: None}, family_parts(family),
    )


def bird_list_rows(bird_redlists: DataFrame) -> DataFrame:
    """Bird red-list lines other than population lines; a NULL rank is dropped too."""
    return exclude_value(bird_redlists, "RANG", config.POPULATION_RANK)


def bird_parts(prefix: str) -> list[Part]:
    # Category and criteria are both written as given: NULL as NA, '' as an empty item.
    return [
        codes(prefix, prefix, F.col("STATUT")),
        codes(f"{prefix}_det", prefix, F.col("CRITERES")),
    ]


def fold_bird_lists(
    bird_redlists: DataFrame,
    seasons: Sequence[tuple[str, str]] = config.BIRD_SEASONS,
) -> DataFrame:
    """One row per CD_REF with the status and criteria of each seasonal bird list."""
    rows = bird_list_rows(bird_redlists).where(is_in("season", [s for s, _ in seasons]))
    parts: list[Part] = []
    for _, prefix in seasons:
        parts += bird_parts(prefix)
    return fold_ordered(
        rows,
        ["CD_REF"],
        "ord",
        {prefix: is_value("season", season) for season, prefix in seasons},
        parts,
    )
