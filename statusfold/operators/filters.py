"""Row predicates of the registries, written as plain Column expressions.

All comparisons are exact (case, accents and Unicode form matter) and a
NULL never matches a value. The predicates are plain SQL comparisons, so
they are NULL on missing data, which a filter drops; kept plain, Catalyst
pushes them into the Parquet scan (``PushedFilters``). Where a predicate is
negated, the NULL case is spelled out so that negation cannot keep or
lose NULL rows by accident.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statusfold import config


def is_value(col: str, value: str) -> Column:
    """``col = value`` (NULL when ``col`` is NULL, so a filter drops the row)."""
    return F.col(col) == F.lit(value)


def is_other_value(col: str, value: str) -> Column:
    """``col <> value``; a NULL ``col`` is dropped by a filter too."""
    return F.col(col) != F.lit(value)


def is_in(col: str, values: Sequence[str]) -> Column:
    """``col IN values`` (NULL when ``col`` is NULL)."""
    return F.col(col).isin(list(values))


def accepted(col_nom: str = "CD_NOM", col_ref: str = "CD_REF") -> Column:
    """The name is accepted: its accepted id is its own id (a NULL id is not accepted)."""
    return F.col(col_ref) == F.col(col_nom)


def accepted_names(taxa: DataFrame) -> DataFrame:
    """Registry rows whose accepted id is their own id; synonyms are dropped."""
    return taxa.where(accepted())


def checklist_taxa(taxa: DataFrame, kingdom: str, ranks: Sequence[str]) -> DataFrame:
    """Accepted taxa of ``kingdom`` with a rank in ``ranks``, present in mainland France."""
    return filter_presence(filter_rank(accepted_names(filter_kingdom(taxa, kingdom)), ranks))


def outside_override_scope() -> Column:
    """Regional red-list facts the newer AURA list leaves to the registry.

    The newer list re-assesses birds, mammals, amphibians and reptiles: a
    NULL class stays in the registry's care, a NULL vernacular group does not.
    """
    superseded_class = F.coalesce(is_in("CLASSE", config.AURA_OVERRIDE_CLASSES), F.lit(False))
    kept_group = F.coalesce(is_other_value("GROUP2_INPN", config.AURA_OVERRIDE_GROUP), F.lit(False))
    return ~superseded_class & kept_group


def filter_kingdom(df: DataFrame, kingdom: str) -> DataFrame:
    """Rows of one kingdom (``Animalia`` or ``Plantae``), in the registry or the status table."""
    return df.where(is_value("REGNE", kingdom))


def filter_rank(taxa: DataFrame, ranks: Sequence[str]) -> DataFrame:
    """Taxa whose rank code is one of ``ranks``."""
    return taxa.where(is_in("RANG", ranks))


def filter_presence(taxa: DataFrame, codes: Sequence[str] = config.MAINLAND_PRESENCE) -> DataFrame:
    """Taxa present in mainland France: presence code in ``codes``."""
    return taxa.where(is_in("FR", codes))


def national_statuses(facts: DataFrame, types: Sequence[str], territories: Sequence[str] | None = None) -> DataFrame:
    """Status lines of the national ``types``; with ``territories``, only lines labelled with one of them."""
    cond = is_in("LB_TYPE_STATUT", types)
    if territories is not None:
        cond = cond & is_in("LB_ADM_TR", territories)
    return facts.where(cond)


def local_statuses(facts: DataFrame, types: Sequence[str]) -> DataFrame:
    """Regional, departmental or determinance lines, to be scoped to regions afterwards."""
    return facts.where(is_in("LB_TYPE_STATUT", types))


def exclude_value(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose ``col`` differs from ``value``; NULL rows are dropped too."""
    return df.where(is_other_value(col, value))


def exclude_superseded(facts: DataFrame) -> DataFrame:
    """Regional red-list facts the newer AURA list does not re-assess (see :func:`outside_override_scope`)."""
    return facts.where(outside_override_scope())


def drop_ungrouped(df: DataFrame, group: str = "Groupe") -> DataFrame:
    """Rows the group classifier gave a group."""
    return df.where(F.col(group).isNotNull())


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The published columns, in their published order."""
    return df.select(*columns)


def add_constants(df: DataFrame, values: dict[str, str | None]) -> DataFrame:
    """Add constant text columns (a NULL value gives a NULL text column)."""
    return df.withColumns({name: F.lit(v).cast("string") for name, v in values.items()})
