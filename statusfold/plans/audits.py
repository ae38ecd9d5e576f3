"""Quality reports that go with each release: registry checks, unplaced facts, label spellings.

The checklists silently ignore what they cannot attach: a status line whose
taxon is not an accepted registry name, a territory label no region knows,
a type label spelled differently. These jobs list such lines so they can
be fixed upstream before the tables are published.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from statusfold import config
from statusfold.functions.text import blank_as_null, strip_space
from statusfold.operators.aggregates import codes, distinct_values, fold_ordered, remarks, union_by_name
from statusfold.operators.filters import accepted, is_in, is_value, outside_override_scope
from statusfold.operators.joins import lookup_unique
from statusfold.plans import checklists, regional
from statusfold.plans.national import bird_list_rows, national_fauna_facts
from statusfold.plans.patches import resolved_patch
from statusfold.sources.tables import Inputs


def validate_registry(taxa: DataFrame) -> DataFrame:
    """Registry names whose accepted-name pointer is missing, dangling or not accepted itself."""
    target = taxa.select(F.col("CD_NOM").alias("_target"), F.col("CD_REF").alias("_target_ref"))
    pointed = lookup_unique(taxa.select("CD_NOM", "CD_REF"), "CD_REF", target, "_target")
    problem = (
        F.when(F.col("CD_REF").isNull(), "no_accepted_id")
        .when(F.col("_target").isNull(), "unknown_accepted_id")
        .when(~F.coalesce(F.col("_target_ref") == F.col("_target"), F.lit(False)), "accepted_not_accepted")
    )
    return pointed.select("CD_NOM", "CD_REF", problem.alias("problem")).where(F.col("problem").isNotNull())


def reference_problems(statuses: DataFrame, taxa: DataFrame) -> DataFrame:
    """(``_reference``, ``_problem``) for each accepted id that status lines cite but that is no accepted taxon."""
    cited = statuses.select(F.col("CD_REF").alias("_reference")).where(F.col("_reference").isNotNull()).distinct()
    names = taxa.select(F.col("CD_NOM").alias("_name"), F.col("CD_REF").alias("_name_ref"))
    problem = F.when(F.col("_name").isNull(), "unknown_taxon").when(
        ~F.coalesce(F.col("_name_ref") == F.col("_name"), F.lit(False)), "not_accepted"
    )
    looked_up = cited.join(names, F.col("_reference") == F.col("_name"), "left")
    return looked_up.select("_reference", problem.alias("_problem")).where(F.col("_problem").isNotNull())


def status_problems(statuses: DataFrame, references: DataFrame) -> DataFrame:
    """Every status line with its first problem, or NULL when it attaches to an accepted taxon.

    ``references`` comes from :func:`reference_problems`. It holds failing ids only, so the long
    status lines meet a far smaller table than the registry.
    """
    joined = lookup_unique(statuses, "CD_REF", references, "_reference")
    problem = F.when(F.col("CD_REF").isNull(), "no_taxon").otherwise(F.col("_problem"))
    return joined.withColumn("problem", problem).drop("_reference", "_problem")


def validate_statuses(inputs: Inputs) -> DataFrame:
    """Status lines that cannot be attached to an accepted registry taxon, with the reason."""
    checked = status_problems(inputs.statuses, reference_problems(inputs.statuses, inputs.taxa))
    return checked.where(F.col("problem").isNotNull()).select("ord", "CD_NOM", "CD_REF", "problem")


LOCAL_TYPES = (config.LRR, config.PR, config.PD, config.ZNIEFF)


def unplaced_status_facts(inputs: Inputs) -> DataFrame:
    """Regional, departmental and determinance lines whose territory label reaches no region."""
    t = inputs.territories
    labels = (
        t.select(F.col("dep").alias("label"))
        .unionByName(t.select(F.col("anc_reg").alias("label")))
        .unionByName(t.select(F.col("reg").alias("label")))
        .distinct()
    )
    known = inputs.dimension("territory_labels", lambda i: labels)
    facts = inputs.statuses.where(
        is_in("LB_TYPE_STATUT", LOCAL_TYPES) & is_in("REGNE", (config.ANIMALIA, config.PLANTAE))
    )
    return facts.join(known, facts["LB_ADM_TR"] == known["label"], "left_anti").select(
        "ord", "LB_TYPE_STATUT", "LB_ADM_TR"
    )


def _folded_key(text: str) -> str:
    return unicodedata.normalize("NFC", text).lower()


_USED_BY_KEY = {_folded_key(label): label for label in config.USED_STATUS_TYPES}


@pandas_udf(T.StringType())
def _variant_of(labels: pd.Series) -> pd.Series:
    # One call per batch of distinct labels: NFC form, lower case, then a lookup.
    return labels.map(lambda s: None if s is None else _USED_BY_KEY.get(_folded_key(s)))


def status_label_audit(statuses: DataFrame) -> DataFrame:
    """Each (type code, type label) with its line count, whether the checklists use it, and
    which used label it misspells (same text once in NFC form and lower case)."""
    counted = statuses.groupBy("CD_TYPE_STATUT", "LB_TYPE_STATUT").agg(F.count(F.lit(1)).alias("rows"))
    used = F.coalesce(is_in("LB_TYPE_STATUT", config.USED_STATUS_TYPES), F.lit(False))
    return counted.select(
        "CD_TYPE_STATUT",
        "LB_TYPE_STATUT",
        "rows",
        used.alias("used"),
        F.when(~used, _variant_of(F.col("LB_TYPE_STATUT"))).alias("variant_of"),
    )


def status_summary_all_types(inputs: Inputs) -> DataFrame:
    """The whole status table folded per (taxon, type, territory) with ordered code and remark lists."""
    parts = [
        codes("codes", "all", F.col("CODE_STATUT")),
        codes("distinct_codes", "all", F.col("CODE_STATUT"), distinct=True),
        remarks("remarks", "all", F.col("RQ_STATUT")),
        remarks("distinct_remarks", "all", F.col("RQ_STATUT"), " ; ", distinct=True),
    ]
    return fold_ordered(
        inputs.statuses,
        ["CD_REF", "LB_TYPE_STATUT", "LB_ADM_TR"],
        "ord",
        {"all": None},
        parts,
        counts={"lines": "all"},
    )


def _checklist_keys(inputs: Inputs) -> DataFrame:
    fauna = checklists.fauna_checklist(inputs).select("CD_REF", F.lit("fauna").alias("checklist"))
    flora = checklists.flora_checklist(inputs).select("CD_REF", F.lit("flora").alias("checklist"))
    return fauna.unionByName(flora)


def checklist_synonym_index(inputs: Inputs) -> DataFrame:
    """Every registry name, synonyms included, whose accepted taxon is in a published checklist."""
    keys = _checklist_keys(inputs).withColumnRenamed("CD_REF", "_key")
    names = inputs.taxa.select("CD_NOM", "CD_REF", "LB_NOM")
    joined = lookup_unique(names, "CD_REF", keys, "_key", how="inner")
    return joined.select(
        "CD_NOM", "CD_REF", "LB_NOM", "checklist", accepted().alias("accepted")
    )


def regional_taxa_outside_checklist(inputs: Inputs) -> DataFrame:
    """Taxa with regional statuses that the same kingdom's national checklist lacks."""
    out = []
    for dataset, table, listed in (
        ("fauna", regional.fauna_regional_statuses(inputs), checklists.fauna_checklist(inputs)),
        ("flora", regional.flora_regional_statuses(inputs), checklists.flora_checklist(inputs)),
    ):
        pairs = table.select("REGION", "CD_REF").where(F.col("CD_REF").isNotNull()).distinct()
        missing = pairs.join(listed.select("CD_REF"), "CD_REF", "left_anti")
        out.append(missing.select(F.lit(dataset).alias("dataset"), "REGION", "CD_REF"))
    return union_by_name(out)


def taxa_without_national_status(inputs: Inputs) -> DataFrame:
    """Checklist taxa that no national status, directive or national bird list mentions."""
    fauna_cols = ["PN", "PN_det", "LRN", "LRN_det", "DH", "DH_det", "LRN_N", "LRN_N_det",
                  "LRN_H", "LRN_H_det", "LRN_P", "LRN_P_det", "DO", "DO_det"]
    flora_cols = ["PN", "PN_det", "LRN", "LRN_det", "DH", "DH_det"]
    out = []
    for dataset, table, cols in (
        ("fauna", checklists.fauna_checklist(inputs), fauna_cols),
        ("flora", checklists.flora_checklist(inputs), flora_cols),
    ):
        none = F.lit(True)
        for c in cols:
            none = none & F.col(c).isNull()
        out.append(table.where(none).select(F.lit(dataset).alias("dataset"), "CD_REF", "LB_NOM"))
    return union_by_name(out)


def regional_fact_scope(inputs: Inputs) -> DataFrame:
    """(REGION, ord) for each regional red-list or protection line and each region it reaches."""
    facts = regional.scoped_facts(
        inputs, (config.ANIMALIA, config.PLANTAE), (config.LRR, config.PR)
    )
    return facts.where(F.col("via_region")).select("REGION", "ord")


def znieff_fact_scope(inputs: Inputs) -> DataFrame:
    """(REGION, ord) for each determinance line and each region it reaches, departments included."""
    facts = regional.scoped_facts(inputs, (config.ANIMALIA, config.PLANTAE), (config.ZNIEFF,))
    return facts.select("REGION", "ord")


def aura_superseded_facts(inputs: Inputs) -> DataFrame:
    """Registry regional red-list lines of AURA former regions that the newer AURA list replaces."""
    facts = regional.scoped_facts(inputs, (config.ANIMALIA,), (config.LRR,))
    replaced = (
        F.col("via_region")
        & is_value("lrr_source", "aura_override")
        & ~outside_override_scope()
    )
    return facts.where(replaced).select("REGION", "ord", "CD_REF", "CLASSE", "GROUP2_INPN")


def patch_registry_comparison(inputs: Inputs) -> DataFrame:
    """Each patch list beside the registry statuses it replaces, taxon by taxon.

    Shows at a new release whether a patch is still needed: ``outcome`` is same, different,
    patch_only or registry_only. Codes are compared as sorted lists of distinct values.
    """
    code_columns = {"redlist_patch_aura": ["LRR"]} | dict.fromkeys(("bird_patch_aura", "bird_patch_paca"), ["LRR_N", "LRR_H", "LRR_P"])
    patched = [
        resolved_patch(inputs, patch).select(F.lit(patch).alias("patch"), "CD_REF", F.explode(F.array(*columns)).alias("code"))
        for patch, columns in code_columns.items()
    ]
    patched.append(bird_list_rows(inputs.bird_redlists).select(F.lit("bird_redlists").alias("patch"), "CD_REF", F.col("STATUT").alias("code")))

    # One pass over the regional red lists serves the three regional patches.
    local = regional.scoped_facts(inputs, (config.ANIMALIA,), (config.LRR,)).where(F.col("via_region"))
    is_bird = is_value("CLASSE", config.BIRD_CLASS)
    replaced_by = F.array_compact(F.array(
        F.when(is_value("lrr_source", "aura_override") & ~outside_override_scope(), "redlist_patch_aura"),
        F.when(is_value("bird_source", "aura_patch") & is_bird, "bird_patch_aura"),
        F.when(is_value("bird_source", "paca_patch") & is_bird, "bird_patch_paca"),
    ))
    national = national_fauna_facts(inputs.statuses).where(is_value("LB_TYPE_STATUT", config.LRN) & is_bird)
    replaced = [
        local.select(F.explode(replaced_by).alias("patch"), "CD_REF", F.col("CODE_STATUT").alias("code")),
        national.select(F.lit("bird_redlists").alias("patch"), "CD_REF", F.col("CODE_STATUT").alias("code")),
    ]

    rows = union_by_name(patched).withColumn("patched", F.lit(True)).unionByName(union_by_name(replaced).withColumn("patched", F.lit(False)))
    code = blank_as_null(strip_space(F.col("code")))
    sides = rows.where(F.col("CD_REF").isNotNull()).groupBy("patch", "CD_REF").agg(
        distinct_values(F.when(F.col("patched"), code), ", ").alias("patch_codes"),
        distinct_values(F.when(~F.col("patched"), code), ", ").alias("registry_codes"),
        F.max("patched").alias("in_patch"), F.min("patched").alias("only_in_patch"),
    )
    outcome = (
        F.when(F.col("only_in_patch"), "patch_only")
        .when(~F.col("in_patch"), "registry_only")
        .when(F.col("patch_codes").eqNullSafe(F.col("registry_codes")), "same")
        .otherwise("different")
    )
    return sides.select("patch", "CD_REF", "patch_codes", "registry_codes", outcome.alias("outcome"))


FAUNA_STATUS_CODES = ("PR", "LRR", "LRR_N", "LRR_H", "LRR_P", "ZNIEFF")
FLORA_STATUS_CODES = ("PR", "LRR", "PD", "ZNIEFF")


def regional_status_counts(inputs: Inputs) -> DataFrame:
    """Per dataset, former region and status column: rows holding a value and distinct taxa among them.

    A release check: a region whose counts collapse between releases points
    at a renamed territory label or a type label that changed spelling.
    """
    frames = []
    for dataset, table, columns in (
        ("fauna", regional.fauna_regional_statuses(inputs), FAUNA_STATUS_CODES),
        ("flora", regional.flora_regional_statuses(inputs), FLORA_STATUS_CODES),
    ):
        long = table.select("REGION", "CD_REF", *columns).unpivot(
            ["REGION", "CD_REF"], list(columns), "column", "value"
        )
        frames.append(long.where(F.col("value").isNotNull()).withColumn("dataset", F.lit(dataset)))
    return (
        union_by_name(frames)
        .groupBy("dataset", "REGION", "column")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("CD_REF").alias("taxa"))
    )
