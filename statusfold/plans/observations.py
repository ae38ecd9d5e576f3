"""Field observations with the statuses that apply where each taxon was seen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statusfold.operators.aggregates import distinct_values, union_by_name
from statusfold.operators.joins import resolve_names
from statusfold.plans import checklists, regional
from statusfold.sources.tables import Inputs

NATIONAL_COLUMNS = ("PN", "LRN", "LRN_N", "DH", "DO")
REGIONAL_COLUMNS = ("PR", "LRR", "LRR_N", "PD", "ZNIEFF")


def observation_status_report(inputs: Inputs, observations: DataFrame) -> DataFrame:
    """One row per department, former region and taxon seen, with sightings and statuses.

    ``observations`` holds one row per sighting: dep and CD_NOM, the name noted, synonyms included.
    Sightings of names without an accepted taxon and of unknown departments drop out; taxa without any status
    stay. Several values of one status are joined by `` | ``.
    """
    counted = observations.groupBy("dep", "CD_NOM").agg(F.count("*").alias("sightings"))
    names = inputs.taxa.select(F.col("CD_NOM").alias("_name"), "CD_REF")
    seen = resolve_names(counted, names).where(F.col("CD_REF").isNotNull())
    seen = seen.groupBy("dep", "CD_REF").agg(F.sum("sightings").alias("sightings"))
    regions = inputs.territories.select("dep", F.col("anc_reg").alias("REGION")).distinct()
    accepted = inputs.taxa.where("CD_NOM = CD_REF").select("CD_REF", "LB_NOM")

    national = union_by_name([checklists.fauna_checklist(inputs), checklists.flora_checklist(inputs)])
    national = national.groupBy("CD_REF").agg(*[distinct_values(F.col(c)).alias(c) for c in NATIONAL_COLUMNS])
    local = union_by_name([regional.fauna_regional_statuses(inputs), regional.flora_regional_statuses(inputs)])
    local = local.groupBy("REGION", "CD_REF").agg(*[distinct_values(F.col(c)).alias(c) for c in REGIONAL_COLUMNS])
    rows = seen.join(regions, "dep").join(accepted, "CD_REF", "left")
    rows = rows.join(national, "CD_REF", "left").join(local, ["REGION", "CD_REF"], "left")
    return rows.select("dep", "REGION", "CD_REF", "LB_NOM", "sightings", *NATIONAL_COLUMNS, *REGIONAL_COLUMNS)
