"""Supplementary species lists (wetland indicators, invasive species) as columns of the checklists.

The lists cite names, each for one territory. A line counts for the accepted taxon of its name.
Repeated lines are dropped before they are joined, so a taxon collects at most one
piece per territory and status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statusfold import config
from statusfold.functions.text import label_value
from statusfold.operators.filters import is_in
from statusfold.operators.joins import resolve_names
from statusfold.plans.checklists import flora_checklist_taxa, grouped_fauna_taxa
from statusfold.sources.tables import Inputs

WETLAND_INDICATORS = ("ZH", "ZHP")
WETLAND_FLAG = "Oui"


def listed_taxa(taxa: DataFrame) -> DataFrame:
    """dataset and CD_REF of every taxon that the fauna or flora checklist lists."""
    fauna = grouped_fauna_taxa(taxa).select(F.lit("fauna").alias("dataset"), "CD_REF")
    return fauna.unionByName(flora_checklist_taxa(taxa).select(F.lit("flora").alias("dataset"), "CD_REF")).distinct()


def placed_lines(inputs: Inputs, lines: DataFrame) -> DataFrame:
    """Lines for a national or a known local territory: ord, CD_REF, STATUT, LB_ADM_TR, national."""
    places = inputs.territories.select(F.explode(F.array("dep", "anc_reg", "reg")).alias("_place")).distinct()
    national = F.coalesce(is_in("LB_ADM_TR", config.NATIONAL_TERRITORIES), F.lit(False))
    placed = lines.join(places, F.col("LB_ADM_TR") == F.col("_place"), "left").withColumn("national", national)
    placed = placed.where(F.col("national") | F.col("_place").isNotNull())
    names = inputs.taxa.select(F.col("CD_NOM").alias("_name"), "CD_REF")
    resolved = resolve_names(placed, names).where(F.col("CD_REF").isNotNull())
    return resolved.select("ord", "CD_REF", "STATUT", "LB_ADM_TR", "national")


def joined_pieces(lines: DataFrame, columns: dict[str, tuple[Column, Column]]) -> DataFrame:
    """One row per CD_REF; each column joins its distinct pieces in order of their lowest ``ord``.

    ``columns`` maps a name to (which lines count, the piece of a line); NULL when none counts.
    """
    pieces = F.array(*[
        F.struct(F.lit(name).alias("column"), F.when(condition, piece).alias("piece"))
        for name, (condition, piece) in columns.items()
    ])
    single = lines.select("CD_REF", "ord", F.inline(pieces)).where(F.col("piece").isNotNull())
    single = single.groupBy("CD_REF", "column", "piece").agg(F.min("ord").alias("ord"))

    def joined(name: str) -> Column:
        found = F.array_sort(F.collect_list(F.when(F.col("column") == name, F.struct("ord", "piece"))))
        return F.when(F.size(found) > 0, F.array_join(F.transform(found, lambda x: x["piece"]), ", ")).alias(name)

    return single.groupBy("CD_REF").agg(*[joined(name) for name in columns])


def wetland_species_flags(inputs: Inputs) -> DataFrame:
    """Each checklist taxon with ``ZH`` (``Oui`` for wetland indicators, else NULL) and its territories."""
    lines = placed_lines(inputs, inputs.table("wetland_species").where(is_in("STATUT", WETLAND_INDICATORS)))
    found = joined_pieces(lines, {"ZH_det": (F.lit(True), label_value(F.col("LB_ADM_TR"), F.col("STATUT")))})
    flag = F.when(F.col("ZH_det").isNotNull(), WETLAND_FLAG).alias("ZH")
    return listed_taxa(inputs.taxa).join(found, "CD_REF", "left").select("dataset", "CD_REF", flag, "ZH_det")


def invasive_species_flags(inputs: Inputs) -> DataFrame:
    """Each checklist taxon with its national invasive statuses (``EEE``) and its local ones (``EEE_det``)."""
    lines = placed_lines(inputs, inputs.table("invasive_species").where(F.col("STATUT") != ""))
    found = joined_pieces(lines, {
        "EEE": (F.col("national"), F.col("STATUT")),
        "EEE_det": (~F.col("national"), label_value(F.col("LB_ADM_TR"), F.col("STATUT"))),
    })
    return listed_taxa(inputs.taxa).join(found, "CD_REF", "left").select("dataset", "CD_REF", "EEE", "EEE_det")
