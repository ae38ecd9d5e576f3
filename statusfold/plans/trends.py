"""Red List Index: whether species move towards or away from extinction between two releases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statusfold import config
from statusfold.operators.filters import is_in
from statusfold.sources.tables import Inputs

# Weight of each red-list category in the index; lost species weigh most.
WEIGHTS = {"LC": 0, "NT": 1, "VU": 2, "EN": 3, "CR": 4, "RE": 5, "EW": 5, "EX": 5}
LOST = max(WEIGHTS.values())

LIST = ("LB_TYPE_STATUT", "LB_ADM_TR")


def _weighed(statuses: DataFrame, name: str) -> DataFrame:
    """Red-list lines with a weighed category: list, CD_REF and the weight as ``name``."""
    weights = F.create_map(*[F.lit(item) for pair in WEIGHTS.items() for item in pair])
    lines = statuses.where(is_in("LB_TYPE_STATUT", (config.LRN, config.LRR)) & is_in("CODE_STATUT", list(WEIGHTS)))
    return lines.select(*LIST, "CD_REF", weights[F.col("CODE_STATUT")].alias(name))


def _index(weight: str) -> Column:
    return F.lit(1) - F.sum(weight) / (LOST * F.count("*"))


def red_list_index(new: Inputs, old: Inputs) -> DataFrame:
    """Per red list and vernacular group: taxa compared, how many got worse or better, and both indices.

    1 means that every species is of least concern, 0 that all are lost. Taxa of both releases are
    named by the new registry, so a renamed taxon is compared with itself. Species already lost in the old
    release, and those without a weighed category in either release, are not compared.
    """
    lines = _weighed(new.statuses, "new").unionByName(_weighed(old.statuses, "old"), allowMissingColumns=True)
    heaviest = [F.max("new").alias("new"), F.max("old").alias("old")]
    # Lines shrink to one row per list and cited taxon before they meet the registry.
    cited = lines.groupBy(*LIST, "CD_REF").agg(*heaviest)
    names = new.taxa.select(F.col("CD_NOM").alias("CD_REF"), F.col("CD_REF").alias("taxon")).where("taxon IS NOT NULL")
    compared = cited.join(names, "CD_REF").groupBy(*LIST, "taxon").agg(*heaviest).where(F.col("new").isNotNull() & (F.col("old") < LOST))
    groups = new.taxa.select(F.col("CD_NOM").alias("taxon"), "GROUP2_INPN")
    return compared.join(groups, "taxon", "left").groupBy(*LIST, "GROUP2_INPN").agg(
        F.count("*").alias("taxa"),
        F.count_if(F.col("new") > F.col("old")).alias("worsened"),
        F.count_if(F.col("new") < F.col("old")).alias("improved"),
        _index("old").alias("old_index"),
        _index("new").alias("new_index"),
    )
