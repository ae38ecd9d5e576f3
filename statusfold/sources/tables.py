"""Typed schemas of the input tables and a reader for their Parquet form.

A release folder holds one Parquet dataset per table, named after the table
(``taxa.parquet``, ``statuses.parquet`` ...). Readers select columns by name so
the scan only reads what a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _I = T.LongType(), T.StringType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# Column names and types of each table, in their stored order.
SCHEMAS: dict[str, T.StructType] = {
    "taxa": _schema(
        ("CD_NOM", _L), ("ord", _L), ("CD_SUP", _L), ("CD_REF", _L), ("REGNE", _S),
        ("CLASSE", _S), ("ORDRE", _S), ("FAMILLE", _S), ("GROUP2_INPN", _S), ("RANG", _S),
        ("FR", _S), ("HABITAT", _I), ("LB_NOM", _S), ("LB_AUTEUR", _S), ("NOM_COMPLET", _S),
        ("NOM_VERN", _S),
    ),
    "statuses": _schema(
        ("ord", _L), ("CD_NOM", _L), ("CD_REF", _L), ("REGNE", _S), ("CLASSE", _S),
        ("GROUP2_INPN", _S), ("LB_NOM", _S), ("CD_TYPE_STATUT", _S), ("LB_TYPE_STATUT", _S),
        ("CODE_STATUT", _S), ("LABEL_STATUT", _S), ("RQ_STATUT", _S), ("LB_ADM_TR", _S),
        ("NIVEAU_ADMIN", _S), ("CD_DOC", _L), ("FULL_CITATION", _S),
    ),
    "territories": _schema(
        ("ord", _L), ("code_dep", _S), ("dep", _S), ("anc_reg", _S), ("reg", _S),
    ),
    "bird_redlists": _schema(
        ("ord", _L), ("season", _S), ("CD_REF", _L), ("LB_NOM", _S), ("RANG", _S),
        ("STATUT", _S), ("CRITERES", _S),
    ),
    "redlist_patch_aura": _schema(
        ("ord", _L), ("CD_NOM", _L), ("LB_NOM", _S), ("LRR", _S), ("LRR_det", _S),
    ),
    "bird_patch_aura": _schema(
        ("ord", _L), ("CD_NOM", _L), ("LB_NOM", _S), ("LRR_N", _S), ("LRR_N_det", _S),
        ("LRR_H", _S), ("LRR_H_det", _S), ("LRR_P", _S), ("LRR_P_det", _S),
    ),
    "bird_patch_paca": _schema(
        ("ord", _L), ("CD_NOM", _S), ("LB_NOM", _S), ("LRR_N", _S), ("LRR_N_det", _S),
        ("LRR_H", _S), ("LRR_H_det", _S), ("LRR_P", _S), ("LRR_P_det", _S),
    ),
    "previous_taxa": _schema(
        ("CD_NOM", _L), ("ord", _L), ("CD_REF", _L), ("REGNE", _S), ("CLASSE", _S), ("ORDRE", _S),
        ("FAMILLE", _S), ("GROUP2_INPN", _S), ("RANG", _S), ("FR", _S), ("HABITAT", _I), ("LB_NOM", _S),
        ("NOM_COMPLET", _S), ("NOM_VERN", _S),
    ),
    "previous_statuses": _schema(
        ("ord", _L), ("CD_REF", _L), ("REGNE", _S), ("CLASSE", _S), ("GROUP2_INPN", _S),
        ("LB_TYPE_STATUT", _S), ("CODE_STATUT", _S), ("RQ_STATUT", _S), ("LB_ADM_TR", _S),
    ),
    "wetland_species": _schema(("ord", _L), ("CD_NOM", _L), ("LB_NOM", _S), ("STATUT", _S), ("LB_ADM_TR", _S)),
    "invasive_species": _schema(("ord", _L), ("CD_NOM", _L), ("LB_NOM", _S), ("STATUT", _S), ("LB_ADM_TR", _S)),
}
# Where a release folder keeps the registry and the statuses of the release before.
PREVIOUS = {"taxa": "previous_taxa", "statuses": "previous_statuses"}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the release folder ``root`` with its declared column types."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    absent = [f.name for f in schema.fields if f.name not in df.columns]
    if absent:
        raise ValueError(f"table {name} under {root} lacks columns: {', '.join(absent)}")
    # Columns are taken by name and cast to the declared types (an int id file still reads as long).
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Inputs:
    """Lazily opened tables of one release folder, shared by the jobs of one run.

    ``stored_as`` names tables that are read in place of others, as :data:`PREVIOUS` does
    to run a job on the release before.
    """

    def __init__(self, spark: SparkSession, root: str, stored_as: dict[str, str] | None = None):
        self.spark = spark
        self.root = root
        self._stored_as = stored_as or {}
        self._frames: dict[str, DataFrame] = {}
        self._dims: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, self._stored_as.get(name, name))
        return self._frames[name]

    @property
    def taxa(self) -> DataFrame:
        return self.table("taxa")

    @property
    def statuses(self) -> DataFrame:
        return self.table("statuses")

    @property
    def territories(self) -> DataFrame:
        return self.table("territories")

    @property
    def bird_redlists(self) -> DataFrame:
        return self.table("bird_redlists")

    @property
    def redlist_patch_aura(self) -> DataFrame:
        return self.table("redlist_patch_aura")

    @property
    def bird_patch_aura(self) -> DataFrame:
        return self.table("bird_patch_aura")

    @property
    def bird_patch_paca(self) -> DataFrame:
        return self.table("bird_patch_paca")

    def dimension(self, name: str, build) -> DataFrame:
        """A derived table that several steps of one run share; Spark decides how to join it."""
        if name not in self._dims:
            self._dims[name] = build(self)
        return self._dims[name]
