"""Tiny release folders built from rows written in the tests.

All names, codes and remarks below are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from statusfold.sources.tables import SCHEMAS


def taxon(cd_nom, cd_ref=None, regne="Animalia", classe="Insecta", ordre="Odonata", rang="ES", fr="P",
          habitat=3, lb_nom=None, nom_vern=None, group2="Insectes", ord_=None):
    """One registry row as a dict; the accepted id defaults to the name's own id."""
    return {
        "CD_NOM": cd_nom, "ord": ord_ if ord_ is not None else cd_nom, "CD_SUP": None,
        "CD_REF": cd_nom if cd_ref is None else cd_ref, "REGNE": regne, "CLASSE": classe,
        "ORDRE": ordre, "FAMILLE": "Fam", "GROUP2_INPN": group2, "RANG": rang, "FR": fr,
        "HABITAT": habitat, "LB_NOM": lb_nom or f"Name {cd_nom}", "LB_AUTEUR": "Auth",
        "NOM_COMPLET": f"Name {cd_nom} Auth", "NOM_VERN": nom_vern,
    }


def status(ord_, cd_ref, type_label, territory, code, remark=None, regne="Animalia", classe="Insecta",
           group2="Insectes"):
    """One status line as a dict."""
    return {
        "ord": ord_, "CD_NOM": cd_ref, "CD_REF": cd_ref, "REGNE": regne, "CLASSE": classe,
        "GROUP2_INPN": group2, "LB_NOM": "n", "CD_TYPE_STATUT": "T", "LB_TYPE_STATUT": type_label,
        "CODE_STATUT": code, "LABEL_STATUT": "l", "RQ_STATUT": remark, "LB_ADM_TR": territory,
        "NIVEAU_ADMIN": "x", "CD_DOC": 1, "FULL_CITATION": "c",
    }


def territory(ord_, dep, anc_reg, reg):
    return {"ord": ord_, "code_dep": f"{ord_:02d}", "dep": dep, "anc_reg": anc_reg, "reg": reg}


def release_folder(spark: SparkSession, root: str, **tables) -> str:
    """Write each table (a list of dicts, missing tables empty) as Parquet under ``root``."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root


# A small hierarchy: Auvergne and Rhône-Alpes form Auvergne-Rhône-Alpes; PACA keeps its name;
# Bretagne keeps its name; Alsace and Lorraine form Grand Est. All department names are made up.
TERRITORIES = [
    territory(1, "Dep-A1", "Auvergne", "Auvergne-Rhône-Alpes"),
    territory(2, "Dep-R1", "Rhône-Alpes", "Auvergne-Rhône-Alpes"),
    territory(3, "Dep-P1", "Provence-Alpes-Côte-d'Azur", "Provence-Alpes-Côte-d'Azur"),
    territory(4, "Dep-B1", "Bretagne", "Bretagne"),
    territory(5, "Dep-B2", "Bretagne", "Bretagne"),
    territory(6, "Dep-L1", "Alsace", "Grand Est"),
    territory(7, "Dep-L2", "Lorraine", "Grand Est"),
    territory(8, "Dep-L2", "Lorraine", "Grand Est"),
]
