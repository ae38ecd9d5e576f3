"""Every status column of the published tables against rows written by hand.

All taxa, statuses and lists below are made up.
"""

from __future__ import annotations

import pytest

from statusfold import config, jobs
from statusfold.operators.categories import category_levels
from statusfold.operators.filters import filter_presence, filter_rank, national_statuses
from tests.builders import TERRITORIES, release_folder, status, taxon

FRANCE, MAINLAND = "France", "France métropolitaine"
PLANT = {"regne": "Plantae", "classe": "Magnoliopsida", "group2": "Angiospermes"}
BIRD = {"classe": "Aves", "group2": "Oiseaux"}


def bird_line(ord_, season, cd_ref, rang, statut, criteres):
    return {"ord": ord_, "season": season, "CD_REF": cd_ref, "LB_NOM": "b", "RANG": rang, "STATUT": statut, "CRITERES": criteres}


def patch_bird(ord_, cd_nom, **values):
    return {"ord": ord_, "CD_NOM": cd_nom, "LB_NOM": "b"} | values


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    taxa = [
        taxon(1), taxon(2, classe="Aves", ordre="Passeriformes", group2="Oiseaux"), taxon(3, cd_ref=2, classe="Aves"),
        taxon(8, regne="Plantae", classe="Magnoliopsida", ordre="Rosales"),
    ]
    statuses = [
        # National families: order of ord, repeats, NULL codes, blank remarks, other territories.
        status(5, 1, config.PN, FRANCE, "P2", "later"), status(1, 1, config.PN, MAINLAND, "P1", "first"), status(2, 1, config.PN, "Guyane", "P9"),
        status(3, 1, config.LRN, FRANCE, "VU", ""), status(4, 1, config.LRN, FRANCE, None, None),
        status(6, 1, config.DH, FRANCE, "CDH4", "x"), status(7, 1, config.DH, FRANCE, "CDH2", "x"), status(8, 1, config.DH, MAINLAND, "CDH4"),
        status(9, 2, config.DO, FRANCE, "CDO1", "", **BIRD), status(10, 2, config.DO, FRANCE, "CDO1", "note", **BIRD),
        status(11, 2, config.LRN, FRANCE, "EN", "birds have lists of their own", **BIRD),
        status(20, 8, config.PN, "Guyane", "NV1", "any territory", **PLANT), status(21, 8, config.LRN, MAINLAND, "LC", **PLANT),
        status(22, 8, config.DH, FRANCE, "CDH5", "", **PLANT), status(23, 8, config.DO, FRANCE, "CDO9", **PLANT),
        # Regional families.
        status(30, 8, config.PR, "Bretagne", "R1", "a", **PLANT), status(31, 8, config.PR, "Bretagne", "R2", "b", **PLANT),
        status(32, 8, config.LRR, "Grand Est", "NT", "", **PLANT), status(33, 8, config.LRR, "Alsace", "VU", "c", **PLANT),
        status(34, 8, config.PD, "Dep-B1", "D1", "d", **PLANT), status(35, 8, config.ZNIEFF, "Dep-B2", None, "z", **PLANT),
        status(40, 2, config.LRR, "Auvergne-Rhône-Alpes", "CR", "replaced by the patch", **BIRD),
        status(41, 2, config.PR, "Auvergne", "R3", **BIRD), status(42, 2, config.LRR, config.PACA_REGION, "CR", "kept out too", **BIRD),
        status(43, 1, config.LRR, config.PACA_REGION, "NT"),
    ]
    birds = [
        bird_line(3, "N", 2, "ES", "NT", "b"), bird_line(1, "N", 2, "SSES", "VU", None), bird_line(2, "N", 2, "POP", "CR", "population"),
        bird_line(4, "N", 2, None, "EX", "no rank"), bird_line(5, "H", 2, "ES", "", ""), bird_line(6, "P", 2, "ES", None, "c"), bird_line(7, "N", None, "ES", "LC", "d"),
    ]
    return release_folder(
        spark, str(tmp_path_factory.mktemp("columns")), taxa=taxa, statuses=statuses, territories=TERRITORIES, bird_redlists=birds,
        bird_patch_aura=[
            patch_bird(1, 2, LRR_N="VU", LRR_N_det="n", LRR_H="LC"), patch_bird(2, 3, LRR_P="NA", LRR_P_det=""), patch_bird(3, None, LRR_N="DD"), patch_bird(4, None, LRR_N="DD"),
        ],
        bird_patch_paca=[patch_bird(1, " 2.0", LRR_N="EN"), patch_bird(2, "3", LRR_H="NT", LRR_H_det="h"), patch_bird(3, "inconnu", LRR_P="LC")],
    )


def rows_of(frame, *key):
    found = {}
    for row in frame.collect():
        filled = {name: value for name, value in row.asDict().items() if value is not None and name not in key}
        found.setdefault(tuple(row[name] for name in key), []).append(filled)
    return {one: sorted(rows, key=str) for one, rows in found.items()}


def test_national_columns_of_the_fauna_checklist(spark, folder):
    found = rows_of(jobs.fauna_checklist(spark, folder).drop("Groupe", "LB_NOM", "NOM_COMPLET", "NOM_VERN", "CLASSE", "ORDRE", "FAMILLE"), "CD_REF")
    assert found == {
        (1,): [{"PN": "P1, P2", "PN_det": "first, later", "LRN": "VU, NA", "DH": "CDH4, CDH2", "DH_det": "x, x"}],
        (2,): [{"LRN_N": "VU, NT", "LRN_N_det": "NA, b", "LRN_P": "NA", "LRN_P_det": "c", "DO": "CDO1", "DO_det": "note"}],
    }


def test_national_columns_of_the_flora_checklist(spark, folder):
    found = rows_of(jobs.flora_checklist(spark, folder).drop("LB_NOM", "NOM_COMPLET", "NOM_VERN", "CLASSE", "ORDRE", "FAMILLE"), "CD_REF")
    assert found == {(8,): [{"PN": "NV1", "PN_det": "any territory", "LRN": "LC", "DH": "CDH5"}]}


def test_seasonal_lists_leave_out_populations_and_lines_without_a_rank(spark, folder):
    key = ["CD_REF"]
    assert rows_of(jobs.lrn_breeding_birds(spark, folder), *key) == {
        (2,): [{"LRN_N": "VU, NT", "LRN_N_det": "NA, b"}], (None,): [{"LRN_N": "LC", "LRN_N_det": "d"}],
    }
    assert rows_of(jobs.lrn_wintering_birds(spark, folder), *key) == {(2,): [{"LRN_H": "", "LRN_H_det": ""}]}
    assert rows_of(jobs.lrn_passage_birds(spark, folder), *key) == {(2,): [{"LRN_P": "NA", "LRN_P_det": "c"}]}


def test_bird_patches_keep_each_line_and_match_null_names(spark, folder):
    found = rows_of(jobs.fauna_regional_statuses(spark, folder), "REGION", "CD_REF")
    patch = [{"LRR_N": "VU", "LRR_N_det": "n", "LRR_H": "LC"}, {"LRR_P": "NA"}]
    unnamed = [{"LRR_N": "DD"}, {"LRR_N": "DD"}]
    assert found == {
        # Both names of the bird have a row, each with the taxon's regional protection.
        ("Auvergne", 2): sorted(({"PR": "R3"} | line for line in patch), key=str),
        ("Rhône-Alpes", 2): sorted(patch, key=str),
        ("Auvergne", None): unnamed, ("Rhône-Alpes", None): unnamed,
        (config.PACA_REGION, 1): [{"LRR": "NT"}],
        (config.PACA_REGION, 2): [{"LRR_H": "NT", "LRR_H_det": "h"}, {"LRR_N": "EN"}],
        (config.PACA_REGION, None): [{"LRR_P": "LC"}],
    }


def test_regional_columns_of_plants(spark, folder):
    assert rows_of(jobs.flora_regional_statuses(spark, folder), "REGION", "CD_REF") == {
        ("Bretagne", 8): [{"PR": "R1, R2", "PR_det": "a, b", "PD": "Dep-B1 : D1", "PD_det": "d", "ZNIEFF": "Oui", "ZNIEFF_det": "z"}],
        ("Alsace", 8): [{"LRR": "NT, VU", "LRR_det": "c"}],
        ("Lorraine", 8): [{"LRR": "NT"}],
    }


def test_filters_drop_other_ranks_presences_and_territories(spark):
    taxa = spark.createDataFrame([("ES", "P"), ("GN", "P"), (None, "P"), ("ES", "A"), ("ES", "")], "RANG string, FR string")
    assert filter_rank(taxa, config.FAUNA_RANKS).count() == 3
    assert [tuple(row) for row in filter_presence(filter_rank(taxa, config.FAUNA_RANKS)).collect()] == [("ES", "P")]
    facts = [(config.PN, FRANCE), (config.PN, "Guyane"), (config.PN, None), (config.ZNIEFF, FRANCE)]
    kept = national_statuses(spark.createDataFrame(facts, "LB_TYPE_STATUT string, LB_ADM_TR string"), [config.PN], config.NATIONAL_TERRITORIES)
    assert [tuple(row) for row in kept.collect()] == [(config.PN, FRANCE)]


def test_levels_follow_code_points_in_each_column(spark):
    rows = [("é", "b"), ("z", None), ("Z", "b"), ("a", "NA"), (None, ""), ("é", "b")]
    found = category_levels(spark.createDataFrame(rows, "one string, other string"), ["one", "other"]).collect()
    assert {(row["column"], row["value"]): row["level"] for row in found} == {
        ("one", "Z"): 1, ("one", "a"): 2, ("one", "z"): 3, ("one", "é"): 4, ("other", ""): 1, ("other", "NA"): 2, ("other", "b"): 3,
    }
    assert len(found) == 7
