"""Changes between releases, species lists and observations on rows written by hand.

All names, codes and territories are made up for the tests.
"""

from __future__ import annotations

from statusfold import config, jobs
from statusfold.plans.changes import table_changes
from statusfold.plans.observations import observation_status_report
from statusfold.sources.tables import Inputs
from tests.builders import TERRITORIES, release_folder, status, taxon


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_each_kind_of_name_change(spark, tmp_path):
    lost = taxon(8) | {"CD_REF": None}
    old = [taxon(1), taxon(2), taxon(3, 1), taxon(4, 1), taxon(5), taxon(7, lb_nom="old spelling"), taxon(8, 1), lost | {"CD_NOM": 9}]
    new = [taxon(1), taxon(2, 1), taxon(3), taxon(4, 2), taxon(6), taxon(7), lost, lost | {"CD_NOM": 9}]
    out = jobs.registry_name_changes(spark, release_folder(spark, str(tmp_path), taxa=new, previous_taxa=old))
    assert _rows(out) == [
        (2, "Name 2", 2, 1, "merged"), (3, "Name 3", 1, 3, "restored"), (4, "Name 4", 1, 2, "moved"),
        (5, "Name 5", 5, None, "withdrawn"), (6, "Name 6", None, 6, "new"), (8, "Name 8", 1, None, "moved"),
    ]


def test_table_changes_match_null_keys_and_ignore_repeats(spark):
    schema = "k long, a string, b string"
    old = spark.createDataFrame([(1, "x", None), (2, "x", "y"), (None, "p", "q"), (None, "o", "q"), (4, "s", "s")], schema)
    new = spark.createDataFrame([(1, "x", "n"), (3, "x", "y"), (None, "p", "q"), (4, "s", "s"), (4, "s", "s")], schema)
    assert _rows(table_changes(new, old, ["k"])) == sorted([
        (1, "changed", "b", None, "n"), (2, "removed", None, None, None), (3, "added", None, None, None),
        (None, "changed", "a", "o | p", "p"),
    ], key=repr)


def test_release_diff_reports_values_of_both_layers(spark, tmp_path):
    facts = lambda code: [
        status(1, 1, config.PN, "France", code), status(2, 1, config.PR, "Bretagne", code),
    ]
    root = release_folder(
        spark, str(tmp_path), taxa=[taxon(1), taxon(2)], previous_taxa=[taxon(1)], territories=TERRITORIES,
        statuses=facts("B"), previous_statuses=facts("A"),
    )
    assert _rows(jobs.checklist_release_diff(spark, root)) == sorted([
        ("fauna", "Liste", None, 1, "changed", "PN", "A", "B"), ("fauna", "Liste", None, 2, "added", None, None, None),
        ("fauna", "Region", "Bretagne", 1, "changed", "PR", "A", "B"),
    ], key=repr)


def _line(ord_, cd_nom, statut, place):
    return {"ord": ord_, "CD_NOM": cd_nom, "STATUT": statut, "LB_ADM_TR": place}


def test_species_lists_follow_synonyms_and_known_territories(spark, tmp_path):
    taxa = [taxon(1), taxon(2, 1), taxon(3, regne="Plantae"), taxon(4, ordre="Other")]
    wetland = [
        _line(5, 1, "ZH", "Bretagne"), _line(1, 2, "ZHP", "France"), _line(6, 1, "ZHP", "France"), _line(2, 1, "N", "France"),
        _line(3, 3, "ZH", "Elsewhere"), _line(4, 3, "ZH", None), _line(7, 99, "ZH", "France"), _line(8, 4, "ZH", "France"),
    ]
    invasive = [
        _line(3, 3, "NA", "France"), _line(2, 3, "Alerte", "France"), _line(4, 3, "", "France"), _line(5, 3, None, "France"),
        _line(9, 3, "Alerte", "Dep-B1"), _line(8, 3, "NA", "Grand Est"), _line(1, 3, "Alerte", "Elsewhere"),
    ]
    root = release_folder(
        spark, str(tmp_path), taxa=taxa, territories=TERRITORIES, wetland_species=wetland, invasive_species=invasive
    )
    assert _rows(jobs.wetland_species_flags(spark, root)) == [
        ("fauna", 1, "Oui", "France : ZHP, Bretagne : ZH"), ("flora", 3, None, None),
    ]
    assert _rows(jobs.invasive_species_flags(spark, root)) == [
        ("fauna", 1, None, None), ("flora", 3, "Alerte, NA", "Grand Est : NA, Dep-B1 : Alerte"),
    ]


def test_observations_get_the_statuses_of_their_region(spark, tmp_path):
    facts = [status(1, 1, config.PN, "France", "P1"), status(2, 1, config.PR, "Alsace", "R1"), status(3, 1, config.PR, "Lorraine", "R2")]
    root = release_folder(spark, str(tmp_path), taxa=[taxon(1), taxon(2, 1), taxon(3)], territories=TERRITORIES, statuses=facts)
    seen = [("Dep-L2", 1), ("Dep-L2", 2), ("Dep-L2", 2), ("Dep-B1", 3), ("Dep-B1", 77), ("Nowhere", 1)]
    out = observation_status_report(Inputs(spark, root), spark.createDataFrame(seen, "dep string, CD_NOM long"))
    assert _rows(out) == [
        ("Dep-B1", "Bretagne", 3, "Name 3", 1, *[None] * 10),
        ("Dep-L2", "Lorraine", 1, "Name 1", 3, "P1", None, None, None, None, "R2", None, None, None, None),
    ]
