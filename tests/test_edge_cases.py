"""Hand-built cases: each checks one rule of the folds, filters, joins and publication formats."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from statusfold import config, jobs
from statusfold.functions.text import blank_to_null, whole_number
from statusfold.operators.aggregates import codes, flag, fold_ordered, remarks
from statusfold.operators.filters import is_other_value, outside_override_scope
from statusfold.operators.joins import null_safe_full_merge
from tests.builders import TERRITORIES, release_folder, status, taxon, territory


def _fold(spark, rows, parts):
    df = spark.createDataFrame(rows, "k long, ord long, v string")
    return fold_ordered(df, ["k"], "ord", {"f": None}, parts)


def test_codes_keep_order_repeats_and_write_null_as_na(spark):
    rows = [(1, 4, None), (1, 1, "VU"), (1, 3, "VU"), (1, 2, "LC")]
    out = _fold(spark, rows, [codes("c", "f", F.col("v"))]).collect()
    assert out[0]["c"] == "VU, LC, VU, NA"


def test_distinct_codes_keep_first_occurrences(spark):
    rows = [(1, 1, "B"), (1, 2, "A"), (1, 3, "B"), (1, 4, None), (1, 5, "NA")]
    out = _fold(spark, rows, [codes("c", "f", F.col("v"), distinct=True)]).collect()
    assert out[0]["c"] == "B, A, NA, NA"


def test_remarks_skip_null_and_blank_and_give_empty_text_when_none(spark):
    rows = [(1, 1, "x"), (1, 2, ""), (1, 3, None), (1, 4, "x"), (2, 1, ""), (2, 2, None)]
    out = {r["k"]: r["d"] for r in _fold(spark, rows, [remarks("d", "f", F.col("v"))]).collect()}
    assert out == {1: "x, x", 2: ""}


def test_flag_and_distinct_remarks(spark):
    rows = [(1, 1, "b"), (1, 2, "a"), (1, 3, "b")]
    parts = [flag("z", "f", "Oui"), remarks("d", "f", F.col("v"), " ; ", distinct=True)]
    row = _fold(spark, rows, parts).collect()[0]
    assert (row["z"], row["d"]) == ("Oui", "b ; a")


def test_many_ranges_give_the_same_text_as_one(spark):
    rows = [(1, i, None if i % 7 == 0 else ("" if i % 5 == 0 else f"c{i % 3}")) for i in range(1, 60)]
    rows += [(2, 100 + i, f"x{i}") for i in range(5)] + [(None, 200, "n")]
    parts = [codes("c", "f", F.col("v")), codes("dc", "f", F.col("v"), distinct=True),
             remarks("r", "f", F.col("v")), remarks("dr", "f", F.col("v"), " ; ", distinct=True)]
    plain = sorted(_fold(spark, rows, parts).collect(), key=lambda r: (r["k"] is None, r["k"]))
    spark.conf.set(config.BUCKET_ROWS_KEY, "8")
    try:
        split = sorted(_fold(spark, rows, parts).collect(), key=lambda r: (r["k"] is None, r["k"]))
    finally:
        spark.conf.unset(config.BUCKET_ROWS_KEY)
    assert plain == split


def test_repartitioning_changes_nothing(spark):
    rows = [(i % 4, i, f"c{i % 5}") for i in range(200)]
    df = spark.createDataFrame(rows, "k long, ord long, v string")
    parts = [codes("c", "f", F.col("v")), remarks("r", "f", F.col("v"), distinct=True)]
    a = fold_ordered(df, ["k"], "ord", {"f": None}, parts).collect()
    b = fold_ordered(df.repartition(13).orderBy(F.rand(7)), ["k"], "ord", {"f": None}, parts).collect()
    assert sorted(a) == sorted(b)


def test_exclusion_drops_null_and_keeps_blank(spark):
    df = spark.createDataFrame([("Aves",), (None,), ("",)], "CLASSE string")
    assert [r[0] for r in df.where(is_other_value("CLASSE", "Aves")).collect()] == [""]


def test_override_scope_keeps_null_class_and_drops_null_group(spark):
    df = spark.createDataFrame([(None, "Autres"), ("Hexapoda", None)], "CLASSE string, GROUP2_INPN string")
    kept = df.where(outside_override_scope()).collect()
    assert [tuple(r) for r in kept] == [(None, "Autres")]


def test_whole_number_reading(spark):
    values = [" 12 ", "12.0", "1.2e+01", "x", "", None, "12.5", "9007199254740993", "\t7\n"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(whole_number(F.col("s"))).collect()]
    assert got == [12, 12, 12, None, None, None, None, 9007199254740993, 7]


def test_blank_to_null_is_idempotent_and_keeps_na_text(spark):
    df = spark.createDataFrame([("", "NA", 1), (None, "x", None)], "a string, b string, n int")
    once = blank_to_null(df)
    assert once.collect() == blank_to_null(once).collect()
    assert [tuple(r) for r in once.collect()] == [(None, "NA", 1), (None, "x", None)]


def test_null_safe_full_merge_matches_null_keys_and_pairs_duplicates(spark):
    left = spark.createDataFrame([("R", None, "a"), ("R", 1, "b"), ("R", 1, "c")], "REGION string, CD_REF long, x string")
    right = spark.createDataFrame([("R", None, "p"), ("R", 1, "q"), ("R", 1, "r"), ("R", 2, "s")],
                                  "REGION string, CD_REF long, y string")
    rows = sorted(tuple(r) for r in null_safe_full_merge([left, right], ["REGION", "CD_REF"]).collect()
                  if r["CD_REF"] is not None)
    nulls = [tuple(r) for r in null_safe_full_merge([left, right], ["REGION", "CD_REF"]).collect()
             if r["CD_REF"] is None]
    assert nulls == [("R", None, "a", "p")]
    assert rows == [("R", 1, "b", "q"), ("R", 1, "b", "r"), ("R", 1, "c", "q"), ("R", 1, "c", "r"),
                    ("R", 2, None, "s")]


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    """A made-up release exercising birds, patches, hierarchy and departmental roll-ups."""
    root = str(tmp_path_factory.mktemp("tiny"))
    taxa = [
        taxon(1, ordre="Chiroptera", classe="Mammalia", habitat=1, nom_vern="b"),
        taxon(2, classe="Mammalia", ordre="Rodentia", habitat=1, nom_vern=""),
        taxon(3, classe="Aves", ordre="Passeriformes", nom_vern="a"),
        taxon(4, ordre="Odonata", nom_vern=None),
        taxon(5, cd_ref=1),
        taxon(6, regne="Plantae", classe="Magnoliopsida", ordre="Rosales", rang="GN"),
        taxon(7, classe="Mammalia", ordre="Rodentia", habitat=3),
    ]
    lrr, pr, pd, zn = config.LRR, config.PR, config.PD, config.ZNIEFF
    statuses = [
        status(10, 7, lrr, "Auvergne-Rhône-Alpes", "VU", classe="Mammalia", group2="Mammifères"),
        status(11, 4, lrr, "Auvergne", "NT"),
        status(12, 3, lrr, "Bretagne", "EN", classe="Aves", group2="Oiseaux"),
        status(13, 4, lrr, "Bretagne", "LC"),
        status(14, 4, pr, "Grand Est", "P1"),
        status(15, 4, zn, "Dep-L2", None, "r1"),
        status(16, 4, zn, "Lorraine", None, "r1"),
        status(17, 6, pd, "Isère-made-up", "V0", regne="Plantae"),
        status(18, 6, pd, "Dep-B2", "V1", regne="Plantae"),
        status(19, 6, pd, "Dep-B1", "V2", "note", regne="Plantae"),
        status(20, 6, pd, "Dep-B1", "V3", regne="Plantae"),
        status(21, 6, pd, "Dep-L2", "V4", regne="Plantae"),
    ]
    patch = [{"ord": 1, "CD_NOM": 5, "LB_NOM": "x", "LRR": "CR", "LRR_det": ""},
             {"ord": 2, "CD_NOM": 999, "LB_NOM": None, "LRR": "DD", "LRR_det": "d"}]
    return release_folder(spark, root, taxa=taxa, statuses=statuses, territories=TERRITORIES,
                          redlist_patch_aura=patch)


def test_patch_names_resolve_through_synonyms(spark, tiny):
    rows = {r["CD_NOM"]: r["CD_REF"] for r in jobs.resolve_patch_synonyms(spark, tiny).collect()}
    assert rows == {5: 1, 999: None}


def test_current_region_fact_reaches_each_former_region_once(spark, tiny):
    rows = jobs.lrr_fauna_other_regions(spark, tiny).collect()
    got = sorted((r["REGION"], r["CD_REF"], r["LRR"]) for r in rows)
    # Bretagne's own name is both its former and current name: its fact counts once.
    assert got == [("Bretagne", 4, "LC")]
    pr_rows = sorted((r["REGION"], r["PR"]) for r in jobs.pr_fauna_by_region(spark, tiny).collect())
    assert pr_rows == [("Alsace", "P1"), ("Lorraine", "P1")]


def test_department_fact_counts_for_determinance_only(spark, tiny):
    rows = sorted((r["REGION"], r["ZNIEFF"], r["ZNIEFF_det"]) for r in jobs.znieff_fauna_by_region(spark, tiny).collect())
    assert rows == [("Lorraine", "Oui", "r1")]


def test_override_removes_absent_mammal_and_adds_patch_lines(spark, tiny):
    rows = sorted(((r["REGION"], r["CD_REF"], r["LRR"]) for r in jobs.lrr_fauna_aura(spark, tiny).collect()),
                  key=lambda t: (t[0], t[1] is None, t[1] or 0, t[2]))
    assert rows == [("Auvergne", 1, "CR"), ("Auvergne", 4, "NT"), ("Auvergne", None, "DD"),
                    ("Rhône-Alpes", 1, "CR"), ("Rhône-Alpes", None, "DD")]


def test_unpatched_region_puts_birds_in_breeding_column(spark, tiny):
    rows = {r["CD_REF"]: r for r in jobs.fauna_regional_statuses(spark, tiny).collect() if r["REGION"] == "Bretagne"}
    assert rows[3]["LRR_N"] == "EN" and rows[3]["LRR"] is None
    assert rows[4]["LRR"] == "LC" and rows[4]["LRR_N"] is None


def test_department_rollup_orders_fragments_by_department(spark, tiny):
    rows = {r["REGION"]: (r["PD"], r["PD_det"]) for r in jobs.pd_flora_by_region(spark, tiny).collect()}
    assert rows["Bretagne"] == ("Dep-B1 : V2 , V3, Dep-B2 : V1", "note")
    # Dep-L2 is listed on two lines, so its fact pairs twice.
    assert rows["Lorraine"] == ("Dep-L2 : V4 , V4", "")
    assert "Isère-made-up" not in str(rows)


def test_classification_and_order(spark, tiny):
    groups = {r["CD_REF"]: r["Groupe"] for r in jobs.fauna_group_classification(spark, tiny).collect()}
    assert groups[1] == "Chiroptères" and groups[2] is None and groups[7] == "Mammifères"
    listed = {r["CD_REF"]: r["position"] for r in jobs.fauna_checklist_order(spark, tiny).collect()}
    assert set(listed) == {1, 3, 4, 7}
    assert sorted(listed, key=listed.get) == [3, 1, 7, 4]


def test_rows_with_blank_common_name_sort_last_in_group(spark, tmp_path):
    taxa = [taxon(1, nom_vern="b"), taxon(2, nom_vern=""), taxon(3, nom_vern="a")]
    root = release_folder(spark, str(tmp_path), taxa=taxa, territories=[territory(1, "D", "A", "A")])
    order = {r["CD_REF"]: r["position"] for r in jobs.fauna_checklist_order(spark, root).collect()}
    assert sorted(order, key=order.get) == [3, 1, 2]


def test_lookup_equals_plain_join(spark):
    from statusfold.operators.joins import lookup_unique

    facts = spark.createDataFrame([(i, k) for i, k in enumerate([1, 1, 1, 2, None, 3, 1])], "ord long, k long")
    lookup = spark.createDataFrame([(1, "a"), (2, "b")], "_n long, v string")
    plain = sorted(tuple(r) for r in facts.join(lookup, F.col("k") == F.col("_n"), "left").collect())
    assert sorted(tuple(r) for r in lookup_unique(facts, "k", lookup, "_n").collect()) == plain
    inner = sorted(tuple(r) for r in lookup_unique(facts, "k", lookup, "_n", how="inner").collect())
    assert inner == sorted(t for t in plain if t[2] is not None)


def test_lookup_spreads_rows_without_a_key(spark):
    from statusfold.operators.joins import lookup_unique

    facts = spark.range(2000).select("id", F.lit(None).cast("long").alias("k"))
    lookup = spark.createDataFrame([(1, "a")], "_n long, v string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = lookup_unique(facts, "k", lookup, "_n").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(r["count"] for r in joined) == 2000
    assert max(r["count"] for r in joined) < 1000


def test_named_folds(spark):
    from statusfold.operators.aggregates import (
        concat_codes, concat_distinct_codes, concat_distinct_remarks, concat_remarks, presence_flag)

    df = spark.createDataFrame([(1, 1, "b"), (1, 2, "a"), (1, 3, "b"), (1, 4, None), (1, 5, "")],
                               "k long, ord long, v string")
    assert concat_codes(df, ["k"], "v").collect()[0]["v"] == "b, a, b, NA, "
    assert concat_distinct_codes(df, ["k"], "v").collect()[0]["v"] == "b, a, NA, "
    assert concat_remarks(df, ["k"], "v").collect()[0]["v"] == "b, a, b"
    assert concat_distinct_remarks(df, ["k"], "v").collect()[0]["v"] == "b ; a"
    assert [tuple(r) for r in presence_flag(df, ["k"], "z").collect()] == [(1, "Oui")]


def test_table_reader_rejects_a_table_without_a_declared_column(spark, tmp_path):
    from statusfold.sources.tables import read_table

    spark.range(2).withColumnRenamed("id", "ord").write.parquet(f"{tmp_path}/territories.parquet")
    with pytest.raises(ValueError, match="dep"):
        read_table(spark, str(tmp_path), "territories")
