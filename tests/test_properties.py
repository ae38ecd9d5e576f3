"""Properties of the plans, checked against brute-force Python versions on small inputs."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statusfold import config, jobs
from statusfold.operators.aggregates import codes, fold_ordered, remarks
from statusfold.sources.tables import read_table


def test_checklist_keeps_one_row_per_selected_taxon(spark, data_root):
    path = f"{data_root}/sf0.01"
    selected = jobs.fauna_group_classification(spark, path).where(F.col("Groupe").isNotNull())
    listed = jobs.fauna_checklist(spark, path)
    assert listed.count() == selected.count() == listed.select("CD_REF").distinct().count()
    assert jobs.flora_checklist(spark, path).count() == jobs.flora_checklist_taxa(spark, path).count()


def test_flora_regional_table_is_unique_on_region_and_taxon(spark, data_root):
    rows = jobs.flora_regional_statuses(spark, f"{data_root}/odd")
    assert rows.count() == rows.select("REGION", "CD_REF").distinct().count()


def test_bridge_join_equals_per_region_filters(spark, data_root):
    path = f"{data_root}/sf0.01"
    lines = sorted(read_table(spark, path, "territories").collect(), key=lambda r: r["ord"])
    current, departments = {}, defaultdict(set)
    for line in lines:
        current.setdefault(line["anc_reg"], line["reg"])
        departments[line["anc_reg"]].add(line["dep"])
    facts = read_table(spark, path, "statuses").where(
        F.col("REGNE").isin(config.ANIMALIA, config.PLANTAE)
    ).select("ord", "LB_TYPE_STATUT", "LB_ADM_TR").collect()
    expected_regional, expected_znieff = set(), set()
    for region, reg in current.items():
        for f in facts:
            if f["LB_TYPE_STATUT"] in (config.LRR, config.PR) and f["LB_ADM_TR"] in (region, reg):
                expected_regional.add((region, f["ord"]))
            if f["LB_TYPE_STATUT"] == config.ZNIEFF and (
                f["LB_ADM_TR"] in (region, reg) or f["LB_ADM_TR"] in departments[region]
            ):
                expected_znieff.add((region, f["ord"]))
    regional = [tuple(r) for r in jobs.regional_fact_scope(spark, path).collect()]
    znieff = [tuple(r) for r in jobs.znieff_fact_scope(spark, path).collect()]
    assert len(regional) == len(set(regional)) and set(regional) == expected_regional
    assert len(znieff) == len(set(znieff)) and set(znieff) == expected_znieff


def _brute_force(rows):
    groups = defaultdict(list)
    for k, o, v in rows:
        groups[k].append((o, v))
    out = {}
    for k, items in groups.items():
        items.sort()
        values = [v for _, v in items]
        seen, firsts = set(), []
        for v in values:
            if v not in seen:
                seen.add(v)
                firsts.append(v)
        out[k] = (
            ", ".join("NA" if v is None else v for v in values),
            ", ".join("NA" if v is None else v for v in firsts),
            ", ".join(v for v in values if v),
        )
    return out


# Values are made up; they include NULL, '' and the text NA.
_values = st.one_of(st.none(), st.sampled_from(["", "NA", "LC", "VU", "a, b", "é"]))


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([1, 2, None]), _values), min_size=1, max_size=30),
       st.booleans())
def test_fold_matches_brute_force(spark, rows, split):
    data = [(k, i, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k long, ord long, v string").repartition(3)
    parts = [codes("c", "f", F.col("v")), codes("d", "f", F.col("v"), distinct=True), remarks("r", "f", F.col("v"))]
    if split:
        spark.conf.set(config.BUCKET_ROWS_KEY, "4")
    try:
        got = fold_ordered(df, ["k"], "ord", {"f": None}, parts).collect()
    finally:
        spark.conf.unset(config.BUCKET_ROWS_KEY)
    assert {r["k"]: (r["c"], r["d"], r["r"]) for r in got} == _brute_force(data)
