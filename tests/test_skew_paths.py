"""Large groups: folding in many small ranges changes nothing, many pairs and long lists of names fit in memory."""

from __future__ import annotations

import pytest

from statusfold import config, jobs
from statusfold.plans import audits, regional
from statusfold.sources.tables import Inputs
from tests.builders import TERRITORIES, release_folder, status, taxon
from tests.conftest import rows_of


def test_pairs_of_unresolved_patch_lines_are_not_held_at_once(spark, tmp_path):
    # Made-up lines whose names the registry lacks: 90,000 pairs, each with a remark of 40,000 characters.
    lines = range(1, 301)
    folder = release_folder(
        spark, str(tmp_path), territories=TERRITORIES, taxa=[taxon(1)],
        statuses=[status(1, None, config.PR, "Auvergne", "P", "x" * 40_000)],
        redlist_patch_aura=[{"ord": i, "CD_NOM": 1000 + i, "LRR": "VU"} for i in lines],
        bird_patch_aura=[{"ord": i, "CD_NOM": 2000 + i, "LRR_N": "LC"} for i in lines],
    )
    rows = jobs.fauna_regional_statuses(spark, folder)
    rows.write.format("noop").mode("overwrite").save()
    counts = {row["REGION"]: row["count"] for row in rows.groupBy("REGION").count().collect()}
    assert counts == {"Auvergne": 90_000, "Rhône-Alpes": 90_000}


def test_values_of_the_regional_table_need_no_pairs(spark, tmp_path):
    # Made-up lines: 40 of each list have names that the registry lacks, one of each names taxon 1.
    lines = range(1, 41)
    folder = release_folder(
        spark, str(tmp_path), territories=TERRITORIES, taxa=[taxon(1, classe="Aves"), taxon(2)],
        statuses=[status(1, None, config.PR, "Auvergne", "P", "x"), status(2, 2, config.LRR, "Bretagne", "EN", "")],
        redlist_patch_aura=[{"ord": i, "CD_NOM": 1000 + i if i > 1 else 1, "LRR": f"VU{i}"} for i in lines],
        bird_patch_aura=[{"ord": i, "CD_NOM": 2000 + i if i > 1 else 1, "LRR_N": f"LC{i}", "LRR_H": ""} for i in lines],
    )

    def found(rows):
        return {(r["REGION"], r["CD_REF"], c, r[c]) for r in rows for c in config.FAUNA_REGION_COLUMNS if r[c] is not None}

    values = regional.fauna_regional_values(Inputs(spark, folder)).collect()
    assert found(values) == found(jobs.fauna_regional_statuses(spark, folder).collect())
    # Two regions with 40 lines of each list, and the two registry facts.
    assert len(values) == 2 * 80 + 2


def test_status_lines_meet_failing_ids_only(spark):
    # Taxon 3 is a synonym of 2; no name has the id 9.
    taxa = spark.createDataFrame([(1, 1), (2, 2), (3, 2), (4, None)], "CD_NOM long, CD_REF long")
    lines = spark.createDataFrame([(1, 1), (2, 3), (3, 9), (4, None), (5, 9), (6, 4), (7, 2)], "ord long, CD_REF long")
    references = audits.reference_problems(lines, taxa)
    assert rows_of(references) == rows_of(spark.createDataFrame([(3, "not_accepted"), (4, "not_accepted"), (9, "unknown_taxon")], references.schema))
    checked = {row["ord"]: row["problem"] for row in audits.status_problems(lines, references).collect()}
    assert checked == {1: None, 2: "not_accepted", 3: "unknown_taxon", 4: "no_taxon", 5: "unknown_taxon", 6: "not_accepted", 7: None}
