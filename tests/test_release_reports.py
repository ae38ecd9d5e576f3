"""Reports that go with a release, on rows written by hand.

All names, codes and documents are made up for the tests.
"""

from __future__ import annotations

import random
import unicodedata

import pytest

from statusfold import config, jobs
from tests.builders import TERRITORIES, release_folder, status, taxon


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_protections_pass_down_to_the_next_holder_and_stop_in_circles(spark, tmp_path):
    under = lambda cd_nom, higher, **more: taxon(cd_nom, **more) | {"CD_SUP": higher}
    taxa = [
        taxon(1, rang="GN"), taxon(2, 1), under(3, 2), under(4, 3, rang="SSES"), under(5, 4, rang="VAR"),
        under(6, 7), under(7, 6), under(8, 9), under(9, 8), under(10, 10), under(11, 99),
    ]
    facts = [status(1, 1, config.PN, "France", "A"), status(2, 4, config.PN, "France", "B"),
             status(3, 1, config.DH, "France", ""), status(4, 6, config.DO, "France", None)]
    root = release_folder(spark, str(tmp_path), taxa=taxa, statuses=facts)
    assert _rows(jobs.inherited_protections(spark, root)) == sorted([
        ("fauna", 3, "PN", "A", 1, 1), ("fauna", 4, "PN", "B", 4, 0), ("fauna", 5, "PN", "B", 4, 1),
        ("fauna", 6, "DO", "NA", 6, 0), ("fauna", 7, "DO", "NA", 6, 1),
    ], key=repr)


def test_red_list_index_follows_renamed_taxa(spark, tmp_path):
    taxa = [taxon(1), taxon(2, 1), taxon(3), taxon(4), taxon(5, group2=None)]
    listed = lambda ord_, cd_ref, code: status(ord_, cd_ref, config.LRN, "France", code)
    root = release_folder(
        spark, str(tmp_path), taxa=taxa,
        statuses=[listed(1, 1, "VU"), listed(2, 1, "LC"), listed(3, 3, "LC"), listed(4, 4, "DD"), listed(5, 5, "EX"), listed(6, 9, "LC")],
        previous_statuses=[listed(1, 2, "NT"), listed(2, 3, "EX"), listed(3, 4, "LC"), listed(4, 5, "CR"), listed(5, 9, "LC")],
    )
    assert _rows(jobs.red_list_index(spark, root)) == sorted([
        (config.LRN, "France", "Insectes", 1, 1, 0, pytest.approx(0.8), pytest.approx(0.6)),
        (config.LRN, "France", None, 1, 1, 0, pytest.approx(0.2), pytest.approx(0.0)),
    ], key=lambda row: repr(row[:3]))


def test_patches_beside_the_registry_lines_they_replace(spark, tmp_path):
    taxa = [taxon(1, classe="Aves"), taxon(2, 1, classe="Aves"), taxon(3, classe="Aves"), taxon(4, classe="Aves")]
    bird = lambda ord_, cd_ref, code, place="Auvergne": status(ord_, cd_ref, config.LRR, place, code, classe="Aves", group2="Oiseaux")
    root = release_folder(
        spark, str(tmp_path), taxa=taxa, territories=TERRITORIES,
        statuses=[bird(1, 1, " VU"), bird(2, 1, "EN"), bird(3, 3, "LC"), bird(4, 4, "LC", "Bretagne")],
        bird_patch_aura=[{"ord": 1, "CD_NOM": 2, "LRR_N": "EN", "LRR_H": "VU ", "LRR_P": ""}, {"ord": 2, "CD_NOM": 4, "LRR_N": "NT"}],
        redlist_patch_aura=[{"ord": 1, "CD_NOM": 1, "LRR": "VU"}, {"ord": 2, "CD_NOM": 77, "LRR": "VU"}],
    )
    assert _rows(jobs.patch_registry_comparison(spark, root)) == sorted([
        ("bird_patch_aura", 1, "EN, VU", "EN, VU", "same"), ("bird_patch_aura", 3, None, "LC", "registry_only"),
        ("bird_patch_aura", 4, "NT", None, "patch_only"),
        ("redlist_patch_aura", 1, "VU", "EN, VU", "different"), ("redlist_patch_aura", 3, None, "LC", "registry_only"),
    ], key=repr)


def test_each_document_is_counted_once_per_region_and_column(spark, tmp_path):
    plant = {"REGNE": "Plantae"}
    facts = [
        status(1, 1, config.PN, "France", None) | {"CD_DOC": 7, "FULL_CITATION": "first words"},
        status(2, 1, config.PN, "France", "") | {"CD_DOC": 7, "FULL_CITATION": "later words"},
        status(3, 9, config.PN, "France", "A"),
        status(4, 2, config.PD, "Dep-L2", "A") | plant | {"CD_DOC": 8},
        status(5, 9, config.PR, "Grand Est", "A") | {"CD_DOC": 8, "FULL_CITATION": "other words"},
    ]
    taxa = [taxon(1), taxon(2, regne="Plantae")]
    root = release_folder(spark, str(tmp_path), taxa=taxa, statuses=facts, territories=TERRITORIES)
    assert _rows(jobs.published_status_sources(spark, root)) == sorted([
        ("fauna", None, 1, "PN", 7, "first words", 2), ("flora", "Lorraine", 2, "PD", 8, "c", 1),
        ("fauna", "Alsace", 9, "PR", 8, "c", 1), ("fauna", "Lorraine", 9, "PR", 8, "c", 1),
    ], key=repr)


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, right in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (left != right))
    return row[-1]


def _nearest(typed, names):
    plain = lambda text: " ".join(unicodedata.normalize("NFC", text).lower().split())
    if typed is None:
        return None, 0, None
    found = {}
    for name, ref in names:
        if ref is not None:
            found.setdefault(_edits(plain(typed), plain(name)), set()).add(ref)
    best = min(found, default=3)
    refs = found[best] if best <= 2 else set()
    return (best if refs else None), len(refs), (min(refs) if len(refs) == 1 else None)
