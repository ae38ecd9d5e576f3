"""Exact and near copies against brute force on made-up texts."""

import itertools
import re

import pytest

from statusfold.llm import exact_copies, near_copies

WORDS = "amber birch cedar dune ember fjord grove heath islet jetty knoll lagoon marsh north ocean prairie".split()
TEXT = " ".join(WORDS * 3)
SCHEMA = "doc_id long, text string, keep_id long, size string"


def documents():
    near = TEXT.replace("jetty knoll", "jetty stone", 1)
    texts = [
        TEXT, TEXT.replace(" ", "\n \t"), TEXT.upper(), near, near + " end", "one two", "one  two", "ONE two", None, "", "   ",
        " ".join(WORDS), " ".join(WORDS[:-1]), " ".join([*WORDS, "quay"]), "é " * 7, "word " * 30_000,
        # Nine words make five shingles; another last word leaves four of six in common.
        " ".join(WORDS[3:12]), " ".join([*WORDS[3:11], "quay"]),
    ]
    rows = [(100 - i, text, i, "x") for i, text in enumerate(texts)]
    # One text in seventy slightly different versions makes long inverted lists.
    rows += [(200 + i, f"{TEXT} v{i}", i, "x") for i in range(70)]
    return [*rows, rows[0]]


def test_exact_groups(spark):
    rows = documents()
    flat = {doc: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for doc, text, *_ in rows}
    found = exact_copies.exact_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    for row in found:
        same = [doc for doc, *_ in rows if flat[doc] == flat[row["doc_id"]]]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (min(same), len(same), row["doc_id"] == min(same))


def expected_components(rows):
    sets = {}
    for doc, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda one: one[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {doc: doc for doc in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {doc: low if one == high else one for doc, one in root.items()}
    return {doc: (len(sets[doc]), root[doc]) for doc in sets}


@pytest.mark.parametrize("boundary", [None, 0, 12])
def test_near_copies_whatever_counts_as_small(spark, monkeypatch, boundary):
    if boundary is not None:
        monkeypatch.setattr(near_copies, "small_boundary", lambda sizes: boundary)
    rows = documents()
    found = near_copies.near_copy_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in found} == expected_components(rows)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_copies.exact_groups(empty).collect() == []
    assert near_copies.near_copy_groups(empty).collect() == []


def test_filters_keep_columns_and_one_document_of_each_group(spark):
    docs = spark.createDataFrame([(1, "a b c", 5, "p"), (2, "a  b c", 6, "q"), (3, "other", 7, None)], SCHEMA)
    for drop in (exact_copies.drop_exact_copies, near_copies.drop_near_copies):
        kept = drop(docs)
        assert kept.columns == docs.columns
        assert sorted(row["doc_id"] for row in kept.collect()) == [1, 3]
