"""Repeated passages against brute force on made-up texts."""

import random

import numpy as np
import pytest

from statusfold.llm import repeated_passages
from statusfold.llm.text_arrays import Texts


def brute_force(rows, length):
    """Kept bytes of each row, every string of ``length`` bytes looked up by itself."""
    texts = [(2**63 if doc is None else doc, (text or "").encode()) for doc, text, *_ in rows]
    first = {}
    for place, data in texts:
        for start in range(len(data) - length + 1):
            string = data[start : start + length]
            first[string] = min(first.get(string, (place, start)), (place, start))
    found = []
    for place, data in texts:
        gone = set()
        for start in range(len(data) - length + 1):
            if first[data[start : start + length]] < (place, start):
                gone |= set(range(start, start + length))
        found.append(bytes(byte for at, byte in enumerate(data) if at not in gone))
    return found


def made_texts():
    draw = random.Random(5)
    words = ["stone", "river", "été", "cloud", "a", "meadow", "window", "Garden", "paper"]
    passages = [" ".join(draw.choice(words) + str(draw.randrange(40)) for _ in range(draw.randrange(4, 30))) for _ in range(12)]
    own = lambda: " ".join(draw.choice(words) + str(draw.randrange(1000)) for _ in range(draw.randrange(25)))
    texts = [" ".join((own(), draw.choice(passages), own(), draw.choice(passages))) for _ in range(120)]
    return [*texts, None, "", "x" * 700, "ab" * 200, texts[3], passages[0], passages[0] * 3]


@pytest.mark.parametrize("limits", [{}, {"IN_BATCH": 1}, {"TOGETHER": 2}, {"SLICE_BYTES": 300}])
@pytest.mark.parametrize("length", [40, 100])
def test_repeats_match_brute_force(spark, monkeypatch, limits, length):
    for name, value in limits.items():
        monkeypatch.setattr(repeated_passages, name, value)
    rows = [(500 - 3 * number, text, "x") for number, text in enumerate(made_texts())]
    rows += [rows[4], (rows[7][0], rows[9][1], "same id, other text"), (None, rows[8][1], "no id")]
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, removed string"), length).collect()
    expected = sorted((str(row[0]), kept) for row, kept in zip(rows, brute_force(rows, length), strict=True))
    assert sorted((str(row["doc_id"]), bytes(row["kept"])) for row in found) == expected
    for row in found:
        assert row["n_bytes"] == len(row["kept"]) + sum(end - start for start, end in row["removed"])


def test_suffixes_sort_like_their_bytes():
    draw = np.random.default_rng(3)
    data = draw.integers(97, 99, 3000).astype(np.uint8)
    starts, groups = draw.integers(0, 2900, 800), np.sort(draw.integers(0, 5, 800))
    order = repeated_passages.sort_suffixes(data, Texts(0, data, np.array([0, 3000])).running_hash(), starts, groups, 12)
    expected = sorted(range(800), key=lambda one: (groups[one], bytes(data[starts[one] : starts[one] + 12]), one))
    assert order.tolist() == expected


def test_no_documents(spark):
    assert repeated_passages.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
