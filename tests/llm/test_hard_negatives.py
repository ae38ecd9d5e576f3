"""Hard negatives against brute force on made-up vectors."""

import math
import random

import pytest

from statusfold.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, low string"


def made_rows():
    draw = random.Random(2)
    middles = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for number in range(400):
        label = draw.randrange(4)
        rows.append((number, label, [x + draw.gauss(0, 0.6) for x in middles[draw.choice([label, label, 0])]], "x"))
    rows += [(400 + number, row[1], row[2], "copy") for number, row in enumerate(rows[:30])]
    odd = [[math.nan] * 6, [math.inf] * 6, [None] * 6, None, [1.0], [], [0.0] * 6, [1e30] * 6]
    rows += [(500 + number, 1, vector, "odd") for number, vector in enumerate(odd)]
    return [*rows, (600, None, [1.0] * 6, "no label"), (None, 1, [1.0] * 6, "no id"), rows[8], rows[0]]


def brute_force(rows, is_anchor):
    usable = {}
    for vec_id, label, vector, _ in rows:
        if vec_id is not None and label is not None and vector is not None and all(x is not None and abs(x) < 2**20 for x in vector):
            usable[vec_id] = label, [math.floor(256 * x) for x in vector] + [0] * (6 - len(vector))
    found = set()
    for anchor in filter(is_anchor, usable):
        label, vector = usable[anchor]
        ranked = sorted((-sum(map(int.__mul__, vector, other)), vec_id, kind) for vec_id, (kind, other) in usable.items() if vec_id != anchor)
        for minus, positive, _ in [one for one in ranked if one[2] == label][:5]:
            band = [one for one in ranked if one[2] != label and -50 * minus <= -100 * one[0] <= -95 * minus]
            found |= {(anchor, positive, rank, one[1], -minus, -one[0]) for rank, one in enumerate(band[:3], 1)}
    return found


@pytest.mark.parametrize("scale", [1.0, 4000.0])
def test_hard_negatives_match_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "LEAST_BLOCK", 70)
    # Through single precision and back, as the table holds it.
    rows = [tuple(row) for row in spark.createDataFrame(
        [(vec_id, label, None if vector is None else [None if x is None else x * scale for x in vector], low) for vec_id, label, vector, low in made_rows()], SCHEMA
    ).collect()]
    vectors = hard_negatives.whole_numbers(spark.createDataFrame(rows, SCHEMA))
    found = hard_negatives.hard_negatives(vectors, vectors.filter("vec_id % 4 = 0")).collect()
    expected = brute_force(rows, lambda vec_id: vec_id % 4 == 0)
    assert len(found) == len(expected) > 500
    assert {tuple(row) for row in found} == expected


def test_lists_end_early():
    """A member whose best rows are certain leaves the rest of the list alone."""
    import numpy as np

    draw = np.random.default_rng(1)
    vectors = np.rint(np.concatenate([draw.normal(0, 5, (4000, 8)) + 300 * np.eye(8)[side] for side in (0, 1)]))
    block = hard_negatives.Block(np.arange(8000), np.zeros(8000, int), vectors)
    order, bounds = block.shared_list(np.eye(8)[0], 0.1)
    assert set(order[:4000]) == set(range(4000))
    assert bounds[4001] < 0.3 * bounds[0]


def test_no_rows(spark):
    empty = hard_negatives.whole_numbers(spark.createDataFrame([], SCHEMA))
    assert hard_negatives.hard_negatives(empty, empty).collect() == []
