"""Hard negatives against a plain search through all rows of small made-up tables."""

import math

import numpy as np
import pytest

from medmatch.llm import hard_negatives
from medmatch.llm.hard_negatives import mine_hard_negatives, pack_keys, read_windows

SCHEMA = "vec_id long, embedding array<double>, label int, id string, rank string"


def plain_search(rows, anchors, positives, negatives):
    """Rows are id: (whole numbers, label)."""
    out = []
    for a in anchors:
        scored = sorted((-sum(x * y for x, y in zip(rows[a][0], v)), i) for i, (v, _) in rows.items() if i != a)
        for p, positive in [(i, -s) for s, i in scored if rows[i][1] == rows[a][1]][:positives]:
            near = [(i, -s) for s, i in scored if rows[i][1] != rows[a][1] and 30 * positive <= -100 * s <= 90 * positive]
            out += [(a, p, n + 1, i, positive, s) for n, (i, s) in enumerate(near[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("block", [4096, 60])
def test_negatives_match_a_plain_search(spark, block, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_QUERIES", max(5, block // 10))
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((4, 6))
    vectors = {i - 40: np.round(centres[i % 4] * 2 + rng.standard_normal(6)) for i in range(400)}
    vectors |= {1000 + i: vectors[0] for i in range(80)}  # copies, so that many scores tie
    rows = {i: (v.astype(int).tolist(), int(i * 7 % 11 % 3)) for i, v in vectors.items()}
    odd = [(5000, None, 1), (5010, [math.nan] * 6, 1), (5020, [None] * 6, 1), (5030, [1.0] * 6, None), (5040, [], 1), (None, [1.0] * 6, 1), (5050, [3.0], 1), (0, rows[0][0], rows[0][1])]
    table = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], n, "x", None) for i, v, n in [*((i, *r) for i, r in rows.items()), *odd]], SCHEMA)
    found = mine_hard_negatives(table.repartition(3), table.where("vec_id % 10 = 0"), positives=3, negatives=4, scale=1)
    want = plain_search(rows, [i for i in rows if i % 10 == 0], 3, 4)
    assert len(want) > 100 and sorted(map(tuple, found.collect())) == want


def test_few_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 1.0], 1, None, None), (1, [1.0, 0.5], 1, None, None), (2, [0.5, 0.5], 2, None, None), (3, [-1.0, 0.0], 2, None, None)], SCHEMA)
    assert [tuple(r) for r in mine_hard_negatives(few, few.where("vec_id = 0"), scale=2).collect()] == [(0, 1, 1, 2, 6, 4)]
    assert mine_hard_negatives(few, few.where("vec_id = 3")).count() == 0  # its only positive scores below zero
    assert mine_hard_negatives(few.limit(0), few.limit(0)).count() == 0


def test_keys_sort_in_reading_order():
    """A positive comes before a negative of the same score, whatever their ids."""
    one = lambda anchor, score, row, positive: pack_keys(np.array([anchor]), np.array([score]), np.array([row]), positive)
    keys = [one(-1, 0, 5, True), one(-1, 0, 2, False), one(-1, -3, 1, False), one(4, 9, 7, True), one(4, 8, -2, False), one(4, 8, 3, False), one(4, 2, 0, False)]
    assert keys == sorted(keys)
    read = read_windows(((key, None) for key in keys), 5, 30, 90)
    assert list(read) == [(-1, 5, 1, 2, 0, 0), (4, 7, 1, -2, 9, 8), (4, 7, 2, 3, 9, 8)]
