"""Hard negatives against a plain search over all rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from storehouse.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, id string, rows int, key string"


def plain_search(rows, is_anchor, positives=5, negatives=5):
    fine = {}
    for row, vector, label in rows:
        if None in (row, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        fine[row] = min(fine.get(row, (label, vector)), (label, vector))
    whole = {row: [math.floor(256 * x) for x in vector] for row, (_, vector) in fine.items()}
    found = []
    for anchor in filter(is_anchor, fine):
        scored = sorted((-sum(a * b for a, b in zip(whole[anchor], whole[row])), row)
                        for row in fine if row != anchor)
        same = [s for s in scored if fine[s[1]][0] == fine[anchor][0]][:positives]
        other = [s for s in scored if fine[s[1]][0] != fine[anchor][0]]
        for top, positive in same:
            near = [s for s in other if -80 * top <= -100 * s[0] <= -100 * top][:negatives]
            found += [(anchor, positive, rank, row, -top, -score)
                      for rank, (score, row) in enumerate(near, 1)]
    return sorted(found)


def vectors(count: int, seed: int, sizes=(4,)):
    """Made-up vectors on a coarse grid, so that many scores are equal."""
    pick = random.Random(seed)
    return [(i - 20, [pick.randint(-4, 12) / 8 for _ in range(pick.choice(sizes))], pick.randint(0, 3))
            for i in range(count)]


def mined(spark, rows):
    table = spark.createDataFrame([(*r, "x", 1, "x") for r in rows], SCHEMA)
    return sorted(map(tuple, mining.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))


@pytest.mark.parametrize("rows_at_once,anchors_at_once", [(2048, 1024), (16, 3)])
def test_matches_a_plain_search(spark, monkeypatch, rows_at_once, anchors_at_once):
    monkeypatch.setattr(mining, "ROWS_AT_ONCE", rows_at_once)
    monkeypatch.setattr(mining, "ANCHORS_AT_ONCE", anchors_at_once)
    rows = vectors(150, 1, sizes=(4, 4, 4, 2, 6))
    # Odd rows: nothing to compare, values that are no numbers, an empty vector, repeats.
    rows += [(None, [1.0] * 4, 1), (200, None, 1), (210, [1.0] * 4, None), (220, [1.0, None, 1.0, 1.0], 1),
             (230, [1.0, float("nan"), 1.0, 1.0], 1), (240, [float("inf")] * 4, 1), (250, [], 1),
             rows[30], rows[31], (10, [2.0] * 4, 0), (11, [2.0] * 4, 0)]
    found = mined(spark, rows)
    assert found == plain_search(rows, lambda i: i % 10 == 0)
    assert len(found) > 100


def test_one_vector_shared_by_many_rows(spark, monkeypatch):
    monkeypatch.setattr(mining, "ROWS_AT_ONCE", 32)
    rows = [(i, [1.0, 0.5], i % 2) for i in range(200)]
    assert mined(spark, rows) == plain_search(rows, lambda i: i % 10 == 0)


def test_tables_without_anchors_or_rows(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(1, [1.0], 1), (2, [1.0], 2)]) == []
    assert mined(spark, [(10, [1.0], 1), (2, [1.0], 2)]) == []
