"""Versions of customers over several snapshots."""

from __future__ import annotations

import datetime as dt

import pytest

from storehouse import schemas
from storehouse.plans.history import (CUSTOMER_CHANGES, DIM_CUSTOMER_HISTORY, apply_customer_snapshot)
from storehouse.sinks.publish import read_table

JANUARY, MARCH, MAY = (dt.date(2025, month, 1) for month in (1, 3, 5))


def apply(spark, warehouse, day, *customers):
    snapshot = spark.createDataFrame([(i, name, None, None, city, None) for i, name, city in customers],
                                     schemas.DIM_CUSTOMER.schema)
    rows = apply_customer_snapshot(spark, snapshot, day, warehouse).collect()
    return sorted((r.id, r.name, r.city, r.valid_from, r.valid_to) for r in rows)


def test_versions_follow_the_snapshots(spark, warehouse):
    first = apply(spark, warehouse, JANUARY, (1, "Ann", "Oslo"), (2, "Bo", None), (3, "Cy", "Rome"))
    assert first == [(1, "Ann", "Oslo", JANUARY, None), (2, "Bo", None, JANUARY, None), (3, "Cy", "Rome", JANUARY, None)]
    # One moves, one stays with its null, one vanishes, one is new.
    changed = [(1, "Ann", "oslo"), (2, "Bo", None), (4, "Di", "Bern")]
    expected = [(1, "Ann", "Oslo", JANUARY, MARCH), (1, "Ann", "oslo", MARCH, None), (2, "Bo", None, JANUARY, None),
                (3, "Cy", "Rome", JANUARY, MARCH), (4, "Di", "Bern", MARCH, None)]
    assert apply(spark, warehouse, MARCH, *changed) == expected
    assert apply(spark, warehouse, MARCH, *changed) == expected
    counts = read_table(spark, warehouse, CUSTOMER_CHANGES).orderBy("applied_at").collect()
    assert [(r.new, r.changed, r.ended) for r in counts] == [(3, 0, 0), (1, 1, 1), (0, 0, 0)]
    # A customer who comes back gets a new version; the ended one stays.
    back = apply(spark, warehouse, MAY, *changed, (3, "Cy", "Rome"))
    assert back == sorted([*expected, (3, "Cy", "Rome", MAY, None)])


def test_a_corrected_snapshot_replaces_that_of_the_same_day(spark, warehouse):
    apply(spark, warehouse, JANUARY, (1, "Ann", "Oslo"))
    apply(spark, warehouse, MARCH, (1, "Ann", "Rme"), (2, "Bo", None))
    assert apply(spark, warehouse, MARCH, (1, "Ann", "Rome")) == [
        (1, "Ann", "Oslo", JANUARY, MARCH), (1, "Ann", "Rome", MARCH, None)]


def test_a_snapshot_with_repeated_ids_is_refused(spark, warehouse):
    before = apply(spark, warehouse, JANUARY, (1, "Ann", "Oslo"))
    with pytest.raises(ValueError):
        apply(spark, warehouse, MARCH, (1, "Ann", "Oslo"), (1, "Bo", "Rome"))
    assert len(read_table(spark, warehouse, DIM_CUSTOMER_HISTORY).collect()) == len(before)
