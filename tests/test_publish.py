"""Atomic, versioned publishing: all or nothing, newest marked version wins."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from storehouse.schemas import BIGINT, DATE, STRING, _spec
from storehouse.sinks.publish import (append_table, compact_table, current_version, has_part, publish_table,
                                      read_table, replace_dates, table_parts, upsert_part)

SPEC = _spec("things", [("id", BIGINT), ("label", STRING)])


def rows(spark, warehouse):
    return sorted(tuple(r) for r in read_table(spark, warehouse, SPEC).collect())


def test_new_version_replaces_old(spark, warehouse):
    assert rows(spark, warehouse) == []
    first = publish_table(spark.createDataFrame([(1, "a"), (2, "b")], SPEC.schema), warehouse,
                          SPEC, check_key=True)
    assert first.published and first.row_count == 2
    second = publish_table(spark.createDataFrame([(3, "c")], SPEC.schema), warehouse, SPEC,
                           check_key=True)
    assert second.published
    assert rows(spark, warehouse) == [(3, "c")]
    assert current_version(spark, warehouse, "things").endswith(second.path.rsplit("/", 1)[-1])


def test_refused_key_keeps_previous_version(spark, warehouse):
    publish_table(spark.createDataFrame([(1, "a")], SPEC.schema), warehouse, SPEC, check_key=True)
    bad = spark.createDataFrame([(2, "b"), (2, "again"), (None, "no key")],
                                "id bigint, label string")
    result = publish_table(bad, warehouse, SPEC, check_key=True)
    assert not result.published
    found = {(r["id"], r["row_count"]) for r in result.key_violations.collect()}
    assert found == {(None, 1), (2, 2)}
    assert rows(spark, warehouse) == [(1, "a")]


def test_failed_write_keeps_previous_version(spark, warehouse):
    publish_table(spark.createDataFrame([(1, "a")], SPEC.schema), warehouse, SPEC)
    # A value that fails at run time (ANSI cast error) aborts the write midway.
    broken = spark.range(1000).select(
        F.col("id"), F.expr("CAST(CASE WHEN id = 999 THEN 'x' ELSE '1' END AS INT)")
        .cast("string").alias("label"))
    with pytest.raises(Exception):
        publish_table(broken, warehouse, SPEC)
    assert rows(spark, warehouse) == [(1, "a")]


def test_unmarked_versions_are_ignored(spark, warehouse):
    publish_table(spark.createDataFrame([(1, "a")], SPEC.schema), warehouse, SPEC)
    spark.createDataFrame([(9, "half written")], SPEC.schema).write.parquet(
        f"{warehouse}/things/v99999999999999999999-stopped")
    assert rows(spark, warehouse) == [(1, "a")]
    assert len([p for p in os.listdir(f"{warehouse}/things") if p.startswith("v")]) == 2


DATED = _spec("dated", [("id", BIGINT), ("date_id", DATE), ("label", STRING)])


def files(warehouse, table):
    return {os.path.join(folder, f) for folder, _, names in os.walk(f"{warehouse}/{table}") for f in names}


def dated(spark, *rows):
    return spark.createDataFrame([(i, day and dt.date.fromisoformat(day), text) for i, day, text in rows],
                                 DATED.schema)


def stored(spark, warehouse):
    return {r.id: r.label for r in read_table(spark, warehouse, DATED).collect()}


def test_an_append_writes_its_own_rows_only(spark, warehouse):
    publish_table(spark.createDataFrame([(1, "a")], SPEC.schema), warehouse, SPEC)
    before = files(warehouse, "things")
    result = append_table(spark.createDataFrame([(2, "b")], SPEC.schema), warehouse, SPEC, check_key=True)
    assert result.published and result.row_count == 1
    assert before < files(warehouse, "things")
    assert [tuple(r) for r in spark.read.parquet(result.path).collect()] == [(2, "b")]
    assert rows(spark, warehouse) == [(1, "a"), (2, "b")]
    for bad in ([(1, "again")], [(3, "c"), (3, "c")]):
        assert not append_table(spark.createDataFrame(bad, SPEC.schema), warehouse, SPEC, check_key=True).published
    assert rows(spark, warehouse) == [(1, "a"), (2, "b")]


def test_repeated_work_counts_once(spark, warehouse):
    for text in ("first try", "second try"):
        append_table(spark.createDataFrame([(1, text)], SPEC.schema), warehouse, SPEC, label="monday")
    append_table(spark.createDataFrame([(2, "b")], SPEC.schema), warehouse, SPEC, label="tuesday")
    assert has_part(spark, warehouse, "things", "monday") and not has_part(spark, warehouse, "things", "friday")
    assert rows(spark, warehouse) == [(1, "second try"), (2, "b")]


def test_replaced_dates_and_changed_keys_read_as_one_table(spark, warehouse):
    publish_table(dated(spark, (1, "2025-01-01", "a"), (2, "2025-01-02", "b"), (3, "2025-01-03", "c"),
                        (4, None, "d")), warehouse, DATED)
    day = dt.date(2025, 1, 2)
    replace_dates(dated(spark, (5, "2025-01-02", "e")), warehouse, DATED, "date_id", day, day)
    assert stored(spark, warehouse) == {1: "a", 3: "c", 4: "d", 5: "e"}
    upsert_part(dated(spark, (1, "2025-01-01", "A"), (6, None, "f")), warehouse, DATED, "0")
    upsert_part(dated(spark, (6, None, "F")), warehouse, DATED, "1")
    assert stored(spark, warehouse) == {1: "A", 3: "c", 4: "d", 5: "e", 6: "F"}
    replace_dates(dated(spark), warehouse, DATED, "date_id", dt.date(2025, 1, 1), day)
    assert stored(spark, warehouse) == {3: "c", 4: "d", 6: "F"}
    compact_table(spark, warehouse, DATED, most_parts=1)
    assert len(table_parts(spark, warehouse, "dated")) == 1
    assert stored(spark, warehouse) == {3: "c", 4: "d", 6: "F"}
