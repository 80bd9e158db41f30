"""Appending through named columns, and casting to declared types with rejects."""

from __future__ import annotations

from decimal import Decimal

from storehouse.operators.quality import conform_types
from storehouse.schemas import BIGINT, INT, MONEY, STRING, _spec
from storehouse.sinks.publish import append_table, publish_table, read_table

SPEC = _spec("facts", [("id", BIGINT), ("channel", STRING), ("quantity", INT),
                       ("total", MONEY)], widths={"channel": 5})


def test_append_matches_columns_by_name(spark, warehouse):
    publish_table(spark.createDataFrame([(1, "web", 2, None)], SPEC.schema), warehouse, SPEC)
    more = spark.createDataFrame([(Decimal("3.50"), 7, 2, "shop")],
                                 "total decimal(10,2), quantity int, id bigint, channel string")
    result = append_table(more, warehouse, SPEC, check_key=True)
    assert result.published
    got = sorted(tuple(r) for r in read_table(spark, warehouse, SPEC).collect())
    assert [(r[0], r[1], r[2]) for r in got] == [(1, "web", 2), (2, "shop", 7)]
    again = append_table(more, warehouse, SPEC, check_key=True)
    assert not again.published
    assert len(read_table(spark, warehouse, SPEC).collect()) == 2


def test_conform_types_rejects_overflow_bad_text_and_width(spark):
    raw = spark.createDataFrame(
        [(1, "web", 5, "12.5"), (2, "toolong", 5, "1.00"), (3, "web", 3000000000, "1"),
         (4, None, None, "12345678901"), (5, "shop", 1, "abc")],
        "id bigint, channel string, quantity bigint, total string")
    rows, rejects = conform_types(raw, SPEC)
    assert sorted(r["id"] for r in rows.collect()) == [1]
    assert dict(zip(rows.columns, [f.dataType for f in rows.schema.fields]))["total"] == MONEY
    found = {(r["id"], r["failed_column"]) for r in rejects.collect()}
    assert found == {(2, "channel"), (3, "quantity"), (4, "total"), (5, "total")}
