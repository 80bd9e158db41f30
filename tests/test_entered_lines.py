"""Nightly loads of lines by their day of entry."""

from __future__ import annotations

import datetime as dt

from storehouse.plans import entered_lines
from storehouse.plans.entered_lines import load_entered_lines, load_nights
from storehouse.schemas import FACT_SALES_LINES
from storehouse.sinks.load_record import read_load_record
from storehouse.sinks.publish import read_table, table_parts
from tests.oracle import spark_rows


def test_each_night_adds_its_own_lines_once(spark, data_dir, tmp_path):
    root, warehouse = f"{data_dir}/odd", str(tmp_path / "w")
    days = [dt.date(2025, 12, 30), dt.date(2025, 12, 31)]
    report = load_nights(spark, root, warehouse, days).collect()
    assert [r.lines_stored for r in report] == [report[0].lines_added, sum(r.lines_added for r in report)]
    parts = table_parts(spark, warehouse, FACT_SALES_LINES.name)
    stored = spark_rows(read_table(spark, warehouse, FACT_SALES_LINES))[1]
    assert len({r[0] for r in stored}) == len(stored) == report[-1].lines_stored
    assert [load_entered_lines(spark, root, warehouse, day)[0] for day in days] == [0, 0]
    assert table_parts(spark, warehouse, FACT_SALES_LINES.name) == parts
    record = read_load_record(spark, warehouse).orderBy("loaded_at").collect()
    assert [r.rows_written for r in record] == [r.lines_added for r in report] + [0, 0]
    assert [r.job.split()[-1] for r in record] == [str(day) for day in days] * 2


def test_later_nights_join_only_the_orders_of_their_lines(spark, data_dir, tmp_path, monkeypatch):
    joined = []

    def counting(lines, orders, *stores):
        joined.append((orders.count(), lines.select("order_id").distinct().count()))
        return build(lines, orders, *stores)

    build = entered_lines.fact_sales_lines
    monkeypatch.setattr(entered_lines, "fact_sales_lines", counting)
    load_nights(spark, f"{data_dir}/odd", str(tmp_path / "w"), [dt.date(2025, 12, 30), dt.date(2025, 12, 31)])
    assert joined[1][0] <= joined[1][1] < joined[0][0]
