"""Whole-warehouse rebuild and date-range refresh."""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from storehouse import schemas
from storehouse.plans import loads, refresh
from storehouse.sinks.load_record import read_load_record
from storehouse.sinks.publish import read_table, table_parts
from storehouse.sinks.staging import Staging
from storehouse.sources.extracts import Extracts
from tests.oracle import spark_rows


def table_rows(spark, warehouse, name, drop_id=False):
    df = read_table(spark, warehouse, schemas.WAREHOUSE[name])
    if drop_id and "id" in df.columns and name != "fact_sales":
        df = df.drop("id")
    return sorted(spark_rows(df)[1], key=repr)


def test_rebuild_twice_gives_the_same_tables(spark, odd, warehouse):
    first = {r["table"]: r for r in refresh.refresh_warehouse(spark, odd, warehouse).collect()}
    snapshot = {t: table_rows(spark, warehouse, t) for t in first}
    second = {r["table"]: r for r in refresh.refresh_warehouse(spark, odd, warehouse).collect()}
    assert len(first) == 12
    assert first == second
    assert {t: table_rows(spark, warehouse, t) for t in first} == snapshot
    # Lines without a dated order give NULL keys, so the product rollup is refused.
    assert first["agg_daily_sales_product"]["published"] is False
    assert all(r["published"] for t, r in first.items() if t != "agg_daily_sales_product")
    assert first["fact_sales"]["row_count"] == pd.read_parquet(
        f"{odd}/customer_orders.parquet").shape[0]


def test_range_refresh_replaces_only_the_range(spark, odd, warehouse, tmp_path):
    # An older extract: the same tables with December 2025 lines missing.
    older = tmp_path / "older"
    older.mkdir()
    for name in schemas.SOURCES:
        shutil.copyfile(f"{odd}/{name}.parquet", older / f"{name}.parquet")
    orders = pd.read_parquet(f"{odd}/customer_orders.parquet")
    december = orders[(orders.order_date >= dt.date(2025, 12, 1))].id
    lines = pq.read_table(f"{odd}/order_items.parquet")
    keep = pc.invert(pc.fill_null(pc.is_in(lines["order_id"], pa.array(december)), False))
    pq.write_table(lines.filter(keep), older / "order_items.parquet")

    refresh.refresh_warehouse(spark, str(older), warehouse)
    before = {t: table_rows(spark, warehouse, t) for t in refresh.DATED_TABLES}
    start, end = dt.date(2025, 12, 1), dt.date(2025, 12, 31)
    report = {r["table"]: r["row_count"] for r in
              refresh.refresh_days(spark, odd, start, end, warehouse).collect()}
    rerun = {r["table"]: r["row_count"] for r in
             refresh.refresh_days(spark, odd, start, end, warehouse).collect()}
    assert report == rerun

    ex = Extracts(spark, odd)
    lines_df = loads.distinct_lines(ex)
    for table in refresh.DATED_TABLES:
        if table == "agg_daily_sales_product":
            continue  # never published: its full load is refused
        after = read_table(spark, warehouse, schemas.WAREHOUSE[table])
        in_range = after.where(after.date_id.between(start, end))
        full = refresh.rows_for(ex, table, lines_df)
        expected = full.where(full.date_id.between(start, end))
        cols = [c for c in expected.columns]
        assert sorted(spark_rows(in_range.select(*cols))[1], key=repr) == sorted(
            spark_rows(expected.select(*cols))[1], key=repr)
        assert report[table] == expected.count()
        outside = [r for r in table_rows(spark, warehouse, table)
                   if not (r[1] is not None and start <= r[1] <= end)]
        old_outside = [r for r in before[table]
                       if not (r[1] is not None and start <= r[1] <= end)]
        assert outside == old_outside
        if "id" in after.columns and table != "fact_sales":
            ids = [r[0] for r in spark_rows(after.select("id"))[1]]
            assert len(ids) == len(set(ids))


def test_a_range_touches_only_its_own_lines_and_files(spark, odd, warehouse):
    start, end = dt.date(2025, 12, 1), dt.date(2025, 12, 31)
    ex = Extracts(spark, odd)
    orders = pd.read_parquet(f"{odd}/customer_orders.parquet").dropna(subset="order_date")
    wanted = set(orders[(orders.order_date >= start) & (orders.order_date <= end)].id)
    lines = refresh.lines_of_days(ex, start, end)
    assert {r.order_id for r in lines.collect()} <= wanted
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan

    refresh.refresh_warehouse(spark, odd, warehouse)
    stored = {f: f.stat().st_mtime_ns for f in Path(warehouse).rglob("*.parquet")}
    whole = []
    for _ in range(2):
        refresh.refresh_days(spark, odd, start, end, warehouse)
        # Whole tables, ids included, are the same after a rerun.
        whole.append({t: table_rows(spark, warehouse, t) for t in refresh.DATED_TABLES})
    assert whole[0] == whole[1]
    assert {f: f.stat().st_mtime_ns for f in stored} == stored
    for table in refresh.DATED_TABLES:
        newest = table_parts(spark, warehouse, table)[-1]
        days = spark.read.parquet(newest.path).select("date_id").distinct().collect()
        assert days and all(start <= r.date_id <= end for r in days)
        assert len(table_parts(spark, warehouse, table)) <= 2


def test_offending_rows_of_a_load_are_kept(spark, odd, warehouse):
    loads.load_agg_daily_sales_product(spark, odd, warehouse)
    keys = spark.read.parquet(f"{warehouse}/agg_daily_sales_product_refused_keys/*").collect()
    assert keys and all(r.date_id is None or r.product_id is None or r.row_count > 1 for r in keys)
    rollup = loads.load_agg_frequent_customers(spark, odd, warehouse)
    customers = set(pd.read_parquet(f"{odd}/customers.parquet").id)
    unknown = spark.read.parquet(f"{warehouse}/agg_frequent_customers_unknown_customer_id/*").collect()
    assert {r.id for r in unknown} == {r.id for r in rollup.collect()
                                       if r.customer_id is not None and r.customer_id not in customers}
    written = {r["table"]: r.rows_written for r in read_load_record(spark, warehouse).collect()}
    assert written == {"agg_daily_sales_product": 0, "agg_frequent_customers": rollup.count()}


def test_fact_and_rollups_do_not_read_the_lines_again(spark, odd):
    ex = Extracts(spark, odd)
    with Staging(spark) as staging:
        sales = refresh.staged_sales(ex.orders, loads.distinct_lines(ex), staging)
        for table in refresh.DATED_TABLES:
            files = refresh.rows_for(ex, table, sales=sales).inputFiles()
            assert not any("order_items" in f or "customer_orders" in f for f in files)
