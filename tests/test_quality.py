"""Data-quality jobs against their reference SQL and against brute-force counts."""

from __future__ import annotations

import inspect

import pandas as pd
import pytest
from pyspark.sql import functions as F

from storehouse.operators import lines
from storehouse.plans import quality

JOBS = [
    "check_order_items_primary_key", "check_inventory_movements_primary_key",
    "check_agg_product_primary_key", "check_order_items_order_fk",
    "check_order_items_product_fk", "check_orders_customer_fk", "check_frequent_customers_fk",
    "check_inventory_movements_fk", "check_catalogue_fks", "conform_customers_types",
    "conform_products_types", "conform_fact_sales_types", "validate_customer_orders",
    "validate_order_items", "validate_inventory_movements", "deduplicate_order_items",
    "deduplicate_inventory_movements", "duplicate_customers_by_email", "orders_without_lines",
    "line_price_deviation", "reconcile_order_totals",
]


def run(job, spark, root, warehouse):
    fn = getattr(quality, job)
    if "warehouse_root" in inspect.signature(fn).parameters:
        return fn(spark, root, warehouse)
    return fn(spark, root)


def test_checks_find_planted_problems(spark, odd):
    # The dirty extracts hold repeated line ids and lines whose order is missing.
    assert quality.check_order_items_primary_key(spark, odd).count() > 0
    assert quality.check_order_items_order_fk(spark, odd).count() > 0
    assert quality.check_agg_product_primary_key(spark, odd).count() > 0


def test_profile_counts_every_column(spark, odd):
    result = quality.profile_source_tables(spark, odd).toPandas().set_index(["table", "column"])
    for table in ("customers", "order_items", "inventory_movements"):
        frame = pd.read_parquet(f"{odd}/{table}.parquet")
        for column in frame.columns:
            row = result.loc[(table, column)]
            assert row["row_count"] == len(frame)
            assert row["null_count"] == frame[column].isna().sum()
            assert row["distinct_count"] == frame[column].dropna().nunique()


@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_rollups_add_up_to_lines(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    rows = {r["table"]: r for r in quality.rollup_consistency_check(spark, root).collect()}
    assert len(rows) == 6
    assert all(r["consistent"] for r in rows.values())
    lines = pd.read_parquet(f"{root}/order_items.parquet").drop_duplicates("id")
    assert rows["agg_daily_sales_product"]["source_quantity"] == lines["quantity"].sum()


@pytest.mark.parametrize("check", [quality.check_order_items_product_fk, quality.check_order_items_order_fk,
                                   quality.check_inventory_movements_fk])
def test_copies_are_removed_from_broken_rows_only(spark, small, check):
    plan = check(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.find("Aggregate") < plan.find("LeftAnti")


def test_copies_in_a_large_table_are_removed_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(lines, "MOST_ROWS_PER_TASK", 10)
    rows = spark.range(500).selectExpr("id % 300 AS id", "id % 300 AS order_id")
    found = lines.distinct_by_id(rows, rows=500)
    assert found.count() == 300
    assert found.groupBy(F.spark_partition_id()).count().count() > 8


@pytest.mark.parametrize("most", [2_000_000, 10])
def test_rows_without_copies_are_not_shuffled(spark, monkeypatch, most):
    monkeypatch.setattr(lines, "MOST_BROADCAST_KEYS", most)
    monkeypatch.setattr(lines, "MOST_ROWS_PER_TASK", 50)
    rows = spark.range(520).selectExpr("nullif(id % 500, 0) AS id", "id % 500 AS order_id")
    found = lines.without_copies(rows)
    assert sorted(r.order_id for r in found.collect()) == list(range(500))
    first_branch = found._jdf.queryExecution().optimizedPlan().toString().startswith("Union")
    assert first_branch == (most > 20)
