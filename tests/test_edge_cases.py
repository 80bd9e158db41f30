"""Hand-built extracts that pin the NULL and left-join rules of the warehouse jobs.

The rows are made up for this test: a repeated product in one order, a repeat
customer, an order without lines, a guest order, a NULL category and quantity,
a line without an order, a line whose order does not exist, and a leap day.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from storehouse import schemas
from storehouse.operators.lines import distinct_by_id
from storehouse.plans import inventory_reports, loads, quality, sales_reports
from storehouse.sources.extracts import Extracts

d = dt.date
ROWS = {
    "products": [{"id": 1, "category": "Laptops"}, {"id": 2, "category": "Tablets"},
                 {"id": 3, "category": None, "stock": -5}],
    "customers": [{"id": 1, "country": "Chile"}, {"id": 2, "country": "Peru"},
                  {"id": 3, "country": None}],
    "customer_orders": [
        {"id": 10, "order_date": d(2024, 2, 28), "customer_id": 1, "sales_channel": "online"},
        {"id": 11, "order_date": d(2024, 2, 28), "customer_id": 1,
         "sales_channel": "physical_store"},
        {"id": 12, "order_date": d(2024, 3, 1), "customer_id": 2,
         "sales_channel": "physical_store"},
        {"id": 13, "order_date": d(2024, 3, 1), "customer_id": 3, "sales_channel": "online"},
        {"id": 14, "order_date": d(2024, 3, 1), "customer_id": None, "sales_channel": "online"},
    ],
    "order_items": [
        {"id": 1, "order_id": 10, "product_id": 1, "quantity": 2, "unit_price": D("10.00")},
        {"id": 2, "order_id": 10, "product_id": 1, "quantity": 3, "unit_price": D("10.00")},
        {"id": 3, "order_id": 11, "product_id": 2, "quantity": 1, "unit_price": D("5.50")},
        {"id": 4, "order_id": 12, "product_id": 3, "quantity": 4, "unit_price": D("2.25")},
        {"id": 5, "order_id": 14, "product_id": 2, "quantity": None, "unit_price": D("7.00")},
        {"id": 6, "order_id": None, "product_id": 1, "quantity": 1, "unit_price": D("1.00")},
        {"id": 7, "order_id": 99, "product_id": 1, "quantity": 2, "unit_price": D("3.00")},
        {"id": 7, "order_id": 99, "product_id": 1, "quantity": 2, "unit_price": D("3.00")},
    ],
    "inventory_movements": [
        {"id": 1, "product_id": 1, "store_id": 1, "movement_date": d(2024, 2, 28),
         "movement_type": "inbound", "quantity": 10},
        {"id": 2, "product_id": 1, "store_id": 1, "movement_date": d(2024, 2, 28),
         "movement_type": "outbound", "quantity": 3},
        {"id": 3, "product_id": 1, "store_id": 1, "movement_date": d(2024, 3, 1),
         "movement_type": "outbound", "quantity": 9},
        {"id": 4, "product_id": 2, "store_id": 2, "movement_date": d(2024, 2, 29),
         "movement_type": "outbound", "quantity": 4},
    ],
}


def arrow_type(dtype):
    name = dtype.simpleString()
    if name.startswith("decimal"):
        return pa.decimal128(dtype.precision, dtype.scale)
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(),
            "date": pa.date32()}[name]


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    folder = tmp_path_factory.mktemp("edge")
    for name, spec in schemas.SOURCES.items():
        rows = ROWS.get(name, [])
        columns = {c: pa.array([r.get(c) for r in rows], arrow_type(t)) for c, t in spec.columns}
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda r: tuple((v is None, v) for v in r))


def test_fact_keeps_empty_orders_with_null_measures(spark, root, tmp_path):
    got = rows(loads.load_fact_sales(spark, root, str(tmp_path)))
    assert got == [
        (10, d(2024, 2, 28), 1, "online", 5, D("20.00")),
        (11, d(2024, 2, 28), 1, "physical_store", 1, D("5.50")),
        (12, d(2024, 3, 1), 2, "physical_store", 4, D("2.25")),
        (13, d(2024, 3, 1), 3, "online", None, None),
        (14, d(2024, 3, 1), None, "online", None, D("7.00")),
    ]


def test_rollups_keep_unmatched_lines_in_null_groups(spark, root, tmp_path):
    w = str(tmp_path)
    assert rows(loads.load_agg_daily_sales_product(spark, root, w)) == [
        (d(2024, 2, 28), 1, 5, D("20.00")), (d(2024, 2, 28), 2, 1, D("5.50")),
        (d(2024, 3, 1), 2, None, D("7.00")), (d(2024, 3, 1), 3, 4, D("2.25")),
        (None, 1, 3, D("4.00"))]
    assert [tuple(r)[1:] for r in loads.load_agg_daily_sales_channel(spark, root, w).collect()] \
        == [(d(2024, 2, 28), "online", 5, D("20.00")),
            (d(2024, 2, 28), "physical_store", 1, D("5.50")),
            (d(2024, 3, 1), "online", None, D("7.00")),
            (d(2024, 3, 1), "physical_store", 4, D("2.25")), (None, None, 3, D("4.00"))]
    assert [tuple(r) for r in loads.load_agg_daily_sales_category(spark, root, w).collect()] == [
        (1, d(2024, 2, 28), "Laptops", 5, D("20.00")), (2, d(2024, 2, 28), "Tablets", 1, D("5.50")),
        (3, d(2024, 3, 1), "Tablets", None, D("7.00")), (4, d(2024, 3, 1), None, 4, D("2.25")),
        (5, None, "Laptops", 3, D("4.00"))]
    assert rows(loads.load_agg_sales_country_channel(spark, root, w).drop("id")) == [
        (d(2024, 2, 28), "Chile", 6, D("25.50")), (d(2024, 3, 1), "Peru", 4, D("2.25")),
        (d(2024, 3, 1), None, None, D("7.00")), (None, None, 3, D("4.00"))]
    assert rows(loads.load_agg_frequent_customers(spark, root, w).drop("id")) == [
        (d(2024, 2, 28), 10, 5, D("20.00")), (d(2024, 2, 28), 11, 1, D("5.50")),
        (d(2024, 3, 1), 12, 4, D("2.25")), (d(2024, 3, 1), 14, None, D("7.00")),
        (None, None, 3, D("4.00"))]


def test_product_rollup_with_null_keys_is_refused(spark, root, tmp_path):
    w = str(tmp_path)
    loads.load_agg_daily_sales_product(spark, root, w)
    from storehouse.sinks.publish import current_version
    assert current_version(spark, w, "agg_daily_sales_product") is None


def test_orphan_line_is_found_once(spark, root):
    assert rows(quality.check_order_items_order_fk(spark, root)) == [
        (7, 99, 1, 2, D("3.00"))]


def test_inventory_fact_running_balance(spark, root):
    assert rows(inventory_reports.fact_inventory(spark, root)) == [
        (20240228, 1, 1, 7, 10, 3), (20240229, 2, 2, -4, 0, 4), (20240301, 1, 1, -2, 0, 9)]


def test_revenue_reports(spark, root):
    assert rows(sales_reports.daily_revenue(spark, root).drop("total_quantity")) == [
        (d(2024, 2, 28), D("25.50"), D("55.50")), (d(2024, 3, 1), D("9.25"), D("9.00")),
        (None, D("4.00"), D("7.00"))]
    assert rows(sales_reports.customer_order_frequency(spark, root)) == [
        (d(2024, 2, 28), 1, 2, D("55.50")), (d(2024, 3, 1), 2, 1, D("9.00")),
        (d(2024, 3, 1), None, 1, None), (None, None, 0, D("7.00"))]


def test_monthly_sales_by_store(spark, root):
    ex = Extracts(spark, root)
    stores = spark.createDataFrame([(11, 1), (12, 2)], "order_id bigint, store_id bigint")
    got = rows(sales_reports.monthly_sales_store(distinct_by_id(ex.items), ex.orders, stores))
    assert got == [
        (d(2024, 2, 1), 1, 1, D("5.50")), (d(2024, 2, 1), None, 5, D("50.00")),
        (d(2024, 3, 1), 2, 4, D("9.00")), (d(2024, 3, 1), None, None, None),
        (None, None, 3, D("7.00"))]


def test_revenue_operators_take_grouping_and_minimum(spark, root):
    from storehouse.operators import sales

    ex = Extracts(spark, root)
    lines = distinct_by_id(ex.items)
    by_channel = rows(sales.daily_revenue(lines, ex.orders, by=("sales_channel",))
                      .select("date_id", "sales_channel", "revenue"))
    assert by_channel == [
        (d(2024, 2, 28), "online", D("50.00")), (d(2024, 2, 28), "physical_store", D("5.50")),
        (d(2024, 3, 1), "online", None), (d(2024, 3, 1), "physical_store", D("9.00")),
        (None, None, D("7.00"))]
    frequent = rows(sales.customer_order_frequency(lines, ex.orders, min_orders=2))
    assert frequent == [(d(2024, 2, 28), 1, 2, D("55.50"))]
