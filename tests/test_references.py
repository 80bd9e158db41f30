"""Reference checks, loads that set broken rows aside, and the load record."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from storehouse import schemas
from storehouse.plans import reference_sql, references, verified
from storehouse.sinks.load_record import read_load_record
from storehouse.sinks.publish import read_table
from tests.oracle import assert_same_rows, spark_rows


def ids(root, table):
    return set(pd.read_parquet(f"{root}/{table}.parquet").id)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_reference_is_counted_and_broken_rows_are_kept(spark, oracle, data_dir, warehouse, folder):
    root = f"{data_dir}/{folder}"
    report = references.check_warehouse_references(spark, root, warehouse)
    assert_same_rows(spark_rows(report), oracle.rows(root, reference_sql("check_warehouse_references")))
    expected = {(r["table"], r.column_name): r.broken_rows for r in report.collect()}
    assert len(expected) == 12
    kept = read_table(spark, warehouse, references.BROKEN_REFERENCES).collect()
    found = pd.Series([(r["table"], r.column_name) for r in kept]).value_counts().to_dict()
    assert found == {k: n for k, n in expected.items() if n}
    customers = ids(root, "customers")
    assert all(json.loads(r.row)["customer_id"] not in customers for r in kept if r.dimension == "dim_customer")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_facts_hold_good_references_only(spark, oracle, data_dir, warehouse, folder):
    root = f"{data_dir}/{folder}"
    report = verified.load_verified_warehouse(spark, root, warehouse)
    assert_same_rows(spark_rows(report), oracle.rows(root, reference_sql("load_verified_warehouse")))
    own = f"{warehouse}/verified"
    lines = read_table(spark, own, schemas.FACT_SALES_LINES).toPandas()
    for column, table in (("product_id", "products"), ("customer_id", "customers"), ("store_id", "stores")):
        assert set(lines[column].dropna()) <= ids(root, table)
    aside = read_table(spark, own, verified.LINES_SET_ASIDE).collect()
    known = {c: ids(root, t) for c, t in (("order_id", "customer_orders"), ("product_id", "products"),
                                          ("customer_id", "customers"), ("store_id", "stores"))}
    assert aside and not {r.id for r in aside} & set(lines.id)
    for row in aside:
        assert row.broken_references == [c for c in known if row[c] is not None and row[c] not in known[c]]

    tables = (schemas.FACT_SALES_LINES, schemas.FACT_INVENTORY, schemas.DIM_CUSTOMER)
    before = [sorted(spark_rows(read_table(spark, own, t))[1], key=repr) for t in tables]
    verified.load_verified_warehouse(spark, root, warehouse)
    assert [sorted(spark_rows(read_table(spark, own, t))[1], key=repr) for t in tables] == before
    record = read_load_record(spark, own).collect()
    assert len(record) == 16 and len({r.loaded_at for r in record}) == 2
    assert {tuple(r)[2:] for r in record} == {tuple(r) for r in report.collect()}


def test_the_inventory_fact_is_numbered_and_reports_unknown_stores(spark, oracle, odd, warehouse):
    stored = verified.load_fact_inventory(spark, odd, warehouse)
    assert_same_rows(spark_rows(stored.drop("id")), oracle.rows(odd, reference_sql("fact_inventory")))
    rows = sorted(spark_rows(stored)[1])
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
    unknown = spark.read.parquet(f"{warehouse}/fact_inventory_unknown/*").collect()
    products, stores = ids(odd, "products"), ids(odd, "stores")
    assert {r.id for r in unknown} == {r[0] for r in rows if r[2] not in products or r[3] not in stores}
    assert sorted(spark_rows(verified.load_fact_inventory(spark, odd, warehouse))[1]) == rows
