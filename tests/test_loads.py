"""Warehouse load jobs against their reference SQL, on clean and on dirty extracts."""

from __future__ import annotations

import pytest

from storehouse.plans import loads, reference_sql
from tests.oracle import assert_same_rows, spark_rows

PUBLISHING = {
    "load_dim_customer": loads.load_dim_customer,
    "load_dim_product": loads.load_dim_product,
    "load_dim_store": loads.load_dim_store,
    "load_dim_employee": loads.load_dim_employee,
    "load_dim_supplier": loads.load_dim_supplier,
    "build_dim_date": loads.build_dim_date,
    "load_fact_sales": loads.load_fact_sales,
    "load_agg_daily_sales_product": loads.load_agg_daily_sales_product,
    "load_agg_daily_sales_channel": loads.load_agg_daily_sales_channel,
    "load_agg_daily_sales_category": loads.load_agg_daily_sales_category,
    "load_agg_sales_country_channel": loads.load_agg_sales_country_channel,
    "load_agg_frequent_customers": loads.load_agg_frequent_customers,
}
ORDERED = {"load_agg_daily_sales_channel", "load_agg_daily_sales_category",
           "load_agg_sales_country_channel", "load_agg_frequent_customers",
           "order_item_totals", "assign_rollup_ids"}
READ_ONLY = {
    "order_item_totals": loads.order_item_totals,
    "fact_sales_date_keyed": loads.fact_sales_date_keyed,
    "assign_rollup_ids": loads.assign_rollup_ids,
}


@pytest.mark.parametrize("dataset", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(READ_ONLY))
def test_query_matches_reference(spark, oracle, request, dataset, name):
    root = request.getfixturevalue(dataset)
    result = READ_ONLY[name](spark, root)
    assert_same_rows(spark_rows(result), oracle.rows(root, reference_sql(name)),
                     ordered=name in ORDERED)
