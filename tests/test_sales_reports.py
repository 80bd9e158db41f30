"""Sales reports against their reference SQL; approximate ones within their error bounds."""

from __future__ import annotations

import pandas as pd
import pytest

from storehouse.plans import reference_sql, sales_reports
from tests.oracle import assert_same_rows, spark_rows

EXACT = [
    "daily_revenue", "customer_order_frequency", "sales_by_country_and_channel",
    "monthly_sales_by_supplier", "top_products_by_month", "channel_share_by_month",
    "category_yoy_growth", "rolling_7day_revenue_by_category", "average_order_value",
    "sales_cube_country_channel_category", "monthly_price_range_by_product",
    "sales_by_age_band_gender", "sales_by_weekday",
]


@pytest.mark.parametrize("dataset", ["small", "odd"])
@pytest.mark.parametrize("job", EXACT)
def test_report_matches_reference(spark, oracle, request, dataset, job):
    root = request.getfixturevalue(dataset)
    result = getattr(sales_reports, job)(spark, root)
    assert_same_rows(spark_rows(result), oracle.rows(root, reference_sql(job)))


@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_distinct_customers_within_five_percent(spark, oracle, request, dataset):
    root = request.getfixturevalue(dataset)
    estimate = dict(spark_rows(sales_reports.daily_distinct_customers_approx(spark, root))[1])
    exact = dict(oracle.rows(root, reference_sql("daily_distinct_customers_approx"))[1])
    assert estimate.keys() == exact.keys()
    assert all(abs(estimate[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_order_value_quantiles_within_rank_tolerance(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    lines = pd.read_parquet(f"{root}/order_items.parquet").drop_duplicates("id")
    orders = pd.read_parquet(f"{root}/customer_orders.parquet")
    lines = lines[lines["order_id"].isin(orders["id"])]
    revenue = (lines["quantity"].astype("float") * lines["unit_price"].astype("float"))
    per_order = revenue.groupby(lines["order_id"]).sum(min_count=1).fillna(0).sort_values()
    values = per_order.round(2).tolist()
    n = len(values)
    result = sales_reports.order_value_quantiles(spark, root).collect()
    assert [r["quantile"] for r in result] == [0.5, 0.9, 0.99]
    for row in result:
        allowed = {values[r - 1] for r in range(1, n + 1) if abs(r - row["quantile"] * n) <= 0.01 * n}
        assert round(float(row["value"]), 2) in allowed
