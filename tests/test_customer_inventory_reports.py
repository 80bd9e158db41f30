"""Customer and inventory reports against their reference SQL."""

from __future__ import annotations

import pytest

from storehouse.plans import customer_reports, inventory_reports, reference_sql
from tests.oracle import assert_same_rows, spark_rows

JOBS = {
    "customer_rfm": customer_reports, "customer_lifetime_summary": customer_reports,
    "new_customers_by_month": customer_reports, "cohort_retention": customer_reports,
    "customer_order_sequence": customer_reports, "top_customers_by_revenue": customer_reports,
    "fact_inventory": inventory_reports, "negative_stock_days": inventory_reports,
    "stock_on_hand": inventory_reports, "month_end_stock": inventory_reports,
    "catalogue_stock_reconciliation": inventory_reports,
    "sell_through_by_product": inventory_reports, "slow_moving_products": inventory_reports,
    "supplier_inbound_volume": inventory_reports,
    "inventory_value_by_store": inventory_reports, "stock_cover_days": inventory_reports,
}


@pytest.mark.parametrize("dataset", ["small", "odd"])
@pytest.mark.parametrize("job", sorted(JOBS))
def test_report_matches_reference(spark, oracle, request, dataset, job):
    root = request.getfixturevalue(dataset)
    result = getattr(JOBS[job], job)(spark, root)
    assert_same_rows(spark_rows(result), oracle.rows(root, reference_sql(job)),
                     ordered=job == "top_customers_by_revenue")


def test_stock_on_hand_equals_last_running_balance(spark, odd):
    fact = inventory_reports.fact_inventory(spark, odd).toPandas()
    last = fact.sort_values("date_id").groupby(["product_id", "store_id"]).tail(1)
    expected = dict(zip(zip(last.product_id, last.store_id), last.current_stock))
    actual = {(r.product_id, r.store_id): r.balance
              for r in inventory_reports.stock_on_hand(spark, odd).collect()}
    assert actual == expected
