"""Revenue operators beside the loaded rollups, and the rollup sort orders.

Each starts from the order-grain line summary (one partial aggregation of the
lines) and joins it to the orders at order grain.  Revenue is quantity x
price, summed over lines with both factors; NULL when nothing adds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storehouse.operators.facts import order_line_summary
from storehouse.operators.lines import left_join_spreading_nulls
from storehouse.schemas import MONEY_SUM, REVENUE_SUM


def _summary_with_orders(items: DataFrame, orders: DataFrame, *order_cols) -> DataFrame:
    header = orders.select(F.col("id").alias("order_id"), *order_cols)
    return order_line_summary(items).join(header, "order_id", "left")


def daily_revenue(items: DataFrame, orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per order date (and the order columns in ``by``): quantity, summed prices, revenue.

    Lines without a matching order fall in the NULL date.
    """
    joined = _summary_with_orders(items, orders, "order_date", *by)
    return joined.groupBy(F.col("order_date").alias("date_id"), *by).agg(
        F.sum("quantity").alias("total_quantity"),
        F.sum("total").cast(MONEY_SUM).alias("total_sales"),
        F.sum("revenue").cast(REVENUE_SUM).alias("revenue"))


def customer_order_frequency(items: DataFrame, orders: DataFrame,
                             min_orders: int = 0) -> DataFrame:
    """Per day and real customer: distinct orders with lines and their revenue.

    Unmatched lines form the (NULL, NULL) group with no orders.  Groups with
    fewer than ``min_orders`` orders are left out (no minimum by default).
    """
    joined = _summary_with_orders(items, orders, "order_date", "customer_id",
                                  F.col("id").alias("__matched"))
    grouped = joined.groupBy(F.col("order_date").alias("date_id"), "customer_id").agg(
        F.count("__matched").alias("total_orders"),
        F.sum("revenue").cast(REVENUE_SUM).alias("revenue"))
    return grouped.where(F.col("total_orders") >= min_orders) if min_orders else grouped


def sales_by_country_and_channel(items: DataFrame, orders: DataFrame,
                                 customers: DataFrame) -> DataFrame:
    """Per day, customer country and channel: quantity and revenue."""
    people = customers.select(F.col("id").alias("customer_id"), "country")
    header = left_join_spreading_nulls(
        orders.select("id", "order_date", "sales_channel", "customer_id"), people, "customer_id")
    joined = _summary_with_orders(items, header, "order_date", "sales_channel", "country")
    return joined.groupBy(F.col("order_date").alias("date_id"), "country", "sales_channel").agg(
        F.sum("quantity").alias("total_quantity"),
        F.sum("revenue").cast(REVENUE_SUM).alias("revenue"))


def sort_by_date(rollup: DataFrame) -> DataFrame:
    """A rollup ordered by ascending date, NULL dates last (a distributed range sort)."""
    return rollup.orderBy(F.col("date_id").asc_nulls_last())


def sort_by_order(totals: DataFrame) -> DataFrame:
    """Order totals ordered by ascending order id, NULL last."""
    return totals.orderBy(F.col("order_id").asc_nulls_last())
