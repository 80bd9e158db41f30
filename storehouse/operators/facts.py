"""Sales facts at order and line grain.

``total`` on the order-grain fact is the sum of the line prices, not quantity
times price: that is the warehouse's definition of sales.  The recorded
``customer_orders.total`` is never used; totals come from the lines only.  An
order without lines keeps NULL measures (never 0).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storehouse.functions.calendar import date_key
from storehouse.functions.measures import line_revenue, price_sum
from storehouse.operators.lines import left_join_spreading_nulls


def order_item_totals(items: DataFrame) -> DataFrame:
    """Summed quantity and summed line price per order id (NULL order ids form a group).

    Expects one row per line id.  Aggregating the lines *before* joining them to
    their orders is what keeps the fact's join one row per order.
    """
    return items.groupBy("order_id").agg(
        F.sum("quantity").alias("quantity"),
        price_sum().alias("total"),
    )


def order_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders and the totals of their lines, in one table for all that is grouped by order.

    ``has_order`` is NULL for lines whose order is missing, ``has_lines`` for orders
    without lines.  Lines without an order id are totalled in a row of their own.
    """
    headers = orders.select(F.col("id").alias("order_id"), "order_date", "customer_id", "sales_channel",
                            F.lit(True).alias("has_order"))
    totals = order_item_totals(items).withColumn("has_lines", F.lit(True))
    return headers.join(totals, "order_id", "full")


def fact_of_order_sales(sales: DataFrame) -> DataFrame:
    """The order-grain fact, as ``fact_sales`` defines it, from ``order_sales``."""
    return sales.where("has_order").select(
        F.col("order_id").alias("id"), F.col("order_date").alias("date_id"), "customer_id", "sales_channel",
        "quantity", "total")


def fact_sales(orders: DataFrame, items: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """One row per order with its date, customer, channel and line totals.

    ``totals`` may pass precomputed ``order_item_totals(items)``.
    """
    totals = totals if totals is not None else order_item_totals(items)
    totals = totals.where(F.col("order_id").isNotNull())
    joined = orders.join(totals, orders["id"] == totals["order_id"], "left")
    return joined.select(
        orders["id"].alias("id"),
        orders["order_date"].alias("date_id"),
        orders["customer_id"],
        orders["sales_channel"],
        totals["quantity"],
        totals["total"],
    )


def fact_sales_date_keyed(fact: DataFrame) -> DataFrame:
    """The order-grain fact with ``date_id`` replaced by the integer key ``yyyymmdd``.

    The calendar key is a pure function of the date, so it is computed in place
    rather than looked up in ``dim_date`` (no join, same values).
    """
    return fact.select("id", date_key("date_id").alias("date_id"), "customer_id",
                       "sales_channel", "quantity", "total")


def fact_sales_lines(items: DataFrame, orders: DataFrame,
                     order_stores: DataFrame | None = None) -> DataFrame:
    """One row per order line with date key, product, customer, store, channel and revenue.

    Orders carry no store; ``order_stores(order_id, store_id)``, unique by order,
    supplies it.  Orders are joined to their stores first (both order-grain), so
    the lines are shuffled once, on ``order_id``.
    """
    header = orders.select(F.col("id").alias("order_id"), "order_date", "customer_id",
                           "sales_channel")
    if order_stores is not None:
        header = header.join(order_stores.select("order_id", "store_id"), "order_id", "left")
    else:
        header = header.withColumn("store_id", F.lit(None).cast("bigint"))
    joined = left_join_spreading_nulls(items, header, "order_id")
    return joined.select(
        "id",
        date_key("order_date").alias("date_id"),
        "product_id",
        "customer_id",
        "store_id",
        "sales_channel",
        "quantity",
        line_revenue().alias("total"),
    )


def order_line_summary(items: DataFrame) -> DataFrame:
    """Per order id: summed quantity, summed line price, revenue and number of lines.

    ``revenue`` (quantity x price over lines with both factors) is NULL when
    nothing adds.  Reports that group by order attributes start from this
    order-grain summary, so lines are shuffled once, with partial aggregation,
    and every later join runs at order grain.
    """
    return items.groupBy("order_id").agg(
        F.sum("quantity").alias("quantity"),
        F.sum("unit_price").alias("total"),
        F.sum(line_revenue()).alias("revenue"),
        F.count(F.lit(1)).alias("line_count"),
    )
