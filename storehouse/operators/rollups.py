"""Daily sales rollups loaded into the warehouse.

Each rollup joins the order lines to what it groups by and sums quantity and
line price (``total_sales`` ignores quantity, as the warehouse has always
defined sales).  NULL keys form their own group, NULL inputs are skipped, an
all-NULL group sums to NULL and a day without lines has no row.  The rollups
read the lines, not the fact, because the order-grain fact has no product.

All functions expect one row per line id (see ``lines.distinct_by_id``).
Aggregations run partially before their shuffle, so a hot product or day
(product 3 is a tenth of all lines) costs one row per map task.

Rollups grouped by order attributes (channel, customer country, the order
itself) start from ``facts.order_sales``, which has the line totals of every order, and
the category rollup from the daily sales per product, so lines are joined to their orders
once per grain.  Sums of such sums equal the sums over lines, NULL-skipping included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storehouse.functions.measures import price_sum
from storehouse.operators.keys import assign_ids
from storehouse.operators.lines import few_keys, items_with_order, left_join_spreading_nulls
from storehouse.schemas import MONEY_SUM


def _resummed(quantity: str, sales: str, quantity_name: str = "total_quantity", sales_name: str = "total_sales"):
    return F.sum(quantity).alias(quantity_name), F.sum(sales).cast(MONEY_SUM).alias(sales_name)


def agg_daily_sales_product(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Quantity and summed line price per order date and product."""
    return items_with_order(items, orders).groupBy(F.col("order_date").alias("date_id"), "product_id").agg(
        F.sum("quantity").alias("total_quantity"), price_sum().alias("total_sales"))


def agg_daily_sales_category(product_days: DataFrame, products: DataFrame) -> DataFrame:
    """Daily sales per product, summed per order date and product category (exact text)."""
    catalogue = products.select(F.col("id").alias("product_id"), "category")
    return product_days.join(few_keys(catalogue), "product_id", "left").groupBy("date_id", "category").agg(
        *_resummed("total_quantity", "total_sales"))


def agg_daily_sales_channel(sales: DataFrame) -> DataFrame:
    """Quantity and summed line price per order date and sales channel (exact text)."""
    return sales.where("has_lines").groupBy(F.col("order_date").alias("date_id"), "sales_channel").agg(
        *_resummed("quantity", "total"))


def agg_sales_country_channel(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Quantity and summed line price per order date and customer country.

    Despite the table's name it has no channel: the country is the customer's.
    """
    people = customers.select(F.col("id").alias("customer_id"), "country")
    sold = sales.where("has_lines").select("order_id", "order_date", "customer_id", "quantity", "total")
    return left_join_spreading_nulls(sold, people, "customer_id", spread_by="order_id").groupBy(
        F.col("order_date").alias("date_id"), "country").agg(*_resummed("quantity", "total"))


def agg_frequent_customers(sales: DataFrame) -> DataFrame:
    """Per order date and *order*: summed quantity and summed line price.

    This is the warehouse's "frequent customers" table as it has always been
    computed: ``customer_id`` holds the order id and ``total_orders`` the units,
    with no threshold.  All lines without a matching order collapse into one all-NULL row.
    """
    order = F.when(F.col("has_order"), F.col("order_id"))
    return sales.where("has_lines").groupBy(F.col("order_date").alias("date_id"), order.alias("customer_id")).agg(
        *_resummed("quantity", "total", "total_orders", "total_spent"))


def with_rollup_ids(rollup: DataFrame, group_col: str, start=1) -> DataFrame:
    """Add consecutive ids in (date NULLs last, ``group_col`` NULLs last) order."""
    numbered = assign_ids(rollup, ["date_id", group_col], start=start)
    return numbered.select("id", *rollup.columns)
