"""Sales reports beside the warehouse tables.

*Revenue* here is quantity times price (``functions.measures``), next to the
warehouse's *sales* (summed line prices).  Lines count once per line id.
Reports that group by order attributes start from the order-grain line
summary (one partial aggregation of the lines) and join it to the orders at
order grain; reports that need a product attribute join the bounded product
catalogue to the lines, which Spark broadcasts when its size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storehouse.functions.calendar import iso_weekday, month_start
from storehouse.functions.measures import line_revenue
from storehouse.operators import sales
from storehouse.operators.facts import order_line_summary
from storehouse.operators.lines import items_with_order, left_join_spreading_nulls
from storehouse.plans.loads import distinct_lines
from storehouse.schemas import REVENUE_SUM
from storehouse.sources.extracts import Extracts

QUANTILES = (0.5, 0.9, 0.99)


def _order_summary_with(ex: Extracts, *order_cols: str, how: str = "left") -> DataFrame:
    """Order-grain line summary joined to the given order columns."""
    summary = order_line_summary(distinct_lines(ex))
    header = ex.orders.select(F.col("id").alias("order_id"), *order_cols)
    return summary.join(header, "order_id", how)


def _revenue_total(name: str = "revenue") -> F.Column:
    return F.sum("revenue").cast(REVENUE_SUM).alias(name)


def _revenue_total_or_zero(name: str = "revenue") -> F.Column:
    return F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE_SUM).alias(name)


def daily_revenue(spark: SparkSession, source_root: str) -> DataFrame:
    """Per order date (NULL for unmatched lines): quantity, summed prices and revenue."""
    ex = Extracts(spark, source_root)
    return sales.daily_revenue(distinct_lines(ex), ex.orders)


def customer_order_frequency(spark: SparkSession, source_root: str) -> DataFrame:
    """Per day and customer: distinct orders with lines and their revenue; no minimum."""
    ex = Extracts(spark, source_root)
    return sales.customer_order_frequency(distinct_lines(ex), ex.orders)


def sales_by_country_and_channel(spark: SparkSession, source_root: str) -> DataFrame:
    """Per day, customer country and channel: quantity and revenue."""
    ex = Extracts(spark, source_root)
    return sales.sales_by_country_and_channel(distinct_lines(ex), ex.orders, ex.customers)


def monthly_sales_by_supplier(spark: SparkSession, source_root: str) -> DataFrame:
    """Per month and supplier of the products sold: quantity and revenue."""
    ex = Extracts(spark, source_root)
    catalogue = ex.products.select(F.col("id").alias("product_id"), "supplier_id")
    lines = items_with_order(distinct_lines(ex), ex.orders).join(catalogue, "product_id", "left")
    return lines.groupBy(month_start("order_date").alias("month"), "supplier_id").agg(
        F.sum("quantity").alias("total_quantity"),
        F.sum(line_revenue()).cast(REVENUE_SUM).alias("revenue"))


def monthly_sales_store(items: DataFrame, orders: DataFrame,
                        order_stores: DataFrame) -> DataFrame:
    """Per calendar month and store: quantity and revenue.

    Orders carry no store; ``order_stores(order_id, store_id)``, unique by
    order, supplies it.  Unmapped or unmatched lines fall in the NULL store.
    """
    summary = order_line_summary(items)
    header = orders.select(F.col("id").alias("order_id"), "order_date").join(
        order_stores.select("order_id", "store_id"), "order_id", "left")
    joined = summary.join(header, "order_id", "left")
    return joined.groupBy(month_start("order_date").alias("month"), "store_id").agg(
        F.sum("quantity").alias("total_quantity"), _revenue_total())


def top_products_by_month(spark: SparkSession, source_root: str, top: int = 10) -> DataFrame:
    """The ``top`` products by revenue in each month (ties by product id).

    Ranking runs per month over one row per product sold that month, a set
    bounded by the catalogue.
    """
    ex = Extracts(spark, source_root)
    lines = items_with_order(distinct_lines(ex), ex.orders).where(
        F.col("order_date").isNotNull() & F.col("product_id").isNotNull())
    per_product = lines.groupBy(month_start("order_date").alias("month"), "product_id").agg(
        F.sum(line_revenue()).cast(REVENUE_SUM).alias("revenue"))
    ranking = Window.partitionBy("month").orderBy(F.col("revenue").desc_nulls_last(),
                                                  F.col("product_id").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(ranking).cast("int"))
    return ranked.where(F.col("rank") <= top).select("month", "rank", "product_id", "revenue")


def channel_share_by_month(spark: SparkSession, source_root: str) -> DataFrame:
    """Each channel's share of its month's revenue."""
    ex = Extracts(spark, source_root)
    joined = _order_summary_with(ex, "order_date", "sales_channel", how="inner").where(
        F.col("order_date").isNotNull())
    per_channel = joined.groupBy(month_start("order_date").alias("month"), "sales_channel").agg(
        _revenue_total_or_zero())
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return per_channel.select(
        "month", "sales_channel", "revenue",
        F.when(month_total != 0, F.col("revenue").cast("double") / month_total.cast("double"))
        .alias("share"))


def _category_lines(ex: Extracts) -> DataFrame:
    catalogue = ex.products.select(F.col("id").alias("product_id"), "category")
    return items_with_order(distinct_lines(ex), ex.orders).where(
        F.col("order_date").isNotNull()).join(catalogue, "product_id", "left")


def category_yoy_growth(spark: SparkSession, source_root: str) -> DataFrame:
    """Monthly revenue per category against the same month a year earlier."""
    ex = Extracts(spark, source_root)
    monthly = _category_lines(ex).groupBy("category", month_start("order_date").alias("month")).agg(
        F.coalesce(F.sum(line_revenue()), F.lit(0)).cast(REVENUE_SUM).alias("revenue"))
    prior = monthly.select(F.col("category").alias("__category"),
                           F.add_months("month", 12).alias("__month"),
                           F.col("revenue").alias("prior_revenue"))
    joined = monthly.join(
        prior, F.col("category").eqNullSafe(F.col("__category"))
        & (F.col("month") == F.col("__month")), "left")
    growth = F.when(F.col("prior_revenue") != 0,
                    F.col("revenue").cast("double") / F.col("prior_revenue").cast("double") - 1)
    return joined.select("category", "month", "revenue", "prior_revenue", growth.alias("growth"))


def rolling_7day_revenue_by_category(spark: SparkSession, source_root: str) -> DataFrame:
    """Per category and day with lines: revenue over that day and the six before it.

    The window runs per category over daily rows, at most one per calendar day.
    """
    ex = Extracts(spark, source_root)
    daily = _category_lines(ex).groupBy("category", F.col("order_date").alias("date_id")).agg(
        F.coalesce(F.sum(line_revenue()), F.lit(0)).cast(REVENUE_SUM).alias("revenue"))
    day_number = F.unix_date("date_id")
    week = Window.partitionBy("category").orderBy(day_number).rangeBetween(-6, 0)
    return daily.select("category", "date_id",
                        F.sum("revenue").over(week).cast("decimal(38,2)").alias("revenue_7d"))


def average_order_value(spark: SparkSession, source_root: str) -> DataFrame:
    """Per month and channel: orders with lines, mean order revenue and mean lines per order."""
    ex = Extracts(spark, source_root)
    joined = _order_summary_with(ex, "order_date", "sales_channel", how="inner").where(
        F.col("order_date").isNotNull())
    order_revenue = F.coalesce(F.col("revenue"), F.lit(0))
    return joined.groupBy(month_start("order_date").alias("month"), "sales_channel").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.avg(order_revenue.cast("double")).alias("avg_order_value"),
        F.avg(F.col("line_count").cast("double")).alias("avg_lines"))


def sales_cube_country_channel_category(spark: SparkSession, source_root: str) -> DataFrame:
    """Quantity and revenue for every subset of (country, channel, category), with subtotals.

    Lines are first reduced to one row per (country, channel, category); the
    cube then expands only that small base, not the lines.
    """
    ex = Extracts(spark, source_root)
    catalogue = ex.products.select(F.col("id").alias("product_id"), "category")
    people = ex.customers.select(F.col("id").alias("customer_id"), "country")
    header = left_join_spreading_nulls(
        ex.orders.select(F.col("id").alias("order_id"), "sales_channel", "customer_id"), people,
        "customer_id", spread_by="order_id")
    lines = distinct_lines(ex).join(catalogue, "product_id", "left").groupBy(
        "order_id", "category").agg(F.sum("quantity").alias("quantity"),
                                    F.sum(line_revenue()).alias("revenue"))
    base = lines.join(header, "order_id", "left").groupBy(
        "country", "sales_channel", "category").agg(
        F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"))
    cube = base.cube("country", "sales_channel", "category").agg(
        F.sum("quantity").alias("total_quantity"),
        F.sum("revenue").cast(REVENUE_SUM).alias("revenue"),
        F.grouping("country").alias("__g_country"),
        F.grouping("sales_channel").alias("__g_channel"),
        F.grouping("category").alias("__g_category"))
    rolled_up = F.concat_ws(",", F.when(F.col("__g_country") == 1, F.lit("country")),
                            F.when(F.col("__g_channel") == 1, F.lit("sales_channel")),
                            F.when(F.col("__g_category") == 1, F.lit("category")))
    return cube.select("country", "sales_channel", "category", rolled_up.alias("rolled_up"),
                       "total_quantity", "revenue")


def monthly_price_range_by_product(spark: SparkSession, source_root: str) -> DataFrame:
    """Per product and month: lowest, highest and quantity-weighted mean price charged."""
    ex = Extracts(spark, source_root)
    lines = items_with_order(distinct_lines(ex), ex.orders).where(
        F.col("product_id").isNotNull() & F.col("unit_price").isNotNull()
        & F.col("order_date").isNotNull())
    positive = F.col("quantity") > 0
    weighted = F.sum(F.when(positive, line_revenue()))
    units = F.sum(F.when(positive, F.col("quantity")))
    return lines.groupBy("product_id", month_start("order_date").alias("month")).agg(
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        F.count(F.lit(1)).alias("line_count"),
        (weighted.cast("double") / units.cast("double")).alias("avg_price"))


def age_band(age: str = "age") -> F.Column:
    """'18-19', '20-29', ..., '90-99', '100-100' or 'unknown' (NULL or outside 18..100)."""
    a = F.col(age)
    low = F.when(a < 20, F.lit(18)).otherwise(F.floor(a / 10) * 10)
    high = F.when(a < 20, F.lit(19)).when(a >= 100, F.lit(100)).otherwise(low + 9)
    band = F.concat(low.cast("string"), F.lit("-"), high.cast("string"))
    return F.when(a.isNull() | (a < 18) | (a > 100), F.lit("unknown")).otherwise(band)


def sales_by_age_band_gender(spark: SparkSession, source_root: str) -> DataFrame:
    """Revenue and distinct buyers by customer age band and gender (matched lines only)."""
    ex = Extracts(spark, source_root)
    joined = _order_summary_with(ex, "customer_id", how="inner")
    people = ex.customers.select(F.col("id").alias("customer_id"), "age", "gender")
    with_people = joined.join(people, "customer_id", "inner")
    return with_people.groupBy(age_band().alias("age_band"), "gender").agg(
        _revenue_total_or_zero(), F.countDistinct("customer_id").alias("buyers"))


def sales_by_weekday(spark: SparkSession, source_root: str) -> DataFrame:
    """Orders (with or without lines) and revenue by ISO weekday and channel."""
    ex = Extracts(spark, source_root)
    summary = order_line_summary(distinct_lines(ex))
    orders = ex.orders.where(F.col("order_date").isNotNull()).select(
        F.col("id").alias("order_id"), "order_date", "sales_channel")
    joined = orders.join(summary, "order_id", "left")
    return joined.groupBy(iso_weekday("order_date").cast("int").alias("weekday"),
                          "sales_channel").agg(F.count(F.lit(1)).alias("order_count"),
                                               _revenue_total_or_zero())


def order_value_quantiles(spark: SparkSession, source_root: str,
                          accuracy: int = 100000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of revenue per order with lines.

    ``percentile_approx`` merges per-partition sketches; with the default
    accuracy its rank error is 1/100000 of the number of orders.
    """
    ex = Extracts(spark, source_root)
    orders = _order_summary_with(ex, how="inner").select(
        F.coalesce(F.col("revenue"), F.lit(0)).cast(REVENUE_SUM).alias("order_revenue"))
    values = orders.agg(F.percentile_approx("order_revenue", list(QUANTILES), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("quantile"),
                         F.col("v").alias("value"))
    return values.select(F.explode(pairs).alias("p")).select(
        F.col("p.quantile").cast("double").alias("quantile"),
        F.col("p.value").cast(REVENUE_SUM).alias("value"))


def daily_distinct_customers_approx(spark: SparkSession, source_root: str,
                                    lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct customers ordering per day.

    Uses mergeable HLL sketches: each task builds one sketch per day and only
    sketches are shuffled.  Small days stay in the sketch's exact coupon mode;
    large ones have a relative standard error of about 1.04 / sqrt(2^lgK),
    0.8% at the default lgK = 14.
    """
    ex = Extracts(spark, source_root)
    orders = ex.orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    return orders.groupBy(F.col("order_date").alias("date_id")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).cast("double")
        .alias("approx_customers"))
