"""Customer behaviour reports: lifetime, recency-frequency-monetary, cohorts, sequences.

All start from order-grain data: the lines are summarised once per order
(partial aggregation), then joined to orders at order grain.  Grouping by
customer uses partial aggregates, so a business account with a large share of
all orders costs one row per map task, not one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storehouse.functions.calendar import month_start
from storehouse.operators.facts import order_line_summary
from storehouse.operators.returns import order_counts, return_scores
from storehouse.operators.sequence import sequence_within_groups
from storehouse.plans.loads import distinct_lines
from storehouse.schemas import REVENUE_SUM
from storehouse.sources.extracts import Extracts

RFM_REFERENCE_DATE = dt.date(2026, 1, 1)


def _orders_with_revenue(ex: Extracts, how: str = "left") -> DataFrame:
    """Each order with its line revenue (NULL when nothing adds) and line count."""
    summary = order_line_summary(distinct_lines(ex)).select(
        F.col("order_id").alias("id"), "revenue", "line_count")
    return ex.orders.join(summary, "id", how)


def customer_rfm(spark: SparkSession, source_root: str,
                 reference_date: dt.date = RFM_REFERENCE_DATE) -> DataFrame:
    """Days since the last order, order count and spend per customer.

    Only dated orders of a known customer with at least one line count.
    """
    ex = Extracts(spark, source_root)
    orders = _orders_with_revenue(ex, how="inner").where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    per_customer = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("__last"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE_SUM).alias("monetary"))
    return per_customer.select(
        "customer_id",
        F.datediff(F.lit(reference_date), F.col("__last")).cast("int").alias("recency_days"),
        "frequency", "monetary")


def customer_lifetime_summary(spark: SparkSession, source_root: str) -> DataFrame:
    """Per customer: first and last order date, number of orders and lifetime revenue."""
    ex = Extracts(spark, source_root)
    per_customer = _orders_with_revenue(ex).where(F.col("customer_id").isNotNull()).groupBy(
        "customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("revenue").alias("revenue"))
    customers = ex.customers.select("id")
    joined = customers.join(per_customer, customers["id"] == per_customer["customer_id"], "left")
    return joined.select(
        "id", "first_order_date", "last_order_date",
        F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(REVENUE_SUM).alias("revenue"))


def _dated_customer_orders(ex: Extracts) -> DataFrame:
    return ex.orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def new_customers_by_month(spark: SparkSession, source_root: str) -> DataFrame:
    """Per month: customers ordering for the first time, and customers ordering at all."""
    ex = Extracts(spark, source_root)
    orders = _dated_customer_orders(ex)
    active_pairs = orders.select("customer_id", month_start("order_date").alias("month")).distinct()
    active = active_pairs.groupBy("month").agg(F.count(F.lit(1)).alias("active_customers"))
    first = orders.groupBy("customer_id").agg(month_start(F.min("order_date")).alias("month"))
    new = first.groupBy("month").agg(F.count(F.lit(1)).alias("new_customers"))
    return active.join(new, "month", "left").select(
        "month", F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"),
        "active_customers")


def cohort_retention(spark: SparkSession, source_root: str) -> DataFrame:
    """Customers of each first-order cohort ordering again k months later."""
    ex = Extracts(spark, source_root)
    orders = _dated_customer_orders(ex)
    active = orders.select("customer_id", month_start("order_date").alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = active.join(cohorts, "customer_id", "inner").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("month_offset"))
    counts = offsets.groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_month", "inner").select(
        "cohort_month", "month_offset", "cohort_size", "active_customers")


def customer_order_sequence(spark: SparkSession, source_root: str) -> DataFrame:
    """Each customer's orders numbered by date (then id), with days since the previous one."""
    ex = Extracts(spark, source_root)
    orders = _dated_customer_orders(ex).select("id", "customer_id", "order_date")
    seq = sequence_within_groups(orders, "customer_id", ["order_date", "id"],
                                 carry=["order_date"], number_col="order_number")
    return seq.select(
        "id", "customer_id", "order_date", F.col("order_number").cast("bigint"),
        F.datediff("order_date", "previous_order_date").cast("int").alias("days_since_previous"))


def top_customers_by_revenue(spark: SparkSession, source_root: str, top: int = 100) -> DataFrame:
    """The ``top`` customers by lifetime revenue (ties by customer id).

    The ranking keeps the best ``top`` rows per partition before merging them,
    so only ``top`` rows per task reach the final sort.
    """
    ex = Extracts(spark, source_root)
    orders = _orders_with_revenue(ex, how="inner").where(F.col("customer_id").isNotNull())
    per_customer = orders.groupBy("customer_id").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE_SUM).alias("revenue"),
        F.count(F.lit(1)).alias("order_count"))
    best = per_customer.orderBy(F.col("revenue").desc(), F.col("customer_id").asc()).limit(top)
    # The window runs over the ``top`` rows left after the limit.
    ranking = F.row_number().over(
        Window.orderBy(F.col("revenue").desc(), F.col("customer_id").asc()))
    return best.select(ranking.cast("int").alias("rank"), "customer_id", "revenue", "order_count")


SEGMENT_RULES = (
    ("champions", "r_score >= 4 AND f_score >= 4 AND m_score >= 4"),
    ("loyal", "f_score >= 4"),
    ("new", "r_score >= 4 AND f_score <= 2"),
    ("at_risk", "r_score <= 2 AND f_score >= 3"),
    ("hibernating", "r_score <= 2 AND f_score <= 2"),
)
DEFAULT_SEGMENT = "potential"


def _quintile_score(value: F.Column, cutoffs: F.Column, higher_is_better: bool) -> F.Column:
    """1..5 by the position of ``value`` among four quintile cutoffs."""
    above = sum((value > cutoffs[i]).cast("int") for i in range(4))
    score = above + 1
    return score if higher_is_better else (6 - score)


def customer_segments(spark: SparkSession, source_root: str,
                      reference_date: dt.date = RFM_REFERENCE_DATE) -> DataFrame:
    """Behavioural segments from recency, frequency and spend quintiles.

    Scores 1..5 per dimension come from approximate quintile cutoffs
    (``percentile_approx`` merges per-partition sketches; the cutoffs are a
    scalar subquery, not a broadcast of customers).  Segments then follow
    fixed rules on the scores, first match wins: champions, loyal, new,
    at_risk, hibernating, otherwise potential.
    """
    rfm = customer_rfm(spark, source_root, reference_date)
    probabilities = [0.2, 0.4, 0.6, 0.8]
    cutoffs = rfm.agg(
        F.percentile_approx("recency_days", probabilities).alias("r"),
        F.percentile_approx("frequency", probabilities).alias("f"),
        F.percentile_approx("monetary", probabilities).alias("m"))
    # One scalar subquery carries all three cutoff arrays, so the RFM pipeline
    # behind them runs once.
    cut = cutoffs.select(F.struct("r", "f", "m")).scalar()
    r_cut, f_cut, m_cut = cut.getField("r"), cut.getField("f"), cut.getField("m")
    scored = rfm.select(
        "customer_id", "recency_days", "frequency", "monetary",
        _quintile_score(F.col("recency_days"), r_cut, higher_is_better=False).alias("r_score"),
        _quintile_score(F.col("frequency"), f_cut, higher_is_better=True).alias("f_score"),
        _quintile_score(F.col("monetary"), m_cut, higher_is_better=True).alias("m_score"))
    segment = F.lit(DEFAULT_SEGMENT)
    for name, rule in reversed(SEGMENT_RULES):
        segment = F.when(F.expr(rule), F.lit(name)).otherwise(segment)
    return scored.withColumn("segment", segment)


def customer_return_scores(spark: SparkSession, source_root: str, days: int = 90) -> DataFrame:
    """Chance of each customer to order within ``days`` after the last order day, with a back-test.

    ``backtest_score`` is the same estimate made ``days`` earlier from the orders known
    then, and ``ordered_again`` tells whether the customer ordered since.
    """
    ex = Extracts(spark, source_root)
    counts = order_counts(ex.orders, days)
    known = counts.join(ex.customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    return (known.join(return_scores(counts, 0, "score"), "customer_id")
            .join(return_scores(counts, 1, "backtest_score"), "customer_id", "left")
            .select("customer_id", "score", "backtest_score",
                    (F.col("orders_0") > F.col("orders_1")).alias("ordered_again")))
