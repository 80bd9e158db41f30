"""Order lines that were entered after their order's date, and the revenue they bring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storehouse.functions.calendar import month_start
from storehouse.functions.measures import line_revenue
from storehouse.operators.lines import items_with_order
from storehouse.plans.loads import distinct_lines
from storehouse.schemas import REVENUE_SUM
from storehouse.sources.extracts import Extracts


def late_line_arrivals(spark: SparkSession, source_root: str) -> DataFrame:
    """Lines per number of days late, and the share of all lines entered by then.

    ``covered_share`` is what a stream that waits so many days takes in.  Lines without
    an order date or an entry day are left out.  The running total goes over one row per
    number of days, whatever the number of lines.
    """
    ex = Extracts(spark, source_root)
    dated = items_with_order(distinct_lines(ex).select("id", "order_id"), ex.orders).where("order_date IS NOT NULL")
    entered = dated.join(ex.entries.where("entered_on IS NOT NULL"), "id")
    # Lines on time or early are one group, of no days late.
    late = F.greatest(F.datediff("entered_on", "order_date"), F.lit(0))
    counts = entered.groupBy(late.alias("days_late")).agg(F.count("*").alias("line_count"))
    until = Window.orderBy("days_late").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.orderBy("days_late").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = F.sum("line_count").over(until) / F.sum("line_count").over(everything)
    return counts.withColumn("covered_share", share).where("days_late > 0")


def late_revenue_outlook(spark: SparkSession, source_root: str) -> DataFrame:
    """Each month's revenue at its close, so far, and as it will probably end.

    A line counts for the month of its order and is known from the month it was entered
    in.  The growth from one month of age to the next is that of all months which have
    reached it; a month still has the growth of all later ages before it.  Lines are
    summed to one row per month and age first, so what follows is a few hundred rows.
    """
    ex = Extracts(spark, source_root)
    dated = items_with_order(distinct_lines(ex), ex.orders).join(ex.entries.where("entered_on IS NOT NULL"), "id")
    month = month_start("order_date")
    age = F.greatest(F.months_between(month_start("entered_on"), month), F.lit(0)).cast("int")
    sums = dated.select(month.alias("month"), age.alias("age"), line_revenue().alias("revenue")).where(
        "month IS NOT NULL AND revenue IS NOT NULL").groupBy("month", "age").agg(
        F.sum("revenue").alias("revenue"))
    last = ex.entries.select(month_start(F.max("entered_on"))).scalar()
    oldest = F.months_between(last, "month").cast("int")
    ages = sums.where(F.col("month") <= last).groupBy("month").agg(
        F.map_from_entries(F.collect_list(F.struct("age", "revenue"))).alias("by_age")).select(
        "month", oldest.alias("oldest"), "by_age", F.explode(F.sequence(F.lit(0), oldest)).alias("age"))
    until = Window.partitionBy("month").orderBy("age")
    known = ages.select("month", "oldest", "age", F.sum(F.coalesce(F.try_element_at("by_age", "age"), F.lit(0)))
                        .over(until).cast(REVENUE_SUM).alias("known"))
    grown = known.withColumn("next", F.lead("known").over(until)).where("next IS NOT NULL").groupBy("age").agg(
        F.coalesce(F.try_divide(F.sum("next").cast("double"), F.sum("known").cast("double")), F.lit(1.0)).alias("growth"))
    older = Window.orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = grown.select(F.col("age").alias("oldest"), F.product("growth").over(older).alias("ahead"))
    return known.groupBy("month", "oldest").agg(
        F.min_by("known", "age").alias("revenue_at_close"), F.max_by("known", "age").alias("revenue_now")).join(
        ahead, "oldest", "left").select(
        "month", "revenue_at_close", "revenue_now",
        (F.col("revenue_now").cast("double") * F.coalesce("ahead", F.lit(1.0))).alias("expected_revenue"))
