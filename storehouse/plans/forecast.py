"""Demand forecast per product from order history.

A seasonal average over the whole history: the forecast for a future day is the
product's weighted mean of units sold on the same weekday since its first sale
(days without sales count as 0).  A week's weight halves every ``half_life_weeks``
weeks, so recent sales count most and a product last sold long ago still has a
small forecast.  Returns never push a forecast below 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storehouse.functions.calendar import iso_weekday
from storehouse.operators.lines import items_with_order
from storehouse.plans.loads import distinct_lines
from storehouse.sources.extracts import Extracts

HORIZON_DAYS = 28
HALF_LIFE_WEEKS = 8


def daily_units(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Units sold per (product, order date) over dated orders."""
    dated = items_with_order(lines, orders).where(
        F.col("order_date").isNotNull() & F.col("product_id").isNotNull())
    return dated.groupBy("product_id", F.col("order_date").alias("day")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))


def product_demand_forecast(spark: SparkSession, source_root: str,
                            horizon_days: int = HORIZON_DAYS,
                            half_life_weeks: int = HALF_LIFE_WEEKS) -> DataFrame:
    """Forecast units per product ever sold and day for the ``horizon_days`` after the last order."""
    ex = Extracts(spark, source_root)
    units = daily_units(distinct_lines(ex), ex.orders)
    latest = ex.orders.select(F.max("order_date")).scalar()
    keep = 0.5 ** (1 / half_life_weeks)  # of a week's weight in the week after
    weeks_ago = F.floor(F.datediff(latest, "day") / 7)
    per_weekday = units.groupBy("product_id", iso_weekday("day").alias("weekday")).agg(
        F.sum(F.col("units") * F.pow(F.lit(keep), weeks_ago)).alias("weighted_units"))
    weeks = F.floor(F.datediff(latest, F.min("day")) / 7) + 1
    products = units.groupBy("product_id").agg(
        ((1 - F.pow(F.lit(keep), weeks)) / (1 - keep)).alias("total_weight"))
    horizon = products.select(
        "product_id", "total_weight",
        F.explode(F.sequence(F.date_add(latest, 1), F.date_add(latest, horizon_days)))
        .alias("forecast_date"))
    joined = horizon.join(per_weekday.withColumnRenamed("weekday", "__weekday"),
                          (horizon["product_id"] == per_weekday["product_id"])
                          & (iso_weekday("forecast_date") == F.col("__weekday")), "left")
    return joined.select(
        horizon["product_id"], "forecast_date",
        F.greatest(F.coalesce(F.col("weighted_units") / F.col("total_weight"), F.lit(0.0)), F.lit(0.0))
        .alias("forecast_units"))
