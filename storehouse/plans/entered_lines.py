"""The nightly load of sales lines on the day they are entered."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storehouse.operators.facts import fact_sales_lines
from storehouse.operators.lines import distinct_by_id, few_keys
from storehouse.schemas import FACT_SALES_LINES
from storehouse.sinks.load_record import record_load
from storehouse.sinks.publish import append_table, has_part, read_table, table_parts
from storehouse.sinks.staging import Staging
from storehouse.sources.extracts import Extracts

REPORT = "run_day date, lines_added bigint, revenue_added decimal(31,2), lines_stored bigint"


def load_entered_lines(spark: SparkSession, source_root: str, warehouse: str, day: dt.date,
                       order_stores: DataFrame | None = None) -> tuple[int, Decimal]:
    """Add the lines entered on ``day`` to the stored ``fact_sales_lines``; their number and revenue.

    Stored lines stay untouched.  The first load of a warehouse also takes all lines
    entered earlier and those without a day of entry.  New lines appear all at once; a
    day that was loaded before adds nothing.  Every run goes into the load record.
    """
    ex = Extracts(spark, source_root)
    added, revenue = 0, Decimal(0)
    if not has_part(spark, warehouse, FACT_SALES_LINES.name, day.isoformat()):
        with Staging(spark) as staging:
            orders = ex.orders
            if table_parts(spark, warehouse, FACT_SALES_LINES.name):
                entered = few_keys(ex.entries.where(F.col("entered_on") == F.lit(day)).select("id"))
                lines = staging.stage(distinct_by_id(ex.items.join(entered, "id", "left_semi")), "entered-lines")
                # A night's lines belong to few orders; only these are joined.
                ids = few_keys(lines.select("order_id").distinct())
                orders = orders.join(ids, F.col("id") == F.col("order_id"), "left_semi")
                if order_stores is not None:
                    order_stores = order_stores.join(ids, "order_id", "left_semi")
            else:
                later = few_keys(ex.entries.where(F.col("entered_on") > F.lit(day)).select("id"))
                lines = distinct_by_id(ex.items.join(later, "id", "left_anti"))
            rows = fact_sales_lines(lines, orders, order_stores)
            result = append_table(rows, warehouse, FACT_SALES_LINES, label=day.isoformat())
        added, revenue = result.row_count, result.rows.agg(F.sum("total")).first()[0] or revenue
    record_load(spark, warehouse, f"load_entered_lines {day}", [(FACT_SALES_LINES.name, added, 0, added)])
    return added, revenue


def load_nights(spark: SparkSession, source_root: str, warehouse: str, days: Iterable[dt.date],
                order_stores: DataFrame | None = None) -> DataFrame:
    """Load several days one after another; per day the lines and revenue added and the lines then stored."""
    report = []
    for day in days:
        added, revenue = load_entered_lines(spark, source_root, warehouse, day, order_stores)
        report.append((day, added, revenue, read_table(spark, warehouse, FACT_SALES_LINES).count()))
    return spark.createDataFrame(report, REPORT)
