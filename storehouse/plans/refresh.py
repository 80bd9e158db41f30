"""Whole-warehouse and date-range refreshes.

``refresh_warehouse`` rebuilds every loaded table in dependency order:
dimensions and calendar, then the sales fact, then the rollups.  The order
lines are totalled once per order and once per day and product, and both are staged
as Parquet in the shared folder: the fact and all rollups are made from them, and
no table shuffles the lines again.  Each table is
published atomically (see ``sinks.publish``): a stop part-way leaves every
table either at its previous or at its new version, and running again simply
republishes the same rows.

``refresh_days`` replaces one inclusive range of order dates in the fact and
the five rollups.  Only the orders of the range and their lines are joined and
written: each table gets one part that replaces these dates (``sinks.publish``), and
its other files are not touched.  New generated ids continue after the largest id of
the other parts, so running the same range again gives the same rows the same ids.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storehouse import schemas
from storehouse.operators import facts, rollups
from storehouse.operators.keys import check_foreign_key
from storehouse.plans import loads
from storehouse.plans.concurrent import run_concurrently
from storehouse.operators.lines import distinct_by_id, few_keys
from storehouse.session import warehouse_dir
from storehouse.sinks.load_record import record_load
from storehouse.sinks.publish import (REPLACED, Version, compact_table, current_version, publish_table,
                                      replace_dates, table_parts)
from storehouse.sinks.staging import Staging
from storehouse.sources.extracts import Extracts

log = logging.getLogger("storehouse")

DIMENSIONS = (
    ("dim_customer", "customers"),
    ("dim_product", "products"),
    ("dim_store", "stores"),
    ("dim_employee", "employees"),
    ("dim_supplier", "suppliers"),
)
ROLLUPS = ("agg_daily_sales_product", "agg_daily_sales_channel", "agg_daily_sales_category",
           "agg_sales_country_channel", "agg_frequent_customers")
DATED_TABLES = ("fact_sales",) + ROLLUPS
REPORT_SCHEMA = "table string, row_count bigint, published boolean"


def dimension_rows(ex: Extracts, table: str, source: str) -> DataFrame:
    from storehouse.operators import dimensions

    return getattr(dimensions, table)(ex.table(source))


def rows_for(ex: Extracts, table: str, lines: DataFrame | None = None,
             sales: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """The rows of the fact or a rollup, from order lines or from ``sales``, their two groupings."""
    by_order, by_product = sales or (loads.order_sales_rows(ex, lines), loads.agg_daily_sales_product_rows(ex, lines))
    builders = {
        "fact_sales": lambda: facts.fact_of_order_sales(by_order),
        "agg_daily_sales_product": lambda: by_product,
        "agg_daily_sales_channel": lambda: rollups.agg_daily_sales_channel(by_order),
        "agg_daily_sales_category": lambda: rollups.agg_daily_sales_category(by_product, ex.products),
        "agg_sales_country_channel": lambda: rollups.agg_sales_country_channel(by_order, ex.customers),
        "agg_frequent_customers": lambda: rollups.agg_frequent_customers(by_order),
    }
    return builders[table]()


def _natural_key(table: str) -> bool:
    """Tables whose key comes from the data (checked); the others number their own ids."""
    return table not in ("agg_daily_sales_channel", "agg_daily_sales_category",
                         "agg_sales_country_channel", "agg_frequent_customers")


def staged_sales(orders: DataFrame, lines: DataFrame, staging: Staging) -> tuple[DataFrame, DataFrame]:
    """Lines totalled per order and per day and product, staged once for the fact and all rollups."""
    by_order, by_product = run_concurrently([
        lambda: staging.stage(facts.order_sales(orders, lines), "order-sales"),
        lambda: staging.stage(rollups.agg_daily_sales_product(lines, orders), "product-days")])
    return by_order, by_product


def refresh_warehouse(spark: SparkSession, source_root: str,
                      warehouse_root: str | None = None) -> DataFrame:
    """Rebuild all twelve warehouse tables; one report row per table.

    Phases run in dependency order -- dimensions and calendar, then the fact,
    then the rollups -- and the tables within a phase are published
    concurrently.  ``published`` is false when a table's key check refused it
    (its previous version stays current): the daily product rollup is refused
    whenever a line has no dated order or no product.  Broken customer
    references in the frequent-customers rollup are logged but do not block it.
    """
    ex = Extracts(spark, source_root)
    warehouse = warehouse_dir(spark, warehouse_root)

    def dimension(table, source):
        return lambda: publish_table(dimension_rows(ex, table, source), warehouse,
                                     schemas.WAREHOUSE[table], check_key=True)

    def rollup(table, sales):
        def run():
            rows = loads.number_rollup(table, rows_for(ex, table, sales=sales))
            result = publish_table(rows, warehouse, schemas.WAREHOUSE[table],
                                   check_key=_natural_key(table), sort_within=("date_id",))
            if table == "agg_frequent_customers":
                broken = check_foreign_key(result.rows, "customer_id", ex.customers).count()
                log.warning("agg_frequent_customers: %d rows name no customer", broken)
            return result
        return run

    with Staging(spark) as staging:
        first = [dimension(t, s) for t, s in DIMENSIONS]
        first.append(lambda: publish_table(loads.dim_date_rows(ex), warehouse, schemas.DIM_DATE,
                                           check_key=True))
        first.append(lambda: staged_sales(ex.orders, loads.distinct_lines(ex), staging))
        *dims, sales = run_concurrently(first)
        fact = publish_table(rows_for(ex, "fact_sales", sales=sales), warehouse,
                             schemas.FACT_SALES, check_key=True, sort_within=("date_id",))
        rolled = run_concurrently([rollup(t, sales) for t in ROLLUPS])
    report = [(r.table, r.row_count, r.published) for r in [*dims, fact, *rolled]]
    record_load(spark, warehouse, "refresh_warehouse",
                [(table, None, None, rows if published else 0) for table, rows, published in report])
    return spark.createDataFrame(report, REPORT_SCHEMA)


def last_month_of_orders(ex: Extracts) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar month of the latest order date."""
    row = ex.orders.agg(F.max("order_date").alias("d")).first()
    latest = row["d"]
    if latest is None:
        raise ValueError("no dated orders to refresh")
    first = latest.replace(day=1)
    following = (first + dt.timedelta(days=32)).replace(day=1)
    return first, following - dt.timedelta(days=1)


def refresh_days(spark: SparkSession, source_root: str, start: dt.date | None = dt.date(2025, 12, 1),
                 end: dt.date | None = dt.date(2025, 12, 31), warehouse_root: str | None = None,
                 load_missing: bool = True) -> DataFrame:
    """Replace dates ``start``..``end`` (inclusive) in the fact and the five rollups.

    The default is December 2025; None for either date stands for the calendar month
    of the latest order.  The range is stored whatever its keys are; ``check_*`` jobs
    report NULL or repeated ones.  A
    table never published before is first loaded in full when ``load_missing``
    is set (a refused full load leaves it empty outside the range).  Returns,
    per table, the number of its rows dated in the range.
    """
    ex = Extracts(spark, source_root)
    warehouse = warehouse_dir(spark, warehouse_root)
    if start is None or end is None:
        start, end = last_month_of_orders(ex)
    missing = [t for t in DATED_TABLES if current_version(spark, warehouse, t) is None]
    with Staging(spark) as staging:
        if load_missing and missing:
            whole = staged_sales(ex.orders, loads.distinct_lines(ex), staging)
            run_concurrently([lambda t=t: _load_whole(ex, warehouse, t, whole) for t in missing])
        lines = staging.stage(distinct_by_id(lines_of_days(ex, start, end)), "lines-of-days")
        orders = ex.orders.where(F.col("order_date").between(start, end))
        sales = staged_sales(orders, lines, staging)
        report = run_concurrently([lambda t=t: _refresh_table(ex, warehouse, t, start, end, sales)
                                   for t in DATED_TABLES])
    record_load(spark, warehouse, "refresh_days", [(table, None, None, rows) for table, rows in report])
    return spark.createDataFrame(report, "table string, row_count bigint")


def lines_of_days(ex: Extracts, start: dt.date, end: dt.date) -> DataFrame:
    """Order lines, copies included, of the orders dated ``start``..``end``.

    Lines have no date.  They are matched with the ids of the range's orders before
    anything is shuffled, as long as these ids fit into every executor; for a longer
    range Spark joins the two sides by order.
    """
    ids = ex.orders.where(F.col("order_date").between(start, end)).select(F.col("id").alias("order_id"))
    return ex.items.join(few_keys(ids), "order_id", "left_semi").select(*schemas.ORDER_ITEMS.column_names)


def _load_whole(ex, warehouse, table, sales) -> None:
    publish_table(loads.number_rollup(table, rows_for(ex, table, sales=sales)), warehouse,
                  schemas.WAREHOUSE[table], check_key=_natural_key(table), sort_within=("date_id",))


def _refresh_table(ex, warehouse, table, start, end, sales) -> tuple[str, int]:
    """Replace the range's rows of one table; the tables do not depend on each other."""
    spec = schemas.WAREHOUSE[table]
    fresh = rows_for(ex, table, sales=sales).where(F.col("date_id").between(start, end))
    if not _natural_key(table):
        fresh = loads.number_rollup(table, fresh, start=_next_id(ex.spark, warehouse, table, start, end))
    result = replace_dates(fresh, warehouse, spec, "date_id", start, end)
    compact_table(ex.spark, warehouse, spec, sort_within=("date_id",))
    return table, result.row_count


def _next_id(spark: SparkSession, warehouse: str, table: str, start: dt.date, end: dt.date) -> int:
    """One more than the largest id in the parts that a refresh of the range leaves in place."""
    coming = Version("", REPLACED, ("date_id", start.isoformat(), end.isoformat()))
    kept = [v.path for v in table_parts(spark, warehouse, table) if not coming.covers(v)]
    if not kept:
        return 1
    ids = spark.read.schema(schemas.WAREHOUSE[table].schema).parquet(*kept)
    return (ids.agg(F.max("id")).first()[0] or 0) + 1
