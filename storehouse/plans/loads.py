"""Warehouse load jobs: one per table.

Each job reads the extracts under ``source_root`` with their declared schemas,
computes its table, publishes it as a new version under the warehouse folder
(all at once, see ``sinks.publish``) and returns the rows it wrote.  A rerun on
the same input publishes the same rows.  ``warehouse_root`` defaults to the
session's warehouse folder (``storehouse.session.warehouse_dir``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from storehouse import schemas
from storehouse.operators import dimensions, facts, rollups, sales
from storehouse.operators.lines import without_copies
from storehouse.session import warehouse_dir
from storehouse.sinks.load_record import record_load
from storehouse.sinks.publish import PublishResult, publish_table
from storehouse.sources.extracts import Extracts

log = logging.getLogger("storehouse")


def distinct_lines(ex: Extracts) -> DataFrame:
    """Order lines with repeated copies removed (one row per line id)."""
    return without_copies(ex.items)


# --- table definitions (pure; shared with the refresh jobs) -------------------

def fact_sales_rows(ex: Extracts, lines: DataFrame | None = None,
                    totals: DataFrame | None = None) -> DataFrame:
    return facts.fact_sales(ex.orders, lines if lines is not None else distinct_lines(ex), totals)


def order_sales_rows(ex: Extracts, lines: DataFrame | None = None) -> DataFrame:
    return facts.order_sales(ex.orders, lines if lines is not None else distinct_lines(ex))


def agg_daily_sales_product_rows(ex: Extracts, lines: DataFrame | None = None) -> DataFrame:
    return rollups.agg_daily_sales_product(lines if lines is not None else distinct_lines(ex), ex.orders)


def agg_daily_sales_channel_rows(ex: Extracts, lines: DataFrame | None = None) -> DataFrame:
    return rollups.agg_daily_sales_channel(order_sales_rows(ex, lines))


def agg_daily_sales_category_rows(ex: Extracts, lines: DataFrame | None = None) -> DataFrame:
    return rollups.agg_daily_sales_category(agg_daily_sales_product_rows(ex, lines), ex.products)


def agg_sales_country_channel_rows(ex: Extracts, lines: DataFrame | None = None) -> DataFrame:
    return rollups.agg_sales_country_channel(order_sales_rows(ex, lines), ex.customers)


def agg_frequent_customers_rows(ex: Extracts, lines: DataFrame | None = None) -> DataFrame:
    return rollups.agg_frequent_customers(order_sales_rows(ex, lines))


def number_rollup(table: str, rows: DataFrame, start=1) -> DataFrame:
    """Generated ids for the rollups whose key is a generated id."""
    if table == "agg_daily_sales_channel":
        return rollups.with_rollup_ids(rows, "sales_channel", start=start)
    if table == "agg_daily_sales_category":
        return rollups.with_rollup_ids(rows, "category", start=start)
    if table == "agg_sales_country_channel":
        return rollups.with_rollup_ids(rows, "country", start=start)
    if table == "agg_frequent_customers":
        return rollups.with_rollup_ids(rows, "customer_id", start=start)
    return rows


def recorded(spark: SparkSession, warehouse: str, result: PublishResult) -> PublishResult:
    """Report a load: its row count goes to the load record, and offending rows are published.

    Keys that are NULL or repeated become ``<table>_refused_keys``, rows with a broken
    reference ``<table>_unknown_<column>``.  A refused load counts as having written nothing.
    """
    written = result.row_count if result.published else 0
    record_load(spark, warehouse, f"load_{result.table}", [(result.table, None, None, written)])
    if not result.published:
        keys = publish_table(result.key_violations, warehouse,
                             table_like(f"{result.table}_refused_keys", result.key_violations))
        log.warning("%s refused; %d offending keys", result.table, keys.row_count)
    for column, broken in result.reference_violations.items():
        rows = publish_table(broken, warehouse, table_like(f"{result.table}_unknown_{column}", broken))
        log.warning("%s: %d rows with an unknown %s", result.table, rows.row_count, column)
    return result


def table_like(name: str, rows: DataFrame) -> schemas.TableSpec:
    """A table without a key for rows as they are."""
    return schemas.TableSpec(name, tuple((f.name, f.dataType) for f in rows.schema.fields), ())


def _publish_dimension(spark, source_root, warehouse_root, spec, build, source) -> DataFrame:
    ex = Extracts(spark, source_root)
    warehouse = warehouse_dir(spark, warehouse_root)
    return recorded(spark, warehouse, publish_table(build(ex.table(source)), warehouse, spec)).rows


# --- dimensions -----------------------------------------------------------------

def load_dim_customer(spark: SparkSession, source_root: str,
                      warehouse_root: str | None = None) -> DataFrame:
    """Publish dim_customer: customers as given, without e-mail."""
    return _publish_dimension(spark, source_root, warehouse_root, schemas.DIM_CUSTOMER,
                              dimensions.dim_customer, "customers")


def load_dim_product(spark: SparkSession, source_root: str,
                     warehouse_root: str | None = None) -> DataFrame:
    """Publish dim_product: products as given, without price and stock."""
    return _publish_dimension(spark, source_root, warehouse_root, schemas.DIM_PRODUCT,
                              dimensions.dim_product, "products")


def load_dim_store(spark: SparkSession, source_root: str,
                   warehouse_root: str | None = None) -> DataFrame:
    """Publish dim_store: stores as given, without the manager."""
    return _publish_dimension(spark, source_root, warehouse_root, schemas.DIM_STORE,
                              dimensions.dim_store, "stores")


def load_dim_employee(spark: SparkSession, source_root: str,
                      warehouse_root: str | None = None) -> DataFrame:
    """Publish dim_employee: employees as given."""
    return _publish_dimension(spark, source_root, warehouse_root, schemas.DIM_EMPLOYEE,
                              dimensions.dim_employee, "employees")


def load_dim_supplier(spark: SparkSession, source_root: str,
                      warehouse_root: str | None = None) -> DataFrame:
    """Publish dim_supplier: suppliers as given, without the contact."""
    return _publish_dimension(spark, source_root, warehouse_root, schemas.DIM_SUPPLIER,
                              dimensions.dim_supplier, "suppliers")


def dim_date_rows(ex: Extracts) -> DataFrame:
    return dimensions.dim_date(ex.orders, ex.movements)


def build_dim_date(spark: SparkSession, source_root: str,
                   warehouse_root: str | None = None) -> DataFrame:
    """Publish dim_date: one row per day between the first and last order or movement."""
    ex = Extracts(spark, source_root)
    warehouse = warehouse_dir(spark, warehouse_root)
    result = publish_table(dim_date_rows(ex), warehouse, schemas.DIM_DATE, check_key=True)
    return recorded(spark, warehouse, result).rows


# --- sales fact -------------------------------------------------------------------

def order_item_totals(spark: SparkSession, source_root: str) -> DataFrame:
    """Summed quantity and line price per order id over the lines, in order id order."""
    ex = Extracts(spark, source_root)
    return sales.sort_by_order(facts.order_item_totals(distinct_lines(ex)))


def publish_fact_sales(spark: SparkSession, source_root: str,
                       warehouse_root: str | None = None) -> PublishResult:
    ex = Extracts(spark, source_root)
    warehouse = warehouse_dir(spark, warehouse_root)
    return recorded(spark, warehouse, publish_table(fact_sales_rows(ex), warehouse, schemas.FACT_SALES,
                                                    sort_within=("date_id",)))


def load_fact_sales(spark: SparkSession, source_root: str,
                    warehouse_root: str | None = None) -> DataFrame:
    """Publish fact_sales: every order with the summed quantity and line prices of its lines."""
    return publish_fact_sales(spark, source_root, warehouse_root).rows


def fact_sales_date_keyed(spark: SparkSession, source_root: str) -> DataFrame:
    """The order-grain sales fact keyed by the integer calendar date."""
    ex = Extracts(spark, source_root)
    return facts.fact_sales_date_keyed(fact_sales_rows(ex))


# --- rollups ----------------------------------------------------------------------

def publish_rollup(spark: SparkSession, source_root: str, table: str,
                   warehouse_root: str | None = None,
                   lines: DataFrame | None = None) -> PublishResult:
    """Compute, number and publish one of the five daily rollups."""
    ex = Extracts(spark, source_root)
    builders = {
        "agg_daily_sales_product": agg_daily_sales_product_rows,
        "agg_daily_sales_channel": agg_daily_sales_channel_rows,
        "agg_daily_sales_category": agg_daily_sales_category_rows,
        "agg_sales_country_channel": agg_sales_country_channel_rows,
        "agg_frequent_customers": agg_frequent_customers_rows,
    }
    rows = number_rollup(table, builders[table](ex, lines))
    spec = schemas.WAREHOUSE[table]
    references = None
    if table == "agg_frequent_customers":
        references = {"customer_id": ("customer_id", ex.customers, "id")}
    # Generated ids are unique by construction; only the product rollup has a
    # natural key to check.
    warehouse = warehouse_dir(spark, warehouse_root)
    result = publish_table(rows, warehouse, spec,
                           check_key=table == "agg_daily_sales_product", references=references,
                           sort_within=("date_id",))
    return recorded(spark, warehouse, result)


def _ordered(rows: DataFrame) -> DataFrame:
    return rows.orderBy("id")


def load_agg_daily_sales_product(spark: SparkSession, source_root: str,
                                 warehouse_root: str | None = None) -> DataFrame:
    """Publish daily sales per product; refused (old table kept) if its key is NULL or repeated."""
    return publish_rollup(spark, source_root, "agg_daily_sales_product", warehouse_root).rows


def load_agg_daily_sales_channel(spark: SparkSession, source_root: str,
                                 warehouse_root: str | None = None) -> DataFrame:
    """Publish daily sales per sales channel, with generated ids."""
    return _ordered(publish_rollup(spark, source_root, "agg_daily_sales_channel",
                                   warehouse_root).rows)


def load_agg_daily_sales_category(spark: SparkSession, source_root: str,
                                  warehouse_root: str | None = None) -> DataFrame:
    """Publish daily sales per product category, ids in date order."""
    return _ordered(publish_rollup(spark, source_root, "agg_daily_sales_category",
                                   warehouse_root).rows)


def load_agg_sales_country_channel(spark: SparkSession, source_root: str,
                                   warehouse_root: str | None = None) -> DataFrame:
    """Publish daily sales per customer country, ids in date order."""
    return _ordered(publish_rollup(spark, source_root, "agg_sales_country_channel",
                                   warehouse_root).rows)


def load_agg_frequent_customers(spark: SparkSession, source_root: str,
                                warehouse_root: str | None = None) -> DataFrame:
    """Publish the per-order "frequent customers" rollup; broken customer ids are reported."""
    return _ordered(publish_rollup(spark, source_root, "agg_frequent_customers",
                                   warehouse_root).rows)


def assign_rollup_ids(spark: SparkSession, source_root: str) -> DataFrame:
    """Daily category rollup numbered by (date NULLs last, category NULLs last)."""
    ex = Extracts(spark, source_root)
    rows = agg_daily_sales_category_rows(ex)
    return rollups.with_rollup_ids(rows, "category").orderBy("id")
