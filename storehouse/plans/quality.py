"""Data-quality jobs over the extracts and the warehouse tables.

Checks return the offending rows.  Validation and conformance jobs also write
the accepted rows and a quarantine of rejected rows with every reason, as new
published versions under the warehouse folder, and log their counts.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storehouse import schemas
from storehouse.functions.measures import INBOUND, OUTBOUND, line_revenue
from storehouse.operators import quality
from storehouse.operators.keys import check_foreign_key, check_primary_key
from storehouse.operators.lines import distinct_by_id, without_copies
from storehouse.plans import loads
from storehouse.plans.concurrent import run_concurrently
from storehouse.plans.refresh import DATED_TABLES, rows_for, staged_sales
from storehouse.schemas import TableSpec, _spec
from storehouse.session import warehouse_dir
from storehouse.sinks.publish import publish_table
from storehouse.sinks.staging import Staging
from storehouse.sources.extracts import Extracts

log = logging.getLogger("storehouse")

REASON_SPEC = [("id", schemas.BIGINT), ("reason", schemas.STRING)]
DECLARED_CHANNELS = ("online", "physical_store")
MOVEMENT_TYPES = (INBOUND, OUTBOUND)


# --- primary and foreign keys ------------------------------------------------------

def check_order_items_primary_key(spark: SparkSession, source_root: str) -> DataFrame:
    """Order line ids that are NULL or carried by more than one row, with their row count."""
    return check_primary_key(Extracts(spark, source_root).items, ["id"])


def check_inventory_movements_primary_key(spark: SparkSession, source_root: str) -> DataFrame:
    """Stock movement ids that are NULL or carried by more than one row."""
    return check_primary_key(Extracts(spark, source_root).movements, ["id"])


def check_agg_product_primary_key(spark: SparkSession, source_root: str) -> DataFrame:
    """Keys (date, product) of the daily product rollup that are NULL in a part or repeated."""
    rows = loads.agg_daily_sales_product_rows(Extracts(spark, source_root))
    return check_primary_key(rows, ["date_id", "product_id"])


def check_order_items_order_fk(spark: SparkSession, source_root: str) -> DataFrame:
    """Order lines (one per id) whose non-NULL order id names no order."""
    ex = Extracts(spark, source_root)
    return distinct_by_id(check_foreign_key(ex.items, "order_id", ex.orders))


def check_order_items_product_fk(spark: SparkSession, source_root: str) -> DataFrame:
    """Order lines (one per id) whose non-NULL product id names no product."""
    ex = Extracts(spark, source_root)
    return distinct_by_id(check_foreign_key(ex.items, "product_id", ex.products))


def check_orders_customer_fk(spark: SparkSession, source_root: str) -> DataFrame:
    """Orders whose non-NULL customer id names no customer (guest orders pass)."""
    ex = Extracts(spark, source_root)
    return check_foreign_key(ex.orders, "customer_id", ex.customers)


def check_frequent_customers_fk(spark: SparkSession, source_root: str) -> DataFrame:
    """Rows of the frequent-customers rollup whose customer_id (an order id) names no customer."""
    ex = Extracts(spark, source_root)
    rows = loads.agg_frequent_customers_rows(ex)
    return check_foreign_key(rows, "customer_id", ex.customers).select(
        "date_id", "customer_id", "total_orders", "total_spent")


def _broken(child: DataFrame, table: str | None, column: str, parent: DataFrame) -> DataFrame:
    bad = check_foreign_key(child, column, parent)
    cols = [F.lit(table).alias("table")] if table else []
    return bad.select(*cols, F.lit(column).alias("column"), "id", F.col(column).alias("value"))


def check_inventory_movements_fk(spark: SparkSession, source_root: str) -> DataFrame:
    """One row per movement and reference (product, store) that names nothing."""
    ex = Extracts(spark, source_root)
    broken = _broken(ex.movements, None, "product_id", ex.products).unionByName(
        _broken(ex.movements, None, "store_id", ex.stores))
    # Copies of a movement break the same references, so only broken ones are compared.
    return broken.select("id", F.col("column").alias("failed_column"), "value").dropDuplicates(
        ["id", "failed_column"])


def check_catalogue_fks(spark: SparkSession, source_root: str) -> DataFrame:
    """Broken product-supplier, employee-store and store-manager references."""
    ex = Extracts(spark, source_root)
    return (_broken(ex.products, "products", "supplier_id", ex.suppliers)
            .unionByName(_broken(ex.employees, "employees", "store_id", ex.stores))
            .unionByName(_broken(ex.stores, "stores", "manager_id", ex.employees)))


# --- conformance to declared types ----------------------------------------------------

def _quarantine_spec(name: str, columns) -> TableSpec:
    return _spec(name, columns, key=())


def _conform_widths(spark, source_root, warehouse_root, table: str) -> DataFrame:
    ex = Extracts(spark, source_root)
    spec = schemas.SOURCES[table]
    df = ex.table(table).withColumn("__over", quality.width_failures_column(spec.widths))
    warehouse = warehouse_dir(spark, warehouse_root)
    passing = df.where(F.size("__over") == 0).drop("__over")
    publish_table(passing, warehouse, _spec(f"conformed_{table}", spec.columns, spec.key))
    failing = quality.width_violations(ex.table(table), spec.widths)
    result = publish_table(failing, warehouse, _quarantine_spec(
        f"quarantine_{table}", [("id", schemas.BIGINT), ("failed_column", schemas.STRING),
                                ("length", schemas.INT)]))
    return result.rows


def conform_customers_types(spark: SparkSession, source_root: str,
                            warehouse_root: str | None = None) -> DataFrame:
    """Customers over their declared text widths; passing rows go to the conformed table."""
    return _conform_widths(spark, source_root, warehouse_root, "customers")


def conform_products_types(spark: SparkSession, source_root: str,
                           warehouse_root: str | None = None) -> DataFrame:
    """Products with names or categories over their declared widths."""
    return _conform_widths(spark, source_root, warehouse_root, "products")


def fact_sales_type_rules():
    """Rules for the sales fact's target types: INT quantity, NUMERIC(10,2) total, VARCHAR(20)."""
    q = F.col("quantity")
    return [
        ("quantity", q.isNotNull() & ((q < -2147483648) | (q > 2147483647))),
        ("total", F.col("total").isNotNull() & (F.abs(F.col("total")) >= 100000000)),
        ("sales_channel", F.col("sales_channel").isNotNull()
         & (F.length("sales_channel") > 20)),
    ]


def conform_fact_sales_types(spark: SparkSession, source_root: str,
                             warehouse_root: str | None = None) -> DataFrame:
    """Fact rows whose quantity, total or channel does not fit the declared target types."""
    ex = Extracts(spark, source_root)
    tagged = quality.tag_failures(loads.fact_sales_rows(ex), fact_sales_type_rules())
    warehouse = warehouse_dir(spark, warehouse_root)
    publish_table(quality.accepted(tagged), warehouse, schemas.FACT_SALES, check_key=True)
    failing = quality.failures(tagged, reason_col="failed_column")
    return publish_table(failing, warehouse, _quarantine_spec(
        "quarantine_fact_sales", [("id", schemas.BIGINT),
                                  ("failed_column", schemas.STRING)])).rows


# --- validation with quarantine ---------------------------------------------------------

def validate_customer_orders(spark: SparkSession, source_root: str,
                             warehouse_root: str | None = None) -> DataFrame:
    """Orders without a date, with an unknown customer or an undeclared channel."""
    ex = Extracts(spark, source_root)
    flagged = quality.known_flag(ex.orders, "customer_id", ex.customers, "__customer_known")
    tagged = quality.tag_failures(flagged, [
        ("null_date", F.col("order_date").isNull()),
        ("unknown_customer", F.col("customer_id").isNotNull() & ~F.col("__customer_known")),
        ("unknown_channel", ~F.coalesce(F.col("sales_channel").isin(*DECLARED_CHANNELS),
                                        F.lit(False))),
    ])
    return _validate_with_repeats(spark, tagged, None, warehouse_root, "customer_orders",
                                  schemas.CUSTOMER_ORDERS)


def validate_order_items(spark: SparkSession, source_root: str,
                         warehouse_root: str | None = None) -> DataFrame:
    """Lines that cannot be attributed to an order or product, or lack quantity or price."""
    ex = Extracts(spark, source_root)
    seen = Observation(f"rows_{uuid.uuid4().hex}")
    lines = distinct_by_id(ex.items.observe(seen, F.count(F.lit(1)).alias("rows")))
    flagged = quality.known_flag(lines, "order_id", ex.orders, "__order_known")
    flagged = quality.known_flag(flagged, "product_id", ex.products, "__product_known")
    tagged = quality.tag_failures(flagged, [
        ("missing_order", ~F.col("__order_known")),
        ("missing_product", ~F.col("__product_known")),
        ("null_quantity", F.col("quantity").isNull()),
        ("null_price", F.col("unit_price").isNull()),
    ])
    return _validate_with_repeats(spark, tagged, seen, warehouse_root, "order_items",
                                  schemas.ORDER_ITEMS)


def validate_inventory_movements(spark: SparkSession, source_root: str,
                                 warehouse_root: str | None = None) -> DataFrame:
    """Movements that cannot be booked: unknown product or store, no date, type or quantity."""
    ex = Extracts(spark, source_root)
    seen = Observation(f"rows_{uuid.uuid4().hex}")
    moves = distinct_by_id(ex.movements.observe(seen, F.count(F.lit(1)).alias("rows")))
    flagged = quality.known_flag(moves, "product_id", ex.products, "__product_known")
    flagged = quality.known_flag(flagged, "store_id", ex.stores, "__store_known")
    tagged = quality.tag_failures(flagged, [
        ("missing_product", ~F.col("__product_known")),
        ("missing_store", ~F.col("__store_known")),
        ("null_date", F.col("movement_date").isNull()),
        ("unknown_type", ~F.coalesce(F.col("movement_type").isin(*MOVEMENT_TYPES),
                                     F.lit(False))),
        ("null_quantity", F.col("quantity").isNull()),
    ])
    return _validate_with_repeats(spark, tagged, seen, warehouse_root, "inventory_movements",
                                  schemas.INVENTORY_MOVEMENTS)


def _validate_with_repeats(spark, tagged, seen: Observation | None, warehouse_root, table,
                           spec: TableSpec) -> DataFrame:
    """Publish accepted rows and the quarantine; log accepted, quarantined, repeated counts.

    The tagged rows are staged once as Parquet, so both outputs and the counts
    come from the same evaluation of the joins; the staging folder is removed
    afterwards.
    """
    warehouse = warehouse_dir(spark, warehouse_root)
    with Staging(spark) as staging:
        staged = staging.stage(tagged, f"validate_{table}")
        accepted = publish_table(quality.accepted(staged).select(*spec.column_names), warehouse,
                                 _spec(f"accepted_{table}", spec.columns, spec.key))
        failing = publish_table(quality.failures(staged), warehouse,
                                _quarantine_spec(f"quarantine_{table}", REASON_SPEC))
        distinct_rows = staged.count()
    repeated = int(seen.get["rows"]) - distinct_rows if seen is not None else 0
    log.info("%s validation: accepted=%d quarantined=%d repeated=%d", table,
             accepted.row_count, distinct_rows - accepted.row_count, repeated)
    return failing.rows


# --- de-duplication ------------------------------------------------------------------------

def _deduplicate(spark, source_root, warehouse_root, table: str) -> DataFrame:
    ex = Extracts(spark, source_root)
    spec = schemas.SOURCES[table]
    result = publish_table(without_copies(ex.table(table)), warehouse_dir(spark, warehouse_root),
                           _spec(f"deduplicated_{table}", spec.columns, spec.key),
                           check_key=True)
    removed = ex.table(table).count() - result.row_count
    log.info("%s: removed %d repeated copies, kept %d rows", table, removed, result.row_count)
    return result.rows


def deduplicate_order_items(spark: SparkSession, source_root: str,
                            warehouse_root: str | None = None) -> DataFrame:
    """Order lines with repeated copies removed: one row per line id."""
    return _deduplicate(spark, source_root, warehouse_root, "order_items")


def deduplicate_inventory_movements(spark: SparkSession, source_root: str,
                                    warehouse_root: str | None = None) -> DataFrame:
    """Stock movements with repeated copies removed: one row per movement id."""
    return _deduplicate(spark, source_root, warehouse_root, "inventory_movements")


# --- profiling and reconciliation ----------------------------------------------------------

def profile_source_tables(spark: SparkSession, source_root: str) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every column of the eight extracts."""
    ex = Extracts(spark, source_root)
    out = None
    for name in schemas.SOURCES:
        part = quality.profile(ex.table(name), name)
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_customers_by_email(spark: SparkSession, source_root: str) -> DataFrame:
    """Customers whose trimmed, lower-cased e-mail is shared with another customer.

    Group sizes are counted with a partial aggregate and joined back, so a
    single address shared by very many customers never lands in one task.
    """
    ex = Extracts(spark, source_root)
    keyed = ex.customers.select("id", quality.normalized_email().alias("email_key")).where(
        F.col("email_key").isNotNull() & (F.col("email_key") != ""))
    sizes = keyed.groupBy("email_key").agg(F.count(F.lit(1)).alias("group_size")).where(
        F.col("group_size") >= 2)
    return keyed.join(sizes, "email_key", "inner").select("id", "email_key", "group_size")


def orders_without_lines(spark: SparkSession, source_root: str) -> DataFrame:
    """Orders that no order line refers to."""
    ex = Extracts(spark, source_root)
    orders = ex.orders
    ordered = ex.items.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return orders.join(ordered, orders["id"] == ordered["order_id"], "left_anti")


def line_price_deviation(spark: SparkSession, source_root: str) -> DataFrame:
    """Lines charged at a price other than their product's catalogue price."""
    ex = Extracts(spark, source_root)
    catalogue = ex.products.select(F.col("id").alias("__product"),
                                   F.col("unit_price").alias("catalogue_price"))
    lines = loads.distinct_lines(ex)
    joined = lines.join(catalogue, lines["product_id"] == catalogue["__product"], "inner")
    return joined.where(
        F.col("unit_price").isNotNull() & F.col("catalogue_price").isNotNull()
        & (F.col("unit_price") != F.col("catalogue_price"))
    ).select("id", "product_id", "unit_price", "catalogue_price",
             (F.col("unit_price") - F.col("catalogue_price")).alias("difference"))


def reconcile_order_totals(spark: SparkSession, source_root: str) -> DataFrame:
    """Each order with lines: recorded total against the revenue of its lines."""
    ex = Extracts(spark, source_root)
    per_order = loads.distinct_lines(ex).where(F.col("order_id").isNotNull()).groupBy(
        "order_id").agg(F.sum(line_revenue()).alias("line_revenue"),
                        F.sum("unit_price").alias("line_price_sum"))
    orders = ex.orders
    joined = orders.join(per_order, orders["id"] == per_order["order_id"], "inner")
    status = (F.when(F.col("total").isNull() | F.col("line_revenue").isNull(), "missing")
              .when(F.col("total") == F.col("line_revenue"), "match")
              .otherwise("mismatch"))
    return joined.select("id", F.col("total").alias("recorded_total"), "line_revenue",
                         "line_price_sum", status.alias("status"))


def rollup_consistency_check(spark: SparkSession, source_root: str) -> DataFrame:
    """Whether the fact and each rollup add up to the order lines they come from."""
    ex = Extracts(spark, source_root)
    lines = loads.distinct_lines(ex)
    money = schemas.T.DecimalType(30, 2)
    measures = {"fact_sales": ("quantity", "total"), "agg_frequent_customers": ("total_orders", "total_spent")}

    def sums(rows: DataFrame, quantity: str, sales: str):
        return tuple(rows.agg(F.sum(quantity).cast("bigint"), F.sum(sales).cast(money)).first())

    with Staging(spark) as staging:
        grouped = staged_sales(ex.orders, lines, staging)
        matched = lines.join(ex.orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
        all_lines, of_orders, *found = run_concurrently([
            lambda: sums(lines, "quantity", "unit_price"), lambda: sums(matched, "quantity", "unit_price"),
            *[lambda t=t: sums(rows_for(ex, t, sales=grouped), *measures.get(t, ("total_quantity", "total_sales")))
              for t in DATED_TABLES]])
    report = []
    for table, total in zip(DATED_TABLES, found):
        source = of_orders if table == "fact_sales" else all_lines
        report.append((table, *total, *source, total == source))
    return spark.createDataFrame(report, "table string, total_quantity bigint, total_sales decimal(30,2),"
                                         " source_quantity bigint, source_sales decimal(30,2), consistent boolean")
