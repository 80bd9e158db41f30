"""Loads whose facts refer only to rows that exist, and the stored inventory fact.

Lines and movements with a broken reference are set aside: they are published beside
the fact, each with the names of all its broken references.  Every load adds what it
read, set aside and wrote to the load record.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storehouse import schemas
from storehouse.functions.calendar import date_key
from storehouse.functions.measures import line_revenue
from storehouse.operators import inventory
from storehouse.operators.keys import assign_ids
from storehouse.operators.lines import left_join_spreading_nulls
from storehouse.operators.references import broken_references, lookup
from storehouse.plans import loads
from storehouse.plans.concurrent import run_concurrently
from storehouse.plans.inventory_reports import distinct_movements
from storehouse.plans.refresh import DIMENSIONS, dimension_rows
from storehouse.schemas import BIGINT, STRING, _spec
from storehouse.session import warehouse_dir
from storehouse.sinks.load_record import record_load
from storehouse.sinks.publish import publish_table
from storehouse.sinks.staging import Staging
from storehouse.sources.extracts import Extracts

log = logging.getLogger("storehouse")

_BROKEN = ("broken_references", T.ArrayType(STRING))
LINES_SET_ASIDE = _spec("fact_sales_lines_set_aside", [*schemas.FACT_SALES_LINES.columns, ("order_id", BIGINT), _BROKEN])
MOVEMENTS_SET_ASIDE = _spec("fact_inventory_set_aside", [*schemas.INVENTORY_MOVEMENTS.columns, _BROKEN])
#: The inventory fact with a generated id, as the warehouse declares it.
NUMBERED_INVENTORY = _spec("fact_inventory", [("id", BIGINT), *schemas.FACT_INVENTORY.columns],
                           key=schemas.FACT_INVENTORY.key)


def checked_lines(ex: Extracts) -> DataFrame:
    """The line-level sales fact of all lines, with ``order_id`` and ``broken_references``.

    Customers and stores are looked up per order, so lines are shuffled once for their
    order.  A line's store is that of its order id, whether or not the order exists.
    """
    orders = left_join_spreading_nulls(ex.orders, lookup(ex.customers, "customer_id"), "customer_id")
    stores = ex.order_stores.join(lookup(ex.stores, "store_id"), "store_id", "left")
    header = (orders.withColumn("has_order_id", F.lit(True)).drop("total").join(stores, "id", "full")
              .withColumnRenamed("id", "order_id"))
    lines = left_join_spreading_nulls(loads.distinct_lines(ex), header, "order_id")
    found = lines.join(lookup(ex.products, "product_id"), "product_id", "left")
    return found.select("id", date_key("order_date").alias("date_id"), "product_id", "customer_id", "store_id",
                        "sales_channel", "quantity", line_revenue().alias("total"), "order_id",
                        broken_references("order_id", "product_id", "customer_id", "store_id")
                        .alias("broken_references"))


def checked_movements(ex: Extracts) -> DataFrame:
    """Stock movements with ``broken_references``."""
    moves = distinct_movements(ex).join(lookup(ex.products, "product_id"), "product_id", "left")
    found = moves.join(lookup(ex.stores, "store_id"), "store_id", "left")
    return found.select(*schemas.INVENTORY_MOVEMENTS.column_names,
                        broken_references("product_id", "store_id").alias("broken_references"))


def load_verified_warehouse(spark: SparkSession, source_root: str,
                            warehouse_root: str | None = None) -> DataFrame:
    """Load five dimensions, the calendar and two facts in which every reference holds.

    The tables form a warehouse of their own, ``verified`` under the warehouse folder.
    Each is replaced all at once, dimensions first.  Returns per table the rows read
    (copies of an id once), set aside and written.
    """
    ex = Extracts(spark, source_root)
    warehouse = warehouse_dir(spark, warehouse_root) + "/verified"

    def whole(table: str, rows: DataFrame):
        written = publish_table(rows, warehouse, schemas.WAREHOUSE[table], check_key=True)
        if not written.published:
            raise ValueError(f"{table} has a NULL or repeated key")
        return table, written.row_count, 0, written.row_count

    def fact(checked: DataFrame, build, spec, set_aside):
        good = F.size("broken_references") == 0
        aside = publish_table(checked.where(~good), warehouse, set_aside)
        written = publish_table(build(checked.where(good)), warehouse, spec, sort_within=("date_id",))
        return spec.name, checked.count(), aside.row_count, written.row_count

    with Staging(spark) as staging:
        *report, lines, moves = run_concurrently([
            *[lambda t=t, s=s: whole(t, dimension_rows(ex, t, s)) for t, s in DIMENSIONS],
            lambda: whole("dim_date", loads.dim_date_rows(ex)),
            lambda: staging.stage(checked_lines(ex), "checked-lines"),
            lambda: staging.stage(checked_movements(ex), "checked-movements")])
        report += run_concurrently([
            lambda: fact(lines, lambda rows: rows, schemas.FACT_SALES_LINES, LINES_SET_ASIDE),
            lambda: fact(moves, inventory.fact_inventory, schemas.FACT_INVENTORY, MOVEMENTS_SET_ASIDE)])
    record_load(spark, warehouse, "load_verified_warehouse", report)
    return spark.createDataFrame(report, "table string, rows_read bigint, rows_set_aside bigint,"
                                         " rows_written bigint")


def load_fact_inventory(spark: SparkSession, source_root: str, warehouse_root: str | None = None) -> DataFrame:
    """Publish fact_inventory: daily units in and out and running stock, numbered by day, product and store.

    Movements whose product or store does not exist are loaded too; they are published
    as ``fact_inventory_unknown`` with the names of their broken references.
    """
    ex = Extracts(spark, source_root)
    warehouse = warehouse_dir(spark, warehouse_root)
    rows = assign_ids(inventory.fact_inventory(distinct_movements(ex)), schemas.FACT_INVENTORY.key)
    result = publish_table(rows, warehouse, NUMBERED_INVENTORY, sort_within=("date_id",))
    checked = (result.rows.join(lookup(ex.products, "product_id"), "product_id", "left")
               .join(lookup(ex.stores, "store_id"), "store_id", "left")
               .withColumn("broken_references", broken_references("product_id", "store_id")))
    unknown = publish_table(checked.where(F.size("broken_references") > 0), warehouse,
                            _spec("fact_inventory_unknown", [*NUMBERED_INVENTORY.columns, _BROKEN]))
    if unknown.row_count:
        log.warning("fact_inventory: %d rows name no product or store", unknown.row_count)
    record_load(spark, warehouse, "load_fact_inventory",
                [("fact_inventory", result.row_count, 0, result.row_count)])
    return result.rows
