"""Streaming versions of the incremental warehouse jobs.

Each job consumes whatever extract files are available (``availableNow``),
stores what each micro-batch adds or changes and returns the result.  Calling it again resumes from the checkpoint: files
already consumed are not read again and nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storehouse import schemas
from storehouse.functions.measures import signed_stock
from storehouse.operators.inventory import bookable
from storehouse.schemas import TableSpec, _spec
from storehouse.operators.lines import left_join_spreading_nulls
from storehouse.sinks.publish import append_table, compact_table, publish_table, read_table, table_parts, upsert_part
from storehouse.sources.extracts import Extracts
from storehouse.streaming.common import SEEN_IDS, first_copies, read_stream, run_to_completion, stream_paths

#: What each micro-batch adds to the stock per product and store.
STOCK_CHANGES = _spec(
    "stock_changes",
    [("product_id", schemas.BIGINT), ("store_id", schemas.BIGINT), ("balance", schemas.BIGINT),
     ("last_movement_date", schemas.DATE)],
    key=())
#: What each micro-batch adds to the totals per order.
ORDER_TOTALS = _spec(
    "order_item_totals",
    [("order_id", schemas.BIGINT), ("quantity", schemas.BIGINT), ("total", schemas.MONEY_SUM)],
    key=())
#: What each micro-batch adds to the totals per day and product.
DAILY_SALES_CHANGES = _spec("daily_sales_changes", schemas.AGG_DAILY_SALES_PRODUCT.columns, key=())
#: Lines that came before their order; their date is looked up whenever the totals are read.
WAITING_LINES = _spec("waiting_lines", schemas.ORDER_ITEMS.columns, key=())
#: A result of more parts is written as one after a run.
MOST_PARTS = 10
DEFAULT_LATENESS = "30 days"


def _compact(spark: SparkSession, tables: str, *specs) -> None:
    for spec in specs:
        compact_table(spark, tables, spec, MOST_PARTS)


def _summed(spark: SparkSession, tables: str, spec: TableSpec,
            combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The stored changes of all micro-batches combined; many parts are written as one."""
    rows = combine(read_table(spark, tables, spec))
    if len(table_parts(spark, tables, spec.name)) > MOST_PARTS:
        rows = publish_table(rows, tables, spec).rows
    return rows


def _order_dates(spark: SparkSession, source_root: str) -> DataFrame:
    return Extracts(spark, source_root).orders.select(
        F.col("id").alias("order_id"), F.col("order_date").alias("date_id"), F.lit(True).alias("known"))


def _daily_totals(lines: DataFrame, quantity: str = "quantity", price: str = "unit_price") -> DataFrame:
    return lines.groupBy("date_id", "product_id").agg(
        F.sum(quantity).alias("total_quantity"), F.sum(price).cast(schemas.MONEY_SUM).alias("total_sales"))


def _summed_days(changes: DataFrame) -> DataFrame:
    return _daily_totals(changes, "total_quantity", "total_sales")


def _order_totals(lines: DataFrame, price: str = "unit_price") -> DataFrame:
    return lines.groupBy("order_id").agg(
        F.sum("quantity").alias("quantity"), F.sum(price).cast(schemas.MONEY_SUM).alias("total"))


def streaming_daily_sales_by_product(spark: SparkSession, source_root: str,
                                     state_root: str | None = None,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily quantity and summed line price per product, kept current as lines arrive.

    A micro-batch stores the sums of its own new lines.  Lines whose order is not known
    yet are stored as they are: they count under no date until their order appears.
    """
    paths = stream_paths(spark, "daily_sales_by_product", source_root, state_root)
    lines = read_stream(spark, source_root, "order_items", max_files_per_trigger)
    orders = _order_dates(spark, source_root)

    def store(batch: DataFrame, batch_id: int) -> None:
        dated = left_join_spreading_nulls(first_copies(batch, paths.tables, batch_id), orders, "order_id").persist()
        waits = F.col("known").isNull() & F.col("order_id").isNotNull()
        append_table(_daily_totals(dated.where(~waits)), paths.tables, DAILY_SALES_CHANGES, label=str(batch_id))
        append_table(dated.where(waits), paths.tables, WAITING_LINES, label=str(batch_id))
        dated.unpersist()

    run_to_completion(lines.writeStream.foreachBatch(store), paths.checkpoint)
    _compact(spark, paths.tables, WAITING_LINES, SEEN_IDS)
    changes = _summed(spark, paths.tables, DAILY_SALES_CHANGES, _summed_days)
    waiting = read_table(spark, paths.tables, WAITING_LINES).join(orders, "order_id", "left")
    return _summed_days(changes.unionByName(_daily_totals(waiting)))


def streaming_inventory_balance(spark: SparkSession, source_root: str,
                                state_root: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stock on hand per product and store, kept current as movements arrive.

    No watermark applies: a movement dated before earlier arrivals still counts.
    """
    paths = stream_paths(spark, "inventory_balance", source_root, state_root)
    moves = read_stream(spark, source_root, "inventory_movements", max_files_per_trigger)

    def balances(rows: DataFrame, quantity: Column, date: str) -> DataFrame:
        return rows.groupBy("product_id", "store_id").agg(
            F.coalesce(F.sum(quantity), F.lit(0)).alias("balance"), F.max(date).alias("last_movement_date"))

    def store(batch: DataFrame, batch_id: int) -> None:
        new = bookable(first_copies(batch, paths.tables, batch_id))
        append_table(balances(new, signed_stock(), "movement_date"), paths.tables, STOCK_CHANGES, label=str(batch_id))

    run_to_completion(moves.writeStream.foreachBatch(store), paths.checkpoint)
    _compact(spark, paths.tables, SEEN_IDS)
    return _summed(spark, paths.tables, STOCK_CHANGES,
                   lambda rows: balances(rows, F.col("balance"), "last_movement_date"))


def streaming_fact_sales(spark: SparkSession, source_root: str,
                         state_root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The order-grain sales fact, kept current as order lines arrive.

    Each micro-batch stores what its new lines add to the totals of their orders, and the
    fact rows of these orders; the first one stores the whole fact.  Totals of lines whose
    order is not known yet wait among the stored totals.  A later run starts with the
    orders that are new or changed since the last one, and gives them the totals stored so far.
    """
    paths = stream_paths(spark, "fact_sales", source_root, state_root)
    lines = read_stream(spark, source_root, "order_items", max_files_per_trigger)
    orders = Extracts(spark, source_root).orders.select(
        "id", F.col("order_date").alias("date_id"), "customer_id", "sales_channel")

    def summed(changes: DataFrame) -> DataFrame:
        return _order_totals(changes, "total")

    def facts(headers: DataFrame, totals: DataFrame, how: str) -> DataFrame:
        return headers.join(totals.withColumnRenamed("order_id", "id"), "id", how)

    def stored() -> bool:
        return bool(table_parts(spark, paths.tables, schemas.FACT_SALES.name))

    def store(batch: DataFrame, batch_id: int) -> None:
        new = _order_totals(first_copies(batch, paths.tables, batch_id))
        touched = append_table(new, paths.tables, ORDER_TOTALS, label=str(batch_id)).rows
        if len(table_parts(spark, paths.tables, ORDER_TOTALS.name)) > 1:
            changes = read_table(spark, paths.tables, ORDER_TOTALS)
            touched = summed(changes.join(touched.select("order_id"), "order_id", "left_semi"))
        if stored():
            upsert_part(facts(orders, touched, "inner"), paths.tables, schemas.FACT_SALES, str(batch_id))
        else:
            publish_table(facts(orders, touched, "left"), paths.tables, schemas.FACT_SALES)

    if stored():
        old = read_table(spark, paths.tables, schemas.FACT_SALES)
        same = F.struct(*[orders[c] for c in orders.columns]).eqNullSafe(F.struct(*[old[c] for c in orders.columns]))
        changed = orders.join(old, (orders["id"] == old["id"]) & same, "left_anti")
        totals = summed(read_table(spark, paths.tables, ORDER_TOTALS))
        upsert_part(facts(changed, totals, "left"), paths.tables, schemas.FACT_SALES)

    run_to_completion(lines.writeStream.foreachBatch(store), paths.checkpoint)
    if not stored():
        no_totals = spark.createDataFrame([], ORDER_TOTALS.schema)
        publish_table(facts(orders, no_totals, "left"), paths.tables, schemas.FACT_SALES)
    _summed(spark, paths.tables, ORDER_TOTALS, summed)
    _compact(spark, paths.tables, SEEN_IDS, schemas.FACT_SALES)
    return read_table(spark, paths.tables, schemas.FACT_SALES)


def streaming_sales_with_watermark(spark: SparkSession, source_root: str,
                                   lateness: str = DEFAULT_LATENESS,
                                   state_root: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily quantity and line prices per product, dropping lines too late for their date.

    Event time is the order date.  A day is closed once earlier micro-batches have seen
    dates more than ``lateness`` past it; lines of closed days are dropped.  New lines are
    compared only with ids of days still open, so that what a batch reads is bounded by the
    lateness window.  Lines without a dated order have no event time and are left out.
    """
    paths = stream_paths(spark, "sales_with_watermark", source_root, state_root)
    lines = read_stream(spark, source_root, "order_items", max_files_per_trigger)
    orders = _order_dates(spark, source_root).where(F.col("date_id").isNotNull())

    def open_days(label: str = "") -> Column:
        earlier = read_table(spark, paths.tables, DAILY_SALES_CHANGES, without=label)
        latest = earlier.agg(F.max("date_id")).first()[0]
        if latest is None:
            return F.lit(True)
        closed = F.lit(latest).cast("timestamp") - F.lit(lateness).cast("interval")
        return F.col("date_id").cast("timestamp") > closed

    def store(batch: DataFrame, batch_id: int) -> None:
        still_open = open_days(str(batch_id))
        timed = batch.join(orders, "order_id").where(still_open).persist()
        new = first_copies(timed, paths.tables, batch_id, still_open)
        append_table(_daily_totals(new), paths.tables, DAILY_SALES_CHANGES, label=str(batch_id))
        timed.unpersist()

    run_to_completion(lines.writeStream.foreachBatch(store), paths.checkpoint)
    if len(table_parts(spark, paths.tables, SEEN_IDS.name)) > MOST_PARTS:
        publish_table(read_table(spark, paths.tables, SEEN_IDS).where(open_days()), paths.tables, SEEN_IDS)
    return _summed(spark, paths.tables, DAILY_SALES_CHANGES, _summed_days)
