"""Stock ledger: daily inventory fact, balances and month-end positions.

Movements count once per id.  Only movement types spelled exactly ``inbound``
and ``outbound`` move stock; other types, spellings and NULL quantities add
nothing.  Balances start at 0 and may go negative (goods can leave a store
before any arrive, and the catalogue's ``stock`` has no store or date, so it
cannot serve as an opening balance).

Running balances are windows per (product, store) over *daily* rows, so a
window partition holds at most one row per calendar day whatever the volume of
movements.  The central warehouse holding a quarter of all movements is
reduced by partial aggregation before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storehouse.functions.calendar import date_key, month_start
from storehouse.functions.measures import signed_stock, stock_in, stock_out


def bookable(movements: DataFrame) -> DataFrame:
    """Movements with a date, product and store (one row per id expected)."""
    return movements.where(F.col("movement_date").isNotNull() & F.col("product_id").isNotNull()
                           & F.col("store_id").isNotNull())


def daily_stock(movements: DataFrame) -> DataFrame:
    """Units in and out per (day, product, store) with at least one movement; 0 when none."""
    return bookable(movements).groupBy("movement_date", "product_id", "store_id").agg(
        F.coalesce(F.sum(stock_in()), F.lit(0)).cast("bigint").alias("stock_in"),
        F.coalesce(F.sum(stock_out()), F.lit(0)).cast("bigint").alias("stock_out"))


def fact_inventory(movements: DataFrame) -> DataFrame:
    """Daily stock fact: units in, units out and the running balance per product and store."""
    daily = daily_stock(movements)
    to_date = Window.partitionBy("product_id", "store_id").orderBy("movement_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        date_key("movement_date").alias("date_id"), "product_id", "store_id",
        F.sum(F.col("stock_in") - F.col("stock_out")).over(to_date).cast("bigint")
        .alias("current_stock"),
        "stock_in", "stock_out")


def stock_on_hand(movements: DataFrame) -> DataFrame:
    """Current balance and last movement date per (product, store) with a movement."""
    return bookable(movements).groupBy("product_id", "store_id").agg(
        F.coalesce(F.sum(signed_stock()), F.lit(0)).cast("bigint").alias("balance"),
        F.max("movement_date").alias("last_movement_date"))


def month_end_stock(movements: DataFrame) -> DataFrame:
    """Balance per (product, store) at the end of every month from its first movement on.

    Each pair's months run from its first movement's month through the month of
    the latest movement overall (a scalar subquery), so months without
    movements carry the balance forward.  The grid has at most one row per
    pair and calendar month.
    """
    moves = bookable(movements)
    monthly = moves.groupBy(month_start("movement_date").alias("month"), "product_id",
                            "store_id").agg(
        F.coalesce(F.sum(signed_stock()), F.lit(0)).cast("bigint").alias("net"))
    last_month = moves.select(month_start(F.max("movement_date"))).scalar()
    spans = monthly.groupBy("product_id", "store_id").agg(F.min("month").alias("first"))
    grid = spans.select(
        "product_id", "store_id",
        F.explode(F.sequence("first", last_month, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = grid.join(monthly, ["product_id", "store_id", "month"], "left")
    to_month = Window.partitionBy("product_id", "store_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return filled.select(
        "month", "product_id", "store_id",
        F.sum(F.coalesce(F.col("net"), F.lit(0))).over(to_month).cast("bigint").alias("stock"))


def product_balances(movements: DataFrame) -> DataFrame:
    """Stock on hand per product, summed over all stores (bookable movements only)."""
    return stock_on_hand(movements).groupBy("product_id").agg(
        F.sum("balance").cast("bigint").alias("balance"))


def stock_age(movements: DataFrame) -> DataFrame:
    """Units still on hand per product, store and day of receipt, and their age.

    The oldest units leave first, so those on hand came in last: going back from the
    newest day, each day's receipts count until the balance is used up.  A negative
    receipt takes units out and a negative issue brings some in.  ``age_days`` runs to
    the latest date of any movement.
    """
    moves = bookable(movements)
    units_in = F.greatest(signed_stock(), F.lit(0))
    daily = moves.groupBy("product_id", "store_id", F.col("movement_date").alias("received_date")).agg(
        F.sum(units_in).alias("units_in"), F.sum(signed_stock()).alias("net"))
    pair = Window.partitionBy("product_id", "store_id")
    later = pair.orderBy(F.desc("received_date")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.least("units_in", F.sum("net").over(pair) - F.coalesce(F.sum("units_in").over(later), F.lit(0)))
    latest = movements.select(F.max("movement_date")).scalar()
    return (daily.withColumn("units_left", left.cast("bigint")).where("units_left > 0")
            .select("product_id", "store_id", "received_date", "units_left",
                    F.datediff(latest, "received_date").alias("age_days")))


def stock_transfers(positions: DataFrame) -> DataFrame:
    """Which store sends how many units of a product to which other store.

    ``positions`` has one row per ``product_id, store_id`` with ``stock`` and ``demand``.
    The stores with most to spare serve those that lack most, unit by unit; of equal
    stores the lower id comes first.  Both lists are laid end to end as ranges of unit
    numbers, and their ends cut each other, so no store is joined to a store.
    """
    spare = F.col("stock") - F.col("demand")
    ranked = Window.partitionBy("product_id", F.signum("spare")).orderBy(F.desc(F.abs("spare")), "store_id")
    ends = positions.withColumn("spare", spare).where("spare != 0").select(
        "product_id", F.sum(F.abs("spare")).over(ranked.rowsBetween(Window.unboundedPreceding, 0)).alias("last_unit"),
        F.when(F.col("spare") > 0, F.col("store_id")).alias("giver"),
        F.when(F.col("spare") < 0, F.col("store_id")).alias("taker"))
    by_unit = Window.partitionBy("product_id").orderBy("last_unit")
    onwards = by_unit.rowsBetween(0, Window.unboundedFollowing)
    return ends.groupBy("product_id", "last_unit").agg(F.max("giver").alias("giver"), F.max("taker").alias("taker")).select(
        "product_id", F.first("giver", ignorenulls=True).over(onwards).alias("from_store_id"),
        F.first("taker", ignorenulls=True).over(onwards).alias("to_store_id"),
        (F.col("last_unit") - F.lag("last_unit", 1, 0).over(by_unit)).cast("bigint").alias("units")).where(
        "from_store_id IS NOT NULL AND to_store_id IS NOT NULL")
