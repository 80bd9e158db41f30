"""Order lines and their order, product and customer context.

The order-line and stock-ledger extracts may hold exact copies of a row (a
re-read extract page).  ``distinct_by_id`` keeps one row per id.  It plans as a
partial aggregate before the shuffle on ``id``, so even an id copied millions of
times collapses to one row per map task before anything moves.
Whole extracts go through ``without_copies``, which shuffles only their ids.

Every join here is a left outer equi-join to a side that is unique on the key,
so it neither drops nor multiplies lines; NULL keys never match.  Lines and
orders are both large, so these are sort-merge joins on ``order_id``; a hot
order (or the NULL-key group of unmatched lines) is split by AQE's skew-join
handling, and rows with a NULL key (lines without an order, guest orders) are
spread over many partitions up front (``left_join_spreading_nulls``).  The
product catalogue is bounded and is broadcast by Spark's size-checked planner
when it fits ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storehouse.session import shared_dir

# Rows whose join key is NULL are spread over this many join partitions.
NULL_KEY_SPREAD = 1024
# So many keys, some 50 MB, are sent to every executor at most.
MOST_BROADCAST_KEYS = 2_000_000
# So many rows of a large table are compared in one task.
MOST_ROWS_PER_TASK = 1_000_000


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, key: str,
                              spread_by: str = "id") -> DataFrame:
    """``left.join(right, key, "left")``, with left rows of NULL ``key`` spread out.

    A NULL key never matches, but a plain join still hashes every such row to
    one partition.  Here those rows join on a hash of their ``spread_by``
    column (a row id) instead, spread over ``NULL_KEY_SPREAD`` values, and the
    extra condition ``key IS NOT NULL`` keeps them unmatched.  The result is
    the plain left join's; only the partitioning differs.
    """
    spread = -1 - F.pmod(F.xxhash64(F.col(spread_by)), F.lit(NULL_KEY_SPREAD))
    salted = left.withColumn("__left_key", F.coalesce(F.col(key), spread))
    keyed = right.withColumnRenamed(key, "__right_key")
    joined = salted.join(
        keyed, (F.col("__left_key") == F.col("__right_key")) & F.col(key).isNotNull(), "left")
    return joined.drop("__left_key", "__right_key")


def few_keys(keys: DataFrame) -> DataFrame:
    """Keys to select rows by, sent to every executor if they are few.

    The rows that they select from are then not shuffled, whatever their number.
    """
    return F.broadcast(keys) if keys.count() <= MOST_BROADCAST_KEYS else keys


def deal_large(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """``df`` of ``rows`` rows, dealt by ``keys`` before they are grouped if it is large.

    Otherwise each task would first group all the keys of its part of the files in memory,
    or all that the session's shuffle partitions leave to it.
    """
    tasks = -(-rows // MOST_ROWS_PER_TASK)
    if tasks <= 1:
        return df
    return df.repartition(max(tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)


def without_copies(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per ``key`` of a stored table in which few rows are copies.

    Only the keys are shuffled, to find those that recur.  Every other row stays where it
    is read.  If too many keys recur to send them to every executor, whole rows are
    shuffled as by ``distinct_by_id``.
    """
    shared_dir(df.sparkSession)
    rows = df.count()
    recurring = (deal_large(df.select(F.col(key).alias("__key")), ["__key"], rows).groupBy("__key").count()
                 .where("count > 1").select("__key").checkpoint())
    if recurring.count() > MOST_BROADCAST_KEYS:
        return distinct_by_id(df, key, rows)
    same = F.col(key).eqNullSafe(F.col("__key"))
    copied = df.join(F.broadcast(recurring), same, "left_semi")
    return df.join(F.broadcast(recurring), same, "left_anti").unionByName(copied.dropDuplicates([key]))


def distinct_by_id(df: DataFrame, key: str = "id", rows: int = 0) -> DataFrame:
    """One row per ``key``; rows sharing a key are copies, so any one survives.

    ``rows`` says how many there are, if that is known.  A large table is then dealt to
    as many tasks as it needs, so that the memory of a task does not grow with the table.
    """
    tasks = -(-rows // MOST_ROWS_PER_TASK)
    if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        df = df.repartition(tasks, key)
    return df.dropDuplicates([key])


def order_index(orders: DataFrame, *extra: str) -> DataFrame:
    """Order id renamed ``order_id`` with its date and optional extra columns."""
    return orders.select(F.col("id").alias("order_id"), "order_date", *extra)


def items_with_order(items: DataFrame, orders: DataFrame, *extra: str) -> DataFrame:
    """Each line with its order's date (and ``extra`` order columns); NULL if unmatched."""
    return left_join_spreading_nulls(items, order_index(orders, *extra), "order_id")


def orders_with_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order with its customer's country (customers joined to orders, not to lines)."""
    people = customers.select(F.col("id").alias("customer_id"), "country")
    return left_join_spreading_nulls(orders, people, "customer_id")


def items_with_country(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each line with its order's date, channel and customer, and that customer's country."""
    enriched = order_index(orders_with_country(orders, customers),
                           "sales_channel", "customer_id", "country")
    return left_join_spreading_nulls(items, enriched, "order_id")
