"""Key checks and generated ids.

Parquet tables have no enforced primary or foreign keys, so the warehouse runs
them as DataFrame checks before a table is published.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storehouse.operators.lines import deal_large
from storehouse.session import shared_dir


def check_primary_key(df: DataFrame, keys: Sequence[str], rows: int = 0) -> DataFrame:
    """Key values that are NULL in any part or carried by more than one row.

    Returns ``(*keys, row_count)``.  A partial count runs before the shuffle, so
    a key repeated in a third of the table still moves one row per map task.
    ``rows`` says how many there are, if that is known; the keys of a large table are
    dealt to as many tasks as they need.
    """
    any_null = None
    for k in keys:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    dealt = deal_large(df.select(*keys), keys, rows)
    counts = dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where((F.col("row_count") > 1) | any_null)


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame,
                      parent_key: str = "id") -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``parent_key``; NULLs pass."""
    keys = parent.select(F.col(parent_key).alias("__parent_key")).where(
        F.col("__parent_key").isNotNull())
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("__parent_key"), "left_anti")


def _sort_spec(spec) -> Column:
    if isinstance(spec, Column):
        return spec
    return F.col(spec).asc_nulls_last()


def assign_ids(df: DataFrame, order: Sequence, start: int | Column = 1,
               partitions: int | None = None, id_col: str = "id") -> DataFrame:
    """Number rows 1..n (from ``start``) by their position in ``order``, without gaps.

    ``order`` lists column names (ascending, NULLs last; strings compare by code
    point) or explicit sort Columns; it should be a total order (include the
    table's key) so the ids depend only on the rows, never on how the input is
    split or ordered.

    The rows are range-partitioned on the full sort key, so even a day holding a
    third of all rows is spread over many tasks.  Each partition's row count (one
    row per partition: a bound set by ``partitions``, not by the data) gives its
    first id through a running sum; the position inside a partition comes from
    ``monotonically_increasing_id`` after a local sort.  The sorted ranges are
    checkpointed to the shared checkpoint folder first.  No single task sees
    more than one range and nothing is collected to the driver.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [_sort_spec(c) for c in order]
    # The checkpoint pins which rows each partition holds, and in which order,
    # so counting and numbering see the same partitions even if tasks rerun.
    ranged = (df.repartitionByRange(n, *sort_cols)
              .sortWithinPartitions(*sort_cols)
              .checkpoint(eager=True)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__mid", F.monotonically_increasing_id()))
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start_col = start if isinstance(start, Column) else F.lit(start)
    offsets = counts.select(
        F.col("__pid").alias("__opid"),
        (F.sum("__n").over(running) - F.col("__n") + start_col.cast("bigint")).alias("__first"),
    )
    joined = ranged.join(F.broadcast(offsets), F.col("__pid") == F.col("__opid"), "inner")
    position = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    out = joined.withColumn(id_col, (F.col("__first") + position).cast("bigint"))
    return out.drop("__pid", "__mid", "__opid", "__first")
