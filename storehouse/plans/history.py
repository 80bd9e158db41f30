"""Keeping every version of each customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storehouse.operators.history import CHANGED, ENDED, NEW, compare_snapshot, next_versions
from storehouse.schemas import BIGINT, DATE, DIM_CUSTOMER, _spec
from storehouse.session import warehouse_dir
from storehouse.sinks.publish import append_table, publish_table, read_table

DIM_CUSTOMER_HISTORY = _spec(
    "dim_customer_history", [*DIM_CUSTOMER.columns, ("valid_from", DATE), ("valid_to", DATE)],
    key=("id", "valid_from"), widths=DIM_CUSTOMER.widths)
#: How many customers each applied snapshot added, changed and ended.
CUSTOMER_CHANGES = _spec(
    "dim_customer_changes",
    [("applied_at", T.TimestampType()), ("snapshot_day", DATE), ("new", BIGINT), ("changed", BIGINT),
     ("ended", BIGINT)], key=("applied_at",))


def apply_customer_snapshot(spark: SparkSession, snapshot: DataFrame, day: dt.date,
                            warehouse_root: str | None = None) -> DataFrame:
    """Bring the stored customer history up to date with the customers of one day.

    The history is replaced all at once, and the numbers of new, changed and ended
    customers are added to ``dim_customer_changes``.  Ended versions are not compared.
    Applying a snapshot again changes nothing.  Returns the history, one row per version.
    """
    warehouse = warehouse_dir(spark, warehouse_root)
    history = read_table(spark, warehouse, DIM_CUSTOMER_HISTORY)
    values = [c for c in DIM_CUSTOMER.column_names if c != "id"]
    seen = Observation("customer_changes")
    compared = compare_snapshot(history.where("valid_to IS NULL"), snapshot, "id", values).observe(
        seen, *[F.count_if(F.col("change") == c).alias(c) for c in (NEW, CHANGED, ENDED)])
    versions = history.where("valid_to IS NOT NULL").unionByName(next_versions(compared, day, "id", values))
    result = publish_table(versions, warehouse, DIM_CUSTOMER_HISTORY, check_key=True)
    if not result.published:
        raise ValueError("the snapshot has customers without an id or with the same id")
    counts = [(dt.datetime.now(), day, *(seen.get[c] for c in (NEW, CHANGED, ENDED)))]
    append_table(spark.createDataFrame(counts, CUSTOMER_CHANGES.schema), warehouse, CUSTOMER_CHANGES)
    return result.rows
