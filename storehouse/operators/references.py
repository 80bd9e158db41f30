"""References between tables: which are broken, and the rows that hold them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storehouse.operators.keys import check_foreign_key
from storehouse.operators.lines import MOST_BROADCAST_KEYS


def referenced_values(rows: DataFrame, column: str, dimension: DataFrame, key: str) -> DataFrame:
    """``value, row_count, known`` of every value that ``column`` refers to; NULL refers to nothing.

    Rows are counted per value before anything is shuffled, so a value that a third of
    all rows share moves as one row per task, and the dimension is looked up once per value.
    """
    values = (rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
              .agg(F.count("*").alias("row_count")))
    keys = dimension.select(F.col(key).alias("__key"), F.lit(True).alias("known"))
    return (values.join(keys, F.col("value") == F.col("__key"), "left")
            .select("value", "row_count", F.coalesce("known", F.lit(False)).alias("known")))


def rows_with_broken(rows: DataFrame, column: str, values: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Rows whose ``column`` is one of the unknown ``values`` of ``referenced_values``.

    Few unknown values are sent to the rows, which then stay in place; many are not
    shuffled themselves, as the rows are looked up in the smaller dimension.
    """
    broken = values.where("NOT known").select(F.col("value").alias("__value"))
    if broken.count() > MOST_BROADCAST_KEYS:
        return check_foreign_key(rows, column, dimension, key)
    return rows.join(F.broadcast(broken), F.col(column) == F.col("__value"), "left_semi")


def lookup(keys: DataFrame, name: str, key: str = "id") -> DataFrame:
    """The keys of a dimension as ``name``, with a column ``has_<name>`` to join and test."""
    return keys.select(F.col(key).alias(name), F.lit(True).alias(f"has_{name}"))


def broken_references(*columns: str) -> Column:
    """Names of the columns that are filled but found nothing in their ``lookup``."""
    return F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull() & F.col(f"has_{c}").isNull(), F.lit(c)) for c in columns]))
