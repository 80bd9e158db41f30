"""Versions of dimension rows with the days on which they were valid."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEW, CHANGED, ENDED, SAME = "new", "changed", "ended", "same"


def compare_snapshot(current: DataFrame, snapshot: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """``old``, ``new`` and ``change`` of every key in the open versions or the snapshot.

    NULL equals NULL, and text is compared exactly.
    """
    old = current.select(F.col(key).alias("__old"), F.struct(*current.columns).alias("old"))
    new = snapshot.select(F.col(key).alias("__new"), F.struct(key, *values).alias("new"))
    same = F.struct(*[F.col(f"old.{v}") for v in values]).eqNullSafe(F.struct(*[F.col(f"new.{v}") for v in values]))
    change = (F.when(F.col("old").isNull(), NEW).when(F.col("new").isNull(), ENDED)
              .when(same, SAME).otherwise(CHANGED))
    return (old.join(new, F.col("__old") == F.col("__new"), "full")
            .select("old", "new", change.alias("change")))


def next_versions(compared: DataFrame, day: dt.date, key: str, values: Sequence[str]) -> DataFrame:
    """All versions of compared keys after ``day``'s snapshot.

    A changed or missing row ends on ``day``, the first day it no longer holds, and a
    new or changed one starts then.  A version that started on ``day`` itself never
    held before, so a corrected snapshot of the same day takes its place.
    """
    columns = [key, *values]
    today = F.lit(day)
    held = F.col("change").isin(CHANGED, ENDED) & (F.col("old.valid_from") < today)
    old = F.struct(*[F.col(f"old.{c}").alias(c) for c in columns], F.col("old.valid_from").alias("valid_from"),
                   F.when(~held, F.col("old.valid_to")).otherwise(today).alias("valid_to"))
    new = F.struct(*[F.col(f"new.{c}").alias(c) for c in columns], today.alias("valid_from"),
                   F.lit(None).cast("date").alias("valid_to"))
    versions = F.array(F.when(held | (F.col("change") == SAME), old),
                       F.when(F.col("change").isin(NEW, CHANGED), new))
    return compared.select(F.explode(F.array_compact(versions)).alias("version")).select("version.*")
