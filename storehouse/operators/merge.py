"""Upserts: replace rows by key and add new ones, deleting nothing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        eq = left[k].eqNullSafe(right[k])
        cond = eq if cond is None else cond & eq
    return cond


def upsert(current: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``current`` whose key is not in ``changes``, plus all of ``changes``.

    Keys compare NULL-safely, so a NULL date or product is a key value like any
    other.  ``changes`` must be unique on the key.  Both inputs are shuffled on
    the key once (an anti-join); applying the same changes again gives the same
    rows.
    """
    kept = current.join(changes, _key_match(current, changes, keys), "left_anti")
    return kept.unionByName(changes.select(*current.columns))


def change_counts(current: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row ``(updated, inserted)``: changed keys already present, and new keys."""
    present = current.select(*keys).withColumn("__present", F.lit(True))
    flagged = changes.select(*keys).join(present, _key_match(changes, present, keys), "left")
    return flagged.agg(
        F.count_if(F.col("__present").isNotNull()).alias("updated"),
        F.count_if(F.col("__present").isNull()).alias("inserted"))
