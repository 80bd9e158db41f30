"""Upserting change batches into published warehouse tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from storehouse.operators.merge import change_counts, upsert
from storehouse.schemas import TableSpec
from storehouse.session import warehouse_dir
from storehouse.sinks.publish import publish_table, read_table

log = logging.getLogger("storehouse")


def merge_into_table(spark: SparkSession, spec: TableSpec, changes: DataFrame,
                     warehouse_root: str | None = None,
                     keys: Sequence[str] | None = None) -> DataFrame:
    """Update rows whose key is in ``changes``, insert new keys, delete nothing.

    The merged table is published as a new version, all at once; merging the
    same batch again publishes the same rows.  Updated and inserted counts are
    logged.  Returns the merged table; if a key in it is NULL or repeated, nothing is
    stored and the table is returned as it was.
    """
    warehouse = warehouse_dir(spark, warehouse_root)
    keys = list(keys or spec.key)
    current = read_table(spark, warehouse, spec)
    batch = changes.select(*spec.column_names)
    counts = change_counts(current, batch, keys).first()
    result = publish_table(upsert(current, batch, keys), warehouse, spec, check_key=True)
    if not result.published:
        log.warning("%s merge refused: the stored table stays as it was", spec.name)
        return current
    log.info("%s merge: %d updated, %d inserted", spec.name, counts["updated"],
             counts["inserted"])
    return result.rows
