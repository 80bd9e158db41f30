"""Exporting finished warehouse tables to an external database over JDBC.

Rows are inserted in batches of ``batch_size`` by at most ``max_connections``
parallel writers (the DataFrame is coalesced to that many partitions, without a
shuffle), each committing its own transaction: an export is atomic per
partition, not per table.  Export to a staging table and swap it in on the
database side when the target must change all at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               batch_size: int = 10000, max_connections: int = 8,
               isolation_level: str = "READ_COMMITTED",
               properties: dict[str, str] | None = None) -> None:
    """Insert ``df`` into ``table`` at ``url``."""
    options = dict(properties or {})
    options.update({"url": url, "dbtable": table, "batchsize": str(batch_size),
                    "isolationLevel": isolation_level, "numPartitions": str(max_connections)})
    df.coalesce(max_connections).write.format("jdbc").options(**options).mode(mode).save()
