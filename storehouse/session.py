"""Session construction and shared storage locations.

Jobs that write (loads, refreshes, merges, streaming checkpoints) put their
output under a shared folder.  The folder comes from the session: first the
``storehouse.warehouse.dir`` setting, else ``spark.checkpoint.dir``, which on a
cluster names storage every executor can reach.  Only a ``local[...]`` session
without either setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "storehouse.warehouse.dir"
SHARED_CONF = "storehouse.shared.dir"  #: set here, so every call in a session finds one folder

# Settings the jobs are designed around.  AQE coalesces small shuffle
# partitions, splits skewed join partitions (hot order, customer and NULL keys)
# and turns sort-merge joins into broadcast joins when a side proves small at
# run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target ~256 MB per shuffle partition and per scan split.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    # Streaming de-duplication keeps every id seen; RocksDB keeps that state on
    # local disk instead of the executor heap and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Let Spark delete its own checkpoint files once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def create_session(
    app_name: str = "storehouse",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the recommended settings.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so one
    partition holds roughly 128-256 MB of shuffled data; AQE merges the
    leftovers.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without one gets a fresh temporary folder, registered as its
    checkpoint directory.  A cluster session without one is a configuration
    error: a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    path = (spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(SHARED_CONF, None)
            or sc.getCheckpointDir())
    if not path:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="storehouse-")
    if not sc.getCheckpointDir():
        # The setting is read when the context starts; one given later (or the
        # local fallback) still has to be registered for ``checkpoint()``.
        sc.setCheckpointDir(path)
    spark.conf.set(SHARED_CONF, path)
    return path.rstrip("/")


def warehouse_dir(spark: SparkSession, warehouse_root: str | None = None) -> str:
    """Root of the published warehouse tables."""
    if warehouse_root:
        return warehouse_root.rstrip("/")
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return shared_dir(spark) + "/storehouse/warehouse"


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared directory for intermediate data."""
    return f"{shared_dir(spark)}/storehouse/scratch/{label}-{uuid.uuid4().hex[:12]}"
