"""Stream sources, per-stream storage and the upsert sink shared by the streaming jobs.

Each streaming job keeps its checkpoint and its stored tables under
``<shared>/storehouse/streams/<job>/<source digest>/``: the checkpoint records
which extract files were consumed, so a restart resumes exactly where the last
committed micro-batch ended.  Each micro-batch stores only the rows that it adds or
changes, as parts of these tables named by the batch's number (``sinks.publish``).  A
batch replayed after a failure writes parts of the same names, and only the last ones
count.  Once a run has ended and none of its batches can be replayed, a table of many
parts is written as one.

Line and movement copies are dropped by comparing each micro-batch with the stored ids
of earlier ones.  Ids are kept as a table, not as streaming state, so that a first batch
of a whole extract is de-duplicated like any other large table and no executor has to
hold all ids in memory.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storehouse.schemas import BIGINT, DATE, EXTRACTS, _spec
from storehouse.session import shared_dir
from storehouse.sinks.publish import append_table, read_table, table_parts
from storehouse.sources.extracts import table_path

#: Ids of the rows that earlier micro-batches consumed, with a date if the job closes days.
SEEN_IDS = _spec("seen_ids", [("id", BIGINT), ("date_id", DATE)], key=())
#: Part of the source digest: streams whose tables were laid out otherwise start anew.
LAYOUT = "seen ids as a table"


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """An extract as a stream of Parquet files, typed by its declared schema.

    ``<root>/<name>.parquet`` may be a folder that receives new files, or a
    single file (then the folder holding it is watched for that file name).
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(EXTRACTS[name].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, file_name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", file_name).parquet(folder)


@dataclass(frozen=True)
class StreamPaths:
    checkpoint: str
    tables: str


def stream_paths(spark: SparkSession, job: str, source_root: str,
                 state_root: str | None = None) -> StreamPaths:
    """Checkpoint and result folders of one job reading one source folder."""
    digest = hashlib.sha1(f"{source_root.rstrip('/')}\n{LAYOUT}".encode("utf-8")).hexdigest()[:12]
    base = (state_root or f"{shared_dir(spark)}/storehouse/streams").rstrip("/")
    return StreamPaths(f"{base}/{job}/{digest}/checkpoint", f"{base}/{job}/{digest}/tables")


def first_copies(batch: DataFrame, tables: str, batch_id: int, open_days: Column | None = None) -> DataFrame:
    """Of a micro-batch one row per id, without the ids that earlier batches had.

    The batch's ids are stored for later ones.  ``open_days``, a condition on ``date_id``,
    limits the stored ids to those that can still recur.
    """
    spark, label = batch.sparkSession, str(batch_id)
    dates = F.lit(None).cast("date") if open_days is None else F.col("date_id")
    append_table(batch.select("id", dates.alias("date_id")), tables, SEEN_IDS, label=label)
    rows = batch.dropDuplicates(["id"])
    if all(part.details == (label,) for part in table_parts(spark, tables, SEEN_IDS.name)):
        return rows
    seen = read_table(spark, tables, SEEN_IDS, without=label)
    if open_days is not None:
        seen = seen.where(open_days)
    # A small batch is sent to the stored ids, so that these are not shuffled for it.
    again = seen.select("id").join(batch.select("id"), "id", "left_semi")
    return rows.join(again, "id", "left_anti")


def run_to_completion(query_writer, checkpoint: str) -> None:
    """Start a stream on everything available now and wait until it is consumed."""
    query = (query_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
