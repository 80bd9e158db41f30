"""The load record: what every load read, set aside and wrote.

Each load adds one small JSON file to the folder ``load_record`` of the warehouse, so
earlier loads stay in it and recording costs no Spark job.  The file gets its name
once it is complete; readers see all of it or nothing.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

SCHEMA = ("loaded_at timestamp, job string, table string, rows_read bigint, rows_set_aside bigint,"
          " rows_written bigint")


def record_load(spark: SparkSession, warehouse: str, job: str,
                counts: Iterable[tuple[str, int | None, int | None, int]]) -> None:
    """Add (table, rows read, rows set aside, rows written) of one load to the record.

    None stands for a number that the load does not count.
    """
    now = dt.datetime.now(dt.UTC)
    names = [column.split()[0] for column in SCHEMA.split(", ")]
    lines = [json.dumps(dict(zip(names, (now.isoformat(), job, *row)))) for row in counts]
    jvm = spark.sparkContext._jvm
    name = f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}.json"
    hidden, final = (jvm.org.apache.hadoop.fs.Path(f"{warehouse}/load_record/{n}") for n in (f"_{name}", name))
    fs = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hidden, False)
    out.write(bytearray("\n".join(lines).encode()))
    out.close()
    fs.rename(hidden, final)


def read_load_record(spark: SparkSession, warehouse: str) -> DataFrame:
    """All loads recorded under ``warehouse``, one row per load and table, in order of time."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{warehouse}/load_record")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).json(f"{warehouse}/load_record").orderBy("loaded_at", "table")
