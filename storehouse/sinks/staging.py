"""Intermediate results staged as Parquet in the shared folder.

Staging cuts a plan's lineage: later jobs read the staged files instead of
recomputing the shuffles behind them, and a lost executor cannot force those
shuffles to run again.  A ``Staging`` context removes the folders it created
when the run ends, successful or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storehouse.session import new_scratch_dir
from storehouse.sinks.publish import remove_folder

#: For rows of several megabytes: look at the size after every row, not only after a
#: hundred, so that a few rows make a row group and writers and readers hold no more.
LARGE_ROWS = {"parquet.block.size": str(8 << 20), "parquet.block.size.row.check.min": "1",
              "parquet.page.size.row.check.min": "1"}


class Staging:
    """Stage DataFrames for one run; ``with Staging(spark) as s: df = s.stage(df, "label")``."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.made: list[str] = []

    def stage(self, df: DataFrame, label: str, options: dict[str, str] | None = None) -> DataFrame:
        path = new_scratch_dir(self.spark, label)
        self.made.append(path)
        df.write.options(**(options or {})).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Staging:
        return self

    def __exit__(self, *exc) -> None:
        for path in self.made:
            remove_folder(self.spark, path)
