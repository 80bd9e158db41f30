"""Creating the typed source and warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storehouse import schemas
from storehouse.plans.concurrent import run_concurrently
from storehouse.schemas import _spec
from storehouse.session import warehouse_dir
from storehouse.sinks.publish import current_version, publish_table, read_table
from storehouse.sources.extracts import table_path

CATALOG_SCHEMA = ("layer string, table string, column string, position int, data_type string, "
                  "max_length int, is_key boolean")


def _catalog_rows(layer: str, spec) -> list[tuple]:
    return [(layer, spec.name, name, i + 1, dtype.simpleString(), spec.widths.get(name),
             name in spec.key) for i, (name, dtype) in enumerate(spec.columns)]


def create_warehouse_schema(spark: SparkSession, source_root: str,
                            warehouse_root: str | None = None) -> DataFrame:
    """Create every declared table that does not exist yet, empty and typed.

    Source tables are created as ``source_<name>`` and warehouse tables under
    their own names; existing tables are left as they are.  Returns the
    catalogue, one row per table and column, with the declared type, width and
    key, the type the extract under ``source_root`` actually holds (for source
    tables) and the table's current row count.
    """
    warehouse = warehouse_dir(spark, warehouse_root)
    catalog, counts, found, missing = [], [], [], []
    for layer, specs in (("source", schemas.SOURCES), ("warehouse", schemas.WAREHOUSE)):
        for spec in specs.values():
            name = f"source_{spec.name}" if layer == "source" else spec.name
            target = _spec(name, spec.columns, spec.key, spec.widths)
            if current_version(spark, warehouse, name) is None:
                missing.append(target)
            catalog += [(layer, spec.name) + row[2:] for row in _catalog_rows(layer, target)]
            counts.append(read_table(spark, warehouse, target).select(
                F.lit(layer).alias("layer"), F.lit(spec.name).alias("table"))
                .groupBy("layer", "table").count())
            if layer == "source":
                extract = spark.read.parquet(table_path(source_root, spec.name))
                found += [(spec.name, f.name, f.dataType.simpleString())
                          for f in extract.schema.fields]
    run_concurrently([
        lambda t=t: publish_table(spark.createDataFrame([], t.schema), warehouse, t)
        for t in missing])
    declared = spark.createDataFrame(catalog, CATALOG_SCHEMA)
    actual = spark.createDataFrame(found, "table string, column string, extract_type string")
    rows = counts[0]
    for part in counts[1:]:
        rows = rows.unionByName(part)
    joined = declared.join(actual, ["table", "column"], "left").join(
        rows, ["layer", "table"], "left")
    return joined.select(
        "layer", "table", "column", "position", "data_type", "max_length", "is_key",
        F.when(F.col("layer") == "source", F.col("extract_type")).alias("extract_type"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("row_count"))
