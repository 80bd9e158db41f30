"""Reading tables or query results from an operational database over JDBC.

Reads are split into ``num_partitions`` parallel slices on a numeric column;
when its bounds are not given they are fetched with one small ``min``/``max``
query pushed to the database.  Column pruning and simple filters written later
are pushed into the generated SQL by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int = 8,
              fetch_size: int = 10000, properties: dict[str, str] | None = None) -> DataFrame:
    """A table (``table``) or a query result (``query``) as a DataFrame, read in slices."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    source = table if table is not None else f"({query}) AS extract"
    options = dict(properties or {})
    options.update({"url": url, "fetchsize": str(fetch_size)})
    reader = spark.read.format("jdbc").options(**options)
    if partition_column is None:
        return reader.option("dbtable", source).load()
    if lower_bound is None or upper_bound is None:
        bounds = reader.option(
            "query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                     f"FROM {source}").load().first()
        lower_bound, upper_bound = bounds["lo"], bounds["hi"]
        if lower_bound is None:
            return reader.option("dbtable", source).load()
    return (reader.option("dbtable", source)
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
            .load())
