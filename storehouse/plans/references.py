"""Checks of every reference from the warehouse's facts and rollups to its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storehouse.operators import dimensions, inventory
from storehouse.operators.references import referenced_values, rows_with_broken
from storehouse.plans import loads
from storehouse.plans.concurrent import run_concurrently
from storehouse.plans.inventory_reports import distinct_movements
from storehouse.plans.refresh import DATED_TABLES, rows_for, staged_sales
from storehouse.schemas import STRING, _spec
from storehouse.session import warehouse_dir
from storehouse.sinks.publish import publish_table
from storehouse.sinks.staging import Staging
from storehouse.sources.extracts import Extracts

#: The declared references: table, column, dimension and the key that it means.
REFERENCES = (
    *[(table, "date_id", "dim_date", "date") for table in DATED_TABLES],
    ("fact_inventory", "date_id", "dim_date", "id"),
    ("fact_sales", "customer_id", "dim_customer", "id"),
    ("agg_frequent_customers", "customer_id", "dim_customer", "id"),
    ("agg_daily_sales_product", "product_id", "dim_product", "id"),
    ("fact_inventory", "product_id", "dim_product", "id"),
    ("fact_inventory", "store_id", "dim_store", "id"),
)
#: Every row with a broken reference, as JSON.
BROKEN_REFERENCES = _spec(
    "broken_references", [("table", STRING), ("column_name", STRING), ("dimension", STRING), ("row", STRING)],
    key=())


def check_warehouse_references(spark: SparkSession, source_root: str,
                               warehouse_root: str | None = None) -> DataFrame:
    """Filled and broken references per table and column, over the rows that the load jobs compute.

    The broken rows are published as ``broken_references``, in place of those of the
    check before.
    """
    ex = Extracts(spark, source_root)
    dims = {"dim_date": loads.dim_date_rows(ex), "dim_customer": dimensions.dim_customer(ex.customers),
            "dim_product": dimensions.dim_product(ex.products), "dim_store": dimensions.dim_store(ex.stores)}
    with Staging(spark) as staging:
        sales = staged_sales(ex.orders, loads.distinct_lines(ex), staging)
        rows = {t: rows_for(ex, t, sales=sales) for t in DATED_TABLES}
        # These two are stored already, but for their column names.
        names = [t for t in DATED_TABLES if t not in ("fact_sales", "agg_daily_sales_product")]
        tables = {t: rows[t] for t in names} | {"fact_inventory": inventory.fact_inventory(distinct_movements(ex))}
        rows |= zip(tables, run_concurrently([lambda t=t: staging.stage(tables[t], t) for t in tables]))

        def values_of(table: str, column: str, dimension: str, key: str) -> DataFrame:
            values = referenced_values(rows[table], column, dims[dimension], key)
            return staging.stage(values, f"{table}-{column}")

        values = run_concurrently([lambda r=r: values_of(*r) for r in REFERENCES])
        counts = run_concurrently([
            lambda v=v: v.agg(F.coalesce(F.sum("row_count"), F.lit(0)),
                              F.coalesce(F.sum(F.when(~F.col("known"), F.col("row_count"))), F.lit(0))).first()
            for v in values])
        broken = None
        for (table, column, dimension, key), found, (_, number) in zip(REFERENCES, values, counts):
            if number:
                more = rows_with_broken(rows[table], column, found, dims[dimension], key).select(
                    F.lit(table).alias("table"), F.lit(column).alias("column_name"),
                    F.lit(dimension).alias("dimension"), F.to_json(F.struct("*")).alias("row"))
                broken = more if broken is None else broken.unionByName(more)
        publish_table(broken if broken is not None else spark.createDataFrame([], BROKEN_REFERENCES.schema),
                      warehouse_dir(spark, warehouse_root), BROKEN_REFERENCES)
    report = [(table, column, dimension, *map(int, count))
              for (table, column, dimension, _), count in zip(REFERENCES, counts)]
    return spark.createDataFrame(report, "table string, column_name string, dimension string,"
                                         " filled_rows bigint, broken_rows bigint")
