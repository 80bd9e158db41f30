"""Reading the operational extracts.

Each extract is one Parquet dataset ``<root>/<name>.parquet`` read with its
declared schema.  Reads are lazy: projections and filters written later reach
the Parquet scan (``ReadSchema`` / ``PushedFilters`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storehouse.schemas import EXTRACTS, TableSpec


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every row and column of one extract, typed by its declared schema."""
    spec: TableSpec = EXTRACTS[name]
    return spark.read.schema(spec.schema).parquet(table_path(root, name))


class Extracts:
    """Lazy accessors for the extracts under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.root, name)

    @property
    def suppliers(self) -> DataFrame:
        return self.table("suppliers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def stores(self) -> DataFrame:
        return self.table("stores")

    @property
    def employees(self) -> DataFrame:
        return self.table("employees")

    @property
    def orders(self) -> DataFrame:
        return self.table("customer_orders")

    @property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def movements(self) -> DataFrame:
        return self.table("inventory_movements")

    @property
    def order_stores(self) -> DataFrame:
        """The store in which an order was placed: ``id`` (of the order), ``store_id``."""
        return self.table("order_stores")

    @property
    def entries(self) -> DataFrame:
        """The day each order line was entered: ``id`` (of the line), ``entered_on``."""
        return self.table("order_item_entries")
