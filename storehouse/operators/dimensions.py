"""Dimensions of the star schema.

The five entity dimensions are projections of their extracts: values are copied
exactly as given (no trimming, case folding, range checks or de-duplication of
people), and the dimension key is the source key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storehouse.functions.calendar import date_key, month_name


def dim_customer(customers: DataFrame) -> DataFrame:
    """Customers without their e-mail address."""
    return customers.select("id", "name", "gender", "age", "city", "country")


def dim_product(products: DataFrame) -> DataFrame:
    """Products without catalogue price and stock."""
    return products.select("id", "name", "category", "supplier_id")


def dim_store(stores: DataFrame) -> DataFrame:
    """Stores without their manager."""
    return stores.select("id", "name", "city", "country")


def dim_employee(employees: DataFrame) -> DataFrame:
    """Employees with their position and store."""
    return employees.select("id", "name", "position", "store_id")


def dim_supplier(suppliers: DataFrame) -> DataFrame:
    """Suppliers without their contact."""
    return suppliers.select("id", "name", "country")


def dim_date(orders: DataFrame, movements: DataFrame) -> DataFrame:
    """One row per day from the earliest to the latest order or movement date.

    The bounds are a global min/max (partial aggregates, one row per task);
    the calendar itself is generated from the two bounds, so its size is the
    number of days spanned, independent of the number of orders.
    """
    days = orders.select(F.col("order_date").alias("d")).unionByName(
        movements.select(F.col("movement_date").alias("d")))
    bounds = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    calendar = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("date"))
    return calendar.select(
        date_key("date").alias("id"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        month_name("date").alias("month_name"),
        F.quarter("date").alias("quarter"),
    )
