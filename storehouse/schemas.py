"""Declared table specifications.

Every extract is read with an explicit schema (no inference, so a scan never
opens file footers just to learn types), and every warehouse table has a fixed
output schema.  ``widths`` are the declared ``VARCHAR(n)`` limits, checked by
``operators.conform``; keys are checked by ``operators.keys``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

BIGINT = T.LongType()
INT = T.IntegerType()
STRING = T.StringType()
DATE = T.DateType()
BOOLEAN = T.BooleanType()
DOUBLE = T.DoubleType()
MONEY = T.DecimalType(10, 2)        # a price or a recorded order total
MONEY_SUM = T.DecimalType(20, 2)    # sum of prices
REVENUE = T.DecimalType(21, 2)      # quantity x price of one line
REVENUE_SUM = T.DecimalType(31, 2)  # sum of quantity x price


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...] = ("id",)
    widths: dict[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(name, dtype, name not in self.key) for name, dtype in self.columns]
        )

    @property
    def column_names(self) -> list[str]:
        return [name for name, _ in self.columns]


def _spec(name, columns, key=("id",), widths=None) -> TableSpec:
    return TableSpec(name, tuple(columns), tuple(key), dict(widths or {}))


# Operational extracts.  Widths are the declared VARCHAR sizes of the source DDL.
SUPPLIERS = _spec(
    "suppliers",
    [("id", BIGINT), ("name", STRING), ("country", STRING), ("contact", STRING)],
    widths={"name": 100, "country": 50, "contact": 100},
)
PRODUCTS = _spec(
    "products",
    [("id", BIGINT), ("name", STRING), ("category", STRING), ("unit_price", MONEY),
     ("stock", INT), ("supplier_id", BIGINT)],
    widths={"name": 100, "category": 50},
)
CUSTOMERS = _spec(
    "customers",
    [("id", BIGINT), ("name", STRING), ("email", STRING), ("gender", STRING),
     ("age", INT), ("city", STRING), ("country", STRING)],
    widths={"name": 100, "email": 100, "gender": 10, "city": 50, "country": 50},
)
STORES = _spec(
    "stores",
    [("id", BIGINT), ("name", STRING), ("city", STRING), ("country", STRING),
     ("manager_id", BIGINT)],
    widths={"name": 100, "city": 50, "country": 50},
)
EMPLOYEES = _spec(
    "employees",
    [("id", BIGINT), ("name", STRING), ("position", STRING), ("store_id", BIGINT)],
    widths={"name": 100, "position": 50},
)
CUSTOMER_ORDERS = _spec(
    "customer_orders",
    [("id", BIGINT), ("order_date", DATE), ("customer_id", BIGINT), ("total", MONEY),
     ("sales_channel", STRING)],
    widths={"sales_channel": 20},
)
ORDER_ITEMS = _spec(
    "order_items",
    [("id", BIGINT), ("order_id", BIGINT), ("product_id", BIGINT), ("quantity", INT),
     ("unit_price", MONEY)],
)
INVENTORY_MOVEMENTS = _spec(
    "inventory_movements",
    [("id", BIGINT), ("product_id", BIGINT), ("store_id", BIGINT), ("movement_date", DATE),
     ("movement_type", STRING), ("quantity", INT)],
    widths={"movement_type": 20},
)

SOURCES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (SUPPLIERS, PRODUCTS, CUSTOMERS, STORES, EMPLOYEES, CUSTOMER_ORDERS,
                 ORDER_ITEMS, INVENTORY_MOVEMENTS)
}

# Logs kept beside the eight tables of the operational database.
ORDER_STORES = _spec("order_stores", [("id", BIGINT), ("store_id", BIGINT)])
ORDER_ITEM_ENTRIES = _spec("order_item_entries", [("id", BIGINT), ("entered_on", DATE)])
EXTRACTS = SOURCES | {spec.name: spec for spec in (ORDER_STORES, ORDER_ITEM_ENTRIES)}

# Warehouse tables.
DIM_CUSTOMER = _spec(
    "dim_customer",
    [("id", BIGINT), ("name", STRING), ("gender", STRING), ("age", INT), ("city", STRING),
     ("country", STRING)],
    widths={"name": 100, "gender": 10, "city": 50, "country": 50},
)
DIM_PRODUCT = _spec(
    "dim_product",
    [("id", BIGINT), ("name", STRING), ("category", STRING), ("supplier_id", BIGINT)],
    widths={"name": 100, "category": 50},
)
DIM_STORE = _spec(
    "dim_store",
    [("id", BIGINT), ("name", STRING), ("city", STRING), ("country", STRING)],
    widths={"name": 100, "city": 50, "country": 50},
)
DIM_EMPLOYEE = _spec(
    "dim_employee",
    [("id", BIGINT), ("name", STRING), ("position", STRING), ("store_id", BIGINT)],
    widths={"name": 100, "position": 50},
)
DIM_SUPPLIER = _spec(
    "dim_supplier",
    [("id", BIGINT), ("name", STRING), ("country", STRING)],
    widths={"name": 100, "country": 50},
)
DIM_DATE = _spec(
    "dim_date",
    [("id", INT), ("date", DATE), ("year", INT), ("month", INT), ("day", INT),
     ("month_name", STRING), ("quarter", INT)],
    widths={"month_name": 20},
)
FACT_SALES = _spec(
    "fact_sales",
    [("id", BIGINT), ("date_id", DATE), ("customer_id", BIGINT), ("sales_channel", STRING),
     ("quantity", BIGINT), ("total", MONEY_SUM)],
    widths={"sales_channel": 20},
)
AGG_DAILY_SALES_PRODUCT = _spec(
    "agg_daily_sales_product",
    [("date_id", DATE), ("product_id", BIGINT), ("total_quantity", BIGINT),
     ("total_sales", MONEY_SUM)],
    key=("date_id", "product_id"),
)
AGG_DAILY_SALES_CHANNEL = _spec(
    "agg_daily_sales_channel",
    [("id", BIGINT), ("date_id", DATE), ("sales_channel", STRING), ("total_quantity", BIGINT),
     ("total_sales", MONEY_SUM)],
    widths={"sales_channel": 50},
)
AGG_DAILY_SALES_CATEGORY = _spec(
    "agg_daily_sales_category",
    [("id", BIGINT), ("date_id", DATE), ("category", STRING), ("total_quantity", BIGINT),
     ("total_sales", MONEY_SUM)],
    widths={"category": 50},
)
AGG_SALES_COUNTRY_CHANNEL = _spec(
    "agg_sales_country_channel",
    [("id", BIGINT), ("date_id", DATE), ("country", STRING), ("total_quantity", BIGINT),
     ("total_sales", MONEY_SUM)],
    widths={"country": 100},
)
AGG_FREQUENT_CUSTOMERS = _spec(
    "agg_frequent_customers",
    [("id", BIGINT), ("date_id", DATE), ("customer_id", BIGINT), ("total_orders", BIGINT),
     ("total_spent", MONEY_SUM)],
)
FACT_INVENTORY = _spec(
    "fact_inventory",
    [("date_id", INT), ("product_id", BIGINT), ("store_id", BIGINT), ("current_stock", BIGINT),
     ("stock_in", BIGINT), ("stock_out", BIGINT)],
    key=("date_id", "product_id", "store_id"),
)
FACT_SALES_LINES = _spec(
    "fact_sales_lines",
    [("id", BIGINT), ("date_id", INT), ("product_id", BIGINT), ("customer_id", BIGINT),
     ("store_id", BIGINT), ("sales_channel", STRING), ("quantity", INT), ("total", REVENUE)],
    widths={"sales_channel": 20},
)

WAREHOUSE: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (DIM_CUSTOMER, DIM_PRODUCT, DIM_STORE, DIM_EMPLOYEE, DIM_SUPPLIER, DIM_DATE,
                 FACT_SALES, AGG_DAILY_SALES_PRODUCT, AGG_DAILY_SALES_CHANNEL,
                 AGG_DAILY_SALES_CATEGORY, AGG_SALES_COUNTRY_CHANNEL, AGG_FREQUENT_CUSTOMERS,
                 FACT_INVENTORY, FACT_SALES_LINES)
}


def conform_to(df, spec: TableSpec):
    """Select the spec's columns in order, cast to the declared types."""
    from pyspark.sql import functions as F

    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in spec.columns])
