"""Inventory reports over the stock ledger and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storehouse.functions.calendar import month_start
from storehouse.functions.measures import INBOUND, signed_stock
from storehouse.operators import inventory
from storehouse.operators.lines import items_with_order, without_copies
from storehouse.plans.loads import distinct_lines
from storehouse.sources.extracts import Extracts

SLOW_MOVING_DAYS = 90
COVER_WINDOW_DAYS = 28
DEMAND_DAYS = 90


def distinct_movements(ex: Extracts) -> DataFrame:
    """Stock movements with repeated copies removed (one row per movement id)."""
    return without_copies(ex.movements)


def fact_inventory(spark: SparkSession, source_root: str) -> DataFrame:
    """Daily stock fact per product and store with the running balance."""
    return inventory.fact_inventory(distinct_movements(Extracts(spark, source_root)))


def stock_on_hand(spark: SparkSession, source_root: str) -> DataFrame:
    """Current stock per product and store, with the date of the last movement."""
    return inventory.stock_on_hand(distinct_movements(Extracts(spark, source_root)))


def negative_stock_days(spark: SparkSession, source_root: str) -> DataFrame:
    """Days on which a product's running stock in a store is below zero."""
    fact = inventory.fact_inventory(distinct_movements(Extracts(spark, source_root)))
    return fact.where(F.col("current_stock") < 0).select(
        "date_id", "product_id", "store_id", "current_stock")


def month_end_stock(spark: SparkSession, source_root: str) -> DataFrame:
    """Stock per product and store at every month end, carried through quiet months."""
    return inventory.month_end_stock(distinct_movements(Extracts(spark, source_root)))


def catalogue_stock_reconciliation(spark: SparkSession, source_root: str) -> DataFrame:
    """Each product's recorded stock against its net movements over all stores and dates."""
    ex = Extracts(spark, source_root)
    net = distinct_movements(ex).where(F.col("product_id").isNotNull()).groupBy(
        "product_id").agg(F.sum(signed_stock()).alias("__net"))
    products = ex.products.select("id", "stock")
    joined = products.join(net, products["id"] == net["product_id"], "left")
    ledger = F.coalesce(F.col("__net"), F.lit(0)).cast("bigint")
    return joined.select(
        "id", F.col("stock").alias("recorded_stock"), ledger.alias("ledger_balance"),
        (ledger - F.col("stock").cast("bigint")).alias("difference"))


def sell_through_by_product(spark: SparkSession, source_root: str) -> DataFrame:
    """Per product: units sold, units received, and sold / received."""
    ex = Extracts(spark, source_root)
    sold = distinct_lines(ex).where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("quantity").alias("__sold"))
    received = distinct_movements(ex).where(
        F.col("product_id").isNotNull() & (F.col("movement_type") == INBOUND)).groupBy(
        F.col("product_id").alias("__received_product")).agg(F.sum("quantity").alias("__received"))
    products = ex.products.select("id")
    joined = products.join(sold, products["id"] == sold["product_id"], "left").join(
        received, F.col("id") == F.col("__received_product"), "left")
    units_sold = F.coalesce(F.col("__sold"), F.lit(0)).cast("bigint")
    units_received = F.coalesce(F.col("__received"), F.lit(0)).cast("bigint")
    return joined.select(
        "id", units_sold.alias("units_sold"), units_received.alias("units_received"),
        F.when(units_received != 0, units_sold.cast("double") / units_received.cast("double"))
        .alias("sell_through"))


def slow_moving_products(spark: SparkSession, source_root: str,
                         days: int = SLOW_MOVING_DAYS) -> DataFrame:
    """Products with stock on hand but no sale in the last ``days`` days of order history."""
    ex = Extracts(spark, source_root)
    latest = ex.orders.select(F.max("order_date")).scalar()
    balances = inventory.product_balances(distinct_movements(ex)).where(F.col("balance") > 0)
    sales = items_with_order(distinct_lines(ex), ex.orders).where(
        F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.max("order_date").alias("last_sale_date"),
        F.max(F.when(F.col("order_date").between(F.date_sub(latest, days - 1), latest), 1))
        .alias("__recent"))
    products = ex.products.select("id")
    stocked = products.join(balances, products["id"] == balances["product_id"], "inner")
    joined = stocked.join(sales.withColumnRenamed("product_id", "__sold_product"),
                          F.col("id") == F.col("__sold_product"), "left")
    return joined.where(F.col("__recent").isNull()).select("id", "balance", "last_sale_date")


def supplier_inbound_volume(spark: SparkSession, source_root: str) -> DataFrame:
    """Monthly units received per supplier of the products received."""
    ex = Extracts(spark, source_root)
    inbound = distinct_movements(ex).where(
        (F.col("movement_type") == INBOUND) & F.col("movement_date").isNotNull())
    catalogue = ex.products.select(F.col("id").alias("product_id"), "supplier_id")
    joined = inbound.join(catalogue, "product_id", "left")
    return joined.groupBy(month_start("movement_date").alias("month"), "supplier_id").agg(
        F.sum("quantity").alias("inbound_quantity"),
        F.count(F.lit(1)).alias("movement_count"))


def inventory_value_by_store(spark: SparkSession, source_root: str) -> DataFrame:
    """Per store: stock positions, units on hand and their value at catalogue price.

    Only positive balances hold value; negative positions are counted apart, and
    units of products without a catalogue price are reported as unpriced.
    """
    ex = Extracts(spark, source_root)
    balances = inventory.stock_on_hand(distinct_movements(ex))
    prices = ex.products.select(F.col("id").alias("product_id"), "unit_price")
    priced = balances.join(prices, "product_id", "left")
    positive = F.col("balance") > 0
    return priced.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("positions"),
        F.coalesce(F.sum(F.when(positive, F.col("balance"))), F.lit(0)).cast("bigint")
        .alias("units_on_hand"),
        F.coalesce(F.sum(F.when(positive, F.col("balance") * F.col("unit_price"))), F.lit(0))
        .cast("decimal(38,2)").alias("stock_value"),
        F.count_if(F.col("balance") < 0).alias("negative_positions"),
        F.coalesce(F.sum(F.when(positive & F.col("unit_price").isNull(), F.col("balance"))),
                   F.lit(0)).cast("bigint").alias("unpriced_units"))


def stock_cover_days(spark: SparkSession, source_root: str,
                     window_days: int = COVER_WINDOW_DAYS) -> DataFrame:
    """Per product: stock on hand over all stores, recent daily sales and days of cover.

    The sales rate is units sold in orders dated in the last ``window_days``
    days of order history, divided by ``window_days``.  Cover is balance / rate
    when both are positive.
    """
    ex = Extracts(spark, source_root)
    latest = ex.orders.select(F.max("order_date")).scalar()
    recent_orders = ex.orders.where(
        F.col("order_date").between(F.date_sub(latest, window_days - 1), latest)).select(
        F.col("id").alias("order_id"))
    sold = distinct_lines(ex).join(recent_orders, "order_id", "left_semi").where(
        F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("quantity").alias("__sold"))
    balances = inventory.product_balances(distinct_movements(ex)).withColumnRenamed(
        "product_id", "__balance_product")
    products = ex.products.select("id")
    joined = products.join(balances, F.col("id") == F.col("__balance_product"), "left").join(
        sold, F.col("id") == sold["product_id"], "left")
    balance = F.coalesce(F.col("balance"), F.lit(0)).cast("bigint")
    rate = F.coalesce(F.col("__sold"), F.lit(0)).cast("double") / F.lit(float(window_days))
    return joined.select(
        "id", balance.alias("balance"), rate.alias("daily_units"),
        F.when((balance > 0) & (rate > 0), balance.cast("double") / rate).alias("cover_days"))


def stock_age(spark: SparkSession, source_root: str) -> DataFrame:
    """Units on hand per product, store and day of receipt, and how long they have been there."""
    return inventory.stock_age(distinct_movements(Extracts(spark, source_root)))


def store_sell_through(spark: SparkSession, source_root: str) -> DataFrame:
    """Units sold against units received per store and month, and their ratio.

    A line is sold in the store where its order was placed.  Lines and receipts are
    totalled apart and then added, so no store is joined to a store.
    """
    ex = Extracts(spark, source_root)
    placed = (ex.orders.where("order_date IS NOT NULL").join(ex.order_stores.where("store_id IS NOT NULL"), "id")
              .select(F.col("id").alias("order_id"), "store_id", month_start("order_date").alias("month")))
    sold = (distinct_lines(ex).groupBy("order_id").agg(F.sum("quantity").alias("units_sold"))
            .join(placed, "order_id").select("store_id", "month", "units_sold", F.lit(0).alias("units_received")))
    received = inventory_receipts(ex).select("store_id", month_start("movement_date").alias("month"),
                                             F.lit(0).alias("units_sold"), F.col("quantity").alias("units_received"))
    totals = sold.unionByName(received).groupBy("store_id", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("units_sold", "units_received")])
    return totals.withColumn("sell_through", F.try_divide(F.col("units_sold").cast("double"), "units_received"))


def inventory_receipts(ex: Extracts) -> DataFrame:
    """Movements that brought goods into a store on a known day, each id once."""
    return distinct_movements(ex).where(
        (F.col("movement_type") == INBOUND) & F.col("store_id").isNotNull() & F.col("movement_date").isNotNull())


def stock_transfers(spark: SparkSession, source_root: str, days: int = DEMAND_DAYS) -> DataFrame:
    """Units to send per product from stores with a surplus to stores that run short.

    A store needs what it sold in the last ``days`` days of order history.  Negative
    stock and negative sales count as none.
    """
    ex = Extracts(spark, source_root)
    latest = ex.orders.select(F.max("order_date")).scalar()
    recent = (ex.orders.where(F.col("order_date") > F.date_sub(latest, days)).join(ex.order_stores, "id")
              .select(F.col("id").alias("order_id"), "store_id"))
    demand = distinct_lines(ex).join(recent, "order_id").groupBy("product_id", "store_id").agg(
        F.sum("quantity").alias("demand"))
    stock = inventory.stock_on_hand(distinct_movements(ex))
    both = stock.select("product_id", "store_id", F.col("balance").alias("stock"), F.lit(0).alias("demand")).unionByName(
        demand.withColumn("stock", F.lit(0)))
    positions = both.where("product_id IS NOT NULL").groupBy("product_id", "store_id").agg(
        *[F.greatest(F.sum(c), F.lit(0)).alias(c) for c in ("stock", "demand")])
    known = ex.stores.select(F.col("id").alias("store_id"))
    return inventory.stock_transfers(positions.join(known, "store_id", "left_semi"))
