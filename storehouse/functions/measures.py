"""Sales and stock measures.

Two money measures exist side by side.  *Sales* (``total_sales``) is the sum of
the line prices, ignoring quantity: this is how the warehouse's loaded tables
have always been defined.  *Revenue* is the sum of quantity times price.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from storehouse.schemas import MONEY_SUM, REVENUE_SUM

INBOUND = "inbound"
OUTBOUND = "outbound"


def line_revenue(quantity: str = "quantity", price: str = "unit_price") -> Column:
    """quantity x price of one line: decimal(21,2), NULL when either factor is NULL."""
    return F.col(quantity) * F.col(price)


def price_sum(price: str = "unit_price") -> Column:
    """Sum of line prices, NULL when nothing adds.

    Whole cents are added, because partial sums are then shuffled in a quarter of the bytes.
    """
    cents = F.sum((F.col(price) * 100).cast("bigint"))
    return (cents * F.lit(Decimal("0.01"))).cast(MONEY_SUM)


def revenue_sum(quantity: str = "quantity", price: str = "unit_price") -> Column:
    """Sum of quantity x price over lines with both factors; NULL when nothing adds."""
    return F.sum(line_revenue(quantity, price))


def revenue_sum_or_zero(quantity: str = "quantity", price: str = "unit_price") -> Column:
    """Like ``revenue_sum`` but 0 when nothing adds."""
    return F.coalesce(revenue_sum(quantity, price), F.lit(0).cast(REVENUE_SUM)).cast(REVENUE_SUM)


def stock_in(type_col: str = "movement_type", quantity: str = "quantity") -> Column:
    """Units of a movement typed exactly ``inbound``; 0 otherwise."""
    return F.when(F.col(type_col) == INBOUND, F.col(quantity))


def stock_out(type_col: str = "movement_type", quantity: str = "quantity") -> Column:
    """Units of a movement typed exactly ``outbound``; 0 otherwise."""
    return F.when(F.col(type_col) == OUTBOUND, F.col(quantity))


def signed_stock(type_col: str = "movement_type", quantity: str = "quantity") -> Column:
    """+quantity for exact ``inbound``, -quantity for exact ``outbound``, else NULL."""
    q = F.col(quantity).cast("bigint")
    return (
        F.when(F.col(type_col) == INBOUND, q)
        .when(F.col(type_col) == OUTBOUND, -q)
    )


def sum_or_zero(expr: Column, dtype: str = "bigint") -> Column:
    """Sum that yields 0 instead of NULL when nothing adds."""
    return F.coalesce(F.sum(expr), F.lit(0)).cast(dtype)
