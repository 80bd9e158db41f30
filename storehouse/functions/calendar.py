"""Calendar expressions shared by the dimensions, facts and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c) -> Column:
    """Integer calendar key ``yyyymmdd`` of a date; NULL stays NULL."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start(c) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(c), "month")


def month_name(c) -> Column:
    """Full English month name with a capital first letter, e.g. ``January``."""
    return F.date_format(_col(c), "MMMM")


def iso_weekday(c) -> Column:
    """1 for Monday through 7 for Sunday."""
    return F.weekday(_col(c)) + 1
