"""Compare a Spark result with the result of SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("suppliers", "products", "customers", "stores", "employees", "customer_orders",
          "order_items", "inventory_movements", "order_stores", "order_item_entries")


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else None
    if isinstance(value, dt.datetime) and value.time() == dt.time(0):
        return value.date()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


class Oracle:
    def __init__(self):
        self._conns: dict[str, duckdb.DuckDBPyConnection] = {}

    def connection(self, root: str) -> duckdb.DuckDBPyConnection:
        if root not in self._conns:
            con = duckdb.connect()
            for name in TABLES:
                con.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
            self._conns[root] = con
        return self._conns[root]

    def rows(self, root: str, sql: str) -> tuple[list[str], list[tuple]]:
        cur = self.connection(root).execute(sql)
        names = [d[0] for d in cur.description]
        return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def assert_same_rows(actual: tuple[list[str], list[tuple]],
                     expected: tuple[list[str], list[tuple]], ordered: bool = False) -> None:
    a_names, a_rows = actual
    e_names, e_rows = expected
    assert a_names == e_names, f"columns differ: {a_names} != {e_names}"
    assert len(a_rows) == len(e_rows), f"row counts differ: {len(a_rows)} != {len(e_rows)}"
    if not ordered:
        a_rows = sorted(a_rows, key=_sort_key)
        e_rows = sorted(e_rows, key=_sort_key)
    for i, (ra, re) in enumerate(zip(a_rows, e_rows)):
        assert all(_close(x, y) for x, y in zip(ra, re)), f"row {i}: {ra} != {re}"
