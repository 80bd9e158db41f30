"""Ages of stock, sell-through, late lines and the chance of further orders."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pandas as pd
import pytest

from storehouse.operators.inventory import stock_age, stock_on_hand
from storehouse.plans import customer_reports, inventory_reports, late_lines, reference_sql
from tests.oracle import assert_same_rows, spark_rows

JOBS = {"stock_age": inventory_reports.stock_age, "store_sell_through": inventory_reports.store_sell_through,
        "late_line_arrivals": late_lines.late_line_arrivals, "late_revenue_outlook": late_lines.late_revenue_outlook,
        "stock_transfers": inventory_reports.stock_transfers}


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, oracle, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    assert_same_rows(spark_rows(JOBS[name](spark, root)), oracle.rows(root, reference_sql(name)))


def test_the_oldest_units_leave_first(spark):
    """Moves single units in and out of a queue; what leaves too early is owed by later ones."""
    pick = random.Random(3)
    start = dt.date(2025, 1, 1)
    moves = [(i, pick.randint(1, 3), pick.randint(1, 2), start + dt.timedelta(days=pick.randint(0, 20)),
              pick.choice(["inbound", "inbound", "outbound", "Inbound", None]), pick.choice([None, -2, 0, 1, 5, 9]))
             for i in range(300)]
    units, out = defaultdict(list), defaultdict(int)
    for _, product, store, day, kind, quantity in moves:
        signed = (quantity or 0) * {"inbound": 1, "outbound": -1}.get(kind, 0)
        units[product, store] += [day] * max(signed, 0)
        out[product, store] += max(-signed, 0)
    expected = defaultdict(int)
    for pair, days in units.items():
        for day in sorted(days)[out[pair]:]:
            expected[(*pair, day)] += 1
    table = spark.createDataFrame(moves, "id long, product_id long, store_id long, movement_date date,"
                                         " movement_type string, quantity int")
    found = stock_age(table).collect()
    assert {(r.product_id, r.store_id, r.received_date): r.units_left for r in found} == dict(expected)
    latest = max(m[3] for m in moves)
    assert all(r.age_days == (latest - r.received_date).days for r in found)
    on_hand = {(r.product_id, r.store_id): r.balance for r in stock_on_hand(table).collect() if r.balance > 0}
    left = defaultdict(int)
    for r in found:
        left[r.product_id, r.store_id] += r.units_left
    assert left == on_hand


def share_in_order(scores: pd.Series, again: pd.Series) -> float:
    """Share of pairs in which the customer who ordered again scores higher."""
    ranks, n = scores.rank(), int(again.sum())
    return (ranks[again].sum() - n * (n + 1) / 2) / (n * (len(again) - n))


def test_scores_rank_like_the_number_of_orders(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    found = customer_reports.customer_return_scores(spark, root).toPandas()
    orders = pd.read_parquet(f"{root}/customer_orders.parquet").dropna(subset=["order_date", "customer_id"])
    cut = orders.order_date.max() - dt.timedelta(days=90)
    known = orders[orders.customer_id.isin(pd.read_parquet(f"{root}/customers.parquet").id)]
    past = known[known.order_date <= cut].groupby("customer_id").size()
    since = set(known[known.order_date > cut].customer_id)
    assert set(found.customer_id) == set(known.customer_id) and found.customer_id.is_unique
    assert (found.ordered_again == found.customer_id.isin(since)).all()
    assert found.score.between(0, 1).all()
    tested = found[found.backtest_score.notna()]
    assert set(tested.customer_id) == set(past.index) and len(tested) >= 5000
    by_count = share_in_order(tested.customer_id.map(past), tested.ordered_again)
    assert share_in_order(tested.backtest_score, tested.ordered_again) >= by_count - 0.02
    # The estimate is a chance: that of ordering in the days before ``cut``, which it learned from.
    earlier = known[known.order_date <= cut - dt.timedelta(days=90)].customer_id.unique()
    between = known[(known.order_date <= cut) & (known.order_date > cut - dt.timedelta(days=90))].customer_id
    learned = pd.Series(earlier).isin(set(between)).mean()
    assert abs(tested.backtest_score.mean() - learned) < 0.02


def test_the_back_test_sees_no_later_orders(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    orders = pd.read_parquet(f"{root}/customer_orders.parquet")
    last = orders.order_date.dropna().max()
    later = orders.order_date.notna() & (orders.order_date > last - dt.timedelta(days=90)) & (orders.order_date < last)
    orders.loc[later, "customer_id"] = 1
    orders.astype({"customer_id": "Int64"}).to_parquet(tmp_path / "customer_orders.parquet")
    pd.read_parquet(f"{root}/customers.parquet").to_parquet(tmp_path / "customers.parquet")
    one, other = (dict(customer_reports.customer_return_scores(spark, r).where("backtest_score IS NOT NULL")
                       .select("customer_id", "backtest_score").collect()) for r in (root, str(tmp_path)))
    assert one == pytest.approx(other)
