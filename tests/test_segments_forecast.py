"""Customer segments and the demand forecast against pandas recomputations."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from storehouse.plans import customer_reports, forecast


def test_segments_cover_every_scored_customer(spark, odd):
    rfm = {r["customer_id"]: r for r in customer_reports.customer_rfm(spark, odd).collect()}
    rows = customer_reports.customer_segments(spark, odd).collect()
    assert {r["customer_id"] for r in rows} == set(rfm)
    names = {name for name, _ in customer_reports.SEGMENT_RULES} | {"potential"}
    for r in rows:
        assert r["segment"] in names
        assert all(1 <= r[s] <= 5 for s in ("r_score", "f_score", "m_score"))
        assert r["frequency"] == rfm[r["customer_id"]]["frequency"]
        if r["segment"] == "champions":
            assert min(r["r_score"], r["f_score"], r["m_score"]) >= 4
    # More recent customers never score worse on recency.
    ordered = sorted(rows, key=lambda r: r["recency_days"])
    assert all(a["r_score"] >= b["r_score"] for a, b in zip(ordered, ordered[1:]))


def test_forecast_matches_weekday_average(spark, odd):
    lines = pd.read_parquet(f"{odd}/order_items.parquet").drop_duplicates("id")
    orders = pd.read_parquet(f"{odd}/customer_orders.parquet")
    latest = orders["order_date"].dropna().max()
    dated = lines.merge(orders[["id", "order_date"]], left_on="order_id", right_on="id")
    dated = dated.dropna(subset=["order_date", "product_id"])
    ago = dated.order_date.map(lambda day: (latest - day).days // 7)
    dated["weekday"] = pd.to_datetime(dated.order_date).dt.isocalendar().day
    dated["weighted"] = dated.quantity.fillna(0) * 0.5 ** (ago / 8)
    weights = ago.groupby(dated.product_id).max().map(lambda n: sum(0.5 ** (i / 8) for i in range(n + 1)))
    means = {(p, w): max(0.0, units / weights[p]) for (p, w), units in
             dated.groupby(["product_id", "weekday"])["weighted"].sum().items()}
    result = forecast.product_demand_forecast(spark, odd).collect()
    products = set(dated.product_id.astype(int))
    assert {r["product_id"] for r in result} == products
    assert len(result) == 28 * len(products)
    for r in result:
        weekday = r["forecast_date"].isoweekday()
        assert abs(r["forecast_units"] - means.get((r["product_id"], weekday), 0.0)) < 1e-9
        assert latest < r["forecast_date"] <= latest + dt.timedelta(days=28)
