"""Generated ids and per-group sequences on hand-built rows, including a very hot group."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from storehouse.operators.keys import assign_ids, check_foreign_key, check_primary_key
from storehouse.operators.sequence import sequence_within_groups


def test_ids_follow_the_order_and_ignore_partitioning(spark):
    rows = [(d, c) for d in (dt.date(2024, 1, 2), dt.date(2024, 1, 1), None)
            for c in ("b", None, "a", "B")]
    df = spark.createDataFrame(rows, "date_id date, category string")
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] or dt.date.min,
                                           r[1] is None, r[1] or ""))
    for parts in (1, 3, 7):
        shuffled = df.repartition(parts, F.rand(seed=parts))
        got = assign_ids(shuffled, ["date_id", "category"], partitions=parts).orderBy("id")
        ids = [(r["id"], r["date_id"], r["category"]) for r in got.collect()]
        assert [i for i, _, _ in ids] == list(range(1, len(rows) + 1))
        assert [(d, c) for _, d, c in ids] == expected


def test_ids_can_start_after_existing_ones(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "k int")
    got = sorted(r["id"] for r in assign_ids(df, ["k"], start=101).collect())
    assert got == list(range(101, 111))


def test_sequence_matches_window_with_a_hot_group(spark):
    # One customer holds most orders; others have one or two; dates repeat.
    orders = [(i, 7, dt.date(2024, 1, 1) + dt.timedelta(days=i // 3)) for i in range(3000)]
    orders += [(5000 + i, i % 40, dt.date(2024, 2, 1) + dt.timedelta(days=i % 5))
               for i in range(120)]
    df = spark.createDataFrame(orders, "id bigint, customer_id bigint, order_date date")
    got = sequence_within_groups(df, "customer_id", ["order_date", "id"], carry=["order_date"],
                                 number_col="n", prefix="prev_")
    w = Window.partitionBy("customer_id").orderBy("order_date", "id")
    want = df.select("id", F.row_number().over(w).alias("n"),
                     F.lag("order_date").over(w).alias("prev_order_date"))
    actual = {r["id"]: (r["n"], r["prev_order_date"]) for r in got.collect()}
    expected = {r["id"]: (r["n"], r["prev_order_date"]) for r in want.collect()}
    assert actual == expected


def test_key_checks_find_planted_problems(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 99), (3, 99)], "id bigint, ref bigint")
    parent = spark.createDataFrame([(10,), (11,)], "id bigint")
    dup = {(r["id"], r["row_count"]) for r in check_primary_key(child, ["id"]).collect()}
    assert dup == {(3, 2)}
    broken = sorted(r["id"] for r in check_foreign_key(child, "ref", parent).collect())
    assert broken == [3, 3]
