"""Streaming jobs: fed in several files with restarts, they equal the batch results."""

from __future__ import annotations

import datetime as dt
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from storehouse.plans import loads, reference_sql
from storehouse.sources.extracts import Extracts
from storehouse.streaming import jobs
from tests.oracle import assert_same_rows, spark_rows


def split_extract(src_root, dst_root, name, parts):
    """Copy an extract as a folder of ``parts`` files; return the folder."""
    table = pq.read_table(f"{src_root}/{name}.parquet")
    folder = dst_root / f"{name}.parquet"
    folder.mkdir(parents=True)
    size = -(-table.num_rows // parts)
    chunks = [table.slice(i * size, size) for i in range(parts)]
    return folder, chunks


def feed(folder, chunk, index):
    pq.write_table(chunk, folder / f"part-{index:03d}.parquet")


@pytest.fixture()
def stream_root(tmp_path, odd):
    root = tmp_path / "source"
    root.mkdir()
    for name in ("customer_orders", "customers", "products", "stores"):
        shutil.copyfile(f"{odd}/{name}.parquet", root / f"{name}.parquet")
    return root


@pytest.mark.parametrize("job,reference,extract", [
    ("streaming_daily_sales_by_product", "load_agg_daily_sales_product", "order_items"),
    ("streaming_inventory_balance", "stock_on_hand", "inventory_movements"),
    ("streaming_fact_sales", "load_fact_sales", "order_items"),
])
def test_stream_in_parts_equals_batch(spark, oracle, odd, stream_root, tmp_path, job, reference,
                                      extract):
    folder, chunks = split_extract(odd, stream_root, extract, 3)
    state = str(tmp_path / "state")
    run = getattr(jobs, job)
    feed(folder, chunks[0], 0)
    feed(folder, chunks[1], 1)
    run(spark, str(stream_root), state_root=state, max_files_per_trigger=1)
    feed(folder, chunks[2], 2)
    run(spark, str(stream_root), state_root=state)  # restart: resumes after part 1
    # A late copy of lines already seen changes nothing.
    feed(folder, chunks[0].slice(0, 50), 3)
    result = run(spark, str(stream_root), state_root=state)
    assert_same_rows(spark_rows(result), oracle.rows(odd, reference_sql(reference)))


def test_watermark_drops_lines_too_late_for_their_date(spark, odd, stream_root, tmp_path):
    orders = pq.read_table(f"{odd}/customer_orders.parquet")
    lines = pq.read_table(f"{odd}/order_items.parquet")
    late_orders = orders.filter(pc.less(orders["order_date"],
                                        pa.scalar(dt.date(2023, 1, 1))))["id"]
    is_old = pc.fill_null(pc.is_in(lines["order_id"], late_orders), False)
    folder = stream_root / "order_items.parquet"
    folder.mkdir()
    state = str(tmp_path / "state")
    feed(folder, lines.filter(pc.invert(is_old)), 0)
    first = jobs.streaming_sales_with_watermark(spark, str(stream_root), lateness="30 days",
                                                state_root=state)
    before = sorted(spark_rows(first)[1], key=repr)
    # Lines of 2022 orders arrive after the stream has seen dates up to 2025.
    feed(folder, lines.filter(is_old), 1)
    result = jobs.streaming_sales_with_watermark(spark, str(stream_root), lateness="30 days",
                                                 state_root=state)
    assert sorted(spark_rows(result)[1], key=repr) == before
    dates = [r["date_id"] for r in result.select("date_id").collect()]
    assert dates and min(dates).year >= 2023


def test_fact_keeps_lines_until_their_order_appears(spark, odd, stream_root, tmp_path):
    orders = pq.read_table(f"{odd}/customer_orders.parquet")
    lines = pq.read_table(f"{odd}/order_items.parquet")
    late_id = lines.filter(pc.is_valid(lines["order_id"]))["order_id"][0].as_py()
    without = orders.filter(pc.not_equal(orders["id"], pa.scalar(late_id, pa.int64())))
    pq.write_table(without, stream_root / "customer_orders.parquet")
    folder = stream_root / "order_items.parquet"
    folder.mkdir()
    feed(folder, lines, 0)
    state = str(tmp_path / "state")
    first = {r["id"] for r in jobs.streaming_fact_sales(spark, str(stream_root),
                                                        state_root=state).collect()}
    assert late_id not in first
    # The order header arrives after its lines; no new line files arrive.
    pq.write_table(orders, stream_root / "customer_orders.parquet")
    second = {r["id"]: r for r in jobs.streaming_fact_sales(spark, str(stream_root),
                                                            state_root=state).collect()}
    mine = lines.filter(pc.equal(lines["order_id"], pa.scalar(late_id, pa.int64())))
    unique = {}
    for row in mine.to_pylist():
        unique[row["id"]] = row
    expected_quantity = sum(r["quantity"] for r in unique.values() if r["quantity"] is not None)
    assert second[late_id]["quantity"] == expected_quantity


def test_results_are_right_after_each_batch_and_grow_by_changes(spark, odd, stream_root, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "MOST_PARTS", 5)
    orders = pq.read_table(f"{odd}/customer_orders.parquet")
    folder, chunks = split_extract(odd, stream_root, "order_items", 3)
    state = str(tmp_path / "state")
    known = [orders.slice(0, orders.num_rows // 2), orders, orders]
    for i, (headers, lines) in enumerate(zip(known, chunks)):
        # Half of the orders appear only after some of their lines.
        pq.write_table(headers, stream_root / "customer_orders.parquet")
        feed(folder, lines, i)
        ex = Extracts(spark, str(stream_root))
        fact = jobs.streaming_fact_sales(spark, str(stream_root), state_root=state)
        assert_same_rows(spark_rows(fact), spark_rows(loads.fact_sales_rows(ex)))
        daily = jobs.streaming_daily_sales_by_product(spark, str(stream_root), state_root=state)
        assert_same_rows(spark_rows(daily), spark_rows(loads.agg_daily_sales_product_rows(ex)))
    totals = next((tmp_path / "state" / "fact_sales").glob("*/tables/order_item_totals"))
    sizes = [spark.read.parquet(str(v)).count() for v in sorted(totals.iterdir())]
    whole = len({i for i in pq.read_table(f"{odd}/order_items.parquet")["order_id"].to_pylist()})
    assert len(sizes) == 3 and all(size < whole for size in sizes)


@pytest.mark.parametrize("job", ["streaming_fact_sales", "streaming_sales_with_watermark"])
def test_ids_seen_are_stored_as_a_table_and_not_in_memory(spark, small, tmp_path, job):
    getattr(jobs, job)(spark, small, state_root=str(tmp_path))
    assert not list(tmp_path.glob("*/*/checkpoint/state"))
    seen = spark.read.parquet(str(next(tmp_path.glob("*/*/tables/seen_ids/v*"))))
    assert seen.distinct().count() > 0
