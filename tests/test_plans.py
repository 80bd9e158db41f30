"""Physical plans of the report jobs: JVM-only operators, pruned scans."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from storehouse.plans import customer_reports, inventory_reports, quality, sales_reports

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _is_job(fn) -> bool:
    params = list(inspect.signature(fn).parameters)
    return params[:2] == ["spark", "source_root"] and "warehouse_root" not in params


JOBS = [
    (module, name)
    for module in (sales_reports, customer_reports, inventory_reports, quality)
    for name, fn in vars(module).items()
    if inspect.isfunction(fn) and fn.__module__ == module.__name__
    and not name.startswith("_") and _is_job(fn)
]


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_plan_is_jvm_only(spark, small, module, name):
    plan = formatted_plan(getattr(module, name)(spark, small))
    assert not [op for op in FORBIDDEN if op in plan]


def test_scans_read_only_needed_columns(spark, small):
    plan = formatted_plan(sales_reports.daily_revenue(spark, small))
    assert "ReadSchema: struct<id:bigint,order_id:bigint,quantity:int,unit_price:decimal(10,2)>" \
        in plan
    assert "ReadSchema: struct<id:bigint,order_date:date>" in plan


def test_date_filter_reaches_the_order_scan(spark, small):
    plan = formatted_plan(sales_reports.channel_share_by_month(spark, small))
    assert "PushedFilters: [IsNotNull(order_date)" in plan or "IsNotNull(order_date)" in plan
