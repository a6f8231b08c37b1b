"""Plan checks: filters and column pruning reach the scans; no cartesian products or Python."""

from __future__ import annotations

import re

import pytest

from shelfwise.plans import context, facts, stock


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_flagship_plan(spark, data_root):
    run = context.Run(spark, f"{data_root}/sf0.001", "plan")
    plan = _plan(facts.weekly_fact_rows(run))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    assert "BroadcastHashJoin" in plan  # date lookups never shuffle the lines
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for s in schemas:
        for unused in ("order_number", "bill_customer_sk", "_extracted_at", "ship_date_sk"):
            assert unused not in s


def test_incremental_batch_is_pruned_to_recent_dates(spark, data_root):
    import datetime as dt
    run = context.Run(spark, f"{data_root}/sf0.001", "plan")
    plan = _plan(facts.daily_fact_rows(run, from_date=dt.date(2025, 1, 1)))
    assert "GreaterThanOrEqual(cal_dt,2025-01-01)" in plan


def test_incremental_weeks_read_only_recent_keys(spark, data_root):
    import datetime as dt
    run = context.Run(spark, f"{data_root}/sf0.001", "plan")
    plan = _plan(facts.weekly_fact_rows(run, from_week_end=dt.date(2025, 6, 1)))
    for key in ("cs_sold_date_sk", "ws_sold_date_sk", "inv_date_sk"):
        assert re.search(rf"PushedFilters: \[[^\n]*In\({key}", plan)


def test_customer_profile_computes_versions_once(spark, data_root):
    from shelfwise.plans import customers
    plan = _plan(customers.customer_profile(spark, f"{data_root}/sf0.001"))
    final = plan.split("== Initial Plan ==")[0]
    assert len(re.findall(r"^\(\d+\) Window\b", final, re.M)) == 1


def test_top_k_uses_group_limit(spark, data_root):
    run = context.Run(spark, f"{data_root}/sf0.001", "plan")
    from shelfwise.operators import reports
    plan = _plan(reports.weekly_performers(stock.item_weeks(run), "sum_amt_wk"))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [
    stock.closing_inventory_weekly,
    stock.stock_transfer_plan,
    stock.closing_inventory_by_item,
    stock.any_day_low_stock,
    stock.item_weekly_metrics,
    stock.idle_stock,
    stock.closing_inventory_by_warehouse,
    stock.warehouse_weekly_cover,
])
def test_closing_stock_needs_no_hash_table_of_counts(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert "SortAggregate" in plan
    hashed = re.findall(r"^\(\d+\) HashAggregate.*?^Keys[^\n]*", plan, re.M | re.S)
    assert not any("inv_date_sk" in keys for keys in hashed)


def test_left_lookup_spreads_null_keys(spark):
    from shelfwise.operators.joins import left_lookup
    df = spark.createDataFrame([(1, 10), (2, None), (3, None), (4, 99)], "id bigint, k bigint")
    lk = spark.createDataFrame([(10, "ten"), (11, "eleven")], "lk bigint, name string")
    out = left_lookup(df, lk, "k", "lk", "id")
    assert sorted((r["id"], r["name"]) for r in out.collect()) == [(1, "ten"), (2, None), (3, None), (4, None)]
    assert set(out.columns) == {"id", "k", "lk", "name"}


def test_command_line_finds_jobs():
    from shelfwise.__main__ import find_job
    assert find_job("low_stock_alerts") is stock.low_stock_alerts
    assert find_job("weekly_sales_inventory_fact") is facts.weekly_sales_inventory_fact
    with pytest.raises(SystemExit):
        find_job("no_such_job")
