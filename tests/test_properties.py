"""Properties of the default mode that hold on any input."""

from __future__ import annotations

from pyspark.sql import functions as F

import oracle
from shelfwise.plans import facts
from shelfwise.plans.context import Run, with_month
from shelfwise.sources.tables import write_table


def _collect(df):
    return [tuple(r) for r in df.collect()]


def test_weekly_totals_equal_dated_daily_totals(spark, data_root):
    run = Run(spark, f"{data_root}/odd", "t")
    daily = facts.daily_fact_rows(run).where(F.col("calendar_dt").isNotNull())
    weekly = facts.weekly_fact_rows(run)
    d = daily.agg(F.sum("daily_quantity"), F.sum("daily_sales_amt")).first()
    w = weekly.agg(F.sum("sum_weekly_quantity"), F.sum("sum_weekly_sales_amt")).first()
    assert (d[0], d[1]) == (w[0], w[1])


def test_repeated_incremental_loads_change_nothing(spark, data_root, scratch):
    run = Run(spark, f"{data_root}/sf0.001", "t", as_of="2030-01-01")
    daily = f"{scratch}/daily"
    write_table(with_month(facts.daily_fact_rows(run).withColumn("update_time", run.run_date()),
                           "calendar_dt"), daily, ["month"])
    before = _collect(spark.read.parquet(daily).where(F.col("item_sk").isNotNull()))
    facts.load_daily(run, daily)
    facts.load_daily(run, daily)
    after = _collect(spark.read.parquet(daily).where(F.col("item_sk").isNotNull()))
    assert not oracle.diff(after, before)
    weekly = f"{scratch}/weekly"
    write_table(with_month(facts.weekly_fact_rows(run), "calendar_dt"), weekly, ["month"])
    before = _collect(spark.read.parquet(weekly))
    facts.load_weekly(run, weekly)
    assert not oracle.diff(_collect(spark.read.parquet(weekly)), before)
