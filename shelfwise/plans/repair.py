"""Correcting the facts for sales that came too late for the incremental loads.

An incremental load never revises days before its mark, so sales delivered later for those days are missing.
The repair finds the days and weeks that differ without joining the facts with their sources: each side is
reduced to one row per period, with the number of its rows and the sum of their hashes. Only periods where these
differ are built anew, from the lines of their date keys, and only the partitions that hold them are rewritten.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import sales as S
from shelfwise.operators import weekly as W
from shelfwise.plans import facts as FJ
from shelfwise.plans.context import Run, read_back, with_month
from shelfwise.sources.tables import replace_values

WEEK_KEYS = ("warehouse_sk", "item_sk", "calendar_dt")


def _digest(rows: DataFrame, period: str, columns: Sequence[str]) -> DataFrame:
    """Number of rows and sum of their hashes for every period; rows without one are left out."""
    return (rows.where(F.col(period).isNotNull()).groupBy(period)
            .agg(F.count("*").alias("rows"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("hashes")))


def differing_periods(fact: DataFrame, truth: DataFrame, period: str, columns: Sequence[str]) -> list:
    """Periods in which two tables don't hold the same rows, in order: a list no longer than the calendar."""
    a, b = _digest(fact, period, columns).alias("a"), _digest(truth, period, columns).alias("b")
    differs = ~(F.col("a.rows").eqNullSafe(F.col("b.rows")) & F.col("a.hashes").eqNullSafe(F.col("b.hashes")))
    found = a.join(b, F.col(f"a.{period}") == F.col(f"b.{period}"), "full_outer").where(differs)
    return sorted(r[0] for r in found.select(F.coalesce(f"a.{period}", f"b.{period}")).collect())


def repair_daily(run: Run, daily: str) -> list[_dt.date]:
    """Rebuild the days of the daily fact that differ from its sources; returns them. Rows without a date stay."""
    days = differing_periods(run.spark.read.parquet(daily), FJ.daily_fact_rows(run), "calendar_dt", S.DAILY_COLUMNS)
    if days:
        keys = run.date_dim.where(F.col("cal_dt").isin(days))
        lines = S.conform_dates(FJ.recent_lines(run.lines(), keys), keys, how="inner")
        rows = with_month(S.daily_sales(lines).withColumn("update_time", run.run_date()), "calendar_dt")
        replace_values(run.spark, daily, rows, "calendar_dt", days, ["month"])
    return days


def weekly_from_daily(run: Run, daily: DataFrame) -> DataFrame:
    """The weekly fact from the daily one and the stock counts."""
    sales = daily.where(F.col("calendar_dt").isNotNull()).select(
        *WEEK_KEYS, F.col("daily_quantity").alias("quantity"), F.col("daily_sales_amt").alias("sales_amt"), F.col("daily_net_profit").alias("net_profit"))
    return W.weekly_fact(sales, W.dated_stock(run.stock(), run.date_dim))


def changed_weeks(before: DataFrame, after: DataFrame) -> DataFrame:
    """Weekly keys whose quantity or amount differs, with both states. Several rows of one key count as their sum."""
    def side(rows: DataFrame, name: str, other: str) -> DataFrame:
        own = {"quantity": "sum_weekly_quantity", "amount": "sum_weekly_sales_amt", "low_stock": "low_stock_flag_for_week"}
        types = {"quantity": "bigint", "amount": "decimal(38,2)", "low_stock": "boolean"}
        return rows.select(*WEEK_KEYS, *(F.col(c).alias(f"{name}_{k}") for k, c in own.items()),
                           *(F.lit(None).cast(t).alias(f"{other}_{k}") for k, t in types.items()))
    both = side(before, "old", "new").unionByName(side(after, "new", "old")).groupBy(*WEEK_KEYS).agg(
        *(F.sum(f"{s}_quantity").cast("bigint").alias(f"{s}_quantity") for s in ("old", "new")),
        *(F.sum(f"{s}_amount").cast("decimal(38,2)").alias(f"{s}_amount") for s in ("old", "new")),
        *(F.bool_or(f"{s}_low_stock").alias(f"{s}_low_stock") for s in ("old", "new")))
    same = F.col("old_quantity").eqNullSafe(F.col("new_quantity")) & F.col("old_amount").eqNullSafe(F.col("new_amount"))
    return both.where(~same)


def repair_facts(run: Run, daily: str, weekly: str) -> DataFrame:
    """Correct both facts in place and return the weekly keys whose figures changed, before and after.

    A second run finds nothing to change. If a run stops half-way, the next one corrects what is left; the report
    then has only the weeks that were left.
    """
    spark = run.spark
    repair_daily(run, daily)
    old, new = spark.read.parquet(weekly), weekly_from_daily(run, spark.read.parquet(daily))
    weeks = differing_periods(old, new, "calendar_dt", W.WEEKLY_COLUMNS)
    new = new.where(F.col("calendar_dt").isin(weeks))
    report = changed_weeks(old.where(F.col("calendar_dt").isin(weeks)), new)
    # written before the old figures go
    path = run.path("changed_weeks")
    report.write.mode("overwrite").parquet(path)
    if weeks:
        replace_values(spark, weekly, with_month(new, "calendar_dt"), "calendar_dt", weeks, ["month"])
    return read_back(spark, path, report.schema, report.columns)


def late_sales_repair(spark: SparkSession, raw_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Weekly figures and stock flags that change when late sales are put into both facts after their incremental loads."""
    run = Run(spark, raw_dir, "late_sales_repair", as_of=as_of)
    daily, weekly = run.path("daily_sales_fact"), run.path("weekly_sales_inventory_fact")
    FJ.daily_in_two_loads(run, daily)
    FJ.weekly_in_two_loads(run, weekly)
    return repair_facts(run, daily, weekly)
