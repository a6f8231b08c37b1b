"""Fact jobs: full builds and incremental loads of the daily and weekly facts.

Each job takes the Spark session and the raw-layer folder, writes its tables
under a fresh run folder in the shared working folder, and returns the
written result. Incremental loads first write the prior target (built from
deliveries before ``PRIOR_LOAD_CUTOFF``), then read its high-water mark and
apply the load to it, so the load path is the one a scheduled run takes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import calendar as cal
from shelfwise.operators import sales as S
from shelfwise.operators import weekly as W
from shelfwise.operators.staging import SCRIPT_REQUIRED, sales_union
from shelfwise.plans.context import PRIOR_LOAD_CUTOFF, Run, read_back, with_month
from shelfwise.sources.tables import (delete_insert, high_water_mark, replace_from, since,
                                      write_table)

DAILY_FACT_COLUMNS = (*S.DAILY_COLUMNS, "update_time")
MART_COLUMNS = (*W.WEEKLY_COLUMNS, "update_time")
EMPTY_MARK_DATE = _dt.date(1900, 1, 1)


# ---------------------------------------------------------------- building blocks

def recent_lines(lines: DataFrame, bridge: DataFrame, key: str = "sold_date_sk") -> DataFrame:
    """Restrict sales lines or stock counts to the date keys of ``bridge`` (already cut to recent dates) at the scan.

    Keys do not rise with the date (second keys are far larger), so the key
    list comes from the date dimension, not from a range guess. Parquet gets
    the list as a filter and skips row groups holding only older keys. The
    date dimension has a fixed size, and so has the list.
    """
    return lines.where(F.col(key).isin([r[0] for r in bridge.select("d_date_sk").collect()]))


def daily_fact_rows(run: Run, delivered_before: str | None = None,
                    from_date: _dt.date | None = None) -> DataFrame:
    """Calendar-date daily fact (no ``update_time``), optionally for dates >= ``from_date``."""
    lines = run.lines(delivered_before=delivered_before)
    bridge = run.date_dim
    if from_date is not None:
        bridge = bridge.where(F.col("cal_dt") >= F.lit(from_date))
        lines = S.conform_dates(recent_lines(lines, bridge), bridge, how="inner")
    else:
        lines = S.conform_dates(lines, bridge, how="left")
    return S.daily_sales(lines)


def weekly_fact_rows(run: Run, delivered_before: str | None = None,
                     from_week_end: _dt.date | None = None) -> DataFrame:
    """ISO-week fact; with ``from_week_end`` only weeks closing on or after it.

    Those weeks are computed from all their days, so lines are read from six
    days before the mark.
    """
    bridge = run.date_dim
    lines, stock = run.lines(delivered_before=delivered_before), run.stock()
    if from_week_end is not None:
        bridge = bridge.where(F.col("cal_dt") >= F.lit(from_week_end - _dt.timedelta(days=6)))
        lines, stock = recent_lines(lines, bridge), recent_lines(stock, bridge, "inv_date_sk")
    lines = S.conform_dates(lines, bridge, how="inner")
    stock = W.dated_stock(stock, bridge)
    fact = W.weekly_fact(lines, stock)
    if from_week_end is not None:
        fact = fact.where(F.col("calendar_dt") >= F.lit(from_week_end))
    return fact


def weekly_by_key_rows(run: Run, delivered_before: str | None = None, as_written: bool = False,
                       keep_first_key: bool = False, from_key: int | None = None) -> DataFrame:
    """Script-style weekly rows; with ``from_key`` only of source weeks that have a date key from it on.

    Those weeks are read with all their keys, so that their sums are whole.
    """
    lines, counts = run.lines(SCRIPT_REQUIRED, delivered_before=delivered_before), run.stock()
    if from_key is not None:
        weeks = run.date_dim.where(F.col("d_date_sk") >= from_key).select("yr_num", "wk_num").distinct()
        keys = run.date_dim.join(F.broadcast(weeks), ["yr_num", "wk_num"], "left_semi")
        lines, counts = recent_lines(lines, keys), recent_lines(counts, keys, "inv_date_sk")
    daily = S.daily_sales_by_key_exact(lines, run.date_dim)
    stock = W.stock_by_source_week(counts, run.date_dim)
    return W.weekly_fact_by_key(W.weekly_sales_by_source_week(daily), run.sundays, stock,
                                as_written=as_written, keep_first_key=keep_first_key)


# ---------------------------------------------------------------- full builds

def all_sales_union(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Both channels' staged lines stacked into six shared columns (repeats kept)."""
    return sales_union(Run(spark, raw_dir, "all_sales_union").raw)


def date_bridge(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the source-key to calendar-date bridge; keys sharing a date are kept."""
    run = Run(spark, raw_dir, "date_bridge")
    df = cal.date_bridge(run.raw.date_dim)
    return run.publish(df, "date_bridge", ["d_date_sk", "cal_dt"])


def calendar_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the generated calendar dimension (1990-01-01 to 2030-12-31)."""
    run = Run(spark, raw_dir, "calendar")
    df = run.calendar
    return run.publish(df, "dim_calendar", df.columns)


def daily_sales_fact(spark: SparkSession, raw_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Full build of the daily fact per warehouse, item and calendar date, month-partitioned.

    ``update_time`` is ``as_of`` (today by default).
    """
    run = Run(spark, raw_dir, "daily_sales_fact", as_of=as_of)
    df = with_month(daily_fact_rows(run).withColumn("update_time", run.run_date()), "calendar_dt")
    return run.publish(df, "daily_sales_fact", DAILY_FACT_COLUMNS, ["month"])


def weekly_sales_inventory_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Full build of the ISO-week sales and stock fact with weeks of supply and alerts."""
    run = Run(spark, raw_dir, "weekly_sales_inventory_fact")
    df = with_month(weekly_fact_rows(run), "calendar_dt")
    return run.publish(df, "weekly_sales_inventory_fact", W.WEEKLY_COLUMNS, ["month"])


def weekly_sales_inventory_fact_as_written(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The weekly fact as the legacy model computed it (calendar-year week groups)."""
    run = Run(spark, raw_dir, "weekly_sales_inventory_fact_as_written")
    daily = daily_fact_rows(run).where(F.col("calendar_dt").isNotNull())
    stock = W.dated_stock(run.stock(), run.date_dim)
    return W.weekly_fact_as_written(daily, stock, run.anchors)


def daily_sales_by_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Script-style daily fact keyed by source date key, partitioned by source year."""
    run = Run(spark, raw_dir, "daily_sales_by_key")
    df = S.daily_sales_by_key(run.lines(SCRIPT_REQUIRED), run.date_dim)
    return run.publish(df, "daily_sales_by_key", S.DAILY_BY_KEY_COLUMNS, ["sold_yr_num"])


def weekly_fact_by_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Script-style weekly fact over the source's Sunday-start weeks."""
    run = Run(spark, raw_dir, "weekly_fact_by_key")
    df = weekly_by_key_rows(run)
    return run.publish(df, "weekly_fact_by_key", W.WEEKLY_BY_KEY_COLUMNS, ["sold_yr_num"])


def weekly_fact_by_key_as_written(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Script-style weekly fact as written: repeated Sunday keys and counts multiply sums."""
    return weekly_by_key_rows(Run(spark, raw_dir, "weekly_fact_by_key_as_written"), as_written=True)


# ---------------------------------------------------------------- incremental loads

DAILY_KEYS = ("warehouse_sk", "item_sk", "calendar_dt")
MART_KEYS = ("warehouse_sk", "item_sk", "year_number", "week_of_year", "date_sk", "calendar_dt")


def load_daily(run: Run, target: str, delivered_before: str | None = None):
    """Recompute daily rows from the target's latest date onward and replace them by key.

    NULL key components never match, so such old rows stay; rows dated
    before the mark are never revised. Returns the mark.
    """
    mark = high_water_mark(run.spark, target, "calendar_dt", EMPTY_MARK_DATE)
    batch = with_month(
        daily_fact_rows(run, delivered_before, from_date=mark)
        .withColumn("update_time", run.run_date()), "calendar_dt")
    delete_insert(run.spark, target, batch, DAILY_KEYS, ["month"])
    return mark


def load_daily_by_key(run: Run, target: str):
    """Script-style daily procedure: delete the last loaded date key, append distinct recomputed rows.

    The mark is the largest date key, compared as a number. Returns it.
    """
    mark = high_water_mark(run.spark, target, "sold_date_sk", 0)
    lines = since(run.lines(SCRIPT_REQUIRED), "sold_date_sk", mark)
    batch = S.daily_sales_by_key(lines, run.date_dim)
    replace_from(run.spark, target, batch, "sold_date_sk", mark, ["sold_yr_num"])
    return mark


def load_weekly(run: Run, target: str):
    """Replace whole ISO weeks from the target's latest closing Sunday onward, by key."""
    mark = high_water_mark(run.spark, target, "calendar_dt", EMPTY_MARK_DATE)
    batch = with_month(weekly_fact_rows(run, from_week_end=mark), "calendar_dt")
    delete_insert(run.spark, target, batch, DAILY_KEYS, ["month"])
    return mark


def load_weekly_by_key(run: Run, target: str):
    """Script-style weekly procedure: delete the last loaded week key, append distinct groups.

    Groups qualify when their smallest daily date key is at least the mark.
    """
    mark = high_water_mark(run.spark, target, "sold_wk_sk", 0)
    batch = (weekly_by_key_rows(run, keep_first_key=True, from_key=mark)
             .where(F.col("first_sold_date_sk") >= F.lit(mark))
             .drop("first_sold_date_sk"))
    replace_from(run.spark, target, batch, "sold_wk_sk", mark, ["sold_yr_num"])
    return mark


def publish_weekly(spark: SparkSession, mart: str, weekly: DataFrame, run_date=None):
    """Copy weeks closing on or after the mart's latest week into the mart, stamped with the run date."""
    mark = high_water_mark(spark, mart, "calendar_dt", EMPTY_MARK_DATE)
    stamp = F.current_date() if run_date is None else run_date
    batch = since(weekly, "calendar_dt", mark).withColumn("update_time", stamp)
    delete_insert(spark, mart, with_month(batch, "calendar_dt"), MART_KEYS, ["month"])
    return mark


def daily_sales_fact_incremental(spark: SparkSession, raw_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Daily incremental load applied to the fact built from the earlier deliveries."""
    run = Run(spark, raw_dir, "daily_sales_fact_incremental", as_of=as_of)
    return daily_in_two_loads(run, run.path("daily_sales_fact")).select(*DAILY_FACT_COLUMNS)


def daily_in_two_loads(run: Run, target: str) -> DataFrame:
    """Write the daily fact of the earlier deliveries to ``target``, then load the rest into it."""
    prior = with_month(daily_fact_rows(run, PRIOR_LOAD_CUTOFF)
                       .withColumn("update_time", run.run_date()), "calendar_dt")
    write_table(prior, target, ["month"])
    load_daily(run, target)
    return read_back(run.spark, target, prior.schema, prior.columns)


def daily_sales_by_key_incremental(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Script-style daily procedure applied to the fact built from the earlier deliveries."""
    run = Run(spark, raw_dir, "daily_sales_by_key_incremental")
    target = run.path("daily_sales_by_key")
    prior = S.daily_sales_by_key(run.lines(SCRIPT_REQUIRED, delivered_before=PRIOR_LOAD_CUTOFF),
                                 run.date_dim)
    write_table(prior, target, ["sold_yr_num"])
    load_daily_by_key(run, target)
    return read_back(spark, target, prior.schema, S.DAILY_BY_KEY_COLUMNS)


def weekly_sales_inventory_incremental(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weekly incremental load applied to the fact built from the earlier deliveries."""
    run = Run(spark, raw_dir, "weekly_sales_inventory_incremental")
    return weekly_in_two_loads(run, run.path("weekly_sales_inventory_fact")).select(*W.WEEKLY_COLUMNS)


def weekly_in_two_loads(run: Run, target: str) -> DataFrame:
    """Write the weekly fact of the earlier deliveries to ``target``, then load the rest into it."""
    prior = with_month(weekly_fact_rows(run, PRIOR_LOAD_CUTOFF), "calendar_dt")
    write_table(prior, target, ["month"])
    load_weekly(run, target)
    return read_back(run.spark, target, prior.schema, prior.columns)


def weekly_fact_by_key_incremental(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Script-style weekly procedure applied to the fact built from the earlier deliveries."""
    run = Run(spark, raw_dir, "weekly_fact_by_key_incremental")
    target = run.path("weekly_fact_by_key")
    prior = weekly_by_key_rows(run, PRIOR_LOAD_CUTOFF)
    write_table(prior, target, ["sold_yr_num"])
    load_weekly_by_key(run, target)
    return read_back(spark, target, prior.schema, W.WEEKLY_BY_KEY_COLUMNS)


def weekly_sales_mart(spark: SparkSession, raw_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Publish new and reopened weeks to the reporting mart, stamped with the run date."""
    run = Run(spark, raw_dir, "weekly_sales_mart", as_of=as_of)
    target = run.path("fact_weekly_sales")
    prior = with_month(weekly_fact_rows(run, PRIOR_LOAD_CUTOFF)
                       .withColumn("update_time", run.run_date()), "calendar_dt")
    write_table(prior, target, ["month"])
    mark = high_water_mark(spark, target, "calendar_dt", EMPTY_MARK_DATE)
    publish_weekly(spark, target, weekly_fact_rows(run, from_week_end=mark), run.run_date())
    return read_back(spark, target, prior.schema, MART_COLUMNS)
