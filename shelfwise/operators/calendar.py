"""Generated calendar, source-key bridge and week anchors."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.calendar import (day_of_week_sunday0, iso_week, iso_year,
                                          week_end_sunday, yyyymmdd)

CALENDAR_START = "1990-01-01"
CALENDAR_END = "2030-12-31"


def date_spine(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included (column ``calendar_dt``)."""
    d0 = _dt.date.fromisoformat(start)
    n = (_dt.date.fromisoformat(end) - d0).days + 1
    return spark.range(n).select(
        F.date_add(F.lit(d0), F.col("id").cast("int")).alias("calendar_dt"))


def calendar(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """The calendar dimension: 19 columns per day, keyed by ``date_sk`` (yyyymmdd)."""
    d = F.col("calendar_dt")
    return date_spine(spark, start, end).select(
        yyyymmdd(d).alias("date_sk"),
        d,
        F.year(d).cast("int").alias("year_number"),
        F.month(d).cast("int").alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).cast("int").alias("quarter_number"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        day_of_week_sunday0(d).alias("day_of_week_number"),
        F.date_format(d, "EEEE").alias("day_name"),
        iso_week(d).alias("week_of_year"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        F.trunc(d, "quarter").alias("quarter_start_date"),
        F.trunc(d, "year").alias("year_start_date"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.dayofmonth(F.last_day(d)).cast("int").alias("days_in_month"),
        F.date_format(d, "yyyy-MM").alias("year_month_number"),
        F.concat(iso_year(d).cast("string"), F.lpad(iso_week(d).cast("string"), 2, "0")).alias(
            "year_week_number"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "), F.year(d).cast("string")).alias(
            "quarter_label"),
    )


def date_bridge(date_dim: DataFrame) -> DataFrame:
    """Source date key -> calendar date; keys sharing a date are all kept."""
    return date_dim.select("d_date_sk", "cal_dt")


def with_iso_week(df: DataFrame, date_col: str = "calendar_dt") -> DataFrame:
    """Add ``week_end_dt``: the Sunday closing the ISO week of ``date_col``."""
    return df.withColumn("week_end_dt", week_end_sunday(date_col))


def first_sundays_by_year_week(cal: DataFrame) -> DataFrame:
    """Earliest Sunday for each (calendar year, ISO week) pair that has one.

    This is the week label of the model-style weekly fact as written; pairs
    with no Sunday (late-December days in ISO week 1) have no row.
    """
    return (cal.where(F.col("day_of_week_number") == 0)
            .groupBy("year_number", "week_of_year")
            .agg(F.min("calendar_dt").alias("anchor_dt")))


def source_week_sundays(date_dim: DataFrame) -> DataFrame:
    """Sunday keys of each source (yr_num, wk_num): the smallest key and how many there are."""
    return (date_dim.where(F.col("day_of_wk_num") == 0)
            .groupBy("yr_num", "wk_num")
            .agg(F.min("d_date_sk").alias("sold_wk_sk"), F.count("*").alias("sunday_keys")))


def week_anchors(dates: DataFrame, convention: str = "closing") -> DataFrame:
    """Each week's Sunday under one of the two week conventions.

    ``"opening"``: the source's Sunday-start weeks; ``dates`` is the source date
    dimension and each (yr_num, wk_num) gets its smallest Sunday key
    (``source_week_sundays``). ``"closing"``: ISO weeks labelled by calendar
    year; ``dates`` is the generated calendar and each (year, ISO week) gets
    its earliest Sunday (``first_sundays_by_year_week``).
    """
    if convention == "opening":
        return source_week_sundays(dates)
    if convention == "closing":
        return first_sundays_by_year_week(dates)
    raise ValueError(f"unknown week convention {convention!r}")
