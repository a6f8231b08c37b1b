"""Audits of the daily incremental load.

The daily load runs at a fixed hour every day, reads every row delivered
before that moment, takes the target's latest calendar date as its mark and
replaces the target rows whose (warehouse, item, date) key it recomputes
from the mark onward. Because the mark only moves forward, the outcome of a
whole replay can be derived per sales line instead of running every load:

* mark(L): the latest calendar date among rows delivered before the previous
  load, i.e. a running maximum over load days (a small table of days);
* the last load that still recomputes date d is L*(d) = the latest load
  whose mark is on or before d; the final row for a key dated d sums the
  lines delivered before L*(d);
* a key with a NULL item never matches, so every load up to L*(d) appends
  another row for it; line r then counts once per load in (t_r, L*(d)].

Both jobs touch the lines once plus small per-day tables, so they scale
with the data, not with the number of loads.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.numeric import money_sum
from shelfwise.operators import sales as S
from shelfwise.operators.joins import small_side
from shelfwise.plans.context import DATE_DIM_MAX_ROWS, Run

LOAD_HOUR = 8
REPLAY_FIRST_LOAD = _dt.date(2021, 1, 2)
REPLAY_LAST_LOAD = _dt.date(2025, 7, 2)
EMPTY_MARK = _dt.date(1900, 1, 1)


def _load_moment(day: Column, hour: int) -> Column:
    return F.to_timestamp_ntz(F.concat(day.cast("string"), F.lit(f" {hour:02d}:00:00")))


def first_load_day(t: Column, hour: int = LOAD_HOUR, strict: bool = False) -> Column:
    """Day of the first load at (or, with ``strict``, strictly after) moment ``t``."""
    day = F.to_date(t)
    same_day = _load_moment(day, hour)
    covered = (t < same_day) if strict else (t <= same_day)
    return F.when(covered, day).otherwise(F.date_add(day, 1))


def day_spine(spark: SparkSession, first: Column | _dt.date, last: Column | _dt.date) -> DataFrame:
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))


def running_mark(per_day: DataFrame, spine: DataFrame) -> DataFrame:
    """Running maximum of ``max_dt`` over the days of ``spine`` (a small, time-bounded table)."""
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (spine.join(per_day, "day", "left")
            .withColumn("mark_dt", F.max("max_dt").over(w))
            .select("day", "mark_dt"))


def late_sales_missed(spark: SparkSession, raw_dir: str, load_hour: int = LOAD_HOUR) -> DataFrame:
    """Staged lines the daily load never picks up: dated before the mark of the first load seeing them."""
    run = Run(spark, raw_dir, "late_sales_missed")
    lines = S.conform_dates(run.lines(tagged=True), run.date_dim, how="inner")
    t = F.col("extracted_at")
    lines = (lines.withColumn("load_day", first_load_day(t, load_hour))
                  .withColumn("known_from", F.date_add(first_load_day(t, load_hour, strict=True), 1)))
    per_day = lines.groupBy(F.col("known_from").alias("day")).agg(F.max("calendar_dt").alias("max_dt"))
    bounds = lines.agg(F.min("load_day").alias("lo"), F.max("load_day").alias("hi")).first()
    spine = day_spine(spark, bounds["lo"] or EMPTY_MARK, bounds["hi"] or EMPTY_MARK)
    marks = small_side(running_mark(per_day, spine), DATE_DIM_MAX_ROWS)
    j = lines.join(marks, lines["load_day"] == marks["day"], "left")
    return (j.where(F.col("mark_dt").isNotNull() & (F.col("calendar_dt") < F.col("mark_dt")))
            .select("channel", "order_number", "item_sk", "calendar_dt",
                    F.col("extracted_at").alias("delivered_at"), "mark_dt"))


def last_recomputing_load(marks: DataFrame, dates: DataFrame) -> DataFrame:
    """For each ``calendar_dt`` in ``dates``: the last load day whose mark is on or before it.

    Marks never decrease, so a running maximum of load days over the merged,
    value-ordered sequence of marks and dates answers every date at once.
    """
    events = (marks.select(F.col("mark_dt").alias("v"), F.lit(0).alias("kind"), F.col("day").alias("load_day"))
              .unionByName(dates.select(F.col("calendar_dt").alias("v"), F.lit(1).alias("kind"),
                                        F.lit(None).cast("date").alias("load_day"))))
    w = Window.orderBy("v", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (events.withColumn("last_load", F.max("load_day").over(w))
            .where(F.col("kind") == 1)
            .select(F.col("v").alias("calendar_dt"), "last_load"))


def incremental_vs_full_audit(spark: SparkSession, raw_dir: str, first_load: _dt.date = REPLAY_FIRST_LOAD,
                              last_load: _dt.date = REPLAY_LAST_LOAD,
                              load_hour: int = LOAD_HOUR) -> DataFrame:
    """Where a day-by-day replay of the daily incremental load ends up different from a full build."""
    run = Run(spark, raw_dir, "incremental_vs_full_audit")
    lines = S.conform_dates(run.lines(), run.date_dim, how="inner")
    t = F.col("extracted_at")
    # Rows delivered before the previous load are in the target when load L reads its mark.
    known_from = F.date_add(first_load_day(t, load_hour, strict=True), 1)
    # The first load starts from an empty target, so nothing is known before the second.
    per_day = (lines.withColumn("day", F.greatest(known_from, F.lit(first_load + _dt.timedelta(days=1))))
               .groupBy("day").agg(F.max("calendar_dt").alias("max_dt")))
    spine = day_spine(spark, first_load, last_load)
    marks = (running_mark(per_day, spine)
             .withColumn("mark_dt", F.coalesce("mark_dt", F.lit(EMPTY_MARK))))
    dates = lines.select("calendar_dt").distinct()
    last = small_side(last_recomputing_load(marks, dates), DATE_DIM_MAX_ROWS)
    j = lines.join(last, "calendar_dt", "inner")
    last_moment = _load_moment(F.col("last_load"), load_hour)
    first_after = F.greatest(first_load_day(t, load_hour, strict=True), F.lit(first_load))
    loads_seen = F.greatest(F.datediff(F.col("last_load"), first_after) + 1, F.lit(0))
    weight = F.when(F.col("item_sk").isNull(), loads_seen).otherwise(
        F.when(t < last_moment, F.lit(1)).otherwise(F.lit(0)))
    j = j.withColumn("w", weight)
    keys = ["warehouse_sk", "item_sk", "calendar_dt"]
    inc = (j.where(F.col("w") > 0).groupBy(*keys)
           .agg(F.sum(F.col("quantity") * F.col("w")).cast("bigint").alias("incremental_quantity"),
                money_sum(F.col("sales_amt") * F.col("w")).alias("incremental_amount")))
    full = (lines.groupBy(*keys)
            .agg(F.sum("quantity").cast("bigint").alias("full_quantity"),
                 money_sum("sales_amt").alias("full_amount")))
    f, i = full.alias("f"), inc.alias("i")
    cond = ((F.col("f.warehouse_sk") == F.col("i.warehouse_sk"))
            & F.col("f.item_sk").eqNullSafe(F.col("i.item_sk"))
            & (F.col("f.calendar_dt") == F.col("i.calendar_dt")))
    out = f.join(i, cond, "full_outer").select(
        *[F.coalesce(F.col(f"f.{k}"), F.col(f"i.{k}")).alias(k) for k in keys],
        "full_quantity", "incremental_quantity", "full_amount", "incremental_amount")
    differs = (~F.col("full_quantity").eqNullSafe(F.col("incremental_quantity"))
               | ~F.col("full_amount").eqNullSafe(F.col("incremental_amount")))
    return out.where(differs)
