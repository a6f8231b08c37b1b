"""The scheduled refresh of the by-key tables: wide customers, daily and weekly facts, then their checks.

A journal beside the tables records each finished step of a run. If a run stops, starting it again under the same name goes
on with the first unfinished step. A step that ended without being recorded runs once more, which changes nothing: each takes up
its table's own last state.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import customers as C
from shelfwise.operators import sales as S
from shelfwise.operators.profiling import union_all
from shelfwise.plans import customers as CJ
from shelfwise.plans import facts as FJ
from shelfwise.plans.context import PRIOR_LOAD_CUTOFF, Run
from shelfwise.plans.quality import latest_extract
from shelfwise.sources.tables import path_exists, replace_table, write_table

WIDE, HISTORY, DAILY, WEEKLY = "dim_customer_wide", "customer_history", "daily_sales_by_key", "weekly_fact_by_key"


class Journal:
    """Finished steps of the runs recorded at ``path``, one small table each."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _step(self, run: str, step: str) -> str:
        return f"{self.path}/run={run}/step={step}"

    def finished(self, run: str, step: str) -> bool:
        return path_exists(self.spark, f"{self._step(run, step)}/_SUCCESS")

    def record(self, run: str, step: str) -> None:
        self.spark.range(1).select(F.current_timestamp().alias("finished_at")).write.mode("overwrite").parquet(self._step(run, step))

    def go_on(self, run: str, steps: Sequence[tuple[str, Callable[[], object]]]) -> list[str]:
        """Do the steps of a run that aren't recorded, in order; returns their names. An error stops the run there."""
        done = []
        for name, work in steps:
            if not self.finished(run, name):
                work()
                self.record(run, name)
                done.append(name)
        return done


def refresh_steps(run: Run) -> list[tuple[str, Callable[[], object]]]:
    """The steps of one refresh of the tables in the run's folder. Tables that are missing are built whole."""
    spark = run.spark

    def history() -> None:
        CJ.apply_extracts(spark, run.path(HISTORY), run.raw.customer_extract, C.ALL_TRACKED, by_day=True)

    def wide() -> None:
        versions = CJ.apply_extracts(spark, run.path(HISTORY), run.raw.customer_extract.limit(0), C.ALL_TRACKED, by_day=True).as_of()
        replace_table(spark, C.customer_wide(versions, *CJ.lookups(run)), run.path(WIDE))

    def daily() -> None:
        if path_exists(spark, run.path(DAILY)):
            FJ.load_daily_by_key(run, run.path(DAILY))
        else:
            write_table(S.daily_sales_by_key(run.lines(FJ.SCRIPT_REQUIRED), run.date_dim), run.path(DAILY), ["sold_yr_num"])

    def weekly() -> None:
        if path_exists(spark, run.path(WEEKLY)):
            FJ.load_weekly_by_key(run, run.path(WEEKLY))
        else:
            write_table(FJ.weekly_by_key_rows(run), run.path(WEEKLY), ["sold_yr_num"])

    return [("customer_history", history), (WIDE, wide), (DAILY, daily), (WEEKLY, weekly)]


def refresh_checks(run: Run) -> DataFrame:
    """The four checks of the refreshed tables: rows checked, failures, and whether there are none."""
    wide, weekly = (run.spark.read.parquet(run.path(t)) for t in (WIDE, WEEKLY))
    customers = latest_extract(run.raw.customer_extract)

    def missing(rows: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
        """Rows by key whose key isn't in the parent table; NULL never is."""
        return rows.groupBy(key).agg(F.count("*").alias("n")).join(parent.select(F.col(parent_key).alias(key)), key, "left_anti")

    def check(name: str, rows: DataFrame, failures: DataFrame) -> DataFrame:
        parts = rows.agg(F.count("*").alias("rows_checked"), F.lit(0).cast("bigint").alias("failures")).unionByName(
            failures.select(F.lit(0).cast("bigint").alias("rows_checked"), "failures"))
        return parts.agg(F.sum("rows_checked").alias("rows_checked"), F.coalesce(F.sum("failures"), F.lit(0)).alias("failures")).select(
            F.lit(name).alias("check_name"), "rows_checked", "failures", (F.col("failures") == 0).alias("passed"))

    one = F.sum("n").alias("failures")
    repeated = weekly.groupBy("warehouse_sk", "item_sk", "sold_wk_sk").count().where("count > 1")
    without = customers.where(F.col("c_current_cdemo_sk").isNotNull())
    return union_all([
        check("customer_key_not_null", wide, wide.agg(F.count_if(F.col("c_customer_sk").isNull()).alias("failures"))),
        check("weekly_key_unique", weekly, repeated.agg(F.count("*").alias("failures"))),
        check("weekly_item_exists", weekly, missing(weekly, "item_sk", run.raw.item_dim, "i_item_sk").agg(one)),
        check("customer_demographics_exists", customers, missing(without, "c_current_cdemo_sk", run.raw.customer_demographics, "cd_demo_sk").agg(one)),
    ])


def refresh_on_schedule(spark: SparkSession, raw_dir: str, root: str, run_name: str) -> DataFrame:
    """Refresh the tables under ``root`` from their last state, or finish the run of this name; returns the checks."""
    run = Run(spark, raw_dir, "scheduled_refresh", out_dir=root)
    Journal(spark, run.path("journal")).go_on(run_name, refresh_steps(run))
    return refresh_checks(run)


def earlier_state(run: Run, extracts: int = 3) -> None:
    """Tables as they were after the first customer extracts and the earlier deliveries of sales."""
    raw = run.raw.customer_extract
    times = CJ.extract_times(raw)[:extracts]
    seen = raw.where(F.col("_extracted_at") <= CJ._ts_literal(times[-1])) if times else raw
    CJ.apply_extracts(run.spark, run.path(HISTORY), seen, C.ALL_TRACKED, by_day=True)
    lines = run.lines(FJ.SCRIPT_REQUIRED, delivered_before=PRIOR_LOAD_CUTOFF)
    write_table(S.daily_sales_by_key(lines, run.date_dim), run.path(DAILY), ["sold_yr_num"])
    write_table(FJ.weekly_by_key_rows(run, PRIOR_LOAD_CUTOFF), run.path(WEEKLY), ["sold_yr_num"])


def scheduled_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refresh wide customers and both by-key facts from an earlier state and report their four checks."""
    run = Run(spark, raw_dir, "scheduled_refresh")
    earlier_state(run)
    return refresh_on_schedule(spark, raw_dir, run.out_dir, "next")
