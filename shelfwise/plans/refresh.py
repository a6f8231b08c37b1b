"""The whole warehouse refresh and the declared data-quality suite.

``refresh`` runs every build step in a fixed order against one warehouse
folder: customer history (new extracts only), calendar, date bridge, daily
and weekly facts (full on the first run, incremental afterwards), the
weekly mart, customer profile and mart, and finally every declared check.
Running it again on the same folder only loads what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import calendar as cal
from shelfwise.operators import checks as Q
from shelfwise.operators import customers as C
from shelfwise.plans import customers as CJ
from shelfwise.plans import facts as FJ
from shelfwise.plans.context import Run, with_month
from shelfwise.plans.quality import latest_extract
from shelfwise.sources.tables import path_exists, write_table, write_with_parts


def declared_checks() -> list[Q.Check]:
    """Every not-null, unique and relationship check declared on the warehouse tables."""
    nn, un, rel, key = "not_null", "unique", "relationship", "unique_key"
    return [
        # raw and staged tables
        Q.Check(nn, "customer_latest", ("c_customer_sk",)),
        Q.Check(un, "customer_latest", ("c_customer_sk",)),
        Q.Check(nn, "date_dim", ("d_date_sk",)),
        Q.Check(un, "date_dim", ("d_date_sk",)),
        Q.Check(rel, "catalog_sales", ("cs_sold_date_sk",), "date_dim", "d_date_sk"),
        Q.Check(rel, "web_sales", ("ws_sold_date_sk",), "date_dim", "d_date_sk"),
        Q.Check(rel, "inventory", ("inv_date_sk",), "date_dim", "d_date_sk"),
        # customer history
        Q.Check(nn, "customer_history", ("c_customer_sk",)),
        # intermediate tables
        Q.Check(nn, "date_bridge", ("d_date_sk",)),
        Q.Check(un, "date_bridge", ("d_date_sk",)),
        Q.Check(rel, "date_bridge", ("cal_dt",), "dim_calendar", "calendar_dt"),
        Q.Check(nn, "daily_sales_fact", ("calendar_dt",)),
        Q.Check(nn, "daily_sales_fact", ("warehouse_sk",)),
        Q.Check(nn, "daily_sales_fact", ("item_sk",)),
        Q.Check(rel, "daily_sales_fact", ("date_sk",), "dim_calendar", "date_sk"),
        Q.Check(nn, "weekly_sales_inventory_fact", ("calendar_dt",)),
        Q.Check(nn, "weekly_sales_inventory_fact", ("warehouse_sk",)),
        Q.Check(nn, "weekly_sales_inventory_fact", ("item_sk",)),
        Q.Check(rel, "weekly_sales_inventory_fact", ("date_sk",), "dim_calendar", "date_sk"),
        # marts
        Q.Check(nn, "dim_calendar", ("date_sk",)),
        Q.Check(un, "dim_calendar", ("date_sk",)),
        Q.Check(nn, "dim_calendar", ("calendar_dt",)),
        Q.Check(un, "dim_calendar", ("calendar_dt",)),
        Q.Check(nn, "dim_customer", ("customer_surrogate_key",)),
        Q.Check(un, "dim_customer", ("customer_surrogate_key",)),
        Q.Check(nn, "fact_weekly_sales", ("warehouse_sk",)),
        Q.Check(nn, "fact_weekly_sales", ("item_sk",)),
        Q.Check(nn, "fact_weekly_sales", ("year_number",)),
        Q.Check(nn, "fact_weekly_sales", ("week_of_year",)),
        # script-style checks
        Q.Check(nn, "dim_customer_wide", ("c_customer_sk",)),
        Q.Check(key, "weekly_fact_by_key", ("warehouse_sk", "item_sk", "sold_wk_sk")),
        Q.Check(rel, "weekly_fact_by_key", ("item_sk",), "item_dim", "i_item_sk", ignore_nulls=False),
        Q.Check(rel, "customer_latest", ("c_current_cdemo_sk",), "customer_demographics", "cd_demo_sk"),
    ]


def _tables(spark: SparkSession, run: Run, root: str, history: DataFrame) -> dict[str, DataFrame]:
    raw = run.raw
    t = {name: raw.table(name) for name in ("catalog_sales", "web_sales", "inventory", "date_dim",
                                             "item_dim", "customer_demographics")}
    t["customer_latest"] = latest_extract(raw.customer_extract)
    t["customer_history"] = history
    for name in ("date_bridge", "dim_calendar", "daily_sales_fact",
                 "weekly_sales_inventory_fact", "fact_weekly_sales", "dim_customer", "dim_customer_wide",
                 "weekly_fact_by_key"):
        t[name] = spark.read.parquet(f"{root}/{name}")
    return t


def _is_table(spark: SparkSession, path: str) -> bool:
    """Whether a table was written completely; a failed first write leaves a folder without this mark."""
    return path_exists(spark, f"{path}/_SUCCESS")


def refresh(spark: SparkSession, raw_dir: str, root: str, as_of=None) -> DataFrame:
    """Run the whole refresh into the warehouse folder ``root``; returns the check results.

    ``as_of`` stamps the loads (today by default).
    """
    run = Run(spark, raw_dir, "refresh_warehouse", out_dir=root, as_of=as_of)
    history = CJ.apply_extracts(spark, f"{root}/customer_history", run.raw.customer_extract).as_of()
    write_table(run.calendar, f"{root}/dim_calendar")
    write_table(cal.date_bridge(run.raw.date_dim), f"{root}/date_bridge")
    daily = f"{root}/daily_sales_fact"
    if _is_table(spark, daily):
        FJ.load_daily(run, daily)
    else:
        write_table(with_month(FJ.daily_fact_rows(run).withColumn("update_time", run.run_date()),
                               "calendar_dt"), daily, ["month"])
    weekly = f"{root}/weekly_sales_inventory_fact"
    mart = f"{root}/fact_weekly_sales"
    if _is_table(spark, weekly):
        FJ.load_weekly(run, weekly)
    else:
        write_table(with_month(FJ.weekly_fact_rows(run), "calendar_dt"), weekly, ["month"])
    if _is_table(spark, mart):
        FJ.publish_weekly(spark, mart, spark.read.parquet(weekly).drop("month"), run.run_date())
    else:
        write_table(spark.read.parquet(weekly).withColumn("update_time", run.run_date()), mart, ["month"])
    write_table(FJ.weekly_by_key_rows(run), f"{root}/weekly_fact_by_key", ["sold_yr_num"])
    every_column = CJ.apply_extracts(spark, f"{root}/customer_history_all_columns", run.raw.customer_extract, C.ALL_TRACKED, by_day=True)
    write_table(C.customer_wide(every_column.as_of(), *CJ.lookups(run)), f"{root}/dim_customer_wide")
    profile = C.customer_profile(history, *CJ.lookups(run))
    write_table(profile, f"{root}/customer_profile")
    customer_mart = f"{root}/dim_customer"
    new_rows = C.customer_mart(spark.read.parquet(f"{root}/customer_profile"))
    if _is_table(spark, customer_mart):
        CJ.load_customer_mart(spark, customer_mart, new_rows)
    else:
        write_with_parts(new_rows, customer_mart, "customer_natural_key")
    return Q.failure_counts(_tables(spark, run, root, history), declared_checks())


def refresh_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Two refreshes in a row into a new warehouse folder: a first load, then an incremental one."""
    run = Run(spark, raw_dir, "refresh_warehouse")
    root = run.path("warehouse")
    refresh(spark, raw_dir, root)
    return refresh(spark, raw_dir, root)


def data_quality_suite(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the warehouse once and report every declared check: failures and pass flag per check."""
    run = Run(spark, raw_dir, "data_quality_suite")
    return refresh(spark, raw_dir, run.path("warehouse"))
