"""Closing-stock, item-level weekly metrics and report jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import flows
from shelfwise.operators import reports as R
from shelfwise.operators import sales as S
from shelfwise.operators import stock as K
from shelfwise.operators import weekly as W
from shelfwise.operators.forecast import weekly_forecast
from shelfwise.plans.context import Run
from shelfwise.plans.facts import weekly_fact_rows


def _closing(run: Run) -> DataFrame:
    return K.closing_inventory(W.dated_stock(run.stock(), run.date_dim))


def _dated_lines(run: Run, tagged: bool = False) -> DataFrame:
    return S.conform_dates(run.lines(tagged=tagged), run.date_dim, how="inner")


def item_weeks(run: Run) -> DataFrame:
    return K.item_weekly_metrics(K.item_week_sales(_dated_lines(run)),
                                 K.closing_by_item(_closing(run)))


def closing_inventory_weekly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The week's last stock count per warehouse, item and ISO week."""
    return _closing(Run(spark, raw_dir, "closing_inventory_weekly"))


def closing_inventory_by_item(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Closing stock per item and ISO week over all warehouses."""
    return K.closing_by_item(_closing(Run(spark, raw_dir, "closing_inventory_by_item")))


def closing_inventory_by_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Closing stock per warehouse and ISO week over all items."""
    return K.closing_by_warehouse(_closing(Run(spark, raw_dir, "closing_inventory_by_warehouse")))


def any_day_low_stock(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Item-weeks where one day's sales over all warehouses exceeded the closing stock."""
    run = Run(spark, raw_dir, "any_day_low_stock")
    return K.any_day_low_stock(_dated_lines(run), K.closing_by_item(_closing(run)))


def item_weekly_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Seven weekly metrics per item over all warehouses, on closing stock."""
    return item_weeks(Run(spark, raw_dir, "item_weekly_metrics"))


def item_weekly_metrics_by_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weekly quantity, amount, profit and average daily quantity per item and channel."""
    run = Run(spark, raw_dir, "item_weekly_metrics_by_channel")
    return (K.item_week_sales(_dated_lines(run, tagged=True), by_channel=True)
            .select("channel", "item_sk", "week_end_dt", "sum_qty_wk", "sum_amt_wk",
                    "sum_profit_wk", "avg_qty_dy"))


def item_week_sums(run: Run) -> DataFrame:
    """Item-week sales sums only: the rows of the item metrics without their stock columns."""
    return K.item_week_sales(_dated_lines(run))


def _performers(spark, raw_dir, job, metric, top):
    run = Run(spark, raw_dir, job)
    return R.weekly_performers(item_week_sums(run), metric, 10, top)


def weekly_top_items_by_amount(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ten best-selling items per ISO week by amount."""
    return _performers(spark, raw_dir, "weekly_top_items_by_amount", "sum_amt_wk", True)


def weekly_bottom_items_by_amount(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ten worst-selling items per ISO week by amount, among items that sold."""
    return _performers(spark, raw_dir, "weekly_bottom_items_by_amount", "sum_amt_wk", False)


def weekly_top_items_by_quantity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ten best-selling items per ISO week by quantity."""
    return _performers(spark, raw_dir, "weekly_top_items_by_quantity", "sum_qty_wk", True)


def weekly_bottom_items_by_quantity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ten worst-selling items per ISO week by quantity, among items that sold."""
    return _performers(spark, raw_dir, "weekly_bottom_items_by_quantity", "sum_qty_wk", False)


def low_supply_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Warehouse-item-weeks with less than one week of supply."""
    return R.low_supply_items(weekly_fact_rows(Run(spark, raw_dir, "low_supply_items")), 1)


def low_stock_alerts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every low-stock alert with its warehouse and week."""
    return R.low_stock_alerts(weekly_fact_rows(Run(spark, raw_dir, "low_stock_alerts")))


def warehouse_weekly_cover(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Days of stock cover per warehouse and ISO week, from closing stock and the week's sales."""
    run = Run(spark, raw_dir, "warehouse_weekly_cover")
    return K.warehouse_cover(_dated_lines(run), K.closing_by_warehouse(_closing(run)))


#: The last week that the demand forecast knows by default.
FORECAST_FROM = _dt.date(2025, 5, 25)


def weekly_demand_forecast(spark: SparkSession, raw_dir: str, last_week: _dt.date = FORECAST_FROM, horizon: int = 4) -> DataFrame:
    """Forecast quantity of every item for the four weeks after ``last_week`` (a Sunday), beside what was sold."""
    weeks = K.item_week_sales(_dated_lines(Run(spark, raw_dir, "weekly_demand_forecast"))).select("item_sk", "week_end_dt", "sum_qty_wk")
    later = weeks.where(F.col("week_end_dt") > F.lit(last_week))
    return (weekly_forecast(weeks, last_week, horizon).join(later, ["item_sk", "week_end_dt"], "left")
            .select("item_sk", "week_end_dt", F.coalesce("sum_qty_wk", F.lit(0)).cast("bigint").alias("actual_qty"), "forecast_qty"))


def idle_stock(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stock on hand per warehouse and item with its value and the days since it last sold."""
    run = Run(spark, raw_dir, "idle_stock")
    return K.idle_stock(_closing(run), _dated_lines(run), run.raw.item_dim)


def category_sales_year_over_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weekly sales per item category against the same week a year earlier."""
    run = Run(spark, raw_dir, "category_sales_year_over_year")
    return K.category_growth(K.item_week_sales(_dated_lines(run)), run.raw.item_dim)


def stock_ledger(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each stock count against the count before it and the sales in between."""
    run = Run(spark, raw_dir, "stock_ledger")
    return flows.stock_ledger(W.dated_stock(run.stock(), run.date_dim), _dated_lines(run))


def stock_transfer_plan(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stock to move per item and week to warehouses that hold less than a week of sales."""
    run = Run(spark, raw_dir, "stock_transfer_plan")
    return flows.transfer_plan(_closing(run), _dated_lines(run))
