"""Weekly reports: best and worst sellers, low supply and stock alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.numeric import supply_below


def weekly_performers(item_weeks: DataFrame, metric: str, k: int = 10, top: bool = True) -> DataFrame:
    """Top (or bottom) ``k`` items per week by ``metric``, ties broken by the smaller item.

    Spark plans ``row_number() <= k`` as a window group limit, which keeps
    only k rows per week in each partition before the shuffle.
    """
    order = F.col(metric).desc() if top else F.col(metric).asc()
    w = Window.partitionBy("week_end_dt").orderBy(order, F.col("item_sk").asc())
    return (item_weeks.where(F.col("item_sk").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("week_end_dt", F.col("rank").cast("int"), "item_sk", metric))


def low_supply_items(weekly: DataFrame, max_weeks: int = 1) -> DataFrame:
    """Warehouse-item-weeks whose stock covers less than ``max_weeks`` of the week's sales."""
    low = supply_below("sum_weekly_inv_qty", "sum_weekly_quantity", max_weeks)
    return (weekly.where(F.col("wks_supply").isNotNull() & low)
            .select("warehouse_sk", "item_sk", "calendar_dt", "wks_supply",
                    "sum_weekly_quantity", "sum_weekly_inv_qty"))


def low_stock_alerts(weekly: DataFrame) -> DataFrame:
    """Every flagged warehouse-item-week."""
    return (weekly.where(F.col("low_stock_flag_for_week"))
            .select("item_sk", "warehouse_sk", "calendar_dt", "year_number", "week_of_year",
                    "sum_weekly_quantity", "sum_weekly_inv_qty"))
