"""Closing stock and item-level weekly metrics over all warehouses.

Counts are taken weekly, sometimes twice a week, so a week's stock is its
last count (closing stock), not the sum of its counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.calendar import iso_week, iso_year, week_end_sunday
from shelfwise.functions.numeric import count_sum0, money_sum0, ratio6


def closing_inventory(stock: DataFrame) -> DataFrame:
    """The week's last count per warehouse, item and ISO week.

    ``stock``: output of ``weekly.dated_stock``. On the last count date the row
    with the larger date key, then the larger quantity, wins.

    Rows are shuffled once on (warehouse, item, week) and sorted there, so a
    task holds its rows once and can spill them; hash tables for nearly as many
    groups as rows would take several times that memory. Counts without a
    date close no week.
    """
    week = ["warehouse_sk", "item_sk", "week_end_dt"]
    last = F.max(F.when(F.col("cal_dt").isNotNull(), F.struct("cal_dt", "inv_date_sk", "qty")))
    g = (stock.withColumn("week_end_dt", week_end_sunday("cal_dt")).repartition(*week)
         .groupBy(*week).agg(last.alias("last"), F.count("*").alias("counts")))
    w = F.col("week_end_dt")
    return g.select("warehouse_sk", "item_sk", "week_end_dt",
                    iso_year(w).alias("year_number"), iso_week(w).alias("week_of_year"),
                    F.col("last.cal_dt").alias("closing_dt"), F.col("last.qty").cast("bigint").alias("closing_qty"),
                    F.col("counts").cast("bigint"))


def closing_by_item(closing: DataFrame) -> DataFrame:
    """Closing stock per item and week, summed over warehouses."""
    return (closing.groupBy("item_sk", "week_end_dt")
            .agg(F.sum("closing_qty").cast("bigint").alias("closing_qty"),
                 F.count("*").cast("bigint").alias("warehouses")))


def closing_by_warehouse(closing: DataFrame) -> DataFrame:
    """Closing stock per warehouse and week, summed over items."""
    return (closing.groupBy("warehouse_sk", "week_end_dt")
            .agg(F.sum("closing_qty").cast("bigint").alias("closing_qty"),
                 F.count("*").cast("bigint").alias("items")))


def item_week_sales(dated_lines: DataFrame, by_channel: bool = False) -> DataFrame:
    """Sales sums per item and ISO week (optionally per channel), NULL as 0.

    ``dated_lines``: staged lines with a known ``calendar_dt``.
    """
    keys = (["channel"] if by_channel else []) + ["item_sk", "week_end_dt"]
    return (dated_lines.withColumn("week_end_dt", week_end_sunday("calendar_dt"))
            .groupBy(*keys)
            .agg(count_sum0("quantity").alias("sum_qty_wk"),
                 money_sum0("sales_amt").alias("sum_amt_wk"),
                 money_sum0("net_profit").alias("sum_profit_wk"))
            .withColumn("avg_qty_dy", ratio6("sum_qty_wk", F.lit(7))))


def item_weekly_metrics(item_sales: DataFrame, closing_items: DataFrame) -> DataFrame:
    """The seven weekly item metrics, on closing stock over all warehouses.

    The alert fires when the unrounded average daily quantity exceeds stock.
    """
    c = closing_items.select("item_sk", "week_end_dt", F.col("closing_qty").alias("_closing"))
    j = item_sales.join(c, ["item_sk", "week_end_dt"], "left")
    inv = F.coalesce(F.col("_closing"), F.lit(0)).cast("bigint")
    return (j.withColumn("inv_on_hand_qty_wk", inv)
             .withColumn("wks_sply", ratio6("inv_on_hand_qty_wk", "sum_qty_wk"))
             .withColumn("low_stock_flg_wk", F.col("sum_qty_wk") > F.col("inv_on_hand_qty_wk") * 7)
             .select("item_sk", "week_end_dt", "sum_qty_wk", "sum_amt_wk", "sum_profit_wk",
                     "avg_qty_dy", "inv_on_hand_qty_wk", "wks_sply", "low_stock_flg_wk"))


def any_day_low_stock(dated_lines: DataFrame, closing_items: DataFrame) -> DataFrame:
    """Item-weeks where some day's sales over all warehouses exceeded closing stock.

    Lines are summed per item and day first (partial aggregation absorbs hot
    items), then the week keeps its largest day.
    """
    daily = (dated_lines.where(F.col("item_sk").isNotNull())
             .groupBy("item_sk", "calendar_dt")
             .agg(F.sum("quantity").cast("bigint").alias("q")))
    weekly = (daily.withColumn("week_end_dt", week_end_sunday("calendar_dt"))
              .groupBy("item_sk", "week_end_dt")
              .agg(F.max("q").alias("max_daily_quantity")))
    c = closing_items.select("item_sk", "week_end_dt", F.col("closing_qty").alias("_closing"))
    j = weekly.join(c, ["item_sk", "week_end_dt"], "left")
    m = F.col("max_daily_quantity")
    return (j.withColumn("closing_qty", F.coalesce(F.col("_closing"), F.lit(0)).cast("bigint"))
             .withColumn("low_any_day", (m > 0) & (m > F.col("closing_qty")))
             .select("item_sk", "week_end_dt", "max_daily_quantity", "closing_qty", "low_any_day"))


def warehouse_cover(dated_lines: DataFrame, closing_warehouses: DataFrame) -> DataFrame:
    """Days of cover per warehouse and ISO week: closing stock over the average daily quantity sold.

    One row per warehouse-week with sales or stock counts; a missing side is
    0, and cover is NULL when nothing net was sold or more came back than was sold.
    """
    sold = (dated_lines.withColumn("week_end_dt", week_end_sunday("calendar_dt"))
            .groupBy("warehouse_sk", "week_end_dt")
            .agg(count_sum0("quantity").alias("_sold")))
    c = closing_warehouses.select("warehouse_sk", "week_end_dt", F.col("closing_qty").alias("_closing"))
    j = sold.join(c, ["warehouse_sk", "week_end_dt"], "full_outer")
    closing = F.coalesce(F.col("_closing"), F.lit(0)).cast("bigint")
    qty = F.coalesce(F.col("_sold"), F.lit(0)).cast("bigint")
    return j.select("warehouse_sk", "week_end_dt", closing.alias("closing_qty"), qty.alias("sum_qty_wk"),
                    F.when(qty > 0, ratio6(closing * 7, qty)).alias("days_of_cover"))


def idle_stock(closing: DataFrame, dated_lines: DataFrame, items: DataFrame) -> DataFrame:
    """Stock on hand by each pair's latest count, with its value and the days since it last sold.

    ``closing``: output of ``closing_inventory``; ``dated_lines``: staged lines with their dates. Days count up to the latest
    stock count of all; a pair that never sold has none.
    """
    last = closing.agg(F.max("closing_dt")).first()[0]
    held = (closing.groupBy("warehouse_sk", "item_sk").agg(F.max_by(F.struct("closing_dt", "closing_qty"), "week_end_dt").alias("c"))
            .select("warehouse_sk", "item_sk", "c.*").where("closing_qty > 0"))
    sold = dated_lines.where("quantity > 0").groupBy("warehouse_sk", "item_sk").agg(F.max("calendar_dt").alias("last_sale_dt"))
    prices = items.select(F.col("i_item_sk").alias("item_sk"), "i_current_price")
    return held.join(sold, ["warehouse_sk", "item_sk"], "left").join(prices, "item_sk", "left").select(
        "warehouse_sk", "item_sk", "closing_dt", "closing_qty", (F.col("closing_qty") * F.col("i_current_price")).cast("decimal(38,2)").alias("stock_value"),
        "last_sale_dt", F.greatest(F.datediff(F.lit(last).cast("date"), "last_sale_dt"), F.when(F.col("last_sale_dt").isNotNull(), 0)).alias("idle_days"))


def category_growth(item_sales: DataFrame, items: DataFrame) -> DataFrame:
    """Weekly sales by item category beside the same ISO week of the year before.

    ``item_sales``: output of ``item_week_sales``. Items that are unknown or without a category share the category NULL.
    """
    named = items.select(F.col("i_item_sk").alias("item_sk"), F.col("i_category").alias("category"))
    weeks = item_sales.join(named, "item_sk", "left").groupBy("category", "week_end_dt").agg(
        F.count("item_sk").alias("items"), F.sum("sum_qty_wk").cast("bigint").alias("sum_qty_wk"),
        *(F.sum(c).cast("decimal(38,2)").alias(c) for c in ("sum_amt_wk", "sum_profit_wk")))
    weeks = weeks.withColumn("year", iso_year("week_end_dt")).withColumn("week", iso_week("week_end_dt"))
    now, before = weeks.alias("now"), weeks.alias("before")
    same = (F.col("now.category").eqNullSafe(F.col("before.category")) & (F.col("now.week") == F.col("before.week"))
            & (F.col("now.year") == F.col("before.year") + 1))
    prior = F.col("before.sum_amt_wk")
    growth = F.when(prior > 0, ratio6((F.col("now.sum_amt_wk") - prior) * 100, prior * 100))
    return now.join(before, same, "left").select(
        *(f"now.{c}" for c in ("category", "week_end_dt", "items", "sum_qty_wk", "sum_amt_wk", "sum_profit_wk")),
        prior.alias("prior_amt_wk"), growth.alias("amt_growth"))
