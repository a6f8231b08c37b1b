"""Weekly sales and stock facts.

Model style (``weekly_fact``): ISO weeks labelled by the closing Sunday, sales
left-joined to the week's stock, weeks of supply and a low-stock flag when
stock covers less than a week. ``as_written=True`` reproduces the legacy
model: calendar-year week groups, labels from the earliest matching Sunday
(groups without one are dropped) and the average per selling day.

Script style (``weekly_fact_by_key``): the source's Sunday-start weeks,
stock totalled per week before the join, positive-quantity weeks only and a
flag when stock covers less than a day. ``as_written=True`` reproduces the
multiplication of sums by repeated Sunday keys and stock rows, computed
arithmetically from per-week counts rather than by emitting the copies.

Sales and stock are each aggregated to the join grain before the join, so
the join shuffles aggregates, never lines. Both sides come out of their
aggregation hash-partitioned on the same keys, so the sort-merge join needs
no further exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.calendar import iso_week, iso_year, week_end_sunday, yyyymmdd
from shelfwise.functions.numeric import count_sum0, money_sum0, ratio6, supply_below

WEEKLY_COLUMNS = ("warehouse_sk", "item_sk", "date_sk", "calendar_dt", "year_number",
                  "week_of_year", "sum_weekly_quantity", "sum_weekly_sales_amt",
                  "sum_weekly_net_profit", "avg_qty_per_day", "sum_weekly_inv_qty",
                  "avg_daily_inv_qty", "wks_supply", "low_stock_flag_for_week")

WEEKLY_BY_KEY_COLUMNS = ("warehouse_sk", "item_sk", "sold_wk_sk", "sold_wk_num", "sold_yr_num",
                         "sum_qty_wk", "sum_amt_wk", "sum_profit_wk", "avg_qty_dy", "inv_qty_wk",
                         "wks_sply", "low_stock_flg_wk")


def dated_stock(inventory: DataFrame, bridge: DataFrame) -> DataFrame:
    """Stock counts with a warehouse and a known date key, with their calendar date.

    ``inventory`` is staged stock; ``bridge`` a bounded broadcast side.
    """
    b = bridge.select(F.col("d_date_sk").alias("_sk"), F.col("cal_dt"))
    return (inventory.join(b, inventory["inv_date_sk"] == b["_sk"], "inner").drop("_sk")
            .select(F.col("inv_warehouse_sk").alias("warehouse_sk"),
                    F.col("inv_item_sk").alias("item_sk"),
                    F.col("inv_date_sk"), F.col("cal_dt"),
                    F.col("inv_quantity_on_hand").alias("qty")))


def with_supply_metrics(df: DataFrame, qty: str, inv: str, avg_qty: F.Column, rule: str = "week",
                        names: tuple[str, str, str] = ("avg_qty_per_day", "wks_supply",
                                                       "low_stock_flag_for_week")) -> DataFrame:
    """Add average daily quantity, weeks of supply (stock / quantity) and the low-stock flag.

    ``rule="week"``: low when stock covers less than a week of the quantity
    (unrounded; zero quantity never, negative always). ``rule="day"``: low when
    the average daily quantity is positive and above the stock.
    """
    avg_name, supply_name, flag_name = names
    out = df.withColumn(avg_name, avg_qty).withColumn(supply_name, ratio6(inv, qty))
    if rule == "week":
        flag = supply_below(inv, qty, 1)
    elif rule == "day":
        flag = (F.col(avg_name) > 0) & (F.col(avg_name) > F.col(inv))
    else:
        raise ValueError(f"unknown low-stock rule {rule!r}")
    return out.withColumn(flag_name, flag)


def weekly_sales(sales_rows: DataFrame) -> DataFrame:
    """ISO-week sales per warehouse and item, NULL as 0, keyed by the closing Sunday (``calendar_dt``).

    ``sales_rows``: rows with ``warehouse_sk, item_sk, calendar_dt`` (non-NULL) and
    ``quantity, sales_amt, net_profit`` -- staged lines or daily fact rows give the
    same sums.
    """
    return (sales_rows.withColumn("calendar_dt", week_end_sunday("calendar_dt"))
            .groupBy("warehouse_sk", "item_sk", "calendar_dt")
            .agg(count_sum0("quantity").alias("sum_weekly_quantity"),
                 money_sum0("sales_amt").alias("sum_weekly_sales_amt"),
                 money_sum0("net_profit").alias("sum_weekly_net_profit")))


def weekly_stock(stock: DataFrame) -> DataFrame:
    """Sum and mean of a week's stock counts per warehouse and item (``stock``: ``dated_stock``)."""
    return (stock.withColumn("calendar_dt", week_end_sunday("cal_dt"))
            .groupBy("warehouse_sk", "item_sk", "calendar_dt")
            .agg(F.sum("qty").cast("bigint").alias("_inv_sum"),
                 F.avg("qty").cast("double").alias("_inv_avg")))


def weekly_fact(sales_rows: DataFrame, stock: DataFrame) -> DataFrame:
    """ISO-week fact per warehouse and item, labelled by the Sunday closing the week.

    Weekly sales left-joined to weekly stock on (warehouse, item, week); both
    sides arrive aggregated and hash-partitioned on those keys.
    """
    j = weekly_sales(sales_rows).join(weekly_stock(stock), ["warehouse_sk", "item_sk", "calendar_dt"],
                                      "left")
    d = F.col("calendar_dt")
    out = (j.withColumn("sum_weekly_inv_qty", F.coalesce("_inv_sum", F.lit(0)).cast("bigint"))
            .withColumn("avg_daily_inv_qty", F.coalesce("_inv_avg", F.lit(0.0)).cast("double"))
            .withColumn("date_sk", yyyymmdd(d))
            .withColumn("year_number", iso_year(d))
            .withColumn("week_of_year", iso_week(d)))
    out = with_supply_metrics(out, "sum_weekly_quantity", "sum_weekly_inv_qty",
                              ratio6("sum_weekly_quantity", F.lit(7)))
    return out.select(*WEEKLY_COLUMNS)


def weekly_fact_as_written(daily: DataFrame, stock: DataFrame, anchors: DataFrame) -> DataFrame:
    """The model's weekly fact as written.

    ``daily``: daily fact rows with a calendar date. ``anchors``: output of
    ``calendar.first_sundays_by_year_week`` as a bounded broadcast side.
    """
    keys = ["warehouse_sk", "item_sk", "year_number", "week_of_year"]
    d = F.col("calendar_dt")
    sales = (daily.withColumn("year_number", F.year(d).cast("int"))
             .withColumn("week_of_year", iso_week(d))
             .groupBy(*keys)
             .agg(count_sum0("daily_quantity").alias("sum_weekly_quantity"),
                  money_sum0("daily_sales_amt").alias("sum_weekly_sales_amt"),
                  money_sum0("daily_net_profit").alias("sum_weekly_net_profit"),
                  F.count("*").alias("_days")))
    c = F.col("cal_dt")
    inv = (stock.withColumn("year_number", F.year(c).cast("int"))
           .withColumn("week_of_year", iso_week(c))
           .groupBy(*keys)
           .agg(F.sum("qty").cast("bigint").alias("_inv_sum"),
                F.avg("qty").cast("double").alias("_inv_avg")))
    j = (sales.join(anchors, ["year_number", "week_of_year"], "inner")
         .join(inv, keys, "left"))
    out = (j.withColumn("calendar_dt", F.col("anchor_dt"))
            .withColumn("date_sk", yyyymmdd("anchor_dt"))
            .withColumn("sum_weekly_inv_qty", F.coalesce("_inv_sum", F.lit(0)).cast("bigint"))
            .withColumn("avg_daily_inv_qty", F.coalesce("_inv_avg", F.lit(0.0)).cast("double")))
    # (mean daily quantity over the selling days) / 7 == total / (7 * days)
    out = with_supply_metrics(out, "sum_weekly_quantity", "sum_weekly_inv_qty",
                              ratio6("sum_weekly_quantity", F.col("_days") * 7))
    return out.select(*WEEKLY_COLUMNS)


def stock_by_source_week(stock_rows: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Stock totals and row counts per (warehouse, item, source yr_num, wk_num).

    ``stock_rows``: staged inventory (NULL warehouses removed); ``date_dim`` a
    bounded broadcast side.
    """
    dd = date_dim.select(F.col("d_date_sk").alias("_sk"), "yr_num", "wk_num")
    return (stock_rows.join(dd, stock_rows["inv_date_sk"] == dd["_sk"], "inner")
            .groupBy(F.col("inv_warehouse_sk").alias("warehouse_sk"),
                     F.col("inv_item_sk").alias("item_sk"),
                     F.col("yr_num").cast("bigint").alias("sold_yr_num"),
                     F.col("wk_num").cast("bigint").alias("sold_wk_num"))
            .agg(F.sum("inv_quantity_on_hand").cast("bigint").alias("_inv_sum"),
                 F.count("*").alias("_inv_rows")))


def weekly_sales_by_source_week(daily_exact: DataFrame) -> DataFrame:
    """Sales sums per (warehouse, item, source year, source week) from the by-key daily fact.

    Keeps the smallest daily date key of each group, which the weekly
    procedure compares with its mark.
    """
    return (daily_exact.groupBy("warehouse_sk", "item_sk", "sold_yr_num", "sold_wk_num")
            .agg(F.sum("daily_qty").cast("bigint").alias("sum_qty_wk"),
                 F.sum("daily_sales_amt").cast("decimal(38,2)").alias("_amt"),
                 F.sum("daily_net_profit").cast("decimal(38,2)").alias("_profit"),
                 F.min("sold_date_sk").alias("first_sold_date_sk")))


def weekly_fact_by_key(weekly_sales: DataFrame, sundays: DataFrame, stock_weeks: DataFrame,
                       as_written: bool = False, keep_first_key: bool = False) -> DataFrame:
    """Script-style weekly fact.

    ``weekly_sales``: output of ``weekly_sales_by_source_week``. ``sundays``:
    ``calendar.source_week_sundays`` as a bounded broadcast side. ``stock_weeks``:
    output of ``stock_by_source_week``.
    """
    wk = ["sold_yr_num", "sold_wk_num"]
    s = sundays.select(F.col("yr_num").cast("bigint").alias("sold_yr_num"),
                       F.col("wk_num").cast("bigint").alias("sold_wk_num"),
                       "sold_wk_sk", "sunday_keys")
    j = (weekly_sales.join(s, wk, "inner")
         .join(stock_weeks, ["warehouse_sk", "item_sk", *wk], "left"))
    inv_sum = F.coalesce(F.col("_inv_sum"), F.lit(0))
    if as_written:
        copies = F.col("sunday_keys") * F.greatest(F.coalesce(F.col("_inv_rows"), F.lit(0)), F.lit(1))
        j = (j.withColumn("sum_qty_wk", (F.col("sum_qty_wk") * copies).cast("bigint"))
              .withColumn("_amt", (F.col("_amt") * copies).cast("decimal(38,2)"))
              .withColumn("_profit", (F.col("_profit") * copies).cast("decimal(38,2)"))
              .withColumn("inv_qty_wk", (inv_sum * F.col("sunday_keys")).cast("bigint")))
    else:
        j = j.withColumn("inv_qty_wk", inv_sum.cast("bigint"))
    j = j.where(F.col("sum_qty_wk") > 0)
    out = (j.withColumn("sum_amt_wk", F.col("_amt").cast("double"))
            .withColumn("sum_profit_wk", F.col("_profit").cast("double")))
    out = with_supply_metrics(out, "sum_qty_wk", "inv_qty_wk", ratio6("sum_qty_wk", F.lit(7)), rule="day",
                              names=("avg_qty_dy", "wks_sply", "low_stock_flg_wk"))
    cols = list(WEEKLY_BY_KEY_COLUMNS) + (["first_sold_date_sk"] if keep_first_key else [])
    return out.select(*cols)
