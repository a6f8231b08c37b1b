"""Daily sales facts.

``daily_sales`` is the calendar-date fact: lines are conformed to calendar
dates through the source key bridge, so keys that share a date merge.
``daily_sales_by_key`` is the script-style fact keyed by the source date key,
where two keys of one date stay two rows.

Both aggregate once: the date lookup is a broadcast of a fixed-size
dimension, so lines are never shuffled for it, and the grouping uses
Spark's partial (map-side) aggregation, which absorbs hot items before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.calendar import iso_week, yyyymmdd
from shelfwise.functions.numeric import money_sum

DAILY_COLUMNS = ("warehouse_sk", "item_sk", "date_sk", "calendar_dt", "year_number",
                 "week_of_year", "daily_quantity", "daily_sales_amt", "daily_net_profit")

DAILY_BY_KEY_COLUMNS = ("warehouse_sk", "item_sk", "sold_date_sk", "sold_wk_num", "sold_yr_num",
                        "daily_qty", "daily_sales_amt", "daily_net_profit")


def conform_dates(lines: DataFrame, bridge: DataFrame, key: str = "sold_date_sk",
                  how: str = "left") -> DataFrame:
    """Add ``calendar_dt`` for each line's source date key (NULL when unknown, for a left join).

    ``bridge`` must already be a bounded broadcast side.
    """
    b = bridge.select(F.col("d_date_sk").alias("_bridge_sk"), F.col("cal_dt").alias("calendar_dt"))
    return lines.join(b, lines[key] == b["_bridge_sk"], how).drop("_bridge_sk")


def with_date_parts(df: DataFrame, date_col: str = "calendar_dt") -> DataFrame:
    d = F.col(date_col)
    return (df.withColumn("date_sk", yyyymmdd(d))
              .withColumn("year_number", F.year(d).cast("int"))
              .withColumn("week_of_year", iso_week(d)))


def daily_sales(dated_lines: DataFrame) -> DataFrame:
    """Sum quantity, amount and profit per warehouse, item and calendar date.

    NULL items and NULL dates form their own groups; a sum over only NULLs is NULL.
    """
    g = dated_lines.groupBy("warehouse_sk", "item_sk", "calendar_dt").agg(
        F.sum("quantity").cast("bigint").alias("daily_quantity"),
        money_sum("sales_amt").alias("daily_sales_amt"),
        money_sum("net_profit").alias("daily_net_profit"),
    )
    return with_date_parts(g).select(*DAILY_COLUMNS)


def daily_sales_by_key_exact(lines: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Script-style daily sums per (warehouse, item, source date key), money still DECIMAL.

    ``date_dim`` must already be a bounded broadcast side. Keys missing from it
    get NULL week and year.
    """
    g = lines.groupBy("warehouse_sk", "item_sk", "sold_date_sk").agg(
        F.sum("quantity").cast("bigint").alias("daily_qty"),
        money_sum("sales_amt").alias("daily_sales_amt"),
        money_sum("net_profit").alias("daily_net_profit"),
    )
    dd = date_dim.select(F.col("d_date_sk").alias("_dd_sk"),
                         F.col("wk_num").cast("bigint").alias("sold_wk_num"),
                         F.col("yr_num").cast("bigint").alias("sold_yr_num"))
    return (g.join(dd, g["sold_date_sk"] == dd["_dd_sk"], "left")
             .select(*DAILY_BY_KEY_COLUMNS))


def daily_sales_by_key(lines: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Script-style daily fact with money as DOUBLE (summed exactly, cast last)."""
    d = daily_sales_by_key_exact(lines, date_dim)
    return (d.withColumn("daily_sales_amt", F.col("daily_sales_amt").cast("double"))
             .withColumn("daily_net_profit", F.col("daily_net_profit").cast("double")))


def sales_by_customer(dated_lines: DataFrame) -> DataFrame:
    """Orders, lines, sums and first and last sale of every billed customer; lines without one form a group.

    ``dated_lines``: staged lines with their channel, undated ones included. Lines are added up by order first, so that orders are counted
    without gathering a hot customer's.
    """
    orders = dated_lines.groupBy("bill_customer_sk", "channel", "order_number").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("quantity"), F.sum("sales_amt").alias("sales_amt"),
        F.sum("net_profit").alias("net_profit"), F.min("calendar_dt").alias("first"), F.max("calendar_dt").alias("last"))
    return orders.groupBy(F.col("bill_customer_sk").alias("customer_sk")).agg(
        F.count("*").alias("orders"), F.sum("lines").alias("lines"), F.sum("quantity").cast("bigint").alias("quantity"), money_sum("sales_amt").alias("sales_amt"),
        money_sum("net_profit").alias("net_profit"), F.min("first").alias("first_sale_dt"), F.max("last").alias("last_sale_dt"))
