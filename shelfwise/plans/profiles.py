"""Profiling jobs over the raw tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import profiling as P
from shelfwise.operators.staging import all_sales
from shelfwise.plans.context import Run
from shelfwise.sources.raw import RAW_TABLES

# The columns profiled for distinct counts: items and customers per table.
DISTINCT_COLUMNS = (
    ("catalog_sales", "cs_item_sk"),
    ("catalog_sales", "cs_bill_customer_sk"),
    ("web_sales", "ws_item_sk"),
    ("web_sales", "ws_bill_customer_sk"),
    ("inventory", "inv_item_sk"),
    ("customer_extract", "c_customer_sk"),
)

# Date-key columns whose activity range is reported.
DATE_KEY_COLUMNS = (
    ("catalog_sales", "cs_sold_date_sk"),
    ("catalog_sales", "cs_ship_date_sk"),
    ("web_sales", "ws_sold_date_sk"),
    ("inventory", "inv_date_sk"),
)


def _raw_lines(run: Run) -> DataFrame:
    """Every sales line of both channels, tagged, nothing dropped."""
    return all_sales(run.raw, required=(), tagged=True)


def table_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row count of every raw table."""
    run = Run(spark, raw_dir, "table_row_counts")
    return P.row_counts({t: run.raw.table(t) for t in RAW_TABLES})


def null_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """NULLs in every column of every raw table, with the table's row count."""
    run = Run(spark, raw_dir, "null_counts")
    return P.union_all([P.null_counts(t, run.raw.table(t)) for t in RAW_TABLES])


def distinct_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact distinct items and customers per table."""
    run = Run(spark, raw_dir, "distinct_counts")
    return P.union_all([P.distinct_count(t, run.raw.table(t), c) for t, c in DISTINCT_COLUMNS])


def approx_distinct_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct items and customers per table."""
    run = Run(spark, raw_dir, "approx_distinct_counts")
    return P.union_all([P.approx_distinct(t, run.raw.table(t), c) for t, c in DISTINCT_COLUMNS])


def activity_date_ranges(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First and last calendar dates of sales, shipments and stock counts."""
    run = Run(spark, raw_dir, "activity_date_ranges")
    return P.union_all([P.date_range(t, run.raw.table(t), c, run.date_dim)
                        for t, c in DATE_KEY_COLUMNS])


def stock_by_item(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stock records and total stock per item."""
    return P.stock_by_item(Run(spark, raw_dir, "stock_by_item").raw.inventory)


def most_ordered_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The five items with the most sales lines in each channel."""
    return P.most_ordered(_raw_lines(Run(spark, raw_dir, "most_ordered_items")), 5)


def item_order_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales lines and distinct orders per channel and item."""
    return P.item_order_count(_raw_lines(Run(spark, raw_dir, "item_order_count")))


def cross_channel_top_item(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each channel's most-ordered item and its lines in the other channel."""
    return P.cross_channel_top_item(_raw_lines(Run(spark, raw_dir, "cross_channel_top_item")))


def item_sales_by_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales lines per channel, item and calendar year of sale."""
    run = Run(spark, raw_dir, "item_sales_by_year")
    return P.item_sales_by_year(_raw_lines(run), run.date_dim)


def item_day_lookup(spark: SparkSession, raw_dir: str, item_sk: int = 2,
                    day: _dt.date = _dt.date(2024, 11, 29)) -> DataFrame:
    """All catalog lines of one item on one calendar day, through every key of that day."""
    run = Run(spark, raw_dir, "item_day_lookup")
    cs = run.raw.catalog_sales
    keys = run.date_dim.where(F.col("cal_dt") == F.lit(day)).select(F.col("d_date_sk").alias("_sk"))
    return P.lookup(cs, cs_item_sk=item_sk).join(keys, cs["cs_sold_date_sk"] == keys["_sk"], "left_semi")


def table_preview(spark: SparkSession, raw_dir: str, n: int = 5) -> DataFrame:
    """Any ``n`` rows of the catalog sales table."""
    return P.preview(Run(spark, raw_dir, "table_preview").raw.catalog_sales, n)


def approx_distinct_customers_by_item(spark: SparkSession, raw_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct buying customers per item over both channels."""
    run = Run(spark, raw_dir, "approx_distinct_customers_by_item")
    lines = _raw_lines(run).where(F.col("item_sk").isNotNull() & F.col("bill_customer_sk").isNotNull())
    return (lines.groupBy("item_sk")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("bill_customer_sk", 14)).cast("double")
                 .alias("approx_customers")))


def approx_heavy_hitter_items(spark: SparkSession, raw_dir: str, min_share: float = 0.01) -> DataFrame:
    """Items holding at least ``min_share`` of all sales lines.

    Lines are counted per item with map-side partial counts, then compared
    with the total; the total is a single number brought to the driver.
    """
    run = Run(spark, raw_dir, "approx_heavy_hitter_items")
    lines = _raw_lines(run).where(F.col("item_sk").isNotNull())
    per_item = lines.groupBy("item_sk").agg(F.count("*").alias("n"))
    total = lines.count()
    share = F.col("n") / F.lit(max(total, 1))
    return (per_item.where(F.col("n") >= F.lit(min_share * total))
            .select("item_sk", share.cast("double").alias("approx_share")))


def approx_weekly_quantity_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per ISO week: items sold, and approximate median and 90th percentile of item quantities."""
    from shelfwise.plans.stock import item_week_sums
    return P.weekly_quantiles(item_week_sums(Run(spark, raw_dir, "approx_weekly_quantity_quantiles")))
