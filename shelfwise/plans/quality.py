"""Data-quality jobs over the raw layer and the built tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import checks as Q
from shelfwise.operators.profiling import union_all
from shelfwise.operators.sales import conform_dates
from shelfwise.operators.staging import all_sales
from shelfwise.plans.context import Run
from shelfwise.sources.raw import CHANNELS

# Key columns the raw-layer checks declare required.
REQUIRED_COLUMNS = (
    ("catalog_sales", "cs_sold_date_sk"),
    ("catalog_sales", "cs_warehouse_sk"),
    ("catalog_sales", "cs_item_sk"),
    ("web_sales", "ws_sold_date_sk"),
    ("web_sales", "ws_warehouse_sk"),
    ("web_sales", "ws_item_sk"),
    ("inventory", "inv_warehouse_sk"),
    ("customer_extract", "c_customer_sk"),
    ("date_dim", "d_date_sk"),
)

# Date-key columns that must exist in the date dimension.
DATE_KEY_REFERENCES = (
    ("catalog_sales", "cs_sold_date_sk"),
    ("catalog_sales", "cs_ship_date_sk"),
    ("web_sales", "ws_sold_date_sk"),
    ("inventory", "inv_date_sk"),
)


def not_null_failures(spark: SparkSession, raw_dir: str) -> DataFrame:
    """NULL counts in required key columns, one aggregation per table, with a pass flag."""
    run = Run(spark, raw_dir, "not_null_failures")
    tables = {t: run.raw.table(t) for t, _ in REQUIRED_COLUMNS}
    checks = [Q.Check("not_null", t, (c,)) for t, c in REQUIRED_COLUMNS]
    return Q.failure_counts(tables, checks).select("table_name", "column_name", "failures", "passed")


def _unique_rows(table: str, df: DataFrame, col: str, as_text) -> DataFrame:
    return Q.unique(df, col).select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                    as_text(F.col(col)).alias("value"),
                                    F.col("occurrences").cast("bigint"))


def _text(c):
    return c.cast("string")


def _day(c):
    return F.date_format(c, "yyyy-MM-dd")


def latest_extract(extracts: DataFrame) -> DataFrame:
    """Rows of the newest customer extract; none if there is no extract."""
    latest = extracts.agg(F.max("_extracted_at")).first()[0]
    if latest is None:
        return extracts.limit(0)
    return extracts.where(F.col("_extracted_at") == F.lit(latest.isoformat(sep=" ")).cast("timestamp_ntz"))


def unique_failures(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Values repeated in columns declared unique (customers within the latest extract)."""
    run = Run(spark, raw_dir, "unique_failures")
    raw = run.raw
    latest_ex = latest_extract(raw.customer_extract)
    return union_all([
        _unique_rows("date_dim", raw.date_dim, "d_date_sk", _text),
        _unique_rows("date_dim", raw.date_dim, "cal_dt", _day),
        _unique_rows("item_dim", raw.item_dim, "i_item_sk", _text),
        _unique_rows("customer_address", raw.customer_address, "ca_address_sk", _text),
        _unique_rows("customer_extract", latest_ex, "c_customer_sk", _text),
    ])


def composite_key_duplicates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Repeated (order number, item) pairs in each sales table."""
    run = Run(spark, raw_dir, "composite_key_duplicates")
    parts = []
    for table, p in (("catalog_sales", "cs_"), ("web_sales", "ws_")):
        df = run.raw.table(table).select(F.col(f"{p}order_number").alias("order_number"),
                                         F.col(f"{p}item_sk").alias("item_sk"))
        parts.append(Q.unique_key(df, ["order_number", "item_sk"]).select(
            F.lit(table).alias("table_name"), "order_number", "item_sk",
            F.col("occurrences").cast("bigint")))
    return union_all(parts)


def orphan_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales lines per channel and item whose item is missing from the item table (NULL included)."""
    run = Run(spark, raw_dir, "orphan_items")
    lines = all_sales(run.raw, required=(), tagged=True)
    per = lines.groupBy("channel", "item_sk").agg(F.count("*").cast("bigint").alias("lines"))
    items = run.raw.item_dim.select(F.col("i_item_sk").alias("_i")).distinct()
    return (per.join(items, per["item_sk"] == items["_i"], "left_anti")
            .select("channel", "item_sk", "lines"))


def orphan_demographics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct (customer, demographics key) pairs whose key has no demographics row."""
    run = Run(spark, raw_dir, "orphan_demographics")
    pairs = (run.raw.customer_extract.select("c_customer_sk", "c_current_cdemo_sk")
             .where(F.col("c_current_cdemo_sk").isNotNull()).distinct())
    demo = run.raw.customer_demographics.select(F.col("cd_demo_sk").alias("_d"))
    return pairs.join(demo, pairs["c_current_cdemo_sk"] == demo["_d"], "left_anti")


def orphan_date_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Date keys of sales and stock that the date dimension lacks, with their row counts."""
    run = Run(spark, raw_dir, "orphan_date_keys")
    parts = []
    for table, col in DATE_KEY_REFERENCES:
        bad = Q.relationship(run.raw.table(table), col, run.date_dim, "d_date_sk")
        parts.append(bad.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                F.col(col).alias("date_key"), F.col("rows").cast("bigint")))
    return union_all(parts)


def delivery_monitor(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Volume, repeats, unusable, undated and late lines of every channel and delivery day, days without any included."""
    run = Run(spark, raw_dir, "delivery_monitor")
    parts = []
    for channel, (table, prefix) in CHANNELS.items():
        rows = run.raw.table(table)
        # equal rows are counted once and weighted from here on
        rows = conform_dates(rows.groupBy(*rows.columns).agg(F.count("*").alias("n")), run.date_dim, f"{prefix}sold_date_sk")
        day, sold = F.to_date("_extracted_at"), F.col("calendar_dt")
        unusable = F.lit(False)
        for c in ("quantity", "sales_price", "warehouse_sk"):
            unusable = unusable | F.col(prefix + c).isNull()
        parts.append(rows.groupBy(F.lit(channel).alias("channel"), day.alias("delivery_dt")).agg(
            F.sum("n").alias("lines"), (F.sum("n") - F.count("*")).alias("repeated_lines"),
            *(F.sum(F.when(c, F.col("n")).otherwise(0)).alias(f"{name}_lines") for name, c in (
                ("unusable", unusable), ("undated", sold.isNull()), ("late", sold < F.date_sub(day, 1)))),
            F.max(sold).alias("latest_sale_dt")))
    days = union_all(parts)
    span = days.agg(F.min("delivery_dt").alias("first"), F.max("delivery_dt").alias("last")).where("first is not null")
    every = (span.select(F.explode(F.sequence("first", "last")).alias("delivery_dt"))
             .select(F.explode(F.array(*map(F.lit, CHANNELS))).alias("channel"), "delivery_dt"))
    counts = [c for c in days.columns if c.endswith("lines")]
    return every.join(days, ["channel", "delivery_dt"], "left").select(
        "channel", "delivery_dt", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts), "latest_sale_dt")
