"""Profiling: row, distinct and NULL counts, date ranges, top items and sketches.

Counts per table are computed in one aggregation per table and turned into
rows with ``explode`` over an array of structs, so a table with n columns
costs one scan, not n. Approximate counts use mergeable sketches
(HyperLogLog, quantile summaries) that aggregate partially on each executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _rows(table: str, items: Sequence[tuple[str, Column]], extra: dict[str, Column] | None = None,
          value_name: str = "value") -> Column:
    extra = extra or {}
    return F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                 expr.alias(value_name), *[e.alias(k) for k, e in extra.items()])
        for col, expr in items]))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows; order first when the rows must be stable."""
    return df.limit(n)


def lookup(df: DataFrame, **equals) -> DataFrame:
    """Rows whose columns equal the given values, e.g. ``lookup(sales, cs_item_sk=2)``."""
    cond = F.lit(True)
    for c, v in equals.items():
        cond = cond & (F.col(c) == F.lit(v))
    return df.where(cond)


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([df.agg(F.count("*").cast("bigint").alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count")
                      for name, df in tables.items()])


def null_counts(name: str, df: DataFrame) -> DataFrame:
    """NULLs per column and the table's rows, from one aggregation."""
    cols = df.columns
    agg = df.agg(F.count("*").alias("_rows"),
                 *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    return (agg.select(_rows(name, [(c, F.col(f"_n{i}").cast("bigint")) for i, c in enumerate(cols)],
                             {"rows": F.col("_rows").cast("bigint")}, "null_count").alias("r"))
            .select("r.*"))


def distinct_count(name: str, df: DataFrame, col: str) -> DataFrame:
    """Exact count of distinct non-NULL values (two-phase: dedupe per key, then count)."""
    return (df.select(col).where(F.col(col).isNotNull()).distinct()
            .agg(F.count("*").cast("bigint").alias("distinct_count"))
            .select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                    "distinct_count"))


def approx_distinct(name: str, df: DataFrame, col: str, lg_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL values (lg_k 16: ~0.4% standard error)."""
    return (df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")
                   .alias("approx_distinct"))
            .select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                    "approx_distinct"))


def date_range(name: str, df: DataFrame, key: str, date_dim: DataFrame) -> DataFrame:
    """First and last matched calendar date of a date-key column, and matched rows."""
    dd = date_dim.select(F.col("d_date_sk").alias("_sk"), "cal_dt")
    j = df.select(key).join(dd, F.col(key) == dd["_sk"], "inner")
    return j.agg(F.min("cal_dt").alias("first_dt"), F.max("cal_dt").alias("last_dt"),
                 F.count("*").cast("bigint").alias("matched_rows")).select(
        F.lit(name).alias("table_name"), F.lit(key).alias("column_name"),
        "first_dt", "last_dt", "matched_rows")


def stock_by_item(inventory: DataFrame) -> DataFrame:
    return (inventory.groupBy(F.col("inv_item_sk").alias("item_sk"))
            .agg(F.count("*").cast("bigint").alias("records"),
                 F.sum("inv_quantity_on_hand").cast("bigint").alias("total_qty")))


def lines_per_item(lines: DataFrame) -> DataFrame:
    """Sales lines per channel and non-NULL item."""
    return (lines.where(F.col("item_sk").isNotNull())
            .groupBy("channel", "item_sk").agg(F.count("*").cast("bigint").alias("lines")))


def most_ordered(lines: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` items per channel by lines, ties by the smaller item."""
    w = Window.partitionBy("channel").orderBy(F.col("lines").desc(), F.col("item_sk").asc())
    return (lines_per_item(lines).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("channel", F.col("rank").cast("int"), "item_sk", "lines"))


def item_order_count(lines: DataFrame) -> DataFrame:
    """Lines and distinct orders per channel and item (NULL items grouped)."""
    per_order = (lines.groupBy("channel", "item_sk", "order_number")
                 .agg(F.count("*").alias("n")))
    return (per_order.groupBy("channel", "item_sk")
            .agg(F.sum("n").cast("bigint").alias("lines"),
                 F.count("order_number").cast("bigint").alias("orders")))


def cross_channel_top_item(lines: DataFrame) -> DataFrame:
    """Each channel's top item and its line count in the other channel."""
    per = lines_per_item(lines)
    top = most_ordered(lines, 1).select("channel", "item_sk", "lines")
    other = per.select(F.col("channel").alias("_oc"), F.col("item_sk").alias("_oi"),
                       F.col("lines").alias("other_channel_lines"))
    j = top.join(other, (top["item_sk"] == other["_oi"]) & (top["channel"] != other["_oc"]), "left")
    return j.select("channel", "item_sk", "lines",
                    F.coalesce("other_channel_lines", F.lit(0)).cast("bigint")
                    .alias("other_channel_lines"))


def item_sales_by_year(lines: DataFrame, date_dim: DataFrame) -> DataFrame:
    dd = date_dim.select(F.col("d_date_sk").alias("_sk"), F.year("cal_dt").cast("int").alias("year"))
    return (lines.join(dd, lines["sold_date_sk"] == dd["_sk"], "inner")
            .groupBy("channel", "item_sk", "year")
            .agg(F.count("*").cast("bigint").alias("lines")))


def weekly_quantiles(item_weeks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per week: items, and approximate median and 90th percentile of item quantities."""
    q = F.percentile_approx("sum_qty_wk", [0.5, 0.9], accuracy)
    return (item_weeks.where(F.col("item_sk").isNotNull())
            .groupBy("week_end_dt")
            .agg(F.count("*").cast("bigint").alias("items"), q.alias("_q"))
            .select("week_end_dt", "items", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90")))
