"""Jobs on orders and their buyers: retention, items bought together and the shipping backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import buyers as B
from shelfwise.operators import flows
from shelfwise.operators import sales as S
from shelfwise.plans.context import Run


def customer_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly cohorts of first-time buyers: how many buy again in later months, and what they spend."""
    run = Run(spark, raw_dir, "customer_retention")
    return B.retention(S.conform_dates(run.lines(), run.date_dim, how="inner"))


def items_bought_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten items most closely tied to each item by shared orders over both channels."""
    return B.bought_together(Run(spark, raw_dir, "items_bought_together").lines(tagged=True))


def shipping_backlog(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Catalog lines sold but not yet shipped per warehouse and day, with the days that shipments took."""
    run = Run(spark, raw_dir, "shipping_backlog")
    lines = run.raw.catalog_sales.dropna(subset=["cs_quantity", "cs_sales_price", "cs_warehouse_sk"])
    sold = S.conform_dates(lines, run.date_dim, "cs_sold_date_sk", how="inner").withColumnRenamed("calendar_dt", "sold_dt")
    both = S.conform_dates(sold, run.date_dim, "cs_ship_date_sk")
    return flows.shipping_backlog(both.select(F.col("cs_warehouse_sk").alias("warehouse_sk"), "sold_dt", F.col("calendar_dt").alias("shipped_dt")))
