"""What buyers do: who comes back after a first purchase, and which items share orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.numeric import money_sum, ratio6


def retention(dated_lines: DataFrame) -> DataFrame:
    """Customers by month of first purchase: how many buy in each later month, and for how much.

    ``dated_lines``: staged lines with a known ``calendar_dt``; those without a customer are left out. Months in which a
    cohort buys nothing have rows too, up to the last month of all sales.
    """
    month = F.trunc("calendar_dt", "month")
    spent = (dated_lines.where("bill_customer_sk IS NOT NULL").groupBy("bill_customer_sk", month.alias("month"))
             .agg(money_sum("sales_amt").alias("sales_amt")))
    first = F.min("month").over(Window.partitionBy("bill_customer_sk"))
    active = (spent.withColumn("cohort_month", first).groupBy("cohort_month", "month")
              .agg(F.count("*").alias("active_customers"), money_sum("sales_amt").alias("sales_amt")))
    last = F.max("month").over(Window.partitionBy())  # a row for each two months
    cohorts = (active.withColumn("last", last).where("month = cohort_month")
               .select("cohort_month", F.col("active_customers").alias("cohort_customers"),
                       F.explode(F.expr("sequence(cohort_month, last, interval 1 month)")).alias("month")))
    return (cohorts.join(active, ["cohort_month", "month"], "left").fillna(0, ["active_customers"])
            .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "cohort_customers",
                    "active_customers", F.coalesce("sales_amt", F.lit(0)).cast("decimal(38,2)").alias("sales_amt"),
                    ratio6("active_customers", "cohort_customers").alias("retention")))


def bought_together(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items most closely tied to each item by shared orders.

    ``lines``: staged lines with their ``channel``. Affinity is the share of orders with both items among those with either.
    Orders are joined with themselves, each pair of items one way round, and counted before the shuffle; orders of a single
    item never reach the join.
    """
    held = lines.where("item_sk IS NOT NULL AND quantity > 0").select("channel", "order_number", "item_sk").distinct()
    orders = held.groupBy("item_sk").agg(F.count("*").alias("orders"))
    several = held.groupBy("channel", "order_number").agg(F.count("*").alias("items")).where("items > 1").drop("items")
    shared = held.join(several, ["channel", "order_number"], "left_semi")
    other = shared.withColumnRenamed("item_sk", "other_item_sk")
    pairs = (shared.join(other, ["channel", "order_number"]).where("item_sk < other_item_sk")
             .groupBy("item_sk", "other_item_sk").agg(F.count("*").alias("orders_together")))
    rated = (pairs.join(orders, "item_sk")
             .join(orders.select(F.col("item_sk").alias("other_item_sk"), F.col("orders").alias("other_orders")), "other_item_sk")
             .withColumn("affinity", F.col("orders_together") / (F.col("orders") + F.col("other_orders") - F.col("orders_together"))))
    ways = F.explode(F.array(F.struct("item_sk", "other_item_sk"),
                             F.struct(F.col("other_item_sk").alias("item_sk"), F.col("item_sk").alias("other_item_sk"))))
    best = Window.partitionBy("item_sk").orderBy(F.desc("affinity"), F.desc("orders_together"), "other_item_sk")
    return (rated.select(ways.alias("way"), "orders_together", "affinity").select("way.*", "orders_together", "affinity")
            .withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
            .select("item_sk", "position", "other_item_sk", "orders_together", "affinity"))
