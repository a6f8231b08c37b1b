"""How stock and orders move: counts against sales, transfers between warehouses, and the shipping backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.calendar import week_end_sunday
from shelfwise.functions.numeric import count_sum0


def stock_ledger(stock: DataFrame, dated_lines: DataFrame) -> DataFrame:
    """Each stock count beside the count before it, the sales in between and what they leave unexplained.

    ``stock``: output of ``weekly.dated_stock``; ``dated_lines``: staged lines with a known ``calendar_dt``. Both sides are
    reduced to a row a day before they meet, so a pair of warehouse and item brings at most two rows a day to its window.
    """
    pair = ["warehouse_sk", "item_sk"]
    counts = (stock.groupBy(*pair, F.col("cal_dt").alias("count_dt"), "inv_date_sk").agg(F.max("qty").alias("qty"))
              .groupBy(*pair, "count_dt").agg(F.max_by("qty", "inv_date_sk").cast("bigint").alias("counted_qty")))
    sold = (dated_lines.where("item_sk IS NOT NULL").groupBy(*pair, F.col("calendar_dt").alias("count_dt"))
            .agg(count_sum0("quantity").alias("sold")))
    days = Window.partitionBy(*pair).orderBy("count_dt")
    # a window by value takes in the sales of the counting day itself
    so_far = F.sum(F.coalesce("sold", F.lit(0))).over(days.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    marked = counts.unionByName(sold, allowMissingColumns=True).withColumn("so_far", so_far).where("counted_qty IS NOT NULL")
    return (marked.withColumn("prior_dt", F.lag("count_dt").over(days)).withColumn("prior_qty", F.lag("counted_qty").over(days))
            .withColumn("sold_qty", F.col("so_far") - F.lag("so_far").over(days))
            .select(*pair, "count_dt", "counted_qty", "prior_dt", "prior_qty", "sold_qty",
                    (F.col("counted_qty") - F.col("prior_qty") + F.col("sold_qty")).alias("difference_qty")))


def transfer_plan(closing: DataFrame, dated_lines: DataFrame) -> DataFrame:
    """Units to move per item and week from warehouses with more than a week of sales to those with less.

    ``closing``: output of ``stock.closing_inventory``. Spare and lacking units are laid out on two lines in order of the
    warehouse. Each place where a warehouse's units end on either line closes one transfer, so the work grows with the
    warehouses of an item, not with their pairs.
    """
    key = ["item_sk", "week_end_dt", "warehouse_sk"]
    demand = (dated_lines.where("item_sk IS NOT NULL").withColumn("week_end_dt", week_end_sunday("calendar_dt"))
              .groupBy(*key).agg(F.greatest(count_sum0("quantity"), F.lit(0)).alias("demand")))
    net = F.coalesce("closing_qty", F.lit(0)) - F.coalesce("demand", F.lit(0))
    balance = (closing.where("item_sk IS NOT NULL").select(*key, "closing_qty").join(demand, key, "full_outer")
               .select(*key, net.cast("bigint").alias("net")).where("net <> 0"))
    week = Window.partitionBy("item_sk", "week_end_dt")
    gives = F.col("net") > 0
    up_to = F.sum(F.abs("net")).over(Window.partitionBy("item_sk", "week_end_dt", gives).orderBy("warehouse_sk"))
    ends = balance.select(*key[:2], up_to.alias("until"), F.when(gives, F.col("warehouse_sk")).alias("giver"),
                          F.when(~gives, F.col("warehouse_sk")).alias("taker"))
    down = week.orderBy(F.desc("until"))
    from_here = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ends.select(
        *key[:2], F.last("giver", ignorenulls=True).over(from_here).alias("from_warehouse_sk"),
        F.last("taker", ignorenulls=True).over(from_here).alias("to_warehouse_sk"),
        (F.col("until") - F.lead("until", 1, 0).over(down)).alias("transfer_qty"),
    ).where("transfer_qty > 0 AND from_warehouse_sk IS NOT NULL AND to_warehouse_sk IS NOT NULL")


def shipping_backlog(lines: DataFrame) -> DataFrame:
    """Lines sold, shipped and still open per warehouse and day, with the median days that shipments took.

    ``lines``: ``warehouse_sk``, ``sold_dt`` and ``shipped_dt`` (NULL while open) of each line. A shipment dated before its
    sale counts on the day of the sale. Quiet days have rows too, from the first to the last day of sales of all warehouses.
    """
    shipped_dt = F.when(F.col("shipped_dt").isNotNull(), F.greatest("shipped_dt", "sold_dt"))
    trips = lines.groupBy("warehouse_sk", "sold_dt", shipped_dt.alias("shipped_dt")).agg(F.count("*").alias("n"))
    sold = trips.groupBy("warehouse_sk", F.col("sold_dt").alias("calendar_dt")).agg(F.sum("n").alias("sold_lines"))
    shipped = (trips.where("shipped_dt IS NOT NULL").groupBy("warehouse_sk", F.col("shipped_dt").alias("calendar_dt"))
               .agg(F.sum("n").alias("shipped_lines"),
                    F.percentile(F.datediff("shipped_dt", "sold_dt"), F.lit(0.5), F.col("n")).alias("median_days")))
    everyone = Window.partitionBy()  # a row a warehouse
    days = (sold.groupBy("warehouse_sk").agg(F.min("calendar_dt").alias("first"), F.max("calendar_dt").alias("last"))
            .select("warehouse_sk", F.min("first").over(everyone).alias("first"), F.max("last").over(everyone).alias("last"))
            .select("warehouse_sk", F.explode(F.sequence("first", "last")).alias("calendar_dt")))
    key = ["warehouse_sk", "calendar_dt"]
    moved = days.join(sold, key, "left").join(shipped, key, "left").fillna(0, ["sold_lines", "shipped_lines"])
    still_open = F.sum(F.col("sold_lines") - F.col("shipped_lines")).over(Window.partitionBy("warehouse_sk").orderBy("calendar_dt"))
    return moved.select(*key, "sold_lines", "shipped_lines", still_open.alias("open_lines"), "median_days")
