"""Streaming jobs end, after a stop and a restart, where the batch jobs are."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import oracle
from shelfwise.operators.joins import small_side
from shelfwise.plans import customers, facts
from shelfwise.streaming import customer_history, daily_sales


def _land(spark, folder, landing, first_half):
    cut = F.lit("2023-01-01 00:00:00").cast("timestamp_ntz")
    for table in ("catalog_sales", "web_sales"):
        df = spark.read.parquet(f"{folder}/{table}.parquet")
        df = df.where(F.col("_extracted_at") < cut) if first_half else df.where(F.col("_extracted_at") >= cut)
        df.repartition(3).write.mode("append").parquet(f"{landing}/{table}")


def test_daily_stream_restart_equals_batch(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    schemas = {"catalog": spark.read.parquet(f"{folder}/catalog_sales.parquet").schema,
               "web": spark.read.parquet(f"{folder}/web_sales.parquet").schema}
    paths = {"catalog": f"{scratch}/landing/catalog_sales", "web": f"{scratch}/landing/web_sales"}
    bridge = small_side(spark.read.parquet(f"{folder}/date_dim.parquet").select("d_date_sk", "cal_dt"))
    for first in (True, False):
        _land(spark, folder, f"{scratch}/landing", first)
        daily_sales.start(spark, paths, schemas, bridge, f"{scratch}/target", f"{scratch}/ckpt", merge_after=1).awaitTermination()
    assert not os.path.exists(f"{scratch}/ckpt/state")
    # A third start finds nothing new and must not change the result.
    daily_sales.start(spark, paths, schemas, bridge, f"{scratch}/target", f"{scratch}/ckpt").awaitTermination()
    got = [tuple(r) for r in daily_sales.compact(spark, f"{scratch}/target", f"{scratch}/table").collect()]
    expected = [tuple(r)[:9] for r in facts.daily_sales_fact(spark, folder).collect()]
    assert not oracle.diff(got, expected)


def test_customer_stream_restart_equals_replay(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    extracts = spark.read.parquet(f"{folder}/customer_extract.parquet")
    times = sorted(r[0] for r in extracts.select("_extracted_at").distinct().collect())
    for wave in (times[:2], times[2:]):
        for ts in wave:
            extracts.where(F.col("_extracted_at") == F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")) \
                .coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        customer_history.start(spark, f"{scratch}/landing", extracts.schema, f"{scratch}/history",
                               f"{scratch}/ckpt").awaitTermination()
    got = [tuple(r) for r in customer_history.current(spark, f"{scratch}/history").collect()]
    expected = [tuple(r) for r in customers.customer_snapshot(spark, folder).collect()]
    assert not oracle.diff(got, expected)


def test_customer_stream_with_extracts_split_over_batches(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    extracts = spark.read.parquet(f"{folder}/customer_extract.parquet")
    times = sorted(r[0] for r in extracts.select("_extracted_at").distinct().collect())
    for ts in times:
        # Each extract lands as two files (disjoint customers), so it spans two micro-batches.
        (extracts.where(F.col("_extracted_at") == F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz"))
         .repartition(2, "c_customer_sk").write.mode("append").parquet(f"{scratch}/landing"))
    customer_history.start(spark, f"{scratch}/landing", extracts.schema, f"{scratch}/history",
                           f"{scratch}/ckpt").awaitTermination()
    got = [tuple(r) for r in customer_history.current(spark, f"{scratch}/history").collect()]
    expected = [tuple(r) for r in customers.customer_snapshot(spark, folder).collect()]
    assert not oracle.diff(got, expected)


def test_partial_sums_are_merged_and_replays_count_once(spark, scratch):
    lines = spark.createDataFrame([(1, 2, None, 3, None, None), (1, None, None, 1, None, None)],
                                  "warehouse_sk long, item_sk long, calendar_dt date, quantity int, sales_amt decimal(7,2), net_profit decimal(7,2)")
    assert daily_sales.current(spark, scratch).count() == 0
    write = daily_sales._sink(scratch, merge_after=3)
    for batch in [*range(12), 11]:  # the last one is replayed
        write(lines, batch)
    got = {r["item_sk"]: (r["daily_quantity"], r["daily_sales_amt"]) for r in daily_sales.current(spark, scratch).collect()}
    assert got == {2: (36, None), None: (12, None)}
    assert len(os.listdir(f"{scratch}/updates")) < 9
    daily_sales._sink(scratch, merge_after=3)(lines, 11)  # and once more by a new run
    assert daily_sales.current(spark, scratch).where("item_sk = 2").first()["daily_quantity"] == 36


def test_late_cutoff_holds_over_a_restart(spark, scratch):
    schema = spark.createDataFrame([], "cs_order_number long, cs_sold_date_sk long, cs_warehouse_sk long, cs_bill_customer_sk long, cs_item_sk long, "
                                       "cs_quantity int, cs_sales_price decimal(7,2), cs_net_profit decimal(7,2), _extracted_at timestamp_ntz").schema
    bridge = spark.sql("select 1L as d_date_sk, date'2024-01-01' as cal_dt")
    for day, quantity in ((2, 1), (8, 10), (9, 100)):
        spark.sql(f"select 1L, 1L, 1L, 1L, 1L, {quantity}, 1.00BD, 0.00BD, timestamp_ntz'2024-01-0{day} 06:00:00'").toDF(*schema.names).select(
            *(F.col(f.name).cast(f.dataType) for f in schema)).write.mode("append").parquet(f"{scratch}/in")
        daily_sales.start(spark, {"catalog": f"{scratch}/in"}, {"catalog": schema}, bridge, f"{scratch}/out", f"{scratch}/ckpt", late_cutoff_days=7).awaitTermination()
    assert [r["daily_quantity"] for r in daily_sales.current(spark, f"{scratch}/out").collect()] == [11]


def test_history_without_extracts_is_empty(spark, data_root, scratch):
    empty = customer_history.current(spark, f"{scratch}/none")
    full = customers.customer_snapshot(spark, f"{data_root}/sf0.001")
    assert empty.count() == 0 and empty.dtypes == full.dtypes
