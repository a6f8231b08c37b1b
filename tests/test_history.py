"""Customer history: the replay agrees with a one-pass window formulation and keeps its invariants."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

import oracle
from shelfwise.operators import customers as C
from shelfwise.plans import customers


def test_replay_equals_one_pass_history(spark, data_root):
    for scale in ("sf0.001", "odd"):
        folder = f"{data_root}/{scale}"
        replayed = [tuple(r) for r in customers.customer_snapshot(spark, folder).collect()]
        one_pass = C.versions_from_extracts(spark.read.parquet(f"{folder}/customer_extract.parquet"))
        assert not oracle.diff(replayed, [tuple(r) for r in one_pass.collect()])


def test_one_open_version_per_key_and_no_overlap(spark, data_root):
    h = customers.customer_history_all_columns(spark, f"{data_root}/odd")
    open_per_key = h.groupBy(C.KEY).agg(F.count_if(F.col("end_date").isNull()).alias("n"))
    assert open_per_key.where("n <> 1").count() == 0
    w = Window.partitionBy(C.KEY).orderBy("start_date")
    gaps = h.withColumn("next_start", F.lead("start_date").over(w)).where(
        F.col("next_start").isNotNull() & ~F.col("end_date").eqNullSafe(F.col("next_start")))
    assert gaps.count() == 0


def test_change_counts_add_up(spark, data_root):
    rows = customers.customer_change_counts(spark, f"{data_root}/odd").orderBy("extracted_at").collect()
    prev = 0
    for r in rows:
        assert r["customers"] == r["new_customers"] + r["changed_customers"] + r["unchanged_customers"]
        assert prev == r["gone_customers"] + r["changed_customers"] + r["unchanged_customers"]
        prev = r["customers"]


def test_as_written_history_matches_sql_procedure(spark, data_root):
    import replay
    for scale in ("sf0.001", "odd"):
        folder = f"{data_root}/{scale}"
        got = [tuple(r) for r in customers.customer_history_all_columns_as_written(spark, folder).collect()]
        assert not oracle.diff(got, replay.replay_history_as_written(folder))
