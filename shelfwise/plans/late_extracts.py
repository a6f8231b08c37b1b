"""Takes missed customer extracts into a stored history, as if each had arrived in time."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import customers as C
from shelfwise.operators.staging import stage_customer
from shelfwise.plans.context import Run
from shelfwise.plans.customers import APPLIED, History, apply_extracts, extract_times
from shelfwise.sources.tables import path_exists, put_in_place, write_table

CHANGES = "c_customer_sk bigint, old_versions bigint, new_versions bigint, current_changed boolean"


def changed_customers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers whose versions differ between two states of a history, with the number of versions in each.

    ``current_changed`` tells whether the open version differs too. NULLs count as equal.
    """
    sides = before.withColumn("old", F.lit(1)).withColumn("new", F.lit(0)).unionByName(
        after.withColumn("old", F.lit(0)).withColumn("new", F.lit(1)))
    versions = sides.groupBy(*C.HISTORY_COLUMNS).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    differs = F.col("old") != F.col("new")
    return (versions.groupBy(C.KEY)
            .agg(F.sum("old").alias("old_versions"), F.sum("new").alias("new_versions"),
                 F.max(differs & F.col("end_date").isNull()).alias("current_changed"), F.max(differs).alias("differs"))
            .where("differs").drop("differs"))


def repair_history(spark: SparkSession, path: str, extracts: DataFrame, report: str) -> DataFrame:
    """Correct the history at ``path`` for those of ``extracts`` that it hasn't taken in, and return whose versions changed.

    A missed extract can only alter customers that it holds. Their versions are derived anew from all extracts; those of
    everyone else are carried over. The corrected history is complete before it takes the place of the old one, so a run
    that stops on the way changes nothing. The changes are written to ``report`` first.
    """
    staged = stage_customer(extracts)
    applied = spark.read.schema(APPLIED).parquet(f"{path}/_applied") if path_exists(spark, f"{path}/_applied") else None
    known = {r["extracted_at"] for r in applied.select("extracted_at").distinct().collect()} if applied else set()
    missed = [t for t in extract_times(staged) if t not in known]
    if not missed:
        return spark.createDataFrame([], CHANGES)
    before = History.open(spark, path, C.empty_history(staged).schema).as_of()
    affected = staged.where(F.col("_extracted_at").isin(missed)).select(C.KEY).distinct()
    renewed = C.versions_from_extracts(staged.join(affected, C.KEY, "left_semi"))
    after = before.join(affected, C.KEY, "left_anti").unionByName(renewed)

    corrected = History(spark, f"{path.rstrip('/')}.repaired-{uuid.uuid4().hex[:8]}", before.schema)
    corrected.append_step(after.withColumn("state", F.when(F.col("end_date").isNull(), "open").otherwise("closed")))
    times = staged.select(F.lit(1).alias("step"), F.col("_extracted_at").alias("extracted_at"), F.lit(None).cast("string").alias("batch")).distinct()
    earlier = applied.select(F.lit(1).alias("step"), "extracted_at", "batch") if applied else times.limit(0)
    times.unionByName(earlier).distinct().write.parquet(f"{corrected.path}/_applied")
    write_table(changed_customers(before, corrected.as_of()), report)
    put_in_place(spark, corrected.path, path)
    return spark.read.schema(CHANGES).parquet(report)


def customer_history_repair(spark: SparkSession, raw_dir: str, missed: int = 3) -> DataFrame:
    """Build the history without one extract (the third), take it in late and report whose versions changed."""
    run = Run(spark, raw_dir, "customer_history_repair")
    extracts = run.raw.customer_extract
    late = extract_times(extracts)[missed - 1:missed]
    in_time = extracts.where(~F.col("_extracted_at").isin(late)) if late else extracts
    apply_extracts(spark, run.path("customer_snapshot"), in_time)
    return repair_history(spark, run.path("customer_snapshot"), extracts, run.path("changes"))
