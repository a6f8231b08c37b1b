"""Shared pieces of a job run: raw tables, bounded dimensions and the run folder."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators import calendar as cal
from shelfwise.operators.joins import small_side
from shelfwise.operators.staging import MODEL_REQUIRED, all_sales, stage_date_dim, stage_inventory
from shelfwise.sources.raw import RawLayer
from shelfwise.sources.tables import new_run_dir, write_table

# Deliveries before this moment make up the "prior load" of the incremental jobs.
PRIOR_LOAD_CUTOFF = "2025-01-01 00:00:00"

# The date dimension and the generated calendar are fixed-size; 100k rows is a
# generous bound (the calendar is 14,975 days, the source dimension ~1,900).
DATE_DIM_MAX_ROWS = 100_000


class Run:
    """One run of a job over the raw tables under ``raw_dir``."""

    def __init__(self, spark: SparkSession, raw_dir: str, job: str, out_dir: str | None = None,
                 as_of=None):
        self.spark = spark
        self.raw = RawLayer(spark, raw_dir)
        self.job = job
        self._out_dir = out_dir
        self.as_of = as_of

    def run_date(self):
        """The load's date stamp: ``as_of`` when given, else today."""
        return F.lit(self.as_of).cast("date") if self.as_of is not None else F.current_date()

    @cached_property
    def out_dir(self) -> str:
        return self._out_dir or new_run_dir(self.spark, self.job)

    def path(self, table: str) -> str:
        return f"{self.out_dir}/{table}"

    @cached_property
    def date_dim(self) -> DataFrame:
        return small_side(stage_date_dim(self.raw.date_dim), DATE_DIM_MAX_ROWS)

    @cached_property
    def calendar(self) -> DataFrame:
        return cal.calendar(self.spark)

    @cached_property
    def anchors(self) -> DataFrame:
        return small_side(cal.first_sundays_by_year_week(self.calendar), DATE_DIM_MAX_ROWS)

    @cached_property
    def sundays(self) -> DataFrame:
        return small_side(cal.source_week_sundays(stage_date_dim(self.raw.date_dim)),
                          DATE_DIM_MAX_ROWS)

    def lines(self, required: Sequence[str] = MODEL_REQUIRED, tagged: bool = False,
              delivered_before: str | None = None) -> DataFrame:
        df = all_sales(self.raw, required, tagged)
        if delivered_before is not None:
            df = df.where(F.col("extracted_at") < F.lit(delivered_before).cast("timestamp_ntz"))
        return df

    def stock(self) -> DataFrame:
        return stage_inventory(self.raw.inventory)

    def publish(self, df: DataFrame, table: str, columns: Sequence[str],
                partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as table ``table`` and return the written table."""
        path = self.path(table)
        write_table(df, path, partition_by)
        return read_back(self.spark, path, df.schema, columns)


def read_back(spark: SparkSession, path: str, schema: T.StructType,
              columns: Sequence[str]) -> DataFrame:
    """Read a written table with its known schema (partition columns included)."""
    return spark.read.schema(schema).parquet(path).select(*columns)


def with_month(df: DataFrame, date_col: str) -> DataFrame:
    """Add the ``month`` partition column (``yyyy-MM`` of ``date_col``)."""
    return df.withColumn("month", F.date_format(F.col(date_col), "yyyy-MM"))
