"""Customer jobs: history replays, the wide dimension, profiles, marts and change counts.

A replay applies the extracts in delivery order and writes the history after
each one. The null-safe histories are kept as steps (``step=i/state=open`` and
``step=i/state=closed``): a step joins and rewrites only the open versions and
appends the versions it closed, so its cost follows the number of customers,
not the length of their history. Every intermediate state stays readable and
a failed step never damages an earlier one. The legacy procedure, which
rewrites closed versions too, keeps one whole folder per extract.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.calendar import week_end_sunday
from shelfwise.functions.numeric import money_sum
from shelfwise.operators import customers as C
from shelfwise.operators import sales as S
from shelfwise.operators.staging import stage_customer
from shelfwise.plans.context import Run, read_back
from shelfwise.sources.tables import high_water_mark, path_exists, since, upsert, write_table, write_with_parts

Step = Callable[[DataFrame, DataFrame, Column], DataFrame]


def _ts_literal(value) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _day_literal(value) -> Column:
    return F.lit(value.date().isoformat()).cast("timestamp_ntz")


def extract_times(extracts: DataFrame) -> list:
    """Distinct extract times in order (one value per sync run, a small list)."""
    return [r[0] for r in extracts.select("_extracted_at").distinct().orderBy("_extracted_at").collect()]


def replay(run: Run, table: str, step: Step, by_day: bool = False) -> list[str]:
    """Apply extracts in order with a whole-history ``step``, writing the history after each.

    Returns the version paths (``v0001``, ...). Used where a step may rewrite
    closed versions (the legacy procedure); see ``replay_open`` otherwise.
    """
    spark = run.spark
    extracts = stage_customer(run.raw.customer_extract)
    times = extract_times(extracts)
    history = C.empty_history(extracts)
    schema = history.schema
    paths = []
    for i, ts in enumerate(times, start=1):
        batch = C.extract_batch(extracts, _ts_literal(ts))
        valid_from = _day_literal(ts) if by_day else _ts_literal(ts)
        path = f"{run.path(table)}/v{i:04d}"
        write_table(step(history, batch, valid_from), path)
        history = spark.read.schema(schema).parquet(path)
        paths.append(path)
    return paths


def read_history(spark: SparkSession, paths: list[str], extracts_schema_source: DataFrame) -> DataFrame:
    """The last version written by ``replay`` (an empty history when there is none)."""
    schema = C.empty_history(extracts_schema_source).schema
    if not paths:
        return C.empty_history(extracts_schema_source)
    return read_back(spark, paths[-1], schema, C.HISTORY_COLUMNS)


class LateExtractError(RuntimeError):
    """An extract, or a part of one, came after a later extract had been applied."""


#: What is recorded of each applied extract.
APPLIED = "step int, extracted_at timestamp_ntz, batch string"


class History:
    """A history kept as steps: ``step=i/state=open`` holds the versions open after
    extract i, ``step=i/state=closed`` the versions extract i closed. The history
    after extract n is the open versions of step n plus every closed version up
    to step n, so a step reads and rewrites only the open versions."""

    def __init__(self, spark: SparkSession, path: str, schema, steps: int = 0):
        self.spark, self.path, self.schema = spark, path, schema
        self.steps = steps

    @classmethod
    def open(cls, spark: SparkSession, path: str, schema) -> "History":
        """An existing history at ``path`` (its latest step found from the stored partitions), or a new one."""
        hist = cls(spark, path, schema)
        if path_exists(spark, path):
            hist.steps = hist._stored().agg(F.max("step")).first()[0] or 0
        return hist

    def _stored(self) -> DataFrame:
        if self.schema is None:
            return self.spark.read.parquet(self.path)
        stored = T.StructType([*self.schema.fields, T.StructField("step", T.IntegerType()),
                               T.StructField("state", T.StringType())])
        return self.spark.read.schema(stored).parquet(self.path)

    def open_versions(self, step: int | None = None) -> DataFrame:
        n = self.steps if step is None else step
        return (self._stored().where((F.col("step") == n) & (F.col("state") == "open"))
                .select(*C.HISTORY_COLUMNS))

    def as_of(self, step: int | None = None) -> DataFrame:
        """The whole history after extract ``step`` (the latest by default)."""
        n = self.steps if step is None else step
        if n == 0:
            return self.spark.createDataFrame([], self.schema).select(*C.HISTORY_COLUMNS)
        stored = self._stored()
        keep = (((F.col("state") == "open") & (F.col("step") == n))
                | ((F.col("state") == "closed") & (F.col("step") <= n)))
        return stored.where(keep).select(*C.HISTORY_COLUMNS)

    def append_step(self, rows: DataFrame) -> None:
        n = self.steps + 1
        rows.write.mode("overwrite").partitionBy("state").parquet(f"{self.path}/step={n}")
        self.steps = n


def apply_extracts(spark: SparkSession, path: str, extracts: DataFrame, tracked=C.SNAPSHOT_TRACKED,
                   by_day: bool = False, batch: str | None = None) -> History:
    """Apply the extracts in ``extracts`` that the history at ``path`` has not seen yet.

    Each extract becomes one step, and its time is recorded in ``_applied``
    beside the steps once the step is written. A rerun after a failure skips
    finished extracts; re-applying the one whose record was lost changes
    nothing, because the open versions already hold its values.

    ``batch`` names a call whose extracts may be parts of ones applied before
    (a stream's micro-batch). It skips only what the same batch has applied,
    and another part of the latest extract adds the keys not seen yet.

    An extract older than the last applied one that isn't recorded itself
    raises ``LateExtractError``: applying it would rewrite settled history,
    and skipping it would lose its customers unseen.
    """
    staged = stage_customer(extracts)
    hist = History.open(spark, path, C.empty_history(staged).schema)
    applied = f"{path}/_applied"
    seen = ({(r["extracted_at"], r["batch"]) for r in spark.read.schema(APPLIED).parquet(applied)
             .where(F.col("step") <= hist.steps).collect()} if path_exists(spark, applied) else set())
    latest = max((t for t, _ in seen), default=None)
    for ts in extract_times(staged):
        if (ts, batch) in seen or (batch is None and any(t == ts for t, _ in seen)):
            continue
        if latest is not None and ts < latest:
            raise LateExtractError(f"customer extract of {ts} arrived after that of {latest} was applied")
        at = _ts_literal(ts)
        valid_from = _day_literal(ts) if by_day else at
        open_now = hist.open_versions() if hist.steps else C.empty_history(staged)
        hist.append_step(C.open_version_step(open_now, C.extract_batch(staged, at), valid_from, tracked))
        (spark.range(1).select(F.lit(hist.steps).alias("step"), at.alias("extracted_at"),
                               F.lit(batch).cast("string").alias("batch"))
         .write.mode("append").parquet(applied))
    return hist


def replay_open(run: Run, table: str, tracked, by_day: bool = False) -> History:
    """Apply extracts in order, writing each step's open and newly closed versions."""
    extracts = stage_customer(run.raw.customer_extract)
    schema = C.empty_history(extracts).schema
    hist = History(run.spark, run.path(table), schema)
    open_now = C.empty_history(extracts)
    for ts in extract_times(extracts):
        batch = C.extract_batch(extracts, _ts_literal(ts))
        valid_from = _day_literal(ts) if by_day else _ts_literal(ts)
        hist.append_step(C.open_version_step(open_now, batch, valid_from, tracked))
        open_now = hist.open_versions()
    return hist


def snapshot_history(run: Run, step: int | None = None) -> DataFrame:
    """The name/email/address history after every extract (or after extract ``step``)."""
    return replay_open(run, "customer_snapshot", C.SNAPSHOT_TRACKED).as_of(step)


def lookups(run: Run) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    raw = run.raw
    return (raw.customer_address, raw.customer_demographics,
            raw.household_demographics, raw.income_band)


# ---------------------------------------------------------------- jobs

def customer_snapshot(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Type-2 history on name, email and address, replaying every extract in order."""
    return snapshot_history(Run(spark, raw_dir, "customer_snapshot"))


def customer_history_all_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """History versioned on every column, dated by the run day, compared null-safely."""
    run = Run(spark, raw_dir, "customer_history_all_columns")
    return replay_open(run, "customer_history", C.ALL_TRACKED, by_day=True).as_of()


def customer_history_all_columns_as_written(spark: SparkSession, raw_dir: str) -> DataFrame:
    """History exactly as the legacy insert-then-close procedure computes it."""
    run = Run(spark, raw_dir, "customer_history_all_columns_as_written")
    paths = replay(run, "customer_history", C.history_step_as_written, by_day=True)
    return read_history(spark, paths, run.raw.customer_extract)


def customer_wide_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Update the all-column history, then rebuild the 45-column wide dimension."""
    run = Run(spark, raw_dir, "customer_wide_refresh")
    history = replay_open(run, "customer_history", C.ALL_TRACKED, by_day=True).as_of()
    wide = C.customer_wide(history, *lookups(run))
    return run.publish(wide, "dim_customer_wide", C.WIDE_COLUMNS)


def customer_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each customer's newest version joined to address, demographics, household and income."""
    run = Run(spark, raw_dir, "customer_profile")
    return C.customer_profile(snapshot_history(run), *lookups(run))


def customer_profile_as_written(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer profile with households looked up by the demographics key, as the legacy model joined them."""
    run = Run(spark, raw_dir, "customer_profile_as_written")
    return C.customer_profile(snapshot_history(run), *lookups(run), as_written=True)


def customer_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the customer mart: active profiles with a per-day sequence and surrogate key."""
    run = Run(spark, raw_dir, "customer_mart")
    mart = C.customer_mart(C.customer_profile(snapshot_history(run), *lookups(run)))
    return run.publish(mart, "dim_customer", C.MART_COLUMNS)


def load_customer_mart(spark: SparkSession, target: str, new_rows: DataFrame) -> None:
    """Upsert customers whose version started after the mart's latest start.

    An empty mart counts as absent and takes every row.
    """
    mark = high_water_mark(spark, target, "start_date")
    batch = since(new_rows, "start_date", None if mark is None else _ts_literal(mark), inclusive=False)
    upsert(spark, target, batch, "customer_natural_key")


def customer_mart_incremental(spark: SparkSession, raw_dir: str, prior_extracts: int = 3) -> DataFrame:
    """Mart built from the first extracts, then upserted with the newer versions of all extracts."""
    run = Run(spark, raw_dir, "customer_mart_incremental")
    hist = replay_open(run, "customer_snapshot", C.SNAPSHOT_TRACKED)
    lk = lookups(run)
    prior = C.customer_mart(C.customer_profile(hist.as_of(min(prior_extracts, hist.steps)), *lk))
    target = run.path("dim_customer")
    write_with_parts(prior, target, "customer_natural_key")
    new_rows = C.customer_mart(C.customer_profile(hist.as_of(), *lk))
    load_customer_mart(spark, target, new_rows)
    return read_back(spark, target, prior.schema, C.MART_COLUMNS)


def customer_change_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per extract: customers, new, vanished, changed and unchanged against the previous extract."""
    run = Run(spark, raw_dir, "customer_change_counts")
    return C.change_counts(stage_customer(run.raw.customer_extract))


def customer_versions_per_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distribution of history versions per customer after each extract."""
    extracts = stage_customer(Run(spark, raw_dir, "customer_versions_per_key").raw.customer_extract)
    return C.versions_per_key(C.versions_from_extracts(extracts), extract_times(extracts))


def weekly_sales_by_state_at_sale(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weekly sales by the billing customer's state on the sale date (history as-of join).

    Lines are first summed per customer and day, so a hot customer brings at
    most one row per day to the join; each (customer, day) then meets the
    few versions of that customer and keeps the one valid at the day's start.
    """
    run = Run(spark, raw_dir, "weekly_sales_by_state_at_sale")
    lines = S.conform_dates(run.lines(), run.date_dim, how="inner")
    per_day = (lines.groupBy("bill_customer_sk", "calendar_dt")
               .agg(F.count("*").alias("lines"), money_sum("sales_amt").alias("sales_amt")))
    hist = snapshot_history(run).select(
        F.col(C.KEY).alias("_ck"), "start_date", "end_date", "c_current_addr_sk")
    day_start = F.col("calendar_dt").cast("timestamp_ntz")
    cond = ((per_day["bill_customer_sk"] == hist["_ck"])
            & (hist["start_date"] <= day_start)
            & (hist["end_date"].isNull() | (day_start < hist["end_date"])))
    j = per_day.join(hist, cond, "left")
    # customers without a version at the time have no address key: one row a week of them meets the addresses
    by_address = (j.withColumn("week_end_dt", week_end_sunday("calendar_dt")).groupBy("week_end_dt", "c_current_addr_sk")
                  .agg(F.sum("lines").alias("lines"), F.sum("sales_amt").alias("sales_amt")))
    addr = run.raw.customer_address.select(F.col("ca_address_sk"), F.col("ca_state").alias("state"))
    return (by_address.join(addr, by_address["c_current_addr_sk"] == addr["ca_address_sk"], "left")
            .groupBy("week_end_dt", "state")
            .agg(F.sum("lines").cast("bigint").alias("lines"),
                 F.sum("sales_amt").cast("decimal(38,2)").alias("sales_amt")))


def customer_sales_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales per customer over both channels beside the current profile; customers without sales have zeros."""
    run = Run(spark, raw_dir, "customer_sales_summary")
    sales = S.sales_by_customer(S.conform_dates(run.lines(tagged=True), run.date_dim))
    profile = C.customer_profile(snapshot_history(run), *lookups(run)).select(
        F.col("customer_natural_key").alias("customer_sk"), "state", "buy_potential", "active_status")
    types = dict(sales.dtypes)
    return sales.join(profile, "customer_sk", "full_outer").select(
        "customer_sk", "state", "buy_potential", "active_status",
        *(F.coalesce(c, F.lit(0)).cast(types[c]).alias(c) for c in ("orders", "lines", "quantity", "sales_amt", "net_profit")), "first_sale_dt", "last_sale_dt")
