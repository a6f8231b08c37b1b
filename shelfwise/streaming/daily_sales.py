"""The daily sales fact maintained by Structured Streaming.

Both channels' landing folders are read as file streams, staged and dated through a broadcast join with
the (fixed-size) date dimension. Nothing is kept in a state store: every micro-batch adds up its own lines per
(warehouse, item, calendar date) and writes these partial sums under ``updates/batch=<id>``, overwriting that
folder if the batch is replayed, so a restart from the checkpoint never counts a row twice. Reading the
fact adds up the partial sums. From time to time the finished batches are merged into one table, so that reading stays cheap.

With ``late_cutoff_days`` a line is dropped when its sale date is more than
that many days before its delivery date (NULL sale dates are kept).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators import sales as S
from shelfwise.operators.staging import stage_sales
from shelfwise.sources.raw import CHANNELS
from shelfwise.sources.tables import remove_own_folder, write_table, written_folders

STREAM_COLUMNS = S.DAILY_COLUMNS
#: Batches after which the finished ones are merged.
MERGE_AFTER = 20
_SCHEMA = ("warehouse_sk bigint, item_sk bigint, date_sk int, calendar_dt date, year_number int, week_of_year int, "
           "daily_quantity bigint, daily_sales_amt decimal(38,2), daily_net_profit decimal(38,2)")


def staged_stream(spark: SparkSession, landing: dict[str, str], schemas: dict[str, object],
                  files_per_trigger: int = 1) -> DataFrame:
    """Stacked staged lines of every channel's landing folder, read as streams."""
    parts = []
    for channel, path in landing.items():
        prefix = CHANNELS[channel][1]
        raw = (spark.readStream.schema(schemas[channel])
               .option("maxFilesPerTrigger", files_per_trigger).parquet(path))
        parts.append(stage_sales(raw, prefix))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dated_lines(lines: DataFrame, bridge: DataFrame, late_cutoff_days: int | None = None) -> DataFrame:
    dated = S.conform_dates(lines, bridge, how="left")
    if late_cutoff_days is not None:
        limit = F.date_sub(F.to_date("extracted_at"), late_cutoff_days)
        dated = dated.where(F.col("calendar_dt").isNull() | (F.col("calendar_dt") >= limit))
    return dated


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    """The numbers in the names (``batch=7``) of the tables in a folder."""
    return sorted(int(n.split("=")[1]) for n in written_folders(spark, folder))


def _parts(spark: SparkSession, target: str) -> tuple[int, list[int], list[str]]:
    """Up to which batch all are merged, the later batches, and the folders that make up the fact."""
    merged = max(_numbers(spark, f"{target}/merged"), default=-1)
    later = [b for b in _numbers(spark, f"{target}/updates") if b > merged]
    return merged, later, [f"{target}/merged/through={merged}"] * (merged >= 0) + [f"{target}/updates/batch={b}" for b in later]


def _added_up(spark: SparkSession, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], _SCHEMA)
    parts = spark.read.schema(_SCHEMA).parquet(*folders)
    return S.daily_sales(parts.select("warehouse_sk", "item_sk", "calendar_dt", F.col("daily_quantity").alias("quantity"),
                                      F.col("daily_sales_amt").alias("sales_amt"), F.col("daily_net_profit").alias("net_profit")))


def merge(spark: SparkSession, target: str) -> list[str]:
    """Merge all batches but the newest, which a restart may replay; returns the folders that are no longer read."""
    _, later, folders = _parts(spark, target)
    if len(later) < 2:
        return []
    write_table(_added_up(spark, folders[:-1]), f"{target}/merged/through={later[-2]}")
    return folders[:-1]


def _sink(target: str, merge_after: int):
    """Writes partial sums and merges them. Folders that this run wrote are removed one merge after they were last read."""
    own, unread = set(), []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"{target}/updates/batch={batch_id}"
        write_table(S.daily_sales(batch), folder)
        own.add(folder)
        merged, later, _ = _parts(spark, target)
        if len(later) > merge_after:
            for old in own.intersection(unread):
                remove_own_folder(spark, old)
                own.discard(old)
            unread[:] = merge(spark, target)
            own.add(f"{target}/merged/through={later[-2]}")
    return write


def start(spark: SparkSession, landing: dict[str, str], schemas: dict[str, object], bridge: DataFrame,
          target: str, checkpoint: str, late_cutoff_days: int | None = None,
          available_now: bool = True, files_per_trigger: int = 1, merge_after: int = MERGE_AFTER) -> StreamingQuery:
    """Start (or resume from ``checkpoint``) the streaming daily fact into ``target``.

    ``files_per_trigger`` bounds each micro-batch per channel; raise it for busy landing folders.
    """
    lines = dated_lines(staged_stream(spark, landing, schemas, files_per_trigger), bridge, late_cutoff_days)
    writer = lines.writeStream.foreachBatch(_sink(target, merge_after)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current(spark: SparkSession, target: str) -> DataFrame:
    """The fact so far: the partial sums of all batches added up. Empty before the first one."""
    return _added_up(spark, _parts(spark, target)[2]).select(*STREAM_COLUMNS)


def compact(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Write the fact so far as a plain table and return it."""
    write_table(current(spark, target), table)
    return spark.read.parquet(table).select(*STREAM_COLUMNS)
