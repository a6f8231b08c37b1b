"""The customer history maintained by Structured Streaming, one extract at a time.

The extract landing folder is read as a file stream. Every micro-batch holds
one or more extracts (or parts of one); ``foreachBatch`` applies the extracts
the history has not seen yet, in delivery order, as new history steps (only
the open versions are rewritten; closed ones are appended once). Applied
extracts are recorded beside the steps with their batch, so a replayed
micro-batch after a failure skips what is already done. A batch takes all
files that have landed, so an extract is usually one step. Parts of one extract may still land in
different batches: a step only touches the keys it sees, so the second part
is applied as a step of its own with the same time and gives the same
history. A part that lands after a later extract has begun stops the stream with an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfwise.operators import customers as C
from shelfwise.plans.customers import History, apply_extracts
from shelfwise.sources.raw import CUSTOMER_COLUMNS


def _sink(target: str, tracked):
    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_extracts(batch.sparkSession, target, batch, tracked, batch=str(batch_id))
    return apply


def start(spark: SparkSession, landing: str, schema, target: str, checkpoint: str,
          tracked=C.SNAPSHOT_TRACKED, available_now: bool = True) -> StreamingQuery:
    """Start (or resume) the history stream from ``landing`` into ``target``."""
    src = spark.readStream.schema(schema).parquet(landing)
    writer = (src.writeStream.foreachBatch(_sink(target, tracked))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()


def _schema() -> str:
    """Columns of the history: keys and parts of the birth date are numbers, the rest is text."""
    numbers = ("c_birth_day", "c_birth_month", "c_birth_year")
    return ", ".join([*(f"{c} {'bigint' if c.endswith('_sk') or c in numbers else 'string'}" for c in CUSTOMER_COLUMNS),
                      "start_date timestamp_ntz", "end_date timestamp_ntz"])


def current(spark: SparkSession, target: str) -> DataFrame:
    """The history after every extract applied so far, empty before the first one."""
    return History.open(spark, target, StructType.fromDDL(_schema())).as_of()
