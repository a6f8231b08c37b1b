"""Intermediate tables in the shared folder.

A written table ends a long plan: executors that are lost later cost a re-read, not a recomputation.
"""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from shelfwise.sources.tables import new_run_dir, remove_own_folder

_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from a new Parquet table under ``spark.checkpoint.dir``."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[out] = path
    return out


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``saved`` returned and that nothing reads any more."""
    for table in tables:
        remove_own_folder(table.sparkSession, _written.pop(table))
