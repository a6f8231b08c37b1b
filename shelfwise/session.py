"""A Spark session configured for the warehouse jobs.

Adaptive execution re-plans at runtime: it coalesces small shuffle
partitions, splits skewed join partitions and turns a sort-merge join into a
broadcast when a side turns out small. Timestamps are wall-clock values
(TIMESTAMP_NTZ) and the session time zone is UTC, so dates never shift.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app: str = "shelfwise", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()
