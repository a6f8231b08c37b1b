"""Data-quality checks.

``not_null``, ``unique``, ``unique_key`` and ``relationship`` return the
offending rows (a check passes when there are none). ``failure_counts``
turns a list of declared checks into one result table with a count per
check, computing all not-null counts of a table in a single aggregation.
Relationship checks aggregate the child keys first, so a hot key costs one
row in the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def unique(df: DataFrame, col: str) -> DataFrame:
    """Values held by more than one row, NULL ignored; with their row counts."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).count()
            .where(F.col("count") > 1).withColumnRenamed("count", "occurrences"))


def unique_key(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Composite keys held by more than one row; NULLs group together."""
    return (df.groupBy(*cols).count().where(F.col("count") > 1)
            .withColumnRenamed("count", "occurrences"))


def relationship(child: DataFrame, col: str, parent: DataFrame, field: str,
                 ignore_nulls: bool = True) -> DataFrame:
    """Child key values with no parent row, with their row counts.

    With ``ignore_nulls=False`` a NULL child key counts as an orphan.
    """
    keys = child.groupBy(F.col(col).alias("_k")).agg(F.count("*").alias("rows"))
    if ignore_nulls:
        keys = keys.where(F.col("_k").isNotNull())
    p = parent.select(F.col(field).alias("_p")).distinct()
    return (keys.join(p, keys["_k"] == p["_p"], "left_anti")
            .withColumnRenamed("_k", col))


@dataclass(frozen=True)
class Check:
    kind: str                 # not_null | unique | unique_key | relationship
    table: str
    columns: tuple[str, ...]
    parent: str | None = None
    parent_field: str | None = None
    ignore_nulls: bool = True

    @property
    def column(self) -> str:
        return ",".join(self.columns)


def failure_counts(tables: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per check: check, table_name, column_name, failures, passed."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        if c.kind == "not_null":
            by_table.setdefault(c.table, []).append(c)
    for table, cs in by_table.items():
        counts = tables[table].agg(*[F.count_if(F.col(c.columns[0]).isNull()).alias(f"_{i}")
                                     for i, c in enumerate(cs)])
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit("not_null").alias("check"), F.lit(table).alias("table_name"),
                     F.lit(c.column).alias("column_name"), F.col(f"_{i}").alias("failures"))
            for i, c in enumerate(cs)])).alias("r")).select("r.*"))
    for c in checks:
        df = tables[c.table]
        if c.kind == "unique":
            bad = unique(df, c.columns[0]).agg(F.coalesce(F.sum("occurrences"), F.lit(0)).alias("f"))
        elif c.kind == "unique_key":
            bad = unique_key(df, c.columns).agg(F.coalesce(F.sum("occurrences"), F.lit(0)).alias("f"))
        elif c.kind == "relationship":
            bad = relationship(df, c.columns[0], tables[c.parent], c.parent_field,
                               c.ignore_nulls).agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("f"))
        else:
            continue
        parts.append(bad.select(F.lit(c.kind).alias("check"), F.lit(c.table).alias("table_name"),
                                F.lit(c.column).alias("column_name"), F.col("f").alias("failures")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.withColumn("failures", F.col("failures").cast("bigint"))
               .withColumn("passed", F.col("failures") == 0))
