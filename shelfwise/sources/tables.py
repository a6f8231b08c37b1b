"""Writing and replacing Parquet tables.

Parquet has no MERGE, UPDATE or DELETE, and overwriting a path from a plan
that reads the same path destroys the data. Every change here therefore
computes the new contents first, writes them to a staging folder next to the
target (which also cuts the lineage), and only then moves that copy into the
target's place. A failure at any point leaves the old rows there. The replaced copy
stays beside the table as ``<table>.before-<id>``, so that readers can
finish; nothing here deletes it. Partitioned targets have only the partitions that
change rewritten, by dynamic partition overwrite, which Spark applies once
all new files are written.

Working folders live under the shared folder that the cluster names in
``spark.checkpoint.dir``; they are never machine-local.
"""

from __future__ import annotations

import datetime as _dt
import re
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, from ``spark.checkpoint.dir``.

    Only a local-mode session (one machine, so its disk is shared by every
    task) without the setting gets a fresh folder of its own; a cluster
    session without it is an error.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: configure a folder that every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-"))
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    stamp = _dt.datetime.now().strftime("%Y%m%d-%H%M%S")
    return f"{shared_dir(spark)}/shelfwise/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


def _staging_path(path: str) -> str:
    return f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def written_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the completely written tables in a folder, none if it is missing."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(n for n in names if path_exists(spark, f"{path}/{n}/_SUCCESS"))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that this module created in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def read_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Create or replace a table from a query (the query must not read ``path``).

    For a partitioned table the rows are first rebalanced on the partition
    columns: adaptive execution then sizes the write tasks (splitting large
    partitions, merging small ones), so each table partition gets a few
    reasonably sized files instead of one file per task.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _overwrite_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace the partitions that ``rows`` has; it may be computed from the table itself."""
    (rows.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def put_in_place(spark: SparkSession, new: str, path: str) -> None:
    """Make the complete table at ``new`` the one at ``path``; if that fails, the old one is put back."""
    jvm = spark.sparkContext._jvm
    here, there, old = (jvm.org.apache.hadoop.fs.Path(p) for p in (new, path, f"{path.rstrip('/')}.before-{uuid.uuid4().hex[:8]}"))
    fs = there.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    moved = fs.exists(there)
    if moved and not fs.rename(there, old):
        raise OSError(f"{path} cannot be moved aside; the new rows are in {new}")
    placed = False
    try:
        placed = fs.rename(here, there)
    finally:
        if moved and not placed:
            fs.rename(old, there)
    if not placed:
        raise OSError(f"{new} cannot be moved to {path}, which is as it was")
    spark.catalog.refreshByPath(path)


def replace_table(spark: SparkSession, rows: DataFrame, path: str,
                  partition_by: Sequence[str] = ()) -> None:
    """Replace the whole table, even when ``rows`` is computed from it."""
    staging = _staging_path(path)
    write_table(rows, staging, partition_by)
    put_in_place(spark, staging, path)


def _touched(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    return df.select(*partition_by).distinct()


def _in_partitions(touched: DataFrame, partition_by: Sequence[str]) -> Column:
    """Whether a row lies in one of these partitions, never NULL.

    The partitions are listed in the condition, as there are never many of them. So a scan of the table skips
    all others, where a join could read and shuffle the whole table.
    """
    first, *others = partition_by
    found: dict[tuple, list] = {}
    for value, *rest in _touched(touched, partition_by).collect():
        found.setdefault(tuple(rest), []).append(value)
    inside = F.lit(False)
    for rest, values in found.items():
        here = F.coalesce(F.col(first).isin([v for v in values if v is not None]), F.lit(False))
        if None in values:
            here = here | F.col(first).isNull()
        for c, value in zip(others, rest, strict=True):
            here = here & F.col(c).eqNullSafe(F.lit(value))
        inside = inside | here
    return inside


def delete_insert(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
                  partition_by: Sequence[str]) -> None:
    """Replace the target rows whose key is in ``batch`` by the batch rows.

    Other rows stay, even in the same partition. Keys compare with plain
    equality, so a NULL key component never matches and such old rows stay.
    The partition columns must be functions of the key, so that a batch key
    can only sit in a partition that the batch touches.
    """
    target = spark.read.parquet(path)
    staging_batch = _staging_path(path) + "-batch"
    write_table(batch, staging_batch)
    batch = spark.read.parquet(staging_batch)
    survivors = target.where(_in_partitions(batch, partition_by)).join(
        batch.select(*keys), on=[target[k] == batch[k] for k in keys], how="left_anti")
    rows = survivors.unionByName(batch.select(*target.columns))
    _overwrite_partitions(rows, path, partition_by)
    remove_own_folder(spark, staging_batch)


def replace_from(spark: SparkSession, path: str, batch: DataFrame, col: str, mark,
                 partition_by: Sequence[str]) -> None:
    """Delete rows with ``col >= mark`` and append the distinct batch rows.

    A NULL mark deletes nothing. Only partitions holding deleted or new rows
    are rewritten; if one of them would end up empty (dynamic overwrite
    cannot empty a partition), the table is rewritten whole instead.
    """
    target = spark.read.parquet(path)
    staging_batch = _staging_path(path) + "-batch"
    write_table(batch.distinct(), staging_batch)
    batch = spark.read.parquet(staging_batch)
    drop: Column = F.lit(False) if mark is None else (F.col(col) >= F.lit(mark))
    touched_path = _staging_path(path) + "-touched"
    write_table(_touched(target.where(drop), partition_by).unionByName(
        _touched(batch, partition_by)).distinct(), touched_path)
    touched = spark.read.parquet(touched_path)
    inside = _in_partitions(touched, partition_by)
    kept = target.where(inside).where(~drop | F.col(col).isNull())
    rows = kept.unionByName(batch.select(*target.columns))
    staging = _staging_path(path)
    write_table(rows, staging, partition_by)
    staged = spark.read.parquet(staging)
    emptied = touched.join(_touched(staged, partition_by),
                           [touched[c].eqNullSafe(staged[c]) for c in partition_by], "left_anti")
    if emptied.limit(1).count():
        replace_table(spark, target.where(~inside).unionByName(staged.select(*target.columns)), path, partition_by)
    else:
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(path))
    for own in (staging, staging_batch, touched_path):
        remove_own_folder(spark, own)


def replace_values(spark: SparkSession, path: str, rows: DataFrame, col: str, values: Sequence,
                   partition_by: Sequence[str]) -> None:
    """Replace all target rows whose ``col`` is one of ``values`` by ``rows``, which have no other value there.

    Only partitions that hold such values are rewritten. ``rows`` may be computed from the target. If a
    partition would end up empty, the table is rewritten whole, as dynamic overwrite cannot empty one.
    """
    target = spark.read.parquet(path)
    replaced = F.coalesce(F.col(col).isin(list(values)), F.lit(False))
    staging_rows = _staging_path(path) + "-rows"
    write_table(rows.select(*target.columns), staging_rows)
    rows = spark.read.schema(target.schema).parquet(staging_rows)
    touched = _touched(target.where(replaced), partition_by).unionByName(_touched(rows, partition_by)).distinct()
    new = target.where(_in_partitions(touched, partition_by)).where(~replaced).unionByName(rows)
    emptied = touched.join(_touched(new, partition_by), [touched[c].eqNullSafe(new[c]) for c in partition_by], "left_anti")
    if emptied.isEmpty():
        _overwrite_partitions(new, path, partition_by)
    else:
        replace_table(spark, target.where(~replaced).unionByName(rows), path, partition_by)
    remove_own_folder(spark, staging_rows)


def append_distinct(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Remove duplicates within the batch, then append it by column name."""
    target_cols = spark.read.parquet(path).columns if path_exists(spark, path) else batch.columns
    batch.distinct().select(*target_cols).write.mode("append").parquet(path)


def high_water_mark(spark: SparkSession, path: str, col: str, default=None):
    """The target's own latest value of ``col`` (``default`` when the table is empty)."""
    value = spark.read.parquet(path).agg(F.max(col)).first()[0]
    return default if value is None else value


def since(df: DataFrame, col: str, mark, inclusive: bool = True) -> DataFrame:
    """Rows from the mark onward (``>=``, or ``>`` when not inclusive); no mark keeps all."""
    if mark is None:
        return df
    m = mark if isinstance(mark, Column) else F.lit(mark)
    return df.where(F.col(col) >= m if inclusive else F.col(col) > m)


#: Partition column of tables that are divided by a hash of their key; its name says into how many parts.
_PART = re.compile(r"key_part_of_(\d+)")


def _with_part(df: DataFrame, key: str, column: str) -> DataFrame:
    return df.withColumn(column, F.pmod(F.xxhash64(key), F.lit(int(_PART.fullmatch(column)[1]))).cast("int"))


def write_with_parts(df: DataFrame, path: str, key: str, parts: int = 64) -> None:
    """Create or replace a table divided into ``parts`` by a hash of its key, so that upserts rewrite few of them."""
    column = f"key_part_of_{parts}"
    write_table(_with_part(df, key, column), path, [column])


def upsert(spark: SparkSession, path: str, batch: DataFrame, key: str) -> None:
    """Update rows whose key is in ``batch`` and insert the rest; batch keys must be unique.

    Of a table made by ``write_with_parts`` only the parts that hold a key of the batch are rewritten; any other is rewritten whole.
    """
    target = spark.read.parquet(path)
    part = next((c for c in target.columns if _PART.fullmatch(c)), None)
    staging = _staging_path(path) + "-batch"
    write_table(_with_part(batch, key, part) if part else batch, staging)
    batch = spark.read.parquet(staging)
    if not batch.groupBy(key).count().where("count > 1").isEmpty():
        remove_own_folder(spark, staging)
        raise ValueError(f"upsert batch holds repeated values of {key}")
    old = target if part is None else target.where(F.col(part).isin([r[0] for r in batch.select(part).distinct().collect()]))
    rows = old.join(batch.select(key), on=key, how="left_anti").select(*target.columns).unionByName(batch.select(*target.columns))
    if part is None:
        replace_table(spark, rows, path)
    else:
        _overwrite_partitions(rows, path, [part])
    remove_own_folder(spark, staging)
