"""Table changes: delete-insert, replace-from, upsert, append-distinct and high-water marks."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from shelfwise.sources import tables as T

SCHEMA = "k bigint, d string, v bigint, part string"


def _sorted(rows):
    return sorted(rows, key=repr)


def _rows(spark, path):
    return _sorted(tuple(r) for r in spark.read.parquet(path).select("k", "d", "v", "part").collect())


def test_delete_insert_keeps_other_rows_and_null_keys(spark, scratch):
    path = f"{scratch}/t"
    old = [(1, "a", 1, "p1"), (2, "a", 2, "p1"), (None, "a", 3, "p1"), (3, "b", 4, "p2")]
    T.write_table(spark.createDataFrame(old, SCHEMA), path, ["part"])
    batch = spark.createDataFrame([(1, "a", 10, "p1"), (None, "a", 30, "p1"), (4, "c", 5, "p3")], SCHEMA)
    T.delete_insert(spark, path, batch, ["k", "d"], ["part"])
    assert _rows(spark, path) == _sorted([(1, "a", 10, "p1"), (2, "a", 2, "p1"), (None, "a", 3, "p1"),
                                         (None, "a", 30, "p1"), (3, "b", 4, "p2"), (4, "c", 5, "p3")])


def test_delete_insert_reads_only_the_partitions_it_changes(spark, scratch):
    path = f"{scratch}/t"
    T.write_table(spark.createDataFrame([(1, "a", 1, "p1"), (2, "b", 2, "p2")], SCHEMA), path, ["part"])
    # damage made up for the test: whoever reads this partition fails
    for file in glob.glob(f"{path}/part=p2/*.parquet"):
        with open(file, "wb") as f:
            f.write(b"no table")
    T.delete_insert(spark, path, spark.createDataFrame([(1, "a", 10, "p1"), (3, "c", 3, None)], SCHEMA), ["k", "d"], ["part"])
    rows = spark.read.schema(SCHEMA).parquet(path).where("part is null or part <> 'p2'").collect()
    assert _sorted(tuple(r) for r in rows) == _sorted([(1, "a", 10, "p1"), (3, "c", 3, None)])


def test_replace_values_in_partitions_of_two_columns_and_null(spark, scratch):
    path = f"{scratch}/t"
    old = [(1, "x", 1, "p1"), (2, "x", 2, "p1"), (1, "x", 3, None), (4, "y", 4, None), (5, "y", 5, "p1")]
    T.write_table(spark.createDataFrame(old, SCHEMA), path, ["part", "d"])
    T.replace_values(spark, path, spark.createDataFrame([(1, "x", 10, "p1"), (1, "x", 30, None), (1, "z", 6, "p2")], SCHEMA), "k", [1], ["part", "d"])
    assert _rows(spark, path) == _sorted([(1, "x", 10, "p1"), (2, "x", 2, "p1"), (1, "x", 30, None), (4, "y", 4, None), (5, "y", 5, "p1"), (1, "z", 6, "p2")])


def test_replace_from_deletes_from_mark_and_appends_distinct(spark, scratch):
    path = f"{scratch}/t"
    old = [(1, "a", 1, "p1"), (5, "a", 2, "p1"), (5, "b", 3, "p2"), (7, "c", 4, "p2")]
    T.write_table(spark.createDataFrame(old, SCHEMA), path, ["part"])
    batch = spark.createDataFrame([(5, "a", 9, "p1"), (5, "a", 9, "p1"), (8, "d", 1, "p3")], SCHEMA)
    T.replace_from(spark, path, batch, "k", 5, ["part"])
    assert _rows(spark, path) == _sorted([(1, "a", 1, "p1"), (5, "a", 9, "p1"), (8, "d", 1, "p3")])


def test_upsert_replaces_by_key_and_rejects_repeated_keys(spark, scratch):
    path = f"{scratch}/t"
    T.write_table(spark.createDataFrame([(1, "a", 1, "x"), (2, "b", 2, "x")], SCHEMA), path)
    T.upsert(spark, path, spark.createDataFrame([(2, "B", 20, "x"), (3, "c", 3, "x")], SCHEMA), "k")
    assert _rows(spark, path) == [(1, "a", 1, "x"), (2, "B", 20, "x"), (3, "c", 3, "x")]
    with pytest.raises(ValueError):
        T.upsert(spark, path, spark.createDataFrame([(4, "d", 4, "x"), (4, "e", 5, "x")], SCHEMA), "k")
    assert len(_rows(spark, path)) == 3


def test_append_distinct_and_marks(spark, scratch):
    path = f"{scratch}/t"
    T.write_table(spark.createDataFrame([(1, "a", 1, "x")], SCHEMA), path)
    T.append_distinct(spark, path, spark.createDataFrame([(2, "b", 2, "x"), (2, "b", 2, "x")], SCHEMA))
    assert _rows(spark, path) == [(1, "a", 1, "x"), (2, "b", 2, "x")]
    assert T.high_water_mark(spark, path, "k", 0) == 2
    empty = f"{scratch}/empty"
    T.write_table(spark.createDataFrame([], SCHEMA), empty)
    assert T.high_water_mark(spark, empty, "k", 0) == 0
    df = spark.read.parquet(path)
    assert T.since(df, "k", 2).count() == 1 and T.since(df, "k", 2, inclusive=False).count() == 0
    assert T.since(df, "k", None).count() == 2


def test_replace_table_from_itself(spark, scratch):
    path = f"{scratch}/t"
    T.write_table(spark.createDataFrame([(1, "a", 1, "x")], SCHEMA), path)
    T.replace_table(spark, spark.read.parquet(path).withColumn("v", F.col("v") + 1), path)
    assert _rows(spark, path) == [(1, "a", 2, "x")]


def test_upsert_rewrites_only_the_parts_it_touches(spark, scratch):
    path = f"{scratch}/t"
    T.write_with_parts(spark.createDataFrame([(i, "a", i, "x") for i in range(200)], SCHEMA), path, "k", parts=16)
    before = set(spark.read.parquet(path).inputFiles())
    T.upsert(spark, path, spark.createDataFrame([(7, "b", 70, "y"), (1000, "c", 1, "z")], SCHEMA), "k")
    after = set(spark.read.parquet(path).inputFiles())
    assert len(before) == 16 and len(before - after) in (1, 2) and len(after - before) in (1, 2)
    assert _rows(spark, path) == _sorted([(i, "a", i, "x") for i in range(200) if i != 7] + [(7, "b", 70, "y"), (1000, "c", 1, "z")])
