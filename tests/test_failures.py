"""What stays when a write fails or an extract comes late. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from rawbuild import CUSTOMER_SCHEMA, customer

from shelfwise.operators import stock
from shelfwise.plans.customers import LateExtractError, apply_extracts
from shelfwise.sources import tables


@pytest.fixture
def table(spark, scratch):
    path = f"{scratch}/t"
    spark.range(4).withColumn("v", F.lit("old")).write.parquet(path)
    return path


def broken(spark):
    """Rows of which the last cannot be computed."""
    return spark.range(0, 2000, 1, 4).withColumn("v", F.when(F.col("id") < 1999, "new").otherwise(F.raise_error(F.lit("broken")).cast("string")))


def rows(spark, path):
    return sorted(map(tuple, spark.read.parquet(path).collect()))


def test_replacement_that_cannot_move_restores_the_table(spark, table):
    before = rows(spark, table)
    with pytest.raises(Exception):
        tables.put_in_place(spark, f"{table}-missing", table)
    assert rows(spark, table) == before


def test_late_extract_is_an_error_and_a_replay_is_not(spark, scratch):
    early, late = dt.datetime(2025, 2, 1, 6), dt.datetime(2025, 3, 1, 6)
    frame = lambda *c: spark.createDataFrame(list(c), CUSTOMER_SCHEMA)
    path = f"{scratch}/history"
    apply_extracts(spark, path, frame(customer(1, early)), batch="0")
    apply_extracts(spark, path, frame(customer(1, late, email="b@example.com")), batch="1")
    steps = apply_extracts(spark, path, frame(customer(1, early)), batch="0").steps
    assert steps == 2
    with pytest.raises(LateExtractError):
        apply_extracts(spark, path, frame(customer(2, early)), batch="2")
    assert apply_extracts(spark, path, frame(customer(1, early), customer(1, late))).steps == 2


def test_cover_is_unknown_after_net_returns(spark):
    day = dt.date(2025, 1, 8)
    lines = spark.createDataFrame([(1, day, -3), (2, day, 7)], "warehouse_sk long, calendar_dt date, quantity int")
    closing = spark.createDataFrame([(1, dt.date(2025, 1, 12), 6), (2, dt.date(2025, 1, 12), 6)], "warehouse_sk long, week_end_dt date, closing_qty long")
    cover = {r["warehouse_sk"]: r["days_of_cover"] for r in stock.warehouse_cover(lines, closing).collect()}
    assert cover[1] is None and float(cover[2]) == 6
