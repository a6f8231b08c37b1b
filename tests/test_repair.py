"""Repairing the facts makes them equal to their full builds, once and for all."""

from __future__ import annotations

import pytest

import oracle
from shelfwise.operators import sales as S
from shelfwise.operators import weekly as W
from shelfwise.plans import facts, repair
from shelfwise.plans.context import Run
from shelfwise.sources import tables as T


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_repaired_facts_equal_full_builds(spark, data_root, scratch, scale):
    folder = f"{data_root}/{scale}"
    run = Run(spark, folder, "repair", out_dir=scratch)
    daily, weekly = f"{scratch}/daily", f"{scratch}/weekly"
    facts.daily_in_two_loads(run, daily)
    before = [tuple(r) for r in facts.weekly_in_two_loads(run, weekly).select(
        "warehouse_sk", "item_sk", "calendar_dt", "sum_weekly_quantity", "sum_weekly_sales_amt").collect()]
    changed = repair.repair_facts(run, daily, weekly).collect()
    full_weekly = [tuple(r) for r in facts.weekly_sales_inventory_fact(spark, folder).collect()]
    got = [tuple(r) for r in spark.read.parquet(weekly).select(*W.WEEKLY_COLUMNS).collect()]
    assert not oracle.diff(got, full_weekly)
    dated = "calendar_dt is not null"
    assert not oracle.diff([tuple(r) for r in spark.read.parquet(daily).where(dated).select(*S.DAILY_COLUMNS).collect()],
                           [tuple(r) for r in facts.daily_sales_fact(spark, folder).where(dated).select(*S.DAILY_COLUMNS).collect()])
    # the report is the difference of the weekly fact before and after
    sums = {}
    for place, rows in enumerate((before, [(r[0], r[1], r[3], r[6], r[7]) for r in full_weekly])):
        for *key, quantity, amount in rows:
            now = sums.setdefault(tuple(key), [None, None])
            now[place] = tuple(a + b for a, b in zip(now[place] or (0, 0), (quantity, amount), strict=True))
    want = {k: v for k, v in sums.items() if v[0] != v[1]}
    assert changed and {(r[0], r[1], r[2]): [None if q is None else (q, a) for q, a in ((r[3], r[5]), (r[4], r[6]))] for r in changed} == want
    files = set(spark.read.parquet(weekly).inputFiles())
    assert repair.repair_facts(run, daily, weekly).count() == 0
    assert set(spark.read.parquet(weekly).inputFiles()) == files


def test_replacing_values_rewrites_only_their_partitions(spark, scratch):
    path, schema = f"{scratch}/t", "d int, v int, part string"
    T.write_table(spark.createDataFrame([(1, 1, "a"), (2, 2, "a"), (3, 3, "b"), (None, 4, "c")], schema), path, ["part"])
    files = {f for f in spark.read.parquet(path).inputFiles() if "part=b" in f or "part=c" in f}

    def rows():
        return sorted((tuple(r) for r in spark.read.parquet(path).select("d", "v", "part").collect()), key=repr)
    T.replace_values(spark, path, spark.createDataFrame([(2, 20, "a"), (5, 50, "e")], schema), "d", [2, 5], ["part"])
    assert rows() == sorted([(1, 1, "a"), (2, 20, "a"), (3, 3, "b"), (5, 50, "e"), (None, 4, "c")], key=repr)
    assert files <= set(spark.read.parquet(path).inputFiles())
    T.replace_values(spark, path, spark.createDataFrame([], schema), "d", [3], ["part"])
    assert rows() == sorted([(1, 1, "a"), (2, 20, "a"), (5, 50, "e"), (None, 4, "c")], key=repr)
