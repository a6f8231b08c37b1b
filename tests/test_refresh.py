"""Two refreshes in a row: the second loads nothing new, and the tables equal full builds."""

from __future__ import annotations

import oracle
from shelfwise.operators import customers as C
from shelfwise.plans import customers, facts, refresh
from shelfwise.plans.context import Run


def test_two_refreshes_equal_full_builds(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    root = f"{scratch}/warehouse"
    first = {(r[0], r[1], r[2]): r[3] for r in refresh.refresh(spark, folder, root).collect()}
    second = {(r[0], r[1], r[2]): r[3] for r in refresh.refresh(spark, folder, root).collect()}
    assert first == second and len(first) == len(refresh.declared_checks())
    hist = customers.History.open(spark, f"{root}/customer_history",
                                  C.empty_history(spark.read.parquet(f"{folder}/customer_extract.parquet")).schema)
    assert hist.steps == spark.read.parquet(f"{folder}/customer_extract.parquet").select("_extracted_at").distinct().count()
    got = [tuple(r) for r in hist.as_of().collect()]
    assert not oracle.diff(got, [tuple(r) for r in customers.customer_snapshot(spark, folder).collect()])
    daily = spark.read.parquet(f"{root}/daily_sales_fact").select(*facts.S.DAILY_COLUMNS)
    full = facts.daily_fact_rows(Run(spark, folder, "t"))
    assert not oracle.diff([tuple(r) for r in daily.collect()], [tuple(r) for r in full.collect()])
    weekly = spark.read.parquet(f"{root}/weekly_sales_inventory_fact").select(*facts.W.WEEKLY_COLUMNS)
    assert not oracle.diff([tuple(r) for r in weekly.collect()],
                           [tuple(r) for r in facts.weekly_fact_rows(Run(spark, folder, "t")).collect()])
