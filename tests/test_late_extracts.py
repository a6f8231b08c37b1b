"""A history repaired for a missed extract equals one that had every extract in time."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import customers as C
from shelfwise.plans.customers import History, apply_extracts, customer_snapshot, extract_times
from shelfwise.plans.late_extracts import customer_history_repair, repair_history
from shelfwise.sources.raw import read_raw


def by_customer(history) -> dict:
    out = defaultdict(list)
    for r in history.collect():
        out[r[C.KEY]].append(tuple(r))
    return {k: sorted(v, key=repr) for k, v in out.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_missed_extract_is_taken_in(spark, data_root, scratch, scale):
    extracts = read_raw(spark, f"{data_root}/{scale}", "customer_extract")
    late, path = extract_times(extracts)[2], f"{scratch}/history"
    schema = apply_extracts(spark, path, extracts.where(F.col("_extracted_at") != F.lit(late))).schema
    old = by_customer(History.open(spark, path, schema).as_of())
    got = {r[0]: tuple(r)[1:] for r in repair_history(spark, path, extracts, f"{scratch}/changes").collect()}
    new = by_customer(History.open(spark, path, schema).as_of())
    assert new == by_customer(customer_snapshot(spark, f"{data_root}/{scale}"))

    def current(versions):
        return [v for v in versions if v[-1] is None]
    want = {k: (len(old.get(k, [])), len(v), current(old.get(k, [])) != current(v)) for k, v in new.items() if old.get(k) != v}
    assert got == want and want
    assert repair_history(spark, path, extracts, f"{scratch}/again").isEmpty()
    assert apply_extracts(spark, path, extracts).steps == 1
    assert {r[0]: tuple(r)[1:] for r in customer_history_repair(spark, f"{data_root}/{scale}").collect()} == want


def test_nothing_to_repair_without_extracts(spark, data_root, scratch):
    none = read_raw(spark, f"{data_root}/sf0.001", "customer_extract").limit(0)
    assert repair_history(spark, f"{scratch}/history", none, f"{scratch}/changes").isEmpty()
