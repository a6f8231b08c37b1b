"""Each kind of check is seen to pass and to fail."""

from __future__ import annotations

from shelfwise.operators import checks as Q


def test_each_check_passes_and_fails(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (2, 30), (None, 40), (9, 50)], "k bigint, v bigint")
    parent = spark.createDataFrame([(1,), (2,)], "k bigint")
    tables = {"child": child, "parent": parent}
    checks = [
        Q.Check("not_null", "child", ("k",)),            # fails: one NULL
        Q.Check("not_null", "parent", ("k",)),           # passes
        Q.Check("unique", "child", ("k",)),              # fails: 2 twice (NULL ignored)
        Q.Check("unique", "parent", ("k",)),             # passes
        Q.Check("unique_key", "child", ("k", "v")),      # passes
        Q.Check("relationship", "child", ("k",), "parent", "k"),                      # fails: 9
        Q.Check("relationship", "child", ("k",), "parent", "k", ignore_nulls=False),  # fails: 9 and NULL
        Q.Check("relationship", "parent", ("k",), "child", "k"),                      # passes
    ]
    got = [(r["check"], r["table_name"], r["failures"], r["passed"])
           for r in Q.failure_counts(tables, checks).collect()]
    assert sorted(got) == sorted([
        ("not_null", "child", 1, False), ("not_null", "parent", 0, True),
        ("unique", "child", 2, False), ("unique", "parent", 0, True),
        ("unique_key", "child", 0, True),
        ("relationship", "child", 1, False), ("relationship", "child", 2, False),
        ("relationship", "parent", 0, True),
    ])
