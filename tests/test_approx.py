"""Sketch-based profiles stay within their stated error bounds of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfwise.operators.staging import all_sales
from shelfwise.plans import profiles, stock
from shelfwise.plans.context import Run


def _lines(spark, folder):
    return all_sales(Run(spark, folder, "t").raw, required=(), tagged=True)


def test_distinct_customers_per_item(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = (_lines(spark, folder).where(F.col("item_sk").isNotNull() & F.col("bill_customer_sk").isNotNull())
             .groupBy("item_sk").agg(F.count_distinct("bill_customer_sk").alias("n")))
    est = profiles.approx_distinct_customers_by_item(spark, folder)
    j = exact.join(est, "item_sk", "full_outer").collect()
    for r in j:
        assert r["n"] is not None and r["approx_customers"] is not None
        if r["n"] < 100:
            assert r["approx_customers"] == r["n"]
        assert abs(r["approx_customers"] - r["n"]) <= 0.05 * r["n"]


def test_distinct_counts_within_two_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = {(r[0], r[1]): r[2] for r in profiles.distinct_counts(spark, folder).collect()}
    for r in profiles.approx_distinct_counts(spark, folder).collect():
        assert abs(r["approx_distinct"] - exact[(r[0], r[1])]) <= 0.02 * exact[(r[0], r[1])]


def test_heavy_hitters(spark, data_root):
    folder = f"{data_root}/sf0.01"
    lines = _lines(spark, folder).where(F.col("item_sk").isNotNull())
    total = lines.count()
    shares = {r[0]: r[1] / total for r in lines.groupBy("item_sk").count().collect()}
    got = {r["item_sk"]: r["approx_share"] for r in profiles.approx_heavy_hitter_items(spark, folder).collect()}
    assert {i for i, s in shares.items() if s >= 0.01} <= set(got)
    assert all(shares[i] >= 0.009 and abs(got[i] - shares[i]) <= 0.001 for i in got)


def test_weekly_quantiles_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    weeks = {}
    for r in stock.item_weekly_metrics(spark, folder).where(F.col("item_sk").isNotNull()).collect():
        weeks.setdefault(r["week_end_dt"], []).append(r["sum_qty_wk"])
    for r in profiles.approx_weekly_quantity_quantiles(spark, folder).collect():
        vals = sorted(weeks[r["week_end_dt"]])
        n = len(vals)
        assert r["items"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            nearest = vals[max(0, -(-int(q * n * 1000) // 1000) - 1)]
            assert any(abs(k / n - q) <= 0.01 for k in ranks) or v == nearest
