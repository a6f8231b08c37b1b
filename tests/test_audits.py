"""The closed-form replay audits agree with a load-by-load replay."""

from __future__ import annotations

import datetime as dt

import oracle
import replay
from shelfwise.plans import audits


def test_incremental_audit_matches_day_by_day_replay(spark, data_root):
    folder = f"{data_root}/sf0.001"
    con = replay.replay_daily_load(folder, audits.REPLAY_FIRST_LOAD, audits.REPLAY_LAST_LOAD)
    expected = replay.audit_rows(con)
    got = [tuple(r) for r in audits.incremental_vs_full_audit(spark, folder).collect()]
    assert expected and not oracle.diff(got, expected)


def test_incremental_audit_on_a_short_window(spark, data_root):
    folder = f"{data_root}/odd"
    first, last = dt.date(2023, 1, 1), dt.date(2023, 3, 1)
    con = replay.replay_daily_load(folder, first, last)
    expected = replay.audit_rows(con)
    got = [tuple(r) for r in audits.incremental_vs_full_audit(spark, folder, first, last).collect()]
    assert not oracle.diff(got, expected)


def test_late_sales_match_brute_force(spark, data_root):
    for scale in ("sf0.001", "odd"):
        folder = f"{data_root}/{scale}"
        got = [tuple(r) for r in audits.late_sales_missed(spark, folder).collect()]
        assert not oracle.diff(got, replay.missed_lines(folder))
