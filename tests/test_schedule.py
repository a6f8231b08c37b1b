"""A scheduled refresh that stops goes on where it stopped and ends with the tables of the single jobs."""

from __future__ import annotations

import pytest

import oracle
from shelfwise.operators import customers as C
from shelfwise.operators import sales as S
from shelfwise.operators import weekly as W
from shelfwise.plans import customers, facts, schedule
from shelfwise.plans.context import Run


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_refresh_stopped_between_two_steps(spark, data_root, scratch, monkeypatch):
    folder = f"{data_root}/sf0.001"
    schedule.earlier_state(Run(spark, folder, "refresh", out_dir=scratch))
    with monkeypatch.context() as broken:
        broken.setattr(facts, "load_weekly_by_key", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            schedule.refresh_on_schedule(spark, folder, scratch, "monday")
    journal = schedule.Journal(spark, f"{scratch}/journal")
    assert journal.finished("monday", schedule.DAILY) and not journal.finished("monday", schedule.WEEKLY)
    with monkeypatch.context() as watched:
        watched.setattr(facts, "load_daily_by_key", lambda *_: 1 / 0)  # finished steps don't run again
        checks = {r["check_name"]: r for r in schedule.refresh_on_schedule(spark, folder, scratch, "monday").collect()}
    for table, job, columns in ((schedule.WIDE, customers.customer_wide_refresh, C.WIDE_COLUMNS),
                                (schedule.DAILY, facts.daily_sales_by_key_incremental, S.DAILY_BY_KEY_COLUMNS),
                                (schedule.WEEKLY, facts.weekly_fact_by_key_incremental, W.WEEKLY_BY_KEY_COLUMNS)):
        got = rows(spark.read.parquet(f"{scratch}/{table}").select(*columns))
        assert not oracle.diff(got, rows(job(spark, folder).select(*columns))), table
    weekly = rows(spark.read.parquet(f"{scratch}/{schedule.WEEKLY}").select("warehouse_sk", "item_sk", "sold_wk_sk"))
    items = {r[0] for r in rows(spark.read.parquet(f"{folder}/item_dim.parquet").select("i_item_sk"))}
    assert checks["weekly_item_exists"]["failures"] == sum(r[1] not in items for r in weekly)
    assert checks["weekly_key_unique"]["failures"] == len({r for r in weekly if weekly.count(r) > 1})
    assert checks["weekly_key_unique"]["rows_checked"] == len(weekly) and checks["customer_key_not_null"]["passed"]
    _, want = oracle.duckdb_rows("""select count(*), count(*) filter (c_current_cdemo_sk not in (select cd_demo_sk from customer_demographics))
        from customer_extract where _extracted_at = (select max(_extracted_at) from customer_extract)""", folder)
    found = checks["customer_demographics_exists"]
    assert (found["rows_checked"], found["failures"]) == want[0] and found["passed"] == (want[0][1] == 0)
