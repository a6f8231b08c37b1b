"""Hand-worked cases: tiny raw layers built row by row, checked against values worked out by hand."""

from __future__ import annotations

import datetime as dt
import gzip
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rawbuild import customer, date_dim_rows, jd, sale, source_week, write_raw
from shelfwise.operators import calendar as cal
from shelfwise.operators.customers import surrogate_key
from shelfwise.plans import customers, facts, stock

D = dt.date
MON, TUE, WED, FRI = D(2024, 3, 4), D(2024, 3, 5), D(2024, 3, 6), D(2024, 3, 8)
DATES = date_dim_rows(D(2021, 1, 1), D(2024, 12, 31))


def _rows(df, order):
    return [r.asDict() for r in df.orderBy(*order).collect()]


def case1(spark, folder, stock_rows=((FRI, 6),), extra_catalog=()):
    catalog = [sale(1, MON, 10, "2.00"), sale(2, WED, 7, "2.00"), *extra_catalog]
    web = [sale(3, MON, 4, "2.50")]
    inventory = [(jd(d), 1, q, 1) for d, q in stock_rows]
    return write_raw(spark, folder, catalog, web, inventory, DATES)


def test_case1_weeks_averages_and_flags(spark, scratch):
    raw = case1(spark, scratch)
    [f9] = _rows(facts.weekly_sales_inventory_fact(spark, raw), ["calendar_dt"])
    assert f9["calendar_dt"] == D(2024, 3, 10)
    assert f9["sum_weekly_quantity"] == 21 and f9["sum_weekly_sales_amt"] == Decimal("44.00")
    assert f9["avg_qty_per_day"] == Decimal("3.000000")
    assert f9["wks_supply"] == Decimal("0.285714") and f9["low_stock_flag_for_week"] is True
    [aw] = _rows(facts.weekly_sales_inventory_fact_as_written(spark, raw), ["calendar_dt"])
    assert aw["calendar_dt"] == D(2024, 3, 10) and aw["avg_qty_per_day"] == Decimal("1.500000")
    [f8] = _rows(facts.weekly_fact_by_key(spark, raw), ["sold_wk_sk"])
    assert f8["sold_wk_sk"] == jd(D(2024, 3, 3))
    assert f8["avg_qty_dy"] == Decimal("3.000000") and f8["wks_sply"] == Decimal("0.285714")
    assert f8["low_stock_flg_wk"] is False
    [f11] = _rows(stock.any_day_low_stock(spark, raw), ["week_end_dt"])
    assert f11["low_any_day"] is True and f11["max_daily_quantity"] == 14


def test_case2_two_counts_in_a_week(spark, scratch):
    raw = case1(spark, scratch, stock_rows=((FRI, 6), (TUE, 9)))
    [aw] = _rows(facts.weekly_fact_by_key_as_written(spark, raw), ["sold_wk_sk"])
    assert (aw["sum_qty_wk"], aw["inv_qty_wk"]) == (42, 15)
    [f8] = _rows(facts.weekly_fact_by_key(spark, raw), ["sold_wk_sk"])
    assert (f8["sum_qty_wk"], f8["inv_qty_wk"]) == (21, 15)
    [f9] = _rows(facts.weekly_sales_inventory_fact(spark, raw), ["calendar_dt"])
    assert (f9["sum_weekly_quantity"], f9["sum_weekly_inv_qty"]) == (21, 15)
    [f10] = _rows(stock.closing_inventory_weekly(spark, raw), ["week_end_dt"])
    assert (f10["closing_qty"], f10["closing_dt"], f10["counts"]) == (6, FRI, 2)


def test_closing_stock_of_a_day_counted_under_two_keys(spark, scratch):
    first, second = jd(FRI), jd(FRI) + 1_000_000
    dates = date_dim_rows(D(2024, 3, 1), D(2024, 3, 31), second_keys=(FRI,))
    counts = [(first, 1, 90, 1), (second, 1, 6, 1), (second, 1, 8, 1), (jd(TUE), 1, 99, 1)]
    raw = write_raw(spark, scratch, (), (), counts, dates)
    [week] = _rows(stock.closing_inventory_weekly(spark, raw), ["week_end_dt"])
    assert (week["closing_qty"], week["closing_dt"], week["counts"]) == (8, FRI, 4)


def test_case3_no_stock_counts_as_zero(spark, scratch):
    raw = case1(spark, scratch, stock_rows=())
    [f8] = _rows(facts.weekly_fact_by_key(spark, raw), ["sold_wk_sk"])
    assert (f8["inv_qty_wk"], f8["wks_sply"], f8["low_stock_flg_wk"]) == (0, Decimal("0E-6"), True)
    [f9] = _rows(facts.weekly_sales_inventory_fact(spark, raw), ["calendar_dt"])
    assert (f9["sum_weekly_inv_qty"], f9["wks_supply"], f9["low_stock_flag_for_week"]) == (0, Decimal("0E-6"), True)


def test_case4_stock_without_sales_has_no_row(spark, scratch):
    raw = write_raw(spark, scratch, (), (), [(jd(FRI), 1, 6, 1)], DATES)
    assert facts.weekly_fact_by_key(spark, raw).count() == 0
    assert facts.weekly_sales_inventory_fact(spark, raw).count() == 0


def test_case5_zero_week(spark, scratch):
    raw = write_raw(spark, scratch, [sale(1, MON, 5, "1.00"), sale(2, WED, -5, "1.00")], (), (), DATES)
    assert facts.weekly_fact_by_key(spark, raw).count() == 0
    [f9] = _rows(facts.weekly_sales_inventory_fact(spark, raw), ["calendar_dt"])
    assert f9["wks_supply"] is None and f9["low_stock_flag_for_week"] is False


def test_case5b_negative_week_is_low(spark, scratch):
    raw = write_raw(spark, scratch, [sale(1, MON, -3, "1.00")], (), [(jd(FRI), 1, 6, 1)], DATES)
    [f9] = _rows(facts.weekly_sales_inventory_fact(spark, raw), ["calendar_dt"])
    assert f9["low_stock_flag_for_week"] is True and f9["wks_supply"] == Decimal("-2.000000")


def test_case6_year_end_weeks(spark, scratch):
    raw = write_raw(spark, scratch, [sale(1, D(2021, 12, 28), 1, "1.00"), sale(2, D(2022, 12, 28), 1, "1.00")],
                    (), (), date_dim_rows(D(2021, 1, 1), D(2023, 1, 31)))
    ours = [r["calendar_dt"] for r in _rows(facts.weekly_sales_inventory_fact(spark, raw), ["calendar_dt"])]
    assert ours == [D(2022, 1, 2), D(2023, 1, 1)]
    aw = _rows(facts.weekly_sales_inventory_fact_as_written(spark, raw), ["calendar_dt"])
    assert [(r["calendar_dt"], r["year_number"], r["week_of_year"]) for r in aw] == [(D(2022, 1, 2), 2022, 52)]


def test_case7_two_keys_one_date(spark, scratch):
    dates = date_dim_rows(D(2024, 1, 1), D(2024, 12, 31), second_keys=(MON,))
    raw = write_raw(spark, scratch, [sale(1, MON, 1, "1.00"), sale(2, MON, 2, "1.00", key=jd(MON) + 1_000_000)],
                    (), (), dates)
    assert facts.daily_sales_by_key(spark, raw).count() == 2
    [f3] = _rows(facts.daily_sales_fact(spark, raw), ["calendar_dt"])
    assert f3["daily_quantity"] == 3 and f3["date_sk"] == 20240304


def test_case8_null_rules_differ_by_variant(spark, scratch):
    lines = [sale(1, MON, None, "1.00"), sale(2, MON, 1, None), sale(3, MON, 2, "1.00", warehouse=None),
             sale(4, MON, 3, "1.00", key="null")]
    raw = write_raw(spark, scratch, lines, (), (), DATES)
    [f2] = _rows(facts.daily_sales_by_key(spark, raw), ["sold_date_sk"])
    assert f2["warehouse_sk"] is None and f2["daily_qty"] == 2
    [f3] = _rows(facts.daily_sales_fact(spark, raw), ["calendar_dt"])
    assert f3["calendar_dt"] is None and f3["daily_quantity"] == 3 and f3["date_sk"] is None


def test_case9_late_sale_before_the_mark_is_missed(spark, scratch):
    early = dt.datetime(2024, 3, 7, 6)
    late = dt.datetime(2025, 1, 2, 6)
    lines = [sale(1, TUE, 1, "1.00", delivered=early), sale(2, WED, 1, "1.00", delivered=early),
             sale(3, TUE, 10, "1.00", delivered=late), sale(4, WED, 10, "1.00", delivered=late),
             sale(5, D(2024, 3, 7), 10, "1.00", delivered=late)]
    raw = write_raw(spark, scratch, lines, (), (), DATES)
    inc = {r["calendar_dt"]: r["daily_quantity"] for r in facts.daily_sales_fact_incremental(spark, raw).collect()}
    assert inc == {TUE: 1, WED: 11, D(2024, 3, 7): 10}
    by_key = {r["sold_date_sk"]: r["daily_qty"] for r in facts.daily_sales_by_key_incremental(spark, raw).collect()}
    assert by_key == {jd(TUE): 1, jd(WED): 11, jd(D(2024, 3, 7)): 10}


E1, E2, E3 = (dt.datetime(2024, m, 1, 6) for m in (1, 2, 3))


def _history(job, spark, raw):
    return sorted((r["c_customer_sk"], r["c_email_address"], r["start_date"], r["end_date"])
                  for r in job(spark, raw).collect())


def test_case10_null_login_loaded_twice(spark, scratch):
    # Customer rows are made up for the test.
    raw = write_raw(spark, scratch, customers=[customer(1, E1, login=None), customer(1, E2, login=None)],
                    date_dim=DATES)
    assert len(_history(customers.customer_history_all_columns_as_written, spark, raw)) == 2
    assert [h[3] for h in _history(customers.customer_history_all_columns_as_written, spark, raw)] == [None, None]
    assert len(_history(customers.customer_history_all_columns, spark, raw)) == 1
    assert len(_history(customers.customer_snapshot, spark, raw)) == 1


def test_case11_email_a_b_a(spark, scratch):
    rows = [customer(1, E1, email="a@x.org"), customer(1, E2, email="b@x.org"), customer(1, E3, email="a@x.org")]
    raw = write_raw(spark, scratch, customers=rows, date_dim=DATES)
    aw = _history(customers.customer_history_all_columns_as_written, spark, raw)
    assert len(aw) == 2 and all(h[3] is not None for h in aw)
    ours = sorted(_history(customers.customer_history_all_columns, spark, raw), key=lambda h: h[2])
    assert [h[1] for h in ours] == ["a@x.org", "b@x.org", "a@x.org"]
    assert [h[3] is None for h in ours] == [False, False, True]
    snap = _history(customers.customer_snapshot, spark, raw)
    assert [h[1] for h in sorted(snap, key=lambda h: h[2])] == ["a@x.org", "b@x.org", "a@x.org"]
    assert sorted(snap, key=lambda h: h[2])[-1][3] is None


def test_case12_household_lookup_key(spark, scratch):
    lookups = {
        "customer_demographics": [(1, "F", "S", "college", 500, "good", 0, 0, 0)],
        "household_demographics": [(1, 1, "hh-one", 0, 0), (2, 1, "hh-two", 0, 0)],
        "income_band": [(1, 0, 10000)],
    }
    raw = write_raw(spark, scratch, customers=[customer(1, E1, cdemo=1, hdemo=2)], date_dim=DATES,
                    lookups=lookups)
    assert customers.customer_profile(spark, raw).first()["buy_potential"] == "hh-two"
    assert customers.customer_profile_as_written(spark, raw).first()["buy_potential"] == "hh-one"
    assert customers.customer_wide_refresh(spark, raw).first()["hd_buy_potential"] == "hh-two"


def test_case13_missing_customer_stays_open(spark, scratch):
    raw = write_raw(spark, scratch, customers=[customer(1, E1), customer(2, E1), customer(2, E2)],
                    date_dim=DATES)
    for job in (customers.customer_snapshot, customers.customer_history_all_columns):
        h = {r[0]: r for r in _history(job, spark, raw)}
        assert h[1][3] is None


def test_case15_surrogate_key(spark):
    df = spark.range(1).select(surrogate_key(F.lit(1), F.lit("2024-01-01"), F.lit(1)).alias("k"))
    assert df.first()["k"] == "8542a5fc8c7cffb2a3f3a09cbd11c330"


def test_case16_calendar_day(spark):
    c = cal.calendar(spark).where(F.col("calendar_dt") == F.lit(D(2021, 1, 3))).first().asDict()
    assert c["date_sk"] == 20210103 and c["year_number"] == 2021 and c["week_of_year"] == 53
    assert c["day_of_week_number"] == 0 and c["day_name"] == "Sunday" and c["is_weekend"] is True
    assert (c["year_month_number"], c["year_week_number"], c["quarter_label"]) == ("2021-01", "202053", "Q1 2021")
    assert c["month_name"] == "January" and c["month_end_date"] == D(2021, 1, 31)


def test_case17_days_in_february(spark):
    c = cal.calendar(spark, "1900-02-01", "2024-02-01").where(
        (F.col("month_number") == 2) & (F.col("day_of_month") == 1)
        & F.col("year_number").isin(1900, 2000, 2023, 2024))
    assert {r["year_number"]: r["days_in_month"] for r in c.collect()} == {1900: 28, 2000: 29, 2023: 28, 2024: 29}
    assert cal.calendar(spark).count() == 14975


def test_week_anchor_conventions(spark):
    dd = spark.createDataFrame(date_dim_rows(D(2024, 3, 1), D(2024, 3, 16), second_keys=(D(2024, 3, 3),)),
                               "d_date_sk bigint, cal_dt date, yr_num int, wk_num int, day_of_wk_num int")
    opening = {(r["yr_num"], r["wk_num"]): (r["sold_wk_sk"], r["sunday_keys"])
               for r in cal.week_anchors(dd, "opening").collect()}
    assert opening[source_week(D(2024, 3, 3))[:2]] == (jd(D(2024, 3, 3)), 2)
    closing = {(r["year_number"], r["week_of_year"]): r["anchor_dt"]
               for r in cal.week_anchors(cal.calendar(spark, "2021-01-01", "2022-12-31"), "closing").collect()}
    assert closing[(2022, 52)] == D(2022, 1, 2) and (2021, 52) not in closing
    with pytest.raises(ValueError):
        cal.week_anchors(dd, "middle")
