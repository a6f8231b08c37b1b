"""Demand forecasts: accuracy against repeating the last week, and no look into the future."""

from __future__ import annotations

import datetime as dt

import numpy as np

from shelfwise.operators.forecast import forecast, season, weekly_forecast
from shelfwise.plans.stock import weekly_demand_forecast


def test_forecast_beats_the_last_week(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = weekly_demand_forecast(spark, folder).toPandas()
    before = weekly_demand_forecast(spark, folder, dt.date(2025, 5, 18), 1).toPandas().set_index("item_sk")["actual_qty"]
    assert len(got) >= 500 and np.isfinite(got.forecast_qty).all() and not got.duplicated(["item_sk", "week_end_dt"]).any()
    last = got.item_sk.map(before).fillna(0)
    assert ((got.forecast_qty - got.actual_qty) ** 2).sum() <= 0.75 * ((last - got.actual_qty) ** 2).sum()


def test_later_sales_change_no_forecast(spark):
    sunday = dt.date(2025, 5, 25)
    weeks = [(i, sunday - dt.timedelta(7 * k), 5 * i + k % 3) for i in (1, 2) for k in range(150)] + [(3, sunday, None), (None, sunday, 7)]
    schema = "item_sk long, week_end_dt date, sum_qty_wk long"

    def made(more):
        return {(r[0], r[1]): r[2] for r in weekly_forecast(spark.createDataFrame(weeks + more, schema), sunday).collect()}
    plain = made([])
    assert plain == made([(1, sunday + dt.timedelta(7), 10_000), (9, sunday + dt.timedelta(7), 3)])
    assert {i for i, _ in plain} == {1, 2, 3} and len(plain) == 12
    assert weekly_forecast(spark.createDataFrame([], schema), sunday).count() == 0


def test_shared_season_is_found():
    weeks = np.arange(208)
    of_year = weeks % 52 + 1
    shape = 1 + 0.5 * np.sin(2 * np.pi * weeks / 52)
    factors = season(1000 * shape, of_year)
    assert np.abs(factors[of_year] - shape).max() < 0.15
    ahead = forecast(np.array([20 * shape[:204], 3 * shape[:204]]), factors[of_year[:204]], factors[of_year[204:]])
    assert np.allclose(ahead, np.outer([20, 3], shape[204:]), rtol=0.15)
