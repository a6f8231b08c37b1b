"""Weekly demand forecasts for all items at once.

Demand is a level of the item's own times a season that all items share. The season is a week's share of its
year in all sales, smoothed over neighbouring weeks and averaged over the years. Each item's level follows its past weeks with exponential
smoothing; how fast it follows is chosen for each item by how well that would have forecast its own last year.
One row holds an item's whole series, which is as long as the calendar, and tasks fit thousands of items together.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of each new week in the level. The smaller, the longer the memory.
SPEEDS = (0.01, 0.03, 0.06, 0.1, 0.2, 0.4)
#: Weeks on which the speeds are tried.
TRIED = 52


def season(totals: np.ndarray, week: np.ndarray) -> np.ndarray:
    """Factor by week of the year (0 to 53), about 1 on average, from total sales by week in order.

    Without two whole years there is no season: all factors are 1.
    """
    out = np.ones(54)
    if len(totals) < 104 or not totals.sum() > 0:
        return out
    padded = np.pad(totals.astype(np.float64), 26, mode="reflect")
    level = np.convolve(padded, np.r_[0.5, np.ones(51), 0.5] / 52, "valid")[:len(totals)]
    ratio = np.where(level > 0, totals / np.maximum(level, 1e-9), 1.0)
    for w in range(1, 54):
        near = np.abs((week - w + 26) % 52 - 26) <= 1
        if near.any():
            out[w] = ratio[near].mean()
    return np.clip(out, 0.2, 5.0)


def forecast(series: np.ndarray, factors: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    """Forecasts [item, week ahead] from series [item, week] (NaN before an item's first sale), the factors of these weeks and of those ahead."""
    plain = series / factors
    known = ~np.isnan(plain)
    first = np.where(known & (np.cumsum(known, axis=1) <= 8), plain, 0).sum(1) / np.maximum(np.minimum(known.sum(1), 8), 1)
    horizon, weeks = len(ahead), series.shape[1]
    levels, errors = np.repeat(first[:, None], len(SPEEDS), axis=1), np.zeros((len(series), len(SPEEDS)))
    speeds = np.array(SPEEDS)
    for t in range(weeks):
        if weeks - t <= TRIED:  # how this level would have done in the weeks after it
            for h in range(min(horizon, weeks - t)):
                miss = levels * factors[t + h] - series[:, t + h, None]
                errors += np.where(known[:, t, None], miss * miss, 0)
        levels = np.where(known[:, t, None], levels + speeds * (np.nan_to_num(plain[:, t, None]) - levels), levels)
    best = errors.argmin(1)
    return np.maximum(levels[np.arange(len(series)), best], 0)[:, None] * ahead


def weekly_forecast(item_weeks: DataFrame, last_week: _dt.date, horizon: int = 4) -> DataFrame:
    """Quantity of each of the ``horizon`` weeks after ``last_week`` for every item sold by then: item_sk, week_end_dt, forecast_qty.

    ``item_weeks``: item_sk, week_end_dt (a Sunday), sum_qty_wk, at most one row per item and week. A week without a
    row counts as 0, weeks after ``last_week`` and rows without an item count for nothing. Forecasts are finite and at least 0.
    """
    past = item_weeks.where((F.col("week_end_dt") <= F.lit(last_week)) & F.col("item_sk").isNotNull())
    totals = {r[0]: int(r[1] or 0) for r in past.groupBy("week_end_dt").agg(F.sum("sum_qty_wk")).collect()}
    first = min(totals, default=last_week)
    dates = [first + _dt.timedelta(7 * k) for k in range((last_week - first).days // 7 + 1 + horizon)]
    of_year = np.array([d.isocalendar().week for d in dates])
    n = len(dates) - horizon
    by_week = season(np.array([totals.get(d, 0) for d in dates[:n]]), of_year[:n])
    factors = by_week[of_year]

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            series = np.zeros((len(rows), n))
            for i, (at, sold) in enumerate(zip(rows["at"], rows["sold"], strict=True)):
                series[i, at] = sold
                series[i, :at.min()] = np.nan
            made = forecast(series, factors[:n], factors[n:])
            yield pd.DataFrame({"item_sk": np.repeat(rows["item_sk"].to_numpy(), horizon), "week_end_dt": dates[n:] * len(rows), "forecast_qty": made.ravel()})

    at = F.floor(F.datediff("week_end_dt", F.lit(first)) / 7).cast("int")
    series = past.groupBy("item_sk").agg(F.collect_list(F.struct(at.alias("at"), F.coalesce("sum_qty_wk", F.lit(0)).cast("double").alias("sold"))).alias("w"))
    return series.select("item_sk", "w.at", "w.sold").mapInPandas(fit, f"item_sk {dict(item_weeks.dtypes)['item_sk']}, week_end_dt date, forecast_qty double")
