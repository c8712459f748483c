"""Seasonal forecast recovers a planted trend, weekly and yearly pattern."""

from __future__ import annotations

import datetime as dt
import math
import random

from meterflow.operators import forecast


def test_recovers_planted_components(spark):
    rnd = random.Random(3)
    d0 = dt.date(2022, 1, 1)
    rows, noise = [], []
    for i in range(500):
        day = d0 + dt.timedelta(days=i)
        e = rnd.gauss(0, 0.5)
        noise.append(abs(e))
        y = 10 + 0.01 * i + 2 * math.sin(2 * math.pi * i / 7) + 3 * math.cos(2 * math.pi * i / 365.25) + e
        if i % 11 != 5:
            rows.append(("b1", "demand", day, y))
    daily = spark.createDataFrame(rows, "building_id string, signal string, day date, y double")
    out = forecast.seasonal_forecast(daily).toPandas()
    past = out[~out.is_future & out.y.notna()]
    mae = (past.y - past.yhat).abs().mean()
    assert mae < 1.2 * (sum(noise) / len(noise))
    fut = out[out.is_future].sort_values("day")
    assert len(fut) == 90
    steps = fut.trend.diff().dropna()
    assert steps.std() < 1e-9 and abs(steps.mean() - 0.01) < 0.01


def test_short_series_skipped(spark):
    rows = [("b1", "demand", dt.date(2024, 1, 1) + dt.timedelta(days=i), 1.0) for i in range(10)]
    daily = spark.createDataFrame(rows, "building_id string, signal string, day date, y double")
    assert forecast.seasonal_forecast(daily).count() == 0
