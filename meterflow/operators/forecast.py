"""Seasonal decomposition and forecast of daily series.

The model is the additive form published for large-scale business
forecasting (Taylor and Letham, "Forecasting at Scale", 2018): a
piecewise-linear trend with changepoints, plus Fourier terms of yearly
(order 10) and weekly (order 3) period, fitted here by ridge regression.

Daily means are computed in Spark; one series' days (bounded by its span,
not by its readings) are fitted in one Arrow batch per series with
``applyInPandas``, so the fleet's series are fitted in parallel.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

YEAR_DAYS = 365.25
WEEK_DAYS = 7.0

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("building_id", T.StringType()),
        T.StructField("signal", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("yhat", T.DoubleType()),
        T.StructField("trend", T.DoubleType()),
        T.StructField("weekly", T.DoubleType()),
        T.StructField("yearly", T.DoubleType()),
        T.StructField("is_future", T.BooleanType()),
    ]
)

# Arrow-batch functions of this module run on executors without the package
# being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fourier(days, period, order):
    import numpy as np

    cols = []
    for k in range(1, order + 1):
        a = 2.0 * np.pi * k * days / period
        cols += [np.sin(a), np.cos(a)]
    return np.column_stack(cols) if cols else np.zeros((len(days), 0))


def fit_series(pdf, horizon=90, yearly_order=10, weekly_order=3, n_changepoints=25,
               changepoint_range=0.8, ridge=1.0):
    """Fit one series (columns building_id, signal, day, y) and extend it."""
    import numpy as np
    import pandas as pd

    pdf = pdf.sort_values("day")
    day = pd.to_datetime(pdf["day"]).to_numpy()
    y = pdf["y"].to_numpy(dtype=float)
    epoch_days = (day - np.datetime64("1970-01-01")) / np.timedelta64(1, "D")
    d0, d1 = epoch_days.min(), epoch_days.max()
    span = max(d1 - d0, 1.0)
    all_days = np.arange(d0, d1 + horizon + 1, dtype=float)

    def design(ed):
        t = (ed - d0) / span
        n_cp = min(n_changepoints, max(len(y) // 10, 0))
        cps = np.linspace(0, changepoint_range, n_cp + 1)[1:] if n_cp else np.zeros(0)
        trend_x = np.column_stack([np.ones_like(t), t] + [np.maximum(t - c, 0.0) for c in cps])
        week_x = _fourier(ed, WEEK_DAYS, weekly_order)
        year_x = _fourier(ed, YEAR_DAYS, yearly_order)
        return trend_x, week_x, year_x

    tx, wx, yx = design(epoch_days)
    x = np.column_stack([tx, wx, yx])
    scale = float(np.std(y)) or 1.0
    mu = float(np.mean(y))
    ys = (y - mu) / scale
    penalty = np.full(x.shape[1], ridge)
    penalty[:2] = 0.0
    beta = np.linalg.solve(x.T @ x + np.diag(penalty), x.T @ ys)
    atx, awx, ayx = design(all_days)
    nt, nw = atx.shape[1], awx.shape[1]
    trend = (atx @ beta[:nt]) * scale + mu
    weekly = (awx @ beta[nt:nt + nw]) * scale
    yearly = (ayx @ beta[nt + nw:]) * scale
    obs = dict(zip(epoch_days.tolist(), y.tolist()))
    out_days = (np.datetime64("1970-01-01") + all_days.astype("timedelta64[D]")).astype("datetime64[D]")
    return pd.DataFrame(
        {
            "building_id": pdf["building_id"].iloc[0],
            "signal": pdf["signal"].iloc[0],
            "day": pd.to_datetime(out_days).date,
            "y": [obs.get(d) for d in all_days.tolist()],
            "yhat": trend + weekly + yearly,
            "trend": trend,
            "weekly": weekly,
            "yearly": yearly,
            "is_future": all_days > d1,
        }
    )


def seasonal_forecast(daily: DataFrame, min_days: int = 30, horizon: int = 90) -> DataFrame:
    """Fit every (building_id, signal) daily series with at least ``min_days`` days.

    ``daily``: building_id, signal, day, y (one row per day with a value).
    """
    counts = daily.groupBy("building_id", "signal").agg(F.count(F.lit(1)).alias("_n"))
    eligible = daily.join(counts.filter(F.col("_n") >= min_days).drop("_n"), ["building_id", "signal"])

    def fit(pdf):
        return fit_series(pdf, horizon=horizon)

    return eligible.groupBy("building_id", "signal").applyInPandas(fit, OUTPUT_SCHEMA)


def daily_means(hourly: DataFrame, signal: str) -> DataFrame:
    """Daily mean of one signal's hourly values, as (building_id, signal, day, y)."""
    return (
        hourly.filter((F.col("signal") == signal) & F.col("value").isNotNull())
        .groupBy("building_id", "signal", F.to_date("hour_utc").alias("day"))
        .agg(F.avg("value").alias("y"))
    )
