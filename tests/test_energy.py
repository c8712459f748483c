"""Energy indicators on hand-made hourly and daily tables."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import hourly
from meterflow.operators import energy, resample
from meterflow.session import prepare

DAILY = "building_id string, day date, heat_kwh double, elec_kwh double"


@pytest.fixture(autouse=True)
def _utc(spark):
    prepare(spark)


def test_self_sufficiency_mean_of_ratios(spark):
    h0 = dt.datetime(2024, 1, 1)
    rows = []
    for i, (g, d) in enumerate([(5, 10), (30, 10), (None, 10), (5, 0)]):
        t = h0 + dt.timedelta(hours=i)
        if g is not None:
            rows.append(("b1", "gen", t, g))
        rows.append(("b1", "dem", t, d))
    r = energy.self_sufficiency(hourly(spark, rows), ["gen"], "dem").first()
    assert (r.pct, r.n_hours, r.month) == (50.0, 3, dt.date(2024, 1, 31))


def test_daily_and_filtered_cop(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3, 4)]
    df = spark.createDataFrame(
        [("b1", days[0], 30.0, 10.0), ("b1", days[1], 100.0, 10.0), ("b1", days[2], 5.0, 0.0), ("b1", days[3], 0.0, 10.0)],
        DAILY,
    )
    cop = [r.cop for r in energy.daily_cop(df).orderBy("day").collect()]
    assert cop == [3.0, 8.0, None, 0.0]
    f = [r.cop for r in energy.filtered_cop(df).orderBy("day").collect()]
    assert f == [3.0, 8.0]


def test_fill_days_inserts_zero_days(spark):
    df = spark.createDataFrame([("b1", dt.date(2024, 1, 1), 1.0, 2.0), ("b1", dt.date(2024, 1, 4), 3.0, None)], DAILY)
    got = [(r.day.day, r.heat_kwh, r.elec_kwh) for r in energy.fill_days(df, ["heat_kwh", "elec_kwh"]).orderBy("day").collect()]
    assert got == [(1, 1.0, 2.0), (2, 0.0, 0.0), (3, 0.0, 0.0), (4, 3.0, 0.0)]


def test_pv_yield_zero_share_of_spine(spark):
    h0 = dt.datetime(2024, 1, 1)
    rows = [("b1", "pv", h0, 0.0), ("b1", "pv", h0 + dt.timedelta(hours=1), 2.0),
            ("b1", "other", h0 + dt.timedelta(hours=2), 1.0), ("b1", "pv", h0 + dt.timedelta(hours=3), 0.0)]
    r = energy.pv_yield(hourly(spark, rows), "pv").first()
    assert (r.kwh, r.zero_pct) == (2.0, 50.0)


def test_correlation_constant_signal_is_null(spark):
    h0 = dt.datetime(2024, 1, 1)
    rows = []
    for d in range(5):
        t = h0 + dt.timedelta(days=d)
        rows += [("b1", "a", t, float(d)), ("b1", "b", t, 2.0 * d + 1), ("b1", "c", t, 7.0)]
    got = {(r.a, r.b): (r.n_days, r.r) for r in energy.correlation_matrix(hourly(spark, rows)).collect()}
    assert got[("a", "b")][0] == 5 and abs(got[("a", "b")][1] - 1.0) < 1e-12
    assert got[("a", "c")] == (5, None)
    assert got[("c", "c")] == (5, None)
    assert abs(got[("a", "a")][1] - 1.0) < 1e-12


def test_histogram_last_bin_closed(spark):
    h0 = dt.datetime(2024, 1, 1)
    rows = [("b1", "s", h0 + dt.timedelta(hours=i), v) for i, v in enumerate([0.0, 5.0, 10.0])]
    got = {r["bin"]: r["count"] for r in energy.value_histogram(hourly(spark, rows), 2).collect()}
    assert got == {1: 1, 2: 2}
    const = [("b1", "s", h0, 3.0)]
    c = {r["bin"]: (r["bin_lo"], r["count"]) for r in energy.value_histogram(hourly(spark, const), 2).collect()}
    assert c == {1: (2.5, 0), 2: (3.0, 1)}


def test_local_calendar_dst_fall_back(spark):
    rows = [("b1", "s", dt.datetime(2024, 10, 27, 0), 1.0), ("b1", "s", dt.datetime(2024, 10, 27, 1), 1.0)]
    b = spark.createDataFrame([("b1", None)], "building_id string, timezone string")
    got = sorted(r.local_hour for r in resample.local_calendar(hourly(spark, rows), b).collect())
    assert got == [2, 2]


def test_chp_efficiency_clipped_and_null_without_gas(spark):
    d0 = dt.datetime(2024, 1, 1)
    rows = [("b1", "p", d0, 5.0), ("b1", "g", d0, 10.0), ("b1", "p", d0 + dt.timedelta(days=1), 30.0),
            ("b1", "g", d0 + dt.timedelta(days=1), 10.0), ("b1", "p", d0 + dt.timedelta(days=2), 1.0)]
    got = [r.efficiency for r in energy.chp_efficiency(hourly(spark, rows), "p", "g").orderBy("day").collect()]
    assert got == [0.5, 1.0, None]


COP_DAYS = "building_id string, day date, cop double"


def _drift_by_hand(rows, start, end, max_drop):
    """Brute force: baseline mean, then per later month mean and change."""
    out = {}
    for b in {r[0] for r in rows}:
        mine = [(d, c) for bb, d, c in rows if bb == b and c is not None]
        base = [c for d, c in mine if start <= d <= end]
        base_cop = sum(base) / len(base) if base else None
        months = {}
        for d, c in mine:
            if d > end:
                months.setdefault(d.replace(day=1), []).append(c)
        for m, cs in months.items():
            mean = sum(cs) / len(cs)
            change = mean / base_cop - 1 if base_cop else None
            out[(b, m)] = (round(mean, 9), len(cs), change is not None and change < -max_drop)
    return out


def test_efficiency_drift_matches_brute_force(spark):
    d = dt.date
    rows = [
        ("b1", d(2023, 10, 5), 4.0), ("b1", d(2023, 11, 5), 3.0), ("b1", d(2023, 12, 31), None),
        ("b1", d(2024, 1, 1), 3.0), ("b1", d(2024, 1, 20), 3.4),   # -8%: within the allowed drop
        ("b1", d(2024, 2, 2), 2.0), ("b1", d(2024, 2, 3), 3.0),    # -28.6%: drifted
        ("b2", d(2024, 3, 1), 2.5),                                  # no baseline days
        ("b3", d(2023, 10, 1), 0.0), ("b3", d(2024, 1, 1), 1.0),   # zero baseline: no change
    ]
    df = spark.createDataFrame(rows, COP_DAYS)
    got = energy.efficiency_drift(df, baseline_start="2023-10-01", baseline_end="2023-12-31").collect()
    want = _drift_by_hand(rows, d(2023, 10, 1), d(2023, 12, 31), 0.10)
    assert {(r.building_id, r.month): (round(r.month_cop, 9), r.n_days, r.drifted) for r in got} == want
    b1_jan = next(r for r in got if r.building_id == "b1" and r.month == d(2024, 1, 1))
    assert b1_jan.baseline_days == 2 and abs(b1_jan.change - (3.2 / 3.5 - 1)) < 1e-12
    assert next(r for r in got if r.building_id == "b2").baseline_cop is None


def test_efficiency_drift_default_baseline_is_first_days(spark):
    d = dt.date
    rows = [("b1", d(2024, 1, 1) + dt.timedelta(days=i), 4.0 if i < 3 else 3.0) for i in range(40)]
    rows += [("b1", d(2024, 1, 2), None)]
    rows = [r for r in rows if not (r[1] == d(2024, 1, 2) and r[2] is not None)]
    got = energy.efficiency_drift(spark.createDataFrame(rows, COP_DAYS), baseline_days=3).collect()
    # baseline: the first three days with a COP (1, 3 and 4 January, COP 4, 4, 3)
    by_month = {r.month: r for r in got}
    jan, feb = by_month[d(2024, 1, 1)], by_month[d(2024, 2, 1)]
    assert jan.baseline_days == 3 and abs(jan.baseline_cop - 11 / 3) < 1e-12
    assert jan.n_days == 27 and feb.n_days == 9
    assert abs(jan.change - (3.0 / (11 / 3) - 1)) < 1e-12 and jan.drifted


def test_correlation_of_signals_of_very_different_size(spark):
    days = [dt.datetime(2024, 1, d) for d in range(1, 7)]
    wave = [1, 3, 2, 5, 4, 6]
    values = {
        "big": [4e6 + 1e5 * w for w in wave],
        "small": [0.1 + 0.01 * w for w in wave],
        "flat": [0.1] * 6,
        "down": [-w for w in wave[:2]] + [None] * 4,
    }
    rows = [("b1", s, d, v) for s, vs in values.items() for d, v in zip(days, vs) if v is not None]
    got = {(r.a, r.b): (r.n_days, r.r and round(r.r, 9)) for r in energy.correlation_matrix(hourly(spark, rows)).collect()}
    assert len(got) == 10
    assert got["big", "small"] == got["small", "small"] == got["big", "big"] == (6, 1.0)
    assert got["big", "down"] == (2, -1.0)
    assert got["flat", "flat"] == got["big", "flat"] == got["flat", "small"] == (6, None)
