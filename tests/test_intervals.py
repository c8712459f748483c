"""Device cycles and tariff import against plain loops over random readings."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from meterflow.operators import intervals
from tests.helpers import T0

READINGS = "building_id string, signal string, ts timestamp, value double"


def random_points(seed, signals, n=300):
    """Readings from 20 s to two hours apart, some of them repeated with another value."""
    rnd = random.Random(seed)
    rows = []
    for building in ("b1", "b2"):
        for signal, values in signals.items():
            t = T0 + dt.timedelta(days=29)
            for _ in range(n):
                t += dt.timedelta(seconds=rnd.choice([20, 300, 900, 3600, 3601, 7200]))
                rows.append((building, signal, t, float(rnd.choice(values))))
                if rnd.random() < 0.1:
                    rows.append((building, signal, t, float(rnd.choice(values))))
    rnd.shuffle(rows)
    return rows


def collapsed(rows):
    series = defaultdict(dict)
    for building, signal, t, value in rows:
        at = series[building, signal]
        at[t] = max(value, at.get(t, value))
    return {key: sorted(points.items()) for key, points in series.items()}


def test_cycles_match_a_loop(spark):
    rows = random_points(1, {"greal_P_BHKW_el": [0, 5, 6, 7], "WP1_ABTAU": [0, 1]})
    expected = []
    for (building, signal), points in collapsed(rows).items():
        run, runs = [], []
        for t, value in points:
            if run and (value <= 0 or (t - run[-1][0]).total_seconds() > 3600):
                runs.append(run)
                run = []
            if value > 0:
                run.append((t, value))
        runs += [run] if run else []
        last = None
        for run in runs:
            start, end = run[0][0], run[-1][0]
            pause = None if last is None else (start - last).total_seconds()
            mean = sum(v for _, v in run) / len(run)
            expected.append((building, signal, start, end, (end - start).total_seconds(), len(run), pytest.approx(mean), pause))
            last = end
    found = intervals.operating_cycles(spark.createDataFrame(rows, READINGS))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:3]) == sorted(expected, key=lambda r: r[:3])


def test_tariffs_match_a_loop(spark):
    rows = random_points(2, {intervals.GRID_IMPORT: [-1, 0, 2, 3], intervals.HIGH_TARIFF: [0, 1]})
    series = collapsed(rows)
    sums = defaultdict(lambda: [0.0, 0.0])
    for (building, signal), points in series.items():
        if signal != intervals.GRID_IMPORT:
            continue
        flags = series[building, intervals.HIGH_TARIFF]
        for k, (t, kw) in enumerate(points):
            seconds = (points[k + 1][0] - t).total_seconds() if k + 1 < len(points) else 0
            hours = seconds / 3600 if seconds <= 3600 else 0
            before = [(at, flag) for at, flag in flags if at <= t]
            recent = before and (t - before[-1][0]).total_seconds() <= 3600
            tariff = ("high" if before[-1][1] > 0 else "low") if recent else "unknown"
            total = sums[building, t.month, tariff]
            total[0] += hours
            total[1] += kw * hours
    found = {
        (r["building_id"], r["month"].month, r["tariff"]): r
        for r in intervals.tariff_import(spark.createDataFrame(rows, READINGS)).collect()
    }
    assert found.keys() == sums.keys()
    for key, (hours, kwh) in sums.items():
        assert (found[key]["hours"], found[key]["kwh"]) == pytest.approx((hours, kwh))
        month = sum(k for other, (_, k) in sums.items() if other[:2] == key[:2])
        assert found[key]["share_pct"] == pytest.approx(100 * kwh / month)


def test_no_readings_give_no_rows(spark):
    none = spark.createDataFrame([], READINGS)
    assert intervals.operating_cycles(none).isEmpty() and intervals.tariff_import(none).isEmpty()
