"""Battery health, building comparison and the load forecast on small hand-made series."""

from __future__ import annotations

import datetime as dt

import pytest

from meterflow.operators import battery, load

READINGS = "building_id string, signal string, ts timestamp, value double"
SITES = "building_id string, tenant_id string, metadata string"


def test_round_trip_sums_rises_within_hours(spark):
    day = dt.datetime(2024, 1, 31)
    at = lambda hours: day + dt.timedelta(hours=hours)
    rows = [
        ("b", battery.CHARGED, at(1), 10.0), ("b", battery.CHARGED, at(1.5), 14.0),
        ("b", battery.CHARGED, at(2), 20.0),  # the rise between hours belongs to none
        ("b", battery.DISCHARGED, at(3), 5.0), ("b", battery.DISCHARGED, at(3.5), 7.0),
        ("b", battery.DISCHARGED, at(25), 8.0), ("b", battery.DISCHARGED, at(25.5), 9.0),
    ]
    found = battery.battery_round_trip(spark.createDataFrame(rows, READINGS)).orderBy("day").collect()
    assert [tuple(r)[2:] for r in found] == [(4.0, 2.0, 0.5, 0.5), (0.0, 1.0, None, None)]


def test_divergence_needs_a_varying_baseline(spark):
    def day(building, date, *volts):
        return [(building, name, date, v) for name, v in zip(battery.CLUSTERS, volts)]

    dates = [dt.datetime(2023, 10, 1), dt.datetime(2023, 12, 31, 23), dt.datetime(2024, 2, 1)]
    rows = day("b", dates[0], 50.0, 51.0) + day("b", dates[1], 52.0, 50.0) + day("b", dates[2], 59.0, 50.0, 50.0)
    rows += day("flat", dates[0], 50.0, 51.0) + day("flat", dates[1], 50.0, 51.0) + day("flat", dates[2], 50.0, 59.0)
    rows += day("new", dates[1], 50.0, 51.0) + day("new", dates[2], 50.0)
    found = {
        (r["building_id"], r["day"].month): tuple(r)[2:]
        for r in battery.battery_cluster_divergence(spark.createDataFrame(rows, READINGS)).collect()
    }
    std = pytest.approx(0.5**0.5)
    assert found["b", 2] == (3, 9.0, battery.CLUSTERS[1], 1.5, std, True)
    assert found["b", 12] == (2, 2.0, battery.CLUSTERS[1], 1.5, std, False)
    assert found["flat", 2] == (2, 9.0, battery.CLUSTERS[0], 1.0, 0.0, None)
    assert found["new", 12] == (2, 1.0, battery.CLUSTERS[0], None, None, None)
    assert ("new", 2) not in found


def test_benchmark_reads_only_proper_areas(spark):
    t = dt.datetime(2024, 1, 1)
    metadata = {
        "a": '{"area_m2": 100}', "b": '{"area_m2": 50.0}', "c": '{"area_m2": "100"}', "d": '{"area_m2": 10} x',
        "e": None, "f": '{"area_m2": 0}', "g": '{"area_m2": 100}', "h": "[1]", "i": '{"area_m2": null}',
    }
    sites = [(name, "t1" if name != "b" else "t2", text) for name, text in metadata.items()]
    readings = [(name, load.DEMAND, t, 1.0) for name in metadata]
    found = {
        r["building_id"]: r
        for r in load.building_benchmark(
            spark.createDataFrame(readings, READINGS), spark.createDataFrame([*sites, ("idle", "t1", '{"area_m2": 9}')], SITES)
        ).collect()
    }
    assert [(found[n]["w_per_m2"], found[n]["fleet_rank"], found[n]["tenant_rank"]) for n in "bag"] == [
        (20.0, 1, 1), (10.0, 2, 1), (10.0, 3, 2)
    ]
    assert all(found[n]["area_m2"] is None and found[n]["fleet_rank"] is None for n in "cdefhi")
    assert found["idle"]["area_m2"] == 9.0 and found["idle"]["tenant_rank"] is None


def test_forecast_uses_only_earlier_days(spark):
    start = dt.datetime(2023, 12, 1)
    rows = [("b", start + dt.timedelta(hours=h), float(h % 24 + h // 24 % 7)) for h in range(24 * 40)]
    schema = "building_id string, hour_utc timestamp, actual double"

    def backtest(rows):
        found = load.load_forecast_backtest(spark.createDataFrame(rows, schema)).collect()
        return {r["hour_utc"]: (r["naive"], r["forecast"]) for r in found}

    plain = backtest(rows)
    assert len(plain) == 24 * 9 and all(f == pytest.approx(n) for n, f in plain.values())
    changed = backtest([(b, t, v + 1000 * (t >= dt.datetime(2024, 1, 5))) for b, t, v in rows])
    same = [t for t in plain if t < dt.datetime(2024, 1, 6)]
    assert [changed[t] for t in same] == [plain[t] for t in same]
    # an outage of four weeks leaves the mean of all earlier days
    resumed = backtest([r for r in rows if r[1] < dt.datetime(2023, 12, 29)] + [("b", dt.datetime(2024, 3, 1), 1.0)])
    assert list(resumed.values()) == [(None, pytest.approx(sum(r[2] for r in rows[: 24 * 28]) / (24 * 28)))]
