"""Quantile history, incidents, weather-adjusted load and store repairs on hand-made rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.operators import incidents, load, store
from tests.helpers import T0

READINGS = "building_id string, signal string, ts timestamp, value double"


def hours(n: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=n)


def test_overlapping_findings_are_one_incident(spark):
    series = "building_id string, signal string"
    gaps = spark.createDataFrame(
        [("b", "flow", hours(0), hours(8)), ("b", "set", hours(0), hours(9)), ("b", "old", hours(0), hours(9)), ("c", "flow", hours(1), hours(9))],
        f"{series}, gap_start timestamp, gap_end timestamp",
    )
    stuck = spark.createDataFrame(
        [("b", "heat", hours(2), hours(5), 4.0), ("b", "heat", hours(20), hours(50), 0.0), ("b", "heat", hours(10), hours(40), 1.0)],
        f"{series}, run_start timestamp, run_end timestamp, value double",
    )
    alerts = spark.createDataFrame([("b", "flow", hours(8)), ("b", "alone", hours(8))], f"{series}, hour_utc timestamp")
    signals = spark.createDataFrame(
        [("flow", "pump", False, "mean"), ("heat", "pump", False, "mean"), ("alone", "", False, "mean"), ("set", "pump", False, "last"), ("old", "pump", True, "mean")],
        "signal string, device string, exclude boolean, rule string",
    )
    found = incidents.incident_log(incidents.findings(gaps, stuck, alerts), signals).orderBy("building_id", "device", "incident_start")
    assert [tuple(r) for r in found.collect()] == [
        ("b", "alone", hours(8), hours(9), 1, ["deviation"], ["alone"]),
        ("b", "pump", hours(0), hours(9), 3, ["deviation", "gap", "stuck"], ["flow", "heat"]),
        ("b", "pump", hours(10), hours(40), 1, ["stuck"], ["heat"]),
        ("c", "pump", hours(1), hours(9), 1, ["gap"], ["flow"]),
    ]


def test_load_beyond_weather_raises_an_alert(spark):
    rows = []
    for day in range(100):
        start = dt.datetime(2023, 11, 1) + dt.timedelta(days=day)
        temperature = (day * 7) % 20 - 5.0
        usual = 30 - temperature if start.weekday() < 5 else 10 - 0.5 * temperature
        # The two readings of the first hour weigh as much as the one of the second.
        noise = 0.1 * (-1) ** (day // 7)
        demand = usual + noise + (9 if day == 90 else 0)
        rows += [("b", load.DEMAND, start, demand + 1), ("b", load.DEMAND, start, demand + 1)]
        rows += [("b", load.DEMAND, start + dt.timedelta(hours=5), demand - 1), ("b", load.OUTDOOR, start, temperature)]
    rows += [("b", load.DEMAND, dt.datetime(2024, 6, 1), 5.0), ("few", load.DEMAND, T0, 5.0), ("few", load.OUTDOOR, T0, 5.0)]
    found = load.weather_adjusted_load(spark.createDataFrame(rows, READINGS)).orderBy("building_id", "day").collect()
    assert len(found) == 101
    assert tuple(found[-1])[2:] == (5.0, 5.0, False, None, None, None)
    by_day = {(r.day - dt.date(2023, 11, 1)).days: r for r in found[:-1]}
    assert [day for day, r in by_day.items() if r.alert] == [90]
    assert by_day[90].excess_kw == pytest.approx(9, abs=0.25)
    assert by_day[3].weekend and by_day[3].expected_kw == pytest.approx(10 - 0.5 * by_day[3].temp_mean, abs=0.15)


def test_repairs_keep_the_old_values(spark, tmp_path):
    stored = spark.createDataFrame([(hours(0), "a", 1.0, 1), (hours(1), "a", 2.0, 1), (hours(2), "a", 3.0, 0)], store.OBS_SCHEMA)
    observed = store.ObservationStore(spark, str(tmp_path), base_observations=stored)
    assert observed.history().count() == 0
    fresh = spark.createDataFrame([(hours(0), "a", 1.0), (hours(1), "a", 2.5), (hours(3), "b", 4.0)], "ts timestamp, dp_hash string, value double")
    expected = [(hours(0), "a", 1.0, 1), (hours(1), "a", 2.5, 0), (hours(2), "a", 3.0, 0), (hours(3), "b", 4.0, 0)]
    for _ in range(2):
        assert sorted(map(tuple, observed.repair(fresh).collect())) == expected
        assert [tuple(r)[:4] for r in observed.history().collect()] == [(hours(1), "a", 2.0, 1)]
    assert [r.status for r in store.store_reconciliation(fresh, observed.observations()).collect()] == ["unsupported"]
    # A later repair replaces an earlier one.
    observed.repair(fresh.withColumn("value", F.when(F.col("value") == 2.5, 7.0).otherwise(F.col("value"))))
    assert sorted(r.value for r in observed.observations().collect()) == [1.0, 3.0, 4.0, 7.0]
    assert sorted(r.value for r in observed.history().collect()) == [2.0, 2.5]
