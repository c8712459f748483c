"""Catalog views, summaries and reports on hand-made rows with their expected values."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from meterflow.operators import battery, catalog, energy, resample
from meterflow.sources import landing
from tests.helpers import T0, hourly, rules

READINGS = "building_id string, signal string, ts timestamp, value double"


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


@pytest.fixture(scope="module")
def signals(spark):
    names = [("b", "PV_total"), ("b", "heat_hp"), ("b", "scratch"), ("b", "hp_x"), ("c", "heat_hp"), ("c", "zzz")]
    return catalog.signal_catalog(spark.createDataFrame(names, "building_id string, signal string"), rules(spark)).cache()


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_views_leave_out_excluded_and_incomplete_signals(signals):
    key = ("building_id", "signal")
    assert rows(catalog.catalog_views(signals), *key) == [("b", "PV_total"), ("b", "heat_hp"), ("b", "hp_x"), ("c", "heat_hp"), ("c", "zzz")]
    ready = catalog.catalog_views(signals, "ready")
    assert rows(ready, *ready.columns) == [
        ("b", "PV_total", "pv_power", "pv", "power", "kW"),
        ("b", "heat_hp", "heat_energy", "heat_pump", "heat_energy", "kWh"),
        ("c", "heat_hp", "heat_energy", "heat_pump", "heat_energy", "kWh"),
    ]
    both = catalog.catalog_views(signals, "use_case", ["heatpump", "energy"])
    assert rows(both, *key) == [("b", "heat_hp"), ("c", "heat_hp")]


def test_summary_counts_per_building_and_fleet(signals):
    found = {tuple(r)[:3]: r.n_signals for r in catalog.catalog_summary(signals).collect()}
    for value in ("pv_power", "test", "heat_pump_misc"):
        assert found.pop((None, "category", value)) == found.pop(("b", "category", value)) == 1
    assert found == {
        (None, "total", "all"): 6, ("b", "total", "all"): 4, ("c", "total", "all"): 2,
        (None, "excluded", "true"): 1, ("b", "excluded", "true"): 1,
        (None, "unknown", "unknown"): 1, ("c", "unknown", "unknown"): 1,
        (None, "ready", "true"): 3, ("b", "ready", "true"): 2, ("c", "ready", "true"): 1,
        (None, "confidence", "high"): 4, ("b", "confidence", "high"): 3, ("c", "confidence", "high"): 1,
        (None, "confidence", "low"): 2, ("b", "confidence", "low"): 1, ("c", "confidence", "low"): 1,
        (None, "category", "heat_energy"): 2, ("b", "category", "heat_energy"): 1, ("c", "category", "heat_energy"): 1,
        (None, "category", "unknown"): 1, ("c", "category", "unknown"): 1,
    }


def test_use_cases_are_ranked_with_zeros(signals):
    found = [tuple(r) for r in catalog.use_case_coverage(signals).orderBy("rank").collect()]
    assert found[:3] == [("energy", 3, 1), ("heatpump", 3, 2), ("pv", 1, 3)]
    assert found[3:] == [(name, 0, k) for k, name in enumerate(["battery", "fdd", "hvac", "mpc", "weather"], 4)]


def test_names_are_selected_by_word(signals, spark):
    names = spark.createDataFrame([("b", n) for n in ["Beta", "alpha WP", "wp_beta", "WP_a", "WP_a"]], "building_id string, signal string")
    chosen = lambda *how: [r.signal for r in catalog.select_signals(names, *how).orderBy("rank").collect()]
    assert chosen("prefix", "WP") == ["WP_a"]
    assert chosen("any", ["wp", "BETA"]) == ["alpha WP", "Beta", "WP_a", "wp_beta"]
    assert chosen("all", ["wp", "BETA"]) == ["wp_beta"]
    assert chosen("any", "wp", 2) == ["alpha WP", "WP_a"]
    record = catalog.catalog_json_export(signals).where("building_id = 'b' and signal = 'hp_x'").first().record
    assert json.loads(record) == {"signal": "hp_x", "category": "heat_pump_misc", "device": "heat_pump", "metric": "", "unit": ""}


def test_signals_are_compared_over_their_own_range(spark):
    lines = spark.createDataFrame(
        [("b", "x", at(0), 1.0, "ok"), ("b", "x", at(0.5), 2.0, "ok"), ("b", "x", at(49), 4.0, "ok"), ("b", "x", at(5), 9.0, "bad_time"),
         ("b", "y", at(30), 6.0, "ok"), ("b", "z", at(30), 6.0, "ok")], f"{READINGS}, status string")
    day = lambda n: dt.date(2024, 1, 1 + n)
    assert rows(resample.compare_signals(lines, ["x", "y"]), "*") == [
        ("b", "x", day(0), 3.0), ("b", "x", day(1), 0.0), ("b", "x", day(2), 4.0), ("b", "y", day(1), 6.0)]
    means = resample.compare_signals(lines, ["x"], "day", "mean")
    assert rows(means, "value") == [(3.0,), (4.0,), (None,)]


def test_formats_are_counted_by_dimension(spark):
    audit = spark.createDataFrame(
        [("b.csv", "csv", "standard", "utf-8", ";"), ("a.csv", "csv", "standard", "latin-1", ","), ("c.csv", "csv", "non-standard", "utf-8", ";"), ("d.txt", "txt", "standard", "utf-8", ";")],
        "file_name string, extension string, schema_type string, encoding string, delimiter string",
    )
    assert rows(landing.format_summary(audit), "*") == [
        ("delimiter", ",", 1, []), ("delimiter", ";", 2, []), ("encoding", "latin-1", 1, []), ("encoding", "utf-8", 2, []),
        ("schema_type", "non-standard", 1, ["c.csv"]), ("schema_type", "standard", 2, ["a.csv", "b.csv"])]


def test_forecast_meets_the_day_before(spark):
    frame = hourly(spark, [("b", "real_T_Aussen", at(1), 4), ("b", "real_T_Aussen", at(2), 6), ("b", "real_T_Aussen", at(24), 1),
                           ("b", "wetter_T_prognose_morgen", at(30), 7), ("b", "wetter_T_prognose_morgen", at(31), 8), ("c", "real_T_Aussen", at(1), 4)])
    assert rows(energy.forecast_vs_actual(frame), "*") == [("b", dt.date(2024, 1, 1), 5.0, 7.5, 2.5)]


def test_alerts_lie_outside_the_baseline_band(spark):
    before = [("b", "s", dt.datetime(2023, 12, 30, k), 10 + (-1) ** k) for k in range(10)]
    after = [("b", "s", at(k), value) for k, value in enumerate([13, 14, 6])]
    other = [("b", "counter", dt.datetime(2023, 12, 30, k), k, "delta") for k in range(5)] + [("b", "counter", T0, 99, "delta")]
    found = energy.control_chart_alerts(hourly(spark, before + after + other)).orderBy("hour_utc").collect()
    spread = (10 / 9) ** 0.5
    assert [(r.signal, r.value, r.baseline_mean) for r in found] == [("s", 14.0, 10.0), ("s", 6.0, 10.0)]
    assert [r.z for r in found] == pytest.approx([4 / spread, -4 / spread])


def test_battery_covers_high_tariff_hours(spark):
    load = [20, 20, 20, 20, 90, 30, 30, 30, -5]
    high = [0, 0, 0, 0, 1, 1, 1, 1, 1]
    readings = [("b", battery.DEMAND, at(k), float(v)) for k, v in enumerate(load)]
    readings += [("b", battery.HIGH_TARIFF, at(k), float(v)) for k, v in enumerate(high)]
    readings += [("b", battery.DEMAND, at(20), 8.0), ("b", battery.HIGH_TARIFF, at(26), 0.0), ("b", battery.DEMAND, at(26), 8.0)]
    found = battery.battery_dispatch(spark.createDataFrame(readings, READINGS)).orderBy("day").collect()
    # Four hours store 21.25 kWh each; three hours give 25 kWh and the fourth the last 10.
    assert tuple(found[0]) == ("b", dt.date(2024, 1, 1), 9, 180.0, 80.0, pytest.approx(95.0), pytest.approx(180.0), pytest.approx(10.0))
    assert tuple(found[1]) == ("b", dt.date(2024, 1, 2), 1, 0.0, 8.0, 0.0, 33.0, pytest.approx(31.25))
