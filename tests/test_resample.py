"""Hourly rules, snapshot gate, spine and forward fill, calendar bins."""

from __future__ import annotations

import datetime as dt

from helpers import T0, hourly, iso, raw_lines, rules
from meterflow.operators import catalog, ingest, resample
from meterflow.session import prepare


def _hourly_table(spark, rows):
    prepare(spark)
    lines = ingest.parse_lines(raw_lines(spark, rows))
    names = catalog.name_rules(lines.select("signal").distinct(), rules(spark))
    hours = resample.hour_aggregate(lines, names.filter(names.rule == "last"))
    sh = resample.series_hours(hours, rules(spark), names)
    return resample.forward_fill(resample.resample_values(sh)), resample.resample_log(sh)


def _at(minutes):
    return iso(T0 + dt.timedelta(minutes=minutes))


def _padding(name, n, start_hour=10):
    return [("b1", name, _at(start_hour * 60 + i), "0") for i in range(n)]


def test_four_rules_in_one_hour(spark):
    rows = []
    for name in ("temp_out.csv", "heat_hp.csv", "defrost_hp.csv", "target_flow.csv"):
        rows += [("b1", name, _at(1), "10"), ("b1", name, _at(2), "14"), ("b1", name, _at(3), "12")]
        rows += _padding(name, 17)
    table, _ = _hourly_table(spark, rows)
    got = {r.signal: r.value for r in table.filter(table.hour_utc == T0).collect()}
    assert got == {"temp_out": 12.0, "heat_hp": 4.0, "defrost_hp": 36.0, "target_flow": 12.0}


def test_delta_loses_rise_between_hours_and_reset(spark):
    rows = [("b1", "heat_hp.csv", _at(m), v) for m, v in [(1, "100"), (2, "103"), (61, "105"), (62, "109")]]
    rows += [("b1", "heat_hp.csv", _at(180 + m), v) for m, v in [(1, "998"), (2, "999"), (3, "0"), (4, "1")]]
    rows += _padding("heat_hp.csv", 12)
    table, _ = _hourly_table(spark, rows)
    got = {r.hour_utc: r.value for r in table.collect() if r.hour_utc < T0 + dt.timedelta(hours=5)}
    assert got[T0] == 3.0 and got[T0 + dt.timedelta(hours=1)] == 4.0
    assert got[T0 + dt.timedelta(hours=3)] == 999.0


def test_snapshot_gate_counts_all_lines(spark):
    rows = [("b1", "temp_a.csv", _at(i), "1") for i in range(19)]
    rows += [("b1", "temp_b.csv", _at(i), "1") for i in range(19)] + [("b1", "temp_b.csv", "junk", "1")]
    table, log = _hourly_table(spark, rows)
    assert {r.signal for r in table.collect()} == {"temp_b"}
    status = {r.signal: (r.status, r.rows_in, r.rows_out) for r in log.collect()}
    assert status["temp_a"] == ("snapshot_skipped (19 rows)", 19, 0)
    assert status["temp_b"] == ("ok", 20, 1)


def test_spine_and_fill(spark):
    rows = []
    for h in (0, 1, 2, 4):
        rows += [("b1", "temp_out.csv", _at(h * 60 + i), "5") for i in range(6)]
    rows += [("b1", "target_flow.csv", _at(60 + i), "21") for i in range(20)]
    table, _ = _hourly_table(spark, rows)
    fill = sorted((r.hour_utc, r.value, r.filled) for r in table.collect() if r.signal == "target_flow")
    hours = [T0 + dt.timedelta(hours=h) for h in (1, 2, 4)]
    assert fill == [(hours[0], 21.0, False), (hours[1], 21.0, True), (hours[2], 21.0, True)]


def test_calendar_rollup_dense_days_and_week_label(spark):
    h = hourly(spark, [
        ("b1", "s", dt.datetime(2024, 1, 1, 5), 2.0),
        ("b1", "s", dt.datetime(2024, 1, 3, 5), 4.0),
    ])
    by_day = {r.bin: (r.value, r.n_hours) for r in resample.calendar_rollup(h, "day", "sum").collect()}
    assert by_day[dt.date(2024, 1, 2)] == (0.0, 0)
    means = {r.bin: r.value for r in resample.calendar_rollup(h, "day", "mean").collect()}
    assert means[dt.date(2024, 1, 2)] is None
    w = hourly(spark, [("b1", "s", dt.datetime(2024, 1, 7, 23), 1.0)])
    assert [r.bin for r in resample.calendar_rollup(w, "week", "sum").collect()] == [dt.date(2024, 1, 7)]
    m = hourly(spark, [("b1", "s", dt.datetime(2024, 1, 31, 23), 1.0), ("b1", "s", dt.datetime(2024, 3, 1), 1.0)])
    assert sorted(r.bin for r in resample.calendar_rollup(m, "month", "sum").collect()) == [
        dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]


def test_wide_matrix_allows_any_signal_name(spark):
    at = dt.datetime(2024, 1, 1)
    h = hourly(spark, [
        ("b1", "t.1", at, 1.0),
        ("b1", "Temp", at, 2.0),
        ("b1", "temp", at + dt.timedelta(hours=1), 3.0),
        ("b2", "other", at, 4.0),
    ])
    wide = resample.align_wide(h, ["t.1", "Temp", "temp"])
    assert wide.columns == ["building_id", "hour_utc", "t.1", "Temp", "temp"]
    assert sorted(map(tuple, wide.collect()), key=str) == [
        ("b1", at, 1.0, 2.0, None),
        ("b1", at + dt.timedelta(hours=1), None, None, 3.0),
        ("b2", at, None, None, None),
    ]
    back = resample.unpivot_hourly(resample.align_maps(h))
    assert sorted(back.collect()) == sorted(h.select("building_id", "signal", "hour_utc", "value").collect())


def test_last_rule_ties_go_to_the_largest_value(spark):
    # two lines share the latest timestamp of the hour with different values
    rows = [("b1", "target_flow.csv", _at(m), v) for m, v in [(1, "30"), (5, "21"), (5, "25"), (5, "23")]]
    rows += [("b1", "target_flow.csv", _at(65), "40"), ("b1", "target_flow.csv", _at(65), "40")]
    rows += _padding("target_flow.csv", 14, start_hour=3)
    table, _ = _hourly_table(spark, rows)
    got = {r.hour_utc: r.value for r in table.filter(table.hour_utc >= T0).collect()}
    assert got[T0] == 25.0
    assert got[T0 + dt.timedelta(hours=1)] == 40.0
