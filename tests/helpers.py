"""Builders for small raw-line and hourly tables used across the tests."""

from __future__ import annotations

import datetime as dt

RAW_COLUMNS = "building_id string, file_name string, blank_col string, time_text string, value_text string, field_text string, measurement string, landed_at timestamp"
HOURLY_COLUMNS = "building_id string, signal string, hour_utc timestamp, value double, rule string, filled boolean"

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def iso(t: dt.datetime) -> str:
    return t.strftime("%Y-%m-%dT%H:%M:%S") + "Z"


def raw_lines(spark, rows):
    """rows: (building, file_name, time_text, value_text[, landed_at])."""
    out = []
    for r in rows:
        b, f, t, v = r[:4]
        landed = r[4] if len(r) > 4 else dt.datetime(2024, 6, 1)
        out.append((b, f, "", t, v, "value", "m", landed))
    return spark.createDataFrame(out, RAW_COLUMNS)


def series_lines(spark, building, file_name, start, step_s, values, landed=None):
    rows = []
    for i, v in enumerate(values):
        t = start + dt.timedelta(seconds=step_s * i)
        rows.append((building, file_name, iso(t), str(v), landed or t + dt.timedelta(hours=1)))
    return raw_lines(spark, rows)


def hourly(spark, rows):
    """rows: (building, signal, hour datetime, value[, rule])."""
    return spark.createDataFrame(
        [(b, s, h, None if v is None else float(v), (r[4] if len(r) > 4 else "mean"), False) for r in rows for (b, s, h, v) in [r[:4]]],
        HOURLY_COLUMNS,
    )


RULES_COLUMNS = "priority bigint, kind string, patterns array<string>, category string, meaning string, unit_hypothesis string, confidence string, device string, metric string, unit string, exclude boolean, use_cases array<string>"


def rules(spark):
    """A small rule set of our own: exact, pattern and exclusion rules."""
    rows = [
        (1, "exact", ["PV_total"], "pv_power", "PV output", "kW", "high", "pv", "power", "kW", False, ["energy", "pv"]),
        (2, "exact", ["scratch"], "test", "Scratch channel", "", "high", "", "", "", True, []),
        (3, "pattern", ["heat", "hp"], "heat_energy", "Heat meter", "kWh", "high", "heat_pump", "heat_energy", "kWh", False, ["energy", "heatpump"]),
        (4, "pattern", ["power", "hp"], "electric_energy", "Power meter", "kWh", "high", "heat_pump", "electric_energy", "kWh", False, ["energy", "heatpump"]),
        (5, "pattern", ["defrost"], "defrost", "Defrost seconds", "s", "medium", "heat_pump", "defrost_time", "s", False, ["heatpump", "fdd"]),
        (6, "pattern", ["target"], "setpoint", "Setpoint", "degC", "medium", "hc", "setpoint", "degC", False, ["hvac"]),
        (7, "pattern", ["temp"], "outdoor_temp", "Temperature", "degC", "high", "weather", "temperature", "degC", False, ["weather"]),
        (8, "pattern", ["hp"], "heat_pump_misc", "Heat pump other", "", "low", "heat_pump", "", "", False, ["heatpump"]),
    ]
    return spark.createDataFrame(rows, RULES_COLUMNS)
