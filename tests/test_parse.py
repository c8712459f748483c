"""Parsing of export time and value text, including odd inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterflow.functions.parse import parse_number, parse_utc_time, signal_stem
from meterflow.session import prepare

TIMES = [
    ("2024-01-01T00:00:00Z", dt.datetime(2024, 1, 1, 0, 0)),
    ("2024-01-01T01:00:00+01:00", dt.datetime(2024, 1, 1, 0, 0)),
    ("2024-01-01 00:00:00.250Z", dt.datetime(2024, 1, 1, 0, 0, 0, 250000)),
    ("2024-01-01T00:00:00.123456+00:00", dt.datetime(2024, 1, 1, 0, 0, 0, 123456)),
    ("  2024-01-01T00:00:00Z   ", dt.datetime(2024, 1, 1, 0, 0)),
    ("2024-01-01T00:00:00", dt.datetime(2024, 1, 1, 0, 0)),
    ("2024-01-01T00:00:00.1234567Z", dt.datetime(2024, 1, 1, 0, 0)),
    ("", None),
    ("   ", None),
    ("null", None),
    ("n/a", None),
    ("NaT", None),
    ("2024-02-30T10:00:00Z", None),
    ("2023-13-01T00:00:00Z", None),
    ("2024", None),
    ("12:30:00", None),
    ("1706745600", None),
    (None, None),
]

VALUES = [
    ("1.5", 1.5), ("-2", -2.0), (" 3 ", 3.0), ("1e3", 1000.0), (".5", 0.5), ("5.", 5.0),
    ("NaN", None), ("nan", None), ("inf", None), ("1e400", None), ("1,25", None), ("on", None),
    ("#WERT!", None), ("", None), ("-", None), (None, None), ("1d", None),
]


@pytest.fixture(scope="module")
def utc(spark):
    prepare(spark)
    return spark


def test_times(utc):
    df = utc.createDataFrame([(t,) for t, _ in TIMES], "t string")
    got = [r[0] for r in df.select(parse_utc_time(F.col("t"))).collect()]
    assert got == [e for _, e in TIMES]


def test_values(utc):
    df = utc.createDataFrame([(v,) for v, _ in VALUES], "v string")
    got = [r[0] for r in df.select(parse_number(F.col("v"))).collect()]
    assert got == [e for _, e in VALUES]


def test_signal_stem(utc):
    df = utc.createDataFrame([("a.csv",), ("B.CSV",), ("c.csv.csv",), ("LIESMICH",)], "f string")
    assert [r[0] for r in df.select(signal_stem(F.col("f"))).collect()] == ["a", "B", "c.csv", "LIESMICH"]
