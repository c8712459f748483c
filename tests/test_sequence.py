"""Order-dependent operators against brute-force pandas versions."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from meterflow.operators.sequence import (
    bucketed,
    collapse_repeats,
    consecutive_pairs,
    equal_value_runs,
    first_n,
)
from meterflow.session import prepare

READINGS = "building_id string, signal string, ts timestamp, value double"


@pytest.fixture(scope="module")
def readings(spark):
    prepare(spark)
    rnd = random.Random(7)
    rows = []
    for b, s in (("b1", "x"), ("b1", "y"), ("b2", "x")):
        t = dt.datetime(2024, 1, 1)
        v = 0.0
        for _ in range(400):
            t += dt.timedelta(seconds=rnd.choice([0, 20, 20, 20, 300, 4000, 90000]))
            if rnd.random() < 0.3:
                v = float(rnd.choice([0, 1, 2]))
            rows.append((b, s, t, v))
    return spark.createDataFrame(rows, READINGS)


def test_consecutive_pairs_match_shift(spark, readings):
    pts = readings.groupBy("building_id", "signal", "ts").agg(F.max("value").alias("value"))
    got = sorted(
        (r.building_id, r.signal, r.prev_ts, r.ts, r.prev_value, r.value)
        for r in consecutive_pairs(pts).collect()
    )
    pdf = pts.toPandas().sort_values(["building_id", "signal", "ts"])
    pdf["prev_ts"] = pdf.groupby(["building_id", "signal"])["ts"].shift()
    pdf["prev_value"] = pdf.groupby(["building_id", "signal"])["value"].shift()
    exp = sorted(
        (r.building_id, r.signal, r.prev_ts.to_pydatetime(), r.ts.to_pydatetime(), r.prev_value, r.value)
        for r in pdf.dropna(subset=["prev_ts"]).itertuples()
    )
    assert got == exp


def test_first_n_matches_sort(spark, readings):
    got = sorted((r.building_id, r.signal, r.rn, r.ts, r.value) for r in first_n(readings, 37).collect())
    pdf = readings.toPandas().sort_values(["building_id", "signal", "ts", "value"])
    pdf["rn"] = pdf.groupby(["building_id", "signal"]).cumcount() + 1
    exp = sorted(
        (r.building_id, r.signal, r.rn, r.ts.to_pydatetime(), r.value) for r in pdf[pdf.rn <= 37].itertuples()
    )
    assert got == exp
    tail = first_n(readings, 5, descending=True).filter(F.col("rn") == 1).collect()
    last = pdf.groupby(["building_id", "signal"]).ts.max()
    assert {(r.building_id, r.signal): r.ts for r in tail} == {k: v.to_pydatetime() for k, v in last.items()}


def test_runs_match_brute_force(spark, readings):
    pts = readings.groupBy("building_id", "signal", "ts").agg(F.min("value").alias("value"))
    min_s = 3600.0
    got = sorted(
        (r.building_id, r.signal, r.run_start, r.run_end, r.n_readings, r.value)
        for r in equal_value_runs(pts, min_seconds=min_s).collect()
    )
    exp = []
    for (b, s), g in pts.toPandas().sort_values("ts").groupby(["building_id", "signal"]):
        vals = list(g.itertuples())
        i = 0
        while i < len(vals):
            j = i
            while j + 1 < len(vals) and vals[j + 1].value == vals[i].value:
                j += 1
            start, end = vals[i].ts.to_pydatetime(), vals[j].ts.to_pydatetime()
            if (end - start).total_seconds() >= min_s:
                exp.append((b, s, start, end, j - i + 1, vals[i].value))
            i = j + 1
    assert got == sorted(exp)


def test_collapse_repeats_keeps_least_or_greatest(spark):
    prepare(spark)
    t = dt.datetime(2024, 1, 1, 5, 0, 0)
    rows = [("b1", "x", t, 3.0), ("b1", "x", t, 1.0), ("b1", "x", t, 2.0),
            ("b1", "x", t + dt.timedelta(hours=1), 4.0), ("b2", "x", t, 9.0)]
    df = spark.createDataFrame(rows, READINGS)
    least = {(r.building_id, r.ts): r.value for r in collapse_repeats(df, keep="min").collect()}
    most = {(r.building_id, r.ts): r.value for r in collapse_repeats(df, keep="max").collect()}
    assert least == {("b1", t): 1.0, ("b1", t + dt.timedelta(hours=1)): 4.0, ("b2", t): 9.0}
    assert most[("b1", t)] == 3.0 and len(most) == 3
    # bucketed points keep their bucket column and are not re-partitioned
    once = bucketed(df)
    assert bucketed(once) is once
    with pytest.raises(ValueError):
        collapse_repeats(df, keep="first")
