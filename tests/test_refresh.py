"""The incremental refresh gives the store that recomputing everything each night would give."""

from __future__ import annotations

import datetime as dt
import tempfile
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import iso, raw_lines, rules
from meterflow.operators import catalog, ingest, resample
from meterflow.operators.store import ObservationStore, OBS_SCHEMA
from meterflow.plans import refresh
from meterflow.session import prepare

BUILDINGS = "building_id string, tenant_id string, name string, address string, timezone string, tags array<string>, metadata string, created_at timestamp"
DP = "dp_id string, hash string, building_id string, tenant_id string, brick string, pin string, unit string, protocol string, protocol_meta string, created_at timestamp"


def _lines(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = []

    def add(name, minute, value, landed_day):
        t = t0 + dt.timedelta(minutes=minute)
        rows.append(("b1", name, iso(t), value, dt.datetime(2024, 1, 1) + dt.timedelta(days=landed_day, hours=2)))

    # a gauge landing the next day, with a few late lines for early hours
    for m in range(0, 60 * 30, 20):
        add("temp_out.csv", m, str(m % 7), m // (60 * 24) + 1)
    for m in (5, 65, 125):
        add("temp_out.csv", m + 1, "100", 4)
    # a counter whose snapshot gate opens only on day 3
    for i, m in enumerate(range(0, 60 * 20, 60)):
        add("heat_hp.csv", m, str(10 * i), 1 if i < 10 else 3)
    # a setpoint whose second value lands late
    for i, m in enumerate(range(30, 60 * 28, 120)):
        add("target_flow.csv", m, str(20 + i), 1 if i != 3 else 5)
    # unreadable lines count toward the gate but never become values
    add("target_flow.csv", 10, "x", 1)
    rows.append(("b1", "target_flow.csv", "junk", "1", dt.datetime(2024, 1, 2, 2)))
    return raw_lines(spark, rows)


def _new_store(spark):
    buildings = spark.createDataFrame([("b1", "t1", "H", None, None, [], "{}", None)], BUILDINGS)
    dps = spark.createDataFrame([], DP)
    obs = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0), "zzzzzzzz", -1.0, 1)], OBS_SCHEMA)
    root = tempfile.mkdtemp(prefix="refresh-", dir=spark.conf.get("spark.checkpoint.dir"))
    return ObservationStore(spark, root, base_datapoints=dps, base_observations=obs), buildings


@pytest.fixture(scope="module")
def expected(spark):
    """The store after computing the whole hourly table anew each night."""
    prepare(spark)
    lines, r = ingest.parse_lines(_lines(spark)), rules(spark)
    store, buildings = _new_store(spark)
    names = catalog.name_rules(lines.select("signal").distinct(), r)
    for (day,) in lines.select(F.to_date("landed_at")).distinct().orderBy(1).collect():
        landed = lines.where(F.to_date("landed_at") <= F.lit(day))
        hours = resample.series_hours(resample.hour_aggregate(landed), r, names)
        store.load(resample.forward_fill(resample.resample_values(hours)), buildings, names)
    return sorted(store.observations().collect())


def test_refresh_equals_recomputing_every_night(spark, expected):
    prepare(spark)
    lines, r = ingest.parse_lines(_lines(spark)), rules(spark)
    assert len(expected) > 40

    # One run for all days gives the same store and record as several.
    once, buildings = _new_store(spark)
    assert sorted(refresh.refresh(spark, once, lines, r, buildings).collect()) == expected
    nightly, _ = _new_store(spark)
    for day in (2, 4, 5):
        landed = lines.where(F.col("landed_at") < F.lit(dt.datetime(2024, 1, day + 1)))
        refresh.refresh(spark, nightly, landed, r, buildings)
    assert sorted(refresh.refresh(spark, nightly, lines, r, buildings).collect()) == expected
    runs = refresh.refresh_runs(spark, nightly.root).orderBy("day").collect()
    assert sum(x.new_lines for x in runs) == lines.count()
    assert refresh.refresh_runs(spark, once.root).orderBy("day").collect() == runs


def test_a_night_reads_only_new_lines(spark, expected):
    prepare(spark)
    lines, r = ingest.parse_lines(_lines(spark)), rules(spark)
    store, buildings = _new_store(spark)
    refresh.refresh(spark, store, lines.where("landed_at < '2024-01-04'"), r, buildings)
    # Any look at the value of an older line would fail.
    old = F.col("landed_at") < "2024-01-04"
    guarded = lines.withColumn("value", F.when(old, F.raise_error(F.lit("old line")).cast("double")).otherwise(F.col("value")))
    found = sorted(refresh.refresh(spark, store, guarded, r, buildings).collect())
    assert found == expected


def test_stopped_run_is_redone(spark, expected):
    prepare(spark)
    lines, r = ingest.parse_lines(_lines(spark)), rules(spark)
    store, buildings = _new_store(spark)
    refresh.refresh(spark, store, lines.where("landed_at < '2024-01-03'"), r, buildings)
    # Stop a run after its parts are written and its values loaded, before it is recorded.
    some = lines.where("landed_at < '2024-01-05'")
    with pytest.raises(RuntimeError), mock.patch.object(ObservationStore, "load", side_effect=RuntimeError):
        refresh.refresh(spark, store, some, r, buildings)
    assert refresh.recorded_nights(spark, store.root) == ["2024-01-02"]
    assert sorted(refresh.refresh(spark, store, lines, r, buildings).collect()) == expected


def test_carried_hours_match_a_search_of_all_hours():
    draw = np.random.default_rng(3)
    hours = pd.DataFrame({"hour_utc": draw.permutation(200), "keep": 4.0})
    hours["landed"] = np.where(draw.random(200) < 0.4, hours["hour_utc"] // 24 + draw.geometric(0.4, 200), np.nan)
    hours["spine"] = np.where(draw.random(200) < 0.9, hours["hour_utc"] // 24 + draw.geometric(0.6, 200), np.nan)
    own = hours.dropna(subset="landed")
    expected = []
    for row in hours.dropna(subset="spine").sort_values("hour_utc").itertuples():
        before = own[own["hour_utc"] <= row.hour_utc]
        if len(before):
            night = max(4, row.spine, before["landed"].min())
            expected.append((row.hour_utc, night, before[before["landed"] <= night]["hour_utc"].max()))
    assert list(refresh.carry_forward(hours).itertuples(index=False, name=None)) == expected
