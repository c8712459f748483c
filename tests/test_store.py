"""Observation store: idempotent loads, first write wins, serving queries."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from helpers import hourly
from meterflow.operators import store
from meterflow.session import prepare

DP = "dp_id string, hash string, building_id string, tenant_id string, brick string, pin string, unit string, protocol string, protocol_meta string, created_at timestamp"


def _store(spark):
    prepare(spark)
    buildings = spark.createDataFrame(
        [("b1", "t1", "Haus", None, None, [], "{}", dt.datetime(2023, 1, 1))],
        "building_id string, tenant_id string, name string, address string, timezone string, tags array<string>, metadata string, created_at timestamp",
    )
    tenants = spark.createDataFrame([("t1", "Mieter", dt.datetime(2023, 1, 1))], "tenant_id string, name string, created_at timestamp")
    dp_id = "t1/b1/old"
    h = spark.range(1).select(store.dp_hash(F.lit(dp_id))).first()[0]
    dps = spark.createDataFrame([(dp_id, h, "b1", "t1", "unknown", "old", None, "influxdb_csv", None, dt.datetime(2023, 1, 1))], DP)
    obs = spark.createDataFrame([], store.OBS_SCHEMA)
    st = store.ObservationStore(spark, tempfile.mkdtemp(prefix="store-", dir=spark.conf.get("spark.checkpoint.dir")),
                                base_datapoints=dps, base_observations=obs, base_tenants=tenants, base_buildings=buildings)
    return st, buildings, tenants


NAMES = "signal string, category string, unit string"


def test_load_twice_equals_once_and_first_write_wins(spark):
    st, buildings, tenants = _store(spark)
    names = spark.createDataFrame([("s", "temp", "degC")], NAMES)
    t = dt.datetime(2024, 1, 1)
    first = hourly(spark, [("b1", "s", t, 1.0), ("b9", "s", t, 5.0)])
    st.load(first, buildings, names, tenants)
    once = sorted(st.observations().collect())
    st.load(first, buildings, names, tenants)
    assert sorted(st.observations().collect()) == once
    assert len(once) == 1  # building b9 is not registered
    second = hourly(spark, [("b1", "s", t, 2.0), ("b1", "s", t + dt.timedelta(hours=1), 3.0)])
    st.load(second, buildings, names, tenants)
    vals = sorted((r.ts, r.value) for r in st.observations().collect())
    assert vals == [(t, 1.0), (t + dt.timedelta(hours=1), 3.0)]
    dp = {r.pin: r for r in st.datapoints().collect()}
    assert dp["s"].brick == "temp" and dp["s"].protocol == "influxdb_csv"
    assert dp["s"].hash == spark.range(1).select(F.substring(F.sha2(F.lit("t1/b1/s"), 256), 1, 8)).first()[0]


def test_building_latest_keeps_unobserved(spark):
    st, _, _ = _store(spark)
    rows = store.building_latest(st.datapoints(), st.observations()).collect()
    assert len(rows) == 1 and rows[0].last_seen is None


def test_bucket_labels_monday_weeks(spark):
    dps = spark.createDataFrame([("t1/b1/p", "h1", "b1", "t1", "x", "p", None, "influxdb_csv", None, None)], DP)
    obs = spark.createDataFrame([(dt.datetime(2024, 1, 7, 23), "h1", 2.0, 0)], store.OBS_SCHEMA)
    r = store.bucketed_series(dps, obs, "t1", "p", "sum", "1 week").first()
    assert r.bucket_start == dt.datetime(2024, 1, 1)
    r6 = store.bucketed_series(dps, obs, "t1", "p", "sum", "6 hours").first()
    assert r6.bucket_start == dt.datetime(2024, 1, 7, 18)


def test_store_daily_cop_unclipped(spark):
    dps = spark.createDataFrame(
        [("t1/b1/h", "hh", "b1", "t1", "x", "h", None, "p", None, None), ("t1/b1/e", "ee", "b1", "t1", "x", "e", None, "p", None, None)], DP)
    d = dt.datetime(2024, 1, 1)
    rows = [(d, "hh", 30.0, 0), (d, "ee", 10.0, 0), (d + dt.timedelta(days=1), "hh", 100.0, 0),
            (d + dt.timedelta(days=1), "ee", 10.0, 0), (d + dt.timedelta(days=2), "hh", 5.0, 0), (d + dt.timedelta(days=3), "ee", 10.0, 0)]
    got = [r.cop for r in store.store_daily_cop(dps, spark.createDataFrame(rows, store.OBS_SCHEMA), "t1", "h", "e").orderBy("day").collect()]
    assert got == [3.0, 10.0, 0.0]


def test_integrity_finds_orphans_and_duplicates(spark):
    t = spark.createDataFrame([("t1", "a", None), ("t1", "b", None)], "tenant_id string, name string, created_at timestamp")
    b = spark.createDataFrame([("b1", "t9")], "building_id string, tenant_id string")
    dps = spark.createDataFrame([("d1", "h1", "b1", "t9", "x", "p", None, "p", None, None)], DP)
    obs = spark.createDataFrame([(dt.datetime(2024, 1, 1), "zz", 1.0, 0), (dt.datetime(2024, 1, 1), "zz", 1.0, 0)], store.OBS_SCHEMA)
    got = {(r.check, r.key_value): r.n_rows for r in store.store_integrity(t, b, dps, obs).collect()}
    assert got[("dup_tenant", "t1")] == 2
    assert got[("building_without_tenant", "t9")] == 1
    assert got[("observation_without_datapoint", "zz")] == 2
    assert got[("dup_observation", "2024-01-01T00:00:00Z|zz")] == 2


def test_time_range_read_prunes_months_but_keeps_edges(spark):
    st, buildings, tenants = _store(spark)
    names = spark.createDataFrame([("s", "temp", "degC")], NAMES)
    edge = dt.datetime(2024, 1, 31, 23, 0)
    rows = [("b1", "s", edge, 1.0), ("b1", "s", edge + dt.timedelta(hours=1), 2.0),
            ("b1", "s", dt.datetime(2024, 3, 1), 3.0)]
    st.load(hourly(spark, rows), buildings, names, tenants)

    def micros(t):
        return int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)

    got = st.observations(micros(edge), micros(edge + dt.timedelta(hours=1))).collect()
    assert sorted(r.value for r in got) == [1.0, 2.0]
    assert store._utc_month(micros(edge)) == "2024-01"
    # a rerun of the same hours (one new) appends only the new key
    again = hourly(spark, rows + [("b1", "s", dt.datetime(2024, 2, 1, 1), 4.0)])
    st.load(again, buildings, names, tenants)
    assert sorted(r.value for r in st.observations().collect()) == [1.0, 2.0, 3.0, 4.0]
