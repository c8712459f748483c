"""Streams of readings, batch by batch, on hand-made lines."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from meterflow.operators.ingest import parse_lines
from meterflow.session import prepare
from meterflow.streaming import readings as stream
from tests.helpers import T0, iso, raw_lines


def land(spark, folder, rows):
    """Write one export batch; rows are (signal, hours after T0, value, hours after T0 of the landing)."""
    at = lambda hours: T0 + dt.timedelta(hours=hours)
    lines = [("b", f"{s}.csv", iso(at(h)), v, at(landed)) for s, h, v, landed in rows]
    raw_lines(spark, lines).coalesce(1).write.mode("append").parquet(folder)


def test_a_fast_clock_closes_no_hours(spark, tmp_path):
    prepare(spark)
    source, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    land(spark, source, [("a", 0, "1", 1), ("fast", 19 * 24, "5", 1)])
    land(spark, source, [("a", 0.5, "4", 4), ("a", 0.5, "4", 5), ("a", 0.5, "x", 5), ("a", 0.5, "2", 6)])
    assert stream.run_hourly(spark, source, out, checkpoint).count() == 0
    # The hour closes 73 hours after T0; a line that lands then is late.
    land(spark, source, [("a", 0.9, "7", 72.9), ("a", 0.2, "9", 73), ("a", 71.5, "3", 75)])
    land(spark, source, [("a", 80, "6", 81), ("a", 1, "8", 81)])
    closed = stream.run_hourly(spark, source, out, checkpoint).collect()
    assert [tuple(r)[1:] for r in closed] == [("a", T0, 4, 14.0, 1.0, 7.0, 3.5, 7.0)]
    late = stream.late_line_counts(spark, out).collect()
    assert [(r.signal, r.late_lines) for r in late] == [("a", 2)]
    still_open = stream.open_hours(spark, checkpoint).orderBy("hour_utc").collect()
    assert [(r.signal, r.n, r.last_value) for r in still_open] == [("a", 1, 3.0), ("a", 1, 6.0), ("fast", 1, 5.0)]
    assert stream.run_hourly(spark, source, out, checkpoint).collect() == closed


def test_an_open_hour_takes_lines_that_arrive_out_of_order(spark, tmp_path):
    prepare(spark)
    source, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    land(spark, source, [("a", 0, "1", 30)])
    land(spark, source, [("a", 0.5, "2", 2), ("a", 0.5, "3", 2)])
    land(spark, source, [("a", 90, "4", 91)])
    found = stream.run_hourly(spark, source, out, checkpoint).collect()
    assert [tuple(r)[1:] for r in found] == [("a", T0, 3, 6.0, 1.0, 3.0, 2.0, 3.0)]


def test_latest_state_logs_only_changed_series(spark, tmp_path):
    prepare(spark)
    source, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    assert stream.latest_state(spark, out).count() == 0
    land(spark, source, [("a", 5, "1", 6), ("b", 1, "2", 6)])
    land(spark, source, [("a", 4, "9", 7)])
    land(spark, source, [("a", 5, "3", 8), ("c", 0, "x", 8)])
    stream.run_latest_state(spark, source, out, checkpoint, compact_every=2)
    land(spark, source, [("b", 2, "5", 9)])
    found = stream.run_latest_state(spark, source, out, checkpoint, compact_every=2).orderBy("signal").collect()
    hour = lambda h: T0 + dt.timedelta(hours=h)
    assert [tuple(r)[1:] for r in found] == [("a", hour(5), 3.0, hour(8), 3), ("b", hour(2), 5.0, hour(9), 2)]
    assert [spark.read.parquet(f"{out}/changes/v-{k:012d}").count() for k in range(4)] == [2, 1, 1, 1]
    assert [spark.read.parquet(f"{out}/snapshots/v-{k:012d}").count() for k in (1, 3)] == [2, 2]


def test_latest_state_parses_each_time_once(spark):
    prepare(spark)
    lines = parse_lines(raw_lines(spark, [("b", "a.csv", iso(T0), "1", T0)]))
    plan = stream.latest_state_updates(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE(time_text") == 1


def test_latest_state_keeps_few_partitions(spark, tmp_path):
    prepare(spark)
    source, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    land(spark, source, [("a", 5, "1", 6), ("b", 1, "2", 6)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        assert stream.run_latest_state(spark, source, out, checkpoint).count() == 2
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    kept = [p for p in Path(checkpoint, "state", "0").iterdir() if p.name.isdigit()]
    assert len(kept) == stream.STATE_PARTITIONS
