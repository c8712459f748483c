"""Ingestion: every line ends in readings or the quarantine, never both."""

from __future__ import annotations

from helpers import raw_lines
from meterflow.operators import ingest
from meterflow.session import prepare


def test_every_line_lands_once(spark):
    prepare(spark)
    # made-up export lines, with junk times and values
    raw = raw_lines(spark, [
        ("b1", "x.csv", "2024-01-01T00:00:00Z", "1"),
        ("b1", "x.csv", "2024-01-01T00:00:00Z", "1"),
        ("b1", "x.csv", "bad", "2"),
        ("b1", "x.csv", "bad", "NaN"),
        ("b1", "x.csv", "2024-01-01T00:01:00Z", "NaN"),
        ("b1", "x.csv", None, None),
    ])
    lines = ingest.parse_lines(raw)
    ok = ingest.readings_of(lines).count()
    q = ingest.quarantine_of(lines)
    reasons = sorted(r.reason for r in q.collect())
    assert ok == 2
    assert reasons == ["bad_time", "bad_time", "bad_time", "bad_value"]
    assert ok + q.count() == raw.count()


def test_reject_summary_examples(spark):
    prepare(spark)
    raw = raw_lines(spark, [
        ("b1", "x.csv", "2024-01-01T00:00:00Z", "zz"),
        ("b1", "x.csv", "2024-01-01T00:00:01Z", "aa"),
        ("b1", "x.csv", "2024-01-01T00:00:02Z", None),
        ("b1", "x.csv", "2024-01-01T00:00:03Z", "aa"),
        ("b1", "x.csv", "2024-01-01T00:00:04Z", "1"),
    ])
    rows = ingest.reject_summary(ingest.parse_lines(raw)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.reason == "bad_value" and r.n_lines == 4 and abs(r.share - 0.8) < 1e-12
    assert r.examples == ["<null>", "aa", "zz"]
