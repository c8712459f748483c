"""WARC archives: exact round trips over pages made up for the test."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections import defaultdict

import pytest

from meterflow.llm import warc

PAYLOADS = [
    "<p>one</p>", "", None, "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n", "\r\n\r\n",
    "WARC/1.1\r\n" * 50, "äöü 𝔘 ✓", "x" * 200_000, "WARC/1.WARC/1.1\r\n", "\x00\x1f",
]


def pages():
    rows = [(i, f"http://h/{i}", PAYLOADS[i * 7 % len(PAYLOADS)], "x", 1) for i in range(5, 65)]
    rows += [(i, None if i % 2 else "http://a b\r\nc", "the same everywhere", None, None) for i in range(100, 160)]
    return rows


def expected(rows, min_bytes):
    first = defaultdict(lambda: float("inf"))
    for r in rows:
        first[r[2] or ""] = min(first[r[2] or ""], r[0])
    out = {}
    for r in rows:
        raw, least = (r[2] or "").encode(), first[r[2] or ""]
        again = least != r[0] and len(raw) >= min_bytes
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        out[r[0]] = (len(raw), digest, "revisit" if again else "response", least if again else None)
    return out


@pytest.mark.parametrize("min_bytes", [0, 12])
def test_round_trip(spark, tmp_path, min_bytes):
    rows = pages()
    frame = spark.createDataFrame(rows, "page_id long, uri string, payload string, digest string, original int")
    path = str(tmp_path / "warc")
    warc.write_archives(warc.resolve_revisits(frame, min_bytes), path)
    records = warc.read_archives(spark, path)
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.page_report(records).collect()}
    want = expected(rows, min_bytes)
    assert got == want
    text = {r[0]: r[2] or "" for r in rows}
    for r in records.collect():
        assert r.payload == (text[r.page_id] if want[r.page_id][2] == "response" else None)
    raw = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "warc").glob("part-*"))
    assert raw.startswith(b"WARC/1.1\r\nWARC-Type: ") and raw.endswith(b"\r\n\r\n")


def test_rows_without_id_and_empty_table(spark, tmp_path):
    rows = [(None, "u", "a"), (None, "u", "a"), (None, "u", "b"), (4, "u", "b"), (4, "u", "b")]
    frame = spark.createDataFrame(rows, "page_id long, uri string, payload string")
    warc.write_archives(warc.resolve_revisits(frame), str(tmp_path / "a"))
    report = warc.page_report(warc.read_archives(spark, str(tmp_path / "a")))
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in report.select("page_id", "record_type", "refers_to").collect() if r.page_id is None) == [
        (0, "response", None), (0, "response", None), (0, "revisit", 4),
    ]
    warc.write_archives(warc.resolve_revisits(frame.limit(0)), str(tmp_path / "b"))
    assert warc.page_report(warc.read_archives(spark, str(tmp_path / "b"))).count() == 0
