"""Files and messages that other systems give or take, and checks between tables."""

from __future__ import annotations

import csv
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from meterflow.operators import catalog, ingest, store
from meterflow.operators.sequence import first_by_name, global_rank
from meterflow.sources import export, landing, messages
from meterflow.sources.files import landing_manifest, read_signal_files
from tests.helpers import T0, raw_lines, rules

HEADER = "Unnamed: 0;_time;_value;_field;_measurement\n"


def test_export_files_are_read_as_written(spark, tmp_path):
    # made-up exports: quoted line breaks, malformed lines, hidden names and other file types
    site = tmp_path / "Haus Süd"
    site.mkdir()
    (site / "_value.CSV").write_text(HEADER + ';t1; 1,5 ;value;m\n;"a\n""b"";c";;value;ü\ncut;off\n1;2;3;4;5;6;7\n', "utf-8")
    (site / "empty.csv").write_text("")
    (site / "notes.txt").write_text(HEADER + ";t;1;value;m\n")
    found = sorted(map(tuple, read_signal_files(spark, str(tmp_path)).collect()), key=str)
    assert found == [("Haus Süd", "_value", 'a\n"b";c', None, "ü"), ("Haus Süd", "_value", "t1", " 1,5 ", "m")]


@pytest.mark.parametrize("block_bytes", [1, 7, 64, 10_000])
def test_large_exports_are_split_between_records(spark, tmp_path, block_bytes):
    # made-up lines with delimiters, quotes and line breaks inside fields
    texts = ["1", 'a\nb', '"', "\n", 'x"\n"y', "ü;", "\r\n", "", "long " * 9]
    site = tmp_path / "b"
    site.mkdir()
    with (site / "all.csv").open("w", encoding="utf-8-sig", newline="") as out:
        lines = csv.writer(out, delimiter=";", lineterminator="\n")
        lines.writerow(["", "_time", "_value", "_field", "_measurement"])
        lines.writerows(["", f"t{k}", text, "value", "m"] for k, text in enumerate(texts))
    # a quote without its partner keeps the file in one piece
    (site / "odd.csv").write_text(HEADER + ';t1;5";value;m\n;t2;6;value;m\n')
    found = read_signal_files(spark, str(tmp_path), block_bytes)
    rows = {(r.signal, r.time_text): r.value_text for r in found.collect()}
    assert rows == {("all", f"t{k}"): text or None for k, text in enumerate(texts)} | {("odd", "t1"): '5"', ("odd", "t2"): "6"}
    assert found.count() == len(rows)


def test_export_files_are_read_by_several_tasks(spark, tmp_path):
    site = tmp_path / "b"
    site.mkdir()
    for k in range(8):
        (site / f"s{k}.csv").write_text(HEADER + ";t;1;value;m\n")
    tasks = read_signal_files(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1 and sum(r["count"] for r in tasks) == 8


def test_manifest_lists_every_file(spark, tmp_path):
    names = ["top", "b ü/x%20/_value.csv", "b ü/x%20/.hidden", "b ü/deep/er/empty.CSV", "c/no extension"]
    for size, name in enumerate(names):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"\xff\n" * size * 2000)
    (tmp_path / "folder.csv").mkdir()
    found = {r.path: r for r in landing_manifest(spark, str(tmp_path)).collect()}
    assert sorted(found) == sorted(names)
    for size, name in enumerate(names):
        row = found[name]
        assert (row.file_name, row.size_bytes) == (name.split("/")[-1], size * 4000)
        assert bytes(row.head) == (b"\xff\n" * size * 2000)[:6144]
        assert row.modified_at.timestamp() == pytest.approx((tmp_path / name).stat().st_mtime, abs=1e-5)


def test_messages_read_back_exactly(spark, tmp_path):
    t = dt.datetime(2024, 1, 1, 0, 0, 0, 7)
    rows = [('b"ü', "PV_total", t, 0.1), ('b"ü', "PV_total", t, 0.1), ('b"ü', "PV_total", T0, -1e-12), ("b", "hp", t, 1.0)]
    readings = spark.createDataFrame(rows, "building_id string, signal string, ts timestamp, value double")
    names = catalog.classify_names(readings.select("signal").distinct(), rules(spark))
    content = messages.replay_messages(readings, names)
    assert content.columns == ["device_id", "ts", "metric", "value", "unit"]  # sorted before texts are made of it
    messages.write_messages(content, str(tmp_path / "out"))
    back = messages.read_messages(spark, str(tmp_path / "out")).collect()
    assert [tuple(r)[:5] for r in back] == [('b"ü/pv', "power", r[2], r[3], "kW") for r in (rows[2], rows[0], rows[1])]
    first = json.loads(back[1]["message"])
    assert list(first) == ["timestamp", "device_id", "metric", "value", "unit"]
    assert first["timestamp"] == "2024-01-01T00:00:00.000007Z" and "ü" in back[1]["message"]


def test_later_exports_correct_earlier_ones(spark):
    early, late = dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 2)
    lines = raw_lines(spark, [
        ("b", "s.csv", "2024-01-01T00:00:00Z", "9", early),
        ("b", "s.csv", "2024-01-01T01:00:00+01:00", "4", late),
        ("b", "s.CSV", "2024-01-01T00:00:00Z", "5", late),
        ("b", "s.csv", "2024-01-01T00:01:00Z", "-0", early),
        ("b", "s.csv", "2024-01-01T00:01:00Z", "0", early),
        ("b", "s.csv", "2024-01-01T00:02:00Z", "bad", early),
    ])
    clean = ingest.compact_readings(ingest.ingest_readings(lines))
    found = [tuple(r)[2:] for r in clean.orderBy("ts").collect()]
    assert found == [(T0, 5.0, late, 3, True), (T0 + dt.timedelta(minutes=1), 0.0, early, 2, False)]
    again = ingest.compact_readings(clean.drop("n_lines", "conflicting"))
    assert clean.select("ts", "value").exceptAll(again.select("ts", "value")).isEmpty()


def test_every_file_gets_a_status(spark):
    landed = [("landing/b/x/ok.csv", 9), ("landing/b/y/ok.csv", 9), ("landing/b/x/none.csv", 9), ("landing/b/x/zero.CSV", 0),
              ("landing/b/x/a.txt", 9), ("stray.csv", 9), ("landing/b/x/bad.csv", 9), ("landing/b/x/half.csv", 9)]
    manifest = spark.createDataFrame([(p, p.split("/")[-1], s) for p, s in landed], "path string, file_name string, size_bytes bigint")
    good, bad = "2024-01-01T00:00:00Z", "n/a"
    lines = [("b", "ok.csv", good, "1"), ("b", "gone.csv", good, "1"), ("b", "stray.csv", good, "1"),
             ("b", "bad.csv", bad, "1"), ("b", "half.csv", bad, "1"), ("b", "half.csv", good, "1")]
    found = landing.landing_reconciliation(manifest, ingest.parse_lines(raw_lines(spark, lines))).collect()
    assert {(r["building_id"], r["file_name"]): (r["n_paths"], r["n_lines"], r["status"]) for r in found} == {
        ("b", "ok.csv"): (2, 1, "ok"), ("b", "none.csv"): (1, 0, "not_ingested"), ("b", "zero.CSV"): (1, 0, "empty"),
        ("b", "a.txt"): (1, 0, "not_csv"), (None, "stray.csv"): (1, 0, "not_ingested"), ("b", "stray.csv"): (0, 1, "file_missing"),
        ("b", "gone.csv"): (0, 1, "file_missing"), ("b", "bad.csv"): (1, 1, "unreadable"), ("b", "half.csv"): (1, 2, "partial"),
    }


def test_store_differences(spark):
    schema = "ts timestamp, dp_hash string, value double"
    stored = spark.createDataFrame([(T0, "same", 1.0), (T0, "near", 1e6), (T0, "far", 1.0), (T0, "old", 1.0)], schema)
    fresh = spark.createDataFrame([(T0, "same", 1.0), (T0, "near", 1e6 + 0.5), (T0, "far", 1.1), (T0, "new", 2.0)], schema)
    found = {r["dp_hash"]: tuple(r)[2:] for r in store.store_reconciliation(fresh, stored).collect()}
    assert found == {"far": ("differs", 1.0, 1.1), "old": ("unsupported", 1.0, None), "new": ("missing", None, 2.0)}
    assert store.store_reconciliation(fresh, fresh).isEmpty()


def test_prefix_types(spark):
    names = {"V_real_x": "setpoint", "vrealX": "setpoint", "GREALcluster_1": "battery_cluster", "greal_x": "calculated",
             "Real": "measured", "green_bat": "battery_raw", "dint": "counter", " real": "other", "": "other"}
    series = spark.createDataFrame([("b", n) for n in names], "building_id string, signal string")
    assert {r["signal"]: r["prefix_type"] for r in catalog.name_prefix_type(series).collect()} == names


def test_ranks_and_examples_over_many_tasks(spark):
    rows = spark.range(1000).selectExpr("id", "id % 7 AS v", "concat('n', lpad(id, 4, '0')) AS name", "1 AS g").repartition(7)
    ranked = global_rank(rows, "v", "id").orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 1001))
    assert [(r["v"], r["id"]) for r in ranked] == sorted((r["v"], r["id"]) for r in ranked)
    assert first_by_name(rows, ["g"], "name", 3).first()["examples"] == ["n0000", "n0001", "n0002"]


def test_reports_read_back_unchanged(spark, tmp_path):
    rows = [("b", None, 0.1, T0, ["x", 'y"']), ("", "a,b\nc", None, None, [])]
    report = spark.createDataFrame(rows, "id string, text string, value double, ts timestamp, names array<string>")
    result = export.export_reports(spark, {"r": report}, str(tmp_path)).first()
    assert (result["report"], result["n_rows"], result["round_trip_ok"]) == ("r", 2, True)
