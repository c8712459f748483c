"""Landing-zone audit on hand-made file heads."""

from __future__ import annotations

import datetime as dt

from meterflow.sources import landing

MANIFEST = "path string, file_name string, size_bytes bigint, modified_at timestamp, head binary"
STD = "Unnamed: 0;_time;_value;_field;_measurement\n;2024-01-01T00:00:00Z;1.5;value;m1\n;2024-01-01T00:00:20Z;2,5;value; m2 \n"


def _manifest(spark, files):
    rows = [(f"landing/b1/e/{n}", n, len(h), dt.datetime(2024, 1, 1), bytearray(h)) for n, h in files]
    return spark.createDataFrame(rows, MANIFEST)


def test_audit_dialects_and_encodings(spark):
    files = [
        ("a.csv", STD.encode()),
        ("komma.csv", STD.replace(";", ",").encode()),
        ("tab.csv", STD.replace(";", "\t").encode()),
        ("bom.csv", b"\xef\xbb\xbf" + STD.encode()),
        ("latin_ä.csv", "x;_time;_value;_measurement\n;2024;ä;m\n".encode("latin-1")),
        ("leer.csv", b""),
        ("_value.csv", STD.encode()),
        ("LIESMICH", b"hello world\n"),
        ("quoted.csv", b'"a;b",c,d\n1,2,3\n'),
    ]
    got = {r.file_name: r for r in landing.landing_audit(_manifest(spark, files)).collect()}
    assert got["a.csv"].delimiter == ";" and got["a.csv"].n_columns == 5 and got["a.csv"].schema_type == "standard"
    assert got["komma.csv"].delimiter == "," and got["tab.csv"].delimiter == "\t"
    assert got["bom.csv"].encoding == "utf-8" and got["bom.csv"].has_time
    assert got["latin_ä.csv"].encoding == "latin-1"
    assert got["leer.csv"].delimiter == ";" and got["leer.csv"].n_columns == 0 and got["leer.csv"].is_empty
    assert got["leer.csv"].est_rows is None
    assert got["_value.csv"].schema_type == "standard"
    assert got["LIESMICH"].extension == "" and got["LIESMICH"].schema_type == "non-standard"
    assert got["quoted.csv"].delimiter == "," and got["quoted.csv"].n_columns == 3
    size = len(STD.encode())
    assert got["a.csv"].est_rows == max(int(size / (size / 3)) - 1, 0)


def test_sample_value_range(spark):
    rows = {r.path.rsplit("/", 1)[-1]: r for r in landing.sample_value_range(_manifest(spark, [("a.csv", STD.encode())])).collect()}
    r = rows["a.csv"]
    assert (r.n_sample_lines, r.sample_min, r.sample_max, r.measurements) == (2, 1.5, 1.5, ["m1", "m2"])


def test_sample_fields_may_hold_quoted_delimiters(spark):
    head = b'_time;"_measurement";_value\n2024;"x;y";5.0\n2024;z";6.0\n'
    r = landing.sample_value_range(_manifest(spark, [("a.csv", head)])).first()
    assert (r.sample_min, r.sample_max, r.measurements) == (5.0, 6.0, ["x;y", "z"])


def test_inventory_and_largest(spark):
    m = _manifest(spark, [("a.csv", b"12345"), ("b.TXT", b"1"), ("c", b""), ("d.csv", b"")])
    inv = {r.extension: (r.n_files, r.total_bytes, r.n_empty, r.n_non_csv) for r in landing.inventory_summary(m).collect()}
    assert inv[None] == (4, 6, 2, 1)
    assert inv["(no ext)"] == (1, 0, 1, 0)
    assert inv["txt"] == (1, 1, 0, 1)
    top = [(r.rank, r.file_name) for r in landing.largest_files(m, 3).collect()]
    assert top == [(1, "a.csv"), (2, "b.TXT"), (3, "c")]
