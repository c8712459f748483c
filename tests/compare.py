"""Row-set comparison between a Spark result and a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

TABLES = ("raw_readings", "landing_files", "signal_rules", "tenants", "buildings", "datapoints", "observations")


def duck_rows(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalized(rows, digits=6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in rows), key=repr)


def assert_same_rows(spark_df, folder: str, sql: str, digits: int = 6):
    cols, expected = duck_rows(folder, sql)
    got = spark_df.select(*cols).collect()
    a, b = normalized(got, digits), normalized(expected, digits)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    mismatches = [(x, y) for x, y in zip(a, b) if x != y]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
