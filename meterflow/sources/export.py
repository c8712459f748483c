"""Report exports: comma-separated text and an external SQL database.

CSV reports are written with a header and a fixed column order, and read
back with an explicit schema, so a written report reads back unchanged.
The JDBC export appends only keys the database does not hold yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.sources.tables import materialize

# Written for a null, so that an empty string and a null stay distinct.
NULL_MARK = "\\N"


def write_report_csv(df: DataFrame, path: str, columns=None) -> None:
    """Write ``df`` as UTF-8 comma-separated text with a header, columns in order."""
    cols = list(columns or df.columns)
    flat = df.select(
        *[
            F.to_json(F.col(c)).alias(c) if str(df.schema[c].dataType).startswith(("ArrayType", "StructType", "MapType")) else F.col(c)
            for c in cols
        ]
    )
    (
        flat.write.mode("overwrite")
        .option("header", True)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("nullValue", NULL_MARK)
        .option("emptyValue", '""')
        .option("escape", '"')
        .csv(path)
    )


def read_report_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a report written by :func:`write_report_csv` with its schema."""
    text_schema = ", ".join(
        f"`{f.name}` string" if str(f.dataType).startswith(("ArrayType", "StructType", "MapType")) else f"`{f.name}` {f.dataType.simpleString()}"
        for f in schema.fields
    )
    df = (
        spark.read.option("header", True)
        .option("nullValue", NULL_MARK)
        .option("emptyValue", "")
        .option("escape", '"')
        .option("multiLine", True)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .schema(text_schema)
        .csv(path)
    )
    return df.select(
        *[
            F.from_json(F.col(f.name), f.dataType).alias(f.name)
            if str(f.dataType).startswith(("ArrayType", "StructType", "MapType"))
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def export_reports(spark: SparkSession, reports: dict, out_dir: str) -> DataFrame:
    """Write every named report and check that it reads back unchanged.

    Returns one row per report: name, path, rows written, and whether the
    read-back equals the original (a two-way ``exceptAll``).
    """
    rows = []
    for name, report in reports.items():
        path = f"{out_dir}/{name}"
        df = materialize(report, f"{out_dir}/_tables/{name}")
        write_report_csv(df, path)
        back = read_report_csv(spark, path, df.schema)
        same = back.exceptAll(df).isEmpty() and df.exceptAll(back).isEmpty()
        rows.append((name, path, df.count(), same))
    return spark.createDataFrame(rows, "report string, path string, n_rows bigint, round_trip_ok boolean")


def jdbc_export(observations: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 10_000) -> int:
    """Append observations whose (ts, dp_hash) the existing database table lacks.

    Keys already in the table are read through JDBC and anti-joined, so a
    rerun adds nothing; rows go out in batches of ``batch_size``.
    """
    spark = observations.sparkSession
    props = dict(properties or {})
    held = spark.read.jdbc(url, f"(SELECT ts, dp_hash FROM {table}) AS held", properties=props)
    new = observations.join(held, ["ts", "dp_hash"], "left_anti")
    new = new.select("ts", "dp_hash", "value", "quality")
    n = new.count()
    new.write.option("batchsize", batch_size).mode("append").jdbc(url, table, properties=props)
    return n
