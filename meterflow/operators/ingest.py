"""Raw export lines to typed readings, with a quarantine for unreadable lines.

One narrow projection parses every line; nothing here shuffles except the
reports that group by series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.parse import parse_number, parse_utc_time, signal_stem

READING_COLUMNS = ["building_id", "signal", "ts", "value", "landed_at"]
# Parsed lines without their texts: enough for every statistic but the
# quarantine examples.
PARSED_COLUMNS = ["building_id", "signal", "ts", "value", "landed_at", "status"]
QUARANTINE_COLUMNS = ["building_id", "file_name", "time_text", "value_text", "reason"]


def parse_lines(raw: DataFrame) -> DataFrame:
    """Every raw line with its signal, parsed ts and value, and a status.

    status is 'ok' when both parse, else 'bad_time' (also when both fail) or
    'bad_value'. Each line gets exactly one status.
    """
    ts = parse_utc_time(F.col("time_text"))
    value = parse_number(F.col("value_text"))
    return (
        raw.select(
            "building_id",
            "file_name",
            signal_stem(F.col("file_name")).alias("signal"),
            "time_text",
            "value_text",
            ts.alias("ts"),
            value.alias("value"),
            "landed_at",
        )
        .withColumn(
            "status",
            F.when(F.col("ts").isNull(), F.lit("bad_time"))
            .when(F.col("value").isNull(), F.lit("bad_value"))
            .otherwise(F.lit("ok")),
        )
    )


def readings_of(lines: DataFrame) -> DataFrame:
    """Valid readings of parsed lines; repeated lines stay."""
    return lines.filter(F.col("status") == "ok").select(*READING_COLUMNS)


def quarantine_of(lines: DataFrame) -> DataFrame:
    """Rejected lines of parsed lines, with their reason."""
    return lines.filter(F.col("status") != "ok").select(
        "building_id", "file_name", "time_text", "value_text", F.col("status").alias("reason")
    )


def ingest_readings(raw: DataFrame) -> DataFrame:
    """Typed readings (building_id, signal, ts, value, landed_at)."""
    return readings_of(parse_lines(raw))


def reject_summary(lines: DataFrame, n_examples: int = 3) -> DataFrame:
    """Per file and reason: quarantined lines, their share, example texts.

    Examples are the smallest distinct offending texts in code-point order,
    nulls shown as '<null>'. One aggregate over the lines by (file, status,
    offending text) serves both counts: valid lines collapse into one group
    per file, and the file total is a window over that small aggregate. A hot
    file never collects its lines in one task.
    """
    bad = F.col("status") != "ok"
    offending = F.when(F.col("status") == "bad_time", F.col("time_text")).otherwise(
        F.col("value_text")
    )
    texts = lines.groupBy(
        "building_id",
        "file_name",
        F.col("status").alias("reason"),
        F.when(bad, F.coalesce(offending, F.lit("<null>"))).alias("text"),
    ).agg(F.count(F.lit(1)).alias("n"))
    per_file = Window.partitionBy("building_id", "file_name")
    w = Window.partitionBy("building_id", "file_name", "reason").orderBy(
        F.col("text").cast("binary")
    )
    ranked = (
        texts.withColumn("n_file", F.sum("n").over(per_file))
        .filter(F.col("reason") != "ok")
        .withColumn("k", F.row_number().over(w))
    )
    summary = ranked.groupBy("building_id", "file_name", "reason").agg(
        F.sum("n").alias("n_lines"),
        F.first("n_file").alias("n_file"),
        F.transform(
            F.array_sort(
                F.collect_list(F.when(F.col("k") <= n_examples, F.col("text").cast("binary")))
            ),
            lambda b: b.cast("string"),
        ).alias("examples"),
    )
    return summary.select(
        "building_id",
        "file_name",
        "reason",
        F.col("n_lines").cast("bigint").alias("n_lines"),
        (F.col("n_lines") / F.col("n_file")).alias("share"),
        "examples",
    )


def compact_readings(readings: DataFrame) -> DataFrame:
    """One reading per series and timestamp: that of the latest export, ties to the greatest value.

    Lines are grouped per export first and then per timestamp, both as hash
    aggregates. ``n_lines`` counts the lines behind a reading; ``conflicting``
    marks those that disagreed on its value.
    """
    key = ["building_id", "signal", "ts"]
    per_export = readings.groupBy(*key, "landed_at").agg(
        F.max("value").alias("greatest"), F.min("value").alias("least"), F.count(F.lit(1)).alias("n")
    )
    latest = F.coalesce(F.max_by("greatest", "landed_at"), F.max("greatest"))
    return per_export.groupBy(*key).agg(
        F.when(latest == 0, 0.0).otherwise(latest).alias("value"),
        F.max("landed_at").alias("landed_at"),
        F.sum("n").alias("n_lines"),
        (F.min("least") < F.max("greatest")).alias("conflicting"),
    )


def duplicate_timestamps(readings: DataFrame) -> DataFrame:
    """Per series: readings, distinct timestamps, shared and conflicting ones.

    Two levels of aggregation: (series, ts) first, which spreads a hot series
    over its timestamps, then series.
    """
    per_ts = readings.groupBy("building_id", "signal", "ts").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("value").alias("n_values"),
    )
    return (
        per_ts.groupBy("building_id", "signal")
        .agg(
            F.sum("n").alias("n_readings"),
            F.count(F.lit(1)).alias("n_timestamps"),
            F.count_if(F.col("n") >= 2).alias("dup_timestamps"),
            F.count_if(F.col("n_values") >= 2).alias("conflicting_timestamps"),
        )
        .select(
            "building_id",
            "signal",
            F.col("n_readings").cast("bigint"),
            F.col("n_timestamps").cast("bigint"),
            F.col("dup_timestamps").cast("bigint"),
            F.col("conflicting_timestamps").cast("bigint"),
            (F.col("n_readings") - F.col("n_timestamps")).cast("bigint").alias("extra_lines"),
        )
    )


def late_arrival_report(readings: DataFrame) -> DataFrame:
    """Per series and UTC day of ts: lines by arrival delay class, and re-sent lines.

    A re-sent line is a line beyond the first of a (ts, value) pair that
    arrived with a different landed_at than that first one. Exact repeats
    with the same landed_at are not re-sends.
    """
    delay_s = F.unix_micros("landed_at") / 1e6 - F.unix_micros("ts") / 1e6
    pair = Window.partitionBy("building_id", "signal", "ts", "value")
    flagged = readings.select(
        "building_id",
        "signal",
        "ts",
        delay_s.alias("delay_s"),
        (F.col("landed_at") != F.min("landed_at").over(pair)).alias("is_resent"),
    )
    return flagged.groupBy("building_id", "signal", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count_if(F.col("delay_s") <= 86400).cast("bigint").alias("on_time"),
        F.count_if((F.col("delay_s") > 86400) & (F.col("delay_s") <= 3 * 86400)).cast("bigint").alias("late"),
        F.count_if(F.col("delay_s") > 3 * 86400).cast("bigint").alias("very_late"),
        F.count_if(F.col("delay_s") < 0).cast("bigint").alias("negative"),
        F.count_if("is_resent").cast("bigint").alias("resent"),
        (F.max("delay_s") / 3600.0).alias("max_delay_h"),
    )
