"""Structured Streaming over export batches as they land.

The source is a folder into which export batches (raw lines, as in the
``raw_readings`` table) land as Parquet files, oldest first; each trigger
takes the next file, or the next few. Parsing is the same column expression as the batch
ingestion, so streaming and batch agree line by line.

Two jobs:

* :func:`run_latest_state` keeps the latest valid reading of every series.
  State is a streaming aggregate (a max over (ts, value, earliest arrival))
  kept in the checkpoint. Each micro-batch writes the series it changed to a
  log, and every few batches the log is merged into a snapshot. Both are named
  after the batch id, so a replayed batch rewrites the same files and a restart
  neither loses nor duplicates anything.
* :func:`run_hourly` keeps hourly aggregates. A line is admitted while its
  landing time is before its hour's end plus the allowed lateness. Time is what
  the arrivals say, not the readings: a meter whose clock runs ahead closes no
  hour of any other. Each micro-batch merges its distinct readings with those
  of the hours still open, appends the rows of the hours that arrivals have
  closed, which never change again, and keeps the readings of the others beside
  the checkpoint. Lines that arrive too late are counted per series. All of
  it is named after the batch id as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.operators.ingest import parse_lines
from meterflow.operators.store import committed_folders
from meterflow.session import prepare

RAW_SCHEMA = T.StructType(
    [
        T.StructField("building_id", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("blank_col", T.StringType()),
        T.StructField("time_text", T.StringType()),
        T.StructField("value_text", T.StringType()),
        T.StructField("field_text", T.StringType()),
        T.StructField("measurement", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

SERIES = ["building_id", "signal"]
LATENESS_DAYS = 3
# How far arrivals may be out of order between files. An hour closes that much after its last admission.
ARRIVAL_DISORDER_MICROS = 3_600_000_000
# Micro-batches between two snapshots of the latest state.
COMPACT_EVERY = 10
# The latest state has one small row per series. Each micro-batch opens, commits and logs every partition of it.
STATE_PARTITIONS = 16

STATE_SCHEMA = (
    "building_id string, signal string, ts timestamp, value double, landed_at timestamp, n_seen bigint, batch_id bigint"
)
HOUR = "building_id string, signal string, hour_utc timestamp"
OPEN_SCHEMA = f"{HOUR}, ts timestamp, value double"
PASSED_SCHEMA = "passed bigint"
FIRST_MICROS = -(2**63)
LATE_SCHEMA = "building_id string, signal string, late_lines bigint"
HOURLY_SCHEMA = (
    f"{HOUR}, n bigint, value_sum double, value_min double, value_max double, value_mean double, last_value double"
)


def landing_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Parsed valid lines of the export batches landing in ``source_dir``."""
    prepare(spark)
    raw = (
        spark.readStream.schema(RAW_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )
    return parse_lines(raw)


# --------------------------------------------------------------------------
# latest state per series
# --------------------------------------------------------------------------


def latest_state_updates(lines: DataFrame) -> DataFrame:
    """Streaming aggregate: per series, the greatest (ts, value), its first arrival, lines seen.

    Valid lines are unpacked from an array instead of filtered: Spark would
    parse each text once for the filter and again for the columns.
    """
    reading = F.struct("ts", "value", (-F.unix_micros("landed_at")).alias("neg_landed"))
    valid = lines.select(*SERIES, F.explode(F.when(F.col("status") == "ok", F.array(reading))).alias("reading"))
    return valid.groupBy(*SERIES).agg(F.max("reading").alias("best"), F.count(F.lit(1)).alias("n_seen")).select(
        *SERIES,
        F.col("best.ts").alias("ts"),
        F.col("best.value").alias("value"),
        F.timestamp_micros(-F.col("best.neg_landed")).alias("landed_at"),
        "n_seen",
    )


def latest_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """The state table: the last snapshot, overlaid with the changes logged since."""
    snapshots = committed_folders(spark, f"{out_dir}/snapshots")[-1:]
    since = snapshots[0].rsplit("/", 1)[-1] if snapshots else ""
    changes = [v for v in committed_folders(spark, f"{out_dir}/changes") if v.rsplit("/", 1)[-1] > since]
    if not snapshots and not changes:
        return spark.createDataFrame([], STATE_SCHEMA).drop("batch_id")
    rows = spark.read.schema(STATE_SCHEMA).parquet(*snapshots, *changes)
    newest = F.max_by(F.struct("ts", "value", "landed_at", "n_seen"), "batch_id").alias("newest")
    return rows.groupBy(*SERIES).agg(newest).select(*SERIES, "newest.*")


def run_latest_state(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    compact_every: int = COMPACT_EVERY,
    files_per_trigger: int = 1,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Run the latest-state stream over everything landed, then return the state table.

    The state has at most ``state_partitions`` partitions; a checkpoint keeps the number it began with.
    """
    updates = latest_state_updates(landing_stream(spark, source_dir, files_per_trigger))

    def log_changes(batch: DataFrame, batch_id: int) -> None:
        version = f"v-{batch_id:012d}"
        numbered = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        numbered.write.mode("overwrite").parquet(f"{out_dir}/changes/{version}")
        if batch_id % compact_every == compact_every - 1:
            merged = latest_state(spark, out_dir).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            merged.write.mode("overwrite").parquet(f"{out_dir}/snapshots/{version}")

    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(log_changes)
        .trigger(availableNow=True)
    )
    # A query takes a copy of the session's settings when it starts.
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(min(int(partitions), state_partitions)))
    try:
        query = writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    query.awaitTermination()
    return latest_state(spark, out_dir)


# --------------------------------------------------------------------------
# hourly aggregates with bounded lateness
# --------------------------------------------------------------------------


def _closing(lateness_days: int) -> Column:
    """When the hour of a line stops admitting arrivals."""
    return F.col("hour_utc") + F.expr(f"INTERVAL {lateness_days} DAYS 1 HOURS")


def admitted_and_late(lines: DataFrame, lateness_days: int = LATENESS_DAYS) -> tuple[DataFrame, DataFrame]:
    """Valid lines with their hour, split into those that arrived in time and those that did not."""
    valid = lines.filter(F.col("status") == "ok").withColumn("hour_utc", F.date_trunc("hour", "ts"))
    in_time = F.col("landed_at") < _closing(lateness_days)
    return valid.filter(in_time), valid.filter(~in_time)


def hourly_values(readings: DataFrame) -> DataFrame:
    """The aggregates of each hour's distinct readings (columns hour_utc, ts and value).

    Readings are grouped per timestamp first, so that the last value, ties to the
    largest, comes from a hash aggregate.
    """
    per_time = readings.groupBy(*SERIES, "hour_utc", "ts").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("value").alias("total"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    return per_time.groupBy(*SERIES, "hour_utc").agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("value_sum"),
        F.min("least").alias("value_min"),
        F.max("greatest").alias("value_max"),
        (F.sum("total") / F.sum("n")).alias("value_mean"),
        F.max_by("greatest", "ts").alias("last_value"),
    )


def _newest(spark: SparkSession, folder: str, schema: str, before: str | None = None) -> DataFrame:
    """The newest table in ``folder`` that a micro-batch wrote, or the newest before version ``before``."""
    versions = [v for v in committed_folders(spark, folder) if before is None or v.rsplit("/", 1)[-1] < before]
    return spark.read.schema(schema).parquet(versions[-1]) if versions else spark.createDataFrame([], schema)


def run_hourly(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    lateness_days: int = LATENESS_DAYS,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Run the hourly stream over everything landed; return the rows of all closed hours.

    The rows are appended to ``out_dir/hourly``, one folder per micro-batch, and
    the counts of late lines are in ``out_dir/late_lines``.
    """
    closes = F.unix_micros(_closing(lateness_days))
    columns = [*SERIES, "hour_utc", "ts", "value"]

    def close_hours(batch: DataFrame, batch_id: int) -> None:
        version = f"v-{batch_id:012d}"
        held = _newest(spark, f"{checkpoint_dir}/open_readings", OPEN_SCHEMA, version)
        counted = _newest(spark, f"{out_dir}/late_lines", LATE_SCHEMA, version)
        # Hours are closed up to here: the newest arrival, less what arrivals may be out of order.
        passed = _newest(spark, f"{checkpoint_dir}/passed", PASSED_SCHEMA, version).first()
        passed_before = passed[0] if passed else FIRST_MICROS
        lines = batch.select(*SERIES, "ts", "value", "landed_at", "status").persist()
        newest = lines.agg(F.unix_micros(F.max("landed_at")) - ARRIVAL_DISORDER_MICROS).first()[0]
        passed_now = max(passed_before, FIRST_MICROS if newest is None else newest)

        admitted, late = admitted_and_late(lines, lateness_days)
        late = late.union(admitted.filter(closes <= passed_before)).groupBy(*SERIES)
        counts = counted.union(late.agg(F.count(F.lit(1)))).groupBy(*SERIES).agg(F.sum("late_lines").alias("late_lines"))
        counts.write.mode("overwrite").parquet(f"{out_dir}/late_lines/{version}")

        arrived = admitted.filter(closes > passed_before).select(*columns)
        # One exchange serves the distinct readings and the aggregates of their hours.
        readings = held.union(arrived).repartition(*SERIES, "hour_utc").distinct()
        closed = hourly_values(readings.filter(closes <= passed_now))
        closed.write.mode("overwrite").parquet(f"{out_dir}/hourly/{version}")
        still_open = readings.filter(closes > passed_now)
        still_open.write.mode("overwrite").parquet(f"{checkpoint_dir}/open_readings/{version}")
        spark.createDataFrame([(passed_now,)], PASSED_SCHEMA).write.mode("overwrite").parquet(
            f"{checkpoint_dir}/passed/{version}"
        )
        lines.unpersist()

    query = (
        landing_stream(spark, source_dir, files_per_trigger)
        .writeStream.option("checkpointLocation", f"{checkpoint_dir}/hourly")
        .foreachBatch(close_hours)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    written = committed_folders(spark, f"{out_dir}/hourly")
    return spark.read.schema(HOURLY_SCHEMA).parquet(*written) if written else spark.createDataFrame([], HOURLY_SCHEMA)


def open_hours(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """The hours that still admit lines, as the stream's last run left them."""
    return hourly_values(_newest(spark, f"{checkpoint_dir}/open_readings", OPEN_SCHEMA))


def late_line_counts(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The latest count of lines dropped as too late, per series."""
    versions = committed_folders(spark, f"{out_dir}/late_lines")
    return spark.read.parquet(versions[-1]) if versions else None


def all_hourly(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    lateness_days: int = LATENESS_DAYS,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Hourly rows over everything landed so far: the closed hours, and the open ones as they stand."""
    checkpoint = f"{work_dir}/_checkpoint"
    closed = run_hourly(spark, source_dir, f"{work_dir}/out", checkpoint, lateness_days, files_per_trigger)
    return closed.unionByName(open_hours(spark, checkpoint))
