"""Session settings the operators rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


# Texts range from a word to many thousands, so the rows that Python gets at once are bounded by their size.
PYTHON_BATCH_BYTES = 8 << 20
# Compressed readings take about ten bytes each, and a task that sorts or groups them many times as much. So
# tasks get far less at once than by Spark's defaults, whatever the size of the table.
TASK_BYTES = 8 << 20
# Readings for which one more shuffle partition is made.
PARTITION_READINGS = 400_000


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC.

    Hour, day and month buckets are UTC by definition; local calendars are
    derived explicitly with ``from_utc_timestamp``. AQE is switched on so that
    small build sides (name catalogs, per-series summaries) are broadcast only
    when their measured runtime size is below the broadcast threshold, and
    skewed shuffle partitions are split.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(PYTHON_BATCH_BYTES))
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_dir(spark))
    return spark


def bound_tasks(spark: SparkSession, n_readings: int) -> None:
    """Let the number of tasks grow with the readings, and not what each of them holds in memory.

    Partitions of a shuffle that turn out small are put together again, up to ``TASK_BYTES``.
    """
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_readings // PARTITION_READINGS)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(TASK_BYTES))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(2 * TASK_BYTES))


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    Taken from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh temporary folder; a cluster session must name a
    shared folder, since executors on other machines cannot see a local one.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.sparkContext.getCheckpointDir()
    if conf:
        return conf.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        # spark.checkpoint.dir is fixed once the context starts; the local
        # fallback is recorded as the context's checkpoint folder instead.
        path = tempfile.mkdtemp(prefix="meterflow-")
        spark.sparkContext.setCheckpointDir(path)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; name a folder shared by all executors"
    )


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work folder for one run of one job."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"
