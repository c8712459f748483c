"""Readings as JSON messages, one per line, to replay their history into a live platform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ISO_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
MESSAGE_COLUMNS = ("timestamp", "device_id", "metric", "value", "unit")
MESSAGE_FIELDS = "timestamp string, device_id string, metric string, value double, unit string"


def replay_messages(readings: DataFrame, names: DataFrame) -> DataFrame:
    """The content of one message per reading of a signal that is ready for use: device_id, ts, metric, value and unit.

    ``names`` are classified signal names. A device is named by its building and
    the device of the signal's rule.
    """
    ready = names.filter("ready_for_use").select("signal", "device", "metric", "unit")
    device_id = F.concat("building_id", F.lit("/"), F.coalesce("device", F.lit(""))).alias("device_id")
    return readings.join(ready, "signal").select(device_id, "ts", "metric", "value", "unit")


def write_messages(messages: DataFrame, path: str) -> None:
    """Write messages as text files; over the files in name order, each device's are in time order.

    The texts are made after sorting, since they are many times the size of what they hold.
    """
    ordered = messages.orderBy("device_id", "ts").withColumn("timestamp", F.date_format("ts", ISO_MICROSECONDS))
    text = ordered.select(F.to_json(F.struct(*MESSAGE_COLUMNS)))
    text.write.mode("overwrite").option("lineSep", "\n").text(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Messages written by :func:`write_messages`, with the fields they hold."""
    text = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("message"))
    fields = text.select("message", F.from_json("message", MESSAGE_FIELDS).alias("m"))
    return fields.select(
        "m.device_id", "m.metric", F.col("m.timestamp").cast("timestamp").alias("ts"), "m.value", "m.unit", "message"
    )
