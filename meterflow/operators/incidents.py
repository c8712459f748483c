"""One list of incidents from the findings of separate fault checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEVICE = ["building_id", "device"]


def findings(gaps: DataFrame, stuck: DataFrame, deviations: DataFrame) -> DataFrame:
    """The intervals that the checks found: building_id, signal, kind, start and end.

    Takes the rows of ``profile.gap_scan``, ``profile.stuck_sensors`` and
    ``energy.control_chart_alerts``. A sensor that rests at 0 is no fault; a
    deviation lasts for its hour.
    """
    series = ("building_id", "signal")
    hour_end = F.col("hour_utc") + F.expr("INTERVAL 1 HOUR")
    return (
        gaps.select(*series, F.lit("gap").alias("kind"), F.col("gap_start").alias("start"), F.col("gap_end").alias("end"))
        .union(stuck.filter("value <> 0").select(*series, F.lit("stuck"), "run_start", "run_end"))
        .union(deviations.select(*series, F.lit("deviation"), "hour_utc", hour_end))
    )


def incident_log(found: DataFrame, signals: DataFrame) -> DataFrame:
    """Findings of one building and device that overlap or touch, merged into one incident each.

    ``signals`` has signal, device, exclude and rule. Excluded signals have no
    incidents, nor have those with rule 'last', which are written only when they
    change. A signal without a device is its own.
    """
    watched = signals.filter(~F.col("exclude") & (F.col("rule") != "last"))
    device = F.coalesce(F.nullif("device", F.lit("")), "signal").alias("device")
    placed = found.join(watched.select("signal", device), "signal")
    in_order = Window.partitionBy(*DEVICE).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")
    numbered = placed.withColumn("apart", apart).withColumn(
        "incident", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*DEVICE, "incident").agg(
        F.min("start").alias("incident_start"),
        F.max("end").alias("incident_end"),
        F.count(F.lit(1)).alias("n_findings"),
        F.array_sort(F.collect_set("kind")).alias("kinds"),
        F.array_sort(F.collect_set("signal")).alias("signals"),
    ).drop("incident")
