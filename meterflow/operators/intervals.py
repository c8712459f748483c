"""Time that readings cover: running periods of devices, and import by tariff.

Like :mod:`meterflow.operators.sequence`, both work within UTC-hour buckets
and carry only a summary of each bucket over to its neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.numeric import ratio
from meterflow.operators.sequence import SERIES, collapse_repeats

MAX_GAP_S = 3600.0
GRID_IMPORT = "real_P_Netzbezug"
HIGH_TARIFF = "real_Hochtarif_aktiv"


def _seconds(start, end) -> F.Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def is_device_run(signal: F.Column) -> F.Column:
    """Signals above 0 while a CHP unit runs or a heat pump defrosts."""
    return (signal == "greal_P_BHKW_el") | F.lower(signal).contains("abtau")


def operating_cycles(readings: DataFrame, max_gap_s: float = MAX_GAP_S) -> DataFrame:
    """Every longest run of consecutive readings above 0, with the pause before it.

    A gap of more than ``max_gap_s`` between readings ends a run. Runs are
    found within each hour; only the first and last run of an hour can continue
    into its neighbours, and only those are put in order per series.
    """
    hour = Window.partitionBy(*SERIES, "bucket")
    by_time = hour.orderBy("ts")
    on = F.col("value") > 0
    breaks = (F.lag(on).over(by_time) != on) | (_seconds(F.lag("ts").over(by_time), F.col("ts")) > max_gap_s)
    runs = (
        collapse_repeats(readings, keep="max")
        .withColumns({"on": on, "starts": F.coalesce(breaks, F.lit(True)).cast("int")})
        .withColumn("run", F.sum("starts").over(by_time))
        .groupBy(*SERIES, "bucket", "run", "on")
        .agg(F.min("ts").alias("start"), F.max("ts").alias("end"), F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))
        .withColumn("edge", (F.col("run") == 1) | (F.col("run") == F.max("run").over(hour)))
    )
    # Within an hour the runs are apart already; "inner" ones keep a number of their own.
    order = Window.partitionBy(*SERIES, "edge").orderBy("start")
    continues = (
        F.col("edge")
        & F.lag("on").over(order)
        & F.col("on")
        & (F.lag("bucket").over(order) != F.col("bucket"))
        & (_seconds(F.lag("end").over(order), F.col("start")) <= max_gap_s)
    )
    cycles = (
        runs.withColumn("begins", (~F.coalesce(continues, F.lit(False))).cast("int"))
        .withColumn("cycle", F.sum("begins").over(order))
        .filter("on")
        .groupBy(*SERIES, "edge", "cycle")
        .agg(
            F.min("start").alias("cycle_start"),
            F.max("end").alias("cycle_end"),
            F.sum("n").alias("n_readings"),
            F.sum("total").alias("total"),
        )
    )
    previous_end = F.lag("cycle_end").over(Window.partitionBy(*SERIES).orderBy("cycle_start"))
    return cycles.select(
        *SERIES,
        "cycle_start",
        "cycle_end",
        _seconds("cycle_start", "cycle_end").alias("run_s"),
        "n_readings",
        (F.col("total") / F.col("n_readings")).alias("mean_value"),
        _seconds(previous_end, F.col("cycle_start")).alias("pause_s"),
    )


def tariff_import(readings: DataFrame, power: str = GRID_IMPORT, flag: str = HIGH_TARIFF,
                  max_gap_s: float = MAX_GAP_S) -> DataFrame:
    """Monthly grid import of each building under the high and the low tariff.

    A power reading holds until the next one, unless that is more than
    ``max_gap_s`` away. Its tariff is the latest flag at or before it, and
    'unknown' if that flag is older than ``max_gap_s``. Both signals are lined
    up by one aggregate per timestamp, so no join compares readings in time.
    """
    def of(signal: str):
        return F.max(F.when(F.col("signal") == signal, F.col("value")))

    points = (
        readings.filter(F.col("signal").isin(power, flag))
        .withColumn("bucket", F.date_trunc("hour", "ts"))
        .repartition("building_id", "bucket")
        .groupBy("building_id", "bucket", "ts")
        .agg(of(power).alias("kw"), of(flag).alias("flag"))
        .withColumns(
            {
                "kw_at": F.when(F.col("kw").isNotNull(), F.col("ts")),
                "flagged": F.when(F.col("flag").isNotNull(), F.struct("ts", "flag")),
            }
        )
    )
    building = Window.partitionBy("building_id")
    before = building.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    after = building.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    hours = (
        points.groupBy("building_id", "bucket")
        .agg(F.min("kw_at").alias("first_kw"), F.max("flagged").alias("last_flag"))
        .select(
            "building_id",
            "bucket",
            F.last("first_kw", ignorenulls=True).over(after).alias("later_kw"),
            F.last("last_flag", ignorenulls=True).over(before).alias("earlier_flag"),
        )
    )
    hour = Window.partitionBy("building_id", "bucket")
    so_far = hour.orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    to_come = hour.orderBy(F.desc("ts")).rowsBetween(Window.unboundedPreceding, -1)
    held = (
        points.withColumns(
            {
                "next_kw": F.last("kw_at", ignorenulls=True).over(to_come),
                "latest_flag": F.last("flagged", ignorenulls=True).over(so_far),
            }
        )
        .filter(F.col("kw").isNotNull())
        .join(hours, ["building_id", "bucket"])
    )
    seconds = _seconds(F.col("ts"), F.coalesce("next_kw", "later_kw"))
    tariff_flag = F.coalesce("latest_flag", "earlier_flag")
    recent = _seconds(tariff_flag["ts"], F.col("ts")) <= max_gap_s
    timed = held.select(
        "building_id",
        F.last_day("ts").alias("month"),
        F.when(recent & (tariff_flag["flag"] > 0), "high").when(recent, "low").otherwise("unknown").alias("tariff"),
        F.when(seconds <= max_gap_s, seconds / 3600.0).otherwise(0.0).alias("hours"),
        "kw",
    )
    months = timed.groupBy("building_id", "month", "tariff").agg(
        F.sum("hours").alias("hours"), F.sum(F.col("kw") * F.col("hours")).alias("kwh")
    )
    total = F.sum("kwh").over(Window.partitionBy("building_id", "month"))
    return months.withColumn("share_pct", ratio(100.0 * F.col("kwh"), total))
