"""Battery health from energy counters and cluster voltages, and what a battery could have saved."""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.numeric import ratio
from meterflow.operators.intervals import HIGH_TARIFF
from meterflow.operators.load import DEMAND

CHARGED = "greal_E_Batt_geladen"
DISCHARGED = "greal_E_Batt_entladen"
CLUSTERS = tuple(f"grealcluster_{k}_U" for k in range(1, 5))
BASELINE = ("2023-10-01", "2023-12-31")


def battery_round_trip(readings: DataFrame, charged: str = CHARGED, discharged: str = DISCHARGED) -> DataFrame:
    """Energy given back per energy stored, by day and by month.

    An hour's energy is the counter's rise within that hour. Daily ratios are
    not clipped, since a day can give back what an earlier day stored; the
    month's ratio is that of its sums.
    """
    hours = (
        readings.filter(F.col("signal").isin(charged, discharged))
        .groupBy("building_id", "signal", F.date_trunc("hour", "ts").alias("hour_utc"))
        .agg((F.max("value") - F.min("value")).alias("kwh"))
    )

    def energy(signal: str):
        return F.sum(F.when(F.col("signal") == signal, F.col("kwh")).otherwise(0.0))

    days = hours.groupBy("building_id", F.to_date("hour_utc").alias("day")).agg(
        energy(charged).alias("charged_kwh"), energy(discharged).alias("discharged_kwh")
    )
    month = Window.partitionBy("building_id", F.last_day("day"))
    return days.select(
        "*",
        ratio(F.col("discharged_kwh"), F.col("charged_kwh")).alias("efficiency"),
        ratio(F.sum("discharged_kwh").over(month), F.sum("charged_kwh").over(month)).alias("month_efficiency"),
    )


def battery_cluster_divergence(readings: DataFrame, clusters=CLUSTERS, baseline=BASELINE, deviations: float = 3.0) -> DataFrame:
    """Days on which cluster voltages lie further apart than in the baseline period.

    The spread of a day is the range of the clusters' daily means. Days with
    fewer than two clusters have no row. Without two baseline days, or when
    the baseline never varies, no day can be judged and ``alert`` is null.
    """
    means = (
        readings.filter(F.col("signal").isin(*clusters))
        .groupBy("building_id", "signal", F.to_date("ts").alias("day"))
        .agg(F.avg("value").alias("mean"))
    )
    days = (
        means.groupBy("building_id", "day")
        .agg(
            F.count(F.lit(1)).alias("n_clusters"),
            (F.max("mean") - F.min("mean")).alias("spread"),
            F.min(F.struct("mean", "signal"))["signal"].alias("weakest"),
        )
        .filter(F.col("n_clusters") >= 2)
    )
    first, last = (F.lit(day).cast("date") for day in baseline)
    usual = F.when(F.col("day").between(first, last), F.col("spread"))
    building = Window.partitionBy("building_id")
    judged = days.select(
        "*",
        F.when(F.count(usual).over(building) >= 2, F.avg(usual).over(building)).alias("baseline_mean"),
        F.stddev_samp(usual).over(building).alias("baseline_std"),
    )
    limit = F.col("baseline_mean") + deviations * F.col("baseline_std")
    return judged.withColumn("alert", F.when(F.col("baseline_std") > 0, F.col("spread") > limit))


@dataclass(frozen=True)
class BatteryLimits:
    """What a battery can do: contents and hourly energy in kWh, and the share of drawn energy that it stores."""

    least_kwh: float = 10.0
    most_kwh: float = 95.0
    hourly_kwh: float = 25.0
    stored_share: float = 0.85


def battery_dispatch(
    readings: DataFrame, limits: BatteryLimits = BatteryLimits(), demand: str = DEMAND, high_tariff: str = HIGH_TARIFF
) -> DataFrame:
    """Grid energy per building and day, had a battery served the demand of high-tariff hours.

    Hours count that have readings of both demand and the tariff flag. In
    low-tariff hours the battery draws all it can hold, in high-tariff hours it
    covers all the demand it can, so that no other schedule needs less
    high-tariff energy. Its contents start at the least and last over missing
    hours. Each building's hours, not its readings, are replayed in order.
    """
    hour = readings.filter(F.col("signal").isin(demand, high_tariff)).groupBy(
        "building_id", F.date_trunc("hour", "ts").alias("hour_utc")
    )
    mean_of = lambda signal: F.avg(F.when(F.col("signal") == signal, F.col("value")))
    hours = hour.agg(mean_of(demand).alias("load"), mean_of(high_tariff).alias("flag")).dropna()
    hours = hours.select(
        "building_id", "hour_utc", F.greatest("load", F.lit(0.0)).alias("kwh"), (F.col("flag") > 0).alias("high")
    )

    def replayed(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("hour_utc")
        stored, drawn, given, contents = limits.least_kwh, [], [], []
        for kwh, high in zip(rows["kwh"], rows["high"]):
            given.append(min(kwh, limits.hourly_kwh, stored - limits.least_kwh) if high else 0.0)
            drawn.append(0.0 if high else min(limits.hourly_kwh, (limits.most_kwh - stored) / limits.stored_share))
            stored = min(limits.most_kwh, max(limits.least_kwh, stored - given[-1] + drawn[-1] * limits.stored_share))
            contents.append(stored)
        return rows.assign(drawn=drawn, given=given, stored=contents)

    schema = "building_id string, hour_utc timestamp, kwh double, high boolean, drawn double, given double, stored double"
    served = hours.groupBy("building_id").applyInPandas(replayed, schema)
    high_kwh, low_kwh = (F.sum(F.when(F.col("high") == high, F.col("kwh")).otherwise(0.0)) for high in (True, False))
    return served.groupBy("building_id", F.to_date("hour_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("n_hours"),
        high_kwh.alias("high_kwh"),
        low_kwh.alias("low_kwh"),
        (high_kwh - F.sum("given")).alias("high_import_kwh"),
        (low_kwh + F.sum("drawn")).alias("low_import_kwh"),
        F.max_by("stored", "hour_utc").alias("stored_kwh"),
    )
