"""Electric load of buildings: comparison by floor area and a day-ahead forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators.sequence import global_rank

DEMAND = "real_P_Verbrauch_Haus"
OUTDOOR = "real_T_Aussen"
# Hours without any shortfall that count beside those observed, so that a few readings move a forecast little.
DAMPING_HOURS = 24


def hourly_load(readings: DataFrame, demand: str = DEMAND) -> DataFrame:
    """Mean demand per building and UTC hour."""
    return (
        readings.filter(F.col("signal") == demand)
        .groupBy("building_id", F.date_trunc("hour", "ts").alias("hour_utc"))
        .agg(F.avg("value").alias("actual"))
    )


def json_number(text: F.Column, key: str) -> F.Column:
    """The number under ``key`` of a JSON object, null for broken JSON and for any other type."""
    # The parser stops after the first value; within a list, text behind it makes the whole invalid.
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    kind = F.schema_of_variant(F.try_variant_get(parsed, f"$[0].{key}", "variant"))
    return F.when(kind.rlike("^(BIGINT|DOUBLE|DECIMAL)"), F.try_variant_get(parsed, f"$[0].{key}", "double"))


def building_benchmark(readings: DataFrame, buildings: DataFrame, demand: str = DEMAND) -> DataFrame:
    """Mean load per floor area of every building, ranked in the fleet and within its tenant.

    Buildings without a load or a floor area are listed without ranks.
    """
    load = hourly_load(readings, demand).groupBy("building_id").agg(F.avg("actual").alias("mean_kw"))
    area = json_number(F.col("metadata"), "area_m2")
    rated = (
        buildings.select("building_id", "tenant_id", F.when(area > 0, area).alias("area_m2"))
        .join(load, "building_id", "left")
        .withColumn("w_per_m2", 1000.0 * F.col("mean_kw") / F.col("area_m2"))
    )
    greatest_first = (F.desc_nulls_last("w_per_m2"), F.asc("building_id"))
    placed = F.col("w_per_m2").isNotNull()
    tenant = Window.partitionBy("tenant_id").orderBy(*greatest_first)
    return global_rank(rated, *greatest_first, name="fleet_rank").select(
        *rated.columns,
        F.when(placed, F.col("fleet_rank")).alias("fleet_rank"),
        F.when(placed, F.row_number().over(tenant).cast("bigint")).alias("tenant_rank"),
    )


def load_forecast_backtest(hourly: DataFrame, first_day: str = "2024-01-01", min_days: int = 28) -> DataFrame:
    """Each building's hourly load with the forecast made at the start of its day.

    ``hourly`` are rows of :func:`hourly_load`.

    The pattern is the median load of the same weekday and hour over the last
    four weeks. Where an outage leaves none, it is that of the same hour on any
    of the last 28 days, else the mean of all earlier days. Loads drift with the
    seasons, so the forecast adds what the patterns of the last week were short
    of. Every window ends with the day before, so nothing of the forecast day is
    used. ``naive`` is the load exactly a week earlier.
    """
    hours = hourly.withColumn("day", F.unix_date(F.to_date("hour_utc")))
    clock = F.hour("hour_utc")
    week_hour = Window.partitionBy("building_id", clock, F.col("day") % 7).orderBy("day")
    day_hour = Window.partitionBy("building_id", clock).orderBy("day")
    days = hours.groupBy("building_id", "day").agg(F.sum("actual").alias("total"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("building_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    history = days.select(
        "building_id",
        "day",
        F.count(F.lit(1)).over(earlier).alias("n_days"),
        (F.sum("total").over(earlier) / F.sum("n").over(earlier)).alias("usual"),
    )
    patterns = (
        hours.withColumns(
            {
                "naive": F.avg("actual").over(week_hour.rangeBetween(-7, -7)),
                "weekly": F.percentile("actual", 0.5).over(week_hour.rangeBetween(-28, -1)),
                "daily": F.avg("actual").over(day_hour.rangeBetween(-28, -1)),
            }
        )
        .join(history, ["building_id", "day"])
        .withColumn("pattern", F.coalesce("weekly", "daily", "usual"))
    )
    last_week = Window.partitionBy("building_id").orderBy("day").rangeBetween(-7, -1)
    short = patterns.groupBy("building_id", "day").agg(
        F.sum(F.col("actual") - F.col("pattern")).alias("short"), F.count("pattern").alias("n")
    )
    drift = short.select(
        "building_id", "day", (F.sum("short").over(last_week) / (F.sum("n").over(last_week) + DAMPING_HOURS)).alias("drift")
    )
    judged = (F.col("n_days") >= min_days) & (F.col("day") >= F.unix_date(F.lit(first_day).cast("date")))
    return patterns.filter(judged).join(drift, ["building_id", "day"]).select(
        "building_id",
        "hour_utc",
        "actual",
        "naive",
        (F.col("pattern") + F.coalesce("drift", F.lit(0.0))).alias("forecast"),
    )


def weather_adjusted_load(
    readings: DataFrame,
    demand: str = DEMAND,
    outdoor: str = OUTDOOR,
    baseline_from: str = "2023-10-01",
    baseline_to: str = "2023-12-31",
    min_days: int = 10,
) -> DataFrame:
    """Each building's daily load against what outdoor temperature and kind of day explain.

    Weekdays and weekends have a least-squares line each of daily load against
    daily temperature, fitted to the baseline period. Days count whose load and
    temperature are both known, as means over their hours. ``alert`` marks days
    with an excess of more than three standard deviations of the baseline. There
    is no expectation where fewer than ``min_days`` baseline days exist, or all
    had the same temperature.
    """
    hour = readings.filter(F.col("signal").isin(demand, outdoor)).groupBy(
        "building_id", "signal", F.date_trunc("hour", "ts").alias("hour_utc")
    )
    hours = hour.agg(F.avg("value").alias("value"))
    mean_of = lambda signal: F.avg(F.when(F.col("signal") == signal, F.col("value")))
    days = hours.groupBy("building_id", F.to_date("hour_utc").alias("day")).agg(
        mean_of(demand).alias("load_kw"), mean_of(outdoor).alias("temp_mean")
    )
    in_baseline = F.col("day").between(F.lit(baseline_from).cast("date"), F.lit(baseline_to).cast("date"))
    known = (
        days.dropna()
        .withColumn("weekend", F.dayofweek("day").isin(1, 7))
        .withColumn("_temp", F.when(in_baseline, F.col("temp_mean")))
    )
    alike = Window.partitionBy("building_id", "weekend")
    fitted = (F.count("_temp").over(alike) >= min_days) & (F.min("_temp").over(alike) < F.max("_temp").over(alike))
    slope = F.regr_slope("load_kw", "_temp").over(alike)
    intercept = F.regr_intercept("load_kw", "_temp").over(alike)
    expected = known.withColumn("expected_kw", F.when(fitted, intercept + slope * F.col("temp_mean")))
    judged = expected.withColumn("excess_kw", F.col("load_kw") - F.col("expected_kw"))
    usual = F.stddev_samp(F.when(F.col("_temp").isNotNull(), F.col("excess_kw"))).over(alike)
    alert = (F.col("excess_kw") > 0.001) & (F.col("excess_kw") > 3 * usual)
    return judged.withColumn("alert", alert).drop("_temp")
