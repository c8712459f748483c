"""Energy indicators on hourly tables.

Inputs are hourly rows (building_id, signal, hour_utc, value) unless stated.
Days, weeks and months are UTC; only the local-calendar profiles use the
building's zone. Signal roles are parameters. Daily and monthly tables are
bounded per building by its time span, so windows over them partition by
building (or series) safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions.calendar import season, week_ending_sunday
from meterflow.functions.numeric import clip, ratio
from meterflow.operators.resample import calendar_bins

SERIES = ["building_id", "signal"]


def _day(col: str = "hour_utc") -> F.Column:
    return F.to_date(F.col(col))


def _dense_days(daily: DataFrame, keys=("building_id",)) -> DataFrame:
    """Every day from the first to the last day of ``daily`` per key."""
    keys = list(keys)
    bounds = daily.groupBy(*keys).agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    return bounds.select(*keys, F.explode(F.sequence("d0", "d1")).alias("day"))


def fill_days(daily: DataFrame, value_cols, keys=("building_id",)) -> DataFrame:
    """Insert the missing days between a key's days, with the values set to 0.

    Each row is expanded to itself plus the days up to the next row's day,
    found with ``lead`` over the key's daily rows (bounded by its span), so
    no self-join (and no second scan of the source) is needed.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("day")
    with_next = daily.withColumn("_next", F.lead("day").over(w))
    expanded = with_next.select(
        "*",
        F.explode(
            F.sequence(F.col("day"), F.coalesce(F.date_sub(F.col("_next"), 1), F.col("day")))
        ).alias("_d"),
    )
    return expanded.select(
        *keys,
        F.col("_d").alias("day"),
        *[
            F.when(F.col("_d") == F.col("day"), F.coalesce(F.col(c), F.lit(0.0))).otherwise(F.lit(0.0)).alias(c)
            for c in value_cols
        ],
    )


def daily_meter_energy(hours: DataFrame, heat_like: str = "waerme_wp", elec_like: str = "strom_wp") -> DataFrame:
    """Daily heat and electricity of heat pumps from raw hour aggregates.

    ``hours`` is :func:`meterflow.operators.resample.hour_aggregate` output;
    the hourly value is max - min (the delta rule) whatever the category.
    Days are dense per building from its first to last day with a value;
    missing sums are 0.
    """
    low = F.lower(F.col("signal"))
    is_heat = low.contains(heat_like)
    is_elec = low.contains(elec_like)
    # n > 0 implies a valid hour; filtering on the aggregate output keeps
    # the parse from being re-evaluated in a pushed-down filter
    hv = hours.filter((is_heat | is_elec)).filter(F.col("n") > 0).select(
        "building_id",
        _day().alias("day"),
        is_heat.alias("is_heat"),
        is_elec.alias("is_elec"),
        F.greatest(F.col("v_max") - F.col("v_min"), F.lit(0.0)).alias("v"),
    )
    daily = hv.groupBy("building_id", "day").agg(
        F.sum(F.when(F.col("is_heat"), F.col("v"))).alias("heat"),
        F.sum(F.when(F.col("is_elec"), F.col("v"))).alias("elec"),
    )
    return fill_days(
        daily.select("building_id", "day", F.col("heat").alias("heat_kwh"), F.col("elec").alias("elec_kwh")),
        ["heat_kwh", "elec_kwh"],
    )


def daily_cop(daily: DataFrame, window_days: int = 14, min_days: int = 7) -> DataFrame:
    """COP clipped to [0, 8] (null without electricity) and its trailing mean.

    ``daily`` is dense in days, so a rows frame is a calendar-day frame.
    """
    cop = clip(ratio(F.col("heat_kwh"), F.col("elec_kwh")), 0.0, 8.0)
    w = Window.partitionBy("building_id").orderBy("day").rowsBetween(-(window_days - 1), 0)
    with_cop = daily.withColumn("cop", cop)
    return with_cop.withColumn(
        "cop_14d", F.when(F.count("cop").over(w) >= min_days, F.avg("cop").over(w))
    )


def filtered_cop(daily: DataFrame, min_kwh: float = 0.1, lo: float = 0.5, hi: float = 8.0,
                 window_rows: int = 7, min_rows: int = 3) -> DataFrame:
    """COP on days with both sums above ``min_kwh``, with a trailing mean over kept days."""
    kept = daily.filter((F.col("heat_kwh") > min_kwh) & (F.col("elec_kwh") > min_kwh))
    kept = kept.withColumn("cop", clip(F.col("heat_kwh") / F.col("elec_kwh"), lo, hi))
    w = Window.partitionBy("building_id").orderBy("day").rowsBetween(-(window_rows - 1), 0)
    return kept.withColumn("cop_7", F.when(F.count("cop").over(w) >= min_rows, F.avg("cop").over(w)))


def cop_summary(cop_days: DataFrame) -> DataFrame:
    """Monthly COP means with building-wide mean, median, best and worst month."""
    days = cop_days.filter(F.col("cop").isNotNull()).withColumn("month", F.date_format("day", "yyyy-MM"))
    monthly = days.groupBy("building_id", "month").agg(
        F.avg("cop").alias("month_cop"), F.count(F.lit(1)).cast("bigint").alias("month_days")
    )
    overall = days.groupBy("building_id").agg(
        F.avg("cop").alias("all_mean"),
        F.median("cop").alias("all_median"),
        F.count(F.lit(1)).cast("bigint").alias("all_days"),
    )
    ranks = monthly.groupBy("building_id").agg(
        F.min_by("month", F.struct(-F.col("month_cop"), F.col("month"))).alias("best_month"),
        F.min_by("month", F.struct(F.col("month_cop"), F.col("month"))).alias("worst_month"),
    )
    return monthly.join(overall, "building_id").join(ranks, "building_id").select(
        "building_id", "month", "month_cop", "month_days", "all_mean", "all_median", "all_days",
        "best_month", "worst_month",
    )


def efficiency_drift(
    cop_days: DataFrame,
    baseline_days: int = 7,
    max_drop: float = 0.10,
    baseline_start: str | None = None,
    baseline_end: str | None = None,
) -> DataFrame:
    """Monthly heat-pump COP against a baseline period, flagged when it drops.

    ``cop_days`` is the daily COP table (:func:`daily_cop`). The baseline of a
    building is the mean of its non-null daily COP over its first
    ``baseline_days`` days with a COP, or, when both dates are given, over the
    days from ``baseline_start`` to ``baseline_end`` (inclusive). Each UTC
    month gets one row from the COP days after the baseline's last day: their
    mean, their count, the change against the baseline as a share (null
    without a positive baseline) and ``drifted`` when the COP fell by more
    than ``max_drop``. The daily table holds one row per building and day, so
    the per-building ranking is bounded by the time span.
    """
    days = cop_days.filter(F.col("cop").isNotNull()).select("building_id", "day", "cop")
    if baseline_start is not None and baseline_end is not None:
        start, end = F.to_date(F.lit(baseline_start)), F.to_date(F.lit(baseline_end))
        days = days.withColumn("in_base", F.col("day").between(start, end)).withColumn("base_end", end)
    else:
        order = Window.partitionBy("building_id").orderBy("day")
        days = days.withColumn("in_base", F.row_number().over(order) <= baseline_days)
        base_end = F.max(F.when(F.col("in_base"), F.col("day"))).over(Window.partitionBy("building_id"))
        days = days.withColumn("base_end", base_end)
    base = (
        days.filter("in_base")
        .groupBy("building_id")
        .agg(F.avg("cop").alias("baseline_cop"), F.count(F.lit(1)).cast("bigint").alias("baseline_days"))
    )
    later = days.filter(F.col("base_end").isNull() | (F.col("day") > F.col("base_end")))
    monthly = later.groupBy("building_id", F.trunc("day", "month").alias("month")).agg(
        F.avg("cop").alias("month_cop"), F.count(F.lit(1)).cast("bigint").alias("n_days")
    )
    change = F.when(F.col("baseline_cop") > 0, F.col("month_cop") / F.col("baseline_cop") - 1)
    return monthly.join(base, "building_id", "left").select(
        "building_id",
        "month",
        "month_cop",
        "n_days",
        "baseline_cop",
        F.coalesce(F.col("baseline_days"), F.lit(0)).cast("bigint").alias("baseline_days"),
        change.alias("change"),
        F.coalesce(change < -max_drop, F.lit(False)).alias("drifted"),
    )


def daily_mean(hourly: DataFrame, signal: str) -> DataFrame:
    """Daily mean of one signal's hourly values per building."""
    return (
        hourly.filter((F.col("signal") == signal) & F.col("value").isNotNull())
        .groupBy("building_id", _day().alias("day"))
        .agg(F.avg("value").alias("mean"))
    )


def cop_vs_temperature(cop_days: DataFrame, hourly: DataFrame, outdoor: str = "real_T_Aussen") -> DataFrame:
    """Daily COP with the day's mean outdoor temperature and season."""
    temp = daily_mean(hourly, outdoor).withColumnRenamed("mean", "temp_mean")
    return (
        cop_days.filter(F.col("cop").isNotNull())
        .join(temp, ["building_id", "day"])
        .select("building_id", "day", "cop", "temp_mean", season(F.month("day")).alias("season"))
    )


def cop_temperature_slope(pairs: DataFrame, min_days: int = 3) -> DataFrame:
    """Least-squares line cop = intercept + slope x temp per building and season."""
    y, x = F.col("cop"), F.col("temp_mean")
    g = pairs.groupBy("building_id", "season").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_days"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_avgx(y, x).alias("ax"),
        F.regr_avgy(y, x).alias("ay"),
    )
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    return g.filter(F.col("n_days") >= min_days).select(
        "building_id",
        "season",
        "n_days",
        slope.alias("slope"),
        (F.col("ay") - slope * F.col("ax")).alias("intercept"),
        F.when(
            (F.col("sxx") > 0) & (F.col("syy") > 0),
            F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy")),
        ).alias("r2"),
    )


def rollup_over_spine(values: DataFrame, spine: DataFrame, freq: str, agg: str = "sum") -> DataFrame:
    """Dense calendar bins of ``values`` over the building's spine range.

    ``spine`` gives the hours of each building (any signal); bins run from
    the bin of its first hour to the bin of its last.
    """
    return calendar_bins(values, spine, freq, agg)


def weekly_defrost(hourly: DataFrame) -> DataFrame:
    """Weekly defrost hours per heat-pump unit, dense over the building's spine."""
    defrost = hourly.filter((F.col("rule") == "sum") & F.lower("signal").contains("abtau"))
    weeks = rollup_over_spine(defrost, hourly, "week", "sum")
    return weeks.select(*SERIES, F.col("bin").alias("week"), (F.col("value") / 3600.0).alias("hours"))


def defrost_imbalance(hourly: DataFrame) -> DataFrame:
    """Daily defrost hours of each unit against the mean of its building's units."""
    defrost = hourly.filter(
        (F.col("rule") == "sum") & F.lower("signal").contains("abtau") & F.col("value").isNotNull()
    )
    daily = defrost.groupBy(*SERIES, _day().alias("day")).agg(
        (F.sum("value") / 3600.0).alias("defrost_h"),
        F.count_if(F.col("value") > 0).cast("bigint").alias("n_active_hours"),
    )
    peer = Window.partitionBy("building_id", "day")
    with_peer = daily.withColumn("peer_mean", F.avg("defrost_h").over(peer))
    return with_peer.withColumn("ratio", ratio(F.col("defrost_h"), F.col("peer_mean")))


def battery_cycling(hourly: DataFrame, soc: str = "green_bat_soc") -> DataFrame:
    """Daily SOC swing, its monthly mean and the overall median."""
    daily = (
        hourly.filter((F.col("signal") == soc) & F.col("value").isNotNull())
        .groupBy("building_id", _day().alias("day"))
        .agg((F.max("value") - F.min("value")).alias("swing"))
    )
    m = Window.partitionBy("building_id", F.trunc("day", "month"))
    b = Window.partitionBy("building_id")
    return daily.select(
        "building_id",
        "day",
        "swing",
        F.avg("swing").over(m).alias("month_mean_swing"),
        F.median("swing").over(b).alias("median_swing"),
    )


def pv_yield(hourly: DataFrame, pv: str = "real_P_PV_Summe") -> DataFrame:
    """Monthly PV energy and the share of spine hours with zero output."""
    spine = hourly.select("building_id", "hour_utc").distinct()
    pv_rows = hourly.filter((F.col("signal") == pv) & F.col("value").isNotNull()).select(
        "building_id", "hour_utc", F.col("value").alias("pv")
    )
    j = spine.join(pv_rows, ["building_id", "hour_utc"], "left")
    return j.groupBy("building_id", F.last_day(_day()).alias("month")).agg(
        F.coalesce(F.sum("pv"), F.lit(0.0)).alias("kwh"),
        (100.0 * F.count_if(F.col("pv") == 0) / F.count(F.lit(1))).alias("zero_pct"),
    )


def chp_efficiency(hourly: DataFrame, power: str = "greal_P_BHKW_el", gas: str = "dint_Gas_BHKW",
                   kwh_per_m3: float = 1.0) -> DataFrame:
    """Daily CHP output per gas volume (clipped to [0, 1]) with monthly and weekly means."""
    spine_days = hourly.select("building_id", _day().alias("day")).distinct()
    dense = _dense_days(spine_days)
    sums = (
        hourly.filter(F.col("signal").isin(power, gas) & F.col("value").isNotNull())
        .groupBy("building_id", _day().alias("day"))
        .agg(
            F.sum(F.when(F.col("signal") == power, F.col("value"))).alias("p"),
            F.sum(F.when(F.col("signal") == gas, F.col("value"))).alias("g"),
        )
    )
    d = dense.join(sums, ["building_id", "day"], "left").select(
        "building_id",
        "day",
        F.coalesce(F.col("p"), F.lit(0.0)).alias("power_sum"),
        F.coalesce(F.col("g"), F.lit(0.0)).alias("gas_sum"),
    )
    d = d.withColumn(
        "efficiency", clip(ratio(F.col("power_sum"), F.col("gas_sum") * kwh_per_m3), 0.0, 1.0)
    )
    m = Window.partitionBy("building_id", F.trunc("day", "month"))
    wk = Window.partitionBy("building_id", week_ending_sunday(F.col("day")))
    return d.select(
        "*",
        F.avg("efficiency").over(m).alias("month_mean"),
        F.avg("power_sum").over(wk).alias("week_mean_output"),
    )


def self_sufficiency(hourly: DataFrame, generators=("real_P_PV_Summe", "greal_P_BHKW_el"),
                     demand: str = "real_P_Verbrauch_Haus") -> DataFrame:
    """Monthly mean of hourly generation / demand ratios, clipped to [0, 1], in percent."""
    generators = list(generators)
    per_hour = (
        hourly.filter(F.col("signal").isin(*generators, demand))
        .groupBy("building_id", "hour_utc")
        .agg(
            F.sum(F.when(F.col("signal").isin(*generators), F.col("value"))).alias("gen"),
            F.max(F.when(F.col("signal") == demand, F.col("value"))).alias("dem"),
        )
    )
    r = clip(ratio(F.coalesce(F.col("gen"), F.lit(0.0)), F.col("dem")), 0.0, 1.0)
    hours = per_hour.select("building_id", "hour_utc", r.alias("ratio")).filter(F.col("ratio").isNotNull())
    return hours.groupBy("building_id", F.last_day(_day()).alias("month")).agg(
        (100.0 * F.avg("ratio")).alias("pct"), F.count(F.lit(1)).cast("bigint").alias("n_hours")
    )


def monthly_energy(hourly: DataFrame, names: DataFrame) -> DataFrame:
    """Monthly kWh per energy meter (delta rule, unit kWh) with its hourly extremes."""
    meters = names.filter(F.col("unit") == "kWh").select("signal")
    m = hourly.filter(F.col("rule") == "delta").join(meters, "signal", "left_semi")
    months = rollup_over_spine(m, hourly, "month", "sum")
    extremes = m.groupBy(*SERIES).agg(F.min("value").alias("hourly_min"), F.max("value").alias("hourly_max"))
    return months.join(extremes, SERIES).select(
        *SERIES, F.col("bin").alias("month"), F.col("value").alias("kwh"), "hourly_min", "hourly_max"
    )


def activation_heatmap(local: DataFrame, flag: str = "V_real_Nachtabsenkung_HK1") -> DataFrame:
    """Share of hours with the flag on, by local weekday and hour."""
    return (
        local.filter((F.col("signal") == flag) & F.col("value").isNotNull())
        .groupBy("building_id", "weekday", "local_hour")
        .agg(
            F.avg((F.col("value") > 0).cast("double")).alias("rate"),
            F.count(F.lit(1)).cast("bigint").alias("n_hours"),
        )
    )


def hour_month_profile(local: DataFrame, signal: str = "real_P_Verbrauch_Haus") -> DataFrame:
    """Mean by local hour and month of year."""
    return (
        local.filter((F.col("signal") == signal) & F.col("value").isNotNull())
        .groupBy("building_id", "local_hour", "month")
        .agg(F.avg("value").alias("mean"), F.count(F.lit(1)).cast("bigint").alias("n_hours"))
    )


def seasonal_load_profile(local: DataFrame, demand: str = "real_P_Verbrauch_Haus") -> DataFrame:
    """Mean demand by local season and hour."""
    return (
        local.filter((F.col("signal") == demand) & F.col("value").isNotNull())
        .groupBy("building_id", "season", "local_hour")
        .agg(F.avg("value").alias("mean"), F.count(F.lit(1)).cast("bigint").alias("n_hours"))
    )


def forecast_vs_actual(hourly: DataFrame, actual: str = "real_T_Aussen",
                       forecast: str = "wetter_T_prognose_morgen", offset: int = 1) -> DataFrame:
    """Daily actual mean paired with the forecast mean stored ``offset`` days later."""
    a = daily_mean(hourly, actual).withColumnRenamed("mean", "actual")
    f = daily_mean(hourly, forecast).select(
        "building_id", F.date_sub("day", offset).alias("day"), F.col("mean").alias("forecast")
    )
    return a.join(f, ["building_id", "day"]).select(
        "building_id", "day", "actual", "forecast", (F.col("forecast") - F.col("actual")).alias("error")
    )


def _ship_by_value(module_name: str) -> None:
    """Pickle this module's Arrow-batch functions by value, so executors run
    them without the package being installed in their Python environment."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


_ship_by_value(__name__)

_CORR_SCHEMA = T.StructType(
    [
        T.StructField("building_id", T.StringType()),
        T.StructField("a", T.StringType()),
        T.StructField("b", T.StringType()),
        T.StructField("n_days", T.LongType()),
        T.StructField("r", T.DoubleType()),
    ]
)


def _pairwise_corr(pdf):
    """Pearson r of every pair of one building's signals, over the days each pair shares.

    One signal at a time is compared with all that follow it. Both are centred
    on their means over the shared days before any product, so signals of very
    different size keep their precision.
    """
    import numpy as np
    import pandas as pd

    wide = pdf.pivot_table(index="day", columns="signal", values="mean", aggfunc="first")
    names = np.array(sorted(wide.columns, key=lambda s: s.encode("utf-8")), dtype=object)
    x = wide[list(names)].to_numpy(dtype=float)
    known = ~np.isnan(x)

    def centred(values, shared, n):
        values = np.where(shared, values, 0.0)
        off = np.where(shared, values - values.sum(axis=0) / np.maximum(n, 1), 0.0)
        # What rounding leaves of a constant is no variation.
        varies = np.abs(off).max(axis=0) > 1e-12 * np.abs(values).max(axis=0)
        size = np.sqrt((off * off).sum(axis=0))
        return off / np.where(size > 0, size, 1.0), varies & (size > 0)

    parts = []
    for i in range(len(names)):
        shared = known[:, i:] & known[:, i : i + 1]
        n = shared.sum(axis=0)
        a, a_varies = centred(x[:, i : i + 1], shared, n)
        b, b_varies = centred(x[:, i:], shared, n)
        r = np.clip((a * b).sum(axis=0), -1.0, 1.0)
        r = np.where(a_varies & b_varies & (n >= 2), r, np.nan)
        parts.append(pd.DataFrame({"a": names[i], "b": names[i:], "n_days": n, "r": r}))
    out = pd.concat(parts, ignore_index=True)
    out.insert(0, "building_id", pdf["building_id"].iloc[0])
    return out.astype({"r": object}).where(out.notna(), None)


def correlation_matrix(hourly: DataFrame, signals=None, min_share: bool = False) -> DataFrame:
    """Pearson r of daily means for every pair of listed signals per building.

    Daily means are computed in Spark; each building's day x signal matrix
    (bounded by its days times its signals, not by its readings) is then
    reduced with array operations in one Arrow batch per building,
    instead of joining every pair of signals on every day.
    """
    h = hourly.filter(F.col("value").isNotNull())
    if signals is not None:
        h = h.filter(F.col("signal").isin(list(signals)))
    daily = h.groupBy("building_id", "signal", _day().alias("day")).agg(F.avg("value").alias("mean"))
    if min_share:
        n_listed = (
            F.lit(len(list(signals)))
            if signals is not None
            else F.size(F.collect_set("signal").over(Window.partitionBy("building_id")))
        )
        per_day = Window.partitionBy("building_id", "day")
        daily = daily.filter(F.count(F.lit(1)).over(per_day) >= F.floor(n_listed / 2))
    return daily.groupBy("building_id").applyInPandas(_pairwise_corr, _CORR_SCHEMA)


def value_histogram(values: DataFrame, bins: int, keys=("building_id",)) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max per key, last bin closed.

    A constant key is widened by 0.5 each way. Bin membership follows
    lo + (i-1)w <= v < lo + iw exactly, with a correction step after the
    division so that rounding cannot move a value across a bin edge.
    """
    keys = list(keys)
    v = values.filter(F.col("value").isNotNull())
    rng = v.groupBy(*keys).agg(F.min("value").alias("mn"), F.max("value").alias("mx"))
    const = F.col("mn") == F.col("mx")
    rng = rng.select(
        *keys,
        F.when(const, F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(const, F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    j = v.join(rng, keys)
    raw = F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int") + 1
    edge_lo = F.col("lo") + (F.col("b0") - 1) * F.col("w")
    edge_hi = F.col("lo") + F.col("b0") * F.col("w")
    fixed = (
        F.when(F.col("value") < edge_lo, F.col("b0") - 1)
        .when(F.col("value") >= edge_hi, F.col("b0") + 1)
        .otherwise(F.col("b0"))
    )
    binned = j.withColumn("b0", raw).withColumn("bin", F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)))
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select(*keys, "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def control_chart_alerts(hourly: DataFrame, baseline_from: str = "2023-10-01",
                         baseline_to: str = "2023-12-31", k: float = 3.0) -> DataFrame:
    """Hours after the baseline period more than k deviations from the baseline mean."""
    mean_rows = hourly.filter((F.col("rule") == "mean") & F.col("value").isNotNull())
    lo = F.to_timestamp(F.lit(baseline_from))
    hi = F.to_timestamp(F.date_add(F.to_date(F.lit(baseline_to)), 1))
    base = (
        mean_rows.filter((F.col("hour_utc") >= lo) & (F.col("hour_utc") < hi))
        .groupBy(*SERIES)
        .agg(
            F.count(F.lit(1)).alias("nb"),
            F.avg("value").alias("baseline_mean"),
            F.stddev_samp("value").alias("baseline_std"),
        )
        .filter((F.col("nb") >= 2) & (F.col("baseline_std") > 0))
    )
    after = mean_rows.filter(F.col("hour_utc") >= hi).join(base, SERIES)
    z = (F.col("value") - F.col("baseline_mean")) / F.col("baseline_std")
    return after.filter(F.abs(F.col("value") - F.col("baseline_mean")) > k * F.col("baseline_std")).select(
        *SERIES, "hour_utc", "value", "baseline_mean", "baseline_std", z.alias("z")
    )


def heating_curve_residual(hourly: DataFrame, supply: str = "real_T_Vorlauf_WP1",
                           setpoint: str = "V_real_SollVorlauf_HK1", tolerance: float = 3.0) -> DataFrame:
    """Daily supply-minus-setpoint residual and hours missing the setpoint."""
    per_hour = (
        hourly.filter(F.col("signal").isin(supply, setpoint))
        .groupBy("building_id", "hour_utc")
        .agg(
            F.max(F.when(F.col("signal") == supply, F.col("value"))).alias("sup"),
            F.max(F.when(F.col("signal") == setpoint, F.col("value"))).alias("sp"),
        )
        .filter(F.col("sup").isNotNull() & F.col("sp").isNotNull() & (F.col("sp") > 0))
    )
    res = F.col("sup") - F.col("sp")
    return per_hour.groupBy("building_id", _day().alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_hours"),
        F.avg(res).alias("mean_residual"),
        F.count_if(F.abs(res) > tolerance).cast("bigint").alias("miss_hours"),
    )
