"""Hourly resampling with an aggregate chosen per signal, and hourly reshaping.

Plan shape: one partial + final aggregation of all parsed lines by
(building, signal, UTC hour) computes every candidate aggregate at once (count,
sum, min, max, value at the latest ts). That table is ~180x smaller than
20-second readings and bounded per series by its time span, so everything
after it (rule choice, snapshot gate, spine, forward fill, calendars) runs on
small data. Rules come from the name-level catalog, joined by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.calendar import bin_label, dense_bins, local_time, season, DEFAULT_ZONE
from meterflow.operators.catalog import name_rules
from meterflow.sources.tables import broadcast_if_small

SERIES = ["building_id", "signal"]
HOURLY_COLUMNS = ["building_id", "signal", "hour_utc", "value", "rule", "filled"]


def hour_aggregate(lines: DataFrame, last_names: DataFrame | None = None) -> DataFrame:
    """All candidate hourly aggregates of parsed lines, per (series, hour).

    Lines whose time or value is unreadable land in the hour-null group, so
    ``n_lines`` summed over a series counts every raw line of its file.

    ``v_last`` (the value at the latest ts, ties to the largest value) is
    computed for the signals named in ``last_names`` and null otherwise. It
    stays a pair of hash aggregates: lines of those signals are first grouped
    per timestamp (ties collapse to their largest value), then ``max_by`` over
    the now unique timestamps picks the latest. Lines of other signals are
    grouped per hour in the first aggregate already. ``last_names`` holds one
    row per signal name and is broadcast if it is small.
    """
    ok = F.col("status") == "ok"
    v = F.when(ok, F.col("value"))
    hour = F.when(ok, F.date_trunc("hour", "ts")).alias("hour_utc")
    if last_names is None:
        return lines.groupBy("building_id", "signal", hour).agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count(v).alias("n"),
            F.sum(v).alias("v_sum"),
            F.min(v).alias("v_min"),
            F.max(v).alias("v_max"),
            F.lit(None).cast("double").alias("v_last"),
        )
    marks = last_names.select("signal").distinct().withColumn("is_last", F.lit(True))
    flagged = lines.join(broadcast_if_small(marks), "signal", "left")
    at = F.when(F.col("is_last") & ok, F.col("ts")).alias("at")
    per_ts = flagged.groupBy("building_id", "signal", hour, at).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(v).alias("n"),
        F.sum(v).alias("v_sum"),
        F.min(v).alias("v_min"),
        F.max(v).alias("v_max"),
    )
    return per_ts.groupBy("building_id", "signal", "hour_utc").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n").alias("n"),
        F.sum("v_sum").alias("v_sum"),
        F.min("v_min").alias("v_min"),
        F.max("v_max").alias("v_max"),
        F.max_by("v_max", "at").alias("v_last"),
    )


def rule_value(rule: F.Column) -> F.Column:
    """The hourly value of an hour-aggregate row under ``rule``."""
    return (
        F.when(rule == "mean", F.col("v_sum") / F.col("n"))
        .when(rule == "delta", F.greatest(F.col("v_max") - F.col("v_min"), F.lit(0.0)))
        .when(rule == "sum", F.col("v_sum"))
        .when(rule == "last", F.col("v_last"))
    )


def series_hours(hours: DataFrame, rules: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Hour aggregates with each series' rule, category and raw line count.

    The name table is tiny and joined by name (AQE broadcasts it); the line
    count per series is a window over the hour table, partitioned by series,
    whose size per series is bounded by its time span. ``names`` (from
    :func:`meterflow.operators.catalog.name_rules`) may be passed when it is
    cheaper to get than from ``hours``, whose aggregate would otherwise be
    computed a second time for the name list.
    """
    if names is None:
        names = name_rules(hours.select("signal").distinct(), rules)
    per_series = Window.partitionBy(*SERIES)
    return hours.join(names, "signal").withColumn(
        "rows_in", F.sum("n_lines").over(per_series)
    ).withColumn(
        "rows_out", F.count_if(F.col("hour_utc").isNotNull() & (F.col("n") > 0)).over(per_series)
    )


def resample_values(sh: DataFrame, min_rows: int = 20) -> DataFrame:
    """Hourly values before filling: kept series, hours with a value."""
    kept = (
        ~F.col("dropped")
        & (F.col("rows_in") >= min_rows)
        & F.col("hour_utc").isNotNull()
        & (F.col("n") > 0)
    )
    return sh.filter(kept).select(
        "building_id", "signal", "hour_utc", rule_value(F.col("rule")).alias("value"), "rule", "category"
    )


def building_spine(values: DataFrame) -> DataFrame:
    """A building's spine: the distinct hours holding any hourly value."""
    return values.select("building_id", "hour_utc").distinct()


def forward_fill(values: DataFrame) -> DataFrame:
    """Carry 'last' series forward along their building's spine.

    A 'last' series gets a row for every spine hour from its first value to
    the spine's end; ``filled`` marks hours it had no value of its own. The
    spine x series join emits exactly those output rows; the fill itself is a
    window per series over hours, bounded by the series' time span.
    """
    spine = building_spine(values)
    last = values.filter(F.col("rule") == "last")
    starts = last.groupBy(*SERIES).agg(
        F.min("hour_utc").alias("first_hour"), F.first("category").alias("category")
    )
    grid = spine.join(starts, "building_id").filter(F.col("hour_utc") >= F.col("first_hour"))
    own = last.select(*SERIES, "hour_utc", F.col("value").alias("own"))
    w = Window.partitionBy(*SERIES).orderBy("hour_utc").rowsBetween(Window.unboundedPreceding, 0)
    filled = (
        grid.join(own, [*SERIES, "hour_utc"], "left")
        .withColumn("value", F.last("own", ignorenulls=True).over(w))
        .select(
            *SERIES,
            "hour_utc",
            "value",
            F.lit("last").alias("rule"),
            F.col("own").isNull().alias("filled"),
        )
    )
    others = values.filter(F.col("rule") != "last").select(
        *SERIES, "hour_utc", "value", "rule", F.lit(False).alias("filled")
    )
    return others.unionByName(filled)


def hourly_resample(lines: DataFrame, rules: DataFrame, min_rows: int = 20) -> DataFrame:
    """The hourly table: every kept series by its own rule, setpoints filled."""
    names = name_rules(lines.select("signal").distinct(), rules)
    hours = hour_aggregate(lines, names.filter(F.col("rule") == "last"))
    sh = series_hours(hours, rules, names)
    return forward_fill(resample_values(sh, min_rows))


def resample_log(sh: DataFrame, min_rows: int = 20) -> DataFrame:
    """Per considered series: category, rule, raw lines, hours out and status.

    Fixed stems and excluded signals get no row.
    """
    # category, rule and both counts are constant per series: as grouping
    # keys they keep this a hash aggregate
    per_series = (
        sh.filter(~F.col("dropped"))
        .groupBy(*SERIES, "category", "rule", "rows_in", F.col("rows_out").alias("hours"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    snapshot = F.col("rows_in") < min_rows
    rows_out = F.when(snapshot, F.lit(0)).otherwise(F.col("hours"))
    status = (
        F.when(snapshot, F.format_string("snapshot_skipped (%d rows)", F.col("rows_in")))
        .when(rows_out == 0, F.lit("no data after resample"))
        .otherwise(F.lit("ok"))
    )
    return per_series.select(
        *SERIES,
        "category",
        "rule",
        F.col("rows_in").cast("bigint").alias("rows_in"),
        rows_out.cast("bigint").alias("rows_out"),
        status.alias("status"),
    )


def rule_counts(log: DataFrame) -> DataFrame:
    """Signals per rule, from a resample log."""
    return log.groupBy("rule").agg(F.count(F.lit(1)).cast("bigint").alias("n_signals"))


# --------------------------------------------------------------------------
# Views of the hourly table
# --------------------------------------------------------------------------


def align_wide(hourly: DataFrame, signals) -> DataFrame:
    """One row per building and spine hour, one column per listed signal.

    Every hour of the table is a spine hour, so one aggregate makes both the
    spine and the cells. Columns are named last, which allows any signal name,
    with dots or differing only by case.
    """
    signals = list(signals)
    cells = [F.max(F.when(F.col("signal") == s, F.col("value"))).cast("double").alias(f"_{k}") for k, s in enumerate(signals)]
    wide = hourly.groupBy("building_id", "hour_utc").agg(F.count(F.lit(1)).alias("_n"), *cells).drop("_n")
    return wide.toDF("building_id", "hour_utc", *signals)


def align_maps(hourly: DataFrame) -> DataFrame:
    """The hourly matrix of all signals: per building and hour, a map from signal to value."""
    cells = F.map_from_entries(F.collect_list(F.struct("signal", "value")))
    return hourly.groupBy("building_id", "hour_utc").agg(cells.alias("cells"))


def unpivot_hourly(matrix: DataFrame) -> DataFrame:
    """The rows of :func:`align_maps` back to long rows, empty cells dropped."""
    long = matrix.select("building_id", "hour_utc", F.explode("cells").alias("signal", "value"))
    return long.filter(F.col("value").isNotNull()).select("building_id", "signal", "hour_utc", "value")


def hour_window_dates(frame: DataFrame, first_col: str, last_col: str, freq: str) -> DataFrame:
    """Explode a [first, last] hour range into dense bin labels."""
    return frame.select(
        "*",
        F.explode(
            dense_bins(
                bin_label(F.to_date(first_col), freq), bin_label(F.to_date(last_col), freq), freq
            )
        ).alias("bin"),
    )


def calendar_bins(values: DataFrame, spine: DataFrame, freq: str = "day", agg: str = "sum") -> DataFrame:
    """Hourly ``values`` rolled up to dense UTC bins over each building's spine range.

    ``spine`` holds the building's hourly rows of any signal; bins run from
    the bin of its first hour to that of its last. An empty bin sums to 0;
    mean, min and max are null there. n_hours counts non-null values.
    """
    fn = {"sum": F.sum, "mean": F.avg, "min": F.min, "max": F.max}[agg]
    binned = values.groupBy(
        *SERIES, bin_label(F.to_date("hour_utc"), freq).alias("bin")
    ).agg(fn("value").alias("v"), F.count("value").alias("n_hours"))
    bounds = spine.groupBy("building_id").agg(
        F.min("hour_utc").alias("first"), F.max("hour_utc").alias("last")
    )
    sigs = values.select(*SERIES).distinct()
    grid = hour_window_dates(bounds, "first", "last", freq).select("building_id", "bin").join(
        sigs, "building_id"
    )
    out = grid.join(binned, [*SERIES, "bin"], "left")
    empty = F.lit(0.0) if agg == "sum" else F.lit(None).cast("double")
    return out.select(
        *SERIES,
        "bin",
        F.when(F.col("n_hours") > 0, F.col("v").cast("double")).otherwise(empty).alias("value"),
        F.coalesce(F.col("n_hours"), F.lit(0)).cast("bigint").alias("n_hours"),
    )


def calendar_rollup(hourly: DataFrame, freq: str = "day", agg: str = "sum") -> DataFrame:
    """Hourly values rolled up to dense UTC days, weeks or months per building."""
    return calendar_bins(hourly, hourly, freq, agg)


def compare_signals(lines: DataFrame, signals, freq: str = "day", agg: str = "sum") -> DataFrame:
    """Bins of hourly raw-reading sums, dense over each signal's own range.

    The hourly sums of the chosen signals feed both the bins and the ranges;
    they are checkpointed (a few signals x hours) so the lines are read once.
    """
    hours = (
        lines.filter((F.col("status") == "ok") & F.col("signal").isin(list(signals)))
        .groupBy(*SERIES, F.date_trunc("hour", "ts").alias("hour_utc"))
        .agg(F.sum("value").alias("value"))
        .checkpoint(eager=True)
    )
    binned = hours.groupBy(*SERIES, bin_label(F.to_date("hour_utc"), freq).alias("bin")).agg(
        (F.sum if agg == "sum" else F.avg)("value").alias("v")
    )
    bounds = hours.groupBy(*SERIES).agg(F.min("hour_utc").alias("first"), F.max("hour_utc").alias("last"))
    grid = hour_window_dates(bounds, "first", "last", freq).select(*SERIES, "bin")
    out = grid.join(binned, [*SERIES, "bin"], "left")
    empty = F.lit(0.0) if agg == "sum" else F.lit(None).cast("double")
    return out.select(*SERIES, "bin", F.coalesce(F.col("v"), empty).alias("value"))


def active_window(hourly: DataFrame, first_day: str = "2024-01-01", last_day: str = "2024-01-31") -> DataFrame:
    """Hourly rows from first_day 00:00 to the end of last_day, with a value."""
    lo = F.to_timestamp(F.lit(first_day))
    hi = F.to_timestamp(F.date_add(F.to_date(F.lit(last_day)), 1))
    return hourly.filter(
        (F.col("hour_utc") >= lo) & (F.col("hour_utc") < hi) & F.col("value").isNotNull()
    ).select(*SERIES, "hour_utc", "value")


def local_calendar(hourly: DataFrame, buildings: DataFrame) -> DataFrame:
    """Local time parts of every hourly row in its building's zone.

    The registry is joined by building id (AQE broadcasts it when small);
    a missing zone means Europe/Berlin.
    """
    zones = buildings.select("building_id", "timezone")
    joined = hourly.join(zones, "building_id", "left")
    zone = F.coalesce(F.col("timezone"), F.lit(DEFAULT_ZONE))
    lt = local_time(F.col("hour_utc"), zone)
    return joined.select(
        *SERIES,
        "hour_utc",
        "value",
        lt.alias("local_time"),
        F.hour(lt).alias("local_hour"),
        F.weekday(lt).alias("weekday"),
        F.month(lt).alias("month"),
        season(F.month(lt)).alias("season"),
    )


def hourly_completeness(hourly: DataFrame) -> DataFrame:
    """Hours with a value, percent missing of the building's spine, first hour."""
    spine = building_spine(hourly).groupBy("building_id").agg(F.count(F.lit(1)).alias("spine_n"))
    per = hourly.filter(F.col("value").isNotNull()).groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_hours"), F.min("hour_utc").alias("first_hour")
    )
    w = Window.partitionBy("building_id").orderBy(F.desc("n_hours"), F.col("signal").cast("binary"))
    return per.join(spine, "building_id").select(
        *SERIES,
        F.col("n_hours").cast("bigint"),
        F.round(100.0 * (1 - F.col("n_hours") / F.col("spine_n")), 2).alias("missing_pct"),
        "first_hour",
        F.row_number().over(w).alias("rank"),
    )


def spine_steps(hourly: DataFrame, top: int = 5) -> DataFrame:
    """The commonest steps (in hours) between consecutive spine hours.

    The lag runs per building over spine hours only, which are bounded by the
    building's time span.
    """
    spine = building_spine(hourly)
    w = Window.partitionBy("building_id").orderBy("hour_utc")
    steps = spine.select(
        "building_id",
        ((F.unix_seconds("hour_utc") - F.unix_seconds(F.lag("hour_utc").over(w))) / 3600)
        .cast("bigint")
        .alias("step_hours"),
    ).filter(F.col("step_hours").isNotNull())
    counts = steps.groupBy("building_id", "step_hours").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    r = Window.partitionBy("building_id").orderBy(F.desc("n"), F.asc("step_hours"))
    return counts.withColumn("rank", F.row_number().over(r)).filter(F.col("rank") <= top)
