"""Nightly refresh: resample what has landed since the last run and append it to the store.

A run covers the UTC landing days after the last one recorded, usually one. The
stored hours are those that running every single night would give: an hour keeps
the value computed from the lines present on the first night it appeared.

Every hourly rule (count, sum, min, max, value at the latest ts) can be merged
from parts. Each run parses only its own days' lines into parts per (series,
hour, landing day), about 180 times fewer than the lines, and keeps them in the
store beside a count of lines per series and day. What appears on a night follows
from these:

* A series is resampled from the night on which its lines reach ``min_rows``.
* An hour with own readings appears on the first night with the series kept and
  a valid line landed, and merges the parts that had landed by then.
* An hour enters a building's spine on the first night any of its series has a
  value there. Setpoints are carried to all hours of the spine: each takes the
  latest own hour at or before it that had landed by the night it appears.

A run reads parts only from the earliest month in which an hour can appear, and
those of setpoints, which may be carried from further back. Runs are recorded
after the load; one that stopped is redone and leaves the same store.
"""

from __future__ import annotations

import datetime as dt
import sys
from bisect import bisect_right

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.operators import catalog as cat
from meterflow.operators import resample
from meterflow.operators.store import ObservationStore, committed_folders
from meterflow.sources.tables import broadcast_if_small

# Executors run this module's functions without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SERIES = ["building_id", "signal"]
MIN_ROWS = 20
PART_SCHEMA = (
    "building_id string, signal string, hour_utc timestamp, landed_day date, n_lines bigint, n bigint, v_sum double, "
    "v_min double, v_max double, v_last_struct struct<ts:timestamp,value:double>, n_rejected bigint, "
    "night date, carried boolean, month string"
)
DAY_SCHEMA = (
    "building_id string, signal string, landed_day date, n_lines bigint, n bigint, n_rejected bigint, first_month string, night date"
)


def landed_partials(lines: DataFrame, last_names: DataFrame | None = None) -> DataFrame:
    """Per (series, hour, landing day): line count, valid count, sum, min, max, last.

    ``v_last_struct`` (latest ts and its largest value) is kept as a struct so
    that parts of several days merge with ``max``. Over the lines themselves
    only hash aggregates run: lines of the signals in ``last_names`` (those
    resampled by their latest value) are grouped per timestamp, others per
    hour, and the struct is formed on that reduced table. Without
    ``last_names`` every signal is grouped per timestamp.
    """
    ok = F.col("status") == "ok"
    v = F.when(ok, F.col("value"))
    if last_names is None:
        flagged = lines.withColumn("is_last", F.lit(True))
    else:
        marks = last_names.select("signal").distinct().withColumn("is_last", F.lit(True))
        flagged = lines.join(broadcast_if_small(marks), "signal", "left")
    keys = [
        "building_id",
        "signal",
        F.when(ok, F.date_trunc("hour", "ts")).alias("hour_utc"),
        F.to_date("landed_at").alias("landed_day"),
    ]
    per_ts = flagged.groupBy(*keys, F.when(F.col("is_last") & ok, F.col("ts")).alias("at")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(v).alias("n"),
        F.sum(v).alias("v_sum"),
        F.min(v).alias("v_min"),
        F.max(v).alias("v_max"),
        F.count_if(~ok).alias("n_rejected"),
    )
    return per_ts.groupBy(*SERIES, "hour_utc", "landed_day").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n").alias("n"),
        F.sum("v_sum").alias("v_sum"),
        F.min("v_min").alias("v_min"),
        F.max("v_max").alias("v_max"),
        F.max(F.when(F.col("at").isNotNull(), F.struct(F.col("at").alias("ts"), F.col("v_max").alias("value"))))
        .alias("v_last_struct"),
        F.sum("n_rejected").alias("n_rejected"),
    )


def recorded_nights(spark: SparkSession, root: str) -> list[str]:
    """The last landing day of each finished run, as text, oldest first."""
    return [v.rsplit("=", 1)[-1] for v in committed_folders(spark, f"{root}/refresh_runs")]


def _stored(spark: SparkSession, root: str, table: str, schema: str, nights: list[str]) -> DataFrame:
    """Rows that the runs of ``nights`` have written to a table of the store."""
    folders = [f"{root}/{table}/night={night}" for night in nights]
    return spark.read.schema(schema).option("basePath", f"{root}/{table}").parquet(*folders)


def _write_parts(lines: DataFrame, names: DataFrame, root: str, night: str) -> None:
    """Parse lines into hour parts and counts per series and day, and write both under ``night``."""
    last_names = names.filter(F.col("rule") == "last").select("signal")
    parts = landed_partials(lines, last_names)
    marks = broadcast_if_small(last_names.distinct().withColumn("carried", F.lit(True)))
    marked = parts.join(marks, "signal", "left").withColumn("carried", F.coalesce("carried", F.lit(False)))
    monthly = marked.withColumn("month", F.date_format("hour_utc", "yyyy-MM"))
    path = f"{root}/hour_parts/night={night}"
    spread = monthly.repartition("carried", "month", "building_id", "signal")
    spread.write.mode("overwrite").partitionBy("carried", "month").parquet(path)
    days = _stored(lines.sparkSession, root, "hour_parts", PART_SCHEMA, [night]).groupBy(*SERIES, "landed_day")
    days.agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n").alias("n"),
        F.sum("n_rejected").alias("n_rejected"),
        F.min(F.when(F.col("n") > 0, F.col("month"))).alias("first_month"),
    ).write.mode("overwrite").parquet(f"{root}/series_days/night={night}")


def carry_forward(hours: pd.DataFrame) -> pd.DataFrame:
    """For each spine hour of one setpoint series, the night it appears and the own hour it takes its value from.

    Columns hour_utc, landed (day on which the hour's first own value landed, or
    null), spine (day on which the hour entered the spine, or null) and keep
    (first day on which the series is kept); days are numbers. One sweep in hour
    order keeps those own hours that no later one has overtaken by landing
    sooner. Their landing days rise, so the latest one known on a night is found
    by bisection.
    """
    hours = hours.sort_values("hour_utc")
    landed_days: list[float] = []
    own_hours: list[pd.Timestamp] = []
    found = []
    for hour, landed, spine, keep in zip(hours["hour_utc"], hours["landed"], hours["spine"], hours["keep"]):
        if landed == landed and landed is not None:
            while landed_days and landed_days[-1] >= landed:
                landed_days.pop(), own_hours.pop()
            landed_days.append(landed), own_hours.append(hour)
        if spine == spine and spine is not None and landed_days:
            night = max(keep, spine, landed_days[0])
            found.append((hour, int(night), own_hours[bisect_right(landed_days, night) - 1]))
    return pd.DataFrame(found, columns=["hour_utc", "night", "source_hour"])


def appearing_values(parts: DataFrame, days: DataFrame, names: DataFrame, done: dt.date | None,
                     min_rows: int = MIN_ROWS) -> DataFrame:
    """The hourly values that appear on nights after ``done`` (all if None): building_id, signal, hour_utc, value.

    ``parts`` and ``days`` are the stored hour parts and series counts of all
    landing days so far.
    """
    spark = parts.sparkSession
    kept_names = broadcast_if_small(names.filter(~F.col("dropped")).select("signal", "rule"))
    after = F.lit(done or dt.date(1900, 1, 1))
    so_far = Window.partitionBy(*SERIES).orderBy("landed_day").rowsBetween(Window.unboundedPreceding, 0)
    keep = (
        days.withColumn("so_far", F.sum("n_lines").over(so_far))
        .filter(F.col("so_far") >= min_rows)
        .groupBy(*SERIES)
        .agg(F.min("landed_day").alias("keep_day"))
        .checkpoint()
    )
    changed = (F.col("landed_day") > after) | (F.col("keep_day") > after)
    earliest = days.join(keep, SERIES).filter(changed).agg(F.min("first_month")).first()[0]
    if earliest is None:
        return spark.createDataFrame([], "building_id string, signal string, hour_utc timestamp, value double")
    parts = parts.filter(F.col("carried") | (F.col("month") >= earliest)).join(kept_names, "signal")
    own = (
        parts.filter(F.col("hour_utc").isNotNull() & (F.col("n") > 0))
        .groupBy(*SERIES, "hour_utc", "month", "rule")
        .agg(F.min("landed_day").alias("landed"))
        .join(keep, SERIES)
        .withColumn("night", F.greatest("keep_day", "landed"))
        .checkpoint()
    )
    read = own.filter((F.col("rule") != "last") & (F.col("night") > after))
    read = read.select(*SERIES, "hour_utc", "night", F.col("hour_utc").alias("source_hour"))

    spine = own.filter(F.col("month") >= earliest).groupBy("building_id", "hour_utc").agg(F.min("night").alias("spine"))
    setpoints = own.filter(F.col("rule") == "last")
    kept_from = setpoints.groupBy(*SERIES).agg(F.min("keep_day").alias("keep"))
    timeline = spine.join(kept_from, "building_id").join(
        setpoints.select(*SERIES, "hour_utc", "landed", "keep_day"), [*SERIES, "hour_utc"], "full"
    )
    day = lambda c: F.unix_date(c).cast("double")
    numbered = timeline.select(
        *SERIES, "hour_utc", day("landed").alias("landed"), day("spine").alias("spine"),
        day(F.coalesce("keep", "keep_day")).alias("keep"),
    )

    def carried_hours(key: tuple, hours: pd.DataFrame) -> pd.DataFrame:
        return carry_forward(hours).assign(building_id=key[0], signal=key[1])

    carried = numbered.groupBy(*SERIES).applyInPandas(
        carried_hours, "hour_utc timestamp, night int, source_hour timestamp, building_id string, signal string"
    )
    carried = carried.withColumn("night", F.date_from_unix_date("night")).filter(F.col("night") > after)
    keys = read.unionByName(carried.select(*read.columns))
    sources = parts.select(
        *SERIES, F.col("hour_utc").alias("source_hour"), "rule", "landed_day", "n", "v_sum", "v_min", "v_max", "v_last_struct"
    )
    merged = keys.join(sources, [*SERIES, "source_hour"]).filter(F.col("landed_day") <= F.col("night"))
    values = merged.groupBy(*SERIES, "hour_utc", "rule").agg(
        F.sum("n").alias("n"),
        F.sum("v_sum").alias("v_sum"),
        F.min("v_min").alias("v_min"),
        F.max("v_max").alias("v_max"),
        F.max("v_last_struct")["value"].alias("v_last"),
    )
    return values.select(*SERIES, "hour_utc", resample.rule_value(F.col("rule")).alias("value"))


def refresh(spark: SparkSession, st: ObservationStore, lines: DataFrame, rules: DataFrame,
            buildings: DataFrame, tenants: DataFrame | None = None, names: DataFrame | None = None) -> DataFrame:
    """Bring the store up to the last landing day of ``lines``; returns its observations.

    ``lines`` are the parsed lines of the landing table, of which only those
    landed after the last recorded day are read. Several missed nights are made
    up for in one run. ``names`` (name-level rules of all signals) may be passed
    when cheaper to get than from the lines.
    """
    nights = recorded_nights(spark, st.root)
    done = dt.date.fromisoformat(nights[-1]) if nights else None
    new = lines if done is None else lines.filter(F.col("landed_at") >= F.lit(dt.datetime.combine(done, dt.time()) + dt.timedelta(days=1)))
    last = new.agg(F.max(F.to_date("landed_at"))).first()[0]
    if last is None:
        return st.observations()
    night = last.isoformat()
    new_names = names if names is not None else cat.name_rules(new.select("signal").distinct(), rules)
    _write_parts(new, new_names, st.root, night)
    parts = _stored(spark, st.root, "hour_parts", PART_SCHEMA, [*nights, night])
    days = _stored(spark, st.root, "series_days", DAY_SCHEMA, [*nights, night])
    if names is None:
        names = cat.name_rules(days.select("signal").distinct(), rules)
    loaded = st.load(appearing_values(parts, days, names, done), buildings, names, tenants)
    counts = days.filter(F.col("night") == F.lit(last)).groupBy(F.col("landed_day").alias("day")).agg(
        F.sum("n_lines").alias("new_lines"), F.sum("n").alias("kept_lines"), F.sum("n_rejected").alias("rejected_lines")
    )
    # Written last: a run that stops before this is not recorded and will be redone.
    counts.write.mode("overwrite").parquet(f"{st.root}/refresh_runs/night={night}")
    return loaded


def refresh_runs(spark: SparkSession, root: str) -> DataFrame | None:
    """Per landing day, the counts of new, kept and rejected lines."""
    folders = committed_folders(spark, f"{root}/refresh_runs")
    return spark.read.parquet(*folders) if folders else None
