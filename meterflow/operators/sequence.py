"""Order-dependent work on a series without sorting a whole series in one task.

A series may hold a large share of all readings, so no window here is
partitioned by series alone over readings. Readings are cut into UTC-hour
buckets; windows run per (series, bucket), and the edges between buckets are
stitched from a per-bucket summary. A summary has one row per series and
bucket, so its size per series is bounded by the series' time span, not by
its reading count; only summaries are ever ordered per whole series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["building_id", "signal"]


def _bucket(ts: str = "ts") -> F.Column:
    return F.date_trunc("hour", F.col(ts))


def bucketed(points: DataFrame, keys=SERIES) -> DataFrame:
    """``points`` with its UTC-hour ``bucket``, hash-partitioned by (keys, bucket).

    Every window and aggregate of this module partitions by (keys, bucket) or
    by a finer key, so this single exchange serves all of them; a series is
    spread over as many partitions as it has hours. Points that already carry
    a ``bucket`` column are taken as bucketed and returned unchanged.
    """
    if "bucket" in points.columns:
        return points
    return points.withColumn("bucket", _bucket()).repartition(*keys, "bucket")


def collapse_repeats(points: DataFrame, keys=SERIES, keep: str = "min") -> DataFrame:
    """One row per (keys, ts): the least (``keep='min'``) or greatest value.

    Grouping by (keys, bucket, ts) on bucketed points needs no exchange of
    its own, and the result keeps the bucket partitioning for the windows
    that follow.
    """
    if keep not in ("min", "max"):
        raise ValueError(f"keep must be 'min' or 'max', not {keep!r}")
    agg = F.min if keep == "min" else F.max
    return bucketed(points, keys).groupBy(*keys, "bucket", "ts").agg(agg("value").alias("value"))


def consecutive_pairs(points: DataFrame, keys=SERIES, value: str | None = "value") -> DataFrame:
    """Every reading with the reading before it in its series.

    ``points`` holds ``keys``, ``ts`` and optionally ``value``; timestamps
    should be unique per series (collapse repeats first where values
    matter). Returns keys, bucket, prev_ts, ts (and prev_value, value); the
    first reading of a series has no row.
    """
    cols = [*keys, "bucket", "ts"] + ([value] if value else [])
    p = bucketed(points, keys).select(*cols)
    inner_w = Window.partitionBy(*keys, "bucket").orderBy("ts")
    inner = p.select(
        *keys,
        "bucket",
        F.lag("ts").over(inner_w).alias("prev_ts"),
        "ts",
        *(
            [F.lag(value).over(inner_w).alias("prev_value"), F.col(value).alias("value")]
            if value
            else []
        ),
    ).filter(F.col("prev_ts").isNotNull())
    summary_aggs = [F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")]
    if value:
        summary_aggs += [
            F.min_by(value, "ts").alias("first_value"),
            F.max_by(value, "ts").alias("last_value"),
        ]
    summary = p.groupBy(*keys, "bucket").agg(*summary_aggs)
    outer_w = Window.partitionBy(*keys).orderBy("bucket")
    cross = summary.select(
        *keys,
        "bucket",
        F.lag("last_ts").over(outer_w).alias("prev_ts"),
        F.col("first_ts").alias("ts"),
        *(
            [F.lag("last_value").over(outer_w).alias("prev_value"), F.col("first_value").alias("value")]
            if value
            else []
        ),
    ).filter(F.col("prev_ts").isNotNull())
    return inner.unionByName(cross)


def step_seconds() -> F.Column:
    """Seconds between ``prev_ts`` and ``ts`` of a pair row."""
    return (F.unix_micros("ts") - F.unix_micros("prev_ts")) / 1e6


def equal_value_runs(points: DataFrame, keys=SERIES, min_seconds: float = 0.0) -> DataFrame:
    """Maximal runs of consecutive readings with equal value, lasting >= min_seconds.

    ``points``: keys, ts (unique per series), value. Runs are first found
    within each hour bucket (a window per series and bucket). Only a
    bucket's first and last runs can continue into neighbouring buckets;
    runs strictly inside a bucket are complete and kept only if they already
    last long enough. The boundary runs (at most two per bucket) are then
    merged across buckets in time order.
    Returns keys, run_start, run_end, n_readings, value.
    """
    p = bucketed(points, keys).select(*keys, "bucket", "ts", "value")
    w = Window.partitionBy(*keys, "bucket").orderBy("ts")
    flagged = p.withColumn(
        "chg",
        F.when(F.lag("value").over(w).isNull() | (F.lag("value").over(w) != F.col("value")), 1).otherwise(0),
    ).withColumn("seg", F.sum("chg").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    segs = flagged.groupBy(*keys, "bucket", "seg").agg(
        F.min("ts").alias("seg_start"),
        F.max("ts").alias("seg_end"),
        F.count(F.lit(1)).alias("n"),
        F.first("value").alias("value"),
    )
    segs = segs.withColumn("n_segs", F.max("seg").over(Window.partitionBy(*keys, "bucket")))
    edge = (F.col("seg") == 1) | (F.col("seg") == F.col("n_segs"))
    duration = F.unix_micros("seg_end") / 1e6 - F.unix_micros("seg_start") / 1e6
    interior = segs.filter(~edge & (duration >= min_seconds)).select(
        *keys,
        F.col("seg_start").alias("run_start"),
        F.col("seg_end").alias("run_end"),
        F.col("n").alias("n_readings"),
        "value",
    )
    boundary = segs.filter(edge)
    mw = Window.partitionBy(*keys).orderBy("seg_start")
    prev_value = F.lag("value").over(mw)
    prev_bucket = F.lag("bucket").over(mw)
    new_run = (
        prev_value.isNull() | (prev_value != F.col("value")) | (prev_bucket == F.col("bucket"))
    ).cast("int")
    merged = (
        boundary.withColumn("new_run", new_run)
        .withColumn("run_id", F.sum("new_run").over(mw.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "run_id")
        .agg(
            F.min("seg_start").alias("run_start"),
            F.max("seg_end").alias("run_end"),
            F.sum("n").alias("n_readings"),
            F.first("value").alias("value"),
        )
    )
    run_len = F.unix_micros("run_end") / 1e6 - F.unix_micros("run_start") / 1e6
    return (
        merged.filter(run_len >= min_seconds)
        .select(*keys, "run_start", "run_end", "n_readings", "value")
        .unionByName(interior)
    )


def first_n(points: DataFrame, n: int, keys=SERIES, descending: bool = False) -> DataFrame:
    """The first (or last) n rows of each series by (ts, value), with rank ``rn``.

    Per-hour counts are accumulated over the (small) hour summary to find,
    for each series, the buckets holding its first n rows and the number of
    rows before each bucket. Ranks are then assigned inside buckets only, so
    no task sorts a whole series.
    """
    p = bucketed(points, keys)
    counts = p.groupBy(*keys, "bucket").agg(F.count(F.lit(1)).alias("c"))
    order = F.desc("bucket") if descending else F.asc("bucket")
    cw = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    needed = counts.withColumn("before", F.coalesce(F.sum("c").over(cw), F.lit(0))).filter(
        F.col("before") < n
    )
    inner_order = [F.desc("ts"), F.desc("value")] if descending else [F.asc("ts"), F.asc("value")]
    rw = Window.partitionBy(*keys, "bucket").orderBy(*inner_order)
    ranked = p.join(needed.select(*keys, "bucket", "before"), [*keys, "bucket"]).withColumn(
        "rn", (F.col("before") + F.row_number().over(rw)).cast("int")
    )
    return ranked.filter(F.col("rn") <= n).drop("bucket", "before")


def global_rank(rows: DataFrame, *order, name: str = "rank") -> DataFrame:
    """Place of every row in one order over the whole table, from 1.

    Rows are sorted in ranges over many tasks. Each range is then numbered from
    the sum of the ranges before it, so no single task sees all rows. The sorted
    rows are checkpointed, because both steps must see the same ranges.
    """
    low_bits = 33  # a row's number within its partition, as Spark's increasing ids hold it
    placed = rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint(eager=True)
    placed = placed.withColumn("_range", F.shiftright("_at", low_bits))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    place = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << low_bits) - 1)) + 1
    return placed.join(before, "_range").select(*rows.columns, place.alias(name))


def first_by_name(rows: DataFrame, keys, column: str, n: int, splits: int = 64) -> DataFrame:
    """The first ``n`` texts of ``column`` per group in code-point order, as a sorted array.

    Groups are first cut into ``splits`` parts by the text's hash, and only the
    first ``n`` of each part go on, so a group may hold most rows of the table.
    """
    def first(df: DataFrame, *groups) -> DataFrame:
        by_name = Window.partitionBy(*groups).orderBy(F.col(column).cast("binary"))
        return df.withColumn("_k", F.row_number().over(by_name)).filter(F.col("_k") <= n)

    parts = first(rows.select(*keys, column, F.pmod(F.xxhash64(column), F.lit(splits)).alias("_part")), *keys, "_part")
    names = F.array_sort(F.collect_list(F.col(column).cast("binary")))
    return first(parts, *keys).groupBy(*keys).agg(F.transform(names, lambda b: b.cast("string")).alias("examples"))
