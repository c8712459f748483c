"""The observation store: a datapoint registry and hourly observations.

Plain Parquet has no MERGE and no transactions, so the store is kept as
immutable, committed folders under one root:

* ``datapoints/v-<stamp>-<id>``: full registry snapshots; the newest
  committed one is current (a new version is written, never overwritten);
* ``observations/batch=<stamp>-<id>/month=<yyyy-MM>``: appended batches.

A folder counts only once Spark has written its ``_SUCCESS`` marker, so a
load that stops midway leaves nothing visible and a rerun redoes it. Appends
are anti-joined against every committed key first ("first write wins"),
which makes reruns and restarts add nothing twice. One writer at a time is
assumed. The initial registry and observations can be existing tables
(``base_*``), which are read and never written.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.sources.tables import broadcast_if_small

SERIES = ["building_id", "signal"]
OBS_COLUMNS = ["ts", "dp_hash", "value", "quality"]
OBS_SCHEMA = "ts timestamp, dp_hash string, value double, quality smallint"
DP_COLUMNS = [
    "dp_id", "hash", "building_id", "tenant_id", "brick", "pin", "unit", "protocol",
    "protocol_meta", "created_at",
]
PROTOCOL = "influxdb_csv"


def dp_hash(dp_id: F.Column, width: int = 8) -> F.Column:
    """First ``width`` lower-case hex digits of the SHA-256 of the UTF-8 dp_id."""
    return F.substring(F.sha2(dp_id, 256), 1, width)


def hourly_observations(hourly: DataFrame, buildings: DataFrame) -> DataFrame:
    """The hourly values of registered buildings under their datapoint's hash."""
    dp_id = F.concat_ws("/", "tenant_id", "building_id", "signal")
    series = hourly.select(*SERIES).distinct().join(buildings.select("building_id", "tenant_id"), "building_id")
    keyed = series.select(*SERIES, dp_hash(dp_id).alias("dp_hash"))
    return hourly.filter(F.col("value").isNotNull()).join(keyed, SERIES).select(
        F.col("hour_utc").alias("ts"), "dp_hash", "value"
    )


def store_reconciliation(fresh: DataFrame, observations: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Stored hours that differ from freshly computed ones, or exist on one side only.

    ``fresh`` are rows of :func:`hourly_observations`. Values agree when they
    are no further apart than ``tolerance`` times the larger of them.
    """
    key = ["ts", "dp_hash"]
    stored = observations.groupBy(*key).agg(F.max("value").alias("stored_value"))
    both = stored.join(fresh.groupBy(*key).agg(F.max("value").alias("fresh_value")), key, "full")
    old, new = F.col("stored_value"), F.col("fresh_value")
    status = (
        F.when(old.isNull(), "missing")
        .when(new.isNull(), "unsupported")
        .when(F.abs(old - new) > tolerance * F.greatest(F.abs(old), F.abs(new)), "differs")
    )
    return both.select(*key, status.alias("status"), "stored_value", "fresh_value").filter(F.col("status").isNotNull())


def committed_folders(spark: SparkSession, path: str) -> list[str]:
    """Child folders of ``path`` holding a ``_SUCCESS`` marker, oldest first."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        child = st.getPath()
        name = child.getName()
        if st.isDirectory() and not name.startswith(("_", ".")):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                out.append(child.toString())
    return sorted(out)


REPAIR_SCHEMA = (
    "ts timestamp, dp_hash string, value double, quality smallint, old_value double, old_quality smallint, repair string"
)


def _utc_month(epoch_us: int) -> str:
    """The 'yyyy-MM' label of the UTC month holding an epoch-microsecond time."""
    return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=epoch_us)).strftime("%Y-%m")


def _stamp() -> str:
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


class ObservationStore:
    """Registry and observations under ``root``, seeded from optional base tables."""

    def __init__(self, spark: SparkSession, root: str, base_datapoints: DataFrame | None = None,
                 base_observations: DataFrame | None = None, base_tenants: DataFrame | None = None,
                 base_buildings: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_datapoints = base_datapoints
        self.base_observations = base_observations
        self.base_tenants = base_tenants
        self.base_buildings = base_buildings

    # -- reading -----------------------------------------------------------

    def _latest(self, name: str, base: DataFrame | None) -> DataFrame | None:
        versions = committed_folders(self.spark, f"{self.root}/{name}")
        if versions:
            return self.spark.read.parquet(versions[-1])
        return base

    def datapoints(self) -> DataFrame:
        dp = self._latest("datapoints", self.base_datapoints)
        if dp is None:
            raise ValueError("the store has no datapoint registry yet")
        return dp.select(*DP_COLUMNS)

    def tenants(self) -> DataFrame | None:
        return self._latest("tenants", self.base_tenants)

    def buildings(self) -> DataFrame | None:
        return self._latest("buildings", self.base_buildings)

    def observations(self, from_us: int | None = None, to_us: int | None = None) -> DataFrame:
        """Stored observations, optionally only those with ts in [from_us, to_us].

        Bounds are UTC epoch microseconds. With bounds, appended batches are
        pruned by their ``month`` partition folders and the base table by its
        ts statistics, so a load touching a few months reads only those
        months of the store.
        """
        parts = []
        in_range = None
        if from_us is not None:
            in_range = F.col("ts").between(
                F.timestamp_micros(F.lit(from_us)), F.timestamp_micros(F.lit(to_us))
            )
        if self.base_observations is not None:
            base = self.base_observations.select(*OBS_COLUMNS)
            if in_range is not None:
                base = base.filter(in_range)
            parts.append(base)
        batches = committed_folders(self.spark, f"{self.root}/observations")
        if batches:
            appended = (
                self.spark.read.schema(OBS_SCHEMA + ", batch string, month string")
                .option("basePath", f"{self.root}/observations")
                .parquet(*batches)
            )
            if in_range is not None:
                months = F.col("month").between(_utc_month(from_us), _utc_month(to_us))
                appended = appended.filter(months & in_range)
            parts.append(appended.select(*OBS_COLUMNS))
        if not parts:
            return self.spark.createDataFrame([], OBS_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        corrections = self.corrections()
        if corrections is None:
            return out
        if in_range is not None:
            corrections = corrections.filter(in_range)
        newest = corrections.groupBy("ts", "dp_hash").agg(F.max_by(F.struct("value", "quality"), "repair").alias("newest"))
        kept = out.join(newest, ["ts", "dp_hash"], "left_anti")
        return kept.unionByName(newest.select("ts", "dp_hash", "newest.*"))

    def corrections(self) -> DataFrame | None:
        """Every corrected or added hour with its new value, and the old one if it had any; null without repairs."""
        repairs = committed_folders(self.spark, f"{self.root}/repairs")
        if not repairs:
            return None
        path = f"{self.root}/repairs"
        return self.spark.read.schema(REPAIR_SCHEMA).option("basePath", path).parquet(*repairs)

    def history(self) -> DataFrame:
        """The value and quality that each replaced hour had before its repair."""
        corrections = self.corrections()
        if corrections is None:
            corrections = self.spark.createDataFrame([], REPAIR_SCHEMA)
        return corrections.filter(F.col("old_quality").isNotNull()).select(
            "ts", "dp_hash", F.col("old_value").alias("value"), F.col("old_quality").alias("quality"), "repair"
        )

    # -- writing -----------------------------------------------------------

    def _write_version(self, name: str, df: DataFrame) -> None:
        df.write.parquet(f"{self.root}/{name}/v-{_stamp()}")

    def register_sites(self, tenants: DataFrame | None, buildings: DataFrame | None) -> None:
        """Add tenants and buildings whose key is absent; existing rows win."""
        for name, incoming, key, current in (
            ("tenants", tenants, "tenant_id", self.tenants()),
            ("buildings", buildings, "building_id", self.buildings()),
        ):
            if incoming is None:
                continue
            if current is None:
                merged = incoming.dropDuplicates([key])
            else:
                new = incoming.dropDuplicates([key]).join(current.select(key), key, "left_anti")
                if new.isEmpty():
                    continue
                merged = current.unionByName(new.select(*current.columns))
            self._write_version(name, merged)

    def upsert_datapoints(self, incoming: DataFrame) -> DataFrame:
        """Insert absent hashes; on a present hash update brick, pin, unit, protocol.

        ``incoming`` has the registry columns. Returns the new registry.
        """
        dedup = incoming.withColumn(
            "_k", F.row_number().over(Window.partitionBy("hash").orderBy("dp_id"))
        ).filter(F.col("_k") == 1).drop("_k")
        current = self.datapoints()
        upd = dedup.select(
            "hash",
            F.col("brick").alias("n_brick"),
            F.col("pin").alias("n_pin"),
            F.col("unit").alias("n_unit"),
            F.col("protocol").alias("n_protocol"),
        )
        updated = current.join(upd, "hash", "left").select(
            "dp_id",
            "hash",
            "building_id",
            "tenant_id",
            F.when(F.col("n_pin").isNotNull(), F.col("n_brick")).otherwise(F.col("brick")).alias("brick"),
            F.coalesce("n_pin", "pin").alias("pin"),
            F.when(F.col("n_pin").isNotNull(), F.col("n_unit")).otherwise(F.col("unit")).alias("unit"),
            F.coalesce("n_protocol", "protocol").alias("protocol"),
            "protocol_meta",
            "created_at",
        )
        inserted = dedup.join(current.select("hash"), "hash", "left_anti").select(*DP_COLUMNS)
        registry = updated.unionByName(inserted)
        self._write_version("datapoints", registry)
        return self.datapoints()

    def append_observations(self, rows: DataFrame) -> int:
        """Append (ts, dp_hash, value, quality) rows whose key is not stored yet.

        The batch is de-duplicated on its key, then anti-joined against the
        committed observations of its time range; the first write of a key
        wins. The de-duplicated batch is checkpointed once, so its time range,
        the emptiness test and the write do not recompute the plan behind it.
        """
        batch = (
            rows.withColumn(
                "_k",
                F.row_number().over(Window.partitionBy("ts", "dp_hash").orderBy(F.col("value").desc_nulls_last())),
            )
            .filter(F.col("_k") == 1)
            .select(*OBS_COLUMNS)
            .checkpoint(eager=True)
        )
        lo, hi = batch.agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts"))).first()
        if lo is None:
            return 0
        stored = self.observations(lo, hi).select("ts", "dp_hash")
        new = batch.join(stored, ["ts", "dp_hash"], "left_anti")
        if new.isEmpty():
            return 0
        path = f"{self.root}/observations/batch={_stamp()}"
        (
            new.withColumn("month", F.date_format("ts", "yyyy-MM"))
            .repartition("month", "dp_hash")
            .sortWithinPartitions("dp_hash", "ts")
            .write.partitionBy("month")
            .parquet(path)
        )
        return self.spark.read.schema(OBS_SCHEMA + ", month string").parquet(path).count()

    def repair(self, fresh: DataFrame) -> DataFrame:
        """Correct stored hours that differ from ``fresh`` and add missing ones; returns the store afterwards.

        ``fresh`` are rows of :func:`hourly_observations`. Hours that it lacks
        stay, since their readings may be gone. New and old values are written
        together as one folder that becomes visible when complete, so a repair
        that stops leaves nothing behind, and one that finds nothing to correct
        writes nothing.
        """
        stored = self.observations()
        wrong = store_reconciliation(fresh, stored).filter(F.col("status").isin("differs", "missing"))
        old = stored.select("ts", "dp_hash", F.col("value").alias("old_value"), F.col("quality").alias("old_quality"))
        rows = wrong.join(old, ["ts", "dp_hash"], "left").select(
            "ts", "dp_hash", F.col("fresh_value").alias("value"), F.lit(0).cast("smallint").alias("quality"), "old_value", "old_quality"
        )
        rows = rows.checkpoint()
        if not rows.isEmpty():
            rows.write.parquet(f"{self.root}/repairs/repair={_stamp()}")
        return self.observations()

    def load(self, hourly: DataFrame, buildings: DataFrame, names: DataFrame,
             tenants: DataFrame | None = None) -> DataFrame:
        """Register the hourly table's datapoints and append its values.

        ``hourly``: building_id, signal, hour_utc, value. Only buildings in
        ``buildings`` are loaded. ``names``: name-level catalog (category,
        unit). Returns the store's observations after the load.
        """
        self.register_sites(tenants, buildings)
        sites = buildings.select("building_id", "tenant_id")
        series = hourly.select(*SERIES).distinct().join(sites, "building_id")
        meta = names.select("signal", "category", "unit")
        dp_id = F.concat_ws("/", "tenant_id", "building_id", "signal")
        incoming = series.join(meta, "signal", "left").select(
            dp_id.alias("dp_id"),
            dp_hash(dp_id).alias("hash"),
            "building_id",
            "tenant_id",
            F.coalesce(F.col("category"), F.lit("unknown")).alias("brick"),
            F.col("signal").alias("pin"),
            F.col("unit"),
            F.lit(PROTOCOL).alias("protocol"),
            F.lit(None).cast("string").alias("protocol_meta"),
            F.current_timestamp().alias("created_at"),
        )
        self.upsert_datapoints(incoming)
        rows = hourly_observations(hourly, buildings).withColumn("quality", F.lit(0).cast("smallint"))
        self.append_observations(rows)
        return self.observations()


# --------------------------------------------------------------------------
# serving queries over a registry and observations
# --------------------------------------------------------------------------


def store_integrity(tenants: DataFrame, buildings: DataFrame, datapoints: DataFrame,
                    observations: DataFrame) -> DataFrame:
    """One row per key or reference violation of the store."""

    def dups(df, key, check):
        return (
            df.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") > 1)
            .select(F.lit(check).alias("check"), F.col(key).cast("string").alias("key_value"), "n_rows")
        )

    def nulls(df, table, cols):
        cond = F.lit(False)
        for c in cols:
            cond = cond | F.col(c).isNull()
        shown = F.concat_ws(
            "|", *[F.concat(F.lit(f"{table}."), F.lit(c), F.lit("="), F.coalesce(F.col(c).cast("string"), F.lit("null"))) for c in cols]
        )
        return (
            df.filter(cond)
            .groupBy(shown.alias("key_value"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit("null_key").alias("check"), "key_value", "n_rows")
        )

    def orphans(child, key, parent, parent_key, check):
        return (
            child.filter(F.col(key).isNotNull())
            .join(parent.select(F.col(parent_key).alias(key)).distinct(), key, "left_anti")
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(check).alias("check"), F.col(key).alias("key_value"), "n_rows")
        )

    pair = F.concat_ws("|", F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.col("dp_hash"))
    dup_obs = (
        observations.filter(F.col("ts").isNotNull() & F.col("dp_hash").isNotNull())
        .groupBy("ts", "dp_hash")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
        .select(F.lit("dup_observation").alias("check"), pair.alias("key_value"), "n_rows")
    )
    parts = [
        dups(tenants, "tenant_id", "dup_tenant"),
        dups(buildings, "building_id", "dup_building"),
        dups(datapoints, "dp_id", "dup_dp_id"),
        dups(datapoints, "hash", "dup_hash"),
        nulls(tenants, "tenants", ["tenant_id"]),
        nulls(buildings, "buildings", ["building_id"]),
        nulls(datapoints, "datapoints", ["dp_id", "hash"]),
        nulls(observations, "observations", ["ts", "dp_hash"]),
        orphans(buildings, "tenant_id", tenants, "tenant_id", "building_without_tenant"),
        orphans(datapoints, "building_id", buildings, "building_id", "datapoint_without_building"),
        orphans(observations, "dp_hash", datapoints, "hash", "observation_without_datapoint"),
        dup_obs,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check", "key_value", F.col("n_rows").cast("bigint"))


def _latest_per_hash(observations: DataFrame) -> DataFrame:
    """Newest (ts, value, quality) per hash.

    (ts, dp_hash) is the store's key, so the latest ts of a hash is one row
    (or exact copies of it) and per-column ``max_by`` picks one consistent
    row; those fixed-width buffers keep the aggregate a hash aggregate.
    """
    return observations.groupBy("dp_hash").agg(
        F.max("ts").alias("last_seen"),
        F.max_by("value", "ts").alias("last_value"),
        F.max_by("quality", "ts").alias("quality"),
    )


def latest_observations(datapoints: DataFrame, observations: DataFrame) -> DataFrame:
    """The newest observation of every registered hash, with registry columns."""
    last = _latest_per_hash(observations)
    dp = datapoints.select("dp_id", F.col("hash").alias("dp_hash"), "building_id", "tenant_id", "pin", "brick", "unit")
    return dp.join(last, "dp_hash").select(
        "dp_id", "dp_hash", "building_id", "tenant_id", "pin", "brick", "unit", "last_seen", "last_value", "quality"
    )


def building_latest(datapoints: DataFrame, observations: DataFrame) -> DataFrame:
    """Every datapoint with its last observation (null if never observed), ordered."""
    last = _latest_per_hash(observations)
    return (
        datapoints.join(last, datapoints["hash"] == last["dp_hash"], "left")
        .select("building_id", "pin", "dp_id", "unit", "last_seen", "last_value", "quality")
        .orderBy("building_id", "pin", "dp_id")
    )


def _pin_rows(datapoints: DataFrame, observations: DataFrame, tenant_id: str, pins,
              start=None, end=None) -> DataFrame:
    pins = [pins] if isinstance(pins, str) else list(pins)
    dp = broadcast_if_small(
        datapoints.filter((F.col("tenant_id") == tenant_id) & F.col("pin").isin(pins)).select(
            F.col("hash").alias("dp_hash"), "building_id", "pin"
        )
    )
    obs = observations
    if start is not None:
        obs = obs.filter(F.col("ts") >= F.to_timestamp(F.lit(start)))
    if end is not None:
        obs = obs.filter(F.col("ts") <= F.to_timestamp(F.lit(end)))
    return obs.join(dp, "dp_hash")


BUCKETS = {"1 hour": 3600, "6 hours": 6 * 3600, "1 day": 86400}


def bucketed_series(datapoints: DataFrame, observations: DataFrame, tenant_id: str, pin: str,
                    agg: str = "avg", bucket: str = "1 day", start=None, end=None) -> DataFrame:
    """One tenant's pin aggregated per bucket (labelled by start), no empty buckets.

    The registry side is filtered to one tenant and pin before the join, so
    it is one row per building of the tenant; it is broadcast after a size
    check.
    """
    rows = _pin_rows(datapoints, observations, tenant_id, pin, start, end)
    if bucket == "1 week":
        start_col = F.date_trunc("week", "ts")
    elif bucket in BUCKETS:
        width = BUCKETS[bucket]
        start_col = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / width) * width)
    else:
        raise ValueError(f"bucket must be one of 1 hour, 6 hours, 1 day, 1 week, not {bucket!r}")
    fn = {"avg": F.avg, "sum": F.sum, "min": F.min, "max": F.max, "count": F.count}[agg]
    return rows.groupBy("building_id", start_col.alias("bucket_start")).agg(
        fn("value").cast("double").alias("value")
    )


def store_daily_cop(datapoints: DataFrame, observations: DataFrame, tenant_id: str,
                    heat_pin: str = "greal_E_Waerme_WP1", elec_pin: str = "greal_E_Strom_WP1",
                    start=None, end=None) -> DataFrame:
    """Daily conditional sums of heat and electricity and their unclipped ratio."""
    rows = _pin_rows(datapoints, observations, tenant_id, [heat_pin, elec_pin], start, end)
    daily = rows.groupBy("building_id", F.to_date("ts").alias("day")).agg(
        F.sum(F.when(F.col("pin") == heat_pin, F.col("value")).otherwise(0.0)).alias("heat"),
        F.sum(F.when(F.col("pin") == elec_pin, F.col("value")).otherwise(0.0)).alias("elec"),
    )
    return daily.filter(F.col("elec") > 0).withColumn("cop", F.col("heat") / F.col("elec"))


def store_energy_balance(datapoints: DataFrame, observations: DataFrame, tenant_id: str,
                         pins=("real_P_PV_Summe", "greal_P_BHKW_el", "real_P_Verbrauch_Haus")) -> DataFrame:
    """Per month and pin, max - min of the stored values (meaningful for counters)."""
    rows = _pin_rows(datapoints, observations, tenant_id, pins)
    return rows.groupBy("building_id", "pin", F.trunc(F.to_date("ts"), "month").alias("month")).agg(
        F.greatest(F.max("value") - F.min("value"), F.lit(0.0)).alias("value")
    )


def signal_browser(datapoints: DataFrame, observations: DataFrame, tenant_id: str, pin: str,
                   start=None, end=None) -> DataFrame:
    """Stored values of one tenant's pin in an inclusive range, in time order."""
    rows = _pin_rows(datapoints, observations, tenant_id, pin, start, end)
    return rows.select("building_id", "ts", "value").orderBy("ts", "building_id")


def list_signals(datapoints: DataFrame, tenant_id: str) -> DataFrame:
    """Sorted distinct pins of a tenant (code-point order, case kept)."""
    return (
        datapoints.filter((F.col("tenant_id") == tenant_id) & F.col("pin").isNotNull())
        .select("pin")
        .distinct()
        .orderBy(F.col("pin").cast("binary"))
    )
