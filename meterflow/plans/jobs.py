"""Job functions: each takes (spark, folder) and returns a DataFrame.

``folder`` holds the input tables as ``<name>.parquet``. Jobs wire the
operators together with their default parameters; jobs that write tables put
them in a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import catalog as cat
from meterflow.operators import (
    battery,
    energy,
    forecast,
    incidents,
    ingest,
    intervals,
    load,
    profile,
    quantiles,
    resample,
    store,
)
from meterflow.sources import export, landing, messages
from meterflow.plans import refresh
from meterflow.session import bound_tasks, prepare, run_dir
from meterflow.functions.parse import file_names, signal_stem
from meterflow.sources.tables import broadcast_if_small, computed_if_small, materialize, read_table

# Signals that single-signal jobs read by default.
DEMAND = "real_P_Verbrauch_Haus"
OUTDOOR = "real_T_Aussen"
OUTDOOR_FORECAST = "wetter_T_prognose_morgen"
GENERATORS = ("real_P_PV_Summe", "greal_P_BHKW_el")
BATTERY_CHARGE = "green_bat_soc"
# Heat-pump meter pair used by the wide matrix view.
HEAT_PUMP_PAIR = ("greal_E_Waerme_WP1", "greal_E_Strom_WP1")


# --------------------------------------------------------------------------
# shared plan pieces
# --------------------------------------------------------------------------


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    raw = read_table(spark, folder, "raw_readings")
    bound_tasks(spark, raw.count())
    return ingest.parse_lines(raw)


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed lines without their texts, written once per job run.

    Jobs whose plan reads the readings in several branches (profiles,
    windows stitched from bucket summaries, joins back to per-series
    statistics) take this table, so the raw text is scanned and parsed a
    single time; the typed columns are a fraction of the raw text's size.
    """
    parsed = _lines(spark, folder).select(*ingest.PARSED_COLUMNS)
    return materialize(parsed, run_dir(spark, "parsed"))


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings from the written parsed lines (see :func:`_parsed`)."""
    return ingest.readings_of(_parsed(spark, folder))


def _lazy_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings straight from the raw scan, for single-pass plans."""
    return ingest.readings_of(_lines(spark, folder))


def _readings_of(spark: SparkSession, folder: str, *signals: str, table: str = "raw_readings") -> DataFrame:
    """Valid readings of the named signals; their files are chosen in the scan."""
    return ingest.readings_of(_lines_of(spark, folder, *signals, table=table))


def _lines_of(spark: SparkSession, folder: str, *signals: str, table: str = "raw_readings") -> DataFrame:
    prepare(spark)
    chosen = F.col("file_name").isin([name for signal in signals for name in file_names(signal)])
    lines = ingest.parse_lines(read_table(spark, folder, table).filter(chosen))
    return lines.filter(F.col("signal").isin(*signals))


def _hourly_of(spark: SparkSession, folder: str, *signals: str) -> DataFrame:
    """The hourly rows of the named signals, from a scan of their files alone.

    Setpoints are carried along the hours of their whole building, so the full
    table is taken when a rule makes one of the signals a setpoint.
    """
    lines = _lines_of(spark, folder, *signals)
    names = _names(spark, folder, lines)
    if not names.filter(~F.col("dropped") & (F.col("rule") == "last")).isEmpty():
        return _hourly(spark, folder).filter(F.col("signal").isin(*signals))
    hours = resample.series_hours(resample.hour_aggregate(lines), _rules(spark, folder), names)
    return resample.resample_values(hours).withColumn("filled", F.lit(False)).select(*resample.HOURLY_COLUMNS)


def _rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "signal_rules")


def _series(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (building, signal) of the raw table.

    Reads only the two dictionary-encoded name columns of the raw scan, with
    no parse and no redistribution; the partial distinct shrinks each split to
    its few names before the shuffle.
    """
    prepare(spark)
    raw = read_table(spark, folder, "raw_readings")
    return raw.select("building_id", signal_stem(F.col("file_name")).alias("signal")).distinct()


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return cat.signal_catalog(_series(spark, folder), _rules(spark, folder))


def _names(spark: SparkSession, folder: str, lines: DataFrame | None = None) -> DataFrame:
    """Name-level rules; from ``lines`` when given, else from the raw names.

    Computed once per job and broadcast after a check of its size, so that
    readings and hour rows are never shuffled by their signal's name.
    """
    signals = lines if lines is not None else _series(spark, folder)
    names = cat.name_rules(signals.select("signal").distinct(), _rules(spark, folder))
    return computed_if_small(names)


def _series_hours_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Hour aggregates with rules (lazy): one parse of the raw table."""
    names = _names(spark, folder)
    hours = resample.hour_aggregate(_lines(spark, folder), names.filter(F.col("rule") == "last"))
    return resample.series_hours(hours, _rules(spark, folder), names)


def _series_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hour aggregates with rules, materialized once.

    Downstream plans use this table several times (spine, fill, values); a
    reliable checkpoint in the shared folder keeps them from re-scanning and
    re-parsing the raw table for each use.
    """
    return _series_hours_plan(spark, folder).checkpoint(eager=True)


def _hourly(spark: SparkSession, folder: str) -> DataFrame:
    return resample.forward_fill(resample.resample_values(_series_hours(spark, folder)))


def _daily_cop(spark: SparkSession, folder: str) -> DataFrame:
    hours = resample.hour_aggregate(_lines(spark, folder))
    return energy.daily_cop(energy.daily_meter_energy(hours))


def _cadence(spark: SparkSession, folder: str) -> DataFrame:
    return profile.cadence_profile(_readings(spark, folder))


def _profile(spark: SparkSession, folder: str) -> DataFrame:
    lines = _parsed(spark, folder)
    return _profile_of(lines, _names(spark, folder, lines))


def _profile_of(lines: DataFrame, names: DataFrame) -> DataFrame:
    counts = lines.groupBy("building_id", "signal").agg(
        F.count_if(F.col("status") != "ok").alias("rejected_count")
    )
    return profile.signal_profile(ingest.readings_of(lines), counts, names)


def _local(spark: SparkSession, folder: str) -> DataFrame:
    return resample.local_calendar(_hourly(spark, folder), read_table(spark, folder, "buildings"))


def _local_demand(spark: SparkSession, folder: str) -> DataFrame:
    return resample.local_calendar(_hourly_of(spark, folder, DEMAND), read_table(spark, folder, "buildings"))


# --------------------------------------------------------------------------
# ingestion
# --------------------------------------------------------------------------


def ingest_readings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed readings, with the rejected lines in a quarantine table beside them.

    Parsed lines are written once under ``out``, partitioned by status and
    without the texts of valid lines, so the raw table is scanned a single time.
    The rejected ones among them become the table ``quarantine``.
    """
    base = out or run_dir(spark, "ingest")
    texts = {c: F.when(F.col("status") != "ok", F.col(c)) for c in ("file_name", "time_text", "value_text")}
    lines = _lines(spark, folder).select(*ingest.READING_COLUMNS, *texts, "status").withColumns(texts)
    lines.write.mode("overwrite").partitionBy("status").parquet(f"{base}/lines")
    written = spark.read.schema(lines.schema).parquet(f"{base}/lines")
    ingest.quarantine_of(written).write.mode("overwrite").parquet(f"{base}/quarantine")
    return written.filter(F.col("status") == "ok").select(*ingest.READING_COLUMNS)


def compact_readings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One clean reading per series and timestamp, written as a table sorted by series and time.

    Readings are dealt out in ranges of that order first, so both aggregates and the sort do with one shuffle.
    """
    path = out or run_dir(spark, "compact_readings")
    order = ("building_id", "signal", "ts")
    clean = ingest.compact_readings(_lazy_readings(spark, folder).repartitionByRange(*order))
    return materialize(clean.sortWithinPartitions(*order), path)


def replay_messages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Messages of all ready-for-use signals, written as text and read back."""
    path = out or run_dir(spark, "replay_messages")
    series = _series(spark, folder)
    names = materialize(cat.classify_names(series.select("signal").distinct(), _rules(spark, folder)), run_dir(spark, "names"))
    messages.write_messages(messages.replay_messages(_lazy_readings(spark, folder), broadcast_if_small(names)), path)
    return messages.read_messages(spark, path)


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.reject_summary(_lines(spark, folder))


def duplicate_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.duplicate_timestamps(_lazy_readings(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.late_arrival_report(_lazy_readings(spark, folder))


# --------------------------------------------------------------------------
# catalog
# --------------------------------------------------------------------------


def signal_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder)


def catalog_views(spark: SparkSession, folder: str) -> DataFrame:
    return cat.catalog_views(_catalog(spark, folder), "active")


def catalog_summary(spark: SparkSession, folder: str) -> DataFrame:
    return cat.catalog_summary(_catalog(spark, folder))


def use_case_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return cat.use_case_coverage(_catalog(spark, folder))


def name_families(spark: SparkSession, folder: str) -> DataFrame:
    return cat.name_families(_series(spark, folder).select("signal").distinct())


def name_prefix_type(spark: SparkSession, folder: str) -> DataFrame:
    return cat.name_prefix_type(_series(spark, folder))


def select_signals(spark: SparkSession, folder: str) -> DataFrame:
    return cat.select_signals(_series(spark, folder), "any", ["wp"], 10)


def catalog_sample_range(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows with the value range sampled from their files' heads."""
    ranges = landing.sample_value_range(_manifest(spark, folder))
    return cat.catalog_sample_range(_catalog(spark, folder), ranges)


def catalog_json_export(spark: SparkSession, folder: str) -> DataFrame:
    return cat.catalog_json_export(_catalog(spark, folder))


# --------------------------------------------------------------------------
# profiling
# --------------------------------------------------------------------------


def cadence_profile(spark: SparkSession, folder: str) -> DataFrame:
    return _cadence(spark, folder)


def short_lived_signals(spark: SparkSession, folder: str) -> DataFrame:
    return profile.short_lived_signals(_cadence(spark, folder))


def coverage_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profile.coverage_summary(_cadence(spark, folder))


def signal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The quality profile, written as Parquet and read back."""
    out = run_dir(spark, "signal_profile")
    _profile(spark, folder).write.parquet(out)
    return spark.read.parquet(out)


def quality_triage(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Flagged signals; the number of signals per profile status is written to ``out/status_counts``."""
    base = out or run_dir(spark, "quality_triage")
    profiled = materialize(_profile(spark, folder), f"{base}/profile")
    profile.status_counts(profiled).write.mode("overwrite").parquet(f"{base}/status_counts")
    return profile.quality_triage(profiled)


def category_profile(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Signals of one category; the profiled signals per category are written to ``out/per_category``."""
    base = out or run_dir(spark, "category_profile")
    lines = _parsed(spark, folder)
    names = _names(spark, folder, lines)
    profile.profiled_per_category(_profile_of(lines, names)).write.mode("overwrite").parquet(f"{base}/per_category")
    return profile.category_profile(ingest.readings_of(lines), names)


def series_head(spark: SparkSession, folder: str) -> DataFrame:
    return profile.series_head(_readings(spark, folder))


def series_tail(spark: SparkSession, folder: str) -> DataFrame:
    return profile.series_tail(_readings(spark, folder))


def box_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return profile.box_statistics(profile.series_head(_readings(spark, folder), 5000))


def gap_scan(spark: SparkSession, folder: str) -> DataFrame:
    return profile.gap_scan(_readings(spark, folder))


def stuck_sensors(spark: SparkSession, folder: str) -> DataFrame:
    lines = _parsed(spark, folder)
    return profile.stuck_sensors(ingest.readings_of(lines), _names(spark, folder, lines))


def counter_reset_delta(spark: SparkSession, folder: str) -> DataFrame:
    lines = _parsed(spark, folder)
    return profile.counter_reset_delta(ingest.readings_of(lines), _names(spark, folder, lines))


def fleet_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    lines = _parsed(spark, folder)
    return profile.fleet_quantiles(ingest.readings_of(lines), _names(spark, folder, lines))


def quantile_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Monthly quantiles of every series, from daily summaries that are written to ``out`` first."""
    path = out or run_dir(spark, "quantile_history")
    return quantiles.monthly_quantiles(materialize(quantiles.daily_summaries(_lazy_readings(spark, folder)), path))


# --------------------------------------------------------------------------
# resampling
# --------------------------------------------------------------------------


def hourly_resample(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Resample to hours, write the hourly table and its log, return the table.

    The hour aggregate is written first, so the raw table is scanned once for
    both outputs. Rerunning into the same ``out`` replaces the previous
    result (overwrite), so rows are never duplicated.
    """
    base = out or run_dir(spark, "hourly_resample")
    sh = materialize(_series_hours_plan(spark, folder), f"{base}/_hours")
    hourly = resample.forward_fill(resample.resample_values(sh))
    (
        hourly.withColumn("month", F.date_format("hour_utc", "yyyy-MM"))
        .repartition("month", "building_id")
        .sortWithinPartitions("building_id", "signal", "hour_utc")
        .write.mode("overwrite")
        .partitionBy("month")
        .parquet(f"{base}/hourly")
    )
    resample.resample_log(sh).write.mode("overwrite").parquet(f"{base}/resample_log")
    return spark.read.parquet(f"{base}/hourly").select(*resample.HOURLY_COLUMNS)


def resample_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The resample log; the number of signals per rule is written to ``out/rule_counts``."""
    base = out or run_dir(spark, "resample_log")
    log = materialize(resample.resample_log(_series_hours_plan(spark, folder)), f"{base}/log")
    resample.rule_counts(log).write.mode("overwrite").parquet(f"{base}/rule_counts")
    return log


def align_wide(spark: SparkSession, folder: str) -> DataFrame:
    return resample.align_wide(_hourly(spark, folder), HEAT_PUMP_PAIR)


def unpivot_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Long rows from the wide matrix of all kept signals."""
    return resample.unpivot_hourly(resample.align_maps(_hourly(spark, folder)))


def calendar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return resample.calendar_rollup(_hourly(spark, folder), "day", "sum")


def compare_signals(spark: SparkSession, folder: str) -> DataFrame:
    return resample.compare_signals(
        _lines(spark, folder), ["real_P_Verbrauch_Haus", "real_P_Netzbezug"], "week", "sum"
    )


def active_window(spark: SparkSession, folder: str) -> DataFrame:
    return resample.active_window(_hourly(spark, folder))


def local_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return _local(spark, folder)


def hourly_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return resample.hourly_completeness(_hourly(spark, folder))


def spine_steps(spark: SparkSession, folder: str) -> DataFrame:
    return resample.spine_steps(_hourly(spark, folder))


# --------------------------------------------------------------------------
# energy analytics
# --------------------------------------------------------------------------


def daily_cop_report(spark: SparkSession, folder: str) -> DataFrame:
    return _daily_cop(spark, folder)


def filtered_cop(spark: SparkSession, folder: str) -> DataFrame:
    hours = resample.hour_aggregate(_lines(spark, folder))
    return energy.filtered_cop(energy.daily_meter_energy(hours))


def cop_summary(spark: SparkSession, folder: str) -> DataFrame:
    daily = materialize(_daily_cop(spark, folder), run_dir(spark, "daily_cop"))
    return energy.cop_summary(daily)


def efficiency_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly COP after each building's first week of COP days against its mean."""
    daily = materialize(_daily_cop(spark, folder), run_dir(spark, "daily_cop"))
    return energy.efficiency_drift(daily)


def cop_vs_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return energy.cop_vs_temperature(_daily_cop(spark, folder), _hourly_of(spark, folder, OUTDOOR))


def cop_temperature_slope(spark: SparkSession, folder: str) -> DataFrame:
    return energy.cop_temperature_slope(cop_vs_temperature(spark, folder))


def weekly_defrost(spark: SparkSession, folder: str) -> DataFrame:
    return energy.weekly_defrost(_hourly(spark, folder))


def defrost_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    return energy.defrost_imbalance(_hourly(spark, folder))


def battery_cycling(spark: SparkSession, folder: str) -> DataFrame:
    return energy.battery_cycling(_hourly_of(spark, folder, BATTERY_CHARGE))


def pv_yield(spark: SparkSession, folder: str) -> DataFrame:
    return energy.pv_yield(_hourly(spark, folder))


def chp_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    return energy.chp_efficiency(_hourly(spark, folder))


def self_sufficiency(spark: SparkSession, folder: str) -> DataFrame:
    return energy.self_sufficiency(_hourly_of(spark, folder, *GENERATORS, DEMAND))


def monthly_energy(spark: SparkSession, folder: str) -> DataFrame:
    return energy.monthly_energy(_hourly(spark, folder), _names(spark, folder))


def activation_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return energy.activation_heatmap(_local(spark, folder))


def hour_month_profile(spark: SparkSession, folder: str) -> DataFrame:
    return energy.hour_month_profile(_local_demand(spark, folder))


def seasonal_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    return energy.seasonal_load_profile(_local_demand(spark, folder))


def forecast_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    return energy.forecast_vs_actual(_hourly_of(spark, folder, OUTDOOR, OUTDOOR_FORECAST))


def battery_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    counters = _readings_of(spark, folder, battery.CHARGED, battery.DISCHARGED, table="archive_readings")
    return battery.battery_round_trip(counters)


def battery_cluster_divergence(spark: SparkSession, folder: str) -> DataFrame:
    voltages = _readings_of(spark, folder, *battery.CLUSTERS, table="archive_readings")
    return battery.battery_cluster_divergence(voltages)


def battery_dispatch(spark: SparkSession, folder: str) -> DataFrame:
    demand = _readings_of(spark, folder, DEMAND, table="archive_readings")
    return battery.battery_dispatch(demand.union(_readings_of(spark, folder, intervals.HIGH_TARIFF)))


def building_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    demand = _readings_of(spark, folder, DEMAND, table="archive_readings")
    return load.building_benchmark(demand, read_table(spark, folder, "buildings"))


def load_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    hours = load.hourly_load(_readings_of(spark, folder, DEMAND, table="archive_readings"))
    return load.load_forecast_backtest(materialize(hours, run_dir(spark, "hourly_load")))


def weather_adjusted_load(spark: SparkSession, folder: str) -> DataFrame:
    return load.weather_adjusted_load(_readings_of(spark, folder, DEMAND, OUTDOOR, table="archive_readings"))


def operating_cycles(spark: SparkSession, folder: str) -> DataFrame:
    running = _lazy_readings(spark, folder).filter(intervals.is_device_run(F.col("signal")))
    return intervals.operating_cycles(running)


def tariff_import(spark: SparkSession, folder: str) -> DataFrame:
    power_and_flag = _readings_of(spark, folder, intervals.GRID_IMPORT, intervals.HIGH_TARIFF)
    return intervals.tariff_import(materialize(power_and_flag, run_dir(spark, "grid_import")))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return energy.correlation_matrix(_hourly(spark, folder))


def value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return energy.value_histogram(_hourly_of(spark, folder, BATTERY_CHARGE), 50)


def control_chart_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return energy.control_chart_alerts(_hourly(spark, folder))


def incident_log(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps of over six hours, stuck sensors and deviating hours, merged into incidents per device."""
    lines = _parsed(spark, folder)
    readings, names = ingest.readings_of(lines), _names(spark, folder, lines)
    found = incidents.findings(
        profile.gap_scan(readings, 6 * 3600.0),
        profile.stuck_sensors(readings, names),
        energy.control_chart_alerts(_hourly(spark, folder)),
    )
    devices = cat.classify_names(names.select("signal"), _rules(spark, folder)).select("signal", "device")
    return incidents.incident_log(found, names.join(devices, "signal"))


def heating_curve_residual(spark: SparkSession, folder: str) -> DataFrame:
    return energy.heating_curve_residual(_hourly(spark, folder))


# --------------------------------------------------------------------------
# observation store
# --------------------------------------------------------------------------

# Tenant used by the tenant-scoped store queries when none is given.
DEFAULT_TENANT = "tn-0007"


def _store_tables(spark: SparkSession, folder: str):
    prepare(spark)
    return (
        read_table(spark, folder, "tenants"),
        read_table(spark, folder, "buildings"),
        read_table(spark, folder, "datapoints"),
        read_table(spark, folder, "observations"),
    )


def open_store(spark: SparkSession, folder: str, root: str | None = None) -> store.ObservationStore:
    """A store under ``root`` (fresh by default) seeded with the folder's tables."""
    tenants, buildings, datapoints, observations = _store_tables(spark, folder)
    return store.ObservationStore(
        spark,
        root or run_dir(spark, "store"),
        base_datapoints=datapoints,
        base_observations=observations,
        base_tenants=tenants,
        base_buildings=buildings,
    )


def store_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Resample, register datapoints and append hourly values idempotently."""
    st = open_store(spark, folder, root)
    hourly = resample.forward_fill(resample.resample_values(_series_hours(spark, folder)))
    return st.load(
        hourly,
        read_table(spark, folder, "buildings"),
        _names(spark, folder),
        read_table(spark, folder, "tenants"),
    )


def store_integrity(spark: SparkSession, folder: str) -> DataFrame:
    return store.store_integrity(*_store_tables(spark, folder))


def store_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Stored hours that disagree with what the raw readings give now."""
    fresh = store.hourly_observations(_hourly(spark, folder), read_table(spark, folder, "buildings"))
    return store.store_reconciliation(fresh, read_table(spark, folder, "observations"))


def store_repair(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The store after correcting the hours that late readings have changed; see ``ObservationStore.repair``."""
    fresh = store.hourly_observations(_hourly(spark, folder), read_table(spark, folder, "buildings"))
    return open_store(spark, folder, root).repair(fresh)


def latest_observations(spark: SparkSession, folder: str) -> DataFrame:
    _, _, dp, obs = _store_tables(spark, folder)
    return store.latest_observations(dp, obs)


def building_latest(spark: SparkSession, folder: str) -> DataFrame:
    _, _, dp, obs = _store_tables(spark, folder)
    return store.building_latest(dp, obs)


def bucketed_series(spark: SparkSession, folder: str) -> DataFrame:
    _, _, dp, obs = _store_tables(spark, folder)
    return store.bucketed_series(dp, obs, DEFAULT_TENANT, "real_P_Verbrauch_Haus", "avg", "6 hours")


def store_daily_cop(spark: SparkSession, folder: str) -> DataFrame:
    _, _, dp, obs = _store_tables(spark, folder)
    return store.store_daily_cop(dp, obs, DEFAULT_TENANT)


def store_energy_balance(spark: SparkSession, folder: str) -> DataFrame:
    _, _, dp, obs = _store_tables(spark, folder)
    return store.store_energy_balance(dp, obs, DEFAULT_TENANT)


def signal_browser(spark: SparkSession, folder: str) -> DataFrame:
    _, _, dp, obs = _store_tables(spark, folder)
    return store.signal_browser(dp, obs, DEFAULT_TENANT, "real_P_Verbrauch_Haus")


def list_signals(spark: SparkSession, folder: str) -> DataFrame:
    _, _, dp, _ = _store_tables(spark, folder)
    return store.list_signals(dp, DEFAULT_TENANT)


# --------------------------------------------------------------------------
# landing zone
# --------------------------------------------------------------------------


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, "landing_files")


def landing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit table, written as Parquet and read back."""
    out = run_dir(spark, "landing_audit")
    landing.landing_audit(_manifest(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def landing_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return landing.landing_reconciliation(_manifest(spark, folder), _lines(spark, folder))


def inventory_summary(spark: SparkSession, folder: str) -> DataFrame:
    return landing.inventory_summary(_manifest(spark, folder))


def largest_files(spark: SparkSession, folder: str) -> DataFrame:
    return landing.largest_files(_manifest(spark, folder))


def sample_value_range(spark: SparkSession, folder: str) -> DataFrame:
    return landing.sample_value_range(_manifest(spark, folder))


def format_summary(spark: SparkSession, folder: str) -> DataFrame:
    return landing.format_summary(landing.landing_audit(_manifest(spark, folder)))


# --------------------------------------------------------------------------
# forecast and exports
# --------------------------------------------------------------------------


def seasonal_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Trend, weekly and yearly parts of daily demand, 90 days ahead."""
    daily = forecast.daily_means(_hourly_of(spark, folder, DEMAND), DEMAND)
    return forecast.seasonal_forecast(daily).select(
        "building_id", "day", "yhat", "trend", "weekly", "yearly", "is_future"
    )


def report_export(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog, cadence profile, quality profile and resample log as CSV reports, from one parse of the lines."""
    lines = _parsed(spark, folder)
    names = _names(spark, folder, lines)
    hours = resample.hour_aggregate(lines, names.filter(F.col("rule") == "last"))
    reports = {
        "signal_catalog": _catalog(spark, folder),
        "cadence_profile": profile.cadence_profile(ingest.readings_of(lines)),
        "signal_profile": _profile_of(lines, names),
        "resample_log": resample.resample_log(resample.series_hours(hours, _rules(spark, folder), names)),
    }
    return export.export_reports(spark, reports, run_dir(spark, "reports"))


def incremental_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The store after a refresh with all export batches that landed since the last one.

    With the ``root`` of an existing store, only batches after its last recorded
    landing day are read; without one, a new store takes all of them.
    """
    st = open_store(spark, folder, root)
    return refresh.refresh(
        spark,
        st,
        _lines(spark, folder),
        _rules(spark, folder),
        read_table(spark, folder, "buildings"),
        read_table(spark, folder, "tenants"),
        _names(spark, folder),
    )
