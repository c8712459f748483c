"""What jobs write beside their result, and how they join readings with names."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from meterflow import session
from meterflow.plans import jobs


def _folder(spark):
    return tempfile.mkdtemp(prefix="jobs-", dir=spark.sparkContext.getCheckpointDir().removeprefix("file:"))


def test_quarantine_table_holds_the_rejected_lines(spark, sf001):
    out = _folder(spark)
    readings = jobs.ingest_readings(spark, sf001, out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.columns == ["building_id", "file_name", "time_text", "value_text", "reason"]
    assert quarantine.count() > 0 and quarantine.where("file_name is null or reason = 'ok'").count() == 0
    assert readings.count() + quarantine.count() == spark.read.parquet(f"{sf001}/raw_readings.parquet").count()


def test_log_and_profile_counts_are_written(spark, sf001):
    out = _folder(spark)
    log = jobs.resample_log(spark, sf001, f"{out}/log")
    counts = {r.rule: r.n_signals for r in spark.read.parquet(f"{out}/log/rule_counts").collect()}
    assert counts == {r.rule: r["count"] for r in log.groupBy("rule").count().collect()}

    jobs.quality_triage(spark, sf001, f"{out}/triage")
    profiled = spark.read.parquet(f"{out}/triage/profile")
    statuses = {r.status: r.n_signals for r in spark.read.parquet(f"{out}/triage/status_counts").collect()}
    assert statuses["ok"] > 0 and sum(statuses.values()) == profiled.count()

    jobs.category_profile(spark, sf001, f"{out}/category")
    listed = spark.read.parquet(f"{out}/category/per_category").orderBy(F.desc("n_signals"), "category").collect()
    want = profiled.where("status = 'ok'").groupBy("category").count().orderBy(F.desc("count"), "category").limit(15)
    assert [tuple(r) for r in listed] == [tuple(r) for r in want.collect()]


def test_readings_are_not_shuffled_by_signal_name(spark, sf001):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        for job in (jobs.fleet_quantiles, jobs.counter_reset_delta, jobs.stuck_sensors, jobs.hourly_completeness):
            plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
            assert "hashpartitioning(signal#" not in plan, job.__name__
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_shuffles_get_more_partitions_as_readings_grow(spark, sf001, monkeypatch):
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    monkeypatch.setattr(session, "PARTITION_READINGS", 100)
    try:
        jobs.stuck_sensors(spark, sf001)
        assert int(spark.conf.get(setting)) == spark.read.parquet(f"{sf001}/raw_readings.parquet").count() // 100
    finally:
        spark.conf.unset(setting)


def test_clean_readings_are_shuffled_once(spark, sf001, monkeypatch):
    monkeypatch.setattr(jobs, "materialize", lambda table, path: table)
    plan = jobs.compact_readings(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_reports_parse_the_lines_once(spark, sf001, monkeypatch):
    parsed = []
    parse = jobs.ingest.parse_lines
    monkeypatch.setattr(jobs.ingest, "parse_lines", lambda raw: parsed.append(raw) or parse(raw))
    monkeypatch.setattr(jobs.export, "export_reports", lambda spark, reports, out: reports)
    assert len(jobs.report_export(spark, sf001)) == 4 and len(parsed) == 1
