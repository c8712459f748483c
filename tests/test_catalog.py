"""Classification of signal names against an ordered rule table."""

from __future__ import annotations

from helpers import rules
from meterflow.operators import catalog as cat


def classify(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "signal string")
    return {r.signal: r for r in cat.classify_names(df, rules(spark)).collect()}


def test_exact_pattern_unknown(spark):
    got = classify(spark, ["PV_total", "pv_total", "Heat_HP1", "HP_power_2", "hp_misc", "zzz", "scratch"])
    assert got["PV_total"].category == "pv_power" and got["PV_total"].use_pv
    # exact rules keep case; the lower-case name falls through to no rule
    assert got["pv_total"].category == "unknown"
    assert got["pv_total"].confidence == "low" and not got["pv_total"].exclude
    assert got["Heat_HP1"].category == "heat_energy" and got["Heat_HP1"].use_heatpump
    assert got["HP_power_2"].category == "electric_energy"
    # overlapping patterns: the first matching rule decides
    assert got["hp_misc"].category == "heat_pump_misc"
    assert got["zzz"].category == "unknown" and got["zzz"].metric == ""
    assert got["scratch"].exclude and got["scratch"].metric == ""
    assert got["Heat_HP1"].ready_for_use and not got["hp_misc"].ready_for_use


def test_aggregation_rule(spark):
    df = spark.createDataFrame(
        [("heat_energy", "x"), ("gas_volume", "y"), ("unknown", "dint_count"), ("defrost", "d"),
         ("misc", "WP_Abtau"), ("setpoint", "s"), ("outdoor_temp", "t")],
        "category string, signal string",
    )
    from pyspark.sql import functions as F

    got = [r[0] for r in df.select(cat.aggregation_rule(F.col("category"), F.col("signal"))).collect()]
    assert got == ["delta", "delta", "delta", "sum", "sum", "last", "mean"]


def test_name_families_overlap(spark):
    names = spark.createDataFrame([("greal_a",), ("grealcluster_b",), ("real_c",), ("V_real_d",), ("green_e",)], "signal string")
    got = {r.family: (r.n_signals, r.examples) for r in cat.name_families(names).collect()}
    assert got["greal"] == (2, ["greal_a", "grealcluster_b"])
    assert got["real"] == (1, ["real_c"])
    assert got["V_real"] == (1, ["V_real_d"])
    assert got["dint"] == (0, [])


def test_catalog_sample_range_combines_files_per_series(spark):
    catalog = spark.createDataFrame(
        [("b1", "temp", "temperature", "high", "degC", False),
         ("b1", "heat", "heat_energy", "high", "kWh", False),
         ("b2", "temp", "temperature", "high", "degC", False)],
        "building_id string, signal string, category string, confidence string, unit string, exclude boolean",
    )
    ranges = spark.createDataFrame(
        [("landing/b1/exp000/temp.csv", 20, 1.23449, 5.0, ["t"]),
         ("landing/b1/exp001/temp.CSV", 3, -2.0, 4.5, ["t", "u"]),
         ("landing/b2/exp000/heat.csv", 20, 1.0, 2.0, ["h"]),   # no catalog row: dropped
         ("landing/b2/exp000/temp.csv", 0, None, None, [])],
        "path string, n_sample_lines int, sample_min double, sample_max double, measurements array<string>",
    )
    got = {(r.building_id, r.signal): r for r in cat.catalog_sample_range(catalog, ranges).collect()}
    assert len(got) == 3
    t1 = got[("b1", "temp")]
    assert (t1.n_files, t1.n_sample_lines, t1.sample_min, t1.sample_max) == (2, 23, -2.0, 5.0)
    assert t1.measurements == ["t", "u"]
    h1 = got[("b1", "heat")]
    assert (h1.n_files, h1.sample_min, h1.measurements) == (0, None, [])
    t2 = got[("b2", "temp")]
    assert (t2.n_files, t2.n_sample_lines, t2.sample_max) == (1, 0, None)
