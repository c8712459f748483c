"""Signal catalog: classify signal names with an ordered rule table.

Rules are data (``signal_rules``): ``exact`` rules match the whole name with
case kept, ``pattern`` rules match when every element occurs in the name,
ignoring case; the first matching rule (exact before pattern, then lowest
priority) decides. Classification runs on **distinct names**, never on
readings: the theta join is names x rules, both small, and its result is
joined to per-series or per-hour tables by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.parse import signal_stem
from meterflow.operators.sequence import first_by_name
from meterflow.sources.tables import broadcast_if_small

# The eight use cases a rule can serve, in catalog column order.
USE_CASES = ("energy", "hvac", "heatpump", "pv", "battery", "weather", "fdd", "mpc")

# Stems that are never signals: an export artefact, a blank-named test column
# and a free-text notes file.
FIXED_EXCLUDED_STEMS = ("A", "_value", "pilot")

RULE_TEXT_COLUMNS = ("category", "meaning", "unit_hypothesis", "confidence", "device", "metric", "unit")

CATALOG_COLUMNS = (
    ["building_id", "signal", "category", "meaning", "unit_hypothesis", "confidence",
     "device", "metric", "unit", "exclude"]
    + [f"use_{u}" for u in USE_CASES]
    + ["ready_for_use", "rule_priority"]
)


def classify_names(names: DataFrame, rules: DataFrame) -> DataFrame:
    """Classify a frame of distinct ``signal`` names.

    Returns one row per name with the rule attributes, eight ``use_*`` flags,
    ``ready_for_use`` (not excluded, non-empty metric and unit) and the
    winning ``rule_priority`` (null when no rule matched: category
    'unknown', confidence 'low', not excluded).
    """
    r = broadcast_if_small(
        rules.select(
            "priority",
            "kind",
            "patterns",
            *[F.coalesce(F.col(c), F.lit("")).alias(f"r_{c}") for c in RULE_TEXT_COLUMNS],
            F.coalesce(F.col("exclude"), F.lit(False)).alias("r_exclude"),
            F.coalesce(F.col("use_cases"), F.array().cast("array<string>")).alias("r_use_cases"),
        )
    )
    lower_name = F.lower(F.col("signal"))
    matches = (
        (F.col("kind") == "exact") & F.exists("patterns", lambda p: p == F.col("signal"))
    ) | (
        (F.col("kind") == "pattern")
        & (F.size("patterns") > 0)
        & F.forall("patterns", lambda p: F.contains(lower_name, F.lower(p)))
    )
    joined = names.select("signal").join(r, matches, "left")
    order_key = F.struct(
        F.when(F.col("kind") == "exact", 0).otherwise(1), F.col("priority")
    )
    rule_struct = F.struct(
        F.col("priority"),
        *[F.col(f"r_{c}").alias(c) for c in RULE_TEXT_COLUMNS],
        F.col("r_exclude").alias("exclude"),
        F.col("r_use_cases").alias("use_cases"),
    )
    best = joined.groupBy("signal").agg(
        F.min_by(F.when(F.col("priority").isNotNull(), rule_struct), order_key).alias("rule")
    )
    matched = F.col("rule.priority").isNotNull()
    text = {
        c: F.when(matched, F.col(f"rule.{c}")) for c in RULE_TEXT_COLUMNS
    }
    out = best.select(
        "signal",
        F.coalesce(text["category"], F.lit("unknown")).alias("category"),
        F.coalesce(text["meaning"], F.lit("no rule matched")).alias("meaning"),
        F.coalesce(text["unit_hypothesis"], F.lit("")).alias("unit_hypothesis"),
        F.coalesce(text["confidence"], F.lit("low")).alias("confidence"),
        F.coalesce(text["device"], F.lit("")).alias("device"),
        F.coalesce(text["metric"], F.lit("")).alias("metric"),
        F.coalesce(text["unit"], F.lit("")).alias("unit"),
        F.coalesce(F.col("rule.exclude"), F.lit(False)).alias("exclude"),
        *[
            F.coalesce(F.array_contains("rule.use_cases", u), F.lit(False)).alias(f"use_{u}")
            for u in USE_CASES
        ],
        F.col("rule.priority").alias("rule_priority"),
    )
    return out.withColumn(
        "ready_for_use",
        ~F.col("exclude") & (F.col("metric") != "") & (F.col("unit") != ""),
    )


def signal_catalog(series: DataFrame, rules: DataFrame) -> DataFrame:
    """Catalog row per (building_id, signal) of ``series``.

    ``series`` holds distinct (building_id, signal) pairs. Names are
    classified once for the whole fleet and joined back by name; AQE
    broadcasts the name table when it is small.
    """
    names = series.select("signal").distinct()
    by_name = classify_names(names, rules)
    return series.join(by_name, "signal").select(*CATALOG_COLUMNS)


def aggregation_rule(category: F.Column, signal: F.Column) -> F.Column:
    """Hourly aggregate of a signal from its category and name.

    First match on the trimmed lower-case category: energy, gas, volume,
    counter, pulse or dint (or a name starting 'dint') -> 'delta'; defrost or
    abtau (or 'abtau' in the name) -> 'sum'; setpoint, setback, curve,
    schedule, timer or param -> 'last'; else 'mean'.
    """
    c = F.lower(F.trim(F.coalesce(category, F.lit(""))))
    name = F.lower(signal)
    return (
        F.when(c.rlike("energy|gas|volume|counter|pulse|dint") | name.startswith("dint"), "delta")
        .when(c.rlike("defrost|abtau") | name.contains("abtau"), "sum")
        .when(c.rlike("setpoint|setback|curve|schedule|timer|param"), "last")
        .otherwise("mean")
    )


def name_rules(series: DataFrame, rules: DataFrame) -> DataFrame:
    """Per distinct signal name: category, unit, exclusion and hourly rule.

    ``dropped`` marks the fixed non-signal stems and excluded signals.
    """
    by_name = classify_names(series.select("signal").distinct(), rules)
    return by_name.select(
        "signal",
        "category",
        "unit",
        "exclude",
        aggregation_rule(F.col("category"), F.col("signal")).alias("rule"),
        (F.col("signal").isin(*FIXED_EXCLUDED_STEMS) | F.col("exclude")).alias("dropped"),
    )


def catalog_views(catalog: DataFrame, view: str = "active", use_cases=("heatpump",)) -> DataFrame:
    """Active, ready-for-use, or active-with-all-use-cases catalog rows."""
    active = ~F.col("exclude")
    if view == "active":
        cond = active
    elif view == "ready":
        cond = F.col("ready_for_use")
    elif view == "use_case":
        cond = active
        for u in use_cases:
            cond = cond & F.col(f"use_{u}")
    else:
        raise ValueError(f"view must be active, ready or use_case, not {view!r}")
    return catalog.filter(cond).select(
        "building_id", "signal", "category", "device", "metric", "unit"
    )


def catalog_summary(catalog: DataFrame) -> DataFrame:
    """Counts per building and for the fleet (building_id null).

    One aggregation over an exploded (dimension, value) list, rolled up over
    building so that the fleet totals come from the same pass.
    """
    dims = F.array(
        F.struct(F.lit("total").alias("dimension"), F.lit("all").alias("value")),
        F.when(F.col("exclude"), F.struct(F.lit("excluded").alias("dimension"), F.lit("true").alias("value"))),
        F.when(F.col("category") == "unknown", F.struct(F.lit("unknown").alias("dimension"), F.lit("unknown").alias("value"))),
        F.when(F.col("ready_for_use"), F.struct(F.lit("ready").alias("dimension"), F.lit("true").alias("value"))),
        F.struct(F.lit("confidence").alias("dimension"), F.col("confidence").alias("value")),
        F.struct(F.lit("category").alias("dimension"), F.col("category").alias("value")),
    )
    exploded = catalog.select("building_id", F.explode(dims).alias("d")).filter(F.col("d").isNotNull())
    flat = exploded.select("building_id", "d.dimension", "d.value")
    return (
        flat.rollup("dimension", "value", "building_id")
        .agg(F.count(F.lit(1)).alias("n_signals"), F.grouping_id().alias("g"))
        .filter(F.col("g") <= 1)
        .select("building_id", "dimension", "value", F.col("n_signals").cast("bigint"))
    )


def use_case_coverage(catalog: DataFrame) -> DataFrame:
    """Signals per use case, all eight listed, most first."""
    counts = catalog.agg(
        *[F.count_if(F.col(f"use_{u}")).alias(u) for u in USE_CASES]
    )
    long = counts.unpivot([], list(USE_CASES), "use_case", "n_signals")
    return long.select(
        "use_case",
        F.col("n_signals").cast("bigint"),
        F.row_number().over(Window.orderBy(F.desc("n_signals"), F.asc("use_case"))).alias("rank"),
    )


# Name-prefix families of the naming scheme, case-sensitive.
NAME_FAMILIES = ("greal", "real", "V_real", "green", "dint")


def name_families(names: DataFrame, n_examples: int = 8) -> DataFrame:
    """Signals per prefix family with the first example names.

    ``names`` holds distinct signal names. A name counts in every family it
    starts with.
    """
    fams = F.broadcast(
        names.sparkSession.createDataFrame([(f,) for f in NAME_FAMILIES], "family string")
    )
    pairs = names.join(fams, F.col("signal").startswith(F.col("family")))
    agg = pairs.groupBy("family").agg(F.count(F.lit(1)).alias("n_signals")).join(
        first_by_name(pairs, ["family"], "signal", n_examples), "family"
    )
    return fams.join(agg, "family", "left").select(
        "family",
        F.coalesce(F.col("n_signals"), F.lit(0)).cast("bigint").alias("n_signals"),
        F.coalesce(F.col("examples"), F.array().cast("array<string>")).alias("examples"),
    )


# Starts of lower-case signal names and the type they stand for; the first match decides.
PREFIX_TYPES = (
    ("v_real", "setpoint"),
    ("vreal", "setpoint"),
    ("grealcluster", "battery_cluster"),
    ("greal", "calculated"),
    ("real", "measured"),
    ("green", "battery_raw"),
    ("dint", "counter"),
)


def name_prefix_type(series: DataFrame) -> DataFrame:
    """The type of each (building_id, signal) by the prefix of its name, 'other' without one."""
    lower_name = F.lower("signal")
    kinds = [F.when(lower_name.startswith(prefix), kind) for prefix, kind in PREFIX_TYPES]
    return series.select("building_id", "signal", F.coalesce(*kinds, F.lit("other")).alias("prefix_type"))


def select_signals(series: DataFrame, mode: str, words, k: int = 10) -> DataFrame:
    """Per building, the first k signal names matching the predicate.

    prefix: starts with the word (case kept). any / all: some / every
    lower-cased word occurs in the lower-case name. Ordered by lower-case
    name, then name.
    """
    words = [words] if isinstance(words, str) else list(words)
    name = F.col("signal")
    low = F.lower(name)
    if mode == "prefix":
        cond = F.lit(False)
        for w in words:
            cond = cond | name.startswith(w)
    elif mode == "any":
        cond = F.lit(False)
        for w in words:
            cond = cond | low.contains(w.lower())
    elif mode == "all":
        cond = F.lit(True)
        for w in words:
            cond = cond & low.contains(w.lower())
    else:
        raise ValueError(f"mode must be prefix, any or all, not {mode!r}")
    w = Window.partitionBy("building_id").orderBy(low.cast("binary"), name.cast("binary"))
    return (
        series.select("building_id", "signal")
        .distinct()
        .filter(cond)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
    )


def catalog_json_export(catalog: DataFrame) -> DataFrame:
    """Five-field JSON record per non-excluded catalog row."""
    rec = F.to_json(
        F.struct("signal", "category", "device", "metric", "unit"),
        {"ignoreNullFields": "false"},
    )
    return catalog.filter(~F.col("exclude")).select("building_id", "signal", rec.alias("record"))


def catalog_sample_range(catalog: DataFrame, ranges: DataFrame, digits: int = 3) -> DataFrame:
    """Catalog rows with the sample value range of their landing-zone files.

    ``ranges`` is the per-file sample table of
    :func:`meterflow.sources.landing.sample_value_range` (path, n_sample_lines,
    sample_min, sample_max, measurements). A file belongs to the series named
    by its building folder (``landing/<building>/...``) and its file stem.
    Files are first combined per series (a series may have been exported
    more than once), then joined to the catalog by (building_id, signal);
    catalog rows without a sampled file keep null ranges and zero counts.
    """
    parts = F.split(F.col("path"), "/")
    per_file = ranges.select(
        F.element_at(parts, 2).alias("building_id"),
        signal_stem(F.element_at(parts, -1)).alias("signal"),
        "n_sample_lines",
        "sample_min",
        "sample_max",
        "measurements",
    )
    per_series = per_file.groupBy("building_id", "signal").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_files"),
        F.sum("n_sample_lines").cast("bigint").alias("n_sample_lines"),
        F.min("sample_min").alias("sample_min"),
        F.max("sample_max").alias("sample_max"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("measurements")))).alias("measurements"),
    )
    return catalog.join(per_series, ["building_id", "signal"], "left").select(
        "building_id",
        "signal",
        "category",
        "confidence",
        "unit",
        "exclude",
        F.coalesce(F.col("n_files"), F.lit(0)).cast("bigint").alias("n_files"),
        F.coalesce(F.col("n_sample_lines"), F.lit(0)).cast("bigint").alias("n_sample_lines"),
        F.round("sample_min", digits).alias("sample_min"),
        F.round("sample_max", digits).alias("sample_max"),
        F.coalesce(F.col("measurements"), F.array().cast("array<string>")).alias("measurements"),
    )
