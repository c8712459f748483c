"""Mixing sources to target weights by repeating and sampling whole documents.

The words of each source are counted, its share of the mix is fixed, and each
document is emitted ``floor(rate)`` times plus once more with the probability of
the fraction, decided by a hash so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.session import run_dir
from meterflow.sources.tables import broadcast_if_small, materialize

MAX_REPEATS = 3
# Seeds tried per source; the one whose sample lies nearest to the target is taken.
SEEDS = 16


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _draw(key: Column, seed: Column) -> Column:
    """A number in [0, 1) that depends on the document and the seed alone."""
    return F.pmod(F.xxhash64(key, seed), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _copies(rate: Column, key: Column, seed: Column) -> Column:
    """floor(rate), plus one if the document's draw is below the fraction."""
    return F.floor(rate) + (_draw(key, seed) < rate - F.floor(rate)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``sources`` with a weight each: ``weights`` in turn, by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", values[place % len(weights)])


def source_targets(sources: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Words to take from each source (columns source, source_size, weight).

    The sources share as many words as the corpus has, by weight. No target
    exceeds ``max_repeats`` times its source; what is cut off goes to the
    others by weight. Ordered by how soon a source reaches its bound, the common
    level is the first one at which the next source stays below its bound. One
    row per source: this is a table of settings, not of data.
    """
    bound = F.col("source_size") * F.lit(float(max_repeats))
    order = Window.orderBy(bound / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    full = F.coalesce(F.sum(bound).over(before), F.lit(0.0))
    level = (F.sum("source_size").over(whole) - full) / F.sum("weight").over(onward)
    levels = sources.withColumn("_level", level)
    first = F.min(F.when(F.col("_level") * F.col("weight") <= bound, F.struct(bound / F.col("weight"), "_level")))
    common = first.over(whole)["_level"]
    return levels.withColumn("target", F.least(bound, common * F.col("weight"))).drop("_level")


def plan_mix(documents: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``documents`` with size, source_size, target and copies (columns replaced if present).

    Null texts have size 0, and a null source is a source of its own. Documents
    are told apart by doc_id; rows that share an id share their draw. A source
    of any size is summed in partial aggregates and never gathered. The table of
    sources is broadcast after its size is checked.
    """
    spark = documents.sparkSession
    sizes = materialize(
        documents.select("doc_id", "source", word_count(F.col("text")).alias("size")),
        run_dir(spark, "mix-sizes"),
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(cycled_weights(totals), max_repeats)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = materialize(
        targets.select(F.col("source").alias("_source"), "source_size", "target", rate.alias("_rate")),
        run_dir(spark, "mix-targets"),
    )
    joined = sizes.join(broadcast_if_small(targets), F.col("source").eqNullSafe(F.col("_source")))
    taken = [
        F.sum(F.col("size") * _copies(F.col("_rate"), F.col("doc_id"), F.lit(k))).alias(f"t{k}")
        for k in range(SEEDS)
    ]
    misses = F.array(*[F.struct(F.abs(F.col(f"t{k}") - F.col("target")), F.lit(k).alias("seed")) for k in range(SEEDS)])
    seeds = joined.groupBy("_source", "source_size", "target", "_rate").agg(*taken)
    seeds = materialize(
        seeds.select("_source", "source_size", "target", "_rate", F.array_min(misses)["seed"].alias("_seed")),
        run_dir(spark, "mix-seeds"),
    )
    kept = [c for c in documents.columns if c not in ("size", "source_size", "target", "copies")]
    return (
        documents.select(*kept)
        .join(broadcast_if_small(seeds), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("size", word_count(F.col("text")))
        .withColumn("copies", _copies(F.col("_rate"), F.col("doc_id"), F.col("_seed")))
        .drop("_source", "_rate", "_seed")
    )


def mix_sources(documents: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: each document as many times as the plan says."""
    planned = plan_mix(documents, max_repeats)
    copy = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return planned.where("copies > 0").select("*", copy.alias("copy")).select(*documents.columns, "copy")
