"""From raw documents to a training mix: the corpus stages in order.

Every stage takes the documents its predecessor kept and returns those it
keeps, with the same columns; the last one also numbers the copies of each
document. Results are written between stages, so a lost executor costs no more
than the stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.llm import decontaminate, language_id, mix, quality, simhash
from meterflow.session import prepare, run_dir
from meterflow.sources.tables import materialize, read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network accepts; it learns from the labelled ones."""
    prepare(spark)
    return quality.keep_good(docs, quality.learn(docs, read_table(spark, sf_dir, "labels")))


def identified_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; the models learn from those with a known one."""
    prepare(spark)
    return language_id.keep_identified(docs, language_id.learn(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    prepare(spark)
    return simhash.without_near_duplicates(docs)


def untested_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    prepare(spark)
    return decontaminate.remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated and sampled so that each source has its share of the words."""
    prepare(spark)
    return mix.mix_sources(docs)


STAGES = [
    ("quality", good_documents),
    ("language", identified_documents),
    ("near-duplicates", distinct_documents),
    ("decontamination", untested_documents),
    ("mix", mixed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents of the folder."""
    prepare(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), run_dir(spark, f"corpus-{name}"))
    return docs
