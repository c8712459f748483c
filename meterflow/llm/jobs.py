"""Corpus jobs: functions of (spark, folder) that read the text tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import decontaminate, embeddings, language_id, licenses, mix, quality, simhash, substrings, toxicity, warc
from meterflow.session import prepare, run_dir
from meterflow.sources.tables import read_table


def _fold(folds: int) -> Column:
    """A fixed fold of each document, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages, and whose."""
    prepare(spark)
    found = decontaminate.find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return decontaminate.leak_report(found)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words the weighted mix of sources takes from it."""
    prepare(spark)
    planned = mix.plan_mix(read_table(spark, folder, "documents"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return planned.select("doc_id", "size", "source_size", "target", taken)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its SimHash fingerprint and its group of near-duplicates."""
    prepare(spark)
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return found.select("doc_id", digits, "component_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives with equal payloads stored once, and report what reads back."""
    prepare(spark)
    pages = read_table(spark, folder, "pages").select("page_id", F.col("url").alias("uri"), F.col("html").alias("payload"))
    path = run_dir(spark, "warc")
    warc.write_archives(warc.resolve_revisits(pages), path)
    return warc.page_report(warc.read_archives(spark, path, payloads=False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its predicted language; one fold of four is held out from learning."""
    prepare(spark)
    documents = read_table(spark, folder, "documents")
    held_out = _fold(4) == 2
    model = language_id.learn(documents.where(~held_out))
    found = documents.withColumn("found", language_id.language_of(documents, model))
    return found.select("doc_id", held_out.alias("held_out"), "found.lang_pred", "found.score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the probability that it is well written; one fold of three is held out from learning."""
    prepare(spark)
    documents = read_table(spark, folder, "documents")
    held_out = _fold(3) == 1
    network = quality.learn(documents, read_table(spark, folder, "labels").where(~held_out))
    scored = documents.withColumn("score", quality.quality_of(documents, network))
    predicted = (F.col("score") >= quality.GOOD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its toxicity by the nearest labelled examples; one fold of three is held out from learning."""
    prepare(spark)
    documents = read_table(spark, folder, "documents")
    held_out = _fold(3) == 1
    model = toxicity.learn(documents, read_table(spark, folder, "labels").where(~held_out))
    found = documents.withColumn("found", toxicity.toxicity_of(documents, model))
    predicted = (F.col("found.score") >= toxicity.TOXIC).cast("int").alias("predicted")
    return found.select("doc_id", held_out.alias("held_out"), "found.score", predicted, "found.evidence")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding, how many others are nearly the same and the group it belongs to."""
    prepare(spark)
    return embeddings.near_duplicates(read_table(spark, folder, "embeddings"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the licenses whose wording it holds."""
    prepare(spark)
    return licenses.license_report(licenses.find_licenses(read_table(spark, folder, "documents")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in passages that earlier documents hold, and a digest of the others."""
    prepare(spark)
    return substrings.repeat_report(substrings.find_repeats(read_table(spark, folder, "documents")))
