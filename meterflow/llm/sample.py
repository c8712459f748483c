"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Columns doc_id, text and label (int) of about ``rows`` labelled documents.

    ``labels`` has doc_id and the column ``label``; null labels are ignored, and
    an id that has several labels takes the largest. The ids are drawn by hash
    and broadcast, so their number is bounded whatever the size of the tables,
    and the texts of other documents are never shuffled. Null texts are empty.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("_label"))
    share = rows / max(1, known.count())
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = known.where(draw < share).withColumnRenamed("doc_id", "_id")
    joined = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(chosen), F.col("doc_id") == F.col("_id")
    )
    return joined.select("doc_id", "text", F.col("_label").alias("label"))
