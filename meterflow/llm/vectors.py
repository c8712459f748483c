"""Choosing the rows of a table of embeddings that can be computed with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows of ``vectors`` whose embedding has no null or non-finite component, nor is null itself."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < F.lit(float("inf"))))
    return vectors.where(F.coalesce(finite, F.lit(False)))


def alike_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """The usable rows of the commonest length, that length and their number.

    Of equally common lengths the longest counts. Without usable rows, length
    and number are 0.
    """
    rows = usable_vectors(vectors)
    lengths = rows.groupBy(F.size("embedding").alias("size")).count().where("size > 0")
    commonest = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    size, count = commonest or (0, 0)
    return rows.where((F.size("embedding") == size) & (F.size("embedding") > 0)), size, count
