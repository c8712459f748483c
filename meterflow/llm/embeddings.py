"""Near-duplicate embeddings by a pivot-permutation index.

Every vector is described by its nearest pivots, nearest first: an ordered list
that close vectors mostly share. Inverted lists say which vectors have a pivot
among their nearest; vectors that meet there with enough shared pivots are
candidates, and candidates are verified by their exact cosine. The index is
approximate: it can miss a pair that shares too few pivots, and links nothing
below the threshold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.graph import by_tile, connected_components, spanning_labels, tiles, whole_tiles
from meterflow.session import run_dir
from meterflow.sources.tables import materialize

LEAST_COSINE = 0.95
# Nearest pivots that describe a vector, and how many of them two candidates share.
NEAREST = 6
SHARED = 2
# Pivots per square root of the number of vectors, and the most that are broadcast.
PIVOT_FACTOR = 4
MAX_PIVOTS = 16_384
# Pivots are at most this similar to each other, so that a dense group has few of its own.
PIVOT_COSINE = 0.85
SLICE_VECTORS = 2_048


def marked_vectors(vectors: DataFrame) -> DataFrame:
    """Columns vec_id, node and vector for every row of ``vectors`` (vec_id, embedding).

    ``vector`` holds the components as bytes in double precision and ``node``
    their digest. Both are null for vectors that are null, empty or zero, or
    have a null or non-finite component.
    """

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for vec_id, found in zip(batch["vec_id"], batch["embedding"]):
                components = np.asarray([] if found is None else found, dtype=float) + 0.0
                sound = components.any() and np.isfinite(components).all()
                raw = components.tobytes() if sound else None
                rows.append((vec_id, hashlib.blake2b(raw, digest_size=16).digest() if sound else None, raw))
            yield pd.DataFrame(rows, columns=["vec_id", "node", "vector"], dtype=object)

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInPandas(packed, f"vec_id {id_type}, node binary, vector binary")


def unit_rows(raw: list[bytes]) -> np.ndarray:
    """Vectors of unit length; scaled by their largest component first, so that no square overflows."""
    rows = np.frombuffer(b"".join(raw), dtype=float).reshape(len(raw), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(distinct: DataFrame, count: int) -> np.ndarray:
    """At most ``count`` vectors, drawn by their digest, without those close to an earlier one."""
    drawn = [bytes(r.vector) for r in distinct.orderBy("node").select("vector").limit(count).collect()]
    rows = unit_rows(drawn) if drawn else np.zeros((0, 1))
    chosen = np.zeros((0, rows.shape[1]))
    for at in range(0, len(rows), 256):
        block = rows[at : at + 256]
        block = block[(block @ chosen.T < PIVOT_COSINE).all(axis=1)]
        close = np.triu(block @ block.T >= PIVOT_COSINE, 1)
        kept = np.ones(len(block), dtype=bool)
        for k in range(len(block)):
            if kept[k]:
                kept[close[k]] = False
        chosen = np.vstack([chosen, block[kept]])
    return chosen


def nearest_pivots(rows: np.ndarray, pivots: np.ndarray, count: int = NEAREST) -> np.ndarray:
    """For each row its nearest pivots by cosine, nearest first."""
    count = min(count, len(pivots))
    out = []
    for at in range(0, len(rows), 256):
        cosines = rows[at : at + 256] @ pivots.T
        best = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
        order = np.argsort(-np.take_along_axis(cosines, best, axis=1), axis=1, kind="stable")
        out.append(np.take_along_axis(best, order, axis=1))
    return np.vstack(out)


def candidates(left: np.ndarray, right: np.ndarray, pivot: int, shared: int) -> np.ndarray:
    """Which rows of ``left`` and ``right`` share enough pivots, none of them below ``pivot``.

    The second condition makes a pair a candidate in exactly one inverted list.
    """
    counts = np.zeros((len(left), len(right)), dtype=np.uint8)
    earlier = np.zeros(counts.shape, dtype=bool)
    for a in left.T:
        for b in right.T:
            same = a[:, None] == b
            counts += same
            earlier |= same & (b < pivot)
    return (counts >= shared) & ~earlier


def near_vectors(distinct: DataFrame, least_cosine: float = LEAST_COSINE, slice_rows: int = SLICE_VECTORS) -> DataFrame:
    """Rows (a, links, b) for the columns node, vector and copies of ``distinct``.

    The links of a node add up to the number of vectors linked to it, copies
    counted. The edges (a, b) span the same components as all links would, with
    at most one edge per node and tile.
    """
    spark = distinct.sparkSession
    size = distinct.count()
    pivots = choose_pivots(distinct, min(MAX_PIVOTS, int(PIVOT_FACTOR * size**0.5) + 1))
    shared_pivots = spark.sparkContext.broadcast(pivots)
    enough = min(SHARED, len(pivots))

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near = nearest_pivots(unit_rows(list(batch["vector"])), shared_pivots.value)
                yield batch.assign(pivots=list(near.astype(np.int32)))

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_tiles(batches):
            for (pivot, low, high), tile in batch.groupby(["bucket", "low", "high"], sort=False):
                yield _links(tile, int(pivot), low == high, enough, least_cosine)

    lists = distinct.mapInPandas(described, "node binary, vector binary, copies bigint, pivots array<int>")
    lists = lists.select(F.explode("pivots").alias("bucket"), "node", "vector", "copies", "pivots")
    return by_tile(tiles(lists, slice_rows)).mapInPandas(linked, "a binary, links bigint, b binary")


def _links(tile: pd.DataFrame, pivot: int, within: bool, shared: int, least_cosine: float) -> pd.DataFrame:
    """The links between the two slices of a tile, or within its only one."""
    rows, pivots = unit_rows(list(tile["vector"])), np.vstack(tile["pivots"])
    copies, part = tile["copies"].to_numpy(), tile["slice"].to_numpy()
    left = np.arange(len(tile)) if within else np.flatnonzero(part == part[0])
    right = left if within else np.flatnonzero(part != part[0])
    found = candidates(pivots[left], pivots[right], pivot, shared)
    if found.any():
        found &= rows[left] @ rows[right].T >= least_cosine
    if within:
        np.fill_diagonal(found, False)
    links = np.zeros(len(tile), dtype=np.int64)
    links[left] += found @ copies[right]
    if not within:
        links[right] += found.T @ copies[left]
    i, j = np.nonzero(np.triu(found) if within else found)
    label = spanning_labels(len(tile), left[i], right[j])
    node, hit = tile["node"].to_numpy(dtype=object), links > 0
    return pd.DataFrame({"a": node[hit], "links": links[hit], "b": node[label[hit]]})


def near_duplicates(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Columns vec_id, n_links, component_id and kept for every row of ``vectors``.

    ``n_links`` counts the other rows with a cosine of at least ``least_cosine``
    that the index finds, ``component_id`` is the least vec_id reachable over
    links, itself included. Equal vectors are reduced to one before any
    comparison. A vector without a direction (see :func:`marked_vectors`) links
    with nothing, others only with vectors of their own length. Rows that share
    an id are rows of their own.
    """
    spark = vectors.sparkSession
    marked = materialize(marked_vectors(vectors), run_dir(spark, "vectors"))
    usable = marked.where("vector is not null")
    distinct = usable.groupBy("node").agg(
        F.first("vector").alias("vector"), F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("copies")
    )
    distinct = materialize(distinct, run_dir(spark, "distinct-vectors"))
    sizes = sorted(r[0] for r in distinct.select(F.length("vector").alias("size")).distinct().collect())
    if not sizes:
        links = distinct.select(F.col("node").alias("a"), F.col("copies").alias("links"), F.col("node").alias("b"))
    else:
        # Vectors of different lengths have no cosine, so each length has an index of its own.
        alike = [distinct.where(F.length("vector") == size).select("node", "vector", "copies") for size in sizes]
        found = reduce(DataFrame.union, [near_vectors(part, least_cosine) for part in alike])
        links = materialize(found, run_dir(spark, "links"))
    components = connected_components(links.select("a", "b"))
    counted = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    grouped = (
        distinct.select("node", "least", "copies")
        .join(components, "node", "left")
        .join(counted, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    least = grouped.groupBy("component").agg(F.min("least").alias("least_id"))
    named = grouped.join(least, "component").select(
        "node", "least_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("found")
    )
    component_id = F.coalesce("least_id", "vec_id").alias("component_id")
    return (
        marked.drop("vector")
        .join(named, "node", "left")
        .select("vec_id", F.coalesce("found", F.lit(0)).alias("n_links"), component_id)
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
    )
