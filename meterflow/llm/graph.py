"""Linking similar rows: pairs within buckets of any size, and connected components.

Near-duplicate search puts rows into buckets and compares the rows of a bucket.
Large buckets are cut into tiles, so that no task holds a whole bucket, and each
tile reports one edge per row instead of every pair it has found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one slice of a bucket; a tile compares two slices at most.
SLICE_ROWS = 512


def tiles(members: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Rows of ``members`` (columns bucket, node and any others) to compare, dealt out by tile.

    A bucket of n rows has ``ceil(n / slice_rows)`` slices; a row goes to every
    tile that pairs its slice with another or with itself. Any two rows of a
    bucket meet in exactly one tile. Buckets of one row are left out. The result
    has the columns of ``members``, low, high (the tile's slices) and slice.
    """
    counts = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    slices = F.ceil(F.col("n") / slice_rows).cast("int")
    joined = members.join(counts, "bucket").select(
        *members.columns, slices.alias("slices"), F.pmod(F.xxhash64("node"), slices).cast("int").alias("slice")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    return joined.select(*members.columns, "slice", other.alias("other")).select(
        *members.columns, F.least("slice", "other").alias("low"), F.greatest("slice", "other").alias("high"), "slice"
    )


def by_tile(rows: DataFrame) -> DataFrame:
    """Bring the rows of each tile together, tile after tile."""
    return rows.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")


def whole_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut sorted batches anew so that no tile is split between two of them."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = batch.iloc[-1]
        same = (batch["bucket"] == last["bucket"]) & (batch["low"] == last["low"]) & (batch["high"] == last["high"])
        if same.all() and rest and _tile(rest[-1].iloc[-1]) == _tile(last):
            rest.append(batch)
            continue
        done = batch[~same]
        if len(done) or rest:
            yield pd.concat([*rest, done], ignore_index=True)
        rest = [batch[same]]
    if rest:
        yield pd.concat(rest, ignore_index=True)


def _tile(row: pd.Series) -> tuple:
    return row["bucket"], row["low"], row["high"]


def pairs(batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of all rows to compare, many tiles at a time.

    Step d pairs each row with the d-th after it, as long as both are in the
    same tile; the work is the number of pairs, without a call per tile.
    """
    tile = batch[["bucket", "low", "high"]].to_numpy()
    starts = np.flatnonzero(np.r_[True, (tile[1:] != tile[:-1]).any(axis=1)])
    ends = np.repeat(np.r_[starts[1:], len(tile)], np.diff(np.r_[starts, len(tile)]))
    part = batch["slice"].to_numpy()
    crossing = tile[:, 1] != tile[:, 2]
    i = np.arange(len(tile))
    step = 1
    while len(i := i[i + step < ends[i]]):
        j = i + step
        wanted = ~crossing[i] | (part[i] != part[j])
        yield i[wanted], j[wanted]
        step += 1


def spanning_labels(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n positions, the least position reachable over the links (i, j)."""
    label = np.arange(n)
    while len(i):
        low = np.minimum(label[i], label[j])
        before = label.copy()
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        label = label[label]
        if (label == before).all():
            break
    return label


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node and component (the least node reachable) for all nodes of ``edges``.

    ``edges`` has the columns a and b. Each round points every neighbour of a
    node to the least node around it, first for larger neighbours and then for
    smaller ones, until only stars are left; rounds grow with the logarithm of
    the longest chain. Rounds are checkpointed, so a lost executor costs no more
    than the round it worked on, and no graph passes through the driver.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = edges.distinct().checkpoint(), None
    while (state := _state(edges)) != before:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges, before = smaller.union(least).distinct().checkpoint(), state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _state(edges: DataFrame) -> tuple:
    """A checksum of a set of edges."""
    row = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
    return tuple(row)
