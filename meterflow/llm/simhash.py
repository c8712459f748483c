"""SimHash near-duplicate detection with pivot distance tables.

Texts get 64-bit fingerprints; texts whose fingerprints differ in a few bits
are linked. Candidates come from tables of Hamming distances to reference
fingerprints. Each reference covers one segment of the bits. Two fingerprints
within ``max_bits`` agree wholly in all but ``max_bits`` segments, so there all
their distances to the references are equal: rows are bucketed by the distances
of every such choice of segments. Within a bucket, a pair is discarded when any
distance differs by more than ``max_bits`` (by the triangle inequality it cannot
qualify), and the survivors are verified bit by bit. No qualifying pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.graph import (
    SLICE_ROWS,
    by_tile,
    connected_components,
    pairs,
    spanning_labels,
    tiles,
    whole_tiles,
)
from meterflow.session import run_dir
from meterflow.sources.tables import broadcast_if_small, materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Row numbers are sent to all executors up to this many, about 50 MB.
BROADCAST_ROWS = 2_000_000
# Bits of each segment, and reference fingerprints per segment.
SEGMENTS = (13, 13, 13, 13, 12)
REFERENCES = 16

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BLOCK = 1 << 16


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a text's word shingles, repeats included.

    Words are runs of characters other than ASCII white space, with A to Z
    lower-cased. A text of fewer than ``size`` words is one shingle; a text
    without words, or null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(size))) if len(words) >= size else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _BLOCK):
        block = hashes[at : at + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """Columns doc_id and fingerprint (the 64 bits as a long) of every document."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(t, size) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": bits.view(np.int64)})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(hashed, f"doc_id {kind}, fingerprint bigint")


class PivotTable:
    """Hamming distances of fingerprints to references, segment by segment."""

    def __init__(self, segments: tuple[int, ...] = SEGMENTS, references: int = REFERENCES):
        if sum(segments) != 64:
            raise ValueError("the segments must have 64 bits together")
        self.shifts = np.cumsum([0, *segments[:-1]])
        self.masks = [(1 << bits) - 1 for bits in segments]
        draw = np.random.default_rng(HASH_SEED)
        # distances[s][v]: from the segment value v to each reference of segment s.
        self.distances, self.codes = [], []
        for bits in segments:
            pivots = draw.integers(0, 1 << bits, references, dtype=np.uint32)
            table = np.bitwise_count(np.arange(1 << bits, dtype=np.uint32)[:, None] ^ pivots).astype(np.int8)
            self.distances.append(table)
            self.codes.append(np.unique(table, axis=0, return_inverse=True)[1].reshape(-1).astype(np.int64))

    def _parts(self, bits: np.ndarray) -> list[np.ndarray]:
        unsigned = bits.view(np.uint64)
        return [(unsigned >> np.uint64(s) & np.uint64(m)).astype(np.int64) for s, m in zip(self.shifts, self.masks)]

    def coordinates(self, bits: np.ndarray) -> np.ndarray:
        """One row per fingerprint: its distances to all references."""
        return np.hstack([table[part] for table, part in zip(self.distances, self._parts(bits))])

    def buckets(self, bits: np.ndarray, max_bits: int) -> np.ndarray:
        """One row per fingerprint: a bucket for each choice of unchanged segments."""
        codes = [table[part] for table, part in zip(self.codes, self._parts(bits))]
        out = []
        for number, chosen in enumerate(combinations(range(len(codes)), len(codes) - max_bits)):
            key = np.full(len(bits), number, dtype=np.int64)
            for s in chosen:
                key = key << 13 | codes[s]
            out.append(key)
        return np.stack(out, axis=1)


def near_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Edges (a, b) that connect all of ``distinct`` (column node) within ``max_bits``.

    The edges span the same components as all qualifying pairs would, with at
    most one edge per row and tile.
    """
    if not 0 <= max_bits < len(SEGMENTS):
        raise ValueError(f"max_bits must be from 0 to {len(SEGMENTS) - 1}")

    def bucketed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = PivotTable()
        for batch in batches:
            bits = batch["node"].to_numpy(dtype=np.int64)
            keys = table.buckets(bits, max_bits)
            yield pd.DataFrame({"bucket": keys.reshape(-1), "node": np.repeat(bits, keys.shape[1])})

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = PivotTable()
        for batch in whole_tiles(batches):
            bits = batch["node"].to_numpy(dtype=np.int64)
            coordinates = table.coordinates(bits)
            found = []
            for i, j in pairs(batch):
                near = (np.abs(coordinates[i] - coordinates[j]) <= max_bits).all(axis=1)
                i, j = i[near], j[near]
                close = np.bitwise_count((bits[i] ^ bits[j]).view(np.uint64)) <= max_bits
                found.append((i[close], j[close]))
            if not found:
                continue
            i, j = (np.concatenate(side) for side in zip(*found))
            label = spanning_labels(len(bits), i, j)
            moved = label != np.arange(len(bits))
            yield pd.DataFrame({"a": bits[moved], "b": bits[label[moved]]})

    members = distinct.mapInPandas(bucketed, "bucket bigint, node bigint")
    return by_tile(tiles(members, slice_rows)).mapInPandas(linked, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Columns doc_id, fingerprint (long) and component_id for every document.

    component_id is the least doc_id reachable over links of ``max_bits`` or
    fewer differing bits, itself included. Equal fingerprints are reduced to one
    before any comparison, so copies cost nothing, however many there are.
    Texts without words share fingerprint 0 and are linked like any others. Rows
    with a null id are compared, but only name a component if no row has an id.
    """
    spark = documents.sparkSession
    marked = materialize(fingerprints(documents, size), run_dir(spark, "simhash"))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    edges = near_fingerprints(distinct.select(F.col("fingerprint").alias("node")), max_bits)
    linked = connected_components(edges).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(linked, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(least, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` with one row of each group of near-duplicates, columns unchanged.

    The row with the least doc_id stays, one without an id only in a group that
    has none; among repeated rows any one stays. Null and empty texts are one
    group. Rows are numbered in a written copy, and only numbers are shuffled:
    the texts are too only where more than ``BROADCAST_ROWS`` rows go.
    """
    spark = documents.sparkSession
    row = "_row"
    while row in documents.columns:
        row += "_"
    numbered = materialize(documents.withColumn(row, F.monotonically_increasing_id()), run_dir(spark, "simhash-rows"))
    found = near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text"), size, max_bits)
    found = materialize(found.select(F.col("doc_id").alias(row), "component_id"), run_dir(spark, "simhash-groups"))
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row))
    named = found.join(numbered.select(row, "doc_id"), row)
    kept = named.groupBy("component_id").agg(best.alias("best")).select(F.col("best")[row].alias(row))
    dropped = materialize(found.select(row).join(kept, row, "left_anti"), run_dir(spark, "simhash-dropped"))
    return numbered.join(broadcast_if_small(dropped, BROADCAST_ROWS), row, "left_anti").drop(row)
