"""Hard negatives for contrastive training by threshold joins of embeddings.

Each anchor looks for its best rows of the same label (its positives) and, for
each of them, for the best rows of other labels that score little less. Both
are threshold joins: an inverted index of a block of anchors is broadcast, and
all rows run past it where they lie. The index omits the leading dimensions of
an anchor as long as their norm times the greatest norm of any row stays below
the anchor's threshold, since no row can qualify by these alone. Scores are
accumulated over the indexed dimensions; a pair is dropped when the norms of
what was omitted cannot lift it to the threshold, and completed otherwise.
Thresholds start high. Anchors whose windows of results are not full are joined
again with lower ones, down to the least score that their windows admit.

Embeddings are dense, so the inverted lists of a block are the columns of a
matrix and a batch of rows is accumulated in one product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.vectors import alike_vectors
from meterflow.session import run_dir

# Components are compared as whole numbers of this fraction, which makes scores exact.
SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this many percent of its positive, and no more than the positive.
LEAST_PERCENT = 80
# Anchors of one broadcast, by the bytes of their vectors.
BLOCK_BYTES = 16 << 20
# Thresholds of the first joins: shares of the greatest score possible, and of a positive's score.
POSITIVE_LEVELS = (0.5, 0.3)
NEGATIVE_LEVELS = (0.93,)
RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
# Pairs of anchors and rows that are scored at once.
_PAIRS = 1 << 20


@dataclass
class Anchors:
    """A block of anchors: ids, hashed labels, whole-numbered vectors and the windows open for each."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    # Per anchor and window, the least and the greatest score admitted; an empty window has lower > upper.
    lower: np.ndarray
    upper: np.ndarray


class AnchorIndex:
    """Finds the rows that score at least a threshold with each anchor."""

    def __init__(self, vectors: np.ndarray, least: np.ndarray, greatest_norm: float):
        # Weak dimensions come first, so that many of them can be omitted.
        self.order = np.argsort((vectors**2).sum(axis=0), kind="stable")
        self.vectors = vectors[:, self.order]
        norms = np.sqrt(np.cumsum(self.vectors**2, axis=1))
        self.omitted = (norms * greatest_norm < least[:, None]).sum(axis=1)
        at = np.arange(vectors.shape[1])
        self.indexed = np.where(at >= self.omitted[:, None], self.vectors, 0.0)
        self.rest_norm = np.where(self.omitted > 0, np.take_along_axis(norms, np.maximum(self.omitted - 1, 0)[:, None], 1)[:, 0], 0.0)

    def matches(self, rows: np.ndarray, least: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchors, rows and scores of all allowed pairs that score at least ``least`` of the anchor."""
        rows = rows[:, self.order]
        prefix = np.sqrt(np.cumsum(np.hstack([np.zeros((len(rows), 1)), rows]) ** 2, axis=1)).T
        partial = self.indexed @ rows.T
        # A whole number of slack outweighs any rounding of the norms.
        possible = partial + self.rest_norm[:, None] * prefix[self.omitted] + 1 >= least[:, None]
        i, j = np.nonzero(possible & allowed)
        omitted = self.vectors[i] - self.indexed[i]
        scores = partial[i, j] + np.einsum("ij,ij->i", omitted, rows[j])
        enough = scores >= least[i]
        return i[enough], j[enough], scores[enough]


def best(window: np.ndarray, scores: np.ndarray, ids: np.ndarray, wanted: int) -> np.ndarray:
    """Positions of the ``wanted`` first entries of each window: highest score, then least id."""
    order = np.lexsort((ids, -scores, window))
    sorted_windows = window[order]
    starts = np.flatnonzero(np.r_[True, sorted_windows[1:] != sorted_windows[:-1]]) if len(order) else np.zeros(0, int)
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[place < wanted]


def _join(rows: DataFrame, anchors: Anchors, greatest_norm: float, same_label: bool, wanted: int) -> DataFrame:
    """For each open window its best rows (window, place, vec_id, score, filled) over all ``rows``.

    Every task keeps only the best of each window it has seen, and raises the
    anchor's threshold once all of its windows are full there.
    """
    shared = rows.sparkSession.sparkContext.broadcast(anchors)
    width = anchors.lower.shape[1]

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = shared.value
        lower = block.lower.copy()
        index = AnchorIndex(block.vectors, lower.min(axis=1), greatest_norm)
        kept = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
        step = max(1, _PAIRS // len(block.ids))
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.iloc[at : at + step]
                ids, labels = part["vec_id"].to_numpy(np.int64), part["label"].to_numpy(np.int64)
                allowed = (block.labels[:, None] == labels) == same_label
                allowed &= block.ids[:, None] != ids
                i, j, scores = index.matches(np.stack(part["vector"]).astype(float), lower.min(axis=1), allowed)
                found = [kept]
                for k in range(width):
                    fits = (scores >= lower[i, k]) & (scores <= block.upper[i, k])
                    found.append((i[fits] * width + k, scores[fits], ids[j[fits]]))
                window, scores, ids = (np.concatenate(side) for side in zip(*found))
                top = best(window, scores, ids, wanted)
                kept = window[top], scores[top], ids[top]
                full, first, count = np.unique(kept[0], return_index=True, return_counts=True)
                full, last = full[count == wanted], (first + count - 1)[count == wanted]
                lower[full // width, full % width] = kept[1][last]
        yield pd.DataFrame({"window": kept[0], "score": kept[1].astype(np.int64), "vec_id": kept[2]})

    found = rows.mapInPandas(joined, "window bigint, score bigint, vec_id bigint")
    group = Window.partitionBy("window")
    place = F.row_number().over(group.orderBy(F.desc("score"), "vec_id"))
    ranked = found.withColumn("place", place).where(F.col("place") <= wanted)
    return ranked.withColumn("filled", F.count(F.lit(1)).over(group) == wanted)


def _positives(rows: DataFrame, block: Anchors, greatest_norm: float, wanted: int) -> dict[int, list[tuple[int, int]]]:
    """For each anchor of the block, (id, score) of its best rows of the same label."""
    norms = np.linalg.norm(block.vectors, axis=1)
    found: dict[int, list[tuple[int, int]]] = {}
    waiting = np.arange(len(block.ids))
    for level in (*POSITIVE_LEVELS, None):
        if not len(waiting):
            break
        lower = np.full(len(waiting), -np.inf) if level is None else level * norms[waiting] * greatest_norm
        part = Anchors(
            block.ids[waiting], block.labels[waiting], block.vectors[waiting], lower[:, None], np.full((len(waiting), 1), np.inf)
        )
        ranked = _join(rows, part, greatest_norm, True, wanted)
        if level is not None:
            ranked = ranked.where("filled")
        for row in ranked.orderBy("window", "place").collect():
            found.setdefault(int(waiting[row.window]), []).append((row.vec_id, row.score))
        waiting = np.array([k for k in waiting if k not in found], dtype=int)
    return found


def _blocks(anchors: DataFrame, rows_of_block: int) -> Iterator[Anchors]:
    """The anchors in blocks of bounded size."""
    left = anchors.toLocalIterator()
    while block := list(islice(left, rows_of_block)):
        vectors = np.array([r.vector for r in block], dtype=float)
        none = np.zeros((len(block), 0))
        yield Anchors(np.array([r.vec_id for r in block]), np.array([r.label for r in block]), vectors, none, none)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    scale: int = SCALE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id (a whole number), embedding and label; the rows that
    ``is_anchor`` accepts are compared with all rows. Components x count as
    floor(scale * x), and scores are inner products of these whole numbers,
    exact below 2**53. Higher scores come first, ties by vec_id.

    An anchor's positives are its first ``positives`` other rows of its label.
    For each of them, its negatives are the first ``negatives`` rows of other
    labels that score at most as much as the positive, and at least
    ``least_percent`` % of it. There are fewer where fewer qualify, and none for a
    positive with a negative score. Rows without an id or a label, with a null
    or non-finite component or with another length than most take no part. Rows
    that share an id are rows of their own but never partners of each other;
    other columns are ignored.

    The anchors pass through the driver in blocks of ``block_bytes``, each with
    a few passes over the rows. Rows are never shuffled, only the best ones of
    each task are.
    """
    spark = vectors.sparkSession
    known = vectors.where("vec_id is not null and label is not null")
    alike, size, count = alike_vectors(known)
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("double")).alias("vector")
    rows = alike.select(F.col("vec_id").cast("long"), F.xxhash64("label").alias("label"), whole, is_anchor.alias("is_anchor"))
    out = run_dir(spark, "hard-negatives")
    spark.createDataFrame([], RESULT).write.parquet(f"{out}/none")
    if count:
        squares = F.aggregate("vector", F.lit(0.0), lambda total, c: total + c * c)
        greatest_norm = float(rows.agg(F.max(squares)).first()[0]) ** 0.5
        anchors = rows.where("is_anchor").drop("is_anchor")
        rows = rows.drop("is_anchor")
        for number, block in enumerate(_blocks(anchors, max(1, block_bytes // (8 * size)))):
            found = _positives(rows, block, greatest_norm, positives)
            _write_negatives(rows, block, found, greatest_norm, (negatives, least_percent), f"{out}/block-{number}")
    return spark.read.schema(RESULT).option("recursiveFileLookup", "true").parquet(out)


def _write_negatives(
    rows: DataFrame,
    block: Anchors,
    positives: dict[int, list[tuple[int, int]]],
    greatest_norm: float,
    wanted: tuple[int, int],
    path: str,
) -> None:
    """Write the negatives of all positives of a block; thresholds sink until the windows are full."""
    negatives, least_percent = wanted
    members = sorted(positives)
    width = max((len(p) for p in positives.values()), default=0)
    if not width:
        return
    score = np.full((len(members), width), np.nan)
    partner = np.zeros((len(members), width), dtype=np.int64)
    for at, anchor in enumerate(members):
        for k, (vec_id, value) in enumerate(positives[anchor]):
            score[at, k], partner[at, k] = value, vec_id
    waiting = score >= 0
    for level in (*NEGATIVE_LEVELS, None):
        used = np.flatnonzero(waiting.any(axis=1))
        if not len(used):
            break
        # The least whole number not below the percentage; higher thresholds come before it.
        least = np.ceil(score[used] * least_percent / 100) if level is None else np.ceil(score[used] * max(level, least_percent / 100))
        part = Anchors(
            block.ids[members][used],
            block.labels[members][used],
            block.vectors[members][used],
            np.where(waiting[used], least, np.inf),
            np.where(waiting[used], score[used], -np.inf),
        )
        ranked = _join(rows, part, greatest_norm, False, negatives)
        if level is not None:
            ranked = ranked.where("filled")
        named = _named(ranked, part, partner[used])
        step = f"{path}/{'last' if level is None else level}"
        named.write.parquet(step)
        if level is not None:
            done = rows.sparkSession.read.parquet(step).select("window").distinct().collect()
            for (window,) in done:
                waiting[used[window // width], window % width] = False


def _named(ranked: DataFrame, anchors: Anchors, partner: np.ndarray) -> DataFrame:
    """The best rows of each window with the ids of its anchor and positive."""
    width = partner.shape[1]
    shared = ranked.sparkSession.sparkContext.broadcast((anchors.ids, partner, anchors.upper))

    def named(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, positives, scores = shared.value
        for batch in batches:
            at, k = batch["window"].to_numpy() // width, batch["window"].to_numpy() % width
            yield pd.DataFrame(
                {
                    "window": batch["window"],
                    "anchor_id": ids[at],
                    "positive_id": positives[at, k],
                    "rank": batch["place"],
                    "negative_id": batch["vec_id"],
                    "positive_score": scores[at, k].astype(np.int64),
                    "negative_score": batch["score"],
                }
            )

    return ranked.mapInPandas(named, f"window bigint, {RESULT}")
