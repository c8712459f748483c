"""Examples found by their whole wording: exact TF-IDF cosine over all words.

Each example is listed under its rarest words, as many as it takes for the
others to have less than a part of the similarity asked for. Examples that share
too little of the listed words with a text cannot reach that similarity and are
discarded; the rest are compared over all their words. Nothing is lost.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The words an example isn't listed under have less than this part of the least similarity. A higher
# part makes lists shorter and leaves more examples to compare; results are the same.
UNLISTED = 0.75


def word_keys(words: Iterable[str]) -> np.ndarray:
    """64-bit hashes of words, in order."""
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(w.encode("utf-8", "replace")) for w in words), dtype=np.uint64)


def places_of(keys: np.ndarray, found: np.ndarray) -> np.ndarray:
    """The position of each of ``found`` in the sorted ``keys``, -1 where it is missing."""
    if not len(keys):
        return np.full(len(found), -1)
    at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
    return np.where(keys[at] == found, at, -1)


def document_frequencies(
    documents: DataFrame, keys: np.ndarray, split: Callable[[str | None], list[str]]
) -> tuple[int, np.ndarray]:
    """Number of all documents, and of those that have each word of the sorted ``keys``.

    ``split`` makes the words of a text; null and empty texts count as documents.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, seen = 0, np.zeros(len(keys), dtype=np.int64)
        for batch in batches:
            total += len(batch)
            for text in batch["text"]:
                at = places_of(keys, word_keys(set(split(text))))
                seen[at[at >= 0]] += 1
        known = np.flatnonzero(seen)
        yield pd.DataFrame({"place": np.r_[-1, known], "n": np.r_[total, seen[known]]})

    counted = documents.select("text").mapInPandas(count, "place bigint, n bigint").groupBy("place")
    counted = counted.agg(F.sum("n").alias("n")).toPandas()
    known = counted[counted["place"] >= 0]
    frequency = np.zeros(len(keys))
    frequency[known["place"].to_numpy(dtype=np.int64)] = known["n"]
    return int(counted.loc[counted["place"] < 0, "n"].sum()), frequency


@dataclass
class WordWeights:
    """Inverse document frequencies of the words whose hashes are ``keys``, in order; any other word weighs ``rarest``."""

    keys: np.ndarray
    idf: np.ndarray
    rarest: float

    def vector(self, words: Counter) -> tuple[np.ndarray, np.ndarray]:
        """Places and weights of a text's known words, rarest first; the others only add to the length."""
        at = places_of(self.keys, word_keys(words))
        idf = np.where(at >= 0, self.idf[at] if len(self.idf) else 0.0, self.rarest)
        weight = (1 + np.log(np.array(list(words.values()), dtype=float))) * idf
        weight /= np.sqrt((weight**2).sum())
        order = np.argsort(-idf, kind="stable")
        order = order[at[order] >= 0]
        return at[order].astype(np.int32), weight[order].astype(np.float32)


class WordingIndex:
    """Examples as unit TF-IDF vectors over all their words, made by :meth:`WordWeights.vector`."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], known: WordWeights, least: float):
        self.known, self.least, self.size = known, least, len(vectors)
        sizes = np.array([len(at) for at, _ in vectors], dtype=np.int64)
        self.ends = np.r_[0, np.cumsum(sizes)]
        self.words = np.concatenate([np.zeros(0, np.int32), *(at for at, _ in vectors)])
        self.weights = np.concatenate([np.zeros(0, np.float32), *(w for _, w in vectors)])
        self.rest = np.zeros(self.size)
        listed = np.zeros(len(self.words), dtype=bool)
        for example, (_, weight) in enumerate(vectors):
            # The norm of each word and all that follow it.
            norms = np.sqrt(np.cumsum(weight[::-1].astype(float) ** 2)[::-1])
            n = int((norms >= UNLISTED * least).sum())
            self.rest[example] = norms[n] if n < len(norms) else 0.0
            listed[self.ends[example] : self.ends[example] + n] = True
        order = np.argsort(self.words[listed], kind="stable")
        self.owners = np.repeat(np.arange(self.size, dtype=np.int32), sizes)[listed][order]
        self.listed_weights = self.weights[listed][order]
        self.starts = np.r_[0, np.cumsum(np.bincount(self.words[listed], minlength=len(known.keys)))]

    def nearest(self, words: Counter, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` most similar examples and their cosines, of those that reach ``least``; ties in order."""
        if not words or not self.size:
            return np.zeros(0, dtype=np.int64), np.zeros(0)
        at, weight = self.known.vector(words)
        taken = _ranges(self.starts[at], self.starts[at + 1])
        shares = np.repeat(weight, self.starts[at + 1] - self.starts[at]) * self.listed_weights[taken]
        sums = np.bincount(self.owners[taken], weights=shares, minlength=self.size)
        likely = np.flatnonzero(sums + self.rest >= self.least - 1e-6)
        if not len(likely):
            return likely, np.zeros(0)
        query = np.zeros(len(self.known.keys))
        query[at] = weight
        sizes = self.ends[likely + 1] - self.ends[likely]
        taken = _ranges(self.ends[likely], self.ends[likely + 1])
        cosines = np.bincount(
            np.repeat(np.arange(len(likely)), sizes), weights=query[self.words[taken]] * self.weights[taken], minlength=len(likely)
        )
        near = cosines >= self.least
        likely, cosines = likely[near], np.minimum(cosines[near], 1.0)
        best = np.lexsort((likely, -cosines.round(6)))[:k]
        return likely[best], cosines[best]


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers from each start to before its end, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum()) if len(sizes) else sizes
