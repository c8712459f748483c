"""Benchmark decontamination: find and remove test passages in training text.

A benchmark item is cut into windows of ten consecutive words. The windows form
a hash set that is broadcast; each document is scanned once where it lies, so
document text is never shuffled. Words are compared as bytes: letters A to Z
are lower-cased, every other ASCII character but digits separates words, and
non-ASCII characters belong to words.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
# Windows held by one broadcast; a larger benchmark is scanned for in several passes.
MAX_BROADCAST_WINDOWS = 500_000

_TABLE = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)
_FOUND = "struct<n_words:bigint,hits:array<struct<first:bigint,last:bigint>>,items:array<string>>"


def words(text: str | None) -> list[bytes]:
    """The normalised words of a text, as UTF-8 bytes; none for null."""
    return (text or "").encode("utf-8", "replace").translate(_TABLE).split()


def windows(text: str | None, size: int = WINDOW_WORDS) -> set[bytes]:
    """All windows of a text; one of fewer than ``size`` words is one window."""
    found = words(text)
    if not found:
        return set()
    return {b" ".join(found[i : i + size]) for i in range(max(1, len(found) - size + 1))}


class WindowIndex:
    """Finds every occurrence of a set of word windows in a text.

    Any occurrence of a k-word window holds a run of ``gram`` words that starts
    at a multiple of ``stride``. Only those runs are looked up; a run that is
    known is verified by comparing the whole windows around it.
    """

    def __init__(self, owners: dict[bytes, list[str]]):
        self.owners = owners
        self.by_length: list[tuple[int, int, int, set[bytes]]] = []
        lengths: dict[int, list[list[bytes]]] = {}
        for window in owners:
            parts = window.split(b" ")
            lengths.setdefault(len(parts), []).append(parts)
        for k, members in sorted(lengths.items()):
            gram = (k + 1) // 2
            stride = k - gram + 1
            grams = {b" ".join(w[i : i + gram]) for w in members for i in range(stride)}
            self.by_length.append((k, gram, stride, grams))

    def find(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, merged word ranges (inclusive) that are hit, owning items."""
        found = words(text)
        n, ranges, items = len(found), [], set()
        for k, gram, stride, grams in self.by_length:
            for at in range(0, n - gram + 1, stride):
                if b" ".join(found[at : at + gram]) in grams:
                    for start in range(max(0, at - stride + 1), min(at, n - k) + 1):
                        owners = self.owners.get(b" ".join(found[start : start + k]))
                        if owners is not None:
                            ranges.append((start, start + k - 1))
                            items.update(owners)
        return n, merged(ranges), items


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Inclusive ranges in order, overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def without_words(text: str, ranges: list[tuple[int, int]]) -> str:
    """The text without the words of ``ranges`` and what stands between them."""
    raw = text.encode("utf-8", "replace")
    plain = raw.translate(_TABLE)
    starts, at = [], 0
    for word in plain.split():
        at = plain.index(word, at)
        starts.append((at, at + len(word)))
        at += len(word)
    kept, at = [], 0
    for first, last in ranges:
        kept.append(raw[at : starts[first][0]])
        at = starts[last][1]
    return b"".join([*kept, raw[at:]]).decode("utf-8")


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct (item, window) rows of a benchmark with columns item_id and text."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, w) for i, t in zip(batch["item"], batch["text"]) for w in windows(t, size)]
            yield pd.DataFrame(rows, columns=["item", "window"])

    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text"))
    return items.mapInPandas(cut, "item string, window binary").distinct()


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    size: int = WINDOW_WORDS,
    max_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """``documents`` with a column ``leaks``: n_words, hit word ranges, item ids.

    All rows and columns are kept; a column named ``leaks`` is replaced. Null
    and empty texts have no words. Items without words never match, an item id
    that several benchmark rows share counts once, and a null item id marks
    words as hit without being listed. The benchmark is counted first: each
    pass broadcasts at most about ``max_windows`` windows, and a larger
    benchmark takes several passes over the documents, each written down before
    the next, with the same result.
    """
    spark = documents.sparkSession
    pairs = benchmark_windows(benchmark, size).checkpoint()
    passes = max(1, -(-pairs.count() // max_windows))
    found = documents.withColumn("leaks", F.lit(None).cast(_FOUND))
    for k in range(passes):
        owners: dict[bytes, list[str]] = {}
        for row in pairs.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == k).toLocalIterator():
            owners.setdefault(bytes(row.window), []).extend([row.item] if row.item is not None else [])
        shared = spark.sparkContext.broadcast(owners)
        found = _scan(found, shared)
        if k < passes - 1:
            found = found.checkpoint()
    return found


def _scan(documents: DataFrame, shared) -> DataFrame:
    """Add the occurrences of the broadcast windows to the column ``leaks``."""
    index: list[WindowIndex] = []

    @F.pandas_udf(_FOUND)
    def scan(text: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        if not index:
            index.append(WindowIndex(shared.value))
        rows = []
        for value, old_hits, old_items in zip(text, before["hits"], before["items"]):
            n, ranges, items = index[0].find(value)
            if old_hits is not None and len(old_hits):
                ranges = merged(ranges + [(h["first"], h["last"]) for h in old_hits])
                items = items | set(old_items)
            rows.append((n, [{"first": a, "last": b} for a, b in ranges], sorted(items)))
        return pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    # Declared non-deterministic so that the optimizer never evaluates it twice.
    return documents.withColumn("leaks", scan.asNondeterministic()("text", "leaks"))


def remove_leaks(
    documents: DataFrame, benchmark: DataFrame, action: str = "document", size: int = WINDOW_WORDS
) -> DataFrame:
    """``documents`` without benchmark passages; the columns stay as they are.

    ``action`` is ``document`` (drop every document that holds a passage) or
    ``span`` (cut the passages out and keep the rest of the text).
    """
    if action not in ("document", "span"):
        raise ValueError(f"unknown action {action!r}")
    found = find_leaks(documents, benchmark, size)
    if action == "document":
        return found.where(F.size("leaks.hits") == 0).select(*documents.columns)

    @F.pandas_udf("string")
    def cut(text: pd.Series, hits: pd.Series) -> pd.Series:
        return pd.Series(
            [
                without_words(t, [(h["first"], h["last"]) for h in r]) if len(r) else t
                for t, r in zip(text, hits)
            ],
            dtype=object,
        )

    return found.withColumn("text", cut("text", "leaks.hits")).select(*documents.columns)


def leak_report(found: DataFrame) -> DataFrame:
    """One row per document of :func:`find_leaks`: word counts and the items found."""
    hit = F.expr("aggregate(leaks.hits, 0L, (n, h) -> n + h.last - h.first + 1)")
    return found.select(
        "doc_id",
        F.col("leaks.n_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"),
        (F.size("leaks.hits") > 0).alias("contaminated"),
    )
