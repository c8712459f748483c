"""Removing passages that documents repeat from each other, by suffix automata.

A window of words is repeated if it also starts in a document with a smaller
id. One automaton of the whole corpus would fit no machine, so the corpus is cut
into reference shards that hold just the text which others may repeat:

* Each window is represented by one of its shorter word runs, the one with the
  least hash. Equal windows have the same. Counting these runs over all documents
  tells which of them are shared, and which document has each of them first.
* The passages of a document whose runs it was the first to have form a shard.
  Its suffix automaton goes to every task that reads passages with these runs,
  and streaming them gives the longest match at each word. Matches as long as a
  window are repeats.
* A window may share its run with the first document, but not all its words.
  Such windows are looked up once more, represented by all of their words, so
  that the shard then holds the first document with the whole window.

Every step is an aggregate or a join by key, and every match is of actual words.
Runs are counted by 64-bit hashes; if two different windows had the same hash,
the later repeats of one of them could stay.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.session import run_dir
from meterflow.sources.tables import materialize

WINDOW_WORDS = 50
# Words of the runs that represent windows in the first step.
RUN_WORDS = 25
# Documents with a run that one task compares with its shard, about.
PART_DOCUMENTS = 1024
_LAST_ID = (1 << 63) - 1
_IN_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
_BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPANS = "array<struct<first:int,last:int>>"


def words(text: str | None) -> list[bytes]:
    """The words of a text, runs of characters other than ASCII white space, as UTF-8 bytes."""
    return (text or "").encode("utf-8", "replace").split()


@lru_cache(maxsize=4)
def _powers(base: int, digits: int) -> np.ndarray:
    """1, base, base^2 and so on, modulo 2^64; 2^digits of them."""
    found = np.full(1 << digits, base, dtype=np.uint64)
    found[0] = 1
    return np.cumprod(found)


def _sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each range of ``values`` that does not depend on where the range lies.

    Values are weighted by powers of a base and summed up, so that any range
    costs one subtraction.
    """
    digits = max(16, len(values).bit_length())
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(_BASE, digits)[: len(values)], out=total[1:])
    mixed = (total[ends] - total[starts]) * _powers(_INVERSE, digits)[starts]
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def window_keys(raw: bytes, window: int, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of a text start and end, and for each window the least hash of its runs of ``run`` words."""
    data = np.frombuffer(raw, dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IN_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if len(starts) < window:
        return starts, ends, np.zeros(0, dtype=np.int64)
    at = np.arange(len(starts) - run + 1)
    least, width = _sums(_sums(_BYTE_VALUES[data], starts, ends), at, at + run), 1
    # Doubling widths; the last step overlaps.
    while width < window - run + 1:
        step = min(width, window - run + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return starts, ends, least.view(np.int64)


class SuffixAutomaton:
    """All substrings of some word sequences, to find the longest match that ends at each word of another.

    Most states have a single transition, which arrays hold; only branching
    states have a dictionary for the others.
    """

    def __init__(self, passages: list[list[bytes]]):
        self.numbers: dict[bytes, int] = {}
        self.length, self.link = array("q", [0]), array("q", [-1])
        self.number, self.target = array("q", [0]), array("q", [0])
        self.others: dict[int, dict[int, int]] = {}
        last, separator = 0, 0
        for passage in passages:
            for word in passage:
                last = self._extend(last, self.numbers.setdefault(word, len(self.numbers) + 1))
            # A number that no word has ends each passage.
            separator -= 1
            last = self._extend(last, separator)

    def _add(self, length: int, link: int, number: int, target: int) -> int:
        self.length.append(length)
        self.link.append(link)
        self.number.append(number)
        self.target.append(target)
        return len(self.length) - 1

    def _extend(self, last: int, number: int) -> int:
        """Add one word to the sequence that ends in state ``last``."""
        new, at, found = self._add(self.length[last] + 1, 0, 0, 0), last, 0
        while at >= 0 and not (found := self._next(at, number)):
            if self.number[at]:
                self.others.setdefault(at, {})[number] = new
            else:
                self.number[at], self.target[at] = number, new
            at = self.link[at]
        if at < 0:
            return new
        if self.length[found] == self.length[at] + 1:
            self.link[new] = found
            return new
        copy = self._add(self.length[at] + 1, self.link[found], self.number[found], self.target[found])
        if found in self.others:
            self.others[copy] = dict(self.others[found])
        while at >= 0 and self._next(at, number) == found:
            if self.number[at] == number:
                self.target[at] = copy
            else:
                self.others[at][number] = copy
            at = self.link[at]
        self.link[found] = self.link[new] = copy
        return new

    def _next(self, state: int, number: int) -> int:
        """The state after ``number``, or 0."""
        if self.number[state] == number:
            return self.target[state]
        return self.others[state].get(number, 0) if state in self.others else 0

    def match_lengths(self, found: list[bytes]) -> np.ndarray:
        """For each word, the length of the longest substring of the passages that ends with it."""
        lengths, state, matched = array("q"), 0, 0
        length, link, number_of, target, others = self.length, self.link, self.number, self.target, self.others
        for number in map(self.numbers.get, found, [0] * len(found)):
            if not number:
                state = matched = 0
            else:
                while True:
                    if number_of[state] == number:
                        state, matched = target[state], matched + 1
                        break
                    if state in others and number in others[state]:
                        state, matched = others[state][number], matched + 1
                        break
                    if not state:
                        matched = 0
                        break
                    state = link[state]
                    matched = length[state]
            lengths.append(matched)
        return np.array(lengths, dtype=np.int64)


def _stretches(flags: np.ndarray) -> list[tuple[int, int]]:
    """First and last position of each stretch of equal numbers other than -1."""
    if not len(flags):
        return []
    starts = np.flatnonzero(np.r_[True, flags[1:] != flags[:-1]])
    ends = np.r_[starts[1:], len(flags)] - 1
    return [(int(a), int(b)) for a, b in zip(starts, ends) if flags[a] != -1]


def _shared_passages(pieces: DataFrame, window: int, run: int, part_documents: int) -> DataFrame:
    """The passages of ``pieces`` whose windows share a run with another document, by shard.

    ``pieces`` has doc_id, version, at (the position of the first word) and
    text. A shard is named by ``owner``, the first document with its runs, and by
    ``parts``: runs of many documents are dealt out over so many tasks, and the
    owner's own passages go to all of them.
    """

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [np.unique(window_keys(t, window, run)[2]) for t in batch["text"]]
            rows = batch.drop(columns="text").loc[batch.index.repeat([len(k) for k in keys])]
            yield rows.assign(key=np.concatenate(keys) if keys else np.zeros(0, dtype=np.int64))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, version, at, text, shared in batch.itertuples(index=False):
                starts, ends, keys = window_keys(text, window, run)
                marks = sorted((m["key"], m["owner"], m["parts"]) for m in shared)
                known = np.array([m[0] for m in marks])
                place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                shards = {shard: k for k, shard in enumerate(dict.fromkeys(m[1:] for m in marks))}
                shard = np.array([shards[m[1:]] for m in marks])
                names = list(shards)
                for first, last in _stretches(np.where(known[place] == keys, shard[place], -1)):
                    passage = text[starts[first] : ends[last + window - 1]]
                    rows.append((*names[shard[place[first]]], doc_id, version, at + first, passage))
            yield pd.DataFrame(rows, columns=["owner", "parts", "doc_id", "version", "at", "passage"])

    piece = "doc_id bigint, version bigint, at int"
    keys = materialize(pieces.mapInPandas(keyed, f"{piece}, key bigint"), run_dir(pieces.sparkSession, "window-keys"))
    documents = F.count(F.lit(1))
    owners = keys.groupBy("key").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("latest"), F.ceil(documents / part_documents).alias("parts")
    )
    # Powers of four keep runs of similar frequency, which mostly lie side by side, in one shard.
    parts = F.pow(F.lit(4), F.ceil(F.log(4.0, "parts"))).cast("int").alias("parts")
    owners = owners.where("owner < latest").select("key", "owner", parts)
    marks = keys.join(owners, "key").groupBy("doc_id", "version", "at")
    marks = marks.agg(F.collect_list(F.struct("key", "owner", "parts")).alias("shared"))
    marked = pieces.join(marks, ["doc_id", "version", "at"]).select("doc_id", "version", "at", "text", "shared")
    return marked.mapInPandas(cut, f"owner bigint, parts int, {piece}, passage binary")


def _compared(passages: DataFrame, window: int) -> DataFrame:
    """Per passage of a later document, its repeated spans and the pieces with all other windows."""

    def matched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        done: list[tuple] = []
        for _, shard in groupby(rows, key=lambda r: (r.owner, r.parts, r.part)):
            reference, automaton, seen = [], None, {}
            for row in shard:
                if row.doc_id == row.owner:
                    reference.append(row.passage.split())
                    continue
                automaton = automaton or SuffixAutomaton(reference)
                # Copies of a passage are compared once.
                if row.passage not in seen:
                    if len(seen) >= 1000:
                        seen.clear()
                    found = row.passage.split()
                    hit = automaton.match_lengths(found)[window - 1 :] >= window
                    rest = [(a, b" ".join(found[a : b + window])) for a, b in _stretches(np.where(hit, -1, 0))]
                    seen[row.passage] = [(a, b + window - 1) for a, b in _stretches(np.where(hit, 0, -1))], rest
                spans, rest = seen[row.passage]
                spans = [{"first": row.at + a, "last": row.at + b} for a, b in spans]
                rest = [{"at": row.at + a, "text": text} for a, text in rest]
                done.append((row.doc_id, row.version, spans, rest))
                if len(done) >= 1000:
                    yield pd.DataFrame(done, columns=["doc_id", "version", "spans", "rest"])
                    done = []
        yield pd.DataFrame(done, columns=["doc_id", "version", "spans", "rest"])

    one = F.array(F.pmod(F.xxhash64("doc_id", "version", "at"), "parts").cast("int"))
    part = F.when(F.col("doc_id") == F.col("owner"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(one)
    shard = ["owner", "parts", "part"]
    # The owner has the least id of its shard, so its passages come first.
    dealt = passages.withColumn("part", F.explode(part)).repartition(*shard).sortWithinPartitions(*shard, "doc_id")
    return dealt.mapInPandas(matched, f"doc_id bigint, version bigint, spans {_SPANS}, rest array<struct<at:int,text:binary>>")


def find_repeats(
    documents: DataFrame, window: int = WINDOW_WORDS, run: int = RUN_WORDS, part_documents: int = PART_DOCUMENTS
) -> DataFrame:
    """``documents`` with a column ``repeats``: the spans of words that earlier documents hold, in order.

    ``documents`` has doc_id (a whole number) and text. A word is in a span if a
    window of ``window`` words around it also starts in a document with a smaller
    doc_id. Windows are judged on the texts as given, whether or not the earlier
    one is itself a repeat. Null and shorter texts have no spans. Rows without an
    id come after all others; rows that share an id don't count as repeats of
    each other. Other columns stay, one named ``repeats`` is replaced.
    """
    spark = documents.sparkSession
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID))
    version = F.xxhash64("text")
    text = F.encode(F.coalesce("text", F.lit("")), "utf-8").alias("text")
    pieces = documents.select(order.alias("doc_id"), version.alias("version"), F.lit(0).alias("at"), text)
    spans = []
    for size in (run, window):
        compared = _compared(_shared_passages(pieces, window, size, part_documents), window)
        compared = materialize(compared, run_dir(spark, "repeats"))
        spans.append(compared.where(F.size("spans") > 0).select("doc_id", "version", "spans"))
        pieces = compared.select("doc_id", "version", F.explode("rest").alias("rest")).select("doc_id", "version", "rest.*")
    found = spans[0].union(spans[1]).groupBy(F.col("doc_id").alias("_order"), F.col("version").alias("_version"))
    found = found.agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("repeats"))
    kept = documents.drop("repeats")
    joined = kept.join(found, (order == F.col("_order")) & (version == F.col("_version")), "left")
    return joined.select(*kept.columns, F.coalesce("repeats", F.array().cast(_SPANS)).alias("repeats"))


def kept_words(text: str | None, spans) -> tuple[int, list[bytes]]:
    """How many words a text has, and those outside the spans."""
    found = words(text)
    kept, at = [], 0
    for span in spans:
        kept += found[at : max(at, span["first"])]
        at = max(at, span["last"] + 1)
    return len(found), kept + found[at:]


def without_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` without repeated words, columns unchanged; see :func:`find_repeats`.

    Texts that lose words have single blanks between the others; a text that
    loses all of them is empty.
    """

    @F.pandas_udf("string")
    def cut(text: pd.Series, spans: pd.Series) -> pd.Series:
        kept = [b" ".join(kept_words(t, s)[1]).decode("utf-8") if len(s) else t for t, s in zip(text, spans)]
        return pd.Series(kept, dtype=object)

    return find_repeats(documents, window).withColumn("text", cut("text", "repeats")).select(*documents.columns)


def repeat_report(found: DataFrame) -> DataFrame:
    """One row per document of :func:`find_repeats`: its words, those to remove, and a digest of the rest."""

    @F.pandas_udf("struct<n_words:bigint,n_removed:bigint,kept_sha256:string>")
    def counted(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for value, repeats in zip(text, spans):
            n, kept = kept_words(value, repeats)
            rows.append((n, n - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256"])

    return found.select("doc_id", counted("text", "repeats").alias("found")).select("doc_id", "found.*")
