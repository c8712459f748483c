"""Language identification by unigram piece models summed over all segmentations.

Every language has a probability for each piece of one public subword
vocabulary. A word's probability is the sum over all ways to cut it into pieces,
found by the forward algorithm for many words at a time; a text's is the product
over its words. The vocabulary is given, only the probabilities are learned.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Training documents per language, in expectation.
SAMPLE_DOCUMENTS = 2_000
UNDETERMINED = "und"
VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
# Longer runs of letters are no words of any language; they are scored in parts, which keeps them quick.
LONGEST_WORD = 1_000
# Words and letters scored at a time, which bounds the memory of a task.
_WORDS_AT_ONCE = 1 << 14
_LETTERS_AT_ONCE = 1 << 19
# Probabilities are scaled up before they fall below double precision.
_LEAST = 1e-100
_SMOOTHING = 0.1
_UNKNOWN = 1e-8
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = re.compile(r"[^\W\d_]+")


def letter_words(text: str | None) -> list[str]:
    """Lower-cased runs of letters; none for null or a text without letters."""
    words = _LETTERS.findall((text or "").lower())
    if any(map(str.isalpha, words)) or any(map(str.isalpha, text or "")):
        return words
    return []


def _hashes(points: np.ndarray, length: int, before: np.ndarray | None) -> np.ndarray:
    """Hashes of all runs of ``length`` characters, from those one character shorter."""
    ends = points[:, length - 1 :].astype(np.uint64)
    return ends + np.uint64(1) if before is None else before[:, : ends.shape[1]] * _BASE + ends + np.uint64(1)


def _points(words: list[str], length: int) -> np.ndarray:
    return np.array(words, dtype=f"U{length}").view(np.uint32).reshape(len(words), length)


@dataclass
class PieceModel:
    """Piece probabilities of several languages: one row per piece, sorted by hash."""

    languages: list[str]
    hashes: np.ndarray
    probabilities: np.ndarray
    longest: int

    @classmethod
    def from_counts(cls, pieces: list[str], counts: dict[str, np.ndarray]) -> PieceModel:
        """``counts`` has, by language, how often each of ``pieces`` was seen."""
        languages = sorted(counts)
        seen = np.array([counts[x] for x in languages], dtype=float).reshape(len(languages), len(pieces)).T
        share = (seen + _SMOOTHING) / (seen.sum(axis=0) + _SMOOTHING * len(pieces))
        hashes = np.zeros(len(pieces), dtype=np.uint64)
        for k, piece in enumerate(pieces):
            points, h = _points([piece], len(piece)), None
            for length in range(1, len(piece) + 1):
                h = _hashes(points, length, h)
            hashes[k] = h[0, 0]
        order = np.argsort(hashes)
        # The last row stands for runs that are no piece.
        table = np.vstack([share[order], np.zeros((1, len(languages)))])
        return cls(languages, hashes[order], table, max(map(len, pieces), default=1))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word (a row) in each language."""
        out = np.zeros((len(words), len(self.languages)))
        marked = [WORD_START + w for w in words]
        sizes = np.fromiter(map(len, marked), dtype=np.int64, count=len(marked))
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            step = min(_WORDS_AT_ONCE, max(1, _LETTERS_AT_ONCE // int(size)))
            for at in range(0, len(same), step):
                rows = same[at : at + step]
                out[rows] = self._forward(_points([marked[r] for r in rows], int(size)))
        return out

    def _forward(self, points: np.ndarray) -> np.ndarray:
        n, size = points.shape
        # reached[-k]: probability of the characters up to k - 1 places back, over all segmentations, times exp(-scale).
        reached, scale = [np.ones((n, len(self.languages)))], np.zeros((n, len(self.languages)))
        rows, h = [], None
        for length in range(1, min(size, self.longest) + 1):
            h = _hashes(points, length, h)
            at = np.minimum(np.searchsorted(self.hashes, h), max(0, len(self.hashes) - 1))
            rows.append(np.where(self.hashes[at] == h, at, len(self.hashes)) if len(self.hashes) else at * 0)
        for end in range(1, size + 1):
            total = reached[-1] * np.maximum(self.probabilities[rows[0][:, end - 1]], _UNKNOWN)
            for length in range(2, min(end, self.longest) + 1):
                row = rows[length - 1][:, end - length]
                if (known := np.flatnonzero(row < len(self.hashes))).size:
                    total[known] += reached[-length][known] * self.probabilities[row[known]]
            reached = [*reached[-self.longest :], total]
            if total.size and total.min() < _LEAST:
                scale += np.log(total)
                reached = [earlier / total for earlier in reached]
        return np.log(reached[-1]) + scale


class Identifier:
    """Scores texts; word scores are kept between texts, up to a bound."""

    KEPT_WORDS = 500_000

    def __init__(self, model: PieceModel):
        self.model = model
        self.places: dict[str, int] = {}
        self.scores = np.zeros((0, len(model.languages)))

    def identify(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its posterior probability."""
        split = [letter_words(t) if self.model.languages else [] for t in texts]
        if len(self.places) > self.KEPT_WORDS:
            self.places, self.scores = {}, self.scores[:0]
        new = list({w for words in split for w in words} - self.places.keys())
        if new:
            parts = [[w[k : k + LONGEST_WORD] for k in range(0, len(w), LONGEST_WORD)] for w in new]
            starts = np.cumsum([0, *map(len, parts)])[:-1]
            scores = self.model.word_scores([p for word in parts for p in word])
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.scores = np.vstack([self.scores, np.add.reduceat(scores, starts, axis=0)])
        out = []
        for words in split:
            if not words:
                out.append((UNDETERMINED, 0.0))
                continue
            places = np.fromiter(map(self.places.__getitem__, words), dtype=np.int64, count=len(words))
            total = self.scores[places].sum(axis=0)
            best = int(total.argmax())
            out.append((self.model.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return out


def vocabulary_path(path: str | None = None) -> str:
    """The vocabulary file: ``path``, or the usual file in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def learn(labelled: DataFrame, vocabulary: str | None = None, sample: int = SAMPLE_DOCUMENTS) -> PieceModel:
    """Learn piece probabilities from the text and lang of ``labelled``.

    About ``sample`` whole documents per language are used, chosen by a hash of
    their text, so that frequent languages cost no more than rare ones. Rows
    without a language are ignored. Pieces are counted where the documents are;
    the driver gets one number per language and piece.
    """
    import sentencepiece

    with open(vocabulary_path(vocabulary), "rb") as file:
        proto = file.read()
    spark = labelled.sparkSession
    shared = spark.sparkContext.broadcast(proto)
    rows = labelled.where("lang is not null and text is not null").select("lang", "text")
    sizes = rows.groupBy("lang").count().select(F.col("lang").alias("_lang"), (F.lit(float(sample)) / F.col("count")).alias("_share"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = rows.join(F.broadcast(sizes), F.col("lang") == F.col("_lang")).where(draw < F.col("_share"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cutter = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                ids = cutter.encode(" ".join(letter_words(text)))
                total = totals.setdefault(lang, np.zeros(cutter.get_piece_size(), dtype=np.int64))
                total += np.bincount(np.array(ids, dtype=np.int64), minlength=len(total))
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "piece": seen, "n": total[seen]})

    counted = chosen.select("lang", "text").mapInPandas(count, "lang string, piece int, n bigint")
    cutter = sentencepiece.SentencePieceProcessor(model_proto=proto)
    pieces = [cutter.id_to_piece(k) for k in range(cutter.get_piece_size())]
    spelled = [k for k, p in enumerate(pieces) if p.removeprefix(WORD_START).isalpha() or p == WORD_START]
    counts: dict[str, np.ndarray] = {}
    for row in counted.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toLocalIterator():
        counts.setdefault(row.lang, np.zeros(len(pieces)))[row.piece] = row.n
    return PieceModel.from_counts([pieces[k] for k in spelled], {x: c[spelled] for x, c in counts.items()})


def language_of(documents: DataFrame, model: PieceModel) -> Column:
    """A column (lang_pred, score) for the column text of ``documents``.

    Null texts and texts without a letter are ``und`` with score 0, as is every
    text if the model has no language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang_pred:string,score:double>")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        identifier = Identifier(shared.value)
        for texts in batches:
            yield pd.DataFrame(identifier.identify(list(texts)), columns=["lang_pred", "score"])

    # Declared non-deterministic so that the optimizer never evaluates it twice.
    return identify.asNondeterministic()("text")


def keep_identified(documents: DataFrame, model: PieceModel, least_score: float = 0.5) -> DataFrame:
    """``documents`` whose language is found with at least ``least_score``; a missing ``lang`` is filled in.

    All columns stay, and so does a language that is given. Null texts and texts
    without a letter have no language, so their rows go. Repeated rows stay as
    often as they occur, and an empty table stays empty.
    """
    found = documents.withColumn("_language", language_of(documents, model))
    kept = found.where((F.col("_language.lang_pred") != UNDETERMINED) & (F.col("_language.score") >= least_score))
    return kept.withColumn("lang", F.coalesce("lang", "_language.lang_pred")).select(*documents.columns)
