"""Language identification: the forward algorithm by enumeration, and held-out accuracy."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.llm import language_id as li


def segmentations(word, pieces):
    if not word:
        yield []
    for k in range(1, len(word) + 1):
        if word[:k] in pieces or k == 1:
            for rest in segmentations(word[k:], pieces):
                yield [word[:k], *rest]


def test_forward_sums_over_all_segmentations():
    pieces = ["▁", "▁a", "a", "b", "ab", "ba", "aba", "▁ab"]
    rng = np.random.default_rng(1)
    counts = {"x": rng.integers(0, 50, len(pieces)), "y": rng.integers(0, 50, len(pieces))}
    model = li.PieceModel.from_counts(pieces, counts)
    words = ["a", "ab", "abab", "bababab", "cab", "ü"]
    got = model.word_scores(words)
    for col, lang in enumerate(("x", "y")):
        total = counts[lang].sum() + li._SMOOTHING * len(pieces)
        p = {piece: (n + li._SMOOTHING) / total for piece, n in zip(pieces, counts[lang])}
        for row, word in enumerate(words):
            want = sum(math.prod(p.get(c, li._UNKNOWN) for c in cut) for cut in segmentations("▁" + word, p))
            assert got[row, col] == pytest.approx(math.log(want))


@pytest.mark.parametrize("length", [25, 40, 999])
def test_long_words_are_scored_whole(length):
    pieces = ["▁", "a", "ab", "ba", "abab"]
    model = li.PieceModel.from_counts(pieces, {"x": np.array([5, 1, 7, 2, 9]), "y": np.array([1, 1, 1, 1, 1])})
    word = ("abbaüabab" * 200)[:length]
    found = li.Identifier(model)
    found.identify([word])
    for col, counts in enumerate(([5, 1, 7, 2, 9], [1, 1, 1, 1, 1])):
        share = {p: Fraction((n + li._SMOOTHING) / (sum(counts) + li._SMOOTHING * 5)) for p, n in zip(pieces, counts)}
        reached = [Fraction(1)]
        for end in range(1, length + 2):
            cuts = [(k, ("▁" + word)[end - k : end]) for k in range(1, min(end, 4) + 1)]
            reached.append(sum(reached[end - k] * share.get(c, Fraction(li._UNKNOWN) if k == 1 else 0) for k, c in cuts))
        exact = math.log(reached[-1].numerator) - math.log(reached[-1].denominator)
        assert found.scores[found.places[word], col] == pytest.approx(exact)


def test_missing_languages_are_filled_in(spark, sf01):
    documents = spark.read.parquet(f"{sf01}/documents.parquet")
    model = li.learn(documents)
    known = documents.where("length(text) > 500").limit(40).cache()
    kept = li.keep_identified(known.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, F.col("lang"))), model)
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, known.collect()))


def test_held_out_accuracy(spark, sf01):
    documents = spark.read.parquet(f"{sf01}/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    model = li.learn(documents.where(fold != 2))
    held = documents.where(fold == 2)
    found = held.select("lang", li.language_of(held, model).alias("found")).collect()
    assert sum(r.lang == r.found.lang_pred for r in found) >= 0.98 * len(found)
    assert li.keep_identified(held, model).count() >= 0.98 * len(found)


def test_odd_rows(spark, sf01):
    rows = [(1, None, "en", "x"), (2, "", None, "x"), (3, "12 345 !?", "en", None), (4, "of the and that " * 50_000, None, ""), (5, "x" * 500, "", "")]
    odd = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = li.learn(spark.read.parquet(f"{sf01}/documents.parquet"), sample=100)
    got = {r.doc_id: r.found for r in odd.select("doc_id", li.language_of(odd, model).alias("found")).collect()}
    assert [got[k].lang_pred for k in (1, 2, 3)] == ["und"] * 3
    assert got[4].lang_pred == "en" and 0 <= got[5].score <= 1
    kept = li.keep_identified(odd, model)
    assert kept.columns == odd.columns and {4} <= {r.doc_id for r in kept.collect()} <= {4, 5}
    nothing = li.learn(odd.limit(0))
    assert {r.found.lang_pred for r in odd.select(li.language_of(odd, nothing).alias("found")).collect()} == {"und"}
