"""Toxicity scores: the index against brute force, and held-out accuracy; insults are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from meterflow.llm import toxicity, wording


def test_nearest_examples_equal_a_full_search():
    draw = np.random.default_rng(4)
    n_terms, vectors = 30, []
    for _ in range(500):
        picked = draw.choice(n_terms, draw.integers(1, 6), replace=False)
        weights = draw.random(len(picked)) + 0.1
        vectors.append(dict(zip(map(int, picked), weights / np.linalg.norm(weights))))
    ones = np.ones(len(vectors))
    index = toxicity.ExampleIndex(vectors, ones, ones, n_terms)
    dense = np.zeros((len(vectors), n_terms))
    for place, example in enumerate(index.order):
        dense[place, list(vectors[example])] = list(vectors[example].values())
    for query in vectors[:60]:
        cosines = dense[:, list(query)] @ np.array(list(query.values()))
        places, found = index.nearest(query, 10)
        want = np.sort(cosines)[::-1][:10]
        assert np.allclose(found, want[want > 0])
        assert np.allclose(cosines[places], found)


def test_a_word_of_five_toxic_examples_is_telling(spark):
    rows = [(["common", "nitwit"] if k < 5 else ["common"], int(k < 30)) for k in range(300)]
    examples = spark.createDataFrame(rows, "words array<string>, label int")
    assert toxicity.telling_terms(examples) == ["nitwit"]


def rows_of(draw, n, start=0):
    out = []
    for k in range(n):
        words = draw.choices([f"{a}{b}" for a in "bcdfg" for b in "aeiou"], k=draw.randint(1, 200))
        toxic = int(draw.random() < 0.25)
        if toxic:
            words[draw.randrange(len(words))] = draw.choice(["Nitwit", "dunce!"])
        out.append((start + k, " ".join(words), toxic))
    return out


def test_held_out_texts_and_odd_rows(spark):
    draw = random.Random(2)
    learned, fresh = rows_of(draw, 400), rows_of(draw, 200, 1_000)
    odd = [(2_000, None, 0), (2_001, "", 0), (2_002, "a " * 100_000 + "nitwit", 1), (0, "dunce", 1)]
    rows = [(i, t, "x", 0.0) for i, t, _ in learned + fresh + odd]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in learned] + [(None, 1), (5_000, None)], "doc_id long, toxic int")
    model = toxicity.learn(frame, labels)
    assert set(model.places) == {"nitwit", "dunce"}
    found = frame.select("doc_id", toxicity.toxicity_of(frame, model).alias("found")).where("doc_id >= 1000").collect()
    want = {i: y for i, _, y in fresh + odd}
    assert all((r.found.score >= toxicity.TOXIC) == bool(want[r.doc_id]) for r in found)
    # Toxic texts are shown toxic examples; texts without words have nothing to show.
    # Id 0 stands for two texts, one of them toxic.
    toxic = {i for i, _, y in learned if y} | {0}
    assert all(r.found.evidence and {e.doc_id for e in r.found.evidence} <= toxic for r in found if want[r.doc_id])
    assert not any(r.found.evidence for r in found if r.doc_id in (2_000, 2_001))

    empty = toxicity.learn(frame.limit(0), labels.limit(0))
    assert frame.limit(2).select(toxicity.toxicity_of(frame, empty)["score"]).first()[0] == 0.5


def test_a_copy_of_a_toxic_text_without_telling_words_is_found(spark):
    draw = random.Random(5)
    learned, rest = rows_of(draw, 300), [f"w{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(300)]
    odd = " ".join(rest[:60])
    texts = learned + [(900, odd, 1), (901, " ".join(rest[100:160]), 0)]
    fresh = [(2_000, odd + " more", 1), (2_001, " ".join(rest[100:158]), 0), (2_002, " ".join(rest[200:260]), 0)]
    frame = spark.createDataFrame([(i, t) for i, t, _ in texts + fresh], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in texts], "doc_id long, toxic int")
    model = toxicity.learn(frame, labels)
    found = {i: model.score(t) for i, t, _ in fresh}
    assert [e["doc_id"] for e in found[2_000][1]] == [900] and found[2_000][0] >= toxicity.TOXIC
    assert [e["doc_id"] for e in found[2_001][1]] == [901] and found[2_001][0] < 0.1
    assert found[2_002] == (model.base, [])


def test_whole_wording_equals_a_full_search():
    draw = np.random.default_rng(6)
    words = [f"w{k}" for k in range(80)]
    keys = np.sort(wording.word_keys(words))
    idf = draw.random(len(keys)) * 5 + 0.2
    texts = [Counter(draw.choice(words[: draw.integers(5, 80)], draw.integers(1, 60)).tolist()) for _ in range(300)]
    texts += [Counter(t) for t in texts[:20]]
    known = wording.WordWeights(keys, idf, 5.0)
    index = wording.WordingIndex([known.vector(t) for t in texts], known, 0.5)
    dense = np.zeros((len(texts), len(keys)))
    for row, text in zip(dense, texts):
        at = np.searchsorted(keys, wording.word_keys(text))
        row[at] = (1 + np.log(list(text.values()))) * idf[at]
    dense /= np.linalg.norm(dense, axis=1)[:, None]
    for text, vector in zip(texts, dense):
        want = dense @ vector
        near, cosines = index.nearest(text, len(texts))
        assert set(np.flatnonzero(want >= 0.5 + 1e-5)) <= set(near) <= set(np.flatnonzero(want >= 0.5 - 1e-5))
        assert np.allclose(cosines, want[near], atol=1e-5)
    assert len(index.nearest(Counter(["unknown"]), 5)[0]) == 0
