"""Repeated passages against a comparison of all windows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from meterflow.llm import substrings


def expected(rows, window):
    """For each row, its number of words and those outside repeated windows."""
    first = {}
    for doc_id, text in rows:
        found = (text or "").encode().split()
        for k in range(len(found) - window + 1):
            key = tuple(found[k : k + window])
            first[key] = min(first.get(key, 1 << 63), (1 << 62) if doc_id is None else doc_id)
    out = []
    for doc_id, text in rows:
        found = (text or "").encode().split()
        hit = np.zeros(len(found), dtype=bool)
        for k in range(len(found) - window + 1):
            if first[tuple(found[k : k + window])] < ((1 << 62) if doc_id is None else doc_id):
                hit[k : k + window] = True
        kept = b" ".join(w for w, h in zip(found, hit) if not h)
        out.append((doc_id, len(found), int(hit.sum()), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def corpus(seed):
    """Made-up texts of few words, with copies, near copies and passages that many share."""
    draw = np.random.default_rng(seed)
    vocabulary = [f"w{k}" for k in range(40)] + ["ä", " x", "[x]"]

    def text(n):
        return list(draw.choice(vocabulary, n))

    texts = [text(int(n)) for n in draw.integers(0, 120, 40)]
    passage = text(30)
    for k in range(40):
        base = list(texts[int(draw.integers(0, len(texts)))])
        if k % 4 == 0:
            base[10:10] = passage
        elif k % 4 == 1 and base:
            base[int(draw.integers(0, len(base)))] = "edit"
        elif k % 4 == 2:
            base = text(5) + passage[: int(draw.integers(5, 30))] + text(9)
        texts.append(base)
    return [" ".join(t) for t in texts]


@pytest.mark.parametrize("part_documents", [1024, 2])
def test_repeats_match_all_windows(spark, part_documents):
    texts = corpus(part_documents)
    ids = np.random.default_rng(1).permutation(len(texts)) - 5
    rows = [(int(i), t) for i, t in zip(ids, texts)]
    rows += [(None, texts[0]), (None, texts[50]), (900, None), (901, ""), (902, " \t\n"), (3, texts[7]), (3, texts[7])]
    rows += [(903, texts[44].replace(" ", "\n\t ")), (904, " ".join(texts * 3))]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, repeats string, version int")
    found = substrings.repeat_report(substrings.find_repeats(frame, 10, 5, part_documents))
    got = sorted(map(tuple, found.collect()), key=str)
    wanted = expected(rows, 10)
    assert sum(r[2] > 0 for r in wanted) > 30
    assert got == wanted


def test_match_lengths_are_longest_matches():
    draw = np.random.default_rng(2)
    passages = [[b"%d" % k for k in draw.integers(0, 3, n)] for n in (30, 1, 25, 0)]
    query = [b"%d" % k for k in draw.integers(0, 4, 200)]
    held = {tuple(p[a:b]) for p in passages for a in range(len(p)) for b in range(a + 1, len(p) + 1)}
    found = substrings.SuffixAutomaton(passages).match_lengths(query)
    for k in range(len(query)):
        assert found[k] == max([n for n in range(1, k + 2) if tuple(query[k + 1 - n : k + 1]) in held], default=0)


def test_texts_lose_repeats_only(spark):
    text = " ".join(f"word{k}" for k in range(60))
    frame = spark.createDataFrame([(1, text), (2, f"new  {text} end"), (3, None)], "doc_id long, text string")
    assert sorted(map(tuple, substrings.without_repeats(frame).collect())) == [(1, text), (2, "new end"), (3, None)]
    assert substrings.without_repeats(frame.limit(0)).count() == 0
