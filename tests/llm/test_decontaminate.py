"""Decontamination against a brute-force search; all texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from meterflow.llm import decontaminate as dc

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute(text, items):
    words = WORD.findall(lowered(text))
    hit, ids = set(), set()
    for item, passage in items:
        w = WORD.findall(lowered(passage))
        if not w:
            continue
        k = min(10, len(w))
        for i in range(len(w) - k + 1):
            for j in range(len(words) - k + 1):
                if words[j : j + k] == w[i : i + k]:
                    hit.update(range(j, j + k))
                    ids.add(str(item))
    return len(words), len(hit), sorted(ids)


def corpus():
    rng = random.Random(5)
    vocabulary = ["ab", "Zü", "c3", "d", "É", "eff", "x"]
    items = [(i, " ".join(rng.choices(vocabulary, k=k))) for i, k in enumerate([14, 12, 10, 3, 1, 25, 11])]
    items += [(7, ""), (8, None), (9, items[0][1]), (None, "only null owns these words here")]
    docs = []
    for i in range(60):
        parts = [" ".join(rng.choices(vocabulary[:5], k=rng.randint(0, 30)))]
        if i % 3 == 0:
            parts.append((rng.choice(items)[1] or "").upper().replace(" ", ", "))
        docs.append((i, "\n".join(parts), "en", i, "mine"))
    docs += [(60, None, None, None, None), (61, "", "", 0, "x"), (62, "-- !!", "en", 0, "x"), docs[3], docs[3]]
    docs.append((63, "filler words stand here " * 1_000 + items[5][1], "en", 1, "x"))
    return docs, items


def frames(spark):
    docs, items = corpus()
    # The extra columns clash with names the operator uses itself.
    documents = spark.createDataFrame(docs, "doc_id long, text string, lang string, leaks long, items string")
    return docs, items, documents, spark.createDataFrame(items, "item_id long, text string")


def expected(docs, items):
    out = []
    for d in docs:
        n, hit, ids = brute(d[1], items)
        ids = [i for i in ids if i != "None"]
        out.append((d[0], n, hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), hit > 0))
    return sorted(out)


def test_matches_brute_force(spark):
    docs, items, documents, benchmark = frames(spark)
    got = dc.leak_report(dc.find_leaks(documents, benchmark)).collect()
    assert sorted(map(tuple, got)) == expected(docs, items)


def test_a_benchmark_beyond_one_broadcast_gives_the_same(spark):
    docs, items, documents, benchmark = frames(spark)
    got = dc.leak_report(dc.find_leaks(documents, benchmark, max_windows=20)).collect()
    assert sorted(map(tuple, got)) == expected(docs, items)


def test_removal_keeps_clean_text_and_columns(spark):
    docs, items, documents, benchmark = frames(spark)
    clean = {d[0] for d in docs if not brute(d[1], items)[1]}
    left = dc.remove_leaks(documents, benchmark)
    assert left.columns == documents.columns
    assert {r.doc_id for r in left.collect()} == clean

    passage = "one two three four five six seven eight nine ten eleven"
    texts = spark.createDataFrame([(1, f"Before, {passage.upper()}! After."), (2, "Clean; text")], "doc_id long, text string")
    cut = dc.remove_leaks(texts, spark.createDataFrame([(1, passage)], "item_id long, text string"), "span")
    assert {r.doc_id: r.text for r in cut.collect()} == {1: "Before, ! After.", 2: "Clean; text"}


def test_empty_tables(spark):
    _, _, documents, benchmark = frames(spark)
    assert dc.find_leaks(documents.limit(0), benchmark).count() == 0
    none = dc.leak_report(dc.find_leaks(documents, benchmark.limit(0)))
    assert none.where("contaminated").count() == 0 and none.count() == documents.count()
