"""SimHash groups against all pairs; the texts are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from meterflow.llm import simhash
from meterflow.llm.graph import connected_components


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    """Least member reachable, by plain search over all pairs."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_documents_match_all_pairs(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(50)] + ["ÄB", "É"]
    rows = []
    for i in range(60):
        text = " ".join(rng.choices(words, k=rng.randint(1, 80)))
        rows += [(3 * i, text, 1, "a"), (3 * i + 1, text + " end", 1, "a"), (3 * i + 2, text.upper() if i % 2 else text, 1, "a")]
    long_text = " ".join(rng.choices(words, k=80_000))
    rows += [(500, None, None, None), (501, "", 0, ""), (502, " \n", 0, ""), (503, long_text, 0, ""), (504, long_text + " x", 0, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int, component string")
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(frame).collect()}
    bits = {r[0]: plain_fingerprint(r[1]) for r in rows}
    want = groups(list(bits), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 2)
    assert got == {d: (bits[d], want[d]) for d in bits}

    kept = simhash.without_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert simhash.near_duplicates(frame.limit(0)).count() == 0


def test_rows_with_null_and_repeated_ids_leave_one_copy(spark):
    text, other, third = ("one two three four five", "six seven eight nine ten", "red green blue black white")
    rows = [(1, text, 0), (None, text, 1), (None, other, 2), (None, other, 2), (7, third, 3), (7, third, 3), (9, None, 4), (8, "", 5)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, _row int")
    kept = simhash.without_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert sorted(r._row for r in kept.collect()) == [0, 2, 3, 5]
    assert simhash.without_near_duplicates(frame.limit(0)).count() == 0


def test_dense_groups_cut_into_tiles_lose_no_link(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 2**63, 12, dtype=np.int64)
    bits = set(map(int, centres))
    for centre in map(int, centres[:3]):
        for _ in range(60):
            a, b = rng.integers(0, 63, 2)
            bits.add(centre ^ (1 << int(a)) ^ (1 << int(b)))
    bits = sorted(bits)
    nodes = spark.createDataFrame([(b,) for b in bits], "node long")
    found = {r.node: r.component for r in connected_components(simhash.near_fingerprints(nodes, slice_rows=7)).collect()}
    want = groups(bits, lambda a, b: (a ^ b).bit_count() <= 2)
    assert {b: found.get(b, b) for b in bits} == want


def test_components_of_a_chain_a_star_and_a_loop(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    loop = [(200, 201), (201, 202), (202, 200), (203, 203)]
    edges = spark.createDataFrame(chain + star + loop + star[:3], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {i: 200 for i in (200, 201, 202)}
    assert connected_components(edges.limit(0)).count() == 0
