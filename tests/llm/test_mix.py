"""The weighted mix against a step-by-step calculation; all rows are made up for the test."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from meterflow.llm import mix

SCHEMA = "doc_id long, text string, source string, size string, target long, copy int"


def targets(sizes, most=3):
    """Share by weight; cut what exceeds the bound and share it again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    target = dict.fromkeys(names, 0.0)
    rest, open_ = float(sum(sizes.values())), set(names)
    while open_ and rest > 1e-9:
        unit = rest / sum(weight[s] for s in open_)
        for s in open_:
            target[s] += unit * weight[s]
        rest = 0.0
        for s in list(open_):
            if target[s] >= most * sizes[s]:
                rest += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_.remove(s)
    return target


def rows():
    rng = random.Random(3)
    out = []
    for i in range(900):
        source = "hot" if i % 3 == 0 else rng.choice(["a", "B", "ä", "z", None, "tiny"] if i < 40 else ["a", "B", "ä", "z", None])
        out.append((i, " ".join("w" * rng.randint(1, 4) for _ in range(rng.randint(0, 60))), source, "x", 1, 2))
    return [*out, (900, None, "a", None, None, None), (901, "", "empty", None, None, None), (902, "\t w w\nw ", "z", "", 0, 0)]


def test_targets_and_copies(spark):
    data = rows()
    planned = mix.plan_mix(spark.createDataFrame(data, SCHEMA))
    got = {r.doc_id: r for r in planned.collect()}
    size = {d[0]: len(re.findall("[^\x20\x09-\x0d]+", d[1] or "")) for d in data}
    sizes, taken = defaultdict(int), defaultdict(int)
    for d in data:
        sizes[d[2]] += size[d[0]]
    want = targets(dict(sizes))
    for d in data:
        r = got[d[0]]
        assert (r.size, r.source_size) == (size[d[0]], sizes[d[2]])
        assert r.target == pytest.approx(want[d[2]])
        rate = want[d[2]] / sizes[d[2]] if sizes[d[2]] else 0
        assert int(rate + 1e-9) <= r.copies <= min(3, int(rate - 1e-9) + 1)
        taken[d[2]] += r.copies * r.size
    for source, total in want.items():
        assert abs(taken[source] - total) <= 0.02 * total + 60, source


def test_emits_each_copy_and_agrees_with_a_rerun(spark):
    frame = spark.createDataFrame(rows(), SCHEMA).drop("copy")
    copies = {r.doc_id: r.copies for r in mix.plan_mix(frame).collect() if r.copies}
    out = mix.mix_sources(frame)
    assert out.columns == [*frame.columns, "copy"]
    assert {r.doc_id: r["count"] for r in out.groupBy("doc_id").count().collect()} == copies


def test_empty_table_and_repeated_rows(spark):
    frame = spark.createDataFrame(rows()[:5] * 2, SCHEMA)
    assert mix.plan_mix(frame.limit(0)).count() == 0
    assert mix.plan_mix(frame).count() == 10
