"""Hard negatives against the scores of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.llm import negatives


def expected(rows, is_anchor, positives=5, wanted=5, percent=80, scale=256):
    """Every anchor against every row, by plain loops."""
    whole = [(i, [int(np.floor(scale * c)) for c in v], label) for i, v, label in rows]
    out = []
    for a, x, label in whole:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), b, other) for b, y, other in whole if b != a)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and percent * -score <= 100 * -s[0] <= 100 * -score]
            out += [(a, positive, k, b, -score, -s) for k, (s, b, _) in enumerate(fits[:wanted], 1)]
    return sorted(out)


def sample(seed, count=240, size=8):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(6, size))
    found = centres[draw.integers(0, 6, count)] + 0.4 * draw.normal(size=(count, size))
    found /= np.linalg.norm(found, axis=1, keepdims=True)
    return [(k, list(map(float, v)), int(draw.integers(0, 4))) for k, v in enumerate(found)]


@pytest.mark.parametrize("block_bytes", [1 << 20, 8 * 8 * 7])
def test_negatives_match_all_pairs(spark, block_bytes):
    rows = sample(1)
    # Ties, opposite and zero vectors, and a label with a single row.
    rows += [(240 + k, rows[20][1], k % 3) for k in range(12)]
    rows += [(260, [-c for c in rows[20][1]], 2), (280, [0.0] * 8, 1), (300, rows[5][1], 99)]
    odd = [(None, rows[0][1], 1), (400, None, 1), (420, [None] * 8, 1), (440, [float("nan")] * 8, 1), (460, rows[0][1], None), (480, [1.0], 1)]
    table = [(i, v, label, "x") for i, v, label in rows + odd]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<double>, label int, score string")
    found = negatives.hard_negatives(frame, F.col("vec_id") % 20 == 0, block_bytes=block_bytes)
    assert sorted(map(tuple, found.collect())) == expected(rows, lambda a: a % 20 == 0)


def test_scores_stay_exact_when_dimensions_are_omitted():
    draw = np.random.default_rng(2)
    anchors, rows = (np.floor(256 * draw.normal(size=(n, 16)) * np.linspace(0.1, 2, 16)) for n in (9, 50))
    scores = anchors @ rows.T
    least = np.quantile(scores, 0.9, axis=1)
    index = negatives.AnchorIndex(anchors, least, np.linalg.norm(rows, axis=1).max())
    assert index.omitted.any()
    i, j, found = index.matches(rows, least, np.ones(scores.shape, dtype=bool))
    assert set(zip(i, j)) == set(zip(*np.nonzero(scores >= least[:, None])))
    assert (found == scores[i, j]).all()


def test_tables_without_anchors(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0], 1), (2, [1.0, 0.0], 2)], "vec_id long, embedding array<double>, label int")
    assert negatives.hard_negatives(frame, F.lit(False)).collect() == []
    assert negatives.hard_negatives(frame, F.lit(True)).collect() == []
    assert negatives.hard_negatives(frame.limit(0), F.lit(True)).collect() == []


def test_rows_that_share_an_id(spark):
    rows = [(1, [1.0], "a"), (1, [1.0], "a"), (2, [1.0], "a"), (3, [1.0], "b"), (3, [1.0], "b")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    found = negatives.hard_negatives(frame, F.col("vec_id") == 1).orderBy("anchor_id", "rank").collect()
    assert [(r.anchor_id, r.positive_id, r.negative_id) for r in found] == [(1, 2, 3)] * 4
