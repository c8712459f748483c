"""Near-duplicate embeddings against the cosines of all pairs."""

from __future__ import annotations

import numpy as np

from meterflow.llm import embeddings


def test_links_and_groups_match_all_pairs(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(150, 16))
    dense = centres[0] + 0.06 * draw.normal(size=(80, 16))
    near = centres[1:60] + 0.05 * draw.normal(size=(59, 16))
    rows = [list(map(float, v)) for v in np.vstack([centres, dense, near])]
    rows += [rows[3]] * 5 + [[2 * x for x in rows[3]]]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0] * 3]
    table = [(k, v, "x", k) for k, v in enumerate(rows + odd)]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<double>, node string, copies int")
    found = {r.vec_id: r for r in embeddings.near_duplicates(frame).collect()}
    assert len(found) == len(table)

    unit = np.array(rows)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    assert linked.sum() > 2_000
    links = np.array([found[k].n_links for k in range(len(rows))])
    assert (links <= linked.sum(axis=1)).all()
    assert links.sum() >= 0.97 * linked.sum()
    group = np.arange(len(rows))
    for _ in range(len(rows)):
        group = np.minimum(group, np.where(linked, group, len(rows)).min(axis=1))
    same = [found[k].component_id == group[k] for k in range(len(rows))]
    assert np.mean(same) > 0.98
    for k in range(len(rows), len(table)):
        assert (found[k].n_links, found[k].component_id, found[k].kept) == (0, k, True)


def test_dense_lists_are_cut_into_slices(spark):
    draw = np.random.default_rng(6)
    rows = 1 + 0.01 * draw.normal(size=(90, 8))
    frame = spark.createDataFrame([(k, list(map(float, v))) for k, v in enumerate(rows)], "vec_id long, embedding array<double>")
    marked = embeddings.marked_vectors(frame).selectExpr("node", "vector", "1L AS copies")
    found = embeddings.near_vectors(marked, slice_rows=20).groupBy("a").sum("links").collect()
    assert [r[1] for r in found] == [89] * 90


def test_vectors_of_every_length_are_linked(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0, 0.01]), (4, [1.0, 0.0, 0.0]), (5, [1.0, 0.0, 0.0]), (6, [2.0, 0.01, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicates(frame).collect()}
    assert found == {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (2, 4), 5: (2, 4), 6: (2, 4)}


def test_table_without_vectors(spark):
    frame = spark.createDataFrame([(1, None), (1, None), (None, None)], "vec_id long, embedding array<float>")
    found = sorted(embeddings.near_duplicates(frame).collect(), key=str)
    assert [(r.vec_id, r.n_links, r.component_id) for r in found] == [(1, 0, 1), (1, 0, 1), (None, 0, None)]
    assert embeddings.near_duplicates(frame.limit(0)).count() == 0
