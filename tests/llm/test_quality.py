"""The quality network: whole texts, odd texts and held-out accuracy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from meterflow.llm import quality


def plain_probability(network, raw):
    """The network written out position by position."""
    data = raw + bytes(quality.WIDTH - 1)
    responses = np.array([sum(network.filters[k][data[i + k]] for k in range(quality.WIDTH)) for i in range(len(raw))])
    starts = range(0, max(1, len(raw) - quality.BLOCK), quality.BLOCK)
    chunks = [responses[s : s + 2 * quality.BLOCK].max(axis=0) for s in starts]
    logits = [np.maximum(c + network.biases, 0) @ network.output + network.offset for c in chunks]
    return 1 / (1 + np.exp(-np.mean(logits)))


def test_probabilities_cover_whole_texts():
    draw = np.random.default_rng(3)
    shape = (quality.WIDTH, 256, quality.FILTERS)
    network = quality.Network(draw.normal(size=shape), draw.normal(size=quality.FILTERS), draw.normal(size=quality.FILTERS) / 50, 0.1)
    sizes = (1, 5, 255, 256, 257, 511, 512, 513, 3_000, 20_000)
    texts = ["".join(map(chr, draw.integers(32, 400, n))) for n in sizes]
    found = network.probabilities([None, *texts, ""])
    assert found[0] == found[-1] == 0
    assert np.allclose(found[1:-1], [plain_probability(network, t.encode()) for t in texts], atol=1e-5)


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = data_root / "sf0.1"
    documents, labels = (spark.read.parquet(str(folder / f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 4 == 0
    network = quality.learn(documents, labels.where(~held_out), sample=2_000)
    scored = documents.withColumn("p", quality.quality_of(documents, network)).join(labels.where(held_out), "doc_id")
    rows = scored.select("p", "quality").toPandas()
    good = rows["quality"] == 1
    assert (rows["p"][good] >= quality.GOOD).mean() > 0.98
    assert (rows["p"][~good] < quality.GOOD).mean() > 0.8


def test_without_labels_and_with_odd_rows(spark):
    frame = spark.createDataFrame([(1, "text", 0.1), (None, None, None), (1, "", 2.0)], "doc_id long, text string, _quality double")
    labels = spark.createDataFrame([(1, None), (None, 1), (9, 1)], "doc_id long, quality int")
    network = quality.learn(frame, labels)
    kept = quality.keep_good(frame, network)
    assert [r.text for r in kept.collect()] == ["text"]
    assert quality.keep_good(frame.limit(0), network).count() == 0
