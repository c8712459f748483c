"""Quality classification by a byte-level convolutional network in numpy.

Learned filters slide over the bytes of the whole text. Their highest responses
in each of many overlapping chunks give the chunk's evidence, and the mean
evidence of all chunks gives the text's probability of being good. A filter is a
table with one weight per byte value and offset, so a convolution is a sum of
table look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.sample import labelled_sample

# Labelled documents to learn from, and chunks taken from each of them.
SAMPLE_DOCUMENTS = 4_000
SAMPLE_CHUNKS = 3
# A chunk is two blocks of so many bytes; neighbouring chunks share one block.
BLOCK = 256
WIDTH = 6
FILTERS = 32
EPOCHS = 7
GOOD = 0.5

_BATCH = 64
# Blocks convolved at a time, and bytes joined to one array.
_BLOCKS_AT_ONCE = 32
_JOINED_BYTES = 1 << 22


@dataclass
class Network:
    """Filters (offset x byte value x filter), their biases, and the output layer."""

    filters: np.ndarray
    biases: np.ndarray
    output: np.ndarray
    offset: float

    def _responses(self, data: np.ndarray, start: int, end: int) -> np.ndarray:
        """Responses of all filters at the positions from ``start`` to ``end``."""
        total = self.filters[0].take(data[start:end], axis=0)
        for k in range(1, len(self.filters)):
            total += self.filters[k].take(data[start + k : end + k], axis=0)
        return total

    def _block_peaks(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The highest response of each filter in each block; a block ends where the next starts."""
        peaks = np.empty((len(starts) - 1, len(self.biases)), dtype=np.float32)
        for at in range(0, len(peaks), _BLOCKS_AT_ONCE):
            part = starts[at : at + _BLOCKS_AT_ONCE + 1]
            responses = self._responses(data, part[0], part[-1])
            peaks[at : at + len(part) - 1] = np.maximum.reduceat(responses, part[:-1] - part[0], axis=0)
        return peaks

    def _scored(self, texts: list[bytes]) -> list[float]:
        gap = bytes(WIDTH - 1)
        data = np.frombuffer(gap.join([*texts, b""]), dtype=np.uint8)
        starts, owners, at = [], [], 0
        for k, text in enumerate(texts):
            blocks = range(at, at + len(text), BLOCK)
            # What lies between two texts is a block without an owner.
            starts += [*blocks, at + len(text)]
            owners += [k] * len(blocks) + [-1]
            at += len(text) + len(gap)
        owner = np.array(owners[:-1])
        peaks = self._block_peaks(data, np.array(starts))
        peaks, owner = peaks[owner >= 0], owner[owner >= 0]
        first = np.r_[True, owner[1:] != owner[:-1]]
        alone = first & np.r_[first[1:], True]
        # A chunk is a block with the one before it; a text's first block is a chunk only if it is the only one.
        chunks = np.maximum(peaks, np.where(first[:, None], peaks, np.roll(peaks, 1, axis=0)))[~first | alone]
        logits = np.maximum(chunks + self.biases, 0) @ self.output + self.offset
        owner = owner[~first | alone]
        mean = np.bincount(owner, logits, len(texts)) / np.maximum(1, np.bincount(owner, minlength=len(texts)))
        return list(1 / (1 + np.exp(-np.clip(mean, -30, 30))))

    def probabilities(self, texts: list[str | None]) -> list[float]:
        """Probability that each text is good; 0 for null and empty texts."""
        out: list[float] = [0.0] * len(texts)
        held: list[tuple[int, bytes]] = []
        size = 0
        for k, text in enumerate([*texts, None]):
            if text:
                held.append((k, text.encode("utf-8", "replace")))
                size += len(held[-1][1])
            if held and (size > _JOINED_BYTES or k == len(texts)):
                for (place, _), p in zip(held, self._scored([raw for _, raw in held])):
                    out[place] = float(p)
                held, size = [], 0
        return out


def fit(chunks: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, seed: int = 0) -> Network:
    """Learn a network from chunks (rows of ``2 * BLOCK + WIDTH - 1`` bytes) and their labels.

    Only the position of a filter's highest response passes a gradient on, so a
    step changes a few table entries per chunk. Steps are scaled as in Adam.
    """
    draw = np.random.default_rng(seed)
    shape = (WIDTH, 256, FILTERS)
    state = [
        draw.normal(0, 0.1, shape).astype(np.float32),
        np.zeros(FILTERS, dtype=np.float32),
        draw.normal(0, 0.1, FILTERS).astype(np.float32),
        np.zeros(1, dtype=np.float32),
    ]
    # A zero byte starts no window, so the padding of short texts has no response.
    state[0][0, 0] = -1e6
    means, squares, step = [np.zeros_like(p) for p in state], [np.zeros_like(p) for p in state], 0
    positions = chunks.shape[1] - WIDTH + 1
    for epoch in range(epochs):
        rate = 0.01 * (1 - epoch / epochs)
        order = draw.permutation(len(chunks))
        for at in range(0, len(order), _BATCH):
            rows = order[at : at + _BATCH]
            data, n = chunks[rows], len(rows)
            net = Network(state[0], state[1], state[2], float(state[3][0]))
            responses = np.stack([net._responses(line, 0, positions) for line in data])
            peak = responses.argmax(axis=1)
            pooled = np.maximum(np.take_along_axis(responses, peak[:, None], axis=1)[:, 0] + state[1], 0)
            p = 1 / (1 + np.exp(-np.clip(pooled @ state[2] + state[3], -30, 30)))
            wrong = ((p - labels[rows]) / n).astype(np.float32)
            back = wrong[:, None] * state[2] * (pooled > 0)
            places = [
                (k * 256 + np.take_along_axis(data, peak + k, axis=1).astype(np.int64)) * FILTERS + np.arange(FILTERS)
                for k in range(WIDTH)
            ]
            table = np.bincount(np.ravel(places), np.tile(back.ravel(), WIDTH), state[0].size).reshape(shape)
            step += 1
            for param, slope, m, v in zip(
                state, (table, back.sum(axis=0), wrong @ pooled, wrong.sum(keepdims=True)), means, squares
            ):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                param -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Network(state[0], state[1], state[2], float(state[3][0]))


def sample_chunks(raw: bytes, count: int = SAMPLE_CHUNKS) -> list[bytes]:
    """Up to ``count`` chunks spread evenly over a text, the last one at its end."""
    size = 2 * BLOCK
    spare = max(0, len(raw) - size)
    starts = sorted({spare * k // max(1, count - 1) for k in range(count)})
    return [raw[s : s + size].ljust(size + WIDTH - 1, b"\0") for s in starts]


def learn(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Network:
    """Learn from about ``sample`` documents whose quality (0 or 1) ``labels`` gives.

    Chunks are cut where the documents are; the driver gets at most
    ``SAMPLE_CHUNKS`` of them per document. Without any labels, every text gets
    an even chance.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (chunk, label)
                for text, label in zip(batch["text"], batch["label"])
                for chunk in (sample_chunks(text.encode("utf-8", "replace")) if text else [])
            ]
            yield pd.DataFrame(rows, columns=["chunk", "label"])

    rows = labelled_sample(documents, labels, "quality", sample).mapInPandas(cut, "chunk binary, label int")
    found = rows.toPandas().sort_values(["chunk", "label"])
    size = 2 * BLOCK + WIDTH - 1
    chunks = np.frombuffer(b"".join(found["chunk"]), dtype=np.uint8).reshape(-1, size)
    if not len(chunks):
        zero = np.zeros(FILTERS, dtype=np.float32)
        return Network(np.zeros((WIDTH, 256, FILTERS), dtype=np.float32), zero, zero, 0.0)
    return fit(chunks, found["label"].to_numpy(dtype=np.float32))


def quality_of(documents: DataFrame, network: Network) -> Column:
    """The probability that the column text is good; 0 for null and empty texts."""
    shared = documents.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.probabilities(list(texts)), dtype=float)

    # Declared non-deterministic so that the optimizer never evaluates it twice.
    return score.asNondeterministic()("text")


def keep_good(documents: DataFrame, network: Network, least: float = GOOD) -> DataFrame:
    """``documents`` whose quality is at least ``least``, columns unchanged."""
    scored = documents.withColumn("_quality", quality_of(documents, network))
    return scored.where(F.col("_quality") >= least).select(*documents.columns)
