"""Whitening of embeddings by spectral divide and conquer.

The covariance is added up where the vectors lie; only its d x d sum leaves the
tasks. Its eigenvectors come from polar decompositions: the polar factor of the
covariance less a shift has eigenvalues +1 and -1, so it yields the projectors
on the directions with variances above and below the shift. Both subspaces are
split again by shifts of their own until single directions are left. The few
leading directions are broadcast, and every vector is projected on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.vectors import alike_vectors, usable_vectors

COMPONENTS = 8
# Variances below this share of the largest one are rounding errors.
LEAST_VARIANCE = 1e-12
_EPS = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by QR-based dynamically weighted Halley steps.

    Every step maps the singular values closer to 1; the weights follow from a
    lower bound of the least one, so that six steps are enough for any matrix.
    """
    size = len(matrix)
    found = matrix / np.linalg.norm(matrix)
    least = _EPS
    while abs(1 - least) > 4 * _EPS:
        square = least * least
        d = np.cbrt(4 * (1 - square) / square**2)
        a = np.sqrt(1 + d) + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d)))
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * found, np.eye(size)]))
        found = b / c * found + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        found = (found + found.T) / 2
        least = min(1.0, least * (a + b * square) / (1 + c * square))
    return found


def split_subspace(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the invariant subspaces above and below a shift; None if all eigenvalues are equal.

    The shift is the median of the diagonal. If it separates nothing, or hits an
    eigenvalue, others between the least and the greatest diagonal entry or
    around the mean eigenvalue are tried.
    """
    size, scale = len(matrix), np.linalg.norm(matrix)
    diagonal = np.diag(matrix)
    mean = diagonal.mean()
    spread = np.linalg.norm(matrix - mean * np.eye(size)) / np.sqrt(size)
    if spread <= 4 * size * _EPS * scale:
        return None
    best, least_error = None, np.inf
    for shift in [np.median(diagonal), mean, *(mean + spread * np.array([0.3, -0.3, 0.11, -0.11, 0.037, -0.037]))]:
        projector = (polar_factor(matrix - shift * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(projector))
        if not 0 < rank < size:
            continue
        # The columns with the largest norms start the basis, and a second pass cleans it.
        start = np.argsort(-np.diag(projector), kind="stable")[:rank]
        basis = projector @ np.linalg.qr(projector[:, start] + _EPS * np.eye(size)[:, start])[0]
        whole, _ = np.linalg.qr(basis, mode="complete")
        above, below = whole[:, :rank], whole[:, rank:]
        error = np.linalg.norm(below.T @ matrix @ above)
        if error < least_error:
            best, least_error = (above, below), error
        if error <= 8 * size * _EPS * scale:
            break
    return best


def leading_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""

    def directions(part: np.ndarray, wanted: int) -> np.ndarray:
        halves = split_subspace(part) if len(part) > 1 else None
        if halves is None:
            return np.eye(len(part))[:, :wanted]
        above, below = halves
        found = above @ directions(above.T @ part @ above, wanted)
        if found.shape[1] < wanted:
            found = np.hstack([found, below @ directions(below.T @ part @ below, wanted - found.shape[1])])
        return found

    vectors = directions((matrix + matrix.T) / 2, count)
    vectors = vectors / np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Whitening:
    """What a whitening learnt: rows, sums and mean per dimension, directions (as columns) and variances."""

    count: int
    sums: np.ndarray
    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    # The greatest deviation of the whitened vectors' measured covariance from the identity.
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance."""
        return self.variances / self.total_variance

    def project(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) @ self.directions / np.sqrt(self.variances)


def _added(vectors: DataFrame, measure) -> np.ndarray:
    """The sum of ``measure(rows)`` over all vectors, added up in two levels of tasks."""

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum((measure(np.stack(b["embedding"]).astype(float)) for b in batches if len(b)), start=0.0)
        if not np.isscalar(total):
            yield pd.DataFrame({"part": [np.ascontiguousarray(total).tobytes()]})

    def combined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum((np.frombuffer(part) for b in batches for part in b["part"]), start=0.0)
        if not np.isscalar(total):
            yield pd.DataFrame({"part": [total.tobytes()]})

    parts = vectors.select("embedding").mapInPandas(measured, "part binary")
    for tasks in (32, 1):
        parts = parts.repartition(tasks).mapInPandas(combined, "part binary")
    return np.frombuffer(parts.first().part)


def learn(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit a whitening on all usable rows of ``vectors`` (column embedding).

    Vectors of the commonest length count (the longest of equally common ones).
    There are at most ``components`` directions, fewer where the vectors vary in
    fewer. None if no vector is usable.
    """
    rows, size, count = alike_vectors(vectors)
    if not count:
        return None
    sums = _added(rows, lambda x: x.sum(axis=0))
    mean = sums / count
    covariance = _added(rows, lambda x: (x - mean).T @ (x - mean)).reshape(size, size) / count
    variances, directions = leading_directions(covariance, min(components, size))
    real = variances > LEAST_VARIANCE * max(variances[0], 0.0)
    model = Whitening(count, sums, mean, directions[:, real], variances[real], float(np.trace(covariance)))
    if real.any():
        kept = int(real.sum())
        sums_after = _added(rows, lambda x: model.project(x).sum(axis=0)) / count
        after = _added(rows, lambda x: (model.project(x) - sums_after).T @ (model.project(x) - sums_after))
        model.identity_error = float(np.abs(after.reshape(kept, kept) / count - np.eye(kept)).max())
    return model


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """The usable rows of ``vectors`` with a column ``whitened``: one number per component of ``model``.

    Each component has mean 0 and variance 1 over the vectors that the model
    learnt from, and they are not correlated. Vectors that are null, have a null
    or non-finite entry or another length than most are left out; rows that share
    an id stay rows of their own, and a column named ``whitened`` is replaced.
    Vectors that are all equal have no component, so their list is empty. A
    model of no vectors (None) leaves no row.
    """
    rows = usable_vectors(vectors)
    if model is None:
        return rows.withColumn("whitened", F.array().cast("array<double>")).limit(0)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def projected(embedding: pd.Series) -> pd.Series:
        found = shared.value.project(np.stack(embedding).astype(float)) if len(embedding) else []
        return pd.Series(list(found), dtype=object)

    return rows.where(F.size("embedding") == len(model.mean)).withColumn("whitened", projected("embedding"))
