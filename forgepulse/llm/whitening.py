"""Whitening of embeddings: leading directions of a covariance, scaled to unit variance.

The leading eigenvectors come from Chebyshev-filtered subspace iteration. Every product of the
covariance with a block of vectors is one pass over the table: each task centres its vectors and sums
their products with the block, and Spark adds the sums up. A sweep runs the Chebyshev recurrence over
such passes, which holds the unwanted part of the spectrum down while the leading part grows; then the
block is made orthogonal (QR) and rotated to its best eigenvectors (Rayleigh-Ritz). Sweeps go on until
the residuals certify the leading ones, or don't shrink any more because rounding is all that is left.

Vectors that are null, that hold null or non-finite entries, or whose length isn't the table's most
frequent one have no place in the space; ``usable`` leaves them out. Repeated vectors count as often as
they occur. A direction without variance can't be scaled and is left out, so a table of equal vectors, or
an empty one, has no components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors in the block besides the wanted ones, degree of the filter, and sweeps at most.
GUARD, DEGREE, SWEEPS = 12, 16, 40
#: Residual against the largest eigenvalue at which an eigenvector counts as exact.
EXACT = 1e-13


def usable(df: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is complete, finite and of the most frequent length (the longest of several)."""
    v = F.col(f"`{vector}`")
    complete = df.where(v.isNotNull() & F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    commonest = complete.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return complete.where(F.size(v) == (commonest["n"] if commonest else 0))


def rows_of(batch: pa.RecordBatch, vector: str) -> np.ndarray:
    """The vectors of an Arrow batch as a matrix."""
    values = batch.column(vector).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(batch.num_rows, -1) if batch.num_rows else values.reshape(0, 0)


def summed(df: DataFrame, vector: str, cells) -> np.ndarray:
    """The sum over all vectors of what ``cells`` makes of a matrix of them: an array of fixed length.

    Each task adds up its own batches, and Spark the tasks' arrays place by place.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + cells(rows_of(batch, vector))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["at", "value"])

    parts = df.select(vector).mapInArrow(add_up, "at int, value double")
    found = parts.groupBy("at").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(found, key=lambda r: r["at"])])


@dataclass
class Whitening:
    """A fitted projection. ``sums`` are exact for whole numbers (below 2^53)."""

    count: int
    sums: np.ndarray
    eigenvalues: np.ndarray     # of the components, falling
    components: np.ndarray      # dimensions x components, of length 1
    trace: float                # variance over all dimensions
    identity_error: float       # largest entry of the whitened covariance minus the identity

    def project(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.sums / self.count) @ (self.components / np.sqrt(self.eigenvalues))


def fit_whitening(df: DataFrame, vector: str, components: int = 4) -> Whitening:
    """Fit on all rows of ``df``, whose vectors are complete and of one length.

    ``df`` is read once per pass, a few dozen times, so pass a stored table.
    """
    first = summed(df, vector, lambda x: np.r_[len(x), x.sum(axis=0)])
    if not len(first) or len(first) == 1:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0, 0.0)
    count, sums = int(first[0]), first[1:]
    mean, size = sums / count, len(sums)
    trace = float(summed(df, vector, lambda x: np.square(x - mean).sum(keepdims=True).ravel())[0]) / count

    def times(block: np.ndarray) -> np.ndarray:
        """The covariance times the block."""
        cells = summed(df, vector, lambda x: ((x - mean).T @ ((x - mean) @ block)).ravel())
        return cells.reshape(block.shape) / count

    width = min(components + GUARD, size)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((size, width)))[0]
    image, residual = times(basis), np.inf
    for _ in range(SWEEPS if trace else 0):
        values, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        wanted = np.linalg.norm(image - basis * values, axis=0)[:components].max()
        if wanted <= EXACT * values[0] or (wanted <= 1e-9 * values[0] and wanted > residual / 2):
            break
        residual = wanted
        # The unwanted spectrum lies between 0 and the block's least value; there the filter stays small.
        half = max(values[-1], 1e-12 * values[0]) / 2
        scale = half / (values[0] - half)
        before, now, ratio = basis, (image - half * basis) * (scale / half), scale
        for _ in range(DEGREE - 1):
            following = 1 / (2 / scale - ratio)
            before, now = now, 2 * following / half * (times(now) - half * now) - ratio * following * before
            ratio = following
        basis = np.linalg.qr(now)[0]
        image = times(basis)
    kept = int((values[:components] > 1e-12 * values[0]).sum()) if trace else 0
    values, basis = values[:kept] if trace else np.zeros(0), basis[:, :kept]
    error = 0.0
    if kept:
        scaled = basis / np.sqrt(values)
        error = float(np.abs(scaled.T @ times(scaled) - np.eye(kept)).max())
    return Whitening(count, sums, values, basis, trace, error)


def whiten(df: DataFrame, vector: str, model: Whitening) -> DataFrame:
    """``df`` with ``whitened``: each vector's place along the components, in units of their deviation."""

    @F.arrow_udf("array<double>")
    def place(vectors: pa.Array) -> pa.Array:
        n, size = len(vectors), len(model.eigenvalues)
        if not n or not size:
            return pa.array([[]] * n, pa.list_(pa.float64()))
        rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, -1)
        flat = pa.array(model.project(rows).ravel())
        return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * size, pa.int32()), flat)

    return df.withColumn("whitened", place(F.col(f"`{vector}`")))
