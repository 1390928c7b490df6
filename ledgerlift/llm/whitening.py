"""Whiten embeddings: turn and scale them so that their components are uncorrelated and of variance one.

The centred scatter matrix is summed up on the executors. It is as large as the
square of a vector, whatever the number of rows, and is decomposed on the
driver: a pivoted Cholesky factorisation first, then one-sided Jacobi rotations
on the triangular factor. The rotated columns' norms give the eigenvalues and
the normalised columns the components, small ones as accurately as large ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.staging import stage
from ledgerlift.llm.vectors import matrix, usable, usual_size, whole_numbers

COMPONENTS = 4
_LARGEST = 2**63 - 1


def pivoted_cholesky(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(factor, order)`` with ``factor @ factor.T`` equal to ``scatter[order][:, order]``; one column for each rank."""
    rest = scatter.astype(np.float64).copy()
    n = len(rest)
    order, factor = np.arange(n), np.zeros((n, n))
    smallest = n * np.finfo(np.float64).eps * max(rest.diagonal().max(initial=0.0), 0.0)
    for k in range(n):
        p = k + int(np.argmax(rest.diagonal()[k:]))
        if rest[p, p] <= smallest:
            return factor[:, :k], order
        for array in (order, factor, rest):
            array[[k, p]] = array[[p, k]]
        rest[:, [k, p]] = rest[:, [p, k]]
        factor[k:, k] = rest[k:, k] / np.sqrt(rest[k, k])
        rest[k:, k:] -= np.outer(factor[k:, k], factor[k:, k])
    return factor, order


def rotate_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; each step turns as many disjoint pairs as there are."""
    columns = factor.copy()
    n = columns.shape[1]
    seats = np.arange(n + n % 2)
    half = len(seats) // 2
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(max(len(seats) - 1, 0)):
            a, b = seats[:half], seats[half:][::-1]
            pairs = (a < n) & (b < n)
            a, b = a[pairs], b[pairs]
            left, right = columns[:, a], columns[:, b]
            alpha, beta, gamma = (left**2).sum(0), (right**2).sum(0), (left * right).sum(0)
            cosine = np.abs(gamma) / np.sqrt(np.maximum(alpha * beta, np.finfo(np.float64).tiny))
            worst = max(worst, cosine.max(initial=0.0))
            turned = cosine > 1e-16
            zeta = (beta - alpha) / (2 * np.where(turned, gamma, 1.0))
            t = np.where(turned, np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1.0, zeta)), 0.0)
            c = 1 / np.hypot(1.0, t)
            columns[:, a], columns[:, b] = c * (left - t * right), c * (right + t * left)
            seats = np.concatenate([seats[:1], np.roll(seats[1:], 1)])
        if worst < 1e-15:
            break
    return columns


def principal_components(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero, falling, and their unit eigenvectors as columns; the largest entry of each is positive."""
    factor, order = pivoted_cholesky(scatter)
    columns = rotate_columns(factor)
    norms = np.sqrt((columns**2).sum(0))
    falling = np.argsort(-norms, kind="stable")
    vectors = np.zeros_like(columns)
    vectors[order] = columns[:, falling] / norms[falling]
    largest = np.abs(vectors).argmax(0)
    return norms[falling] ** 2, vectors * np.sign(vectors[largest, np.arange(vectors.shape[1])])


@dataclass(frozen=True)
class Whitening:
    """A fitted transform. ``sums`` are exact; ``identity_error`` is measured on the rows it was fitted to."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    total: float
    identity_error: float

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of the rows of ``x``."""
        whole = np.array([s // self.n for s in self.sums])
        part = np.array([s % self.n / self.n for s in self.sums])
        return ((x - whole) - part) @ self.vectors / np.sqrt(self.values)


def _summed(rows: DataFrame, values, width: int) -> np.ndarray:
    """Column sums of ``values(matrix)`` over all rows; tasks send one partial sum, which Spark adds up."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width)
        for batch in batches:
            if batch.num_rows:
                total = total + values(matrix(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width, dtype=np.int32)), pa.array(total)], names=["i", "value"])

    out = np.zeros(width)
    sums = rows.select("x").mapInArrow(partial, "i int, value double").groupBy("i").agg(F.sum("value").alias("value"))
    for i, value in sums.collect():  # as many numbers as the scatter matrix has
        out[i] = value
    return out


def fit_whitening(rows: DataFrame, size: int, components: int = COMPONENTS) -> Whitening | None:
    """Fit the transform to ``rows(x)``, whole-number vectors of length ``size``; None without rows."""
    totals = rows.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum(F.col("v").cast("decimal(38,0)")), F.count("v")).collect()
    if not totals:
        return None
    n = totals[0][2]
    sums = [int(s) for _, s, _ in sorted(totals)]
    # Rows are centred on whole numbers first, which keeps their products exact; the rest is below one half.
    centre = np.array([(2 * s + n) // (2 * n) for s in sums])
    rest = np.array([(s - int(c) * n) / n for s, c in zip(sums, centre)])

    def scatter(x: np.ndarray) -> np.ndarray:
        x = (x - centre).astype(np.float64)
        return (x.T @ x).ravel()

    covariance = _summed(rows, scatter, size * size).reshape(size, size) / n - np.outer(rest, rest)
    values, vectors = principal_components(covariance)
    fitted = Whitening(n, sums, values[:components], vectors[:, :components], float(np.trace(covariance)), 0.0)
    k = len(fitted.values)
    if not k:
        return fitted

    def spread(x: np.ndarray) -> np.ndarray:
        w = fitted.project(x)
        return np.concatenate([w.sum(0), (w.T @ w).ravel()])

    measured = _summed(rows, spread, k + k * k) / n
    error = measured[k:].reshape(k, k) - np.outer(measured[:k], measured[:k]) - np.eye(k)
    return Whitening(n, sums, fitted.values, fitted.vectors, fitted.total, float(np.abs(error).max()))


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` for the first components of every row.

    Vectors are taken as whole numbers (256 times each entry, rounded down),
    and each different one counts once in the fit, so copies don't pull the
    axes towards them. Rows whose vector is NULL, empty, not finite or of
    another length than most are left out; so are components without variance,
    for example all of them when only one vector is left. ``deviation`` is
    NULL where it exceeds 64 bits. Rows that share a ``vec_id`` are each
    returned.
    """
    rows = embeddings.where(usable()).select(F.col("vec_id").cast("long").alias("vec_id"), whole_numbers().alias("x"))
    different = stage(rows.select("x").distinct(), "different_vectors")
    size = usual_size(different)
    fitted = fit_whitening(different.where(F.size("x") == size), size, components)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None or not len(fitted.values):
        return embeddings.sparkSession.createDataFrame([], schema)
    n, sums, k = fitted.n, fitted.sums, len(fitted.values)
    explained = fitted.values / fitted.total

    def deviations(x: np.ndarray) -> list[int | None]:
        most = n * int(np.abs(x).max()) + max(map(abs, sums))
        if most**2 * size <= _LARGEST:
            return ((n * x - np.array(sums)) ** 2).sum(1).tolist()
        exact = [sum((n * v - s) ** 2 for v, s in zip(row, sums)) for row in x.tolist()]
        return [d if d <= _LARGEST else None for d in exact]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, rows = matrix(batch.column(1)), batch.num_rows
            columns = [
                pa.array(np.repeat(batch.column(0).to_numpy(zero_copy_only=False), k), pa.int64(), from_pandas=True),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * k, n)),
                pa.array([d for d in deviations(x) for _ in range(k)], pa.int64()),
                pa.array(fitted.project(x).ravel()),
                pa.array(np.tile(explained, rows)),
                pa.array(np.full(rows * k, fitted.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.where(F.size("x") == size).mapInArrow(project, schema)
