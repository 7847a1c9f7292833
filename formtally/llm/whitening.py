"""Whitens vectors: projects them on the principal components of their covariance, each scaled to variance 1.

The components come from spectral divide and conquer.  The polar factor of the covariance, shifted
by a value inside its spectrum, has the eigenvalues 1 and -1; it gives the projectors of the two
invariant subspaces above and below the shift.  Each subspace is divided again, down to single
components.  Polar factors are found by the dynamically weighted Halley iteration in its form with
QR decompositions, which needs no inverse and at most six or seven steps.

Spark sums vectors and outer products; the driver holds matrices of one vector's size only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegralType, StructField, StructType

COMPONENTS = 32
#: Vectors handled at once.
BLOCK = 4096
_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by weighted Halley steps on QR decompositions."""
    norm = np.linalg.norm(a)
    if norm == 0:
        return np.eye(len(a))
    x, low, size = a / norm, _EPS, len(a)
    for _ in range(30):
        # The weights map [low, 1] to the interval closest to 1 that a step can reach.
        root = np.cbrt(4 * (1 - low**2) / low**4)
        wide = np.sqrt(1 + root)
        weight = wide + np.sqrt(8 - 4 * root + 8 * (2 - low**2) / (low**2 * wide)) / 2
        part = (weight - 1)**2 / 4
        both = weight + part - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(both) * x, np.eye(size)]))
        new = part / both * x + (weight - part / both) / np.sqrt(both) * q[:size] @ q[size:].T
        new = (new + new.T) / 2
        low = min(1.0, low * (weight + part * low**2) / (1 + both * low**2))
        moved, x = np.linalg.norm(new - x), new
        if abs(1 - low) < 10 * _EPS and moved < np.cbrt(5 * _EPS):
            break
    return x


def _divide(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces above and below a shift; None if no shift divides."""
    size, scale = len(a), np.linalg.norm(a)
    middle = np.sort(np.diag(a))
    low, high = a.trace() / size, np.median(middle)
    for shift in (high, low, *np.linspace(middle[0], middle[-1], 7)[1:-1]):
        upper = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        rank = int(round(upper.trace()))
        if not 0 < rank < size:
            continue
        # Large columns of the projector span its range; a second pass makes the basis exact.
        start = upper[:, np.argsort(-np.diag(upper), kind="stable")]
        q, _ = np.linalg.qr(start)
        q, _ = np.linalg.qr(np.hstack([upper @ q[:, :rank], np.eye(size)]))
        above, below = q[:, :rank], q[:, rank:size]
        if np.linalg.norm(below.T @ a @ above) <= 100 * size * _EPS * scale:
            return above, below
    return None


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (columns) of a symmetric matrix.

    A vector's largest entry is positive.  Rotations clear what rounding leaves beside the diagonal."""

    def split(block: np.ndarray, basis: np.ndarray) -> list[np.ndarray]:
        if len(block) == 1:
            return [basis]
        if np.linalg.norm(block - np.eye(len(block)) * block.trace() / len(block)) <= 10 * _EPS * scale:
            return [basis]  # one repeated eigenvalue: any basis will do
        parts = _divide(block)
        if parts is None:  # eigenvalues that lie too close for a shift between them
            return [basis @ rotate(block)]
        return [v for part in parts for v in split(_symmetric(part.T @ block @ part), basis @ part)]

    scale = np.linalg.norm(a)
    vectors, _ = np.linalg.qr(np.hstack(split(_symmetric(a), np.eye(len(a)))))
    vectors = vectors @ rotate(_symmetric(vectors.T @ a @ vectors))
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order]
    largest = vectors[np.argmax(np.abs(vectors), axis=0), np.arange(len(a))]
    return values[order], vectors * np.where(largest < 0, -1.0, 1.0)


def _symmetric(a: np.ndarray) -> np.ndarray:
    return (a + a.T) / 2


def rotate(a: np.ndarray) -> np.ndarray:
    """Rotations that clear what little a nearly diagonal matrix holds beside its diagonal."""
    a, turned = a.copy(), np.eye(len(a))
    for _ in range(30):
        off = np.abs(a - np.diag(np.diag(a)))
        pairs = np.argwhere(np.triu(off > _EPS * np.sqrt(np.outer(np.abs(np.diag(a)), np.abs(np.diag(a)))) + 1e-300, 1))
        if not len(pairs):
            break
        for i, j in pairs:
            if a[i, j] == 0:
                continue
            angle = np.arctan2(2 * a[i, j], a[i, i] - a[j, j]) / 2
            angle -= np.round(angle / (np.pi / 2)) * np.pi / 2  # the small one of the two
            turn = np.array([[np.cos(angle), -np.sin(angle)], [np.sin(angle), np.cos(angle)]])
            a[:, [i, j]] = a[:, [i, j]] @ turn
            a[[i, j]] = turn.T @ a[[i, j]]
            turned[:, [i, j]] = turned[:, [i, j]] @ turn
    return turned


class Whitening(NamedTuple):
    """The fit for vectors of one length: how many there are, their sums, the scaled components
    (columns) and the part of all variance that each component explains."""

    count: int
    sums: np.ndarray
    scaled: np.ndarray
    explained: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less their mean.  Integers lose no digit to a mean that is large against their spread."""
        if vectors.dtype == np.int64:
            return (vectors - self.sums // self.count) - self.sums % self.count / self.count
        return vectors - self.sums / self.count


def _matrices(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Vectors of one length, in blocks: their rows in the column, and a matrix of them.  Null and
    empty vectors, and those that hold a null or a value that is not finite, are left out."""
    offsets, values = column.offsets.to_numpy(), column.values
    whole = pa.types.is_integer(values.type)
    numbers = values.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64 if whole else np.float64)
    bad = np.concatenate([[0], np.cumsum(values.is_null().to_numpy(zero_copy_only=False) | ~np.isfinite(numbers))])
    lengths = np.diff(offsets)
    good = column.is_valid().to_numpy(zero_copy_only=False) & (bad[offsets[1:]] == bad[offsets[:-1]]) & (lengths > 0)
    for length in np.unique(lengths[good]):
        rows = np.flatnonzero(good & (lengths == length))
        for start in range(0, len(rows), BLOCK):
            part = rows[start:start + BLOCK]
            yield part, numbers[offsets[part][:, None] + np.arange(length)]


def _summed(vectors: DataFrame, vector_col: str, terms: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, np.ndarray]:
    """The sum of ``terms`` over all blocks of vectors, for each length of vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, block in _matrices(batch.column(0)):
                held[block.shape[1]] = held.get(block.shape[1], 0) + terms(block)
        for length, values in held.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), length, dtype=np.int32)), pa.array(np.arange(len(values), dtype=np.int32)),
                                              pa.array(values)], ["length", "place", "value"])

    totals = vectors.select(vector_col).mapInArrow(add, f"length int, place int, value {kind}") \
        .groupBy("length", "place").agg(F.sum("value").alias("value")).toPandas()
    return {int(length): part.sort_values("place")["value"].to_numpy() for length, part in totals.groupby("length")}


def _covariances(vectors: DataFrame, vector_col: str) -> dict[int, tuple[Whitening, np.ndarray]]:
    """For each length of vectors, a fit that can centre them, and their covariance (divisor: their number)."""
    whole = isinstance(vectors.schema[vector_col].dataType.elementType, IntegralType)
    sums = _summed(vectors, vector_col, lambda block: np.append(block.sum(axis=0), len(block)), "long" if whole else "double")
    means = {length: Whitening(int(total[-1]), total[:-1], np.empty(0), np.empty(0)) for length, total in sums.items()}

    def products(block: np.ndarray) -> np.ndarray:
        centred = means[block.shape[1]].centred(block)
        return (centred.T @ centred)[np.triu_indices(block.shape[1])]

    out = {}
    for length, total in _summed(vectors, vector_col, products, "double").items():
        upper = np.zeros((length, length))
        upper[np.triu_indices(length)] = total / means[length].count
        out[length] = means[length], upper + np.triu(upper, 1).T
    return out


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> dict[int, Whitening]:
    """Fit the first ``components`` principal components to all vectors of each length.

    Vectors that are null or hold a null or a value that is not finite take no part.  Directions without
    variance can't be scaled and give no component, so equal vectors, or a single one, have none."""
    fits = {}
    for length, (mean, covariance) in _covariances(vectors, vector_col).items():
        values, directions = eigenvectors(covariance)
        kept = np.flatnonzero(values > length * _EPS * max(values[0], 0))[:components]
        fits[length] = mean._replace(scaled=directions[:, kept] / np.sqrt(values[kept]), explained=values[kept] / covariance.trace())
    return fits


def whiten(vectors: DataFrame, fits: dict[int, Whitening], vector_col: str = "embedding") -> DataFrame:
    """Add ``whitened`` (array<double>) to every row: the vector's place along each component.

    It replaces a column of this name, and is null where the vector took no part in a fit."""
    vectors = vectors.drop("whitened")
    at = vectors.columns.index(vector_col)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whitened = np.full(len(batch), None, dtype=object)
            for rows, block in _matrices(batch.column(at)):
                if fit := fits.get(block.shape[1]):
                    for row, values in zip(rows, fit.centred(block) @ fit.scaled):
                        whitened[row] = values
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(whitened, pa.list_(pa.float64()))], [*batch.schema.names, "whitened"])

    return vectors.mapInArrow(project, StructType([*vectors.schema, StructField("whitened", ArrayType(DoubleType()))]))


def whitening_error(whitened: DataFrame) -> float:
    """How far the covariance of whitened vectors is from the identity, at most, in any entry."""
    return max((float(np.abs(c - np.eye(len(c))).max()) for _, c in _covariances(whitened, "whitened").values()), default=0.0)


def fit_table(spark: SparkSession, fits: dict[int, Whitening]) -> DataFrame:
    """The fits as a small table: length, n, sums and explained."""
    rows = [(length, fit.count, fit.sums.tolist(), fit.explained.tolist()) for length, fit in fits.items()]
    kind = "long" if all(fit.sums.dtype == np.int64 for fit in fits.values()) else "double"
    return spark.createDataFrame(rows, f"length int, n long, sums array<{kind}>, explained array<double>")
