"""Whitening of embeddings: uncorrelated components of equal variance, the strongest first.

Spark adds up the sums and then the centred scatter of all vectors; both have the size of a vector's dimensions,
whatever the number of rows. The scatter's covariance is split by a pivoted Cholesky decomposition, and one-sided
Jacobi rotations make the columns of that triangular factor orthogonal. Their squared lengths are then the
eigenvalues of the covariance, and their directions its eigenvectors. Working on the factor keeps small
eigenvalues as exact as large ones, which the covariance itself would not.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPSILON = np.finfo(float).eps
#: Rounds over all pairs of columns; a dozen are enough for thousands of columns.
MOST_SWEEPS = 60


class Moments(NamedTuple):
    """Number of vectors, sum of each dimension (exact for whole numbers), and covariance with the number as divisor."""

    n: int
    sums: list
    covariance: np.ndarray


class Whitening(NamedTuple):
    """What vectors are centred by, and the components as columns with their variances, largest first."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the whole variance."""
        return self.variances / max(np.trace(self.moments.covariance), EPSILON)


def usable_vectors(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has entries, all of them finite numbers, and the most frequent length (of several, the longest)."""
    finite = F.forall(column, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    rows = rows.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)
    length = rows.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size(column) == (length[0] if length else 0))


def as_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def centred(matrix: np.ndarray, moments: Moments) -> np.ndarray:
    """Distances from the mean, whose whole part is taken off first so that large equal offsets cost no digits."""
    whole = [int(s // moments.n) for s in moments.sums]
    rest = np.array([(s - moments.n * w) / moments.n for s, w in zip(moments.sums, whole)])
    return (matrix - np.array(whole)).astype(float) - rest


def vector_moments(rows: DataFrame, column: str) -> Moments:
    """Moments of ``column`` over all ``rows``, whose vectors have one length."""
    entry = rows.schema[column].dataType.elementType.simpleString()
    vectors = rows.select(column)
    summed = vectors.select(F.posexplode(column).alias("place", "entry")).groupBy("place")
    totals = sorted(summed.agg(F.sum(F.col("entry").cast("long" if entry in ("int", "bigint") else "double")), F.count(F.lit(1))).collect())
    if not totals:
        return Moments(0, [], np.zeros((0, 0)))
    size = len(totals)
    known = Moments(totals[0][2], [row[1] for row in totals], np.zeros((size, size)))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((size, size))
        for batch in batches:
            distance = centred(as_matrix(batch.column(0)), known)
            scatter += distance.T @ distance
        row, other = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(row * size + other), pa.array(scatter[row, other])], ["place", "product"])

    products = vectors.mapInArrow(multiply, "place long, product double").groupBy("place").agg(F.sum("product")).collect()
    for place, product in products:
        known.covariance[place // size, place % size] = known.covariance[place % size, place // size] = product / known.n
    return known


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == matrix``, triangular in the order of its pivots, largest first.

    It has as many columns as the matrix has rank: it ends where only rounding errors are left.
    """
    left, factor = np.diag(matrix).copy(), np.zeros((len(matrix), 0))
    least = len(matrix) * EPSILON * left.max(initial=0)
    done = np.zeros(len(matrix), bool)
    while not done.all():
        pivot = int(np.argmax(np.where(done, -1, left)))
        if left[pivot] <= least:
            break
        column = np.where(done, 0, matrix[:, pivot] - factor @ factor[pivot]) / np.sqrt(left[pivot])
        column[pivot] = np.sqrt(left[pivot])
        factor = np.column_stack([factor, column])
        left -= column**2
        done[pivot] = True
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` with its columns rotated against each other, pair by pair, until all are orthogonal.

    Every step turns half as many disjoint pairs as there are columns at once, like the games of a tournament day.
    """
    columns = np.column_stack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    order, half = np.arange(columns.shape[1]), columns.shape[1] // 2
    for _ in range(MOST_SWEEPS):
        turned = False
        for _ in order[1:]:
            one, other = order[:half], order[half:][::-1]
            a, b = columns[:, one], columns[:, other]
            a_square, b_square, product = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            skewed = np.abs(product) > len(factor) * EPSILON * np.sqrt(a_square * b_square)
            if skewed.any():
                turned = True
                ratio = (b_square - a_square) / np.where(skewed, 2 * product, 1)
                tangent = np.where(skewed, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
                cosine = 1 / np.hypot(1, tangent)
                columns[:, one], columns[:, other] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            order = np.concatenate([order[:1], np.roll(order[1:], 1)])
        if not turned:
            break
    return columns[:, : factor.shape[1]]


def fit_whitening(rows: DataFrame, column: str) -> Whitening:
    """The whitening of ``column`` over all ``rows``; constant or dependent dimensions add no component."""
    moments = vector_moments(rows, column)
    columns = orthogonal_columns(pivoted_cholesky(moments.covariance))
    variances = (columns**2).sum(axis=0)
    order = np.argsort(-variances, kind="stable")
    return Whitening(moments, variances[order], columns[:, order] / np.sqrt(variances[order]))


def whitened_vectors(rows: DataFrame, column: str, fitted: Whitening, most: int | None = None) -> DataFrame:
    """``rows`` with ``whitened``, the first ``most`` components of ``column`` at variance 1.

    ``rows`` come from :func:`usable_vectors`, which leaves out null and empty vectors, those with null or non-finite
    entries and those of another length. Repeated rows count as often as they come and are all returned. Other columns
    are kept; one named ``whitened`` is replaced. Without rows, or if all vectors are equal, there are no components.
    """
    scale = (fitted.components / np.sqrt(fitted.variances))[:, :most]
    kept = [f for f in rows.schema.fields if f.name != "whitened"]
    names = [f.name for f in kept]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = (centred(as_matrix(batch.column(column)), fitted.moments) @ scale).ravel()
            starts = np.arange(batch.num_rows + 1, dtype=np.int32) * scale.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(starts), pa.array(flat))], [*names, "whitened"])

    return rows.select(*names).mapInArrow(project, T.StructType([*kept, T.StructField("whitened", T.ArrayType(T.DoubleType()))]))


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance of ``whitened`` strays from the identity at most, 0 without vectors."""
    covariance = vector_moments(whitened, "whitened").covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def explained_components(whitened: DataFrame, fitted: Whitening) -> DataFrame:
    """One row per vector and component, numbered from 1, with its ``whitened`` value and the share of variance ``explained``."""
    shares = F.array(*(F.lit(float(x)) for x in fitted.explained)).cast("array<double>")
    rows = whitened.select(*(c for c in whitened.columns if c != "whitened"), F.posexplode("whitened").alias("place", "whitened"))
    share: Column = F.get(shares, F.col("place"))
    return rows.withColumns({"component": F.col("place") + 1, "explained": share}).drop("place")
