"""Whitening against the eigenvectors that numpy finds, over made-up vectors."""

import numpy as np
import pytest

from loanbook.llm import whitening


def whitened(rows, column="vector", most=None):
    rows = whitening.usable_vectors(rows, column)
    fitted = whitening.fit_whitening(rows, column)
    return fitted, whitening.whitened_vectors(rows, column, fitted, most)


@pytest.mark.parametrize("offset, kind", [(0, "double"), (1_000_000, "long")])
def test_components_equal_those_of_the_covariance(spark, offset, kind):
    random = np.random.default_rng(3)
    x = np.floor(random.normal(size=(300, 7)) * np.array([90, 60, 40, 20, 9, 3, 2])) + offset
    x[:, 5] = x[:, 0] + x[:, 1] - offset  # a dimension that depends on others
    rows = [(i, v.astype(int if kind == "long" else float).tolist(), "kept") for i, v in enumerate(x)]
    fitted, result = whitened(spark.createDataFrame(rows, f"id long, vector array<{kind}>, place string"), most=4)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(fitted.variances, values[:0:-1], rtol=1e-10)
    assert np.allclose(fitted.explained.sum(), 1)
    expected = (x - x.mean(axis=0)) @ vectors[:, :2:-1] / np.sqrt(values[:2:-1])
    found = sorted(result.collect())
    signs = np.sign(np.array(found[0].whitened) * expected[0])
    assert np.allclose([row.whitened for row in found], expected * signs, atol=1e-8)
    assert all(row.place == "kept" for row in found)
    assert whitening.identity_error(result) < 1e-10


def test_factor_gives_the_matrix_back_and_keeps_tiny_eigenvalues():
    scales = 10.0 ** -np.arange(6)
    mixed = np.linalg.qr(np.random.default_rng(1).normal(size=(6, 6)))[0] * scales
    factor = whitening.pivoted_cholesky(mixed @ mixed.T)
    assert np.allclose(factor @ factor.T, mixed @ mixed.T, atol=1e-15)
    lengths = np.sort(np.sqrt((whitening.orthogonal_columns(mixed) ** 2).sum(axis=0)))[::-1]
    assert np.allclose(lengths, scales, rtol=1e-9)


def test_odd_vectors_are_left_out(spark):
    # Made-up rows: null, empty, null entry, not finite, another length, repeated, and a column with the result's name.
    nan, infinite = float("nan"), float("inf")
    vectors = [None, [], [1.0, None], [nan, 1.0], [infinite, 1.0], [1.0], [1.0, 2.0], [1.0, 2.0], [3.0, 1.0], [0.0, 0.0]]
    _, result = whitened(spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "id long, vector array<double>, whitened string"))
    found = {row.id: row.whitened for row in result.collect()}
    assert sorted(found) == [6, 7, 8, 9] and found[6] == found[7] and len(found[6]) == 2


@pytest.mark.parametrize("vectors", [[], [None], [[2.0, 5.0]] * 3])
def test_without_variance_there_are_no_components(spark, vectors):
    fitted, result = whitened(spark.createDataFrame([(v,) for v in vectors], "vector array<double>"))
    assert len(fitted.variances) == 0 and whitening.identity_error(result) == 0
    assert [row.whitened for row in result.collect()] == [[] for v in vectors if v]
    assert whitening.explained_components(result, fitted).count() == 0
