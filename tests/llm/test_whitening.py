"""Whitening tests, checked against LAPACK, exact arithmetic and the output covariance. All vectors are synthetic."""

from fractions import Fraction
from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from abasto.llm import queries
from abasto.llm.corpus import read_table
from abasto.llm.eigen import compute_eigenpairs, pivoted_cholesky
from abasto.llm.whitening import fit_whitening, compute_moments
from tests.support import index_by_key, to_records

CONFLICTING_COLUMNS = (
    "vector",
    "width",
    "count",
    "pos",
    "col",
    "i",
    "j",
    "product",
    "odd.name",
)


def embeddings(spark, vectors):
    ids = pa.array(range(len(vectors)), pa.int64())
    vectors = pa.array(vectors, pa.list_(pa.float64()))
    df = spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": vectors})
    ).repartition(3)
    return df.select(
        "*", *(lit(None).cast("string").alias(name) for name in CONFLICTING_COLUMNS)
    )


def make_correlated_vectors(seed: int, count: int, width: int, rank: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.normal(size=(count, rank)) @ rng.normal(size=(rank, width))


@pytest.mark.parametrize(
    "width, rank", [(1, 1), (2, 2), (7, 7), (7, 3), (64, 64), (65, 20), (5, 0)]
)
def test_eigenpairs_match_lapack(width, rank):
    vectors = make_correlated_vectors(width, 300, width, rank)
    scatter = vectors.T @ vectors
    eigenvalues, components = compute_eigenpairs(scatter)
    np.testing.assert_allclose(
        eigenvalues, np.linalg.eigvalsh(scatter)[::-1][:rank], rtol=1e-8
    )
    np.testing.assert_allclose(components.T @ components, np.eye(rank), atol=1e-13)
    np.testing.assert_allclose(
        scatter @ components, components * eigenvalues, atol=1e-12 * scatter.max()
    )


def test_cholesky_factor_is_triangular_in_pivot_order():
    vectors = make_correlated_vectors(1, 50, 9, 9)
    factor = pivoted_cholesky(vectors.T @ vectors)
    permuted_factor = factor[np.argsort(np.count_nonzero(factor, axis=1))]
    np.testing.assert_allclose(factor @ factor.T, vectors.T @ vectors, atol=1e-10)
    assert (
        not np.triu(permuted_factor, 1).any()
        and (np.diff(permuted_factor.diagonal()) <= 0).all()
    )


def test_small_eigenvalues_retain_relative_accuracy():
    """Check that the product of eigenvalues spanning 48 orders of magnitude matches the exact determinant."""
    scales = np.array([2.0**-40, 2.0**40, 1.0])
    eigenvalues, _ = compute_eigenpairs(
        np.array([[4.0, 1, 1], [1, 3, 1], [1, 1, 2]]) * np.outer(scales, scales)
    )
    assert float(np.prod([Fraction(value) for value in eigenvalues])) == pytest.approx(
        17, rel=1e-13
    )


def test_repeated_eigenvalues_have_orthogonal_components():
    eigenvalues, components = compute_eigenpairs(2 * np.eye(4) + 1)
    np.testing.assert_allclose(eigenvalues, [6, 2, 2, 2])
    np.testing.assert_allclose(components.T @ components, np.eye(4), atol=1e-14)


def test_whitening_is_accurate_with_large_offset_and_duplicate_rows(spark):
    near_origin = np.floor(8 * make_correlated_vectors(2, 400, 12, 12))
    near_origin = np.vstack([near_origin, np.repeat(near_origin[:1], 200, axis=0)])
    df = embeddings(spark, (near_origin + 1e12).tolist())
    model = fit_whitening(df, max_components=5)

    eigenvalues, components = np.linalg.eigh(np.cov(near_origin.T, bias=True))
    expected = (
        (near_origin - near_origin.mean(axis=0)) @ components / np.sqrt(eigenvalues)
    )[:, :-6:-1]
    actual = index_by_key(model.apply(df), "vec_id", "whitened")
    actual = np.array([actual[vec_id] for vec_id in range(600)])
    np.testing.assert_allclose(
        actual * np.sign(actual[0] * expected[0]), expected, atol=1e-11
    )
    np.testing.assert_allclose(
        model.explained, eigenvalues[:-6:-1] / eigenvalues.sum(), rtol=1e-11
    )


def test_invalid_vectors_are_excluded_from_fit_and_whitened_to_null(spark):
    valid = [[-2.0, 0], [2, 0], [0, 1], [0, -1]]
    invalid = [
        None,
        [],
        [1.0],
        [1, 2, 3],
        [None, 1],
        [nan, 1],
        [inf, 1],
        [1, -inf],
        [None, None],
    ]
    df = embeddings(spark, valid + invalid)
    model = fit_whitening(df)
    whitened_df = model.apply(df)
    actual = index_by_key(whitened_df, "vec_id", "whitened")
    assert whitened_df.columns == [*df.columns, "whitened"] and model.count == 4
    assert model.variances == pytest.approx([2, 0.5])
    np.testing.assert_allclose(
        [actual[vec_id] for vec_id in range(4)], np.sign(valid) * 2**0.5
    )
    assert [actual[vec_id] for vec_id in range(4, len(actual))] == [None] * len(invalid)


def test_tie_for_most_common_length_selects_longer_vectors(spark):
    moments = compute_moments(
        embeddings(spark, [[1.0], [2.0], [0.0, 1], [2.0, 1], [nan], [], [], []])
    )
    assert (moments.count, moments.centre.tolist(), moments.scatter.tolist()) == (
        2,
        [1, 1],
        [[2, 0], [0, 0]],
    )


def test_inexact_centre_does_not_affect_moments(spark):
    moments = compute_moments(
        embeddings(spark, [[0.0, 1], [2.0, 5], [7.0]]), centre=np.array([0.5, 0])
    )
    assert (moments.count, moments.residual.tolist(), moments.scatter.tolist()) == (
        2,
        [0.5, 3],
        [[2, 4], [4, 8]],
    )


def test_constant_and_collinear_dimensions_add_no_components(spark):
    independent = make_correlated_vectors(3, 70, 2, 2)
    df = embeddings(
        spark,
        np.column_stack(
            [independent, np.full(70, 0.1), independent.sum(axis=1)]
        ).tolist(),
    )
    model = fit_whitening(df)
    assert model.components.shape == (4, 2)
    assert compute_moments(model.apply(df), "whitened").distance_from_white() < 1e-12


@pytest.mark.parametrize("vectors", [[], [None], [[0.1, 0.7]] * 3])
def test_report_is_empty_with_fewer_than_two_distinct_vectors(spark, vectors):
    assert to_records(queries.whitening_report(embeddings(spark, vectors))) == []


def test_whitened_sample_data_has_identity_covariance(spark, sample):
    df = read_table(spark, sample, "embeddings")
    report = (
        queries.whitening_report(df)
        .toArrow()
        .sort_by([("vec_id", "ascending"), ("component", "ascending")])
    )
    whitened = (
        report["whitened"].to_numpy().reshape(df.count(), queries.WHITENED_COMPONENTS)
    )
    np.testing.assert_allclose(
        np.cov(whitened.T, bias=True), np.eye(queries.WHITENED_COMPONENTS), atol=1e-12
    )
    assert 0 < report["identity_error"][0].as_py() < 1e-12
