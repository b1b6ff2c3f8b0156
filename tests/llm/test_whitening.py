"""Test the exact eigensolver on known spectra and whitening against a floating-point reference."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gavelworks.llm.exact_spectrum import (
    compute_characteristic_polynomial,
    find_largest_roots,
    compute_leading_eigenpairs,
)
from gavelworks.llm.whitening import Quantizer, fit_whitening
from tests.support import collect_mapping, collect_tuples

SCHEMA = "vec_id long, embedding array<double>"


def brute_force(vectors, n_components):
    """Return the distinct point count, deviations, whitened vectors and explained variance ratios."""
    points = [
        tuple(math.floor(64 * entry) + 1_000_000 for entry in vector)
        for vector in vectors
    ]
    distinct_points = sorted(set(points))
    n = len(distinct_points)
    sums = [sum(column) for column in zip(*distinct_points)]
    deviations = [
        sum((n * x - total) ** 2 for x, total in zip(point, sums)) for point in points
    ]
    covariance = np.cov(np.array(distinct_points).T, bias=True)
    eigvals, eigvecs = (
        part[..., ::-1][..., :n_components] for part in np.linalg.eigh(covariance)
    )
    whitened = (
        (np.array(points) - np.mean(distinct_points, axis=0))
        @ eigvecs
        / np.sqrt(eigvals)
    )
    return n, deviations, whitened, eigvals / np.trace(covariance)


def assert_equal_up_to_signs(actual, expected):
    signs = np.sign((np.array(actual) * expected).sum(axis=0))
    np.testing.assert_allclose(np.array(actual) * signs, expected, atol=1e-8)


def by_traces(matrix):
    """Compute the characteristic polynomial with the Faddeev-LeVerrier algorithm."""
    coefficients, power = [1], np.zeros_like(matrix)
    for k in range(1, len(matrix) + 1):
        power = matrix @ (power + coefficients[-1] * np.identity(len(matrix), object))
        coefficients.append(-np.trace(power) // k)
    return coefficients


@pytest.mark.parametrize(
    "shape, most", [((30, 12), 10**17), ((4, 9), 2), ((3, 1), 5), ((9, 2), 1)]
)
def test_characteristic_polynomial_is_exact(shape, most):
    for seed in range(5):
        rng = np.random.default_rng(seed)
        rows = rng.integers(-most, most, shape) * rng.integers(0, 2, shape)
        scatter = rows.astype(object).T @ rows.astype(object)
        assert compute_characteristic_polynomial(scatter) == by_traces(scatter)


def test_resolves_roots_beyond_double_precision():
    roots = [10**30 + 1, 10**30, 64, 7, 7, 7, 1]
    polynomial = np.array([1], object)
    for root in [*roots, 0, 0]:
        polynomial = np.convolve(polynomial, np.array([1, -root], object))
    actual = find_largest_roots(polynomial.tolist(), 16)
    assert len(actual) == len(roots)
    assert all(
        abs(x - root) <= Fraction(root, 2**127) for x, root in zip(actual, roots)
    )
    assert find_largest_roots(polynomial.tolist(), 4) == actual[:4]


def test_resolves_eigenvectors_for_eigenvalues_equal_in_double_precision():
    scatter = np.array([[10**30 + 9, 12], [12, 10**30 + 16]], object)
    _, eigvecs = compute_leading_eigenpairs(scatter, 2)
    np.testing.assert_allclose(eigvecs, [[0.6, 0.8], [0.8, -0.6]], atol=1e-15)


def test_repeated_eigenvalues_yield_orthonormal_basis():
    scatter = 6 * np.identity(6, object) - 1
    eigvals, eigvecs = compute_leading_eigenpairs(scatter, 16)
    assert eigvals == [6] * 5
    np.testing.assert_allclose(eigvecs @ eigvecs.T, np.identity(5), atol=1e-15)
    np.testing.assert_allclose(eigvecs.sum(axis=1), 0, atol=1e-15)


def test_whitening_matches_brute_force_regardless_of_partitioning(frame):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20)) - 3).tolist()
    vectors += [vectors[0]] * 200
    invalid_vectors = [
        [entry] * 20 for entry in (None, math.nan, math.inf, -math.inf, 1e30)
    ]
    df = frame(SCHEMA, enumerate([*vectors, None, [], [1.0] * 21, *invalid_vectors]))
    df = df.withColumns(dict.fromkeys(("point", "whitened", "length"), lit(0)))
    model = fit_whitening(df.repartition(7))
    n, deviations, whitened, explained = brute_force(vectors, 16)
    actual = collect_mapping(model.apply(df), "vec_id", "deviation", "whitened")
    assert (model.n, [row[0] for row in actual.values()]) == (n, deviations)
    assert_equal_up_to_signs([row[1] for row in actual.values()], whitened)
    np.testing.assert_allclose(model.explained, explained, rtol=1e-10)
    assert 0 < model.identity_error < 1e-12
    assert (fit_whitening(df.coalesce(1)).components == model.components).all()


def test_sums_beyond_64_bits_stay_exact(frame):
    corners = [[x, y] for x in (-(2.0**62), 2.0**62) for y in (0.0, 2.0)]
    df = frame(SCHEMA, enumerate(corners))
    model = fit_whitening(df, grid=Quantizer(steps=1, offset=0))
    assert model.variances == [2.0**124, 1.0]
    actual = collect_tuples(model.apply(df))
    np.testing.assert_allclose(
        [row[1] for row in actual], [[-1, -1], [-1, 1], [1, -1], [1, 1]]
    )
    assert [row[2] for row in actual] == [None] * 4


def test_drops_zero_variance_components(frame):
    collinear_df = frame(
        SCHEMA, [(None, [0.0, 0.0, 5.0]), (1, [3.0, 4.0, 5.0]), (1, [3.0, 4.0, 5.0])]
    )
    model = fit_whitening(collinear_df)
    assert (model.n, model.explained) == (2, [1.0])
    whitened_df = model.apply(collinear_df).selectExpr(
        "vec_id", "round(whitened[0], 12)", "deviation"
    )
    assert collect_tuples(whitened_df) == [
        (None, -1, 320**2),
        (1, 1, 320**2),
        (1, 1, 320**2),
    ]


def test_single_point_and_empty_input_have_no_components(frame):
    single_row_df = frame(SCHEMA, [(1, [0.5, 0.5])])
    empty_df = frame(SCHEMA, [])
    assert collect_tuples(fit_whitening(single_row_df).apply(single_row_df)) == [
        (1, [], 0)
    ]
    assert collect_tuples(fit_whitening(empty_df).apply(empty_df)) == []
