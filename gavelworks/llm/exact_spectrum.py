"""Compute the leading eigenpairs of an integer scatter matrix without numerical instability.

1. Reduce the matrix to Hessenberg form modulo a prime and compute its characteristic polynomial
   by recurrence (Cohen, "A Course in Computational Algebraic Number Theory", section 2.2.4).
   With enough primes, the Chinese remainder theorem recovers the exact integer coefficients.
2. Isolate each root to `ROOT_BITS` bits of precision by bisection. All roots are real, so
   Descartes' rule of signs gives the exact number of roots above any point.
3. Shift the matrix by each root, making it nearly singular, and find its null space by inverse
   iteration.

Primes and well-separated roots are processed independently through a caller-supplied `map_fn`.
"""

import decimal
import math
import random
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import batched, pairwise

import numpy as np

ROOT_BITS = 128

# Products of two residues stay below 2**52, so 2048 of them can be summed without int64 overflow.
_PRIME_LIMIT = 1 << 26
_TERMS_PER_SUM = 1 << 11
_CELLS_PER_STEP = 1 << 17
_ITERATIONS = 3

Mapper = Callable[[Callable, list], Iterable]


def compute_leading_eigenpairs(
    scatter: np.ndarray, count: int, map_fn: Mapper = map
) -> tuple[list[Fraction], np.ndarray]:
    """Return up to `count` positive eigenvalues, descending, and their unit eigenvectors as rows.

    `scatter` must be a symmetric positive semidefinite matrix of Python integers. Repeated
    eigenvalues get an orthonormal basis of their eigenspace. Each vector's largest-magnitude
    entry is positive.
    """
    roots = find_largest_roots(
        compute_characteristic_polynomial(scatter, map_fn), count
    )
    clusters: list[list[Fraction]] = []
    for root in roots:
        if not clusters or clusters[-1][-1] - root > root / 2 ** (ROOT_BITS // 2):
            clusters.append([])
        clusters[-1].append(root)
    vectors = [
        vector
        for basis in map_fn(partial(_compute_eigenvectors, scatter), clusters)
        for vector in basis
    ]
    return roots, np.array(vectors, np.float64).reshape(len(roots), len(scatter))


def compute_characteristic_polynomial(
    scatter: np.ndarray, map_fn: Mapper = map
) -> list[int]:
    """Return the coefficients of det(tI - scatter), highest degree first.

    Their absolute values sum to at most the product of (1 + eigenvalue), which can be bounded
    using the mean eigenvalue.
    """
    size = len(scatter)
    bound = (2 + int(np.trace(scatter)) // max(size, 1)) ** size
    primes, modulus = [], 1
    for prime in _iter_primes_descending():
        primes.append(prime)
        if (modulus := modulus * prime) > 2 * bound:
            break
    batches = list(batched(primes, max(_CELLS_PER_STEP // max(size, 1) ** 2, 1)))
    residues = np.concatenate(
        list(map_fn(partial(_polynomial_modulo, scatter), batches))
    )
    weights = np.array(
        [modulus // p * pow(modulus // p, -1, p) for p in primes], object
    )
    return [(x + bound) % modulus - bound for x in weights @ residues.astype(object)][
        ::-1
    ]


def find_largest_roots(polynomial: list[int], count: int) -> list[Fraction]:
    """Return up to `count` positive roots of a monic polynomial, descending, with multiplicity.

    All roots must be real and non-negative, so that their sum is an upper bound on each.
    """
    n_positive = _count_roots_above(polynomial, Fraction(0))
    upper_bound = (
        Fraction(1 << (-polynomial[1]).bit_length()) if n_positive else Fraction(0)
    )
    roots = []
    intervals = [(Fraction(0), upper_bound, n_positive)]
    while intervals and len(roots) < count:
        low, high, n_inside = intervals.pop()
        if n_inside == 1:
            roots.append(_refine_root(polynomial, low, high, len(roots)))
        elif n_inside and _has_converged(low, high):
            roots += [high] * n_inside
        elif n_inside:
            mid = (low + high) / 2
            n_upper = _count_roots_above(polynomial, mid) - len(roots)
            intervals += [(low, mid, n_inside - n_upper), (mid, high, n_upper)]
    return roots[:count]


def _iter_primes_descending() -> Iterator[int]:
    divisors = np.arange(3, math.isqrt(_PRIME_LIMIT) + 1, 2)
    return (
        n for n in range(_PRIME_LIMIT - 1, divisors[-1], -2) if (n % divisors).all()
    )


def _polynomial_modulo(scatter: np.ndarray, primes: tuple[int, ...]) -> np.ndarray:
    """Return the characteristic polynomial coefficients modulo each prime, lowest degree first."""
    size, p = len(scatter), np.array(primes)[:, None]
    matrix = _reduce_to_hessenberg(
        np.stack([(scatter % prime).astype(np.int64) for prime in primes]), p
    )
    # Column m holds the characteristic polynomial of the leading m x m submatrix.
    coeffs = np.zeros((len(p), size + 1, size + 1), np.int64)
    coeffs[:, 0, 0] = 1
    subdiagonal_products = np.ones((len(p), size), np.int64)
    for m in range(size):
        subdiagonal_products[:, :m] = (
            subdiagonal_products[:, :m] * matrix[:, m, m - 1, None] % p
        )
        factors = subdiagonal_products[:, : m + 1] * matrix[:, : m + 1, m] % p
        coeffs[:, 1:, m + 1] = coeffs[:, :-1, m]
        coeffs[:, :, m + 1] = (
            coeffs[:, :, m + 1] - _matvec_modulo(coeffs[:, :, : m + 1], factors, p)
        ) % p
    return coeffs[:, :, size]


def _reduce_to_hessenberg(matrix: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Reduce one matrix per prime to upper Hessenberg form using similarity transforms."""
    idx = np.arange(len(p))
    for m in range(1, matrix.shape[1] - 1):
        pivot = m + (matrix[:, m:, m - 1] != 0).argmax(axis=1)
        matrix[idx, m], matrix[idx, pivot] = matrix[idx, pivot], matrix[idx, m]
        matrix[idx, :, m], matrix[idx, :, pivot] = (
            matrix[idx, :, pivot],
            matrix[idx, :, m],
        )
        pivots = zip(matrix[:, m, m - 1].tolist(), p[:, 0].tolist())
        inverses = np.array([pow(value, prime - 2, prime) for value, prime in pivots])
        factors = matrix[:, m + 1 :, m - 1] * inverses[:, None] % p
        submatrix = matrix[:, m + 1 :, m - 1 :]
        submatrix -= factors[:, :, None] * matrix[:, None, m, m - 1 :]
        submatrix %= p[:, None]
        matrix[:, :, m] = (
            matrix[:, :, m] + _matvec_modulo(matrix[:, :, m + 1 :], factors, p)
        ) % p
    return matrix


def _matvec_modulo(
    matrices: np.ndarray, vectors: np.ndarray, p: np.ndarray
) -> np.ndarray:
    slices = (
        slice(i, i + _TERMS_PER_SUM) for i in range(0, vectors.shape[1], _TERMS_PER_SUM)
    )
    return sum(
        np.einsum("pij,pj->pi", matrices[..., s], vectors[:, s]) % p for s in slices
    )


def _scale_roots(polynomial: list[int], point: Fraction) -> list[int]:
    """Scale the polynomial's roots by the denominator of `point`, which must be a power of two."""
    shift = point.denominator.bit_length() - 1
    return [
        coefficient << shift * power for power, coefficient in enumerate(polynomial)
    ]


def _count_roots_above(polynomial: list[int], point: Fraction) -> int:
    """Count roots above `point` from the coefficient sign changes after a Taylor shift."""
    shifted = _scale_roots(polynomial, point)
    numerator = point.numerator
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += numerator * shifted[i - 1]
    return sum(a != b for a, b in pairwise(x > 0 for x in shifted if x))


def _refine_root(
    polynomial: list[int], low: Fraction, high: Fraction, n_higher: int
) -> Fraction:
    """Bisect to the only root in (low, high]. The sign just above it is (-1) ** n_higher."""
    while not _has_converged(low, high):
        mid, value = (low + high) / 2, 0
        numerator = mid.numerator
        for coefficient in _scale_roots(polynomial, mid):
            value = value * numerator + coefficient
        low, high = (mid, high) if value * (-1) ** n_higher < 0 else (low, mid)
    return high


def _has_converged(low: Fraction, high: Fraction) -> bool:
    return (high - low) * 2**ROOT_BITS <= low


def _compute_eigenvectors(
    scatter: np.ndarray, roots: list[Fraction]
) -> list[np.ndarray]:
    """Compute orthonormal eigenvectors for a cluster of equal or nearly equal eigenvalues."""
    trace_ratio = math.ceil(int(np.trace(scatter)) / roots[-1])
    precision = (ROOT_BITS + trace_ratio.bit_length()) // 3 + 12
    basis, rng = [], random.Random(0)
    with decimal.localcontext(prec=precision):
        for root in roots:
            # Perturb the root slightly, since an exact root would make the matrix singular.
            perturbed = root * (1 + Fraction(1, 3 << ROOT_BITS))
            shift = decimal.Decimal(perturbed.numerator) / perturbed.denominator
            solve = _build_lu_solver(
                scatter - np.identity(len(scatter), object) * shift
            )
            vector = np.array([decimal.Decimal(rng.gauss()) for _ in scatter])
            for _ in range(_ITERATIONS):
                vector = solve(vector)
                for basis_vector in basis:
                    vector -= basis_vector * (basis_vector @ vector)
                vector /= (vector @ vector).sqrt()
            basis.append(vector if max(vector, key=abs) > 0 else -vector)
    return [vector.astype(np.float64) for vector in basis]


def _build_lu_solver(matrix: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """LU-factorize a Decimal matrix in place with partial pivoting and return a reusable solver."""
    perm = np.arange(len(matrix))
    for m in range(len(matrix)):
        pivot = m + np.abs(matrix[m:, m]).argmax()
        matrix[[m, pivot]], perm[[m, pivot]] = matrix[[pivot, m]], perm[[pivot, m]]
        matrix[m + 1 :, m] /= matrix[m, m]
        matrix[m + 1 :, m + 1 :] -= np.outer(matrix[m + 1 :, m], matrix[m, m + 1 :])

    def solve(rhs: np.ndarray) -> np.ndarray:
        x = rhs[perm]
        for m in range(len(x)):
            x[m] -= matrix[m, :m] @ x[:m]
        for m in reversed(range(len(x))):
            x[m] = (x[m] - matrix[m, m + 1 :] @ x[m + 1 :]) / matrix[m, m]
        return x

    return solve
