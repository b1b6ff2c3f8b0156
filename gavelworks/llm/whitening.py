"""PCA whitening: project embeddings onto their principal components, scaled to unit variance.

Values are quantized to integers, so the sums used for the covariance are exact and independent of
partitioning and task completion order. The components are computed by `exact_spectrum`.
Only those sums are collected to the driver, and their number depends only on the dimensionality.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, forall, struct, transform

from gavelworks.llm.exact_spectrum import compute_leading_eigenpairs
from gavelworks.llm.staging import save

# Products of two limbs, summed over a block, fit exactly in a double's 53 bits of precision.
_LIMB_BITS = 20
_BLOCK_ROWS = 1 << 13
# Big integers are split into digits that Spark can sum over two billion tasks without overflow.
_DIGIT_BITS = 32


@dataclass(frozen=True)
class Quantizer:
    """Quantizes a value c to the integer floor(steps * c) + offset."""

    steps: int = 64
    offset: int = 1_000_000

    def quantize(self, embeddings: DataFrame) -> DataFrame:
        """Return `vec_id` and `point` for rows whose values all quantize to 64-bit integers."""
        scaled = transform("embedding", lambda x: x.cast("double") * self.steps)
        point = transform(scaled, lambda x: floor(x) + self.offset)
        max_abs = float(2**63 - 2**11 - abs(self.offset))
        is_valid = forall(
            "embedding", lambda x: F.abs(x.cast("double") * self.steps) <= max_abs
        )
        return embeddings.filter(is_valid).select("vec_id", point.alias("point"))


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """A whitening transform fitted on `n` distinct points with per-dimension totals `sums`.

    `components` are unit eigenvectors of the population covariance (divisor `n`), sorted by
    descending `variances`. `explained` holds the explained variance ratios. `identity_error` is the
    maximum absolute difference between the whitened points' measured covariance and the identity.
    """

    grid: Quantizer
    n: int
    sums: list[int]
    components: np.ndarray
    variances: list[float]
    explained: list[float]
    identity_error: float = 0.0

    def apply(self, embeddings: DataFrame) -> DataFrame:
        """Return the `vec_id`, `whitened` vector and `deviation` of each valid row.

        The deviation is the exact squared distance from the mean times `n` squared, or null on
        64-bit overflow. Duplicate rows and rows with a null id are preserved.
        """
        points = self.grid.quantize(
            embeddings.filter(F.size("embedding") == len(self.sums))
        )
        schema = (
            points.select("vec_id").schema.toDDL()
            + ", whitened array<double>, deviation long"
        )
        return points.mapInArrow(self._whiten, schema)

    def _whiten(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, points in _iter_blocks(batches, len(self.sums)):
            centred = self._centred(points)
            whitened = pa.array(self._project(centred).ravel())
            offsets = np.arange(len(points) + 1, dtype=np.int32) * len(self.variances)
            # Wrapping arithmetic is exact as long as the float estimate shows that the result fits.
            wrapped_sums = np.array([total % 2**64 for total in self.sums], np.uint64)
            deviations = np.square(points * self.n - wrapped_sums.view(np.int64)).sum(
                axis=1
            )
            estimates = np.square(centred * self.n).sum(axis=1)
            overflow_mask = (deviations < 0) | (estimates > 1.5 * 2**63)
            yield pa.record_batch(
                {
                    "vec_id": block["vec_id"],
                    "whitened": pa.ListArray.from_arrays(offsets, whitened),
                    "deviation": pa.array(deviations, mask=overflow_mask),
                }
            )

    def _whitened_moments(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((len(self.variances) + 1,) * 2)
        for _, points in _iter_blocks(batches, len(self.sums)):
            augmented = np.column_stack(
                [np.ones(len(points)), self._project(self._centred(points))]
            )
            moments += augmented.T @ augmented
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "total": moments.ravel()}
        )

    def _centred(self, points: np.ndarray) -> np.ndarray:
        """Subtract the mean, integer part first, so that large offsets lose no precision."""
        mean_floor = np.array([total // self.n for total in self.sums], np.int64)
        distances = (
            np.maximum(points, mean_floor) - np.minimum(points, mean_floor)
        ).view(np.uint64)
        mean_fraction = np.array([total % self.n / self.n for total in self.sums])
        return np.where(points < mean_floor, -1.0, 1.0) * distances - mean_fraction

    def _project(self, centred: np.ndarray) -> np.ndarray:
        return np.einsum("rd,cd->rc", centred, self.components) / np.sqrt(
            self.variances
        )


def fit_whitening(
    embeddings: DataFrame, n_components: int = 16, grid: Quantizer = Quantizer()
) -> WhiteningModel:
    """Fit a whitening model on the quantized, deduplicated vectors in `embedding`.

    A row is skipped if its vector is null, contains a null, non-finite or out-of-range (64-bit)
    value, or does not have the most common length (the longer one on a tie). Zero-variance
    directions cannot be whitened, so there may be fewer than `n_components` components, and none
    for empty input or a single point. Equal variances get an arbitrary orthonormal basis.
    """
    spark = embeddings.sparkSession
    distinct_points = save(
        grid.quantize(embeddings).select("point").distinct(), "points"
    )
    length_counts = distinct_points.groupBy(F.size("point").alias("length")).count()
    size = (
        length_counts.select(F.max(struct("count", "length"))["length"]).first()[0] or 0
    )
    points = distinct_points.filter(F.size("point") == size)

    moments = _compute_exact_moments(points, size)
    n, sums = moments[0, 0], moments[0, 1:]
    scatter = n * moments[1:, 1:] - np.outer(sums, sums)
    eigenvalues, components = compute_leading_eigenpairs(
        scatter, n_components, partial(_map_on_executors, spark)
    )
    variances = [float(eigenvalue / n**2) for eigenvalue in eigenvalues]
    explained_ratios = [
        float(eigenvalue / np.trace(scatter)) for eigenvalue in eigenvalues
    ]
    model = WhiteningModel(
        grid, n, sums.tolist(), components, variances, explained_ratios
    )
    return (
        replace(model, identity_error=_identity_error(model, points))
        if eigenvalues
        else model
    )


def _compute_exact_moments(points: DataFrame, size: int) -> np.ndarray:
    """Sum the outer products of all points, with a 1 prepended to each point."""
    digits = points.mapInArrow(
        partial(_compute_moment_digits, size), "cell long, place long, digit long"
    )
    totals = digits.groupBy("cell", "place").agg(F.sum("digit")).toArrow()
    upper_triangle = np.zeros((size + 1) ** 2, object)
    for cell, shift, total in zip(*totals.to_pydict().values()):
        upper_triangle[cell] += total << shift
    upper_triangle = upper_triangle.reshape(size + 1, size + 1)
    return upper_triangle + np.triu(upper_triangle, 1).T


def _compute_moment_digits(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((size + 1, size + 1), object)
    for _, points in _iter_blocks(batches, size):
        moments += _sum_outer_products(
            np.column_stack([np.ones(len(points), np.int64), points])
        )
    cells = np.flatnonzero(np.triu(moments))
    remaining, shift = moments.ravel()[cells], 0
    while remaining.any():
        digits = (remaining + 2 ** (_DIGIT_BITS - 1)) % 2**_DIGIT_BITS - 2 ** (
            _DIGIT_BITS - 1
        )
        shifts = np.full(len(cells), shift)
        yield pa.record_batch(
            {"cell": cells, "place": shifts, "digit": digits.astype(np.int64)}
        )
        remaining = (remaining - digits) >> _DIGIT_BITS
        shift = shift + _DIGIT_BITS


def _sum_outer_products(points: np.ndarray) -> np.ndarray:
    """Compute `points.T @ points` exactly, as Python integers.

    Offsets from the column minimums are split into limbs to allow fast floating-point products.
    """
    col_min = points.min(axis=0)
    offsets = (points - col_min).view(np.uint64)
    shifts = range(0, max(int(offsets.max()).bit_length(), 1), _LIMB_BITS)
    limbs = {
        shift: (offsets >> shift & 2**_LIMB_BITS - 1).astype(np.float64)
        for shift in shifts
    }
    sums = sum(_to_python_ints(limbs[shift].sum(axis=0)) << shift for shift in shifts)
    gram = sum(
        _to_python_ints(limbs[a].T @ limbs[b]) << a + b
        for a, b in product(shifts, shifts)
    )
    col_min = col_min.astype(object)
    return (
        gram + np.outer(sums, col_min) + np.outer(col_min, sums + len(points) * col_min)
    )


def _to_python_ints(values: np.ndarray) -> np.ndarray:
    return values.astype(np.int64).astype(object)


def _identity_error(model: WhiteningModel, points: DataFrame) -> float:
    partial_sums = points.mapInArrow(model._whitened_moments, "cell long, total double")
    cells = sorted(partial_sums.groupBy("cell").agg(F.sum("total")).collect())
    means = (
        np.reshape([total for _, total in cells], (math.isqrt(len(cells)), -1))
        / model.n
    )
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.identity(len(covariance))).max())


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            block = batch.slice(start, _BLOCK_ROWS)
            yield block, block["point"].flatten().to_numpy().reshape(len(block), size)


def _map_on_executors(spark: SparkSession, function: Callable, arguments: list) -> list:
    """Apply `function` to each argument on the executors and return the results in order."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                pickle.dumps(function(arguments[i])) for i in batch["id"].to_pylist()
            ]
            yield batch.append_column("result", pa.array(results, pa.binary()))

    n_tasks = max(min(len(arguments), spark.sparkContext.defaultParallelism), 1)
    indices = spark.range(len(arguments), numPartitions=n_tasks)
    results = sorted(
        indices.mapInArrow(map_partition, "id long, result binary").collect()
    )
    return [pickle.loads(result) for _, result in results]
