"""Whitening of embeddings: their strongest directions of variation, each scaled to variance one.

The directions are eigenvectors of the covariance of all distinct vectors. They are found by
contour integration (the FEAST method): a circle around an interval of the spectrum picks out the
eigenvectors whose eigenvalues lie in it. Solutions of shifted systems at a few complex points of
that circle, applied to a small block of vectors, are summed into a projection, and the
Rayleigh-Ritz procedure separates the eigenvectors. How many eigenvalues lie above a bound is known
beforehand from the inertia of the shifted matrix, so a missed one is noticed.

Spark adds up the covariance, in whole numbers and thus exactly; only a matrix whose size is
the length of a vector reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.text import only_columns
from scorewright.llm.vectors import matrix, summed, usable_vectors
from scorewright.session import work_dir
from scorewright.sources.tables import read_table

#: Whole components stay below this, so that sums of products of a block are exact in doubles.
LARGEST = 1 << 20
BLOCK = 1 << 10
POINTS = 8
#: An eigenvalue with less than this share of the greatest is taken for a rounding error.
FAINT = 1e-12


def count_above(symmetric: np.ndarray, bound: float) -> int:
    """How many eigenvalues exceed ``bound``: as many as the shifted matrix has leading minors that
    keep the sign of the one before."""
    shifted = symmetric - bound * np.eye(len(symmetric))
    signs = [1.0, *(np.linalg.slogdet(shifted[:k, :k])[0] for k in range(1, len(shifted) + 1))]
    return sum(a == b for a, b in zip(signs, signs[1:], strict=False))


def _intervals(symmetric: np.ndarray, wanted: int) -> Iterator[tuple[float, float, int]]:
    """Intervals with the ``wanted`` largest eigenvalues, and how many each has. The last one has more
    only if they are too close to be told apart. Eigenvalues next to zero are in none."""
    largest = high = float(np.abs(symmetric).sum(axis=1).max()) * 1.01
    found = 0
    while found < wanted and high > FAINT * largest:
        # Within a factor of four the circle separates even the smallest eigenvalues from the next.
        low, top = high / 4, high
        above = count_above(symmetric, low)
        while above > wanted and top - low > 1e-10 * high:
            middle = (low + top) / 2
            count = count_above(symmetric, middle)
            if count >= wanted:
                low, above = middle, count
            else:
                top = middle
        if above > found:
            yield low, high, above - found
        found, high = above, low


def _inside(symmetric: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, falling, and their eigenvectors."""
    n = len(symmetric)
    centre, radius = (low + high) / 2, (high - low) / 2
    places, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(1j * np.pi / 2 * (places + 1))
    shifted = [(centre + radius * turn) * np.eye(n) - symmetric for turn in turns]
    block = np.random.default_rng(0).standard_normal((n, min(n, 2 * count + 4)))
    accuracy = 1e-15 * n * np.linalg.norm(symmetric)
    for _ in range(100):
        projected = sum(weight / 2 * (radius * turn * np.linalg.solve(system, block)).real for weight, turn, system in zip(weights, turns, shifted, strict=True))
        basis, _ = np.linalg.qr(projected)
        values, mix = np.linalg.eigh(basis.T @ symmetric @ basis)
        block = basis @ mix
        found = np.flatnonzero((values > low) & (values <= high))[::-1]
        off = np.linalg.norm(symmetric @ block[:, found] - block[:, found] * values[found], axis=0)
        if len(found) == count and (off <= accuracy).all():
            return values[found], block[:, found]
    raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, but their vectors did not settle")


def largest_eigenpairs(symmetric: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a matrix that has no negative ones, falling, and their
    unit eigenvectors as columns. Eigenvalues next to zero are left out."""
    pairs = [_inside(symmetric, *interval) for interval in _intervals(symmetric, min(wanted, len(symmetric)))]
    if not pairs:
        return np.empty(0), np.empty((len(symmetric), 0))
    # Vectors of different intervals are orthogonal but for rounding, which this takes away.
    vectors, _ = np.linalg.qr(np.hstack([vectors for _, vectors in pairs]))
    return np.concatenate([values for values, _ in pairs])[:wanted], vectors[:, :wanted]


@dataclass(frozen=True)
class Whitening:
    n: int
    sums: list[int]
    directions: np.ndarray  # one column for each component
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, whole: np.ndarray) -> np.ndarray:
        return (whole - np.array([total / self.n for total in self.sums])) @ self.directions / np.sqrt(self.variances)


def whole_vectors(vectors: DataFrame, scale: int = 256) -> tuple[DataFrame, int]:
    """Rows (vec_id, embedding) as (vec_id, whole), written once, and how long the vectors are.

    A component c becomes floor(scale * c). Left out are vectors that are null, empty or of another
    length than that of the smallest vec_id, and those with a component that is null, not finite or
    at ``LARGEST / scale`` or beyond.
    """
    rows, length = usable_vectors(only_columns(vectors, "vec_id", "embedding"))
    limit = LARGEST / scale
    rows = rows.filter(F.forall("embedding", lambda x: (x > -limit) & (x < limit)))
    path = work_dir(vectors.sparkSession, "whole-vectors")
    rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("whole")).write.parquet(path)
    return vectors.sparkSession.read.parquet(path), length


def fit(distinct: DataFrame, length: int, components: int = 4) -> Whitening | None:
    """The whitening of the vectors in column ``whole``; None without any. Directions in which the
    vectors don't vary have no component."""
    *sums, n = summed(distinct, lambda batch: np.append(matrix(batch.column("whole"), length).astype(np.int64).sum(axis=0), batch.num_rows), length + 1)
    if not n:
        return None
    middle = np.array([round(total / n) for total in sums], np.float64)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        near = matrix(batch.column("whole"), length) - middle
        return sum((near[at : at + BLOCK].T @ near[at : at + BLOCK]).astype(np.int64).astype(object) for at in range(0, len(near), BLOCK)).ravel()

    # Around whole numbers next to the mean the products are exact; what is left to the mean is taken off.
    left = np.array([total - n * int(at) for total, at in zip(sums, middle, strict=True)], object)
    around = np.array(summed(distinct, products, length * length), object).reshape(length, length)
    covariance = ((n * around - np.outer(left, left)) / (n * n)).astype(np.float64)
    variances, directions = largest_eigenpairs(covariance, components)
    return Whitening(n, sums, directions, variances, variances / (np.trace(covariance) or 1))


def identity_error(distinct: DataFrame, length: int, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, in its worst entry."""
    size = len(model.variances)

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        white = model.apply(matrix(batch.column("whole"), length))
        return np.append(white.sum(axis=0), white.T @ white)

    found = np.array(summed(distinct, moments, size + size * size, "double")) / model.n
    return float(np.abs(found[size:].reshape(size, size) - np.outer(found[:size], found[:size]) - np.eye(size)).max(initial=0))


def whitened(vectors: DataFrame, components: int = 4) -> DataFrame:
    """One row for each usable vector and component: vec_id, component (from 1, by falling variance),
    n, deviation, whitened, explained and identity_error.

    Repeated vectors count once in the covariance. ``deviation`` is the sum of (n*x - S)^2 over the
    dimensions, S being the sums over the n vectors; it is null where 64 bits can't hold it. Without
    vectors, or if all are equal, there are no rows.
    """
    rows, length = whole_vectors(vectors)
    path = work_dir(vectors.sparkSession, "distinct-vectors")
    rows.select("whole").distinct().write.parquet(path)
    distinct = vectors.sparkSession.read.schema("whole array<long>").parquet(path)
    model = fit(distinct, length) if length else None
    kind = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    size, off = len(model.variances), identity_error(distinct, length, model)
    squares = sum(total * total for total in model.sums)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = matrix(batch.column("whole"), length)
            own = np.square(whole).sum(axis=1).astype(np.int64).astype(object)
            shared = whole.astype(np.int64).astype(object) @ np.array(model.sums, object)
            deviation = model.n**2 * own - 2 * model.n * shared + squares
            fits = [int(number) if number < 1 << 63 else None for number in deviation]
            which = pa.array(np.repeat(np.arange(len(whole)), size))
            columns = [batch.column("vec_id").take(which), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(whole))), pa.array(np.full(len(which), model.n))]
            columns += [pa.array(fits, pa.int64()).take(which), pa.array(model.apply(whole).ravel()), pa.array(np.tile(model.explained, len(whole))), pa.array(np.full(len(which), off))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(apply, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four strongest components of all embeddings."""
    return whitened(read_table(spark, folder, "embeddings"))
