"""Whitens embeddings along the leading principal components of the whole table.

The covariance matrix is never formed. A product with it is one Spark pass over
the centred vectors, for a whole block of directions at once. The components
come from the Jacobi-Davidson method: Ritz pairs of a small search space, a
correction for each pair from a few MINRES steps on the equation projected off
the pairs found so far, and pairs locked once their residual is down to
rounding. Only directions pass through the Spark driver, never vectors.

Vectors are scaled to whole numbers first, so that their sums and distances from
the mean are exact. Null vectors, those with null or non-finite entries and those
of another length than most take no part. Repeated rows count as often as they
stand there, and rows without an id are whitened too. Directions without any
variance have no component, so equal vectors and an empty table give no rows.
A deviation past 64 bits is null.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendaflow.sources.snapshots import written

COMPONENTS = 8
SCALE, OFFSET = 1024, 100_000
INNER_STEPS = 6
MOST_TURNS = 60
MOST_BASES = 6  # search directions for each component before a restart
CONVERGED = 1e-14  # residual against the largest eigenvalue, for each root of a dimension
BLOCK_NUMBERS = 1 << 20


def scaled(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the whole numbers ``x`` of every vector that takes part."""
    v = F.col("vector")
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    kept = vectors.filter(v.isNotNull() & finite & (F.size(v) > 0))
    lengths = kept.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").first()
    x = F.transform(v, lambda c: F.floor(c.cast("double") * SCALE) + F.lit(OFFSET))
    return kept.filter(F.size(v) == (lengths.n if lengths else 0)).select("vec_id", x.alias("x"))


def _blocks(batches):
    """Ids and matrices of a bounded number of entries."""
    for batch in batches:
        if batch.num_rows:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            step = max(1, BLOCK_NUMBERS // x.shape[1])
            for at in range(0, len(x), step):
                yield batch.column("vec_id").slice(at, step), x[at:at + step]


def summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...],
           kind: str = "double") -> np.ndarray:
    """The sum of ``part(x)`` over all blocks of ``rows``: each task adds up its own, Spark adds up the tasks."""
    def totals(batches):
        total = sum(part(x) for _, x in _blocks(batches))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "value"])

    sums = rows.mapInArrow(totals, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(int(np.prod(shape)), np.int64 if kind == "long" else np.float64)
    result[sums["at"].to_numpy()] = sums["value"].to_numpy()
    return result.reshape(shape)


def minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column, with one product a step for all."""
    solution, before, directions = np.zeros_like(right), np.zeros_like(right), [np.zeros_like(right)] * 2
    beta = np.linalg.norm(right, axis=0)
    size, v = beta.copy(), right / np.where(beta, beta, 1)
    (c0, s0), (c1, s1) = [(np.ones_like(beta), np.zeros_like(beta))] * 2
    beta = np.zeros_like(beta)
    for _ in range(steps):
        w = product(v) - beta * before
        alpha = (v * w).sum(0)
        w -= alpha * v
        following = np.linalg.norm(w, axis=0)
        # The two rotations before this one, then its own, make the tridiagonal matrix triangular.
        third, part = s0 * beta, c0 * beta
        second, first = c1 * part + s1 * alpha, c1 * alpha - s1 * part
        length = np.hypot(first, following)
        length = np.where(length, length, 1)
        (c0, s0), (c1, s1) = (c1, s1), (first / length, following / length)
        direction = (v - second * directions[1] - third * directions[0]) / length
        directions = [directions[1], direction]
        solution += c1 * size * direction
        size = -s1 * size
        before, v, beta = v, w / np.where(following, following, 1), following
    return solution


def _new_directions(found: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``found`` adds to ``basis``."""
    found = found / np.maximum(np.linalg.norm(found, axis=0), np.finfo(float).tiny)
    for _ in range(2):  # the second time removes what rounding left
        found = found - basis @ (basis.T @ found)
    left, sizes, _ = np.linalg.svd(found, full_matrices=False)
    left = left[:, sizes > 1e-10]
    return np.linalg.qr(left - basis @ (basis.T @ left))[0]


def leading_components(product: Callable[[np.ndarray], np.ndarray], dims: int,
                       count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix and their unit eigenvectors, as columns.

    ``product`` multiplies the matrix with a block of columns.
    """
    count = min(count, dims)
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.standard_normal((dims, min(dims, 2 * count))))[0]
    images = product(basis)
    for _ in range(MOST_TURNS):
        small = basis.T @ images
        values, turns = np.linalg.eigh((small + small.T) / 2)
        order = values.argsort()[::-1]
        values, turns = values[order], turns[:, order]
        ritz, moved = basis @ turns, images @ turns
        wanted, theta = ritz[:, :count], values[:count]
        residuals = moved[:, :count] - wanted * theta
        open_pairs = np.linalg.norm(residuals, axis=0) > CONVERGED * dims ** 0.5 * abs(values[0])
        if not open_pairs.any():
            return theta, wanted
        if basis.shape[1] + open_pairs.sum() > max(MOST_BASES * count, 2 * count) or basis.shape[1] == dims:
            basis = np.linalg.qr(ritz[:, :2 * count])[0]
            images = product(basis)

        def off(block):
            return block - wanted @ (wanted.T @ block)

        def corrected(block):
            inside = off(block)
            return off(product(inside) - inside * theta[open_pairs])

        found = minres(corrected, -off(residuals[:, open_pairs]), INNER_STEPS)
        added = _new_directions(found, basis)
        basis, images = np.hstack([basis, added]), np.hstack([images, product(added)])
    raise ArithmeticError(f"components did not converge in {MOST_TURNS} turns")


@dataclass
class Whitening:
    """What whitening needs of all vectors: their number, sums, leading components and total variance."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    variance: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.components / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact squared distances from the mean, times the squared number of vectors."""
        far = self.n * x - self.sums
        if float(np.abs(far).max()) ** 2 * x.shape[1] < 2 ** 62:
            return (far ** 2).sum(1).tolist()
        exact = [sum(d * d for d in row) for row in far.tolist()]
        return [d if d < 2 ** 63 else None for d in exact]


def fitted(rows: DataFrame, count: int = COMPONENTS) -> Whitening | None:
    """The whitening of all ``rows`` (x), or None where nothing varies."""
    first = rows.first()
    if first is None:
        return None
    dims, n = len(first.x), rows.count()
    sums = summed(rows, lambda x: x.sum(0), (dims,), "long")
    mean = sums / n
    variance = summed(rows, lambda x: ((x - mean) ** 2).sum(0), (dims,)).sum() / n
    if not variance:
        return None

    def product(block: np.ndarray) -> np.ndarray:
        def part(x):
            centred = x - mean
            return centred.T @ (centred @ block)

        return summed(rows, part, block.shape) / n

    values, components = leading_components(product, dims, count)
    real = values > 1e-12 * values[0]
    return Whitening(n, sums, values[real], components[:, real], float(variance))


def identity_error(rows: DataFrame, whitening: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    k = len(whitening.values)

    def part(x):
        white = whitening.apply(x)
        return np.vstack([white.T @ white, white.sum(0)])

    sums = summed(rows, part, (k + 1, k)) / whitening.n
    return float(np.abs(sums[:k] - np.outer(sums[k], sums[k]) - np.eye(k)).max())


WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def whitened(vectors: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """One row for each vector of ``vectors`` (vec_id, vector) and component, strongest component first."""
    rows = written(scaled(vectors))
    whitening = fitted(rows, count)
    if whitening is None:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    k, error = len(whitening.values), identity_error(rows, whitening)
    explained = whitening.values / whitening.variance

    def project(batches):
        for ids, x in _blocks(batches):
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), whitening.n)),
                pa.array(whitening.deviations(x), pa.int64()).take(pa.array(each)),
                pa.array(whitening.apply(x).ravel()), pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(each), error))], names=[part.split()[0] for part in WHITENED.split(", ")])

    return rows.mapInArrow(project, WHITENED)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector of a folder's ``embeddings`` table along its leading components."""
    return whitened(spark.read.parquet(f"{source_dir}/embeddings.parquet").select(
        "vec_id", F.col("embedding").alias("vector")))
