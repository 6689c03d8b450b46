"""Whiten embeddings: project them on their principal components, each scaled to variance one.

The covariance is summed up over all vectors. Its largest eigenvalues are cut
into intervals, and each interval is solved by a task of its own by contour
integration: solves with complex shifts of the covariance around the interval
filter a random subspace down to the eigenvectors inside, and a Rayleigh-Ritz
step extracts them. How many there must be is known beforehand from the inertia
of the shifted covariance, so that none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Eigenvalues per interval, points on the upper half of a contour, and rounds of filtering.
PER_INTERVAL, POINTS, ROUNDS = 8, 8, 40
#: Eigenvalues below this share of the largest are rounding errors of zero, and closer ones than that count as equal.
NO_VARIANCE = 1e-10
#: Vectors are handled in blocks of so many entries.
BLOCK_ENTRIES = 1 << 20


@dataclass(frozen=True)
class WhiteningModel:
    """``n`` vectors with the sums ``sums`` (on the grid of ``steps`` per unit), the
    variances of the components in falling order, their directions as columns, and the trace
    of the covariance."""

    n: int
    steps: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    trace: float

    @classmethod
    def empty(cls) -> WhiteningModel:
        """The model of no vectors, which has no components."""
        return cls(0, 1, np.zeros(0, dtype=np.int64), np.zeros(0), np.zeros((0, 0)), 0.0)

    def whiten(self, grid: np.ndarray) -> np.ndarray:
        whole, rest = np.divmod(self.sums, self.n)
        return ((grid - whole) - rest / self.n) @ (self.directions / np.sqrt(self.variances))

    def deviation(self, grid: np.ndarray) -> list[int]:
        """The squared length of ``n * vector - sums``, exact."""
        far = int(np.abs(grid).max(initial=0)) * self.n + int(np.abs(self.sums).max(initial=0))
        exact = np.int64 if far ** 2 * max(1, grid.shape[1]) < 1 << 63 else object
        return ((grid.astype(exact) * self.n - self.sums.astype(exact)) ** 2).sum(axis=1).tolist()


def _on_grid(vectors: pa.Array, steps: int) -> Iterator[np.ndarray]:
    """Blocks of vectors in whole steps."""
    if len(vectors):
        entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
        for rows in np.array_split(entries, -(-entries.size // BLOCK_ENTRIES)):
            yield np.floor(rows * steps).astype(np.int64)


def usable_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is of the usual length and holds only finite numbers.

    The usual length is the most frequent one, of equally frequent ones the
    greatest.
    """
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    whole = vectors.where((F.size(column) > 0) & finite)
    usual = whole.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size(column) == (usual["length"] if usual else 0))


def _total(vectors: DataFrame, column: str, steps: int, of_block: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of the arrays that ``of_block`` makes of each block of vectors.

    Tasks add up their own blocks; their sums are added entry by entry in Spark.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((np.ravel(of_block(grid)).astype(np.float64) for batch in batches for grid in _on_grid(batch[column], steps)), 0.0)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "part"])
    rows = vectors.select(column).mapInArrow(add_up, "place long, part double").groupBy("place").agg(F.sum("part").alias("total"))
    found = rows.toPandas().sort_values("place")
    return found["total"].to_numpy()


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``.

    By Sylvester's law these are the positive pivots of a symmetric elimination
    of the shifted matrix. A pivot of two rows has one positive eigenvalue and
    one negative.
    """
    rest, positive = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        one = int(np.argmax(np.diag(size)))
        two = np.unravel_index(np.argmax(size), size.shape)
        if size[two] == 0:
            break
        rows = [one] if size[one, one] >= 0.64 * size[two] else sorted(two)
        positive += int(len(rows) == 2 or rest[one, one] > 0)
        others = np.delete(np.arange(len(rest)), rows)
        across = rest[np.ix_(others, rows)]
        rest = rest[np.ix_(others, others)] - across @ np.linalg.solve(rest[np.ix_(rows, rows)], across.T)
        rest = (rest + rest.T) / 2
    return positive


def spectrum_intervals(matrix: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals that hold the ``wanted`` largest positive eigenvalues, and how many each holds.

    Eigenvalues that cannot be told apart stay in one interval, which may then
    hold more than asked for.
    """
    top = float(np.abs(matrix).sum(axis=1).max(initial=0)) * 1.01
    finest = top * NO_VARIANCE
    found: list[tuple[float, float, int]] = []
    waiting = [(finest, top, eigenvalues_above(matrix, finest) if top else 0, 0)]
    while waiting:
        low, high, above_low, above_high = waiting.pop()
        if above_low == above_high or above_high >= wanted:
            continue
        if high - low <= finest or (above_low - above_high <= PER_INTERVAL and above_low <= wanted):
            found.append((low, high, above_low - above_high))
            continue
        cut = low + 0.4142 * (high - low)
        above_cut = eigenvalues_above(matrix, cut)
        waiting += [(low, cut, above_low, above_cut), (cut, high, above_cut, above_high)]
    return found


def eigenpairs_inside(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high`` and their eigenvectors as columns.

    The filter also lets eigenvalues just outside the interval through. The
    subspace has room for all of these, however many there are, so that each
    round leaves less than a hundredth of the others.
    """
    centre, radius = (low + high) / 2, (high - low) / 2
    turns = np.exp(1j * np.pi * (np.arange(POINTS) + 0.5) / POINTS)
    near = eigenvalues_above(matrix, low - radius / 2) - eigenvalues_above(matrix, high + radius / 2)
    space = np.random.default_rng(7).normal(size=(len(matrix), min(len(matrix), near + PER_INTERVAL)))
    whole, error, slack = np.eye(len(matrix)), np.inf, 1e-12 * np.abs(matrix).sum(axis=1).max()
    for _ in range(ROUNDS):
        filtered = sum((turn * np.linalg.solve((centre + radius * turn) * whole - matrix, space)).real for turn in turns)
        basis = np.linalg.qr(filtered)[0]
        values, within = np.linalg.eigh(basis.T @ matrix @ basis)
        space = basis @ within
        misfit = np.abs(matrix @ space - space * values).max(axis=0)
        found = np.flatnonzero((misfit <= slack) & (np.abs(values - centre) <= radius + slack))
        # An eigenvalue on the edge may come out on either side of it, so the number decides.
        inside = np.sort(found[np.argsort(np.abs(values[found] - centre))[:count]])
        before, error = error, misfit[inside].max(initial=0) if len(inside) == count else np.inf
        if before / 2 <= error < np.inf:
            return values[inside], space[:, inside]
    raise ArithmeticError(f"the {count} eigenvalues between {low} and {high} were not found")


def principal_components(spark: SparkSession, covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest positive eigenvalues, falling, and their unit eigenvectors as columns."""
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for interval in batch.to_pylist():
                values, vectors = eigenpairs_inside(covariance, **interval)
                yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(list(vectors.T), pa.list_(pa.float64()))], names=["value", "vector"])

    intervals = spectrum_intervals(covariance, wanted)
    if not intervals:
        return np.zeros(0), np.zeros((len(covariance), 0))
    found = (spark.createDataFrame(intervals, "low double, high double, count int").repartition(len(intervals))
             .mapInArrow(solve, "value double, vector array<double>").collect())
    found = sorted(found, key=lambda pair: -pair["value"])[:wanted]
    return np.array([pair["value"] for pair in found]), np.array([pair["vector"] for pair in found]).T


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 32, steps: int = 64) -> WhiteningModel:
    """Learn from all ``vectors``, which ``usable_vectors`` returned.

    Entries are rounded down to a grid of ``steps`` per unit, so sums are exact
    and do not depend on how the rows are partitioned. Directions without any
    variance are no components, so there may be fewer than asked for.
    """
    sums = _total(vectors, column, steps, lambda grid: np.append(grid.sum(axis=0), len(grid)))
    if not len(sums):
        return WhiteningModel.empty()
    n, sums = int(sums[-1]), sums[:-1].astype(np.int64)
    middle = np.round(sums / n).astype(np.int64)

    def products(grid: np.ndarray) -> np.ndarray:
        centred = (grid - middle).astype(np.float64)
        return centred.T @ centred
    off = (sums - middle * n) / n
    covariance = _total(vectors, column, steps, products).reshape(len(sums), -1) / n - np.outer(off, off)
    variances, directions = principal_components(vectors.sparkSession, covariance, components)
    return WhiteningModel(n, steps, sums, variances, directions, float(np.trace(covariance)))


def identity_error(vectors: DataFrame, model: WhiteningModel, column: str = "embedding") -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity, in its worst entry."""
    size = len(model.variances)
    if not size:
        return 0.0

    def products(grid: np.ndarray) -> np.ndarray:
        white = model.whiten(grid)
        return np.vstack([white.T @ white, white.sum(axis=0)])
    total = _total(vectors, column, model.steps, products).reshape(size + 1, size) / model.n
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(size)).max())


def whiten(vectors: DataFrame, model: WhiteningModel, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``key``, ``deviation`` and ``whitened``, one row per row of ``vectors``.

    ``whitened`` holds one number per component. ``deviation`` is the squared
    distance from the mean times ``n`` squared, in grid steps, as an exact
    integer. Repeated and null keys give rows like any others.
    """
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for grid in _on_grid(batch[column], model.steps):
                yield pa.RecordBatch.from_arrays(
                    [batch[key].slice(first, len(grid)), pa.array([str(d) for d in model.deviation(grid)]),
                     pa.array(list(model.whiten(grid)), pa.list_(pa.float64()))], names=["key", "deviation", "whitened"])
                first += len(grid)
    rows = vectors.select(key, column).mapInArrow(project, f"key {vectors.schema[key].dataType.simpleString()}, deviation string, whitened array<double>")
    return rows.select(F.col("key").alias(key), F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened")
