"""Whitening vectors: uncorrelated coordinates of variance one along their main directions.

Entries are first made whole numbers on a grid, so that the number of vectors,
their sums and each vector's distance from the mean are exact.  The directions come from a
Cholesky factor of the covariance with pivoting, whose columns are turned until
they are orthogonal (one-sided Jacobi rotations).  Their lengths then give the variances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import table_path

GRID = 1024  # steps of the grid per unit
OFFSET = 100_000  # added to every entry on the grid
LARGEST = float(1 << 30)  # entries from here on count as not finite
COMPONENTS = 8

REPORT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


@dataclass
class Whitening:
    n: int
    sums: np.ndarray  # per dimension, exact
    directions: np.ndarray  # dimension x component, each of length one
    variances: np.ndarray  # falling
    explained: np.ndarray  # share of each component in all variance

    def spread(self, entries: np.ndarray) -> np.ndarray:
        """n times the entries less the mean, exact."""
        return times_less(self.n, entries, self.sums)

    def whitened(self, entries: np.ndarray) -> np.ndarray:
        return (self.spread(entries) / self.n).astype(np.float64) @ self.directions / np.sqrt(self.variances)

    def deviation(self, entries: np.ndarray) -> list[int | None]:
        """Sum of squares of ``spread``, exact; None where no 64-bit number holds it."""
        spread = self.spread(entries)
        if spread.dtype != object and np.square(spread.astype(np.float64)).sum(axis=1).max(initial=0) < 2.0 ** 62:
            return np.square(spread).sum(axis=1).tolist()
        exact = (sum(v * v for v in row) for row in spread.tolist())
        return [total if total < 1 << 63 else None for total in exact]


def times_less(n: int, entries: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """``n * entries - sums``, exact also where 64 bits are too few."""
    if n * int(np.abs(entries).max(initial=0)) >= 1 << 61:
        return n * entries.astype(object) - sums.astype(object)
    return n * entries - sums


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T`` equal to a positive semi-definite ``matrix``.

    Each step takes the row with the largest rest on the diagonal.  The
    factor has a column for each step until nothing but rounding is left.
    """
    rest = matrix.astype(np.float64).copy()
    enough = len(rest) * np.finfo(float).eps * rest.diagonal().max(initial=0)
    columns: list[np.ndarray] = []
    used = np.zeros(len(rest), bool)
    while not used.all():
        pivot = int(np.where(used, -np.inf, rest.diagonal()).argmax())
        if rest[pivot, pivot] <= enough:
            break
        column = np.where(used, 0.0, rest[:, pivot] / np.sqrt(rest[pivot, pivot]))
        rest -= np.outer(column, column)
        columns.append(column)
        used[pivot] = True
    return np.stack(columns, axis=1) if columns else np.zeros((len(rest), 0))


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Turns pairs of columns until all are orthogonal; ``factor @ factor.T`` stays the same."""
    columns = factor.T.copy()
    for _ in range(sweeps):
        turned = False
        for i in range(len(columns) - 1):
            for j in range(i + 1, len(columns)):
                a, b = columns[i], columns[j]
                aa, bb, ab = a @ a, b @ b, a @ b
                if abs(ab) <= 1e-15 * np.sqrt(aa * bb):
                    continue
                turned = True
                zeta = (bb - aa) / (2 * ab)
                tangent = (1.0 if zeta >= 0 else -1.0) / (abs(zeta) + np.hypot(1, zeta))
                cosine = 1 / np.hypot(1, tangent)
                columns[i], columns[j] = cosine * (a - tangent * b), cosine * (b + tangent * a)
        if not turned:
            break
    return columns.T


def on_grid(vectors: DataFrame, dimensions: int | None = None) -> DataFrame:
    """``vec_id`` and ``entries``, whole numbers, of all usable vectors."""
    entries = F.transform(F.col("embedding").cast("array<double>"),
                          lambda c: F.when(F.abs(c) < LARGEST, F.floor(c * GRID) + OFFSET))
    size = F.size("entries") > 0 if dimensions is None else F.size("entries") == dimensions
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), entries.alias("entries"))
            .where(F.col("entries").isNotNull() & size & F.forall("entries", F.isnotnull)))


def _matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column("entries").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _summed(rows: DataFrame, dimensions: int, measure, width: int) -> np.ndarray:
    """Sums ``measure`` (of a matrix of entries, ``width`` numbers) over all rows: per task first, then by a shuffle."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width)
        for batch in batches:
            total += measure(_matrix(batch, dimensions)).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width, dtype=np.int32)), pa.array(total)], ["cell", "value"])

    cells = (rows.select("entries").mapInArrow(partial, "cell int, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).collect())
    result = np.zeros(width)
    for cell in cells:
        result[cell.cell] = cell.value
    return result


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learns from all usable vectors; None if there are none.

    The driver receives one number for each pair of dimensions.
    """
    sizes = on_grid(vectors).groupBy(F.size("entries").alias("size")).count()
    most = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    if most is None:
        return None
    d = most["size"]
    rows = on_grid(vectors, d)
    totals = (rows.select(F.posexplode("entries").alias("dimension", "entry")).groupBy("dimension")
              .agg(F.sum("entry").alias("total"), F.count("entry").alias("n")).collect())
    n, sums = totals[0].n, np.zeros(d, np.int64)
    for row in totals:
        sums[row.dimension] = row.total

    def scatter(entries: np.ndarray) -> np.ndarray:
        centred = (times_less(n, entries, sums) / n).astype(np.float64)
        return centred.T @ centred

    covariance = _summed(rows, d, scatter, d * d).reshape(d, d) / n
    columns = orthogonal_columns(pivoted_cholesky((covariance + covariance.T) / 2))
    variances = np.square(columns).sum(axis=0)
    order = np.argsort(-variances, kind="stable")
    order = order[variances[order] > d * np.finfo(float).eps * variances.max(initial=0)][:components]
    return Whitening(n, sums, columns[:, order] / np.sqrt(variances[order]), variances[order],
                     variances[order] / max(np.trace(covariance), 1e-300))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    k = len(model.variances)

    def moments(entries: np.ndarray) -> np.ndarray:
        whitened = model.whitened(entries)
        return np.concatenate([whitened.sum(axis=0), (whitened.T @ whitened).ravel()])

    found = _summed(on_grid(vectors, len(model.sums)), len(model.sums), moments, k + k * k) / model.n
    mean, square = found[:k], found[k:].reshape(k, k)
    return float(np.abs(square - np.outer(mean, mean) - np.eye(k)).max(initial=0))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable row of ``vectors`` and component, numbered from 1 by falling variance.

    Unusable are vectors that are null or empty, hold null or non-finite
    entries or some beyond 2**30, or have another length than most.  Components without any
    variance can't be whitened and are left out, so equal vectors give no rows.  Repeated
    rows and null ids count like any other; other columns are not read.

    ``deviation`` is the sum of squares of n times a vector's grid entries less their
    sums (null where 64 bits are too few), ``explained`` a component's share
    of all variance, ``identity_error`` the same for all rows: how far the whitened vectors' covariance is
    from the identity.
    """
    model = fit_whitening(vectors, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], REPORT)
    error, k, d = identity_error(vectors, model), len(model.variances), len(model.sums)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            entries = _matrix(batch, d)
            row = pa.array(np.repeat(np.arange(len(entries)), k))
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(entries))),
                pa.array(np.full(len(row), model.n)), pa.array(model.deviation(entries), pa.int64()).take(row),
                pa.array(model.whitened(entries).ravel()), pa.array(np.tile(model.explained, len(entries))),
                pa.array(np.full(len(row), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return on_grid(vectors, d).mapInArrow(report, REPORT)


def run_whitening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ``embeddings`` along their eight main directions."""
    return whiten(spark.read.parquet(table_path(data_dir, "embeddings")))
