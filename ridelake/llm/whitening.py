"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors are first put on a grid, so equal vectors count once and all sums are
whole numbers, the same in whatever order tasks finish.  Spark adds up the
centred products; only one matrix of dimension times dimension reaches the
driver.  A Cholesky factorisation with pivoting turns it into a triangular
factor, and one-sided Jacobi rotations make that factor's columns orthogonal:
their squared norms are the eigenvalues, their directions the components.
The covariance is never multiplied out again, so small eigenvalues stay exact.

Vectors that are missing or empty, or hold a missing, infinite or NaN entry or
one of ``LARGEST`` or more, are left out; so are those of another length than
most.  Without two different vectors there is no component and no row.
Repeated rows and rows without an id each get their own result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.llm.ordering import stored
from ridelake.sources.tables import read_table

#: Steps of the grid in one unit.
STEPS = 64
COMPONENTS = 16
LARGEST = 2.0**40
#: Components with less than this share of the largest eigenvalue are noise of rounding.
LEAST_SHARE = 1e-12
_ROWS_AT_ONCE = 4096


class Whitening(NamedTuple):
    """``directions`` holds one component per row; ``totals`` sums the ``n`` distinct grid vectors."""

    n: int
    totals: np.ndarray
    directions: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    def offsets(self, points: np.ndarray) -> np.ndarray:
        """``points`` less their mean, without losing digits to a large common part."""
        near = self.totals // self.n
        return (points - near) - (self.totals - self.n * near) / self.n

    def whiten(self, points: np.ndarray) -> np.ndarray:
        return self.offsets(points) @ (self.directions / np.sqrt(self.eigenvalues)[:, None]).T


def on_grid(vector: Column, steps: int = STEPS) -> Column:
    """Entries rounded down to the grid, as longs; NULL for a vector that has no place on it."""
    usable = F.forall(vector, lambda c: F.abs(c.cast("double")) < LARGEST) & (F.size(vector) > 0)
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def centred_products(points: DataFrame, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``x - centre`` and of its products with itself, over the vectors ``x`` of the only column.

    Each task sends one row per dimension.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        d = len(centre)
        sums = np.zeros((d + 1, d))
        for batch in batches:
            for i in range(0, len(batch), _ROWS_AT_ONCE):
                x = _matrix(batch.column(0)[i : i + _ROWS_AT_ONCE]) - centre
                sums[:d] += x.T @ x
                sums[d] += x.sum(0)
        yield pa.RecordBatch.from_pydict({"i": np.arange(d + 1, dtype=np.int32), "row": list(sums)})

    parts = points.mapInArrow(add_up, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "v"))
    cells = parts.groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    out = np.zeros((len(centre) + 1, len(centre)))
    out[cells["i"], cells["j"]] = cells["v"]
    return out[-1], out[:-1]


def pivoted_cholesky(matrix: np.ndarray, least: float = 1e-15) -> np.ndarray:
    """A factor ``L`` with ``L @ L.T`` equal to ``matrix``: each column takes the largest diagonal entry left."""
    left = matrix.astype(float)
    stop = least * len(left) * left.diagonal().max(initial=0)
    columns = []
    while len(columns) < len(left):
        pivot = int(np.argmax(left.diagonal()))
        if left[pivot, pivot] <= stop:
            break
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        columns.append(column)
        left = left - np.outer(column, column)
        left[pivot], left[:, pivot] = 0, 0
    return np.column_stack(columns) if columns else np.zeros((len(matrix), 0))


def orthogonal_columns(factor: np.ndarray, precision: float = 1e-15, most_sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal.  Disjoint pairs turn together, in the rounds of a tournament."""
    k = factor.shape[1]
    g = np.hstack([factor, np.zeros((len(factor), k % 2))])
    seats = np.arange(g.shape[1])
    for _ in range(most_sweeps):
        worst = 0.0
        for _ in range(len(seats) - 1):
            a, b = seats[: len(seats) // 2], seats[::-1][: len(seats) // 2]
            x, y = g[:, a], g[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            size = np.sqrt(xx * yy)
            turn = np.abs(xy) > precision * size
            worst = max(worst, (np.abs(xy[turn]) / size[turn]).max(initial=0))
            half = (yy - xx) / np.where(turn, 2 * xy, 1)
            tangent = np.where(turn, np.where(half < 0, -1, 1) / (np.abs(half) + np.hypot(1, half)), 0)
            cosine = 1 / np.hypot(1, tangent)
            g[:, a], g[:, b] = cosine * (x - tangent * y), cosine * (y + tangent * x)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if worst <= len(factor) * precision:
            break
    return g[:, :k]


def eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a covariance from the largest down, and unit eigenvectors as rows."""
    columns = orthogonal_columns(pivoted_cholesky(matrix))
    values = (columns**2).sum(0)
    order = np.argsort(-values, kind="stable")
    order = order[values[order] > LEAST_SHARE * values.max(initial=0)]
    return values[order], (columns[:, order] / np.sqrt(values[order])).T


def fit_whitening(points: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from the distinct grid vectors of the only column, all of one length."""
    name = points.columns[0]
    sums = points.select(F.posexplode(name).alias("i", "v")).groupBy("i").agg(F.sum("v").alias("total"), F.count("v").alias("n")).orderBy("i").toPandas()
    if sums.empty:
        return None
    n, totals = int(sums["n"][0]), sums["total"].to_numpy(np.int64)
    near = totals // n
    rest, products = centred_products(points, near)
    covariance = (products - np.outer(rest, rest) / n) / n
    values, directions = eigenpairs(covariance)
    return Whitening(n, totals, directions[:components], values[:components], float(np.trace(covariance)))


def identity_error(points: DataFrame, fitted: Whitening) -> float:
    """The largest difference between the covariance of the whitened ``points`` and the identity."""

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), _ROWS_AT_ONCE):
                yield pa.RecordBatch.from_pydict({"w": list(fitted.whiten(_matrix(batch.column(0)[i : i + _ROWS_AT_ONCE])))})

    k = len(fitted.eigenvalues)
    rest, products = centred_products(points.mapInArrow(whiten, "w array<double>"), np.zeros(k))
    return float(np.abs((products - np.outer(rest, rest) / fitted.n) / fitted.n - np.eye(k)).max())


def whiten(vectors: DataFrame, key: str, vector: str, components: int = COMPONENTS, steps: int = STEPS) -> DataFrame:
    """``key``, its ``whitened`` vector, ``deviation`` and what the fit tells of all: ``n, explained, identity_error``.

    ``explained`` holds each component's share of the variance.  ``deviation`` is the squared distance to
    the mean in grid steps, times the squared number of distinct vectors; NULL if a long can't hold it.
    """
    placed = vectors.select(F.col(key).alias("_key"), on_grid(F.col(vector), steps).alias("_x")).where("_x IS NOT NULL")
    distinct = stored(placed.select("_x").distinct(), "whitening")
    most = distinct.groupBy(F.size("_x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    points = distinct.where(F.size("_x") == (most["d"] if most else 0))
    fitted = fit_whitening(points, components)
    if fitted is None or not len(fitted.eigenvalues):
        nothing = "whitened array<double>, deviation long, n long, explained array<double>, identity_error double"
        return vectors.sparkSession.createDataFrame([], StructType([vectors.schema[key], *StructType.fromDDL(nothing)]))

    @F.pandas_udf("whitened array<double>, deviation long")
    def project(column: pd.Series) -> pd.DataFrame:
        x = np.stack(column.to_numpy())
        apart = fitted.n * (x - fitted.totals // fitted.n) - fitted.totals % fitted.n
        fits = (apart.astype(float) ** 2).sum(1) < 2.0**63
        return pd.DataFrame({"whitened": list(fitted.whiten(x)), "deviation": pd.Series((apart**2).sum(1), dtype="Int64").where(fits)})

    return (
        placed.where(F.size("_x") == most["d"])
        .select(F.col("_key").alias(key), project("_x").alias("_found"))
        .select(
            key,
            "_found.*",
            F.lit(fitted.n).cast("long").alias("n"),
            F.lit((fitted.eigenvalues / fitted.trace).tolist()).alias("explained"),
            F.lit(identity_error(points, fitted)).alias("identity_error"),
        )
    )


def whiten_embeddings(spark: SparkSession, raw: str) -> DataFrame:
    """Whitened coordinates of all embeddings, one row per vector and component."""
    found = whiten(read_table(spark, raw, "embeddings", ["vec_id", "embedding"]), "vec_id", "embedding")
    return found.select("*", F.posexplode("whitened").alias("_i", "_value")).select(
        "vec_id",
        (F.col("_i") + 1).alias("component"),
        "n",
        "deviation",
        F.col("_value").alias("whitened"),
        F.col("explained")[F.col("_i")].alias("explained"),
        "identity_error",
    )
