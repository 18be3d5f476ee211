"""Whitened embeddings: uncorrelated coordinates of unit variance along the directions in which vectors spread most.

Two passes over the vectors give their sums and the scatter around their mean; every task adds up its own rows and Spark
adds up the tasks, entry by entry. What reaches the driver is one matrix with a side of the vector length, whatever the
number of rows. Its pivoted Cholesky factor is rotated by one-sided Jacobi steps until its columns are orthogonal: squared
column lengths are then the eigenvalues of the scatter, and columns of length one its eigenvectors. Working on the factor
keeps small eigenvalues accurate, which the scatter matrix itself would drown in rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.common import read_table

COMPONENTS = 8
STEPS_PER_UNIT, SHIFT = 1024, 100_000  # grid on which the query places entries: floor(1024 * entry) + 100000
ROUNDING = 1e-12
SWEEPS = 60  # Jacobi converges quadratically; about ten sweeps are usual


class Whitening(NamedTuple):
    """A fitted transformation: row count, sums per dimension, covariance eigenvalues (falling) and eigenvectors (columns)."""

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    variance: float


def finite(vector: Column) -> Column:
    """Whether a vector is present and holds only finite numbers, at least one."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole & (F.size(vector) > 0), F.lit(False))


def usable(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is finite and has the most frequent length (of equally frequent ones the largest)."""
    vector = F.col(column).cast("array<double>")
    rows = rows.filter(finite(vector))
    lengths = rows.groupBy(F.size(column).alias("length")).agg(F.count("*").alias("n"))
    best = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    return rows.filter(F.size(column) == (best["length"] if best else 0))


def matrix(vectors: pa.Array) -> np.ndarray:
    """The vectors of one batch as rows."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


def summed(rows: DataFrame, column: str, statistic: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``statistic`` of all vectors: computed per batch, added up per task, then entry by entry over the tasks."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            if batch.num_rows:
                value = statistic(matrix(batch.column(0)))
                own = value if own is None else own + value
        if own is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(own.size)), pa.array(own)], ["place", "value"])

    parts = rows.select(F.col(column).cast("array<double>")).mapInArrow(total, "place bigint, value double")
    return parts.groupBy("place").agg(F.sum("value").alias("value")).toPandas().sort_values("place")["value"].to_numpy()


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """``G`` with ``G @ G.T == scatter`` and one column per independent direction.

    Each step takes the largest remaining diagonal entry; the rest counts as zero once it is no more than ``ROUNDING`` of the
    largest at the start.
    """
    size = len(scatter)
    left = np.diag(scatter).astype(float).copy()
    least = ROUNDING * left.max(initial=0.0)
    factor = np.zeros((size, size))
    for k in range(size):
        pivot = int(left.argmax())
        if left[pivot] <= least:
            return factor[:, :k]
        column = (scatter[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        column[left == 0] = 0.0
        factor[:, k] = column
        left = np.maximum(left - column**2, 0.0)
        left[pivot] = 0.0
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` with its columns rotated, two at a time, until all are orthogonal.

    A sweep pairs every column with every other one; the pairs of one step have no column in common and turn together.
    """
    g = np.column_stack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    seats = np.arange(g.shape[1])
    enough = len(factor) * np.finfo(float).eps
    for _ in range(SWEEPS):
        worst = 0.0
        for _ in range(len(seats) - 1):
            a, b = seats[: len(seats) // 2], seats[len(seats) // 2 :][::-1]
            x, y = g[:, a], g[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            cosine = np.abs(xy) / np.sqrt(np.where(xx * yy > 0, xx * yy, 1.0))
            worst = max(worst, cosine.max())
            turn = np.where(cosine > enough, xy, 0.0)
            slope = (yy - xx) / np.where(turn == 0, 1.0, 2 * turn)
            tangent = np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope)) * (turn != 0)
            cos = 1 / np.hypot(1.0, tangent)
            g[:, a], g[:, b] = cos * (x - tangent * y), cos * (y + tangent * x)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if worst <= enough:
            break
    return g[:, : factor.shape[1]]


def fit(rows: DataFrame, column: str) -> Whitening:
    """Whitening of the vectors of ``rows``, all of one length and finite (see ``usable``).

    Covariances have the number of rows as divisor. Constant or dependent dimensions give fewer components than
    dimensions; equal vectors, a single one or none at all give none.
    """
    totals = summed(rows, column, lambda x: np.append(x.sum(0), len(x)))
    if not totals.size:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    n, sums = int(totals[-1]), totals[:-1]
    mean = sums / n

    def scatter(x: np.ndarray) -> np.ndarray:
        x = x - mean
        return (x.T @ x).ravel()

    covariance = summed(rows, column, scatter).reshape(len(mean), -1) / n
    turned = orthogonal_columns(pivoted_cholesky(covariance))
    eigenvalues = (turned**2).sum(0)
    order = np.argsort(-eigenvalues, kind="stable")
    order = order[eigenvalues[order] > 0]
    components = turned[:, order] / np.sqrt(eigenvalues[order])
    return Whitening(n, sums, eigenvalues[order], components, float(np.trace(covariance)))


def whiten(rows: DataFrame, column: str, model: Whitening, components: int = COMPONENTS) -> DataFrame:
    """``rows`` with the column ``whitened``: coordinates along the first components, each of variance one."""
    mean = model.sums / max(model.n, 1)
    scaled = model.components[:, :components] / np.sqrt(model.eigenvalues[:components])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = (matrix(batch.column("_vector")) - mean) @ scaled
            ends = pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32())
            values = pa.ListArray.from_arrays(ends, pa.array(found.ravel()))
            kept = batch.drop_columns(["_vector"])
            yield pa.RecordBatch.from_arrays([*kept.columns, values], [*kept.schema.names, "whitened"])

    rows = rows.drop("whitened")
    schema = rows.withColumn("whitened", F.lit(None).cast("array<double>")).schema
    return rows.withColumn("_vector", F.col(column).cast("array<double>")).mapInArrow(project, schema)


def identity_error(whitened: DataFrame, n: int) -> float:
    """Largest entry, in absolute value, of the covariance of ``whitened`` minus the identity; 0 without components."""
    mean = summed(whitened, "whitened", lambda x: x.sum(0)) / max(n, 1)
    if not mean.size:
        return 0.0
    products = summed(whitened, "whitened", lambda x: ((x - mean).T @ (x - mean)).ravel()) / n
    return float(np.abs(products.reshape(len(mean), -1) - np.eye(len(mean))).max())


def squared_deviation(model: Whitening) -> Callable[..., Column]:
    """Exact squared distance of whole-number vectors from the mean, times the squared row count; null beyond 64 bits."""
    n, sums = model.n, model.sums

    @F.arrow_udf("bigint")
    def squares(vectors: pa.Array) -> pa.Array:
        x = matrix(vectors)
        fits = ((n * x - sums) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
        apart = np.where(fits[:, None], x, 0).astype("int64") * n - sums.astype("int64")
        return pa.array((apart * apart).sum(1), mask=~fits)

    return squares


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first eight whitened coordinates of every embedding, one row each.

    Entries are first placed on a grid of whole numbers, so that sums are exact. ``deviation`` is the squared distance of a
    vector from the mean, times the squared number of vectors; it is null where it needs more than 64 bits. Vectors that are
    null, empty, not finite throughout or of an unusual length take no part; repeated rows count as often as they come. A
    table whose vectors are all equal, or an empty one, gives an empty result.
    """
    on_grid = lambda x: (F.floor(STEPS_PER_UNIT * x.cast("double")) + SHIFT).cast("double")
    rows = usable(read_table(spark, root, "embeddings"), "embedding")
    rows = rows.select("vec_id", F.transform("embedding", on_grid).alias("vector"))
    model = fit(rows, "vector")
    found = whiten(rows, "vector", model)
    error = identity_error(found, model.n)
    explained = F.array(*[F.lit(float(e / model.variance)) for e in model.eigenvalues[:COMPONENTS]]).cast("array<double>")
    found = found.select(
        "vec_id", squared_deviation(model)("vector").alias("deviation"), F.posexplode("whitened").alias("place", "whitened")
    )
    return found.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
