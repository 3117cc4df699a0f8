"""Whiten embeddings: leading principal components of a distributed covariance, each scaled to variance one.

The covariance is summed up by the tasks from centred vectors, so only a table of dimensions by
dimensions reaches the driver. There Householder reflections turn it into a tridiagonal matrix, whose
leading eigenvalues are found by bisection: the signs of a Sturm sequence count how many eigenvalues
lie below a value. Inverse iteration gives the components; those of close eigenvalues are kept at right
angles to each other. The components go back to the tasks, which project every vector on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.session import fresh_path

EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and basis ``q`` with ``matrix = q @ t @ q.T``, by Householder reflections."""
    t, n = np.array(matrix, float), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        v = t[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        t[k + 1 :, k:] -= 2 * np.outer(v, v @ t[k + 1 :, k:])
        t[k:, k + 1 :] -= 2 * np.outer(t[k:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(t).copy(), np.diag(t, -1).copy(), q


def count_below(d: np.ndarray, e: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each value of ``x``."""
    tiny = EPS * max(1e-290, np.abs(d).max(), np.abs(e).max(initial=0.0))
    pivot, below = np.ones(len(x)), np.zeros(len(x), int)
    for i in range(len(d)):
        pivot = d[i] - x - (e[i - 1] ** 2 / pivot if i else 0)
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(d: np.ndarray, e: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, by bisection."""
    reach = np.r_[0, np.abs(e)] + np.r_[np.abs(e), 0]  # every eigenvalue lies within these of a diagonal entry
    low, high = np.full(count, (d - reach).min()), np.full(count, (d + reach).max())
    rank = len(d) - 1 - np.arange(count)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        under = count_below(d, e, middle) <= rank
        low, high = np.where(under, middle, low), np.where(under, high, middle)


def solve_tridiagonal(d: np.ndarray, e: np.ndarray, shift: float, b: np.ndarray) -> np.ndarray:
    """Solve ``(t - shift) x = b`` by elimination with row exchanges; a zero pivot becomes a tiny one."""
    n, tiny = len(d), EPS * max(1e-290, np.abs(d).max(), np.abs(e).max(initial=0.0))
    rows = np.zeros((n, 3))  # what is left of each row, from its diagonal on
    x, row = b.copy(), np.array([d[0] - shift, e[0] if n > 1 else 0.0, 0.0])
    for i in range(n - 1):
        below = np.array([e[i], d[i + 1] - shift, e[i + 1] if i + 2 < n else 0.0])
        if abs(below[0]) > abs(row[0]):
            row, below = below, row
            x[i], x[i + 1] = x[i + 1], x[i]
        row[0] = row[0] or tiny
        factor = below[0] / row[0]
        rows[i] = row
        x[i + 1] -= factor * x[i]
        row = np.r_[(below - factor * row)[1:], 0.0]
    rows[-1] = row[0] or tiny, 0.0, 0.0
    for i in range(n - 1, -1, -1):
        x[i] = (x[i] - rows[i, 1:][: n - 1 - i] @ x[i + 1 : i + 3]) / rows[i, 0]
    return x


def leading_components(matrix: np.ndarray, count: int, close: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Eigenvalues within ``close`` of the largest one's size of each other form a cluster, whose vectors
    are made orthogonal in every step of the inverse iteration. Equal eigenvalues give any orthogonal
    vectors of their space.
    """
    size = np.abs(matrix).max(initial=0.0)
    count = min(count, len(matrix))
    if size == 0 or not count:
        return np.zeros(count), np.eye(len(matrix))[:, :count]
    d, e, q = tridiagonal(matrix / size)
    values = leading_eigenvalues(d, e, count)
    vectors, rng = np.zeros((len(d), count)), np.random.default_rng(0)
    first = 0
    for k in range(count):
        if k and values[k - 1] - values[k] > close * np.abs(values).max():
            first = k
        x = rng.standard_normal(len(d))
        for _ in range(6):
            x = solve_tridiagonal(d, e, values[k], x / np.linalg.norm(x))
            for _ in range(2):  # once more, for what rounding leaves
                x -= vectors[:, first:k] @ (vectors[:, first:k].T @ x)
                x /= np.linalg.norm(x)
        vectors[:, k] = x
    return values * size, q @ vectors


def _matrix(vectors: pd.Series, kind: type) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(kind)


def _summed(rows: DataFrame, kind: str, size: int, per_batch: Callable[[pd.Series], np.ndarray]) -> np.ndarray:
    """Sum of the arrays that ``per_batch`` makes of the batches of vectors; ``size`` numbers reach the driver."""

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                added = per_batch(batch["vector"]).ravel()
                total = added if total is None else total + added
        if total is not None:
            yield pd.DataFrame({"at": np.arange(len(total)), "value": total})

    sums = rows.select("vector").mapInPandas(part, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    out = np.zeros(size, np.int64 if kind == "long" else float)
    for at, value in sums.collect():
        out[at] = value
    return out


def covariance(rows: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance (divisor ``n``) of the column ``vector`` about a known mean, summed up over all tasks."""

    def spread(vectors: pd.Series) -> np.ndarray:
        x = _matrix(vectors, float) - mean
        return x.T @ x

    return _summed(rows, "double", len(mean) ** 2, spread).reshape(len(mean), len(mean)) / n


def whitened_vectors(
    rows: DataFrame, row_id: str = "vec_id", vector: str = "embedding", components: int = 4, scale: int = 256
) -> DataFrame:
    """Project every vector on the leading principal components, each scaled to variance one.

    Entries become whole numbers first, ``floor(scale * entry)``. The components are those of the
    different vectors, so copies of a vector do not pull them. Returns ``row_id``, ``n`` (different
    vectors), ``deviation`` (``n`` squared times the squared distance to their mean, exact),
    ``whitened`` and ``explained`` (each component's share of the whole variance) as arrays, and
    ``identity_error``, how far the covariance of the whitened vectors is from the identity at most.

    Rows are left out where the vector is null, holds a null or a number that is not finite, or has
    another length than most vectors (of lengths equally common, the greatest counts). Repeated rows
    each get their row. Components without any variance are left out, so a table of equal vectors gives
    empty arrays. Other columns are left out. A deviation beyond 64 bits fails the job.
    """
    entries = F.col(f"`{vector}`").cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < float("inf")) & ~F.isnan(c)) & (F.size(entries) > 0)
    whole = F.transform(entries, lambda c: F.floor(c * scale))
    path = fresh_path(rows.sparkSession, "whole-vectors")
    rows.filter(usable).select(F.col(f"`{row_id}`").alias("id"), whole.alias("vector")).write.parquet(path)
    stored = rows.sparkSession.read.parquet(path)
    usual = stored.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    dims = usual["size"] if usual else 0
    stored = stored.filter(F.size("vector") == dims)
    path = fresh_path(rows.sparkSession, "different-vectors")
    stored.select("vector").distinct().write.parquet(path)
    fit = rows.sparkSession.read.parquet(path)

    n = fit.count()
    sums = _summed(fit, "long", dims, lambda v: _matrix(v, np.int64).sum(0))
    mean = sums / max(n, 1)
    spread = covariance(fit, mean, max(n, 1))
    values, vectors = leading_components(spread, components)
    kept = values > len(spread) * EPS * values.max(initial=0.0)
    total = np.trace(spread)
    to_white, explained = vectors[:, kept] / np.sqrt(values[kept]), (values[kept] / total if total else values[kept]).tolist()

    def projected(vectors: pd.Series) -> np.ndarray:
        return (_matrix(vectors, float) - mean) @ to_white

    @F.pandas_udf("deviation long, whitened array<double>")
    def white(vectors: pd.Series) -> pd.DataFrame:
        away = n * _matrix(vectors, np.int64) - sums
        if len(away) and (away.astype(float) ** 2).sum(1).max() > 9.2e18:
            raise OverflowError("a deviation does not fit 64 bits")
        return pd.DataFrame({"deviation": (away**2).sum(1), "whitened": list(projected(vectors))})

    size = len(explained)
    centre = _summed(fit, "double", size, lambda v: projected(v).sum(0)) / max(n, 1)

    def white_spread(vectors: pd.Series) -> np.ndarray:
        x = projected(vectors) - centre
        return x.T @ x

    error = np.abs(_summed(fit, "double", size * size, white_spread).reshape(size, size) / max(n, 1) - np.eye(size)).max(initial=0.0)
    done = stored.withColumn("white", white("vector"))
    return done.select(
        F.col("id").alias(row_id),
        F.lit(n).cast("long").alias("n"),
        "white.*",
        F.lit(explained).cast("array<double>").alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading whitened components of every vector in the folder's ``embeddings`` table, one row each."""
    rows = whitened_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    rows = rows.select("vec_id", "n", "deviation", "identity_error", each)
    return rows.select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error"
    )
