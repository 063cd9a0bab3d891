"""Embedding whitening: projects vectors on their leading principal components,
each scaled to variance one.

The covariance is summed up on Spark, around the mean. Its eigenvectors come
from a matrix of the vectors' length, which is small however many vectors there
are: Householder reflections bring it to tridiagonal form, bisection with Sturm
counts finds the largest eigenvalues, inverse iteration their vectors. The
components are then sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Variance, as a share of the largest component's, below which a component counts as constant.
NO_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """A fitted projection: number of vectors, their sums, and the components with their variances."""
    count: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray  # one unit vector per column
    total_variance: float


def usable(embedding: Column | str) -> Column:
    """True for vectors that are not null or empty and hold finite numbers only."""
    values = F.col(embedding) if isinstance(embedding, str) else embedding
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(values) > 0) & F.forall(values, finite), F.lit(False))


def vector_sums(vectors: DataFrame, length: int) -> tuple[int, np.ndarray]:
    """Number of vectors and the sum of each dimension; exact for whole numbers while sums stay below 2^53."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(length + 1)
        for batch in batches:
            if len(batch):
                x = np.stack(batch["embedding"])
                total += np.concatenate([[len(x)], x.sum(0)])
        yield pd.DataFrame({"place": np.arange(length + 1), "part": total})

    rows = vectors.select("embedding").mapInPandas(add, "place int, part double").groupBy("place").agg(F.sum("part").alias("part")).collect()
    total = np.zeros(length + 1)
    for row in rows:
        total[row["place"]] = row["part"]
    return int(total[0]), total[1:]


def covariance(vectors: DataFrame, count: int, sums: np.ndarray) -> np.ndarray:
    """Covariance of all vectors, divided by their number. Vectors are centred before they are multiplied."""
    length, mean = len(sums), sums / max(count, 1)
    low, high = np.tril_indices(length)

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((length, length))
        for batch in batches:
            if len(batch):
                x = np.stack(batch["embedding"]) - mean
                total += x.T @ x
        yield pd.DataFrame({"place": np.arange(len(low)), "part": total[low, high]})

    rows = vectors.select("embedding").mapInPandas(multiply, "place int, part double").groupBy("place").agg(F.sum("part").alias("part")).collect()
    result = np.zeros((length, length))
    for row in rows:
        a, b = low[row["place"]], high[row["place"]]
        result[a, b] = result[b, a] = row["part"] / max(count, 1)
    return result


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, side diagonal and the unit normals of the reflections that bring a symmetric matrix to this form."""
    rest, normals = matrix.copy(), []
    for at in range(len(rest) - 2):
        normal = rest[at + 1:, at].copy()
        normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
        size = np.linalg.norm(normal)
        normal = normal / size if size else normal
        rest[at + 1:, at:] -= 2 * np.outer(normal, normal @ rest[at + 1:, at:])
        rest[at:, at + 1:] -= 2 * np.outer(rest[at:, at + 1:] @ normal, normal)
        normals.append(normal)
    return np.diag(rest).copy(), np.diag(rest, -1).copy(), normals


def count_below(diagonal: np.ndarray, side: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sturm count: how many eigenvalues of a tridiagonal matrix lie below each value."""
    tiny = np.finfo(float).tiny
    below, pivot = np.zeros(len(at), np.int64), np.ones(len(at))
    for d, squared in zip(diagonal, np.concatenate([[0.0], side ** 2])):
        pivot = d - at - squared / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def largest_eigenvalues(diagonal: np.ndarray, side: np.ndarray, number: int) -> np.ndarray:
    """The ``number`` largest eigenvalues of a tridiagonal matrix, largest first, by bisection."""
    around = np.abs(np.concatenate([[0.0], side])) + np.abs(np.concatenate([side, [0.0]]))
    low, high = np.full(number, (diagonal - around).min()), np.full(number, (diagonal + around).max())
    place = len(diagonal) - 1 - np.arange(number)  # eigenvalues that lie below the wanted one
    for _ in range(200):
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            break
        above = count_below(diagonal, side, middle) <= place
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def eigenvectors(diagonal: np.ndarray, side: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit vectors of a tridiagonal matrix for ``values`` in falling order, by inverse iteration.

    Vectors of a cluster of close values are kept orthogonal to each other in every step.
    """
    size, scale = len(diagonal), max(np.abs(diagonal).max(), np.abs(side).max(initial=0.0), np.finfo(float).tiny)
    matrix = np.diag(diagonal) + np.diag(side, 1) + np.diag(side, -1)
    random, vectors, first = np.random.default_rng(0), np.zeros((size, len(values))), 0
    for at, value in enumerate(values):
        if at and values[at - 1] - value > 1e-3 * scale:
            first = at
        cluster = vectors[:, first:at]
        # Slightly off the value, and differently for equal ones, so that the equations can be solved.
        moved = matrix - (value + (1 + at - first) * 4 * np.finfo(float).eps * scale) * np.eye(size)
        vector = random.normal(size=size)
        for _ in range(5):
            vector = np.linalg.solve(moved, vector / np.linalg.norm(vector))
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                vector -= cluster @ (cluster.T @ vector)
        vectors[:, at] = vector / np.linalg.norm(vector)
    return vectors


def leading_components(matrix: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, largest first, and their unit vectors as columns."""
    diagonal, side, normals = tridiagonal(matrix)
    values = largest_eigenvalues(diagonal, side, min(number, len(diagonal)))
    vectors = eigenvectors(diagonal, side, values)
    for at, normal in reversed(list(enumerate(normals, 1))):
        vectors[at:] -= 2 * np.outer(normal, normal @ vectors[at:])
    return values, vectors


def fit_whitening(vectors: DataFrame, number: int = 8) -> Whitening | None:
    """Fits a projection on ``number`` components to all usable vectors of the most common length; None without any.

    Components without variance are left out, so constant vectors give none.
    """
    vectors = vectors.where(usable("embedding")).select(F.col("embedding").cast("array<double>").alias("embedding"))
    length = vectors.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return None
    same = vectors.where(F.size("embedding") == length["length"])
    count, sums = vector_sums(same, length["length"])
    matrix = covariance(same, count, sums)
    values, components = leading_components(matrix, number)
    kept = (values > 0) & (values > NO_VARIANCE * values[0])
    return Whitening(count, sums, values[kept], components[:, kept], float(np.trace(matrix)))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """The usable rows of ``vectors`` with ``whitened``, their coordinates on the model's components.

    Vectors that are null, empty, of another length than the model's, or that
    hold a null or non-finite number are left out. Repeated rows are all
    returned. A column named ``whitened`` is replaced.
    """
    mean, scaled = model.sums / model.count, model.components / np.sqrt(model.variances)

    @F.pandas_udf("array<double>")
    def project(embeddings: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(embeddings) - mean) @ scaled) if len(embeddings) else [], dtype=object)

    rows = vectors.where(usable("embedding") & (F.size("embedding") == len(mean)))
    return rows.withColumn("whitened", project(F.col("embedding").cast("array<double>")))


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """How far the covariance of the ``whitened`` column is from the identity, at most, in any entry."""
    if not len(model.variances):
        return 0.0
    values = whitened.select(F.col("whitened").alias("embedding"))
    found = covariance(values, *vector_sums(values, len(model.variances)))
    return float(np.abs(found - np.eye(len(found))).max())
