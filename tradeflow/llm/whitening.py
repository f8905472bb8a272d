"""Whitening of embedding vectors along their principal components.

Spark adds up the covariance of all different vectors; it has one row and column per
dimension, whatever the number of vectors.  Its eigenvectors are found in single
precision and then refined with matrix products in extended precision (Ogita and
Aishima, 2018), which doubles the number of right digits each time.  Eigenvectors
whose eigenvalues are too close to tell apart so far are separated by solving the
small problem within their span.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.stored import stored

STEPS = 64
LARGEST = 1 << 40
"""Entries of so many steps or more are treated like infinite ones."""

MOST_ROUNDS = 12


def quantised(embeddings: DataFrame, steps: int = STEPS) -> DataFrame:
    """Turn each entry into a whole number of steps, rounded down.

    Whole numbers add up to the same sums in any order, and equal vectors can be told.
    Takes the columns vec_id and embedding, and returns vec_id and vector.  Rows whose
    embedding is null, or holds a null or non-finite entry, are dropped.
    """
    scaled = F.transform("embedding", lambda entry: entry.cast("double") * steps)
    usable = F.forall("scaled", lambda entry: F.coalesce(F.abs(entry) < LARGEST, F.lit(False)))
    return (
        embeddings.select("vec_id", scaled.alias("scaled"))
        .where(usable)
        .select("vec_id", F.transform("scaled", lambda entry: F.floor(entry)).alias("vector"))
    )


def whitened(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Project vectors on their principal components, each scaled to a variance of one.

    ``vectors`` has the columns vec_id and vector, an array of whole numbers without
    nulls.  The components are fitted to the different vectors, each counted once, so
    that copies carry no weight; every row is projected.  Vectors of another length
    than most have are left out.

    Returns for each vector ``n``, the number of different ones, ``deviation``, the sum
    over dimensions of (n * entry - sum of entries) squared, null where it doesn't fit
    a long, and for each component the ``whitened`` value and the share of the variance
    that it has ``explained``.  A component without variance has whitened values of 0.
    ``identity_error`` is the largest difference between the covariance of the whitened
    values and the identity matrix, over the components that have variance.
    """
    schema = "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    vectors = vectors.select("vec_id", "vector")
    usual = (
        vectors.groupBy(F.size("vector").alias("dimensions")).count().orderBy(F.desc("count"), F.desc("dimensions")).first()
    )
    if not usual or not usual["dimensions"]:
        return vectors.sparkSession.createDataFrame([], schema)
    vectors = vectors.where(F.size("vector") == usual["dimensions"])
    different = stored(vectors.select("vector").distinct(), "different-vectors")

    n, sums = _total(different, lambda block: block.sum(axis=0), "long")
    centre = Centre.of(n, sums)
    _, products = _total(different, lambda block: _products(centre.apply(block)), "double")
    covariance = products.reshape(len(sums), len(sums)) / n
    values, axes = eigenvectors(covariance)
    explained = values[:components] / max(np.trace(covariance), np.finfo(float).tiny)
    varying = explained > len(sums) * np.finfo(float).eps
    scale = np.zeros(len(explained))
    scale[varying] = values[:components][varying] ** -0.5
    projection = axes[:, :components] * scale

    _, sums_and_products = _total(different, lambda block: _moments(centre.apply(block) @ projection), "double")
    mean, second = sums_and_products[: len(scale)] / n, sums_and_products[len(scale) :].reshape(len(scale), -1) / n
    error = float(np.abs(second - np.outer(mean, mean) - np.diag(varying)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = _block(batch.column("vector"))
            rows = len(block)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").cast(pa.int64()),
                    pa.array(np.full(rows, n)),
                    centre.deviation(block),
                    _lists(centre.apply(block) @ projection),
                    _lists(np.tile(explained, (rows, 1))),
                    pa.array(np.full(rows, error)),
                ],
                ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.mapInArrow(project, schema)


@dataclass(frozen=True)
class Centre:
    """The mean as a whole number and a rest, so that subtracting it loses no digits."""

    n: int
    whole: np.ndarray
    rest: np.ndarray
    """The sum of what is left of all entries after subtracting ``whole``; below n."""

    @classmethod
    def of(cls, n: int, sums: np.ndarray) -> Centre:
        return cls(n, sums // n, sums % n)

    def apply(self, block: np.ndarray) -> np.ndarray:
        return (block - self.whole) - self.rest / self.n

    def deviation(self, block: np.ndarray) -> pa.Array:
        near = (block - self.whole).astype(float) * self.n - self.rest
        fits = (near**2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
        exact = (((block - self.whole) * self.n - self.rest) ** 2).sum(axis=1)
        return pa.array(exact, mask=~fits)


def _block(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _lists(block: np.ndarray) -> pa.Array:
    offsets = np.arange(0, block.size + 1, block.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(block.ravel()))


def _products(block: np.ndarray) -> np.ndarray:
    return (block.T @ block).ravel()


def _moments(block: np.ndarray) -> np.ndarray:
    return np.concatenate([block.sum(axis=0), _products(block)])


def _total(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> tuple[int, np.ndarray]:
    """The number of vectors, and the sum over all of them of what ``measure`` gives for a block.

    A task adds up its own blocks, and Spark adds up the tasks' sums place by place.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total = 0, None
        for batch in batches:
            if batch.num_rows:
                part = measure(_block(batch.column("vector")))
                rows, total = rows + batch.num_rows, part if total is None else total + part
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array([rows]), pa.array([total])], ["rows", "total"])

    sums = (
        vectors.mapInArrow(add, f"rows long, total array<{kind}>")
        .select("rows", F.posexplode("total").alias("place", "value"))
        .groupBy("place")
        .agg(F.sum("rows").alias("rows"), F.sum("value").alias("value"))
        .toPandas()
        .sort_values("place")
    )
    return int(sums["rows"].iloc[0]), sums["value"].to_numpy()


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and unit eigenvectors as columns.

    The largest entry of each eigenvector is positive.
    """
    scale = np.abs(matrix).max() or 1.0
    exact = (matrix / scale).astype(np.longdouble)
    _, start = np.linalg.eigh(exact.astype(np.float32))
    vectors = start.astype(np.longdouble)
    for _ in range(MOST_ROUNDS):
        vectors, change = _refined(exact, vectors)
        if change < np.finfo(float).eps / 8:
            break
    vectors /= np.sqrt((vectors**2).sum(axis=0))
    values = np.einsum("ij,ij->j", vectors, exact @ vectors)
    order = np.argsort(-values, kind="stable")
    values, vectors = values[order], vectors[:, order]
    vectors *= np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])
    return np.maximum(values.astype(float) * scale, 0), vectors.astype(float)


def _refined(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """One step of refinement, and how much it changed the vectors."""
    values, products, overlap, limit = _measured(matrix, vectors)
    order = np.argsort(values)
    clusters = np.split(order, np.flatnonzero(np.diff(values[order]) > limit) + 1)
    if len(clusters) < len(order):
        vectors = vectors.copy()
        for cluster in clusters:
            vectors[:, cluster] = vectors[:, cluster] @ _turn(products, overlap, values, cluster)
        values, products, overlap, limit = _measured(matrix, vectors)
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > limit
    change = np.where(apart, (products + values[None, :] * overlap) / np.where(apart, gaps, 1), overlap / 2)
    return vectors + vectors @ change, float(np.abs(change).max())


def _measured(matrix: np.ndarray, vectors: np.ndarray) -> tuple:
    """Eigenvalues, what is left to diagonalise, how far the vectors are from orthonormal, and which gap is certain."""
    overlap = np.eye(len(matrix)) - vectors.T @ vectors
    overlap = (overlap + overlap.T) / 2
    products = vectors.T @ matrix @ vectors
    # Rounding must not break the symmetry: small gaps would magnify it, and the vectors lose their right angles.
    products = (products + products.T) / 2
    values = np.diag(products) / (1 - np.diag(overlap))
    limit = 2 * (_norm(products - np.diag(values)) + _norm(matrix) * _norm(overlap))
    return values, products, overlap, limit


def _turn(products: np.ndarray, overlap: np.ndarray, values: np.ndarray, cluster: np.ndarray) -> np.ndarray:
    """The rotation that diagonalises the matrix within the span of a cluster's vectors.

    The mean eigenvalue is subtracted first, which leaves all digits to the differences.
    """
    within = np.ix_(cluster, cluster)
    inner = products[within] - values[cluster].mean() * (np.eye(len(cluster)) - overlap[within])
    size = np.abs(inner).max() or 1
    return np.linalg.eigh(((inner + inner.T) / (2 * size)).astype(float))[1]


def _norm(matrix: np.ndarray) -> float:
    return float(np.linalg.norm(matrix.astype(float), 2))
