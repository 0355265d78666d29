"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors form a tall matrix. Each pass over them adds up its Gram
matrix, whose Cholesky factor R makes the columns nearly orthonormal when every row is
solved against it; repeating this removes what rounding left over. A small shift on the
diagonal keeps the factorisation possible when columns depend on each other. The product of all
factors has the singular values and right vectors of the whole matrix, which are the
scales and directions of the whitening.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_package, stage


@dataclass
class Whitening:
    """Fitted on ``n`` distinct vectors with the given ``sums``; one row of ``components`` per direction."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.n) @ self.components.T / np.sqrt(self.eigenvalues)

    def deviations(self, vectors: np.ndarray) -> list[Decimal]:
        """Exact sum over dimensions of (n x - S) squared, multiplied out to stay in integers."""
        squares, products = (vectors * vectors).sum(1).tolist(), (vectors @ self.sums).tolist()
        whole = sum(s * s for s in self.sums.tolist())
        return [Decimal(self.n * self.n * q - 2 * self.n * p + whole) for q, p in zip(squares, products)]


def whole_numbers(embedding: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; NULL for those that are NULL or not finite."""
    return F.transform(embedding, lambda x: F.when(
        F.abs(x.cast("double")) < float("inf"), F.floor(x.cast("double") * scale)))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def gram(vectors: DataFrame, rows: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sum of the outer products of ``rows(vectors)``: a matrix per partition, added up by Spark."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                part = rows(matrix(batch.column(0)))
                total += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.select("vector").mapInArrow(partial, "cell LONG, value DOUBLE").groupBy("cell").agg(F.sum("value").alias("value"))
    out = np.zeros(width * width)
    for row in cells.collect():
        out[row.cell] = row.value
    return out.reshape(width, width)


def solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular factor, by substitution."""
    out = np.empty(rows.shape)
    for j in range(factor.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def fit(distinct: DataFrame, width: int, count: int, max_passes: int = 8, tolerance: float = 1e-13) -> Whitening:
    """The first ``count`` components of the distinct vectors, by falling eigenvalue.

    Directions without variance are no components. The largest entry of each is positive.
    """
    n, *sums = distinct.agg(F.count("*"), *[F.sum(F.get("vector", F.lit(k))) for k in range(width)]).first()
    sums, factors, product = np.array([s or 0 for s in sums], np.int64), [], np.eye(width)

    def orthogonalised(vectors: np.ndarray) -> np.ndarray:
        rows = vectors - sums / n
        for factor in factors:
            rows = solve(rows, factor)
        return rows

    for _ in range(max_passes if n > 1 else 0):
        now = gram(distinct, orthogonalised, width)
        if not now.any() or factors and abs(now @ now - now).max() < tolerance * width:
            break  # orthonormal, but for directions in which nothing varies
        shift = 4 * width * np.finfo(float).eps * np.trace(now)
        factors.append(np.linalg.cholesky(now + shift * np.eye(width)).T)
        product = factors[-1] @ product
    _, scales, directions = np.linalg.svd(product)
    eigenvalues = scales ** 2 / max(n, 1)
    varied = scales > 1e-9 * scales.max(initial=0) if factors else np.zeros(width, bool)
    largest = np.take_along_axis(directions, abs(directions).argmax(1)[:, None], 1)
    keep = np.flatnonzero(varied)[:count]
    return Whitening(n, sums, (directions * np.sign(largest))[keep], eigenvalues[keep], eigenvalues[keep] / eigenvalues[varied].sum())


def whiten(vectors: DataFrame, count: int = 4, scale: int = 256, vec_id: str = "vec_id",
           embedding: str = "embedding") -> DataFrame:
    """One row per vector and component: ``vec_id``, ``component`` from 1, and the value ``whitened``.

    Components become ``floor(scale * x)``. The fit counts equal vectors once; repeated rows are
    whitened each for itself. ``n`` is the number of distinct vectors, ``deviation`` the exact
    squared distance from their mean times n squared, ``explained`` the component's share of the
    variance, and ``identity_error`` how far the covariance of the whitened fit is from the identity.

    Vectors that are NULL, or hold NULL or non-finite components, take no part; shorter ones count as
    padded with zeros. Without variance, as with a single vector, there are no components and no rows.
    """
    ship_package(vectors.sparkSession)
    rows = stage(vectors.select(F.col(vec_id).alias("vec_id"), whole_numbers(F.col(embedding), scale).alias("vector")).where(
        "vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"), "whitening-integers")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    padded = F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width)), 1, width)
    rows = rows.withColumn("vector", padded)
    distinct = stage(rows.select("vector").distinct(), "whitening-fit")
    model = fit(distinct, width, count)
    found = len(model.components)
    spread = gram(distinct, model.project, found) / max(model.n, 1) if found else np.zeros((0, 0))
    error = float(abs(spread - np.eye(found)).max(initial=0))

    @F.arrow_udf("deviation DECIMAL(38,0), whitened ARRAY<DOUBLE>")
    def measure(batch: pa.Array) -> pa.Array:
        values = matrix(batch)
        ends = pa.array(np.arange(0, len(values) * found + 1, found, dtype=np.int32)) if found else pa.array([0] * (len(values) + 1), pa.int32())
        whitened = pa.ListArray.from_arrays(ends, pa.array(model.project(values).ravel()))
        return pa.StructArray.from_arrays([pa.array(model.deviations(values), pa.decimal128(38, 0)), whitened], ["deviation", "whitened"])

    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return rows.select("vec_id", measure("vector").alias("m")).select(
        "vec_id", "m.deviation", F.posexplode("m.whitened").alias("k", "whitened")).select(
        "vec_id", (F.col("k") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, "k").alias("explained"), F.lit(error).alias("identity_error"))
