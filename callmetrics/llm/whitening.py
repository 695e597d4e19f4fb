"""Whitening of embeddings: uncorrelated components of equal variance.

The leading eigenvectors of the covariance come from subspace iteration.  The
covariance is never formed: each pass over the rows multiplies it with a
thin block of vectors.  Between two Rayleigh-Ritz steps a Chebyshev polynomial of
the covariance, evaluated by its recurrence with one pass a degree, damps all that
belongs to eigenvalues below those of the block.  The iteration ends when the
residuals certify the wanted vectors.

Vectors are turned into integers first, so that means and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmetrics.llm.common import saved, table

SCALE, SHIFT = 1024, 100_000
"""A component ``c`` becomes the integer ``floor(SCALE * c) + SHIFT``."""


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


@dataclass
class Covariance:
    """The covariance (divisor ``n``) of integer vectors, as an operator: rows are centred, then multiplied."""

    rows: DataFrame  # (x array<long>)
    n: int
    sums: np.ndarray

    def __matmul__(self, block: np.ndarray) -> np.ndarray:
        """The covariance times a block of column vectors, by one pass over the rows.

        Each task adds up its rows; Spark adds the tasks' sums, a row for each dimension.
        """
        return self._summed(lambda centred: centred.T @ (centred @ block), *block.shape)

    def of_projected(self, axes: np.ndarray) -> np.ndarray:
        """Covariance of the rows' projections on ``axes``."""

        def products(centred: np.ndarray) -> np.ndarray:
            projected = centred @ axes
            return projected.T @ projected

        return self._summed(products, axes.shape[1], axes.shape[1])

    def trace(self) -> float:
        return float(self._summed(lambda centred: np.array([[(centred**2).sum()]]), 1, 1)[0, 0])

    def _summed(self, products, height: int, width: int) -> np.ndarray:
        n, sums = self.n, self.sums

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((height, width))
            for batch in batches:
                x = _matrix(batch.column(0), len(sums))
                total += products((n * x - sums) / n)
            yield pa.RecordBatch.from_arrays([pa.array(range(height), pa.int32()), *map(pa.array, total.T)], names=["i", *columns])

        columns = [f"c{j}" for j in range(width)]
        parts = self.rows.select("x").mapInArrow(add, ", ".join(["i int", *(f"{c} double" for c in columns)]))
        found = parts.groupBy("i").agg(*[F.sum(c).alias(c) for c in columns]).toPandas().sort_values("i")
        return found[columns].to_numpy() / n if len(found) else np.zeros((height, width))


def leading_eigenpairs(matrix, size: int, count: int, spare: int = 24, degree: int = 10, tolerance: float = 1e-13, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``matrix`` is symmetric without negative eigenvalues and needs only ``@``.  A pair is certified when its
    residual is at most ``tolerance`` times its eigenvalue, or falls no further where rounding allows
    no better.  If that isn't reached in ``rounds`` filters, an error is raised.
    """
    width = min(size, count + spare)
    block = np.linalg.qr(np.random.default_rng(5).normal(size=(size, width)))[0]
    best = np.inf
    for _ in range(rounds):
        image = matrix @ block
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        errors = np.linalg.norm(image - block * values, axis=0)[:count]
        residual = (errors / np.maximum(values[:count], 1e-300)).max()
        as_exact_as_can_be = residual > best / 2 and errors.max() <= 10 * tolerance * values[0]
        if residual <= tolerance or as_exact_as_can_be:
            return values[:count], block[:, :count]
        best = min(best, residual)
        # Chebyshev polynomials stay within 1 between 0 and the smallest Ritz value, and grow fast above it.
        half = max(values[-1], 1e-12 * values[0]) / 2
        # A filter that lifts the largest value too far above the others would drown them in its rounding errors.
        steps = min(degree, max(2, int(25 / np.arccosh(max(values[0] / half - 1, 1 + 1e-9)))))
        earlier, now = block, image / half - block
        for _ in range(2, steps + 1):
            earlier, now = now, 2 * ((matrix @ now) / half - now) - earlier
        block = np.linalg.qr(now)[0]
    raise ArithmeticError(f"eigenvectors not certified: residual {best:.1e}")


def _whitened(rows: DataFrame, n: int, size: int, count: int) -> DataFrame | None:
    """Components of vectors of one length; None if they are all alike."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((_matrix(batch.column(0), size).sum(axis=0) for batch in batches), np.zeros(size, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total, pa.int64())], names=["i", "s"])

    sums = rows.select("x").mapInArrow(add, "i int, s long").groupBy("i").agg(F.sum("s").alias("s")).toPandas().sort_values("i")["s"].to_numpy(np.int64)
    covariance = Covariance(rows, n, sums)
    values, axes = leading_eigenpairs(covariance, size, min(count, size))
    real = values > 1e-12 * max(values[0], 1e-300)
    if not real.any():
        return None
    values, axes = values[real], axes[:, real] / np.sqrt(values[real])
    share = (values / covariance.trace()).tolist()
    error = float(np.abs(covariance.of_projected(axes) - np.eye(len(values))).max())
    whole = sums // n
    rest = sums - n * whole

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), size)
            y = x - whole
            # The squares of n * x - sums can exceed 64 bits, their parts don't.
            squares, mixed = ((y**2).sum(axis=1)).astype(object), (y @ rest).astype(object)
            deviation = n * n * squares - 2 * n * mixed + int((rest.astype(object) ** 2).sum())
            projected = (n * x - sums) / n @ axes
            lists = pa.ListArray.from_arrays(pa.array(range(0, projected.size + 1, len(values)), pa.int32()), pa.array(projected.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(str, deviation), pa.string()), lists], names=["id", "deviation", "parts"])

    found = rows.mapInArrow(project, f"id {rows.schema['id'].dataType.simpleString()}, deviation string, parts array<double>")
    return found.select("id", "deviation", F.posexplode("parts").alias("at", "whitened")).select(
        "id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        "whitened", F.get(F.array(*map(F.lit, share)), F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whiten(vectors: DataFrame, count: int = 8, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)`` for every usable vector and component.

    Of ``n`` vectors ``x`` (as integers) with sums ``S``, ``deviation`` is the sum of ``(n * x - S)**2``, ``whitened`` the projection of
    ``x - S / n`` on the component over its standard deviation, ``explained`` the component's share of all variance,
    and ``identity_error`` how far the covariance of ``whitened`` is from the identity.

    Null vectors and those with null or non-finite entries are left out.  Repeated rows count as often as they occur.
    Vectors of each length are whitened on their own.  Components without variance have no rows, so that
    equal vectors, a single one or an empty table give an empty result.
    """
    v = F.col(vector).cast("array<double>")
    usable = F.forall(v, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))  # NaN counts as larger
    rows = vectors.where(usable & (F.size(v) > 0)).select(F.col(id).alias("id"), F.transform(v, lambda c: F.floor(c * SCALE) + SHIFT).alias("x"))
    rows = saved(rows, "integer-vectors")
    widths = rows.groupBy(F.size("x").alias("size")).count().orderBy("size").collect()
    parts = [_whitened(rows.where(F.size("x") == w["size"]), w["count"], w["size"], count) for w in widths]
    empty = vectors.limit(0).select(
        F.col(id).alias("id"), F.lit(0).alias("component"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("decimal(38,0)").alias("deviation"),
        *[F.lit(0.0).alias(c) for c in ("whitened", "explained", "identity_error")],
    )
    return reduce(DataFrame.union, [p for p in parts if p is not None] or [empty])


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight whitened components of every embedding; a deviation beyond 64 bits is null."""
    found = whiten(table(spark, tables_dir, "embeddings"))
    return found.withColumnRenamed("id", "vec_id").withColumn("deviation", F.expr("try_cast(deviation AS long)"))
