"""Whitened embeddings, with the covariance taken from squares alone.

The variance of a sum of two dimensions holds their covariance:
2 cov(i, j) = var(i + j) - var(i) - var(j). So one pass adds up the squared
centred values of every dimension and of every sum of two dimensions, in whole
numbers, and the matrix for the eigenvectors follows from differences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.llm.scaled_vectors import matrix, scaled
from pricewell.session import stage

# Squares of greater values are added up as Python integers, which have no limit.
_SAFE = 1 << 22
# Eigenvalues below this share of the total variance count as zero.
_FLAT = 1e-12


def _summed(parts: DataFrame) -> np.ndarray:
    """A square table of totals from rows (i, j, value); its size depends on the dimensions alone."""
    rows = parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect()
    size = max(r.i for r in rows) + 1
    table = np.zeros((size, size), object)
    for r in rows:
        table[r.i, r.j] = table[r.j, r.i] = int(r.value) if r.value == int(r.value) else float(r.value)
    return table


def _squares(vectors: DataFrame, centre: np.ndarray) -> DataFrame:
    """Rows (i, i, squares of dimension i) and (i, j, squares of the sum of i and j), a set for each task."""
    dims = len(centre)
    upper = np.triu_indices(dims)

    def run(batches):
        total = np.zeros((dims, dims), object)
        for batch in batches:
            x = matrix(batch.column("x")) - centre
            if len(x) and np.abs(x).max() >= _SAFE:
                x = x.astype(object)
            for i in range(dims):
                sums = x[:, i:] + x[:, i : i + 1]
                sums[:, 0] = x[:, i]
                total[i, i:] += (sums * sums).sum(axis=0)
        values = pa.array([int(v) for v in total[upper]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(upper[0]), pa.array(upper[1]), values], names=["i", "j", "value"])

    return vectors.mapInArrow(run, "i bigint, j bigint, value decimal(38,0)")


def covariance(squares: np.ndarray, left: np.ndarray, n: int) -> np.ndarray:
    """The covariance matrix from the summed squares, and from the sums `left` that rounded centres leave."""

    def exact(i: int, j: int) -> int:
        """n^3 times the variance of dimension i, or of the sum of i and j."""
        over = left[i] if i == j else left[i] + left[j]
        return n * n * squares[i, j] - n * over * over

    dims = len(left)
    own = [exact(i, i) for i in range(dims)]
    return np.array(
        [[own[i] / n**3 if i == j else (exact(i, j) - own[i] - own[j]) / (2 * n**3) for j in range(dims)] for i in range(dims)]
    )


def whitened_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4
) -> DataFrame:
    """Project embeddings on the leading principal components, each scaled to variance one.

    A component x of an embedding counts as floor(256 * x). The covariance is
    taken over the distinct vectors, so that copies carry no weight. One row for
    each embedding and component: id_col, component (from 1, by falling
    variance), n (distinct vectors), deviation (n^2 times the squared distance
    from the mean; null if too large for a long), whitened, explained (the
    component's share of the variance) and identity_error (how far the whitened
    values of the distinct vectors are from unit covariance).

    Vectors that are null, empty, or hold a null or a number that isn't finite
    are dropped, and so are those of another length than most have. Rows that
    repeat stay, also without an id. Along a component without variance,
    whitened is null. An empty table gives no rows.
    """
    id_type = rows.schema[id_col].dataType.simpleString()
    out_type = (
        f"`{id_col}` {id_type}, component int, n bigint, deviation bigint, "
        "whitened double, explained double, identity_error double"
    )
    every = rows.select(F.col(id_col).alias("id"), scaled(F.col(vector_col)).alias("x")).where("size(x) > 0")
    lengths = every.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if lengths is None:
        return rows.sparkSession.createDataFrame([], out_type)
    dims = lengths.dims
    vectors = every.where(F.size("x") == dims)
    distinct = stage(vectors.select("x").distinct(), "distinct-vectors")

    n = distinct.count()
    sums = distinct.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("s"))
    total = np.array([int(r.s) for r in sums.orderBy("i").collect()], object)
    centre = np.array([int(s) // n for s in total], np.int64)
    left = total - centre.astype(object) * n
    cov = covariance(_summed(_squares(distinct, centre)), left, n)

    values, axes = np.linalg.eigh(cov)
    k = min(components, dims)
    values, axes = values[::-1][:k], axes[:, ::-1][:, :k]
    spread = float(np.trace(cov))
    flat = values <= _FLAT * spread
    scale = np.where(flat, np.nan, 1 / np.sqrt(np.where(flat, 1, values)))
    rest = np.array([int(s) / n for s in left])

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - rest) @ axes * scale

    def products(batches):
        found = np.zeros((k, k))
        for batch in batches:
            w = np.nan_to_num(project(matrix(batch.column("x"))))
            found += w.T @ w
        i, j = np.triu_indices(k)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(found[i, j])], names=["i", "j", "value"])

    unit = np.array(_summed(distinct.mapInArrow(products, "i bigint, j bigint, value double")), float) / n
    error = float(np.abs(unit - np.diag((~flat).astype(float))).max())
    explained = values / spread if spread else np.full(k, np.nan)
    over = np.array([int(s) for s in left], np.int64)
    constant = sum(int(s) ** 2 for s in left)

    def run(batches):
        for batch in batches:
            x = matrix(batch.column("x"))
            y = x - centre
            y = y.astype(object) if len(y) and np.abs(y).max() >= _SAFE else y
            far = [n * n * int(a) - 2 * n * int(b) + constant for a, b in zip((y * y).sum(axis=1), y @ over, strict=True)]
            rows_, parts = np.repeat(np.arange(len(x)), k), np.tile(np.arange(k), len(x))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(rows_)),
                    pa.array(parts + 1, pa.int32()),
                    pa.array(np.full(len(parts), n)),
                    pa.array([v if v < 2**63 else None for v in far], pa.int64()).take(pa.array(rows_)),
                    pa.array(project(x).ravel(), from_pandas=True),
                    pa.array(explained[parts], from_pandas=True),
                    pa.array(np.full(len(parts), error)),
                ],
                names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.mapInArrow(run, out_type)
