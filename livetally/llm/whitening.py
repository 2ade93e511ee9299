"""Whitening of embeddings with covariances recovered from variances.

The covariance of two dimensions follows from three variances:
2 cov(i, j) = var(i + j) - var(i) - var(j). So the only statistics gathered from the
vectors are sums of squares, of every dimension and of the sum of every pair of dimensions.
Vectors are rounded to a fixed grid first, which makes all of these sums exact whole
numbers that don't depend on how the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livetally.llm.tables import store

GRID = 64  # grid steps per unit
SHIFT = 1_000_000
COMPONENTS = 16
LARGEST = 2.0**50  # entries from this size on have no place on the grid
BLOCK_ROWS = 1024


@dataclass(frozen=True)
class Whitening:
    """The fitted transformation: whole-number means, components and their variances."""

    rows: int
    sums: list[int]
    directions: np.ndarray  # one column for each component, in order of falling variance
    variances: np.ndarray
    total_variance: float


def on_grid(vectors: DataFrame) -> DataFrame:
    """vec_id and the vector as whole grid steps x, without null and empty vectors and those with entries that are no such steps."""
    number = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST)
    values = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = values.filter(F.coalesce((F.size("embedding") > 0) & F.forall("embedding", number), F.lit(False)))
    return usable.select("vec_id", F.transform("embedding", lambda c: F.floor(c * GRID).cast("long") + SHIFT).alias("x"))


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """List entries as a matrix with one row for each vector."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    if len(values) != len(column) * dimensions or (len(column) and set(column.value_lengths().unique().to_pylist()) != {dimensions}):
        raise ValueError("all vectors must have the same length")
    return values.reshape(len(column), dimensions)


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for low in range(0, batch.num_rows, BLOCK_ROWS):
            yield _matrix(batch.column("x").slice(low, BLOCK_ROWS), dimensions)


def _totals(fit: DataFrame, size: int, dimensions: int, part) -> list[int]:
    """Exact sums over all vectors of the ``size`` whole numbers that ``part`` gives for a block of them."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=object)
        for block in _blocks(batches, dimensions):
            total += part(block)
        yield pa.record_batch({"place": pa.array(range(size), pa.int32()), "total": pa.array([str(value) for value in total])})

    partial = fit.select("x").mapInArrow(sums, "place int, total string")
    rows = partial.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("place").collect()
    return [int(row.total) for row in rows]


def fit_whitening(fit: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the transformation from the grid vectors ``x``, each row counted once; None without rows.

    Components whose variance is zero up to rounding are left out, as nothing can be
    scaled to one along them. What reaches the driver grows with the square of the dimensions alone.
    """
    first = fit.select(F.size("x").alias("dimensions")).first()
    if first is None:
        return None
    dimensions = first.dimensions
    rows, *sums = _totals(fit, dimensions + 1, dimensions, lambda x: np.concatenate([[len(x)], x.sum(axis=0)]).astype(object))
    center = np.array([round(total / rows) for total in sums])
    rest = [total - rows * int(middle) for total, middle in zip(sums, center, strict=True)]  # what whole-number centering leaves
    left, right = np.triu_indices(dimensions)

    def squares(x: np.ndarray) -> np.ndarray:
        centered = x - center
        if len(x) and np.abs(centered).max() >= 1 << 25:  # beyond this a block's squares could overflow
            centered = centered.astype(object)
        found = []
        for i in range(dimensions):
            pairs = centered[:, i:] + centered[:, i : i + 1]
            pairs[:, 0] = centered[:, i]  # the dimension itself comes first
            found.append((pairs * pairs).sum(axis=0))
        return np.concatenate(found).astype(object)

    # rows**2 times each variance, as exact whole numbers
    spreads = np.zeros((dimensions, dimensions), dtype=object)
    for i, j, total in zip(left.tolist(), right.tolist(), _totals(fit, len(left), dimensions, squares), strict=True):
        mean = rest[i] if i == j else rest[i] + rest[j]
        spreads[i, j] = rows * total - mean * mean
    covariance = np.zeros((dimensions, dimensions))
    for i, j in zip(left.tolist(), right.tolist(), strict=True):
        shared = spreads[i, j] if i == j else spreads[i, j] - spreads[i, i] - spreads[j, j]
        covariance[i, j] = covariance[j, i] = shared / (rows * rows * (1 if i == j else 2))
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > max(variances.max(), 0) * dimensions * np.finfo(float).eps]
    return Whitening(rows, sums, directions[:, order], variances[order], float(np.trace(covariance)))


def _whitener(model: Whitening):
    """Function from grid vectors to their exact deviations from the mean and their whitened components."""
    whole = np.array([total // model.rows for total in model.sums])
    rest = np.array([total % model.rows for total in model.sums], dtype=object)
    fraction = rest.astype(np.float64) / model.rows
    scaled = model.directions / np.sqrt(model.variances)

    def whiten(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x - whole, ((x - whole) - fraction) @ scaled

    return whiten, rest


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """The largest entry, in size, of the whitened vectors' measured covariance less the identity."""
    count, dimensions = model.directions.shape[1], len(model.sums)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whiten, _ = _whitener(model)
        total = np.zeros((count, count))
        for block in _blocks(batches, dimensions):
            white = whiten(block)[1]  # its mean is zero
            total += white.T @ white
        yield pa.record_batch({"place": pa.array(range(count * count), pa.int32()), "total": pa.array(total.ravel())})

    rows = fit.select("x").mapInArrow(products, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()
    covariance = np.array([row.total for row in rows]).reshape(count, count) / model.rows
    return float(np.abs(covariance - np.eye(count)).max()) if count else 0.0


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector along the ``components`` directions of largest variance, scaled to variance one.

    ``vectors`` has vec_id and embedding; other columns are ignored. Null and empty vectors and those
    with null, undefined or infinite entries (or any from 2**50 on) are dropped. Entries are floored
    to steps of 1/64. The transformation is learned from the distinct vectors, so copies don't count,
    and applied to every row. All vectors must have the same length.

    Returns for each row and component: vec_id, component (from 1), n (distinct vectors),
    deviation (exact sum over all dimensions of the squared distance, in steps, from the mean,
    times n squared; decimal, null beyond 38 digits), whitened, explained (share of all
    variance) and identity_error (how far the whitened covariance is from the identity, the same in
    all rows). Directions without variance give no rows, so equal vectors alone give none.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    rows = on_grid(vectors)
    fit = store(rows.select("x").distinct(), "vectors")
    model = fit_whitening(fit, components)
    if model is None:
        return spark.createDataFrame([], schema)
    error, count = identity_error(fit, model), model.directions.shape[1]
    explained = model.variances / model.total_variance if count else model.variances

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        project, rest = _whitener(model)
        remainder = int((rest * rest).sum())
        for batch in batches:
            for low in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(low, BLOCK_ROWS)
                distance, white = project(_matrix(part.column("x"), len(model.sums)))
                exact = distance.astype(object)
                squared = model.rows**2 * (exact * exact).sum(axis=1) - 2 * model.rows * (exact * rest).sum(axis=1) + remainder
                deviation = [str(value) if value < 10**38 else None for value in squared]
                size = part.num_rows
                yield pa.record_batch(
                    {
                        "vec_id": part.column("vec_id").take(pa.array(np.repeat(np.arange(size), count))),
                        "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), size)),
                        "deviation": pa.array(np.repeat(np.array(deviation, dtype=object), count), pa.string()),
                        "whitened": pa.array(white.ravel()),
                        "explained": pa.array(np.tile(explained, size)),
                    }
                )

    found = rows.mapInArrow(apply, "vec_id long, component int, deviation string, whitened double, explained double")
    return found.select(
        "vec_id",
        "component",
        F.lit(model.rows).cast("long").alias("n"),
        F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        "whitened",
        "explained",
        F.lit(error).alias("identity_error"),
    )
