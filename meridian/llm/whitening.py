"""Whitening of embeddings: decorrelated components of variance one.

**Covariances by polarisation.**  The covariance of two dimensions follows from variances
alone: ``2 cov(a, b) = var(a + b) - var(a) - var(b)``.  So tasks only add up squares, of
every dimension and of every sum of two dimensions.  Values are whole steps of a fixed
width, centred before they are squared, and added as integers: the sums are exact and do not
depend on how rows are spread over tasks.  The driver gets one number per pair of dimensions,
turns them into the covariance matrix and takes its eigenvectors.

Repeated vectors count once in the fit, so a vector that many rows share has no more weight
than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, StructField, StructType

from meridian.llm.texts import read_corpus_table
from meridian.session import cut_lineage, share_package

STEPS = 64
OFFSET = 1_000_000
# Steps are held to this range; no embedding comes near it.
FURTHEST = 1 << 50
COMPONENTS = 16
# Eigenvalues below this share of the largest are rounding, not directions of the data.
NEGLIGIBLE = 1e-12
# Vectors per task when sums are taken.  A task returns one sum for each pair of dimensions, which
# is worth it only for many vectors.
TASK_ROWS = 20_000
_EXACT = DecimalType(38, 0)
_WORD = 1 << 62


def in_steps(vector: Column) -> Column:
    """A vector in whole steps of 1/64 from an offset."""
    bounded = lambda c: F.greatest(F.least(F.floor(c.cast("double") * STEPS), F.lit(FURTHEST)), F.lit(-FURTHEST))
    return F.transform(vector, lambda c: bounded(c) + OFFSET)


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is complete and finite, with it ``in_steps`` as column ``steps``.

    Vectors of another length than most are dropped too; of two equally frequent lengths the
    greater one counts.
    """
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    whole = rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0)).where(F.forall(vector, finite))
    lengths = whole.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return (whole.where(F.size(vector) == F.lit(lengths["length"] if lengths else 0))
            .withColumn("steps", in_steps(F.col(vector))))


def as_matrix(column: pa.Array) -> np.ndarray:
    """Arrays of equal length as the rows of a matrix."""
    return np.asarray(column.flatten()).reshape(len(column), -1)


def exact(values: np.ndarray, factor: int = 1) -> np.ndarray:
    """Integers in a type that holds the sum of ``len(values)`` squares of their multiples."""
    largest = int(np.abs(values).max(initial=0)) * factor
    return values if largest ** 2 * values.size < _WORD else values.astype(object)


def square_sums(centred: np.ndarray) -> list[int]:
    """Sums of squares of every dimension and of every sum of two, in the order of the upper triangle."""
    centred = exact(centred, 2)
    sums: list[int] = []
    for i in range(centred.shape[1]):
        sums.append(int((centred[:, i] ** 2).sum()))
        sums += map(int, ((centred[:, i + 1:] + centred[:, i:i + 1]) ** 2).sum(axis=0))
    return sums


def _added_up(vectors: DataFrame, compute) -> list[int]:
    """Add lists of integers, one per task, position by position."""
    schema = StructType([StructField("place", IntegerType()), StructField("value", _EXACT)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = compute(as_matrix(batch.column(0)))
                total = found if total is None else [a + b for a, b in zip(total, found)]
        if total is not None:
            values = pa.array([Decimal(v) for v in total], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), values], schema.names)

    added = vectors.mapInArrow(run, schema).groupBy("place").agg(F.sum("value").cast(_EXACT).alias("value"))
    return [int(r["value"]) for r in added.orderBy("place").collect()]


@dataclass
class Whitening:
    """A fitted transformation: ``rows`` vectors with the per-dimension ``sums``, and the
    unit eigenvectors of their covariance (columns of ``axes``) by falling eigenvalue."""

    rows: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, steps: np.ndarray) -> np.ndarray:
        """``rows`` times each value's distance from the mean, as exact integers."""
        near = [s // self.rows for s in self.sums]
        rest = np.array([s - n * self.rows for s, n in zip(self.sums, near)], np.int64)
        close = exact(steps - np.array(near, np.int64), self.rows + 1)
        return close * self.rows - rest

    def components(self, centred: np.ndarray) -> np.ndarray:
        """Whitened components of centred vectors, one row each."""
        return (centred / self.rows).astype(np.float64) @ self.axes / np.sqrt(self.variances)


def fit(steps: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the distinct vectors of a one-column table; None if it has no rows.

    There are fewer components than asked for where the vectors vary in fewer directions.
    """
    sums = _added_up(steps, lambda m: [len(m), *(int(v) for v in exact(m).sum(axis=0))])
    if not sums:
        return None
    rows, sums = sums[0], sums[1:]
    near = np.array([s // rows for s in sums], np.int64)
    squares = iter(_added_up(steps, lambda m: square_sums(m - near)))
    # The centre was rounded down to whole steps; what is left of it is taken off exactly.
    rest = [s - int(n) * rows for s, n in zip(sums, near)]
    size = len(sums)
    scaled = [[0] * size for _ in range(size)]
    for i in range(size):
        for j in range(i, size):
            left = rest[i] if i == j else rest[i] + rest[j]
            scaled[i][j] = rows * next(squares) - left * left
    covariance = np.zeros((size, size))
    for i in range(size):
        for j in range(i, size):
            crossed = 2 * scaled[i][i] if i == j else scaled[i][j] - scaled[i][i] - scaled[j][j]
            covariance[i, j] = covariance[j, i] = crossed / (2 * rows * rows)
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > NEGLIGIBLE * max(variances.max(), 0)]
    axes = axes[:, order]
    if len(order):  # either direction of an axis is right; take the one whose largest entry is positive
        axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(order))])
    return Whitening(rows, sums, axes, variances[order], float(np.trace(covariance)))


def identity_error(steps: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    size = len(model.variances)
    schema = "place int, value double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                white = model.components(model.centred(as_matrix(batch.column(0))))
                total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size), pa.int32()), pa.array(total.ravel())], ["place", "value"])

    found = steps.mapInArrow(run, schema).groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()
    covariance = np.array([r["value"] for r in found]).reshape(size, size) / model.rows
    return float(np.abs(covariance - np.eye(size)).max(initial=0))


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """The leading whitened components of every usable vector.

    Returns one row per vector and component: the key; ``component`` from 1; ``n``, the number
    of distinct vectors fitted on; ``deviation``, the exact squared distance from the mean in
    steps, times n squared; ``whitened``; ``explained``, the component's share of the variance;
    and ``identity_error``, one value that tells how well the whole table is whitened.

    Vectors that are null or empty, that hold null or non-finite entries, or that differ in
    length from most, have no rows.  Neither has a table whose vectors are all equal, as no
    direction has any variance.  Repeated rows and null keys are returned as they come in.
    """
    share_package(rows.sparkSession)
    usable = usable_vectors(rows.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").alias("vector")), "vector")
    distinct = cut_lineage(usable.select("steps").distinct())
    distinct = distinct.coalesce(max(1, distinct.count() // TASK_ROWS))
    model = fit(distinct, components)
    schema = StructType([
        StructField(key, rows.schema[key].dataType), StructField("component", IntegerType()),
        StructField("deviation", _EXACT), StructField("whitened", DoubleType()), StructField("explained", DoubleType())])
    if model is None or not len(model.variances):
        return (rows.sparkSession.createDataFrame([], schema)
                .select(key, "component", F.lit(0).cast("bigint").alias("n"), "deviation", "whitened", "explained",
                        F.lit(0.0).alias("identity_error")))
    size = len(model.variances)
    shares = model.variances / model.total_variance

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            centred = model.centred(as_matrix(batch.column(1)))
            squared = (exact(centred) ** 2).sum(axis=1)
            each = np.repeat(np.arange(batch.num_rows), size)
            deviation = pa.array([Decimal(int(v)) for v in squared], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), batch.num_rows)),
                 deviation.take(pa.array(each)), pa.array(model.components(centred).ravel()),
                 pa.array(np.tile(shares, batch.num_rows))], schema.names)

    return (usable.select("key", "steps").mapInArrow(run, schema)
            .select(key, "component", F.lit(model.rows).cast("bigint").alias("n"), "deviation", "whitened", "explained",
                    F.lit(identity_error(distinct, model)).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 leading components of the embeddings table, with the deviation as BIGINT."""
    found = whiten(read_corpus_table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("bigint"))
