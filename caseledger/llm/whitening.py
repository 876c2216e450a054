"""Whiten embeddings by the covariance of their distinct vectors.

Vectors are rounded down to steps, and equal ones are grouped. The covariance
comes from the distinct vectors, each weighted by one or by its copies: every
task multiplies its centred vectors into one matrix, and the matrices are
added. Each distinct vector is whitened once and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseledger.llm.stored import join_back, stored


class Fit(NamedTuple):
    """What the vectors were whitened with."""

    n: int  #: total weight of the distinct vectors
    sums: list[int]  #: weighted sum of each dimension, in steps
    variances: np.ndarray  #: of the components, falling
    trace: float  #: sum of all components' variances
    identity_error: float  #: largest entry of the whitened vectors' covariance minus the identity


def steps_of(vector, steps: int = 256):
    """A vector in whole steps; null when it is null or holds anything but finite numbers."""
    numbers = F.transform(vector, lambda c: c.cast("double"))
    finite = F.forall(numbers, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(numbers, lambda c: F.floor(c * steps)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def covariance(distinct: DataFrame, column: str, weight: str, mean: np.ndarray) -> np.ndarray:
    """Weighted covariance of an array column around ``mean``; its size depends on the vectors' length alone."""
    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean) + 1, len(mean)))
        for batch in batches:
            centred = _matrix(batch.column(0)) - mean if len(batch) else np.zeros((0, len(mean)))
            weights = batch.column(1).to_numpy().astype(float)
            total[:-1] += centred.T @ (centred * weights[:, None])
            total[-1, 0] += weights.sum()
        yield _rows(enumerate(total))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, line in zip(batch.column(0).to_pylist(), _matrix(batch.column(1)) if len(batch) else ()):
                totals[i] = totals.get(i, 0.0) + line
        yield _rows(totals.items())

    schema = "line int, entries array<double>"
    parts = distinct.select(column, weight).mapInArrow(multiplied, schema)
    lines = dict(parts.repartition("line").mapInArrow(added, schema).collect())
    return np.array([lines[i] for i in range(len(mean))]) / lines[len(mean)][0]


def _rows(lines) -> pa.RecordBatch:
    lines = list(lines)
    return pa.RecordBatch.from_arrays([pa.array([i for i, _ in lines], pa.int32()),
                                       pa.array([list(x) for _, x in lines], pa.list_(pa.float64()))], ["line", "entries"])


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Squared distance of ``n * x`` from ``sums``, exact; None where a bigint can't hold it."""
    furthest = np.abs(x * float(n) - np.array(sums, dtype=float)).max(initial=0.0)
    if furthest ** 2 * x.shape[1] < 2.0 ** 62:
        return ((n * x - np.array(sums, dtype=np.int64)) ** 2).sum(1).tolist()
    exact = ((n * x.astype(object) - np.array(sums, dtype=object)) ** 2).sum(1)
    return [d if d < 2 ** 63 else None for d in exact]


def whiten(vectors: DataFrame, components: int | None = None, steps: int = 256, weigh_copies: bool = False,
           id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, Fit | None]:
    """``id_column``, ``deviation`` and ``whitened`` (array, strongest component first) of every row, and the fit.

    ``deviation`` is the exact squared distance from the mean in steps, times
    ``n`` squared; null beyond a bigint. A component without variance is
    whitened to nulls. Rows whose vector is null or holds anything but finite
    numbers are left out, and so are those of another length than most vectors
    (the longer of two equally common). Repeated rows and ids come back each;
    other columns are not read. Without a vector left there are no rows, and
    the fit is None.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).alias("row_id"), steps_of(F.col(vector_column), steps).alias("x")).where(F.size("x") > 0)
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    id_type = vectors.schema[id_column].dataType.simpleString()
    if lengths is None:
        return spark.createDataFrame([], f"`{id_column}` {id_type}, deviation bigint, whitened array<double>"), None
    rows = rows.where(F.size("x") == lengths["length"])
    distinct = stored(rows.groupBy("x").agg(F.count("*").alias("copies")), "distinct-vectors")
    weight = F.col("copies") if weigh_copies else F.lit(1)
    distinct = distinct.withColumn("weight", weight.cast("bigint"))

    totals = distinct.select("weight", F.posexplode("x")).groupBy("pos").agg(
        F.sum(F.col("col").cast("decimal(20,0)") * F.col("weight")).alias("total"), F.sum("weight").alias("n")).orderBy("pos").collect()
    n, sums = totals[0].n, [int(r.total) for r in totals]
    mean = np.array([s / n for s in sums])
    spread = covariance(distinct, "x", "weight", mean)
    values, axes = np.linalg.eigh(spread)
    values, axes = np.maximum(values[::-1], 0.0)[:components], axes[:, ::-1][:, :components]
    # What rounding leaves of a component without variance isn't one.
    real = values > values[:1] * len(mean) * np.finfo(float).eps
    scaled = np.where(real, axes / np.sqrt(np.where(real, values, 1.0)), np.nan)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(0))
            made = (x - mean) @ scaled
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * made.shape[1], pa.int32()), pa.array(made.ravel(), from_pandas=True))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_deviations(x, n, sums), pa.int64()), lists],
                                             ["x", "copies", "weight", "deviation", "whitened"])

    done = stored(distinct.mapInArrow(whitened, "x array<bigint>, copies bigint, weight bigint, deviation bigint, whitened array<double>"),
                  "whitened-vectors")
    error = 0.0
    if real.any():
        found = done.select(F.slice("whitened", 1, int(real.sum())).alias("whitened"), "weight")
        centre = found.select("weight", F.posexplode("whitened")).groupBy("pos").agg(
            (F.sum(F.col("col") * F.col("weight")) / n).alias("mean")).orderBy("pos").collect()
        error = float(np.abs(covariance(found, "whitened", "weight", np.array([r["mean"] for r in centre])) - np.eye(int(real.sum()))).max())
    back = join_back(rows, done, ["x"], "copies", int(lengths["count"]))
    return (back.select(F.col("row_id").alias(id_column), "deviation", "whitened"),
            Fit(n, sums, values, float(np.trace(spread)), error))
