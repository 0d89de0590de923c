"""Whitening of embeddings with covariances that are exact."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.steps import in_steps, matrix
from tempora.session import new_location

_WHITENED = "vec_id long, deviation decimal(38,0), whitened array<double>"


def whiten(vectors: DataFrame, components: int = 8, scale: int = 1024) -> DataFrame:
    """Project vectors on their principal components, each scaled to variance 1.

    Vectors count in whole steps of 1/scale. Covariances come from variances alone: the
    squares of every centred dimension, and of every sum of two, are added up as
    integers, and var(a + b) - var(a) - var(b) is twice the covariance of a and b. Only
    these totals, one for each pair of dimensions, reach the driver.

    Returns one row for each vector and component: vec_id, component (from 1, by falling
    variance), n (vectors), deviation (squared distance from the mean, times n squared,
    exact), whitened, explained (the component's share of the variance) and identity_error
    (how far the covariance of all whitened values is from the identity, at most).

    Vectors that `in_steps` leaves out give no rows. A component without variance can't
    be whitened and is left out, so equal vectors alone, or an empty table, give no rows.
    Ids may be null or repeat: each vector has its own rows.
    """
    spark = vectors.sparkSession
    rows, length = in_steps(vectors, F.col("vec_id").cast("long").alias("vec_id"), scale=scale)
    n, *sums = _totals(rows, length, lambda steps: np.append(len(steps), steps.sum(axis=0))) or [0]
    centre = np.array([total // n for total in sums], np.int64)
    rest = np.array([total % n for total in sums], object)  # the mean is centre + rest / n
    covariance = _covariance(_totals(rows, length, lambda steps: _squares(steps - centre)), n, rest)
    values, axes = np.linalg.eigh(covariance) if n else (np.zeros(0), np.zeros((0, 0)))
    values, axes = values[::-1], axes[:, ::-1]
    some = min(components, int(np.count_nonzero(values > np.finfo(float).eps * length * values.max(initial=0))))
    scaled = axes[:, :some] / np.sqrt(values[:some])
    mean, total = (rest / max(n, 1)).astype(float), int((rest * rest).sum())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = matrix(batch, length) - centre
            squares, along = (steps * steps).sum(axis=1).tolist(), (_wide(steps, n) @ rest.astype(np.int64)).tolist()
            deviation = [n * n * a - 2 * n * b + total for a, b in zip(squares, along)]
            whitened = pa.array(list((steps - mean) @ scaled), pa.list_(pa.float64()))
            yield pa.record_batch([batch["vec_id"], pa.array(deviation, pa.decimal128(38, 0)), whitened], ["vec_id", "deviation", "whitened"])

    staged = new_location(spark, "whitened")
    rows.mapInArrow(project, _WHITENED).write.parquet(staged)
    whitened = spark.read.schema(_WHITENED).parquet(staged)
    entry = [F.col("whitened")[i] for i in range(some)]
    pairs = [(i, j) for i in range(some) for j in range(i, some)]
    found = whitened.agg(F.count("*"), *(F.covar_pop(entry[i], entry[j]) for i, j in pairs)).first()[1:]
    error = max((abs(value - (i == j)) for value, (i, j) in zip(found, pairs)), default=0.0)
    explained = F.array(*(F.lit(float(value / values.sum())) for value in values[:some])).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"),
    )


def _wide(values: np.ndarray, factor: int) -> np.ndarray:
    """The values as Python integers where 64 bits can't hold a row's sum of them times `factor`."""
    return values.astype(object) if values.size and int(np.abs(values).max()) * factor * values.shape[1] >= 1 << 62 else values


def _squares(centred: np.ndarray) -> np.ndarray:
    """Sums over all rows of a², and of (a + b)² for each later dimension b, dimension by dimension."""
    found, columns = [], np.ascontiguousarray(centred.T)
    if columns.size and int(np.abs(columns).max()) ** 2 * 4 * columns.shape[1] >= 1 << 62:
        columns = columns.astype(object)
    for i in range(len(columns)):
        sums = columns[i:].copy()
        sums[1:] += columns[i]
        found.append((sums * sums).sum(axis=1))
    return np.concatenate(found)


def _covariance(squares: list[int], n: int, rest: np.ndarray) -> np.ndarray:
    """The covariance matrix from the totals of `_squares`, which were centred up to rest / n."""
    size = len(rest)
    spread = np.zeros((size, size), object)
    spread[np.triu_indices(size)] = squares
    variances = [n * spread[i, i] - rest[i] ** 2 for i in range(size)]
    covariance = np.zeros((size, size))
    for i in range(size):
        covariance[i, i] = Fraction(variances[i], n * n)
        for j in range(i + 1, size):
            both = n * spread[i, j] - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = Fraction(both - variances[i] - variances[j], 2 * n * n)
    return covariance


def _totals(rows: DataFrame, length: int, statistics: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Integers that `statistics` gives for a block of vectors, added up over all of them."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(statistics(matrix(batch, length)).astype(object) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist(), pa.decimal128(38, 0))], ["at", "total"])

    totals = rows.select("steps").mapInArrow(add, "at int, total decimal(38,0)").groupBy("at").agg(F.sum("total").alias("total"))
    return [int(row["total"]) for row in sorted(totals.collect())]
