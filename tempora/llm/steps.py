"""Vectors of floating-point numbers as whole steps, for operators that count exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.batches import ready_workers
from tempora.session import new_location

#: Components must be smaller than this, so that squares of steps stay within 64 bits.
LARGEST = 1 << 16


def in_steps(vectors: DataFrame, *columns: str, scale: int = 1024) -> tuple[DataFrame, int]:
    """The vectors in whole steps of 1/scale, rounded down, and their common length.

    Returns the named columns and `steps` (array<int>), written once and read again by
    every later pass. Vectors that are null or empty, or hold null or non-finite
    components, are left out, and so are those of another length than most. A
    component of 65,536 or more raises an error.
    """
    spark = vectors.sparkSession
    ready_workers(spark)
    usable = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c.cast("double")) < F.lit(float("inf"))))
    refused = F.raise_error(F.lit(f"a vector component of {LARGEST} or more")).cast("int")
    steps = F.transform("embedding", lambda c: F.when(F.abs(c) < LARGEST, F.floor(c.cast("double") * scale).cast("int")).otherwise(refused))
    staged = new_location(spark, "steps")
    vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & usable).select(*columns, steps.alias("steps")).write.parquet(staged)
    rows = spark.read.parquet(staged)
    length = F.size("steps").alias("length")
    most = rows.groupBy(length).count().orderBy(F.desc("count"), F.desc("length")).first()
    common = most["length"] if most else 0
    return rows.where(F.size("steps") == common), common


def matrix(batch: pa.RecordBatch, length: int) -> np.ndarray:
    """The steps of a batch, one vector a row."""
    return batch["steps"].flatten().to_numpy().reshape(-1, length).astype(np.int64)
