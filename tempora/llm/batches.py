"""Shared pieces of the operators that run Python on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.session import ship_package

BATCH_BYTES = 4 << 20


def ready_workers(spark: SparkSession) -> None:
    """Ship this package to Python workers and limit Arrow batches by bytes, so that long texts fit there.

    Spark limits batches by rows alone unless told otherwise. The setting changes
    memory use only, never a result, and stays on for the session because
    plans read it when they run.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def text_key(text) -> F.Column:
    """A hash that tells rows with the same id but different texts apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def same_document(left: DataFrame, right: DataFrame) -> F.Column:
    """Join condition on (doc_id, text_key); rows without an id match by their text."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_key"] == right["text_key"])


def strings(column: pa.Array) -> pa.LargeStringArray:
    """A text column with nulls as empty texts and 64-bit offsets."""
    return pc.fill_null(column.cast(pa.large_string()), "")


def text_bytes(column: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts as one array, and where each text starts and ends in it."""
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def by_bytes(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold about `limit` bytes; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.nan_to_num(pc.binary_length(batch[column]).to_numpy(zero_copy_only=False).astype(float))
        total, start = 0.0, 0
        for row, size in enumerate(sizes):
            if row > start and total + size > limit:
                yield batch.slice(start, row - start)
                total, start = 0.0, row
            total += size
        yield batch.slice(start)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup batches sorted by integer `keys` so that no group is cut between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows, bool)
        for key in keys:
            values = batch[key].to_numpy(zero_copy_only=False)
            changed[1:] |= values[1:] != values[:-1]
            if held:
                changed[0] |= held[-1][key][-1].as_py() != values[0]
        cuts = np.flatnonzero(changed)
        if len(cuts) and (held or cuts[-1]):
            if cuts[-1]:
                held.append(batch.slice(0, cuts[-1]))
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(cuts[-1] if len(cuts) else 0))
    if held:
        yield pa.Table.from_batches(held)


def group_ends(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Row numbers at which a group of `keys` starts, and the number of rows at the end."""
    changed = np.ones(table.num_rows, bool)
    changed[1:] = False
    for key in keys:
        values = table[key].to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(changed), table.num_rows)
