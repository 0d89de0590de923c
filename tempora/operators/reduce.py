"""Keyed reductions: keep one row per key, chosen by an ordering.

Both are `groupBy(...).agg(max_by(...))`, so Spark plans a partial aggregate
before the shuffle: a key holding a third of all rows is first reduced to one
row per input partition, and no task ever receives the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def last_by(df: DataFrame, keys: str | Sequence[str], order: str | Sequence[str]) -> DataFrame:
    """One row per key: all columns of the row with the greatest `order` tuple.

    NULL keys form groups of their own, as in GROUP BY. Rows tied on `order`
    must be identical for the result to be deterministic; the feeds promise
    this for their sequence numbers.
    """
    keys = _names(keys)
    order = _names(order)
    cols = df.columns
    ordering = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), ordering).alias("_row"))
    return picked.select("_row.*")


def last_write(df: DataFrame, keys: str | Sequence[str], seq: str) -> DataFrame:
    """Last-write-wins deduplication: per key, the row with the greatest sequence number."""
    return last_by(df, keys, seq)


def distinct_messages(df: DataFrame, seq: str, count_as: str | None = None) -> DataFrame:
    """Collapse exact re-deliveries, which share a sequence number, to one row each.

    With `count_as`, adds how many input rows carried each sequence number.
    """
    cols = df.columns
    aggs = [F.first(F.struct(*[F.col(c) for c in cols])).alias("_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(seq).agg(*aggs).select("_row.*", *([count_as] if count_as else []))
    return out
