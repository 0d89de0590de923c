"""Time buckets that split a hot key's history across many tasks.

A window partitioned by key alone sends all rows of one key to one task; with
a key holding a third of the data that task holds a third of the data. The
operators here partition by (key, bucket) instead, where a bucket is a
range of an ordinal (microseconds for timestamps, the value itself for
sequence numbers), and carry the state of earlier buckets across explicitly.

Buckets hold equal numbers of rows, so a burst of rows gets as many buckets as
the same rows spread over a week.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows of all keys together that one bucket should hold at most; a key with a
# third of the data then puts at most this many rows into one window partition.
TARGET_ROWS_PER_BUCKET = 2_000_000

# So many buckets at most: their edges are part of the plan, and what is carried from
# bucket to bucket is one row for each key and bucket. Beyond it buckets grow.
MOST_BUCKETS = 1 << 16


def ordinal(df: DataFrame, name: str) -> Column:
    """A BIGINT that orders like the column: microseconds for timestamps."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(name).cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(name)).cast("bigint")
    return F.col(name).cast("bigint")


@dataclass(frozen=True)
class Buckets:
    """Ranges of an ordinal: between `edges`, or each `width` wide; one for all values without either."""

    edges: tuple[int, ...] = ()
    width: int | None = None

    def single(self) -> bool:
        """True when all values fall into one bucket."""
        return not self.edges and self.width is None

    def of(self, value: Column) -> Column:
        """Number of the bucket of an ordinal, in ascending order."""
        if self.width is not None:
            return F.floor(value / F.lit(self.width)).cast("bigint")
        if not self.edges:
            return F.lit(0).cast("bigint")
        # Binary search for the number of edges at or below the value; a place beyond the last edge is NULL.
        edges = _constants(self.edges, "bigint")
        steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(self.edges).bit_length()))))
        return F.aggregate(
            steps, F.lit(0), lambda found, step: F.when(F.get(edges, found + step - 1) <= value, found + step).otherwise(found)
        ).cast("bigint")


def as_buckets(width: int | Buckets) -> Buckets:
    """Buckets of a fixed width, or those given."""
    return width if isinstance(width, Buckets) else Buckets(width=width)


def choose_buckets(*parts: tuple[DataFrame, Column], target: int = TARGET_ROWS_PER_BUCKET) -> Buckets:
    """Buckets that hold about `target` rows of all inputs together.

    Inputs of up to `target` rows are only counted. For larger ones the edges are
    approximate quantiles; they alone reach the driver. Rows of one instant share a bucket.
    """
    total = sum(df.count() for df, _ in parts)
    if total <= target:
        return Buckets()
    count = min(MOST_BUCKETS, -(-total // target))
    values = None
    for df, value in parts:
        own = df.select(value.alias("value"))
        values = own if values is None else values.unionByName(own)
    shares = _constants([i / count for i in range(1, count)], "double")
    edges = values.agg(F.percentile_approx("value", shares, 10 * count)).first()[0]
    return Buckets(tuple(sorted(set(edges or ()))))


def _constants(values: Sequence[float], kind: str) -> Column:
    """An array of many constants as one expression, where `F.array` would need one for each."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")
