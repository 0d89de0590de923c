"""Versioned tables built from an append-only history.

A history row of key `k` at time `t` is a version of `k` in force from `t`
until the key's next version. Of rows sharing a key and time only the one with
the greatest sequence number is a version, so versions never overlap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.functions.time import utc_instant
from tempora.operators.buckets import Buckets, choose_buckets, ordinal
from tempora.operators.neighbours import neighbour
from tempora.operators.reduce import _names, last_by


def history_buckets(history: DataFrame, time: str) -> Buckets:
    """Buckets for per-key windows over a history, from one scan of its time column."""
    o = ordinal(history, time)
    return choose_buckets((history.select(o.alias("_o")), F.col("_o")))


def _not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def version_rows(
    history: DataFrame, keys: str | Sequence[str], time: str, seq: str
) -> DataFrame:
    """The rows that are versions: NULL key or time dropped, one row per (key, time).

    Exact re-deliveries collapse because the greatest sequence number of a
    (key, time) group is one row value.
    """
    keys = _names(keys)
    valid = history.where(_not_null([*keys, time]))
    return last_by(valid, [*keys, time], seq)


def versions(
    history: DataFrame,
    keys: str | Sequence[str],
    time: str,
    seq: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    width: int | Buckets | None = None,
) -> DataFrame:
    """Turn a history into versions with `[valid_from, valid_to)` intervals.

    `valid_to` is the key's next version time, NULL for the current version.
    Duplicates collapse in the partial aggregate of `version_rows`; the next
    version is found per (key, time bucket), so a hot key is spread out.
    """
    keys = _names(keys)
    if width is None:
        width = history_buckets(history, time)
    v = version_rows(history, keys, time, seq)
    nxt = neighbour(v, keys, time, time, "_next", "next", width)
    return (
        nxt.withColumn(valid_to, F.col("_next.v"))
        .drop("_next")
        .withColumnRenamed(time, valid_from)
    )


def snapshot_as_of(
    history: DataFrame, keys: str | Sequence[str], time: str, seq: str, instant: Column | str
) -> DataFrame:
    """Each key's row in force at `instant`: greatest (time, seq) with time <= instant.

    The time filter is a plain predicate on the scan, so Parquet row groups
    after the instant are skipped. Keys whose first row is later give no row.
    """
    keys = _names(keys)
    at = utc_instant(instant) if isinstance(instant, str) else instant
    valid = history.where(_not_null([*keys, time]) & (F.col(time) <= at))
    return last_by(valid, keys, [time, seq])


def latest(history: DataFrame, keys: str | Sequence[str], time: str, seq: str) -> DataFrame:
    """Each key's current row: greatest (time, seq) over the whole history."""
    keys = _names(keys)
    valid = history.where(_not_null([*keys, time]))
    return last_by(valid, keys, [time, seq])


def compact(
    versioned: DataFrame,
    keys: str | Sequence[str],
    value: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    width: int | Buckets | None = None,
) -> DataFrame:
    """Merge consecutive versions of a key that carry the same value.

    A version is dropped when its value equals the previous version's (NULL
    equal to NULL); the kept version's `valid_to` becomes the next kept
    version's `valid_from`. The value in force at every instant is unchanged.
    """
    keys = _names(keys)
    cols = versioned.columns
    prev = neighbour(versioned, keys, valid_from, value, "_prev", "prev", width)
    kept = prev.where(F.col("_prev").isNull() | ~F.col("_prev.v").eqNullSafe(F.col(value))).select(*cols)
    nxt = neighbour(kept, keys, valid_from, valid_from, "_next", "next", width)
    return nxt.withColumn(valid_to, F.col("_next.v")).select(*cols)


def versions_by_arrival(
    history: DataFrame,
    keys: str | Sequence[str],
    seq: str,
    valid_from_seq: str = "valid_from_seq",
    valid_to_seq: str = "valid_to_seq",
) -> DataFrame:
    """Processing-time versions: each row valid from its arrival to the key's next arrival."""
    keys = _names(keys)
    valid = history.where(_not_null(keys)).dropDuplicates([seq])
    nxt = neighbour(valid, keys, seq, seq, "_next", "next", history_buckets(history, seq))
    return (
        nxt.withColumn(valid_to_seq, F.col("_next.v"))
        .drop("_next")
        .withColumnRenamed(seq, valid_from_seq)
    )


def rebuilt_versions(
    stored: DataFrame,
    new_rows: DataFrame,
    keys: str | Sequence[str],
    time: str,
    seq: str,
    values: Sequence[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """The versions that newly arrived history rows add or change.

    Only the versions a new row can affect are rebuilt: per key, those from
    the version in force at the key's earliest new time onwards; earlier
    versions keep their intervals. A late row falling inside an interval
    splits it, so both the shortened and the new version come back. A
    version is never removed, so the result is a set of upserts keyed by
    (keys, valid_from); a row equal to a stored version changes nothing. The
    per-key minimum is one row per key, so its join with the stored versions
    is against a small table.
    """
    keys = _names(keys)
    values = list(values)
    new_v = version_rows(new_rows, keys, time, seq).select(*keys, time, seq, *values)
    first_new = new_v.groupBy(*keys).agg(F.min(time).alias("_tmin"))
    s = stored.join(first_new, keys, "inner")
    hit = F.col(valid_to).isNull() | (F.col(valid_to) > F.col("_tmin"))
    redo = s.where(hit).select(*keys, F.col(valid_from).alias(time), seq, *values).unionByName(new_v)
    return versions(redo, keys, time, seq, valid_from, valid_to).select(*keys, *values, valid_from, valid_to, seq)


def merge_versions(
    stored: DataFrame,
    new_rows: DataFrame,
    keys: str | Sequence[str],
    time: str,
    seq: str,
    values: Sequence[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """The whole version table after merging newly arrived rows (see `rebuilt_versions`)."""
    keys = _names(keys)
    rebuilt = rebuilt_versions(stored, new_rows, keys, time, seq, values, valid_from, valid_to)
    kept = stored.join(rebuilt.select(*keys, valid_from), [*keys, valid_from], "left_anti")
    return kept.select(*keys, *values, valid_from, valid_to, seq).unionByName(rebuilt)
