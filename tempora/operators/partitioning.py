"""Partitioning helpers for operators whose output is much larger than their input."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin rows over at least the cluster's parallelism when the input has fewer splits.

    A join that multiplies rows (each order with every rate of its currency)
    produces its output in the tasks that scan its input; one small file
    would make that one task. Large inputs already have many splits and pass
    through unchanged, so no shuffle is added where it buys nothing.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


# Hot keys looked for, and keys that the sketch tracks to find them.
_HOT_KEYS, _TRACKED = 1_000, 50_000


def hot_key_salts(df: DataFrame, key: str, groups: int) -> dict[object, int]:
    """How many groups each hot key needs, so that none holds much more than 1/groups of the rows.

    A frequent-items sketch of bounded size finds the keys; all others need one group and are left out.
    """
    counts = F.expr(f"approx_top_k(`{key}`, {_HOT_KEYS}, {_TRACKED})")
    found = df.where(F.col(key).isNotNull()).agg(F.count(F.lit(1)).alias("total"), counts.alias("top")).first()
    share = max(1, found["total"] / groups)
    return {item["item"]: math.ceil(item["count"] / share) for item in found["top"] or () if item["count"] > share}


def salted_equi_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "inner",
    groups: int | None = None,
) -> DataFrame:
    """Equi-join that deals the left rows of hot keys out to several groups.

    Each left row of a hot key gets one salt, right rows of that key are copied to
    each of its salts, and the join runs on (key, salt). A key holding a third of the
    left rows is then spread over a third of `groups` (four for each core by default),
    whichever join strategy Spark picks, and rows of other keys are never copied.
    Left rows in fewer than `groups` partitions are dealt out first, so that no core
    waits for a few long tasks.
    Every left row still meets every right row of its key exactly once. Inner and
    left joins only.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_equi_join supports inner and left joins")
    groups = groups or 4 * left.sparkSession.sparkContext.defaultParallelism
    salts = hot_key_salts(left, left_key, groups)

    def number(key: str) -> Column:
        if not salts:
            return F.lit(1)
        known = F.create_map(*(F.lit(part) for item in salts.items() for part in item))
        return F.coalesce(F.try_element_at(known, F.col(key)), F.lit(1))

    l = spread(left, groups).withColumn("_salt", F.pmod(F.monotonically_increasing_id(), number(left_key)).cast("int"))
    r = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), number(right_key) - 1)))
    cond = (l[left_key] == r[right_key]) & (l["_salt"] == r["_salt"])
    return l.join(r, cond, how).drop(l["_salt"]).drop(r["_salt"])


def counted(df: DataFrame, columns: list[str], count: str) -> DataFrame:
    """Equal rows as one, with their number in `count`; `repeated` gives them back."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count))


def repeated(df: DataFrame, count: str) -> DataFrame:
    """Each row as often as `count` (1 or more; NULL: once) says, without that column."""
    times = F.coalesce(F.col(count), F.lit(1)).cast("int")
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), times))).drop("_copy", count)
