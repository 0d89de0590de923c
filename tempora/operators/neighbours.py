"""Next and previous rows per key, without sending a hot key to one task.

`lead`/`lag` over `Window.partitionBy(key)` put every row of a key into one
window partition. Here the window runs over (key, time bucket); the value
across a bucket edge comes from a per-bucket summary (one row per key and
bucket) and enters the bucket as a sentinel row, so no join of large sides is
needed and each task holds at most one bucket of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempora.operators.buckets import Buckets, as_buckets, choose_buckets, ordinal
from tempora.operators.reduce import _names


def neighbour(
    df: DataFrame,
    keys: str | Sequence[str],
    order: str,
    value: str,
    out: str,
    direction: str = "next",
    width: int | Buckets | None = None,
) -> DataFrame:
    """Add `out`: `value` of the key's next (or previous) row by `order`.

    `order` must be unique within a key and non-NULL, and keys non-NULL.
    `out` is a struct `<v>` so that "no neighbour" (NULL struct) differs from
    a neighbour whose value is NULL.
    """
    if direction not in ("next", "prev"):
        raise ValueError("direction must be 'next' or 'prev'")
    keys = _names(keys)
    o = ordinal(df, order)
    if width is None:
        width = choose_buckets((df, o))
    cols = df.columns
    base = df.select(
        *cols,
        o.alias("_o"),
        as_buckets(width).of(o).alias("_b"),
        F.struct(F.col(value).alias("v")).alias("_v"),
        F.lit(True).alias("_real"),
    )
    per_bucket = base.groupBy(*keys, "_b").agg(
        F.min_by("_v", "_o").alias("_first"), F.max_by("_v", "_o").alias("_last")
    )
    wk = Window.partitionBy(*keys).orderBy("_b")
    if direction == "next":
        edge = F.lead("_first").over(wk)
        w_order = F.col("_o").asc_nulls_last()
    else:
        edge = F.lag("_last").over(wk)
        w_order = F.col("_o").asc_nulls_first()
    sentinels = (
        per_bucket.withColumn("_edge", edge)
        .where(F.col("_edge").isNotNull())
        .select(*keys, "_b", F.col("_edge").alias("_v"), F.lit(False).alias("_real"))
    )
    w = Window.partitionBy(*keys, "_b").orderBy(w_order)
    shift = F.lead("_v").over(w) if direction == "next" else F.lag("_v").over(w)
    return (
        base.unionByName(sentinels, allowMissingColumns=True)
        .withColumn(out, shift)
        .where(F.col("_real"))
        .select(*cols, out)
    )


def maximum_before(
    df: DataFrame, order: str | Sequence[str], value: str | Sequence[str], out: str | Sequence[str], width: int | Buckets, keys: Sequence[str] = ()
) -> DataFrame:
    """Add `out`: the greatest `value` of all rows (of the same `keys`) with a smaller `order`, NULL for the first.

    A running maximum over one long order would run in a single task, so it
    is computed in two levels: one maximum per bucket of `order` (of its first column), a running
    maximum over those, and a running maximum within each bucket. Several values
    are taken in the same pass.
    """
    order, values, outs = _names(order), _names(value), _names(out)
    rows = df.withColumn("_b", as_buckets(width).of(ordinal(df, order[0])))
    per_bucket = rows.groupBy(*keys, "_b").agg(*(F.max(v).alias(f"_bmax{i}") for i, v in enumerate(values)))
    # One row per key and bucket, and buckets are bounded.
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    seeds = per_bucket.select(*keys, "_b", *(F.max(f"_bmax{i}").over(earlier).alias(f"_seed{i}") for i in range(len(values))))
    inside = Window.partitionBy(*keys, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.select("*", *(F.max(v).over(inside).alias(f"_own{i}") for i, v in enumerate(values)))
        .join(seeds, [*keys, "_b"], "left")
        .withColumns({o: F.greatest(f"_own{i}", f"_seed{i}") for i, o in enumerate(outs)})
        .select(*df.columns, *outs)
    )
