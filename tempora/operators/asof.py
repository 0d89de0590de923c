"""As-of (temporal) join: each fact with the version of its key in force at its time.

Spark has no as-of join. Writing it as an equi-join on the key plus a range
condition tests every fact against every version of its key, and a lateral
`ORDER BY ... LIMIT 1` ranks all earlier versions per fact. Both are quadratic
per key. This operator is linear instead:

1. Facts and history rows are unioned into one frame and bucketed by time.
2. For every (key, bucket) that holds facts, the version in force at the
   bucket's start is computed from a small per-bucket summary of the history
   (one row per key and bucket) and injected as the first row of the bucket.
3. One window over (key, bucket), ordered by time, carries the latest version
   forward with `last(..., ignorenulls)`; fact rows read it off.

So there is one large shuffle (hash on key and bucket), no join of the large
sides, and a key holding a third of all rows is spread over its buckets. The
version payload travels as a struct, so a version whose payload fields are
NULL still counts as a version and does not reveal an older one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.operators.buckets import Buckets, as_buckets, choose_buckets, ordinal
from tempora.operators.reduce import _names

# Spread of facts that cannot match (NULL key or time) over negative buckets,
# so that they do not gather in one window partition.
UNMATCHABLE_SPREAD = 4096


def asof_join(
    facts: DataFrame,
    history: DataFrame,
    *,
    fact_keys: str | Sequence[str],
    hist_keys: str | Sequence[str],
    fact_time: str,
    hist_time: str,
    hist_seq: str,
    payload: Sequence[str],
    how: str = "left",
    inclusive: bool = True,
    width: int | Buckets | None = None,
) -> DataFrame:
    """Join each fact row to the history row of its key in force at its time.

    The row in force has equal keys (NULL never matches), a non-NULL time at
    or before the fact's (strictly before when `inclusive` is False), and the
    greatest (time, seq). Returns all fact columns followed by `payload`
    columns of the history; `how="left"` keeps every fact row (repeated rows
    repeat) with NULL payload when nothing is in force, `how="inner"` keeps
    matched facts only. `width` is a bucket width in ordinal units
    (microseconds for timestamps), or the `Buckets` to use; by default they hold equal
    numbers of rows. With a single bucket, every fact's bucket already holds all
    versions of its key and no version is carried in.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    fk, hk = _names(fact_keys), _names(hist_keys)
    if len(fk) != len(hk):
        raise ValueError("fact_keys and hist_keys differ in length")
    payload = list(payload)
    kcols = [f"_k{i}" for i in range(len(fk))]

    f_ord = ordinal(facts, fact_time)
    h_ord = ordinal(history, hist_time)
    valid_h = F.lit(True)
    for c in [*hk, hist_time]:
        valid_h = valid_h & F.col(c).isNotNull()
    hist = history.where(valid_h)
    valid_f = F.lit(True)
    for c in [*fk, fact_time]:
        valid_f = valid_f & F.col(c).isNotNull()

    if width is None:
        width = choose_buckets((facts, f_ord), (hist, h_ord))
    buckets = as_buckets(width)

    fact_struct_type = T.StructType([T.StructField(f.name, f.dataType, True) for f in facts.schema.fields])
    pay_type = T.StructType(
        [T.StructField(history.schema[c].name, history.schema[c].dataType, True) for c in payload]
    )
    # At equal ordinals history sorts before facts when the bound is
    # inclusive, after them when it is strict.
    h_side, f_side = (0, 1) if inclusive else (1, 0)

    h_rows = hist.select(
        *[F.col(h).alias(k) for h, k in zip(hk, kcols)],
        h_ord.alias("_t"),
        buckets.of(h_ord).alias("_b"),
        F.lit(h_side).alias("_side"),
        F.col(hist_seq).cast("bigint").alias("_s"),
        F.struct(*[F.col(c) for c in payload]).alias("_h"),
        F.lit(None).cast(fact_struct_type).alias("_f"),
    )

    f_bucket = F.when(valid_f, buckets.of(f_ord)).otherwise(
        -1 - F.pmod(F.monotonically_increasing_id(), F.lit(UNMATCHABLE_SPREAD))
    )
    f_rows = facts.select(
        *[F.col(f).alias(k) for f, k in zip(fk, kcols)],
        f_ord.alias("_t"),
        f_bucket.alias("_b"),
        F.lit(f_side).alias("_side"),
        F.when(valid_f, F.lit(0)).cast("bigint").alias("_s"),
        F.lit(None).cast(pay_type).alias("_h"),
        F.struct(*[F.col(c) for c in facts.columns]).cast(fact_struct_type).alias("_f"),
    )

    # Version in force at the start of every (key, bucket) that holds facts:
    # the last version of the nearest earlier bucket of the key. Both inputs
    # are reduced map-side first (one row per key and bucket).
    last_per_bucket = (
        h_rows.groupBy(*kcols, "_b")
        .agg(F.max_by(F.col("_h"), F.struct(F.col("_t"), F.col("_s"))).alias("_h"))
        .withColumn("_need", F.lit(False))
    )
    fact_buckets = (
        facts.where(valid_f)
        .select(*[F.col(f).alias(k) for f, k in zip(fk, kcols)], buckets.of(f_ord).alias("_b"))
        .distinct()
        .select(*kcols, "_b", F.lit(None).cast(pay_type).alias("_h"), F.lit(True).alias("_need"))
    )
    w_key = (
        Window.partitionBy(*kcols)
        .orderBy(F.col("_b"), F.col("_need").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = (
        last_per_bucket.unionByName(fact_buckets)
        .withColumn("_carry", F.last(F.col("_h"), ignorenulls=True).over(w_key))
        .where(F.col("_need") & F.col("_carry").isNotNull())
        .select(
            *kcols,
            F.lit(None).cast("bigint").alias("_t"),
            F.col("_b"),
            F.lit(-1).alias("_side"),
            F.lit(None).cast("bigint").alias("_s"),
            F.col("_carry").alias("_h"),
            F.lit(None).cast(fact_struct_type).alias("_f"),
        )
    )

    w = (
        Window.partitionBy(*kcols, "_b")
        .orderBy(F.col("_t").asc_nulls_first(), F.col("_side"), F.col("_s"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = h_rows if buckets.single() else h_rows.unionByName(carried)
    joined = (
        rows.unionByName(f_rows)
        .withColumn("_in_force", F.last(F.col("_h"), ignorenulls=True).over(w))
        .where(F.col("_f").isNotNull())
        .withColumn("_in_force", F.when(F.col("_s").isNotNull(), F.col("_in_force")))
    )
    if how == "inner":
        joined = joined.where(F.col("_in_force").isNotNull())
    return joined.select(
        "_f.*", *[F.col("_in_force").getField(c).alias(c) for c in payload]
    )

