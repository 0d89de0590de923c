"""Validation of feed messages: clean rows and a quarantine with one reason each.

Each message (distinct sequence number) gets the first reason that applies,
or NULL when it is clean. Known codes are the currency table's; the lookup is
an equi-join against that table, whose size Spark checks before choosing to
broadcast it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.functions.text import code_points
from tempora.sources.schemas import ORDER_NO_MAX


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The label of the first true condition, NULL when none holds."""
    out = None
    for cond, label in checks:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(None).cast("string"))


def _with_known(df: DataFrame, key: str, currencies: DataFrame) -> DataFrame:
    codes = currencies.select(F.col("currency_code").alias("_code"), F.col("is_base").alias("_is_base"))
    return df.join(codes, df[key] == codes["_code"], "left")


def validate_orders(orders: DataFrame, currencies: DataFrame) -> DataFrame:
    """One row per o_seq with its reason (NULL if clean) and delivery count."""
    msgs = orders.groupBy("o_seq").agg(
        F.first(F.struct(*[F.col(c) for c in orders.columns])).alias("_m"),
        F.count(F.lit(1)).alias("repeats"),
    ).select("_m.*", "repeats")
    j = _with_known(msgs, "o_currency", currencies)
    reason = first_reason(
        (F.col("o_currency").isNull(), "null_currency"),
        (F.col("_code").isNull(), "unknown_currency"),
        (F.col("o_time").isNull(), "null_time"),
        (F.col("o_amount").isNull(), "null_amount"),
        (code_points("o_order_no") > ORDER_NO_MAX, "order_no_too_long"),
    )
    return j.select(*orders.columns, reason.alias("reason"), "repeats")


def validate_rates(rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """One row per r_seq with its reason (NULL if clean) and delivery count."""
    msgs = rates.groupBy("r_seq").agg(
        F.first(F.struct(*[F.col(c) for c in rates.columns])).alias("_m"),
        F.count(F.lit(1)).alias("repeats"),
    ).select("_m.*", "repeats")
    j = _with_known(msgs, "r_currency", currencies)
    reason = first_reason(
        (F.col("r_currency").isNull(), "null_currency"),
        (F.col("_code").isNull(), "unknown_currency"),
        (F.col("_is_base"), "base_currency"),
        (F.col("r_time").isNull(), "null_time"),
    )
    return j.select(*rates.columns, reason.alias("reason"), "repeats")


def split_clean(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows) of a validated frame."""
    return validated.where(F.col("reason").isNull()), validated.where(F.col("reason").isNotNull())
