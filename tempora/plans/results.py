"""Fitting priced rows to the result tables, and the upsert plans that fill them.

Two targets exist: an append table (no key, amounts as FLOAT) and a table
keyed by order_no. Rows whose strings exceed the target's column lengths are
set aside, never truncated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.functions.money import convert_amount
from tempora.functions.text import fits
from tempora.functions.time import utc_instant
from tempora.operators.reduce import last_write
from tempora.operators.versions import latest
from tempora.plans.pricing import event_buckets, rates_in_force
from tempora.sources.schemas import CURRENCY_MAX, ORDER_NO_MAX, ORDER_RESULT, ORDER_RESULT_APPEND
from tempora.sources.tables import stored_first

# Column lengths of the order result tables, in code points.
ORDER_RESULT_LENGTHS = {"order_no": ORDER_NO_MAX, "currency": CURRENCY_MAX}

# Values of target columns a writer omits.
ORDER_RESULT_DEFAULTS = {"order_no": "", "currency": "", "amount": 0, "rmb_amount": 0}


def conform(
    df: DataFrame,
    target: T.StructType,
    sources: Sequence[str | None],
    defaults: Mapping[str, object] | None = None,
    lengths: Mapping[str, int] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Bind columns to a target by position; return (fitting rows, set-aside rows).

    `sources[i]` is the input column bound to the target's i-th column, or
    None when the writer omits it; an omitted column takes its default (NULL
    without one). Values are cast to the target types, and NULLs stay NULL.
    Rows with a string longer than `lengths` allows are set aside whole.
    """
    if len(sources) != len(target.fields):
        raise ValueError("one source per target column is required")
    defaults = defaults or {}
    lengths = lengths or {}
    cols: list[Column] = []
    for field, src in zip(target.fields, sources):
        value = F.col(src) if src is not None else F.lit(defaults.get(field.name))
        cols.append(value.cast(field.dataType).alias(field.name))
    bound = df.select(*cols, *[c for c in df.columns if c not in {s for s in sources if s}])
    ok = F.lit(True)
    for name, n in lengths.items():
        ok = ok & fits(name, n)
    names = [f.name for f in target.fields]
    extra = [c for c in bound.columns if c not in names]
    return bound.where(ok).select(*names, *extra), bound.where(~ok).select(*names, *extra)


def conform_priced_to_append(priced: DataFrame, with_amount: bool = True) -> tuple[DataFrame, DataFrame]:
    """Inner-join rows to the append target: positional binding, INT stored as FLOAT."""
    sources = ["o_order_no", "o_currency", "o_amount" if with_amount else None, "r_rmb_amount", "o_time"]
    return conform(priced, ORDER_RESULT_APPEND, sources, ORDER_RESULT_DEFAULTS, ORDER_RESULT_LENGTHS)


def fit_order_result(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows for the keyed target, split into (fitting, set aside); extra columns ride along."""
    return conform(rows, ORDER_RESULT, [f.name for f in ORDER_RESULT.fields], None, ORDER_RESULT_LENGTHS)


def result_rows(priced: DataFrame, *extra: str) -> DataFrame:
    """Orders joined with a rate as rows of the keyed result table, with the `extra` columns."""
    return priced.select(
        F.col("o_order_no").alias("order_no"),
        F.col("o_currency").alias("currency"),
        F.col("o_amount").alias("amount"),
        convert_amount("o_amount", "r_rate").alias("rmb_amount"),
        "o_time",
        *extra,
    )


def priced_last_messages(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Each order number's last message priced at its rate in force, keeping o_seq."""
    last = last_write(orders, "o_order_no", "o_seq")
    priced = rates_in_force(last, rates, how="left", width=event_buckets(orders, rates))
    return result_rows(priced, "o_seq")


def repriced_last_messages(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Each order number's last message priced at its currency's latest rate."""
    last = last_write(orders, "o_order_no", "o_seq")
    cur = stored_first(latest(rates, "r_currency", "r_time", "r_seq").select("r_currency", "r_rate"), "latest-rates")
    j = last.join(cur, last["o_currency"] == cur["r_currency"], "left")
    return result_rows(j, "o_seq")


def orders_as_unpriced_rows(orders: DataFrame) -> DataFrame:
    """Every order row as a result row with a NULL converted amount, keeping o_seq."""
    return orders.select(
        F.col("o_order_no").alias("order_no"),
        F.col("o_currency").alias("currency"),
        F.col("o_amount").alias("amount"),
        F.lit(None).cast("int").alias("rmb_amount"),
        "o_time",
        "o_seq",
    )


def in_window(col: str, start: str, end: str) -> Column:
    """`start <= col < end`, with the bounds as UTC timestamps."""
    return (F.col(col) >= utc_instant(start)) & (F.col(col) < utc_instant(end))
