"""Pricing plans: orders converted to RMB at a rate chosen by time or arrival.

Every plan takes DataFrames with the fixed feed schemas (see
`tempora.sources.schemas`) and returns a DataFrame; nothing is collected.
Currency codes match by exact string equality, as a SQL `=` does: case,
spaces and Unicode matter, and NULL never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.functions.money import DEFAULT_FALLBACK_RATE, convert_amount, convert_with_fallback
from tempora.operators.asof import asof_join
from tempora.operators.buckets import Buckets, choose_buckets, ordinal
from tempora.operators.partitioning import counted, repeated, salted_equi_join
from tempora.operators.reduce import distinct_messages, last_write
from tempora.operators.versions import latest, snapshot_as_of
from tempora.sources.tables import stored_first

RATE_PAYLOAD = ["r_seq", "r_time", "r_rate"]


def event_buckets(orders: DataFrame, rates: DataFrame) -> Buckets:
    """Buckets for joins by event time, probed on the raw feeds (one scan of each time column).

    Plans that reduce the orders first (last message, distinct message)
    probe before reducing, so the probe never re-runs the reduction.
    """
    return choose_buckets(
        (orders.select(ordinal(orders, "o_time").alias("_o")), F.col("_o")),
        (rates.select(ordinal(rates, "r_time").alias("_o")), F.col("_o")),
    )


def arrival_buckets(orders: DataFrame, rates: DataFrame) -> Buckets:
    """Buckets for joins in arrival order, probed on the raw feeds."""
    return choose_buckets(
        (orders.select(F.col("o_seq").alias("_o")), F.col("_o")),
        (rates.select(F.col("r_seq").alias("_o")), F.col("_o")),
    )


def rates_in_force(orders: DataFrame, rates: DataFrame, how: str = "left", width: int | Buckets | None = None) -> DataFrame:
    """Each order row with r_seq, r_time, r_rate of the rate in force at o_time.

    The rate in force has r_currency = o_currency, a non-NULL r_time at or
    before o_time, and the greatest (r_time, r_seq).
    """
    return asof_join(
        orders,
        rates,
        fact_keys="o_currency",
        hist_keys="r_currency",
        fact_time="o_time",
        hist_time="r_time",
        hist_seq="r_seq",
        payload=RATE_PAYLOAD,
        how=how,
        width=width,
    )


def rates_by_arrival(orders: DataFrame, rates: DataFrame, how: str = "left", width: int | Buckets | None = None) -> DataFrame:
    """Each order row with the rate of its currency that arrived last before it.

    Arrival order is the shared sequence of o_seq and r_seq: the rate has the
    greatest r_seq below o_seq; r_time plays no part.
    """
    return asof_join(
        orders,
        rates,
        fact_keys="o_currency",
        hist_keys="r_currency",
        fact_time="o_seq",
        hist_time="r_seq",
        hist_seq="r_seq",
        payload=RATE_PAYLOAD,
        how=how,
        inclusive=False,
        width=width,
    )


def price_orders_inner(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Inner temporal join: orders with a rate in force, converted; others drop out.

    A matched rate whose r_rate is NULL keeps the order with a NULL amount.
    """
    j = rates_in_force(orders, rates, how="inner")
    return j.select(
        "o_order_no",
        "o_currency",
        "o_amount",
        convert_amount("o_amount", "r_rate").alias("r_rmb_amount"),
        "o_time",
    )


def price_orders_left(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Left temporal join: every order row, NULL amount where no rate is in force."""
    j = rates_in_force(orders, rates, how="left")
    return j.select(
        F.col("o_order_no").alias("order_no"),
        F.col("o_currency").alias("currency"),
        F.col("o_amount").alias("amount"),
        convert_amount("o_amount", "r_rate").alias("rmb_amount"),
        "o_time",
    )


def price_orders_fallback(
    orders: DataFrame, rates: DataFrame, fallback: int = DEFAULT_FALLBACK_RATE
) -> DataFrame:
    """Left temporal join converting at `fallback` where no usable rate is found."""
    j = rates_in_force(orders, rates, how="left")
    return j.select(
        F.col("o_order_no").alias("order_no"),
        F.col("o_currency").alias("currency"),
        F.col("o_amount").alias("amount"),
        convert_with_fallback("o_amount", "r_rate", fallback).alias("rmb_amount"),
        "o_time",
    )


def price_orders_with_version(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Left temporal join per distinct message, reporting the rate version used."""
    msgs = distinct_messages(orders, "o_seq")
    j = rates_in_force(msgs, rates, how="left", width=event_buckets(orders, rates))
    age = F.when(
        F.col("r_time").isNotNull(),
        F.floor((F.unix_micros("o_time") - F.unix_micros("r_time")) / F.lit(1_000_000)).cast("bigint"),
    )
    return j.select(
        "o_seq",
        "o_order_no",
        "o_currency",
        "o_amount",
        "o_time",
        "r_seq",
        "r_time",
        "r_rate",
        convert_amount("o_amount", "r_rate").alias("rmb_amount"),
        age.alias("rate_age_seconds"),
    )


def price_orders_at_instant(orders: DataFrame, rates: DataFrame, instant: str) -> DataFrame:
    """Revalue every order row at the rates in force at one instant.

    The snapshot holds one row per currency and is stored first, so Spark's
    size check sees how small it is and orders are not shuffled by currency.
    """
    snap = stored_first(snapshot_as_of(rates, "r_currency", "r_time", "r_seq", instant).select("r_currency", "r_rate"), "snapshot")
    j = orders.join(snap, orders["o_currency"] == snap["r_currency"], "left")
    return j.select(
        F.col("o_order_no").alias("order_no"),
        F.col("o_currency").alias("currency"),
        F.col("o_amount").alias("amount"),
        convert_amount("o_amount", "r_rate").alias("rmb_amount"),
        "o_time",
    )


def reprice_latest(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Price every order row at its currency's latest rate, whatever the order's time.

    This is the left join of orders to all rates collapsed to each order's
    latest rate, computed without materialising the pairs: the rates are
    reduced to one row per currency and stored first.
    """
    cur = stored_first(latest(rates, "r_currency", "r_time", "r_seq").select("r_currency", "r_rate"), "latest-rates")
    j = orders.join(cur, orders["o_currency"] == cur["r_currency"], "left")
    return j.select(
        F.col("o_order_no").alias("order_no"),
        F.col("o_currency").alias("currency"),
        F.col("o_amount").alias("amount"),
        convert_amount("o_amount", "r_rate").alias("rmb_amount"),
        "o_time",
    )


def orders_all_rates(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Plain left equi-join on currency: each order row with every rate of its currency.

    The output is the sum over currencies of orders times rates, so it grows
    quadratically with a currency's history and dwarfs the input. A currency
    returns to the same rates again and again, so an order meets and is converted
    at each distinct rate once, and that row is then repeated for every message
    with the rate. The join is salted: orders of a hot currency are dealt out to
    several groups and its rates are copied to each, so its pairs are produced
    by many tasks whether Spark broadcasts the rates or shuffles both sides.
    """
    r = stored_first(counted(rates.where("r_currency is not null"), ["r_currency", "r_rate"], "n_rates"), "counted-rates")
    j = salted_equi_join(orders, r, "o_currency", "r_currency", "left")
    pairs = j.select(
        F.col("o_order_no").alias("order_no"),
        F.col("o_currency").alias("currency"),
        F.col("o_amount").alias("amount"),
        convert_amount("o_amount", "r_rate").alias("rmb_amount"),
        "o_time",
        "n_rates",
    )
    return repeated(pairs, "n_rates")


def last_messages(orders: DataFrame) -> DataFrame:
    """Each order number's last message: the row with the greatest o_seq."""
    return last_write(orders, "o_order_no", "o_seq")


def price_deduped_orders(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """One priced row per order number: its last message at the rate in force."""
    j = rates_in_force(last_messages(orders), rates, how="left", width=event_buckets(orders, rates))
    return j.select(
        F.col("o_order_no").alias("order_no"),
        F.col("o_currency").alias("currency"),
        F.col("o_amount").alias("amount"),
        convert_amount("o_amount", "r_rate").alias("rmb_amount"),
        "o_time",
    )


def price_orders_by_arrival(orders: DataFrame, rates: DataFrame, how: str = "left") -> DataFrame:
    """Price each order row at the latest rate received before it (arrival order)."""
    j = rates_by_arrival(orders, rates, how=how)
    return j.select(
        "o_order_no",
        "o_currency",
        "o_amount",
        convert_amount("o_amount", "r_rate").alias("r_rmb_amount"),
        "o_time",
    )
