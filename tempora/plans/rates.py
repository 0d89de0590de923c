"""Plans over the rate history: versions, snapshots, grids and usage.

Rows with a NULL currency or time are never versions. Currency values compare
exactly: 'USD', 'usd' and 'USD ' are three keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.functions.money import convert_amount
from tempora.functions.time import utc_instant
from tempora.operators.asof import asof_join
from tempora.operators.reduce import distinct_messages
from tempora.operators.versions import (
    compact,
    history_buckets,
    latest,
    snapshot_as_of,
    version_rows,
    versions,
    versions_by_arrival,
)

VERSION_COLUMNS = ["r_currency", "r_rate", "valid_from", "valid_to", "r_seq"]


def rate_versions(rates: DataFrame, width: int | None = None) -> DataFrame:
    """Versions of each currency's rate, valid from r_time to the next version's."""
    v = versions(rates, "r_currency", "r_time", "r_seq", width=width)
    return v.select(*VERSION_COLUMNS)


def rates_as_of(rates: DataFrame, instant: str) -> DataFrame:
    """Each currency's rate row in force at `instant` (inclusive)."""
    return snapshot_as_of(rates, "r_currency", "r_time", "r_seq", instant).select(
        "r_currency", "r_rate", "r_time", "r_seq"
    )


def latest_rates(rates: DataFrame) -> DataFrame:
    """Each currency's current rate row: greatest (r_time, r_seq)."""
    return latest(rates, "r_currency", "r_time", "r_seq").select("r_currency", "r_rate", "r_time", "r_seq")


def compact_rate_history(rates: DataFrame) -> DataFrame:
    """Versions with runs of an unchanged rate merged into their first version."""
    width = history_buckets(rates, "r_time")
    return compact(rate_versions(rates, width), "r_currency", "r_rate", width=width).select(*VERSION_COLUMNS)


def rate_versions_by_arrival(rates: DataFrame) -> DataFrame:
    """Processing-time versions: valid from a rate's arrival to its currency's next arrival."""
    v = versions_by_arrival(rates, "r_currency", "r_seq")
    return v.select("r_currency", "r_rate", "r_time", "valid_from_seq", "valid_to_seq")


def instant_grid(rates: DataFrame, start: str, end: str, step: str) -> DataFrame:
    """One row per (currency, instant) for instants from `start` up to `end`, exclusive.

    The currencies are the distinct valid keys of the history; each one's
    instants come from `sequence` + `explode`, a generator rather than a
    cross join, so the grid is built inside the tasks that own the currency.
    """
    currencies = rates.where(F.col("r_currency").isNotNull() & F.col("r_time").isNotNull()).select(
        F.col("r_currency").alias("g_currency")
    ).distinct()
    instants = F.sequence(
        F.unix_micros(utc_instant(start)),
        F.unix_micros(utc_instant(end)) - F.lit(1),
        F.unix_micros(F.timestamp_micros(F.lit(0)) + F.expr(f"INTERVAL {step}")),
    )
    return currencies.select("g_currency", F.explode(instants).alias("_at")).select(
        "g_currency", F.timestamp_micros("_at").alias("at")
    )


def rate_grid(rates: DataFrame, start: str, end: str, step: str) -> DataFrame:
    """Rate in force for every currency at each instant `at` of [start, end), `step` apart."""
    grid = instant_grid(rates, start, end, step)
    j = asof_join(
        grid,
        rates,
        fact_keys="g_currency",
        hist_keys="r_currency",
        fact_time="at",
        hist_time="r_time",
        hist_seq="r_seq",
        payload=["r_rate", "r_time", "r_seq"],
        how="inner",
    )
    return j.select(F.col("g_currency").alias("r_currency"), "at", "r_rate", "r_time", "r_seq")


def hourly_rate_grid(rates: DataFrame, start: str, end: str) -> DataFrame:
    """Rate in force for every currency at the start of each hour in [start, end)."""
    return rate_grid(rates, start, end, "1 hour").withColumnRenamed("at", "hour")


def rate_version_usage(rates: DataFrame, orders: DataFrame) -> DataFrame:
    """Per rate version, the orders it priced and their totals under the event-time join.

    Orders are distinct messages. The as-of join keeps only versions (one row
    per currency and time), then a grouped aggregate with map-side combine
    sums per version.
    """
    from tempora.plans.pricing import event_buckets

    width = event_buckets(orders, rates)
    v = version_rows(rates, "r_currency", "r_time", "r_seq")
    msgs = distinct_messages(orders, "o_seq")
    j = asof_join(
        msgs,
        v,
        fact_keys="o_currency",
        hist_keys="r_currency",
        fact_time="o_time",
        hist_time="r_time",
        hist_seq="r_seq",
        payload=["r_currency", "r_seq", "r_time", "r_rate"],
        how="inner",
        width=width,
    )
    rmb = convert_amount("o_amount", "r_rate")
    return j.groupBy("r_currency", "r_seq", "r_time", "r_rate").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum(F.col("o_amount").cast("bigint")).alias("amount_total"),
        F.sum(rmb.cast("bigint")).alias("rmb_total"),
    )


# A version is a spike when its rate is at least this many times both neighbours'.
SPIKE_FACTOR = 5


def rate_spike_report(rates: DataFrame, factor: int = SPIKE_FACTOR) -> DataFrame:
    """Rate versions at least `factor` times both the previous and the next version's rate.

    Such isolated jumps (a misplaced digit in the feed) price every order in
    their interval wrongly. Both neighbours must exist and be positive. The
    neighbours come from the bucketed `lead`/`lag`, so a hot currency is
    spread over tasks.
    """
    from tempora.operators.neighbours import neighbour

    width = history_buckets(rates, "r_time")
    v = rate_versions(rates, width)
    with_prev = neighbour(v, "r_currency", "valid_from", "r_rate", "_prev", "prev", width)
    both = neighbour(with_prev, "r_currency", "valid_from", "r_rate", "_next", "next", width)
    prev_rate, next_rate = F.col("_prev.v"), F.col("_next.v")
    spike = (
        (prev_rate > 0)
        & (next_rate > 0)
        & (F.col("r_rate").cast("bigint") >= F.lit(factor) * prev_rate.cast("bigint"))
        & (F.col("r_rate").cast("bigint") >= F.lit(factor) * next_rate.cast("bigint"))
    )
    return both.where(spike).select(
        "r_currency",
        "valid_from",
        "valid_to",
        "r_seq",
        "r_rate",
        prev_rate.alias("prev_rate"),
        next_rate.alias("next_rate"),
    )
