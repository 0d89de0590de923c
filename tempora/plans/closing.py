"""Daily closing reports: the rate sheet, the revaluation of balances, and restated totals.

Days are UTC days. Large inputs are reduced to one row per currency and day
before they meet anything else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.functions.money import convert_total
from tempora.functions.time import MICROS_PER_DAY, utc_date, utc_instant
from tempora.plans.pricing import event_buckets, last_messages, rates_in_force
from tempora.plans.rates import rate_grid, rate_versions
from tempora.plans.reports import rmb_totals_by_currency_day


def _day_start(day: str) -> Column:
    """First microsecond of a day column."""
    return F.unix_date(day).cast("bigint") * F.lit(MICROS_PER_DAY)


def daily_rate_sheet(rates: DataFrame, first_day: str, days: int) -> DataFrame:
    """Opening, closing, lowest, highest and time-weighted average rate per currency and day.

    Each version is cut at midnight into at most `days` pieces, which a grouped
    aggregate with map-side combine sums up. Time with a NULL rate has no weight.
    """
    first = dt.date.fromisoformat(first_day)
    last = F.lit(first + dt.timedelta(days=days - 1))
    until = F.unix_micros("valid_to") - F.lit(1)
    last_of_version = F.coalesce(utc_date(F.timestamp_micros(until)), last)
    pieces = (
        rate_versions(rates)
        .withColumn("_from", F.greatest(utc_date("valid_from"), F.lit(first)))
        .withColumn("_until", F.least(last_of_version, last))
        .where("_from <= _until")
        .withColumn("day", F.explode(F.sequence("_from", "_until")))
    )
    start, end = _day_start("day"), _day_start("day") + F.lit(MICROS_PER_DAY)
    opens = F.unix_micros("valid_from") <= start
    micros = F.least(F.coalesce(F.unix_micros("valid_to"), end), end) - F.greatest(F.unix_micros("valid_from"), start)
    weight = F.when(F.col("r_rate").isNotNull(), micros).cast("decimal(14,0)")
    return pieces.groupBy(F.col("r_currency").alias("currency"), "day").agg(
        F.max(F.when(opens, F.col("r_rate"))).alias("open_rate"),
        F.max_by(F.struct("r_rate"), "valid_from").getField("r_rate").alias("close_rate"),
        F.min("r_rate").alias("low_rate"),
        F.max("r_rate").alias("high_rate"),
        (F.sum(F.col("r_rate").cast("decimal(10,0)") * weight).cast("double") / F.sum(weight).cast("double")).alias("avg_rate"),
    )


def day_end_revaluation(orders: DataFrame, rates: DataFrame, first_day: str, days: int) -> DataFrame:
    """Each currency's running balance at the day's closing rate, beside its value booked at order time.

    Orders count at their last message; those without a booked value are left
    out. They are summed per currency and day first, so the running balance is
    built from at most `days` rows a currency.
    """
    first = dt.date.fromisoformat(first_day)
    next_day = first + dt.timedelta(days=1)
    end = first + dt.timedelta(days=days)
    booked = (
        rates_in_force(last_messages(orders), rates, how="inner", width=event_buckets(orders, rates))
        .withColumn("_booked", convert_total("o_amount", "r_rate"))
        .where(F.col("_booked").isNotNull() & (F.col("o_time") < utc_instant(f"{end} 00:00:00")))
    )
    moved = booked.groupBy(
        F.col("o_currency").alias("currency"), F.greatest(utc_date("o_time"), F.lit(first)).alias("_since")
    ).agg(F.sum(F.col("o_amount").cast("bigint")).alias("_amount"), F.sum("_booked").alias("_booked"))
    balances = (
        moved.withColumn("day", F.explode(F.sequence("_since", F.lit(end - dt.timedelta(days=1)))))
        .groupBy("currency", "day")
        .agg(F.sum("_amount").alias("balance"), F.sum("_booked").alias("booked_rmb"))
    )
    closing = rate_grid(rates, f"{next_day} 00:00:00", f"{end + dt.timedelta(days=1)} 00:00:00", "1 day").select(
        F.col("r_currency").alias("currency"), F.date_sub(utc_date("at"), 1).alias("day"), F.col("r_rate").alias("closing_rate")
    )
    closing_rmb = convert_total("balance", "closing_rate")
    return balances.join(closing, ["currency", "day"], "left").select(
        "currency", "day", "balance", "booked_rmb", "closing_rate",
        closing_rmb.alias("closing_rmb"), (closing_rmb - F.col("booked_rmb")).alias("gain_rmb"),
    )


def restated_daily_totals(orders: DataFrame, rates: DataFrame, reported_at: str) -> DataFrame:
    """Daily totals per currency as known at `reported_at` beside those known now.

    The earlier view is priced from the rows that had arrived by then. Covers
    the days that were over at that time.
    """
    at = utc_instant(reported_at)
    views = {
        "reported": rmb_totals_by_currency_day(orders.where(F.col("o_arrived_at") < at), rates.where(F.col("r_arrived_at") < at)),
        "current": rmb_totals_by_currency_day(orders, rates),
    }
    zero = F.lit(0).cast("bigint")
    parts = [
        totals.select(
            "currency", "day",
            *[(F.col("n_orders") if view == name else zero).alias(f"{view}_orders") for view in views],
            *[(F.coalesce("rmb_total", zero) if view == name else zero).alias(f"{view}_rmb") for view in views],
        )
        for name, totals in views.items()
    ]
    sums = [f"{view}_{what}" for what in ("orders", "rmb") for view in views]
    both = parts[0].unionByName(parts[1]).where(F.col("day") < utc_date(at))
    return both.groupBy("currency", "day").agg(*[F.sum(name).alias(name) for name in sums]).withColumn(
        "change_rmb", F.col("current_rmb") - F.col("reported_rmb")
    )
