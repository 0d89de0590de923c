"""Audit and monitoring reports over the feeds and the result table.

Each report explains something the pricing joins do silently: which orders
they drop and why, which currency values miss their key, how late messages
arrive, what late rates would change, and where the stored results are stale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.functions.money import convert_amount
from tempora.functions.text import normalize_code
from tempora.functions.time import utc_date
from tempora.operators.buckets import choose_buckets, ordinal
from tempora.operators.neighbours import maximum_before
from tempora.operators.reduce import distinct_messages, last_write
from tempora.plans.pricing import arrival_buckets, event_buckets, rates_by_arrival, rates_in_force

# Register bits of the distinct-count sketches (2^14 registers).
HLL_LG_K = 14


def _valid_rates(rates: DataFrame) -> DataFrame:
    return rates.where(F.col("r_currency").isNotNull() & F.col("r_time").isNotNull())


def unmatched_orders(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Distinct order messages without a rate in force, with the first reason that applies.

    A message matched to a version whose rate is NULL is priced (to NULL) and
    not listed. The first rate time per currency is a one-row-per-currency
    aggregate joined on the currency.
    """
    msgs = distinct_messages(orders, "o_seq")
    priced = rates_in_force(msgs, rates, how="left", width=event_buckets(orders, rates))
    first = _valid_rates(rates).groupBy("r_currency").agg(F.min("r_time").alias("first_rate_time"))
    miss = priced.where(F.col("r_seq").isNull())
    j = miss.join(first, miss["o_currency"] == first["r_currency"], "left")
    reason = (
        F.when(F.col("o_currency").isNull(), "null_currency")
        .when(F.col("o_time").isNull(), "null_time")
        .when(F.col("first_rate_time").isNull(), "no_rate_for_currency")
        .otherwise("before_first_rate")
    )
    return j.select("o_seq", "o_order_no", "o_currency", "o_time", reason.alias("reason"), "first_rate_time")


def late_orders(orders: DataFrame, delay_seconds: int = 3600, width: int | None = None) -> DataFrame:
    """Orders an ascending event-time watermark with `delay_seconds` would treat as late.

    Replaying in o_seq order, a row's watermark is the greatest o_time of the
    rows before it, minus the delay.
    """
    if width is None:
        width = choose_buckets((orders.select(ordinal(orders, "o_seq").alias("_o")), F.col("_o")))
    rows = distinct_messages(orders, "o_seq").where(F.col("o_time").isNotNull())
    with_prev = maximum_before(rows, "o_seq", "o_time", "_prev", width)
    watermark = F.col("_prev") - F.make_dt_interval(secs=F.lit(delay_seconds))
    out = with_prev.withColumn("watermark", watermark).where(F.col("o_time") < F.col("watermark"))
    lateness = F.floor((F.unix_micros("watermark") - F.unix_micros("o_time")) / F.lit(1_000_000)).cast("bigint")
    return out.select("o_seq", "o_order_no", "o_time", "watermark", lateness.alias("lateness_seconds"))


def arrival_vs_event_price(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Messages whose arrival-order price differs from their event-time price."""
    msgs = distinct_messages(orders, "o_seq")
    by_event = rates_in_force(msgs, rates, how="left", width=event_buckets(orders, rates)).select(
        "o_seq", "o_order_no", "o_currency", "o_amount",
        F.col("r_seq").alias("event_r_seq"), F.col("r_rate").alias("event_rate"),
    )
    by_arrival = rates_by_arrival(by_event, rates, how="left", width=arrival_buckets(orders, rates))
    ev = convert_amount("o_amount", "event_rate")
    ar = convert_amount("o_amount", "r_rate")
    out = by_arrival.select(
        "o_seq", "o_order_no", "o_currency",
        F.col("r_seq").alias("arrival_r_seq"), ar.alias("arrival_rmb_amount"),
        "event_r_seq", ev.alias("event_rmb_amount"),
    )
    return out.where(~F.col("arrival_rmb_amount").eqNullSafe(F.col("event_rmb_amount")))


def rate_coverage_by_currency(currencies: DataFrame, rates: DataFrame, orders: DataFrame) -> DataFrame:
    """Per known currency: rates, their time range, orders, and orders the join can price.

    Each side is reduced to one row per currency before it meets the
    currency table, so the joins are between tables bounded by the currency
    count.
    """
    r = (
        _valid_rates(rates)
        .groupBy("r_currency")
        .agg(
            F.count_distinct("r_seq").alias("n_rates"),
            F.min("r_time").alias("first_rate_time"),
            F.max("r_time").alias("last_rate_time"),
        )
    )
    msgs = distinct_messages(orders.select("o_seq", "o_currency", "o_time"), "o_seq")
    priced = rates_in_force(
        msgs, rates.select("r_currency", "r_time", "r_seq", "r_rate"), how="left", width=event_buckets(orders, rates)
    )
    o = priced.groupBy("o_currency").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count("r_seq").alias("n_priced"),
    )
    c = currencies.select("currency_code")
    j = c.join(r, c["currency_code"] == r["r_currency"], "left").join(
        o, c["currency_code"] == o["o_currency"], "left"
    )
    zero = F.lit(0).cast("bigint")
    return j.select(
        "currency_code",
        F.coalesce("n_rates", zero).alias("n_rates"),
        "first_rate_time",
        "last_rate_time",
        F.coalesce("n_orders", zero).alias("n_orders"),
        F.coalesce("n_priced", zero).alias("n_priced"),
    )


def rmb_totals_by_currency_day(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Daily RMB value per currency, each order at its last message and its rate in force."""
    last = last_write(orders, "o_order_no", "o_seq").where(
        F.col("o_time").isNotNull() & F.col("o_currency").isNotNull()
    )
    priced = rates_in_force(last, rates, how="left", width=event_buckets(orders, rates)).withColumn(
        "_rmb", convert_amount("o_amount", "r_rate")
    )
    return priced.groupBy(F.col("o_currency").alias("currency"), utc_date("o_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count("_rmb").alias("n_priced"),
        F.sum(F.col("_rmb").cast("bigint")).alias("rmb_total"),
    )


def fresh_results(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Each order number's last message priced at its rate in force, as result rows."""
    last = last_write(orders, "o_order_no", "o_seq")
    priced = rates_in_force(last, rates, how="left", width=event_buckets(orders, rates))
    return priced.select(
        F.col("o_order_no").alias("order_no"),
        F.col("o_currency").alias("currency"),
        F.col("o_amount").alias("amount"),
        convert_amount("o_amount", "r_rate").alias("rmb_amount"),
        "o_time",
    )


def store_reconciliation(store: DataFrame, orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Stored rows that a fresh event-time pricing would change, old and new side by side."""
    new = fresh_results(orders, rates)
    old = store.select(
        "order_no",
        F.col("currency").alias("old_currency"),
        F.col("amount").alias("old_amount"),
        F.col("rmb_amount").alias("old_rmb_amount"),
        F.col("o_time").alias("old_o_time"),
    )
    j = old.join(
        new.select(
            "order_no",
            F.col("currency").alias("new_currency"),
            F.col("amount").alias("new_amount"),
            F.col("rmb_amount").alias("new_rmb_amount"),
            F.col("o_time").alias("new_o_time"),
        ),
        "order_no",
    )
    differs = (
        ~F.col("old_currency").eqNullSafe(F.col("new_currency"))
        | ~F.col("old_amount").eqNullSafe(F.col("new_amount"))
        | ~F.col("old_rmb_amount").eqNullSafe(F.col("new_rmb_amount"))
        | ~F.col("old_o_time").eqNullSafe(F.col("new_o_time"))
    )
    return j.where(differs).select(
        "order_no", "old_currency", "new_currency", "old_amount", "new_amount",
        "old_rmb_amount", "new_rmb_amount", "old_o_time", "new_o_time",
    )


def order_amendment_report(orders: DataFrame) -> DataFrame:
    """Order numbers that arrived as two or more distinct messages, first and last amounts.

    Two aggregation levels, both with map-side combine: per o_seq (counting
    re-deliveries), then per order number.
    """
    per_msg = orders.groupBy("o_seq").agg(
        F.first("o_order_no").alias("o_order_no"),
        F.first("o_amount", ignorenulls=False).alias("o_amount"),
        F.count(F.lit(1)).alias("_copies"),
    )
    per_order = per_msg.groupBy("o_order_no").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("o_seq").alias("first_seq"),
        F.max("o_seq").alias("last_seq"),
        F.min_by(F.struct("o_amount"), "o_seq").alias("_first"),
        F.max_by(F.struct("o_amount"), "o_seq").alias("_last"),
        F.sum("_copies").alias("deliveries"),
    )
    return per_order.where(F.col("n_messages") >= 2).select(
        "o_order_no", "n_messages", "first_seq", "last_seq",
        F.col("_first.o_amount").alias("first_amount"),
        F.col("_last.o_amount").alias("last_amount"),
        "deliveries",
    )


def currency_mismatch_report(orders: DataFrame, rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """Currency values that match no known code exactly, with the code they normalise to.

    Values are counted per feed first (map-side combine), anti-joined with
    the known codes, and only the remaining distinct values go through the
    Unicode normalisation UDF.
    """
    vals = orders.select(F.lit("order").alias("feed"), F.col("o_currency").alias("value")).unionByName(
        rates.select(F.lit("rate").alias("feed"), F.col("r_currency").alias("value"))
    )
    counted = vals.where(F.col("value").isNotNull()).groupBy("feed", "value").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    codes = currencies.select("currency_code")
    unknown = counted.join(codes, counted["value"] == codes["currency_code"], "left_anti")
    normed = unknown.withColumn("_norm", normalize_code(F.col("value")))
    j = normed.join(codes, normed["_norm"] == codes["currency_code"], "left")
    return j.select("feed", "value", "n_rows", F.col("currency_code").alias("normalized_code"))


def approx_distinct_orders_by_currency_day(orders: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct order numbers per currency and UTC day, from HLL sketches.

    Spark's DataSketches HLL sketch keeps small groups as an exact list of
    hash coupons and switches to 2^lg_k registers as they grow (relative
    error about 1.04 / sqrt(2^lg_k), 0.8% at the default), so every group stays
    well inside a 5% bound. The sketches merge map-side, and can be stored and
    unioned later for coarser dashboards.
    """
    o = orders.where(F.col("o_currency").isNotNull() & F.col("o_time").isNotNull())
    return o.groupBy(F.col("o_currency").alias("currency"), utc_date("o_time").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("o_order_no", lg_k)).cast("double").alias("approx_orders")
    )


def load_totals(checked: DataFrame, loaded: DataFrame) -> DataFrame:
    """Order rows of a load per day of arrival and outcome; the counts add up to the rows read.

    `checked` holds each message with its reason and number of deliveries,
    `loaded` the result rows of the clean messages that are the last of their
    order. Clean messages that were not loaded are superseded.
    """
    day = utc_date("o_arrived_at").alias("arrival_day")
    one, clean = F.lit(1).cast("bigint"), F.col("reason").isNull()
    messages = checked.select(
        day,
        F.explode(
            F.array(
                F.struct(F.lit("redelivered").alias("outcome"), (F.col("repeats") - 1).alias("n")),
                F.struct(F.when(clean, "superseded").otherwise("quarantined").alias("outcome"), one.alias("n")),
            )
        ).alias("_c"),
    ).select("arrival_day", "_c.*", F.lit(None).cast("bigint").alias("rmb"))
    outcome = F.when(F.col("rmb_amount").isNotNull(), "priced").otherwise("unpriced")
    results = loaded.select(day, outcome.alias("outcome"), one.alias("n"), F.col("rmb_amount").cast("bigint").alias("rmb"))
    # A loaded message was counted as superseded above.
    undo = loaded.select(day, F.lit("superseded").alias("outcome"), (-one).alias("n"), F.lit(None).cast("bigint").alias("rmb"))
    counted = messages.unionByName(results).unionByName(undo).groupBy("arrival_day", "outcome")
    return counted.agg(F.sum("n").alias("n_rows"), F.sum("rmb").alias("rmb_total")).where("n_rows > 0")
