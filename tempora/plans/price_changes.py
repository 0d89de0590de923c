"""Every price that an order held, as amendments and late rates arrived.

An order's price at arrival number s comes from its last message and from the rate in
force at its time, among the rows numbered s or less. Most rates arrive in the order of
their times. Such a rate, called steady here, has no later time among the rates before it, so
the last steady one at or before an order's time hides all earlier rates at once. What
can still change the order's price is then:

* late rates between that rate and the order's time, which are few;
* for an order whose time lay ahead when it arrived, the rates from then up to its time.

Only these are joined, and a running maximum over arrival tells which of them were in force.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.functions.money import convert_amount
from tempora.operators.asof import asof_join
from tempora.operators.buckets import Buckets, choose_buckets, ordinal
from tempora.operators.neighbours import maximum_before
from tempora.operators.reduce import distinct_messages, last_write
from tempora.operators.versions import history_buckets
from tempora.plans.pricing import arrival_buckets, event_buckets
from tempora.sources.tables import stored_first

# Rates of all currencies in one bucket of the join for orders whose time lay ahead.
RATES_PER_BUCKET = 20_000

_STEADY = ["steady_seq", "steady_time", "steady_rate"]


def order_price_changes(orders: DataFrame, rates: DataFrame, rates_per_bucket: int = RATES_PER_BUCKET) -> DataFrame:
    """Per order number each distinct converted amount it held: since when, and whether it holds it now."""
    valid = rates.where(F.col("r_currency").isNotNull() & F.col("r_time").isNotNull())
    known = distinct_messages(valid.select("r_currency", "r_time", "r_seq", "r_rate"), "r_seq")
    newest = maximum_before(known, "r_seq", "r_time", "newest", history_buckets(rates, "r_seq"), ["r_currency"])
    known = stored_first(newest.withColumn("late", F.coalesce(F.col("r_time") < F.col("newest"), F.lit(False))), "arrived-rates")
    steady = known.where("not late").select(
        "r_currency", F.col("r_seq").alias("steady_seq"), F.col("r_time").alias("steady_time"), F.col("r_rate").alias("steady_rate")
    )

    def with_steady(rows: DataFrame, currency: str, at: str, by: str, buckets: Buckets) -> DataFrame:
        return asof_join(
            rows, steady, fact_keys=currency, hist_keys="r_currency", fact_time=at, hist_time=by, hist_seq="steady_seq",
            payload=_STEADY, inclusive=by == "steady_time", width=buckets,
        )

    by_time = event_buckets(orders, rates)
    until = F.lead("o_seq").over(Window.partitionBy("o_order_no").orderBy("o_seq"))
    # One shuffle by order number serves both dropping copies of a message and finding the next one.
    columns = ["o_order_no", "o_currency", "o_amount", "o_time", "o_seq"]
    each = last_write(orders.select(*columns).repartition("o_order_no"), ["o_order_no", "o_seq"], "o_seq")
    messages = each.select(*columns, until.alias("until"))
    placed = stored_first(with_steady(messages, "o_currency", "o_time", "steady_time", by_time), "placed-orders")
    was_ahead = F.coalesce(F.col("steady_seq") > F.col("o_seq"), F.lit(False))

    late = with_steady(known.where("late").drop("newest", "late"), "r_currency", "r_time", "steady_time", by_time)
    late = late.select("r_currency", F.coalesce("steady_seq", F.lit(-1)).alias("behind"), _rate("r_time", "r_seq", "r_rate"))
    usual = placed.where(~was_ahead).withColumn("behind", F.coalesce("steady_seq", F.lit(-1)))
    own = usual.withColumn("rate", F.when(F.col("steady_seq").isNotNull(), _rate("steady_time", "steady_seq", "steady_rate")))
    later = usual.join(late, (usual["o_currency"] == late["r_currency"]) & (usual["behind"] == late["behind"]) & _reaches())

    ahead = with_steady(placed.where(was_ahead).drop(*_STEADY), "o_currency", "o_seq", "steady_seq", arrival_buckets(orders, rates))
    near = choose_buckets((known, ordinal(known, "r_time")), target=rates_per_bucket)
    since = F.coalesce(near.of(F.unix_micros("steady_time")), F.lit(0))
    ahead = ahead.withColumn("bucket", F.explode(F.sequence(since, near.of(F.unix_micros("o_time")))))
    every = known.select("r_currency", near.of(F.unix_micros("r_time")).alias("of"), _rate("r_time", "r_seq", "r_rate"))
    not_hidden = F.col("steady_time").isNull() | (F.col("rate.r_time") >= F.col("steady_time"))
    until_time = ahead.join(every, (ahead["o_currency"] == every["r_currency"]) & (ahead["bucket"] == every["of"]) & not_hidden & _reaches())

    columns = ["o_order_no", "o_amount", "o_seq", "rate"]
    none = placed.where(was_ahead).withColumn("rate", F.lit(None).cast(own.schema["rate"].dataType))
    return _distinct_amounts(own.select(columns).unionByName(none.select(columns)).unionByName(later.select(columns)).unionByName(until_time.select(columns)))


def _rate(time: str, seq: str, rate: str) -> Column:
    """A rate as one value; of two, the greater is in force."""
    return F.struct(F.col(time).alias("r_time"), F.col(seq).alias("r_seq"), F.col(rate).alias("r_rate")).alias("rate")


def _reaches() -> Column:
    """Whether a rate can price an order message: not later than the order, and there before the next message."""
    return (F.col("rate.r_time") <= F.col("o_time")) & (F.col("until").isNull() | (F.col("rate.r_seq") < F.col("until")))


def _distinct_amounts(candidates: DataFrame) -> DataFrame:
    """Amounts held per order number, from its messages and the rates that can have priced each.

    Rows are shuffled once, by order number, which all four steps group by.
    """
    candidates = candidates.repartition("o_order_no")
    arrived = Window.partitionBy("o_order_no", "o_seq").orderBy(F.col("rate.r_seq").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = candidates.select("o_order_no", "o_amount", "o_seq", F.greatest("o_seq", "rate.r_seq").alias("at"), F.max("rate").over(arrived).alias("rate"))
    steps = held.groupBy("o_order_no", "o_amount", "o_seq", "at").agg(F.max("rate").alias("rate"))
    amounts = steps.groupBy("o_order_no", convert_amount("o_amount", "rate.r_rate").alias("rmb_amount")).agg(
        F.min("at").alias("first_seq"), F.max("at").alias("last_seq")
    )
    last = F.max("last_seq").over(Window.partitionBy("o_order_no"))
    return amounts.select(F.col("o_order_no").alias("order_no"), "rmb_amount", "first_seq", (F.col("last_seq") == last).alias("is_current"))
