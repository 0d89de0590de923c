"""Plans that restate or correct what earlier runs delivered: other currencies, repaired codes, nightly differences."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.functions.money import RATE_UNIT, convert_amount, convert_total
from tempora.functions.text import fits, normalize_code
from tempora.functions.time import utc_date
from tempora.operators.asof import asof_join
from tempora.operators.buckets import Buckets
from tempora.operators.neighbours import maximum_before
from tempora.plans.pricing import event_buckets, last_messages, rates_in_force
from tempora.sources.schemas import ORDER_NO_MAX
from tempora.sources.tables import stored_first


def reporting_currency_statement(orders: DataFrame, rates: DataFrame, currencies: DataFrame, reporting: Sequence[str]) -> DataFrame:
    """Daily value of orders in each reporting currency, through both currencies' rates in force at order time.

    Orders count at their last message. The base currency has a rate of 100, so
    its orders are valued too. Amounts are multiplied first and divided once.
    """
    buckets = event_buckets(orders, rates)
    base = currencies.where("is_base").select(F.col("currency_code").alias("base_code"))

    def with_rate(rows: DataFrame, currency: str, name: str) -> DataFrame:
        history = rates.select("r_currency", "r_time", "r_seq", F.col("r_rate").alias(name))
        found = asof_join(
            rows, history, fact_keys=currency, hist_keys="r_currency", fact_time="o_time", hist_time="r_time", hist_seq="r_seq",
            payload=[name], width=buckets,
        )
        known = found.join(base, found[currency] == base["base_code"], "left")
        return known.withColumn(name, F.when(F.col("base_code").isNotNull(), RATE_UNIT).otherwise(F.col(name))).drop("base_code")

    placed = last_messages(orders).where(F.col("o_time").isNotNull()).select("o_currency", "o_amount", "o_time")
    each = with_rate(placed, "o_currency", "own_rate").withColumn("reporting_currency", F.explode(F.array(*map(F.lit, reporting))))
    valued = with_rate(each, "reporting_currency", "reporting_rate")
    product = F.col("o_amount").cast("bigint") * F.col("own_rate").cast("bigint")
    value = F.when(F.col("reporting_rate") != 0, F.call_function("div", product, F.nullif("reporting_rate", F.lit(0)).cast("bigint")))
    return valued.withColumn("value", value).groupBy("reporting_currency", utc_date("o_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.count_if(F.col("value").isNull()).alias("n_unvalued"), F.sum("value").alias("total")
    )


def repaired_codes(orders: DataFrame, rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """Each misspelt currency value of the feeds (given_code) with the known code it stands for (known_code)."""
    values = orders.select(F.col("o_currency").alias("given_code")).unionByName(rates.select(F.col("r_currency").alias("given_code")))
    codes = currencies.select(F.col("currency_code").alias("known_code"))
    unknown = values.where(F.col("given_code").isNotNull()).distinct()
    unknown = unknown.join(codes, unknown["given_code"] == codes["known_code"], "left_anti")
    normal = unknown.withColumn("normal", normalize_code("given_code"))
    return normal.join(codes, normal["normal"] == codes["known_code"]).select("given_code", "known_code")


def currency_code_repair(orders: DataFrame, rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """Orders whose currency or converted amount changes once misspelt codes in both feeds are repaired.

    Adds o_amount and o_time, which the result table needs. A repaired rate can change orders
    whose own code was right.
    """
    buckets = event_buckets(orders, rates)
    codes = stored_first(repaired_codes(orders, rates, currencies), "repaired-codes")

    def repaired(rows: DataFrame, column: str, name: str) -> DataFrame:
        found = rows.join(codes, rows[column] == codes["given_code"], "left")
        return found.withColumn(name, F.coalesce("known_code", column)).drop("given_code", "known_code")

    last = last_messages(orders).where(fits("o_order_no", ORDER_NO_MAX)).select("o_order_no", "o_currency", "o_amount", "o_time")
    old = rates_in_force(last, rates, width=buckets).withColumnRenamed("r_rate", "old_rate").drop("r_seq", "r_time")
    new = asof_join(
        repaired(old, "o_currency", "new_currency"), repaired(rates, "r_currency", "new_code"), fact_keys="new_currency",
        hist_keys="new_code", fact_time="o_time", hist_time="r_time", hist_seq="r_seq", payload=["r_rate"], width=buckets,
    )
    rows = new.select(
        F.col("o_order_no").alias("order_no"), F.col("o_currency").alias("old_currency"), "new_currency",
        convert_amount("o_amount", "old_rate").alias("old_rmb_amount"), convert_amount("o_amount", "r_rate").alias("new_rmb_amount"),
        "o_amount", "o_time",
    )
    same = F.col("old_currency").eqNullSafe(F.col("new_currency")) & F.col("old_rmb_amount").eqNullSafe(F.col("new_rmb_amount"))
    return rows.where(~same)


def order_values(orders: DataFrame, rates: DataFrame, first: dt.date, nights: int) -> DataFrame:
    """Value of each order number at so many midnights from `first`, each from what had arrived before it.

    A row stands for the nights from `night` up to, not including, `until` (NULL if it still holds), in which
    the order number keeps its message (o_seq) and its value (0 if unpriced). All nights are valued in one
    pass: each rate carries, for every night, the rate known then that was in force at its time.
    """
    buckets = event_buckets(orders, rates)

    def seen_from(arrived: str) -> Column:
        """Number of the first night that sees a row."""
        return F.greatest(F.lit(0), F.date_diff(utc_date(arrived), F.lit(first)) + 1)

    seen = orders.select("o_order_no", "o_currency", "o_amount", "o_time", "o_seq", seen_from("o_arrived_at").alias("since")).where(F.col("since") < nights)
    newer = Window.partitionBy("o_order_no").orderBy(F.desc("o_seq")).rowsBetween(Window.unboundedPreceding, -1)
    # A message that no night sees as the last one, or a copy of one, holds for no night.
    messages = seen.withColumn("until", F.coalesce(F.min("since").over(newer), F.lit(nights))).where("since < until")

    history = stored_first(_rates_by_night(rates, seen_from("r_arrived_at"), nights, buckets), "rates-by-night")
    priced = asof_join(
        messages, history, fact_keys="o_currency", hist_keys="r_currency", fact_time="o_time", hist_time="r_time", hist_seq="r_seq",
        payload=["known_rates"], width=buckets,
    )

    def value(night: Column) -> Column:
        return F.coalesce(convert_total("o_amount", F.get("known_rates", night)), F.lit(0)).cast("bigint")

    each = F.transform(F.sequence("since", F.col("until") - 1), lambda night: F.struct(night.alias("night"), value(night).alias("value"), value(night - 1).alias("old")))
    steps = priced.withColumn("steps", F.filter(each, lambda step: (step["night"] == F.col("since")) | (step["value"] != step["old"])))
    rows = steps.select("o_order_no", "o_seq", "until", "steps", F.posexplode("steps").alias("place", "step"))
    until = F.coalesce(F.get("steps", F.col("place") + 1)["night"], "until")
    return rows.select(
        F.col("o_order_no").alias("order_no"), F.date_add(F.lit(first), F.col("step.night")).alias("night"),
        F.when(until < nights, F.date_add(F.lit(first), until)).alias("until"), "o_seq", "step.value",
    )


def _rates_by_night(rates: DataFrame, seen_from: Column, nights: int, buckets: Buckets) -> DataFrame:
    """Each rate with known_rates: for every night, the rate in force at its r_time among those that the night sees."""
    valid = rates.where(F.col("r_currency").isNotNull() & F.col("r_time").isNotNull())
    numbered = valid.select("r_currency", "r_time", "r_seq", "r_rate", seen_from.alias("since")).where(F.col("since") < nights)
    names = [f"night{i}" for i in range(nights)]
    seen = numbered.select("*", *(F.when(F.col("since") <= i, F.struct("r_time", "r_seq", "r_rate")).alias(name) for i, name in enumerate(names)))
    earlier = [f"{name}_before" for name in names]
    found = maximum_before(seen, ["r_time", "r_seq"], names, earlier, buckets, ["r_currency"])
    known = F.array(*(F.coalesce(name, before)["r_rate"] for name, before in zip(names, earlier)))
    return found.select("r_currency", "r_time", "r_seq", known.alias("known_rates"))


def value_changes(before: DataFrame, now: DataFrame, keys: Sequence[str] = ("order_no",)) -> DataFrame:
    """What to post so that a ledger of the values `before` shows those of `now`: the keys, rmb_posted, reason."""
    old = before.select(*keys, F.col("o_seq").alias("old_seq"), F.col("value").alias("old_value"))
    both = now.join(old, list(keys), "left")
    posted = F.col("value") - F.coalesce("old_value", F.lit(0))
    reason = F.when(F.col("old_seq").isNull(), "new").when(F.col("old_seq") != F.col("o_seq"), "amended").otherwise("late_rate")
    return both.select(*keys, posted.alias("rmb_posted"), reason.alias("reason")).where("rmb_posted != 0")
