"""Price histories, repaired codes and the nightly ledger against brute force on made-up feeds."""

import datetime as dt
import random
import tempfile
import unicodedata
from collections import Counter

import pytest
from tempora.plans import corrections, price_changes
from tempora.sources import schemas

from test_arrival_order import made_up_feeds


def convert(amount, rate):
    return None if amount is None or rate is None else int(amount * rate / 100)


def in_force(order, rates):
    """The rate of an order by event time."""
    known = [r for r in rates if r[0] is not None and r[0] == order[1] and r[2] is not None and order[3] is not None and r[2] <= order[3]]
    return max(known, key=lambda r: (r[2], r[4]))[1] if known else None


def replay(orders, rates):
    """Every order's amounts, by looking at the feeds after each arrival."""
    found = {}
    for seq in sorted({order[5] for order in orders} | {rate[4] for rate in rates}):
        known_rates = [rate for rate in rates if rate[4] <= seq]
        last = {order[0]: order for order in sorted(orders, key=lambda order: order[5]) if order[5] <= seq}
        for number, order in last.items():
            amount = convert(order[2], in_force(order, known_rates))
            held = found.setdefault(number, {"first": {}})
            held["first"].setdefault(amount, seq)
            held["now"] = amount
    return {(number, amount, first, amount == held["now"]) for number, held in found.items() for amount, first in held["first"].items()}


@pytest.mark.parametrize("seed", range(4))
def test_price_changes_equal_a_replay(spark, seed):
    import datetime as dt
    import random

    orders, rates = made_up_feeds(seed)
    chance = random.Random(seed)
    ahead = lambda time: None if chance.random() < 0.05 else time + dt.timedelta(minutes=chance.choice([0, 0, 0, 90, 900, 10**7]))
    moved = {order: (*order[:3], ahead(order[3]), *order[4:]) for order in set(orders)}
    orders = [moved[order] for order in orders]
    found = price_changes.order_price_changes(spark.createDataFrame(orders, schemas.ORDER_FEED), spark.createDataFrame(rates, schemas.RATE_FEED), rates_per_bucket=6)
    assert Counter(map(tuple, found.collect())) == Counter(replay(orders, rates))


def test_price_changes_shuffle_their_candidates_once(spark):
    orders, rates = made_up_feeds(0)
    found = price_changes.order_price_changes(spark.createDataFrame(orders, schemas.ORDER_FEED), spark.createDataFrame(rates, schemas.RATE_FEED))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(o_order_no") == 1 and "hashpartitioning(o_seq" not in plan


def test_a_night_posts_only_what_changed(spark):
    before = spark.createDataFrame([("same", 1, 5), ("amended", 2, 5), ("late", 3, 5), ("worth", 4, 0)], "order_no string, o_seq long, value long")
    now = spark.createDataFrame([("same", 1, 5), ("amended", 9, 7), ("late", 3, 1), ("worth", 4, 0), ("new", 8, -2), ("zero", 7, 0)], before.schema)
    assert sorted(map(tuple, corrections.value_changes(before, now).collect())) == [("amended", 2, "amended"), ("late", -4, "late_rate"), ("new", -2, "new")]


def test_the_ledger_shuffles_orders_once_for_all_nights(spark):
    orders, rates = made_up_feeds(0)
    feeds = spark.createDataFrame(orders, schemas.ORDER_FEED), spark.createDataFrame(rates, schemas.RATE_FEED)
    plan = corrections.order_values(*feeds, dt.date(2026, 3, 3), 8)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(o_order_no") == 1
