"""Arrival-order pricing must not depend on how the feeds are cut into micro-batches."""

import datetime as dt
import os
import random
import tempfile
from collections import Counter, defaultdict
from unittest import mock

import pytest

from tempora import stream_jobs
from tempora.sinks.keyed_table import KeyedTable
from tempora.sources import schemas

START = dt.datetime(2026, 3, 2, 20, tzinfo=dt.timezone.utc)


def made_up_feeds(seed):
    """Orders and rates in one arrival order, some delivered again much later, and amended orders."""
    chance = random.Random(seed)
    orders, rates, time = [], [], START
    for seq in range(120):
        time += dt.timedelta(minutes=chance.randrange(40))
        event = time - dt.timedelta(minutes=chance.choice([0, 1, 5, 200]))
        currency = chance.choice(["EUR", "EUR", "EUR", "JPY", "CNY", None])
        if chance.random() < 0.4:
            rates.append((None if currency == "CNY" else currency, chance.choice([None, *range(90, 400)]), event, time, seq))
        else:
            orders.append((f"o{chance.randrange(60)}", currency, chance.randrange(-99, 999), event, time, seq))
    for feed in (orders, rates):
        for _ in range(12):
            message = chance.choice(feed)
            feed.insert(chance.randrange(feed.index(message) + 1, len(feed) + 1), message)
    return orders, rates


def put_cut(spark, data, feed, rows, chance, files, first=0):
    """Add rows to a feed as files cut at random places; the streams read them in this order."""
    cuts = [0, *sorted(chance.randrange(len(rows) + 1) for _ in range(files - 1)), len(rows)]
    folder = f"{data}/{feed}.parquet"
    os.makedirs(folder, exist_ok=True)
    for number, (a, b) in enumerate(zip(cuts, cuts[1:]), first):
        made = tempfile.mkdtemp(prefix="part-")
        spark.createDataFrame(rows[a:b], schemas.TABLES[feed]).coalesce(1).write.parquet(f"{made}/rows")
        found = next(f for f in os.listdir(f"{made}/rows") if f.endswith(".parquet"))
        os.utime(f"{made}/rows/{found}", (1_700_000_000 + number,) * 2)
        os.replace(f"{made}/rows/{found}", f"{folder}/part-{number:03d}.parquet")


def price(order, rates):
    """The converted amount at the last rate received before an order, and whether there was one."""
    known = [rate for rate in rates if rate[0] is not None and rate[0] == order[1] and rate[4] < order[5]]
    if not known:
        return None, False
    rate = max(known, key=lambda rate: rate[4])[1]
    return (None if rate is None else int(order[2] * rate / 100)), True


def expected_hours(orders, rates):
    hour = lambda time: time.replace(minute=0, second=0)
    counted = {}
    for order in sorted(set(orders), key=lambda order: order[5]):
        earlier = [other[3] for other in orders if other[5] < order[5]]
        late = earlier and hour(order[3]) + dt.timedelta(hours=1) <= max(earlier) - dt.timedelta(hours=1)
        if order[1] is not None and not late:
            counted[hour(order[3]), order[0]] = order
    totals = defaultdict(list)
    for (start, _), order in counted.items():
        totals[order[1], start].append(price(order, rates)[0])
    return {(key[0], key[1], len(found), sum(x for x in found if x is not None) if any(x is not None for x in found) else None) for key, found in totals.items()}


def expected_readings(orders, rates, stored, days):
    found = set()
    for day in range(days):
        midnight = dt.datetime(2026, 3, 3 + day, tzinfo=dt.timezone.utc)
        limit = min((order[5] for order in orders if order[4] >= midnight), default=10**9)
        table = {row[0]: (row[1], row[3]) for row in stored}
        table |= {order[0]: (order[1], price(order, rates)[0]) for order in sorted(orders, key=lambda order: order[5]) if order[5] < limit}
        for currency in {row[0] for row in table.values()}:
            amounts = [row[1] for row in table.values() if row[0] == currency]
            priced = [amount for amount in amounts if amount is not None]
            found.add((midnight.replace(tzinfo=None), currency, len(amounts), len(amounts) - len(priced), sum(priced) if priced else None))
    return found


@pytest.mark.parametrize("seed", [1])
def test_any_cut_and_a_restart_give_the_rows_of_one_batch(spark, seed):
    chance = random.Random(seed)
    orders, rates = made_up_feeds(seed)
    stored = [("old", "JPY", 1, 2, START), ("o1", "EUR", 1, 1, START)]
    data = tempfile.mkdtemp(prefix="cuts-")
    spark.createDataFrame(stored, schemas.ORDER_RESULT).write.parquet(f"{data}/order_result_store.parquet")
    names = ["stream_price_arrival_left", "stream_unpriced_orders", "convert_and_append_stream", "convert_and_upsert_stream",
             "hourly_rmb_totals_stream", "result_table_readings_stream"]
    runs = {name: tempfile.mkdtemp(prefix="cuts-run-") for name in names}

    def run():
        more = {"result_table_readings_stream": {"days": 3}}
        return {name: getattr(stream_jobs, name)(spark, data, files_per_batch=1, location=place, **more.get(name, {})).collect() for name, place in runs.items()}

    # The first run stops with the feeds cut at different places; the second goes on from there.
    some_orders, some_rates = chance.randrange(20, len(orders)), chance.randrange(5, len(rates))
    put_cut(spark, data, "order_feed", orders[:some_orders], chance, 2)
    put_cut(spark, data, "rate_feed", rates[:some_rates], chance, 2)
    assert len(run()["stream_price_arrival_left"]) == some_orders
    put_cut(spark, data, "order_feed", orders[some_orders:], chance, 2, first=2)
    put_cut(spark, data, "rate_feed", rates[some_rates:], chance, 2, first=2)
    found = run()

    priced = [(order, *price(order, rates)) for order in orders]
    assert Counter((r.o_order_no, r.o_amount, r.r_rmb_amount) for r in found["stream_price_arrival_left"]) == Counter((o[0], o[2], rmb) for o, rmb, _ in priced)
    assert Counter(r.o_seq for r in found["stream_unpriced_orders"]) == Counter(o[5] for o, _, matched in priced if not matched)
    assert Counter((r.order_no, r.amount, r.rmb_amount) for r in found["convert_and_append_stream"]) == Counter(
        (o[0], o[2], rmb) for o, rmb, matched in priced if matched
    )
    last = {o[0]: (o[1], o[2], rmb) for o, rmb, _ in sorted(priced, key=lambda row: row[0][5])}
    assert {r.order_no: (r.currency, r.amount, r.rmb_amount) for r in found["convert_and_upsert_stream"]} == {"old": ("JPY", 1, 2), "o1": ("EUR", 1, 1)} | last
    assert {(r.currency, r.hour.replace(tzinfo=dt.timezone.utc), r.n_orders, r.rmb_total) for r in found["hourly_rmb_totals_stream"]} == expected_hours(orders, rates)
    assert {tuple(r) for r in found["result_table_readings_stream"]} == expected_readings(orders, rates, stored, 3)


@pytest.mark.parametrize("name", ["convert_and_upsert_stream", "hourly_rmb_totals_stream", "result_table_readings_stream"])
def test_a_replay_at_once_rewrites_its_table_once(spark, name):
    """Although orders wait for rates at its end, and midnights pass in between."""
    chance = random.Random(5)
    orders, rates = made_up_feeds(5)
    stored = [("old", "JPY", 1, 2, START), ("o1", "EUR", 1, 1, START)]
    data, run = tempfile.mkdtemp(prefix="once-"), tempfile.mkdtemp(prefix="once-run-")
    spark.createDataFrame(stored, schemas.ORDER_RESULT).write.parquet(f"{data}/order_result_store.parquet")
    more = {"days": 3} if name == "result_table_readings_stream" else {}
    cuts = [(0, 0), (len(orders) * 3 // 4, len(rates) // 2), (len(orders), len(rates))]
    for number, ((o, r), (o_end, r_end)) in enumerate(zip(cuts, cuts[1:])):
        put_cut(spark, data, "order_feed", orders[o:o_end], chance, 1, first=number)
        put_cut(spark, data, "rate_feed", rates[r:r_end], chance, 1, first=number)
        with mock.patch.object(KeyedTable, "merge", autospec=True, side_effect=KeyedTable.merge) as merge:
            found = getattr(stream_jobs, name)(spark, data, location=run, **more).collect()
        assert merge.call_count == 1
        known, at = orders[:o_end], rates[:r_end]
        if name == "convert_and_upsert_stream":
            last = {o[0]: (o[1], o[2], price(o, at)[0]) for o in sorted(known, key=lambda o: o[5])}
            assert {r.order_no: (r.currency, r.amount, r.rmb_amount) for r in found} == {"old": ("JPY", 1, 2), "o1": ("EUR", 1, 1)} | last
        elif name == "hourly_rmb_totals_stream":
            assert {(r.currency, r.hour.replace(tzinfo=dt.timezone.utc), r.n_orders, r.rmb_total) for r in found} == expected_hours(known, at)
        elif o_end == len(orders):
            assert {tuple(r) for r in found} == expected_readings(known, at, stored, 3)


def test_callers_follow_a_running_job(spark):
    """Totals read again show a file that came later; orders leave without the silent rate feed once it counts as idle."""
    data, run = tempfile.mkdtemp(prefix="live-"), tempfile.mkdtemp(prefix="live-run-")
    chance = random.Random(0)
    put_cut(spark, data, "rate_feed", [("EUR", 200, START, START, 1)], chance, 1)
    put_cut(spark, data, "order_feed", [("a", "EUR", 10, START, START, 2)], chance, 1)
    first = stream_jobs.hourly_rmb_totals_stream(spark, data, trigger={"processingTime": "1 second"}, location=run, idle_seconds=0.1)
    assert [(r.n_orders, r.rmb_total) for r in first.collect()] == [(1, 20)]
    query = next(q for q in spark.streams.active if q.name == os.path.basename(run))
    try:
        put_cut(spark, data, "order_feed", [("b", "EUR", 5, START, START, 7)], chance, 1, first=1)
        query.processAllAvailable()
        assert [(r.n_orders, r.rmb_total) for r in stream_jobs.read_hourly_totals(spark, run).collect()] == [(2, 30)]
    finally:
        query.stop()
