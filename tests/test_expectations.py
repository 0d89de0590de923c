"""Jobs on made-up feeds against plain Python that follows each job's definition."""

import datetime as dt
import random
import tempfile
from collections import Counter

import pytest

from tempora import stream_jobs
from tempora.sources import schemas
from tempora.streaming.eventtime import late_row_count

from test_arrival_order import START, made_up_feeds, put_cut

DAY = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)
STORED = [("old", "JPY", 1, 2, START), ("o1", "EUR", 1, 1, START), ("o2", None, None, None, None)]


def made_up_links():
    """Relation changes with names that are too long, missing ids, and changes that arrive out of order."""
    chance, rows = random.Random(2), []
    for seq in range(90):
        name = chance.choice(["Ann", "Bo", None, "Müller-Lü", "far too long"])
        rows.append((chance.choice([1, 1, 2, None]), chance.choice([1, 2, 3, 4, None]), name, START + dt.timedelta(hours=chance.randrange(150)), seq))
    return rows + rows[10:14]


@pytest.fixture(scope="module")
def world(spark):
    orders, rates = made_up_feeds(11)
    chance = random.Random(11)
    rates = [(*rate[:1], chance.choice([rate[1], 100, 100]), *rate[2:]) for rate in dict.fromkeys(rates)]  # so that neighbours are often equal
    rates += rates[:5]
    data, links = tempfile.mkdtemp(prefix="world-"), made_up_links()
    spark.createDataFrame(STORED, schemas.ORDER_RESULT).write.parquet(f"{data}/order_result_store.parquet")
    for name, rows in (("order_feed", orders), ("rate_feed", rates), ("care_links", links)):
        put_cut(spark, data, name, rows, chance, 2)
    return data, orders, rates, links


def plain(value):
    return value.replace(tzinfo=dt.timezone.utc) if isinstance(value, dt.datetime) else value


def check(found, expected):
    assert expected
    assert Counter(tuple(map(plain, row)) for row in found.collect()) == Counter(expected)


def last(rows, key, order):
    return {key(row): row for row in sorted(rows, key=order)}


def versions(rates):
    """(currency, rate, from, to, seq) of each currency and time."""
    kept = last([rate for rate in rates if rate[0] is not None], lambda r: (r[0], r[2]), lambda r: r[4])
    out = []
    for (currency, start), rate in kept.items():
        later = [time for other, time in kept if other == currency and time > start]
        out.append((currency, rate[1], start, min(later, default=None), rate[4]))
    return out


def convert(amount, rate):
    return None if amount is None or rate is None else int(amount * rate / 100)


def by_time(order, rates):
    known = [rate for rate in rates if rate[0] is not None and rate[0] == order[1] and rate[2] <= order[3]]
    return max(known, key=lambda r: (r[2], r[4]))[1] if known else None


def latest(rates):
    return last([rate for rate in rates if rate[0] is not None], lambda r: r[0], lambda r: (r[2], r[4]))


def upserted(changes):
    return list(({row[0]: row for row in STORED} | {row[0]: row for row in changes}).values())


def as_results(orders, rate_of):
    return [(o[0], o[1], o[2], convert(o[2], rate_of(o)), o[3]) for o in last(orders, lambda o: o[0], lambda o: o[5]).values()]


def test_late_orders_are_dropped_and_counted(spark):
    data, run = tempfile.mkdtemp(prefix="late-"), tempfile.mkdtemp(prefix="late-run-")
    hours = [10, 12, 13, 9, 14]  # the fourth order comes hours behind the others
    for seq, hour in enumerate(hours):
        time = START.replace(hour=hour)
        put_cut(spark, data, "order_feed", [(f"o{hour}", "EUR", 1, time, time, seq)] * 2, random.Random(0), 1, first=seq)
    found = stream_jobs.stream_event_time_watermark(spark, data, files_per_batch=1, location=run)
    assert sorted(row.o_order_no for row in found.collect()) == ["o10", "o12", "o13", "o14"]
    assert late_row_count(spark, f"{run}/dropped") == 2
