"""Properties of the as-of join on random feeds, against a brute-force search."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tempora.operators.versions import versions
from tempora.plans import pricing
from tempora.sources import schemas

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
KEYS = ["HOT", "A", "b", "B ", None]

keys = st.sampled_from(KEYS)
times = st.one_of(st.none(), st.integers(0, 40).map(lambda s: T0 + dt.timedelta(seconds=s)))
rates = st.one_of(st.none(), st.integers(0, 300))
amounts = st.one_of(st.none(), st.integers(-1000, 1000))

rate_rows = st.lists(st.tuples(keys, rates, times), max_size=25)
order_rows = st.lists(st.tuples(keys, amounts, times), max_size=30)


def _feeds(spark, raw_orders, raw_rates):
    seq = 0
    orders, rates_ = [], []
    for cur, amt, t in raw_orders:
        seq += 1
        row = (f"o{seq}", cur, amt, t, T0, seq)
        orders.append(row)
        if seq % 7 == 0:
            orders.append(row)  # an exact re-delivery
    for cur, rate, t in raw_rates:
        seq += 1
        rates_.append((cur, rate, t, T0, seq))
    return orders, rates_


def _brute(orders, rates_):
    out = []
    for no, cur, amt, t, _, _ in orders:
        best = None
        for rcur, rate, rt, _, rseq in rates_:
            if cur is None or rcur != cur or rt is None or t is None or rt > t:
                continue
            if best is None or (rt, rseq) > (best[0], best[1]):
                best = (rt, rseq, rate)
        out.append((no, None if best is None else best[1]))
    return sorted(out, key=lambda x: (x[0], -1 if x[1] is None else x[1]))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(order_rows, rate_rows, st.sampled_from([1, 5_000_000, 60_000_000, None]))
def test_asof_join_equals_brute_force(spark, raw_orders, raw_rates, width):
    orders, rates_ = _feeds(spark, raw_orders, raw_rates)
    o = spark.createDataFrame(orders, schemas.ORDER_FEED)
    r = spark.createDataFrame(rates_, schemas.RATE_FEED)
    got = sorted(
        ((x["o_order_no"], x["r_seq"]) for x in pricing.rates_in_force(o, r, width=width).collect()),
        key=lambda x: (x[0], -1 if x[1] is None else x[1]),
    )
    assert got == _brute(orders, rates_)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rate_rows, st.sampled_from([1, 7_000_000, None]))
def test_versions_tile_time_without_overlap(spark, raw_rates, width):
    _, rates_ = _feeds(spark, [], raw_rates)
    r = spark.createDataFrame(rates_, schemas.RATE_FEED)
    rows = versions(r, "r_currency", "r_time", "r_seq", width=width).collect()
    by_key = {}
    for x in rows:
        by_key.setdefault(x["r_currency"], []).append((x["valid_from"], x["valid_to"]))
    for spans in by_key.values():
        spans.sort()
        for (a_from, a_to), (b_from, _) in zip(spans, spans[1:]):
            assert a_to == b_from
        assert spans[-1][1] is None
    expected = {(c, t) for c, _, t, _, _ in rates_ if c is not None and t is not None}
    assert {(x["r_currency"], x["valid_from"].replace(tzinfo=dt.timezone.utc)) for x in rows} == {
        (c, t) for c, t in expected
    }


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rate_rows, st.integers(0, 25))
def test_incremental_version_merge_equals_full_build(spark, raw_rates, cut):
    from tempora.operators.versions import merge_versions

    _, rates_ = _feeds(spark, [], raw_rates)
    r = spark.createDataFrame(rates_, schemas.RATE_FEED)
    first, rest = r.where(f"r_seq <= {cut}"), r.where(f"r_seq > {cut}")
    cols = ["r_currency", "r_rate", "valid_from", "valid_to", "r_seq"]
    built = versions(first, "r_currency", "r_time", "r_seq").select(*cols)
    merged = merge_versions(built, rest, "r_currency", "r_time", "r_seq", ["r_rate"]).select(*cols)
    again = merge_versions(merged, rest, "r_currency", "r_time", "r_seq", ["r_rate"]).select(*cols)
    full = versions(r, "r_currency", "r_time", "r_seq").select(*cols)
    key = lambda x: (x["r_currency"], x["valid_from"])
    assert sorted(merged.collect(), key=key) == sorted(full.collect(), key=key)
    assert sorted(again.collect(), key=key) == sorted(full.collect(), key=key)
