"""Pricing rules on the golden case, batch and streaming, across micro-batches and restarts."""

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tempora import stream_jobs
from tempora.plans import pricing
from tempora.streaming.eventtime import late_row_count

from golden import (
    ALL_RATES_ROWS, ARRIVAL_LEFT, FALLBACK_1, INNER, LEFT, REPRICED, frames, write_feeds,
)


def amounts(df, key="order_no", value="rmb_amount"):
    return {r[key]: r[value] for r in df.collect()}


def test_inner_join(spark):
    o, r = frames(spark)
    assert amounts(pricing.price_orders_inner(o, r), "o_order_no", "r_rmb_amount") == INNER


def test_left_join(spark):
    o, r = frames(spark)
    out = pricing.price_orders_left(o, r)
    assert out.count() == 10
    assert amounts(out) == LEFT


def test_fallback(spark):
    o, r = frames(spark)
    assert amounts(pricing.price_orders_fallback(o, r, 1)) == FALLBACK_1


def test_arrival_order_batch(spark):
    o, r = frames(spark)
    assert amounts(pricing.price_orders_by_arrival(o, r), "o_order_no", "r_rmb_amount") == ARRIVAL_LEFT


def test_reprice_latest(spark):
    o, r = frames(spark)
    assert amounts(pricing.reprice_latest(o, r)) == REPRICED


def test_all_rates_row_counts(spark):
    o, r = frames(spark)
    counts = {x["order_no"]: x["count"] for x in pricing.orders_all_rates(o, r).groupBy("order_no").count().collect()}
    assert counts == ALL_RATES_ROWS


@pytest.mark.parametrize("width", [1, 7_000_000, 60_000_000, None])
def test_bucket_width_does_not_change_answers(spark, width):
    o, r = frames(spark)
    j = pricing.rates_in_force(o, r, how="left", width=width)
    got = {x["o_order_no"]: x["r_seq"] for x in j.collect()}
    assert got == {"o1": None, "o2": 2, "o3": 4, "o4": 8, "o5": None, "o6": 10, "o7": 12, "o8": None, "o9": 8, "o10": 17}


def test_future_rate_changes_no_earlier_price(spark):
    o, r = frames(spark)
    before = amounts(pricing.price_orders_left(o, r))
    late = spark.createDataFrame([("Euro", 1, r.first()["r_time"].replace(hour=23), r.first()["r_time"], 99)], r.schema)
    after = amounts(pricing.price_orders_left(o, r.unionByName(late)))
    assert before == after


def test_stream_arrival_left_over_three_batches(spark):
    data = tempfile.mkdtemp(prefix="golden-")
    write_feeds(spark, data)
    out = stream_jobs.stream_price_arrival_left(spark, data, files_per_batch=1)
    assert amounts(out, "o_order_no", "r_rmb_amount") == ARRIVAL_LEFT


def test_stream_arrival_restart_gives_same_rows(spark):
    data = tempfile.mkdtemp(prefix="golden-")
    loc = tempfile.mkdtemp(prefix="golden-run-")
    write_feeds(spark, data, parts=2)
    first = stream_jobs.stream_price_arrival_left(spark, data, files_per_batch=1, location=loc)
    assert first.count() == 6
    write_feeds(spark, data)
    again = stream_jobs.stream_price_arrival_left(spark, data, files_per_batch=1, location=loc)
    assert again.count() == 10
    assert amounts(again, "o_order_no", "r_rmb_amount") == ARRIVAL_LEFT


def test_stream_upsert_restart(spark):
    data = tempfile.mkdtemp(prefix="golden-")
    loc = tempfile.mkdtemp(prefix="golden-run-")
    write_feeds(spark, data, parts=1)
    stream_jobs.convert_and_upsert_stream(spark, data, files_per_batch=1, location=loc)
    write_feeds(spark, data)
    out = stream_jobs.convert_and_upsert_stream(spark, data, files_per_batch=1, location=loc)
    got = amounts(out)
    assert got.pop("zz") == 0
    assert got == ARRIVAL_LEFT


def test_stream_reprice_ends_equal_to_batch(spark):
    data = tempfile.mkdtemp(prefix="golden-")
    write_feeds(spark, data)
    out = stream_jobs.reprice_and_upsert_stream(spark, data, files_per_batch=1)
    got = amounts(out)
    assert got.pop("zz") == 0
    assert got == REPRICED


def test_stream_all_rates_retracts_unmatched(spark):
    data = tempfile.mkdtemp(prefix="golden-")
    write_feeds(spark, data)
    out = stream_jobs.stream_orders_all_rates(spark, data, files_per_batch=1)
    counts = {x["order_no"]: x["count"] for x in out.groupBy("order_no").count().collect()}
    assert counts == ALL_RATES_ROWS
    o1 = [x["rmb_amount"] for x in out.where(F.col("order_no") == "o1").collect()]
    assert None not in o1


def test_stream_all_rates_keeps_equal_pairs_once(spark):
    """Three copies of the feeds, in two deliveries with a restart between them."""
    data, loc = tempfile.mkdtemp(prefix="golden-"), tempfile.mkdtemp(prefix="golden-run-")
    o, r = frames(spark)
    for copies in (2, 1):
        for name, feed in (("order_feed", o), ("rate_feed", r)):
            feed.join(spark.range(copies)).drop("id").coalesce(1).write.mode("append").parquet(f"{data}/{name}.parquet")
        out = stream_jobs.stream_orders_all_rates(spark, data, location=loc)
    wanted = pricing.orders_all_rates(o.join(spark.range(3)).drop("id"), r.join(spark.range(3)).drop("id"))
    assert Counter(out.collect()) == Counter(wanted.collect())
    matched = wanted.where("order_no not in ('o5', 'o8')").count()
    assert spark.read.parquet(f"{loc}/pairs").count() < matched


def test_event_time_join_equals_left_join_after_watermark(spark):
    data = tempfile.mkdtemp(prefix="golden-")
    write_feeds(spark, data)
    out = stream_jobs.event_time_convert_stream(spark, data, delay="1 hour", files_per_batch=1)
    assert amounts(out) == LEFT


def test_latest_rates_and_dedupe_streams(spark):
    data = tempfile.mkdtemp(prefix="golden-")
    write_feeds(spark, data)
    latest = {x["r_currency"]: x["r_seq"] for x in stream_jobs.stream_latest_rates(spark, data, files_per_batch=1).collect()}
    assert latest == {"Euro": 17, "Yen": 12, "US Dollar": 10}
    dedup = stream_jobs.stream_dedupe_orders(spark, data, files_per_batch=1)
    assert dedup.count() == 10


def test_stream_validation_counts_redeliveries_across_batches(spark):
    import os

    from tempora.sources import schemas

    data = tempfile.mkdtemp(prefix="golden-")
    write_feeds(spark, data)
    # A re-delivery of o2 (same o_seq) arrives in a later file.
    o, _ = frames(spark)
    again = o.where("o_seq = 3").toPandas()
    folder = os.path.join(data, "order_feed.parquet")
    spark.createDataFrame(again, schemas.ORDER_FEED).coalesce(1).write.parquet(os.path.join(data, "extra"))
    src = [f for f in os.listdir(os.path.join(data, "extra")) if f.endswith(".parquet")][0]
    os.replace(os.path.join(data, "extra", src), os.path.join(folder, "part-999.parquet"))
    spark.createDataFrame([("Euro", "Euro", 2, False), ("Yen", "Yen", 0, False), ("US Dollar", "USD", 2, False),
                           ("RMB", "Renminbi", 2, True)], schemas.CURRENCIES).write.parquet(os.path.join(data, "currencies.parquet"))
    out = {r["o_order_no"]: (r["reason"], r["repeats"]) for r in stream_jobs.stream_validate_orders(spark, data, files_per_batch=1).collect()}
    assert len(out) == 10
    assert out["o2"] == (None, 2)
    assert out["o8"] == ("null_currency", 1)


def test_event_time_join_in_another_session_zone(spark):
    data = tempfile.mkdtemp(prefix="golden-")
    write_feeds(spark, data)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        out = stream_jobs.event_time_convert_stream(spark, data, delay="1 hour", files_per_batch=1)
        got = amounts(out)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == LEFT


def test_lookup_dimension_is_reread_for_each_batch(spark):
    import os

    from tempora.sources import schemas

    from golden import at

    data = tempfile.mkdtemp(prefix="refresh-")
    loc = tempfile.mkdtemp(prefix="refresh-run-")

    def put(name, rows, schema, part):
        folder = os.path.join(data, f"{name}.parquet")
        tmp = os.path.join(data, f"tmp-{name}-{part}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
        src = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.makedirs(folder, exist_ok=True)
        os.replace(os.path.join(tmp, src), os.path.join(folder, f"part-{part}.parquet"))

    put("rate_feed", [("Euro", 102, at("10:00:00"), at("10:00:00"), 1)], schemas.RATE_FEED, 0)
    put("order_feed", [("p1", "Euro", 100, at("10:00:05"), at("10:00:05"), 2)], schemas.ORDER_FEED, 0)
    stream_jobs.lookup_join_refreshing(spark, data, files_per_batch=1, location=loc)
    put("rate_feed", [("Euro", 116, at("10:00:10"), at("10:00:10"), 3)], schemas.RATE_FEED, 1)
    put("order_feed", [("p2", "Euro", 100, at("10:00:15"), at("10:00:15"), 4)], schemas.ORDER_FEED, 1)
    out = stream_jobs.lookup_join_refreshing(spark, data, files_per_batch=1, location=loc)
    assert amounts(out) == {"p1": 102, "p2": 116}


def test_event_time_join_drops_and_counts_a_late_order(spark):
    import os

    from tempora.sources import schemas

    from golden import at

    data = tempfile.mkdtemp(prefix="late-")
    loc = tempfile.mkdtemp(prefix="late-run-")

    def put(name, rows, schema, part):
        folder = os.path.join(data, f"{name}.parquet")
        tmp = os.path.join(data, f"tmp-{name}-{part}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
        src = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.makedirs(folder, exist_ok=True)
        os.replace(os.path.join(tmp, src), os.path.join(folder, f"part-{part}.parquet"))

    seq = 0
    for part, hour in enumerate(["10:00:00", "11:00:00", "12:00:00", "13:00:00"]):
        seq += 2
        put("rate_feed", [("Euro", 100 + part, at(hour), at(hour), seq - 1)], schemas.RATE_FEED, part)
        order_time = at("09:00:00") if part == 3 else at(hour)
        put("order_feed", [(f"q{part}", "Euro", 100, order_time, at(hour), seq)], schemas.ORDER_FEED, part)
    out = stream_jobs.event_time_convert_stream(spark, data, delay="10 minutes", files_per_batch=1, location=loc)
    got = amounts(out)
    assert "q3" not in got
    assert got == {"q0": 100, "q1": 101, "q2": 102}
    assert late_row_count(spark, os.path.join(loc, "dropped")) == 1
    # A restart with nothing new keeps the count.
    stream_jobs.event_time_convert_stream(spark, data, delay="10 minutes", files_per_batch=1, location=loc)
    assert late_row_count(spark, os.path.join(loc, "dropped")) == 1


def test_event_time_join_keeps_waiting_orders_as_rows(spark, tmp_path):
    """Orders of one currency wait over more micro-batches than are merged at once; a late rate counts once."""
    import datetime as dt

    from tempora.sources import schemas

    start = dt.datetime(2025, 1, 1)
    for i in range(11):
        at = start + dt.timedelta(hours=i)
        rate_time = start - dt.timedelta(days=1) if i == 10 else at
        rates = [("Euro", 100 + i, rate_time, at, 3 * i)]
        orders = [(f"w{i}", "Euro", 100, at, at, 3 * i + 1), (f"v{i}", "Euro", 100, at + dt.timedelta(minutes=90), at, 3 * i + 2)]
        for name, rows, schema in (("rate_feed", rates, schemas.RATE_FEED), ("order_feed", orders, schemas.ORDER_FEED)):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
    out = stream_jobs.event_time_convert_stream(spark, str(tmp_path), delay="4 hours", files_per_batch=1, location=f"{tmp_path}/run")
    rows = out.collect()
    assert len(rows) == 22
    assert {row["order_no"]: row["rmb_amount"] for row in rows} == {
        **{f"w{i}": 100 + min(i, 9) for i in range(11)}, **{f"v{i}": 100 + min(i + 1, 9) for i in range(11)}
    }
    assert late_row_count(spark, f"{tmp_path}/run/dropped") == 1
    merged = spark.read.parquet(f"{tmp_path}/run/waiting/batch=7").where("feed = 'order'").select("o.o_order_no").collect()
    assert sorted(row[0] for row in merged) == ["v2", "v3", "v4", "v5", "v6", "v7", "w4", "w5", "w6", "w7"]
