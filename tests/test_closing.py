"""Loads, closing reports and running streams on small inputs with rows worked out by hand (all made up)."""

import datetime as dt
import os
import tempfile

import pytest

from tempora import stream_jobs
from tempora.plans import closing
from tempora.sources import schemas

from golden import ORDERS, at, write_feeds


def day(number: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, number, hour, tzinfo=dt.timezone.utc)


def rates(spark, *rows):
    return spark.createDataFrame([(currency, rate, time, time, seq) for currency, rate, time, seq in rows], schemas.RATE_FEED)


def orders(spark, *rows):
    return spark.createDataFrame([(no, currency, amount, time, time, seq) for no, currency, amount, time, seq in rows], schemas.ORDER_FEED)


def put(spark, data, name, rows, part):
    """Add one file to a feed."""
    made, folder = tempfile.mkdtemp(prefix="part-"), os.path.join(data, f"{name}.parquet")
    spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.parquet(f"{made}/rows")
    os.makedirs(folder, exist_ok=True)
    found = next(f for f in os.listdir(f"{made}/rows") if f.endswith(".parquet"))
    os.replace(f"{made}/rows/{found}", f"{folder}/part-{part}.parquet")


def test_rate_sheet_weighs_rates_by_time(spark):
    feed = rates(spark, ("EUR", 100, day(2, 12), 1), ("EUR", 200, day(3, 6), 2), ("EUR", None, day(3, 12), 3), ("JPY", None, day(3), 4))
    assert sorted(map(tuple, closing.daily_rate_sheet(feed, "2026-03-02", 3).collect())) == [
        ("EUR", dt.date(2026, 3, 2), None, 100, 100, 100, 100.0),
        ("EUR", dt.date(2026, 3, 3), 100, None, 100, 200, 150.0),
        ("EUR", dt.date(2026, 3, 4), None, None, None, None, None),
        ("JPY", dt.date(2026, 3, 3), None, None, None, None, None),
        ("JPY", dt.date(2026, 3, 4), None, None, None, None, None),
    ]


def test_revaluation_carries_earlier_orders(spark):
    feed = rates(spark, ("EUR", 100, day(1), 1), ("EUR", 150, day(3), 2), ("EUR", 199, day(3, 1), 3))
    placed = orders(spark, ("a", "EUR", 10, day(1, 5), 4), ("b", "EUR", -3, day(3, 2), 5), ("c", "JPY", 5, day(2), 6))
    # The close of 2 March is midnight, when the rate of 3 March is in force already.
    assert sorted(map(tuple, closing.day_end_revaluation(placed, feed, "2026-03-02", 2).collect())) == [
        ("EUR", dt.date(2026, 3, 2), 10, 10, 150, 15, 5),
        ("EUR", dt.date(2026, 3, 3), 7, 5, 199, 13, 8),
    ]


def test_redelivery_in_a_later_batch_keeps_the_first_price(spark):
    data = tempfile.mkdtemp(prefix="again-")
    first = ("a", "EUR", 10, day(3, 1), day(3, 1), 2)
    put(spark, data, "rate_feed", [("EUR", 200, day(2), day(2), 1)], 0)
    put(spark, data, "rate_feed", [("EUR", 900, day(2), day(2), 3)], 1)
    put(spark, data, "order_feed", [first], 0)
    put(spark, data, "order_feed", [("b", "EUR", 10, day(3, 5), day(3, 5), 4)], 1)
    put(spark, data, "order_feed", [first, ("late", "EUR", 10, day(3, 2), day(3, 2), 5), ("c", "EUR", 1, day(3, 4), day(3, 4), 6)], 2)
    put(spark, data, "order_result_store", [("old", "JPY", 1, 2, day(1))], 0)
    table = stream_jobs.convert_and_upsert_stream(spark, data, files_per_batch=1).collect()
    assert {r.order_no: r.rmb_amount for r in table} == {"a": 20, "b": 90, "late": 90, "c": 9, "old": 2}
    totals = stream_jobs.hourly_rmb_totals_stream(spark, data, files_per_batch=1).selectExpr("hour(hour)", "n_orders", "rmb_total")
    assert sorted(map(tuple, totals.collect())) == [(1, 1, 20), (4, 1, 9), (5, 1, 90)]


@pytest.mark.parametrize("job, options", [("stream_price_arrival_left", {"idle_seconds": 0}), ("stream_stamp_processing_time", {})])
def test_running_job_picks_up_new_files_until_stopped(spark, job, options):
    data, run = tempfile.mkdtemp(prefix="live-"), tempfile.mkdtemp(prefix="live-run-")
    write_feeds(spark, data, parts=1)
    first = getattr(stream_jobs, job)(spark, data, trigger={"processingTime": "1 second"}, location=run, **options)
    assert first.count() == 4
    query = next(q for q in spark.streams.active if q.name == os.path.basename(run))
    try:
        write_feeds(spark, data)
        query.processAllAvailable()
    finally:
        query.stop()
    found = spark.read.parquet(f"{run}/out").collect()
    # Which rates an order meets depends on when the files were seen.
    assert sorted(r.o_order_no for r in found) == sorted(order[0] for order in ORDERS)
