"""Failed reads, odd times and other session zones must not change results."""

import datetime as dt
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora import stream_jobs
from tempora.operators.asof import asof_join
from tempora.operators.buckets import Buckets, choose_buckets
from tempora.session import new_location
from tempora.sinks import keyed_table
from tempora.sinks.keyed_table import KeyedTable


def test_failed_log_read_is_raised_and_loses_nothing(spark):
    table = KeyedTable(spark, new_location(spark, "keyed"), T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())]), "k")
    table.merge(spark.createDataFrame([(i, "old") for i in range(5)], "k long, v string"))
    change = spark.createDataFrame([(9, "new")], "k long, v string")
    with mock.patch.object(keyed_table, "read_if_present", side_effect=OSError("storage is away")), pytest.raises(OSError):
        table.merge(change)
    table.merge(change)
    assert sorted(table.read().collect()) == [*((i, "old") for i in range(5)), (9, "new")]


def test_order_without_time_gets_no_old_version(spark):
    facts = spark.createDataFrame([(1, "a", None), (2, "a", 5), (3, "a", -2)], "id long, k string, t long")
    history = spark.createDataFrame([("a", t, t, t) for t in range(-5000, 0)], "k string, t long, seq long, rate long")
    for width in (1, 7, None):
        found = asof_join(facts, history, fact_keys="k", hist_keys="k", fact_time="t", hist_time="t", hist_seq="seq", payload=["rate"], width=width)
        assert {row.id: row.rate for row in found.collect()} == {1: None, 2: -1, 3: -2}


def test_one_far_off_time_leaves_buckets_small(spark):
    week = spark.range(50_000).select((F.lit(10**15) + F.col("id") * 12_000_000).alias("t"))
    rows = week.unionByName(spark.createDataFrame([(0,)], "t long"))
    buckets = choose_buckets((rows, F.col("t")), target=2_000)
    assert rows.groupBy(buckets.of(F.col("t"))).count().agg(F.max("count")).first()[0] <= 4_000


def test_a_burst_gets_its_share_of_buckets(spark):
    """A tenth of all rows within one second leaves buckets even, and the join's answers as they are."""
    spread, burst = spark.range(90_000).selectExpr("id * 6000000 t", "id"), spark.range(10_000).selectExpr("300000000000 + id * 100 t", "id + 90000 id")
    facts = spread.unionByName(burst).selectExpr("id", "if(id % 3 = 0, 'hot', cast(id % 7 as string)) k", "t")
    history = facts.selectExpr("k", "t - 5 t", "id seq", "id rate", "id").where("id % 2 = 0")
    buckets = choose_buckets((facts, F.col("t")), target=2_000)
    sizes = [row["count"] for row in facts.groupBy(buckets.of(F.col("t"))).count().collect()]
    assert len(sizes) <= 2 * 100_000 // 2_000 and max(sizes) <= 4_000
    wanted = dict(fact_keys="k", hist_keys="k", fact_time="t", hist_time="t", hist_seq="seq", payload=["rate"])
    joined = [asof_join(facts, history, width=width, **wanted).selectExpr("sum(hash(id, rate))", "count(rate)").first() for width in (buckets, None)]
    assert joined[0] == joined[1]


def test_values_on_an_edge_open_a_bucket(spark):
    edges = (-5, 0, 7, 100)
    found = spark.range(-8, 110).select("id", Buckets(edges).of(F.col("id")).alias("b")).collect()
    assert all(row.b == sum(edge <= row.id for edge in edges) for row in found)


@pytest.mark.parametrize("job", ["stream_price_arrival_left", "price_orders_stream_event_time_left"])
def test_times_stay_in_a_zone_with_daylight_saving(spark, tmp_path, job):
    """Orders of the hour that clocks in New York run through twice, and of the one they skip."""
    hours = [dt.datetime(2025, 11, 2, 5, 30), dt.datetime(2025, 11, 2, 6, 30), dt.datetime(2026, 3, 8, 7, 30)]
    stamps = [int(hour.replace(tzinfo=dt.timezone.utc).timestamp() * 10**6) for hour in hours]
    orders = spark.createDataFrame([(f"o{i}", "USD", 100, at, at, 10 + i) for i, at in enumerate(stamps)], "n string, c string, a int, t long, v long, s long")
    rates = spark.createDataFrame([("USD", 700, stamps[0] - 1, stamps[0], 1)], "c string, r int, t long, v long, s long")
    at = [F.timestamp_micros("t"), F.timestamp_micros("v")]
    orders.select("n", "c", "a", *at, "s").toDF("o_order_no", "o_currency", "o_amount", "o_time", "o_arrived_at", "o_seq").write.parquet(f"{tmp_path}/order_feed.parquet")
    rates.select("c", "r", *at, "s").toDF("r_currency", "r_rate", "r_time", "r_arrived_at", "r_seq").write.parquet(f"{tmp_path}/rate_feed.parquet")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = getattr(stream_jobs, job)(spark, str(tmp_path)).select(F.unix_micros("o_time")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(row[0] for row in found) == stamps
