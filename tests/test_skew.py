"""Hot keys and small dimensions: how joins are planned, on made-up rows."""

from collections import Counter

import pytest

from tempora.operators.partitioning import hot_key_salts, salted_equi_join
from tempora.plans import pricing, results
from tempora.sources import schemas


def test_only_hot_keys_are_salted(spark):
    left = spark.range(4_000).selectExpr("id", "case when id < 2000 then 'hot' when id < 2010 then null else concat('k', id % 500) end k")
    salts = hot_key_salts(left, "k", 40)
    assert set(salts) == {"hot"} and 20 <= salts["hot"] <= 21
    right = spark.createDataFrame([("hot", 1), ("hot", 2), ("k3", 3), ("k3", 3), (None, 4)], "r string, v int")
    for how in ("inner", "left"):
        found = salted_equi_join(left, right, "k", "r", how, groups=40).select("id", "k", "v")
        wanted = left.join(right, left["k"] == right["r"], how).select("id", "k", "v")
        assert Counter(found.collect()) == Counter(wanted.collect())


@pytest.mark.parametrize("plan", [pricing.reprice_latest, lambda o, r: pricing.price_orders_at_instant(o, r, "2026-03-09 00:00:00"), results.repriced_last_messages])
def test_orders_are_not_shuffled_by_currency(spark, tmp_path, plan):
    """Also with a rate feed beyond the size up to which Spark broadcasts."""
    rates = spark.range(60_000).selectExpr("concat('C', id % 40) r_currency", "int(id) r_rate", "timestamp_seconds(id) r_time", "timestamp_seconds(id) r_arrived_at", "id r_seq")
    rates.write.parquet(f"{tmp_path}/rates")
    orders = spark.range(100).selectExpr("string(id) o_order_no", "concat('C', id % 40) o_currency", "1 o_amount", "timestamp_seconds(id) o_time", "timestamp_seconds(id) o_arrived_at", "id o_seq")
    orders.write.parquet(f"{tmp_path}/orders")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        found = plan(spark.read.schema(schemas.ORDER_FEED).parquet(f"{tmp_path}/orders"), spark.read.schema(schemas.RATE_FEED).parquet(f"{tmp_path}/rates"))
        text = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" in text and "hashpartitioning(o_currency" not in text
    assert found.count() == 100


def test_equal_rates_are_paired_once(spark, tmp_path):
    """60,000 rate messages with 200 distinct rates: few enough to leave the orders where they are."""
    rates = spark.range(60_000).selectExpr("if(id % 50 = 49, null, concat('C', id % 40)) r_currency", "int(nullif(id % 200, 7)) r_rate", "timestamp_seconds(id) r_time", "timestamp_seconds(id) r_arrived_at", "id r_seq")
    rates.write.parquet(f"{tmp_path}/rates")
    rates = spark.read.schema(schemas.RATE_FEED).parquet(f"{tmp_path}/rates")
    orders = spark.range(90).selectExpr("string(id div 2) o_order_no", "if(id = 5, null, concat('C', id div 2)) o_currency", "int(id div 2) o_amount", "timestamp_seconds(id div 2) o_time", "timestamp_seconds(id) o_arrived_at", "id o_seq")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        found = pricing.orders_all_rates(orders, rates)
        text = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" in text and "hashpartitioning(o_currency" not in text
    wanted = orders.join(rates, orders["o_currency"] == rates["r_currency"], "left").selectExpr(
        "o_order_no order_no", "o_currency currency", "o_amount amount", "int(bigint(o_amount) * r_rate div 100) rmb_amount", "o_time")
    columns = wanted.columns
    assert Counter(found.groupBy(columns).count().collect()) == Counter(wanted.groupBy(columns).count().collect())
