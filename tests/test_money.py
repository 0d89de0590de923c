"""Conversion arithmetic: exact, truncating toward zero, and refusing INT overflow."""

import pytest

from tempora.functions.money import convert_amount, convert_with_fallback


def test_truncates_toward_zero(spark):
    df = spark.createDataFrame([(-99, 114), (10, 102), (14, 7), (None, 5), (5, None), (299, 299)], "a int, r int")
    got = [x[0] for x in df.select(convert_amount("a", "r")).collect()]
    assert got == [-112, 10, 0, None, None, 894]


def test_fallback_replaces_missing_rates(spark):
    df = spark.createDataFrame([(250, None), (None, None)], "a int, r int")
    assert [x[0] for x in df.select(convert_with_fallback("a", "r", 1)).collect()] == [2, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_overflow_raises_in_either_mode(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(2147483647, 200)], "a int, r int")
        with pytest.raises(Exception, match="INT range"):
            df.select(convert_amount("a", "r")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
