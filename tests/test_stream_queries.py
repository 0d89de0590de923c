"""Streaming jobs: final tables against their DuckDB statements, one micro-batch per feed file."""

import pytest

from tempora import stream_jobs
from tempora.oracles import ORACLE_SQL

from conftest import assert_same, duck

STREAMS = sorted(name for name in ORACLE_SQL if hasattr(stream_jobs, name))


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_oracle(spark, sf001, name):
    assert_same(getattr(stream_jobs, name)(spark, sf001), duck(sf001, ORACLE_SQL[name]))


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_oracle_on_odd_rows(spark, odd, name):
    assert_same(getattr(stream_jobs, name)(spark, odd), duck(odd, ORACLE_SQL[name]))


def test_processing_time_stamp(spark, sf001):
    import datetime as dt

    start = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    out = stream_jobs.stream_stamp_processing_time(spark, sf001).toPandas()
    end = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    assert len(out) == spark.read.parquet(f"{sf001}/order_feed.parquet").count()
    assert out["proc_time"].notna().all()
    assert out["proc_time"].min() >= start - dt.timedelta(seconds=1)
    assert out["proc_time"].max() <= end + dt.timedelta(seconds=1)
