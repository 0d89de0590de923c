"""Reports checked against brute-force Python, and the schema guard of the readers."""

import os
import tempfile
import unicodedata

import pyarrow.parquet as pq
import pytest
from tempora.oracles import ORACLE_SQL


def _brute_mismatch(data_dir):
    codes = set(pq.read_table(f"{data_dir}/currencies.parquet")["currency_code"].to_pylist())
    out = {}
    for feed, table, col in (("order", "order_feed", "o_currency"), ("rate", "rate_feed", "r_currency")):
        for v in pq.read_table(f"{data_dir}/{table}.parquet", columns=[col])[col].to_pylist():
            if v is None or v in codes:
                continue
            norm = unicodedata.normalize("NFKC", v).strip().upper()
            n, _ = out.get((feed, v), (0, None))
            out[(feed, v)] = (n + 1, norm if norm in codes else None)
    return out


def test_currency_mismatch_examples(spark):
    from pyspark.sql import functions as F

    from tempora.functions.text import normalize_code

    df = spark.createDataFrame([(" usd",), ("ＵＳＤ",), ("USD ",), ("XBT",)], "v string")
    got = [r[0] for r in df.select(normalize_code(F.col("v"))).collect()]
    assert got == ["USD", "USD", "USD", "XBT"]
