"""Fixed schemas of the feeds, the dimension and the result tables.

Nothing is inferred from data: every reader checks its input against one of
these and every sink writes one of them.
"""

from __future__ import annotations

from pyspark.sql import types as T

ORDER_FEED = T.StructType(
    [
        T.StructField("o_order_no", T.StringType()),
        T.StructField("o_currency", T.StringType()),
        T.StructField("o_amount", T.IntegerType()),
        T.StructField("o_time", T.TimestampType()),
        T.StructField("o_arrived_at", T.TimestampType()),
        T.StructField("o_seq", T.LongType()),
    ]
)

RATE_FEED = T.StructType(
    [
        T.StructField("r_currency", T.StringType()),
        T.StructField("r_rate", T.IntegerType()),
        T.StructField("r_time", T.TimestampType()),
        T.StructField("r_arrived_at", T.TimestampType()),
        T.StructField("r_seq", T.LongType()),
    ]
)

CURRENCIES = T.StructType(
    [
        T.StructField("currency_code", T.StringType()),
        T.StructField("currency_label", T.StringType()),
        T.StructField("minor_units", T.IntegerType()),
        T.StructField("is_base", T.BooleanType()),
    ]
)

# The keyed result table: one row per order_no.
ORDER_RESULT = T.StructType(
    [
        T.StructField("order_no", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("amount", T.IntegerType()),
        T.StructField("rmb_amount", T.IntegerType()),
        T.StructField("o_time", T.TimestampType()),
    ]
)

CARE_LINKS = T.StructType(
    [
        T.StructField("doctor_uin", T.IntegerType()),
        T.StructField("patient_uin", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)

# Schemas of the input tables, by table name.
TABLES = {
    "order_feed": ORDER_FEED,
    "rate_feed": RATE_FEED,
    "currencies": CURRENCIES,
    "order_result_store": ORDER_RESULT,
    "care_links": CARE_LINKS,
}

# Append target: amounts stored as FLOAT, strings limited in length.
ORDER_RESULT_APPEND = T.StructType(
    [
        T.StructField("order_no", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("amount", T.FloatType()),
        T.StructField("rmb_amount", T.FloatType()),
        T.StructField("time", T.TimestampType()),
    ]
)

# Column lengths of the targets, in Unicode code points.
ORDER_NO_MAX = 64
CURRENCY_MAX = 32
CARE_LINK_NAME_MAX = 10

# Stored version table of rates, keyed by (r_currency, valid_from).
RATE_VERSIONS = T.StructType(
    [
        T.StructField("r_currency", T.StringType()),
        T.StructField("r_rate", T.IntegerType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("r_seq", T.LongType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)
