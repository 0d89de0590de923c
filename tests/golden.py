"""The golden case: ten orders and eight rates covering the pricing rules.

Times are on 2024-01-01 UTC; sequence numbers are one arrival order shared by
both feeds. Currency names are made up for the test.
"""

import datetime as dt
import os

from pyspark.sql import SparkSession

from tempora.sources import schemas

UTC = dt.timezone.utc


def at(hms: str) -> dt.datetime:
    h, m, s = (int(x) for x in hms.split(":"))
    return dt.datetime(2024, 1, 1, h, m, s, tzinfo=UTC)


RATES = [
    ("Euro", 102, at("10:00:00"), 2),
    ("Yen", 7, at("10:00:05"), 4),
    ("Euro", 114, at("10:00:10"), 7),
    ("Euro", 116, at("10:00:10"), 8),
    ("US Dollar", 0, at("10:00:20"), 10),
    ("Yen", None, at("10:00:30"), 12),
    (None, 50, at("10:00:32"), 14),
    ("Euro", 299, at("10:00:40"), 17),
]

ORDERS = [
    ("o1", "Euro", 10, at("09:59:59"), 1),
    ("o2", "Euro", 10, at("10:00:01"), 3),
    ("o3", "Yen", 14, at("10:00:06"), 5),
    ("o4", "Euro", 50, at("10:00:10"), 6),
    ("o5", "RMB", 250, at("10:00:15"), 9),
    ("o6", "US Dollar", 200, at("10:00:21"), 11),
    ("o7", "Yen", 100, at("10:00:31"), 13),
    ("o8", None, 30, at("10:00:33"), 15),
    ("o9", "Euro", -99, at("10:00:35"), 16),
    ("o10", "Euro", 299, at("10:00:41"), 18),
]

# Converted amount per order; a missing key means the order has no row.
INNER = {"o2": 10, "o3": 0, "o4": 58, "o6": 0, "o7": None, "o9": -114, "o10": 894}
LEFT = {"o1": None, "o2": 10, "o3": 0, "o4": 58, "o5": None, "o6": 0, "o7": None, "o8": None, "o9": -114, "o10": 894}
FALLBACK_1 = {"o1": 0, "o2": 10, "o3": 0, "o4": 58, "o5": 2, "o6": 0, "o7": 1, "o8": 0, "o9": -114, "o10": 894}
ARRIVAL_LEFT = {"o1": None, "o2": 10, "o3": 0, "o4": 51, "o5": None, "o6": 0, "o7": None, "o8": None, "o9": -114, "o10": 894}
REPRICED = {"o1": 29, "o2": 29, "o3": None, "o4": 149, "o5": None, "o6": 0, "o7": None, "o8": None, "o9": -296, "o10": 894}
ALL_RATES_ROWS = {"o1": 4, "o2": 4, "o3": 2, "o4": 4, "o5": 1, "o6": 1, "o7": 2, "o8": 1, "o9": 4, "o10": 4}


def order_rows():
    return [(no, cur, amt, t, t, seq) for no, cur, amt, t, seq in ORDERS]


def rate_rows():
    return [(cur, rate, t, t, seq) for cur, rate, t, seq in RATES]


def frames(spark: SparkSession):
    return (
        spark.createDataFrame(order_rows(), schemas.ORDER_FEED),
        spark.createDataFrame(rate_rows(), schemas.RATE_FEED),
    )


def write_feeds(spark: SparkSession, data_dir: str, splits=((1, 6), (7, 12), (13, 18)), parts=None) -> None:
    """Write both feeds under `data_dir`, one file per sequence range, in arrival order.

    `parts` limits the files written to the first ones, to stage arrivals.
    """
    orders, rates = frames(spark)
    chosen = splits if parts is None else splits[:parts]
    for i, (lo, hi) in enumerate(chosen):
        for name, df, seq in (("order_feed", orders, "o_seq"), ("rate_feed", rates, "r_seq")):
            part = df.where(f"{seq} BETWEEN {lo} AND {hi}").toPandas()
            folder = os.path.join(data_dir, f"{name}.parquet")
            os.makedirs(folder, exist_ok=True)
            path = os.path.join(folder, f"part-{i:03d}.parquet")
            if not os.path.exists(path):
                spark.createDataFrame(part, df.schema).coalesce(1).write.mode("overwrite").parquet(path + ".tmp")
                src = [f for f in os.listdir(path + ".tmp") if f.endswith(".parquet")][0]
                os.replace(os.path.join(path + ".tmp", src), path)
    store = spark.createDataFrame([("o2", "Euro", 1, 1, at("09:00:00")), ("zz", "Yen", 5, 0, at("08:00:00"))],
                                  schemas.ORDER_RESULT)
    store.coalesce(1).write.mode("overwrite").parquet(os.path.join(data_dir, "order_result_store.parquet"))
