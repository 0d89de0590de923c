"""Event-time operators: watermarks, late-row dropping, and the event-time join.

The event-time join prices each order at the rate version in force at its
own o_time, although orders and rates arrive out of event-time order. Its
watermark is the greatest event time seen in the slower feed less a delay, so
a fast feed cannot make the other's rows late. Rows behind the watermark are
dropped and counted. An order is priced once, by the micro-batch in which the
watermark passes its time. A feed that has been silent for a set time no longer
holds the watermark back.

Until then orders and rates wait as rows in Parquet, and the due ones meet in
the as-of join, which spreads a hot currency over many tasks. Of the rates that
the watermark has passed, only the newest of each currency is carried on.
"""

from __future__ import annotations

import threading
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQueryListener

from tempora.operators.versions import latest
from tempora.plans.pricing import rates_in_force
from tempora.sources.schemas import ORDER_FEED, RATE_FEED
from tempora.sources.tables import read_if_present
from tempora.streaming.retained import Retained


def drop_late(stream: DataFrame, time_col: str, delay: str, keys: list[str]) -> DataFrame:
    """Declare `time_col` as event time and drop rows behind the watermark.

    The watermark is the greatest event time seen minus `delay` (an
    ascending watermark with `delay` "1 millisecond"). The stateful
    de-duplication by `keys` is the operator that drops late rows, counted as
    `numRowsDroppedByWatermark`; re-deliveries within the watermark collapse.
    """
    return stream.withWatermark(time_col, delay).dropDuplicatesWithinWatermark(keys)


class LateRows(StreamingQueryListener):
    """Stores how many rows each micro-batch of a named query dropped behind the watermark.

    Every count is its own folder under `path`, so counts of earlier runs stay
    and a replayed batch replaces its own.
    """

    def __init__(self, spark: SparkSession, query_name: str, path: str):
        self.spark, self.query_name, self.path = spark, query_name, path
        self.run_id = None
        self.finished = threading.Event()

    def onQueryStarted(self, event) -> None:
        if event.name == self.query_name:
            self.run_id = event.runId

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        dropped = sum(op.numRowsDroppedByWatermark for op in progress.stateOperators)
        if progress.name == self.query_name and dropped:
            row = self.spark.createDataFrame([(dropped,)], "dropped BIGINT")
            row.write.mode("overwrite").parquet(f"{self.path}/batch={progress.batchId}")

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run_id:
            self.spark.streams.removeListener(self)
            self.finished.set()


def late_row_count(spark: SparkSession, path: str) -> int:
    """Rows dropped as late over all runs of a query, from the counts `LateRows` stored."""
    counts = read_if_present(spark, path, "dropped BIGINT, batch BIGINT")
    return 0 if counts is None else counts.agg(F.coalesce(F.sum("dropped"), F.lit(0))).first()[0]


OUTPUT = T.StructType(
    [
        T.StructField("o_order_no", T.StringType()),
        T.StructField("o_currency", T.StringType()),
        T.StructField("o_amount", T.IntegerType()),
        T.StructField("o_time", T.TimestampType()),
        T.StructField("o_seq", T.LongType()),
        T.StructField("r_seq", T.LongType()),
        T.StructField("r_time", T.TimestampType()),
        T.StructField("r_rate", T.IntegerType()),
    ]
)

#: Rows of both feeds that the watermark has not passed, with their event time in microseconds.
WAITING = T.StructType(
    [T.StructField("feed", T.StringType()), T.StructField("o", ORDER_FEED), T.StructField("r", RATE_FEED), T.StructField("time", T.LongType())]
)
#: Greatest event time of each feed, the watermark, and when each feed last brought rows.
PROGRESS = "order_time BIGINT, rate_time BIGINT, watermark BIGINT, orders_at DOUBLE, rates_at DOUBLE"


def delay_micros(spark: SparkSession, delay: str) -> int:
    """Microseconds of an interval such as "30 days"; months have 31 days, as in Spark's watermarks."""
    days = "31 * (12 * extract(YEAR FROM i) + extract(MONTH FROM i)) + extract(DAY FROM i)"
    seconds = f"86400L * ({days}) + 3600 * extract(HOUR FROM i) + 60 * extract(MINUTE FROM i) + extract(SECOND FROM i)"
    return spark.sql(f"SELECT CAST(1000000 * ({seconds}) AS BIGINT) FROM (SELECT CAST(:delay AS INTERVAL) AS i)", {"delay": delay}).first()[0]


def price_due(
    spark: SparkSession, feeds: DataFrame, delay: int, folder: str, batch_id: int, idle_seconds: float | None = None
) -> DataFrame:
    """The orders that fall due with a micro-batch, with r_seq, r_time and r_rate of the rate in force at their time.

    `feeds` has the new rows of both feeds (feed, o, r), and `delay` is in
    microseconds. Orders without a time are due at once and match nothing. With
    `idle_seconds`, a feed that brought nothing for so long leaves the watermark to the other
    one, and what it brings later behind that is late. All that
    later micro-batches need is kept in `folder` by batch, so a replayed batch sees
    what its first attempt saw.
    """
    now = time.time()
    before = read_if_present(spark, f"{folder}/progress/batch={batch_id - 1}", PROGRESS)
    order_time, rate_time, passed, orders_at, rates_at = (None, None, None, now, now) if before is None else before.first()
    usable = (F.col("feed") == "order") | (F.col("r.r_currency").isNotNull() & F.col("r.r_time").isNotNull())
    timed = feeds.where(usable).withColumn("time", F.unix_micros(F.coalesce("o.o_time", "r.r_time")))
    late = F.coalesce(F.col("time") <= F.lit(passed).cast("bigint"), F.lit(False))
    new_order_time, new_rate_time, dropped = timed.agg(
        F.max(F.when(F.col("feed") == "order", F.col("time"))), F.max(F.when(F.col("feed") == "rate", F.col("time"))), F.count_if(late)
    ).first()
    if dropped:
        spark.createDataFrame([(dropped,)], "dropped BIGINT").write.mode("overwrite").parquet(f"{folder}/dropped/batch={batch_id}")
    orders_at, rates_at = (at if new is None else now for at, new in ((orders_at, new_order_time), (rates_at, new_rate_time)))
    order_time, rate_time = _greatest(order_time, new_order_time), _greatest(rate_time, new_rate_time)
    feeds_at = [(order_time, orders_at), (rate_time, rates_at)]
    holding = [newest for newest, at in feeds_at if idle_seconds is None or now - at < idle_seconds]
    watermark = passed if not holding or None in holding else _greatest(passed, min(holding) - delay)

    on_time = timed.where(~late)
    due = F.coalesce(F.col("time") <= F.lit(watermark).cast("bigint"), F.col("time").isNull())
    waiting = Retained(spark, f"{folder}/waiting", WAITING)
    rows = on_time.unionByName(waiting.rows(batch_id - 1, _behind(passed))).where(due)
    rates = _carried(spark, folder, batch_id - 1).unionByName(rows.where(F.col("feed") == "rate").select("r.*"))
    latest(rates, "r_currency", "r_time", "r_seq").select(*RATE_FEED.fieldNames()).write.mode("overwrite").parquet(f"{folder}/carried/batch={batch_id}")
    waiting.keep(on_time.where(~due), batch_id, _behind(watermark))
    progress = spark.createDataFrame([(order_time, rate_time, watermark, orders_at, rates_at)], PROGRESS)
    progress.write.mode("overwrite").parquet(f"{folder}/progress/batch={batch_id}")
    return rates_in_force(rows.where(F.col("feed") == "order").select("o.*"), rates)


def price_waiting(spark: SparkSession, folder: str) -> DataFrame:
    """The orders still waiting after the last micro-batch, priced as if the watermark had passed them.

    A bounded replay ends with the watermark behind its newest orders; this closes it.
    """
    progress = read_if_present(spark, f"{folder}/progress", f"{PROGRESS}, batch BIGINT")
    last = None if progress is None else progress.select("batch", "watermark").orderBy(F.desc("batch")).first()
    batch_id, watermark = last or (-1, None)
    rows = Retained(spark, f"{folder}/waiting", WAITING).rows(batch_id, _behind(watermark))
    rates = _carried(spark, folder, batch_id).unionByName(rows.where(F.col("feed") == "rate").select("r.*"))
    return rates_in_force(rows.where(F.col("feed") == "order").select("o.*"), rates)


def _greatest(*values: int | None) -> int | None:
    return max((value for value in values if value is not None), default=None)


def _behind(watermark: int | None) -> Column | None:
    """Condition on waiting rows that the watermark has not passed yet."""
    return None if watermark is None else F.col("time") > watermark


def _carried(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """The newest rate of each currency that the watermark had passed by the end of a batch."""
    rates = read_if_present(spark, f"{folder}/carried/batch={batch_id}", RATE_FEED)
    return spark.createDataFrame([], RATE_FEED) if rates is None else rates
