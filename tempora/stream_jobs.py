"""Streaming jobs: the feeds read as streams, results kept in checkpointed sinks.

Each job takes `(spark, data_dir)`, reads the feed tables under `data_dir` as
file streams with fixed schemas, and runs a Structured Streaming query. Jobs
given `trigger=None` (the default) process everything available and stop, which
replays a stored feed. With e.g. `{"processingTime": "5 seconds"}` a job returns
once it has handled the input present, and its query runs on until stopped: it
is in `spark.streams.active` under the name of the job's `location`. Checkpoints
and result tables live in `location`, by default a fresh folder under the
session's shared folder, and each job returns its result table as read back.

Delivery: file sinks are exactly-once through the checkpoint. `foreachBatch`
sinks overwrite the batch's own folder, or upsert by key, so a batch replayed after a
failure or a restart changes nothing.

A frame that a running job returned shows the moment it was made. To follow the
job, read its result again with the functions named `read_...`, which take the
job's `location`.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tempora.functions.money import convert_amount
from tempora.functions.text import fits
from tempora.functions.time import MICROS_PER_DAY
from tempora.operators.neighbours import maximum_before
from tempora.operators.partitioning import counted, repeated, salted_equi_join
from tempora.operators.reduce import distinct_messages, last_write
from tempora.operators.versions import history_buckets, latest, rebuilt_versions
from tempora.plans import care_links as links
from tempora.plans import results, validation
from tempora.plans.rates import VERSION_COLUMNS
from tempora.session import new_location
from tempora.sinks.jdbc import append_once, jdbc_append, read_target, upsert_into
from tempora.sinks.keyed_table import KeyedTable
from tempora.sources import schemas
from tempora.sources.tables import read_currencies, read_if_present, read_rates, read_store, stream_feed
from tempora.streaming import eventtime
from tempora.streaming.arrival import ArrivalPricing
from tempora.streaming.retained import Retained

Trigger = dict | None


# -- running ----------------------------------------------------------------


def _run(writer: DataStreamWriter, checkpoint: str, trigger: Trigger) -> StreamingQuery:
    """Start a query named after its folder; return when the input present is handled."""
    writer = writer.option("checkpointLocation", checkpoint).queryName(query_name(checkpoint))
    if trigger is None:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
    else:
        q = writer.trigger(**trigger).start()
        q.processAllAvailable()
    return q


def query_name(checkpoint: str) -> str:
    """Name of the query whose checkpoint this is: that of the folder around it."""
    return os.path.basename(os.path.dirname(checkpoint))


def run_to_files(df: DataFrame, path: str, checkpoint: str, trigger: Trigger = None) -> StreamingQuery:
    """Append a stream to Parquet files (exactly-once)."""
    return _run(df.writeStream.format("parquet").option("path", path), checkpoint, trigger)


def run_batches(
    df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, trigger: Trigger = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Hand each micro-batch with its id to `fn`."""
    return _run(df.writeStream.outputMode(output_mode).foreachBatch(fn), checkpoint, trigger)


def run_counting_late_rows(df: DataFrame, base: str, trigger: Trigger) -> None:
    """`run_to_files` into `base`, with the late rows of every micro-batch counted in `base/dropped`."""
    spark = df.sparkSession
    late = eventtime.LateRows(spark, query_name(f"{base}/checkpoint"), f"{base}/dropped")
    spark.streams.addListener(late)
    run_to_files(df, f"{base}/out", f"{base}/checkpoint", trigger)
    if trigger is None:
        late.finished.wait(timeout=60)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows under `folder/batch=<id>`, replacing a replayed attempt."""
    df.write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch_id}"))


def read_batches(
    spark: SparkSession, folder: str, schema, before: int | None = None, only: int | None = None
) -> DataFrame:
    """Rows written by `write_batch`: all, those of batches before `before`, or of batch `only`.

    Reading only earlier batches keeps a replayed batch from seeing its own
    partial output. Empty, with `schema`, before the first batch.
    """
    with_batch = schemas.T.StructType(schema.fields + [schemas.T.StructField("batch", schemas.T.LongType())])
    df = read_if_present(spark, folder, with_batch)
    if df is None:
        return spark.createDataFrame([], schema)
    if before is not None:
        df = df.where(F.col("batch") < before)
    if only is not None:
        df = df.where(F.col("batch") == only)
    return df.drop("batch")


# -- single-stream jobs -------------------------------------------------------


def stream_stamp_processing_time(
    spark: SparkSession, data_dir: str, trigger: Trigger = None,
    files_per_batch: int | None = None, location: str | None = None,
) -> DataFrame:
    """Each order row with the wall-clock time its micro-batch was processed."""
    base = location or new_location(spark, "stamped-orders")
    stamped = stream_feed(spark, data_dir, "order_feed", files_per_batch).withColumn("proc_time", F.current_timestamp())
    run_to_files(stamped, f"{base}/out", f"{base}/checkpoint", trigger)
    return spark.read.parquet(f"{base}/out")


def stream_event_time_watermark(
    spark: SparkSession, data_dir: str, delay: str = "1 millisecond", trigger: Trigger = None,
    files_per_batch: int | None = None, location: str | None = None,
) -> DataFrame:
    """Orders with o_time as event time under an ascending watermark; late rows are dropped.

    Rows whose o_time is behind the watermark are dropped by the stateful
    deduplication of messages and counted (`eventtime.late_row_count` of the
    folder `dropped`); the surviving messages are written once.
    """
    base = location or new_location(spark, "event-time-orders")
    kept = eventtime.drop_late(stream_feed(spark, data_dir, "order_feed", files_per_batch), "o_time", delay, ["o_seq"])
    run_counting_late_rows(kept, base, trigger)
    return spark.read.parquet(f"{base}/out")


def stream_latest_rates(
    spark: SparkSession, data_dir: str, trigger: Trigger = None,
    files_per_batch: int | None = None, location: str | None = None,
) -> DataFrame:
    """Keyed table of each currency's current rate, kept up to date from the rate stream."""
    base = location or new_location(spark, "latest-rates")
    table = KeyedTable(spark, f"{base}/table", LATEST_RATE_SCHEMA, "r_currency")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        cur = latest(batch, "r_currency", "r_time", "r_seq").select(*LATEST_RATE_SCHEMA.fieldNames())
        table.merge(cur, order=["r_time", "r_seq"], newer_wins=True)

    run_batches(stream_feed(spark, data_dir, "rate_feed", files_per_batch), upsert, f"{base}/checkpoint", trigger)
    return table.read()


LATEST_RATE_SCHEMA = schemas.T.StructType(
    [
        schemas.T.StructField("r_currency", schemas.T.StringType()),
        schemas.T.StructField("r_rate", schemas.T.IntegerType()),
        schemas.T.StructField("r_time", schemas.T.TimestampType()),
        schemas.T.StructField("r_seq", schemas.T.LongType()),
    ]
)


def stream_dedupe_orders(
    spark: SparkSession, data_dir: str, trigger: Trigger = None,
    files_per_batch: int | None = None, location: str | None = None,
) -> DataFrame:
    """Keyed table of each order number's last message, upserted per micro-batch."""
    base = location or new_location(spark, "dedupe-orders")
    table = KeyedTable(spark, f"{base}/table", schemas.ORDER_FEED, "o_order_no")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, order="o_seq", newer_wins=True)

    run_batches(stream_feed(spark, data_dir, "order_feed", files_per_batch), upsert, f"{base}/checkpoint", trigger)
    return table.read()


CARE_LINK_TABLE = schemas.T.StructType(
    [
        schemas.T.StructField("doctor_uin", schemas.T.IntegerType()),
        schemas.T.StructField("patient_uin", schemas.T.IntegerType()),
        schemas.T.StructField("name", schemas.T.StringType()),
        schemas.T.StructField("seq", schemas.T.LongType()),
    ]
)


def care_links_stream_upsert(
    spark: SparkSession, data_dir: str, trigger: Trigger = None,
    files_per_batch: int | None = None, location: str | None = None,
) -> DataFrame:
    """Relation changes upserted per micro-batch into the pair-keyed table; rejects to a side output.

    The table keeps each pair's seq so a change arriving after a later one
    cannot replace it.
    """
    base = location or new_location(spark, "care-links-stream")
    table = KeyedTable(spark, f"{base}/table", CARE_LINK_TABLE, links.PAIR)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        reasons = links.care_link_reasons(batch).persist()
        write_batch(
            reasons.where(F.col("reason").isNotNull()).select(
                "seq", "doctor_uin", "patient_uin", "name", "reason", "name_length"
            ),
            f"{base}/rejects",
            batch_id,
        )
        fitting = reasons.where(F.col("reason").isNull()).select(*CARE_LINK_TABLE.fieldNames())
        table.merge(fitting, order="seq", newer_wins=True)
        reasons.unpersist()

    run_batches(stream_feed(spark, data_dir, "care_links", files_per_batch), upsert, f"{base}/checkpoint", trigger)
    return table.read().select("doctor_uin", "patient_uin", "name")


VALIDATED_ORDER = schemas.T.StructType(
    [
        schemas.T.StructField("o_seq", schemas.T.LongType()),
        schemas.T.StructField("o_order_no", schemas.T.StringType()),
        schemas.T.StructField("reason", schemas.T.StringType()),
        schemas.T.StructField("repeats", schemas.T.LongType()),
    ]
)


def stream_validate_orders(
    spark: SparkSession, data_dir: str, trigger: Trigger = None,
    files_per_batch: int | None = None, location: str | None = None,
) -> DataFrame:
    """Route each new order message to the clean table or the quarantine.

    Per micro-batch: messages are counted by o_seq, those not seen in an
    earlier batch are validated and appended to the clean table or the
    quarantine, and the batch's delivery counts go to an append-only log. A
    re-delivery therefore adds no routed row; `repeats` is the sum of the
    logged counts, read with the tables. Every write is the batch's own
    folder, so a replayed batch replaces its earlier attempt and a batch
    costs its own rows plus a scan of the seen sequence numbers.
    """
    base = location or new_location(spark, "validate-orders-stream")
    currencies = read_currencies(spark, data_dir)

    def route(batch: DataFrame, batch_id: int) -> None:
        checked = validation.validate_orders(batch, currencies).persist()
        seen = read_batches(spark, f"{base}/seen", SEEN_COUNT, before=batch_id).select("o_seq")
        new = checked.join(seen, "o_seq", "left_anti").select("o_seq", "o_order_no", "reason")
        clean, quarantined = validation.split_clean(new)
        write_batch(clean, f"{base}/clean", batch_id)
        write_batch(quarantined, f"{base}/quarantine", batch_id)
        write_batch(checked.select("o_seq", F.col("repeats").alias("n")), f"{base}/seen", batch_id)
        checked.unpersist()

    run_batches(stream_feed(spark, data_dir, "order_feed", files_per_batch), route, f"{base}/checkpoint", trigger)
    routed = read_batches(spark, f"{base}/clean", ROUTED_ORDER).unionByName(
        read_batches(spark, f"{base}/quarantine", ROUTED_ORDER)
    )
    repeats = read_batches(spark, f"{base}/seen", SEEN_COUNT).groupBy("o_seq").agg(F.sum("n").alias("repeats"))
    return routed.join(repeats, "o_seq").select(*VALIDATED_ORDER.fieldNames())


ROUTED_ORDER = schemas.T.StructType(
    [
        schemas.T.StructField("o_seq", schemas.T.LongType()),
        schemas.T.StructField("o_order_no", schemas.T.StringType()),
        schemas.T.StructField("reason", schemas.T.StringType()),
    ]
)
SEEN_COUNT = schemas.T.StructType(
    [schemas.T.StructField("o_seq", schemas.T.LongType()), schemas.T.StructField("n", schemas.T.LongType())]
)


def stream_rate_history_merge(
    spark: SparkSession, data_dir: str, trigger: Trigger = None,
    files_per_batch: int | None = None, location: str | None = None,
) -> DataFrame:
    """Stored version table kept current from the rate stream; late rates split versions.

    Each micro-batch upserts only the versions its rates add or change, keyed
    by (r_currency, valid_from).
    """
    base = location or new_location(spark, "rate-versions-stream")
    table = KeyedTable(spark, f"{base}/table", schemas.RATE_VERSIONS, ["r_currency", "valid_from"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.recover()
        changed = rebuilt_versions(table.read().drop("is_current"), batch, "r_currency", "r_time", "r_seq", ["r_rate"])
        table.merge(changed.select(*VERSION_COLUMNS).withColumn("is_current", F.col("valid_to").isNull()))

    run_batches(stream_feed(spark, data_dir, "rate_feed", files_per_batch), merge, f"{base}/checkpoint", trigger)
    return table.read()


# -- lookups against a rate dimension ----------------------------------------


def lookup_join_static_rates(
    spark: SparkSession, data_dir: str, trigger: Trigger = None,
    files_per_batch: int | None = None, location: str | None = None,
) -> DataFrame:
    """Order stream probed against a fixed dimension: each currency's latest rate, read once.

    The dimension has one row per currency and is stored with the job, so that
    every micro-batch and restart probes the same rates and Spark knows its
    size before broadcasting it to the stream's tasks.
    """
    base = location or new_location(spark, "lookup-static")
    dim = read_if_present(spark, f"{base}/rates", RETAINED_RATE)
    if dim is None:
        current = latest(read_rates(spark, data_dir), "r_currency", "r_time", "r_seq")
        current.select("r_currency", "r_rate").write.parquet(f"{base}/rates")
        dim = spark.read.schema(RETAINED_RATE).parquet(f"{base}/rates")
    orders = stream_feed(spark, data_dir, "order_feed", files_per_batch)
    priced = orders.join(dim, orders["o_currency"] == dim["r_currency"], "left").select(
        F.col("o_order_no").alias("order_no"),
        F.col("o_currency").alias("currency"),
        F.col("o_amount").alias("amount"),
        convert_amount("o_amount", "r_rate").alias("rmb_amount"),
        "o_time",
    )
    run_to_files(priced, f"{base}/out", f"{base}/checkpoint", trigger)
    return spark.read.parquet(f"{base}/out")


def _current_rates(spark: SparkSession, folder: str, new: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Each currency's latest rate before and after a micro-batch that brought the rates `new`.

    Both are stored tables of one row per currency, so Spark knows their size when it joins them.
    """
    before = read_if_present(spark, f"{folder}/batch={batch_id - 1}", LATEST_RATE_SCHEMA)
    if before is None:
        before = spark.createDataFrame([], LATEST_RATE_SCHEMA)
    names = LATEST_RATE_SCHEMA.fieldNames()
    latest(before.unionByName(new.select(*names)), "r_currency", "r_time", "r_seq").select(*names).coalesce(1).write.mode(
        "overwrite").parquet(f"{folder}/batch={batch_id}")
    return before, spark.read.schema(LATEST_RATE_SCHEMA).parquet(f"{folder}/batch={batch_id}")


def lookup_join_refreshing(
    spark: SparkSession, data_dir: str, trigger: Trigger = None,
    files_per_batch: int | None = None, location: str | None = None,
) -> DataFrame:
    """Order stream against a rate dimension that is brought up to date for every micro-batch.

    Each batch sees the rates stored when it ran. It reads only the rate files
    that came since the last one and merges them into the dimension.
    """
    base = location or new_location(spark, "lookup-refreshing")

    def lookup(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        orders = batch.where(F.col("feed") == "order").select("o.*")
        _, rates = _current_rates(spark, f"{base}/rates", batch.where(F.col("feed") == "rate").select("r.*"), batch_id)
        dim = rates.select("r_currency", "r_rate", F.col("r_seq").alias("dim_r_seq"))
        priced = orders.join(dim, orders["o_currency"] == dim["r_currency"], "left")
        write_batch(
            results.result_rows(priced, "o_seq", "dim_r_seq").withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{base}/out", batch_id
        )
        batch.unpersist()

    run_batches(_tagged_feeds(spark, data_dir, files_per_batch, all_rates=True), lookup, f"{base}/checkpoint", trigger)
    return spark.read.parquet(f"{base}/out").drop("batch")


# -- arrival-order pricing of two streams -----------------------------------


def _run_arrival_priced(
    spark: SparkSession, data_dir: str, base: str, write: Callable[[DataFrame, int], None],
    trigger: Trigger, files_per_batch: int | None, idle_seconds: float | None, final: bool = False,
    close: Callable[[DataFrame, int], None] | None = None, revises: bool = False,
) -> None:
    """Price the orders that each micro-batch makes due in arrival order and hand them to `write` with its number.

    A replay that stops also hands on the orders still waiting for rates, as the next micro-batch.
    That one prices them again when more input comes, and `write` must then replace
    them. With `final` their prices stay, and they come with a number that no micro-batch has.
    They go to `close` instead where it is given.

    `revises` says that `write` replaces an order's row when its message comes again. A replay that takes
    all its input at once then hands on the waiting orders together with the due ones, so that
    a keyed table is rewritten once and not once more for them. The column `waits` tells them apart.
    """
    pricing = ArrivalPricing(spark, f"{base}/arrivals", idle_seconds)
    at_once = revises and trigger is None and files_per_batch is None
    handed_on = []

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        priced = pricing.price(batch, batch_id).withColumn("waits", F.lit(False))
        if at_once:
            priced = priced.unionByName(pricing.preview()[0].withColumn("waits", F.lit(True)))
            handed_on.append(batch_id)
        priced = priced.persist()
        write(priced, batch_id)
        priced.unpersist()
        batch.unpersist()

    run_batches(_tagged_feeds(spark, data_dir, files_per_batch), step, f"{base}/checkpoint", trigger)
    if trigger is None and not handed_on:
        waiting, number = pricing.preview()
        waiting = waiting.withColumn("waits", F.lit(False))
        if close or not number or not waiting.isEmpty():
            (close or write)(waiting, -number if final else number)
        if final:
            pricing.settle()


def _appended_columns(priced: DataFrame) -> DataFrame:
    return priced.select(
        "o_order_no", "o_currency", "o_amount", convert_amount("o_amount", "r_rate").alias("r_rmb_amount"), "o_time"
    )


def read_output(spark: SparkSession, location: str) -> DataFrame:
    """The rows that a job writing to `out` under its location has written by now."""
    return spark.read.parquet(f"{location}/out").drop("batch")


def stream_price_arrival_left(
    spark: SparkSession, data_dir: str, trigger: Trigger = None,
    files_per_batch: int | None = None, location: str | None = None, idle_seconds: float | None = None,
) -> DataFrame:
    """Every order row priced at the latest rate received before it; never revised."""
    base = location or new_location(spark, "arrival-left")

    def write(priced: DataFrame, batch_id: int) -> None:
        write_batch(_appended_columns(priced), f"{base}/out", batch_id)

    _run_arrival_priced(spark, data_dir, base, write, trigger, files_per_batch, idle_seconds)
    return read_output(spark, base)


def stream_unpriced_orders(
    spark: SparkSession, data_dir: str, trigger: Trigger = None,
    files_per_batch: int | None = None, location: str | None = None, idle_seconds: float | None = None,
) -> DataFrame:
    """Alert stream: orders for which no rate of their currency had arrived yet."""
    base = location or new_location(spark, "unpriced-alerts")

    def write(priced: DataFrame, batch_id: int) -> None:
        alerts = priced.where(F.col("r_seq").isNull()).select("o_order_no", "o_currency", "o_amount", "o_time", "o_seq")
        write_batch(alerts, f"{base}/out", batch_id)

    _run_arrival_priced(spark, data_dir, base, write, trigger, files_per_batch, idle_seconds)
    return read_output(spark, base)


def convert_and_append_stream(
    spark: SparkSession, data_dir: str, trigger: Trigger = None, files_per_batch: int | None = None,
    location: str | None = None, jdbc: dict | None = None, idle_seconds: float | None = None,
) -> DataFrame:
    """Streaming append job: matched orders at the latest received rate, appended per batch.

    With `jdbc` (url, table, properties) the rows go to a database table. It has no
    key; given `connect` too, a ledger in the database keeps a micro-batch replayed
    after a failure from repeating its rows (see `tempora.sinks.jdbc.append_once`).
    """
    base = location or new_location(spark, "append-stream")
    run = query_name(f"{base}/checkpoint")

    def append(priced: DataFrame, batch_id: int) -> None:
        matched = _appended_columns(priced.where(F.col("r_seq").isNotNull()))
        fit, aside = results.conform_priced_to_append(matched)
        write_batch(aside, f"{base}/set_aside", batch_id)
        if not jdbc:
            write_batch(fit, f"{base}/target", batch_id)
        elif jdbc.get("connect"):
            append_once(fit, jdbc, run, batch_id)
        else:
            jdbc_append(fit, jdbc["url"], jdbc["table"], jdbc.get("properties"))

    _run_arrival_priced(spark, data_dir, base, append, trigger, files_per_batch, idle_seconds, final=bool(jdbc))
    return read_target(spark, jdbc) if jdbc else read_batches(spark, f"{base}/target", schemas.ORDER_RESULT_APPEND)


class ResultTable:
    """The keyed result table of a streaming job, starting from the stored results.

    Beside the result columns it keeps which message set a row (`o_seq`), so a
    later message always wins, and `held`, false where an order has no row to show. An
    order whose last message does not fit the table shows its stored row again, as if
    only the last message had been merged.
    """

    SCHEMA = schemas.T.StructType(
        schemas.ORDER_RESULT.fields
        + [schemas.T.StructField("o_seq", schemas.T.LongType()), schemas.T.StructField("held", schemas.T.BooleanType())]
    )

    def __init__(self, spark: SparkSession, data_dir: str, base: str):
        self.base = base
        self.stored = read_store(spark, data_dir).withColumn("held", F.lit(True))
        self.table = KeyedTable(spark, f"{base}/table", self.SCHEMA, "order_no")

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert result rows with their o_seq; a new price of the same message replaces the old one."""
        last = last_write(rows, "order_no", "o_seq").persist()
        if last.isEmpty() and self.table.exists():
            return
        fit, aside = results.fit_order_result(last)
        write_batch(aside, f"{self.base}/set_aside", batch_id)
        restored = aside.where(fits("order_no", schemas.ORDER_NO_MAX)).select("order_no", "o_seq").join(
            self.stored, "order_no", "left"
        )
        changes = fit.withColumn("held", F.lit(True)).unionByName(restored.withColumn("held", F.col("held").isNotNull()))
        self.table.merge(changes, order="o_seq", newer_wins=True, initial=self.stored.withColumn("o_seq", F.lit(None).cast("long")))
        last.unpersist()


def read_results(spark: SparkSession, location: str) -> DataFrame:
    """The keyed result table of a job as it stands now: of `convert_and_upsert_stream`, for one."""
    table = KeyedTable(spark, f"{location}/table", ResultTable.SCHEMA, "order_no")
    return table.read().where("held").select(*schemas.ORDER_RESULT.fieldNames())


def convert_and_upsert_stream(
    spark: SparkSession, data_dir: str, trigger: Trigger = None, files_per_batch: int | None = None,
    location: str | None = None, jdbc: dict | None = None, idle_seconds: float | None = None,
) -> DataFrame:
    """Streaming upsert job: each order at the last rate received before it, upserted by order_no.

    Run continuously with `trigger={"processingTime": "5 seconds"}` to flush
    at least every five seconds. Later rates never re-price earlier orders.
    With `jdbc` (see `tempora.sinks.jdbc.upsert_into`) rows are upserted into
    a database table instead, in order of arrival.
    """
    base = location or new_location(spark, "upsert-stream")
    table = None if jdbc else ResultTable(spark, data_dir, base)

    def upsert(priced: DataFrame, batch_id: int) -> None:
        if table:
            table.merge(results.result_rows(priced, "o_seq"), batch_id)
            return
        fit, aside = results.fit_order_result(last_write(results.result_rows(priced, "o_seq"), "order_no", "o_seq"))
        write_batch(aside, f"{base}/set_aside", batch_id)
        upsert_into(fit, jdbc, "order_no", "o_seq", schemas.ORDER_RESULT.fieldNames())

    _run_arrival_priced(spark, data_dir, base, upsert, trigger, files_per_batch, idle_seconds, revises=table is not None)
    return read_results(spark, base) if table else read_target(spark, jdbc)


READING = schemas.T.StructType(
    [
        schemas.T.StructField("currency", schemas.T.StringType()),
        schemas.T.StructField("n_orders", schemas.T.LongType()),
        schemas.T.StructField("n_unpriced", schemas.T.LongType()),
        schemas.T.StructField("rmb_total", schemas.T.LongType()),
    ]
)
SEQUENCED_RESULT = schemas.T.StructType([*schemas.ORDER_RESULT.fields, schemas.T.StructField("o_seq", schemas.T.LongType())])


def result_table_readings_stream(
    spark: SparkSession, data_dir: str, first_day: str = "2026-03-03", days: int = 8, trigger: Trigger = None,
    files_per_batch: int | None = None, location: str | None = None, idle_seconds: float | None = None,
) -> DataFrame:
    """Status board of an upsert job: its result table summed up per currency at each UTC midnight.

    A reading shows the table just before the first order that arrived at or after
    midnight, so it does not depend on how micro-batches are cut: one that
    crosses midnights first reads the table as its orders before each of them leave it, all in one
    pass, and then upserts its orders. When a replay
    stops, the readings still open show what the whole input gives. Rows that do not fit the table are skipped.
    `read_readings` shows the readings of a running job, and `read_results` its table.
    """
    base = location or new_location(spark, "result-readings")
    table = KeyedTable(spark, f"{base}/table", SEQUENCED_RESULT, "order_no")
    stored = read_store(spark, data_dir).withColumn("o_seq", F.lit(-1).cast("long"))
    start = (date.fromisoformat(first_day) - date(1970, 1, 1)).days
    midnights = [(start + day) * MICROS_PER_DAY for day in range(days)]

    def take(rows: DataFrame, folder: str, opened: list[tuple[int, int | None]]) -> None:
        """Sum up the table with `rows` upserted, at each midnight those below its o_seq only."""
        columns = ["order_no", "currency", "rmb_amount", "o_seq"]
        content = (table.read() if table.exists() else stored).select(*columns).unionByName(rows.select(*columns))

        def held(o_seq: int | None) -> Column:
            there = F.lit(True) if o_seq is None else F.col("o_seq") < o_seq
            return F.max_by(F.struct("currency", "rmb_amount"), F.when(there, F.col("o_seq")))

        views = F.array(*(F.struct(F.lit(at).cast("long").alias("at"), held(o_seq).alias("row")) for at, o_seq in opened))
        shown = content.groupBy("order_no").agg(views.alias("views")).select(F.inline("views")).where(F.col("row").isNotNull())
        summed = shown.select("at", "row.*").groupBy("at", "currency").agg(
            F.count(F.lit(1)).alias("n_orders"), F.count_if(F.col("rmb_amount").isNull()).alias("n_unpriced"),
            F.sum(F.col("rmb_amount").cast("long")).alias("rmb_total"),
        )
        writer = summed.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("at").parquet(f"{base}/{folder}")

    def open_midnights(rows: DataFrame) -> list[tuple[int, int | None]]:
        """Midnights without a reading, each with the first order that arrived since."""
        firsts = rows.agg(*(F.min(F.when(F.unix_micros("o_arrived_at") >= at, F.col("o_seq"))) for at in midnights)).first()
        done = read_if_present(spark, f"{base}/readings", "at LONG")
        taken = set() if done is None else {row[0] for row in done.distinct().collect()}
        return [(at, o_seq) for at, o_seq in zip(midnights, firsts) if at not in taken]

    def upsert(priced: DataFrame, batch_id: int) -> None:
        rows, _ = results.fit_order_result(results.result_rows(priced, "o_seq"))
        if opened := [(at, o_seq) for at, o_seq in open_midnights(priced) if o_seq is not None]:
            take(rows, "readings", opened)
        table.merge(rows, order="o_seq", newer_wins=True, initial=stored)

    def close(waiting: DataFrame, batch_id: int) -> None:
        rows, _ = results.fit_order_result(results.result_rows(waiting, "o_seq"))
        if opened := open_midnights(waiting):
            take(rows, "last_readings", opened)

    _run_arrival_priced(spark, data_dir, base, upsert, trigger, files_per_batch, idle_seconds, close=close)
    return read_readings(spark, base)


def read_readings(spark: SparkSession, location: str) -> DataFrame:
    """The readings that `result_table_readings_stream` has taken by now."""
    schema = schemas.T.StructType([*READING.fields, schemas.T.StructField("at", schemas.T.LongType())])
    found, last = (read_if_present(spark, f"{location}/{folder}", schema) for folder in ("readings", "last_readings"))
    empty = spark.createDataFrame([], schema)
    found, last = (empty if rows is None else rows for rows in (found, last))
    rows = found.unionByName(last.join(found.select("at").distinct(), "at", "left_anti").select(*found.columns))
    return rows.select(F.timestamp_micros("at").alias("read_at"), *READING.fieldNames())


MICROS_PER_HOUR = 3_600_000_000
HOURLY_ORDER = schemas.T.StructType(
    [
        schemas.T.StructField("hour", schemas.T.TimestampType()),
        schemas.T.StructField("order_no", schemas.T.StringType()),
        schemas.T.StructField("currency", schemas.T.StringType()),
        schemas.T.StructField("rmb_amount", schemas.T.IntegerType()),
        schemas.T.StructField("o_seq", schemas.T.LongType()),
    ]
)


def hourly_rmb_totals_stream(
    spark: SparkSession, data_dir: str, delay_seconds: int = 3600, trigger: Trigger = None,
    files_per_batch: int | None = None, location: str | None = None, idle_seconds: float | None = None,
) -> DataFrame:
    """Hourly totals of converted amounts per currency, by event time, kept current from both streams.

    An order is late when its hour ended at or before the greatest o_time
    received before it, less `delay_seconds`; late orders are left out. The job
    keeps the last message of each order number and hour, priced on arrival, and
    `read_hourly_totals` sums these rows up whenever it is called.
    """
    base = location or new_location(spark, "hourly-totals")
    table = KeyedTable(spark, f"{base}/table", HOURLY_ORDER, ["hour", "order_no"])

    def count(priced: DataFrame, batch_id: int) -> None:
        seen = read_if_present(spark, f"{base}/latest_time/batch={batch_id - 1}", "o_time TIMESTAMP")
        due = priced.where(~F.col("waits")).select("o_time")
        earlier = due if seen is None else due.unionByName(seen)
        earlier.agg(F.max("o_time").alias("o_time")).write.mode("overwrite").parquet(f"{base}/latest_time/batch={batch_id}")
        if priced.isEmpty() and table.exists():
            return
        before = None if seen is None else seen.select(F.unix_micros("o_time")).first()[0]
        messages = distinct_messages(priced.select("o_order_no", "o_currency", "o_amount", "o_time", "o_seq", "r_rate"), "o_seq")
        rows = maximum_before(messages, "o_seq", "o_time", "_before", history_buckets(priced, "o_seq"))
        latest_time = F.greatest(F.unix_micros("_before"), F.lit(before).cast("bigint"))
        hour = F.floor(F.unix_micros("o_time") / F.lit(MICROS_PER_HOUR)).cast("bigint") * F.lit(MICROS_PER_HOUR)
        late = hour + F.lit(MICROS_PER_HOUR) <= latest_time - F.lit(delay_seconds * 1_000_000)
        on_time = rows.where(
            F.col("o_time").isNotNull() & F.col("o_currency").isNotNull() & ~F.coalesce(late, F.lit(False))
        )
        changes = on_time.select(
            F.timestamp_micros(hour).alias("hour"),
            F.col("o_order_no").alias("order_no"),
            F.col("o_currency").alias("currency"),
            convert_amount("o_amount", "r_rate").alias("rmb_amount"),
            "o_seq",
        )
        table.merge(changes, order="o_seq", newer_wins=True)

    _run_arrival_priced(spark, data_dir, base, count, trigger, files_per_batch, idle_seconds, revises=True)
    return read_hourly_totals(spark, base)


def read_hourly_totals(spark: SparkSession, location: str) -> DataFrame:
    """The totals of `hourly_rmb_totals_stream` as they stand now, hours still open included."""
    orders = KeyedTable(spark, f"{location}/table", HOURLY_ORDER, ["hour", "order_no"]).read()
    return orders.groupBy("currency", "hour").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum(F.col("rmb_amount").cast("bigint")).alias("rmb_total")
    )


# -- re-pricing and updating joins over retained state ----------------------


def _tagged_feeds(spark: SparkSession, data_dir: str, files_per_batch: int | None = None, all_rates: bool = False) -> DataFrame:
    """Orders and rates in one stream, so one micro-batch sees both feeds' new rows; with `all_rates` every rate there is."""
    o = stream_feed(spark, data_dir, "order_feed", files_per_batch)
    r = stream_feed(spark, data_dir, "rate_feed", None if all_rates else files_per_batch)
    o_cols = [F.col(c) for c in schemas.ORDER_FEED.fieldNames()]
    r_cols = [F.col(c) for c in schemas.RATE_FEED.fieldNames()]
    return o.select(F.lit("order").alias("feed"), F.struct(*o_cols).alias("o"), F.lit(None).cast(
        schemas.RATE_FEED).alias("r")).unionByName(
        r.select(F.lit("rate").alias("feed"), F.lit(None).cast(schemas.ORDER_FEED).alias("o"), F.struct(*r_cols).alias("r"))
    )


#: Order messages of a re-pricing job lie in so many partitions by a hash of their currency.
CURRENCY_GROUPS = 256
MESSAGES = schemas.T.StructType([*schemas.ORDER_FEED.fields, schemas.T.StructField("currency_group", schemas.T.IntegerType())])


def reprice_and_upsert_stream(
    spark: SparkSession, data_dir: str, trigger: Trigger = None,
    files_per_batch: int | None = None, location: str | None = None,
) -> DataFrame:
    """Write each order at once, then rewrite it whenever its currency's latest rate changes.

    Order messages are kept by currency, so a changed rate reads those of its
    own currency only. A micro-batch re-prices them and its new messages. An
    order amended to another currency is found under both; its last message wins in the table.
    """
    base = location or new_location(spark, "reprice-stream")
    result = ResultTable(spark, data_dir, base)
    messages = Retained(spark, f"{base}/messages", MESSAGES, partition_by="currency_group")
    group = F.pmod(F.xxhash64("o_currency"), F.lit(CURRENCY_GROUPS)).cast("int")

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        orders = last_write(batch.where(F.col("feed") == "order").select("o.*"), "o_order_no", "o_seq")
        before, rates = _current_rates(spark, f"{base}/latest_rates", batch.where(F.col("feed") == "rate").select("r.*"), batch_id)
        changed = rates.join(before, ["r_currency", "r_time", "r_seq"], "left_anti").select(F.col("r_currency").alias("o_currency"))
        groups = [row[0] for row in changed.select(group).distinct().collect()]  # numbers below CURRENCY_GROUPS
        messages.keep(orders.withColumn("currency_group", group), batch_id)
        earlier = messages.rows(batch_id - 1, F.col("currency_group").isin(groups)).join(changed, "o_currency", "left_semi")
        touched = orders.unionByName(earlier.select(*orders.columns))
        priced = touched.join(rates.select("r_currency", "r_rate"), touched["o_currency"] == rates["r_currency"], "left")
        result.merge(results.result_rows(priced, "o_seq"), batch_id)
        batch.unpersist()

    run_batches(_tagged_feeds(spark, data_dir, files_per_batch), step, f"{base}/checkpoint", trigger)
    return read_results(spark, base)


ORDER_ROW = schemas.T.StructType(
    [
        schemas.T.StructField("order_no", schemas.T.StringType()),
        schemas.T.StructField("currency", schemas.T.StringType()),
        schemas.T.StructField("amount", schemas.T.IntegerType()),
        schemas.T.StructField("rmb_amount", schemas.T.IntegerType()),
        schemas.T.StructField("o_time", schemas.T.TimestampType()),
    ]
)
UNMATCHED_CHANGE = schemas.T.StructType(ORDER_ROW.fields + [
    schemas.T.StructField("o_seq", schemas.T.LongType()),
    schemas.T.StructField("change", schemas.T.IntegerType()),
])
N_RATES = schemas.T.StructField("n_rates", schemas.T.LongType())
PAIR = schemas.T.StructType([*ORDER_ROW.fields, N_RATES])
RETAINED_RATE = schemas.T.StructType(
    [schemas.T.StructField("r_currency", schemas.T.StringType()), schemas.T.StructField("r_rate", schemas.T.IntegerType()), N_RATES]
)


def _as_rows(orders: DataFrame, priced: bool = False, *extra) -> DataFrame:
    rmb = convert_amount("o_amount", "r_rate") if priced else F.lit(None).cast("int")
    return orders.select(
        F.col("o_order_no").alias("order_no"),
        F.col("o_currency").alias("currency"),
        F.col("o_amount").alias("amount"),
        rmb.alias("rmb_amount"),
        "o_time",
        *extra,
    )


def stream_orders_all_rates(
    spark: SparkSession, data_dir: str, trigger: Trigger = None,
    files_per_batch: int | None = None, location: str | None = None,
) -> DataFrame:
    """Updating join of orders to every rate of their currency, as pairs plus a retract stream.

    All orders and rates are retained, per batch id. Each micro-batch emits
    the new pairs (new orders with all rates, earlier orders with new rates),
    an unmatched row (+1) for each new order whose currency has no rate yet,
    and a retraction (-1) of the unmatched rows of earlier orders whose
    currency got its first rate. The result is the pairs plus the unmatched
    rows whose changes sum to a positive count. Equal rates of a micro-batch are
    kept as one row with their number, and so are an order's pairs with them,
    until the result is read.
    """
    base = location or new_location(spark, "all-rates-stream")

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.where(F.col("feed") == "order").select("o.*"), f"{base}/orders", batch_id)
        rates = batch.where((F.col("feed") == "rate") & F.col("r.r_currency").isNotNull()).select("r.r_currency", "r.r_rate")
        write_batch(counted(rates, ["r_currency", "r_rate"], "n_rates"), f"{base}/rates", batch_id)
        batch.unpersist()
        # Retained state is read back from the logs: earlier batches, and this one.
        o_old = read_batches(spark, f"{base}/orders", schemas.ORDER_FEED, before=batch_id)
        r_old = read_batches(spark, f"{base}/rates", RETAINED_RATE, before=batch_id)
        o_new = read_batches(spark, f"{base}/orders", schemas.ORDER_FEED, only=batch_id)
        r_new = read_batches(spark, f"{base}/rates", RETAINED_RATE, only=batch_id)
        r_all = r_old.unionByName(r_new)
        pairs = salted_equi_join(o_new, r_all, "o_currency", "r_currency").unionByName(
            salted_equi_join(o_old, r_new, "o_currency", "r_currency")
        )
        write_batch(_as_rows(pairs, True, "n_rates"), f"{base}/pairs", batch_id)
        had = r_old.select("r_currency").distinct()
        has = r_all.select("r_currency").distinct()
        first_rate = r_new.select("r_currency").distinct().join(had, "r_currency", "left_anti")
        unmatched = o_new.join(has, o_new["o_currency"] == has["r_currency"], "left_anti")
        retracted = o_old.join(first_rate, o_old["o_currency"] == first_rate["r_currency"], "left_semi")
        changes = _as_rows(unmatched, False, "o_seq").withColumn("change", F.lit(1)).unionByName(
            _as_rows(retracted, False, "o_seq").withColumn("change", F.lit(-1))
        )
        write_batch(changes, f"{base}/unmatched_changes", batch_id)

    run_batches(_tagged_feeds(spark, data_dir, files_per_batch), step, f"{base}/checkpoint", trigger)
    pairs = repeated(read_batches(spark, f"{base}/pairs", PAIR), "n_rates")
    changes = read_batches(spark, f"{base}/unmatched_changes", UNMATCHED_CHANGE)
    net = changes.groupBy(*ORDER_ROW.fieldNames(), "o_seq").agg(F.sum("change").alias("n")).where(F.col("n") > 0)
    return pairs.unionByName(repeated(net, "n").drop("o_seq"))


# -- event-time join ----------------------------------------------------------


def event_time_convert_stream(
    spark: SparkSession, data_dir: str, delay: str = "1 hour", trigger: Trigger = None, drain: bool = True,
    files_per_batch: int | None = None, location: str | None = None, idle_seconds: float | None = None,
) -> DataFrame:
    """Join orders and rates by their own event times under one watermark for both feeds.

    Orders are held until the watermark passes their o_time, then priced at
    the version in force; rows behind the watermark are dropped and counted
    (`eventtime.late_row_count` of the folder `dropped`). With `drain`, a replay
    that has stopped also prices the orders still waiting, so every accepted
    order appears once. With `idle_seconds`, a feed that has been silent for so long no
    longer holds orders back.
    """
    base = location or new_location(spark, "event-time-join")
    delay_us = eventtime.delay_micros(spark, delay)
    columns = eventtime.OUTPUT.fieldNames()

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(eventtime.price_due(spark, batch, delay_us, base, batch_id, idle_seconds).select(*columns), f"{base}/out", batch_id)
        batch.unpersist()

    run_batches(_tagged_feeds(spark, data_dir, files_per_batch), step, f"{base}/checkpoint", trigger)
    priced = read_batches(spark, f"{base}/out", eventtime.OUTPUT)
    if drain and trigger is None:
        eventtime.price_waiting(spark, base).select(*columns).write.mode("overwrite").parquet(f"{base}/drained")
        priced = priced.unionByName(spark.read.schema(eventtime.OUTPUT).parquet(f"{base}/drained"))
    return priced.select(
        F.col("o_order_no").alias("order_no"),
        F.col("o_currency").alias("currency"),
        F.col("o_amount").alias("amount"),
        convert_amount("o_amount", "r_rate").alias("rmb_amount"),
        "o_time",
    )


def price_orders_stream_event_time_left(
    spark: SparkSession, data_dir: str, delay: str = "30 days", trigger: Trigger = None,
    files_per_batch: int | None = None, location: str | None = None,
) -> DataFrame:
    """Event-time left join run with a delay large enough that no row is dropped."""
    return event_time_convert_stream(spark, data_dir, delay, trigger, True, files_per_batch, location)
