"""Sinks: the keyed table, JDBC append and upsert, and conformance to targets."""

import datetime as dt
import os
import tempfile
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tempora.plans import results
from tempora.sinks.jdbc import append_once, jdbc_append, jdbc_upsert, merge_statement
from tempora.sinks.keyed_table import KeyedTable
from tempora.sources import schemas

KV = schemas.T.StructType(
    [
        schemas.T.StructField("order_no", schemas.T.StringType()),
        schemas.T.StructField("rmb_amount", schemas.T.IntegerType()),
        schemas.T.StructField("seq", schemas.T.LongType()),
    ]
)
BATCH1 = [("a", 1, 1), ("b", 2, 2)]
BATCH2 = [("a", 3, 3), ("a", 4, 4), ("b", None, 5), ("c", 5, 6)]
AFTER = {"a": 4, "b": None, "c": 5}


def test_keyed_table_upsert_replaces_whole_rows_and_repeats_safely(spark):
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="kt-"), KV, "order_no")
    table.merge(spark.createDataFrame(BATCH1, KV), order="seq")
    table.merge(spark.createDataFrame(BATCH2, KV), order="seq")
    first = {r["order_no"]: r["rmb_amount"] for r in table.read().collect()}
    assert first == AFTER
    table.merge(spark.createDataFrame(BATCH2, KV), order="seq")
    assert {r["order_no"]: r["rmb_amount"] for r in table.read().collect()} == AFTER


@pytest.mark.parametrize("newer_wins", [False, True])
@pytest.mark.parametrize("broken_step", ["_write", "_mark", "_put_in_place", "overwrite", "last_mark"])
def test_keyed_table_loses_nothing_when_a_merge_fails(spark, broken_step, newer_wins):
    """A merge that stops at any step, then is read, done again, and followed by another one."""
    path = tempfile.mkdtemp(prefix="kt-")
    table = KeyedTable(spark, path, KV, "order_no", rows_per_partition=20)
    table.merge(spark.createDataFrame([(f"k{i}", i, i) for i in range(100)], KV))
    change = spark.createDataFrame([("k5", 55, 200), ("k70", None, 201), ("new", 1, 202)], KV)
    before = {f"k{i}": i for i in range(100)}
    after = before | {"k5": 55, "k70": None, "new": 1}

    def read(again):
        return {r["order_no"]: r["rmb_amount"] for r in again.read().collect()}

    marks = []

    def fail(*args, **kwargs):
        raise OSError("made up: storage is away")

    def half_overwrite(self):
        """Some of the touched partitions are gone when the process dies."""
        gone = sorted(f for f in os.listdir(f"{path}/rows-5") if f.startswith("key_hash="))
        staged = [f for f in os.listdir(f"{path}/staged") if f in gone]
        os.rename(f"{path}/rows-5/{staged[0]}", tempfile.mkdtemp(prefix="gone-") + "/part")
        fail()

    def last_mark(self, partitions, mark=KeyedTable._mark):
        marks.append(partitions)
        return mark(self, partitions) if partitions else fail()

    name, broken = {"overwrite": ("_put_in_place", half_overwrite), "last_mark": ("_mark", last_mark)}.get(broken_step, (broken_step, fail))
    with mock.patch.object(KeyedTable, name, broken), pytest.raises(OSError):
        table.merge(change, order="seq", newer_wins=newer_wins)
    reopened = KeyedTable(spark, path, KV, "order_no")
    assert read(reopened) == (before if broken_step in ("_write", "_mark") else after)
    reopened.merge(change, order="seq", newer_wins=newer_wins)
    assert read(reopened) == after
    reopened.merge(spark.createDataFrame([("k6", 66, 300)], KV), order="seq", newer_wins=newer_wins)
    assert read(table) == after | {"k6": 66}


def test_keyed_table_rewrites_only_touched_partitions(spark):
    path = tempfile.mkdtemp(prefix="kt-")
    table = KeyedTable(spark, path, KV, "order_no", rows_per_partition=5)
    table.merge(spark.createDataFrame([(f"k{i}", i, i) for i in range(100)], KV))

    def files():
        return {os.path.join(folder, name) for folder, _, names in os.walk(f"{path}/rows-20") for name in names if name.endswith(".parquet")}

    first = files()
    table.merge(spark.createDataFrame([("k5", 0, 200)], KV))
    assert len(first) > 10 and len(first - files()) == 1 and len(files() - first) == 1


@pytest.mark.parametrize("broken_step", ["_use", "_write"])
def test_keyed_table_survives_a_failure_while_it_is_made_or_grows(spark, broken_step):
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="kt-"), KV, "order_no", rows_per_partition=2)
    stored = spark.createDataFrame([("old", 9, None), ("a", 0, None), *((f"k{i}", i, i) for i in range(9))], KV)
    after = {"old": 9, "a": 1, "b": 2, **{f"k{i}": i for i in range(9)}}
    with mock.patch.object(KeyedTable, broken_step, side_effect=OSError("made up: storage is away")), pytest.raises(OSError):
        table.merge(spark.createDataFrame(BATCH1, KV), initial=stored)
    for _ in range(2):
        table.merge(spark.createDataFrame(BATCH1, KV), initial=stored)
        assert {r["order_no"]: r["rmb_amount"] for r in table.read().collect()} == after
    assert table._layout()[0] == 6


def test_keyed_table_gets_more_partitions_as_it_grows(spark):
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="kt-"), KV, "order_no", rows_per_partition=10)
    for start in range(0, 120, 30):
        table.merge(spark.createDataFrame([(f"k{i}", i, i) for i in range(start, start + 30)], KV))
    assert {r["order_no"]: r["rmb_amount"] for r in table.read().collect()} == {f"k{i}": i for i in range(120)}
    assert table._layout()[0] >= 6


def test_keyed_table_newer_wins_keeps_a_later_stored_row(spark):
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="kt-"), KV, "order_no")
    table.merge(spark.createDataFrame([("a", 9, 10)], KV), order="seq")
    table.merge(spark.createDataFrame([("a", 1, 3), ("b", 2, 4)], KV), order="seq", newer_wins=True)
    assert {r["order_no"]: r["rmb_amount"] for r in table.read().collect()} == {"a": 9, "b": 2}


def test_conform_defaults_omitted_columns_and_sets_long_rows_aside(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("o1", "Euro", 5, None, t), ("x" * 65, "Euro", 1, 1, t), ("o3", "C" * 33, 1, 2, t)]
    df = spark.createDataFrame(rows, "o_order_no string, o_currency string, o_amount int, r_rmb_amount int, o_time timestamp")
    fit, aside = results.conform_priced_to_append(df.drop("o_amount"), with_amount=False)
    got = fit.collect()
    assert [(r["order_no"], r["amount"], r["rmb_amount"]) for r in got] == [("o1", 0.0, None)]
    assert fit.schema["amount"].dataType == schemas.T.FloatType()
    assert aside.count() == 2


def test_merge_statement_dialects():
    std = merge_statement("t", "s", ["k", "v"], ["k"])
    assert std.startswith('MERGE INTO t t USING s s ON t.k = s."k"')
    my = merge_statement("t", "s", ["k", "v"], ["k"], dialect="mysql")
    assert "ON DUPLICATE KEY UPDATE v = VALUES(v)" in my


@pytest.fixture()
def derby(spark):
    """An embedded Derby database inside the Spark JVM: no server, no port."""
    path = os.path.join(tempfile.mkdtemp(prefix="derby-"), "db")
    url = f"jdbc:derby:{path};create=true"
    jvm = spark.sparkContext._jvm

    def connect():
        conn = jvm.java.sql.DriverManager.getConnection(url)
        conn.setAutoCommit(False)
        return conn

    conn = connect()
    st = conn.createStatement()
    st.executeUpdate(
        "CREATE TABLE t_order_result (order_no VARCHAR(64) DEFAULT '', currency VARCHAR(32) DEFAULT '', "
        "amount FLOAT DEFAULT 0, rmb_amount FLOAT DEFAULT 0, time TIMESTAMP)"
    )
    st.executeUpdate("CREATE TABLE t_result_v2 (order_no VARCHAR(64) NOT NULL PRIMARY KEY, rmb_amount INT)")
    st.executeUpdate(
        "CREATE TABLE t_links (doctor_uin INT NOT NULL, patient_uin INT NOT NULL, name VARCHAR(10), "
        "PRIMARY KEY (doctor_uin, patient_uin))"
    )
    conn.commit()
    conn.close()
    return url, connect


PROPS = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_jdbc_append_keeps_repeats(spark, derby):
    url, _ = derby
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(f"o{i}", "Euro", float(i), float(i), t) for i in range(7)]
    df = spark.createDataFrame(rows, schemas.ORDER_RESULT_APPEND)
    jdbc_append(df, url, "t_order_result", PROPS)
    jdbc_append(df, url, "t_order_result", PROPS)
    assert spark.read.jdbc(url, "t_order_result", properties=PROPS).count() == 14


def test_jdbc_upsert_replaces_rows_and_repeats_safely(spark, derby):
    url, connect = derby
    kw = dict(keys="order_no", connect=connect, order="seq", properties=PROPS, columns=["order_no", "rmb_amount"],
              staging_column_types="order_no VARCHAR(64)")
    jdbc_upsert(spark.createDataFrame(BATCH1, KV), url, "t_result_v2", **kw)
    jdbc_upsert(spark.createDataFrame(BATCH2, KV), url, "t_result_v2", **kw)
    read = lambda: {r["ORDER_NO"]: r["RMB_AMOUNT"] for r in spark.read.jdbc(url, "t_result_v2", properties=PROPS).collect()}
    assert read() == AFTER
    jdbc_upsert(spark.createDataFrame(BATCH2, KV), url, "t_result_v2", **kw)
    assert read() == AFTER


def test_jdbc_composite_key_rejects_a_repeated_pair_on_append(spark, derby):
    url, connect = derby
    schema = "doctor_uin int, patient_uin int, name string"
    jdbc_append(spark.createDataFrame([(1, 1, "x"), (1, 2, "y")], schema), url, "t_links", PROPS)
    with pytest.raises(Exception):
        jdbc_append(spark.createDataFrame([(1, 1, "z")], schema), url, "t_links", PROPS)
    jdbc_upsert(
        spark.createDataFrame([(1, 1, "z")], schema), url, "t_links", ["doctor_uin", "patient_uin"], connect,
        properties=PROPS, casts={"name": "VARCHAR(10)"},
    )
    names = {(r["DOCTOR_UIN"], r["PATIENT_UIN"]): r["NAME"] for r in spark.read.jdbc(url, "t_links", properties=PROPS).collect()}
    assert names == {(1, 1): "z", (1, 2): "y"}
    assert F is not None


def test_streams_write_to_a_database(spark, derby):
    from golden import ARRIVAL_LEFT, write_feeds

    from tempora import stream_jobs

    url, connect = derby
    conn = connect()
    conn.createStatement().executeUpdate(
        "CREATE TABLE t_live (order_no VARCHAR(64) NOT NULL PRIMARY KEY, currency VARCHAR(32), amount INT, rmb_amount INT, o_time TIMESTAMP)"
    )
    conn.commit()
    conn.close()
    data = tempfile.mkdtemp(prefix="golden-")
    write_feeds(spark, data)
    keyed = {"url": url, "table": "t_live", "connect": connect, "properties": PROPS,
             "casts": {"currency": "VARCHAR(32)"}, "staging_column_types": "order_no VARCHAR(64)"}
    found = stream_jobs.convert_and_upsert_stream(spark, data, files_per_batch=1, jdbc=keyed)
    assert {r["ORDER_NO"]: r["RMB_AMOUNT"] for r in found.collect()} == ARRIVAL_LEFT
    appended = {"url": url, "table": "t_order_result", "properties": PROPS}
    found = stream_jobs.convert_and_append_stream(spark, data, files_per_batch=1, jdbc=appended)
    assert {r["ORDER_NO"] for r in found.collect()} == {"o2", "o3", "o4", "o6", "o7", "o9", "o10"}


def test_a_replayed_micro_batch_appends_nothing(spark, derby):
    url, connect = derby
    target = {"url": url, "table": "t_order_result", "connect": connect, "properties": PROPS,
              "casts": {"order_no": "VARCHAR(64)", "currency": "VARCHAR(32)"}}
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(f"o{i}", "Euro", float(i), None, t) for i in range(7)], schemas.ORDER_RESULT_APPEND)
    for run, batch_id in [("first", 0), ("first", 0), ("first", 1), ("it's another", 0), ("it's another", 0)]:
        append_once(rows, target, run, batch_id)
    assert spark.read.jdbc(url, "t_order_result", properties=PROPS).count() == 21


def test_append_stream_into_a_database_survives_a_replay(spark, derby):
    """The job dies after its rows are in the database and before its checkpoint knows."""
    from golden import write_feeds

    from tempora import stream_jobs

    url, connect = derby
    data, run = tempfile.mkdtemp(prefix="golden-"), tempfile.mkdtemp(prefix="golden-run-")
    target = {"url": url, "table": "t_order_result", "connect": connect, "properties": PROPS,
              "casts": {"order_no": "VARCHAR(64)", "currency": "VARCHAR(32)"}}
    write_feeds(spark, data)

    def die_once(*args):
        append_once(*args)
        raise OSError("made up: the driver is gone")

    with mock.patch.object(stream_jobs, "append_once", die_once), pytest.raises(Exception):
        stream_jobs.convert_and_append_stream(spark, data, files_per_batch=1, location=run, jdbc=target)
    for _ in range(2):
        found = stream_jobs.convert_and_append_stream(spark, data, files_per_batch=1, location=run, jdbc=target)
        assert sorted(r["ORDER_NO"] for r in found.collect()) == ["o10", "o2", "o3", "o4", "o6", "o7", "o9"]
