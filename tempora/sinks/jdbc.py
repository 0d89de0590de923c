"""JDBC sinks: batched append, and upsert through a staging table plus one MERGE.

Rows travel from the executors in parallel with Spark's JDBC writer; only the
final statement is issued from the driver, through a connection the caller
supplies (`connect`), so no private Spark handle is needed.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tempora.operators.reduce import _names, last_by

# Rows per JDBC batch of the append job.
APPEND_BATCH_ROWS = 5


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_rows: int = APPEND_BATCH_ROWS,
    partitions: int | None = None,
) -> None:
    """Insert rows in batches of `batch_rows`; no key, so repeats are kept."""
    out = df.repartition(partitions) if partitions else df
    out.write.option("batchsize", batch_rows).jdbc(url, table, mode="append", properties=properties or {})


def append_once(df: DataFrame, target: dict, run: str, batch_id: int) -> None:
    """Append a micro-batch to a database table exactly once, however often it is replayed.

    `target` has url, table, connect and optional properties. The rows are written to the table
    `<table>_staging`. One transaction then inserts them and the batch into the ledger
    `<table>_batches`, unless the ledger has that batch of the job `run` already.
    """
    url, table, properties = target["url"], target["table"], target.get("properties") or {}
    staging, ledger = f"{table}_staging", f"{table}_batches"
    df.write.option("batchsize", APPEND_BATCH_ROWS).mode("overwrite").jdbc(url, staging, properties=properties)
    none = df.sparkSession.createDataFrame([], "run_name STRING, batch_id BIGINT")
    none.write.mode("ignore").option("createTableColumnTypes", "run_name VARCHAR(255)").jdbc(url, ledger, properties=properties)
    casts = target.get("casts") or {}
    quoted = [f's."{c}"' for c in df.columns]
    values = ", ".join(f"CAST({ref} AS {casts[c]})" if c in casts else ref for c, ref in zip(df.columns, quoted))
    this = "'{}'".format(run.replace("'", "''"))
    known = f'SELECT 1 FROM {ledger} l WHERE l."run_name" = {this} AND l."batch_id" = {int(batch_id)}'
    _in_transaction(target["connect"], [
        f"INSERT INTO {table} ({', '.join(df.columns)}) SELECT {values} FROM {staging} s WHERE NOT EXISTS ({known})",
        f'INSERT INTO {ledger} ("run_name", "batch_id") VALUES ({this}, {int(batch_id)})',
    ])


def merge_statement(
    target: str,
    staging: str,
    columns: Sequence[str],
    keys: Sequence[str],
    dialect: str = "standard",
    casts: dict[str, str] | None = None,
) -> str:
    """The statement that upserts the staging table into the target.

    `standard` is SQL:2003 MERGE (Derby, PostgreSQL 15+, SQL Server, Oracle);
    `mysql` uses INSERT ... ON DUPLICATE KEY UPDATE, which relies on the
    target's primary key. `casts` maps staging columns to the target's SQL
    type where the writer stored them differently (Spark writes strings to
    Derby as CLOB).
    """
    cols = list(columns)
    casts = casts or {}

    def src(c: str) -> str:
        # Spark's JDBC writer creates the staging columns as quoted identifiers.
        ref = f's."{c}"'
        return f"CAST({ref} AS {casts[c]})" if c in casts else ref

    if dialect == "mysql":
        updates = ", ".join(f"{c} = VALUES({c})" for c in cols if c not in keys)
        return (
            f"INSERT INTO {target} ({', '.join(cols)}) SELECT {', '.join(cols)} FROM {staging} "
            f"ON DUPLICATE KEY UPDATE {updates}"
        )
    on = " AND ".join(f"t.{k} = {src(k)}" for k in keys)
    updates = ", ".join(f"{c} = {src(c)}" for c in cols if c not in keys)
    return (
        f"MERGE INTO {target} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {updates} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({', '.join(src(c) for c in cols)})"
    )


def jdbc_upsert(
    df: DataFrame,
    url: str,
    target: str,
    keys: str | Sequence[str],
    connect: Callable[[], object],
    order: str | Sequence[str] | None = None,
    properties: dict[str, str] | None = None,
    staging: str | None = None,
    dialect: str = "standard",
    retries: int = 1,
    staging_column_types: str | None = None,
    columns: Sequence[str] | None = None,
    casts: dict[str, str] | None = None,
) -> None:
    """Upsert rows by `keys`: the last row per key (by `order`) replaces the stored row whole.

    The batch is reduced per key, written in parallel to a staging table,
    then merged in one statement inside a transaction. A failed merge is
    retried up to `retries` more times; the statement is idempotent, so a
    repeated batch changes nothing. `connect` returns a DB-API or JDBC
    connection with `cursor()`/`createStatement()`, `commit()` and `close()`.
    """
    keys = _names(keys)
    staging = staging or f"{target}_staging"
    batch = last_by(df, keys, order) if order else df
    if columns is not None:
        batch = batch.select(*columns)
    writer = batch.write.mode("overwrite").option("truncate", "true")
    if staging_column_types:
        writer = writer.option("createTableColumnTypes", staging_column_types)
    writer.jdbc(url, staging, properties=properties or {})
    stmt = merge_statement(target, staging, batch.columns, keys, dialect, casts)
    _in_transaction(connect, [stmt], retries)


def _in_transaction(connect: Callable[[], object], statements: Sequence[str], retries: int = 1) -> None:
    """Run statements in one transaction; a failed one is rolled back and tried up to `retries` more times."""
    attempt = 0
    while True:
        conn = connect()
        try:
            for statement in statements:
                _execute(conn, statement)
            conn.commit()
            return
        except Exception:
            try:
                conn.rollback()
            except Exception:
                pass
            attempt += 1
            if attempt > retries:
                raise
            time.sleep(min(2**attempt, 10))
        finally:
            conn.close()


def upsert_into(df: DataFrame, target: dict, keys: str | Sequence[str], order: str | None, columns: Sequence[str]) -> None:
    """`jdbc_upsert` into a target given as one dict, as jobs take it.

    `url`, `table` and `connect` are required; `properties`, `dialect`, `casts`
    and `staging_column_types` are passed on where present.
    """
    options = {k: target[k] for k in ("properties", "dialect", "casts", "staging_column_types") if target.get(k)}
    jdbc_upsert(df, target["url"], target["table"], keys, target["connect"], order=order, columns=columns, **options)


def read_target(spark: SparkSession, target: dict) -> DataFrame:
    """The database table that a job wrote to."""
    return spark.read.jdbc(target["url"], target["table"], properties=target.get("properties") or {})


def _execute(conn, stmt: str) -> None:
    # A JDBC connection (createStatement) is tried first: Java object proxies
    # report every attribute, DB-API connections have no createStatement.
    if hasattr(conn, "createStatement"):
        st = conn.createStatement()
        st.executeUpdate(stmt)
        st.close()
    else:
        cur = conn.cursor()
        cur.execute(stmt)
