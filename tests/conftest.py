import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from tempora.session import recommended_conf

os.environ.setdefault("TZ", "UTC")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("tempora-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tempora-test-"))
    )
    for k, v in recommended_conf().items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


TABLES = ["order_feed", "rate_feed", "currencies", "order_result_store", "care_links"]


def _connect(data_dir: str | None = None) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    if data_dir:
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def duck(data_dir: str, sql: str):
    """Result of a DuckDB statement over the tables of `data_dir`, as an Arrow table."""
    return _connect(data_dir).execute(sql).to_arrow_table()


def _comparable(con, name: str) -> str:
    """Select list giving every column a type both engines agree on."""
    cols = con.execute(f"DESCRIBE {name}").fetchall()
    out = []
    for col, typ, *_ in cols:
        q = f'"{col}"'
        if typ.startswith("TIMESTAMP WITH TIME ZONE"):
            out.append(f"timezone('UTC', {q}) AS {q}")
        elif typ.startswith("TIMESTAMP"):
            out.append(f"CAST({q} AS TIMESTAMP) AS {q}")
        elif typ in ("FLOAT", "DOUBLE"):
            out.append(f"round(CAST({q} AS DOUBLE), 3) AS {q}")
        elif typ in ("TINYINT", "SMALLINT", "INTEGER", "BIGINT", "HUGEINT"):
            out.append(f"CAST({q} AS BIGINT) AS {q}")
        else:
            out.append(q)
    return ", ".join(out)


def assert_same(spark_df, expected) -> None:
    """The Spark frame and the expected rows are equal as multisets (order ignored)."""
    got = spark_df.toArrow()
    if isinstance(expected, pd.DataFrame):
        import pyarrow as pa

        expected = pa.Table.from_pandas(expected, preserve_index=False)
    assert got.column_names == expected.column_names, (got.column_names, expected.column_names)
    con = _connect()
    con.register("got_raw", got)
    con.register("exp_raw", expected)
    con.execute(f"CREATE TEMP VIEW got AS SELECT {_comparable(con, 'got_raw')} FROM got_raw")
    con.execute(f"CREATE TEMP VIEW exp AS SELECT {_comparable(con, 'exp_raw')} FROM exp_raw")
    n_got, n_exp = got.num_rows, expected.num_rows
    assert n_got == n_exp, f"{n_got} rows != {n_exp} expected"
    extra = con.execute("SELECT * FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM exp) LIMIT 5").fetchall()
    missing = con.execute("SELECT * FROM (SELECT * FROM exp EXCEPT ALL SELECT * FROM got) LIMIT 5").fetchall()
    assert not extra and not missing, f"unexpected rows {extra}; missing rows {missing}"
