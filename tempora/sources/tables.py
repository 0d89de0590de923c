"""Readers of the feeds with fixed schemas, for batch and for streams.

A reader compares the stored schema with the declared one and refuses a
difference instead of casting, so a producer that changes a type is caught at
the boundary rather than deep inside a join.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tempora.session import new_location
from tempora.sources import schemas


class SchemaMismatch(ValueError):
    """The stored columns or types differ from the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as Parquet under a data directory."""
    return os.path.join(data_dir, f"{name}.parquet")


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise SchemaMismatch unless names, order and types agree exactly."""
    if _shape(found) != _shape(declared):
        raise SchemaMismatch(
            f"{what}: stored schema {_shape(found)} differs from the declared {_shape(declared)}"
        )


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at `path` with a declared schema, refusing any difference.

    Only the file footers are consulted for the check; the scan itself is
    declared with `schema`, so Spark infers nothing and prunes columns and
    pushes filters as usual.
    """
    found = spark.read.parquet(path).schema
    check_schema(found, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables (see `schemas.TABLES`) from a data directory."""
    return read_table(spark, table_path(data_dir, name), schemas.TABLES[name])


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order feed (`order_feed`) under a data directory."""
    return read_feed(spark, data_dir, "order_feed")


def read_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The append-only rate history (`rate_feed`) under a data directory."""
    return read_feed(spark, data_dir, "rate_feed")


def read_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known currency codes (`currencies`) under a data directory."""
    return read_feed(spark, data_dir, "currencies")


def read_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prior content of the keyed result table (`order_result_store`) under a data directory."""
    return read_feed(spark, data_dir, "order_result_store")


def read_care_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The doctor and patient relation changes (`care_links`) under a data directory."""
    return read_feed(spark, data_dir, "care_links")


def register(df: DataFrame, name: str) -> DataFrame:
    """Publish a frame under a name so SQL text can query it; returns the frame."""
    df.createOrReplaceTempView(name)
    return df


def read_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Open Parquet at `path` as a stream with a declared schema.

    `path` is a folder whose files arrive over time, or a single file, which
    is then watched in its folder through a file-name filter. A file source
    needs its schema up front; the files present are checked against it so a
    mismatch fails before the query starts.
    """
    single = False
    try:
        found = spark.read.parquet(path)
    except AnalysisException as err:  # the folder may come, or get its first file, later
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
    else:
        check_schema(found.schema, schema, path)
        single = [os.path.basename(file) for file in found.inputFiles()] == [os.path.basename(path)]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if single:
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_feed(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream one of the known tables from a data directory."""
    return read_stream(spark, table_path(data_dir, name), schemas.TABLES[name], max_files_per_trigger)


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """Parquet at `path`, or None where nothing was written yet; any other failure to read is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stored_first(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to the shared folder and read it back.

    For a small table reduced from a large one: Spark estimates a reduction by its
    input, but knows the size of a file, and so joins it without shuffling the other side.
    """
    path = new_location(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
