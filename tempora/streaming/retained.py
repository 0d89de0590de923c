"""Rows that a streaming job keeps from micro-batch to micro-batch, as Parquet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# So many folders are merged into one.
_MERGED = 8


class Retained:
    """Rows kept in one folder for each micro-batch, so that a replayed one replaces its own.

    Every 8th micro-batch takes over the rows of the 8 before it, every 64th those of
    64, and so on. So few folders hold all rows, and a row is rarely rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, partition_by: str | None = None):
        self.spark, self.folder, self.schema, self.partition_by = spark, folder, schema, partition_by

    def keep(self, rows: DataFrame, batch_id: int, needed: Column | None = None) -> None:
        """Keep a micro-batch's rows; of earlier ones that are merged with them, those still `needed`."""
        earlier = self._folders(batch_id - 1, self._merged_after(batch_id), needed)
        writer = rows.select(*self.schema.fieldNames()).unionByName(earlier).write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        writer.parquet(f"{self.folder}/batch={batch_id}")

    def rows(self, batch_id: int, needed: Column | None = None) -> DataFrame:
        """The rows kept by all micro-batches up to `batch_id` that are still `needed`."""
        return self._folders(batch_id, -1, needed)

    @staticmethod
    def _merged_after(batch_id: int) -> int:
        """The last micro-batch whose rows are not in the folder of `batch_id`."""
        size = 1
        while (batch_id + 1) % (size * _MERGED) == 0:
            size *= _MERGED
        return batch_id - size

    def _folders(self, batch_id: int, after: int, needed: Column | None) -> DataFrame:
        found = self.spark.createDataFrame([], self.schema)
        paths = []
        while batch_id > after:
            paths.append(f"{self.folder}/batch={batch_id}")
            batch_id = self._merged_after(batch_id)
        if self.partition_by:  # folders with partitions of their own are read one by one
            for path in paths:
                found = found.unionByName(self.spark.read.schema(self.schema).parquet(path).select(*self.schema.fieldNames()))
        elif paths:
            found = self.spark.read.schema(self.schema).parquet(*paths)
        return found if needed is None else found.where(needed)
