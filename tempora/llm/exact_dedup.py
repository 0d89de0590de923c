"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.session import new_location
from tempora.sources.tables import read_if_present


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


class DigestIndex:
    """The SHA-256 digests of all texts seen so far, with the document that stands for each.

    A Parquet table at `location`, bucketed and sorted by digest, so that new data
    is compared by a merge join that never reshuffles what is stored. The first load sets the
    number of buckets, one for each `rows_per_bucket` documents, and it is stored with the table.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None, rows_per_bucket: int = 2_000_000):
        self.spark, self.location, self.buckets, self.rows_per_bucket = spark, location, buckets, rows_per_bucket
        self.name = "digests_" + hashlib.md5(location.encode()).hexdigest()

    def _open(self, documents: int) -> None:
        """Declare the table, with the number of buckets it was made with."""
        made = read_if_present(self.spark, f"{self.location}/_buckets", "buckets INT")
        stored = None if made is None else made.first()
        if stored is None:
            buckets = self.buckets or max(1, -(-documents // self.rows_per_bucket))
            self.spark.createDataFrame([(buckets,)], "buckets INT").write.mode("overwrite").parquet(f"{self.location}/_buckets")
        self.buckets = buckets if stored is None else stored[0]
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{self.location}'"
        )

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, documents: DataFrame) -> DataFrame:
        """Judge a batch of documents and remember its new texts.

        Texts are equal when their UTF-8 bytes are; null counts as empty. Of equal
        texts in the batch the one with the largest doc_id stays, unless an earlier
        batch had the text: then none does. Returns one row per document: doc_id,
        keep_id, group_size (equal texts in the batch), kept, text_sha256.

        Null ids are smaller than all others. Of rows that repeat id and text, one is
        kept. Adding the same batch again, as after a failure, gives the same answer.
        """
        staged = new_location(self.spark, "digests")
        documents.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), _digest("text").alias("digest")).write.parquet(staged)
        rows = self.spark.read.parquet(staged)
        self._open(rows.count())
        groups = rows.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("top"), F.count("*").alias("group_size"))

        new = groups.join(self.table(), "digest", "left_anti").select("digest", F.col("top.doc_id").alias("keep_id"))
        new.repartition(self.buckets, "digest").write.insertInto(self.name)

        judged = groups.join(self.table(), "digest").select(
            "digest", "keep_id", "group_size", F.when(F.col("keep_id").eqNullSafe(F.col("top.doc_id")), F.col("top.row")).alias("stays")
        )
        written = new_location(self.spark, "judged")  # first, since Spark splits a hot digest only between plain shuffles
        judged.write.parquet(written)
        return rows.join(self.spark.read.parquet(written), "digest").select(
            "doc_id", "keep_id", "group_size", F.coalesce(F.col("row") == F.col("stays"), F.lit(False)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def keep_new(self, documents: DataFrame) -> DataFrame:
        """The documents that `add` keeps, with all their columns."""
        kept = self.add(documents).where("kept").select(F.col("doc_id").alias("_id"), F.unhex("text_sha256").alias("_digest"))
        rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), _digest("text").alias("digest"))
        found = rows.join(kept, rows["id"].eqNullSafe(kept["_id"]) & (rows["digest"] == kept["_digest"]), "left_semi")
        first = F.row_number().over(Window.partitionBy("id", "digest").orderBy("id"))
        return found.withColumn("number", first).where("number = 1").select("row.*")
