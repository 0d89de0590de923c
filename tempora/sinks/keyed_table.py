"""A table keyed by columns, kept as Parquet in shared storage, with upserts.

Parquet tables cannot `MERGE`. Here the rows lie in partitions by a hash of
their key, and an upsert rewrites only the partitions its keys fall into:

1. the new content of those partitions is written to the folder `staged`;
2. the one-row table `pending` says that it is complete;
3. Spark's dynamic partition overwrite puts it in place of the old partitions;
4. `pending` says that this is done.

Until the last step the staged copy stands in for its partitions, for readers and
for the next merge, which puts it in place first. A failure between any two steps
therefore loses nothing, and merging the same changes again changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.operators.reduce import _names
from tempora.sources.tables import read_if_present

# Rows that a partition should hold.
ROWS_PER_PARTITION = 1_000_000

_PART = "key_hash"


class KeyedTable:
    """Upsertable table at `location` with a fixed schema and a key; one writer at a time."""

    def __init__(
        self, spark: SparkSession, location: str, schema: T.StructType, keys: str | Sequence[str],
        rows_per_partition: int = ROWS_PER_PARTITION,
    ):
        self.spark, self.location, self.schema, self.keys = spark, location, schema, _names(keys)
        self.rows_per_partition = rows_per_partition
        self._stored = T.StructType([*schema.fields, T.StructField(_PART, T.IntegerType())])

    # -- reading ----------------------------------------------------------
    def exists(self) -> bool:
        """True once a first content was written whole."""
        return self._layout() is not None

    def read(self) -> DataFrame:
        """The content as it stands now; call again to see later merges. Empty before the first write."""
        return self._content().select(*self.schema.fieldNames())

    def _layout(self) -> tuple[int, str] | None:
        """Number of partitions and the folder that holds them; of several layouts the one with most counts."""
        made = read_if_present(self.spark, f"{self.location}/made", "partitions INT, folder STRING")
        row = None if made is None else made.orderBy(F.desc("partitions")).first()
        return None if row is None else (row["partitions"], f"{self.location}/{row['folder']}")

    def _pending(self) -> list[int]:
        """Partitions whose new content is complete in `staged` and not yet in place."""
        pending = read_if_present(self.spark, f"{self.location}/pending", "partitions ARRAY<INT>")
        row = None if pending is None else pending.first()
        return row[0] if row else []

    def _content(self) -> DataFrame:
        layout = self._layout()
        if layout is None:
            return self.spark.createDataFrame([], self._stored)
        rows = self.spark.read.schema(self._stored).parquet(layout[1])
        pending = self._pending()
        if not pending:
            return rows
        return rows.where(~F.col(_PART).isin(pending)).unionByName(self._staged())

    def _staged(self) -> DataFrame:
        return self.spark.read.schema(self._stored).parquet(f"{self.location}/staged")

    # -- writing ----------------------------------------------------------
    def merge(
        self, changes: DataFrame, order: str | Sequence[str] | None = None, newer_wins: bool = False,
        initial: DataFrame | None = None,
    ) -> None:
        """Upsert: per key, the last change (by `order`) replaces the stored row whole.

        NULLs in a change overwrite stored values; rows of other keys stay as they
        are. With `newer_wins`, a stored row with a greater `order` is kept instead, so a
        change arriving late cannot undo a later one (the order columns are then part of
        the table). `initial` is the content that the table starts from if it does not exist yet.
        """
        order = _names(order) if order else []
        ranked = self._ranked(changes, order, newer_wins, changed=True)
        if not self.exists():
            start = self.spark.createDataFrame([], self.schema) if initial is None else initial
            self._create(self._last(self._ranked(start, order, newer_wins, changed=False).unionByName(ranked)))
            return
        self.recover()
        partitions, _ = self._layout()
        ranked = ranked.withColumn(_PART, self._part_of(partitions))
        touched = [0]
        if partitions > 1:  # stored first, as they are read twice
            ranked.write.mode("overwrite").parquet(f"{self.location}/changes")
            ranked = self.spark.read.schema(ranked.schema).parquet(f"{self.location}/changes")
            touched = sorted(row[0] for row in ranked.select(_PART).distinct().collect())  # numbers of partitions, not rows
        if touched:
            stored = self._content().where(F.col(_PART).isin(touched))
            merged = self._last(self._ranked(stored, order, newer_wins, False, _PART).unionByName(ranked))
            self._write(merged, "staged")
            self._mark(touched)
            self._put_in_place()
            self._grow(partitions)

    def recover(self) -> None:
        """Put in place what a merge that failed had staged. Writers that merge what they `read` call this first."""
        if self._pending():
            self._put_in_place()

    def _ranked(self, rows: DataFrame, order: Sequence[str], newer_wins: bool, changed: bool, *keep: str) -> DataFrame:
        """The table's columns, and `_rank`, by which one row of each key is chosen; NULLs rank lowest."""
        types = dict(rows.dtypes)
        of_order = [
            F.unix_micros(name) if types.get(name) == "timestamp" else (F.col(name) if name in types else F.lit(None)).cast("long")
            for name in order
        ]
        rank = [*of_order, F.lit(changed)] if newer_wins else [F.lit(changed), *of_order]
        columns = [F.col(f.name).cast(f.dataType) for f in self.schema.fields]
        return rows.select(*columns, *keep, F.struct(*(part.alias(f"_{i}") for i, part in enumerate(rank))).alias("_rank"))

    def _last(self, ranked: DataFrame) -> DataFrame:
        """The highest-ranking row of each key."""
        names = [name for name in ranked.columns if name != "_rank"]
        return ranked.groupBy(*self.keys).agg(F.max_by(F.struct(*names), "_rank").alias("_row")).select("_row.*")

    def _part_of(self, partitions: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(partitions)).cast("int")

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows.repartition(_PART).write.mode("overwrite").partitionBy(_PART).parquet(f"{self.location}/{folder}")

    def _create(self, content: DataFrame) -> None:
        """First content, written as one partition. The table counts as absent until that is done, so a failed attempt is done over."""
        content.write.mode("overwrite").parquet(f"{self.location}/rows-1/{_PART}=0")
        self._use(1)
        self._grow(1)

    def _grow(self, partitions: int) -> None:
        """Deal the rows out to more partitions once these have become twice as large as they should be."""
        rows = self.read()
        count = rows.count()
        if count > 2 * partitions * self.rows_per_partition:
            more = -(-count // self.rows_per_partition)
            self._write(rows.withColumn(_PART, self._part_of(more)), f"rows-{more}")
            self._use(more)

    def _use(self, partitions: int) -> None:
        """Readers and writers turn to a layout when its entry is complete; files of earlier ones are left."""
        entry = self.spark.createDataFrame([(partitions, f"rows-{partitions}")], "partitions INT, folder STRING")
        entry.write.mode("overwrite").parquet(f"{self.location}/made/entry={partitions}")

    def _mark(self, partitions: list[int]) -> None:
        row = self.spark.createDataFrame([(partitions,)], "partitions ARRAY<INT>")
        row.write.mode("overwrite").parquet(f"{self.location}/pending")

    def _put_in_place(self) -> None:
        """Overwrite the partitions that `staged` holds; done again after a failure, it gives the same table."""
        rows = self._staged().write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        rows.partitionBy(_PART).parquet(self._layout()[1])
        self._mark([])
