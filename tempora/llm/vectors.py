"""Near-duplicate vectors by random-hyperplane hashing, with every candidate verified."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.batches import group_ends, ready_workers, whole_groups
from tempora.llm.components import connected_components, meet_in_cells, star_links
from tempora.session import new_location


def hash_tables(vectors: int, similarity: float, missed: float, bucket_rows: int = 64) -> tuple[int, int]:
    """Bits of a signature and number of tables for so many vectors.

    Each doubling of the vectors adds a bit, so buckets keep their size. Two
    vectors agree in a bit with probability 1 - angle / pi, and enough tables are
    used to miss at most a share `missed` of the pairs just at `similarity`.
    """
    bits = min(30, max(4, round(math.log2(max(1, vectors) / bucket_rows))))
    agree = (1 - math.acos(similarity) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log(1 - agree))


def near_duplicates(vectors: DataFrame, similarity: float = 0.98, missed: float = 0.001, cell_rows: int = 1024) -> DataFrame:
    """Link vectors of one label whose cosine is at least `similarity`: vec_id, n_links, component_id, kept.

    Equal vectors are one row from here on, however many there are. Each gets a
    signature in several tables: on which side of random planes it lies. Vectors
    that share a label and a signature are compared in double precision, those of
    large buckets in blocks. A pair counts in the first table where it meets, and
    only as many links leave a task as it has vectors. `n_links` is the number of other
    vectors linked directly, `component_id` the smallest id reachable by links, and
    `kept` marks the vector with that id.

    Vectors that are null, of length zero, or have null or non-finite components,
    and those without a label, link with nothing. So do vectors of different
    lengths. A null id is kept as a vector without links of its own; rows that repeat an
    id link with each other and share a component.
    """
    spark = vectors.sparkSession
    ready_workers(spark)
    bits, tables = hash_tables(vectors.count(), similarity, missed)
    staged = new_location(spark, "signatures")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>"))
    rows.mapInArrow(_sign(bits, tables), "vec_id long, label string, digest binary, vector binary, signs array<int>").write.parquet(staged)
    signed = spark.read.parquet(staged)

    usable = signed.where("digest is not null and label is not null and vec_id is not null")
    distinct = usable.groupBy("label", "digest").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"), F.first("signs").alias("signs")
    )
    tabled = distinct.select(F.xxhash64("label").alias("kind"), "id", "copies", "vector", "signs", F.posexplode("signs").alias("table", "sign"))
    cells = meet_in_cells(tabled, ["kind", "table", "sign"], "id", cell_rows)
    order = ["kind", "table", "sign", "cell", "other"]
    compared = new_location(spark, "links")
    cells.repartition(*order).sortWithinPartitions(*order).mapInArrow(_compare(order, similarity), "a long, b long, links long").write.parquet(compared)
    links = spark.read.parquet(compared)

    counts = links.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("near"))
    groups = connected_components(links.where("b is not null").select("a", "b"))
    found = distinct.select("label", "digest", "id", "copies").join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
    found = found.select("label", "digest", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("group"))
    own = signed.select("vec_id", "label", "digest").join(found, ["label", "digest"], "left")
    own = own.select("vec_id", F.when(F.col("vec_id").isNotNull(), F.col("links")).alias("links"), F.when(F.col("vec_id").isNotNull(), F.col("group")).alias("group"))
    component = F.coalesce("group", "vec_id")
    return own.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def _sign(bits: int, tables: int):
    """Digest, bytes and signatures of every vector; null for those that can't be compared."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            digests, raw, signs = [], [], []
            for values in batch["embedding"]:
                vector = None if not values.is_valid else values.values.to_numpy(zero_copy_only=False).astype("<f8")
                if vector is None or not len(vector) or not np.isfinite(vector).all() or not vector.any():
                    digests.append(None), raw.append(None), signs.append(None)
                    continue
                if len(vector) not in planes:
                    planes[len(vector)] = np.random.default_rng(len(vector)).standard_normal((tables * bits, len(vector)))
                vector = vector / np.abs(vector).max()
                sides = (planes[len(vector)] @ vector > 0).reshape(tables, bits)
                digests.append(hashlib.blake2b(values.values.to_numpy(zero_copy_only=False).tobytes(), digest_size=16).digest())
                raw.append((vector / np.linalg.norm(vector)).tobytes())
                signs.append((sides @ (1 << np.arange(bits))).astype(np.int32))
            columns = [pa.array(digests, pa.binary()), pa.array(raw, pa.binary()), pa.array(signs, pa.list_(pa.int32()))]
            yield pa.record_batch([batch["vec_id"], batch["label"], *columns], ["vec_id", "label", "digest", "vector", "signs"])

    return sign


def _compare(order: list[str], similarity: float):
    """Compare the vectors of each cell: links per vector (b null) and links that span what is joined."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, order):
            table = table.combine_chunks()
            ids, copies, blocks = (table[name].to_numpy() for name in ("id", "copies", "block"))
            signs = np.array(table["signs"].to_pylist(), np.int32)
            sizes, raw = np.array([len(v) for v in table["vector"].to_pylist()]), table["vector"].to_pylist()
            near = np.zeros(len(ids), np.int64)
            left, right = [], []
            ends = group_ends(table, order)
            for start, end in zip(ends[:-1], ends[1:]):
                if end - start < 2:
                    continue
                for size in np.unique(sizes[start:end]):
                    at = start + np.flatnonzero(sizes[start:end] == size)
                    vectors = np.frombuffer(b"".join(raw[i] for i in at), "<f8").reshape(len(at), -1)
                    a, b = np.nonzero(np.triu(vectors @ vectors.T >= similarity, 1))
                    a, b = at[a], at[b]
                    if table["cell"][int(start)].as_py() != table["other"][int(start)].as_py():
                        apart = blocks[a] != blocks[b]
                        a, b = a[apart], b[apart]
                    turn = table["table"][int(start)].as_py()
                    first = ~(signs[a, :turn] == signs[b, :turn]).any(axis=1)
                    a, b = a[first], b[first]
                    np.add.at(near, a, copies[b])
                    np.add.at(near, b, copies[a])
                    if len(a):
                        nodes, roots = star_links(ids[a], ids[b])
                        left.append(nodes)
                        right.append(roots)
            some = np.flatnonzero(near)
            a = np.concatenate([ids[some], *left])
            b = pa.array(np.concatenate([np.zeros(len(some), np.int64), *right]), mask=np.arange(len(a)) < len(some))
            yield pa.record_batch([pa.array(a), b, pa.array(np.concatenate([near[some], np.zeros(len(a) - len(some), np.int64)]))], ["a", "b", "links"])

    return compare
