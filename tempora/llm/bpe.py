"""Byte-level BPE encoding of texts of any length, and its inverse."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempora.llm.batches import ready_workers, by_bytes, strings
from tempora.llm.pieces import SPLIT_PATTERN, encode_ids, id_encoder, rank_encoding


def encode_documents(
    documents: DataFrame, vocabulary: str, chunk_chars: int = 1 << 15, overlap_chars: int = 1 << 9, block_bytes: int = 1 << 20
) -> DataFrame:
    """Encode every text by a rank file: (doc_id, row, part, whole, ids), ids as little-endian unsigned 32-bit integers.

    A text of up to `chunk_chars` characters is one part, marked `whole`. A longer
    one is cut into chunks that overlap by `overlap_chars`, and other tasks share
    the work: each chunk is split into pre-tokens on its own, which may start out of
    step with the text but soon falls into it. Two neighbours are stitched at the
    first pre-token boundary behind a visible character that both found in their
    overlap; neighbours without one are joined. White space is never last in a part,
    as how it splits depends on what follows. The texts between the stitches are then
    encoded as parts. The parts of one row share `row` and follow each other by `part`.

    A null or empty text gives one part without ids. Ids may be null or repeat.
    """
    ready_workers(documents.sparkSession)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    short = F.length("text") <= chunk_chars

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = id_encoder(vocabulary)
        for block in by_bytes(batches, "text", block_bytes):
            ids, ends = encode_ids(encoder, strings(block["text"]))
            encoded = pa.array([ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())
            yield pa.record_batch([block["doc_id"], block["row"], block["part"], encoded], ["doc_id", "row", "part", "ids"])

    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, row long, part int, ids binary"
    whole = rows.where(short).withColumn("part", F.lit(0)).mapInArrow(encode, schema).withColumn("whole", F.lit(True))
    long = _stitched(rows.where(~short), chunk_chars, overlap_chars).mapInArrow(encode, schema).withColumn("whole", F.lit(False))
    return whole.unionByName(long)


def _stitched(rows: DataFrame, size: int, overlap: int) -> DataFrame:
    """Cut long texts where the pre-tokens of overlapping chunks fall into step."""
    last = F.floor((F.length("text") - 1) / size).cast("int")
    chunks = rows.select("*", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("chunk")).select(
        "doc_id", "row", "chunk", "last", F.substring("text", F.col("chunk") * size + 1, F.lit(size + overlap)).alias("text")
    )

    @F.pandas_udf("struct<head: array<int>, tail: array<int>>")
    def boundaries(texts: pd.Series) -> pd.DataFrame:
        pattern = regex.compile(SPLIT_PATTERN)
        heads, tails = [], []
        for text in texts:
            # The last match is left out: the text behind the chunk could make it longer.
            ends = [match.end() for match in pattern.finditer(text)][:-1]
            ends = [end for end in ends if not text[end - 1].isspace()]
            heads.append([end for end in ends if end < overlap])
            tails.append([end - size for end in ends if end >= size])
        return pd.DataFrame({"head": heads, "tail": tails})

    order = Window.partitionBy("row").orderBy("chunk")
    found = chunks.repartition("row", "chunk").withColumn("ends", boundaries("text"))
    stitched = found.withColumn("stitch", F.array_min(F.array_intersect("ends.tail", F.lead("ends.head").over(order))))
    started = stitched.withColumn("start", F.lag("stitch").over(order)).withColumn(
        "part", F.count("start").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    )
    start, end = F.coalesce("start", F.lit(0)), F.coalesce("stitch", F.lit(0)) + size
    own = F.substring("text", start + 1, end - start)
    joined = started.groupBy("doc_id", "row", "part").agg(F.sort_array(F.collect_list(F.struct("chunk", own.alias("text")))).alias("own"))
    return joined.select("doc_id", "row", "part", F.array_join("own.text", "").alias("text"))


def decode_parts(parts: DataFrame, vocabulary: str) -> DataFrame:
    """Add `decoded`: the raw bytes that the ids of each part stand for. The bytes of a text are those of its parts, joined."""

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        encoding = rank_encoding(vocabulary)
        return ids.map(lambda raw: encoding.decode_bytes(memoryview(raw).cast("I").tolist()))

    return parts.withColumn("decoded", decode("ids"))


def text_digests(parts: DataFrame) -> DataFrame:
    """One row per text: doc_id, n_tokens, ids_sha256, decoded_sha256. Only texts of several parts are brought together."""

    def digest(rows: DataFrame) -> DataFrame:
        return rows.select(
            "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
        )

    several = parts.where("not whole").groupBy("doc_id", "row").agg(
        F.sort_array(F.collect_list(F.struct("part", F.hex("ids").alias("ids"), F.hex("decoded").alias("decoded")))).alias("parts")
    )
    joined = several.select("doc_id", *(F.unhex(F.array_join(f"parts.{name}", "")).alias(name) for name in ("ids", "decoded")))
    return digest(parts.where("whole")).unionByName(digest(joined))
