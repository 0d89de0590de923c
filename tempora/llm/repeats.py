"""Removal of passages that occur more than once in a corpus, by seed and extend."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.batches import by_bytes, ready_workers, same_document, strings, text_bytes, text_key
from tempora.llm.words import find_words, mix, range_hashes
from tempora.session import new_location

_BLOCK = 1 << 19


def remove_repeats(documents: DataFrame, length: int = 35, seed_words: int = 12) -> DataFrame:
    """Remove every word covered by `length` words in a row that also start anywhere else.

    The text loses those words and the white space behind each. Added are n_words,
    n_removed and kept_words (the words that stay, joined by one space); other columns
    stay, but for any with these names before. Words are runs of anything but space, tab
    and line ends, compared as they are. All copies of a passage go, the first one too,
    so drop whole copies before.

    A null text has no words and becomes empty. Ids may be null or repeat; fully
    repeated rows are copies of each other.
    """
    added = ["n_words", "n_removed", "kept_words"]
    text = F.coalesce("text", F.lit(""))
    own = [name for name in documents.columns if name not in ("text", "text_key", *added)]
    rows = documents.select(*(F.col(f"`{name}`") for name in own), text.alias("text"), text_key(text).alias("text_key"))
    spans = repeated_spans(rows.select("doc_id", "text", "text_key"), length, seed_words)
    spans = spans.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set(F.struct("low", "high"))).alias("spans"))
    cut = F.arrow_udf(_cut, "struct<text: string, n_words: long, n_removed: long, kept_words: string>")
    left = rows.join(spans, same_document(rows, spans), "left")
    left = left.select(*(rows[f"`{name}`"] for name in own), cut(rows["text"], spans["spans"]).alias("_cut"))
    return left.select(*(F.col(f"`{name}`") for name in own), *(F.col(f"_cut.{name}").alias(name) for name in ("text", *added)))


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Take the words in `spans` (low, high) out of each text."""
    counts, removed, kept, left = [], [], [], []
    for block in by_bytes([pa.record_batch([texts, spans], ["text", "spans"])], "text", _BLOCK):
        raw, ends = text_bytes(strings(block["text"]))
        words = find_words(raw, ends)
        for text, own in enumerate(block["spans"].to_pylist()):
            first, until = words.bounds[text], words.bounds[text + 1]
            whole = raw[ends[text] : ends[text + 1]].tobytes()
            gone = np.zeros(until - first, bool)
            for span in own or ():
                gone[span["low"] : span["high"]] = True
            left.append(_without(whole, words.starts[first:until] - ends[text], gone) if own else whole)
            kept.append(b" ".join(left[-1].split()))
            counts.append(len(gone))
            removed.append(int(gone.sum()))
    columns = [pa.array(left, pa.binary()).cast(pa.string()), pa.array(counts), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed", "kept_words"])


def _without(text: bytes, starts: np.ndarray, gone: np.ndarray) -> bytes:
    """The text without each removed word and the white space up to the next word."""
    after = np.append(starts, len(text))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    at, out = 0, []
    for a, b in zip(after[edges[::2]].tolist(), after[edges[1::2]].tolist()):
        out.append(text[at:a])
        at = b
    return b"".join([*out, text[at:]])


def repeated_spans(rows: DataFrame, length: int, seed_words: int) -> DataFrame:
    """Word ranges (doc_id, text_key, low, high) that windows of `length` words found elsewhere cover.

    The seed of a window is its run of `seed_words` words with the smallest hash
    (the first, if several are equal), so equal windows share a seed. Successive
    windows of a document with one seed form a block: the seed extended both ways as
    far as its windows reach. Blocks meet by seed:

    * Blocks that are equal as a whole are copies: all of their windows repeat.
    * Different blocks of one seed overlap in part. Each kind of block takes part
      once, however many copies it has, and its windows are compared one by one.

    Groups are only ever counted, so a passage in a third of all documents costs
    no more than its own occurrences. Hashes that decide have 128 bits.
    """
    spark = rows.sparkSession
    ready_workers(spark)
    kind = rows.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in by_bytes(batches, "text", _BLOCK):
            raw, texts = text_bytes(strings(block["text"]))
            words = find_words(raw, texts)
            seed, low, high, own = _blocks(words.hashes, words.bounds, length, seed_words)
            text = np.searchsorted(words.bounds, low, "right") - 1
            start = words.bounds[text]
            columns = [pa.array(x.view(np.int64)) for x in (seed, own)] + [pa.array((x - start).astype(np.int32)) for x in (low, high)]
            ids = pa.array(text)
            yield pa.record_batch([block["doc_id"].take(ids), block["text_key"].take(ids), *columns], ["doc_id", "text_key", "seed", "block", "low", "high"])

    location = new_location(spark, "seeds")
    rows.mapInArrow(find, f"doc_id {kind}, text_key long, seed long, block long, low int, high int").write.parquet(f"{location}/all")
    every = spark.read.parquet(f"{location}/all")
    again = every.groupBy("seed").agg(F.count("*").alias("found"), F.min("block").alias("least"), F.max("block").alias("most")).where("found > 1")
    # Counts are written before they are joined: Spark splits a hot key only between plain shuffles.
    again.select("seed", (F.col("least") < F.col("most")).alias("mixed")).write.parquet(f"{location}/again")
    every.join(spark.read.parquet(f"{location}/again"), "seed").write.parquet(f"{location}/shared")
    blocks = spark.read.parquet(f"{location}/shared")

    place = F.struct("doc_id", "text_key", "low", "high")
    counted = blocks.groupBy("seed", "block").agg(F.count("*").alias("copies"), F.min(place).alias("place"), F.first("mixed").alias("mixed"))
    counted.write.parquet(f"{location}/kinds")
    kinds = spark.read.parquet(f"{location}/kinds")
    copied = kinds.where("copies > 1").select("seed", "block")
    whole = blocks.join(copied, ["seed", "block"], "left_semi").select("doc_id", "text_key", "low", "high")
    partly = kinds.where("mixed").select("place.*", "seed", (F.col("copies") > 1).alias("copied"))
    wanted = partly.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("low", "high", "seed", "copied")).alias("blocks"))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in by_bytes(batches, "text", _BLOCK):
            raw, texts = text_bytes(strings(block["text"]))
            words = find_words(raw, texts)
            asked = block["blocks"]
            each, counts = asked.flatten(), asked.value_lengths().to_numpy()
            text = np.repeat(np.arange(len(counts)), counts)
            low, high = (each.field(i).to_numpy() + words.bounds[text] for i in (0, 1))
            windows = high - low - length + 1
            of = np.repeat(np.arange(len(low)), windows)
            start = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows) + low[of]
            hashes = range_hashes(words.hashes, start, start + length)
            ids, of_arrow = pa.array(text[of]), pa.array(of)
            yield pa.record_batch(
                [block["doc_id"].take(ids), block["text_key"].take(ids), each.field(2).take(of_arrow), each.field(3).take(of_arrow),
                 pa.array(hashes.view(np.int64)), pa.array((start - words.bounds[text[of]]).astype(np.int32))],
                ["doc_id", "text_key", "seed", "copied", "hash", "low"],
            )

    asked = rows.join(wanted, same_document(rows, wanted)).select(rows["doc_id"], rows["text_key"], rows["text"], wanted["blocks"])
    windows = asked.mapInArrow(extend, f"doc_id {kind}, text_key long, seed long, copied boolean, hash long, low int")
    again = windows.groupBy("seed", "hash").agg(F.count("*").alias("found")).where("found > 1").select("seed", "hash")
    part = windows.where("not copied").join(again, ["seed", "hash"], "left_semi")
    return whole.unionByName(part.select("doc_id", "text_key", "low", (F.col("low") + length).alias("high")))


def _blocks(words: np.ndarray, bounds: np.ndarray, length: int, seed_words: int) -> tuple[np.ndarray, ...]:
    """Seed, first word, end and hash of every block of windows with one seed."""
    starts, ends = bounds[:-1], bounds[1:]
    windows = np.maximum(ends - starts - length + 1, 0)
    text = np.repeat(np.arange(len(starts)), windows)
    window = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows) + starts[text]
    if not len(window):
        return tuple(np.zeros(0, kind) for kind in (np.uint64, np.int64, np.int64, np.uint64))
    every = np.arange(len(words) - seed_words + 1)
    seeds = range_hashes(words, every, every + seed_words)
    span, reach = length - seed_words + 1, 1
    best = every
    while reach < span:  # best[i]: the smallest of the `reach` seeds from i on
        step = min(reach, span - reach)
        near, far = best[: len(best) - step], best[step:]
        best = np.where(seeds[far] < seeds[near], far, near)
        reach += step
    seed = best[window]
    first = np.ones(len(window), bool)
    first[1:] = (seed[1:] != seed[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(first)
    low, high = window[at], window[np.append(at[1:], len(window)) - 1] + length
    own = mix(range_hashes(words, low, high) ^ mix((seed[at] - low).astype(np.uint64)))
    return seeds[seed[at]], low, high, own
