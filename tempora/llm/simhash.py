"""Near-duplicate texts by SimHash fingerprints, joined in binary tries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.batches import by_bytes, group_ends, ready_workers, strings, text_key, whole_groups
from tempora.llm.components import connected_components, meet_in_cells, star_links
from tempora.session import new_location


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text: each bit is set if it is in over half of the shingles' hashes.

    A-Z are lower-cased, words are runs of anything but space, tab and line ends, and
    a shingle is that many words in a row joined by one space, hashed by XXH64 with seed 42.
    A shorter text is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()  # of bytes, both steps know ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends)], "<u8")
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(sum(1 << bit for bit in np.flatnonzero(2 * set_bits > len(hashes)).tolist()))


def near_duplicates(documents: DataFrame, shingle_words: int = 4, distance: int = 4, cell_rows: int = 20_000) -> DataFrame:
    """Group documents whose fingerprints differ in few bits: doc_id, fingerprint, component_id, text_key.

    `fingerprint` has 16 hexadecimal digits, and `component_id` is the smallest doc_id
    reachable by links of at most `distance` differing bits. `text_key` tells rows that
    repeat an id apart.

    Equal fingerprints are one from here on. The rest are joined in binary tries:
    two fingerprints within `distance` bits agree in at least one of `distance` + 1 runs
    of bits. For each run, the fingerprints are turned so that it comes first, and
    those that agree in it make a trie, which is joined with itself (`trie_join`).

    Null and empty texts have fingerprint 0 and link like any other. A null id is never
    a component unless all ids of the component are null; ids may repeat.
    """
    spark = documents.sparkSession
    ready_workers(spark)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in by_bytes(batches, "text", 1 << 20):
            prints = [fingerprint(text.encode(), shingle_words) for text in strings(block["text"]).to_pylist()]
            yield pa.record_batch([block["doc_id"], block["text_key"], pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "text_key", "print"])

    staged = new_location(spark, "fingerprints")
    documents.select(F.col("doc_id").cast("long"), "text", text_key("text").alias("text_key")).mapInArrow(
        sign, "doc_id long, text_key long, print long"
    ).write.parquet(staged)
    signed = spark.read.parquet(staged)
    distinct = signed.groupBy("print").agg(F.min("doc_id").alias("least"))

    edges = np.linspace(0, 64, distance + 2).round().astype(int).tolist()
    turns = F.array(*(F.struct(F.lit(run).alias("run"), _turned(F.col("print"), start).alias("turned"), F.lit(64 - end + start).alias("rest")) for run, (start, end) in enumerate(zip(edges[:-1], edges[1:]))))
    tries = distinct.select("print", F.explode(turns).alias("turn")).select(
        "print", "turn.run", "turn.turned", F.expr("shiftrightunsigned(turn.turned, turn.rest)").alias("head")
    )
    order = ["run", "head", "cell", "other"]
    cells = meet_in_cells(tries, ["run", "head"], "print", cell_rows)
    widths = [end - start for start, end in zip(edges[:-1], edges[1:])]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, order):
            yield from _join_tries(table.combine_chunks(), order, widths, distance)

    links = cells.repartition(*order).sortWithinPartitions(*order, "turned").mapInArrow(join, "a long, b long")
    groups = connected_components(links)
    joined = distinct.join(groups, F.col("print") == F.col("node"), "left").select("print", "least", F.coalesce("component", "print").alias("group"))
    # Each table is written before it is joined: Spark splits a hot key only between plain shuffles.
    location = new_location(spark, "groups")
    joined.write.parquet(f"{location}/prints")
    joined = spark.read.parquet(f"{location}/prints")
    joined.groupBy("group").agg(F.min("least").alias("component_id")).write.parquet(f"{location}/smallest")
    joined.join(spark.read.parquet(f"{location}/smallest"), "group").select("print", "component_id").write.parquet(f"{location}/found")
    found = spark.read.parquet(f"{location}/found")
    return signed.join(found, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", "text_key")


def _turned(bits, by: int):
    """A 64-bit integer rotated left."""
    return bits if not by else F.shiftleft(bits, by).bitwiseOR(F.shiftrightunsigned(bits, 64 - by))


def _join_tries(table: pa.Table, order: list[str], widths: list[int], distance: int) -> Iterator[pa.RecordBatch]:
    prints = table["print"].to_numpy()
    keys = table["turned"].to_numpy().view(np.uint64)
    ends = group_ends(table, order)
    runs = table["run"].to_numpy()[ends[:-1]]
    for run in np.unique(runs):
        own = runs == run
        for a, b in trie_join(keys, ends[:-1][own], ends[1:][own], widths[run], distance):
            nodes, roots = star_links(prints[a], prints[b])
            yield pa.record_batch([pa.array(nodes), pa.array(roots)], ["a", "b"])


def trie_join(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, depth: int, distance: int, leaf_pairs: int = 64, most: int = 1 << 20
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of keys within `distance` bits of each other, inside each of several binary tries.

    A trie is a sorted run of 64-bit keys that agree in their first `depth` bits; a
    node is the range of keys with one prefix. Pairs of nodes go down together: where
    their next bits differ the pair's difference grows, and a pair over `distance` is
    dropped with everything below. Small pairs are compared key by key. Pairs of nodes
    are held in lists of at most about `most`, so memory stays bounded.
    """
    zero = np.zeros(len(starts), np.int64)
    work = [(depth, starts, ends, starts, ends, zero)]
    while work:
        bit, a0, a1, b0, b1, apart = work.pop()
        if len(a0) > most:
            half = len(a0) // 2
            work += [(bit, *(x[:half] for x in (a0, a1, b0, b1, apart))), (bit, *(x[half:] for x in (a0, a1, b0, b1, apart)))]
            continue
        small = ((a1 - a0) * (b1 - b0) <= leaf_pairs) | (bit == 64)
        if small.any():
            yield from _compare_leaves(keys, *(x[small] for x in (a0, a1, b0, b1)), distance, most)
        a0, a1, b0, b1, apart = (x[~small] for x in (a0, a1, b0, b1, apart))
        if not len(a0):
            continue
        am, bm = _middle(keys, a0, a1, bit), _middle(keys, b0, b1, bit)
        same = a0 == b0
        below = [(a0, am, b0, bm, apart), (am, a1, bm, b1, apart), (a0, am, bm, b1, apart + 1)]
        below.append(tuple(x[~same] for x in (am, a1, b0, bm, apart + 1)))
        a0, a1, b0, b1, apart = (np.concatenate(x) for x in zip(*below))
        left = (a1 > a0) & (b1 > b0) & (apart <= distance)
        work.append((bit + 1, *(x[left] for x in (a0, a1, b0, b1, apart))))


def _middle(keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, bit: int) -> np.ndarray:
    """First key of each range whose next bit is 1: a binary search in all ranges at once."""
    low, high, shift = starts.copy(), ends.copy(), np.uint64(63 - bit)
    while (open_ := low < high).any():
        middle = (low + high) // 2
        one = (keys[np.minimum(middle, len(keys) - 1)] >> shift & np.uint64(1)).astype(bool)
        high = np.where(open_ & one, middle, high)
        low = np.where(open_ & ~one, middle + 1, low)
    return low


def _compare_leaves(keys, a0, a1, b0, b1, distance: int, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare every key of one node with every key of the other."""
    pairs = (a1 - a0) * (b1 - b0)
    cuts = np.searchsorted(np.cumsum(pairs), np.arange(0, pairs.sum(), most), "left")
    for start, end in zip(cuts, np.append(cuts[1:], len(pairs))):
        if start == end:
            continue
        count = pairs[start:end]
        of = np.repeat(np.arange(start, end), count)
        at = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
        width = (b1 - b0)[of]
        a, b = a0[of] + at // width, b0[of] + at % width
        close = (np.bitwise_count(keys[a] ^ keys[b]) <= distance) & (a != b)
        if close.any():
            yield a[close], b[close]
