"""Packing of tokenised documents into sequences of one length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.batches import ready_workers, by_bytes, strings
from tempora.llm.pieces import encode_ids, id_encoder

_PIECE = "start long, length long, ids_crc32 long, doc_tokens long"


def pack_documents(
    documents: DataFrame,
    vocabulary: str,
    specials: tuple[tuple[str, int], ...] = (("<|endoftext|>", 50256),),
    end_id: int = 1,
    capacity: int = 2048,
    group_documents: int = 20_000,
    with_ids: bool = False,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Place every document in sequences of at most `capacity` tokens, with little padding.

    A document is the ids of its text followed by `end_id`. It is cut into pieces of
    `capacity` tokens and a rest; each piece lies in one sequence. Pieces are dealt
    at random into groups of about `group_documents` documents, and each group is
    packed on its own by first-fit decreasing. The groups are a memory bound: their
    number grows with the table, and each leaves a few sequences partly filled.

    Returns one row per piece: doc_id, start (ids of the document before it), length,
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers), doc_tokens,
    sequence_id and offset in the sequence; with `with_ids` also token_ids. A null
    text counts as empty, so it is packed as its `end_id`. Ids may be null or repeat.
    """
    ready_workers(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = id_encoder(vocabulary, specials)
        for block in by_bytes(batches, "text", block_bytes):
            ids, ends = encode_ids(encoder, strings(block["text"]))
            rows, pieces, cuts = [], [], []
            for row, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                for start in range(0, len(own), capacity):
                    piece = own[start : start + capacity]
                    rows.append(row)
                    pieces.append((start, len(piece), zlib.crc32(piece), len(own)))
                    if with_ids:
                        cuts.append(piece.astype(np.int32))
            columns = [pa.array(column, pa.int64()) for column in np.array(pieces, np.int64).T]
            names = ["start", "length", "ids_crc32", "doc_tokens"]
            if with_ids:
                columns.append(pa.array(cuts, pa.list_(pa.int32())))
                names.append("token_ids")
            yield pa.record_batch([block["doc_id"].take(pa.array(rows)), *columns], ["doc_id", *names])

    def pack(key: tuple, group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy()
        sequences, offsets = first_fit_decreasing(lengths, capacity)
        group = group.drop_columns(["group"])
        group = group.append_column("sequence_id", pa.array(key[0].as_py() * (1 << 32) + sequences, pa.int64()))
        return group.append_column("offset", pa.array(offsets, pa.int64()))

    ids = ", token_ids array<int>" if with_ids else ""
    groups = max(1, -(-documents.count() // group_documents))
    pieces = documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, {_PIECE}{ids}")
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(pack, f"doc_id {kind}, {_PIECE}{ids}, sequence_id long, offset long")


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its offset there: longest first, each into the first bin with room.

    The bins' free room is kept in a tournament tree: a node holds the larger
    of its children, so the first bin with enough room is found from the root.
    """
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets
