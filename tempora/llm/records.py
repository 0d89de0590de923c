"""Token ids in binary record files, with an index of where each record lies.

A record is framed as in TFRecord files: the length of its data as 8 bytes, a
masked CRC-32C of the length, the data, and a masked CRC-32C of the data, all
little-endian. The data are the token ids of one document, 2 or 4 bytes each. Any
reader of that format can read the files; the index, a Parquet table, lets one
fetch records in any order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.llm.batches import by_bytes, ready_workers, strings
from tempora.llm.pieces import encode_ids
from tempora.llm.word_ids import word_id_encoder

#: Words of 2 bytes around the data of a record: four of length and two of checksum before, two of checksum after.
_BEFORE, _AROUND = 6, 8
#: Two words that bring the register of a CRC-32C from 0 to all ones, where it has to start.
_START = (0x6454, 0x641F)
# Words that a checksum covers at a time, and bytes that a task reads at once.
_CHUNK, _READ = 128, 8 << 20

_INDEX = ["doc_id", "file", "offset", "start", "n_tokens", "id_bytes"]


def write_records(documents: DataFrame, location: str, vocabulary: str, end_id: int = 1, id_bytes: int = 2, block_bytes: int = 1 << 20) -> None:
    """Write the ids of every text, followed by `end_id`, as records in ascending order of doc_id.

    `location` gets a folder `records`, whose files in order of their names hold the documents in
    order, and the table `index`: doc_id, file, offset (of the record, in bytes), start (ids before it
    in its file), n_tokens and id_bytes. Ids take `id_bytes`, 2 or 4; one that does not fit raises an error. A task that is run again writes a new file, and the index names
    only files of tasks that ended well.

    A null text counts as empty, so its record holds `end_id` alone. Null ids come first;
    rows that repeat an id follow each other.
    """
    ready_workers(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_id_encoder(vocabulary)
        files, folder = _folder(f"{location}/records")
        files.create_dir(folder, recursive=True)
        name = f"{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}.tfrecord"
        offset = start = 0
        with files.open_output_stream(f"{folder}/{name}") as out:
            for block in by_bytes(batches, "text", block_bytes):
                ids, ends = encode_ids(encoder, strings(block["text"]))
                ids, ends = np.insert(ids, ends[1:], np.uint32(end_id)), ends + np.arange(len(ends))
                if id_bytes == 2 and ids.max() > 0xFFFF:
                    raise ValueError("a token id needs 4 bytes")
                words = ids.astype(f"<u{id_bytes}").view("<u2")
                out.write(framed(words, ends * (id_bytes // 2)).tobytes())
                rows = np.arange(len(ends))
                places = pa.array(offset + (id_bytes * ends + 2 * _AROUND * rows)[:-1])
                columns = [pa.array([name] * block.num_rows), places, pa.array(start + ends[:-1]), pa.array(np.diff(ends))]
                yield pa.record_batch([block["doc_id"], *columns, pa.array([id_bytes] * block.num_rows, pa.int32())], _INDEX)
                offset += int(id_bytes * ends[-1] + 2 * _AROUND * block.num_rows)
                start += int(ends[-1])

    order = ["doc_id", F.xxhash64("text")]
    rows = documents.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions("doc_id")
    rows.mapInArrow(write, f"doc_id {kind}, file string, offset long, start long, n_tokens long, id_bytes int").write.parquet(f"{location}/index")


def record_index(spark: SparkSession, location: str) -> DataFrame:
    """The index of record files, with `start` counted over all files."""
    index = spark.read.parquet(f"{location}/index")
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("n")).select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return index.join(files, "file").select("doc_id", "file", "offset", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "id_bytes")


def read_records(spark: SparkSession, location: str) -> DataFrame:
    """All records, with each file read from start to end by one task: doc_id, start and ids."""
    index = record_index(spark, location)
    files = index.select("file").distinct().count()
    return fetch_records(index.repartition(max(1, files), "file").sortWithinPartitions("file", "offset"), location)


def fetch_records(index: DataFrame, location: str) -> DataFrame:
    """Fetch the records of `index` rows, in their order: doc_id, start and ids (binary, as 4 bytes each).

    Pass rows of `record_index` as they are, chosen or shuffled. Records that
    follow each other in a file are read at once. A record whose length or checksums are
    wrong raises an error.
    """
    ready_workers(index.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = _folder(f"{location}/records")
        name, source = None, None
        for batch in batches:
            offsets, words = batch["offset"].to_numpy(), batch["n_tokens"].to_numpy() * (batch["id_bytes"].to_numpy() // 2)
            for start, end in _runs(batch["file"].dictionary_encode().indices.to_numpy(), offsets, offsets + 2 * (words + _AROUND)):
                file = batch["file"][start].as_py()
                if file != name:
                    name, source = file, files.open_input_file(f"{folder}/{file}")
                data = source.read_at(2 * int((words[start:end] + _AROUND).sum()), int(offsets[start]))
                rows = batch.slice(start, end - start)
                ids = [own if size == 4 else np.frombuffer(own, "<u2").astype("<u4").tobytes() for own, size in zip(unframed(data, words[start:end]), rows["id_bytes"].to_pylist())]
                yield pa.record_batch([rows["doc_id"], rows["start"], pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    kind = index.schema["doc_id"].dataType.simpleString()
    return index.select(*_INDEX).mapInArrow(read, f"doc_id {kind}, start long, ids binary")


def _folder(location: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that Spark names, such as s3a://bucket/records."""
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def _runs(files: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges whose records follow each other in one file, of at most about `_READ` bytes."""
    first = 0
    for row in range(1, len(starts) + 1):
        if row == len(starts) or files[row] != files[first] or starts[row] != ends[row - 1] or ends[row] - starts[first] > _READ:
            yield first, row
            first = row


def framed(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The records of data[ends[i]:ends[i + 1]], all in words of 2 bytes."""
    sizes, count = np.diff(ends), len(ends) - 1
    lengths = (2 * sizes).astype("<u8").view("<u2")
    places = ends[:-1] + _AROUND * np.arange(count)
    words = np.empty(len(data) + _AROUND * count, "<u2")
    before = np.concatenate([lengths.reshape(-1, 4), masked_checksums(lengths, 4 * np.arange(count + 1)).view("<u2").reshape(-1, 2)], axis=1)
    words[places[:, None] + np.arange(_BEFORE)] = before
    words[np.arange(len(data)) + np.repeat(_AROUND * np.arange(count) + _BEFORE, sizes)] = data
    words[(places + _BEFORE + sizes)[:, None] + np.arange(2)] = masked_checksums(data, ends).view("<u2").reshape(-1, 2)
    return words


def unframed(records: bytes, sizes: np.ndarray) -> list[bytes]:
    """The data of consecutive records that should hold so many words each; raises ValueError if any is damaged."""
    ends = np.append(0, np.cumsum(sizes))
    places = ends[:-1] + _AROUND * np.arange(len(sizes)) + _BEFORE
    found = [records[a:b] for a, b in zip((2 * places).tolist(), (2 * (places + sizes)).tolist())]
    if framed(np.frombuffer(b"".join(found), "<u2"), ends).tobytes() != records:
        raise ValueError("a record is damaged: its length or a checksum is wrong")
    return found


def masked_checksums(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The masked CRC-32C of each sequence words[ends[i]:ends[i + 1]], little-endian.

    A checksum whose register starts from 0 does not change with zeros in front, so all
    sequences are filled up in front to whole chunks. The chunks of all sequences are
    worked off side by side and then joined in order.
    """
    sizes = np.diff(ends)
    chunks = -(-(sizes + len(_START)) // _CHUNK)
    firsts = np.append(0, np.cumsum(chunks))
    filled = np.zeros(firsts[-1] * _CHUNK, np.uint32)
    starts = firsts[1:] * _CHUNK - sizes
    filled[np.arange(len(words)) + np.repeat(starts - ends[:-1], sizes)] = words
    filled[starts[:, None] + np.arange(-len(_START), 0)] = _START
    step, low, high = _shift_table(2, 0), _shift_table(2 * _CHUNK, 0), _shift_table(2 * _CHUNK, 16)
    each = np.zeros(firsts[-1], np.uint32)
    for column in np.ascontiguousarray(filled.reshape(-1, _CHUNK).T):
        each = (each >> np.uint32(16)) ^ step[(each ^ column) & np.uint32(0xFFFF)]
    total = np.zeros(len(sizes), np.uint32)
    order = np.argsort(-chunks, kind="stable")
    left = np.searchsorted(-chunks[order], -np.arange(chunks.max(initial=0)), "left")
    for turn, count in enumerate(left.tolist()):  # the sequences that have more than `turn` chunks
        own = order[:count]
        total[own] = low[total[own] & np.uint32(0xFFFF)] ^ high[total[own] >> np.uint32(16)] ^ each[firsts[own] + turn]
    total ^= np.uint32(0xFFFFFFFF)
    return (((total >> np.uint32(15)) | (total << np.uint32(17))) + np.uint32(0xA282EAD8)).astype("<u4")


@lru_cache(maxsize=4)
def _shift_table(zeros: int, first_bit: int) -> np.ndarray:
    """What so many zero bytes make of a CRC-32C register, for each value of the 16 bits from `first_bit` on."""
    bits = np.uint32(1) << np.arange(first_bit, first_bit + 16, dtype=np.uint32)
    for _ in range(8 * zeros):
        bits = (bits >> np.uint32(1)) ^ np.where(bits & np.uint32(1), np.uint32(0x82F63B78), np.uint32(0))
    table = np.zeros(1 << 16, np.uint32)
    for bit in range(16):  # the register is linear: the table doubles with every bit
        table[1 << bit : 2 << bit] = table[: 1 << bit] ^ bits[bit]
    return table
