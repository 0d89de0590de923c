"""Token counts of texts for a public tokenizer."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.batches import ready_workers, by_bytes, strings
from tempora.llm.pieces import count_ids, token_counter


def count_tokens(
    documents: DataFrame, vocabulary: str, limit: int = 512, block_bytes: int = 1 << 20, part_chars: int = 1 << 18
) -> DataFrame:
    """Count the tokens of every text: (doc_id, n_bytes, n_tokens, over_limit).

    Texts are encoded in blocks of about `block_bytes`, whatever the number of
    rows, and only lengths leave the Python worker. A text of more than
    `part_chars` characters is counted part by part, each ending where no token
    can span the cut. `over_limit` tells that a text has more than `limit` tokens.

    A null text counts as empty. Ids may be null or repeat: each row gives one row.
    """
    ready_workers(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(vocabulary)
        for block in by_bytes(batches, "text", block_bytes):
            texts = strings(block["text"])
            if len(texts) == 1:
                cut = (pa.array([part], pa.large_string()) for part in parts(texts[0].as_py(), part_chars))
                counts = [sum(int(count_ids(counter, part)[0]) for part in cut)]
            else:
                counts = count_ids(counter, texts)
            yield pa.record_batch([block["doc_id"], block["n_bytes"], pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    counted = rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def parts(text: str, size: int) -> Iterator[str]:
    """Cut a text into parts of `size` characters or a little more, each before a space after a visible ASCII character."""
    start = 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while cut > 0 and not "!" <= text[cut - 1] <= "~":
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]
