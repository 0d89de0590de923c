"""From crawled documents to packed training sequences, in five stages.

Each stage reads all that the one before it kept, written as Parquet:

1. `toxicity` drops documents that are more likely toxic than not;
2. `exact_copies` keeps one of all documents with the same text;
3. `near_copies` keeps one document of each group with nearly the same fingerprint;
4. `repeated_passages` cuts passages of 35 words or more that other documents share;
5. `packing` places the tokens of what is left in sequences of 2048.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm import exact_dedup, packing, repeats, simhash, toxicity
from tempora.llm.batches import same_document, text_key
from tempora.llm.queries import vocabulary
from tempora.session import new_location


def _carried(docs: DataFrame) -> DataFrame:
    """The columns that the operators work on, beside all of a document's columns as one, so that no names clash."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity score, learned from `labels`, calls toxic."""
    scored = toxicity.score_toxicity(_carried(docs), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.where("score < 0.5").select("document.*")


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the largest doc_id."""
    return exact_dedup.DigestIndex(spark, new_location(spark, "digest-index")).keep_new(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that SimHash links, keep the one with the smallest doc_id."""
    dropped = simhash.near_duplicates(docs).where("not doc_id <=> component_id")
    rows = _carried(docs).withColumn("text_key", text_key("text"))
    return rows.join(dropped, same_document(rows, dropped), "left_anti").select("document.*")


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut repeated passages out of the texts; documents that held nothing else go."""
    left = repeats.remove_repeats(_carried(docs)).where("n_removed = 0 or n_removed < n_words")
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*(changed.get(name, F.col(f"document.`{name}`")).alias(name) for name in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", toxic),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("repeated_passages", repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each result is written and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    location = new_location(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{location}/{name}")
        docs = spark.read.parquet(f"{location}/{name}")
    return docs
