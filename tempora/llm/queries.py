"""One job per corpus operator: each reads its table from a folder and returns its whole result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm import (
    bpe, exact_dedup, html_text, packing, records, repeats, simhash, steps, token_counts, toxicity, url_rules, vector_codes, vectors, whitening,
)
from tempora.session import new_location


def _read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a public tokenizer file in the folder that TOKENIZER_DIR names, the same on every executor."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens and bytes of every document, and whether it has more than 512 tokens."""
    return token_counts.count_tokens(_read(spark, sf_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def document_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests of ids and bytes show whether both are right."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    return bpe.text_digests(bpe.decode_parts(bpe.encode_documents(_read(spark, sf_dir, "documents"), ranks), ranks))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(_read(spark, sf_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents have equal texts, and which one of each group stays."""
    index = exact_dedup.DigestIndex(spark, new_location(spark, "digest-index"))
    return index.add(_read(spark, sf_dir, "documents"))


def without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from every document the words of passages of 35 words or more that occur anywhere else."""
    left = repeats.remove_repeats(_read(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_words", 256).alias("kept_sha256"))


#: Rules for the crawl: the sites' own regions stay, the rest of two domains goes.
CRAWL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which crawled pages the URL rules allow or block, and by which rule."""
    rules = spark.createDataFrame(CRAWL_RULES, "rule string, verdict string")
    return url_rules.judge_urls(_read(spark, sf_dir, "pages"), rules)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels only measure how good a classifier is."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of documents that are not held out."""
    labels = _read(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = toxicity.score_toxicity(_read(spark, sf_dir, "documents"), labels)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return vectors.near_duplicates(_read(spark, sf_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of four-word shingles differ in at most 4 bits."""
    return simhash.near_duplicates(_read(spark, sf_dir, "documents"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The visible text of every crawled page."""
    return html_text.extract_text(_read(spark, sf_dir, "pages"))


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding on its eight principal components, each of variance 1."""
    return whitening.whiten(_read(spark, sf_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))


def token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary record files, and read them back."""
    location = new_location(spark, "token-records")
    records.write_records(_read(spark, sf_dir, "documents"), location, vocabulary("word_bpe_49k.json"))
    found = records.read_records(spark, location)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def compressed_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding in four bytes, with the error of its code and that of all vectors of its label."""
    rows, length = steps.in_steps(_read(spark, sf_dir, "embeddings"), "vec_id", "label")
    codebooks = vector_codes.learn_codebooks(rows, length)
    location = new_location(spark, "vector-codes")
    vector_codes.compress(rows, length, codebooks, "vec_id", "label").write.parquet(f"{location}/codes")
    codes = spark.read.parquet(f"{location}/codes")
    codes.groupBy(F.col("label").alias("kind")).agg(F.sum("error").alias("label_error")).write.parquet(f"{location}/labels")
    labels = spark.read.parquet(f"{location}/labels")  # written first, so that Spark knows its size before it joins
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, codes["label"].eqNullSafe(labels["kind"])).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
