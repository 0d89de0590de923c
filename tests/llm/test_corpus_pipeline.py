"""The pipeline on small rows: every stage's decision takes effect, and clean documents stay."""

import random

import pytest

import corpus_pipeline
from pyspark.sql import functions as F

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: 0-199 clean but for insults in every tenth, then copies, near copies and a shared passage."""
    chance = random.Random(8)
    words = [f"{a}{b}{c}" for a in "bcdfgh" for b in "aeiou" for c in "lmnrst"]
    texts = {}
    for i in range(200):
        text = [chance.choice(words) for _ in range(150)]
        if i % 10 == 0:
            text[20:23] = ["blorg", "snark", "flump"]
        texts[i] = " ".join(text)
    texts[300], texts[301] = texts[5], texts[6] + " more"
    shared, *own = (" ".join(chance.choice(words) for _ in range(60)) for _ in range(3))
    texts[302], texts[303] = f"{own[0]} {shared}", f"{shared} {own[1]}"
    texts[304], texts[305] = None, ""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "en", "web", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame([*rows, rows[9]], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts


def test_stages(spark, folder):
    path, texts = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path).cache()
        assert docs.columns == COLUMNS
        ids[name] = sorted(row.doc_id for row in docs.collect())
    clean = [i for i in range(200) if i % 10]
    assert ids["toxicity"] == sorted([*clean, 9, 300, 301, 302, 303, 304, 305])
    assert ids["exact_copies"] == sorted({*clean, 300, 301, 302, 303, 305} - {5})
    assert ids["near_copies"] == sorted({*clean, 300, 302, 303, 305} - {5})
    left = {row.doc_id: row for row in docs.collect()}
    assert left[9].text == texts[9] and left[302].text.strip() + " " in texts[302]
    assert left[303].n_chars == len(left[303].text) < 300


def test_stages_keep_columns_of_any_name(spark, folder):
    path, _ = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for name in ("text_key", "_found", "_row", "_own", "score", "n_words", "document", "row", "passages", "digest"):
        docs = docs.withColumn(name, F.concat(F.lit(name), "doc_id"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, path)
        assert found.columns == docs.columns
        docs = found.cache()
        assert docs.count() > 150 and docs.where(" or ".join(f"{name} != concat('{name}', doc_id)" for name in docs.columns[5:])).count() == 0


def test_run_packs_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder[0])
    assert packed.where("doc_id % 10 = 0 and doc_id < 200 or doc_id in (5, 301)").count() == 0
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 2048").count() == 0
    assert packed.select("doc_id").distinct().count() > 170


def test_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder[0]).count() == 0
