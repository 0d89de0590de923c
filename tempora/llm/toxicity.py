"""Toxic passages of documents, and how likely a document is to be called toxic."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.llm.batches import by_bytes, ready_workers, strings, text_bytes
from tempora.llm.words import NOT_ALPHANUMERIC, find_words
from tempora.session import new_location

_BLOCK = 1 << 19


def score_toxicity(
    documents: DataFrame, labels: DataFrame, max_labelled: int = 100_000, prior_share: float = 0.3, sure: float = 2.0, drift: float = 0.1
) -> DataFrame:
    """Score every document from 0 to 1 by its toxic passages: adds `score` and `passages`.

    `labels` has doc_id and toxic (0 or 1) of the rows to learn from; about
    `max_labelled` of them are used, chosen by a hash of doc_id. Words are lower-cased
    runs of letters and digits, told apart by 64-bit hashes.

    1. A word's weight is its log-odds in toxic against other labelled documents,
       with a Dirichlet prior shaped like the whole corpus and worth `prior_share` of
       the labelled words.
       Weights less than `sure` standard deviations from 0 count as 0.
    2. Each word scores its weight less `drift`. Every maximal-scoring segment of a
       document is found in one linear scan: `passages` lists their first word, end
       and score.
    3. The best segment of harmless text of n words follows an extreme-value law,
       P(S > s) = 1 - exp(-k n exp(-rate s)), fitted to labelled documents. What the
       segments exceed it by adds up to the document's evidence, and a logistic curve
       fitted to the labelled rows turns that into `score`.

    Null and empty texts have no evidence, so they get the score of texts without
    any toxic word. Without labels all scores are 1/3. Ids may be null or repeat; a
    null id has no label, and labels that contradict each other count as toxic. Other
    columns stay, but for any called `score` or `passages` before.
    """
    spark = documents.sparkSession
    ready_workers(spark)
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_labelled / max(1, labels.count()))
    learn = F.broadcast(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30)))
    labelled = documents.select("doc_id", "text").join(learn, "doc_id")

    staged = new_location(spark, "words")
    labelled.select("text", "toxic").mapInArrow(_count_labelled, "word long, toxic long, other long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")
    ).write.parquet(staged)
    counted = spark.read.parquet(staged)
    totals = counted.agg(F.sum("toxic"), F.sum("other")).first()
    # A word in n labelled documents lies at most 0.81 * sqrt(n) deviations from 0, so the others have no weight.
    often = np.array(counted.where(F.col("toxic") + F.col("other") > sure**2).orderBy("word").collect(), np.int64).reshape(-1, 3)
    corpus = np.zeros(len(often) + 1)  # at last all words
    for at, found in documents.select("text").mapInArrow(_count_corpus(often[:, 0]), "at int, found long").groupBy("at").agg(F.sum("found")).collect():
        corpus[at] = found
    weights = word_weights(often[:, 1], often[:, 2], corpus[:-1], (totals[0] or 0, totals[1] or 0, corpus[-1]), prior_share, sure)
    harmless = corpus[:-1] - often[:, 1]
    rate = decay_rate(np.append(weights, 0.0) - drift, np.append(harmless, max(0.0, corpus[-1] - (totals[0] or 0) - harmless.sum())))
    some = weights != 0
    search = _find_passages(often[some, 0], weights[some], drift)

    staged = new_location(spark, "passages")
    labelled.select("toxic", search("text").alias("found")).write.parquet(staged)
    fitted = spark.read.parquet(staged)
    best = F.coalesce(F.array_max("found.passages.score"), F.lit(0.0))
    harmless = fitted.where("toxic = 0 and found.n_words > 0")
    k = harmless.agg(F.count("*") / F.sum(F.col("found.n_words") * F.exp(-rate * best))).first()[0] or 1.0

    def evidence(found: Column) -> Column:
        expected = F.log(k * F.greatest(found["n_words"], F.lit(1)))
        excess = F.transform(found["passages"], lambda passage: F.greatest(rate * passage["score"] - expected, F.lit(0.0)))
        return F.log1p(F.aggregate(excess, F.lit(0.0), lambda total, one: total + one))

    pairs = fitted.groupBy(F.round(evidence(F.col("found")), 2)).agg(F.count("*"), F.sum("toxic"))
    offset, slope = fit_logistic(np.array(pairs.collect(), float).reshape(-1, 3))
    own = [F.col(f"`{name}`") for name in documents.columns if name not in ("score", "passages")]
    found = documents.select(F.struct(*own).alias("row"), search("text").alias("found"))
    score = 1 / (1 + F.exp(-(offset + slope * evidence(F.col("found")))))
    return found.select("row.*", score.alias("score"), F.col("found.passages").alias("passages"))


def _hashed(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts, and where each text's words start and end."""
    raw, texts = text_bytes(strings(block["text"]))
    words = find_words(raw, texts, NOT_ALPHANUMERIC, lower=True)
    return words.hashes.view(np.int64), words.bounds


def _once(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values, as two arrays: the number of the text, and the value."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((values, text))
    text, values = text[order], values[order]
    first = np.ones(len(values), bool)
    first[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return text[first], values[first]


def _count_labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of toxic and of other documents that have a word, for each block of texts."""
    for block in by_bytes(batches, "text", _BLOCK):
        text, words = _once(*_hashed(block))
        toxic = block["toxic"].to_numpy()[text]
        words, at = np.unique(words, return_inverse=True)
        counts = [np.bincount(at, weights=kind, minlength=len(words)).astype(np.int64) for kind in (toxic, 1 - toxic)]
        yield pa.record_batch([pa.array(words), *map(pa.array, counts)], ["word", "toxic", "other"])


def _places(words: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Place of each word in the sorted array `known`, or its length."""
    at = np.searchsorted(known, words)
    return np.where(np.append(known, 0)[at] == words, at, len(known)) if len(known) else at


def _count_corpus(known: np.ndarray):
    """Number of documents with each known word, and that of all words of all documents at last; one row for each and task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(known) + 1, np.int64)
        for block in by_bytes(batches, "text", _BLOCK):
            _, words = _once(*_hashed(block))
            found += np.bincount(_places(words, known), minlength=len(found))
            found[-1] += len(words) - np.count_nonzero(_places(words, known) == len(known))
        seen = np.flatnonzero(found)
        yield pa.record_batch([pa.array(seen.astype(np.int32)), pa.array(found[seen])], ["at", "found"])

    return count


def word_weights(
    toxic: np.ndarray, other: np.ndarray, corpus: np.ndarray, totals: tuple[float, float, float], prior_share: float, sure: float
) -> np.ndarray:
    """Log-odds of each word between two sets of documents, 0 where they are within `sure` deviations of 0.

    `totals` are the sums of the three counts over all words, also those not given.
    """
    if not totals[0] or not totals[1]:
        return np.zeros(len(toxic))
    prior_words = prior_share * (totals[0] + totals[1])
    prior = prior_words * (corpus + 1e-3) / totals[2]
    odds = [np.log((own + prior) / (total + prior_words - own - prior)) for own, total in zip((toxic, other), totals)]
    weight = odds[0] - odds[1]
    return np.where(np.abs(weight) >= sure * np.sqrt(1 / (toxic + prior) + 1 / (other + prior)), weight, 0.0)


def decay_rate(scores: np.ndarray, counts: np.ndarray) -> float:
    """The rate at which high segment scores get rarer in harmless text: the positive root of E[exp(rate * score)] = 1."""
    if not counts.sum() or not (scores > 0).any():
        return 1.0
    share, low, high = counts / counts.sum() + 1e-12, 0.0, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if share @ np.exp(np.minimum(middle * scores, 700)) < 1 else (low, middle)
    return max(low, 1e-3)


def _find_passages(known: np.ndarray, weights: np.ndarray, drift: float):
    """Function of a text column that gives its number of words and its maximal-scoring segments."""
    passages = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    weights = np.append(weights, 0.0)

    @F.arrow_udf("struct<n_words: long, passages: array<struct<start: int, end: int, score: double>>>")
    def find(texts: pa.Array) -> pa.Array:
        counts, found = [], []
        for block in by_bytes([pa.record_batch([texts], ["text"])], "text", _BLOCK):
            words, bounds = _hashed(block)
            own = weights[_places(words, known)] - drift
            for a, b in zip(bounds[:-1], bounds[1:]):
                counts.append(b - a)
                found.append([{"start": start, "end": end, "score": score} for start, end, score in maximal_segments(own[a:b])])
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(found, passages)], ["n_words", "passages"])

    return find


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, score), found in linear time.

    A segment is maximal if no longer one around it scores more and no part of
    it does. Segments found so far are kept with the sums before and behind them; a
    new one swallows those from the last that starts at a lower sum, if it ends higher.
    Each one knows the last before it that starts lower still, so none is passed over twice.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)]).tolist()
    held: list[tuple[int, int, float, float, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        start, before, behind = at, sums[at], sums[at + 1]
        keep = len(held)
        lower = keep - 1
        while True:
            while lower >= 0 and held[lower][2] >= before:
                lower = held[lower][4]
            if lower < 0 or held[lower][3] >= behind:
                break
            keep = lower
            start, _, before, _, lower = held[keep]
        del held[keep:]
        held.append((start, at + 1, before, behind, lower))
    return [(start, end, behind - before) for start, end, before, behind, _ in held]


def fit_logistic(groups: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Offset and slope of P(toxic) over x, from rows (x, number, number toxic), by Newton's method."""
    number, toxic = groups[:, 1].sum(), groups[:, 2].sum()
    if not 0 < toxic < number:
        share = (toxic + 1) / (number + 3)
        return float(np.log(share / (1 - share))), 0.0
    x, beta = np.stack([np.ones(len(groups)), groups[:, 0]], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (groups[:, 2] - groups[:, 1] * p) - ridge * beta
        step = np.linalg.solve((x * (groups[:, 1] * p * (1 - p))[:, None]).T @ x + ridge * np.eye(2), gradient)
        beta += np.clip(step, -3, 3)
    return float(beta[0]), float(beta[1])
