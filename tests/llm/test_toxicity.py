"""Maximal segments against their definition, and scores on held-out rows."""

import os
import random
import time

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from corpus_support import table
from tempora.llm.queries import toxic_documents
from tempora.llm.toxicity import maximal_segments, score_toxicity, word_weights


def _by_definition(scores):
    """Take the best segment, the shortest of equals, then search on both sides of it."""
    if not any(score > 0 for score in scores):
        return []
    best = max(
        ((a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1], -s[0])
    )
    after = [(a + best[1], b + best[1], s) for a, b, s in _by_definition(scores[best[1] :])]
    return [*_by_definition(scores[: best[0]]), (*best, sum(scores[best[0] : best[1]])), *after]


@given(st.lists(st.sampled_from([-8, -3, -1, 2, 5, 11]), max_size=14))
def test_segments_are_maximal(scores):
    found = maximal_segments(np.array(scores, float))
    assert sum(score for *_, score in found) == sum(score for *_, score in _by_definition(scores))
    for start, end, score in found:
        sums = np.cumsum([0, *scores[start:end]])
        assert score == sums[-1] > 0 and sums[1:].min() > 0 and sums[:-1].max() < sums[-1]


@pytest.mark.parametrize("every", [2, 3])
def test_segments_of_long_texts_take_linear_time(every):
    """Also with many words above 0, of which hardly any join."""
    def took(words):
        scores = np.where(np.arange(words) % every == 0, 1.0, -0.9)
        start = time.process_time()
        maximal_segments(scores)
        return time.process_time() - start

    took(50_000)
    assert took(800_000) < 20 * max(took(100_000), 0.01)


def test_rare_words_never_have_a_weight():
    """What lets the operator leave them out: no prior takes a word in n documents the root of n deviations from 0."""
    for prior in np.geomspace(1e-3, 1e3, 60):
        corpus = np.array([prior / 0.1])
        for n in (4, 9, 25):
            assert not word_weights(np.array([n]), np.array([0]), corpus, (5e5, 5e5, 1e6), 0.1, n**0.5).any()
    assert word_weights(np.array([40]), np.array([0]), np.array([20.0]), (5e5, 5e5, 1e6), 0.1, 3.0)[0] > 0


def test_planted_words_are_learned_and_odd_rows_scored(table):
    chance = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    rows, labels = [], []
    for i in range(600):
        text = [chance.choice(words) for _ in range(60)]
        if i % 5 == 0:  # made-up insults
            text[10:12] = chance.sample(["Blorg!", "snark", "FLUMP"], 2)
        rows.append((i, " ".join(text), "x", 1))
        if i < 400:
            labels.append((i, int(i % 5 == 0)))
    rows += [(1000, None, "x", 1), (1001, "", "x", 1), (None, "blorg snark", "x", 1), (0, rows[0][1], "x", 1), (1002, "calm w1 " * 50_000 + "snark flump blorg", "x", 1)]
    labels += [(None, 1), (3, None), (0, 1)]
    found = score_toxicity(table(rows, "doc_id long, text string, _found string, toxic int"), table(labels, "doc_id long, toxic int")).collect()
    assert len(found) == len(rows)
    by_id = {row.doc_id: row for row in found}
    assert all((by_id[i].score >= 0.5) == (i % 5 == 0) for i in range(600))
    assert by_id[1000].score == by_id[1001].score < 0.5 <= by_id[None].score
    passage = max(by_id[500].passages, key=lambda passage: passage.score)
    assert (passage.start, passage.end) == (10, 12)
    assert by_id[1002].passages[-1].end == 100_003


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_few_labels_and_no_rows(table, labels):
    labels = table(labels, "doc_id long, toxic int")
    scores = [row.score for row in score_toxicity(table([(1, "a"), (2, "b")], "doc_id long, text string"), labels).collect()]
    assert len(scores) == 2 and all(0 < score < 1 for score in scores)
    assert score_toxicity(table([], "doc_id long, text string"), labels).count() == 0


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    truth = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = toxic_documents(spark, folder).where("held_out").join(truth, "doc_id").toPandas()
    ranks, toxic = rows["score"].rank(), rows["toxic"] == 1
    area = (ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert area > 0.95 and (rows["predicted"] == rows["toxic"]).mean() > 0.97
