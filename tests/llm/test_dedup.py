"""Exact, near and passage deduplication against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tempora.llm import simhash, vectors
from tempora.llm.components import connected_components, meet_in_cells, star_links
from tempora.llm.exact_dedup import DigestIndex
from tempora.llm.repeats import remove_repeats
from tempora.session import new_location
from corpus_support import table, union_find

DOCUMENTS = "doc_id long, text string, kept string"


def test_largest_id_of_equal_texts_stays(spark, table):
    rows = [(1, "a", "x"), (5, "a", "x"), (2, None, "x"), (3, "", "x"), (4, "A", "x"), (None, "a", "x"), (7, "b", "x"), (7, "b", "x")]
    documents = table(rows, DOCUMENTS)
    index = DigestIndex(spark, new_location(spark, "index"), buckets=3)
    found = index.add(documents).collect()
    assert Counter((row.doc_id, row.keep_id, row.group_size, row.kept) for row in found) == Counter(
        [(1, 5, 3, False), (5, 5, 3, True), (None, 5, 3, False), (2, 3, 2, False), (3, 3, 2, True), (4, 4, 1, True), (7, 7, 2, True), (7, 7, 2, False)]
    )
    assert {row.text_sha256 for row in found if row.doc_id == 4} == {hashlib.sha256(b"A").hexdigest()}

    again = sorted((row.doc_id or 0, row.kept) for row in index.add(documents).collect())
    assert again == sorted((row.doc_id or 0, row.kept) for row in found)
    later = index.add(table([(9, "a", "x"), (10, "new", "x")], DOCUMENTS)).collect()
    assert sorted((row.doc_id, row.keep_id, row.kept) for row in later) == [(9, 5, False), (10, 10, True)]
    reopened = DigestIndex(spark, new_location(spark, "index"), buckets=3)
    assert sorted(row.doc_id for row in reopened.keep_new(documents).collect()) == [3, 4, 5, 7]


def test_empty_table_has_no_copies(spark, table):
    assert DigestIndex(spark, new_location(spark, "index"), buckets=2).add(table([], DOCUMENTS)).count() == 0


def test_components_equal_union_find(spark):
    chance = random.Random(5)
    links = [(i, i + 1) for i in range(100, 160)] + [(chance.randrange(100), chance.randrange(100)) for _ in range(60)] + [(500, i) for i in range(600, 640)]
    nodes = {node for link in links for node in link if link[0] != link[1]}
    expected = union_find(nodes, [link for link in links if link[0] != link[1]])
    found = connected_components(spark.createDataFrame([*links, (None, 3)], "x long, y long"))
    assert {row.node: row.component for row in found.collect()} == expected
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0
    a, b = star_links(*map(np.array, zip(*links)))
    assert union_find(nodes, zip(a.tolist(), b.tolist())) == expected


def test_every_two_rows_of_a_key_share_a_cell(spark):
    rows = spark.range(60).select("id", F.when(F.col("id") < 50, 1).otherwise(2).alias("key"))
    cells = meet_in_cells(rows, ["key"], "id", 10).collect()
    assert len({row.cell for row in cells if row.key == 1}) > 1
    met, groups = set(), {}
    for row in cells:
        groups.setdefault((row.key, row.cell, row.other), []).append(row.id)
    for group in groups.values():
        met |= {(a, b) for a in group for b in group}
    assert met == {(a, b) for a in range(60) for b in range(60) if (a < 50) == (b < 50)}


def _fingerprint(text, words_in_shingle):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + words_in_shingle]), 42) for i in range(max(1, len(words) - words_in_shingle + 1))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(table):
    chance = random.Random(3)
    base = [chance.choice("alpha beta gamma delta Épsilon zeta".split()) + str(chance.randrange(50)) for _ in range(300)]
    texts = [None, "", "one", "ONE", "one two three", " \t\n"]
    for i in range(40):
        words = list(base)
        words[i * 7 % 300] = f"changed{i}"
        texts.append(" ".join(words if i % 3 else reversed(words)))
    rows = [(i * 2, text, "x") for i, text in enumerate(texts)] + [(None, "one", "x"), (6, "one", "x")]
    found = simhash.near_duplicates(table(rows, DOCUMENTS), cell_rows=15).collect()
    prints = {row.doc_id: int(row.fingerprint, 16) for row in found if row.doc_id is not None and row.doc_id != 6}
    assert prints == {i: _fingerprint(text, 4) for i, text, _ in rows if i is not None and i != 6}
    every = [(i, _fingerprint(text, 4)) for i, text, _ in rows if i is not None]
    links = [(a, b) for a, x in every for b, y in every if a < b and (x ^ y).bit_count() <= 4]
    expected = union_find({i for i, _ in every}, links)
    assert {row.doc_id: row.component_id for row in found if row.doc_id is not None} == expected
    assert next(row.component_id for row in found if row.doc_id is None) == expected[4]


@pytest.mark.parametrize("leaf_pairs, most", [(1, 50), (64, 1 << 20)])
def test_trie_join_finds_all_close_keys(leaf_pairs, most):
    chance = np.random.default_rng(1)
    centre = chance.integers(0, 1 << 63, 12, dtype=np.uint64)
    flips = np.uint64(1) << chance.integers(0, 64, (12, 30, 3)).astype(np.uint64)
    keys = np.unique(centre[:, None] ^ flips[..., 0] ^ flips[..., 1] ^ flips[..., 2])
    top = (keys >> np.uint64(62)).astype(int)
    ends = np.append(np.flatnonzero(np.diff(top, prepend=-1)), len(keys))
    found = {tuple(sorted(pair)) for a, b in simhash.trie_join(keys, ends[:-1], ends[1:], 2, 4, leaf_pairs, most) for pair in zip(a.tolist(), b.tolist())}
    near = (np.bitwise_count(keys[:, None] ^ keys) <= 4) & (top[:, None] == top)
    assert found == {(a, b) for a, b in zip(*map(np.ndarray.tolist, np.nonzero(near))) if a < b}


def test_vector_links_equal_brute_force(table):
    chance = np.random.default_rng(2)
    centres = chance.standard_normal((6, 16))
    rows = [(i, (centres[i % 6] + chance.normal(0, 0.05, 16)).tolist(), i % 2) for i in range(120)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], 0), (202, rows[0][1], 1), (203, [2 * x for x in rows[0][1]], 0)]
    rows += [(300, None, 0), (301, [0.0] * 16, 0), (302, [None, *[1.0] * 15], 0), (303, [float("nan")] * 16, 0), (304, rows[0][1], None), (305, [], 0), (306, [1.0], 0)]
    found = vectors.near_duplicates(table(rows, "vec_id long, embedding array<double>, label int"), cell_rows=9).collect()
    usable = {i: (np.array(v), label) for i, v, label in rows if i < 300}
    links = [
        (a, b) for a, (x, s) in usable.items() for b, (y, t) in usable.items() if a < b and s == t and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98
    ]
    counts, groups = Counter(node for link in links for node in link), union_find({row[0] for row in rows}, links)
    assert {row.vec_id: (row.n_links, row.component_id, row.kept) for row in found} == {i: (counts[i], groups[i], groups[i] == i) for i in groups}


def test_number_of_tables_keeps_missed_pairs_rare():
    for count in (100, 10**6, 10**10):
        bits, tables = vectors.hash_tables(count, 0.98, 0.001)
        assert (1 - (1 - np.arccos(0.98) / np.pi) ** bits) ** tables <= 0.001


def _without_repeats(texts, length):
    words = [(text or "").encode().split() for text in texts]
    seen = Counter(tuple(own[i : i + length]) for own in words for i in range(len(own) - length + 1))
    left = []
    for own in words:
        gone = {j for i in range(len(own) - length + 1) if seen[tuple(own[i : i + length])] > 1 for j in range(i, i + length)}
        left.append((len(own), len(gone), b" ".join(word for j, word in enumerate(own) if j not in gone).decode()))
    return left


@pytest.mark.parametrize("seed", range(4))
def test_repeats_equal_brute_force(table, seed):
    chance = random.Random(seed)
    passages = [[chance.choice("abcdefgh") for _ in range(chance.randrange(5, 25))] for _ in range(5)]
    texts = [None, "", "a b c", " \n", "a " * 40, "é " * 30]
    for _ in range(40):
        own = []
        for _ in range(chance.randrange(1, 5)):
            own += [chance.choice("ijklmnopqrstuvwxyz") for _ in range(chance.randrange(8))] + chance.choice(passages)[: chance.randrange(4, 26)]
        texts.append(chance.choice(["  ", "\n", " "]).join(own))
    texts.append(texts[10])
    rows = [(i if i % 11 else None, text, str(i)) for i, text in enumerate(texts)]
    found = remove_repeats(table(rows, DOCUMENTS), length=9, seed_words=4).collect()
    result = {int(row.kept): (row.n_words, row.n_removed, row.kept_words) for row in found}
    assert result == dict(enumerate(_without_repeats(texts, 9)))
    assert all(row.text == (texts[int(row.kept)] or "") for row in found if not row.n_removed)


def test_removed_passage_leaves_the_layout(table):
    rows = [(1, "Title\n\nshared words are here again  and own end\n", "x"), (2, "shared words are here again", "x"), (2, "other", "x")]
    found = remove_repeats(table(rows, DOCUMENTS), length=5, seed_words=2).orderBy("doc_id", "n_words").collect()
    assert [(row.text, row.n_removed) for row in found] == [("Title\n\nand own end\n", 5), ("other", 0), ("", 5)]
