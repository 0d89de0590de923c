"""Whitening, vector compression and record files against brute force and round trips."""

import os
import struct
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corpus_support import table, vocabularies
from tempora.llm.pieces import encode_ids
from tempora.llm.records import fetch_records, framed, masked_checksums, read_records, record_index, unframed, write_records
from tempora.llm.steps import in_steps
from tempora.llm.vector_codes import Cells, compress, learn_codebooks, restore
from tempora.llm.whitening import whiten
from tempora.llm.word_ids import word_id_encoder
from tempora.session import new_location

VECTORS = "vec_id long, embedding array<double>, label int, steps string, n long"


def _rows(count, size, scale=0.1, seed=1):
    """Vectors with correlated components, and made-up rows that hold no usable vector."""
    chance = np.random.default_rng(seed)
    vectors = chance.normal(0, scale, (count, size)) @ chance.normal(0, 1, (size, size)) + 5
    rows = [(i, vector.tolist(), i % 3 or None, "clash", 7) for i, vector in enumerate(vectors)]
    odd = [None, [], [None, *[0.1] * (size - 1)], [float("nan")] * size, [float("inf")] * size, [0.5] * (size + 1)]
    return [*rows, (None, rows[0][1], 1, "clash", 7), rows[3], *((900 + i, vector, 0, "x", 1) for i, vector in enumerate(odd))], [*vectors, vectors[0], vectors[3]]


def test_whitened_vectors_equal_exact_covariances(table):
    rows, usable = _rows(60, 6)
    found = whiten(table(rows, VECTORS), components=4).collect()
    steps = [[int(np.floor(1024 * c)) for c in vector] for vector in usable]
    n, sums = len(steps), [sum(column) for column in zip(*steps)]
    centred = [[Fraction(n * x - total, n) for x, total in zip(row, sums)] for row in steps]
    covariance = np.array([[float(sum(row[i] * row[j] for row in centred) / n) for j in range(6)] for i in range(6)])
    values, axes = np.linalg.eigh(covariance)
    ids = [row[0] for row in rows[:n]]
    assert Counter((row.vec_id, row.deviation) for row in found if row.component == 1) == Counter(
        (i, sum((n * x - total) ** 2 for x, total in zip(row, sums))) for i, row in zip(ids, steps)
    )
    for component in range(1, 5):
        expected = np.array(centred, float) @ axes[:, -component] / np.sqrt(values[-component])
        own = {row.vec_id: row.whitened for row in found if row.component == component}
        sign = np.sign(own[1] * expected[1])
        assert all(abs(own[i] * sign - value) < 1e-9 for i, value in zip(ids, expected))
    assert {row.component: round(row.explained, 12) for row in found} == {i + 1: round(values[-1 - i] / values.sum(), 12) for i in range(4)}
    assert {row.n for row in found} == {n} and max(row.identity_error for row in found) < 1e-9


def test_large_components_keep_their_exact_deviation(table):
    rows = [(i, [60_000.0 * (-1) ** i, float(i), 1.0]) for i in range(40)]
    found = whiten(table(rows, "vec_id long, embedding array<double>")).where("component = 1").collect()
    sums = [sum(int(row[1][k] * 1024) for row in rows) for k in range(3)]
    assert {row.vec_id: int(row.deviation) for row in found} == {i: sum((40 * int(v[k] * 1024) - sums[k]) ** 2 for k in range(3)) for i, v in rows}


def test_vectors_without_variance_are_not_whitened(table):
    assert whiten(table([], VECTORS)).count() == 0
    assert whiten(table([(i, [0.5, 0.25], 1, "x", 1) for i in range(5)], VECTORS)).count() == 0
    flat = whiten(table([(i, [0.5 * i, 0.25], 1, "x", 1) for i in range(5)], VECTORS)).collect()
    assert {row.component for row in flat} == {1}


def test_components_out_of_range_are_refused(table):
    with pytest.raises(Exception, match="65536 or more"):
        in_steps(table([(1, [1e9], 1, "x", 1)], VECTORS))


def test_codes_equal_plain_clustering(table):
    rows, usable = _rows(90, 8, scale=0.02)
    steps, length = in_steps(table(rows, VECTORS), "vec_id", "label")
    codebooks = learn_codebooks(steps, length, parts=2, entries=7, rounds=3)
    points = np.floor(np.array(usable) * 1024).astype(int).reshape(-1, 2, 4).swapaxes(0, 1)
    ids = [row[0] for row in rows[: len(usable)]]
    first = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0))[:7]
    expected = points[:, first].copy()

    def nearest(part):
        return ((points[part][:, None] - expected[part]) ** 2).sum(axis=2)

    for _ in range(3):
        for part, owners in enumerate([nearest(0).argmin(axis=1), nearest(1).argmin(axis=1)]):
            for entry in set(owners.tolist()):
                own = points[part][owners == entry]
                expected[part, entry] = own.sum(axis=0) // len(own)
    assert codebooks.tolist() == expected.tolist()
    found = compress(steps, length, codebooks, "vec_id", "label").collect()
    codes = [bytes([int(nearest(part)[i].argmin()) for part in range(2)]) for i in range(len(ids))]
    errors = [int(sum(nearest(part)[i].min() for part in range(2))) for i in range(len(ids))]
    assert Counter((row.vec_id, bytes(row.code), row.error) for row in found) == Counter(zip(ids, codes, errors))
    apart = restore(codes, codebooks) * 1024 - np.floor(np.array(usable) * 1024)
    assert np.allclose((apart**2).sum(axis=1), errors)


def test_compressing_an_empty_table(table):
    steps, length = in_steps(table([], VECTORS), "vec_id")
    codebooks = learn_codebooks(steps, length)
    assert compress(steps, length, codebooks, "vec_id").count() == 0


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 10_000), st.integers(1, 5), st.sampled_from([1, 4, 32]))
def test_cells_find_the_lowest_nearest_entry(seed, size, side):
    chance = np.random.default_rng(seed)
    codebook, points = chance.integers(-40, 40, (9, size)), chance.integers(-60, 60, (50, size))
    cells = Cells(codebook, side)
    apart = ((points[:, None] - codebook) ** 2).sum(axis=2)
    for _ in range(2):  # the second time from memory
        entries, distances = cells.nearest(points)
        assert entries.tolist() == apart.argmin(axis=1).tolist() and distances.tolist() == apart.min(axis=1).tolist()


# Made up to be hard to cut: specials, contractions, other scripts, capitals that change when lowered, odd spaces.
TEXTS = [
    None, "", " ", "The end.", "It's WE'LL don't, 2023 a1b2", "<|endoftext|> x <|startoftext|>y z<|endoftext|>", "Éa ÀÖ ß İ ΑΣ Σ. дом 日本語 é",
    "a\0b \x1c c\x85d", "x...!! (y) [z] ~`^ _a_ 'sour 'tis", "word " * 3000, "🙂🙂 🙂", "\n\n\ttab",
]


def _expected(path, texts):
    library = Tokenizer.from_file(path)
    return [[*library.encode(text or "", add_special_tokens=False).ids, 1] for text in texts]


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_records_are_a_round_trip_in_order(spark, table, vocabularies, id_bytes):
    path, location = f"{vocabularies}/word_bpe_49k.json", new_location(spark, "records")
    rows = [(len(TEXTS) - i, text, "x", 3) for i, text in enumerate(TEXTS)] + [(None, "no id", "x", 3), (4, "again", "x", 3)]
    write_records(table(rows, "doc_id long, text string, file string, start long").repartition(3), location, path, id_bytes=id_bytes, block_bytes=100)
    found = sorted(read_records(spark, location).collect(), key=lambda row: row.start)
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in found]
    assert [row.start for row in found] == [sum(map(len, ids[:i])) for i in range(len(ids))]
    order = [row.doc_id or 0 for row in found]
    assert order == sorted(order)
    assert Counter((row.doc_id, tuple(own)) for row, own in zip(found, ids)) == Counter((row[0], tuple(own)) for row, own in zip(rows, _expected(path, [row[1] for row in rows])))
    some = record_index(spark, location).where("doc_id % 2 = 0").orderBy("n_tokens", "doc_id")
    assert [row.doc_id for row in fetch_records(some, location).collect()] == [row.doc_id for row in some.collect()]


def test_records_of_an_empty_table(spark, table, vocabularies):
    location = new_location(spark, "records")
    write_records(table([], "doc_id long, text string"), location, f"{vocabularies}/word_bpe_49k.json")
    assert read_records(spark, location).count() == 0


def _masked(data):
    register = 0xFFFFFFFF
    for byte in data:
        register ^= byte
        for _ in range(8):
            register = register >> 1 ^ (0x82F63B78 if register & 1 else 0)
    register ^= 0xFFFFFFFF
    return ((register >> 15 | register << 17) + 0xA282EAD8) & 0xFFFFFFFF


def test_frames_equal_the_format_byte_by_byte():
    assert _masked(b"123456789") == ((0xE3069283 >> 15 | 0xE3069283 << 17) + 0xA282EAD8) & 0xFFFFFFFF
    sizes = [1, 2, 3, 125, 126, 127, 128, 129, 600, 1]
    ends = np.append(0, np.cumsum(sizes))
    ids = np.random.default_rng(0).integers(0, 1 << 16, ends[-1], dtype=np.uint16)
    expected = b""
    for a, b in zip(ends, ends[1:]):
        data, length = ids[a:b].tobytes(), struct.pack("<Q", 2 * (b - a))
        expected += length + struct.pack("<I", _masked(length)) + data + struct.pack("<I", _masked(data))
    assert framed(ids, ends).tobytes() == expected
    assert b"".join(unframed(expected, np.diff(ends))) == ids.tobytes()
    for place in (0, 9, 20, len(expected) - 1):  # damaged on purpose
        damaged = expected[:place] + bytes([expected[place] ^ 4]) + expected[place + 1 :]
        with pytest.raises(ValueError, match="damaged"):
            unframed(damaged, np.diff(ends))
    assert masked_checksums(np.zeros(0, np.uint16), np.zeros(1, np.int64)).size == 0


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("abTHE'sΣİéÉ \n\t.,-<|>1\0日́"), max_size=30), max_size=5))
def test_word_ids_equal_the_library(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids, ends = encode_ids(word_id_encoder(path), pa.array(texts, pa.large_string()))
    assert [[*ids[a:b].tolist(), 1] for a, b in zip(ends[:-1], ends[1:])] == _expected(path, texts)
