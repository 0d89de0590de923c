"""Token counts, ids and packing against the tokenizer libraries themselves."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corpus_support import table, vocabularies
from tempora.llm.bpe import decode_parts, encode_documents, text_digests
from tempora.llm.packing import first_fit_decreasing, pack_documents
from tempora.llm.pieces import encode_ids, id_encoder, rank_encoding
from tempora.llm.token_counts import count_tokens, parts

# Made up to be hard to cut: odd spaces, control characters, several scripts, special strings.
ODD = [
    None, "", " ", "\n", "a", "  a  b ", " \n a\n\nb <|endoftext|> c<|endoftext|>d", "a\0 b\0\0c \x1c d\x1d e\x85 f",
    "don't  we'll\tx \r\n y", "日本 語 123 ٣٤ é́ x", "🙂 🙂🙂 a 　 b", "a" * 3000, "word " * 700 + " " * 40 + "end", "x  y  z",
]


@pytest.fixture(scope="module")
def documents(table):
    rows = [(i, text, "clash", i) for i, text in enumerate(ODD)] + [(None, "no id", "x", 1), (3, "\n", "x", 1), (3, "\n", "x", 1)]
    return table(rows, "doc_id long, text string, ids string, n_tokens long")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_the_library(documents, vocabularies, name):
    path = os.path.join(vocabularies, name)
    library = Tokenizer.from_file(path)
    expected = sorted(
        (row.doc_id or -1, len((row.text or "").encode()), len(library.encode(row.text or "", add_special_tokens=False).ids)) for row in documents.collect()
    )
    for block_bytes, part_chars in ((1 << 20, 1 << 18), (50, 10)):
        found = count_tokens(documents, path, limit=30, block_bytes=block_bytes, part_chars=part_chars).collect()
        assert sorted((row.doc_id or -1, row.n_bytes, row.n_tokens) for row in found) == expected
        assert all(row.over_limit == (row.n_tokens > 30) for row in found)


def test_parts_join_to_the_text():
    text = "one two  three four, five" * 20
    assert "".join(parts(text, 7)) == text
    assert len(list(parts("x" * 100, 7))) == 1


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("ab'st \n\t.,1\0é日 \x1c")), max_size=6))
def test_ids_of_pieces_equal_ids_of_texts(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ids, ends = encode_ids(id_encoder(path), pa.array(texts, pa.large_string()))
    assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])] == [rank_encoding(path).encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("chunk, overlap", [(1 << 15, 1 << 9), (40, 12), (7, 3)])
def test_chunked_encoding_is_a_round_trip(documents, vocabularies, chunk, overlap):
    ranks = os.path.join(vocabularies, "byte_bpe_50k.tiktoken")
    found = text_digests(decode_parts(encode_documents(documents, ranks, chunk, overlap), ranks)).collect()
    encoding, expected = rank_encoding(ranks), []
    for row in documents.collect():
        ids = np.array(encoding.encode_ordinary(row.text or ""), "<u4")
        expected.append((row.doc_id or -1, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((row.text or "").encode()).hexdigest()))
    assert sorted((row.doc_id or -1, row.n_tokens, row.ids_sha256, row.decoded_sha256) for row in found) == sorted(expected)


@pytest.mark.parametrize("gap", ["\n\n", "\t\t", " \n \n"])
def test_long_texts_of_paragraphs_keep_their_ids_at_every_chunk_edge(table, vocabularies, gap):
    ranks = os.path.join(vocabularies, "byte_bpe_50k.tiktoken")
    texts = ["x" * shift + gap.join(["One line, and the last."] * 12) for shift in range(30)]
    encoded = encode_documents(table(list(enumerate(texts)), "doc_id long, text string"), ranks, 100, 40).collect()
    assert len(encoded) > 2 * len(texts)
    found = defaultdict(list)
    for row in sorted(encoded, key=lambda row: row.part):
        found[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert found == {i: rank_encoding(ranks).encode_ordinary(text) for i, text in enumerate(texts)}


def test_packing_places_every_id_once(documents, vocabularies):
    library = Tokenizer.from_file(os.path.join(vocabularies, "byte_bpe_50k.json"))
    rows = documents.where("doc_id is not null and doc_id != 3")
    ids = {row.doc_id: [*library.encode(row.text or "", add_special_tokens=False).ids, 1] for row in rows.collect()}
    found = pack_documents(rows, os.path.join(vocabularies, "byte_bpe_50k.tiktoken"), capacity=64, group_documents=5, with_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in found:
        assert zlib.crc32(np.array(row.token_ids, "<u4")) == row.ids_crc32 and row.doc_tokens == len(ids[row.doc_id])
        pieces[row.doc_id].append((row.start, row.token_ids))
        sequences[row.sequence_id].append((row.offset, row.length))
    assert {doc: [i for _, piece in sorted(own) for i in piece] for doc, own in pieces.items()} == ids
    for own in sequences.values():
        own.sort()
        assert [offset for offset, _ in own] == [sum(length for _, length in own[:i]) for i in range(len(own))]
        assert sum(length for _, length in own) <= 64


def test_packing_an_empty_table(documents, vocabularies):
    assert pack_documents(documents.limit(0), os.path.join(vocabularies, "byte_bpe_50k.tiktoken")).count() == 0


@given(st.lists(st.integers(1, 10), max_size=40))
def test_first_fit_decreasing_equals_a_plain_scan(lengths):
    room, expected = [10] * len(lengths), {}
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        expected[item] = next(i for i, free in enumerate(room) if free >= lengths[item])
        room[expected[item]] -= lengths[item]
    bins, _ = first_fit_decreasing(np.array(lengths, np.int64), 10)
    assert dict(enumerate(bins.tolist())) == expected
