"""Tokenizer work done piece by piece.

A byte-level BPE tokenizer never joins a visible character with white space
after it, so a text can be cut there without changing its ids. Most such
pieces are words that came before, and each is encoded once.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Split pattern that belongs to the byte-level BPE rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def cut_before_spaces(texts: pa.LargeStringArray) -> pa.ListArray:
    """The pieces of each text, cut between a visible character and a space or line end."""
    mark = "\0"
    while pc.any(pc.match_substring(texts, mark)).as_py():
        mark += "\0"
    return pc.split_pattern(pc.replace_substring_regex(texts, r"([!-~\pL])([ \n])", rf"\1{mark}\2"), mark)


class PieceTable:
    """Looks up what `encode` gives for the pieces of texts, in a bounded table of known pieces."""

    def __init__(self, encode: Callable[[list[str]], list], kind: pa.DataType, known: int = 150_000, longest: int = 40):
        self.encode, self.kind, self.known, self.longest = encode, kind, known, longest
        self.table: dict = {}

    def __call__(self, texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
        """The value of every piece of every text in order, and where each text's pieces start and end."""
        table = self.table
        if len(table) > self.known:
            table.clear()
        pieces = cut_before_spaces(texts)
        coded = pieces.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [piece for piece in distinct if piece not in table]
        table.update(zip(new, self.encode(new) if new else []))
        values = pa.array([table[piece] for piece in distinct], self.kind).take(coded.indices)
        for piece in new:
            if len(piece) > self.longest:
                del table[piece]
        ends = pieces.offsets.to_numpy()
        return values, ends - ends[0]


def count_ids(counter: PieceTable, texts: pa.LargeStringArray) -> np.ndarray:
    """Number of tokens of each text."""
    values, ends = counter(texts)
    return np.diff(np.append(0, np.cumsum(values.to_numpy()))[ends])


def encode_ids(encoder: PieceTable, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in one array, and where each text's ids start and end in it."""
    values, ends = encoder(texts)
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    raw = values.buffers()[2]
    ids = np.frombuffer(raw, "<u4", offsets[-1] // 4) if raw is not None else np.zeros(0, "<u4")
    return ids, offsets[ends] // 4


@lru_cache(maxsize=2)
def token_counter(path: str) -> PieceTable:
    """Number of tokens of each piece, by the library that the vocabulary file belongs to.

    `.json` files are read by `tokenizers` and must hold a byte-level BPE. Special strings
    inside texts are handled as the file says.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    if "ByteLevel" not in str(tokenizer.pre_tokenizer):
        raise ValueError(f"{path} is not a byte-level BPE; its texts can't be cut before spaces")
    return PieceTable(lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], pa.int64())


@lru_cache(maxsize=2)
def rank_encoding(path: str, specials: tuple[tuple[str, int], ...] = ()):
    """`tiktoken` encoding for a rank file; `specials` are strings with ids of their own."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=dict(specials))


@lru_cache(maxsize=2)
def id_encoder(path: str, specials: tuple[tuple[str, int], ...] = ()) -> PieceTable:
    """Ids of each piece as little-endian unsigned 32-bit integers."""
    encoding = rank_encoding(path, specials)

    def encode(texts: list[str]) -> list[bytes]:
        if not specials:
            return [array("I", encoding.encode_ordinary(text)).tobytes() for text in texts]
        marked = [any(name in text for name, _ in specials) for text in texts]
        return [
            array("I", encoding.encode(text, allowed_special="all") if special else encoding.encode_ordinary(text)).tobytes()
            for text, special in zip(texts, marked)
        ]

    return PieceTable(encode, pa.large_binary())
