"""Token ids of BPE vocabularies that mark the end of a word, through a table of known pieces."""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc

from tempora.llm.pieces import PieceTable

# A word, signs after it, or both: the vocabulary's rules split these between letters and signs only.
_PLAIN = r"^[ \n]?([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)$"


@lru_cache(maxsize=2)
def word_id_encoder(path: str) -> PieceTable:
    """Ids of each piece, as `tokenizers` gives them, as little-endian unsigned 32-bit integers.

    The file must hold a BPE of lower-case words whose last token ends in a mark. Most
    pieces are a word and signs after it. They are merged by `tiktoken` with the same
    vocabulary, where a space stands for the mark, several times as fast; all others,
    such as digits, other scripts and special strings, go to `tokenizers` itself.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    mark, codes = model["end_of_word_suffix"], _byte_codes()
    ranks = {}
    for token, rank in model["vocab"].items():
        word = token.removesuffix(mark)
        ranks[bytes(codes[sign] for sign in word) + b" " * (word != token)] = rank
    merged = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def encode(pieces: list[str]) -> list[bytes]:
        texts = pa.array(pieces, pa.large_string())
        words = pc.replace_substring_regex(pc.utf8_lower(texts), _PLAIN, r"\1 \2 ").to_pylist()
        plain = pc.match_substring_regex(texts, _PLAIN).to_pylist()
        others = tokenizer.encode_batch_fast([piece for piece, own in zip(pieces, plain) if not own], add_special_tokens=False)
        rest = iter(others)
        return [array("I", merged.encode_ordinary(word) if own else next(rest).ids).tobytes() for word, own in zip(words, plain)]

    return PieceTable(encode, pa.large_binary(), known=300_000)


def _byte_codes() -> dict[str, int]:
    """The byte for which each sign of a byte-level vocabulary stands: visible Latin-1 for itself, the rest from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
