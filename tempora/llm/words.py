"""Words of many texts at once, found and hashed on their UTF-8 bytes with numpy."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

#: Bytes between words: space and the control characters from tab to carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Every ASCII character that is neither letter nor digit.
NOT_ALPHANUMERIC = np.array([code < 128 and not chr(code).isalnum() for code in range(256)])

_STEP, _SEGMENT = np.uint64(0x9E3779B97F4A7C15), 1 << 18


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    inverse = np.uint64(pow(int(_STEP), -1, 1 << 64))
    up, down = np.full(count, _STEP), np.full(count, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each range values[start:end]; equal ranges get equal hashes wherever they lie."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(1 << max(10, int(len(values) + 1).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a block of texts; text t has the words from bounds[t] to bounds[t + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def find_words(raw: np.ndarray, texts: np.ndarray, between: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """Words are runs of bytes not in `between`, never across the ends of `texts`; `lower` folds A-Z."""
    inside = ~between[raw]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = texts[(texts > 0) & (texts < len(raw))]
    first[cuts], last[cuts - 1] = inside[cuts], inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    codes = np.arange(256)
    if lower:
        codes = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    codes = mix(codes.astype(np.uint64) + np.uint64(1))
    hashes = np.zeros(len(starts), np.uint64)
    word = 0
    while word < len(starts):  # by segments, since the sums take many times the room of the text
        until = max(word + 1, int(np.searchsorted(ends, starts[word] + _SEGMENT, "right")))
        base = starts[word]
        hashes[word:until] = range_hashes(codes[raw[base : ends[until - 1]]], starts[word:until] - base, ends[word:until] - base)
        word = until
    return Words(starts, ends, hashes, np.searchsorted(starts, texts))
