"""Hashes of character and word n-grams, computed over whole texts at once."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0x100000001B3)
_WORD = re.compile(r"\w+")
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


@lru_cache(maxsize=4)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers from 0 on and those of its inverse, both modulo 2**64."""
    base, inverse = np.full(length, _BASE), np.full(length, _INVERSE)
    base[0] = inverse[0] = 1
    return np.cumprod(base, dtype=np.uint64), np.cumprod(inverse, dtype=np.uint64)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The hashes with every input bit spread over the upper bits."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * _ODD
    return hashes ^ (hashes >> np.uint64(29))


def character_ngrams(text: bytes, size: int) -> np.ndarray:
    """A hash for each run of ``size`` bytes in the text between two spaces."""
    codes = np.frombuffer(b" " + text + b" ", np.uint8).astype(np.uint64)
    hashes = np.zeros(max(len(codes) - size + 1, 0), np.uint64)
    for i in range(size):
        hashes = hashes * np.uint64(257) + codes[i : len(hashes) + i]
    return mixed(hashes)


def words_of(text: str | None) -> list[str]:
    """The text's words in lower case, without punctuation."""
    return _WORD.findall((text or "").lower())


def word_shingles(words: list[str], size: int) -> np.ndarray:
    """A hash for each run of ``size`` words.

    A word's hash is the difference of two prefix sums of the text's
    polynomial, scaled back to the word's start, so no word is hashed on its own.
    """
    if len(words) < size:
        return np.empty(0, np.uint64)
    codes = np.frombuffer(" ".join(words).encode() + b" ", np.uint8).astype(np.uint64)
    powers, inverses = _powers(max(1 << 16, 1 << len(codes).bit_length()))
    ends = np.flatnonzero(codes == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers[: len(codes)], dtype=np.uint64)])
    hashes = mixed((sums[ends] - sums[starts]) * inverses[starts])
    out = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        out = out * _BASE + hashes[i : len(out) + i]
    return mixed(out)
