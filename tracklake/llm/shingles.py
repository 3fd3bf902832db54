"""Word-shingle sets of texts as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit looks random."""
    values = values + _GOLDEN
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The distinct shingles of ``words`` consecutive words, as sorted hashes.

    A-Z are lower-cased; words are separated by blanks and the control
    characters U+0009 to U+000D, which is how ``bytes`` splits.  A text with
    fewer words is one shingle; a null text or one without words has none.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    width = min(words, len(tokens))
    shingles = np.full(len(tokens) - width + 1, width, np.uint64)
    for offset in range(width):
        shingles = mixed(shingles ^ hashes[offset : offset + len(shingles)])
    shingles.sort()
    return shingles[np.r_[True, shingles[1:] != shingles[:-1]]]
