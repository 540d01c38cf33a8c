"""Word shingles of whole texts as sorted 64-bit hashes, and MinHash signatures of them."""

from __future__ import annotations

import numpy as np
import xxhash

from rulecraft.llm.words import WordCache

_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(max_words: int = 400_000) -> WordCache:
    return WordCache(xxhash.xxh3_64_intdigest, max_words)


def shingle_set(text: bytes, width: int, words: WordCache) -> np.ndarray:
    """The distinct hashes of all runs of ``width`` words, ascending.

    ASCII letters are lower-cased.  A text with fewer words has one shingle, its whole
    sequence; a text without words has none.
    """
    found = text.lower().split()
    if not found:
        return np.empty(0, np.uint64)
    one = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    n = max(1, len(one) - width + 1)
    out = np.full(n, min(width, len(one)), np.uint64)
    for k in range(min(width, len(one))):
        out = (out ^ one[k : k + n]) * _MIX
        out ^= out >> np.uint64(29)
    out.sort()
    return out[np.append(True, out[1:] != out[:-1])]


class MinHasher:
    """Signatures of ``size`` values of 16 bits; two sets agree in each with the chance of their Jaccard similarity."""

    def __init__(self, size: int, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.factors = draw.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.shifts = draw.integers(0, 2**63, size, dtype=np.uint64)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        least = np.full(len(self.factors), np.uint64(2**64 - 1))
        for at in range(0, len(shingles), 4096):
            some = shingles[at : at + 4096]
            least = np.minimum(least, (some * self.factors[:, None] + self.shifts[:, None]).min(axis=1))
        return (least >> np.uint64(40)).astype(np.uint16)
