"""Hashes of the words and word shingles of a text, as numpy arrays."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

#: Words of a shingle.
SHINGLE = 5


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambler of unsigned 64-bit integers (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, salt: int = 0) -> np.ndarray:
    """n fixed pseudo-random 64-bit integers, the same in every process."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(salt << 32)) * np.uint64(0x9E3779B97F4A7C15))


def words(text: str | None) -> list[bytes]:
    """The runs of characters other than ASCII white space, with A-Z in lower case; none for null."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def hash_words(found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))


def shingles(hashes: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Hashes of all runs of `size` words in order; a shorter text is one shingle, an empty one has none."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    n = len(hashes) - size + 1
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(0x5851F42D4C957F2D) + hashes[k : k + n]
    return mix(total)
