"""Word shingles of texts and their circulant MinHash signatures.

Words are the runs of bytes between ASCII white space, with A-Z lower-cased.
A text's shingle set holds the 64-bit hashes of its distinct runs of ``WIDTH``
words; a shorter text has one shingle, its whole word sequence, and a text
without words has none.  Everything here works on one text at a time and takes
it whole.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

WIDTH = 5
# Odd 64-bit multipliers, one per word of a shingle, so that word order counts.
_PLACE = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD],
    dtype=np.uint64,
)
# Shingles whose coordinates are computed together; keeps the work in the CPU's cache.
_BLOCK = 128


def words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z only) words of a text, split at ASCII white space."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit shingle hashes of a text (empty if it has no words)."""
    return shingles_of(words(text))


def shingles_of(found: list[bytes]) -> np.ndarray:
    """The shingle set of a text that is already split into words."""
    if len(found) < WIDTH:
        return np.array([xxh3_64_intdigest(b" ".join(found))] if found else [], dtype=np.uint64)
    hashed = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    n = len(hashed) - WIDTH + 1
    mixed = hashed[:n] * _PLACE[0]
    for place in range(1, WIDTH):
        mixed += hashed[place : place + n] * _PLACE[place]
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def _permute(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit integers (every step can be undone), in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """Circulant MinHash: ``size`` coordinates from two permutations.

    The first permutation scatters the shingles over the 32-bit universe.  The
    second is used ``size`` times, each time shifted circularly by one more
    place, and a coordinate is the smallest value that the set takes under it.
    """
    scattered = _permute(shingles.astype(np.uint32) ^ np.uint32(0x5BD1E995))
    shifts = np.arange(size, dtype=np.uint32)
    lowest = np.full(size, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(scattered), _BLOCK):
        # A row per shingle, so that the minimum runs over whole rows.
        values = _permute(scattered[start : start + _BLOCK, None] + shifts)
        np.minimum(lowest, values.min(axis=0), out=lowest)
    return lowest
