"""Words and word windows of a text as 64-bit hashes, computed inside Python tasks.

A word is a run of characters other than space and the controls tab to
carriage return.  In UTF-8 those bytes never occur inside another character,
so ``bytes.split`` finds exactly these words.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words; none if there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = (out ^ words[k:k + n]) * _MIX
        out ^= out >> np.uint64(29)
    return out
