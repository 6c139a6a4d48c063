"""Texts as arrays of word hashes, for operators that compare runs of words."""

from __future__ import annotations

import numpy as np
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly: equal inputs stay equal, others end up unrelated."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= _MULTIPLIER
    x ^= x >> np.uint64(29)
    x *= _MULTIPLIER
    x ^= x >> np.uint64(32)
    return x


def hashed(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(text: str | None) -> list[bytes]:
    """The words of a text: what stands between ASCII white space, in UTF-8."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` neighbouring words."""
    count = max(len(words) - n + 1, 0)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        out = out * _MULTIPLIER + words[k : k + count]
    return mixed(out)
