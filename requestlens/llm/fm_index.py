"""A compressed full-text index over word numbers: FM-index on a wavelet matrix.

The index answers which places hold a run of words, by backward search. It is
built for runs of up to 15 words, so sorting places by their next 16 words is
enough. All operations work on whole arrays of queries.
"""

from __future__ import annotations

import numpy as np

_ORDER = 16


class BitVector:
    """Packed bits with a running count per 64 of them."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = (np.cumsum(counts) - counts).astype(np.int32)
        self.ones = int(counts.sum())

    def rank(self, ends: np.ndarray) -> np.ndarray:
        """Number of ones before each position."""
        block = ends >> 6
        mask = (np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.words[block] & mask)


class WaveletMatrix:
    """A sequence of numbers, one bit vector per binary digit, that counts any number up to any place."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels: list[tuple[int, int, BitVector]] = []
        for shift in reversed(range(max(int(values.max(initial=0)).bit_length(), 1))):
            bits = (values >> shift) & 1
            vector = BitVector(bits)
            zeros = len(values) - vector.ones
            self.levels.append((shift, zeros, vector))
            values = np.concatenate((values[bits == 0], values[bits == 1]))

    def count(self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each symbol occurs before its start, and before its end."""
        first = np.zeros_like(starts)
        for shift, zeros, vector in self.levels:
            one = ((symbols >> shift) & 1).astype(bool)
            first, starts, ends = (
                np.where(one, zeros + ones, place - ones)
                for place, ones in ((p, vector.rank(p)) for p in (first, starts, ends))
            )
        return starts - first, ends - first


class FmIndex:
    """An index over a text of symbols from 0 to some largest one."""

    def __init__(self, text: np.ndarray) -> None:
        n = len(text)
        rank, width = text.astype(np.int64), 1
        while width < _ORDER:
            rank = np.unique(rank * (int(rank.max()) + 1) + np.roll(rank, -width), return_inverse=True)[1]
            width *= 2
        #: The places of the text in the order of what follows them.
        self.places = np.argsort(rank, kind="stable")
        self.size = n
        self.last = WaveletMatrix(text[self.places - 1])
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(text))))

    def search(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of ``places`` that hold each run (a row of symbols), from its last word backwards.

        A range of one place is not narrowed further: for runs taken from the
        text itself that place is already the only one.
        """
        lo = self.starts[runs[:, -1]].copy()
        hi = self.starts[runs[:, -1] + 1].copy()
        open_ = np.flatnonzero(hi - lo > 1)
        for k in range(runs.shape[1] - 2, -1, -1):
            symbols = runs[open_, k]
            before, upto = self.last.count(symbols, lo[open_], hi[open_])
            lo[open_], hi[open_] = self.starts[symbols] + before, self.starts[symbols] + upto
            open_ = open_[hi[open_] - lo[open_] > 1]
        return lo, hi
