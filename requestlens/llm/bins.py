"""Plan how to fill sequences from a histogram of piece lengths.

The plan works on counts per length, so its size depends on the capacity of a
sequence and not on the number of documents.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Groups of equal cardinality into which large pieces are sorted by length.
GROUPS = 48
#: Pieces up to this share of a sequence are small: they fill what the others leave.
SMALL_SHARE = 1 / 8
#: A combination is used while its sequences leave at most this share of their room empty.
MAX_SLACK = 1 / 256


@dataclass
class Bins:
    """``count`` sequences with the same content: (length, pieces of it) from the start on."""

    count: int
    free: int
    content: list[tuple[int, int]] = field(default_factory=list)


def _equal_groups(lengths: dict[int, int], groups: int) -> list[list[int]]:
    """Sort lengths, longest first, into groups with about the same number of pieces.

    Pieces of one length stay together, so a very common length is a group of its own.
    """
    size = sum(lengths.values()) / groups
    out: list[list[int]] = []
    filled = size
    for length in sorted(lengths, reverse=True):
        if filled >= size or filled + lengths[length] > 1.5 * size:
            out.append([])
            filled = 0
        out[-1].append(length)
        filled += lengths[length]
    return out


def _best_pattern(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """The multiset of sizes within the capacity that has the highest value (unbounded knapsack)."""
    best = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = sizes <= room
        best[room] = best[room - 1]
        if fits.any():
            gains = np.where(fits, best[room - np.minimum(sizes, room)] + values, -1.0)
            k = int(gains.argmax())
            if gains[k] > best[room] + 1e-12:
                best[room], choice[room] = gains[k], k
    pattern = np.zeros(len(sizes))
    room = capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return pattern


def _configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, from the linear programme over all patterns, rounded down.

    Columns are generated as needed: the dual prices of the current basis give
    the next pattern, until no pattern is worth more than one sequence.
    """
    n = len(sizes)
    basis = np.diag((capacity // sizes).astype(float))
    for _ in range(60 * n):
        prices = np.linalg.solve(basis.T, np.ones(n))
        pattern = _best_pattern(sizes, prices, capacity)
        if pattern @ prices <= 1 + 1e-7:
            break
        amounts = np.linalg.solve(basis, demand)
        step = np.linalg.solve(basis, pattern)
        ratio = np.where(step > 1e-9, np.maximum(amounts, 0) / np.where(step > 1e-9, step, 1), np.inf)
        basis[:, int(ratio.argmin())] = pattern
    amounts = np.linalg.solve(basis, demand)
    return [(basis[:, k], int(amounts[k] + 1e-6)) for k in range(n) if amounts[k] >= 1 - 1e-6]


def _longest(pool: np.ndarray, limit: int) -> int:
    """The longest length up to ``limit`` that is left in the pool; 0 if there is none."""
    left = np.flatnonzero(pool[: limit + 1])
    return int(left[-1]) if len(left) else 0


def _substitute(pattern: np.ndarray, count: int, sizes: np.ndarray, pool: np.ndarray) -> list[Bins]:
    """Fill ``count`` sequences of one pattern with actual lengths from the pool.

    Each place takes the longest piece up to its group's rounded size. The last
    place also uses the room that rounding left over. Once that leaves sequences
    with a gap, their pieces stay in the pool for the best fit. Runs of equal
    sequences stay together as one entry.
    """
    places = [int(size) for size, k in zip(sizes, pattern) for _ in range(int(k))]
    capacity = len(pool) - 1
    out = []
    while count:
        room = capacity
        content: dict[int, int] = {}
        for n, size in enumerate(places, 1):
            length = _longest(pool, room if n == len(places) else size)
            if length:
                content[length] = content.get(length, 0) + 1
                pool[length] -= 1
                room -= length
        if not content or room > capacity * MAX_SLACK:
            for length, k in content.items():
                pool[length] += k
            break
        more = min([count - 1, *(int(pool[x]) // k for x, k in content.items())])
        for length, k in content.items():
            pool[length] -= k * more
        out.append(Bins(1 + more, room, list(content.items())))
        count -= 1 + more
    return out


def _best_fit(bins: list[Bins], lengths: dict[int, int], capacity: int) -> list[Bins]:
    """Add pieces, longest first, each to the fullest sequence that still has room."""
    by_free: dict[int, list[Bins]] = {}
    for b in bins:
        by_free.setdefault(b.free, []).append(b)
    for length in sorted(lengths, reverse=True):
        left = lengths[length]
        for free in range(length, capacity + 1):
            while left and by_free.get(free):
                b = by_free[free].pop()
                each = min(free // length, left)
                times = min(b.count, left // each)
                if times < b.count:
                    by_free[free].append(Bins(b.count - times, free, b.content))
                rest = free - each * length
                by_free.setdefault(rest, []).append(Bins(times, rest, [*b.content, (length, each)]))
                left -= times * each
        if left:
            each = capacity // length
            for times, k in ((left // each, each), (1, left % each)):
                if times and k:
                    rest = capacity - k * length
                    by_free.setdefault(rest, []).append(Bins(times, rest, [(length, k)]))
    return [b for same in by_free.values() for b in same if b.content]


def plan_sequences(lengths: dict[int, int], capacity: int, groups: int = GROUPS) -> list[Bins]:
    """Place all pieces of a histogram {length: count} into few sequences of ``capacity``.

    Large pieces are rounded up to the longest of their group; the linear
    programme over those few sizes says which combinations to use; actual pieces
    take the places. What is left over, and then the small pieces, go where they
    fit best. Zero lengths are not allowed.
    """
    full = lengths.get(capacity, 0)
    small = int(capacity * SMALL_SHARE)
    large = {x: n for x, n in lengths.items() if small < x < capacity and n}
    bins = [Bins(full, 0, [(capacity, 1)])] if full else []
    if large:
        members = _equal_groups(large, groups)
        sizes = np.array([group[0] for group in members])
        demand = np.array([sum(large[x] for x in group) for group in members], dtype=float)
        pool = np.zeros(capacity + 1, dtype=np.int64)
        pool[list(large)] = list(large.values())
        # Patterns with the longest pieces first: those have the fewest partners.
        for pattern, count in sorted(
            _configurations(sizes, demand, capacity), key=lambda c: int(np.flatnonzero(c[0])[0])
        ):
            bins += _substitute(pattern, count, sizes, pool)
        bins = _best_fit(bins, {x: int(pool[x]) for x in large if pool[x]}, capacity)
    return _best_fit(bins, {x: n for x, n in lengths.items() if x <= small and n}, capacity)
