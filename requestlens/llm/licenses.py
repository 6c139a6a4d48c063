"""Find licence notices inside documents with MinHash over overlapping windows."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlens.llm.notices import NOTICES
from requestlens.llm.words import hashed, mixed, run_hashes

#: Words per shingle, and the share of a notice's shingles that a passage must hold.
SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: Highest accepted chance that no band of the best window retrieves a notice that it holds.
MISS_CHANCE = 1e-5
_WORD = re.compile(r"[^\W_]+")
_PASSAGE = ("license", "containment", "first_word", "n_words")


def bands_needed(similarity: float, miss_chance: float, rows: int = 1) -> int:
    """Bands of ``rows`` MinHash values at which a pair of this similarity is missed
    with at most ``miss_chance``."""
    return math.ceil(math.log(miss_chance) / math.log(1 - similarity**rows))


def _shingles(text: str | None) -> np.ndarray:
    """Hashes of the text's five-word runs, without regard to case and punctuation."""
    words = _WORD.findall(text.lower()) if text else []
    return run_hashes(hashed([w.encode("utf-8", "surrogatepass") for w in words]), SHINGLE_WORDS)


class NoticeIndex:
    """MinHash bands of the notices, by window length, and their shingles for the exact test.

    A notice is sought in windows of the next power of two of its length, one
    starting at every word. The window that starts with a notice holds at least
    ``MIN_CONTAINMENT`` of its shingles, at most twice as many of them in all;
    from that follow the similarity and the number of bands.
    """

    def __init__(self, notices: Iterable[tuple[str, str]]) -> None:
        self.notices = [(name, np.unique(s)) for name, text in notices if len(s := _shingles(text))]
        lowest = MIN_CONTAINMENT / (3 - MIN_CONTAINMENT)
        bands = bands_needed(lowest, MISS_CHANCE)
        self.seeds = mixed(np.arange(1, bands + 1, dtype=np.uint64))
        # The shingle that has the least hash of a notice in a band: (notice, band) for each.
        self.least: dict[int, list[tuple[int, int]]] = {}
        for k, (_, shingles) in enumerate(self.notices):
            for band, seed in enumerate(self.seeds):
                shingle = int(shingles[mixed(shingles ^ seed).argmin()])
                self.least.setdefault(shingle, []).append((k, band))
        # A quick first look by the lowest 16 bits.
        self.seen = np.zeros(1 << 16, dtype=bool)
        self.seen[[shingle & 0xFFFF for shingle in self.least]] = True

    def window(self, notice: int) -> int:
        return 1 << (len(self.notices[notice][1]) - 1).bit_length()

    def candidates(self, shingles: np.ndarray) -> set[int]:
        """Notices that share a band with some window of the shingles.

        A window has the MinHash value of a notice only if it holds the very
        shingle that the value comes from. So only windows around such shingles
        are hashed; the others can't match.
        """
        found: set[int] = set()
        for at in np.flatnonzero(self.seen[(shingles & np.uint64(0xFFFF)).astype(np.int64)]):
            for notice, band in self.least.get(int(shingles[at]), ()):
                if notice not in found:
                    length = self.window(notice)
                    start = max(at - length + 1, 0)
                    near = mixed(shingles[start : at + length] ^ self.seeds[band])
                    smaller = np.flatnonzero(near < near[at - start])
                    cut = int(np.searchsorted(smaller, at - start))
                    left = int(smaller[cut - 1]) if cut else -1
                    right = int(smaller[cut]) if cut < len(smaller) else len(near)
                    # The longest stretch around the shingle in which no hash is smaller.
                    if right - left - 1 >= min(length, len(shingles)):
                        found.add(notice)
        return found

    def passages(self, shingles: np.ndarray) -> list[tuple[str, float, int, int]]:
        """(name, containment, first word, words) of each passage that holds a notice.

        Related notices share most of their wording. Where passages overlap, the
        one that holds most shingles of its notice stays, then the shortest.
        """
        found = []
        for k in sorted(self.candidates(shingles)):
            wanted = self.notices[k][1]
            places = np.flatnonzero(np.isin(shingles, wanted))
            ends = np.searchsorted(places, places + self.window(k))
            for start, end in enumerate(ends):
                if end - start >= MIN_CONTAINMENT * len(wanted):
                    held, at = np.unique(shingles[places[start:end]], return_index=True)
                    if len(held) >= MIN_CONTAINMENT * len(wanted):
                        first, last = int(places[start]), int(places[start + at.max()])
                        found.append((-len(held), last - first + SHINGLE_WORDS, first, k))
        kept: list[tuple[int, int, int, float]] = []
        for held, n_words, first, k in sorted(found):
            if all(first >= f + n or f >= first + n_words for _, f, n, _ in kept):
                kept.append((k, first, n_words, -held / len(self.notices[k][1])))
        return [(self.notices[k][0], share, first, n_words) for k, first, n_words, share in sorted(kept)]


def scan_licenses(docs: DataFrame, notices: Iterable[tuple[str, str]] = NOTICES) -> DataFrame:
    """Find the notices, (licence, text) pairs, in every whole text of ``docs`` (doc_id, text).

    Windows over the text retrieve notices by MinHash bands; a passage counts if
    it holds at least 0.8 of the notice's five-word shingles, which is tested
    exactly. Where passages overlap, only the best match counts. Case and
    punctuation don't matter; notices under five words are never found.

    Returns one row per document: doc_id, n_licenses (distinct), and
    ``licenses``, an array of license, containment, first_word and n_words in
    the order of the notices. A document without any, or with a null or empty
    text, has an empty array. Each row stands alone, so ids may be null or
    repeated; other columns are ignored.
    """
    known = tuple(notices)

    @F.pandas_udf("array<struct<license:string, containment:double, first_word:long, n_words:long>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = NoticeIndex(known)
        for batch in batches:
            yield pd.Series(
                [[dict(zip(_PASSAGE, p)) for p in index.passages(_shingles(text))] for text in batch], dtype=object
            )

    return docs.select("doc_id", scan("text").alias("licenses")).select(
        "doc_id", F.size(F.array_distinct("licenses.license")).alias("n_licenses"), "licenses"
    )
