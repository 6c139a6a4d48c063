"""Remove passages that an earlier document already holds, with FM-indexes over shards.

A passage repeats if 13 words in a row do. Shards are cut by content: of the
4-word runs inside a 13-word window, the one with the least hash is the window's
anchor. Equal windows have equal anchors, wherever they stand, so all copies of
a window meet in the shard of their anchor and no text has to be held against
every shard. Stretches of text whose anchor occurs in one document only can't
repeat and are not indexed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlens.llm.fm_index import FmIndex
from requestlens.llm.words import hashed, run_hashes, split_words
from requestlens.sources.staged import stored

#: Words in a row that make a repeated passage, and words of an anchor.
WINDOW_WORDS = 13
ANCHOR_WORDS = 4
#: A task's share of the text is indexed in shards of about this many words.
SHARD_WORDS = 400_000


def window_anchors(words: np.ndarray) -> np.ndarray:
    """The anchor of every 13-word window: the least hash of its 4-word runs."""
    least = run_hashes(words, ANCHOR_WORDS)
    span, width = WINDOW_WORDS - ANCHOR_WORDS + 1, 1
    if len(least) < span:
        return least[:0]
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[: len(least) - (span - width)], least[span - width :])


def _document_anchors(docs: DataFrame) -> DataFrame:
    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(window_anchors(hashed(split_words(t)))).view(np.int64) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "anchor": np.concatenate([*found, np.zeros(0, np.int64)]),
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(np.int64), [len(x) for x in found]),
                }
            )

    return docs.filter("doc_id IS NOT NULL").mapInPandas(anchors, "anchor long, doc_id long")


def _shared_anchors(docs: DataFrame) -> DataFrame:
    """For each document, its anchors that other documents have as well."""
    # Read twice below; a lost part is computed again from the documents.
    anchors = _document_anchors(docs).persist(StorageLevel.DISK_ONLY)
    shared = (
        anchors.groupBy("anchor")
        .agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
        .filter("least < most")
        .select("anchor")
    )
    by_document = anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    result = stored(by_document, "anchors")
    anchors.unpersist()
    return result


def _kept(words: list[bytes], removed: np.ndarray | None = None) -> tuple[int, int, str]:
    left = words if removed is None else [w for w, r in zip(words, removed) if not r]
    return len(words), len(words) - len(left), hashlib.sha256(b" ".join(left)).hexdigest()


def _signed(value: int) -> int:
    """A 64-bit hash as Spark's signed number."""
    return (int(value) + (1 << 63)) % (1 << 64) - (1 << 63)


_STRETCH = "array<struct<anchor:long,content:long,start:int,end:int>>"


def _stretches(docs: DataFrame) -> DataFrame:
    """One row per document with the places of the stretches that may repeat.

    A stretch covers neighbouring windows with one shared anchor. Documents
    without any are finished: their text is not carried on.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, anchors in zip(batch["doc_id"], batch["text"], batch["anchors"]):
                words = split_words(text)
                found = []
                if anchors is not None:
                    hashes = hashed(words)
                    of_window = window_anchors(hashes)
                    ends = np.flatnonzero(np.append(of_window[1:] != of_window[:-1], True)) + 1
                    starts = np.concatenate(([0], ends[:-1]))
                    shared = np.isin(of_window[starts].view(np.int64), np.asarray(anchors, dtype=np.int64))
                    for start, end in zip(starts[shared].tolist(), ends[shared].tolist()):
                        end += WINDOW_WORDS - 1
                        content = xxhash.xxh3_64_intdigest(hashes[start:end].tobytes())
                        found.append((_signed(of_window[start]), _signed(content), start, end))
                n_words, _, digest = (len(words), 0, None) if found else _kept(words)
                version = xxhash.xxh3_64_intdigest((text or "").encode("utf-8", "surrogatepass"))
                rows.append((doc_id, _signed(version), n_words, digest, text if found else None, found))
            out = pd.DataFrame(rows, columns=["doc_id", "version", "n_words", "kept_sha256", "text", "stretches"])
            out["doc_id"] = out["doc_id"].astype("Int64")
            yield out

    return docs.mapInPandas(
        cut,
        f"doc_id long, version long, n_words long, kept_sha256 string, text string, stretches {_STRETCH}",
    )


def first_documents(stretches: list[np.ndarray], documents: np.ndarray) -> list[np.ndarray]:
    """For every window of each stretch, the smallest id of a document that holds it.

    ``documents`` has the smallest id for each whole stretch. The stretches form
    one text with a mark after each; an FM-index over it finds the places of
    each distinct window.
    """
    lengths = np.array([len(s) for s in stretches])
    words = np.concatenate(stretches)
    ends = np.cumsum(lengths + 1)
    symbols = np.zeros(int(ends[-1]), dtype=np.int64)
    inside = np.ones(len(symbols), dtype=bool)
    inside[ends - 1] = False
    symbols[inside] = np.unique(words, return_inverse=True)[1] + 1
    owner = np.repeat(np.arange(len(stretches)), lengths + 1)

    text = np.zeros(len(symbols), dtype=np.uint64)
    text[inside] = words
    starts = np.flatnonzero(np.arange(len(symbols)) < np.repeat(ends - WINDOW_WORDS, lengths + 1))
    _, example, same = np.unique(run_hashes(text, WINDOW_WORDS)[starts], return_index=True, return_inverse=True)

    index = FmIndex(symbols)
    runs = symbols[starts[example][:, None] + np.arange(WINDOW_WORDS)]
    lo, hi = index.search(runs)
    by_place = np.append(documents[owner[index.places]], np.iinfo(np.int64).max)
    first = np.empty(len(lo), dtype=np.int64)
    order = np.argsort(lo)
    bounds = np.column_stack((lo[order], hi[order])).ravel()
    first[order] = np.minimum.reduceat(by_place, bounds)[::2]
    return np.split(first[same], np.cumsum(lengths - WINDOW_WORDS + 1)[:-1])


def _first_by_stretch(found: DataFrame) -> DataFrame:
    """Index the distinct stretches in shards, each holding whole groups of one anchor."""

    def words_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, stretches in zip(batch["doc_id"], batch["text"], batch["stretches"]):
                words = split_words(text)
                for s in stretches:
                    rows.append((s["anchor"], s["content"], b" ".join(words[s["start"] : s["end"]]), doc_id))
            yield pd.DataFrame(rows, columns=["anchor", "content", "words", "doc_id"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size = 0

        def shard(rows: pd.DataFrame) -> pd.DataFrame:
            words = [w.split() for w in rows["words"]]
            flat = hashed([w for part in words for w in part])
            words = np.split(flat, np.cumsum([len(part) for part in words])[:-1])
            first = first_documents(words, rows["doc_id"].to_numpy(np.int64))
            return pd.DataFrame({"anchor": rows["anchor"], "content": rows["content"], "first": first})

        for batch in batches:
            held.append(batch)
            size += len(batch) * WINDOW_WORDS
            if size >= SHARD_WORDS:
                rows = pd.concat(held, ignore_index=True)
                # The last anchor may go on in the next batch.
                full = rows["anchor"] != rows["anchor"].iloc[-1]
                held = [rows[~full]]
                size = len(held[0]) * WINDOW_WORDS
                if full.any():
                    yield shard(rows[full].reset_index(drop=True))
        if held and sum(map(len, held)):
            yield shard(pd.concat(held, ignore_index=True))

    return (
        # Equal stretches of many documents become one before they are shuffled.
        found.filter("text IS NOT NULL")
        .select("doc_id", "text", "stretches")
        .mapInPandas(words_of, "anchor long, content long, words binary, doc_id long")
        .groupBy("anchor", "content", "words")
        .agg(F.min("doc_id").alias("doc_id"))
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInPandas(search, "anchor long, content long, first array<long>")
    )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every word of ``docs`` (doc_id, text) that lies in a passage of an earlier document.

    A window is 13 consecutive words; words are what stands between ASCII white
    space, taken as they are. A word goes if a window around it also occurs in a
    document with a smaller id. Windows are judged on the input, so the order of
    work doesn't matter.

    Returns one row per input row: doc_id, n_words, n_removed, kept_sha256 (of
    the words that stay, joined by one space) and ``removed``, the (start, end)
    word positions that go. A null text has no words. A row without an id is
    returned whole and removes nothing elsewhere; rows that repeat an id don't
    remove each other's words. Other columns are ignored. Words are compared by
    64-bit hashes.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stored(_stretches(texts.join(_shared_anchors(texts), "doc_id", "left")), "stretches")
    first = stored(_first_by_stretch(found), "first")
    stretches = found.select("doc_id", "version", F.explode("stretches").alias("s")).select(
        "doc_id", "version", "s.*"
    )
    covered = (
        stretches.join(first, ["anchor", "content"])
        .filter("array_min(first) < doc_id")
        .groupBy("doc_id", "version")
        .agg(
            F.collect_list("start").alias("starts"),
            F.collect_list(F.expr("transform(first, d -> d < doc_id)")).alias("earlier"),
        )
    )

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, starts, earlier in zip(*(batch[c] for c in ("doc_id", "text", "starts", "earlier"))):
                words = split_words(text)
                depth = np.zeros(len(words) + 1, dtype=np.int64)
                for start, flags in zip(starts if starts is not None else (), earlier if earlier is not None else ()):
                    at = start + np.flatnonzero(flags)
                    depth[at] += 1
                    depth[at + WINDOW_WORDS] -= 1
                removed = np.cumsum(depth) > 0
                edges = np.flatnonzero(np.diff(removed, prepend=False)).tolist()
                spans = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]
                rows.append((doc_id, *_kept(words, removed), spans))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_sha256", "removed"])

    result = "doc_id long, n_words long, n_removed long, kept_sha256 string, removed array<struct<start:int,end:int>>"
    open_ = found.filter("text IS NOT NULL").select("doc_id", "version", "text")
    done = found.filter("text IS NULL").select(
        "doc_id",
        "n_words",
        F.lit(0).cast("long").alias("n_removed"),
        "kept_sha256",
        F.expr("CAST(array() AS array<struct<start:int,end:int>>)").alias("removed"),
    )
    return done.unionByName(
        open_.join(covered, ["doc_id", "version"], "left")
        .select("doc_id", "text", "starts", "earlier")
        .mapInPandas(finish, result)
    )
