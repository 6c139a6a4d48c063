"""Pack tokenised documents into sequences of a fixed number of tokens."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from requestlens.llm.bins import plan_sequences
from requestlens.sources.staged import stored

#: How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Runs of white space from this length on overflow the stack of the faster encoder.
_LONG_SPACE = re.compile(r"\s{5000}")
_PIECES = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, chunk int, place long"
)


def _byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes are the
    characters from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def text_encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """A function from text to ids for a byte-level vocabulary file's content (JSON).

    The ids are those of ``tokenizers``: where a text spells out an added token,
    it gets that token's id. Texts without any go through an encoder that yields
    the same ids several times faster.
    """
    bytes_of = _byte_of_character()
    model = json.loads(vocabulary)
    special = {t["content"] for t in model["added_tokens"]}
    ranks = {
        bytes(bytes_of[c] for c in token): rank
        for token, rank in model["model"]["vocab"].items()
        if token not in special
    }
    fast = tiktoken.Encoding(
        "vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    slow = Tokenizer.from_str(vocabulary)
    added = re.compile("|".join(map(re.escape, special)) or r"(?!)")

    def encode(text: str) -> list[int]:
        if added.search(text) or (len(text) >= 5000 and _LONG_SPACE.search(text)):
            return slow.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def cut_pieces(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all but the first fill a whole sequence."""
    first = n_tokens % capacity or capacity
    return [(0, first), *((s, capacity) for s in range(first, n_tokens, capacity))]


def document_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenise each text and cut it: one row per piece, with its number among
    the equally long pieces (``place``) of the task (``chunk``) that made it."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = text_encoder(shared.value)
        chunk = TaskContext.get().partitionId()
        places = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*encode(text or ""), end_id], dtype="<u4")
                for piece, (start, length) in enumerate(cut_pieces(len(ids), capacity)):
                    crc = zlib.crc32(ids[start : start + length].tobytes())
                    rows.append((doc_id, piece, start, length, crc, chunk, places[length]))
                    places[length] += 1
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in _PIECES.split(", ")])
            out["doc_id"] = out["doc_id"].astype("Int64")
            yield out

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pieces, _PIECES)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 1024
) -> DataFrame:
    """Place all of ``docs`` (doc_id, text) in few sequences of at most ``capacity`` tokens.

    A document is its tokens and ``end_id``. Only documents that are longer than
    a sequence are cut; then the first piece may be shorter than the others.
    Returns one row per piece: doc_id, piece, start, length, ids_crc32 (of the
    little-endian 32-bit ids), sequence_id, offset.

    The number of pieces of each length, at most ``capacity`` numbers, is all
    that is gathered; ``plan_sequences`` turns it into ranges of pieces for each
    place of a sequence, and a join carries the ranges out.

    A null text is empty and becomes a piece with the end token alone. Null ids
    and repeated rows are packed like others. An empty table gives no rows.
    """
    spark = docs.sparkSession
    vocabulary = Path(tokenizer_file).read_text(encoding="utf-8")
    pieces = stored(document_pieces(docs, vocabulary, end_id, capacity), "pieces")
    # Number the pieces of each length over all chunks: those of earlier chunks come first.
    sizes = pieces.groupBy("length", "chunk").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(starts, ["length", "chunk"]).withColumn("rank", F.col("before") + F.col("place"))

    histogram = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    ranges, taken, first_sequence = [], dict.fromkeys(histogram, 0), 0
    for bins in plan_sequences(histogram, capacity):
        offset = 0
        for length, each in bins.content:
            start = taken[length]
            taken[length] += each * bins.count
            ranges.append((length, start, taken[length], each, first_sequence, offset))
            offset += length * each
        first_sequence += bins.count
    plan = spark.createDataFrame(
        ranges, "length long, lowest long, above long, each long, first long, at long"
    )
    inside = F.col("rank") - F.col("lowest")
    return (
        # The plan's size follows from the capacity alone.
        numbered.join(F.broadcast(plan), "length")
        .filter("rank >= lowest AND rank < above")
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "ids_crc32",
            (F.col("first") + F.floor(inside / F.col("each"))).cast("long").alias("sequence_id"),
            (F.col("at") + inside % F.col("each") * F.col("length")).cast("long").alias("offset"),
        )
    )
