"""Near duplicates by SimHash fingerprints that differ in very few bits.

Each bit of a fingerprint tells whether most three-word shingles of a text have
it set in their hashes. Fingerprints are cut into ``BLOCKS`` blocks. If two of
them differ in at most ``MAX_BITS`` bits, at most so many blocks are spoiled and
all others are equal, so they meet in a bucket of fingerprints that are equal
outside some ``MAX_BITS`` blocks; there the differing bits are counted.

A bucket with very many fingerprints, such as those of one text's variants, is
not compared pair by pair. Two fingerprints differ in at most two bits if and
only if changing one bit or none in each leads to the same number. All that
reach a number are therefore linked with the least of them, which connects the
same fingerprints with a number of rows that follows that of the fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlens.llm.words import split_words
from requestlens.operators.components import connected_components
from requestlens.sources.staged import stored

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 2
BLOCKS = 6
#: Buckets with more fingerprints are linked through one-bit changes.
PAIRED_BUCKET = 32
#: Hashes whose bits are counted at once.
_BLOCK = 1 << 14


def simhash(text: str | None) -> int:
    """The 64-bit fingerprint of a text, 0 if it has no words.

    Letters A to Z are lower-cased. A text with fewer words than a shingle is one
    shingle. A bit is set if it is in more than half of the shingles' hashes.
    """
    words = split_words(text)
    if not words:
        return 0
    joined = b" ".join(words).lower()
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = min(SHINGLE_WORDS, len(words)) - 1
    spans = zip(starts.tolist(), ends[last:].tolist())
    count = len(words) - last
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans), "<u8", count)
    bits = np.zeros(64, np.int64)
    for start in range(0, count, _BLOCK):
        part = hashes[start : start + _BLOCK].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > count, bitorder="little").view("<u8")[0])


def _fingerprints(docs: DataFrame) -> DataFrame:
    def fingerprint(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([simhash(text) for text in batch["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": prints})

    # Ids travel as text, as pandas has no whole numbers with nulls.
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    prints = rows.mapInPandas(fingerprint, "doc_id string, fingerprint long")
    return prints.select(F.col("doc_id").cast("long").alias("doc_id"), "fingerprint")


def _bucket_masks() -> list[int]:
    """Every choice of blocks that may be spoiled, as the mask of all other bits."""
    blocks = [sum(1 << int(bit) for bit in bits) for bits in np.array_split(np.arange(64), BLOCKS)]
    masks = [(1 << 64) - 1 - sum(spoiled) for spoiled in combinations(blocks, MAX_BITS)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints with at most ``MAX_BITS`` differing bits."""
    own = F.col("fingerprint")
    buckets = [F.struct(F.lit(k).alias("mask"), own.bitwiseAND(F.lit(m)).alias("part")) for k, m in enumerate(_bucket_masks())]
    members = prints.select("fingerprint", F.inline(F.array(*buckets)))
    sizes = members.groupBy("mask", "part").agg(F.count("*").alias("size")).filter("size > 1")
    members = stored(members.join(sizes, ["mask", "part"]), "buckets")

    paired = members.filter(F.col("size") <= PAIRED_BUCKET)
    other = paired.select("mask", "part", F.col("fingerprint").alias("other"))
    close = F.bit_count(own.bitwiseXOR(F.col("other"))) <= MAX_BITS
    pairs = paired.join(other, ["mask", "part"]).filter((own < F.col("other")) & close)

    changes = [0, *np.left_shift(np.uint64(1), np.arange(64, dtype=np.uint64)).view(np.int64).tolist()]
    crowded = members.filter(F.col("size") > PAIRED_BUCKET).select("fingerprint").distinct()
    changed = crowded.select("fingerprint", F.explode(F.array(*[own.bitwiseXOR(F.lit(c)) for c in changes])).alias("number"))
    least = changed.groupBy("number").agg(F.min("fingerprint").alias("other"))
    chained = changed.join(least, "number").filter(own != F.col("other"))
    return pairs.select(own.alias("a"), F.col("other").alias("b")).union(
        chained.select(own.alias("a"), F.col("other").alias("b"))
    ).distinct()


def fingerprint_components(docs: DataFrame) -> DataFrame:
    """Fingerprints of ``docs`` (doc_id, text), and what they connect.

    Returns one row per input row: doc_id, fingerprint (16 hexadecimal digits)
    and component_id, the smallest doc_id that can be reached over fingerprints
    with at most ``MAX_BITS`` differing bits, itself included.

    A null or blank text has the fingerprint zero and is linked like any other.
    Rows that repeat stay; a row without an id belongs to the component of its
    fingerprint, which has no id if none of its rows has one. Other columns are
    ignored; an empty table gives an empty result.
    """
    rows = stored(_fingerprints(docs), "fingerprints")
    first = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    components = connected_components(stored(_links(first.select("fingerprint")), "links"))
    named = first.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = stored(named.join(least, "component").select("fingerprint", "component_id"), "components")
    return rows.join(found, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
