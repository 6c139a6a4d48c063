"""Near duplicates with Order MinHash and an exact, banded alignment.

A text is the row of its five-word shingles, each labelled with how often it
has occurred before, so that all labelled shingles of a text differ. A sketch
takes the shingles with the least hashes and keeps them in the order of the
text. Texts agree on a sketch if they share those shingles in that order, which
follows their edit similarity.

Texts that agree on a sketch form a bucket. Small buckets are compared pair by
pair. In a large one every text is compared with a leader, and what the texts
have besides the leader's shingles splits the bucket into smaller ones, so that
a passage common to all of them brings no pair together. Texts that are connected
already are not compared again, so the pairs follow the texts and not the square
of a group of variants.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requestlens.llm.words import hashed, mixed, run_hashes, split_words
from requestlens.operators.components import connected_components
from requestlens.sources.staged import stored

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Shingles in a sketch, and sketches. Two texts of similarity 0.8 share a sketch with a chance of
#: 0.8^4, about 0.41; that they share none of 24 has a chance of 3 in a million.
#: Just above ``SHORT_TEXT`` shingles it is 1 in 100,000.
SKETCH_SHINGLES = 4
SKETCHES = 24
#: Texts with at most so many shingles are also in the bucket of each one, as few of their sketches agree.
SHORT_TEXT = 10
_SEEDS = mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64))
#: Up to so many texts of a bucket are compared with all others if only they can be in new pairs.
FEW_TEXTS = 32
#: How often buckets are split. What is still large then is compared pair by pair, too.
SPLITS = 5
#: Ratio of the lengths that share a band.
_BAND = math.log(1.005)
#: Hashes computed at once for long texts.
_BLOCK = 1 << 16
#: About how many shingles of a group are looked through together for shared ones.
GROUP_BLOCK = 1 << 18


def labelled_shingles(text: str | None) -> np.ndarray:
    """Hashes of the text's five-word shingles with their occurrence numbers, in order."""
    shingles = run_hashes(hashed(split_words(text)), SHINGLE_WORDS)
    if len(shingles) < 2:
        return shingles
    order = np.argsort(shingles, kind="stable")
    ordered = shingles[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    if len(starts) == len(shingles):
        return shingles
    number = np.arange(len(shingles)) - np.repeat(starts, np.diff(np.append(starts, len(shingles))))
    again = number > 0
    shingles[order[again]] = mixed(ordered[again] + number[again].astype(np.uint64))
    return shingles


def sketches(shingles: np.ndarray) -> np.ndarray:
    """The order sketches of a text; none if it has no shingle."""
    if not len(shingles):
        return shingles
    size = min(SKETCH_SHINGLES, len(shingles))
    least = None
    for start in range(0, len(shingles), _BLOCK):
        values = (shingles[None, start : start + _BLOCK] ^ _SEEDS[:, None]) * np.uint64(0x9E3779B97F4A7C15)
        values ^= values >> np.uint64(32)
        k = min(size, values.shape[1])
        at = np.argpartition(values, k - 1, axis=1)[:, :k]
        found = np.take_along_axis(values, at, axis=1), at + start
        if least is not None:
            found = tuple(np.concatenate(pair, axis=1) for pair in zip(least, found))
            best = np.argsort(found[0], axis=1)[:, :size]
            found = tuple(np.take_along_axis(x, best, axis=1) for x in found)
        least = found
    in_order = shingles[np.sort(least[1], axis=1)]
    out = np.zeros(SKETCHES, dtype=np.uint64)
    for k in range(size):
        out = mixed(out + in_order[:, k])
    return out


def alignment_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shingles that can be aligned in order, over all different shingles of both texts.

    Labelled shingles occur once in a text, so the longest alignment is the
    longest rising row of places. A pair that reaches ``MIN_SIMILARITY`` leaves
    few shingles unaligned; matches further from the diagonal than that can't
    belong to its alignment and are left out.
    """
    if not len(a) or not len(b):
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = (1 - MIN_SIMILARITY) / (1 + MIN_SIMILARITY) * (len(a) + len(b)) + 1
    near = np.abs(at_a - at_b) <= band
    places = at_b[near][np.argsort(at_a[near])]
    aligned = len(places)
    if aligned < MIN_SIMILARITY * max(len(a), len(b)):
        return 0.0
    if (np.diff(places) < 0).any():
        tails: list[int] = []
        for place in places.tolist():
            k = bisect_left(tails, place)
            tails[k : k + 1] = [place]
        aligned = len(tails)
    return aligned / (len(a) + len(b) - aligned)


def _buckets(text: str | None) -> np.ndarray:
    """The first buckets of a text: its sketches, and its shingles if it has few."""
    shingles = labelled_shingles(text)
    found = sketches(shingles)
    return np.append(found, shingles) if len(shingles) <= SHORT_TEXT else found


def _fingerprints(docs: DataFrame) -> DataFrame:
    def fingerprint(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].astype("Int64"),
                    "content": [
                        xxhash.xxh3_128_digest(b" ".join(split_words(text))) for text in batch["text"]
                    ],
                    "sketches": [_buckets(text).view(np.int64) for text in batch["text"]],
                }
            )

    return docs.mapInPandas(fingerprint, "doc_id long, content binary, sketches array<long>")


def bucket_parts(shingles: np.ndarray, leader: np.ndarray) -> tuple[np.ndarray, int, list[int], int]:
    """The parts of its leader's bucket that a text may fall in: shingles, how many of them
    it takes, bands of length, own band.

    Two texts that reach ``MIN_SIMILARITY`` share a part. Of n shingles, a text
    shares at least 0.8 n with the other. Either some of them are missing in the
    leader: then, with the shingles that the leader lacks in any one order for both, the
    texts share one among the first so many. Or all are the leader's:
    then both texts hold 4/9 of their joint length in leader's shingles, which
    limits the length of the shorter one. It is in its own band, and the longer
    one is in the bands of all lengths that the shorter one may have.
    """
    n = len(shingles)
    known = np.isin(shingles, leader)
    common = int(known.sum())
    outside = shingles[~known]
    needed = max(math.ceil(MIN_SIMILARITY * n - 1e-9) - common, 1)
    shorter = min(n, common * (1 + MIN_SIMILARITY) / MIN_SIMILARITY - n + 1e-9)
    bands: list[int] = []
    if shorter >= MIN_SIMILARITY * n - 1e-6:
        bands = list(range(_band(MIN_SIMILARITY * n - 1e-6), _band(shorter) + 1))
    taken = max(len(outside) - needed + 1, 0)
    return outside[: len(outside) if taken else 0], taken, bands, _band(n)


def _band(length: float) -> int:
    return math.floor(math.log(length) / _BAND)


def _candidates(members: DataFrame, split: bool) -> DataFrame:
    """Pairs (doc_id, leader, group) to compare, from buckets of texts.

    ``members`` has the bucket (base, part), doc_id, the number of its ``parts``, and
    ``own``, false for texts that are only to be compared with those that have it
    true. Buckets of one base may get one leader. Texts of one ``class`` are
    connected already; such pairs are left out. If few
    texts of a bucket are outside its main class or few are ``own``, these are
    paired with all others.
    Other buckets have to be split: their texts are paired with a leader and carry the
    ``group`` to split. The leader is the text in most company for its parts among
    those of the base that share a bucket with the texts or with a neighbour, so
    that a group of variants gets one close to its middle. Without ``split`` all
    buckets give pairs.
    """
    bucket = ["base", "part"]
    by_class = members.groupBy(*bucket, "class").agg(F.count("*").alias("n"), F.count_if("own").alias("owners"))
    sizes = (
        by_class.groupBy(bucket)
        .agg(
            F.sum("n").alias("size"),
            (F.sum("n") - F.max("n")).alias("loose"),
            F.max_by("class", F.struct("n", "class")).alias("main"),
            F.sum("owners").alias("owners"),
        )
        .filter("loose > 0 AND owners > 0")
    )
    members = stored(members.join(sizes, bucket), "buckets")
    few_loose = F.col("loose") <= F.col("owners")
    large = F.least("loose", "owners") > FEW_TEXTS if split else F.lit(False)
    small = members.filter(~large)
    others = small.filter(F.when(few_loose, F.col("class") != F.col("main")).otherwise(F.col("own"))).select(
        *bucket, F.col("doc_id").alias("other"), F.col("own").alias("other_own"), F.col("class").alias("other_class")
    )
    pairs = (
        small.join(others, bucket)
        .filter("(own OR other_own) AND class != other_class")
        .select(F.greatest("doc_id", "other").alias("doc_id"), F.least("doc_id", "other").alias("leader"))
        .distinct()
        .withColumn("group", F.lit(None).cast("long"))
    )
    if not split:
        return pairs
    members = members.filter(large)
    # One number, so that the maximum combines before the shuffle: most company, then least id.
    rank = F.expr("CAST(1000 * SUM(size) / MAX(parts) AS DECIMAL(18,0)) * 100000000000000000000 - doc_id")
    ranks = members.groupBy("base", "doc_id").agg(rank.alias("rank"))
    of_bucket = members.join(ranks, ["base", "doc_id"]).groupBy(bucket).agg(F.max("rank").alias("rank"))
    best = members.join(of_bucket, bucket).groupBy("base", "doc_id").agg(F.max("rank").alias("rank"))
    of_bucket = members.join(best, ["base", "doc_id"]).groupBy(bucket).agg(F.max("rank").alias("rank"))
    leaders = ranks.select("base", F.col("doc_id").alias("leader"), "rank")
    led = members.join(of_bucket, bucket).select("base", "doc_id", "rank").distinct().join(leaders, ["base", "rank"])
    led = led.filter("doc_id != leader")
    return pairs.union(led.select("doc_id", "leader", F.xxhash64("base", "leader")))


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose whole texts reach the similarity (``alike``), and those of a group
    to split, with the parts that the text falls in."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, shingles = None, None
        for batch in batches:
            rows = []
            grouped = batch["group"].notna()
            for doc_id, leader, group, split, text, other in zip(
                batch["doc_id"], batch["leader"], batch["group"], grouped, batch["text"], batch["leader_text"]
            ):
                if leader != last:
                    last, shingles = leader, labelled_shingles(other)
                own = labelled_shingles(text)
                alike = alignment_similarity(own, shingles) >= MIN_SIMILARITY
                if split:
                    outside, taken, bands, band = bucket_parts(own, shingles)
                    rows.append((doc_id, leader, group, alike, outside.view(np.int64), taken, bands, band))
                elif alike:
                    rows.append((doc_id, leader, None, alike, None, None, None, None))
            names = ["doc_id", "leader", "group", "alike", "outside", "taken", "bands", "band"]
            yield pd.DataFrame(rows, columns=names).astype({"taken": "Int64", "band": "Int64"})

    leaders = texts.select(F.col("doc_id").alias("leader"), F.col("text").alias("leader_text"))
    # Groups travel as text, as pandas has no whole numbers with nulls.
    return (
        pairs.withColumn("group", F.col("group").cast("string"))
        .join(texts, "doc_id")
        .join(leaders, "leader")
        .mapInPandas(
            compare,
            "doc_id long, leader long, group string, alike boolean,"
            " outside array<long>, taken long, bands array<long>, band long",
        )
    )


def shared_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each text and each of its shingles that another text of the group holds, too.

    ``batches`` has group, block, doc_id and shingles, with the rows of a block next to
    each other. A shingle is told of when a second text has it, so only the different
    shingles of one block are kept in memory. Returns group, part (the shingle) and doc_id.
    """
    last, seen = None, None
    for batch in batches:
        for key, block in batch.groupby(["group", "block"], sort=False):
            held = pd.DataFrame(
                {
                    "part": np.concatenate(block["shingles"].to_list()),
                    "doc_id": np.repeat(block["doc_id"].to_numpy(), block["shingles"].map(len)),
                    "told": False,
                }
            )
            if key == last:
                held = pd.concat([seen, held], ignore_index=True)
            shared = held.duplicated("part", keep=False)
            yield held.loc[shared & ~held["told"], ["part", "doc_id"]].assign(group=key[0])
            held["told"] |= shared
            last, seen = key, held.drop_duplicates("part")


def _parts(led: DataFrame) -> DataFrame:
    """The buckets that groups are split into.

    A text takes those of its shingles that the fewest texts of its group hold, so
    that texts meet over what sets them apart from the others. Most shingles are held by
    one text alone and can't bring it together with another. So texts travel with
    their shingles in one row, or in one for each block of a large group, and only shared
    shingles become rows of their own.
    """
    row = [F.xxhash64("group", "part").alias("base"), "part", "doc_id"]
    parts = (F.col("taken") + 1).alias("parts")
    led = led.withColumn("group", F.col("group").cast("long"))
    blocks = led.groupBy("group").agg(F.ceil(F.sum(F.size("outside")) / GROUP_BLOCK).alias("blocks"))
    texts = led.filter("taken > 0").join(blocks, "group")
    in_blocks = texts.select(
        "group",
        "doc_id",
        "outside",
        "blocks",
        F.explode(F.expr("array_distinct(transform(outside, x -> pmod(x, blocks)))")).alias("block"),
    ).select("group", "block", "doc_id", F.expr("filter(outside, x -> pmod(x, blocks) = block)").alias("shingles"))
    held = (
        in_blocks.repartition("group", "block")
        .sortWithinPartitions("group", "block")
        .mapInPandas(shared_shingles, "group long, part long, doc_id long")
    )
    held = stored(held, "shingles")
    holders = held.groupBy("group", "part").agg(F.count("*").alias("holders"))
    of_text = Window.partitionBy("group", "doc_id")
    # A text's own shingles are its rarest and come first.
    alone = F.col("size") - F.count("*").over(of_text)
    rare = (
        held.join(holders, ["group", "part"])
        .join(texts.select("group", "doc_id", F.size("outside").alias("size"), "taken", "class"), ["group", "doc_id"])
        .withColumn("place", alone + F.row_number().over(of_text.orderBy("holders", "part")))
        .filter("place <= taken")
    )
    of_length = led.withColumn("part", F.explode("bands"))
    return rare.select(*row, F.lit(True).alias("own"), parts, "class").union(
        of_length.select(*row, (F.col("part") == F.col("band")).alias("own"), parts, "class")
    )


def _links(prints: DataFrame, docs: DataFrame) -> DataFrame:
    """All pairs (a, b) of texts that share a sketch and reach the similarity, except for pairs
    that are linked through a leader anyway."""
    members = prints.select("doc_id", F.explode("sketches").alias("part")).select(
        F.lit(-1).cast("long").alias("base"),
        "part",
        "doc_id",
        F.lit(True).alias("own"),
        F.lit(SKETCHES).alias("parts"),
        F.col("doc_id").alias("class"),
    )
    texts, links = None, None
    for k in range(SPLITS + 1):
        pairs = stored(_candidates(members, split=k < SPLITS), "pairs")
        if texts is None:
            needed = pairs.select("doc_id").union(pairs.select("leader")).distinct()
            # The same join at every size, so that its cost follows the documents.
            wanted = docs.join(needed.hint("merge"), "doc_id", "left_semi")
            texts = stored(wanted.dropDuplicates(["doc_id"]), "texts")
        compared = stored(_compared(pairs, texts), "links")
        found = compared.filter("alike").select(
            F.greatest("doc_id", "leader").alias("a"), F.least("doc_id", "leader").alias("b")
        )
        links = found if links is None else links.union(found)
        led = compared.filter("band IS NOT NULL")
        if led.isEmpty():
            break
        # Classes are looked up once a text, not once for each of its parts.
        classes = connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("class"))
        led = stored(
            led.join(classes, "doc_id", "left").withColumn("class", F.coalesce("class", "doc_id")), "groups"
        )
        # A group that is all connected has nothing left to find.
        loose = led.groupBy("group").agg(F.min("class").alias("a"), F.max("class").alias("b")).filter("a < b")
        led = led.join(loose.select("group"), "group", "left_semi")
        members = _parts(led)
    return links.distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) into classes of near duplicates.

    Two texts are linked if at least 0.8 of their different five-word shingles
    can be aligned in order; a class is what links connect. Texts with equal
    words are one text. Returns one row per input row: doc_id, class_id (the
    smallest id of the class), class_size, n_links (checked links of its text to
    texts with other words) and kept, true for one row per class: the one with
    the smallest id.

    Texts under five words, null and empty ones included, are near duplicates
    of equal texts alone. A row without an id has the null class and is kept.
    Of rows that repeat an id one is kept, and they are taken to hold one text.
    Other columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = stored(_fingerprints(texts), "sketches")
    named = prints.filter("doc_id IS NOT NULL")
    first = named.groupBy("content").agg(F.min("doc_id").alias("first_id"))
    distinct = (
        named.join(first, "content")
        .filter("doc_id = first_id")
        .select("doc_id", "sketches")
        .dropDuplicates(["doc_id"])
    )
    links = stored(_links(distinct, texts), "links")
    classes = connected_components(links)
    ends = links.select(F.col("a").alias("doc_id")).union(links.select("b"))
    degree = ends.groupBy("doc_id").agg(F.count("*").alias("n_links"))
    by_text = (
        first.join(classes, F.col("first_id") == F.col("node"), "left")
        .join(degree, F.col("first_id") == F.col("doc_id"), "left")
        .select(
            "content",
            F.coalesce("component", "first_id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
    )
    # Repeats of one id and text travel as a count and come apart again at the end.
    rows = named.groupBy("doc_id", "content").agg(F.count("*").alias("repeats")).join(by_text, "content")
    sizes = rows.groupBy("class_id").agg(F.sum("repeats").alias("class_size"))
    decided = (
        rows.join(sizes, "class_id")
        .withColumn("repeat", F.explode(F.expr("sequence(1L, repeats)")))
        .select(
            "doc_id",
            "class_id",
            "class_size",
            "n_links",
            ((F.col("doc_id") == F.col("class_id")) & (F.col("repeat") == 1)).alias("kept"),
        )
    )
    unnamed = prints.filter("doc_id IS NULL").selectExpr(
        "doc_id", "CAST(NULL AS BIGINT)", "1L", "0L", "true"
    )
    return decided.union(unnamed)


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with their own columns.

    Rows that repeat an id are collapsed to one.
    """
    dropped = near_duplicates(docs).groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("repeats")
    )
    dropped = dropped.filter("NOT kept OR repeats > 1").filter("doc_id IS NOT NULL")
    # Names are quoted, as one with a dot would be read as a field.
    own = [F.col(f"`{c.replace('`', '``')}`") for c in docs.columns]
    others = docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(own)
    repeated = docs.join(dropped.filter("kept").select("doc_id"), "doc_id", "left_semi")
    return others.unionByName(repeated.dropDuplicates(["doc_id"]).select(own))
