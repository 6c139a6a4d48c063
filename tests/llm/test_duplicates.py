"""Exact duplicates, near duplicates and repeated passages against brute force on small rows."""

import hashlib
import random
import re

import numpy as np
import pandas as pd
import pytest

from requestlens.llm import near
from requestlens.llm.exact import exact_duplicates, without_exact_duplicates
from requestlens.llm.near import (
    alignment_similarity,
    bucket_parts,
    labelled_shingles,
    near_duplicates,
    without_near_duplicates,
)
from requestlens.llm.passages import remove_repeated_passages
from requestlens.llm.words import mixed

SCHEMA = "doc_id long, text string, content string, kept string, n_chars long"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice("abcdefghij") + str(rng.randrange(90)) for _ in range(n)]


def frame(spark, rows):
    """Rows (doc_id, text) with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Texts made up for the tests: copies, near copies, shared passages and odd rows."""
    base = words(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    passage = words(2, 20)
    long_text = words(3, 6000)
    return [
        (7, " ".join(base)),
        (3, "\n".join(base)),
        (5, " ".join(near)),
        (9, " ".join([*words(4, 60), *passage, *words(5, 60)])),
        (8, " ".join([*passage, *words(6, 100)])),
        (11, " ".join(long_text)),
        (12, " ".join([*long_text[:2999], "other", *long_text[3000:]])),
        (20, None),
        (21, ""),
        (22, " \t\n"),
        (23, "one two"),
        (24, "one  two "),
        (25, " ".join(["same"] * 40)),
        (26, " ".join(words(9, 30))),
    ]


def test_exact_duplicates_match_brute_force(spark, texts):
    rows = [*texts, (None, "one two"), (26, " ".join(words(9, 30)))]
    got = exact_duplicates(frame(spark, rows)).collect()
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id))
    want = {
        hashlib.sha256(key.encode()).hexdigest(): (min(members)[2], len(members)) for key, members in groups.items()
    }
    assert len(got) == len(rows)
    assert all((r.keep_id, r.group_size) == want[r.text_sha256] for r in got)
    assert sorted(r.text_sha256 for r in got if r.kept) == sorted(want)


def test_without_exact_duplicates_keeps_one_row_with_its_columns(spark, texts):
    docs = frame(spark, [*texts, *texts])
    left = without_exact_duplicates(docs)
    assert left.columns == docs.columns
    # The longest of equal texts stays, then the one with the smallest id.
    assert sorted(r.doc_id for r in left.collect()) == [3, 5, 8, 9, 11, 12, 22, 24, 25, 26]


def test_near_duplicates_link_texts_by_their_similarity(spark, texts):
    got = {r.doc_id: r for r in near_duplicates(frame(spark, [*texts, (None, "one two")])).collect()}
    assert {i: r.class_id for i, r in got.items() if i} == {
        7: 3, 3: 3, 5: 3, 9: 9, 8: 8, 11: 11, 12: 11, 20: 20, 21: 20, 22: 20, 23: 23, 24: 23, 25: 25, 26: 26,
    }
    assert got[None].class_id is None and got[None].kept
    assert got[5].n_links == 1 and got[5].class_size == 3
    left = without_near_duplicates(frame(spark, [*texts, *texts]))
    assert sorted(r.doc_id for r in left.collect()) == [3, 8, 9, 11, 20, 23, 25, 26]


def test_alignment_counts_only_shingles_in_order():
    base = words(1, 100)
    a = labelled_shingles(" ".join(base))
    assert alignment_similarity(a, a) == 1
    assert alignment_similarity(a, labelled_shingles(" ".join(base[50:] + base[:50]))) == 0
    changed = labelled_shingles(" ".join([*base[:50], "new", *base[51:]]))
    assert alignment_similarity(a, changed) == pytest.approx(91 / 101)


def brute_force_passages(rows):
    first, out = {}, {}
    split = {i: (t or "").encode().split() for i, t in rows}
    for i in sorted(split):
        for k in range(len(split[i]) - 12):
            first.setdefault(tuple(split[i][k : k + 13]), i)
    for i, w in split.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        left = [x for k, x in enumerate(w) if k not in gone]
        out[i] = (len(w), len(gone), hashlib.sha256(b" ".join(left)).hexdigest())
    return out


def test_repeated_passages_match_brute_force(spark, texts):
    got = remove_repeated_passages(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == brute_force_passages(texts)
    assert next(r.removed for r in got if r.doc_id == 9) == [(60, 80)]


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for operator in (exact_duplicates, without_exact_duplicates, near_duplicates, remove_repeated_passages):
        assert operator(empty).count() == 0


def test_near_copies_are_found_among_texts_with_one_boilerplate(spark):
    # Texts made up for the test: three quarters of each are the same notice.
    notice, rows = words(50, 370), []
    for n in range(40):
        own = words(100 + n, 130)
        rows += [(2 * n, " ".join([*notice, *own])), (2 * n + 1, " ".join([*notice, *own[:50], *words(200 + n, 40), *own[90:]]))]
    shingles = {i: labelled_shingles(t) for i, t in rows}
    assert all(alignment_similarity(shingles[2 * n], shingles[2 * n + 1]) >= 0.8 for n in range(40))
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(frame(spark, rows)).collect()}
    assert got == {i: i - i % 2 for i, _ in rows}


def test_near_copies_are_found_in_buckets_led_by_another_text(spark):
    # Texts made up for the test: 174 of their 204 words are one notice, so nearly all share buckets.
    notice, rows = words(50, 174), []
    for n in range(300):
        own = words(1000 + n, 30)
        rows += [(2 * n, " ".join([*notice, *own])), (2 * n + 1, " ".join([*notice, *own[:14], *words(2000 + n, 16)]))]
    shingles = {i: labelled_shingles(t) for i, t in rows}
    assert all(alignment_similarity(shingles[2 * n], shingles[2 * n + 1]) >= 0.8 for n in range(300))
    assert alignment_similarity(shingles[0], shingles[2]) < 0.8
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(frame(spark, rows)).collect()}
    assert got == {i: i - i % 2 for i, _ in rows}


def test_similar_texts_share_a_part_of_their_bucket():
    rng, similar = random.Random(3), 0
    for _ in range(3000):
        leader = list(range(rng.randrange(10, 60)))
        first = leader[rng.randrange(5) : len(leader) - rng.randrange(9)] + rng.sample(range(100, 130), rng.randrange(12))
        second = [x for x in first if rng.random() > 0.08] + rng.sample(range(200, 230), rng.randrange(4))
        a, b, c = (mixed(np.array(x, dtype=np.uint64)) for x in (first, second, leader))
        if alignment_similarity(a, b) >= 0.8:
            similar += 1
            (x, taken_x, bands_x, own_x), (y, taken_y, bands_y, own_y) = bucket_parts(a, c), bucket_parts(b, c)
            of_length = set(bands_x) & set(bands_y) & {own_x, own_y}
            # Whatever the order, the texts meet.
            for order in (None, lambda shingle: -shingle, lambda shingle: (shingle % 1009, shingle)):
                first_x, first_y = sorted(x.tolist(), key=order)[:taken_x], sorted(y.tolist(), key=order)[:taken_y]
                assert set(first_x) & set(first_y) or of_length
    assert similar > 1000


def test_only_shared_shingles_become_rows():
    """Texts of a block in several batches; shingles of one text, or of two groups, are not shared."""
    names = ["group", "block", "doc_id", "shingles"]
    batches = [
        pd.DataFrame([(1, 0, 10, [4, 5, 6]), (1, 0, 11, [6, 7])], columns=names),
        pd.DataFrame([(1, 0, 12, [4, 6, 8]), (2, 0, 10, [8, 9]), (2, 0, 13, [7, 9])], columns=names),
        pd.DataFrame([(2, 0, 14, [9]), (2, 1, 14, [3])], columns=names),
    ]
    found = pd.concat(near.shared_shingles(iter(batches)))
    assert sorted(zip(found["group"], found["part"], found["doc_id"])) == [
        (1, 4, 10), (1, 4, 12), (1, 6, 10), (1, 6, 11), (1, 6, 12), (2, 9, 10), (2, 9, 13), (2, 9, 14),
    ]


@pytest.mark.parametrize("block", [3, 1 << 18])
def test_texts_of_a_group_take_the_shingles_that_fewest_hold(spark, monkeypatch, block):
    monkeypatch.setattr(near, "GROUP_BLOCK", block)
    schema = "group string, doc_id long, outside array<long>, taken long, bands array<long>, band long, class long"
    led = [
        ("5", 1, [-20, 21, 22, 23], 3, [], 7, 1),
        ("5", 2, [-20, 21, 22, 24], 3, [], 7, 2),
        ("5", 3, [-20, 21, 25], 3, [6, 7], 7, 3),
        ("6", 1, [22, 26], 2, [], 7, 1),
    ]
    parts = near._parts(spark.createDataFrame(led, schema)).collect()
    assert sorted((r["part"], r["doc_id"], r["own"]) for r in parts) == [
        (-20, 1, True), (-20, 2, True), (-20, 3, True), (6, 3, False), (7, 3, True),
        (21, 3, True), (22, 1, True), (22, 2, True),
    ]


def test_classes_equal_those_of_all_pairs(spark):
    # Texts made up for the test: short ones, and variants of one text on both sides of the limit.
    rng, rows = random.Random(11), []
    base = words(1, 120)
    for _ in range(250):
        text = list(base)
        for _ in range(rng.randrange(1, 6)):
            text[rng.randrange(len(text))] = f"new{rng.randrange(10**9)}"
        cut = rng.choice([0, 0, 0, 10, 25])
        rows.append((len(rows), " ".join(text[cut:])))
    for n in range(150):
        short = words(5000 + 20 * n, rng.randrange(8, 15))
        rows += [(len(rows), " ".join(short)), (len(rows) + 1, " ".join([*short, "more"]))]
    shingles = [labelled_shingles(t) for _, t in rows]
    component = list(range(len(rows)))

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    linked = [
        (i, j) for i in range(len(rows)) for j in range(i) if alignment_similarity(shingles[i], shingles[j]) >= 0.8
    ]
    for i, j in linked:
        a, b = sorted((root(i), root(j)))
        component[b] = a
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(frame(spark, rows)).collect()}
    assert len(linked) > 800 and len({root(i) for i in component}) > 150
    assert sum(got[i] == got[j] for i, j in linked) >= 0.99 * len(linked)
    assert all(root(i) == root(c) for i, c in got.items())


def test_columns_with_dots_and_clashing_names(spark, texts):
    docs = frame(spark, texts).selectExpr("doc_id", "text", "1 AS `a.b`", "2 AS kept", "3 AS class_id")
    assert without_near_duplicates(docs).columns == docs.columns
    assert without_near_duplicates(docs).count() == 8
