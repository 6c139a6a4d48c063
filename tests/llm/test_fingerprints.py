"""SimHash components against all pairs of fingerprints computed word by word."""

import random

import pytest
import xxhash

from requestlens.llm import fingerprints


def slow_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in lowered).split(" ") if w]
    shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def expected(rows):
    prints = {doc: slow_fingerprint(text) for doc, text in rows}
    component = {doc: doc for doc in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and component[a] < component[b]:
                    component[b], changed = component[a], True
    return {doc: (f"{prints[doc]:016x}", component[doc]) for doc in prints}


def varied_texts(seed):
    rng = random.Random(seed)
    words = ["Alpha", "beta", "GAMMA", "délta", "straße", "eta", "theta", "iota", "kappa", "İ"]
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One"), (5, "one"), (6, "a b"), (7, "A\tb"), (8, "x y z w")]
    for _ in range(12):
        text = [rng.choice(words) for _ in range(rng.choice([3, 30, 400]))]
        for _ in range(6):
            copy = list(text)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows) + 1, " ".join(copy)))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("paired", [0, 32])
def test_components_equal_all_pairs(spark, monkeypatch, paired):
    monkeypatch.setattr(fingerprints, "PAIRED_BUCKET", paired)
    rows = varied_texts(seed=5)
    want = expected(rows)
    assert len({c for _, c in want.values()}) < len(want) - 10
    found = fingerprints.fingerprint_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == want


@pytest.mark.parametrize("paired", [0, 32])
def test_links_reach_every_pair_of_close_fingerprints(spark, monkeypatch, paired):
    monkeypatch.setattr(fingerprints, "PAIRED_BUCKET", paired)
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(3)]
    prints = sorted({c ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 4))) % 2**64 for c in centres * 50})
    signed = [p - (p >> 63 << 64) for p in prints]
    links = fingerprints._links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    group = {p: p for p in signed}

    def root(p):
        return p if group[p] == p else root(group[p])

    for a, b in links:
        assert ((a ^ b) % 2**64).bit_count() <= 2
        group[root(a)] = root(b)
    close = [(a, b) for a in signed for b in signed if ((a ^ b) % 2**64).bit_count() <= 2]
    assert len(close) > 2 * len(signed)
    assert all(root(a) == root(b) for a, b in close)


def test_odd_rows_and_empty_table(spark):
    schema = "doc_id long, text string, fingerprint int"
    rows = [(9, "", 1), (9, "", 1), (None, None, 1), (None, "only here", 1)]
    found = fingerprints.fingerprint_components(spark.createDataFrame(rows, schema))
    zero = "0" * 16
    got = sorted(map(tuple, found.collect()), key=str)
    assert got[:2] == [(9, zero, 9)] * 2 and (None, zero, 9) in got and got[-1][2] is None
    assert fingerprints.fingerprint_components(spark.createDataFrame([], schema)).count() == 0
