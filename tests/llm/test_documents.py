"""Quality rules, mixing, packing, languages and licences on small rows."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from requestlens.llm import languages
from requestlens.llm.bins import plan_sequences
from requestlens.llm.languages import identify_languages, language_prototypes
from requestlens.llm.licenses import bands_needed, scan_licenses
from requestlens.llm.mixing import mix_sources, poisson, repetition_rates
from requestlens.llm.notices import NOTICES
from requestlens.llm.packing import cut_pieces, pack_documents, text_encoder
from requestlens.llm.quality import passing_documents, quality_rules

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PROSE = " ".join(f"word{k} and other{k}" for k in range(40))
# Text made up to look like junk.
JUNK = " ".join(f"word{k}### and%%% other{k}$$$" for k in range(40))


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1.0) for i, t in rows], "doc_id long, text string, words string, score double")


def test_quality_counts_and_verdict(spark):
    repeated = "a b c d a b c e\nline x\nline x\n \nline x"
    rows = [(k, f"{PROSE} {k}") for k in range(10)] + [(20, JUNK), (21, repeated), (22, None), (23, ""), (None, PROSE)]
    table = docs(spark, rows)
    trusted = spark.createDataFrame([(k,) for k in range(10)], "doc_id long")
    got = {r.doc_id: r for r in quality_rules(table, trusted).collect()}
    assert got[0].kept and got[None].kept and not got[20].base_failed and not got[20].kept
    r = got[21]
    # Repeated: "a b c" twice, "line x line" twice and "x line x" twice, which overlap.
    assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (14, 23, 2, 12, True)
    assert got[20].n_symbols == 9 * 40
    assert all((got[k].n_words, got[k].score, got[k].kept) == (0, 0.0, False) for k in (22, 23))
    left = passing_documents(table, trusted)
    assert left.columns == table.columns and left.count() == 11
    assert {r.words for r in left.collect()} == {"x"}
    assert quality_rules(table.limit(0), trusted).count() == 0


def test_poisson_numbers_have_the_right_mean_and_spread(spark):
    for mean in (0.3, 2.0, 40.0):
        got = spark.range(20_000).select(poisson(F.lit(mean), 3, F.col("id")).alias("n"))
        r = got.agg(F.avg("n").alias("mean"), F.var_samp("n").alias("var")).first()
        assert r["mean"] == pytest.approx(mean, rel=0.05) and r["var"] == pytest.approx(mean, rel=0.08)


def test_mixing_meets_target_weights(spark):
    table = spark.range(4000).selectExpr(
        "id AS doc_id", "repeat('x', 100) AS text", "CASE WHEN id % 10 > 0 THEN 'large' WHEN id % 20 = 0 THEN 'small' END AS source", "7 AS copy"
    )
    mixed = mix_sources(table, {"large": 1.0, "small": 1.0})
    shares = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert shares["large"] == pytest.approx(2000, rel=0.1) and shares["small"] == pytest.approx(2000, rel=0.1)
    assert None not in shares
    rows = [tuple(r) for r in mixed.collect()]
    assert rows == [tuple(r) for r in mix_sources(table.repartition(3), {"large": 1.0, "small": 1.0}).collect()]
    assert len(repetition_rates(table).collect()) == 3
    assert mix_sources(table.limit(0)).count() == 0


def test_planned_sequences_hold_every_piece_once():
    rng = np.random.default_rng(1)
    lengths = dict(Counter(np.minimum(rng.geometric(1 / 300, 20_000), 1024).tolist()))
    placed, tokens, bins = Counter(), sum(x * n for x, n in lengths.items()), plan_sequences(lengths, 1024)
    for b in bins:
        assert b.free == 1024 - sum(x * k for x, k in b.content) >= 0
        for x, k in b.content:
            placed[x] += k * b.count
    assert placed == lengths
    assert sum(b.count for b in bins) <= 1.01 * tokens / 1024 + 1
    assert plan_sequences({}, 1024) == []


def test_packing_is_gapless_and_keeps_all_ids(spark):
    texts = {1: PROSE * 30, 2: "short", 3: None, 4: "", 5: "<|endoftext|> x", 6: "é" * 3000, 7: " " * 6000 + "x", 8: "short"}
    table = docs(spark, [*texts.items(), (8, "short")])
    got = pack_documents(table, VOCABULARY).toPandas()
    reference = Tokenizer.from_file(VOCABULARY)
    for doc_id, text in texts.items():
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        for r in got[got.doc_id == doc_id].itertuples():
            assert zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32
        repeats = 2 if doc_id == 8 else 1
        assert got[got.doc_id == doc_id].length.sum() == len(ids) * repeats
    for _, r in got.sort_values("offset").groupby("sequence_id"):
        assert r.offset.tolist() == [0, *r.length.cumsum()[:-1]] and r.length.sum() <= 1024
    assert cut_pieces(2500, 1024) == [(0, 452), (452, 1024), (1476, 1024)] and cut_pieces(1024, 1024) == [(0, 1024)]
    assert pack_documents(table.limit(0), VOCABULARY).count() == 0


def test_encoder_agrees_with_the_tokenizer_on_odd_text():
    with open(VOCABULARY, encoding="utf-8") as f:
        encode = text_encoder(f.read())
    reference = Tokenizer.from_file(VOCABULARY)
    for text in ("it's  a\n\n test ", "naïve 北京 🙂‍", "\x00\x7f\xa0 x", "a" * 9000, "1234 5,6", "a<|endoftext|>b"):
        assert encode(text) == reference.encode(text, add_special_tokens=False).ids


def test_languages_of_held_out_documents(spark, sf01):
    table = spark.read.parquet(f"{sf01}/documents.parquet").withColumn("score", F.lit("x"))
    prototypes = language_prototypes(table.filter("doc_id % 2 = 0"))
    got = identify_languages(table.filter("doc_id % 2 = 1"), prototypes)
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = docs(spark, [(1, None), (2, ""), (3, "12 !?"), (4, "the"), (4, "the")])
    found = [(r.doc_id, r.lang_pred) for r in identify_languages(odd, prototypes).collect()]
    assert found[:3] == [(1, "und"), (2, "und"), (3, "und")] and found[3] == found[4] and found[3][1] != "und"
    assert {r.lang_pred for r in identify_languages(odd, language_prototypes(table.limit(0))).collect()} == {"und"}


def test_profiles_equal_the_sum_over_single_trigrams(monkeypatch):
    texts = ["Ab, abc!", "", "...", "\u4e00\u4e01\u4e02 abcab", "a"]
    letters = languages.letter_vectors()
    owners = np.array([0, 0, 1, 1, 2])
    want = np.zeros((3, languages.DIMENSIONS))
    for text, owner in zip(texts, owners):
        words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
        ids = [0, *[x for w in words for x in [*[ord(c) % (languages.LETTERS - 1) + 1 for c in w], 0]]]
        for a, b, c in zip(ids, ids[1:], ids[2:]):
            if b:
                want[owner] += np.roll(letters[a], 2) * np.roll(letters[b], 1) * letters[c]
    for at_once in (3, languages._TRIGRAMS):
        monkeypatch.setattr(languages, "_TRIGRAMS", at_once)
        assert np.array_equal(languages.profiles(texts, owners, 3, letters), want)


def test_licenses_are_found_whole_and_nearly_whole(spark):
    name, notice = NOTICES[2]
    damaged = notice.replace("furnished", "given").upper()
    rows = [(1, f"{PROSE} {notice} {PROSE}"), (2, f"{PROSE}\n{damaged}"), (3, PROSE), (4, None), (5, "Released under the MIT License."), (6, notice[:80])]
    got = {r.doc_id: r.licenses for r in scan_licenses(docs(spark, rows)).collect()}
    assert [(x.license, x.containment, x.first_word) for x in got[1]] == [(name, 1.0, 120)]
    assert [x.license for x in got[2]] == [name] and 0.8 <= got[2][0].containment < 1
    assert got[3] == got[4] == got[6] == [] and [x.license for x in got[5]] == ["MIT"]
    assert (1 - 0.5) ** bands_needed(0.5, 1e-3) <= 1e-3


def test_each_notice_is_found_as_its_own_licence_alone(spark):
    rows = [(k, f"{PROSE} {notice} {PROSE}") for k, (_, notice) in enumerate(NOTICES)]
    gpl = [notice for name, notice in NOTICES if name in ("GPL-3.0", "GPL-2.0") and "free software" in notice]
    got = {r.doc_id: r.licenses for r in scan_licenses(docs(spark, [*rows, (100, " ".join(gpl))])).collect()}
    assert [[x.license for x in got[k]] for k, _ in rows] == [[name] for name, _ in NOTICES]
    assert {"LGPL-3.0", "AGPL-3.0", "BSD-2-Clause", "CC-BY-SA-4.0"} <= {name for name, _ in NOTICES}
    assert [x.license for x in got[100]] == ["GPL-3.0", "GPL-2.0"]
