"""Quality rules: plain text counts and a likelihood ratio between trusted and raw text."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestlens.llm.tables import SPACE, text_or_empty

#: Buckets into which single tokens and pairs of tokens are hashed.
BUCKETS = 10_000
#: Trusted documents that the target distribution is learned from, at most.
TRUSTED_DOCUMENTS = 50_000
#: Documents below this mean log-likelihood ratio per n-gram are rejected.
MIN_SCORE = -0.25
#: Letters and digits form one token, runs of other visible characters another.
TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"


def _base_counts(docs: DataFrame) -> DataFrame:
    """Add the words and the plain counts of each text."""
    text = text_or_empty()
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = (
        docs.withColumn("words", words)
        .withColumn("lines", lines)
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_chars", F.char_length(F.regexp_replace(text, SPACE, "")).cast("long"))
        .withColumn(
            "n_symbols", F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long")
        )
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
    )
    # Windows of three words, sorted so that equal ones are neighbours.
    windows = F.expr(
        """sort_array(transform(
               sequence(0, greatest(size(words) - 3, 0)),
               i -> named_struct('h', xxhash64(get(words, i), get(words, i + 1), get(words, i + 2)), 'i', i)))"""
    )
    counted = counted.withColumn("windows", windows).withColumn(
        "repeated",
        F.expr(
            """sort_array(transform(
                   filter(windows, (w, k) -> w.h <=> get(windows, k - 1).h OR w.h <=> get(windows, k + 1).h),
                   w -> w.i))"""
        ),
    )
    covered = F.expr(
        """aggregate(repeated, named_struct('n', 0L, 'to', 0),
               (s, i) -> named_struct('n', s.n + i + 3 - greatest(s.to, i), 'to', i + 3), s -> s.n)"""
    )
    return counted.withColumn("n_repeat_words", covered).drop("lines", "windows", "repeated", "words")


def _ngrams() -> Column:
    """Buckets of all tokens and of all pairs of neighbouring tokens, from the column ``tokens``."""
    return F.expr(
        f"""concat(
               transform(tokens, t -> CAST(pmod(xxhash64(t), {BUCKETS}) AS INT)),
               transform(tokens, (t, i) -> CAST(pmod(xxhash64(t, get(tokens, i + 1)), {BUCKETS}) AS INT)))"""
    )


def _with_ngrams(docs: DataFrame) -> DataFrame:
    tokens = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(TOKEN), F.lit(0))
    return docs.withColumn("tokens", tokens).withColumn("ngrams", _ngrams()).drop("tokens")


def log_ratios(
    docs: DataFrame, trusted: DataFrame, max_trusted: int = TRUSTED_DOCUMENTS
) -> list[float]:
    """log(p_trusted / p_raw) of each n-gram bucket, in the order of the buckets.

    The raw distribution counts every document. The trusted one counts the
    documents whose id is in ``trusted`` (doc_id), or ``max_trusted`` of them,
    chosen by a hash of the id, if there are more. One is added to each count.
    Without any trusted document all ratios are zero.
    """
    target = (
        trusted.select("doc_id")
        .filter("doc_id IS NOT NULL")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_trusted)
        .withColumn("is_trusted", F.lit(1))
    )
    counts = (
        _with_ngrams(docs.select("doc_id", "text").join(F.broadcast(target), "doc_id", "left"))
        # Unlike explode, explode_outer adds no filter that would compute the n-grams again.
        .select("is_trusted", F.explode_outer("ngrams").alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.count("is_trusted").alias("target"))
    )
    raw, good = [1] * BUCKETS, [1] * BUCKETS
    for row in counts.filter("bucket IS NOT NULL").collect():  # one row per bucket
        raw[row["bucket"]] += row["raw"]
        good[row["bucket"]] += row["target"]
    if sum(good) == BUCKETS:
        return [0.0] * BUCKETS
    shift = math.log(sum(raw)) - math.log(sum(good))
    return [math.log(g) - math.log(r) + shift for g, r in zip(good, raw)]


def _judged(docs: DataFrame, ratios: list[float], min_score: float) -> DataFrame:
    # As text, a constant of this size is quick to build; Spark parses it once, while planning.
    constant = F.split(F.lit(",".join(f"{x:.6g}" for x in ratios)), ",").cast("array<double>")
    return (
        _with_ngrams(_base_counts(docs))
        .withColumn(
            "score",
            F.aggregate("ngrams", F.lit(0.0), lambda total, bucket: total + F.get(constant, bucket))
            / F.greatest(F.size("ngrams"), F.lit(1)),
        )
        .withColumn(
            "base_failed",
            (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))
        .drop("ngrams", "text")
    )


def quality_rules(docs: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text); ``trusted`` holds ids of good documents.

    A document fails the base rules with fewer than 50 words, or if more than
    half of its words lie in three-word windows that its text holds twice or
    more. Of the others, those stay whose mean log-likelihood ratio per n-gram
    between trusted and raw text reaches ``min_score``.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, score, base_failed and kept. A null or empty text has no
    words, score 0 and fails. Ids may be null or repeated: each row is judged on
    its own. Other columns are ignored.
    """
    return _judged(docs.select("doc_id", "text"), log_ratios(docs, trusted), min_score)


def passing_documents(docs: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` that ``quality_rules`` keeps, with their own columns."""
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        "text",
    )
    judged = _judged(rows, log_ratios(docs, trusted), min_score)
    # Spark moves no filter below a column like this one. Else the filter would repeat
    # the expressions behind the verdict for every word.
    return (
        judged.withColumn("number", F.monotonically_increasing_id())
        .filter("kept AND number >= 0")
        .select("row.*")
    )
