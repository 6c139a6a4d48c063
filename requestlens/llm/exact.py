"""Exact duplicates: documents whose texts are equal once white space is removed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestlens.llm.tables import SPACE, text_or_empty

#: Part groups into which the copies of one text are merged before the last merge.
SALTS = 64
#: Above every 64-bit id, so that length and id fit one number.
_ID_RANGE = "CAST('100000000000000000000' AS DECIMAL(21,0))"
_CONTENT_KEY = ["text_sha256", "content_hash", "content_chars"]


def _preference(chars: str, doc_id: str) -> Column:
    """One number that is larger for longer texts, then for smaller ids; null ids come last.

    A number, unlike a struct, lets Spark keep the running maximum in its hash
    aggregation, so copies merge in memory before anything is shuffled.
    """
    order = f"COALESCE(CAST(9223372036854775808 AS DECIMAL(20,0)) - {doc_id}, 0)"
    return F.expr(f"CAST(CAST({chars} AS DECIMAL(10,0)) * {_ID_RANGE} + {order} AS DECIMAL(38,0))")


def _preferred_id(preference: str) -> Column:
    order = f"({preference} % {_ID_RANGE})"
    return F.expr(
        f"CASE WHEN {order} > 0 THEN CAST(CAST(9223372036854775808 AS DECIMAL(20,0)) - {order} AS BIGINT) END"
    )


def _with_content_key(docs: DataFrame) -> DataFrame:
    """Add the text without white space, its digest, and a second hash and length."""
    return (
        docs.withColumn("content", F.regexp_replace(text_or_empty(), SPACE, ""))
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumn("content_hash", F.xxhash64("content"))
        .withColumn("content_chars", F.char_length("content"))
    )


def _groups(docs: DataFrame, salts: int) -> DataFrame:
    """One row per distinct content: the id that stays and the number of rows.

    Copies merge three times, each time by digest and whole content: inside a
    task before the shuffle, within a salted part of the digest's group, and
    across the parts. No task therefore sees more than a fraction of a large
    group's rows.
    """
    keys = [*_CONTENT_KEY, "content"]
    rows = _with_content_key(
        docs.select("doc_id", "text", (F.spark_partition_id() % salts).alias("salt"))
    ).withColumn("preference", _preference("char_length(coalesce(text, ''))", "doc_id"))
    salted = rows.groupBy("salt", *keys).agg(
        F.max("preference").alias("preference"), F.count("*").alias("n")
    )
    return (
        salted.groupBy(*keys)
        .agg(F.max("preference").alias("preference"), F.sum("n").alias("group_size"))
        .select(*_CONTENT_KEY, _preferred_id("preference").alias("keep_id"), "group_size")
    )


def exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """Decide for every row of ``docs`` (doc_id, text) whether it stays.

    Texts are equal if they are identical without ASCII white space. Of equal
    texts the longest original stays, then the smallest id. Returns one row per
    input row: doc_id, keep_id, group_size, kept, text_sha256.

    A null text counts as empty, and all empty texts are one group. A null id
    loses against any other id. If a row is repeated, id included, exactly one
    of its repeats is kept. An empty table gives an empty result; other columns
    are ignored.
    """
    groups = _groups(docs, salts)
    # Repeats of one id and text travel as a count and come apart again at the end.
    rows = (
        _with_content_key(docs.select("doc_id", "text"))
        .groupBy("doc_id", *_CONTENT_KEY)
        .agg(F.count("*").alias("repeats"))
    )
    return (
        rows.join(groups, _CONTENT_KEY)
        .withColumn("repeat", F.explode(F.expr("sequence(1L, repeats)")))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
            "text_sha256",
        )
    )


def without_exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with their own columns.

    Rows that repeat one id and text are collapsed to one of them.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    groups = _groups(docs, salts)
    kept = (
        _with_content_key(docs.select(row, "doc_id", "text"))
        .select("row", "doc_id", *_CONTENT_KEY)
        .join(groups, _CONTENT_KEY)
        .filter(F.col("doc_id").eqNullSafe(F.col("keep_id")))
    )
    alone = kept.filter("group_size = 1").select("row.*")
    # Only here can one row occur several times; the few rows left per group are cheap to compare.
    first = kept.filter("group_size > 1").dropDuplicates(["doc_id", *_CONTENT_KEY]).select("row.*")
    return alone.unionByName(first)
