"""Jobs over a folder of tables, each applying one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlens.llm import (
    exact,
    extraction,
    fingerprints,
    languages,
    licenses,
    mixing,
    near,
    packing,
    passages,
    perspectives,
    quality,
    whitening,
)
from requestlens.llm.tables import table

#: Byte-level vocabulary with 50,257 tokens.
VOCABULARY = "byte_bpe_50k.json"


def exact_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy of each stays."""
    return exact.exact_duplicates(table(spark, tables_dir, "documents"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts, likelihood-ratio score and verdict of every document.

    Documents labelled as good are the trusted text.
    """
    trusted = table(spark, tables_dir, "labels").filter("quality = 1")
    return quality.quality_rules(table(spark, tables_dir, "documents"), trusted)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, repeated and shuffled so that small sources gain weight."""
    return mixing.mix_sources(table(spark, tables_dir, "documents"))


def packed_sequences(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """The place of every document's tokens in training sequences of 1024 tokens.

    ``tokenizer_dir`` holds the vocabulary; by default the environment names it.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packing.pack_documents(table(spark, tables_dir, "documents"), f"{folder}/{VOCABULARY}")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    The documents whose hashed id falls in the remaining quarter are held out:
    their labels can measure the accuracy.
    """
    docs = table(spark, tables_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    )
    prototypes = languages.language_prototypes(docs.filter("NOT coalesce(held_out, false)"))
    return languages.identify_languages(docs.select("doc_id", "held_out", "text"), prototypes).drop("text")


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    return extraction.extract_main_text(table(spark, tables_dir, "pages"))


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation, rendered once for each of its speakers."""
    return perspectives.speaker_perspectives(table(spark, tables_dir, "conversations"))


def license_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices that every document holds, and where."""
    return licenses.scan_licenses(table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one holds."""
    return passages.remove_repeated_passages(table(spark, tables_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return near.near_duplicates(table(spark, tables_dir, "documents"))


def fingerprint_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the documents reached over close fingerprints."""
    return fingerprints.fingerprint_components(table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the eight leading components, with variance one each.

    ``deviation`` is null where it is too large for a long, from millions of vectors on.
    """
    whitened = whitening.whiten(table(spark, tables_dir, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))
