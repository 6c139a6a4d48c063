"""Turn raw documents into packed training sequences, one written stage after another.

Each stage gets the documents that its predecessor left, and its decisions take
effect. Every stage's result is a Parquet table in the shared folder that
``spark.checkpoint.dir`` names, so losing an executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from requestlens.llm.exact import without_exact_duplicates
from requestlens.llm.mixing import mix_sources
from requestlens.llm.near import without_near_duplicates
from requestlens.llm.packing import pack_documents
from requestlens.llm.quality import passing_documents
from requestlens.llm.queries import VOCABULARY
from requestlens.llm.tables import table
from requestlens.sources.staged import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that fail the quality rules; labelled good ones are the trusted text."""
    return passing_documents(docs, table(spark, sf_dir, "labels").filter("quality = 1"))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return without_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and shuffle documents so that small sources gain weight."""
    return mix_sources(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document's tokens their place in a training sequence."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/{VOCABULARY}")


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact dedup", keep_one_exact_copy),
    ("near dedup", keep_one_near_copy),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
