"""Intermediate tables in the shared folder, from which later steps start."""

from __future__ import annotations

from pyspark.sql import DataFrame

from requestlens.session import run_folder

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then start from files that every executor can read, so losing
    an executor repeats no earlier work. The shuffle files behind the table are
    no longer needed and are freed at once.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
