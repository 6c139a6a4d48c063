"""Streaming sources: Parquet files landing in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def landed_files(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    name_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the rows of Parquet files as they land in ``folder``.

    Files are taken oldest first; ``name_glob`` limits which file names count
    (a folder of tables can stream one table), and ``max_files_per_trigger``
    bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)
