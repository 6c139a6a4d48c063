"""Report writers.

Reports are small aggregates. ``write_report`` writes one unordered part file
by default, as downstream readers expect, through ``repartition(1)`` so the
aggregation before it keeps its parallelism (``coalesce(1)`` would pull the
whole aggregation into a single task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_report(
    df: DataFrame, path: str, fmt: str = "parquet", single_file: bool = True, mode: str = "error"
) -> str:
    """Write ``df`` to the folder ``path`` and return the path.

    ``fmt`` is ``parquet`` (typed), ``csv`` (with a header) or ``text`` (one
    comma-joined line per row, no header).
    """
    out = df.repartition(1) if single_file else df
    if fmt == "text":
        line = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
        out.select(line.alias("value")).write.mode(mode).text(path)
    elif fmt == "csv":
        out.write.mode(mode).option("header", True).option("escape", '"').csv(path)
    else:
        out.write.mode(mode).parquet(path)
    return path


def read_report(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read a Parquet report back, with the schema of ``like`` when given."""
    reader = spark.read
    if like is not None:
        reader = reader.schema(like.schema)
    return reader.parquet(path)


def write_metrics(df: DataFrame, path: str, mode: str = "error") -> str:
    """Write a statistic as text: one line per row, values joined by commas."""
    return write_report(df, path, fmt="text", single_file=True, mode=mode)
