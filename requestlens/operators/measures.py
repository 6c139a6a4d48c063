"""Grouped measures shared by the count and response-time jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame, *keys: str, name: str = "request_count") -> DataFrame:
    """Rows per group; on a table that already has ``request_count``, sums it.

    Either way Spark aggregates partially before the shuffle, so a hot key
    never moves more than one partial count per task.
    """
    if "request_count" in df.columns:
        agg = F.sum("request_count").cast("long")
    else:
        agg = F.count(F.lit(1))
    return df.groupBy(*keys).agg(agg.alias(name))


def mean_response(df: DataFrame, *keys: str) -> DataFrame:
    """``avg_response_seconds`` and ``request_count`` per group."""
    return df.groupBy(*keys).agg(
        F.avg("response_seconds").alias("avg_response_seconds"),
        F.count(F.lit(1)).alias("request_count"),
    )


def share_of(df: DataFrame, part: str, keys: list[str], name: str = "share") -> DataFrame:
    """Add ``part`` divided by its sum over ``keys``.

    The totals are a second, small aggregate joined back on ``keys``; a window
    over ``keys`` would instead send each group's rows to one task.
    """
    totals = df.groupBy(*keys).agg(F.sum(part).alias("_total"))
    return df.join(totals, on=keys, how="inner").withColumn(
        name, F.col(part) / F.col("_total")
    ).drop("_total")


def bucket_label(value: F.Column, buckets: list) -> F.Column:
    """Name of the first ``(name, bound)`` bucket with ``value < bound``; a ``None`` bound closes."""
    expr = None
    for name, bound in buckets:
        if bound is None:
            return F.lit(name) if expr is None else expr.otherwise(F.lit(name))
        cond = value < F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr
