"""Pearson correlation from built-in aggregates.

``r = covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b))`` with
``try_divide``, so fewer than two points or a constant variable give NULL
instead of NaN or an ANSI error. All three aggregates merge partially, so a
grouped correlation never gathers a group's points in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pearson(a: str, b: str) -> Column:
    """Pearson correlation of two columns, NULL when undefined."""
    return F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b))


def self_correlation(a: str) -> Column:
    """1 when ``a`` has two or more points and varies, else NULL."""
    return F.when(F.stddev_samp(a) > 0, F.lit(1.0))


def correlation_matrix(points: DataFrame, a: str, b: str) -> DataFrame:
    """The 2x2 Pearson matrix of columns ``a`` and ``b`` as two rows, ``metric`` first."""
    cells = points.agg(
        self_correlation(a).alias("aa"),
        pearson(a, b).alias("ab"),
        self_correlation(b).alias("bb"),
    )
    return cells.select(
        F.explode(
            F.array(
                F.struct(F.lit(a).alias("metric"), F.col("aa").alias(a), F.col("ab").alias(b)),
                F.struct(F.lit(b).alias("metric"), F.col("ab").alias(a), F.col("bb").alias(b)),
            )
        ).alias("m")
    ).select("m.*")
