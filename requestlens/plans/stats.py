"""Does an agency's workload go with slower responses? Correlation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlens.operators import measures, stats
from requestlens.plans import rowsets
from requestlens.session import run_folder
from requestlens.sources import sinks

METRICS = ("avg_response_seconds", "request_count")


def workload_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson matrix of agency names' mean response and request count (one point per name)."""
    points = measures.mean_response(rowsets.workload_rows(spark, tables_dir), "agency_name")
    return stats.correlation_matrix(points, *METRICS)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read back a matrix written by ``write_metrics``: ``metric,value,value`` per line."""
    parts = F.split(F.col("value"), ",")
    return spark.read.text(path).select(
        parts[0].alias("metric"),
        F.nullif(parts[1], F.lit("")).cast("double").alias(METRICS[0]),
        F.nullif(parts[2], F.lit("")).cast("double").alias(METRICS[1]),
    )


def workload_response_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The correlation job: writes the matrix as text, one line per row, and reads it back."""
    out = run_folder(spark, "workload_response_correlation")
    sinks.write_metrics(workload_matrix(spark, tables_dir), out)
    return read_metrics(spark, out)


WORKLOAD_RESPONSE_CORRELATION_SQL = rowsets.RESPONSE_ROWS_SQL + """,
p AS (SELECT agency_name, AVG(response_seconds) AS a, COUNT(*)::DOUBLE AS b FROM wrk GROUP BY ALL),
s AS (SELECT CASE WHEN stddev_samp(a) > 0 THEN 1.0 END AS aa, CASE WHEN stddev_samp(b) > 0 THEN 1.0 END AS bb,
             CASE WHEN stddev_samp(a) > 0 AND stddev_samp(b) > 0 THEN corr(a, b) END AS ab FROM p)
SELECT 'avg_response_seconds' AS metric, aa::DOUBLE AS avg_response_seconds, ab::DOUBLE AS request_count FROM s
UNION ALL SELECT 'request_count', ab::DOUBLE, bb::DOUBLE FROM s"""


def correlation_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per borough, Pearson r of agency names' mean response and request count."""
    points = measures.mean_response(rowsets.response_rows(spark, tables_dir), "borough", "agency_name")
    return points.groupBy("borough").agg(
        F.count(F.lit(1)).alias("agency_names"),
        stats.pearson("avg_response_seconds", "request_count").alias("r"),
    )


CORRELATION_BY_BOROUGH_SQL = rowsets.RESPONSE_ROWS_SQL + """,
p AS (SELECT borough, agency_name, AVG(response_seconds) AS a, COUNT(*)::DOUBLE AS b FROM rsp GROUP BY ALL)
SELECT borough, COUNT(*)::BIGINT AS agency_names,
       CASE WHEN stddev_samp(a) > 0 AND stddev_samp(b) > 0 THEN corr(a, b) END::DOUBLE AS r
FROM p GROUP BY borough"""
