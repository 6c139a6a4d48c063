"""Ingest raw export files into the request table, keeping bad records aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from requestlens.session import run_folder
from requestlens.sources import exports, tables


def ingest_lines(lines: DataFrame, requests_path: str, quarantine_path: str) -> None:
    """Append good rows to the request table and bad records to the quarantine.

    The parsed records are persisted once so both outputs come from one parse.
    """
    judged = exports.judge_records(exports.assemble_records(lines)).persist()
    exports.good_requests(judged).write.mode("append").parquet(requests_path)
    exports.quarantined(judged).write.mode("append").parquet(quarantine_path)
    judged.unpersist()


def run_ingest(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """Ingest the folder's export lines into a new request table and quarantine."""
    out = run_folder(spark, "export_ingest")
    requests_path, quarantine_path = f"{out}/requests", f"{out}/quarantine"
    ingest_lines(tables.export_lines(spark, tables_dir), requests_path, quarantine_path)
    return requests_path, quarantine_path


def ingest_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest job; returns the request rows it appended."""
    requests_path, _ = run_ingest(spark, tables_dir)
    return spark.read.parquet(requests_path).select(*exports.REQUEST_COLUMNS)


def export_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest job; returns the records it put in quarantine."""
    _, quarantine_path = run_ingest(spark, tables_dir)
    return spark.read.parquet(quarantine_path).select(*exports.QUARANTINE_COLUMNS)
