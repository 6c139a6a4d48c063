"""The streaming jobs run over a folder of tables until all input is consumed.

Each run gets a fresh checkpoint and sink under the shared checkpoint root;
the request, feed or export table is read as a stream of landed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from requestlens.plans.rowsets import duck_readable
from requestlens.session import run_folder
from requestlens.sources import tables
from requestlens.sources.state_table import RequestStateTable
from requestlens.sources.versioned import VersionedTable
from requestlens.streaming import jobs
from requestlens.streaming.sources import landed_files


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table as a stream of files, be it one Parquet file or a folder of part files.

    All files there are become one micro-batch, so export files aren't split.
    """
    return landed_files(spark, f"{tables.table_path(tables_dir, name)}*", tables.SCHEMAS[name])


def stream_hourly_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts kept by a stream over the request table; returns the final sink table."""
    folder = run_folder(spark, "stream_hourly_request_counts")
    postal = tables.postal_areas(spark, tables_dir)
    q = jobs.start_hourly_counts(
        _stream(spark, tables_dir, "service_requests"), postal, f"{folder}/sink", f"{folder}/checkpoint"
    )
    q.awaitTermination()
    return VersionedTable(spark, f"{folder}/sink").read()


def stream_agency_response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agency response times kept by a stream over the request table."""
    folder = run_folder(spark, "stream_agency_response_times")
    postal = tables.postal_areas(spark, tables_dir)
    q = jobs.start_agency_response_times(
        _stream(spark, tables_dir, "service_requests"), postal, f"{folder}/sink", f"{folder}/checkpoint"
    )
    q.awaitTermination()
    return VersionedTable(spark, f"{folder}/sink").read()


def stream_windowed_update_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly event counts (with late ones) kept by a stream over the change feed."""
    folder = run_folder(spark, "stream_windowed_update_counts")
    q = jobs.start_windowed_update_counts(
        _stream(spark, tables_dir, "request_updates"), f"{folder}/sink", f"{folder}/checkpoint"
    )
    q.awaitTermination()
    return VersionedTable(spark, f"{folder}/sink").read()


def stream_open_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open requests per agency kept by a stream over the change feed."""
    folder = run_folder(spark, "stream_open_backlog")
    q = jobs.start_open_backlog(
        _stream(spark, tables_dir, "request_updates"), f"{folder}/sink", f"{folder}/checkpoint"
    )
    q.awaitTermination()
    return jobs.read_open_backlog(spark, f"{folder}/sink")


def stream_address_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of complaints per address, kept by a stream over the request table."""
    folder = run_folder(spark, "stream_address_bursts")
    postal = tables.postal_areas(spark, tables_dir)
    q = jobs.start_address_bursts(
        _stream(spark, tables_dir, "service_requests"), postal, f"{folder}/sink", f"{folder}/checkpoint"
    )
    q.awaitTermination()
    return jobs.read_address_bursts(spark, f"{folder}/sink")


ADDRESS_BURSTS_SQL = f"""WITH
t AS (SELECT p.borough, incident_address, unique_key, complaint_type, {duck_readable('created_date')} AS c
      FROM service_requests s JOIN postal_areas p ON s.incident_zip = p.zip WHERE trim(incident_address) <> ''),
m AS (SELECT *, c < LAG(c) OVER (PARTITION BY borough, incident_address ORDER BY c) + INTERVAL 24 HOUR AS goes_on
      FROM t WHERE c IS NOT NULL),
n AS (SELECT *, SUM(CASE WHEN goes_on THEN 0 ELSE 1 END)
             OVER (PARTITION BY borough, incident_address ORDER BY c RANGE UNBOUNDED PRECEDING) AS burst FROM m)
SELECT borough, incident_address, MIN(c)::TIMESTAMPTZ AS from_ts, MAX(c)::TIMESTAMPTZ AS to_ts,
       COUNT(DISTINCT unique_key)::BIGINT AS request_count, COUNT(DISTINCT complaint_type)::BIGINT AS complaint_types
FROM n GROUP BY borough, incident_address, burst"""


def stream_request_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request-state table kept by streaming upserts of the change feed."""
    folder = run_folder(spark, "stream_request_upsert")
    state = RequestStateTable(spark, f"{folder}/state")
    state.initialize(tables.service_requests(spark, tables_dir))
    q = jobs.start_request_upsert(
        _stream(spark, tables_dir, "request_updates"), state, f"{folder}/checkpoint"
    )
    q.awaitTermination()
    return state.current()


def stream_export_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request rows appended by a stream that ingests export files as they land."""
    folder = run_folder(spark, "stream_export_ingest")
    q = jobs.start_export_ingest(
        _stream(spark, tables_dir, "export_lines"), f"{folder}/sink", f"{folder}/checkpoint"
    )
    q.awaitTermination()
    return jobs.read_ingested(spark, f"{folder}/sink")
