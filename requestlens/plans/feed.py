"""Queries over the status-change feed and its merge into request state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlens.operators import measures
from requestlens.operators import updates as ops
from requestlens.session import run_folder
from requestlens.sources import tables
from requestlens.sources.state_table import RequestStateTable

# DuckDB: the feed with each update_id once.
UNIQUE_UPDATES_SQL = """WITH u AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY update_id ORDER BY received_ts) AS rn
                 FROM request_updates) WHERE rn = 1
)"""


def request_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered status history of each request in the feed."""
    return ops.request_history(tables.request_updates(spark, tables_dir))


REQUEST_STATUS_HISTORY_SQL = UNIQUE_UPDATES_SQL + """
SELECT unique_key, COUNT(*)::BIGINT AS update_count, list(status ORDER BY update_ts, update_id) AS statuses,
       MIN(update_ts) AS first_update_ts, MAX(update_ts) AS last_update_ts,
       arg_max(status, (update_ts, update_id)) AS last_status, COUNT(DISTINCT agency)::BIGINT AS distinct_agencies
FROM u GROUP BY unique_key"""


def reopened_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests closed and later opened again, how often, and their final status."""
    return ops.reopenings(tables.request_updates(spark, tables_dir))


REOPENED_REQUESTS_SQL = UNIQUE_UPDATES_SQL + """,
fc AS (SELECT unique_key, MIN((update_ts, update_id)) AS first_close FROM u WHERE status = 'Closed' GROUP BY ALL),
lst AS (SELECT unique_key, arg_max(status, (update_ts, update_id)) AS final_status FROM u GROUP BY ALL),
ro AS (SELECT u.unique_key, COUNT(*)::BIGINT AS reopen_count FROM u JOIN fc USING (unique_key)
       WHERE u.status = 'Open' AND (u.update_ts, u.update_id) > fc.first_close GROUP BY ALL)
SELECT ro.unique_key, ro.reopen_count, lst.final_status, fc.first_close[1] AS first_closed_ts
FROM ro JOIN lst USING (unique_key) JOIN fc USING (unique_key)"""


def orphan_update_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed events naming requests absent from the export."""
    u = ops.unique_updates(tables.request_updates(spark, tables_dir))
    # Distinct keys: a request with many export rows shrinks to one row on
    # every task before the anti join's shuffle.
    keys = tables.service_requests(spark, tables_dir).select("unique_key").distinct()
    return (
        u.join(keys, on="unique_key", how="left_anti")
        .groupBy("unique_key")
        .agg(
            F.count(F.lit(1)).alias("update_count"),
            F.min("received_ts").alias("first_received_ts"),
            F.max("received_ts").alias("last_received_ts"),
        )
    )


ORPHAN_UPDATE_REPORT_SQL = UNIQUE_UPDATES_SQL + """
SELECT unique_key, COUNT(*)::BIGINT AS update_count, MIN(received_ts) AS first_received_ts, MAX(received_ts) AS last_received_ts
FROM u WHERE unique_key NOT IN (SELECT unique_key FROM service_requests) GROUP BY ALL"""


def update_lateness_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events per delivery-delay bucket, with the largest delay in each."""
    u = ops.unique_updates(tables.request_updates(spark, tables_dir))
    d = u.select(ops.delay_seconds(u).alias("delay"))
    return (
        d.withColumn("bucket", measures.bucket_label(F.col("delay"), ops.LATENESS_BUCKETS))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("update_count"), F.max("delay").alias("max_delay_seconds"))
    )


UPDATE_LATENESS_DISTRIBUTION_SQL = UNIQUE_UPDATES_SQL + """,
d AS (SELECT CAST(trunc(epoch_us(received_ts) - epoch_us(update_ts)) // 1000000 AS BIGINT) AS delay FROM u)
SELECT CASE WHEN delay < 60 THEN 'under_1m' WHEN delay < 3600 THEN '1m_1h' WHEN delay < 86400 THEN '1h_1d'
            WHEN delay < 604800 THEN '1d_7d' ELSE '7d_plus' END AS bucket,
       COUNT(*)::BIGINT AS update_count, MAX(delay)::BIGINT AS max_delay_seconds FROM d GROUP BY ALL"""


def windowed_update_counts(updates: DataFrame) -> DataFrame:
    """Distinct events per UTC hour of event time and status, and how many came late.

    An event is late when it was delivered more than one hour after it
    happened; it still counts in its own hour.
    """
    u = ops.unique_updates(updates)
    late = (F.unix_micros("received_ts") - F.unix_micros("update_ts")) > F.lit(3_600_000_000)
    return (
        u.withColumn("window_start", ops.hour_start(F.col("update_ts")))
        .groupBy("window_start", "status")
        .agg(F.count(F.lit(1)).alias("update_count"), F.count(F.when(late, 1)).alias("late_count"))
    )


WINDOWED_UPDATE_COUNTS_SQL = UNIQUE_UPDATES_SQL + """
SELECT time_bucket(INTERVAL 1 HOUR, update_ts) AS window_start, status, COUNT(*)::BIGINT AS update_count,
       COUNT(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(update_ts) > 3600000000)::BIGINT AS late_count
FROM u GROUP BY ALL"""


def latest_request_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current status, agency and closing date per request, after the whole feed.

    Builds a request-state table from the export, upserts the feed into it and
    reads the state back.
    """
    table = RequestStateTable(spark, run_folder(spark, "request_state"))
    table.initialize(tables.service_requests(spark, tables_dir))
    table.upsert(tables.request_updates(spark, tables_dir), batch=1)
    return table.current()


LATEST_REQUEST_STATE_SQL = UNIQUE_UPDATES_SQL + """,
b AS (SELECT unique_key, arg_max((status, agency, closed_date),
              (COALESCE(closed_date, '') <> '', COALESCE(closed_date, ''), status, agency)) AS r
      FROM service_requests GROUP BY unique_key),
s AS (SELECT unique_key, COUNT(*) AS n, arg_max((status, agency, closed_date), (update_ts, update_id)) AS r,
             MAX(update_ts) AS last_ts FROM u GROUP BY unique_key)
SELECT b.unique_key,
  CASE WHEN s.n IS NULL THEN NULLIF(b.r[1], '') ELSE s.r[1] END AS status,
  CASE WHEN s.n IS NULL THEN NULLIF(b.r[2], '') ELSE s.r[2] END AS agency,
  CASE WHEN s.n IS NULL THEN NULLIF(b.r[3], '') ELSE s.r[3] END AS closed_date,
  COALESCE(s.n, 0)::BIGINT AS update_count, s.last_ts AS last_update_ts
FROM b LEFT JOIN s USING (unique_key)"""


OPEN_BACKLOG_SQL = UNIQUE_UPDATES_SQL + """,
l AS (SELECT unique_key, arg_max((status, agency), (update_ts, update_id)) AS r FROM u GROUP BY unique_key)
SELECT r[2] AS agency, COUNT(*)::BIGINT AS open_requests FROM l WHERE r[1] <> 'Closed' GROUP BY ALL"""
