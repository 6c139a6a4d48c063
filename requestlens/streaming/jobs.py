"""Structured Streaming jobs.

Every job keeps its progress in a checkpoint folder and writes through
``foreachBatch`` into a sink whose writes are keyed by the micro-batch id, so
a batch that runs again after a stop or failure replaces its own output
instead of adding to it. Restarting with the same checkpoint resumes where
the last committed batch ended: no input is lost or counted twice.

The ``start_*`` functions take a streaming DataFrame and return the running
query; the ``run_*`` helpers drain all available input (``availableNow``) and
stop, which is how a scheduled incremental job runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from requestlens.operators import cleanse, measures, views
from requestlens.operators import updates as ops
from requestlens.operators.addresses import ADDRESS, with_address
from requestlens.operators.bursts import complaint_bursts
from requestlens.plans import rowsets
from requestlens.sources import exports
from requestlens.sources.bucketed import BucketedTable, replacing
from requestlens.sources.staged import stored
from requestlens.sources.state_table import RequestStateTable
from requestlens.sources.versioned import VersionedTable

_EPOCH = dt.datetime(1970, 1, 1)


def _start(df: DataFrame, mode: str, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _replace_rows(table: VersionedTable, changed: DataFrame, keys: list[str], version: int) -> None:
    """New version of ``table``: its previous rows with ``changed`` replacing rows of the same keys."""
    prev_version = table.latest_before(version)
    if prev_version is None:
        merged = changed
    else:
        prev = table.read(prev_version)
        merged = prev.join(changed.select(*keys), on=keys, how="left_anti").unionByName(changed)
    table.write(merged, version)


def start_hourly_counts(
    requests: DataFrame, postal: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Hourly request counts kept current as request rows arrive (complete results)."""
    spark = requests.sparkSession
    table = VersionedTable(spark, sink)
    counts = views.hourly_counts(rowsets.hourly_rows_of(requests, postal))
    return _start(counts, "complete", lambda df, bid: table.write(df, bid), checkpoint, available_now)


def start_agency_response_times(
    requests: DataFrame, postal: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Mean time to close per agency kept current as request rows arrive."""
    spark = requests.sparkSession
    table = VersionedTable(spark, sink)
    means = measures.mean_response(rowsets.response_rows_of(requests, postal), "agency")
    return _start(means, "complete", lambda df, bid: table.write(df, bid), checkpoint, available_now)


def start_windowed_update_counts(
    updates: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Distinct status events per UTC hour of event time and status, late ones counted too.

    No watermark: an event is never dropped for lateness, it updates its own
    hour. The dedup state keeps the ids seen, partitioned by id, so a request
    or hour with many events does not concentrate it.
    """
    spark = updates.sparkSession
    table = VersionedTable(spark, sink)
    late = (F.unix_micros("received_ts") - F.unix_micros("update_ts")) > F.lit(3_600_000_000)
    counts = (
        updates.dropDuplicates(["update_id"])
        .groupBy(F.window("update_ts", "1 hour").alias("w"), "status")
        .agg(F.count(F.lit(1)).alias("update_count"), F.count(F.when(late, 1)).alias("late_count"))
        .select(F.col("w.start").alias("window_start"), "status", "update_count", "late_count")
    )

    def merge(df: DataFrame, batch_id: int) -> None:
        # The batch is read twice; the stateful work behind it runs once.
        df.persist()
        _replace_rows(table, df, ["window_start", "status"], batch_id)
        df.unpersist()

    return _start(counts, "update", merge, checkpoint, available_now)


def _backlog_table(spark: SparkSession, sink: str) -> BucketedTable:
    return BucketedTable(spark, sink, "unique_key long, status string, agency string", ["unique_key"])


def start_open_backlog(
    updates: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the last status and agency of each request, from which the open backlog is counted.

    The streaming state holds one last event per request (a ``max`` over
    ``(update_ts, update_id)``), so late and repeated events apply in event order.
    Each micro-batch replaces the changed requests in the table at ``sink``.
    """
    table = _backlog_table(updates.sparkSession, sink)
    last = (
        updates.groupBy("unique_key")
        .agg(ops.last_event("status", "agency").alias("last"))
        .select("unique_key", "last.status", "last.agency")
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id, replacing("unique_key"))

    return _start(last, "update", merge, checkpoint, available_now)


def read_open_backlog(spark: SparkSession, sink: str) -> DataFrame:
    """Open requests per agency; agencies without any are absent."""
    requests = _backlog_table(spark, sink).rows()
    return requests.filter("status != 'Closed'").groupBy("agency").agg(F.count("*").alias("open_requests"))


_COMPLAINTS = "borough string, incident_address string, created_ts timestamp, unique_key long, complaint_type string"
_BURSTS = "borough string, incident_address string, from_ts timestamp, to_ts timestamp, request_count long, complaint_types long"


def start_address_bursts(
    requests: DataFrame, postal: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Bursts of complaints per address, kept current as request rows arrive in any order.

    Each micro-batch adds its rows to the complaints seen so far and computes the
    bursts of its addresses anew, so a late row joins its burst or joins two into
    one. Both steps give the same tables when a batch is repeated.
    """
    spark = requests.sparkSession
    complaints = BucketedTable(spark, f"{sink}/complaints", _COMPLAINTS, ADDRESS)
    bursts = BucketedTable(spark, f"{sink}/bursts", _BURSTS, ADDRESS)
    rows = cleanse.with_created_ts(
        with_address(
            requests.select("unique_key", "complaint_type", "created_date", "incident_zip", "incident_address"), postal
        )
    ).filter("created_ts IS NOT NULL")
    # Wall-clock texts count as UTC.
    utc = F.timestamp_micros((F.col("created_ts") - F.lit(_EPOCH).cast("timestamp_ntz")).cast("long") * 1_000_000)
    rows = rows.withColumn("created_ts", utc).select(*ADDRESS, "created_ts", "unique_key", "complaint_type")

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = stored(batch.distinct(), "complaints")
        complaints.merge(batch, batch_id, lambda old, new: old.unionByName(new).distinct())
        changed = batch.select(*ADDRESS).distinct()

        def computed_anew(old: DataFrame, new: DataFrame) -> DataFrame:
            unchanged = old.join(new, ADDRESS, "left_anti")
            return unchanged.unionByName(complaint_bursts(complaints.rows().join(new, ADDRESS, "left_semi")))

        bursts.merge(changed, batch_id, computed_anew)

    return _start(rows, "append", merge, checkpoint, available_now)


def read_address_bursts(spark: SparkSession, sink: str) -> DataFrame:
    """All bursts found so far."""
    return BucketedTable(spark, f"{sink}/bursts", _BURSTS, ADDRESS).rows()


def start_request_upsert(
    updates: DataFrame, state: RequestStateTable, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Apply the change feed to a request-state table, one upsert per micro-batch.

    Repeated deliveries are dropped by the stream's own de-duplication state
    (partitioned by update id). The table knows the batches it has applied, so a
    repeated one changes nothing.
    """

    def upsert(df: DataFrame, batch_id: int) -> None:
        state.upsert(df, batch_id + 1, skip_applied=False)

    return _start(updates.dropDuplicates(["update_id"]), "append", upsert, checkpoint, available_now)


def start_export_ingest(
    lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Parse export files as they land; good rows and quarantined records per batch.

    Each landed file holds whole export files, so every micro-batch parses
    complete files. Outputs are written under ``batch=<id>`` with overwrite,
    which makes a replayed batch replace its own rows.
    """

    def ingest(df: DataFrame, batch_id: int) -> None:
        judged = exports.judge_records(exports.assemble_records(df)).persist()
        exports.good_requests(judged).write.mode("overwrite").parquet(
            f"{sink}/requests/batch={batch_id}"
        )
        exports.quarantined(judged).write.mode("overwrite").parquet(
            f"{sink}/quarantine/batch={batch_id}"
        )
        judged.unpersist()

    return _start(lines, "append", ingest, checkpoint, available_now)


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    """All request rows the export stream has appended so far."""
    return spark.read.parquet(f"{sink}/requests").select(*exports.REQUEST_COLUMNS)


def read_quarantined(spark: SparkSession, sink: str) -> DataFrame:
    """All records the export stream has quarantined so far."""
    return spark.read.parquet(f"{sink}/quarantine").select(*exports.QUARANTINE_COLUMNS)
