"""A request-state table kept by idempotent upserts of the status-change feed.

The state (status, agency, closing date, applied update count, last event) is a
table partitioned by a hash of the request key, so an upsert rewrites only the
partitions of the requests it changes. Update ids applied by each batch are
logged under ``applied/batch=<n>``, so that re-submitting updates already applied
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlens.operators import updates as ops
from requestlens.sources.bucketed import DEFAULT_BUCKETS, BucketedTable
from requestlens.sources.staged import stored
from requestlens.sources.versioned import list_names

_SCHEMA = (
    "unique_key long, status string, agency string, closed_date string, update_count long, "
    "last_update_ts timestamp, last_update_id long"
)


class RequestStateTable:
    """Current status, agency and closing date per request, kept by upserts."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.table = BucketedTable(spark, f"{self.path}/state", _SCHEMA, ["unique_key"], buckets)

    def initialize(self, requests: DataFrame) -> None:
        """Batch 0: the base state of each request key, with no updates applied."""
        state = ops.base_state(requests).select(
            "*",
            F.lit(0).cast("long").alias("update_count"),
            F.lit(None).cast("timestamp").alias("last_update_ts"),
            F.lit(None).cast("long").alias("last_update_id"),
        )
        self.table.merge(state, 0, lambda old, new: new)

    def current(self) -> DataFrame:
        """The state after all upserts, in the published columns."""
        return self.table.rows().select(*ops.STATE_COLUMNS)

    def upsert(self, updates: DataFrame, batch: int, skip_applied: bool = True) -> None:
        """Apply updates as batch number ``batch`` (from 1, rising), idempotently.

        ``skip_applied`` drops update ids that earlier batches applied; a
        stream that already de-duplicates ids in its own state can turn it off
        and avoid reading the log.
        """
        if not self.table.batches():
            raise ValueError("initialize the table before upserting")
        fresh = ops.unique_updates(updates).select(
            "update_id", "unique_key", "status", "agency", "closed_date", "update_ts"
        )
        if skip_applied:
            log = f"{self.path}/applied"
            if list_names(self.spark, log):
                applied = self.spark.read.schema("update_id long, batch long").parquet(log)
                fresh = fresh.join(applied.filter(F.col("batch") < batch).select("update_id"), "update_id", "left_anti")
            fresh = stored(fresh, "updates")
            fresh.select("update_id").write.mode("overwrite").parquet(f"{log}/batch={batch}")
        summary = fresh.groupBy("unique_key").agg(
            F.count(F.lit(1)).alias("n"), ops.last_event("status", "agency", "closed_date").alias("last")
        )
        self.table.merge(summary, batch, _apply_summary)


def _apply_summary(state: DataFrame, summary: DataFrame) -> DataFrame:
    """The state after updates: later events win, and requests unknown to the state are ignored."""
    last = F.struct(F.col("last_update_ts").alias("ts"), F.col("last_update_id").alias("id"))
    newer = F.coalesce(F.struct("last.ts", "last.id") > last, F.col("last").isNotNull() & F.col("last_update_ts").isNull())

    def latest(field: str, column: str) -> F.Column:
        return F.when(newer, F.col(f"last.{field}")).otherwise(F.col(column)).alias(column)

    return state.join(summary, "unique_key", "left").select(
        "unique_key",
        latest("status", "status"),
        latest("agency", "agency"),
        latest("closed_date", "closed_date"),
        (F.col("update_count") + F.coalesce("n", F.lit(0))).alias("update_count"),
        latest("ts", "last_update_ts"),
        latest("id", "last_update_id"),
    )
