"""Operators over the status-change feed.

The feed is delivered at least once: an ``update_id`` may arrive twice, as an
identical row. Events of one request are ordered by ``(update_ts, update_id)``.
Per-request results are built from mergeable aggregates (``max`` of a struct,
counts), so a request with a very long history is reduced on every task
before the shuffle rather than sorted whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Delivery-delay buckets: (name, upper bound in seconds, exclusive); the last has none.
LATENESS_BUCKETS = [
    ("under_1m", 60),
    ("1m_1h", 3600),
    ("1h_1d", 86400),
    ("1d_7d", 604800),
    ("7d_plus", None),
]


def unique_updates(updates: DataFrame) -> DataFrame:
    """Each ``update_id`` once; copies are identical rows, so any copy will do."""
    return updates.dropDuplicates(["update_id"])


def event_order(prefix: str = "") -> F.Column:
    """The ordering key of an event: ``(update_ts, update_id)``."""
    return F.struct(F.col(f"{prefix}update_ts").alias("ts"), F.col(f"{prefix}update_id").alias("id"))


def last_event(*cols: str) -> F.Column:
    """The latest event's ``cols`` by ``(update_ts, update_id)``, as a struct."""
    return F.max(
        F.struct(
            F.col("update_ts").alias("ts"),
            F.col("update_id").alias("id"),
            *[F.col(c).alias(c) for c in cols],
        )
    )


def delay_seconds(updates: DataFrame) -> F.Column:
    """Whole seconds between event time and delivery, truncated."""
    micros = F.unix_micros("received_ts") - F.unix_micros("update_ts")
    return (micros / F.lit(1_000_000)).cast("long")


def hour_start(ts: F.Column) -> F.Column:
    """Start of the UTC hour containing ``ts``, independent of the session zone."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)


def request_history(updates: DataFrame) -> DataFrame:
    """Per request: count, ordered statuses, first and last time, last status, agencies."""
    u = unique_updates(updates)
    ordered = F.array_sort(
        F.collect_list(F.struct(F.col("update_ts").alias("ts"), F.col("update_id").alias("id"), "status"))
    )
    return u.groupBy("unique_key").agg(
        F.count(F.lit(1)).alias("update_count"),
        F.transform(ordered, lambda e: e["status"]).alias("statuses"),
        F.min("update_ts").alias("first_update_ts"),
        F.max("update_ts").alias("last_update_ts"),
        last_event("status")["status"].alias("last_status"),
        F.count_distinct("agency").alias("distinct_agencies"),
    )


def reopenings(updates: DataFrame) -> DataFrame:
    """Requests reopened after a close: how often, final status, first close time.

    The first close and last event per request are mergeable aggregates; the
    'Open' events after the first close are then found with a join on the key
    (AQE splits a skewed key) and counted.
    """
    u = unique_updates(updates)
    closed = F.col("status") == F.lit("Closed")
    per_key = u.groupBy("unique_key").agg(
        F.min(F.when(closed, event_order())).alias("first_close"),
        last_event("status")["status"].alias("final_status"),
    ).filter(F.col("first_close").isNotNull())
    opens = u.filter(F.col("status") == F.lit("Open")).select("unique_key", event_order().alias("ev"))
    reopen = (
        opens.join(per_key.select("unique_key", "first_close"), on="unique_key")
        .filter(F.col("ev") > F.col("first_close"))
        .groupBy("unique_key")
        .agg(F.count(F.lit(1)).alias("reopen_count"))
    )
    return reopen.join(per_key, on="unique_key").select(
        "unique_key",
        "reopen_count",
        "final_status",
        F.col("first_close")["ts"].alias("first_closed_ts"),
    )


def base_state(requests: DataFrame) -> DataFrame:
    """Per request key, the export row that best describes its state.

    The greatest row by (has a closing date, closing text, status, agency),
    with NULL and '' alike while comparing and '' read as NULL in the result. Older snapshots that still say Open lose to the
    closed row of the same request.
    """
    has_closed = ~(F.col("closed_date").isNull() | (F.col("closed_date") == F.lit("")))
    best = F.max(
        F.struct(
            has_closed.alias("has_closed"),
            F.coalesce(F.col("closed_date"), F.lit("")).alias("closed_date"),
            F.col("status").alias("status"),
            F.col("agency").alias("agency"),
        )
    )
    return requests.groupBy("unique_key").agg(best.alias("b")).select(
        "unique_key",
        F.nullif(F.col("b.status"), F.lit("")).alias("status"),
        F.nullif(F.col("b.agency"), F.lit("")).alias("agency"),
        F.nullif(F.col("b.closed_date"), F.lit("")).alias("closed_date"),
    )


STATE_COLUMNS = ["unique_key", "status", "agency", "closed_date", "update_count", "last_update_ts"]
