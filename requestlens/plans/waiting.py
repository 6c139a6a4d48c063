"""How long requests wait: time per status, time to the first action, and feed against export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from requestlens.functions.dates import seconds_between
from requestlens.operators import cleanse
from requestlens.operators import updates as ops
from requestlens.plans.feed import UNIQUE_UPDATES_SQL
from requestlens.plans.rowsets import duck_readable
from requestlens.sources import tables

_EPOCH = dt.datetime(1970, 1, 1)


def state_intervals(updates: DataFrame) -> DataFrame:
    """Each interval that a request spent in one status with one agency.

    A new interval starts where the status or the agency differs from the event
    before; the last one has no end.
    """
    events = Window.partitionBy("unique_key").orderBy("update_ts", "update_id")
    before = F.lag(F.struct("status", "agency")).over(events)
    changed = ops.unique_updates(updates).withColumn("before", before).filter(
        ~F.col("before").eqNullSafe(F.struct("status", "agency"))
    )
    return changed.select(
        "unique_key",
        F.row_number().over(events).alias("interval_no"),
        "status",
        "agency",
        F.col("update_ts").alias("from_ts"),
        F.lead("update_ts").over(events).alias("to_ts"),
    )


def request_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status intervals of every request in the change feed."""
    return state_intervals(tables.request_updates(spark, tables_dir))


REQUEST_STATE_HISTORY_SQL = UNIQUE_UPDATES_SQL + """,
m AS (SELECT *, ROW_NUMBER() OVER w AS n, status IS NOT DISTINCT FROM LAG(status) OVER w
             AND agency IS NOT DISTINCT FROM LAG(agency) OVER w AS same
      FROM u WINDOW w AS (PARTITION BY unique_key ORDER BY update_ts, update_id))
SELECT unique_key, CAST(ROW_NUMBER() OVER w AS INTEGER) AS interval_no, status, agency,
       update_ts AS from_ts, LEAD(update_ts) OVER w AS to_ts
FROM m WHERE n = 1 OR NOT same WINDOW w AS (PARTITION BY unique_key ORDER BY update_ts, update_id)"""


def time_in_status_by_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean time that requests stay in each status at each agency, and how many are in it now."""
    seconds = (F.unix_micros("to_ts") - F.unix_micros("from_ts")) / 1_000_000
    return (
        request_state_history(spark, tables_dir)
        .groupBy("agency", "status")
        .agg(
            F.count("to_ts").alias("ended_intervals"),
            F.avg(seconds).alias("avg_seconds"),
            F.count(F.when(F.col("to_ts").isNull(), 1)).alias("current_requests"),
        )
    )


TIME_IN_STATUS_BY_AGENCY_SQL = f"""
SELECT agency, status, COUNT(to_ts)::BIGINT AS ended_intervals,
       AVG((epoch_us(to_ts) - epoch_us(from_ts)) / 1000000.0)::DOUBLE AS avg_seconds,
       COUNT(*) FILTER (WHERE to_ts IS NULL)::BIGINT AS current_requests
FROM ({REQUEST_STATE_HISTORY_SQL}) GROUP BY ALL"""


def first_action_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and longest wait from a request's creation to the first event in the feed, per agency.

    Only requests created in 2010 to 2016 whose first event came after creation count.
    """
    requests = tables.service_requests(spark, tables_dir).select("unique_key", "created_date")
    created = (
        cleanse.with_created_ts(requests).groupBy("unique_key").agg(F.min("created_ts").alias("created_ts"))
    )
    first = (
        tables.request_updates(spark, tables_dir)
        .groupBy("unique_key")
        .agg(F.min(F.struct("update_ts", "update_id", "agency")).alias("first"))
    )
    created_seconds = (F.col("created_ts") - F.lit(_EPOCH).cast("timestamp_ntz")).cast("long")
    waits = cleanse.created_between(created).join(first, "unique_key").select(
        F.col("first.agency").alias("agency"),
        (F.unix_micros("first.update_ts") - created_seconds * 1_000_000).alias("wait"),
    )
    return (
        waits.filter("wait > 0")
        .groupBy("agency")
        .agg(
            (F.avg("wait") / 1_000_000).alias("avg_wait_seconds"),
            F.expr("max(wait) div 1000000").alias("max_wait_seconds"),
            F.count("*").alias("request_count"),
        )
    )


FIRST_ACTION_TIMES_SQL = f"""WITH
c AS (SELECT unique_key, MIN({duck_readable('created_date')}) AS created_ts FROM service_requests GROUP BY ALL),
f AS (SELECT unique_key, arg_min((agency, update_ts), (update_ts, update_id)) AS r FROM request_updates GROUP BY ALL),
w AS (SELECT r[1] AS agency, epoch_us(r[2]) - epoch_us(created_ts) AS wait FROM c JOIN f USING (unique_key)
      WHERE year(created_ts) BETWEEN 2010 AND 2016)
SELECT agency, AVG(wait)::DOUBLE / 1000000 AS avg_wait_seconds, (MAX(wait) // 1000000)::BIGINT AS max_wait_seconds,
       COUNT(*)::BIGINT AS request_count FROM w WHERE wait > 0 GROUP BY agency"""


def feed_export_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose last state in the feed is in none of their export rows, and what differs.

    Closing dates are compared as times; missing and unreadable ones are equal.
    """
    feed = (
        tables.request_updates(spark, tables_dir)
        .groupBy("unique_key")
        .agg(ops.last_event("status", "agency", "closed_date").alias("last"))
        .select(
            "unique_key",
            F.col("last.status").alias("feed_status"),
            F.col("last.agency").alias("feed_agency"),
            F.col("last.closed_date").alias("feed_closed_date"),
        )
    )
    feed = cleanse.with_parsed_dates(feed, timestamps={"feed_closed_ts": "feed_closed_date"})
    export = tables.service_requests(spark, tables_dir).select("unique_key", "status", "agency", "closed_date")
    export = cleanse.with_parsed_dates(export, timestamps={"closed_ts": "closed_date"})

    def nowhere(ours: str, theirs: str) -> F.Column:
        return ~F.bool_or(F.col(ours).eqNullSafe(F.col(theirs)))

    return (
        export.join(feed, "unique_key")
        .groupBy("unique_key", "feed_status", "feed_agency", "feed_closed_date")
        .agg(
            nowhere("status", "feed_status").alias("status_differs"),
            nowhere("agency", "feed_agency").alias("agency_differs"),
            nowhere("closed_ts", "feed_closed_ts").alias("closed_differs"),
        )
        .filter("status_differs OR agency_differs OR closed_differs")
    )


FEED_EXPORT_DIFFERENCES_SQL = f"""WITH
l AS (SELECT unique_key, arg_max((status, agency, closed_date), (update_ts, update_id)) AS r
      FROM request_updates GROUP BY unique_key),
f AS (SELECT unique_key, r[1] AS feed_status, r[2] AS feed_agency, r[3] AS feed_closed_date FROM l),
d AS (SELECT unique_key, feed_status, feed_agency, feed_closed_date,
        NOT bool_or(s.status IS NOT DISTINCT FROM feed_status) AS status_differs,
        NOT bool_or(s.agency IS NOT DISTINCT FROM feed_agency) AS agency_differs,
        NOT bool_or(({duck_readable('s.closed_date')}) IS NOT DISTINCT FROM ({duck_readable('feed_closed_date')}))
          AS closed_differs
      FROM service_requests s JOIN f USING (unique_key) GROUP BY ALL)
SELECT * FROM d WHERE status_differs OR agency_differs OR closed_differs"""


_WATCH_END = dt.datetime(cleanse.LAST_YEAR + 1, 1, 1)
_DAY_SECONDS = 24 * 3600


def still_open_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agency, the share of requests still open after each number of days.

    Requests that are open when watching ends at the start of 2017 count as open
    for as long as they were watched, so recent ones don't distort the curve. The windows
    run over one row per agency and day, not over requests.
    """
    rows = tables.service_requests(spark, tables_dir).select("unique_key", "agency", "created_date", "closed_date")
    typed = cleanse.with_timestamps(rows)
    unreadable = ~cleanse.is_missing("closed_date") & F.col("closed_ts").isNull()
    requests = typed.groupBy("unique_key", "agency").agg(
        F.min("created_ts").alias("created_ts"),
        F.max("closed_ts").alias("closed_ts"),
        F.bool_or(unreadable).alias("unreadable"),
    )
    valid = cleanse.created_between(requests).filter(
        "NOT unreadable AND (closed_ts IS NULL OR closed_ts > created_ts)"
    )
    end = F.lit(_WATCH_END).cast("timestamp_ntz")
    closed = F.coalesce(F.col("closed_ts") < end, F.lit(False))
    watched = seconds_between(F.col("created_ts"), F.when(closed, F.col("closed_ts")).otherwise(end))
    days = (
        valid.select("agency", F.floor(watched / _DAY_SECONDS).cast("int").alias("day"), closed.alias("closed"))
        .groupBy("agency", "day")
        .agg(F.count("*").alias("requests"), F.count_if("closed").alias("closed_requests"))
    )
    by_day = Window.partitionBy("agency").orderBy("day")
    at_risk = F.sum("requests").over(Window.partitionBy("agency").orderBy(F.desc("day")))
    left = days.withColumn("at_risk", at_risk).filter("closed_requests > 0")
    # A product as a sum of logarithms; it is zero from the day on which the last request closed.
    survived = left.withColumn("all_closed", F.col("closed_requests") == F.col("at_risk")).withColumn(
        "log_share", F.when(~F.col("all_closed"), F.log1p(-F.col("closed_requests") / F.col("at_risk")))
    )
    share = F.when(F.max("all_closed").over(by_day), F.lit(0.0)).otherwise(F.exp(F.sum("log_share").over(by_day)))
    return survived.select("agency", "day", "at_risk", "closed_requests", share.alias("share_open"))


STILL_OPEN_CURVE_SQL = f"""WITH
t AS (SELECT unique_key, agency, closed_date, {duck_readable('created_date')} AS c, {duck_readable('closed_date')} AS e
      FROM service_requests),
r AS (SELECT unique_key, agency, MIN(c) AS c, MAX(e) AS e FROM t GROUP BY ALL
      HAVING bool_and(closed_date IS NULL OR closed_date = '' OR e IS NOT NULL)),
d AS (SELECT agency, COALESCE(e < TIMESTAMP '2017-01-01', FALSE) AS closed,
             date_diff('second', c, LEAST(e, TIMESTAMP '2017-01-01')) // 86400 AS day
      FROM r WHERE year(c) BETWEEN 2010 AND 2016 AND (e IS NULL OR e > c)),
g AS (SELECT agency, day, COUNT(*) AS n, COUNT(*) FILTER (WHERE closed) AS k FROM d GROUP BY ALL),
s AS (SELECT *, SUM(n) OVER (PARTITION BY agency ORDER BY day DESC) AS at_risk FROM g)
SELECT agency, day::INTEGER AS day, at_risk::BIGINT AS at_risk, k::BIGINT AS closed_requests,
       product(1 - k / at_risk) OVER (PARTITION BY agency ORDER BY day)::DOUBLE AS share_open
FROM s WHERE k > 0"""
