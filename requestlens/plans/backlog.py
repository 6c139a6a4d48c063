"""Requests still open at each month end, per agency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from requestlens.operators import cleanse
from requestlens.plans import rowsets
from requestlens.sources import tables


def _month_index(ts: F.Column) -> F.Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def open_backlog(requests: DataFrame, first_year: int = 2010, last_year: int = 2016) -> DataFrame:
    """Per agency and month of ``first_year``..``last_year``, requests open at the month's end.

    A request is open at the first instant T of the next month when it was
    created before T and has no closing time or closed at or after T; for
    month index ``k`` that is ``created month <= k < closed month``. Each
    request adds +1 at its creation month and -1 at its closing month (events
    before the range fold into its first month, later ones drop out), and a
    running sum over each agency's months gives the open count. No request is
    paired with the months it spans.
    """
    lo, hi = first_year * 12, last_year * 12 + 11
    typed = cleanse.with_timestamps(requests)
    rows = typed.filter(
        F.col("created_ts").isNotNull()
        & (cleanse.is_missing("closed_date") | F.col("closed_ts").isNotNull())
    )
    cm = _month_index(F.col("created_ts"))
    xm = _month_index(F.col("closed_ts"))
    spans = rows.select("agency", cm.alias("cm"), xm.alias("xm")).filter(
        F.col("xm").isNull() | (F.col("xm") > F.col("cm"))
    )
    events = spans.select("agency", F.col("cm").alias("k"), F.lit(1).alias("d")).unionByName(
        spans.filter(F.col("xm").isNotNull()).select("agency", F.col("xm").alias("k"), F.lit(-1).alias("d"))
    )
    events = events.filter(F.col("k") <= hi).withColumn("k", F.greatest(F.col("k"), F.lit(lo)))
    per_month = events.groupBy("agency", "k").agg(F.sum("d").alias("d"))
    starts = per_month.groupBy("agency").agg(F.min("k").alias("k0"))
    months = starts.select("agency", F.explode(F.sequence("k0", F.lit(hi))).alias("k"))
    filled = months.join(per_month, on=["agency", "k"], how="left").fillna(0, subset=["d"])
    running = Window.partitionBy("agency").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    return (
        filled.withColumn("open_count", F.sum("d").over(running).cast("long"))
        .filter(F.col("open_count") > 0)
        .select(
            "agency",
            (F.floor(F.col("k") / 12)).cast("int").alias("year"),
            (F.col("k") % 12 + 1).cast("int").alias("month"),
            "open_count",
        )
    )


def open_backlog_month_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agency, requests still open at the end of each month from 2010 to 2016."""
    req = tables.service_requests(spark, tables_dir).select("agency", "created_date", "closed_date")
    return open_backlog(req)


OPEN_BACKLOG_MONTH_END_SQL = rowsets.TYPED_SQL + """,
r AS (SELECT agency, created_ts, closed_ts FROM timed
      WHERE created_ts IS NOT NULL AND (COALESCE(closed_date, '') = '' OR closed_ts IS NOT NULL)),
m AS (SELECT y AS year, mo AS month, make_timestamp(CASE WHEN mo = 12 THEN y + 1 ELSE y END,
             CASE WHEN mo = 12 THEN 1 ELSE mo + 1 END, 1, 0, 0, 0) AS t
      FROM range(2010, 2017) a(y), range(1, 13) b(mo))
SELECT agency, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, COUNT(*)::BIGINT AS open_count
FROM r JOIN m ON r.created_ts < m.t AND (r.closed_ts IS NULL OR r.closed_ts >= m.t)
GROUP BY ALL"""
