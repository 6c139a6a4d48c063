"""How long requests take to close, by agency, place, category and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from requestlens.operators import cleanse, measures
from requestlens.plans import rowsets
from requestlens.session import run_folder
from requestlens.sources import sinks, tables


def agency_response_time(rows: DataFrame) -> DataFrame:
    """Mean response seconds and request count per agency code."""
    return measures.mean_response(rows, "agency")


def agency_response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The agency response-time job: computes, writes one report file, reads it back."""
    out = run_folder(spark, "agency_response_times")
    result = agency_response_time(rowsets.service_area_response_rows(spark, tables_dir))
    sinks.write_report(result, out)
    return sinks.read_report(spark, out, like=result)


AGENCY_RESPONSE_TIMES_SQL = rowsets.RESPONSE_ROWS_SQL + """
SELECT agency, AVG(response_seconds)::DOUBLE AS avg_response_seconds, COUNT(*)::BIGINT AS request_count
FROM rsp GROUP BY agency"""


def agency_name_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean response seconds and count of valid responses per agency name, any postal code."""
    return measures.mean_response(rowsets.workload_rows(spark, tables_dir), "agency_name")


AGENCY_NAME_WORKLOAD_SQL = rowsets.RESPONSE_ROWS_SQL + """
SELECT agency_name, AVG(response_seconds)::DOUBLE AS avg_response_seconds, COUNT(*)::BIGINT AS request_count
FROM wrk GROUP BY agency_name"""


def borough_response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, fastest and slowest response per borough of the lookup."""
    rows = rowsets.response_rows(spark, tables_dir)
    return rows.groupBy("borough").agg(
        F.avg("response_seconds").alias("avg_response_seconds"),
        F.min("response_seconds").alias("min_response_seconds"),
        F.max("response_seconds").alias("max_response_seconds"),
        F.count(F.lit(1)).alias("request_count"),
    )


BOROUGH_RESPONSE_TIMES_SQL = rowsets.RESPONSE_ROWS_SQL + """
SELECT borough, AVG(response_seconds)::DOUBLE AS avg_response_seconds,
       MIN(response_seconds)::BIGINT AS min_response_seconds,
       MAX(response_seconds)::BIGINT AS max_response_seconds, COUNT(*)::BIGINT AS request_count
FROM rsp GROUP BY borough"""


def complaint_response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and slowest response and count per complaint type, any postal code."""
    rows = rowsets.workload_rows(spark, tables_dir)
    return rows.groupBy("complaint_type").agg(
        F.avg("response_seconds").alias("avg_response_seconds"),
        F.max("response_seconds").alias("max_response_seconds"),
        F.count(F.lit(1)).alias("request_count"),
    )


COMPLAINT_RESPONSE_TIMES_SQL = rowsets.RESPONSE_ROWS_SQL + """
SELECT complaint_type, AVG(response_seconds)::DOUBLE AS avg_response_seconds,
       MAX(response_seconds)::BIGINT AS max_response_seconds, COUNT(*)::BIGINT AS request_count
FROM wrk GROUP BY complaint_type"""


def zip_response_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean response and count per known postal code, with its borough."""
    return measures.mean_response(rowsets.response_rows(spark, tables_dir), "incident_zip", "borough")


ZIP_RESPONSE_MAP_SQL = rowsets.RESPONSE_ROWS_SQL + """
SELECT incident_zip, borough, AVG(response_seconds)::DOUBLE AS avg_response_seconds,
       COUNT(*)::BIGINT AS request_count
FROM rsp GROUP BY incident_zip, borough"""


def department_response_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agencies ranked by mean response, slowest first; equal means share a rank.

    The window runs over the per-agency aggregate (one row per agency), not
    over request rows.
    """
    per_agency = agency_response_time(rowsets.response_rows(spark, tables_dir))
    order = Window.orderBy(F.col("avg_response_seconds").desc())
    return per_agency.withColumn("response_rank", F.rank().over(order))


DEPARTMENT_RESPONSE_RANKING_SQL = rowsets.RESPONSE_ROWS_SQL + """,
agg AS (SELECT agency, AVG(response_seconds)::DOUBLE AS avg_response_seconds,
               COUNT(*)::BIGINT AS request_count FROM rsp GROUP BY agency)
SELECT *, CAST(RANK() OVER (ORDER BY avg_response_seconds DESC) AS INTEGER) AS response_rank FROM agg"""


def agency_monthly_response_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean response per agency with a rolling mean over three calendar months.

    Sums and counts are aggregated per agency and month first, so the window
    only sees one row per agency-month: a busy agency does not land its request
    rows in one task. The range frame over a month index makes missing months
    add nothing.
    """
    rows = rowsets.response_rows(spark, tables_dir)
    monthly = (
        rows.withColumn("year", F.year("created_ts"))
        .withColumn("month", F.month("created_ts"))
        .groupBy("agency", "year", "month")
        .agg(F.sum("response_seconds").alias("_sum"), F.count(F.lit(1)).alias("request_count"))
    )
    month_index = F.col("year") * 12 + F.col("month") - 1
    frame = Window.partitionBy("agency").orderBy(month_index).rangeBetween(-2, 0)
    return monthly.select(
        "agency",
        "year",
        "month",
        (F.col("_sum") / F.col("request_count")).alias("avg_response_seconds"),
        "request_count",
        (F.sum("_sum").over(frame) / F.sum("request_count").over(frame)).alias(
            "rolling_3m_avg_seconds"
        ),
    )


AGENCY_MONTHLY_RESPONSE_TREND_SQL = rowsets.RESPONSE_ROWS_SQL + """,
m AS (SELECT agency, CAST(year(created_ts) AS INTEGER) AS year, CAST(month(created_ts) AS INTEGER) AS month,
             SUM(response_seconds) AS s, COUNT(*) AS n FROM rsp GROUP BY ALL)
SELECT a.agency, a.year, a.month, (a.s / a.n)::DOUBLE AS avg_response_seconds, a.n::BIGINT AS request_count,
       (SELECT SUM(b.s) / SUM(b.n) FROM m b WHERE b.agency = a.agency
          AND b.year * 12 + b.month BETWEEN a.year * 12 + a.month - 2 AND a.year * 12 + a.month)::DOUBLE
         AS rolling_3m_avg_seconds
FROM m a"""


# Response-time buckets: (name, upper bound in seconds, exclusive); the last has none.
RESPONSE_BUCKETS = [
    ("under_1h", 3600),
    ("1h_1d", 86400),
    ("1d_7d", 604800),
    ("7d_30d", 2592000),
    ("30d_plus", None),
]


def response_time_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid responses (any postal code) per agency and fixed duration bucket."""
    rows = rowsets.workload_rows(spark, tables_dir)
    return measures.count_rows(
        rows.withColumn("bucket", measures.bucket_label(F.col("response_seconds"), RESPONSE_BUCKETS)),
        "agency",
        "bucket",
    )


RESPONSE_TIME_HISTOGRAM_SQL = rowsets.RESPONSE_ROWS_SQL + """
SELECT agency, CASE WHEN response_seconds < 3600 THEN 'under_1h' WHEN response_seconds < 86400 THEN '1h_1d'
  WHEN response_seconds < 604800 THEN '1d_7d' WHEN response_seconds < 2592000 THEN '7d_30d' ELSE '30d_plus' END AS bucket,
  COUNT(*)::BIGINT AS request_count
FROM wrk GROUP BY ALL"""


def response_time_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile response per agency.

    ``percentile_approx`` keeps a mergeable quantile summary per agency, so it
    aggregates partially like a count; its rank error is at most ``n / accuracy``.
    """
    rows = rowsets.workload_rows(spark, tables_dir)
    q = F.percentile_approx("response_seconds", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("agency")
        .agg(F.count(F.lit(1)).alias("request_count"), q.alias("_q"))
        .select(
            "agency",
            "request_count",
            F.col("_q")[0].cast("long").alias("p50_seconds"),
            F.col("_q")[1].cast("long").alias("p90_seconds"),
            F.col("_q")[2].cast("long").alias("p99_seconds"),
        )
    )


def overdue_closures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agency, closed requests with a due date and how many closed after it."""
    req = tables.service_requests(spark, tables_dir).select(
        "agency", "created_date", "closed_date", "due_date"
    )
    typed = cleanse.with_timestamps(req, extra={"due_ts": "due_date"})
    rows = typed.filter(
        F.col("created_ts").isNotNull()
        & F.col("due_ts").isNotNull()
        & (F.col("closed_ts") > F.col("created_ts"))
    )
    return (
        rows.groupBy("agency")
        .agg(
            F.count(F.lit(1)).alias("with_due_rows"),
            F.count(F.when(F.col("closed_ts") > F.col("due_ts"), 1)).alias("overdue_rows"),
        )
        .withColumn("overdue_share", F.col("overdue_rows") / F.col("with_due_rows"))
    )


OVERDUE_CLOSURES_SQL = rowsets.TYPED_SQL + """,
d AS (SELECT agency, closed_ts, """ + rowsets.duck_readable("due_date") + """ AS due_ts, created_ts FROM timed)
SELECT agency, COUNT(*)::BIGINT AS with_due_rows, COUNT(*) FILTER (WHERE closed_ts > due_ts)::BIGINT AS overdue_rows,
       (COUNT(*) FILTER (WHERE closed_ts > due_ts) / COUNT(*))::DOUBLE AS overdue_share
FROM d WHERE created_ts IS NOT NULL AND due_ts IS NOT NULL AND closed_ts > created_ts GROUP BY agency"""


def channel_response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean time to close and count per intake channel and agency.

    Rows as for agency response times (known postal code, valid response);
    a missing channel is its own group.
    """
    req = tables.service_requests(spark, tables_dir).select(
        "created_date", "closed_date", "agency", "incident_zip", "open_data_channel_type"
    )
    rows = rowsets.response_rows_of(req, tables.postal_areas(spark, tables_dir))
    return measures.mean_response(rows, "open_data_channel_type", "agency")


CHANNEL_RESPONSE_TIMES_SQL = rowsets.RESPONSE_ROWS_SQL + """
SELECT open_data_channel_type, agency, AVG(response_seconds)::DOUBLE AS avg_response_seconds,
       COUNT(*)::BIGINT AS request_count FROM rsp GROUP BY ALL"""


def response_gap_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per postal code, how long its requests wait compared with the same kinds in the whole city.

    A request's expected time is the mean of its agency and complaint type.
    Requests are added up per postal code, agency and type first, so that a
    kind's window holds one row per postal code.
    """
    kind = ["agency", "complaint_type"]
    groups = (
        rowsets.response_rows(spark, tables_dir)
        .groupBy("incident_zip", "borough", *kind)
        .agg(F.count("*").alias("requests"), F.sum("response_seconds").alias("seconds"))
    )
    city = Window.partitionBy(*kind)
    expected = F.col("requests") * F.sum("seconds").over(city) / F.sum("requests").over(city)
    return (
        groups.withColumn("expected", expected)
        .groupBy("incident_zip", "borough")
        .agg(
            F.sum("requests").alias("request_count"),
            (F.sum("expected") / F.sum("requests")).alias("expected_seconds"),
            (F.sum("seconds") / F.sum("expected")).alias("wait_ratio"),
        )
    )


RESPONSE_GAP_BY_AREA_SQL = rowsets.RESPONSE_ROWS_SQL + """,
k AS (SELECT agency, complaint_type, AVG(response_seconds) AS usual FROM rsp GROUP BY ALL)
SELECT incident_zip, borough, COUNT(*)::BIGINT AS request_count, AVG(usual)::DOUBLE AS expected_seconds,
       (AVG(response_seconds) / AVG(usual))::DOUBLE AS wait_ratio
FROM rsp JOIN k USING (agency, complaint_type) GROUP BY incident_zip, borough"""
