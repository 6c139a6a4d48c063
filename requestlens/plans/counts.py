"""Request counts by place, category and time, and the dashboard views over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from requestlens.operators import cleanse, measures, views
from requestlens.plans import rowsets
from requestlens.session import run_folder
from requestlens.sources import sinks, tables
from requestlens.sources.count_store import CalendarCountStore


def calendar_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar count job: counts, writes the report from all tasks, reads it back."""
    out = run_folder(spark, "calendar_request_counts")
    result = views.calendar_counts(rowsets.calendar_rows(spark, tables_dir))
    # Seven keys hardly shrink the rows, so one task would write nearly the whole table.
    sinks.write_report(result, out, single_file=False)
    return sinks.read_report(spark, out, like=result)


CALENDAR_REQUEST_COUNTS_SQL = rowsets.CALENDAR_ROWS_SQL + """
SELECT borough, agency_name, complaint_type, month, year, weekday, incident_zip, COUNT(*)::BIGINT AS request_count
FROM cal GROUP BY ALL"""


def hourly_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly count job: counts, writes one report file, reads it back."""
    out = run_folder(spark, "hourly_request_counts")
    result = views.hourly_counts(rowsets.hourly_rows(spark, tables_dir))
    sinks.write_report(result, out)
    return sinks.read_report(spark, out, like=result)


HOURLY_REQUEST_COUNTS_SQL = rowsets.HOURLY_ROWS_SQL + """
SELECT borough, complaint_type, hour, COUNT(*)::BIGINT AS request_count FROM hly GROUP BY ALL"""


def requests_in_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per postal code within each borough (calendar rows)."""
    return views.requests_in_borough(rowsets.calendar_rows(spark, tables_dir))


REQUESTS_IN_BOROUGH_SQL = rowsets.CALENDAR_ROWS_SQL + """
SELECT borough, incident_zip, COUNT(*)::BIGINT AS request_count FROM cal GROUP BY ALL"""


def requests_in_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per borough and postal code in each month of each year."""
    return views.requests_in_month(rowsets.calendar_rows(spark, tables_dir))


REQUESTS_IN_MONTH_SQL = rowsets.CALENDAR_ROWS_SQL + """
SELECT year, month, borough, incident_zip, COUNT(*)::BIGINT AS request_count FROM cal GROUP BY ALL"""


def requests_at_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per complaint type at each postal code."""
    return views.requests_at_location(rowsets.calendar_rows(spark, tables_dir))


REQUESTS_AT_LOCATION_SQL = rowsets.CALENDAR_ROWS_SQL + """
SELECT incident_zip, complaint_type, COUNT(*)::BIGINT AS request_count FROM cal GROUP BY ALL"""


def location_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per postal code: borough, total, complaint types, first and last year."""
    return views.location_stats(rowsets.calendar_rows(spark, tables_dir))


LOCATION_STATS_SQL = rowsets.CALENDAR_ROWS_SQL + """
SELECT incident_zip, borough, COUNT(*)::BIGINT AS request_count, COUNT(DISTINCT complaint_type)::BIGINT AS complaint_types,
       MIN(year)::INTEGER AS first_year, MAX(year)::INTEGER AS last_year FROM cal GROUP BY incident_zip, borough"""


def requests_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per hour of day of the readable creation time."""
    return views.requests_by_hour(rowsets.hourly_rows(spark, tables_dir))


REQUESTS_BY_HOUR_SQL = rowsets.HOURLY_ROWS_SQL + """
SELECT hour, COUNT(*)::BIGINT AS request_count FROM hly GROUP BY ALL"""


def snow_requests_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests of the exact type 'Snow' per hour of day."""
    return views.requests_by_hour(rowsets.hourly_rows(spark, tables_dir), complaint_type="Snow")


SNOW_REQUESTS_BY_HOUR_SQL = rowsets.HOURLY_ROWS_SQL + """
SELECT hour, COUNT(*)::BIGINT AS request_count FROM hly WHERE complaint_type = 'Snow' GROUP BY ALL"""


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per year and calendar month of the creation day."""
    return views.monthly_trend(rowsets.calendar_rows(spark, tables_dir))


MONTHLY_TREND_SQL = rowsets.CALENDAR_ROWS_SQL + """
SELECT year, month, COUNT(*)::BIGINT AS request_count FROM cal GROUP BY ALL"""


def heating_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests of the exact type 'HEATING' per year and month."""
    return views.monthly_trend(rowsets.calendar_rows(spark, tables_dir), complaint_type="HEATING")


HEATING_MONTHLY_TREND_SQL = rowsets.CALENDAR_ROWS_SQL + """
SELECT year, month, COUNT(*)::BIGINT AS request_count FROM cal WHERE complaint_type = 'HEATING' GROUP BY ALL"""


def requests_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per complaint type over all boroughs."""
    return views.requests_by_category(rowsets.calendar_rows(spark, tables_dir))


REQUESTS_BY_CATEGORY_SQL = rowsets.CALENDAR_ROWS_SQL + """
SELECT complaint_type, COUNT(*)::BIGINT AS request_count FROM cal GROUP BY ALL"""


def staten_island_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per complaint type in the borough STATEN ISLAND."""
    return views.requests_by_category(rowsets.calendar_rows(spark, tables_dir), borough="STATEN ISLAND")


STATEN_ISLAND_CATEGORIES_SQL = rowsets.CALENDAR_ROWS_SQL + """
SELECT complaint_type, COUNT(*)::BIGINT AS request_count FROM cal WHERE borough = 'STATEN ISLAND' GROUP BY ALL"""


def requests_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per full weekday name of the creation day."""
    return views.requests_by_weekday(rowsets.calendar_rows(spark, tables_dir))


REQUESTS_BY_WEEKDAY_SQL = rowsets.CALENDAR_ROWS_SQL + """
SELECT weekday, COUNT(*)::BIGINT AS request_count FROM cal GROUP BY ALL"""


def weekday_hour_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per weekday and hour of creation, for a week-by-hour heat map."""
    return views.weekday_hour_matrix(rowsets.hourly_rows(spark, tables_dir))


WEEKDAY_HOUR_MATRIX_SQL = rowsets.HOURLY_ROWS_SQL + """
SELECT weekday, hour, COUNT(*)::BIGINT AS request_count FROM hly GROUP BY ALL"""


def complaint_descriptor_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per complaint type and descriptor; NULL and '' are separate groups."""
    return measures.count_rows(rowsets.calendar_rows(spark, tables_dir), "complaint_type", "descriptor")


COMPLAINT_DESCRIPTOR_PAIRS_SQL = rowsets.CALENDAR_ROWS_SQL + """
SELECT complaint_type, descriptor, COUNT(*)::BIGINT AS request_count FROM cal GROUP BY ALL"""


def top_complaints_per_borough(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most requested complaint types in each borough."""
    counts = measures.count_rows(rowsets.calendar_rows(spark, tables_dir), "borough", "complaint_type")
    return views.top_per_group(counts, "borough", "complaint_type", k, "complaint_rank")


TOP_COMPLAINTS_PER_BOROUGH_SQL = rowsets.CALENDAR_ROWS_SQL + """,
c AS (SELECT borough, complaint_type, COUNT(*)::BIGINT AS request_count FROM cal GROUP BY ALL),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY borough ORDER BY request_count DESC, complaint_type) AS INTEGER) AS complaint_rank FROM c)
SELECT borough, complaint_rank, complaint_type, request_count FROM r WHERE complaint_rank <= 5"""


def category_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per borough, type and year with borough-year, year and grand subtotals.

    One ``rollup`` aggregation: Spark expands each row into the four grouping
    sets before the partial aggregate, so the shuffle carries partial counts.
    """
    rows = rowsets.calendar_rows(spark, tables_dir)
    gid = F.col("_gid")
    level = (
        F.when(gid == 0, F.lit("detail"))
        .when(gid == 1, F.lit("borough_year"))
        .when(gid == 3, F.lit("year"))
        .otherwise(F.lit("total"))
    )
    return (
        rows.rollup("year", "borough", "complaint_type")
        .agg(
            F.count(F.lit(1)).alias("request_count"),
            F.grouping_id("year", "borough", "complaint_type").alias("_gid"),
        )
        .select(level.alias("level"), "borough", "complaint_type", "year", "request_count")
    )


CATEGORY_ROLLUP_SQL = rowsets.CALENDAR_ROWS_SQL + """
SELECT CASE GROUPING(year, borough, complaint_type) WHEN 0 THEN 'detail' WHEN 1 THEN 'borough_year'
            WHEN 3 THEN 'year' ELSE 'total' END AS level,
       borough, complaint_type, year, COUNT(*)::BIGINT AS request_count
FROM cal GROUP BY ROLLUP (year, borough, complaint_type)"""


def year_over_year_category_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per complaint type and year against the year before."""
    counts = measures.count_rows(rowsets.calendar_rows(spark, tables_dir), "complaint_type", "year")
    prev = counts.select(
        "complaint_type",
        (F.col("year") + 1).alias("year"),
        F.col("request_count").alias("previous_count"),
    )
    return (
        counts.join(prev, on=["complaint_type", "year"], how="left")
        .withColumn("previous_count", F.coalesce("previous_count", F.lit(0)).cast("long"))
        .withColumn(
            "change_ratio",
            F.when(
                F.col("previous_count") > 0, F.col("request_count") / F.col("previous_count") - 1
            ),
        )
    )


YEAR_OVER_YEAR_CATEGORY_CHANGE_SQL = rowsets.CALENDAR_ROWS_SQL + """,
c AS (SELECT complaint_type, year, COUNT(*)::BIGINT AS request_count FROM cal GROUP BY ALL)
SELECT a.complaint_type, a.year, a.request_count, COALESCE(b.request_count, 0)::BIGINT AS previous_count,
       CASE WHEN b.request_count > 0 THEN a.request_count / b.request_count - 1 END::DOUBLE AS change_ratio
FROM c a LEFT JOIN c b ON a.complaint_type = b.complaint_type AND b.year = a.year - 1"""


def daily_counts_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per creation day, gaps filled with 0, with a trailing seven-day mean.

    The day series is generated from the first and last day, so its size grows
    with the calendar span (365 rows a year), not with the requests; the
    ordered window runs over that series.
    """
    rows = rowsets.calendar_rows(spark, tables_dir)
    daily = measures.count_rows(rows.withColumnRenamed("created_day", "day"), "day")
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    filled = days.join(daily, on="day", how="left").withColumn(
        "request_count", F.coalesce("request_count", F.lit(0)).cast("long")
    )
    week = Window.orderBy("day").rowsBetween(-6, 0)
    return filled.withColumn("avg_7d", F.avg("request_count").over(week))


DAILY_COUNTS_MOVING_AVERAGE_SQL = rowsets.CALENDAR_ROWS_SQL + """,
d AS (SELECT created_day AS day, COUNT(*) AS n FROM cal GROUP BY ALL),
s AS (SELECT CAST(UNNEST(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
f AS (SELECT s.day, COALESCE(d.n, 0)::BIGINT AS request_count FROM s LEFT JOIN d USING (day))
SELECT day, request_count, AVG(request_count) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)::DOUBLE AS avg_7d FROM f"""


def seasonal_complaint_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each complaint type's requests created in each month of the year."""
    counts = measures.count_rows(rowsets.calendar_rows(spark, tables_dir), "complaint_type", "month")
    return measures.share_of(counts, "request_count", ["complaint_type"])


SEASONAL_COMPLAINT_PROFILE_SQL = rowsets.CALENDAR_ROWS_SQL + """,
c AS (SELECT complaint_type, month, COUNT(*)::BIGINT AS request_count FROM cal GROUP BY ALL)
SELECT *, (request_count / SUM(request_count) OVER (PARTITION BY complaint_type))::DOUBLE AS share FROM c"""


def agency_workload_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each agency's share of the requests created in each year (readable creation time)."""
    req = tables.service_requests(spark, tables_dir).select("agency", "created_date")
    rows = cleanse.with_created_ts(req).filter(
        F.col("created_ts").isNotNull()
    )
    counts = measures.count_rows(rows.withColumn("year", F.year("created_ts")), "year", "agency")
    return measures.share_of(counts, "request_count", ["year"])


AGENCY_WORKLOAD_SHARE_SQL = rowsets.TYPED_SQL + """,
c AS (SELECT CAST(year(created_ts) AS INTEGER) AS year, agency, COUNT(*)::BIGINT AS request_count
      FROM timed WHERE created_ts IS NOT NULL GROUP BY ALL)
SELECT *, (request_count / SUM(request_count) OVER (PARTITION BY year))::DOUBLE AS share FROM c"""


def status_mix_by_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each status among an agency's rows."""
    req = tables.service_requests(spark, tables_dir).select("agency", "status")
    counts = measures.count_rows(req, "agency", "status", name="row_count")
    return measures.share_of(counts, "row_count", ["agency"])


STATUS_MIX_BY_AGENCY_SQL = """
WITH c AS (SELECT agency, status, COUNT(*)::BIGINT AS row_count FROM service_requests GROUP BY ALL)
SELECT *, (row_count / SUM(row_count) OVER (PARTITION BY agency))::DOUBLE AS share FROM c"""


def coordinate_grid_density(spark: SparkSession, tables_dir: str, cell_feet: int = 5000) -> DataFrame:
    """Requests per square grid cell of the state-plane coordinates, with its top complaint type.

    Counted per cell and type first; the top type is the minimum of
    ``(-count, type)``, a mergeable aggregate, so no cell is sorted whole.
    """
    req = tables.service_requests(spark, tables_dir).select(
        "complaint_type", "x_coordinate", "y_coordinate"
    )
    pts = cleanse.with_coordinates(req).filter(
        F.col("x_coord").isNotNull() & F.col("y_coord").isNotNull()
    )
    cells = pts.select(
        F.floor(F.col("x_coord") / cell_feet).cast("long").alias("cell_x"),
        F.floor(F.col("y_coord") / cell_feet).cast("long").alias("cell_y"),
        "complaint_type",
    )
    per_type = measures.count_rows(cells, "cell_x", "cell_y", "complaint_type", name="n")
    return per_type.groupBy("cell_x", "cell_y").agg(
        F.sum("n").cast("long").alias("request_count"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("complaint_type").alias("t")))["t"].alias(
            "top_complaint_type"
        ),
    )


COORDINATE_GRID_DENSITY_SQL = rowsets.TYPED_SQL + """,
p AS (SELECT CAST(floor(x_coord / 5000) AS BIGINT) AS cell_x, CAST(floor(y_coord / 5000) AS BIGINT) AS cell_y, complaint_type
      FROM typed WHERE x_coord IS NOT NULL AND y_coord IS NOT NULL),
c AS (SELECT cell_x, cell_y, complaint_type, COUNT(*) AS n FROM p GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY cell_x, cell_y ORDER BY n DESC, complaint_type) AS rk FROM c)
SELECT cell_x, cell_y, (SELECT SUM(n) FROM c c2 WHERE c2.cell_x = r.cell_x AND c2.cell_y = r.cell_y)::BIGINT AS request_count,
       complaint_type AS top_complaint_type FROM r WHERE rk = 1"""


def complaint_heavy_hitters(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Complaint types holding at least ``min_share`` of all rows.

    Counts are exact: a per-type count aggregates partially on every task and
    the shuffle carries one partial count per type and task, which is as cheap
    as a sketch here. The total is a scalar subquery, not a join.
    """
    req = tables.service_requests(spark, tables_dir).select("complaint_type")
    counts = measures.count_rows(req, "complaint_type", name="est_count")
    total = req.agg(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("est_count") >= total * F.lit(min_share)).select(
        "complaint_type", "est_count", (F.col("est_count") / total).alias("est_share")
    )


COMPLAINT_HEAVY_HITTERS_SQL = """
WITH c AS (SELECT complaint_type, COUNT(*)::BIGINT AS est_count FROM service_requests GROUP BY ALL),
t AS (SELECT COUNT(*) AS n FROM service_requests)
SELECT complaint_type, est_count, (est_count / n)::DOUBLE AS est_share FROM c, t WHERE est_count >= 0.01 * n"""


def approx_distinct_descriptors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-blank descriptors per complaint type.

    Counted exactly in two aggregation steps (per type and descriptor, then per
    type): the shuffle moves only distinct pairs, and an exact count meets any
    error bound; types with only blank descriptors get 0.
    """
    req = tables.service_requests(spark, tables_dir).select("complaint_type", "descriptor")
    d = F.when(~cleanse.is_missing("descriptor"), F.col("descriptor"))
    pairs = req.select("complaint_type", d.alias("d")).distinct()
    return pairs.groupBy("complaint_type").agg(
        F.count("d").cast("double").alias("distinct_descriptors")
    )


APPROX_DISTINCT_DESCRIPTORS_SQL = """
SELECT complaint_type, COUNT(DISTINCT NULLIF(descriptor, ''))::DOUBLE AS distinct_descriptors
FROM service_requests GROUP BY ALL"""


def incremental_calendar_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the calendar count table by merging creation days in batches.

    The first half-year of every year is merged first; then all rows are
    submitted, so those days arrive a second time and are skipped. The final
    table equals the one-shot count job.
    """
    store = CalendarCountStore(spark, run_folder(spark, "calendar_count_store"))
    rows = rowsets.calendar_rows(spark, tables_dir)
    store.merge(rows.filter(F.col("month") <= 6))
    store.merge(rows)
    return store.counts()


INCREMENTAL_CALENDAR_COUNTS_SQL = CALENDAR_REQUEST_COUNTS_SQL
