"""Dashboard views over calendar or hourly request counts.

Each view takes either the request rows or an already-written count table
(with ``request_count``) and sums accordingly, so a dashboard can read the
small count table while a one-off query aggregates the rows directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requestlens.operators.measures import count_rows

CALENDAR_KEYS = [
    "borough", "agency_name", "complaint_type", "month", "year", "weekday", "incident_zip",
]
HOURLY_KEYS = ["borough", "complaint_type", "hour"]


def calendar_counts(rows: DataFrame) -> DataFrame:
    """Requests by borough, agency name, complaint type, month, year, weekday and ZIP."""
    return count_rows(rows, *CALENDAR_KEYS)


def hourly_counts(rows: DataFrame) -> DataFrame:
    """Requests by borough, complaint type and hour of creation."""
    return count_rows(rows, *HOURLY_KEYS)


def requests_in_borough(counts: DataFrame, borough: str | None = None) -> DataFrame:
    """Requests per postal code within each borough, or within one borough."""
    if borough is not None:
        counts = counts.filter(F.col("borough") == borough)
    return count_rows(counts, "borough", "incident_zip")


def requests_in_month(counts: DataFrame, month: int | None = None, year: int | None = None) -> DataFrame:
    """Requests per borough and postal code in each month, or in one month."""
    if month is not None:
        counts = counts.filter(F.col("month") == month)
    if year is not None:
        counts = counts.filter(F.col("year") == year)
    return count_rows(counts, "year", "month", "borough", "incident_zip")


def requests_at_location(counts: DataFrame, zips: list[str] | None = None) -> DataFrame:
    """Requests per complaint type at each postal code, or at the chosen codes."""
    if zips is not None:
        counts = counts.filter(F.col("incident_zip").isin(list(zips)))
    return count_rows(counts, "incident_zip", "complaint_type")


def location_stats(rows: DataFrame) -> DataFrame:
    """One row per postal code: borough, total, distinct complaint types, first and last year.

    Counted in two steps (per code and type, then per code) so the distinct
    count never holds a code's request rows in one task.
    """
    per_type = rows.groupBy("incident_zip", "borough", "complaint_type").agg(
        (F.sum("request_count").cast("long") if "request_count" in rows.columns else F.count(F.lit(1))).alias("n"),
        F.min("year").alias("y0"),
        F.max("year").alias("y1"),
    )
    return per_type.groupBy("incident_zip", "borough").agg(
        F.sum("n").cast("long").alias("request_count"),
        F.count(F.lit(1)).alias("complaint_types"),
        F.min("y0").alias("first_year"),
        F.max("y1").alias("last_year"),
    )


def requests_by_hour(counts: DataFrame, complaint_type: str | None = None) -> DataFrame:
    """Requests per hour of day, optionally for one exact complaint type."""
    if complaint_type is not None:
        counts = counts.filter(F.col("complaint_type") == complaint_type)
    return count_rows(counts, "hour")


def monthly_trend(counts: DataFrame, complaint_type: str | None = None, by_year: bool = True) -> DataFrame:
    """Requests per year and month (or per month over all years)."""
    if complaint_type is not None:
        counts = counts.filter(F.col("complaint_type") == complaint_type)
    return count_rows(counts, *(["year", "month"] if by_year else ["month"]))


def requests_by_category(counts: DataFrame, borough: str | None = None) -> DataFrame:
    """Requests per complaint type over all boroughs, or in one borough."""
    if borough is not None:
        counts = counts.filter(F.col("borough") == borough)
    return count_rows(counts, "complaint_type")


def requests_by_weekday(counts: DataFrame) -> DataFrame:
    """Requests per full weekday name."""
    return count_rows(counts, "weekday")


def weekday_hour_matrix(rows: DataFrame) -> DataFrame:
    """Requests per weekday and hour of creation."""
    return count_rows(rows, "weekday", "hour")


def top_per_group(counts: DataFrame, group: str, item: str, k: int, rank_name: str) -> DataFrame:
    """The ``k`` items with most requests per group, ties by item text ascending.

    Ranks are taken over the per-item counts, one row per group and item.
    """
    order = Window.partitionBy(group).orderBy(F.col("request_count").desc(), F.col(item).asc())
    return (
        counts.withColumn(rank_name, F.row_number().over(order))
        .filter(F.col(rank_name) <= k)
        .select(group, rank_name, item, "request_count")
    )
