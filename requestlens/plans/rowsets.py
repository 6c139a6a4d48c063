"""The row sets that the request jobs count, built from a folder of tables.

* calendar rows: known postal code and a creation day (24-hour reading);
  open requests and every year count.
* hourly rows: known postal code and a readable creation time.
* response rows: known postal code and a valid response.
* workload rows: a valid response, whatever the postal code.

Each builder selects only the columns its jobs use, so the Parquet scan reads
no others. The ``*_SQL`` constants state the same row sets in DuckDB SQL over
views named like the tables; tests compare each job with its SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlens.functions.dates import CREATION_DAY_PATTERN, READABLE_DATE_PATTERN
from requestlens.functions.numbers import DECIMAL_NUMBER_PATTERN
from requestlens.operators import cleanse, geography
from requestlens.sources import tables


def calendar_rows_of(requests: DataFrame, postal: DataFrame) -> DataFrame:
    """Calendar rows of any request frame, batch or streaming."""
    rows = geography.assign_borough(requests, postal)
    return cleanse.with_calendar_parts(cleanse.with_creation_day(rows))


def hourly_rows_of(requests: DataFrame, postal: DataFrame) -> DataFrame:
    """Hourly rows of any request frame, batch or streaming."""
    rows = geography.assign_borough(requests, postal)
    ts = F.col("created_ts")
    return (
        cleanse.with_created_ts(rows)
        .filter(ts.isNotNull())
        .withColumns({"hour": F.hour(ts), "weekday": cleanse.weekday_name(ts)})
    )


def response_rows_of(requests: DataFrame, postal: DataFrame) -> DataFrame:
    """Response rows of any request frame, batch or streaming."""
    return cleanse.valid_responses(geography.assign_borough(requests, postal))


def calendar_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known postal code and a creation day, with year, month and weekday."""
    req = tables.service_requests(spark, tables_dir).select(
        "unique_key", "created_date", "agency", "agency_name", "complaint_type",
        "descriptor", "incident_zip",
    )
    return calendar_rows_of(req, tables.postal_areas(spark, tables_dir))


def hourly_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known postal code and a readable creation time, with ``hour`` and ``weekday``."""
    req = tables.service_requests(spark, tables_dir).select(
        "created_date", "complaint_type", "incident_zip"
    )
    return hourly_rows_of(req, tables.postal_areas(spark, tables_dir))


def _workload_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.service_requests(spark, tables_dir).select(
        "unique_key", "created_date", "closed_date", "agency", "agency_name",
        "complaint_type", "descriptor", "incident_zip", "x_coordinate", "y_coordinate",
    )


def workload_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid responses of any postal code: both dates readable, positive, 2010-2016."""
    return cleanse.valid_responses(_workload_columns(spark, tables_dir))


def response_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid responses with a known postal code and the lookup's borough."""
    return response_rows_of(_workload_columns(spark, tables_dir), tables.postal_areas(spark, tables_dir))


def service_area_response_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid responses with a known postal code, for reports that don't show the borough."""
    known = geography.within_service_area(
        _workload_columns(spark, tables_dir), tables.postal_areas(spark, tables_dir)
    )
    return cleanse.valid_responses(known)


def duck_readable(col: str) -> str:
    """DuckDB expression reading a 12-hour date text, NULL when unreadable."""
    return (
        f"CASE WHEN regexp_full_match({col}, '{READABLE_DATE_PATTERN}') "
        f"THEN try_strptime(upper({col}), '%m/%d/%Y %I:%M:%S %p') END"
    )


def duck_day(col: str) -> str:
    """DuckDB expression reading the creation day with a 24-hour hour."""
    return (
        f"CASE WHEN regexp_full_match({col}, '{CREATION_DAY_PATTERN}') "
        f"THEN CAST(try_strptime(regexp_extract({col}, '^(.*) [AaPp][Mm]$', 1), "
        f"'%m/%d/%Y %H:%M:%S') AS DATE) END"
    )


def duck_number(col: str) -> str:
    """DuckDB expression reading a plain decimal number, NULL otherwise."""
    return f"CASE WHEN regexp_full_match({col}, '{DECIMAL_NUMBER_PATTERN}') THEN TRY_CAST({col} AS DOUBLE) END"


# Every service_requests row with typed dates, response seconds and coordinates.
TYPED_SQL = f"""WITH
typed AS (
  SELECT s.*, p.borough AS zip_borough,
         {duck_readable('s.created_date')} AS created_ts,
         {duck_readable('s.closed_date')} AS closed_ts,
         {duck_day('s.created_date')} AS created_day,
         {duck_number('s.x_coordinate')} AS x_coord,
         {duck_number('s.y_coordinate')} AS y_coord
  FROM service_requests s LEFT JOIN postal_areas p ON s.incident_zip = p.zip
),
timed AS (
  SELECT *, CAST(date_diff('second', created_ts, closed_ts) AS BIGINT) AS response_seconds
  FROM typed
)"""

# Calendar rows: known postal code and a creation day.
CALENDAR_ROWS_SQL = TYPED_SQL + """,
cal AS (
  SELECT zip_borough AS borough, agency, agency_name, complaint_type, descriptor, incident_zip,
         created_day, CAST(year(created_day) AS INTEGER) AS year,
         CAST(month(created_day) AS INTEGER) AS month, dayname(created_day) AS weekday
  FROM timed WHERE zip_borough IS NOT NULL AND created_day IS NOT NULL
)"""

# Hourly rows: known postal code and a readable creation time.
HOURLY_ROWS_SQL = TYPED_SQL + """,
hly AS (
  SELECT zip_borough AS borough, complaint_type, incident_zip,
         CAST(hour(created_ts) AS INTEGER) AS hour, dayname(created_ts) AS weekday
  FROM timed WHERE zip_borough IS NOT NULL AND created_ts IS NOT NULL
)"""

# Workload rows (any postal code) and response rows (known postal code).
RESPONSE_ROWS_SQL = TYPED_SQL + """,
wrk AS (
  SELECT * FROM timed
  WHERE response_seconds > 0 AND year(created_ts) BETWEEN 2010 AND 2016
),
rsp AS (
  SELECT * REPLACE (zip_borough AS borough) FROM wrk WHERE zip_borough IS NOT NULL
)"""
