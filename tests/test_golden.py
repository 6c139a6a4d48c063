"""Twelve hand-written requests whose results are worked out by hand."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from requestlens.operators.geography import zip_dimension
from requestlens.plans import counts, response, stats
from requestlens.sources.tables import SERVICE_REQUESTS_SCHEMA

# Made-up requests for the test: (id, created, closed, agency, agency name, type, zip).
GOLDEN = [
    (1, "01/05/2015 12:00:00 AM", "01/05/2015 01:00:00 AM", "A", "Alpha", "HEATING", "10451"),
    (2, "01/05/2015 12:30:00 PM", "01/05/2015 02:30:00 PM", "A", "Alpha", "HEATING", "10451"),
    (3, "12/31/2016 11:00:00 PM", "01/01/2017 01:00:00 AM", "B", "Beta", "Snow", "11201"),
    (4, "12/31/2009 11:00:00 PM", "01/01/2010 01:00:00 AM", "B", "Beta", "Snow", "11201"),
    (5, "01/01/2017 12:00:00 AM", "01/01/2017 01:00:00 AM", "B", "Beta", "Snow", "11351"),
    (6, "06/01/2012 09:00:00 AM", "", "A", "Alpha", "Noise", "10001"),
    (7, "06/01/2012 09:00:00 AM", "06/01/2012 09:00:00 AM", "A", "Alpha", "Noise", "10001"),
    (8, "06/01/2012 09:00:00 AM", "01/01/1900 12:00:00 AM", "A", "Alpha", "Noise", "10001"),
    (9, "03/08/2015 02:30:00 AM", "03/08/2015 04:00:00 AM", "C", "Gamma, East", "Noise", "10314"),
    (10, "01/01/2010 12:00:00 AM", "01/01/2010 12:10:00 AM", "A", "Alpha", "Noise", ""),
    (11, "07/04/2014 03:00:00 PM", "07/04/2014 03:20:00 PM", "A", "Alpha", "Noise", "10008"),
    (12, "07/04/2014 03:00:00 PM", "07/04/2014 03:30:00 PM", "B", "Beta", "Noise", "10001-1234"),
]


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    rows = []
    for i, created, closed, agency, name, ctype, z in GOLDEN:
        row = {f.name: None for f in SERVICE_REQUESTS_SCHEMA.fields}
        row.update(
            unique_key=i, created_date=created, closed_date=closed, agency=agency, agency_name=name,
            complaint_type=ctype, descriptor="d", incident_zip=z, borough="Unspecified",
            x_coordinate="1", y_coordinate="1", status="Closed",
        )
        rows.append(row)
    spark.createDataFrame(pd.DataFrame(rows), SERVICE_REQUESTS_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "service_requests.parquet")
    )
    zip_dimension(spark).coalesce(1).write.parquet(os.path.join(folder, "postal_areas.parquet"))
    return folder


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_zip_dimension_has_235_codes(spark):
    z = zip_dimension(spark)
    assert z.count() == 235
    assert z.select("zip").distinct().count() == 235


def test_calendar_counts(spark, golden_dir):
    got = rows(counts.calendar_request_counts(spark, golden_dir))
    assert got == sorted(
        [
            ("BRONX", "Alpha", "HEATING", 1, 2015, "Monday", "10451", 2),
            ("BROOKLYN", "Beta", "Snow", 12, 2009, "Thursday", "11201", 1),
            ("BROOKLYN", "Beta", "Snow", 12, 2016, "Saturday", "11201", 1),
            ("MANHATTAN", "Alpha", "Noise", 6, 2012, "Friday", "10001", 3),
            ("QUEENS", "Beta", "Snow", 1, 2017, "Sunday", "11351", 1),
            ("STATEN ISLAND", "Gamma, East", "Noise", 3, 2015, "Sunday", "10314", 1),
        ]
    )


def test_hourly_counts(spark, golden_dir):
    got = rows(counts.hourly_request_counts(spark, golden_dir))
    assert got == sorted(
        [
            ("BRONX", "HEATING", 0, 1),
            ("BRONX", "HEATING", 12, 1),
            ("BROOKLYN", "Snow", 23, 2),
            ("MANHATTAN", "Noise", 9, 3),
            ("QUEENS", "Snow", 0, 1),
            ("STATEN ISLAND", "Noise", 2, 1),
        ]
    )


def test_agency_response_times(spark, golden_dir):
    got = rows(response.agency_response_times(spark, golden_dir))
    assert got == [("A", 5400.0, 2), ("B", 7200.0, 1), ("C", 5400.0, 1)]


def test_agency_name_workload_ignores_zip(spark, golden_dir):
    got = rows(response.agency_name_workload(spark, golden_dir))
    assert got == [("Alpha", 3150.0, 4), ("Beta", 4500.0, 2), ("Gamma, East", 5400.0, 1)]


def test_workload_correlation(spark, golden_dir):
    got = {r["metric"]: r for r in stats.workload_response_correlation(spark, golden_dir).collect()}
    assert got["avg_response_seconds"]["avg_response_seconds"] == 1.0
    assert got["request_count"]["request_count"] == 1.0
    r = got["avg_response_seconds"]["request_count"]
    assert math.isclose(r, -0.997176, abs_tol=1e-6)
    assert r == got["request_count"]["avg_response_seconds"]


def test_correlation_undefined_for_one_point(spark, golden_dir):
    got = {r["borough"]: r for r in stats.correlation_by_borough(spark, golden_dir).collect()}
    assert got["STATEN ISLAND"]["agency_names"] == 1
    assert got["STATEN ISLAND"]["r"] is None


def test_views_share_one_total(spark, golden_dir):
    total = sum(r["request_count"] for r in counts.calendar_request_counts(spark, golden_dir).collect())
    for view in (counts.requests_by_category, counts.requests_by_weekday, counts.monthly_trend, counts.requests_in_borough):
        assert view(spark, golden_dir).agg(F.sum("request_count")).first()[0] == total
