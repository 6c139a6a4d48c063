"""Physical-plan checks: pruned scans, pushed filters, broadcast lookups, no Python."""

import contextlib
import io

import pytest

from requestlens.plans import counts, response, rowsets


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_lookup_is_broadcast_and_scan_pruned(spark, sf01):
    text = plan_text(counts.requests_by_category(spark, sf01))
    assert "BroadcastHashJoin" in text
    assert "PushedFilters: [IsNotNull(incident_zip)]" in text
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema") and "created_date" in line][0]
    assert "resolution_description" not in scan and "latitude" not in scan


def test_dates_are_split_once_per_row(spark, sf01):
    df = response.agency_name_workload(spark, sf01)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("split(") == 2


def test_windows_run_over_aggregates(spark, sf01):
    text = plan_text(response.agency_monthly_response_trend(spark, sf01))
    tree = text.split("\n\n")[0]
    window_at = tree.index("Window")
    assert "HashAggregate" in tree[window_at:]


def test_missing_closing_dates_are_filtered_in_the_scan(spark, sf01):
    text = plan_text(response.agency_name_workload(spark, sf01))
    filters = next(line for line in text.splitlines() if line.startswith("PushedFilters"))
    assert "IsNotNull(closed_date)" in filters


def test_agency_report_joins_the_lookup_before_reading_dates(spark, sf01):
    rows = rowsets.service_area_response_rows(spark, sf01)
    text = rows._jdf.queryExecution().optimizedPlan().toString()
    assert text.index("split(") < text.index("Join LeftSemi")


def test_calendar_counts_are_written_by_several_tasks(spark, sf001):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        assert len(counts.calendar_request_counts(spark, sf001).inputFiles()) > 1
    finally:
        spark.conf.unset(setting)
