"""Status intervals, first actions and feed-export differences against their SQL and by hand."""

import os

import pytest

from conftest import assert_same_rows, data_root, duck
from requestlens.plans import waiting
from requestlens.sources.tables import REQUEST_UPDATES_SCHEMA

QUERIES = [
    (waiting.request_state_history, waiting.REQUEST_STATE_HISTORY_SQL),
    (waiting.time_in_status_by_agency, waiting.TIME_IN_STATUS_BY_AGENCY_SQL),
    (waiting.first_action_times, waiting.FIRST_ACTION_TIMES_SQL),
    (waiting.feed_export_differences, waiting.FEED_EXPORT_DIFFERENCES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_query_matches_its_sql(spark, folder, query, sql):
    tables_dir = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, tables_dir), duck(tables_dir), sql)


def test_intervals_join_equal_states_and_keep_zero_lengths(spark):
    # Made-up events: a repeated delivery, an unchanged state, and two changes at one time.
    events = [(1, "Open", "A", 0), (1, "Open", "A", 0), (2, "Open", "A", 5), (3, "Closed", "A", 9), (4, "Open", "B", 9)]
    rows = spark.createDataFrame([(*e, 7) for e in events], "update_id long, status string, agency string, t int, unique_key long")
    updates = rows.selectExpr(
        "update_id", "unique_key", "status", "CAST(NULL AS STRING) AS closed_date",
        "CAST(NULL AS STRING) AS resolution_description", "agency", "timestamp_seconds(t) AS update_ts",
        "timestamp_seconds(t) AS received_ts",
    )
    assert updates.columns == REQUEST_UPDATES_SCHEMA.names
    got = waiting.state_intervals(updates).selectExpr(
        "interval_no", "status", "agency", "unix_seconds(from_ts)", "unix_seconds(to_ts)"
    )
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, "Open", "A", 0, 9), (2, "Closed", "A", 9, 9), (3, "Open", "B", 9, None),
    ]
