"""Streaming jobs: stop after part of the input, restart, and compare with batch."""

import os
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, spark_rows
from requestlens.operators import measures, views
from requestlens.plans import feed, ingest, rowsets, streams
from requestlens.sources import tables
from requestlens.sources.state_table import RequestStateTable
from requestlens.sources.versioned import VersionedTable
from requestlens.streaming import jobs
from requestlens.streaming.sources import landed_files


def land(df, folder, parts: int, order_col: str):
    """Split ``df`` into ``parts`` ordered slices, one Parquet folder per slice."""
    ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"slice-{i:03d}")
        ranked.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def arrive(paths, landing, upto):
    """Move the first ``upto`` slices' files into the landing folder (made-up arrivals)."""
    os.makedirs(landing, exist_ok=True)
    for path in paths[:upto]:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                target = os.path.join(landing, os.path.basename(path) + "-" + name)
                if not os.path.exists(target):
                    os.link(os.path.join(path, name), target)


@pytest.fixture
def work(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def run_in_two_parts(spark, src_df, schema, order_col, start, work, parts=4):
    staged = land(src_df, os.path.join(work, "staged"), parts, order_col)
    landing = os.path.join(work, "landing")
    arrive(staged, landing, 2)
    stream = landed_files(spark, landing, schema, max_files_per_trigger=1)
    start(stream).awaitTermination()
    arrive(staged, landing, parts)
    stream = landed_files(spark, landing, schema, max_files_per_trigger=1)
    start(stream).awaitTermination()


def test_hourly_counts_survive_restart(spark, sf01, work):
    req = tables.service_requests(spark, sf01)
    postal = tables.postal_areas(spark, sf01)
    sink, ck = os.path.join(work, "sink"), os.path.join(work, "ck")
    run_in_two_parts(
        spark, req, tables.SERVICE_REQUESTS_SCHEMA, "unique_key",
        lambda s: jobs.start_hourly_counts(s, postal, sink, ck), work,
    )
    want = views.hourly_counts(rowsets.hourly_rows(spark, sf01))
    assert spark_rows(VersionedTable(spark, sink).read()) == spark_rows(want)


def test_agency_response_times_survive_restart(spark, sf01, work):
    req = tables.service_requests(spark, sf01)
    postal = tables.postal_areas(spark, sf01)
    sink, ck = os.path.join(work, "sink"), os.path.join(work, "ck")
    run_in_two_parts(
        spark, req, tables.SERVICE_REQUESTS_SCHEMA, "unique_key",
        lambda s: jobs.start_agency_response_times(s, postal, sink, ck), work,
    )
    want = measures.mean_response(rowsets.response_rows(spark, sf01), "agency")
    assert spark_rows(VersionedTable(spark, sink).read()) == spark_rows(want)


def test_feed_jobs_survive_restart(spark, sf01, work):
    upd = tables.request_updates(spark, sf01)
    sink, ck = os.path.join(work, "win"), os.path.join(work, "ck-win")
    run_in_two_parts(
        spark, upd, tables.REQUEST_UPDATES_SCHEMA, "received_ts",
        lambda s: jobs.start_windowed_update_counts(s, sink, ck), os.path.join(work, "a"),
    )
    assert spark_rows(VersionedTable(spark, sink).read()) == spark_rows(feed.windowed_update_counts(upd))

    backlog_sink = os.path.join(work, "backlog")
    run_in_two_parts(
        spark, upd, tables.REQUEST_UPDATES_SCHEMA, "received_ts",
        lambda s: jobs.start_open_backlog(s, backlog_sink, os.path.join(work, "ck-backlog")), os.path.join(work, "c"),
    )
    want = duck(sf01).execute(feed.OPEN_BACKLOG_SQL).fetchall()
    assert spark_rows(jobs.read_open_backlog(spark, backlog_sink)) == sorted(tuple(r) for r in want)

    state = RequestStateTable(spark, os.path.join(work, "state"))
    state.initialize(tables.service_requests(spark, sf01))
    run_in_two_parts(
        spark, upd, tables.REQUEST_UPDATES_SCHEMA, "received_ts",
        lambda s: jobs.start_request_upsert(s, state, os.path.join(work, "ck-state")), os.path.join(work, "b"),
    )
    assert spark_rows(state.current()) == spark_rows(feed.latest_request_state(spark, sf01))


def test_address_bursts_survive_restart_and_late_rows(spark, sf01, work):
    # Rows arrive by request text, so nearly all of them come late and many join two bursts.
    req = tables.service_requests(spark, sf01)
    postal = tables.postal_areas(spark, sf01)
    sink = os.path.join(work, "sink")
    run_in_two_parts(
        spark, req, tables.SERVICE_REQUESTS_SCHEMA, "resolution_description",
        lambda s: jobs.start_address_bursts(s, postal, sink, os.path.join(work, "ck")), work,
    )
    assert_same_rows(jobs.read_address_bursts(spark, sink), duck(sf01), streams.ADDRESS_BURSTS_SQL)


def test_export_ingest_survives_restart(spark, sf01, work):
    lines = tables.export_lines(spark, sf01)
    sink, ck = os.path.join(work, "sink"), os.path.join(work, "ck")
    staged = os.path.join(work, "staged")
    files = [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    paths = []
    for i, name in enumerate(files):
        path = os.path.join(staged, f"file-{i:04d}")
        lines.filter(F.col("file_name") == name).coalesce(1).write.parquet(path)
        paths.append(path)
    landing = os.path.join(work, "landing")
    arrive(paths, landing, max(1, len(paths) // 2))
    jobs.start_export_ingest(landed_files(spark, landing, tables.EXPORT_LINES_SCHEMA, max_files_per_trigger=1), sink, ck).awaitTermination()
    arrive(paths, landing, len(paths))
    jobs.start_export_ingest(landed_files(spark, landing, tables.EXPORT_LINES_SCHEMA, max_files_per_trigger=1), sink, ck).awaitTermination()
    assert spark_rows(jobs.read_ingested(spark, sink)) == spark_rows(ingest.ingest_export_files(spark, sf01))


def test_state_upsert_is_idempotent(spark, sf01, work):
    state = RequestStateTable(spark, work)
    state.initialize(tables.service_requests(spark, sf01))
    upd = tables.request_updates(spark, sf01)
    state.upsert(upd, batch=1)
    first = spark_rows(state.current())
    state.upsert(upd, batch=2)
    assert spark_rows(state.current()) == first
    state.upsert(upd, batch=1)
    assert spark_rows(state.current()) == first


def test_count_store_merges_days_once(spark, sf01, work):
    from requestlens.sources.count_store import CalendarCountStore

    store = CalendarCountStore(spark, work)
    rows = rowsets.calendar_rows(spark, sf01)
    store.merge(rows.filter(F.col("year") >= 2014))
    store.merge(rows.filter(F.col("year") >= 2014))
    store.merge(rows)
    assert spark_rows(store.counts()) == spark_rows(views.calendar_counts(rows))
    days = store.merged_days()
    assert days.count() == days.distinct().count() == rows.select("created_day").distinct().count()
