"""The streaming jobs on tables that are folders of part files, against the batch results."""

import pytest

from conftest import TABLES, spark_rows
from requestlens.plans import counts, feed, ingest, response, streams

PAIRS = [
    (streams.stream_hourly_request_counts, counts.hourly_request_counts),
    (streams.stream_agency_response_times, response.agency_response_times),
    (streams.stream_request_upsert, feed.latest_request_state),
    (streams.stream_export_ingest, ingest.ingest_export_files),
]


@pytest.fixture(scope="module")
def folders(spark, sf001, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    for name in TABLES:
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("stream,batch", PAIRS, ids=[s.__name__ for s, _ in PAIRS])
def test_stream_reads_all_part_files(spark, folders, stream, batch):
    got = stream(spark, folders)
    assert spark_rows(got) == spark_rows(batch(spark, folders).select(got.columns))


@pytest.mark.parametrize("stream", [streams.stream_windowed_update_counts, streams.stream_open_backlog])
def test_stream_of_updates_matches_the_single_file(spark, folders, sf001, stream):
    got = spark_rows(stream(spark, folders))
    assert got and got == spark_rows(stream(spark, sf001))
