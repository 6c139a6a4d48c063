"""Incidents, nearest boroughs, still-open curves, complaint pairs, the forecast and the refresh job."""

import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, duck, spark_rows
from requestlens.plans import demand, incidents, ingest, prediction, refresh, response, waiting
from requestlens.sources import tables

QUERIES = [
    (incidents.duplicate_incident_groups, incidents.DUPLICATE_INCIDENT_GROUPS_SQL),
    (incidents.recover_request_boroughs, incidents.RECOVER_REQUEST_BOROUGHS_SQL),
    (waiting.still_open_curve, waiting.STILL_OPEN_CURVE_SQL),
    (demand.complaints_occurring_together, demand.COMPLAINTS_OCCURRING_TOGETHER_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_query_matches_its_sql(spark, folder, query, sql):
    tables_dir = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, tables_dir), duck(tables_dir), sql)


def test_incidents_reach_exactly_the_limits(spark):
    # Made-up requests: 2 lies 1,000 feet and 24 hours from 1, 3 a foot too far from 2,
    # 4 a second too late for 1, 5 is of another type; 6 has two rows, one near 3 and one near 5.
    day = 24 * 3600
    rows = [(1, "A", 0.0, 0.0, 0), (2, "A", 600.0, 800.0, day), (3, "A", 600.0, 1801.0, day), (4, "A", 0.0, 0.0, -day - 1),
            (5, "B", 0.0, 0.0, 0), (6, "A", 600.0, 1900.0, day), (6, "B", 10.0, -10.0, 0), (6, "B", 10.0, -10.0, 0)]
    requests = spark.createDataFrame(rows, "unique_key long, complaint_type string, x_coord double, y_coord double, t long")
    requests = requests.withColumn("created_ts", F.expr("timestamp_ntz '2015-03-01 00:00:00' + make_dt_interval(0, 0, 0, t)"))
    assert spark_rows(incidents.incident_groups(requests.drop("t"))) == [
        (1, 1, 2), (2, 1, 2), (3, 3, 3), (4, 4, 1), (5, 3, 3), (6, 3, 3),
    ]
    assert incidents.incident_groups(requests.drop("t").limit(0)).count() == 0


def test_nearest_position_is_exact_from_any_distance(spark):
    known = [(float(x * x % 977), float(x * 37 % 1009), "AB"[x % 2]) for x in range(200)]
    known = list({(x, y): (x, y, b) for x, y, b in known}.values())
    lost = [(0.0, 0.0), (500.5, 500.5), (-2_000_000.0, 3.0), (977.0, 90_000.0), known[7][:2]]
    got = incidents.nearest_positions(
        spark.createDataFrame(lost, "x double, y double"),
        spark.createDataFrame(known, "x double, y double, borough string"),
    )
    want = [(x, y, *min(((x - a) ** 2 + (y - b) ** 2, name) for a, b, name in known)[::-1]) for x, y in lost]
    assert spark_rows(got) == sorted(want)


def test_nearest_position_is_found_without_sorting_all_pairs(spark):
    # Made-up positions: one in two boroughs, and two equally near ones.
    known = [(0.0, 0.0, "B"), (0.0, 0.0, "A"), (9.0, 0.0, "C"), (11.0, 0.0, "B"), (11.0, 0.0, "D")]
    got = incidents.nearest_positions(
        spark.createDataFrame([(1.0, 0.0), (10.0, 0.0)], "x double, y double"),
        spark.createDataFrame(known, "x double, y double, borough string"),
    )
    assert spark_rows(got) == [(1.0, 0.0, "A", 1.0), (10.0, 0.0, "B", 1.0)]
    plan = got._jdf.queryExecution().sparkPlan().toString()
    # The lowest aggregate is the one that takes the pairs.
    assert "HashAggregate(" in [line for line in plan.splitlines() if "Aggregate(" in line][-1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_covers_all_days_and_beats_the_naive_one(spark, folder):
    rows = demand.request_volume_forecast(spark, os.path.join(data_root(), folder)).collect()
    assert len({(r["borough"], r["day"]) for r in rows}) == len(rows) == 5 * 56
    known = [r for r in rows if r["request_count"] is not None]
    assert len(known) == 5 * 28 and max(r["day"] for r in known) < max(r["day"] for r in rows)
    assert all(r["predicted_count"] >= 0 for r in rows)

    def error(name):
        return sum((r[name] - r["request_count"]) ** 2 for r in known)

    assert error("predicted_count") < error("naive_count")


def test_refresh_does_not_depend_on_how_files_arrive(spark, sf001, tmp_path):
    requests = tables.service_requests(spark, sf001)
    postal = tables.postal_areas(spark, sf001)
    lines = tables.export_lines(spark, sf001)
    # The lines again under a second name: a further file with the same records.
    other = lines.withColumn("file_name", F.concat(F.lit("again-"), "file_name"))
    at_once = spark_rows(refresh.refresh_reports(requests, lines.union(other), postal, str(tmp_path / "a")))
    first = spark_rows(refresh.refresh_reports(requests, other, postal, str(tmp_path / "b")))
    second = spark_rows(refresh.refresh_reports(requests, lines.union(other), postal, str(tmp_path / "b")))
    assert second == at_once != first

    new = ingest.ingest_export_files(spark, sf001).drop("file_name", "line_no")
    everything = requests.unionByName(new, allowMissingColumns=True).unionByName(new, allowMissingColumns=True)
    everything.write.parquet(str(tmp_path / "all/service_requests.parquet"))
    postal.write.parquet(str(tmp_path / "all/postal_areas.parquet"))
    want = response.agency_response_times(spark, str(tmp_path / "all")).agg(F.count("*"), F.sum("request_count")).first()
    assert ("agency_response_times", *want) in second


def test_refresh_reads_each_request_once(spark, sf001, tmp_path):
    # Requests made up for the test: missing texts, a repeated key and one row given twice.
    date = "03/01/2015 10:00:00 AM"
    rows = [(1, date, None, "A", "a", "x", "10001"), (1, date, "03/02/2015 10:00:00 AM", "A", None, None, "10001"),
            (2, None, "", "B", "b", "x", None), (3, date, "", "B", "b", "x", "10001"), (3, date, "", "B", "b", "x", "10001")]
    names = ["unique_key", "created_date", "closed_date", "agency", "agency_name", "complaint_type", "incident_zip"]
    read = spark.sparkContext.accumulator(0)

    def counted(text):
        read.add(1)
        return text

    requests = spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'unique_key' else 'string'}" for c in names))
    requests = requests.withColumn("created_date", F.udf(counted, "string")("created_date"))
    lines = tables.export_lines(spark, sf001).limit(0)
    got = refresh.refresh_reports(requests, lines, tables.postal_areas(spark, sf001), str(tmp_path))
    assert spark_rows(got) == [
        ("agency_name_workload", 1, 1), ("agency_response_times", 1, 1), ("calendar_request_counts", 3, 4),
        ("hourly_request_counts", 2, 4),
    ]
    assert read.value == len(rows)


def test_forest_from_export_files(spark, sf01):
    row = prediction.export_files_forest(spark, sf01).first()
    assert row["record_count"] == ingest.ingest_export_files(spark, sf01).count()
    assert 0 < row["test_rows"] < row["train_rows"] < row["record_count"]
    assert row["mse"] > 0 and row["baseline_mse"] > 0


def test_incidents_of_crowded_places_match_comparing_all_requests(spark):
    # Requests made up for the test, most of them in a few cells and with several positions in each.
    rng = random.Random(3)
    rows = [
        (key % 290, rng.choice("AAB"), float(rng.randint(-9000, 9000)), float(rng.randint(-900, 900)), rng.randint(0, 2000000))
        for key in range(300)
    ]
    rows += [(400 + key, "C", float(rng.randint(0, 2500)), 0.0, rng.randint(0, 259200)) for key in range(60)]
    parent = {r[0]: r[0] for r in rows}

    def root(key):
        while parent[key] != key:
            key = parent[key]
        return key

    for a, b in itertools.combinations(rows, 2):
        if a[1] == b[1] and (a[2] - b[2]) ** 2 + (a[3] - b[3]) ** 2 <= 1e6 and abs(a[4] - b[4]) <= 86400:
            low, high = sorted((root(a[0]), root(b[0])))
            parent[high] = low
    want = {key: root(key) for key in parent}
    requests = spark.createDataFrame(rows, "unique_key long, complaint_type string, x_coord double, y_coord double, t long")
    requests = requests.withColumn("created_ts", F.expr("timestamp_ntz '2015-03-01 00:00:00' + make_dt_interval(0, 0, 0, t)"))
    got = incidents.incident_groups(requests.drop("t")).collect()
    assert {r.unique_key: r.incident_key for r in got} == want and len(got) == len(want)


def test_cells_are_copied_to_few_blocks(spark):
    cells = spark.range(4096).selectExpr("'A' complaint_type", "id % 16 cx", "id div 16 % 16 cy", "id div 256 day")
    pairs = incidents.neighbouring_cells(cells)
    steps = [(x, y, d) for x in range(-2, 3) for y in range(-2, 3) for d in (0, 1) if d or (x, y) > (0, 0)]
    assert pairs.count() == sum((16 - abs(x)) * (16 - abs(y)) * (16 - d) for x, y, d in steps)
