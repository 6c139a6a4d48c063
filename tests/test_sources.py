"""CSV exports, positional binding, report round trips and the command-line jobs."""

import os

import pytest
from pyspark.sql import functions as F

from requestlens import jobs
from requestlens.operators import cleanse
from requestlens.operators.geography import zip_dimension
from requestlens.sources import csv_files, sinks

HEADER = ",".join(f"Column {i}" for i in range(29))


def _line(key, created, closed, agency, name, ctype, zip_code, note=""):
    fields = [""] * 29
    fields[0:9] = [str(key), created, closed, agency, name, ctype, "d", "Street", zip_code]
    fields[21] = note
    fields[25], fields[26] = "1", "1"
    return ",".join(fields)


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory):
    # Made-up export rows: a quoted comma, doubled quotes and a short row.
    folder = tmp_path_factory.mktemp("csv")
    lines = [
        HEADER,
        _line(1, "01/05/2015 12:00:00 AM", "01/05/2015 01:00:00 AM", "A", '"Gamma, East"', "HEATING", "10451", '"said ""no"""'),
        _line(2, "01/05/2015 12:30:00 PM", "01/05/2015 02:30:00 PM", "A", "Alpha", "HEATING", "10451"),
        "3,01/06/2015 01:00:00 PM,,B",
    ]
    (folder / "part-1.csv").write_text("\n".join(lines) + "\n")
    return str(folder)


def test_csv_reader_binds_by_position(spark, csv_dir):
    rows = {r["unique_key"]: r for r in csv_files.read_requests_csv(spark, csv_dir).collect()}
    assert rows[1]["agency_name"] == "Gamma, East"
    assert rows[1]["resolution_description"] == 'said "no"'
    assert rows[2]["incident_zip"] == "10451"
    assert rows[3]["closed_date"] is None and rows[3]["agency"] == "B" and rows[3]["incident_zip"] is None


def test_multiline_csv(spark, tmp_path):
    text = HEADER + "\n" + _line(9, "01/05/2015 12:00:00 AM", "", "A", "Alpha", "Noise", "10451", '"two\nlines"') + "\n"
    (tmp_path / "m.csv").write_text(text)
    rows = csv_files.read_requests_csv(spark, str(tmp_path), multiline=True).collect()
    assert len(rows) == 1 and rows[0]["resolution_description"] == "two\nlines"


def test_report_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("A", 1.5, 2), ("B", None, 3)], "agency string, avg double, n bigint")
    path = sinks.write_report(df, str(tmp_path / "r"))
    assert sorted(sinks.read_report(spark, path, like=df).collect()) == sorted(df.collect())
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 1
    text = sinks.write_metrics(df, str(tmp_path / "t"))
    lines = sorted(r["value"] for r in spark.read.text(text).collect())
    assert lines == ["A,1.5,2", "B,,3"]


def test_filters_and_binding(spark):
    df = spark.createDataFrame(
        [("1", "", "x", "5"), ("2", "10451", "", None)], "a string, b string, c string, d string"
    )
    bound = cleanse.bind_columns(df, {"unique_key": 0, "incident_zip": 1, "descriptor": 2})
    assert bound.filter(F.col("incident_zip").isNull()).count() == 1
    assert cleanse.require_zip(bound).count() == 1
    kept = cleanse.drop_incomplete(bound.withColumn("x_coord", F.lit(1.0)), ["descriptor"]).collect()
    assert [(r["unique_key"], r["descriptor"]) for r in kept] == [("2", "")]
    dropped = cleanse.drop_incomplete(bound.withColumn("x_coord", F.lit(1.0)), ["descriptor"], blank="drop")
    assert dropped.count() == 0


def test_jobs_from_csv_and_tables(spark, csv_dir, tmp_path, sf001):
    postal = str(tmp_path / "postal")
    zip_dimension(spark).write.parquet(postal)
    out = str(tmp_path / "resp")
    jobs.main(["response-times", "--csv", csv_dir, "--postal", postal, "--output", out, "--format", "parquet"])
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [("A", 5400.0, 2)]
    out2 = str(tmp_path / "cal")
    jobs.main(["calendar-counts", "--tables", sf001, "--output", out2, "--format", "parquet"])
    assert spark.read.parquet(out2).agg(F.sum("request_count")).first()[0] > 0


def test_cleanse_ingest_and_correlation_jobs(spark, tmp_path, sf001):
    out = str(tmp_path / "clean")
    jobs.main(["cleanse", "--tables", sf001, "--output", out])
    typed = spark.read.parquet(f"{out}/typed_requests")
    assert {"created_year", "created_month"} <= set(typed.columns)
    report = {r["rule"]: r for r in spark.read.parquet(f"{out}/validation_report").collect()}
    assert len(report) == 8
    assert all(r["total_rows"] == typed.count() for r in report.values())

    ingested = str(tmp_path / "ingest")
    jobs.main(["ingest", "--tables", sf001, "--output", ingested])
    good = spark.read.parquet(f"{ingested}/requests").count()
    bad = spark.read.parquet(f"{ingested}/quarantine").count()
    assert good > 0 and bad >= 0

    matrix = str(tmp_path / "corr")
    jobs.main(["correlation", "--tables", sf001, "--output", matrix])
    lines = [r["value"] for r in spark.read.text(matrix).collect()]
    assert sorted(line.split(",")[0] for line in lines) == ["avg_response_seconds", "request_count"]
