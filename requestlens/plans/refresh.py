"""Keep the count and response-time reports current while export files arrive."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlens.operators import cleanse, measures, views
from requestlens.plans import rowsets
from requestlens.session import run_folder
from requestlens.sources import exports, sinks, tables
from requestlens.sources.versioned import list_names, touch


def calendar_counts(requests: DataFrame, postal: DataFrame) -> DataFrame:
    """Calendar counts of a request frame."""
    return views.calendar_counts(rowsets.calendar_rows_of(requests, postal))


def hourly_counts(requests: DataFrame, postal: DataFrame) -> DataFrame:
    """Hourly counts of a request frame."""
    return views.hourly_counts(rowsets.hourly_rows_of(requests, postal))


def response_times(requests: DataFrame, postal: DataFrame) -> DataFrame:
    """Mean response time per agency of a request frame."""
    return measures.mean_response(rowsets.response_rows_of(requests, postal), "agency")


def name_workload(requests: DataFrame, postal: DataFrame) -> DataFrame:
    """Mean response time and valid responses per agency name, whatever the postal code."""
    return measures.mean_response(cleanse.valid_responses(requests), "agency_name")


REPORTS = {
    "calendar_request_counts": calendar_counts,
    "hourly_request_counts": hourly_counts,
    "agency_response_times": response_times,
    "agency_name_workload": name_workload,
}
#: What the reports use of a request.
REPORT_COLUMNS = ["incident_zip", "created_date", "closed_date", "agency", "agency_name", "complaint_type"]


class ExportStore:
    """Request rows of the export files taken in so far.

    Each intake writes its rows, its bad records and its file names to folders of its own
    and is marked complete at the end. Readers see complete intakes only, so
    one that broke off leaves no trace in the results and can be repeated.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        done = list_names(self.spark, f"{self.path}/complete")
        paths = [f"{self.path}/{name}/{n}" for n in sorted(done) if not n.startswith(".")]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def files(self) -> DataFrame:
        """Names of the files taken in: file_name."""
        return self._read("files", "file_name string")

    def requests(self) -> DataFrame:
        """The good records of all files taken in."""
        columns = [
            f"{c} {'bigint' if c in ('line_no', 'unique_key') else 'double' if c in ('latitude', 'longitude') else 'string'}"
            for c in exports.REQUEST_COLUMNS
        ]
        return self._read("requests", ", ".join(columns))

    def quarantine(self) -> DataFrame:
        """The bad records of all files taken in, with their reason."""
        return self._read("quarantine", "file_name string, line_no bigint, reason string, record string")

    def take_in(self, lines: DataFrame) -> None:
        """Add the files in ``lines`` that have not been taken in before."""
        new = lines.join(self.files(), "file_name", "left_anti")
        intake = uuid.uuid4().hex
        judged = exports.judge_records(exports.assemble_records(new)).persist()
        exports.good_requests(judged).write.parquet(f"{self.path}/requests/{intake}")
        exports.quarantined(judged).write.parquet(f"{self.path}/quarantine/{intake}")
        judged.unpersist()
        new.select("file_name").distinct().write.parquet(f"{self.path}/files/{intake}")
        touch(self.spark, f"{self.path}/complete/{intake}")


def refresh_reports(requests: DataFrame, lines: DataFrame, postal: DataFrame, output: str) -> DataFrame:
    """Take new export files into the store under ``output`` and write the four reports anew.

    The reports cover ``requests`` and every file taken in so far. Each is written
    to a new folder ``output/reports/<name>/<run>``. Returns one row per report:
    report, group_rows and request_total.

    The tables are read once. Meanwhile the executors keep the columns that the
    reports use on disk, so their memory doesn't limit the number of requests.
    """
    spark = requests.sparkSession
    store = ExportStore(spark, f"{output}/exports")
    store.take_in(lines)
    everything = requests.select(REPORT_COLUMNS).union(store.requests().select(REPORT_COLUMNS))
    everything.persist(StorageLevel.DISK_ONLY)
    run = uuid.uuid4().hex
    totals = None
    for name, report in REPORTS.items():
        path = f"{output}/reports/{name}/{run}"
        result = report(everything, postal)
        # The calendar counts have nearly as many rows as the table; the others are small.
        sinks.write_report(result, path, single_file=name != "calendar_request_counts")
        total = sinks.read_report(spark, path, like=result).agg(
            F.lit(name).alias("report"),
            F.count("*").alias("group_rows"),
            F.coalesce(F.sum("request_count"), F.lit(0)).alias("request_total"),
        )
        totals = total if totals is None else totals.union(total)
    everything.unpersist()
    return totals.select("report", "group_rows", "request_total")


def refresh_reports_from_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refresh job over a folder of tables, with a new store of export files."""
    return refresh_reports(
        tables.service_requests(spark, tables_dir),
        tables.export_lines(spark, tables_dir),
        tables.postal_areas(spark, tables_dir),
        run_folder(spark, "refresh_reports"),
    )
