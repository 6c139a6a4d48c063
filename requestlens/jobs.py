"""Command-line jobs with input and output paths.

    python -m requestlens.jobs calendar-counts --tables DIR --output OUT
    python -m requestlens.jobs response-times --csv FILES --postal DIR/postal_areas.parquet --output OUT

Input is either a folder of Parquet tables (``--tables``) or raw export CSV
files (``--csv``, bound by position) with the postal lookup (``--postal``).
Reports are written as one unordered file, those that grow with the requests as several.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from requestlens.operators import measures, stats
from requestlens.operators.cleanse import valid_responses
from requestlens.plans import demand, refresh, rowsets, workload
from requestlens.sources import csv_files, sinks, tables
from requestlens.sources.staged import stored


def _inputs(spark: SparkSession, args) -> tuple[DataFrame, DataFrame]:
    if args.csv:
        requests = csv_files.read_requests_csv(spark, args.csv, multiline=args.multiline)
        postal = spark.read.schema(tables.POSTAL_AREAS_SCHEMA).parquet(args.postal)
    else:
        requests = tables.service_requests(spark, args.tables)
        postal = tables.postal_areas(spark, args.tables)
    return requests, postal


def correlation_job(requests: DataFrame, postal: DataFrame) -> DataFrame:
    """Workload and response-time correlation matrix of a request frame."""
    points = measures.mean_response(valid_responses(requests), "agency_name")
    return stats.correlation_matrix(points, "avg_response_seconds", "request_count")


def volume_forecast_job(requests: DataFrame, postal: DataFrame) -> DataFrame:
    """Requests per borough and day, forecast for four weeks."""
    daily = measures.count_rows(rowsets.calendar_rows_of(requests, postal), "borough", "created_day")
    return demand.volume_forecast(stored(daily, "daily_counts"), postal)


def backlog_job(requests: DataFrame, postal: DataFrame) -> DataFrame:
    """The backlog that each request met at its agency."""
    return workload.backlog_at_creation(requests)


REPORTS = {
    "agency-backlog": backlog_job,
    "calendar-counts": refresh.calendar_counts,
    "hourly-counts": refresh.hourly_counts,
    "response-times": refresh.response_times,
    "volume-forecast": volume_forecast_job,
    "correlation": correlation_job,
}
#: Reports whose rows grow with the requests; all tasks write them.
LARGE_REPORTS = {"agency-backlog", "calendar-counts"}


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run one job and write its output."""
    parser = argparse.ArgumentParser(prog="requestlens.jobs")
    parser.add_argument("job", choices=sorted(REPORTS) + ["forest", "export-forest", "cleanse", "ingest", "refresh"])
    parser.add_argument("--tables", help="folder of Parquet tables")
    parser.add_argument("--csv", help="raw export CSV files (path or glob)")
    parser.add_argument("--postal", help="postal lookup Parquet, with --csv")
    parser.add_argument("--multiline", action="store_true", help="CSV fields hold newlines")
    parser.add_argument("--output", required=True)
    parser.add_argument("--format", default="csv", choices=["csv", "parquet", "text"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"requestlens-{args.job}").getOrCreate()
    if args.job in REPORTS:
        requests, postal = _inputs(spark, args)
        result = REPORTS[args.job](requests, postal)
        fmt = "text" if args.job == "correlation" else args.format
        sinks.write_report(result, args.output, fmt=fmt, single_file=args.job not in LARGE_REPORTS)
    elif args.job == "forest":
        from requestlens.plans.prediction import feature_rows, forest_report

        report = forest_report(feature_rows(*_inputs(spark, args)), num_trees=3)
        sinks.write_metrics(report.select("mse"), args.output)
    elif args.job == "export-forest":
        from requestlens.plans.prediction import forest_from_lines

        lines, postal = tables.export_lines(spark, args.tables), tables.postal_areas(spark, args.tables)
        forest_from_lines(lines, postal, args.output)
    elif args.job == "refresh":
        requests, postal = _inputs(spark, args)
        refresh.refresh_reports(requests, tables.export_lines(spark, args.tables), postal, args.output)
    elif args.job == "cleanse":
        from requestlens.plans.quality import cleanse_export

        cleanse_export(*_inputs(spark, args), args.output)
    elif args.job == "ingest":
        from requestlens.plans.ingest import ingest_lines

        ingest_lines(
            tables.export_lines(spark, args.tables), f"{args.output}/requests", f"{args.output}/quarantine"
        )


if __name__ == "__main__":
    main()
