"""Readers for the request tables, each with an explicit schema.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet``. Reading with a declared schema avoids a schema-inference
pass and pins column types, so text dates stay text until a reader types them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()

SERVICE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("unique_key", T.LongType()),
        T.StructField("created_date", _S),
        T.StructField("closed_date", _S),
        T.StructField("agency", _S),
        T.StructField("agency_name", _S),
        T.StructField("complaint_type", _S),
        T.StructField("descriptor", _S),
        T.StructField("location_type", _S),
        T.StructField("incident_zip", _S),
        T.StructField("incident_address", _S),
        T.StructField("city", _S),
        T.StructField("status", _S),
        T.StructField("due_date", _S),
        T.StructField("resolution_description", _S),
        T.StructField("resolution_action_updated_date", _S),
        T.StructField("community_board", _S),
        T.StructField("borough", _S),
        T.StructField("x_coordinate", _S),
        T.StructField("y_coordinate", _S),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("open_data_channel_type", _S),
    ]
)

REQUEST_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("unique_key", T.LongType()),
        T.StructField("status", _S),
        T.StructField("closed_date", _S),
        T.StructField("resolution_description", _S),
        T.StructField("agency", _S),
        T.StructField("update_ts", T.TimestampType()),
        T.StructField("received_ts", T.TimestampType()),
    ]
)

EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", _S),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", _S),
    ]
)

POSTAL_AREAS_SCHEMA = T.StructType(
    [T.StructField("zip", _S), T.StructField("borough", _S)]
)

SCHEMAS = {
    "service_requests": SERVICE_REQUESTS_SCHEMA,
    "request_updates": REQUEST_UPDATES_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "postal_areas": POSTAL_AREAS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of one table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def service_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw request export."""
    return read_table(spark, tables_dir, "service_requests")


def request_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status-change feed."""
    return read_table(spark, tables_dir, "request_updates")


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export files as lines."""
    return read_table(spark, tables_dir, "export_lines")


def postal_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The postal-code to borough lookup."""
    return read_table(spark, tables_dir, "postal_areas")
