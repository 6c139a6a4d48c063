"""Raw request exports as CSV files, bound by field position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestlens.functions.numbers import decimal_number, whole_number
from requestlens.sources.exports import FIELD_POSITIONS, HEADER_FIELDS

_POSITIONAL_SCHEMA = T.StructType([T.StructField(f"f{i}", T.StringType()) for i in range(HEADER_FIELDS)])


def read_requests_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read export CSV files into request columns, whatever their header says.

    Each file's header line is skipped; fields are read as text with an
    explicit positional schema (no inference pass), doubled quotes are
    unescaped, and empty fields become NULL. Quoted newlines need
    ``multiline=True``, which makes each file one split.
    """
    raw = (
        spark.read.schema(_POSITIONAL_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .csv(path)
    )
    cols = []
    for name, pos in FIELD_POSITIONS:
        value = F.col(f"f{pos}")
        if name == "unique_key":
            cols.append(whole_number(value).alias(name))
        elif name in ("latitude", "longitude"):
            cols.append(decimal_number(value).alias(name))
        else:
            cols.append(F.nullif(value, F.lit("")).alias(name))
    return raw.select(*cols)
