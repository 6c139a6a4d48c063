"""Postal-area lookup: which requests fall in the city, and in which borough.

A request's postal code is known only when its text equals a lookup code
exactly: no trimming, no ZIP+4 folding. The borough always comes from the
lookup, never from the export's own borough column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Postal codes of the five boroughs as (first, last) inclusive ranges, listed
# with the borough they belong to; used when no lookup table is supplied.
BOROUGH_ZIP_RANGES = {
    "BRONX": [(10451, 10475)],
    "BROOKLYN": [(11201, 11239), (11241, 11243), (11249, 11249), (11252, 11252), (11256, 11256)],
    "QUEENS": [
        (11351, 11351), (11354, 11375), (11377, 11379), (11385, 11385), (11411, 11423),
        (11426, 11430), (11432, 11436), (11691, 11694), (11697, 11697),
    ],
    "MANHATTAN": [
        (10001, 10007), (10009, 10041), (10044, 10045), (10048, 10048), (10055, 10055),
        (10060, 10060), (10069, 10069), (10090, 10090), (10095, 10095), (10098, 10099),
        (10103, 10107), (10110, 10112), (10115, 10115), (10118, 10123), (10128, 10128),
        (10151, 10155), (10158, 10158), (10161, 10162), (10165, 10178), (10199, 10199),
        (10270, 10271), (10278, 10282),
    ],
    "STATEN ISLAND": [(10301, 10314)],
}


def zip_dimension(spark: SparkSession, ranges: dict | None = None) -> DataFrame:
    """Expand borough code ranges into ``(zip, borough)`` rows."""
    ranges = ranges or BOROUGH_ZIP_RANGES
    rows = [(b, lo, hi) for b, spans in ranges.items() for lo, hi in spans]
    spans = spark.createDataFrame(rows, "borough string, lo int, hi int")
    codes = spans.select(F.explode(F.sequence("lo", "hi")).alias("code"), "borough")
    return codes.select(F.col("code").cast("string").alias("zip"), "borough")


def lookup(postal: DataFrame) -> DataFrame:
    """The lookup as ``(incident_zip, borough)``.

    Spark broadcasts it as long as its files are below the session's broadcast
    threshold, as a few hundred codes are.
    """
    return postal.select(F.col("zip").alias("incident_zip"), F.col("borough"))


def assign_borough(requests: DataFrame, postal: DataFrame) -> DataFrame:
    """Keep requests with a known postal code and set ``borough`` from the lookup."""
    base = requests.drop("borough") if "borough" in requests.columns else requests
    return base.join(lookup(postal), on="incident_zip", how="inner")


def within_service_area(requests: DataFrame, postal: DataFrame) -> DataFrame:
    """Keep requests with a known postal code, adding no columns."""
    return requests.join(lookup(postal).select("incident_zip"), on="incident_zip", how="left_semi")


def with_lookup_borough(requests: DataFrame, postal: DataFrame) -> DataFrame:
    """Set ``borough`` from the lookup, NULL for unknown codes; keeps every row."""
    base = requests.drop("borough") if "borough" in requests.columns else requests
    return base.join(lookup(postal), on="incident_zip", how="left")
