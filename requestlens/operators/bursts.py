"""Bursts of complaints at one address: runs in which each follows soon after the one before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requestlens.operators.addresses import ADDRESS

BURST_GAP = dt.timedelta(hours=24)


def complaint_bursts(complaints: DataFrame) -> DataFrame:
    """The bursts of ``complaints`` (borough, incident_address, created_ts, unique_key, complaint_type).

    A row belongs to the burst of the one before it at its address if it was
    created less than ``BURST_GAP`` later. The window runs over the different
    moments of an address, of which there are at most as many as seconds.
    """
    in_order = Window.partitionBy(*ADDRESS).orderBy("created_ts")
    before = F.lag("created_ts").over(in_order)
    starts = F.when(before.isNull() | (F.col("created_ts") >= before + F.lit(BURST_GAP)), F.col("created_ts"))
    moments = complaints.select(*ADDRESS, "created_ts").distinct().withColumn("starts", starts)
    moments = moments.select(*ADDRESS, "created_ts", F.max("starts").over(in_order).alias("from_ts"))
    return (
        complaints.join(moments, [*ADDRESS, "created_ts"])
        .groupBy(*ADDRESS, "from_ts")
        .agg(
            F.max("created_ts").alias("to_ts"),
            F.count_distinct("unique_key").alias("request_count"),
            F.count_distinct("complaint_type").alias("complaint_types"),
        )
    )
