"""A stored calendar count table that grows by merging creation days.

The table is Parquet partitioned by ``year`` and ``month``. Beside the count
rows (``kind = 'count'``), each month partition records the creation days
already merged into it (``kind = 'day'``). Because a creation day belongs to
exactly one month, a merge rewrites only the months it touches, and it
replaces a month's counts and its record of merged days in one partition
overwrite; a day that is submitted again is found in that record and skipped.

The merged months are first written to a staging folder inside the store
(hidden from readers by its leading underscore), which cuts their lineage from
the partitions being replaced; the store removes that folder afterwards.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlens.operators import measures
from requestlens.operators.views import CALENDAR_KEYS
from requestlens.sources.staged import stored as written
from requestlens.sources.versioned import list_names, remove

PARTITIONS = ["year", "month"]
GROUP_KEYS = [k for k in CALENDAR_KEYS if k not in PARTITIONS]


class CalendarCountStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _stored(self) -> DataFrame | None:
        if not any(n.startswith("year=") for n in list_names(self.spark, self.path)):
            return None
        return self.spark.read.parquet(self.path)

    def counts(self) -> DataFrame:
        """The count table: one row per seven-key group."""
        stored = self._stored()
        if stored is None:
            raise ValueError(f"nothing merged into {self.path} yet")
        return stored.filter(F.col("kind") == "count").select(*CALENDAR_KEYS, "request_count")

    def merged_days(self) -> DataFrame:
        stored = self._stored()
        if stored is None:
            return self.spark.createDataFrame([], "day date")
        return stored.filter(F.col("kind") == "day").select("day")

    def merge(self, rows: DataFrame) -> None:
        """Merge calendar rows (with ``created_day``) of days not merged before.

        Days already merged are skipped; when none is new, no month is rewritten.
        """
        stored = self._stored()
        # Merged days and touched months are calendar sets: at most 366 days and
        # 12 months per year of data, whatever the number of requests, so they
        # are broadcast without a runtime check.
        if stored is not None:
            done = stored.filter(F.col("kind") == "day").select(F.col("day").alias("created_day"))
            rows = rows.join(F.broadcast(done), on="created_day", how="left_anti")
        # The requests are read once; counts, days and months all follow from this smaller table.
        daily = written(measures.count_rows(rows, *CALENDAR_KEYS, "created_day"), "daily_counts")
        counts = measures.count_rows(daily, *CALENDAR_KEYS)
        counts = counts.select(
            F.lit("count").alias("kind"), F.lit(None).cast("date").alias("day"), *CALENDAR_KEYS, "request_count"
        )
        days = daily.select(F.col("created_day").alias("day"), *PARTITIONS).distinct()
        day_rows = days.select(
            F.lit("day").alias("kind"),
            "day",
            *[F.lit(None).cast("string").alias(k) for k in GROUP_KEYS],
            *PARTITIONS,
            F.lit(None).cast("long").alias("request_count"),
        ).select(*counts.columns)
        fresh = counts.unionByName(day_rows)
        if stored is not None:
            touched = days.select(*PARTITIONS).distinct()
            old = stored.join(F.broadcast(touched), on=PARTITIONS, how="left_semi")
            fresh = fresh.unionByName(old.select(*counts.columns))
        merged = fresh.groupBy("kind", "day", *CALENDAR_KEYS).agg(
            F.sum("request_count").cast("long").alias("request_count")
        )
        # Stage the merged months as a table of their own: this cuts the plan's
        # lineage from the partitions that the overwrite below replaces.
        staging = f"{self.path}/_staging/{uuid.uuid4().hex}"
        merged.hint("rebalance", *PARTITIONS).write.parquet(staging)
        # A dynamic overwrite replaces exactly the months present in the staged
        # rows; with no new day there are none and the store stays as it was.
        (
            self.spark.read.parquet(staging)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*PARTITIONS)
            .parquet(self.path)
        )
        remove(self.spark, staging)
