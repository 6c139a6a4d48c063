"""Tables that are kept current by key: plain Parquet, partitioned by a hash of the key.

A merge rewrites only the partitions that hold changed keys, with Spark's
dynamic partition overwrite. The new content is first written beside the table,
so a merge that broke off is finished from there when it is repeated, and the
same batch is never applied twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlens.sources.staged import stored
from requestlens.sources.versioned import list_names, remove

#: Partitions of a table that names no number. With more of them a small change rewrites less.
DEFAULT_BUCKETS = 16


class BucketedTable:
    """Rows of ``schema``, found by ``keys``. Use the same number of buckets at every opening."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str], buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
        self._staged_here: list[str] = []

    def _stored_rows(self) -> DataFrame:
        if not list_names(self.spark, f"{self.path}/rows"):
            return self.spark.createDataFrame([], f"{self.schema}, bucket int")
        return self.spark.read.schema(f"{self.schema}, bucket int").parquet(f"{self.path}/rows")

    def rows(self) -> DataFrame:
        """All current rows."""
        return self._stored_rows().drop("bucket")

    def batches(self) -> list[int]:
        """Numbers of the merges whose content is still beside the table; the last is the newest one."""
        return sorted(int(n) for n in list_names(self.spark, f"{self.path}/merges") if n.isdigit())

    def merge(self, changed: DataFrame, batch: int, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Bring in ``changed`` rows as merge number ``batch``; numbers rise.

        ``combine`` gets the current rows of all partitions that hold a changed
        key, and ``changed``; it returns what these partitions hold from now on.
        """
        before = self.batches()
        if before and batch < before[-1]:
            return
        folder = f"{self.path}/merges/{batch}"
        if "_SUCCESS" not in list_names(self.spark, folder):
            changed = stored(changed, "changes")
            touched = [r[0] for r in changed.select(self.bucket).distinct().collect()]
            old = self._stored_rows().filter(F.col("bucket").isin(touched)).drop("bucket")
            new = combine(old, changed).withColumn("bucket", self.bucket)
            new.hint("rebalance", "bucket").write.mode("overwrite").parquet(folder)
        (
            self.spark.read.schema(f"{self.schema}, bucket int").parquet(folder)
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket").parquet(f"{self.path}/rows")
        )
        # The newest one stays, as its batch may come again.
        if batch not in before:
            for done in self._staged_here:
                remove(self.spark, done)
            self._staged_here = [folder]


def replacing(*keys: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Changed rows take the place of current rows with equal keys."""

    def combine(old: DataFrame, changed: DataFrame) -> DataFrame:
        return old.join(changed.select(*keys), list(keys), "left_anti").unionByName(changed)

    return combine
