"""A Parquet table published in numbered versions, for idempotent streaming sinks.

``write(df, n)`` overwrites ``v=<n>`` and then writes the marker
``_commits/<n>``; readers take the newest marked version. A micro-batch that
runs again after a failure writes the same version again, so the sink holds
each batch's result exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, or an empty list when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created (staging output), recursively."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        names = list_names(self.spark, f"{self.path}/_commits")
        return sorted(int(n) for n in names if n.isdigit())

    def version_path(self, version: int) -> str:
        return f"{self.path}/v={version}"

    def latest_before(self, version: int) -> int | None:
        older = [v for v in self.versions() if v < version]
        return older[-1] if older else None

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.version_path(version))
        touch(self.spark, f"{self.path}/_commits/{version}")

    def read(self, version: int | None = None) -> DataFrame | None:
        versions = self.versions()
        if not versions:
            return None
        v = versions[-1] if version is None else version
        return self.spark.read.parquet(self.version_path(v))
