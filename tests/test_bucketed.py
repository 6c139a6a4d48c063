"""Tables kept by key: partial rewrites, repeated batches and merges that broke off."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import spark_rows
from requestlens.operators import bursts
from requestlens.sources.bucketed import BucketedTable, replacing


def add(old, changed):
    joined = old.join(changed, "k", "left")
    return joined.select("k", (F.col("n") + F.coalesce("d", F.lit(0))).alias("n"))


@pytest.fixture
def table(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), "k long, n long", ["k"], buckets=4)
    table.merge(spark.range(100).select(F.col("id").alias("k"), F.lit(0).alias("n")), 0, lambda old, new: new)
    return table


def files(table):
    return {os.path.join(d, f) for d, _, fs in os.walk(f"{table.path}/rows") for f in fs if f.endswith(".parquet")}


def test_only_partitions_with_changed_keys_are_rewritten(spark, table):
    before = files(table)
    changed = spark.createDataFrame([(7, 70)], "k long, n long")
    table.merge(changed, 1, replacing("k"))
    assert table.rows().count() == 100 and table.rows().filter("n = 70").count() == 1
    assert len({os.path.dirname(f) for f in before - files(table)}) == 1


def test_repeated_batches_count_once(spark, table):
    delta = spark.createDataFrame([(2, 5), (300, 7)], "k long, d long")
    table.merge(delta, 1, add)
    table.merge(delta, 1, add)
    reopened = BucketedTable(spark, table.path, "k long, n long", ["k"], buckets=4)
    reopened.merge(delta, 1, add)
    reopened.merge(delta, 2, add)
    reopened.merge(delta, 1, add)
    assert table.rows().filter("n != 0").collect() == [(2, 10)]
    assert table.rows().count() == 100


def test_merge_that_broke_off_is_finished(spark, table):
    delta = spark.createDataFrame([(k, 1) for k in range(100)], "k long, d long")
    table.merge(delta, 1, add)
    # As if the overwrite had stopped halfway: the first partitions are gone.
    kept = spark.read.parquet(f"{table.path}/rows").filter("bucket > 1")
    kept = spark.createDataFrame(kept.collect(), kept.schema)
    kept.write.mode("overwrite").partitionBy("bucket").parquet(f"{table.path}/rows")
    assert table.rows().count() < 100
    BucketedTable(spark, table.path, "k long, n long", ["k"], buckets=4).merge(delta, 1, add)
    assert spark_rows(table.rows()) == [(k, 1) for k in range(100)]


def test_a_full_day_ends_a_burst(spark):
    # Times made up to lie just within and exactly at the limit.
    rows = [("B", "1 Main St", f"2015-01-0{d} {t}", key, kind) for d, t, key, kind in [
        (1, "10:00:00", 1, "a"), (2, "09:59:59", 2, "a"), (2, "09:59:59", 2, "b"), (3, "09:59:59", 3, "a"), (3, "10:00:00", 3, "a")
    ]]
    df = spark.createDataFrame(rows, "borough string, incident_address string, t string, unique_key long, complaint_type string")
    found = bursts.complaint_bursts(df.withColumn("created_ts", F.col("t").cast("timestamp")).drop("t"))
    assert sorted((r["from_ts"].day, r["to_ts"].day, r["request_count"], r["complaint_types"]) for r in found.collect()) == [
        (1, 2, 2, 2), (3, 3, 1, 1)
    ]
