"""Model checks: encodings against SQL, a disjoint split, and a forest that beats the mean."""

import math

import pytest
from pyspark.sql import functions as F

from requestlens.operators import model as ml
from requestlens.plans import prediction


@pytest.fixture(scope="module")
def data(spark, sf01):
    d = prediction.ResponseModelData(prediction.response_feature_rows(spark, sf01))
    yield d
    d.release()


def test_examples_have_no_more_partitions_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    schema = "unique_key long, response_seconds long, x_coord double, y_coord double, " + ", ".join(
        f"{c} string" for c in ml.CATEGORICAL
    )
    rows = [(i, 60 * i, float(i), 1.0, *["abc"[i % 3]] * 6) for i in range(200)]
    made = prediction.ResponseModelData(spark.createDataFrame(rows, schema).repartition(4 * cores))
    assert made.examples.rdd.getNumPartitions() <= cores
    assert sorted((r["unique_key"], r["label"]) for r in made.examples.collect()) == [(r[0], r[1]) for r in rows]
    made.release()


def test_forest_keeps_reached_nodes_and_grows_the_same_trees(spark):
    schema = "unique_key long, response_seconds long, x_coord double, y_coord double, " + ", ".join(
        f"{c} string" for c in ml.CATEGORICAL
    )
    rows = [(i, i * i % 997 + 500 * (i % 5), float(i % 89), float(i % 31), *["abcde"[i % 5]] * 6) for i in range(2000)]
    made = prediction.ResponseModelData(spark.createDataFrame(rows, schema))
    keeping = ml.forest(3, 6, made.max_bins, min_leaf=20)
    assert keeping.getCacheNodeIds()
    walking = keeping.copy({keeping.cacheNodeIds: False})
    kept, walked = (
        [tree.toDebugString.split("\n", 1)[1] for tree in forest.fit(made.train).trees] for forest in (keeping, walking)
    )
    assert kept == walked and all("If" in tree for tree in kept)
    made.release()


def test_indexes_are_contiguous(data):
    per = data.index_map.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.max("category_index").alias("hi"), F.min("category_index").alias("lo")
    ).collect()
    assert len(per) == 6
    for r in per:
        assert r["lo"] == 0 and r["hi"] == r["n"] - 1


def test_encoder_matches_index_map(spark, sf01, data):
    rows = prediction.response_feature_rows(spark, sf01).limit(200)
    encoded = data.encoder.stages[0].transform(rows).collect()
    lookup = {(r["feature"], r["value"]): r["category_index"] for r in data.index_map.collect()}
    for r in encoded:
        for c in ml.CATEGORICAL:
            assert r[c + ml.INDEX_SUFFIX] == lookup[(c, r[c])]


def test_split_is_disjoint_and_complete(spark, sf01):
    split = prediction.train_test_assignment(spark, sf01)
    assert split.count() == split.select("unique_key").distinct().count()
    share = split.filter(F.col("split") == "train").count() / split.count()
    assert 0.6 < share < 0.8


def test_forest_beats_training_mean(spark, sf01):
    row = prediction.response_time_forest(spark, sf01).first()
    assert math.isfinite(row["mse"]) and row["mse"] > 0
    assert row["mse"] < row["baseline_mse"]
    assert row["train_rows"] > row["test_rows"] > 0


def test_importances_sum_to_one(spark, sf01):
    rows = prediction.forest_feature_importance(spark, sf01).collect()
    assert [r["feature"] for r in rows] == ml.FEATURES
    assert all(r["importance"] >= 0 for r in rows)
    assert math.isclose(sum(r["importance"] for r in rows), 1.0, abs_tol=1e-9)


def test_open_request_predictions_stay_in_label_range(spark, sf01, data):
    preds = prediction.predict_open_requests(spark, sf01)
    lo, hi = data.examples.agg(F.min("label"), F.max("label")).first()
    got = preds.collect()
    assert got
    assert len({r["unique_key"] for r in got}) == len(got)
    assert all(lo <= r["predicted_response_seconds"] <= hi for r in got)


def test_unseen_values_are_skipped(spark, sf01, data):
    encoded = prediction.encode_export_requests(spark, sf01)
    rows = encoded.collect()
    assert rows
    assert all(r[c + ml.INDEX_SUFFIX] is not None for r in rows for c in ml.CATEGORICAL)


def test_log_label_forest_learns_in_log_space(spark, sf01):
    row = prediction.forest_log_label(spark, sf01).first()
    assert math.isfinite(row["mse_log"]) and math.isfinite(row["mse_seconds"])
    assert row["mse_log"] < row["baseline_mse_log"]
    assert row["test_rows"] > 0


def test_tree_counts_share_one_split_and_trees_grow(spark, sf01, data):
    rows = prediction.forest_tree_count_sweep(spark, sf01).collect()
    assert [r["num_trees"] for r in rows] == [3, 7, 16]
    assert len({(r["test_rows"], r["baseline_mse"]) for r in rows}) == 1
    assert all(r["mse"] < r["baseline_mse"] for r in rows)
    leaves = [(tree.numNodes + 1) // 2 for tree in data.forest(3).fit(data.train).trees]
    assert max(leaves) > 8 and all(n <= data.train_rows // ml.MIN_LEAF_ROWS for n in leaves)


def test_tuning_marks_the_setting_with_the_least_error(spark, sf01):
    rows = prediction.forest_tuning(spark, sf01, sizes=(3, 7), depths=(2, 10), folds=2).collect()
    assert [(r["num_trees"], r["max_depth"]) for r in rows if r["is_best"]] == [
        min((r["cv_mse"], r["num_trees"], r["max_depth"]) for r in rows)[1:]
    ]
    assert len({round(r["cv_mse"]) for r in rows}) == len(rows) == 4
    assert [r["test_mse"] is not None for r in rows] == [r["is_best"] for r in rows]
