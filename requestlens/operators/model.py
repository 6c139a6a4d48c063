"""Response-time model: features, category encoders, keyed split and forest.

Categorical inputs are numbered by frequency (most frequent is 0, ties by
value), not one-hot encoded; the forest treats them as categorical features.
The numbering is computed with DataFrame aggregations and turned into one
reusable ``PipelineModel`` (indexer + assembler), so the same encoding serves
training, scoring and newly ingested requests.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CATEGORICAL = ["agency", "agency_name", "complaint_type", "descriptor", "incident_zip", "borough"]
NUMERIC = ["x_coord", "y_coord"]
FEATURES = NUMERIC + CATEGORICAL
INDEX_SUFFIX = "_index"

# Smallest number of bins for the forest; raised to the largest category count.
MIN_BINS = 1664
SEED = 42
# Each leaf holds at least this many training rows. Times to close are
# heavy-tailed (a few requests stay open for years), and small leaves learn
# those few rows instead of the typical delay of a kind of request. The number
# is fixed, so trees grow with the data up to their depth.
MIN_LEAF_ROWS = 400


def category_frequencies(examples: DataFrame, cols: list[str] = CATEGORICAL) -> DataFrame:
    """``(feature, value, frequency, category_index)`` for every value of every feature.

    The six columns are unpivoted and counted in one aggregation; ranks are
    taken per feature over the distinct values only.
    """
    pairs = examples.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in cols])
        ).alias("p")
    ).select("p.*")
    freq = pairs.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("frequency"))
    order = Window.partitionBy("feature").orderBy(F.col("frequency").desc(), F.col("value").asc())
    return freq.withColumn("category_index", (F.row_number().over(order) - 1).cast("int"))


def category_labels(index_map: DataFrame) -> dict[str, list[str]]:
    """Each feature's values in index order.

    Labels travel to the driver once, as ``StringIndexer.fit`` would send them:
    one list of distinct values per feature, bounded by the category counts.
    """
    grouped = (
        index_map.groupBy("feature")
        .agg(F.sort_array(F.collect_list(F.struct("category_index", "value"))).alias("labels"))
        .collect()
    )
    return {r["feature"]: [x["value"] for x in r["labels"]] for r in grouped}


def category_encoder(
    index_map: DataFrame | None = None,
    cols: list[str] = CATEGORICAL,
    labels: dict[str, list[str]] | None = None,
) -> PipelineModel:
    """Indexer and assembler as one ``PipelineModel`` built from a frequency map.

    Rows whose values were never seen (or are NULL) are skipped when the
    model is applied.
    """
    by_feature = labels if labels is not None else category_labels(index_map)
    indexer = StringIndexerModel.from_arrays_of_labels(
        [by_feature.get(c, []) for c in cols],
        inputCols=cols,
        outputCols=[c + INDEX_SUFFIX for c in cols],
        handleInvalid="skip",
    )
    assembler = VectorAssembler(
        inputCols=NUMERIC + [c + INDEX_SUFFIX for c in cols], outputCol="features"
    )
    return PipelineModel(stages=[indexer, assembler])


def keyed_split(key: str = "unique_key", threshold: str = "b333") -> F.Column:
    """'train' or 'test' from the first four hex digits of the MD5 of the key text.

    About 70% of keys fall below ``b333``; the split depends only on the key,
    not on partitioning, so reruns and copies of a request agree.
    """
    digest = F.substring(F.md5(F.col(key).cast("string")), 1, 4)
    return F.when(digest < F.lit(threshold), F.lit("train")).otherwise(F.lit("test"))


def keyed_fold(key: str = "unique_key", folds: int = 3) -> F.Column:
    """A fold number in ``[0, folds)`` from a second slice of the key's MD5."""
    digest = F.conv(F.substring(F.md5(F.col(key).cast("string")), 5, 6), 16, 10).cast("long")
    return (digest % folds).cast("int")


def forest(
    num_trees: int = 3,
    max_depth: int = 10,
    max_bins: int = MIN_BINS,
    seed: int = SEED,
    min_leaf: int = MIN_LEAF_ROWS,
):
    """A seeded regression forest with variance impurity on the ``features`` vector.

    Training keeps the node that each row has reached in each tree. Otherwise every level
    would lead all rows down from the roots again, at a cost that grows with the depth.
    """
    return RandomForestRegressor(
        minInstancesPerNode=min_leaf,
        featuresCol="features",
        labelCol="label",
        predictionCol="prediction",
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="variance",
        featureSubsetStrategy="auto",
        seed=seed,
        cacheNodeIds=True,
    )


def squared_error(scored: DataFrame, prediction: F.Column | None = None) -> F.Column:
    """Mean squared difference between ``label`` and a prediction column."""
    pred = F.col("prediction") if prediction is None else prediction
    return F.avg(F.pow(F.col("label") - pred, 2))


def test_errors(model, train: DataFrame, test: DataFrame) -> tuple[float, float]:
    """Test MSE of ``model`` and of predicting the training mean label."""
    mean_label = train.agg(F.avg("label")).first()[0]
    scored = model.transform(test)
    row = scored.agg(
        squared_error(scored).alias("mse"),
        squared_error(scored, F.lit(mean_label)).alias("baseline"),
    ).first()
    return float(row["mse"]), float(row["baseline"])


def mse_evaluator() -> RegressionEvaluator:
    """An evaluator of mean squared error on ``label`` and ``prediction``."""
    return RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="mse")


def train_test_split(
    df: DataFrame, weights=(0.7, 0.3), seed: int = SEED, key: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split rows about ``weights``; by the key's MD5 when ``key`` is given.

    The keyed split is repeatable regardless of partitioning and keeps copies
    of a request together; ``randomSplit`` is seeded but depends on partitioning.
    """
    if key is None:
        train, test = df.randomSplit(list(weights), seed)
        return train, test
    share = weights[0] / sum(weights)
    threshold = format(min(int(share * 0x10000), 0xFFFF), "04x")
    split = keyed_split(key, threshold)
    return df.filter(split == "train"), df.filter(split == "test")


def mean_squared_error(scored: DataFrame) -> DataFrame:
    """One row: ``mse``, the mean of ``(label - prediction)^2``."""
    return scored.agg(squared_error(scored).alias("mse"))


def tree_count_sweep(train: DataFrame, test: DataFrame, num_trees=(3, 7, 16), **forest_args) -> DataFrame:
    """Test MSE for each forest size on one split, as rows ``(num_trees, mse)``."""
    rows = []
    for n in num_trees:
        model = forest(n, **forest_args).fit(train)
        rows.append((int(n), test_errors(model, train, test)[0]))
    return train.sparkSession.createDataFrame(rows, "num_trees int, mse double")
