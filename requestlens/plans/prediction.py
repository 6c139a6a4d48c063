"""Predicting time to close with a random forest, and what the model learned."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestlens.operators import cleanse, geography
from requestlens.operators import model as ml
from requestlens.plans import rowsets
from requestlens.session import run_folder
from requestlens.sources import exports, sinks, tables
from requestlens.sources.staged import stored

FEATURE_ROW_COLUMNS = [
    "unique_key", "agency", "agency_name", "complaint_type", "descriptor", "incident_zip",
    "borough", "x_coord", "y_coord", "response_seconds",
]


def feature_rows(requests: DataFrame, postal: DataFrame) -> DataFrame:
    """Model rows: known postal code, valid response, both coordinates readable.

    A missing descriptor becomes '' and stays a category of its own.
    """
    valid = cleanse.valid_responses(requests)
    rows = geography.assign_borough(cleanse.with_coordinates(valid), postal)
    rows = rows.filter(F.col("x_coord").isNotNull() & F.col("y_coord").isNotNull())
    return rows.withColumn("descriptor", F.coalesce(F.col("descriptor"), F.lit(""))).select(
        *FEATURE_ROW_COLUMNS
    )


def response_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table the response-time model learns from."""
    req = tables.service_requests(spark, tables_dir).select(
        "unique_key", "created_date", "closed_date", "agency", "agency_name", "complaint_type",
        "descriptor", "incident_zip", "x_coordinate", "y_coordinate",
    )
    return feature_rows(req, tables.postal_areas(spark, tables_dir))


RESPONSE_FEATURE_ROWS_SQL = rowsets.RESPONSE_ROWS_SQL + """
SELECT unique_key, agency, agency_name, complaint_type, COALESCE(descriptor, '') AS descriptor, incident_zip,
       borough, x_coord, y_coord, response_seconds FROM rsp WHERE x_coord IS NOT NULL AND y_coord IS NOT NULL"""


def category_index_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each value of the six categorical inputs, numbered by frequency."""
    return ml.category_frequencies(response_feature_rows(spark, tables_dir))


CATEGORY_INDEX_MAP_SQL = rowsets.RESPONSE_ROWS_SQL + """,
f AS (SELECT agency, agency_name, complaint_type, COALESCE(descriptor, '') AS descriptor, incident_zip, borough
      FROM rsp WHERE x_coord IS NOT NULL AND y_coord IS NOT NULL),
u AS (UNPIVOT f ON agency, agency_name, complaint_type, descriptor, incident_zip, borough INTO NAME feature VALUE value),
c AS (SELECT feature, value, COUNT(*)::BIGINT AS frequency FROM u GROUP BY ALL)
SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY feature ORDER BY frequency DESC, value) - 1 AS INTEGER) AS category_index FROM c"""


def train_test_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model request key with its repeatable 'train' or 'test' split."""
    keys = response_feature_rows(spark, tables_dir).select("unique_key").distinct()
    return keys.withColumn("split", ml.keyed_split())


TRAIN_TEST_ASSIGNMENT_SQL = rowsets.RESPONSE_ROWS_SQL + """
SELECT DISTINCT unique_key, CASE WHEN substr(md5(CAST(unique_key AS VARCHAR)), 1, 4) < 'b333' THEN 'train' ELSE 'test' END AS split
FROM rsp WHERE x_coord IS NOT NULL AND y_coord IS NOT NULL"""


class ResponseModelData:
    """Encoded examples with their split, persisted once for every fit that uses them.

    At each level of its trees, a forest fills one table of statistics per partition, with all
    bins of all nodes, and adds these tables up. So the examples are kept in no more
    partitions than there are cores: more would shuffle more tables and train no faster.
    """

    def __init__(self, features: DataFrame):
        rows = features.persist(StorageLevel.MEMORY_AND_DISK)
        self.index_map = ml.category_frequencies(rows)
        labels = ml.category_labels(self.index_map)
        self.encoder = ml.category_encoder(labels=labels)
        self.max_bins = max([ml.MIN_BINS] + [len(v) for v in labels.values()])
        encoded = self.encoder.transform(rows).select(
            "unique_key",
            F.col("response_seconds").cast("double").alias("label"),
            "features",
            ml.keyed_split().alias("split"),
        )
        cores = features.sparkSession.sparkContext.defaultParallelism
        self.examples = encoded.coalesce(cores).persist(StorageLevel.MEMORY_AND_DISK)
        self.train = self.examples.filter(F.col("split") == "train")
        self.test = self.examples.filter(F.col("split") == "test")
        counts = {r["split"]: r["count"] for r in self.examples.groupBy("split").count().collect()}
        self.train_rows = counts.get("train", 0)
        self.test_rows = counts.get("test", 0)
        rows.unpersist()

    def forest(self, num_trees: int = 3, max_depth: int = 10):
        """An untrained forest with room for all category values."""
        return ml.forest(num_trees, max_depth, self.max_bins)

    def release(self) -> None:
        self.examples.unpersist()


FOREST_SCHEMA = T.StructType(
    [
        T.StructField("num_trees", T.IntegerType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("mse", T.DoubleType()),
        T.StructField("baseline_mse", T.DoubleType()),
    ]
)


def forest_report(features: DataFrame, num_trees: int = 3) -> DataFrame:
    """Train a forest on the training split; test MSE against the training-mean baseline."""
    data = ResponseModelData(features)
    model = data.forest(num_trees).fit(data.train)
    mse, baseline = ml.test_errors(model, data.train, data.test)
    data.release()
    row = (num_trees, data.train_rows, data.test_rows, mse, baseline)
    return features.sparkSession.createDataFrame([row], FOREST_SCHEMA)


def response_time_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prediction job: trains the 3-tree forest, writes the test MSE as one line."""
    report = forest_report(response_feature_rows(spark, tables_dir), num_trees=3)
    out = run_folder(spark, "response_time_forest")
    sinks.write_metrics(report.select("mse"), out)
    return report


EXPORT_FOREST_COLUMNS = ["record_count", "train_rows", "test_rows", "mse", "baseline_mse"]


def forest_from_lines(lines: DataFrame, postal: DataFrame, output: str) -> DataFrame:
    """Train the 3-tree forest on the requests in raw export files.

    Writes the typed examples to ``output/examples`` and the test error as one
    line to ``output/mse``. Returns one row: record_count, train_rows, test_rows,
    mse and baseline_mse.
    """
    spark = lines.sparkSession
    requests, _ = exports.parse_export_lines(lines)
    requests = stored(requests, "export_requests")
    examples = feature_rows(requests, postal).fillna("", ml.CATEGORICAL)
    examples.write.parquet(f"{output}/examples")
    report = forest_report(spark.read.schema(examples.schema).parquet(f"{output}/examples"), num_trees=3)
    sinks.write_metrics(report.select("mse"), f"{output}/mse")
    return report.withColumn("record_count", F.lit(requests.count()).cast("long")).select(*EXPORT_FOREST_COLUMNS)


def export_files_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prediction job straight from raw export files."""
    return forest_from_lines(
        tables.export_lines(spark, tables_dir),
        tables.postal_areas(spark, tables_dir),
        run_folder(spark, "export_files_forest"),
    )


def forest_tree_count_sweep(spark: SparkSession, tables_dir: str, sizes=(3, 7, 16)) -> DataFrame:
    """Test MSE of forests of several sizes on one shared split."""
    data = ResponseModelData(response_feature_rows(spark, tables_dir))
    test_rows = data.test_rows
    rows = []
    for n in sizes:
        model = data.forest(n).fit(data.train)
        mse, baseline = ml.test_errors(model, data.train, data.test)
        rows.append((n, test_rows, mse, baseline))
    data.release()
    return spark.createDataFrame(rows, "num_trees int, test_rows bigint, mse double, baseline_mse double")


def forest_tuning(
    spark: SparkSession, tables_dir: str, sizes=(3, 7, 16), depths=(5, 10), folds: int = 3
) -> DataFrame:
    """Pick forest size and depth by cross-validation on the training rows.

    Folds come from the key's hash, so every setting sees the same folds; the
    best setting is refit on all training rows and scored on the test rows.
    """
    data = ResponseModelData(response_feature_rows(spark, tables_dir))
    rf = data.forest()
    grid = ParamGridBuilder().addGrid(rf.numTrees, list(sizes)).addGrid(rf.maxDepth, list(depths)).build()
    cv = CrossValidator(
        estimator=rf,
        estimatorParamMaps=grid,
        evaluator=ml.mse_evaluator(),
        numFolds=folds,
        foldCol="fold",
        seed=ml.SEED,
        parallelism=2,
    )
    train = data.train.withColumn("fold", ml.keyed_fold(folds=folds))
    fitted = cv.fit(train)
    best = min(range(len(grid)), key=lambda i: fitted.avgMetrics[i])
    test_mse = ml.mse_evaluator().evaluate(fitted.bestModel.transform(data.test))
    rows = []
    for i, params in enumerate(grid):
        setting = {p.name: v for p, v in params.items()}
        rows.append(
            (
                int(setting["numTrees"]),
                int(setting["maxDepth"]),
                float(fitted.avgMetrics[i]),
                i == best,
                float(test_mse) if i == best else None,
            )
        )
    data.release()
    return spark.createDataFrame(
        rows, "num_trees int, max_depth int, cv_mse double, is_best boolean, test_mse double"
    )


def forest_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised impurity-decrease importance of the eight inputs in the 3-tree forest."""
    data = ResponseModelData(response_feature_rows(spark, tables_dir))
    model = data.forest(3).fit(data.train)
    weights = model.featureImportances.toArray().tolist()
    data.release()
    total = sum(weights)
    rows = [(name, (w / total) if total > 0 else 1.0 / len(weights)) for name, w in zip(ml.FEATURES, weights)]
    return spark.createDataFrame(rows, "feature string, importance double")


def _open_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One feature row per key whose export rows are all open, in the city and readable."""
    req = tables.service_requests(spark, tables_dir).select(
        "unique_key", "created_date", "closed_date", "agency", "agency_name", "complaint_type",
        "descriptor", "incident_zip", "x_coordinate", "y_coordinate",
    )
    typed = cleanse.with_created_ts(cleanse.with_coordinates(req))
    typed = geography.with_lookup_borough(typed, tables.postal_areas(spark, tables_dir))
    ok = (
        cleanse.is_missing("closed_date")
        & F.col("borough").isNotNull()
        & F.col("created_ts").isNotNull()
        & F.col("x_coord").isNotNull()
        & F.col("y_coord").isNotNull()
    )
    feats = F.struct(
        *[F.col(c) for c in ml.CATEGORICAL if c != "descriptor"],
        F.coalesce(F.col("descriptor"), F.lit("")).alias("descriptor"),
        "x_coord",
        "y_coord",
    )
    per_key = typed.groupBy("unique_key").agg(
        F.min(ok.cast("int")).alias("all_ok"), F.min(feats).alias("f")
    )
    return per_key.filter(F.col("all_ok") == 1).select("unique_key", "f.*")


def predict_open_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted time to close for requests still open, from a forest trained on closed ones."""
    data = ResponseModelData(response_feature_rows(spark, tables_dir))
    model = data.forest(3).fit(data.examples)
    scored = model.transform(data.encoder.transform(_open_requests(spark, tables_dir)))
    result = scored.select("unique_key", F.col("prediction").alias("predicted_response_seconds"))
    out = run_folder(spark, "predict_open_requests")
    result.write.parquet(out)
    data.release()
    return spark.read.schema(result.schema).parquet(out)


def encode_export_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category numbers for newly ingested requests; unseen values skip the row.

    The encoder is fitted on the export table's model rows only; new rows come
    from the raw export files with the lookup's borough.
    """
    index_map = ml.category_frequencies(response_feature_rows(spark, tables_dir))
    encoder = ml.category_encoder(index_map)
    new_rows, _ = exports.parse_export_lines(tables.export_lines(spark, tables_dir))
    new_rows = geography.assign_borough(new_rows, tables.postal_areas(spark, tables_dir))
    new_rows = new_rows.withColumn("descriptor", F.coalesce(F.col("descriptor"), F.lit("")))
    indexer = encoder.stages[0]
    encoded = indexer.transform(new_rows)
    return encoded.select(
        "file_name",
        "line_no",
        *[F.col(c + ml.INDEX_SUFFIX).cast("int").alias(c + ml.INDEX_SUFFIX) for c in ml.CATEGORICAL],
    )


def forest_log_label(spark: SparkSession, tables_dir: str, num_trees: int = 3) -> DataFrame:
    """The response-time forest trained on log seconds instead of seconds.

    Times to close are heavy-tailed, so squared error in seconds is dominated
    by a few requests that stayed open for years. This trains the same forest
    (same split, encoders and leaf floor) on ``log1p(seconds)`` and reports the
    test error both in log space and, after ``expm1``, in seconds squared,
    each next to the error of predicting the training mean in that space.
    """
    data = ResponseModelData(response_feature_rows(spark, tables_dir))
    log_label = F.log1p(F.col("label"))
    train = data.train.withColumn("label", log_label)
    test = data.test.withColumn("seconds", F.col("label")).withColumn("label", log_label)
    model = data.forest(num_trees).fit(train)
    mse_log, baseline_log = ml.test_errors(model, train, test)
    mean_seconds = data.train.agg(F.avg("label")).first()[0]
    scored = model.transform(test).withColumn("back", F.expm1("prediction"))
    row = scored.agg(
        F.avg(F.pow(F.col("seconds") - F.col("back"), 2)).alias("mse"),
        F.avg(F.pow(F.col("seconds") - F.lit(mean_seconds), 2)).alias("baseline"),
    ).first()
    data.release()
    return spark.createDataFrame(
        [(num_trees, data.test_rows, float(row["mse"]), float(row["baseline"]), mse_log, baseline_log)],
        "num_trees int, test_rows bigint, mse_seconds double, baseline_mse_seconds double, "
        "mse_log double, baseline_mse_log double",
    )
