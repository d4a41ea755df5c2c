"""Jobs over ``samples``: labelled sparse 692-slot feature vectors with a regression target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, PCA, StringIndexer, VectorIndexer, VectorSlicer
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.ml import report
from tessera.ml import stats
from tessera.ml.models import classification_score, effective_params, probability_of_one, rmse, tree_nodes
from tessera.ml.vectors import content_split, hash_split, name_slots, split_label, to_array, with_sparse_vector
from tessera.session import run_dir
from tessera.sources.files import read_libsvm, write_libsvm
from tessera.sources.tables import read_table

WIDTH = 692
SEED = 42
MAX_CATEGORIES = 4
SLICE_SLOTS = (100, 200, 300)
PICKED_NAMES = ("f301", "f101", "f201")
SET_SHARES = {"train": 0.6, "validation": 0.2, "test": 0.2}


def vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every samples row with its features as a sparse vector."""
    s = read_table(spark, folder, "samples")
    return with_sparse_vector(s, WIDTH, "feature_idx", "feature_val").select("sample_id", "label", "target", "features")


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    return vectors(spark, folder).where(F.col("label").isNotNull())


def sparse_to_dense(spark: SparkSession, folder: str) -> DataFrame:
    return vectors(spark, folder).select("sample_id", "label", to_array("features").alias("features"))


def slot_slice(spark: SparkSession, folder: str, slots=SLICE_SLOTS) -> DataFrame:
    sliced = VectorSlicer(inputCol="features", outputCol="picked_vec", indices=list(slots)).transform(vectors(spark, folder))
    return sliced.select("sample_id", to_array("picked_vec").alias("picked"))


def categorical_slots(spark: SparkSession, folder: str, max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """Slots with at most ``max_categories`` distinct values, counting the implicit 0 of absent slots.

    Works on the explicit (slot, value) entries only: distinct pairs first,
    then a per-slot count, so no slot's values are ever gathered unless the
    slot qualifies.
    """
    s = read_table(spark, folder, "samples")
    n_rows = s.count()
    entries = s.select(F.explode(F.arrays_zip("feature_idx", "feature_val")).alias("e")).select(
        F.col("e.feature_idx").alias("slot"), F.col("e.feature_val").alias("value"))
    present = entries.groupBy("slot").agg(F.count(F.lit(1)).alias("present"))
    all_slots = spark.range(WIDTH).select(F.col("id").cast("int").alias("slot"))
    zeros = all_slots.join(present, "slot", "left").select(
        "slot", (F.coalesce(F.col("present"), F.lit(0)) < F.lit(n_rows)).alias("has_zero"))
    values = entries.distinct().unionByName(zeros.where("has_zero").select("slot", F.lit(0.0).alias("value"))).distinct()
    counted = values.groupBy("slot").agg(F.count(F.lit(1)).alias("k"))
    small = counted.where(F.col("k") <= max_categories).select("slot")
    return values.join(small, "slot", "left_semi").groupBy("slot").agg(F.sort_array(F.collect_list("value")).alias("values"))


def feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    return stats.slot_summary(vectors(spark, folder), "features")


def feature_summary_weighted(spark: SparkSession, folder: str) -> DataFrame:
    rows = labelled(spark, folder).withColumn("w", F.when(F.col("label") == 1.0, 2.0).otherwise(1.0))
    return stats.slot_summary(rows.where(F.col("label").isin(0.0, 1.0)), "features", "w")


def feature_correlation_pearson(spark: SparkSession, folder: str) -> DataFrame:
    return stats.correlation(vectors(spark, folder), "features", "pearson")


def feature_correlation_spearman(spark: SparkSession, folder: str) -> DataFrame:
    return stats.rank_correlation(read_table(spark, folder, "samples"), "sample_id", "feature_idx", "feature_val", WIDTH)


def chi_square_label_test(spark: SparkSession, folder: str) -> DataFrame:
    return stats.chi_square(labelled(spark, folder), "features", "label")


def chi_square_top_slot(spark: SparkSession, folder: str) -> DataFrame:
    tests = stats.chi_square(labelled(spark, folder), "features", "label")
    return tests.orderBy(F.col("p_value").asc(), F.col("statistic").desc(), F.col("slot").asc()).limit(1).select("slot", "p_value")


def feature_pca(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    v = vectors(spark, folder)
    model = PCA(k=k, inputCol="features", outputCol="pcs").fit(v)
    report("feature_pca", explained_variance=model.explainedVariance.toArray().tolist())
    out = model.transform(v).select("sample_id", to_array("pcs").alias("p"))
    return out.select("sample_id", *[F.col("p")[i].alias(f"pc{i + 1}") for i in range(k)])


def sample_split(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    return split_label(read_table(spark, folder, "samples").select("sample_id"), "sample_id", 0.7, seed)


def model_input_sets(spark: SparkSession, folder: str, names: Sequence[str] = PICKED_NAMES, shares: dict[str, float] | None = None,
                     seed: int = SEED) -> DataFrame:
    """Labelled vectors through sparse text files, with slots picked by name and each row in one of three sets."""
    path = run_dir(spark, "labelled_samples")
    write_libsvm(labelled(spark, folder), path)
    loaded = content_split(read_libsvm(spark, path, WIDTH), shares or SET_SHARES, seed)
    named = name_slots(loaded, "features", [f"f{i + 1}" for i in range(WIDTH)])
    picked = VectorSlicer(inputCol="features", outputCol="picked_vec", names=list(names)).transform(named)
    return picked.select("part", "label", to_array("picked_vec").alias("picked"))


def logistic_regression_model(spark: SparkSession, folder: str) -> DataFrame:
    rows = labelled(spark, folder)
    model = LogisticRegression(maxIter=10, regParam=0.01).fit(rows)
    scored = model.transform(rows)
    report("logistic_regression_model", training_accuracy=classification_score(scored))
    return scored.select("sample_id", probability_of_one().alias("probability"), "prediction")


def _train_test(spark, folder, only_labelled=True):
    rows = labelled(spark, folder) if only_labelled else vectors(spark, folder)
    return hash_split(rows, "sample_id", 0.7, SEED)


def decision_tree_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Index labels and categorical slots on the training part, fit a tree, decode predictions."""
    train, test = _train_test(spark, folder)
    labels = StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="keep").fit(train)
    pipe = Pipeline(stages=[
        labels,
        VectorIndexer(inputCol="features", outputCol="indexed", maxCategories=MAX_CATEGORIES, handleInvalid="keep"),
        DecisionTreeClassifier(labelCol="label_idx", featuresCol="indexed", seed=SEED),
        IndexToString(inputCol="prediction", outputCol="predicted_text", labels=labels.labels),
    ])
    scored = pipe.fit(train).transform(test).withColumn("predicted_label", F.col("predicted_text").cast("double"))
    report("decision_tree_classifier", test_accuracy=classification_score(scored, "label", "predicted_label"))
    return scored.select("sample_id", "label", "predicted_label")


def random_forest_classifier(spark: SparkSession, folder: str, metric: str = "accuracy") -> DataFrame:
    train, test = _train_test(spark, folder)
    scored = RandomForestClassifier(seed=SEED).fit(train).transform(test)
    report("random_forest_classifier", **{f"test_{metric}": classification_score(scored, metric=metric)})
    return scored.select("sample_id", "label", "prediction")


def linear_svc_classifier(spark: SparkSession, folder: str) -> DataFrame:
    train, test = _train_test(spark, folder)
    scored = LinearSVC(maxIter=10, regParam=0.1).fit(train).transform(test)
    report("linear_svc_classifier", test_accuracy=classification_score(scored))
    return scored.select("sample_id", "label", "prediction")


def linear_regression_model(spark: SparkSession, folder: str) -> DataFrame:
    rows = vectors(spark, folder)
    model = LinearRegression(labelCol="target", maxIter=100, regParam=0.1, elasticNetParam=0.0).fit(rows)
    s = model.summary
    report("linear_regression_model", intercept=model.intercept, coefficients=model.coefficients.toArray().tolist(),
           rmse=s.rootMeanSquaredError, r2=s.r2)
    scored = model.transform(rows)
    return scored.select("sample_id", "prediction", (F.col("target") - F.col("prediction")).alias("residual"))


def _regressor(spark, folder, estimator, job):
    train, test = _train_test(spark, folder, only_labelled=False)
    pipe = Pipeline(stages=[
        VectorIndexer(inputCol="features", outputCol="indexed", maxCategories=MAX_CATEGORIES, handleInvalid="keep"),
        estimator.setFeaturesCol("indexed").setLabelCol("target"),
    ])
    scored = pipe.fit(train).transform(test)
    report(job, test_rmse=rmse(scored, "target"))
    return scored.select("sample_id", "target", "prediction")


# The target is spread thinly over many slots, so deep trees fit noise; these
# settings keep every split supported by at least 20 rows.
def decision_tree_regressor(spark: SparkSession, folder: str) -> DataFrame:
    tree = DecisionTreeRegressor(maxDepth=3, minInstancesPerNode=20, seed=SEED)
    return _regressor(spark, folder, tree, "decision_tree_regressor")


def random_forest_regressor(spark: SparkSession, folder: str) -> DataFrame:
    forest = RandomForestRegressor(numTrees=50, maxDepth=5, featureSubsetStrategy="onethird", seed=SEED)
    return _regressor(spark, folder, forest, "random_forest_regressor")


def gbt_regressor(spark: SparkSession, folder: str) -> DataFrame:
    boosted = GBTRegressor(maxIter=10, maxDepth=2, stepSize=0.2, minInstancesPerNode=20, subsamplingRate=0.8, seed=SEED)
    return _regressor(spark, folder, boosted, "gbt_regressor")


def tree_split_report(spark: SparkSession, folder: str, max_depth: int = 5) -> DataFrame:
    model = DecisionTreeClassifier(maxDepth=max_depth, seed=SEED).fit(labelled(spark, folder))
    return tree_nodes(spark, model)


def fit_with_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Fit two estimators whose settings a parameter map overrides; chain both models on one scan."""
    rows = labelled(spark, folder)
    lr_a = LogisticRegression(maxIter=15, regParam=0.01, predictionCol="prediction_a",
                              rawPredictionCol="raw_a", probabilityCol="prob_a")
    lr_b = LogisticRegression(maxIter=5, regParam=0.02, predictionCol="prediction_b",
                              rawPredictionCol="raw_b", probabilityCol="prob_b")
    model_a = lr_a.fit(rows, {lr_a.maxIter: 10, lr_a.regParam: 0.0})
    model_b = lr_b.fit(rows, {lr_b.maxIter: 20, lr_b.regParam: 0.05})
    report("fit_with_overrides", a=effective_params(model_a, ["maxIter", "regParam"]),
           b=effective_params(model_b, ["maxIter", "regParam"]))
    return model_b.transform(model_a.transform(rows)).select("sample_id", "prediction_a", "prediction_b")


def train_validation_search(spark: SparkSession, folder: str, metric: str = "accuracy") -> DataFrame:
    rows = labelled(spark, folder)
    train, test = hash_split(rows, "sample_id", 0.9, 12345)
    lr = LogisticRegression(maxIter=10)
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.1, 0.01]).addGrid(lr.elasticNetParam, [0.0, 0.5, 1.0]).build()
    tvs = TrainValidationSplit(estimator=lr, estimatorParamMaps=grid, trainRatio=0.8, seed=12345, parallelism=2,
                               evaluator=MulticlassClassificationEvaluator(metricName=metric))
    model = tvs.fit(train)
    best = model.bestModel
    report("train_validation_search",
           candidates=[({p.name: v for p, v in g.items()}, m) for g, m in zip(grid, model.validationMetrics)],
           chosen=effective_params(best, ["regParam", "elasticNetParam"]))
    return best.transform(test).select("sample_id", "label", "prediction")


# Reference SQL (DuckDB) over a view named samples, for the jobs with an exact answer.
_DENSE = """(SELECT sample_id, label, list_transform(range(692), lambda i:
    coalesce(feature_val[list_position(feature_idx, CAST(i AS INT))], 0.0)) AS v FROM samples)"""
SPARSE_TO_DENSE_SQL = "SELECT sample_id, label, v AS features FROM " + _DENSE
SLOT_SLICE_SQL = "SELECT sample_id, [v[101], v[201], v[301]] AS picked FROM " + _DENSE
FEATURE_SUMMARY_SQL = """
WITH e AS (SELECT unnest(v) AS x, unnest(range(692)) AS slot FROM """ + _DENSE + """)
SELECT CAST(slot AS INT) AS slot, avg(x) AS mean, var_samp(x) AS variance FROM e GROUP BY slot"""
FEATURE_SUMMARY_WEIGHTED_SQL = """
WITH e AS (SELECT CASE WHEN label = 1 THEN 2.0 ELSE 1.0 END AS w, unnest(v) AS x, unnest(range(692)) AS slot
           FROM """ + _DENSE + """ WHERE label IN (0, 1)),
m AS (SELECT slot, sum(w * x) / sum(w) AS mean, sum(w) AS W, sum(w * w) AS W2 FROM e GROUP BY slot)
SELECT CAST(e.slot AS INT) AS slot, any_value(m.mean) AS mean,
       sum(e.w * (e.x - m.mean) * (e.x - m.mean)) / (any_value(m.W) - any_value(m.W2) / any_value(m.W)) AS variance
FROM e JOIN m USING (slot) GROUP BY e.slot"""
CATEGORICAL_SLOTS_SQL = """
WITH e AS (SELECT DISTINCT unnest(v) AS x, unnest(range(692)) AS slot FROM """ + _DENSE + """)
SELECT CAST(slot AS INT) AS slot, list_sort(list(x)) AS "values" FROM e GROUP BY slot HAVING count(*) <= 4"""
