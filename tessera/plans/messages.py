"""Text classification and text-feature jobs over ``messages`` (short texts, some labelled)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, Tokenizer
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.ml import report
from tessera.ml import text as T
from tessera.ml.models import probability_of_one
from tessera.ml.vectors import to_array
from tessera.session import output_dir
from tessera.sources.tables import read_table

STOP_WORDS = ("the", "of", "and", "a")
SEED = 11


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "messages")


def with_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return messages(spark, folder).withColumn("tokens", T.tokens("body"))


def message_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return with_tokens(spark, folder).select("msg_id", "tokens")


def message_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return with_tokens(spark, folder).select("msg_id", T.drop_words("tokens", STOP_WORDS).alias("words"))


def message_tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    return T.tf_idf(with_tokens(spark, folder), "msg_id", "tokens")


def hashed_term_counts(spark: SparkSession, folder: str, buckets: int = 100) -> DataFrame:
    """Token counts in ``buckets`` hash buckets, then weighted by inverse document frequency."""
    docs = with_tokens(spark, folder).where(F.col("tokens").isNotNull())
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=buckets).transform(docs)
    weighted = IDF(inputCol="tf", outputCol="tf_idf").fit(tf).transform(tf)
    return weighted.select("msg_id", to_array("tf").alias("tf"), to_array("tf_idf").alias("tf_idf"))


def word_vectors(spark: SparkSession, folder: str, size: int = 3, window: int = 5) -> DataFrame:
    """The mean of its tokens' vectors for each message, zeros when it has no tokens.

    A token's vector is learned from the tokens within ``window`` places of it
    in all messages: each of these adds or subtracts one in each of ``size``
    directions, as a seeded hash of the token decides, and the sum is divided by
    their number.  Tokens with like neighbours so get like vectors.  Sums are in whole
    numbers (vectors in units of 2^-20), so reruns and reordered messages agree exactly.
    """
    docs = with_tokens(spark, folder).where(F.col("tokens").isNotNull()).select("msg_id", "tokens")
    docs = docs.withColumn("bag", F.xxhash64(F.array_sort("tokens")))
    around = F.transform("tokens", lambda word, i: F.struct(word.alias("word"), F.concat(
        F.slice("tokens", F.greatest(i + 1 - window, F.lit(1)), F.least(i, F.lit(window))), F.slice("tokens", i + 2, F.lit(window))).alias("near")))
    side = lambda k: lambda word: F.when(F.xxhash64(word, F.lit(SEED + k)) < 0, F.lit(-1)).otherwise(F.lit(1)).cast("bigint")
    total = lambda k: F.aggregate("near", F.lit(0).cast("bigint"), lambda so_far, word: so_far + side(k)(word))
    places = docs.select(F.inline(around)).select("word", F.size("near").alias("near"), *[total(k).alias(f"v{k}") for k in range(size)])
    sums = places.groupBy("word").agg(F.sum("near").alias("near"), *[F.sum(f"v{k}").alias(f"v{k}") for k in range(size)])
    unit = 1 << 20
    learned = sums.select("word", *[F.coalesce(F.round(F.try_divide(F.col(f"v{k}") * unit, "near")), F.lit(0)).cast("bigint").alias(f"v{k}") for k in range(size)])

    used = docs.select("msg_id", "bag", F.explode("tokens").alias("word")).groupBy("msg_id", "bag", "word").count().join(learned, "word")
    means = used.groupBy(F.col("msg_id").alias("id"), F.col("bag").alias("its_bag")).agg(
        F.array(*[F.sum(F.col(f"v{k}") * F.col("count")) / F.sum("count") / unit for k in range(size)]).alias("vector"))
    found = docs.join(means, F.col("msg_id").eqNullSafe(F.col("id")) & (F.col("bag") == F.col("its_bag")), "left")
    return found.select("msg_id", F.coalesce("vector", F.array_repeat(F.lit(0.0), size)).alias("vector"))


def classifier(num_features: int = 1000, reg: float = 0.001) -> Pipeline:
    """Tokenize, hash term counts, logistic regression.

    Raw counts are not standardised: scaling every rare bucket up to unit
    variance lets noisy labels on rare words outweigh the frequent signal.
    """
    return Pipeline(stages=[
        Tokenizer(inputCol="body", outputCol="words"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
        LogisticRegression(maxIter=10, regParam=reg, standardization=False),
    ])


def training_and_unlabelled(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    m = messages(spark, folder).where(F.col("body").isNotNull())
    return m.where(F.col("label").isNotNull()), m.where(F.col("label").isNull())


def _scored(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select("msg_id", probability_of_one().alias("probability"), "prediction")


def message_classifier(spark: SparkSession, folder: str) -> DataFrame:
    train, unlabelled = training_and_unlabelled(spark, folder)
    return _scored(classifier().fit(train), unlabelled)


def text_model_save_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Save the fitted model and the unfitted recipe, load both, check they agree and score with the loaded model.

    Both are in the output folder ``text_model``, where a later run replaces them.
    """
    train, unlabelled = training_and_unlabelled(spark, folder)
    base = output_dir(spark, "text_model")
    recipe = classifier()
    fitted = recipe.fit(train)
    fitted.write().overwrite().save(f"{base}/fitted")
    recipe.write().overwrite().save(f"{base}/recipe")
    loaded = PipelineModel.load(f"{base}/fitted")
    refit = Pipeline.load(f"{base}/recipe").fit(train)
    a = _scored(fitted, unlabelled).alias("a")
    b = _scored(loaded, unlabelled).alias("b")
    c = _scored(refit, unlabelled).alias("c")
    differ = a.join(b, "msg_id").join(c, "msg_id").where(
        (F.col("a.prediction") != F.col("b.prediction")) | (F.col("a.prediction") != F.col("c.prediction"))).count()
    report("text_model_save_reload", path=base, predictions_that_differ=differ)
    if differ:
        raise RuntimeError(f"{differ} predictions changed after save and reload")
    return _scored(loaded, unlabelled)


def cross_validated_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Pick feature count and regularisation by 2-fold cross-validated AUC, refit on all labelled rows."""
    train, unlabelled = training_and_unlabelled(spark, folder)
    pipe = classifier()
    hashing, lr = pipe.getStages()[1], pipe.getStages()[2]
    grid = ParamGridBuilder().addGrid(hashing.numFeatures, [10, 100, 1000]).addGrid(lr.regParam, [0.1, 0.01]).build()
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, evaluator=BinaryClassificationEvaluator(),
                        numFolds=2, seed=SEED, parallelism=2)
    model = cv.fit(train)
    best = max(range(len(grid)), key=lambda i: model.avgMetrics[i])
    report("cross_validated_classifier",
           candidates=[({p.name: v for p, v in g.items()}, m) for g, m in zip(grid, model.avgMetrics)],
           chosen={p.name: v for p, v in grid[best].items()})
    return _scored(model.bestModel, unlabelled)


# Reference SQL (DuckDB) over a view named messages.
_TOKENS = r"""(SELECT msg_id, CASE WHEN body IS NULL THEN NULL
    WHEN regexp_replace(lower(body), '[ \t\n\r\f\x0B]+$', '') = '' AND lower(body) <> '' THEN []
    ELSE regexp_split_to_array(regexp_replace(lower(body), '[ \t\n\r\f\x0B]+$', ''), '[ \t\n\r\f\x0B]') END AS tokens
  FROM messages)"""
MESSAGE_TOKENS_SQL = "SELECT msg_id, tokens FROM " + _TOKENS
MESSAGE_STOP_WORDS_SQL = "SELECT msg_id, list_filter(tokens, lambda t: lower(t) NOT IN ('the', 'of', 'and', 'a')) AS words FROM " + _TOKENS
MESSAGE_TF_IDF_SQL = """
WITH t AS """ + _TOKENS + """,
n AS (SELECT count(*) AS n FROM t WHERE tokens IS NOT NULL),
terms AS (SELECT msg_id, unnest(tokens) AS term FROM t),
tf AS (SELECT msg_id, term, count(*) AS tf FROM terms WHERE term <> '' GROUP BY msg_id, term),
d AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT msg_id, term, tf, ln((n.n + 1.0) / (d.df + 1.0)) AS idf, tf * ln((n.n + 1.0) / (d.df + 1.0)) AS tf_idf
FROM tf JOIN d USING (term), n"""
