"""Pattern-mining jobs over ``baskets``: frequent item sets, rules, suggestions and sequences."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.ml.vectors import dense_vector
from tessera.sources.tables import read_table

MIN_SUPPORT = 0.05
MIN_CONFIDENCE = 0.3
SEQUENCE_SUPPORT = 0.5
MAX_PATTERN_LENGTH = 5


def item_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets with items, each as the set of its distinct items; empty baskets stay and count."""
    b = read_table(spark, folder, "baskets").where(F.col("items").isNotNull())
    return b.select("basket_id", "user_id", "placed_at", F.array_distinct("items").alias("items"))


def fp_model(spark: SparkSession, folder: str):
    return FPGrowth(itemsCol="items", minSupport=MIN_SUPPORT, minConfidence=MIN_CONFIDENCE).fit(item_sets(spark, folder))


def frequent_item_sets(spark: SparkSession, folder: str) -> DataFrame:
    f = fp_model(spark, folder).freqItemsets
    return f.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("freq"))


def rules(model) -> DataFrame:
    r = model.associationRules
    return r.select(F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
                    "confidence", "lift", "support")


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    return rules(fp_model(spark, folder))


def suggest(baskets: DataFrame, rule_rows: DataFrame) -> DataFrame:
    """Per basket, consequents of rules whose antecedent it holds and whose consequent it lacks.

    Rules are matched through an equi-join on the antecedent's smallest item,
    then checked for full containment, so neither side is collected or
    broadcast whatever their size.
    """
    exploded = baskets.where(F.size("items") > 0).select("basket_id", "items", F.explode("items").alias("first_item"))
    keyed = rule_rows.select(F.col("antecedent")[0].alias("first_item"), "antecedent", "consequent")
    hits = exploded.join(keyed, "first_item").where(
        (F.size(F.array_except("antecedent", "items")) == 0) & ~F.array_contains("items", F.col("consequent"))
    )
    found = hits.groupBy("basket_id").agg(F.array_sort(F.collect_set("consequent")).alias("suggestions"))
    everyone = baskets.select("basket_id")
    return everyone.join(found, "basket_id", "left").select(
        "basket_id", F.coalesce(F.col("suggestions"), F.array().cast("array<string>")).alias("suggestions"))


def basket_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    r = rules(fp_model(spark, folder))
    everyone = read_table(spark, folder, "baskets").select("basket_id", F.array_distinct("items").alias("items"))
    return suggest(everyone, r)


def basket_rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar month, how many baskets get at least one suggestion from the rules of all months."""
    month = read_table(spark, folder, "baskets").select("basket_id", F.trunc("placed_at", "month").alias("month"))
    covered = basket_suggestions(spark, folder).select("basket_id", (F.size("suggestions") > 0).alias("covered"))
    months = month.join(covered, "basket_id").groupBy("month").agg(F.count("*").alias("baskets"), F.count_if("covered").alias("covered"))
    return months.withColumn("share", F.col("covered") / F.col("baskets"))


def shopper_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Per user the number of baskets and of different items, and the days since the last basket."""
    rows = read_table(spark, folder, "baskets")
    last_day = rows.agg(F.max(F.to_date("placed_at"))).first()[0]
    users = rows.groupBy("user_id").agg(F.count("*").alias("baskets"), F.date_diff(F.lit(last_day), F.max(F.to_date("placed_at"))).alias("idle_days"))
    items = rows.select("user_id", F.explode("items").alias("item")).where("item is not null").distinct().groupBy("user_id").agg(F.count("*").alias("items"))
    return users.join(items, "user_id", "left").select("user_id", "baskets", F.coalesce("items", F.lit(0)).cast("bigint").alias("items"), "idle_days")


def shopper_segments(spark: SparkSession, folder: str, starts: int = 5) -> DataFrame:
    """Users in two segments by how often, how varied and how recently they buy; segment 1 has more baskets per user.

    The figures are compared on a logarithmic scale, each with the same spread.
    The best of several k-means runs from different starts is taken.
    """
    users = shopper_figures(spark, folder)
    figures = ["baskets", "items", "idle_days"]
    scaled = users.select("user_id", *figures, *[F.log1p(F.col(c).cast("double")).alias(f"log_{c}") for c in figures])
    spread = scaled.agg(*[F.stddev_pop(f"log_{c}").alias(c) for c in figures]).first()
    used = [c for c in figures if spread[c]]
    if not used:
        return users.withColumn("segment", F.lit(1))
    points = scaled.select("user_id", *figures, F.array(*[F.col(f"log_{c}") / spread[c] for c in used]).alias("x")).withColumn("features", dense_vector("x")).cache()
    models = [KMeans(k=2, seed=seed).fit(points) for seed in range(starts)]
    best = min(models, key=lambda m: m.summary.trainingCost)
    placed = best.transform(points)
    busiest = placed.groupBy("prediction").agg(F.avg("baskets").alias("mean")).orderBy(F.desc("mean"), "prediction").first()["prediction"]
    points.unpersist()
    return placed.select("user_id", *figures, F.when(F.col("prediction") == busiest, 1).otherwise(2).alias("segment"))


def sequential_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent ordered item-set patterns over each user's baskets in time order."""
    b = item_sets(spark, folder).where(F.size("items") > 0)
    ordered = b.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("placed_at", "basket_id", F.array_sort("items").alias("items")))).alias("s"))
    seqs = ordered.select(F.transform("s", lambda x: x["items"]).alias("sequence"))
    found = PrefixSpan(minSupport=SEQUENCE_SUPPORT, maxPatternLength=MAX_PATTERN_LENGTH,
                       sequenceCol="sequence").findFrequentSequentialPatterns(seqs)
    return found.select(F.transform("sequence", lambda s: F.array_sort(s)).alias("pattern"), F.col("freq").cast("bigint"))


