"""Clustering jobs over ``points``: 3-dimensional readings around two centres."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import BisectingKMeans, GaussianMixture, KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.ml import report
from tessera.ml.models import canonical_clusters, relabel
from tessera.ml.vectors import dense_vector, to_array
from tessera.sources.tables import read_table

SEED = 1
K = 2


def points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "points").select("point_id", dense_vector("features").alias("features"))


def kmeans_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """k-means with k=2; reports the centres and the squared-Euclidean silhouette."""
    p = points(spark, folder)
    model = KMeans(k=K, seed=SEED).fit(p)
    centers = model.clusterCenters()
    mapping = canonical_clusters(centers)
    scored = model.transform(p)
    silhouette = ClusteringEvaluator(distanceMeasure="squaredEuclidean").evaluate(scored)
    report("kmeans_clusters", centers=[centers[o].tolist() for o in sorted(mapping, key=mapping.get)], silhouette=silhouette)
    return scored.select("point_id", relabel("prediction", mapping).alias("cluster"))


def bisecting_kmeans_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Top-down k-means with k=2; reports the centres and the sum of squared distances to them."""
    p = points(spark, folder)
    model = BisectingKMeans(k=K, seed=SEED).fit(p)
    centers = model.clusterCenters()
    mapping = canonical_clusters(centers)
    scored = model.transform(p)
    c = [np.asarray(x, dtype=float).tolist() for x in centers]
    dist2 = F.lit(0.0)
    for i in range(3):
        ci = F.element_at(F.array(*[F.lit(cc[i]) for cc in c]), F.col("prediction") + 1)
        dist2 = dist2 + (F.col("xyz")[i] - ci) ** 2
    sse = scored.withColumn("xyz", to_array("features")).agg(F.sum(dist2)).first()[0]
    report("bisecting_kmeans_clusters", centers=[c[o] for o in sorted(mapping, key=mapping.get)], sum_squared_distance=sse)
    return scored.select("point_id", relabel("prediction", mapping).alias("cluster"))


def gaussian_mixture_components(spark: SparkSession, folder: str) -> DataFrame:
    """Two-component Gaussian mixture; one row per component with weight, mean and covariance."""
    model = GaussianMixture(k=K, seed=SEED).fit(points(spark, folder))
    comps = []
    for w, row in zip(model.weights, model.gaussiansDF.collect()):
        comps.append((float(w), [float(x) for x in row["mean"]], [float(x) for x in row["cov"].toArray().ravel()]))
    comps.sort(key=lambda c: tuple(c[1]))
    rows = [(i, w, m, cov) for i, (w, m, cov) in enumerate(comps)]
    return spark.createDataFrame(rows, "component int, weight double, mean array<double>, covariance array<double>")
