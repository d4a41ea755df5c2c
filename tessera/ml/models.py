"""Helpers around fitted MLlib models: probabilities, scores and tree structure."""

from __future__ import annotations

import re

from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.ml.vectors import element

_SPLIT = re.compile(r"^(\s*)If \(feature (\d+) <= ([-+0-9.eE]+|-?Infinity|NaN)\)$")
_ELSE = re.compile(r"^(\s*)Else \(feature (\d+) > ")
_LEAF = re.compile(r"^(\s*)Predict: ([-+0-9.eE]+)$")


def probability_of_one(col: str = "probability"):
    return element(col, 1)


def classification_score(predictions: DataFrame, label: str = "label", prediction: str = "prediction",
                         metric: str = "accuracy") -> float:
    """A multiclass metric, accuracy by default (``rmse`` is also accepted for 0/1 labels)."""
    if metric == "rmse":
        return RegressionEvaluator(labelCol=label, predictionCol=prediction, metricName="rmse").evaluate(predictions)
    return MulticlassClassificationEvaluator(labelCol=label, predictionCol=prediction, metricName=metric).evaluate(predictions)


def rmse(predictions: DataFrame, label: str, prediction: str = "prediction") -> float:
    return RegressionEvaluator(labelCol=label, predictionCol=prediction, metricName="rmse").evaluate(predictions)


def tree_nodes(spark: SparkSession, model) -> DataFrame:
    """The nodes of a fitted tree with continuous splits, in pre-order, as rows.

    Columns: node_id, parent_id, depth, slot, threshold (left branch is
    ``value <= threshold``) and prediction for leaves.  Built from the model's
    text description, whose size is bounded by the tree depth.
    """
    rows, stack = [], []  # stack of (node_id, depth, children_seen)
    next_id = 0
    for line in model.toDebugString.splitlines()[1:]:
        if not line.strip():
            continue
        if _ELSE.match(line):
            continue
        parent = None
        while stack and stack[-1][2] >= 2:
            stack.pop()
        if stack:
            parent = stack[-1][0]
            stack[-1][2] += 1
        depth = len(stack)
        m = _SPLIT.match(line)
        if m:
            rows.append((next_id, parent, depth, int(m.group(2)), float(m.group(3)), None))
            stack.append([next_id, depth, 0])
        else:
            leaf = _LEAF.match(line)
            if not leaf:
                raise ValueError(f"unexpected tree line: {line!r}")
            rows.append((next_id, parent, depth, None, None, float(leaf.group(2))))
        next_id += 1
    schema = "node_id int, parent_id int, depth int, slot int, threshold double, prediction double"
    return spark.createDataFrame(rows, schema)


def effective_params(model, names) -> dict:
    """The values a fitted model actually used for the named parameters."""
    return {n: model.getOrDefault(model.getParam(n)) for n in names}


def canonical_clusters(centers) -> dict[int, int]:
    """Renumber clusters so that their centres are in ascending lexicographic order.

    Cluster numbers from a fit depend on initialisation; this makes them
    stable across runs that find the same clusters.
    """
    order = sorted(range(len(centers)), key=lambda k: tuple(float(x) for x in centers[k]))
    return {old: new for new, old in enumerate(order)}


def relabel(col: str, mapping: dict[int, int]):
    expr = None
    for old, new in mapping.items():
        expr = (F.when(F.col(col) == old, F.lit(new)) if expr is None else expr.when(F.col(col) == old, F.lit(new)))
    return expr.cast("int")
