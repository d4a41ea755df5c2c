"""Model jobs obey the laws their results promise: planted signal found, baselines beaten, shapes right."""

import json

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from tessera.ml.models import tree_nodes
from tessera.ml.vectors import with_sparse_vector
from tessera.plans import messages, points, ratings, samples


def _majority(df):
    pos = df.agg(F.avg("label")).first()[0]
    return max(pos, 1 - pos)


def _accuracy(df, pred):
    return df.agg(F.avg((F.col(pred) == F.col("label")).cast("double"))).first()[0]


@pytest.mark.parametrize("job,pred", [("decision_tree_classifier", "predicted_label"), ("random_forest_classifier", "prediction"),
                                      ("linear_svc_classifier", "prediction"), ("train_validation_search", "prediction")])
def test_classifiers_beat_majority(spark, medium, job, pred):
    out = getattr(samples, job)(spark, medium)
    assert set(r[0] for r in out.select(pred).distinct().collect()) <= {0.0, 1.0}
    assert _accuracy(out, pred) >= _majority(out) + 0.1


def test_character_count_leaves_session_usable_for_models(spark, small):
    from tessera.plans import corpus
    assert corpus.letter_s_count(spark, small).first()[0] > 0
    assert samples.logistic_regression_model(spark, small).count() > 0


def test_logistic_regression_probabilities(spark, medium):
    out = samples.logistic_regression_model(spark, medium).join(samples.labelled(spark, medium).select("sample_id", "label"), "sample_id")
    assert out.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert out.where((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)).count() == 0
    assert _accuracy(out, "prediction") >= _majority(out) + 0.1


@pytest.mark.parametrize("job", ["decision_tree_regressor", "random_forest_regressor", "gbt_regressor"])
def test_regressors_beat_train_mean(spark, medium, job):
    train, test = samples._train_test(spark, medium, only_labelled=False)
    mean = train.agg(F.avg("target")).first()[0]
    out = getattr(samples, job)(spark, medium)
    rmse = out.agg(F.sqrt(F.avg((F.col("prediction") - F.col("target")) ** 2))).first()[0]
    base = out.agg(F.sqrt(F.avg((F.lit(mean) - F.col("target")) ** 2))).first()[0]
    assert out.count() == test.count()
    assert rmse < base


def test_linear_regression_residuals_and_fit(spark, medium):
    out = samples.linear_regression_model(spark, medium).join(samples.vectors(spark, medium).select("sample_id", "target"), "sample_id")
    assert out.where(F.abs(F.col("target") - F.col("prediction") - F.col("residual")) > 1e-9).count() == 0
    r = out.agg(F.sum(F.col("residual") ** 2).alias("sse"), F.variance("target").alias("v"), F.count(F.lit(1)).alias("n")).first()
    assert 1 - r["sse"] / (r["v"] * (r["n"] - 1)) >= 0.7


def test_tree_report_shape(spark, small):
    nodes = {r["node_id"]: r for r in samples.tree_split_report(spark, small).collect()}
    children = {}
    for r in nodes.values():
        if r["parent_id"] is not None:
            children.setdefault(r["parent_id"], []).append(r)
            assert r["depth"] == nodes[r["parent_id"]]["depth"] + 1
    for nid, r in nodes.items():
        assert r["depth"] <= 5
        if r["slot"] is not None:
            assert len(children.get(nid, [])) == 2
        else:
            assert nid not in children and r["prediction"] in (0.0, 1.0)


def test_sample_split_is_repeatable_and_disjoint(spark, medium):
    a = {r["sample_id"]: r["part"] for r in samples.sample_split(spark, medium).collect()}
    b = {r["sample_id"]: r["part"] for r in samples.sample_split(spark, medium).repartition(7).collect()}
    assert a == b and set(a.values()) <= {"train", "test"}
    assert abs(sum(v == "train" for v in a.values()) / len(a) - 0.7) < 0.06


def test_overrides_are_applied(spark, small):
    out = samples.fit_with_overrides(spark, small)
    assert set(out.columns) == {"sample_id", "prediction_a", "prediction_b"}
    assert out.count() == samples.labelled(spark, small).count()
    used = {r.figure: json.loads(r.value) for r in spark.table("fit_with_overrides_figures").collect()}
    assert used == {"a": {"maxIter": 10, "regParam": 0.0}, "b": {"maxIter": 20, "regParam": 0.05}}


def test_kmeans_assigns_nearest_centre(spark, medium):
    out = {r.point_id: r.cluster for r in points.kmeans_clusters(spark, medium).collect()}
    figures = {r.figure: json.loads(r.value) for r in spark.table("kmeans_clusters_figures").collect()}
    assert set(out.values()) == {0, 1} and figures["silhouette"] > 0.5
    distance = lambda row, centre: sum((a - b) ** 2 for a, b in zip(row.features, centre))
    rows = points.points(spark, medium).collect()
    assert all(distance(r, figures["centers"][out[r.point_id]]) <= distance(r, figures["centers"][1 - out[r.point_id]]) + 1e-9 for r in rows)


def test_bisecting_and_mixture(spark, small):
    b = points.bisecting_kmeans_clusters(spark, small)
    assert set(r[0] for r in b.select("cluster").distinct().collect()) == {0, 1}
    g = points.gaussian_mixture_components(spark, small).collect()
    assert abs(sum(r["weight"] for r in g) - 1) < 1e-9 and all(r["weight"] > 0 for r in g)
    for r in g:
        c = r["covariance"]
        assert all(c[i * 3 + i] > 0 for i in range(3))
        assert all(abs(c[i * 3 + j] - c[j * 3 + i]) < 1e-9 for i in range(3) for j in range(3))


def _planted_law(scored, msgs):
    toks = msgs.select("msg_id", F.expr("array_contains(split(lower(body), '[ \\t\\n\\r\\f\\u000B]'), 'zorvex') OR "
                                        "array_contains(split(lower(body), '[ \\t\\n\\r\\f\\u000B]'), 'quellin')").alias("hit"))
    j = scored.join(toks, "msg_id")
    hit = j.where("hit").agg(F.avg((F.col("prediction") == 1.0).cast("double"))).first()[0]
    miss = j.where("NOT hit").agg(F.avg((F.col("prediction") == 0.0).cast("double"))).first()[0]
    return hit, miss


@pytest.mark.parametrize("job", ["message_classifier", "text_model_save_reload", "cross_validated_classifier"])
def test_text_classifiers_find_planted_words(spark, medium, job):
    scored = getattr(messages, job)(spark, medium)
    hit, miss = _planted_law(scored, messages.messages(spark, medium))
    assert hit >= 0.9 and miss >= 0.9


def test_word_vectors_repeat_exactly_in_any_order(spark, tmp_path):
    rows = [(1, "a b c a d"), (2, "d a c b a"), (3, None), (4, ""), (5, "lonely"), (6, "a b"), (6, "c d e")]
    for name, part in (("first", rows), ("second", rows[::-1])):
        spark.createDataFrame(part, "msg_id bigint, body string").withColumn("label", F.lit(None).cast("double")) \
            .repartition(3).write.parquet(f"{tmp_path}/{name}/messages.parquet")
    first, second = (sorted((r.msg_id, list(r.vector)) for r in messages.word_vectors(spark, f"{tmp_path}/{name}").collect())
                     for name in ("first", "second"))
    assert first == second
    assert [r[0] for r in first] == [1, 2, 4, 5, 6, 6]
    assert first[0][1] == first[1][1] != [0.0] * 3
    assert first[3][1] == [0.0] * 3 and all(len(v) == 3 for _, v in first)


def test_word_vectors_count_neighbours(spark, tmp_path):
    spark.createDataFrame([(1, "a b"), (2, "a"), (3, "b")], "msg_id bigint, body string").withColumn("label", F.lit(None).cast("double")) \
        .write.parquet(f"{tmp_path}/messages.parquet")
    got = {r.msg_id: r.vector for r in messages.word_vectors(spark, str(tmp_path)).collect()}
    assert all(abs(x) == 1.0 for x in got[2] + got[3])  # one neighbour decides each direction
    assert got[1] == [(x + y) / 2 for x, y in zip(got[2], got[3])]


def test_vectors_from_slots(spark):
    rows = [(1, [0, 2, 5], [1.0, 2.0, 3.0]), (2, [], []), (3, None, None), (4, [3], [7.5]), (5, list(range(6)), [1.0] * 6)]
    out = with_sparse_vector(spark.createDataFrame(rows, "k int, i array<int>, v array<double>"), 6, "i", "v", "x")
    assert out.columns == ["k", "i", "v", "x"]
    for r in out.collect():
        assert r.x == (None if r.i is None else SparseVector(6, r.i, r.v))
    assert isinstance(out.where("k = 4").first().x, SparseVector)
    assert out.limit(0).count() == 0


def test_als_lists(spark, small):
    full = ratings.als_top_movies_per_user(spark, small)
    chosen = ratings.als_movies_for_chosen_users(spark, small)
    rows = full.collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r["user_id"], []).append((r["rank"], r["score"]))
    for lst in by_user.values():
        lst.sort()
        assert [k for k, _ in lst] == list(range(1, len(lst) + 1))
        assert all(a[1] >= b[1] for a, b in zip(lst, lst[1:]))
    assert chosen.select("user_id").distinct().count() == 3
    model = ratings.als_rating_model(spark, small)
    assert model.where(F.col("prediction").isNull()).count() == 0
