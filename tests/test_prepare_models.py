"""Preprocessing statistics, the exact split and the logistic-regression optimum."""

# All rows built here are made up for the tests.

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardstat.operators import models, prepare


def test_median_interpolates_and_skips_null(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0), ("d", 10.0), ("e", None),
                                ("f", float("nan"))], "Encounter_Id string, x double")
    med = prepare.as_dict(prepare.fit_medians(df, ["x"]), "median")
    assert med == {"x": 2.5}
    filled = {r.Encounter_Id: r.x for r in prepare.impute_median(df, med, features=["x"]).collect()}
    assert filled["e"] == 2.5 and filled["f"] == 2.5


def test_exact_median_with_heavy_repeats(spark, monkeypatch):
    values = [0.0] * 500 + [float(i) for i in range(1, 300)]
    df = spark.createDataFrame([("x", v) for v in values], "feature string, value double")
    for limit in (20, 10_000):
        monkeypatch.setattr(prepare, "MEDIAN_ROWS", limit)
        got = prepare.exact_medians(df).first()["median"]
        assert got == float(np.median(values))


def test_range_median_matches_numpy_on_random_data(spark):
    rng = np.random.default_rng(4)
    rows = [("a", float(v)) for v in rng.normal(size=1001)] + [("b", float(v)) for v in rng.integers(0, 50, 400)]
    df = spark.createDataFrame(rows, "feature string, value double")
    got = {r.feature: r.median for r in prepare.exact_medians(df).collect()}
    assert got["a"] == float(np.median([v for f, v in rows if f == "a"]))
    assert got["b"] == float(np.median([v for f, v in rows if f == "b"]))


def test_scaling_uses_population_deviation(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0), ("b", 2.0, 5.0), ("c", 3.0, 5.0), ("d", 10.0, 5.0)],
                               "Encounter_Id string, x double, k double")
    stats = prepare.as_dict(prepare.fit_scaling(df, ["x", "k"]), "mean", "scale")
    assert stats["x"][0] == 4.0 and stats["x"][1] == pytest.approx(3.5355, abs=1e-4)
    assert stats["k"] == (5.0, 1.0)


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(["b", "a", "b", "a", None, None, None])],
                               "Encounter_Id string, GENDER string")
    modes = prepare.as_dict(prepare.fit_modes(df, ["GENDER"]), "mode")
    assert modes == {"GENDER": "a"}


def test_one_hot_unseen_is_all_zero(spark):
    train = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "c")], "Encounter_Id string, RACE string")
    cats = prepare.fit_categories(train, ["RACE"])
    other = spark.createDataFrame([("9", "zz"), ("8", None)], "Encounter_Id string, RACE string")
    got = prepare.one_hot_encode(other, cats, features=["RACE"]).collect()
    assert len(got) == 6 and all(r.indicator == 0 for r in got)


def test_stratified_split_sizes_and_partition_independence(spark):
    rows = [(f"id{i}", 1 if i < 1029 else 0) for i in range(3896)]
    df = spark.createDataFrame(rows, "Encounter_Id string, Target_Readmitted_30D int")
    a = prepare.stratified_split(df).where("split = 'test'")
    assert a.count() == 780
    assert a.where("Target_Readmitted_30D = 1").count() == 206
    b = prepare.stratified_split(df.repartition(7)).where("split = 'test'")
    assert sorted(r[0] for r in a.select("Encounter_Id").collect()) == \
        sorted(r[0] for r in b.select("Encounter_Id").collect())


def test_class_weights(spark):
    df = spark.createDataFrame([("a", 1), ("b", 0), ("c", 0), ("d", 0)],
                               "Encounter_Id string, Target_Readmitted_30D int")
    w = {r.Encounter_Id: (r.balanced_weight, r.boosted_weight) for r in prepare.class_weights(df).collect()}
    assert w["a"] == (2.0, 3.0) and w["b"] == pytest.approx((4 / 6, 1.0))


def _newton(X, y, w, iters=50):
    Xb = np.hstack([np.ones((len(X), 1)), X])
    beta = np.zeros(Xb.shape[1])
    pen = np.eye(Xb.shape[1])
    pen[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xb @ beta))
        grad = Xb.T @ (w * (p - y)) + pen @ beta
        hess = Xb.T @ (Xb * (w * p * (1 - p))[:, None]) + pen
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_regression_matches_newton_solution(spark):
    rng = np.random.default_rng(1)
    X = rng.normal(size=(400, 3))
    y = (X @ np.array([1.5, -2.0, 0.5]) + rng.normal(size=400) > 0.8).astype(float)
    n, n_pos = len(y), y.sum()
    w = np.where(y == 1, n / (2 * n_pos), n / (2 * (n - n_pos)))
    rows = [(f"r{i}", float(X[i, 0]), float(X[i, 1]), float(X[i, 2]), int(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "Encounter_Id string, a double, b double, c double, "
                                     "Target_Readmitted_30D int")
    train = prepare.class_weights(df)
    prep = models.fit_preprocessing(train, ["a", "b", "c"], [])
    model = models.fit_model(train, prep, models.logistic_regression(n))
    coef = {r.slot: r.coefficient for r in models.logistic_coefficients(spark, model, prep).collect()}
    mu, sd = X.mean(axis=0), X.std(axis=0)
    expected = _newton((X - mu) / sd, y, w)
    assert coef[-1] == pytest.approx(expected[0], abs=1e-4)
    for i in range(3):
        assert coef[i] == pytest.approx(expected[i + 1], abs=1e-4)


def test_boosted_trees_learn_and_reload(spark, tmp_path):
    rng = np.random.default_rng(2)
    X = rng.normal(size=(300, 2))
    y = (X[:, 0] > 0.3).astype(int)
    rows = [(f"r{i}", float(X[i, 0]), float(X[i, 1]), ["u", "v"][i % 2], int(y[i])) for i in range(300)]
    df = prepare.class_weights(spark.createDataFrame(
        rows, "Encounter_Id string, a double, b double, RACE string, Target_Readmitted_30D int"))
    prep = models.fit_preprocessing(df, ["a", "b"], ["RACE"])
    model = models.fit_model(df, prep, models.boosted_trees(trees=5))
    scored = models.positive_probability(model.transform(df)).select("Encounter_Id", "score")
    from wardstat.operators import metrics
    auc = metrics.roc_auc(scored.join(df, "Encounter_Id").withColumnRenamed(
        "Target_Readmitted_30D", "label")).first()[0]
    assert auc > 0.9
    path = str(tmp_path / "gbt")
    model.write().save(path)
    from pyspark.ml import PipelineModel
    again = models.positive_probability(PipelineModel.load(path).transform(df)).select(
        "Encounter_Id", F.col("score").alias("s2"))
    diff = scored.join(again, "Encounter_Id").where(F.col("score") != F.col("s2")).count()
    assert diff == 0


def test_models_are_fitted_on_partitions_of_many_rows(spark, monkeypatch):
    parts = []
    estimator = SimpleNamespace(fit=lambda rows: parts.append((rows.rdd.getNumPartitions(), rows.count())))
    rows = spark.range(100).repartition(16)
    models.fit_model(rows, SimpleNamespace(stages=[]), estimator)
    monkeypatch.setattr(models, "PARTITION_ROWS", 30)
    models.fit_model(rows, SimpleNamespace(stages=[]), estimator)
    assert parts == [(1, 100), (4, 100)]


def test_logistic_regression_is_fitted_on_fewer_partitions(spark, monkeypatch):
    parts = []
    monkeypatch.setattr(models.LogisticRegression, "fit", lambda _, rows: parts.append((rows.rdd.getNumPartitions(), rows.count())))
    monkeypatch.setattr(models, "PARTITION_ROWS", 10)
    monkeypatch.setattr(models, "LOGISTIC_PARTITION_ROWS", 50)
    models.fit_model(spark.range(100).repartition(16), SimpleNamespace(stages=[]), models.logistic_regression(100))
    assert parts == [(2, 100)]


def test_models_are_fitted_on_stored_vectors_alone(spark):
    seen = []
    estimator = SimpleNamespace(fit=lambda rows: seen.append((rows.columns, rows.rdd.toDebugString().decode())))
    rows = spark.range(100).selectExpr("id", "id % 2 as Target_Readmitted_30D", "1.0 as boosted_weight")
    models.fit_model(rows, SimpleNamespace(stages=[]), estimator)
    assert seen[0][0] == ["Target_Readmitted_30D", "boosted_weight"] and "ReliableCheckpointRDD" in seen[0][1]
