"""Metrics without rows, CSV text with line breaks, and more categories than one piece of work takes."""

import pytest
from pyspark.sql import functions as F, types as T

from wardstat.operators import conditions, features, metrics, prepare
from wardstat.schemas import CONDITIONS, ENCOUNTERS, FEATURE_MATRIX, NUMERIC_FEATURES


def test_metrics_without_rows(spark):
    none = spark.createDataFrame([], "score double, label int")
    assert metrics.roc_auc(none).first()[0] is None
    assert metrics.pr_auc(none).first()[0] is None
    assert metrics.roc_curve(none).count() == 0
    start = metrics.pr_curve(none).collect()
    assert [(r["threshold"], r["recall"], r["precision"]) for r in start] == [(None, 0.0, 1.0)]


def test_slots_follow_code_points_for_many_categories(spark):
    names = sorted(f"c{i}" for i in range(2500))
    categories = spark.createDataFrame([("GENDER", n) for n in names], "feature string, category string").repartition(7)
    slots = prepare.slot_table(["AGE"], categories, ["GENDER"]).orderBy("slot").collect()
    assert [r["slot"] for r in slots] == list(range(2501))
    assert [r["category"] for r in slots[1:]] == names
    rows = spark.createDataFrame([("e1", "c7")], "Encounter_Id string, GENDER string")
    hot = prepare.one_hot_encode(rows, categories, features=["GENDER"])
    assert hot.count() == 2500
    assert [r["category"] for r in hot.where("indicator = 1").collect()] == ["c7"]


@pytest.mark.parametrize("rows", [2, 50])
def test_medians_are_exact_whatever_share_is_ranked(spark, monkeypatch, rows):
    monkeypatch.setattr(prepare, "MEDIAN_ROWS", rows)
    data = [("even", float(i % 400)) for i in range(1000)] + [("odd", float(i * i)) for i in range(501)] + [("one", 3.0), ("none", None)]
    got = dict(map(tuple, prepare.exact_medians(spark.createDataFrame(data, "feature string, value double")).collect()))
    even = sorted(v for f, v in data if f == "even")
    assert got == {"even": (even[499] + even[500]) / 2, "odd": 250.0 ** 2, "one": 3.0}


def test_feature_summaries_without_rows(spark):
    none = spark.createDataFrame([], FEATURE_MATRIX)
    profile = features.feature_matrix_profile(none).collect()
    assert sorted(r["feature"] for r in profile) == sorted(NUMERIC_FEATURES)
    assert all((r["filled_count"], r["null_count"], r["median_value"]) == (0, 0, None) for r in profile)
    medians = features.approx_feature_medians(none).collect()
    assert len(medians) == len(NUMERIC_FEATURES) and all(r["approx_median"] is None for r in medians)


def test_visits_of_one_patient_are_spread_over_tasks(spark):
    def rows(schema, n, **values):
        return spark.range(n).select(*[(values.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name) for f in schema.fields])

    visits = rows(ENCOUNTERS, 400, Id=F.col("id"), PATIENT=F.lit("p1"))
    diagnosed = rows(CONDITIONS, 1, PATIENT=F.lit("p1"), DESCRIPTION=F.lit("Diabetes"))
    names = ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")
    before = [spark.conf.get(n) for n in names]
    try:
        for name, value in zip(names, ("false", "-1")):
            spark.conf.set(name, value)
        got = conditions.chronic_condition_flags(visits, diagnosed).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
    assert len(got) == 400 and all(r["Has_Diabetes"] == 1 for r in got)
    assert len({r["task"] for r in got}) > 2
