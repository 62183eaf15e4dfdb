"""Metrics against worked examples and brute force; risk bands at their edges."""

# All rows built here are made up for the tests.

import itertools
import random

import pytest

from wardstat.operators import metrics, reports

EXAMPLE = [(0.9, 1), (0.9, 0), (0.7, 1), (0.4, 0), (0.3, 1), (0.1, 0)]


def _scored(spark, pairs):
    return spark.createDataFrame(pairs, "score double, label int")


def test_worked_example(spark):
    s = _scored(spark, EXAMPLE)
    assert metrics.roc_auc(s).first()[0] == pytest.approx(0.6111, abs=1e-4)
    assert metrics.recall_at_threshold(s).first()[0] == pytest.approx(0.6667, abs=1e-4)
    assert metrics.pr_auc(s).first()[0] == pytest.approx(0.6278, abs=1e-4)


def test_pr_curve_points(spark):
    pts = sorted((r.threshold if r.threshold is not None else -1, round(r.precision, 4),
                  round(r.recall, 4)) for r in metrics.pr_curve(_scored(spark, EXAMPLE)).collect())
    assert pts == [(-1, 1.0, 0.0), (0.3, 0.6, 1.0), (0.4, 0.5, 0.6667), (0.7, 0.6667, 0.6667),
                   (0.9, 0.5, 0.3333)]


def test_auc_matches_pairwise_count(spark):
    rng = random.Random(7)
    pairs = [(round(rng.random(), 2), rng.randint(0, 1)) for _ in range(300)]
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    got = metrics.roc_auc(_scored(spark, pairs)).first()[0]
    assert got == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)


def test_roc_curve_is_monotone(spark):
    rng = random.Random(3)
    pairs = [(round(rng.random(), 3), rng.randint(0, 1)) for _ in range(500)]
    curve = sorted((r.threshold, r.fpr, r.tpr) for r in
                   metrics.roc_curve(_scored(spark, pairs)).collect())
    assert all(a[1] >= b[1] and a[2] >= b[2] for a, b in zip(curve, curve[1:]))
    assert curve[0][1] == 1.0 and curve[0][2] == 1.0


def test_metrics_without_positives(spark):
    s = _scored(spark, [(0.2, 0), (0.7, 0)])
    assert metrics.roc_auc(s).first()[0] is None
    assert metrics.pr_auc(s).first()[0] is None
    assert metrics.recall_at_threshold(s).first()[0] == 0.0


def test_risk_bands(spark):
    df = spark.createDataFrame([(0.80,), (0.7999,), (0.50,), (0.4999,), (None,)],
                               "READMISSION_RISK_SCORE double")
    got = [r[0] for r in df.select(reports.risk_band()).collect()]
    assert got == ["High Risk", "Medium Risk", "Medium Risk", "Low Risk", "Low Risk"]


def test_risk_calibration_bins(spark):
    preds = spark.createDataFrame(
        [("a", 0.05), ("b", 0.15), ("c", 0.19), ("d", 1.0), ("e", 0.95), ("f", None)],
        "ENCOUNTER_ID string, READMISSION_RISK_SCORE double")
    matrix = spark.createDataFrame([("a", 0), ("b", 1), ("c", 0), ("d", 1), ("e", 1), ("f", 1)],
                                   "Encounter_Id string, Target_Readmitted_30D int")
    got = [(r.Score_Bin, r.Total_Encounters, r.Avg_Risk_Score, r.Observed_Readmit_Rate)
           for r in reports.risk_calibration(preds, matrix).collect()]
    assert got == [(0, 1, 0.05, 0.0), (1, 2, 0.17, 0.5), (9, 2, 0.975, 1.0)]
