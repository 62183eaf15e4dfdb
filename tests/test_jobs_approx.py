"""Approximate aggregates within their bounds; report and prediction jobs keep their promises."""

# All rows built here are made up for the tests.

import datetime as dt

from pyspark.sql import functions as F

from wardstat.operators import conditions, features, prepare, reports, scoring
from wardstat.plans import jobs
from wardstat.sources.tables import read_tables
from wardstat.sources.warehouse import Warehouse


def _matrix(t):
    return features.ml_feature_matrix(t["patients"], t["encounters"], t["conditions"],
                                      t["observations"], t["medications"])


def test_approx_patient_counts_within_five_percent(spark, data_dir):
    c = read_tables(spark, data_dir)["conditions"]
    approx = {r[0]: r[1] for r in conditions.approx_condition_patient_counts(c).collect()}
    exact = {r[0]: r[1] for r in c.groupBy("DESCRIPTION").agg(F.count_distinct("PATIENT")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_medians_rank_within_one_percent(spark, data_dir):
    m = _matrix(read_tables(spark, data_dir)).cache()
    got = {r.feature: r.approx_median for r in features.approx_feature_medians(m).collect()}
    long = prepare.unpivot(m, list(got)).where(F.col("value").isNotNull()).toPandas()
    for f, med in got.items():
        vals = sorted(long[long.feature == f].value)
        if not vals:
            assert med is None
            continue
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == med]
        assert ranks and min(abs(r - n / 2) for r in ranks) <= 0.01 * n + 1


def test_select_features_roles(spark, small_dir):
    roles = {r.column_name: r.role for r in prepare.select_features(_matrix(read_tables(spark, small_dir))).collect()}
    assert len(roles) == 23
    assert roles["Days_To_Readmission"] == "excluded" and roles["Target_Readmitted_30D"] == "label"
    assert sum(v == "numeric" for v in roles.values()) == 13
    assert sum(v == "categorical" for v in roles.values()) == 6


def _predictions(spark, t):
    m = _matrix(t)
    s = m.select("Encounter_Id", "Patient_Id",
                 (F.abs(F.hash("Encounter_Id")) % 100 / 100.0).alias("READMISSION_RISK_SCORE"))
    s = s.withColumn("PREDICTED_READMISSION_CLASS", scoring.predicted_class())
    return scoring.enrich_predictions(s, t["encounters"], "test_v1")


def test_store_predictions_replaces_with_higher_ids(spark, small_dir, tmp_path):
    t = read_tables(spark, small_dir)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    first = scoring.store_predictions(wh, _predictions(spark, t), dt.datetime(2024, 1, 1))
    top = first.agg(F.max("Prediction_Id")).first()[0]
    second = scoring.store_predictions(wh, _predictions(spark, t), dt.datetime(2024, 1, 2))
    assert second.count() == first.count() == _predictions(spark, t).count()
    assert second.agg(F.min("Prediction_Id")).first()[0] > top
    assert second.select("Prediction_Id").distinct().count() == second.count()
    assert second.select("TIMESTAMP").distinct().count() == 1
    assert wh.read(scoring.PREDICTIONS_TABLE).count() == second.count()
    top = second.agg(F.max("Prediction_Id")).first()[0]
    wh.write(scoring.PREDICTIONS_TABLE, scoring.empty_predictions(spark))
    assert scoring.store_predictions(wh, _predictions(spark, t)).agg(F.min("Prediction_Id")).first()[0] > top


def test_publish_and_export_reports(spark, small_dir, tmp_path):
    t = read_tables(spark, small_dir)
    p = _predictions(spark, t)
    out = {r.report: r.row_count for r in
           jobs.publish_risk_reports(spark, p, t["encounters"], t["patients"], str(tmp_path)).collect()}
    assert out["high_risk_roster"] == reports.high_risk_roster(p, t["encounters"], t["patients"]).count()
    assert out["monthly_risk_trend"] == reports.monthly_risk_trend(p).count()
    assert out["risk_by_encounter_class"] == reports.risk_by_encounter_class(p, t["encounters"]).count()
    roster = reports.high_risk_roster(p, t["encounters"], t["patients"])
    back = jobs.export_report(spark, roster, str(tmp_path / "export"))
    assert back.columns == roster.columns
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in roster.collect()]
