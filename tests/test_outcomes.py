"""Follow-up visits, outcome curves, comparisons of groups and folds by patient."""

import os

from pyspark.sql import functions as F

from clinical_duck import duck_for
from helpers import assert_same
from wardstat.operators import features, outcomes, quality
from wardstat.sources.tables import read_table, read_tables


def with_scores(t):
    """Labelled visits with a made-up score that has many ties."""
    visits = features.labelled_visits(t["patients"], t["encounters"], ("GENDER", "RACE", "ETHNICITY"))
    return visits.select("*", (F.pmod(F.xxhash64("Encounter_Id"), F.lit(20)) / 20).alias("score"), F.col("Target_Readmitted_30D").alias("label")).cache()


def test_outcomes_match_sql(spark, data_dir):
    t, con = read_tables(spark, data_dir), duck_for(data_dir)
    assert_same(outcomes.discharge_follow_up(t["encounters"]), con.execute(outcomes.DISCHARGE_FOLLOW_UP_SQL).df())
    assert_same(outcomes.time_to_readmission(t["patients"], t["encounters"]), con.execute(outcomes.TIME_TO_READMISSION_SQL).df(), ordered=True)


def test_comparisons_match_sql(spark, data_dir):
    t, con = read_tables(spark, data_dir), duck_for(data_dir)
    scored = with_scores(t)
    con.register("scored", scored.toPandas())
    assert_same(outcomes.risk_model_subgroup_audit(scored), con.execute(outcomes.RISK_MODEL_SUBGROUP_AUDIT_SQL).df())
    predictions = scored.select(F.col("Encounter_Id").alias("ENCOUNTER_ID"), F.col("Patient_Id").alias("PATIENT_ID"), F.col("score").alias("READMISSION_RISK_SCORE"))
    con.register("predictions", predictions.toPandas())
    con.register("ml_feature_matrix", scored.toPandas())
    got = outcomes.facility_readmission_comparison(predictions, scored, t["encounters"], read_table(spark, data_dir, "facilities"))
    assert_same(got, con.execute(outcomes.FACILITY_READMISSION_COMPARISON_SQL).df())
    totals = got.agg(F.sum("Expected_Readmissions"), F.sum("Observed_Readmissions")).first()
    assert abs(totals[0] - totals[1]) < 1e-6


def test_orphan_predictions_match_sql(spark, data_dir):
    t, con = read_tables(spark, data_dir), duck_for(data_dir)
    predictions = t["encounters"].select(F.col("Id").alias("ENCOUNTER_ID"), F.col("PATIENT").alias("PATIENT_ID")).distinct().union(
        spark.createDataFrame([("no visit", None), ("no visit", "nobody")], "a string, b string"))
    con.register("predictions", predictions.toPandas())
    assert_same(quality.orphan_predictions(predictions, t["encounters"], t["patients"]), con.execute(quality.ORPHAN_PREDICTIONS_SQL).df())
