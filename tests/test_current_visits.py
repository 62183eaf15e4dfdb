"""Scores of open visits, what drives a score, the backtest by time and the SQL views."""

import pytest
from pyspark.sql import functions as F

from wardstat.operators import features, scoring
from wardstat.operators.visits import readmission_base
from wardstat.plans import jobs, training, views
from wardstat.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from wardstat.sources.tables import read_tables
from wardstat.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return read_tables(spark, small_dir)


@pytest.fixture(scope="module")
def trained(spark, tables, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("model")))
    training.model_comparison(spark, features.ml_feature_matrix(*tables.values()), wh, trees=2)
    return wh


def test_open_visits_have_the_features_of_the_same_visits_once_discharged(spark, tables, trained):
    last = readmission_base(tables["encounters"]).where("Next_Admission_Date is null").select("Encounter_Id")
    reopened = tables["encounters"].join(last, F.col("Id") == F.col("Encounter_Id"), "left").select(
        *[F.when(F.col("Encounter_Id").isNull(), F.col(c)).alias(c) if c == "STOP" else c for c in tables["encounters"].columns])
    names = [c for c in ["Encounter_Id", "Patient_Id", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES] if c != "Length_Of_Stay"]
    now_open = features.open_visit_features(*(tables | {"encounters": reopened}).values())
    discharged = features.ml_feature_matrix(*tables.values()).join(last, "Encounter_Id")
    assert now_open.where("Length_Of_Stay is not null or Target_Readmitted_30D is not null").count() == 0
    want = {tuple(r) for r in discharged.select(names).collect()}
    assert want and want <= {tuple(r) for r in now_open.select(names).collect()}
    scored = jobs.score_current_admissions(trained, tables | {"encounters": reopened}).collect()
    assert len(scored) == now_open.count() and all(0 <= r.READMISSION_RISK_SCORE <= 1 for r in scored)
    assert all(r.PREDICTED_READMISSION_CLASS == (r.READMISSION_RISK_SCORE > 0.5) for r in scored)


def test_drivers_have_a_row_per_feature_and_no_change_where_it_is_missing(spark, tables, trained):
    matrix, model = features.ml_feature_matrix(*tables.values()).cache(), training.load_model(trained)
    got = scoring.risk_score_drivers(matrix, model).toPandas()
    rows = {r.Encounter_Id: r for r in matrix.collect()}
    scores = {r.Encounter_Id: r.READMISSION_RISK_SCORE for r in scoring.score_encounters(matrix, model).collect()}
    assert len(got) == 19 * len(rows) == len(got[["Encounter_Id", "feature"]].drop_duplicates())
    assert (got.READMISSION_RISK_SCORE == got.Encounter_Id.map(scores)).all() and (got.Risk_Change != 0).any()
    missing = [rows[r.Encounter_Id][r.feature] is None or rows[r.Encounter_Id][r.feature] != rows[r.Encounter_Id][r.feature]
               for r in got.itertuples()]
    assert any(missing) and (got.Risk_Change[missing] == 0).all()
    # One visit by hand: the score of the same row with its age taken away.
    one = matrix.where("Age is not null").limit(1).cache()
    without = scoring.score_encounters(one.withColumn("Age", F.lit(None).cast("int")), model).first()
    row = got[(got.Encounter_Id == without.Encounter_Id) & (got.feature == "Age")].iloc[0]
    assert row.Score_Without_Feature == without.READMISSION_RISK_SCORE


def test_views_answer_by_name_and_are_replaced(spark, tables, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    first = views.register_feature_views(wh, tables).collect()
    assert [r.view_name for r in first] == sorted(views.FEATURE_VIEWS)
    for r in first:
        view = spark.sql(f"SELECT * FROM {r.view_name}")
        assert r.column_names == ",".join(view.columns) and r.row_count == view.count() > 0
    none = tables | {"encounters": tables["encounters"].limit(0)}
    second = views.register_feature_views(wh, none).collect()
    assert [r.column_names for r in second] == [r.column_names for r in first]
    assert spark.sql("SELECT count(*) FROM ml_feature_matrix").first()[0] == 0


def test_matrix_view_is_built_on_the_written_visits(spark, tables, tmp_path, monkeypatch):
    expected = features.ml_feature_matrix(*tables.values())
    monkeypatch.delattr(features, "readmission_base")  # visits are sequenced once, for their own view
    views.register_feature_views(Warehouse(spark, str(tmp_path)), tables)
    got = spark.table("ml_feature_matrix")
    assert got.columns == expected.columns and sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))
