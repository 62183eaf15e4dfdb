"""The long-form vector equals the saved pipeline's vector; preview rows are
matrix rows; batch scoring replaces predictions with one row per matrix row."""

# All rows come from the small test tables; nothing here is real patient data.

from types import SimpleNamespace

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from helpers import rows
from wardstat import queries
from wardstat.operators import features, models, prepare
from wardstat.plans import jobs, training
from wardstat.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from wardstat.sources.tables import read_tables
from wardstat.sources.warehouse import Warehouse


def _matrix(spark, folder):
    t = read_tables(spark, folder)
    return features.ml_feature_matrix(t["patients"], t["encounters"], t["conditions"],
                                      t["observations"], t["medications"]).cache()


def test_preview_rows_are_matrix_rows(spark, small_dir):
    m = _matrix(spark, small_dir)
    preview = features.feature_preview(m).toPandas()
    assert len(preview) == 10
    all_rows = set(rows(m.toPandas()))
    assert set(rows(preview)) <= all_rows


def test_long_form_vector_matches_pipeline(spark, data_dir):
    m = _matrix(spark, data_dir)
    split = m.withColumn("split", F.when(F.substring("Encounter_Id", -1, 1).isin("0", "1", "2", "3"),
                                         "test").otherwise("train"))
    train = split.where("split = 'train'")
    medians = prepare.as_dict(prepare.fit_medians(train), "median")
    feats = [f for f in NUMERIC_FEATURES if f in medians]
    imputed = prepare.impute_median(split, medians, features=feats)
    scaled = prepare.standard_scale(imputed, prepare.fit_scaling(
        imputed.join(train.select("Encounter_Id"), "Encounter_Id", "left_semi"), feats))
    cat = prepare.impute_most_frequent(split, prepare.fit_modes(train))
    cats = prepare.fit_categories(cat.join(train.select("Encounter_Id"), "Encounter_Id", "left_semi"))
    long = prepare.assemble_long(scaled, feats, prepare.one_hot_encode(cat, cats), cats)

    prep = models.fit_preprocessing(train, feats, list(CATEGORICAL_FEATURES))
    vec = (PipelineModel(stages=prep.stages).transform(split)
           .select("Encounter_Id", F.posexplode(vector_to_array("features")).alias("slot", "v")))
    joined = long.join(vec, ["Encounter_Id", "slot"], "full_outer")
    assert joined.where(F.col("value").isNull() | F.col("v").isNull()).count() == 0
    assert joined.where(F.abs(F.col("value") - F.col("v")) > 1e-9).count() == 0
    names = {r.slot: r.slot_name for r in long.select("slot", "slot_name").distinct().collect()}
    assert [names[i] for i in range(len(names))] == prep.slot_names()


def test_batch_scoring_replaces_predictions(spark, small_dir, tmp_path):
    m = _matrix(spark, small_dir)
    t = read_tables(spark, small_dir)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for name in ("encounters", "patients"):
        wh.write(name, t[name])
    metrics = {r.model: r for r in training.model_comparison(spark, m, wh, trees=5).collect()}
    assert set(metrics) == {"logistic_regression", "boosted_trees"}
    assert all(0.0 <= r.roc_auc <= 1.0 for r in metrics.values())
    first = jobs.batch_score_predictions(spark, wh, matrix=m)
    second = jobs.batch_score_predictions(spark, wh, matrix=m)
    n = m.count()
    assert first.count() == second.count() == n
    assert second.select("ENCOUNTER_ID").distinct().count() == n
    assert second.agg(F.min("Prediction_Id")).first()[0] > first.agg(F.max("Prediction_Id")).first()[0]
    bad = second.where((F.col("READMISSION_RISK_SCORE") < 0) | (F.col("READMISSION_RISK_SCORE") > 1)
                       | (F.col("PREDICTED_READMISSION_CLASS")
                          != (F.col("READMISSION_RISK_SCORE") > 0.5).cast("int")))
    assert bad.count() == 0
    same = first.select("ENCOUNTER_ID", F.col("READMISSION_RISK_SCORE").alias("a")).join(
        second.select("ENCOUNTER_ID", F.col("READMISSION_RISK_SCORE").alias("b")), "ENCOUNTER_ID")
    assert same.where(F.col("a") != F.col("b")).count() == 0


def test_scoring_reads_the_matrix_that_training_stored(spark, small_dir, tmp_path, monkeypatch):
    m, t = _matrix(spark, small_dir), read_tables(spark, small_dir)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for name, table in (("encounters", t["encounters"]), ("patients", t["patients"]), (training.MATRIX_TABLE, m)):
        wh.write(name, table)
    model = SimpleNamespace(transform=lambda df: df.withColumn("probability", array_to_vector(F.array(F.lit(0.25), F.lit(0.75)))))
    monkeypatch.setattr(queries, "_trained_warehouse", lambda *_: wh)
    monkeypatch.setattr(training, "load_model", lambda *_: model)
    monkeypatch.delattr(queries, "matrix")
    ids = {r[0] for r in m.select("Encounter_Id").collect()}
    for query, copies in ((queries.score_encounters, 1), (queries.batch_score_predictions, 1), (queries.risk_score_drivers, 19)):
        scored = query(spark, small_dir)
        id_col = next(c for c in scored.columns if c.lower() == "encounter_id")
        found = [r[0] for r in scored.select(id_col).collect()]
        assert len(found) == copies * len(ids) and set(found) == ids
