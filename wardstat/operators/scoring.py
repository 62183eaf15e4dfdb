"""Batch scoring: model output to stored readmission predictions."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import vector_to_array
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.operators.keying import key_rows
from wardstat.operators.quality import table_row_counts
from wardstat.operators.reports import PREDICTION_COLUMNS
from wardstat.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, PREDICTIONS
from wardstat.sources.warehouse import Warehouse

PREDICTIONS_TABLE = "readmission_predictions"
ROW_COUNT_TABLE = "prediction_row_count"


def predicted_class(score_col: str = "READMISSION_RISK_SCORE", threshold: float = 0.5):
    """1 when the score is above ``threshold`` (a score of exactly 0.5 is 0)."""
    return F.when(F.col(score_col) > threshold, 1).otherwise(0).cast("int")


def risk(matrix: DataFrame, model: PipelineModel, score_col: str) -> DataFrame:
    """``matrix`` with the model's probability of readmission in ``score_col``."""
    scored = model.transform(matrix)
    return scored.select(*matrix.columns, vector_to_array("probability")[1].alias(score_col))


def score_encounters(matrix: DataFrame, model: PipelineModel, keep=()) -> DataFrame:
    """Score every matrix row with a fitted pipeline; ids stay on their own row.

    Columns named in ``keep`` follow the ids.
    """
    return risk(matrix, model, "READMISSION_RISK_SCORE").select(
        "Encounter_Id", "Patient_Id", *keep,
        predicted_class().alias("PREDICTED_READMISSION_CLASS"), "READMISSION_RISK_SCORE")


def risk_score_drivers(matrix: DataFrame, model: PipelineModel,
                       features=tuple(NUMERIC_FEATURES + CATEGORICAL_FEATURES)) -> DataFrame:
    """How much each feature's value raises or lowers the risk of each visit.

    Every visit is scored again once per feature with that feature missing, which the
    model's own preprocessing fills as it does in training.  ``Risk_Change`` is the
    score less that one: positive where the value raises the risk, 0 where it is
    missing anyway.  The rows never leave their partition.
    """
    scored = risk(matrix.select("Encounter_Id", *features), model, "READMISSION_RISK_SCORE")
    variants = scored.withColumn("feature", F.explode(F.array(*map(F.lit, features))))
    without = variants.select(
        "Encounter_Id", "feature", "READMISSION_RISK_SCORE",
        *[F.when(F.col("feature") != f, F.col(f)).alias(f) for f in features])
    return risk(without, model, "Score_Without_Feature").select(
        "Encounter_Id", "feature", "READMISSION_RISK_SCORE", "Score_Without_Feature",
        (F.col("READMISSION_RISK_SCORE") - F.col("Score_Without_Feature")).alias("Risk_Change"))


def enrich_predictions(scored: DataFrame, encounters: DataFrame,
                       model_version: str = "xgboost_v1") -> DataFrame:
    """Attach the visit's discharge time and the model version; rename ids for storage."""
    e = key_rows(encounters).select(F.col("Id").alias("_eid"), F.col("STOP").alias("DISCHARGE_DATE"))
    joined = scored.join(e, scored.Encounter_Id == e._eid, "left")
    return joined.select(F.col("Encounter_Id").alias("ENCOUNTER_ID"),
                         F.col("Patient_Id").alias("PATIENT_ID"),
                         F.col("PREDICTED_READMISSION_CLASS").cast("int"),
                         F.col("READMISSION_RISK_SCORE").cast("double"),
                         "DISCHARGE_DATE",
                         F.lit(model_version).alias("MODEL_VERSION")).select(*PREDICTION_COLUMNS)


def store_predictions(warehouse: Warehouse, enriched: DataFrame,
                      run_ts: dt.datetime | None = None) -> DataFrame:
    """Replace the stored predictions with ``enriched`` and return the stored rows.

    ``Prediction_Id`` continues above the largest id in any earlier version, also
    when the newest one was emptied; ids are
    assigned per partition without a global sort.  ``TIMESTAMP`` is one run
    time for all rows.  The new version becomes visible only once the write
    has committed, so a failure leaves the earlier table whole.  The number of
    stored rows goes to ``prediction_row_count``.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    versions = reversed(warehouse.committed_versions(PREDICTIONS_TABLE))
    highest = (warehouse.spark.read.parquet(v).agg(F.max("Prediction_Id")).first()[0] for v in versions)
    start = next((h for h in highest if h is not None), 0)
    rows = enriched.select(
        (F.lit(start + 1) + F.monotonically_increasing_id()).alias("Prediction_Id"),
        "ENCOUNTER_ID", "PATIENT_ID", "DISCHARGE_DATE", "PREDICTED_READMISSION_CLASS",
        "READMISSION_RISK_SCORE", "MODEL_VERSION",
        F.lit(run_ts).cast("timestamp").alias("TIMESTAMP"))
    rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in PREDICTIONS.fields])
    stored = warehouse.spark.read.parquet(warehouse.write(PREDICTIONS_TABLE, rows))
    warehouse.write(ROW_COUNT_TABLE, table_row_counts({PREDICTIONS_TABLE: stored}))
    return stored


def empty_predictions(spark) -> DataFrame:
    return spark.createDataFrame([], PREDICTIONS)
