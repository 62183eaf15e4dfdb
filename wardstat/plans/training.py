"""Training job: both readmission models on one stratified split.

1. Materialise the feature matrix once (a written table cuts its lineage).
2. Split 80/20 by class with exact sizes (seeded hash, partition-independent).
3. Fit preprocessing on training rows only; add class weights.
4. Fit class-balanced L2 logistic regression and boosted trees with
   up-weighted positives.
5. Score the test rows and compute ROC-AUC, recall at 0.5 and the
   trapezoidal PR-AUC.
6. Save both fitted pipelines and the metrics (JSON) under new versioned
   folders, and record them in the ``model_registry`` table.
"""

from __future__ import annotations

import json
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.operators import metrics, models, prepare
from wardstat.schemas import LABEL
from wardstat.session import side_by_side
from wardstat.sources.warehouse import Warehouse, new_run_id

MATRIX_TABLE = "ml_feature_matrix"
REGISTRY_TABLE = "model_registry"
LOGISTIC = "logistic_regression"
BOOSTED = "boosted_trees"


def evaluate(scored: DataFrame) -> dict:
    """ROC-AUC, recall at 0.5 and PR-AUC of ``score`` against ``label``."""
    s = scored.select("score", F.col(LABEL).alias("label")).cache()
    try:
        return {"roc_auc": metrics.roc_auc(s).first()[0],
                "recall": metrics.recall_at_threshold(s).first()[0],
                "pr_auc": metrics.pr_auc(s).first()[0]}
    finally:
        s.unpersist()


def model_comparison(spark: SparkSession, matrix: DataFrame, warehouse: Warehouse,
                     trees: int = 100, seed: int = 42, test_size: float = 0.2) -> DataFrame:
    """Fit, evaluate and save both models; returns ``model, roc_auc, recall, pr_auc``."""
    run = new_run_id()
    stored = spark.read.parquet(warehouse.write(MATRIX_TABLE, matrix, run))
    numeric, categorical = prepare.feature_roles(stored)
    split = models.in_large_partitions(
        prepare.stratified_split(stored, LABEL, "Encounter_Id", test_size, seed), stored.count()).cache()
    train = prepare.class_weights(split.where(F.col("split") == "train")).cache()
    test = split.where(F.col("split") == "test")
    n_train = train.count()
    prep = models.fit_preprocessing(train, numeric, categorical)
    estimators = {LOGISTIC: models.logistic_regression(n_train),
                  BOOSTED: models.boosted_trees(trees=trees, seed=seed)}

    def fit(name: str) -> tuple[str, dict]:
        fitted = models.fit_model(train, prep, estimators[name])
        path = f"{warehouse.root}/models/{name}/v={run}"
        fitted.write().save(path)
        return path, evaluate(models.positive_probability(fitted.transform(test)))

    results, registry = [], []
    for name, (path, scores) in zip(estimators, side_by_side(spark, [partial(fit, name) for name in estimators])):
        results.append((name, scores["roc_auc"], scores["recall"], scores["pr_auc"]))
        registry.append((name, path, run, json.dumps(scores)))
    out = spark.createDataFrame(results, "model string, roc_auc double, recall double, pr_auc double")
    out.coalesce(1).write.json(f"{warehouse.root}/metrics/v={run}")
    warehouse.write(REGISTRY_TABLE, spark.createDataFrame(
        registry, "model string, path string, run string, metrics string").coalesce(1), run)
    split.unpersist()
    train.unpersist()
    return out


def latest_model_path(warehouse: Warehouse, name: str = BOOSTED) -> str | None:
    reg = warehouse.read(REGISTRY_TABLE)
    if reg is None:
        return None
    row = reg.where(F.col("model") == name).orderBy(F.col("run").desc()).first()
    return row["path"] if row else None


def load_model(warehouse: Warehouse, name: str = BOOSTED) -> PipelineModel:
    """The newest saved model with its preprocessing."""
    path = latest_model_path(warehouse, name)
    if path is None:
        raise FileNotFoundError(f"no saved {name} model; run the training job first")
    return PipelineModel.load(path)
