"""Readmission models on MLlib: fitted preprocessing, logistic regression and
gradient-boosted trees.

The preprocessing statistics (training medians, means, population
deviations, modes and categories) are fitted with the aggregations of
:mod:`wardstat.operators.prepare` and frozen into a ``SQLTransformer``
statement, followed by stock ``StringIndexer``, ``OneHotEncoder`` and
``VectorAssembler`` stages.  A saved model therefore holds only standard
MLlib stages and scores identically after reloading.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from wardstat.operators import prepare
from wardstat.schemas import LABEL
from wardstat.session import checkpoint_dir

FEATURES = "features"
# Training rows in one partition at least.  A fit runs hundreds of short jobs over the
# same rows, and each of them pays for every partition.
PARTITION_ROWS = 10_000
# The same for logistic regression.  It passes over a row much faster, and from seven
# partitions on each of its passes adds up the gradients in a stage of their own.
LOGISTIC_PARTITION_ROWS = 100_000


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_double(value: float) -> str:
    return f"CAST('{float(value)!r}' AS DOUBLE)"


class FittedPreprocessing:
    """Training statistics and the stages that apply them."""

    def __init__(self, numeric, categorical, medians, scaling, modes, categories, stages):
        self.numeric, self.categorical = numeric, categorical
        self.medians, self.scaling, self.modes = medians, scaling, modes
        self.categories = categories
        self.stages = stages

    def slot_names(self) -> list[str]:
        names = list(self.numeric)
        for f in self.categorical:
            names += [f"{f}={c}" for c in self.categories.get(f, [])]
        return names


def fit_preprocessing(train: DataFrame, numeric: list[str], categorical: list[str]) -> FittedPreprocessing:
    """Fit imputation, scaling and encoding on training rows only."""
    medians = prepare.as_dict(prepare.fit_medians(train, numeric), "median") if numeric else {}
    numeric = [f for f in numeric if f in medians]
    imputed = prepare.impute_median(train, medians, features=numeric)
    scaling = prepare.as_dict(prepare.fit_scaling(imputed, numeric), "mean", "scale") if numeric else {}
    modes = prepare.as_dict(prepare.fit_modes(train, categorical), "mode") if categorical else {}
    num_exprs = []
    for f in numeric:
        mean, scale = scaling[f]
        filled = (f"coalesce(nanvl(CAST(`{f}` AS DOUBLE), CAST(NULL AS DOUBLE)), "
                  f"{_sql_double(medians[f])})")
        num_exprs.append(f"({filled} - {_sql_double(mean)}) / {_sql_double(scale)} AS `_num_{f}`")
    # Categories get a one-character prefix: MLlib attribute names may not be
    # empty, and a shared prefix keeps the code-point order of the values.
    cat_exprs = [f"concat('=', coalesce(`{f}`, {_sql_string(modes[f])})) AS `_cat_{f}`" if f in modes
                 else f"concat('=', `{f}`) AS `_cat_{f}`" for f in categorical]
    statement = "SELECT *, " + ", ".join(num_exprs + cat_exprs) + " FROM __THIS__"
    sql = SQLTransformer(statement=statement)
    stages = [sql]
    cats = {}
    if categorical:
        indexer = StringIndexer(inputCols=[f"_cat_{f}" for f in categorical],
                                outputCols=[f"_idx_{f}" for f in categorical],
                                stringOrderType="alphabetAsc", handleInvalid="keep")
        fitted_indexer = indexer.fit(sql.transform(train))
        for f, labels in zip(categorical, fitted_indexer.labelsArray):
            cats[f] = [label[1:] for label in labels]
        encoder = OneHotEncoder(inputCols=[f"_idx_{f}" for f in categorical],
                                outputCols=[f"_oh_{f}" for f in categorical], dropLast=True)
        stages += [fitted_indexer, encoder]
    assembler = VectorAssembler(
        inputCols=[f"_num_{f}" for f in numeric] + [f"_oh_{f}" for f in categorical],
        outputCol=FEATURES, handleInvalid="keep")
    stages.append(assembler)
    fitted = Pipeline(stages=stages).fit(train)
    return FittedPreprocessing(numeric, categorical, medians, scaling, modes, cats, fitted.stages)


def logistic_regression(n_train: int, weight_col: str = "balanced_weight",
                        max_iter: int = 1000) -> LogisticRegression:
    """L2 logistic regression with C = 1: ``sum w * logloss + |w|^2 / 2``.

    MLlib minimises ``sum w * logloss / W + regParam * |w|^2 / 2`` where ``W``
    is the total weight; balanced weights sum to ``n_train``, so
    ``regParam = 1 / n_train`` gives the same minimum.  The intercept is not
    penalised and inputs are already standardised.
    """
    return LogisticRegression(featuresCol=FEATURES, labelCol=LABEL, weightCol=weight_col,
                              maxIter=max_iter, regParam=1.0 / max(n_train, 1), elasticNetParam=0.0,
                              standardization=False, fitIntercept=True, tol=1e-9)


def boosted_trees(weight_col: str = "boosted_weight", trees: int = 100, depth: int = 5,
                  rate: float = 0.1, seed: int = 42, max_bins: int = 256) -> GBTClassifier:
    """Log-loss gradient boosting with up-weighted positives."""
    return GBTClassifier(featuresCol=FEATURES, labelCol=LABEL, weightCol=weight_col,
                         maxIter=trees, maxDepth=depth, stepSize=rate, seed=seed, maxBins=max_bins,
                         lossType="logistic")


def in_large_partitions(rows: DataFrame, count: int, least: int = PARTITION_ROWS) -> DataFrame:
    """``rows``, ``count`` of them, in partitions of at least about ``least``."""
    return rows.coalesce(max(1, math.ceil(count / least)))


def fit_model(train_weighted: DataFrame, prep: FittedPreprocessing, estimator) -> PipelineModel:
    """Preprocessing plus a fitted classifier, as one saveable ``PipelineModel``.

    The vectors are checkpointed: every task of a fit carries the whole lineage of its
    input, which for preprocessed rows takes longer to unpack than a pass over them.
    """
    checkpoint_dir(train_weighted.sparkSession)
    prepared = PipelineModel(stages=prep.stages).transform(train_weighted)
    vectors = prepared.select(*[c for c in prepared.columns if c in (FEATURES, LABEL, *prepare.WEIGHTS)])
    least = LOGISTIC_PARTITION_ROWS if isinstance(estimator, LogisticRegression) else PARTITION_ROWS
    model = estimator.fit(in_large_partitions(vectors, train_weighted.count(), least).checkpoint())
    return PipelineModel(stages=list(prep.stages) + [model])


def positive_probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("score", vector_to_array("probability")[1])


def logistic_coefficients(spark, model: PipelineModel, prep: FittedPreprocessing) -> DataFrame:
    """``slot, slot_name, coefficient`` with the intercept as slot -1."""
    lr = model.stages[-1]
    names = prep.slot_names()
    rows = [(-1, "(intercept)", float(lr.intercept))]
    rows += [(i, names[i], float(c)) for i, c in enumerate(lr.coefficients.toArray())]
    return spark.createDataFrame(rows, "slot int, slot_name string, coefficient double")
