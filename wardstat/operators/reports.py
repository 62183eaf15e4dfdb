"""Risk reports over stored predictions.

Predictions carry ``ENCOUNTER_ID, PATIENT_ID, PREDICTED_READMISSION_CLASS,
READMISSION_RISK_SCORE, DISCHARGE_DATE, MODEL_VERSION``.  Reports join them
to keyed encounters and patients for context.  Averages are computed from
exact decimal sums and rounded half away from zero to 4 decimals; ordering
uses the unrounded averages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.numbers import rounded_mean
from wardstat.functions.time import month_key
from wardstat.operators.keying import key_rows
from wardstat.operators.sql_common import (KEYED_CTES, sql_decimal_mean_rounded,
                                           sql_ratio_rounded)
from wardstat.schemas import LABEL

SCORE = "READMISSION_RISK_SCORE"
CLASS = "PREDICTED_READMISSION_CLASS"
PREDICTION_COLUMNS = ["ENCOUNTER_ID", "PATIENT_ID", CLASS, SCORE, "DISCHARGE_DATE", "MODEL_VERSION"]
ROSTER_COLUMNS = ["ENCOUNTER_ID", "PATIENT_ID", "DISCHARGE_DATE", CLASS, SCORE, "MODEL_VERSION",
                  "ENCOUNTERCLASS", "REASONCODE", "GENDER", "RACE", "COUNTY"]

# Exact type for summing probabilities.
SCORE_DECIMAL = "decimal(38,18)"


def _risk_aggs():
    return [F.count(F.lit(1)).alias("Total_Encounters"),
            F.sum(F.col(SCORE).cast(SCORE_DECIMAL)).alias("_score_sum"),
            F.count(SCORE).alias("_score_n"),
            F.sum(F.col(CLASS).cast("long")).alias("_class_sum"),
            F.count(CLASS).alias("_class_n")]


def _mean_score():
    return rounded_mean(F.col("_score_sum"), F.col("_score_n"), 4).alias("Avg_Risk_Score")


def _mean_class():
    return rounded_mean(F.col("_class_sum").cast("decimal(38,0)"), F.col("_class_n"), 4).alias(
        "Predicted_Readmit_Rate")


def _raw_mean():
    return (F.col("_score_sum").cast("decimal(38,18)") / F.col("_score_n").cast("decimal(20,0)"))


def high_risk_roster(predictions: DataFrame, encounters: DataFrame, patients: DataFrame,
                     threshold: float = 0.80, limit: int | None = None) -> DataFrame:
    """Predictions at or above ``threshold`` with visit and demographic context."""
    risky = predictions.where(F.col(SCORE) >= threshold)
    e = key_rows(encounters).select(F.col("Id").alias("_eid"), "ENCOUNTERCLASS", "REASONCODE")
    p = key_rows(patients).select(F.col("Id").alias("_pid"), "GENDER", "RACE", "COUNTY")
    joined = (risky.join(e, risky.ENCOUNTER_ID == e._eid, "left")
              .join(p, risky.PATIENT_ID == p._pid, "left"))
    ordered = joined.orderBy(F.col(SCORE).desc(), F.col("DISCHARGE_DATE").desc_nulls_last(),
                             F.col("ENCOUNTER_ID").asc())
    if limit is not None:
        ordered = ordered.limit(limit)
    return ordered.select(*[F.round(SCORE, 4).cast("double").alias(SCORE) if c == SCORE else c
                            for c in ROSTER_COLUMNS])


def risk_band(score_col=SCORE, high: float = 0.80, medium: float = 0.50):
    """'High Risk', 'Medium Risk' or 'Low Risk' with inclusive lower bounds (NULL is low)."""
    s = F.col(score_col)
    return (F.when(s >= high, "High Risk").when(s >= medium, "Medium Risk")
            .otherwise("Low Risk"))


def risk_buckets(predictions: DataFrame, high: float = 0.80, medium: float = 0.50) -> DataFrame:
    """Predictions and mean score per risk band."""
    g = predictions.groupBy(risk_band(SCORE, high, medium).alias("Risk_Bucket")).agg(*_risk_aggs())
    order = (F.when(F.col("Risk_Bucket") == "High Risk", 0)
             .when(F.col("Risk_Bucket") == "Medium Risk", 1).otherwise(2))
    return (g.orderBy(order)
            .select("Risk_Bucket", F.col("Total_Encounters").alias("Encounter_Count"), _mean_score()))


def monthly_risk_trend(predictions: DataFrame) -> DataFrame:
    """Predictions, mean score and predicted readmission rate per UTC month of discharge."""
    g = (predictions.where(F.col("DISCHARGE_DATE").isNotNull())
         .groupBy(month_key("DISCHARGE_DATE").alias("Discharge_Month")).agg(*_risk_aggs()))
    return (g.orderBy("Discharge_Month")
            .select("Discharge_Month", "Total_Encounters", _mean_score(), _mean_class()))


def risk_by_encounter_class(predictions: DataFrame, encounters: DataFrame) -> DataFrame:
    """Predictions, mean score and predicted readmissions per encounter class, riskiest first."""
    e = key_rows(encounters).select(F.col("Id").alias("_eid"), "ENCOUNTERCLASS")
    g = (predictions.join(e, predictions.ENCOUNTER_ID == e._eid, "inner")
         .groupBy("ENCOUNTERCLASS").agg(*_risk_aggs()))
    return (g.orderBy(_raw_mean().desc(), F.col("ENCOUNTERCLASS").asc_nulls_first())
            .select("ENCOUNTERCLASS", "Total_Encounters", _mean_score(),
                    F.col("_class_sum").cast("long").alias("Predicted_Readmissions"), _mean_class()))


def risk_by_county(predictions: DataFrame, patients: DataFrame) -> DataFrame:
    """Predictions, mean score and predicted readmission rate per county, riskiest first."""
    p = key_rows(patients).select(F.col("Id").alias("_pid"), "COUNTY")
    g = (predictions.join(p, predictions.PATIENT_ID == p._pid, "inner")
         .groupBy("COUNTY").agg(*_risk_aggs()))
    return (g.orderBy(_raw_mean().desc(), F.col("COUNTY").asc_nulls_first())
            .select("COUNTY", "Total_Encounters", _mean_score(), _mean_class()))


def risk_by_reason_code(predictions: DataFrame, encounters: DataFrame, min_count: int = 10,
                        limit: int | None = None) -> DataFrame:
    """Per admission reason with at least ``min_count`` predictions, riskiest first."""
    e = (key_rows(encounters).where(F.col("REASONCODE").isNotNull())
         .select(F.col("Id").alias("_eid"), "REASONCODE"))
    g = (predictions.join(e, predictions.ENCOUNTER_ID == e._eid, "inner")
         .groupBy("REASONCODE").agg(*_risk_aggs())
         .where(F.col("Total_Encounters") >= min_count))
    out = (g.orderBy(_raw_mean().desc(), F.col("REASONCODE").asc())
           .select("REASONCODE", "Total_Encounters", _mean_score(), _mean_class()))
    return out.limit(limit) if limit is not None else out


def actual_vs_predicted(predictions: DataFrame, matrix: DataFrame) -> DataFrame:
    """One-row confusion matrix of predicted class against the observed label."""
    m = matrix.select(F.col("Encounter_Id").alias("_eid"), LABEL)
    j = predictions.join(m, predictions.ENCOUNTER_ID == m._eid, "inner")
    y, yhat = F.col(LABEL), F.col(CLASS)
    return j.agg(F.count(F.lit(1)).alias("Total_Records"),
                 F.count_if(y == 1).alias("Actual_Positives"),
                 F.count_if(yhat == 1).alias("Predicted_Positives"),
                 F.count_if((y == 1) & (yhat == 1)).alias("True_Positives"),
                 F.count_if((y != 1) & (yhat == 1)).alias("False_Positives"),
                 F.count_if((y == 1) & (yhat != 1)).alias("False_Negatives"),
                 F.count_if((y != 1) & (yhat != 1)).alias("True_Negatives"))


def risk_calibration(predictions: DataFrame, matrix: DataFrame, bins: int = 10) -> DataFrame:
    """Mean predicted risk against the observed readmission rate per score bin.

    Scores fall into ``bins`` equal-width bins of [0, 1] (a score of 1 joins
    the top bin), so no global ordering is needed; rows without a score or
    without a matrix label are left out.
    """
    m = matrix.select(F.col("Encounter_Id").alias("_eid"), LABEL)
    j = (predictions.where(F.col(SCORE).isNotNull())
         .join(m, predictions.ENCOUNTER_ID == m._eid, "inner"))
    score_bin = F.least(F.floor(F.col(SCORE) * bins), F.lit(bins - 1)).cast("int")
    g = j.groupBy(score_bin.alias("Score_Bin")).agg(
        F.count(F.lit(1)).alias("Total_Encounters"),
        F.sum(F.col(SCORE).cast(SCORE_DECIMAL)).alias("_score_sum"),
        F.count(SCORE).alias("_score_n"),
        F.sum(F.col(LABEL).cast("long")).alias("_label_sum"))
    return (g.orderBy("Score_Bin")
            .select("Score_Bin",
                    (F.col("Score_Bin") / F.lit(float(bins))).alias("Bin_Lower"),
                    ((F.col("Score_Bin") + 1) / F.lit(float(bins))).alias("Bin_Upper"),
                    "Total_Encounters", _mean_score(),
                    rounded_mean(F.col("_label_sum").cast("decimal(38,0)"), F.col("Total_Encounters"), 4)
                    .alias("Observed_Readmit_Rate")))


def predictions_sample(predictions: DataFrame, n: int = 200) -> DataFrame:
    """The first ``n`` predictions in patient, discharge and visit order (not random)."""
    return (predictions.orderBy(F.col("PATIENT_ID").asc(), F.col("DISCHARGE_DATE").asc_nulls_first(),
                                F.col("ENCOUNTER_ID").asc())
            .limit(n).select(*PREDICTION_COLUMNS))


# ---------------------------------------------------------------- reference SQL
# Statements over ``predictions`` plus the raw tables; they begin with the
# keyed-parent CTEs so that further CTEs can be prepended.


_SCORE_DEC = "CAST(CAST(READMISSION_RISK_SCORE AS VARCHAR) AS DECIMAL(38, 10))"


def _mean4(expr_sum: str, n: str) -> str:
    return sql_decimal_mean_rounded(expr_sum, n, 4, scale_digits=10)


HIGH_RISK_ROSTER_SQL = f"""
WITH {KEYED_CTES}
SELECT r.ENCOUNTER_ID, r.PATIENT_ID, r.DISCHARGE_DATE, r.PREDICTED_READMISSION_CLASS,
       round(r.READMISSION_RISK_SCORE, 4) AS READMISSION_RISK_SCORE, r.MODEL_VERSION,
       e.ENCOUNTERCLASS, e.REASONCODE, p.GENDER, p.RACE, p.COUNTY
FROM predictions r
LEFT JOIN keyed_encounters e ON r.ENCOUNTER_ID = e.Id
LEFT JOIN keyed_patients p ON r.PATIENT_ID = p.Id
WHERE r.READMISSION_RISK_SCORE >= 0.80
ORDER BY r.READMISSION_RISK_SCORE DESC, r.DISCHARGE_DATE DESC NULLS LAST, r.ENCOUNTER_ID ASC
"""

RISK_BUCKETS_SQL = f"""
WITH {KEYED_CTES},
b AS (SELECT CASE WHEN READMISSION_RISK_SCORE >= 0.80 THEN 'High Risk'
                  WHEN READMISSION_RISK_SCORE >= 0.50 THEN 'Medium Risk' ELSE 'Low Risk' END AS Risk_Bucket,
             {_SCORE_DEC} AS s FROM predictions)
SELECT Risk_Bucket, count(*) AS Encounter_Count, {_mean4('sum(s)', 'count(s)')} AS Avg_Risk_Score
FROM b GROUP BY Risk_Bucket
ORDER BY CASE Risk_Bucket WHEN 'High Risk' THEN 0 WHEN 'Medium Risk' THEN 1 ELSE 2 END
"""

MONTHLY_RISK_TREND_SQL = f"""
WITH {KEYED_CTES},
m AS (SELECT strftime(DATE '1970-01-01' + CAST(floor(epoch_us(DISCHARGE_DATE) / 86400000000.0) AS INTEGER),
                      '%Y-%m') AS Discharge_Month,
             {_SCORE_DEC} AS s, PREDICTED_READMISSION_CLASS AS c
      FROM predictions WHERE DISCHARGE_DATE IS NOT NULL)
SELECT Discharge_Month, count(*) AS Total_Encounters,
       {_mean4('sum(s)', 'count(s)')} AS Avg_Risk_Score,
       {sql_ratio_rounded('sum(c)', 'count(c)', 4)} AS Predicted_Readmit_Rate
FROM m GROUP BY Discharge_Month ORDER BY Discharge_Month
"""

RISK_BY_ENCOUNTER_CLASS_SQL = f"""
WITH {KEYED_CTES},
j AS (SELECT e.ENCOUNTERCLASS, {_SCORE_DEC} AS s, r.PREDICTED_READMISSION_CLASS AS c
      FROM predictions r JOIN keyed_encounters e ON r.ENCOUNTER_ID = e.Id)
SELECT ENCOUNTERCLASS, count(*) AS Total_Encounters, {_mean4('sum(s)', 'count(s)')} AS Avg_Risk_Score,
       CAST(sum(c) AS BIGINT) AS Predicted_Readmissions,
       {sql_ratio_rounded('sum(c)', 'count(c)', 4)} AS Predicted_Readmit_Rate
FROM j GROUP BY ENCOUNTERCLASS
ORDER BY sum(s) / count(s) DESC, ENCOUNTERCLASS ASC NULLS FIRST
"""

RISK_BY_COUNTY_SQL = f"""
WITH {KEYED_CTES},
j AS (SELECT p.COUNTY, {_SCORE_DEC} AS s, r.PREDICTED_READMISSION_CLASS AS c
      FROM predictions r JOIN keyed_patients p ON r.PATIENT_ID = p.Id)
SELECT COUNTY, count(*) AS Total_Encounters, {_mean4('sum(s)', 'count(s)')} AS Avg_Risk_Score,
       {sql_ratio_rounded('sum(c)', 'count(c)', 4)} AS Predicted_Readmit_Rate
FROM j GROUP BY COUNTY ORDER BY sum(s) / count(s) DESC, COUNTY ASC NULLS FIRST
"""

RISK_BY_REASON_CODE_SQL = f"""
WITH {KEYED_CTES},
j AS (SELECT e.REASONCODE, {_SCORE_DEC} AS s, r.PREDICTED_READMISSION_CLASS AS c
      FROM predictions r JOIN keyed_encounters e ON r.ENCOUNTER_ID = e.Id
      WHERE e.REASONCODE IS NOT NULL)
SELECT REASONCODE, count(*) AS Total_Encounters, {_mean4('sum(s)', 'count(s)')} AS Avg_Risk_Score,
       {sql_ratio_rounded('sum(c)', 'count(c)', 4)} AS Predicted_Readmit_Rate
FROM j GROUP BY REASONCODE HAVING count(*) >= 10
ORDER BY sum(s) / count(s) DESC, REASONCODE ASC
"""

ACTUAL_VS_PREDICTED_SQL = f"""
WITH {KEYED_CTES}
SELECT count(*) AS Total_Records,
       count(*) FILTER (WHERE m.Target_Readmitted_30D = 1) AS Actual_Positives,
       count(*) FILTER (WHERE r.PREDICTED_READMISSION_CLASS = 1) AS Predicted_Positives,
       count(*) FILTER (WHERE m.Target_Readmitted_30D = 1 AND r.PREDICTED_READMISSION_CLASS = 1)
           AS True_Positives,
       count(*) FILTER (WHERE m.Target_Readmitted_30D <> 1 AND r.PREDICTED_READMISSION_CLASS = 1)
           AS False_Positives,
       count(*) FILTER (WHERE m.Target_Readmitted_30D = 1 AND r.PREDICTED_READMISSION_CLASS <> 1)
           AS False_Negatives,
       count(*) FILTER (WHERE m.Target_Readmitted_30D <> 1 AND r.PREDICTED_READMISSION_CLASS <> 1)
           AS True_Negatives
FROM predictions r JOIN ml_feature_matrix m ON r.ENCOUNTER_ID = m.Encounter_Id
"""

PREDICTIONS_SAMPLE_SQL = f"""
WITH {KEYED_CTES}
SELECT ENCOUNTER_ID, PATIENT_ID, PREDICTED_READMISSION_CLASS, READMISSION_RISK_SCORE,
       DISCHARGE_DATE, MODEL_VERSION
FROM predictions
ORDER BY PATIENT_ID ASC, DISCHARGE_DATE ASC NULLS FIRST, ENCOUNTER_ID ASC
LIMIT 200
"""

RISK_CALIBRATION_SQL = f"""
WITH {KEYED_CTES},
j AS (SELECT CAST(least(floor(r.READMISSION_RISK_SCORE * 10), 9) AS INTEGER) AS Score_Bin,
             {_SCORE_DEC.replace('READMISSION_RISK_SCORE', 'r.READMISSION_RISK_SCORE')} AS s,
             m.Target_Readmitted_30D AS y
      FROM predictions r JOIN ml_feature_matrix m ON r.ENCOUNTER_ID = m.Encounter_Id
      WHERE r.READMISSION_RISK_SCORE IS NOT NULL)
SELECT Score_Bin, Score_Bin / 10.0 AS Bin_Lower, (Score_Bin + 1) / 10.0 AS Bin_Upper,
       count(*) AS Total_Encounters, {_mean4('sum(s)', 'count(s)')} AS Avg_Risk_Score,
       {sql_ratio_rounded('sum(y)', 'count(*)', 4)} AS Observed_Readmit_Rate
FROM j GROUP BY Score_Bin ORDER BY Score_Bin
"""
