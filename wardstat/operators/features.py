"""The model-ready feature matrix and the summaries built on it.

One row per discharged acute visit of a known patient: demographics, age at
admission, visit history, comorbidities at admission, vitals, distinct
drugs and the 30-day readmission label (column order in
:data:`wardstat.schemas.FEATURE_MATRIX_COLUMNS`).

The matrix is driven from one cohort frame (the labelled visits) instead of
re-reading encounters per feature.  Comorbidities are swept along each
patient's timeline with the visit rows carried through the sweep, vitals
and drugs are reduced to one row per visit before joining, and counts and
flags default to 0 while vitals stay NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.numbers import rate_pct, rounded_mean
from wardstat.functions.time import age_years
from wardstat.operators.conditions import CONDITION_FLAGS, active_conditions
from wardstat.operators.keying import key_rows
from wardstat.operators.medications import distinct_drugs_by_encounter
from wardstat.operators.observations import SQL_LENIENT_NUMBER, vitals_by_encounter
from wardstat.operators.prepare import exact_medians
from wardstat.operators.visits import SEQUENCED_CTE, open_visits, readmission_base
from wardstat.operators.sql_common import (KEYED_CTES, sql_days, sql_ratio_rounded,
                                           sql_utc_date)
from wardstat.schemas import FEATURE_MATRIX, LABEL, NUMERIC_FEATURES

_BASE_COLUMNS = ["PATIENT", "START", "ENCOUNTERCLASS", "REASONCODE", "Length_Of_Stay",
                 "Prior_Visits", "Days_To_Readmission", "TOTAL_CLAIM_COST",
                 "Target_Readmitted_30D"]


def visit_features(base: DataFrame, patients: DataFrame, conditions: DataFrame,
                   observations: DataFrame, medications: DataFrame, keep=()) -> DataFrame:
    """The 23 matrix columns for the visits in ``base``, then its columns named in ``keep``.

    ``base`` has the columns of :func:`wardstat.operators.visits.readmission_base`.
    Visits of unknown patients are left out.
    """
    with_conditions = active_conditions(base, conditions, id_col="Encounter_Id",
                                        payload=_BASE_COLUMNS + [c for c in keep if c not in _BASE_COLUMNS])
    vitals = vitals_by_encounter(observations)
    drugs = distinct_drugs_by_encounter(medications)
    people = key_rows(patients).select(
        F.col("Id").alias("Patient_Id"), "BIRTHDATE", "GENDER", "RACE", "ETHNICITY", "COUNTY",
        "HEALTHCARE_EXPENSES", "HEALTHCARE_COVERAGE")
    m = (with_conditions
         .join(people, with_conditions.PATIENT == people.Patient_Id, "inner")
         .join(vitals, F.col("Encounter_Id") == vitals.ENCOUNTER, "left").drop("ENCOUNTER")
         .join(drugs, F.col("Encounter_Id") == drugs.ENCOUNTER, "left").drop("ENCOUNTER"))
    return m.select(
        "Encounter_Id", "Patient_Id", "GENDER", "RACE", "ETHNICITY", "COUNTY",
        age_years("BIRTHDATE", "START").alias("Age"),
        "ENCOUNTERCLASS", "REASONCODE", "Length_Of_Stay", "Prior_Visits", "Days_To_Readmission",
        "TOTAL_CLAIM_COST",
        F.col("Active_Conditions_Count").alias("Active_Conditions"),
        *[F.col(col) for col, _ in CONDITION_FLAGS],
        "Avg_Systolic_BP", "Discharge_BMI",
        F.coalesce("Unique_Medications_Prescribed", F.lit(0)).cast("long")
        .alias("Unique_Medications_Prescribed"),
        "HEALTHCARE_EXPENSES", "HEALTHCARE_COVERAGE", "Target_Readmitted_30D", *keep,
    )


def ml_feature_matrix(patients: DataFrame, encounters: DataFrame, conditions: DataFrame,
                      observations: DataFrame, medications: DataFrame, keep=()) -> DataFrame:
    """The 23-column feature matrix (see module docstring); ``keep`` as in :func:`visit_features`."""
    return visit_features(readmission_base(encounters), patients, conditions, observations,
                          medications, keep)


def open_visit_features(patients: DataFrame, encounters: DataFrame, conditions: DataFrame,
                        observations: DataFrame, medications: DataFrame, keep=()) -> DataFrame:
    """Matrix rows for acute visits that have not ended yet.

    Each feature has the value it would have if the visit ended now, except
    ``Length_Of_Stay``, which is missing like the label.
    """
    return visit_features(open_visits(encounters), patients, conditions, observations, medications, keep)


def labelled_visits(patients: DataFrame, encounters: DataFrame, attributes=()) -> DataFrame:
    """The matrix's rows with their label, county and age only, and further ``attributes`` of the patient.

    Reads no conditions, observations or medications.
    """
    people = key_rows(patients).select(F.col("Id").alias("Patient_Id"), "BIRTHDATE", "COUNTY", *attributes)
    return (readmission_base(encounters).select("Encounter_Id", "PATIENT", "START", LABEL)
            .join(people, F.col("PATIENT") == F.col("Patient_Id"))
            .select("Encounter_Id", "Patient_Id", "COUNTY", age_years("BIRTHDATE", "START").alias("Age"), LABEL, *attributes))


def conform_matrix(df: DataFrame) -> DataFrame:
    """Select the matrix columns in order with their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FEATURE_MATRIX.fields])


def feature_preview(matrix: DataFrame, n: int = 10) -> DataFrame:
    """``n`` whole matrix rows for inspection (the lowest encounter ids)."""
    return matrix.orderBy("Encounter_Id").limit(n)


def target_distribution(matrix: DataFrame) -> DataFrame:
    """Rows per label value, ascending."""
    return (matrix.groupBy(LABEL).agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy(LABEL))


def readmission_rate_by_county(matrix: DataFrame) -> DataFrame:
    """Observed 30-day readmission rate of discharged acute visits per county."""
    g = matrix.groupBy("COUNTY").agg(F.count(F.lit(1)).alias("Total_Discharges"),
                                     F.sum(LABEL).cast("long").alias("Total_Readmissions"))
    return (g.withColumn("Readmission_Rate_Pct",
                         rate_pct(F.col("Total_Readmissions"), F.col("Total_Discharges")))
            .orderBy(F.col("Readmission_Rate_Pct").desc(), F.col("COUNTY").asc_nulls_first()))


def readmission_rate_by_comorbidity(matrix: DataFrame) -> DataFrame:
    """Observed readmission rate per combination of the three comorbidity flags."""
    keys = [col for col, _ in CONDITION_FLAGS]
    g = matrix.groupBy(*keys).agg(F.count(F.lit(1)).alias("Total_Discharges"),
                                  F.sum(LABEL).cast("long").alias("Total_Readmissions"),
                                  F.sum(F.col("Active_Conditions").cast("decimal(38,0)"))
                                  .alias("_conditions"))
    return (g.select(*keys, "Total_Discharges", "Total_Readmissions",
                     rate_pct(F.col("Total_Readmissions"), F.col("Total_Discharges"))
                     .alias("Readmission_Rate_Pct"),
                     rounded_mean(F.col("_conditions"), F.col("Total_Discharges"), 4)
                     .alias("Avg_Active_Conditions"))
            .orderBy(*keys))


def readmission_rate_by_age_band(matrix: DataFrame, width: int = 10) -> DataFrame:
    """Observed readmission rate per ``width``-year band of age at admission.

    ``Age_Band_Start`` is the band's first year (floor division, so ages
    before birth fall in negative bands); visits without an age form the
    NULL band.
    """
    start = (F.floor(F.col("Age") / width) * width).cast("int")
    g = (matrix.groupBy(start.alias("Age_Band_Start"))
         .agg(F.count(F.lit(1)).alias("Total_Discharges"),
              F.sum(LABEL).cast("long").alias("Total_Readmissions")))
    label = F.concat(F.col("Age_Band_Start").cast("string"), F.lit("-"),
                     (F.col("Age_Band_Start") + (width - 1)).cast("string"))
    return (g.select("Age_Band_Start", label.alias("Age_Band"), "Total_Discharges",
                     "Total_Readmissions",
                     rate_pct(F.col("Total_Readmissions"), F.col("Total_Discharges"))
                     .alias("Readmission_Rate_Pct"))
            .orderBy(F.col("Age_Band_Start").asc_nulls_first()))


def _long_numeric(matrix: DataFrame, features=NUMERIC_FEATURES) -> DataFrame:
    """``feature, value`` rows, one per matrix row and numeric feature; NaN as NULL."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"),
                 F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double")).alias("value"))
        for f in features]))
    return matrix.select(pairs.alias("p")).select("p.feature", "p.value")


def _per_feature(summary: DataFrame, features) -> DataFrame:
    """One row of ``summary`` per feature, also for features without any values."""
    names = summary.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(summary, "feature", "left")


def feature_matrix_profile(matrix: DataFrame, features=NUMERIC_FEATURES) -> DataFrame:
    """Filled and missing counts, range, mean and exact median per numeric feature.

    The matrix is unpivoted to ``(feature, value)`` rows and aggregated per
    feature in one pass (combined map-side); medians come from the
    distributed exact median, which never gathers a feature's values in one
    task.
    """
    long = _long_numeric(matrix, features)
    stats = long.groupBy("feature").agg(
        F.count("value").alias("filled_count"),
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"))
    medians = exact_medians(long).withColumnRenamed("median", "median_value")
    return _per_feature(stats.join(F.broadcast(medians), "feature", "left"), features) \
        .fillna(0, ["filled_count", "null_count"])


def approx_feature_medians(matrix: DataFrame, features=NUMERIC_FEATURES,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate median per numeric feature with fixed-size quantile sketches.

    ``percentile_approx`` keeps a bounded summary per task (relative rank
    error about ``1 / accuracy``), unlike an exact median, which holds all
    values of a feature in one place.
    """
    long = _long_numeric(matrix, features)
    return _per_feature(long.groupBy("feature").agg(
        F.percentile_approx("value", 0.5, accuracy).cast("double").alias("approx_median")), features)


# ---------------------------------------------------------------- reference SQL
# These run over the matrix rows, registered as ``ml_feature_matrix``.

TARGET_DISTRIBUTION_SQL = """
SELECT Target_Readmitted_30D, count(*) AS row_count
FROM ml_feature_matrix GROUP BY Target_Readmitted_30D ORDER BY Target_Readmitted_30D
"""

READMISSION_RATE_BY_COUNTY_SQL = f"""
WITH g AS (SELECT COUNTY, count(*) AS Total_Discharges,
                  CAST(sum(Target_Readmitted_30D) AS BIGINT) AS Total_Readmissions
           FROM ml_feature_matrix GROUP BY COUNTY)
SELECT COUNTY, Total_Discharges, Total_Readmissions,
       {sql_ratio_rounded('Total_Readmissions', 'Total_Discharges', 2, scale=100)}
           AS Readmission_Rate_Pct
FROM g ORDER BY Readmission_Rate_Pct DESC, COUNTY ASC NULLS FIRST
"""

READMISSION_RATE_BY_COMORBIDITY_SQL = f"""
WITH g AS (SELECT Has_Diabetes, Has_Hypertension, Has_Heart_Failure, count(*) AS Total_Discharges,
                  CAST(sum(Target_Readmitted_30D) AS BIGINT) AS Total_Readmissions,
                  sum(Active_Conditions) AS c
           FROM ml_feature_matrix GROUP BY ALL)
SELECT Has_Diabetes, Has_Hypertension, Has_Heart_Failure, Total_Discharges, Total_Readmissions,
       {sql_ratio_rounded('Total_Readmissions', 'Total_Discharges', 2, scale=100)}
           AS Readmission_Rate_Pct,
       {sql_ratio_rounded('c', 'Total_Discharges', 4)} AS Avg_Active_Conditions
FROM g ORDER BY Has_Diabetes, Has_Hypertension, Has_Heart_Failure
"""

READMISSION_RATE_BY_AGE_BAND_SQL = f"""
WITH g AS (SELECT CAST(floor(Age / 10) * 10 AS INTEGER) AS Age_Band_Start, count(*) AS Total_Discharges,
                  CAST(sum(Target_Readmitted_30D) AS BIGINT) AS Total_Readmissions
           FROM ml_feature_matrix GROUP BY 1)
SELECT Age_Band_Start, CAST(Age_Band_Start AS VARCHAR) || '-' || CAST(Age_Band_Start + 9 AS VARCHAR)
           AS Age_Band,
       Total_Discharges, Total_Readmissions,
       {sql_ratio_rounded('Total_Readmissions', 'Total_Discharges', 2, scale=100)}
           AS Readmission_Rate_Pct
FROM g ORDER BY Age_Band_Start ASC NULLS FIRST
"""

FEATURE_MATRIX_PROFILE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{f}' AS feature,
       count(CASE WHEN NOT isnan(CAST({f} AS DOUBLE)) THEN 1 END) AS filled_count,
       count(CASE WHEN {f} IS NULL OR isnan(CAST({f} AS DOUBLE)) THEN 1 END) AS null_count,
       min(CASE WHEN NOT isnan(CAST({f} AS DOUBLE)) THEN CAST({f} AS DOUBLE) END) AS min_value,
       max(CASE WHEN NOT isnan(CAST({f} AS DOUBLE)) THEN CAST({f} AS DOUBLE) END) AS max_value,
       avg(CASE WHEN NOT isnan(CAST({f} AS DOUBLE)) THEN CAST({f} AS DOUBLE) END) AS mean_value,
       median(CASE WHEN NOT isnan(CAST({f} AS DOUBLE)) THEN CAST({f} AS DOUBLE) END) AS median_value
FROM ml_feature_matrix""" for f in NUMERIC_FEATURES)


ML_FEATURE_MATRIX_SQL = f"""
WITH {KEYED_CTES}, {SEQUENCED_CTE.format(classes="('inpatient', 'emergency')")},
base AS (
    SELECT Id AS Encounter_Id, PATIENT, START, ENCOUNTERCLASS, REASONCODE, TOTAL_CLAIM_COST,
           Prior_Visits, {sql_days('START', 'STOP')} AS Length_Of_Stay,
           CAST(trunc({sql_days('STOP', 'Next_Admission_Date')}) AS INTEGER) AS Days_To_Readmission,
           CAST(CASE WHEN {sql_days('STOP', 'Next_Admission_Date')} <= 30 THEN 1 ELSE 0 END
                AS INTEGER) AS Target_Readmitted_30D
    FROM sequenced WHERE STOP IS NOT NULL
),
act AS (
    SELECT b.Encounter_Id, count(c.CODE) AS n,
           max(CASE WHEN lower(c.DESCRIPTION) LIKE '%diabetes%' THEN 1 ELSE 0 END) AS d,
           max(CASE WHEN lower(c.DESCRIPTION) LIKE '%hypertension%' THEN 1 ELSE 0 END) AS h,
           max(CASE WHEN lower(c.DESCRIPTION) LIKE '%heart failure%' THEN 1 ELSE 0 END) AS f
    FROM base b LEFT JOIN conditions c
      ON c.PATIENT = b.PATIENT AND c.START <= {sql_utc_date('b.START')}
     AND (c.STOP IS NULL OR c.STOP > {sql_utc_date('b.START')})
    GROUP BY b.Encounter_Id
),
vit AS (
    SELECT ENCOUNTER,
           avg(CASE WHEN lower(DESCRIPTION) LIKE '%systolic blood pressure%' THEN v END) AS sbp,
           max(CASE WHEN DESCRIPTION = 'Body Mass Index' THEN v END) AS bmi
    FROM (SELECT ENCOUNTER, DESCRIPTION, {SQL_LENIENT_NUMBER} AS v FROM observations) AS o
    GROUP BY ENCOUNTER
),
med AS (SELECT ENCOUNTER, count(DISTINCT CODE) AS n FROM medications GROUP BY ENCOUNTER)
SELECT b.Encounter_Id, p.Id AS Patient_Id, p.GENDER, p.RACE, p.ETHNICITY, p.COUNTY,
       CAST(trunc((epoch_us(b.START) - CAST(p.BIRTHDATE - DATE '1970-01-01' AS BIGINT) * 86400000000)
                  / 86400000000.0 / 365.25) AS INTEGER) AS Age,
       b.ENCOUNTERCLASS, b.REASONCODE, b.Length_Of_Stay, b.Prior_Visits, b.Days_To_Readmission,
       b.TOTAL_CLAIM_COST, act.n AS Active_Conditions,
       CAST(act.d AS INTEGER) AS Has_Diabetes, CAST(act.h AS INTEGER) AS Has_Hypertension,
       CAST(act.f AS INTEGER) AS Has_Heart_Failure,
       vit.sbp AS Avg_Systolic_BP, vit.bmi AS Discharge_BMI,
       coalesce(med.n, 0) AS Unique_Medications_Prescribed,
       p.HEALTHCARE_EXPENSES, p.HEALTHCARE_COVERAGE, b.Target_Readmitted_30D
FROM base b
JOIN keyed_patients p ON b.PATIENT = p.Id
JOIN act ON act.Encounter_Id = b.Encounter_Id
LEFT JOIN vit ON vit.ENCOUNTER = b.Encounter_Id
LEFT JOIN med ON med.ENCOUNTER = b.Encounter_Id
"""


def over_matrix_sql(query: str) -> str:
    """Prefix a statement over ``ml_feature_matrix`` with the matrix's own SQL."""
    body = query.strip()
    if body.upper().startswith("WITH "):
        return f"WITH ml_feature_matrix AS ({ML_FEATURE_MATRIX_SQL}),\n{body[5:]}"
    return f"WITH ml_feature_matrix AS ({ML_FEATURE_MATRIX_SQL})\n{body}"
