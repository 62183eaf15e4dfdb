"""Declared types of the clinical tables and the derived tables.

Column names keep the spelling of the source extracts so that reports line
up with the headers users already know.  Every column is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, TS, DBL, LNG, INT = (T.StringType(), T.DateType(), T.TimestampType(),
                           T.DoubleType(), T.LongType(), T.IntegerType())


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PATIENTS = _struct([
    ("Id", S), ("BIRTHDATE", D), ("DEATHDATE", D), ("GENDER", S), ("RACE", S),
    ("ETHNICITY", S), ("COUNTY", S), ("HEALTHCARE_EXPENSES", DBL), ("HEALTHCARE_COVERAGE", DBL),
])

ENCOUNTERS = _struct([
    ("Id", S), ("START", TS), ("STOP", TS), ("PATIENT", S), ("ORGANIZATION", S),
    ("PROVIDER", S), ("PAYER", S), ("ENCOUNTERCLASS", S), ("CODE", S), ("DESCRIPTION", S),
    ("BASE_ENCOUNTER_COST", DBL), ("TOTAL_CLAIM_COST", DBL), ("PAYER_COVERAGE", DBL),
    ("REASONCODE", S),
])

CONDITIONS = _struct([
    ("START", D), ("STOP", D), ("PATIENT", S), ("ENCOUNTER", S), ("CODE", S), ("DESCRIPTION", S),
])

OBSERVATIONS = _struct([
    ("DATE", TS), ("PATIENT", S), ("ENCOUNTER", S), ("CODE", S), ("DESCRIPTION", S),
    ("VALUE", S), ("UNITS", S), ("TYPE", S),
])

MEDICATIONS = _struct([
    ("START", D), ("STOP", D), ("PATIENT", S), ("PAYER", S), ("ENCOUNTER", S), ("CODE", S),
    ("DESCRIPTION", S), ("BASE_COST", DBL), ("PAYER_COVERAGE", DBL), ("DISPENSES", LNG),
    ("TOTALCOST", DBL), ("REASONCODE", S),
])

PREDICTIONS = _struct([
    ("Prediction_Id", LNG), ("ENCOUNTER_ID", S), ("PATIENT_ID", S), ("DISCHARGE_DATE", TS),
    ("PREDICTED_READMISSION_CLASS", INT), ("READMISSION_RISK_SCORE", DBL),
    ("MODEL_VERSION", S), ("TIMESTAMP", TS),
])

CLINICAL_TABLES = {
    "patients": PATIENTS,
    "encounters": ENCOUNTERS,
    "conditions": CONDITIONS,
    "observations": OBSERVATIONS,
    "medications": MEDICATIONS,
}

# Load order: parents before the children that refer to them.
LOAD_ORDER = ["patients", "encounters", "conditions", "observations", "medications"]

# Declared primary keys of the two parent tables.
PRIMARY_KEYS = {"patients": "Id", "encounters": "Id"}

# Declared references: (child table, referring column, parent table, parent key).
FOREIGN_KEYS = [
    ("encounters", "PATIENT", "patients", "Id"),
    ("conditions", "PATIENT", "patients", "Id"),
    ("observations", "PATIENT", "patients", "Id"),
    ("medications", "PATIENT", "patients", "Id"),
    ("conditions", "ENCOUNTER", "encounters", "Id"),
    ("observations", "ENCOUNTER", "encounters", "Id"),
    ("medications", "ENCOUNTER", "encounters", "Id"),
]

# The model-ready feature matrix, in column order, with each column's role.
FEATURE_MATRIX_COLUMNS = [
    ("Encounter_Id", S, "id"),
    ("Patient_Id", S, "id"),
    ("GENDER", S, "categorical"),
    ("RACE", S, "categorical"),
    ("ETHNICITY", S, "categorical"),
    ("COUNTY", S, "categorical"),
    ("Age", INT, "numeric"),
    ("ENCOUNTERCLASS", S, "categorical"),
    ("REASONCODE", S, "categorical"),
    ("Length_Of_Stay", DBL, "numeric"),
    ("Prior_Visits", INT, "numeric"),
    ("Days_To_Readmission", INT, "excluded"),
    ("TOTAL_CLAIM_COST", DBL, "numeric"),
    ("Active_Conditions", LNG, "numeric"),
    ("Has_Diabetes", INT, "numeric"),
    ("Has_Hypertension", INT, "numeric"),
    ("Has_Heart_Failure", INT, "numeric"),
    ("Avg_Systolic_BP", DBL, "numeric"),
    ("Discharge_BMI", DBL, "numeric"),
    ("Unique_Medications_Prescribed", LNG, "numeric"),
    ("HEALTHCARE_EXPENSES", DBL, "numeric"),
    ("HEALTHCARE_COVERAGE", DBL, "numeric"),
    ("Target_Readmitted_30D", INT, "label"),
]

FEATURE_MATRIX = _struct([(name, dtype) for name, dtype, _ in FEATURE_MATRIX_COLUMNS])
LABEL = "Target_Readmitted_30D"
NUMERIC_FEATURES = [n for n, _, role in FEATURE_MATRIX_COLUMNS if role == "numeric"]
CATEGORICAL_FEATURES = [n for n, _, role in FEATURE_MATRIX_COLUMNS if role == "categorical"]
