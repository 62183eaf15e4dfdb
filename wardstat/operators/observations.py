"""Vital signs from observations: lenient number reading and per-visit pivots.

Observations are entity-attribute-value rows: a text ``DESCRIPTION`` and a
text ``VALUE``.  Systolic pressure is matched by substring ignoring case;
BMI by the exact description ``Body Mass Index``.  Readings are reduced to
one row per visit before any join (the aggregation combines map-side), so
the largest table never meets the visits row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.numbers import lenient_number
from wardstat.functions.text import contains_ci, is_acute
from wardstat.operators.keying import key_rows
from wardstat.operators.sql_common import KEYED_CTES

SYSTOLIC_TEXT = "systolic blood pressure"
BMI_DESCRIPTION = "Body Mass Index"

# Reference SQL of the lenient reading: longest numeric prefix, else 0.0.
SQL_LENIENT_NUMBER = ("CASE WHEN VALUE IS NULL THEN NULL "
               "WHEN regexp_extract(VALUE, '^\\s*([+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?)', 1) = '' "
               "THEN 0.0 ELSE CAST(regexp_extract(VALUE, "
               "'^\\s*([+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?)', 1) AS DOUBLE) END")


def observation_numeric_values(observations: DataFrame) -> DataFrame:
    """Every observation with ``VALUE_NUMBER``, the number its text starts with."""
    return observations.select("DATE", "PATIENT", "ENCOUNTER", "DESCRIPTION", "VALUE",
                               lenient_number("VALUE").alias("VALUE_NUMBER"))


def _is_systolic():
    return contains_ci("DESCRIPTION", SYSTOLIC_TEXT)


def _is_bmi():
    return F.col("DESCRIPTION") == F.lit(BMI_DESCRIPTION)


def vitals_by_encounter(observations: DataFrame) -> DataFrame:
    """``ENCOUNTER, Avg_Systolic_BP, Discharge_BMI`` over visits with such readings."""
    number = lenient_number("VALUE")
    return (observations.where(F.col("ENCOUNTER").isNotNull() & (_is_systolic() | _is_bmi()))
            .groupBy("ENCOUNTER")
            .agg(F.avg(F.when(_is_systolic(), number)).alias("Avg_Systolic_BP"),
                 F.max(F.when(_is_bmi(), number)).alias("Discharge_BMI")))


def vitals_per_encounter(encounters: DataFrame, observations: DataFrame) -> DataFrame:
    """Mean systolic pressure and largest BMI for every keyed acute visit (NULL if none)."""
    acute = key_rows(encounters).where(is_acute()).select(F.col("Id").alias("Encounter_Id"))
    vitals = vitals_by_encounter(observations)
    return (acute.join(vitals, acute.Encounter_Id == vitals.ENCOUNTER, "left")
            .select("Encounter_Id", "Avg_Systolic_BP", "Discharge_BMI"))


def avg_systolic_bp(encounters: DataFrame, observations: DataFrame) -> DataFrame:
    """Mean systolic pressure for visits of any class that have a systolic reading."""
    number = lenient_number("VALUE")
    sys = (observations.where(F.col("ENCOUNTER").isNotNull() & _is_systolic())
           .groupBy("ENCOUNTER").agg(F.avg(number).alias("Avg_Systolic_BP")))
    e = key_rows(encounters).select(F.col("Id").alias("Encounter_Id"))
    return e.join(sys, e.Encounter_Id == sys.ENCOUNTER, "inner").select("Encounter_Id",
                                                                         "Avg_Systolic_BP")


def max_bmi(encounters: DataFrame, observations: DataFrame) -> DataFrame:
    """Largest exactly labelled BMI for visits of any class that have one."""
    number = lenient_number("VALUE")
    bmi = (observations.where(F.col("ENCOUNTER").isNotNull() & _is_bmi())
           .groupBy("ENCOUNTER").agg(F.max(number).alias("Discharge_BMI")))
    e = key_rows(encounters).select(F.col("Id").alias("Encounter_Id"))
    return e.join(bmi, e.Encounter_Id == bmi.ENCOUNTER, "inner").select("Encounter_Id",
                                                                         "Discharge_BMI")


# ---------------------------------------------------------------- reference SQL

OBSERVATION_NUMERIC_VALUES_SQL = f"""
SELECT DATE, PATIENT, ENCOUNTER, DESCRIPTION, VALUE, {SQL_LENIENT_NUMBER} AS VALUE_NUMBER
FROM observations
"""

VITALS_PER_ENCOUNTER_SQL = f"""
WITH {KEYED_CTES},
o AS (SELECT ENCOUNTER, DESCRIPTION, {SQL_LENIENT_NUMBER} AS v FROM observations)
SELECT e.Id AS Encounter_Id,
       avg(CASE WHEN lower(o.DESCRIPTION) LIKE '%systolic blood pressure%' THEN o.v END)
           AS Avg_Systolic_BP,
       max(CASE WHEN o.DESCRIPTION = 'Body Mass Index' THEN o.v END) AS Discharge_BMI
FROM keyed_encounters e LEFT JOIN o ON o.ENCOUNTER = e.Id
WHERE e.ENCOUNTERCLASS IN ('inpatient', 'emergency')
GROUP BY e.Id
"""

AVG_SYSTOLIC_BP_SQL = f"""
WITH {KEYED_CTES},
o AS (SELECT ENCOUNTER, {SQL_LENIENT_NUMBER} AS v FROM observations
      WHERE lower(DESCRIPTION) LIKE '%systolic blood pressure%')
SELECT e.Id AS Encounter_Id, avg(o.v) AS Avg_Systolic_BP
FROM keyed_encounters e JOIN o ON o.ENCOUNTER = e.Id GROUP BY e.Id
"""

MAX_BMI_SQL = f"""
WITH {KEYED_CTES},
o AS (SELECT ENCOUNTER, {SQL_LENIENT_NUMBER} AS v FROM observations WHERE DESCRIPTION = 'Body Mass Index')
SELECT e.Id AS Encounter_Id, max(o.v) AS Discharge_BMI
FROM keyed_encounters e JOIN o ON o.ENCOUNTER = e.Id GROUP BY e.Id
"""
