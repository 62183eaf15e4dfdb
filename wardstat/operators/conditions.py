"""Comorbidities: conditions active at admission, chronic flags and costs.

A condition is active at a visit admitted on UTC date ``d`` when
``START <= d`` and (``STOP`` is NULL or ``STOP > d``): a diagnosis made that
day counts, one resolved that day does not, even for a midnight admission.

Rather than pairing every visit with every condition of its patient (which
is quadratic for busy patients), the active count is a sweep along each
patient's timeline.  A condition adds +1 on ``START`` and -1 on
``max(START, STOP)`` when it has a ``STOP``; a visit reads the running total
at its admission date, after that day's events.  Keyword flags are running
totals of keyword-matching conditions, so a flag is 1 when its total is
positive.  The sweep uses the two-level running totals of
:mod:`wardstat.operators.sequence`, which spread a busy patient over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.numbers import EXACT
from wardstat.functions.text import contains_ci, is_acute
from wardstat.functions.time import utc_date
from wardstat.operators.keying import key_rows
from wardstat.operators.sequence import date_chunk, running_totals
from wardstat.operators.sql_common import KEYED_CTES, sql_utc_date

# Keyword flags: output column and the text searched for in the condition's
# DESCRIPTION, ignoring ASCII case.
CONDITION_FLAGS = [
    ("Has_Diabetes", "diabetes"),
    ("Has_Hypertension", "hypertension"),
    ("Has_Heart_Failure", "heart failure"),
]


def active_conditions(visits: DataFrame, conditions: DataFrame, flags=CONDITION_FLAGS,
                      id_col: str = "Id", payload: list[str] | None = None) -> DataFrame:
    """Active-condition count and keyword flags at each visit's admission date.

    ``visits`` needs ``id_col``, ``PATIENT`` and ``START``.  Returns
    ``Encounter_Id, Active_Conditions_Count`` and one 0/1 column per flag,
    plus any ``payload`` columns of ``visits`` carried through unchanged.
    """
    payload = payload or []
    names = ["_cnt"] + [f"_f{i}" for i in range(len(flags))]
    c = conditions.where(F.col("PATIENT").isNotNull() & F.col("START").isNotNull())
    deltas = [F.when(F.col("CODE").isNotNull(), 1).otherwise(0)] + [
        F.when(contains_ci("DESCRIPTION", word), 1).otherwise(0) for _, word in flags]
    starts = c.select("PATIENT", F.col("START").alias("_day"), F.lit(0).alias("_kind"),
                      *[d.cast("long").alias(n) for d, n in zip(deltas, names)])
    ends = (c.where(F.col("STOP").isNotNull())
            .select("PATIENT", F.greatest("START", "STOP").alias("_day"), F.lit(0).alias("_kind"),
                    *[(-d).cast("long").alias(n) for d, n in zip(deltas, names)]))
    events = starts.unionByName(ends)
    queries = visits.select(F.col(id_col).alias("Encounter_Id"), "PATIENT",
                            utc_date("START").alias("_day"), F.lit(1).alias("_kind"),
                            *[F.lit(0).cast("long").alias(n) for n in names],
                            F.struct(*payload).alias("_payload") if payload else F.lit(None).alias("_payload"))
    events = events.select("*", F.lit(None).cast("string").alias("Encounter_Id"),
                           F.lit(None).cast(queries.schema["_payload"].dataType).alias("_payload"))
    swept = running_totals(events.unionByName(queries), "PATIENT", date_chunk(F.col("_day")),
                           [F.col("_day").asc(), F.col("_kind").asc()], names)
    out = swept.where(F.col("_kind") == 1).select(
        "Encounter_Id",
        F.col("_cnt").alias("Active_Conditions_Count"),
        *[F.when(F.col(n) > 0, 1).otherwise(0).cast("int").alias(col)
          for n, (col, _) in zip(names[1:], flags)],
        *([F.col("_payload").getField(p).alias(p) for p in payload]))
    return out


def active_conditions_per_encounter(encounters: DataFrame, conditions: DataFrame) -> DataFrame:
    """Active conditions and keyword flags for every keyed acute visit."""
    acute = key_rows(encounters).where(is_acute()).select("Id", "PATIENT", "START")
    return active_conditions(acute, conditions)


def active_comorbidities(encounters: DataFrame, conditions: DataFrame) -> DataFrame:
    """Active-condition count for every keyed visit of any class."""
    visits = key_rows(encounters).select("Id", "PATIENT", "START")
    return active_conditions(visits, conditions, flags=[]).select(
        "Encounter_Id", "Active_Conditions_Count")


def patient_condition_flags(conditions: DataFrame, flags=CONDITION_FLAGS) -> DataFrame:
    """Per patient, 1 if any diagnosis ever matches each keyword (no dates)."""
    return (conditions.where(F.col("PATIENT").isNotNull())
            .groupBy("PATIENT")
            .agg(*[F.max(F.when(contains_ci("DESCRIPTION", word), 1).otherwise(0)).alias(col)
                   for col, word in flags]))


#: Parts into which each patient's visits are dealt for the join with the patient's flags.
VISIT_PARTS = 16


def chronic_condition_flags(encounters: DataFrame, conditions: DataFrame) -> DataFrame:
    """Diabetes, hypertension and heart-failure flags for every keyed visit.

    Past and future diagnoses both count.  Flags are reduced to one row per
    patient before the join, so the join is many-to-one.  A patient's visits are
    dealt into parts, each with its own copy of the flags, so that no task gets all
    visits of a patient who has very many.
    """
    e = key_rows(encounters).select("Id", "PATIENT", F.pmod(F.hash("Id"), F.lit(VISIT_PARTS)).alias("part"))
    flags = patient_condition_flags(conditions).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(VISIT_PARTS - 1))))
    joined = e.join(flags, on=["PATIENT", "part"], how="left")
    return joined.select(F.col("Id").alias("Encounter_Id"),
                         *[F.coalesce(F.col(col), F.lit(0)).cast("int").alias(col)
                           for col, _ in CONDITION_FLAGS])


def high_cost_conditions(conditions: DataFrame, encounters: DataFrame, more_than: int = 10,
                         k: int = 10) -> DataFrame:
    """The ``k`` conditions with the highest total visit cost among those seen
    in more than ``more_than`` distinct patients.

    A visit's cost counts once per condition row; costs are summed as exact
    decimals.
    """
    e = key_rows(encounters).select(F.col("Id").alias("ENCOUNTER"), "TOTAL_CLAIM_COST")
    joined = conditions.select("ENCOUNTER", "PATIENT", "DESCRIPTION").join(e, "ENCOUNTER", "inner")
    grouped = (joined.groupBy(F.col("DESCRIPTION").alias("Condition_Name"))
               .agg(F.count_distinct("PATIENT").alias("Patient_Count"),
                    F.sum(F.col("TOTAL_CLAIM_COST").cast(EXACT)).alias("_cost")))
    return (grouped.where(F.col("Patient_Count") > more_than)
            .select("Condition_Name", "Patient_Count",
                    F.round("_cost", 2).cast("double").alias("Total_Cost"))
            .orderBy(F.col("Total_Cost").desc_nulls_last(),
                     F.col("Condition_Name").asc_nulls_first())
            .limit(k))


def approx_condition_patient_counts(conditions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients per condition description (HyperLogLog++).

    Each task keeps a fixed-size sketch per description, so the memory and
    shuffle volume do not grow with the number of patients.
    """
    return (conditions.groupBy(F.col("DESCRIPTION").alias("Condition_Name"))
            .agg(F.approx_count_distinct("PATIENT", rsd).cast("double")
                 .alias("Approx_Patient_Count")))


# ---------------------------------------------------------------- reference SQL

def _active_sql(cohort_filter: str, with_flags: bool) -> str:
    d = sql_utc_date("e.START")
    flags = "".join(
        f", CAST(max(CASE WHEN lower(c.DESCRIPTION) LIKE '%{word}%' THEN 1 ELSE 0 END) AS INTEGER)"
        f" AS {col}" for col, word in CONDITION_FLAGS) if with_flags else ""
    return f"""
WITH {KEYED_CTES}
SELECT e.Id AS Encounter_Id, count(c.CODE) AS Active_Conditions_Count{flags}
FROM keyed_encounters e
LEFT JOIN conditions c
  ON c.PATIENT = e.PATIENT AND c.START <= {d} AND (c.STOP IS NULL OR c.STOP > {d})
{cohort_filter}
GROUP BY e.Id
"""


ACTIVE_CONDITIONS_PER_ENCOUNTER_SQL = _active_sql(
    "WHERE e.ENCOUNTERCLASS IN ('inpatient', 'emergency')", True)

ACTIVE_COMORBIDITIES_SQL = _active_sql("", False)

CHRONIC_CONDITION_FLAGS_SQL = f"""
WITH {KEYED_CTES},
flags AS (
    SELECT PATIENT,
           max(CASE WHEN lower(DESCRIPTION) LIKE '%diabetes%' THEN 1 ELSE 0 END) AS d,
           max(CASE WHEN lower(DESCRIPTION) LIKE '%hypertension%' THEN 1 ELSE 0 END) AS h,
           max(CASE WHEN lower(DESCRIPTION) LIKE '%heart failure%' THEN 1 ELSE 0 END) AS f
    FROM conditions WHERE PATIENT IS NOT NULL GROUP BY PATIENT
)
SELECT e.Id AS Encounter_Id, CAST(coalesce(d, 0) AS INTEGER) AS Has_Diabetes,
       CAST(coalesce(h, 0) AS INTEGER) AS Has_Hypertension,
       CAST(coalesce(f, 0) AS INTEGER) AS Has_Heart_Failure
FROM keyed_encounters e LEFT JOIN flags ON flags.PATIENT = e.PATIENT
"""

HIGH_COST_CONDITIONS_SQL = f"""
WITH {KEYED_CTES}
SELECT c.DESCRIPTION AS Condition_Name, count(DISTINCT c.PATIENT) AS Patient_Count,
       CAST(round(sum(CAST(e.TOTAL_CLAIM_COST AS DECIMAL(28, 10))), 2) AS DOUBLE) AS Total_Cost
FROM conditions c JOIN keyed_encounters e ON c.ENCOUNTER = e.Id
GROUP BY c.DESCRIPTION HAVING count(DISTINCT c.PATIENT) > 10
ORDER BY Total_Cost DESC NULLS LAST, Condition_Name ASC NULLS FIRST
LIMIT 10
"""
