"""Prescriptions per visit: the number of distinct drug codes.

Distinct counts stay exact: Spark first de-duplicates ``(ENCOUNTER, CODE)``
pairs map-side and then counts per visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.text import is_acute
from wardstat.operators.keying import key_rows
from wardstat.operators.sql_common import KEYED_CTES


def distinct_drugs_by_encounter(medications: DataFrame) -> DataFrame:
    """``ENCOUNTER, Unique_Medications_Prescribed`` for visits with prescriptions."""
    return (medications.where(F.col("ENCOUNTER").isNotNull() & F.col("CODE").isNotNull())
            .groupBy("ENCOUNTER")
            .agg(F.count_distinct("CODE").alias("Unique_Medications_Prescribed")))


def _per_visit(visits: DataFrame, medications: DataFrame) -> DataFrame:
    drugs = distinct_drugs_by_encounter(medications)
    return (visits.join(drugs, visits.Encounter_Id == drugs.ENCOUNTER, "left")
            .select("Encounter_Id",
                    F.coalesce("Unique_Medications_Prescribed", F.lit(0)).cast("long")
                    .alias("Unique_Medications_Prescribed")))


def medications_per_encounter(encounters: DataFrame, medications: DataFrame) -> DataFrame:
    """Distinct drugs for every keyed acute visit, 0 when none."""
    acute = key_rows(encounters).where(is_acute()).select(F.col("Id").alias("Encounter_Id"))
    return _per_visit(acute, medications)


def polypharmacy(encounters: DataFrame, medications: DataFrame) -> DataFrame:
    """Distinct drugs for every keyed visit of any class, 0 when none."""
    visits = key_rows(encounters).select(F.col("Id").alias("Encounter_Id"))
    return _per_visit(visits, medications)


def _sql(where: str) -> str:
    return f"""
WITH {KEYED_CTES}
SELECT e.Id AS Encounter_Id, count(DISTINCT m.CODE) AS Unique_Medications_Prescribed
FROM keyed_encounters e LEFT JOIN medications m ON m.ENCOUNTER = e.Id
{where}
GROUP BY e.Id
"""


MEDICATIONS_PER_ENCOUNTER_SQL = _sql("WHERE e.ENCOUNTERCLASS IN ('inpatient', 'emergency')")
POLYPHARMACY_SQL = _sql("")
