"""Data-quality checks: duplicate keys, dangling references and row counts.

Each check is an aggregation that combines map-side before shuffling, so a
key repeated very often costs one row per task, not one row per repeat.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.operators.keying import key_rows
from wardstat.operators.sql_common import KEYED_CTES
from wardstat.schemas import FOREIGN_KEYS, PRIMARY_KEYS


def primary_key_violations(tables: dict[str, DataFrame], keys=PRIMARY_KEYS) -> DataFrame:
    """Key values on two or more rows: ``table_name, key_value, row_count, distinct_rows``."""
    parts = []
    for table, key in keys.items():
        df = tables[table]
        per_row = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(
            F.count(F.lit(1)).alias("_copies"))
        per_key = per_row.groupBy(key).agg(F.sum("_copies").alias("row_count"),
                                           F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(per_key.where(F.col("row_count") >= 2).select(
            F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"),
            F.col("row_count").cast("long"), F.col("distinct_rows").cast("long")))
    return reduce(DataFrame.unionByName, parts)


def foreign_key_violations(tables: dict[str, DataFrame], references=FOREIGN_KEYS) -> DataFrame:
    """Non-NULL references that match no parent row.

    Returns ``child_table, fk_column, orphan_key, row_count``.  Child rows
    are counted per referenced value before the anti-join, so the join sees
    one row per distinct value.
    """
    parts = []
    for child, fk, parent, pk in references:
        counted = (tables[child].where(F.col(fk).isNotNull())
                   .groupBy(F.col(fk).alias("orphan_key")).agg(F.count(F.lit(1)).alias("row_count")))
        parent_keys = tables[parent].select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull())
        orphans = counted.join(parent_keys, counted.orphan_key == parent_keys._pk, "left_anti")
        parts.append(orphans.select(F.lit(child).alias("child_table"), F.lit(fk).alias("fk_column"),
                                    F.col("orphan_key").cast("string"),
                                    F.col("row_count").cast("long")))
    return reduce(DataFrame.unionByName, parts)


def orphan_predictions(predictions: DataFrame, encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Predictions whose visit or patient is not among the keyed encounters and patients.

    One row per orphan with a 0/1 flag for each missing parent; a NULL patient is allowed.
    """
    visits = key_rows(encounters).select(F.col("Id").alias("_visit"))
    people = key_rows(patients).select(F.col("Id").alias("_person"))
    joined = (predictions.join(visits, F.col("ENCOUNTER_ID") == F.col("_visit"), "left")
              .join(people, F.col("PATIENT_ID") == F.col("_person"), "left"))
    no_visit = F.col("_visit").isNull()
    no_person = F.col("_person").isNull() & F.col("PATIENT_ID").isNotNull()
    return joined.where(no_visit | no_person).select(
        "ENCOUNTER_ID", "PATIENT_ID", no_visit.cast("int").alias("Encounter_Missing"), no_person.cast("int").alias("Patient_Missing"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table, repeats and NULLs included: ``table_name, row_count``."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- reference SQL

PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, CAST(Id AS VARCHAR) AS key_value, CAST(sum(n) AS BIGINT) AS row_count,
       count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM {t} WHERE Id IS NOT NULL GROUP BY ALL) AS d
GROUP BY Id HAVING sum(n) >= 2""" for t in ("patients", "encounters"))

FOREIGN_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS child_table, '{fk}' AS fk_column, CAST({fk} AS VARCHAR) AS orphan_key,
       count(*) AS row_count
FROM {c} WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)
GROUP BY {fk}""" for c, fk, p, pk in FOREIGN_KEYS)

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("patients", "encounters", "conditions", "observations", "medications"))

# Over ``predictions`` with ENCOUNTER_ID and PATIENT_ID.
ORPHAN_PREDICTIONS_SQL = f"""
WITH {KEYED_CTES},
flagged AS (SELECT ENCOUNTER_ID, PATIENT_ID, CAST(ENCOUNTER_ID NOT IN (SELECT Id FROM keyed_encounters) AS INTEGER) AS Encounter_Missing,
                   CAST(PATIENT_ID IS NOT NULL AND PATIENT_ID NOT IN (SELECT Id FROM keyed_patients) AS INTEGER) AS Patient_Missing
            FROM predictions)
SELECT * FROM flagged WHERE Encounter_Missing + Patient_Missing > 0
"""
