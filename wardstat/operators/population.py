"""Population summaries: visits per class and patients per demographic group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.numbers import EXACT
from wardstat.operators.keying import key_rows
from wardstat.operators.sql_common import KEYED_CTES, sql_decimal_mean_rounded


def encounter_class_distribution(encounters: DataFrame) -> DataFrame:
    """Visits and exact total claim cost per encounter class as recorded, busiest first."""
    g = key_rows(encounters).groupBy("ENCOUNTERCLASS").agg(
        F.count(F.lit(1)).alias("Total_Encounters"),
        F.sum(F.col("TOTAL_CLAIM_COST").cast(EXACT)).alias("_cost"))
    return (g.select("ENCOUNTERCLASS", "Total_Encounters",
                     F.round("_cost", 2).cast("double").alias("Aggregate_Cost"))
            .orderBy(F.col("Total_Encounters").desc(), F.col("ENCOUNTERCLASS").asc_nulls_first()))


def demographic_stratification(patients: DataFrame) -> DataFrame:
    """Head count and mean lifetime expenses (NaN skipped) per race and gender."""
    expenses = F.nanvl(F.col("HEALTHCARE_EXPENSES"), F.lit(None).cast("double"))
    g = key_rows(patients).groupBy("RACE", "GENDER").agg(
        F.count(F.lit(1)).alias("Patient_Count"),
        F.sum(expenses.cast(EXACT)).alias("_sum"),
        F.count(expenses).alias("_n"))
    mean = F.round(F.col("_sum").cast("decimal(38,18)") / F.col("_n").cast("decimal(20,0)"), 2)
    return (g.select("RACE", "GENDER", "Patient_Count",
                     F.when(F.col("_n") > 0, mean).cast("double").alias("Avg_Lifetime_Expenses"))
            .orderBy(F.col("RACE").asc_nulls_first(), F.col("Patient_Count").desc(),
                     F.col("GENDER").asc_nulls_first()))


ENCOUNTER_CLASS_DISTRIBUTION_SQL = f"""
WITH {KEYED_CTES}
SELECT ENCOUNTERCLASS, count(*) AS Total_Encounters,
       CAST(round(sum(CAST(TOTAL_CLAIM_COST AS DECIMAL(28, 10))), 2) AS DOUBLE) AS Aggregate_Cost
FROM keyed_encounters GROUP BY ENCOUNTERCLASS
ORDER BY Total_Encounters DESC, ENCOUNTERCLASS ASC NULLS FIRST
"""

DEMOGRAPHIC_STRATIFICATION_SQL = f"""
WITH {KEYED_CTES},
x AS (SELECT RACE, GENDER, CASE WHEN isnan(HEALTHCARE_EXPENSES) THEN NULL
                                ELSE CAST(HEALTHCARE_EXPENSES AS DECIMAL(28, 10)) END AS v
      FROM keyed_patients)
SELECT RACE, GENDER, count(*) AS Patient_Count,
       CASE WHEN count(v) > 0 THEN {sql_decimal_mean_rounded('sum(v)', 'count(v)', 2, 10)} END
           AS Avg_Lifetime_Expenses
FROM x GROUP BY RACE, GENDER
ORDER BY RACE ASC NULLS FIRST, Patient_Count DESC, GENDER ASC NULLS FIRST
"""
