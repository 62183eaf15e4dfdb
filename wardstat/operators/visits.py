"""Visit sequencing: readmission labels, gaps, prior visits and stay length.

All of these start from keyed encounters (see :mod:`wardstat.operators.keying`)
and order each patient's visits by ``START`` then ``Id``, so ties on the
admission time are broken the same way on every run.  Gaps are exact
fractional days; the 30-day label compares the fractional gap, never the
truncated whole-day column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.numbers import exact_decimal, rate_pct
from wardstat.functions.text import ACUTE_CLASSES, is_acute
from wardstat.functions.time import age_years, days_between, truncate_days
from wardstat.operators.keying import key_rows
from wardstat.operators.prepare import exact_medians
from wardstat.operators.sequence import running_totals, sequence_events, timestamp_chunk
from wardstat.operators.sql_common import KEYED_CTES, sql_days, sql_ratio_rounded

HORIZON_DAYS = 30
READMISSION_CLASSES = ACUTE_CLASSES + ("urgentcare",)


def sequence_visits(encounters: DataFrame, classes=ACUTE_CLASSES) -> DataFrame:
    """Keyed visits of the given classes with ``Prior_Visits`` and ``Next_Admission_Date``.

    The class filter comes first; undischarged visits stay in the sequence
    so that they count as prior visits and as next admissions.
    """
    cohort = key_rows(encounters).where(is_acute("ENCOUNTERCLASS", classes))
    return sequence_events(cohort, "PATIENT", "START", "Id",
                           prior_col="Prior_Visits", next_col="Next_Admission_Date")


def readmission_base(encounters: DataFrame, horizon_days: int = HORIZON_DAYS,
                     classes=ACUTE_CLASSES) -> DataFrame:
    """One labelled row per discharged acute visit.

    ``Target_Readmitted_30D`` is 1 when the next admission starts at most
    ``horizon_days`` after discharge (overlapping visits included) and 0
    for the patient's last visit.  Visits without ``STOP`` are dropped only
    after sequencing.
    """
    return _labelled(sequence_visits(encounters, classes).where(F.col("STOP").isNotNull()), horizon_days)


def _labelled(seq: DataFrame, horizon_days: int) -> DataFrame:
    gap = days_between("STOP", "Next_Admission_Date")
    return seq.select(
        F.col("Id").alias("Encounter_Id"), "PATIENT", "START", "STOP",
        "ENCOUNTERCLASS", "REASONCODE", "TOTAL_CLAIM_COST", "Prior_Visits",
        "Next_Admission_Date",
        days_between("START", "STOP").alias("Length_Of_Stay"),
        truncate_days(gap).alias("Days_To_Readmission"),
        F.when(gap <= F.lit(float(horizon_days)), 1).otherwise(0)
        .cast("int").alias("Target_Readmitted_30D"))


def open_visits(encounters: DataFrame, classes=ACUTE_CLASSES) -> DataFrame:
    """Acute visits without ``STOP``, with the columns of :func:`readmission_base`.

    What only the discharge decides (stay length, gap and label) is NULL.
    """
    still_in = sequence_visits(encounters, classes).where(F.col("STOP").isNull())
    return (_labelled(still_in, HORIZON_DAYS)
            .withColumn("Target_Readmitted_30D", F.lit(None).cast("int")))


def readmission_episodes(encounters: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Chains of acute visits in which each starts within ``horizon_days`` of the last discharge.

    A visit that is not followed by a readmission ends its episode, so the
    number of such visits before a visit numbers its episode.  That running
    count spreads a patient with very many visits over many tasks (see
    :mod:`wardstat.operators.sequence`), and an episode may span any number of
    time chunks.  The end is the latest discharge, or NULL while the last visit
    is still open; missing costs are skipped.
    """
    gap = days_between("STOP", "Next_Admission_Date")
    ends = F.when(gap <= F.lit(float(horizon_days)), 0).otherwise(1).cast("long")
    cost = F.nanvl("TOTAL_CLAIM_COST", F.lit(None).cast("double"))
    visits = sequence_visits(encounters).select(
        "Id", "PATIENT", "START", "STOP", exact_decimal(cost).alias("_cost"),
        ends.alias("_ends"), ends.alias("_ended"))
    numbered = running_totals(visits, "PATIENT", timestamp_chunk("START"),
                              [F.col("START").asc(), F.col("Id").asc()], ["_ended"])
    return (numbered.groupBy("PATIENT", (F.col("_ended") - F.col("_ends")).alias("_episode"))
            .agg(F.min(F.struct("START", "Id")).alias("_first"),
                 F.when(F.count("STOP") == F.count(F.lit(1)), F.max("STOP")).alias("Episode_End"),
                 F.count(F.lit(1)).alias("Visit_Count"),
                 F.sum("_cost").cast("double").alias("Total_Claim_Cost"))
            .select(F.col("_first.Id").alias("First_Encounter_Id"), "PATIENT",
                    F.col("_first.START").alias("Episode_Start"), "Episode_End", "Visit_Count",
                    "Total_Claim_Cost"))


def readmission_rate_by_payer(encounters: DataFrame) -> DataFrame:
    """Observed 30-day readmission rate of discharged acute visits per payer of the visit.

    The payer travels with the visit through the sequencing, so encounters are keyed once.
    """
    visits = sequence_visits(encounters).where(F.col("STOP").isNotNull())
    readmitted = F.count_if(days_between("STOP", "Next_Admission_Date") <= F.lit(float(HORIZON_DAYS)))
    return (visits.groupBy("PAYER")
            .agg(F.count(F.lit(1)).alias("Total_Discharges"), readmitted.alias("Total_Readmissions"))
            .withColumn("Readmission_Rate_Pct",
                        rate_pct(F.col("Total_Readmissions"), F.col("Total_Discharges")))
            .orderBy(F.col("Readmission_Rate_Pct").desc(), F.col("PAYER").asc_nulls_first()))


def next_admission(encounters: DataFrame, classes=READMISSION_CLASSES) -> DataFrame:
    """Next inpatient, emergency or urgent-care visit and whole days to it."""
    seq = sequence_visits(encounters, classes)
    return seq.select(F.col("Id").alias("Encounter_Id"), "PATIENT",
                      F.col("START").alias("Admission_Date"), F.col("STOP").alias("Discharge_Date"),
                      "Next_Admission_Date",
                      truncate_days(days_between("STOP", "Next_Admission_Date"))
                      .alias("Days_To_Readmission"))


def readmission_flag(encounters: DataFrame, horizon_days: int = HORIZON_DAYS,
                     keep_columns=()) -> DataFrame:
    """The 30-day flag for every acute visit, undischarged ones included (flag 0)."""
    seq = sequence_visits(encounters)
    gap = days_between("STOP", "Next_Admission_Date")
    return seq.select(F.col("Id").alias("Encounter_Id"), "PATIENT",
                      truncate_days(gap).alias("Days_To_Readmission"),
                      F.when(gap <= F.lit(float(horizon_days)), 1).otherwise(0)
                      .cast("int").alias("Is_30_Day_Readmit"),
                      *keep_columns)


def readmission_rate_by_reason(encounters: DataFrame, more_than: int = 5) -> DataFrame:
    """Percent of acute visits readmitted within 30 days per reason code.

    The reason filter follows the sequencing, so visits without a reason
    still serve as next admissions; undischarged visits count as visits.
    """
    flagged = readmission_flag(encounters, keep_columns=("REASONCODE",))
    grouped = (flagged.where(F.col("REASONCODE").isNotNull())
               .groupBy("REASONCODE")
               .agg(F.count(F.lit(1)).alias("Total_Discharges"),
                    F.sum("Is_30_Day_Readmit").cast("long").alias("Total_Readmissions")))
    return (grouped.where(F.col("Total_Discharges") > more_than)
            .withColumn("Readmission_Rate_Pct",
                        rate_pct(F.col("Total_Readmissions"), F.col("Total_Discharges")))
            .orderBy(F.col("Readmission_Rate_Pct").desc(), F.col("REASONCODE").asc()))


def prior_visits(encounters: DataFrame) -> DataFrame:
    """Number of earlier acute visits (inpatient and emergency) per acute visit."""
    return sequence_visits(encounters).select(
        F.col("Id").alias("Encounter_Id"), "PATIENT", "START",
        F.col("Prior_Visits").alias("Prior_Inpatient_Visits"))


def length_of_stay(encounters: DataFrame) -> DataFrame:
    """Fractional days from admission to discharge for every inpatient visit."""
    return (key_rows(encounters).where(F.col("ENCOUNTERCLASS") == "inpatient")
            .select(F.col("Id").alias("Encounter_Id"),
                    days_between("START", "STOP").alias("Length_Of_Stay_Days")))


def age_at_encounter(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Patient age in whole 365.25-day years at every visit with a known patient."""
    e = key_rows(encounters).select("Id", "PATIENT", "START")
    p = key_rows(patients).select(F.col("Id").alias("Patient_Id"), "BIRTHDATE")
    return (e.join(p, e.PATIENT == p.Patient_Id, "inner")
            .select(F.col("Id").alias("Encounter_Id"), "Patient_Id",
                    F.col("START").alias("Encounter_Date"), "BIRTHDATE",
                    age_years("BIRTHDATE", "START").alias("Age_At_Encounter")))


def high_utilizers(patients: DataFrame, encounters: DataFrame, more_than: int = 3) -> DataFrame:
    """Patients with more than ``more_than`` acute visits, most visits first.

    Visits are counted per patient before the join (combined map-side), so
    a patient with very many visits contributes one row to the join.
    """
    visits = (key_rows(encounters).where(is_acute())
              .groupBy("PATIENT").agg(F.count(F.lit(1)).alias("Total_Acute_Visits"))
              .where(F.col("Total_Acute_Visits") > more_than))
    p = key_rows(patients).select(F.col("Id").alias("Patient_Id"), "GENDER")
    return (visits.join(p, visits.PATIENT == p.Patient_Id, "inner")
            .select("Patient_Id", "GENDER", "Total_Acute_Visits")
            .orderBy(F.col("Total_Acute_Visits").desc(), F.col("Patient_Id").asc()))


def length_of_stay_by_class(encounters: DataFrame) -> DataFrame:
    """Stay length of discharged acute visits per class: count, mean, exact median, maximum.

    The median is exact and distributed (see
    :func:`wardstat.operators.prepare.exact_medians`), so a class with very
    many visits is never ordered in one task.
    """
    base = readmission_base(encounters).select("ENCOUNTERCLASS", "Length_Of_Stay")
    stats = base.groupBy("ENCOUNTERCLASS").agg(
        F.count(F.lit(1)).alias("Total_Discharges"),
        F.round(F.avg("Length_Of_Stay"), 4).alias("Mean_Length_Of_Stay"),
        F.max("Length_Of_Stay").alias("Max_Length_Of_Stay"))
    medians = exact_medians(base.select(F.col("ENCOUNTERCLASS").alias("feature"),
                                        F.col("Length_Of_Stay").alias("value")))
    return (stats.join(medians.withColumnRenamed("feature", "ENCOUNTERCLASS")
                       .withColumnRenamed("median", "Median_Length_Of_Stay"), "ENCOUNTERCLASS", "left")
            .select("ENCOUNTERCLASS", "Total_Discharges", "Mean_Length_Of_Stay",
                    "Median_Length_Of_Stay", "Max_Length_Of_Stay")
            .orderBy("ENCOUNTERCLASS"))


# ---------------------------------------------------------------- reference SQL

_ACUTE = "('inpatient', 'emergency')"

SEQUENCED_CTE = f"""
sequenced AS (
    SELECT *,
        CAST(row_number() OVER w - 1 AS INTEGER) AS Prior_Visits,
        lead(START) OVER w AS Next_Admission_Date
    FROM keyed_encounters
    WHERE ENCOUNTERCLASS IN {{classes}}
    WINDOW w AS (PARTITION BY PATIENT ORDER BY START, Id)
)"""

READMISSION_BASE_SQL = f"""
WITH {KEYED_CTES}, {SEQUENCED_CTE.format(classes=_ACUTE)}
SELECT Id AS Encounter_Id, PATIENT, START, STOP, ENCOUNTERCLASS, REASONCODE, TOTAL_CLAIM_COST,
       Prior_Visits, Next_Admission_Date,
       {sql_days('START', 'STOP')} AS Length_Of_Stay,
       CAST(trunc({sql_days('STOP', 'Next_Admission_Date')}) AS INTEGER) AS Days_To_Readmission,
       CAST(CASE WHEN {sql_days('STOP', 'Next_Admission_Date')} <= 30 THEN 1 ELSE 0 END AS INTEGER)
           AS Target_Readmitted_30D
FROM sequenced WHERE STOP IS NOT NULL
"""

NEXT_ADMISSION_SQL = f"""
WITH {KEYED_CTES}, {SEQUENCED_CTE.format(classes="('inpatient', 'emergency', 'urgentcare')")}
SELECT Id AS Encounter_Id, PATIENT, START AS Admission_Date, STOP AS Discharge_Date,
       Next_Admission_Date,
       CAST(trunc({sql_days('STOP', 'Next_Admission_Date')}) AS INTEGER) AS Days_To_Readmission
FROM sequenced
"""

_FLAGGED = f"""
flagged AS (
    SELECT Id AS Encounter_Id, PATIENT, REASONCODE,
           CAST(trunc({sql_days('STOP', 'Next_Admission_Date')}) AS INTEGER) AS Days_To_Readmission,
           CAST(CASE WHEN {sql_days('STOP', 'Next_Admission_Date')} <= 30 THEN 1 ELSE 0 END
                AS INTEGER) AS Is_30_Day_Readmit
    FROM sequenced
)"""

READMISSION_FLAG_SQL = f"""
WITH {KEYED_CTES}, {SEQUENCED_CTE.format(classes=_ACUTE)}, {_FLAGGED}
SELECT Encounter_Id, PATIENT, Days_To_Readmission, Is_30_Day_Readmit FROM flagged
"""

READMISSION_RATE_BY_REASON_SQL = f"""
WITH {KEYED_CTES}, {SEQUENCED_CTE.format(classes=_ACUTE)}, {_FLAGGED},
grouped AS (
    SELECT REASONCODE, count(*) AS Total_Discharges,
           CAST(sum(Is_30_Day_Readmit) AS BIGINT) AS Total_Readmissions
    FROM flagged WHERE REASONCODE IS NOT NULL GROUP BY REASONCODE HAVING count(*) > 5
)
SELECT REASONCODE, Total_Discharges, Total_Readmissions,
       {sql_ratio_rounded('Total_Readmissions', 'Total_Discharges', 2, scale=100)}
           AS Readmission_Rate_Pct
FROM grouped ORDER BY Readmission_Rate_Pct DESC, REASONCODE ASC
"""

PRIOR_VISITS_SQL = f"""
WITH {KEYED_CTES}, {SEQUENCED_CTE.format(classes=_ACUTE)}
SELECT Id AS Encounter_Id, PATIENT, START, Prior_Visits AS Prior_Inpatient_Visits FROM sequenced
"""

LENGTH_OF_STAY_SQL = f"""
WITH {KEYED_CTES}
SELECT Id AS Encounter_Id, {sql_days('START', 'STOP')} AS Length_Of_Stay_Days
FROM keyed_encounters WHERE ENCOUNTERCLASS = 'inpatient'
"""

AGE_AT_ENCOUNTER_SQL = f"""
WITH {KEYED_CTES}
SELECT e.Id AS Encounter_Id, p.Id AS Patient_Id, e.START AS Encounter_Date, p.BIRTHDATE,
       CAST(trunc((epoch_us(e.START) - CAST(p.BIRTHDATE - DATE '1970-01-01' AS BIGINT) * 86400000000)
                  / 86400000000.0 / 365.25) AS INTEGER) AS Age_At_Encounter
FROM keyed_encounters e JOIN keyed_patients p ON e.PATIENT = p.Id
"""

HIGH_UTILIZERS_SQL = f"""
WITH {KEYED_CTES}
SELECT p.Id AS Patient_Id, p.GENDER, count(*) AS Total_Acute_Visits
FROM keyed_patients p JOIN keyed_encounters e ON p.Id = e.PATIENT
WHERE e.ENCOUNTERCLASS IN {_ACUTE}
GROUP BY p.Id, p.GENDER HAVING count(*) > 3
ORDER BY Total_Acute_Visits DESC, Patient_Id ASC
"""

LENGTH_OF_STAY_BY_CLASS_SQL = f"""
WITH {KEYED_CTES}, {SEQUENCED_CTE.format(classes=_ACUTE)},
base AS (SELECT ENCOUNTERCLASS, {sql_days('START', 'STOP')} AS los FROM sequenced WHERE STOP IS NOT NULL)
SELECT ENCOUNTERCLASS, count(*) AS Total_Discharges, round(avg(los), 4) AS Mean_Length_Of_Stay,
       median(los) AS Median_Length_Of_Stay, max(los) AS Max_Length_Of_Stay
FROM base GROUP BY ENCOUNTERCLASS ORDER BY ENCOUNTERCLASS
"""

READMISSION_EPISODES_SQL = f"""
WITH {KEYED_CTES}, {SEQUENCED_CTE.format(classes=_ACUTE)},
marked AS (SELECT *, CASE WHEN {sql_days('STOP', 'Next_Admission_Date')} <= 30 THEN 0 ELSE 1 END AS ends
           FROM sequenced),
numbered AS (SELECT *, sum(ends) OVER (PARTITION BY PATIENT ORDER BY START, Id) - ends AS episode FROM marked)
SELECT arg_min(Id, (START, Id)) AS First_Encounter_Id, PATIENT, min(START) AS Episode_Start,
       CASE WHEN count(STOP) = count(*) THEN max(STOP) END AS Episode_End, count(*) AS Visit_Count,
       CAST(sum(CASE WHEN NOT isnan(TOTAL_CLAIM_COST) THEN CAST(TOTAL_CLAIM_COST AS DECIMAL(28, 10)) END) AS DOUBLE)
           AS Total_Claim_Cost
FROM numbered GROUP BY PATIENT, episode
"""

READMISSION_RATE_BY_PAYER_SQL = f"""
WITH {KEYED_CTES}, {SEQUENCED_CTE.format(classes=_ACUTE)},
g AS (SELECT PAYER, count(*) AS Total_Discharges,
             count(CASE WHEN {sql_days('STOP', 'Next_Admission_Date')} <= 30 THEN 1 END) AS Total_Readmissions
      FROM sequenced WHERE STOP IS NOT NULL GROUP BY PAYER)
SELECT PAYER, Total_Discharges, Total_Readmissions,
       {sql_ratio_rounded('Total_Readmissions', 'Total_Discharges', 2, scale=100)} AS Readmission_Rate_Pct
FROM g ORDER BY Readmission_Rate_Pct DESC, PAYER ASC NULLS FIRST
"""
