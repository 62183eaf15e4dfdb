"""What happens after discharge, and how facilities and patient groups compare.

Follow-up visits, the course of readmissions and deaths over the days after discharge,
observed against expected readmissions per facility, and the risk score's quality
within each group of patients.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.numbers import exact_decimal, rate_pct
from wardstat.functions.text import is_acute
from wardstat.functions.time import days_between, utc_date
from wardstat.operators.keying import key_rows
from wardstat.operators.sequence import running_totals, timestamp_chunk
from wardstat.operators.sql_common import KEYED_CTES, sql_days, sql_ratio_rounded, sql_utc_date
from wardstat.operators.visits import HORIZON_DAYS, SEQUENCED_CTE, readmission_base
from wardstat.schemas import LABEL

# Encounter classes that count as a follow-up of a hospital stay (exact spelling).
FOLLOW_UP_CLASSES = ("wellness", "ambulatory", "outpatient", "home", "virtual")
AUDITED_ATTRIBUTES = ("GENDER", "RACE", "ETHNICITY", "COUNTY")


def discharge_follow_up(encounters: DataFrame, within_days: int = HORIZON_DAYS) -> DataFrame:
    """For every discharged acute visit, the patient's first non-acute visit soon after it.

    It starts at or after the discharge, at most ``within_days`` later and before the
    next admission.  Discharges and candidates of a patient are swept together, latest
    first, in time chunks as wide as the search; a candidate also joins the chunk before
    its own, so each discharge finds its next one without the patient's other chunks.
    """
    chunk = timestamp_chunk("at", within_days)
    left = readmission_base(encounters).select(
        "PATIENT", F.col("STOP").alias("at"), F.lit(1).alias("kind"), F.col("Encounter_Id").alias("id"), "Next_Admission_Date")
    candidates = (key_rows(encounters).where(is_acute("ENCOUNTERCLASS", FOLLOW_UP_CLASSES) & F.col("PATIENT").isNotNull())
                  .select("PATIENT", F.col("START").alias("at"), F.lit(0).alias("kind"), F.col("Id").alias("id"),
                          F.lit(None).cast("timestamp").alias("Next_Admission_Date")))
    events = left.withColumn("chunk", chunk).unionByName(
        candidates.withColumn("chunk", F.explode(F.array(chunk, chunk - 1))))
    # Latest first; of candidates that start together the smallest id comes last.
    sweep = (Window.partitionBy("PATIENT", "chunk").orderBy(F.col("at").desc(), "kind", F.col("id").desc())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = F.last(F.when(F.col("kind") == 0, F.struct("id", "at")), ignorenulls=True).over(sweep)
    days = days_between("at", "next.at")
    in_time = (days <= within_days) & F.coalesce(F.col("next.at") < F.col("Next_Admission_Date"), F.lit(True))
    return (events.withColumn("next", found).where("kind = 1").select(
        F.col("id").alias("Encounter_Id"), "PATIENT", F.col("at").alias("DISCHARGE_DATE"),
        F.when(in_time, F.col("next.id")).alias("Follow_Up_Id"), F.when(in_time, F.col("next.at")).alias("Follow_Up_Date"),
        F.when(in_time, days).alias("Days_To_Follow_Up")))


def time_to_readmission(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Share of discharged acute visits readmitted, and share ended by death, by day after discharge.

    A cumulative-incidence curve for competing outcomes: visits are at risk until the
    readmission, the death or the end of the data, whichever comes first.  Visits are
    counted per day first; the running products go over one row per day.
    """
    last_start = encounters_end(encounters)
    people = key_rows(patients).select("Id", "DEATHDATE")
    left = utc_date("STOP")
    visits = (readmission_base(encounters).select("PATIENT", left.alias("left"), utc_date("Next_Admission_Date").alias("back"))
              .join(people, F.col("PATIENT") == F.col("Id"))
              .where(F.col("DEATHDATE").isNull() | (F.col("DEATHDATE") > F.col("left"))))
    end = F.least("back", "DEATHDATE", F.lit(last_start))
    outcome = F.when(F.col("back") == end, "readmitted").when(F.col("DEATHDATE") == end, "died")
    days = (visits.select(F.greatest(F.date_diff(end, "left"), F.lit(0)).alias("Day"), outcome.alias("outcome"))
            .groupBy("Day").agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("outcome") == "readmitted").alias("Readmissions"),
                                F.count_if(F.col("outcome") == "died").alias("Deaths")))
    later = Window.orderBy(F.col("Day").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("Day").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.orderBy("Day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = (days.withColumn("At_Risk", F.sum("_n").over(later))
             .withColumn("_free", F.coalesce(F.product(1 - (F.col("Readmissions") + F.col("Deaths")) / F.col("At_Risk")).over(before), F.lit(1.0))))
    share = lambda count: F.sum(F.col("_free") * F.col(count) / F.col("At_Risk")).over(upto)
    return (curve.select("Day", "At_Risk", "Readmissions", "Deaths", share("Readmissions").alias("Readmitted_Share"),
                         share("Deaths").alias("Died_Share"))
            .where("Readmissions + Deaths > 0").orderBy("Day"))


def encounters_end(encounters: DataFrame):
    """UTC date of the latest start of all keyed encounters; None without any."""
    return key_rows(encounters).agg(utc_date(F.max("START")).alias("d")).first()["d"]


def facility_readmission_comparison(predictions: DataFrame, matrix: DataFrame, encounters: DataFrame,
                                    facilities: DataFrame) -> DataFrame:
    """Each facility's observed 30-day readmissions against those expected from its patients' risk.

    Expected readmissions are the facility's sum of risk scores, scaled so that all
    facilities together expect as many as were observed.
    """
    where = key_rows(encounters).select(F.col("Id").alias("_visit"), "ORGANIZATION")
    labels = matrix.select(F.col("Encounter_Id").alias("_labelled"), LABEL)
    per_facility = (predictions.join(labels, F.col("ENCOUNTER_ID") == F.col("_labelled"))
                    .join(where, F.col("ENCOUNTER_ID") == F.col("_visit"), "left")
                    .groupBy("ORGANIZATION")
                    .agg(F.count(F.lit(1)).alias("Total_Discharges"), F.count_if(F.col(LABEL) == 1).alias("Observed_Readmissions"),
                         F.sum(exact_decimal("READMISSION_RISK_SCORE")).cast("double").alias("_risk")))
    everywhere = Window.partitionBy(F.lit(1))  # one row per facility
    risk = F.sum("_risk").over(everywhere)
    scaled = per_facility.withColumn("Expected_Readmissions", F.when(
        risk != 0, F.col("_risk") * F.sum("Observed_Readmissions").over(everywhere) / risk))
    named = key_rows(facilities).select(F.col("Id").alias("_facility"), F.col("NAME").alias("Facility_Name"), F.col("COUNTY").alias("Facility_County"))
    return scaled.join(named, F.col("ORGANIZATION") == F.col("_facility"), "left").select(
        "ORGANIZATION", "Facility_Name", "Facility_County", "Total_Discharges", "Observed_Readmissions",
        rate_pct(F.col("Observed_Readmissions"), F.col("Total_Discharges")).alias("Readmission_Rate_Pct"), "Expected_Readmissions",
        F.when(F.col("Expected_Readmissions") != 0, F.col("Observed_Readmissions") / F.col("Expected_Readmissions")).alias("Observed_To_Expected"))


def risk_model_subgroup_audit(scored: DataFrame, attributes=AUDITED_ATTRIBUTES, threshold: float = 0.5) -> DataFrame:
    """How well the score ranks and catches readmissions within each group of patients.

    ``scored`` has ``score``, ``label`` and the attributes, whose values are taken as given.
    Equal scores of a group are counted first; the counts of lower scores then run
    through ranges of scores, so a group that holds most patients is spread over tasks.
    """
    groups = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("group_value")) for a in attributes]))
    counts = (scored.select(groups.alias("group"), F.col("score").cast("double").alias("score"), "label").groupBy("group", "score")
              .agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") != 1).alias("neg")))
    running = running_totals(counts.withColumn("upto", F.col("neg")).repartitionByRange("group", "score"), "group",
                             F.spark_partition_id().cast("long"), [F.col("score").asc()], ["upto"])
    above = F.col("score") > threshold
    twice_wins = F.col("pos").cast("decimal(38,0)") * (2 * (F.col("upto") - F.col("neg")) + F.col("neg"))
    sums = running.groupBy("group").agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum(twice_wins).cast("double").alias("_wins"),
        F.sum(F.when(above, F.col("pos")).otherwise(0)).alias("_tp"), F.sum(F.when(above, F.col("neg")).otherwise(0)).alias("_fp"))
    return sums.select(
        "group.attribute", "group.group_value", (F.col("P") + F.col("N")).alias("Total_Encounters"), F.col("P").alias("Actual_Positives"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_wins") / (2.0 * F.col("P") * F.col("N"))).alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("_tp") / F.col("P")).alias("recall"),
        F.when(F.col("N") > 0, F.col("_fp") / F.col("N")).alias("false_positive_rate"))


# ---------------------------------------------------------------- reference SQL

_SEQUENCED = f"{KEYED_CTES}, {SEQUENCED_CTE.format(classes='(' + repr('inpatient') + ', ' + repr('emergency') + ')')}"

DISCHARGE_FOLLOW_UP_SQL = f"""
WITH {_SEQUENCED},
found AS (
    SELECT b.Id, b.PATIENT, b.STOP, arg_min(f.Id, (f.START, f.Id)) AS fid, min(f.START) AS fstart
    FROM sequenced b LEFT JOIN keyed_encounters f
      ON f.PATIENT = b.PATIENT AND f.ENCOUNTERCLASS IN {FOLLOW_UP_CLASSES} AND f.START >= b.STOP
     AND {sql_days('b.STOP', 'f.START')} <= 30 AND (b.Next_Admission_Date IS NULL OR f.START < b.Next_Admission_Date)
    WHERE b.STOP IS NOT NULL GROUP BY ALL)
SELECT Id AS Encounter_Id, PATIENT, STOP AS DISCHARGE_DATE, fid AS Follow_Up_Id, fstart AS Follow_Up_Date,
       {sql_days('STOP', 'fstart')} AS Days_To_Follow_Up
FROM found
"""

TIME_TO_READMISSION_SQL = f"""
WITH {_SEQUENCED},
v AS (SELECT {sql_utc_date('s.STOP')} AS d, {sql_utc_date('s.Next_Admission_Date')} AS r, p.DEATHDATE AS x,
             (SELECT {sql_utc_date('max(START)')} FROM keyed_encounters) AS z
      FROM sequenced s JOIN keyed_patients p ON p.Id = s.PATIENT WHERE s.STOP IS NOT NULL),
o AS (SELECT greatest(least(r, x, z) - d, 0) AS Day, r IS NOT DISTINCT FROM least(r, x, z) AS back,
             r IS DISTINCT FROM least(r, x, z) AND x IS NOT DISTINCT FROM least(r, x, z) AS dead
      FROM v WHERE x IS NULL OR x > d),
g AS (SELECT Day, sum(count(*)) OVER (ORDER BY Day DESC) AS n, count(CASE WHEN back THEN 1 END) AS r, count(CASE WHEN dead THEN 1 END) AS x
      FROM o GROUP BY Day),
f AS (SELECT *, coalesce(product(1 - (r + x) / n) OVER (ORDER BY Day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS free FROM g)
SELECT CAST(Day AS INTEGER) AS Day, CAST(n AS BIGINT) AS At_Risk, r AS Readmissions, x AS Deaths,
       sum(free * r / n) OVER (ORDER BY Day) AS Readmitted_Share, sum(free * x / n) OVER (ORDER BY Day) AS Died_Share
FROM f QUALIFY r + x > 0 ORDER BY Day
"""

# Over ``predictions`` and ``ml_feature_matrix``, like the statements of the risk reports.
FACILITY_READMISSION_COMPARISON_SQL = f"""
WITH {KEYED_CTES},
keyed_facilities AS (SELECT * FROM (SELECT DISTINCT * FROM facilities) WHERE Id IN
                     (SELECT Id FROM (SELECT DISTINCT * FROM facilities) GROUP BY Id HAVING count(*) = 1)),
g AS (SELECT e.ORGANIZATION, count(*) AS n, count(CASE WHEN m.Target_Readmitted_30D = 1 THEN 1 END) AS o, sum(r.READMISSION_RISK_SCORE) AS s
      FROM predictions r JOIN ml_feature_matrix m ON m.Encounter_Id = r.ENCOUNTER_ID
      JOIN keyed_encounters e ON e.Id = r.ENCOUNTER_ID GROUP BY 1),
x AS (SELECT *, s * sum(o) OVER () / nullif(sum(s) OVER (), 0) AS expected FROM g)
SELECT x.ORGANIZATION, f.NAME AS Facility_Name, f.COUNTY AS Facility_County, n AS Total_Discharges, o AS Observed_Readmissions,
       {sql_ratio_rounded('o', 'n', 2, scale=100)} AS Readmission_Rate_Pct, expected AS Expected_Readmissions,
       o / nullif(expected, 0) AS Observed_To_Expected
FROM x LEFT JOIN keyed_facilities f ON f.Id = x.ORGANIZATION
"""

# Over ``scored`` rows with score, label and the audited attributes.
RISK_MODEL_SUBGROUP_AUDIT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{a}' AS attribute, g AS group_value, sum(n)::BIGINT AS Total_Encounters, sum(p)::BIGINT AS Actual_Positives,
       CASE WHEN sum(p) > 0 AND sum(n - p) > 0 THEN sum(p * (below + (n - p) / 2)) / (sum(p) * sum(n - p)) END AS roc_auc,
       CASE WHEN sum(p) > 0 THEN sum(CASE WHEN score > 0.5 THEN p ELSE 0 END) / sum(p) END AS recall,
       CASE WHEN sum(n - p) > 0 THEN sum(CASE WHEN score > 0.5 THEN n - p ELSE 0 END) / sum(n - p) END AS false_positive_rate
FROM (SELECT *, coalesce(sum(n - p) OVER (PARTITION BY g ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM (SELECT {a} AS g, score, count(*) AS n, sum(label) AS p FROM scored GROUP BY 1, 2))
GROUP BY g""" for a in AUDITED_ATTRIBUTES)
