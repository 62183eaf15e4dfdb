"""Earlier and latest visits: an exact cut by time, and drift of the features between the two.

The cut is found without ordering the table.  Visits are counted per day, then per
second of the day that holds the cut; only visits discharged within one second are
ever compared one by one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.time import MICROS_PER_DAY
from wardstat.operators.prepare import unpivot, unpivot_text
from wardstat.operators.sequence import running_totals
from wardstat.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES

# Widths, in microseconds, of the time steps in which visits are counted.
STEPS = (MICROS_PER_DAY, 1_000_000)


def latest_cut(df: DataFrame, share: float, ts: str = "STOP", tiebreak: str = "Encounter_Id"):
    """The first row, as ``(ts, tiebreak)``, of the latest ``ceil(share * n)`` in that order.

    ``ts`` must not be NULL.  Returns None when there are no such rows.
    """
    left = math.ceil(round(share * df.count(), 9))
    if not left:
        return None
    micros, near = F.unix_micros(ts), df.select(ts, tiebreak)
    for width in STEPS:
        step = (micros - F.pmod(micros, F.lit(width))).alias("_step")
        # One row per step: at most the days of the time span, then the seconds of a day.
        counts = near.groupBy(step).agg(F.count(F.lit(1)).alias("_n"))
        later = Window.orderBy(F.col("_step").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cut = (counts.withColumn("_upto", F.sum("_n").over(later)).where(F.col("_upto") >= left)
               .orderBy("_upto").first())
        left -= cut["_upto"] - cut["_n"]
        near = near.where((micros >= cut["_step"]) & (micros < cut["_step"] + width))
    first = (near.orderBy(F.col(ts).desc(), F.col(tiebreak).desc()).limit(left)
             .agg(F.min(F.struct(micros.alias("at"), F.col(tiebreak).alias("tie"))).alias("m")).first()["m"])
    return first["at"], first["tie"]


def is_latest(cut, ts: str = "STOP", tiebreak: str = "Encounter_Id"):
    """Whether a row belongs to the latest rows that begin with ``cut`` (see :func:`latest_cut`)."""
    if cut is None:
        return F.lit(False)
    at, tie = cut
    return (F.unix_micros(ts) > at) | ((F.unix_micros(ts) == at) & (F.col(tiebreak) >= tie))


def _filled(feature: str, numeric: bool):
    value = F.nanvl(F.col(feature).cast("double"), F.lit(None).cast("double")) if numeric else F.col(feature)
    return value.isNotNull()


def _sides(matrix: DataFrame, current, numeric, categorical) -> DataFrame:
    """Per feature: its filled rows in either period and the shares of missing ones."""
    features = [(f, True) for f in numeric] + [(f, False) for f in categorical]
    periods = (~current, current)
    counts = matrix.agg(*[F.count_if(p) for p in periods],
                        *[F.count_if(p & _filled(*f)) for f in features for p in periods]).first()
    rows = []
    for i, (name, _) in enumerate(features):
        filled = counts[2 + 2 * i:4 + 2 * i]
        rows.append((name, *filled, *[1 - k / n if n else None for k, n in zip(filled, counts[:2])]))
    return matrix.sparkSession.createDataFrame(
        rows, "feature string, _old_n long, _new_n long, Baseline_Missing_Share double, Current_Missing_Share double")


def feature_drift_report(matrix: DataFrame, share: float = 0.2, numeric=NUMERIC_FEATURES,
                         categorical=CATEGORICAL_FEATURES) -> DataFrame:
    """How far each feature's distribution in the latest visits has moved from the earlier ones.

    ``matrix`` needs the features, ``Encounter_Id`` and the discharge time ``STOP``;
    it is read several times and should be stored.  ``Drift`` goes from 0 to 1: for a
    numeric feature it is the largest gap between the two running distributions, for a
    categorical one half the summed difference of the shares.  Missing values (NULL
    and NaN) are left out of it and reported as shares of their own.  Without values
    in one of the periods it is NULL.

    Equal values are counted before anything is ordered, and the running counts of a
    feature go through ranges of its values, so no task holds a whole feature.
    """
    current = is_latest(latest_cut(matrix, share))
    sides = F.broadcast(_sides(matrix, current, numeric, categorical))  # one row per feature
    marked = matrix.withColumn("_new", current)

    def counted(long: DataFrame) -> DataFrame:
        return (long.where(F.col("value").isNotNull()).groupBy("feature", "value")
                .agg(F.count_if(~F.col("_new")).alias("_old"), F.count_if("_new").alias("_new")))

    # A range of values is a chunk of the running totals: range partitions are numbered in order.
    ranges = counted(unpivot(marked, list(numeric), "_new")).repartitionByRange("feature", "value")
    running = running_totals(ranges, "feature", F.spark_partition_id().cast("long"), [F.col("value").asc()],
                             ["_old", "_new"])
    difference = F.abs(F.col("_old") / F.col("_old_n") - F.col("_new") / F.col("_new_n"))
    both = (F.col("_old_n") > 0) & (F.col("_new_n") > 0)
    gaps = running.join(sides, "feature").where(both).groupBy("feature").agg(F.max(difference).alias("Drift"))
    moved = (counted(unpivot_text(marked, list(categorical), "_new")).join(sides, "feature").where(both)
             .groupBy("feature").agg((F.sum(difference) / 2).alias("Drift")))
    return (sides.join(gaps.unionByName(moved), "feature", "left")
            .select("feature", "Baseline_Missing_Share", "Current_Missing_Share", "Drift"))


# ---------------------------------------------------------------- reference SQL
# Runs over the matrix rows, registered as ``ml_feature_matrix``, and the encounters.

def _drift_sql(feature: str, numeric: bool) -> str:
    value = f"CASE WHEN NOT isnan(CAST({feature} AS DOUBLE)) THEN CAST({feature} AS DOUBLE) END" if numeric else feature
    distance = ("""(SELECT max(abs(o - n)) FROM (
        SELECT sum(sum(CASE WHEN latest THEN 0 ELSE 1 END)) OVER (ORDER BY v) / any_value(so) AS o,
               sum(sum(CASE WHEN latest THEN 1 ELSE 0 END)) OVER (ORDER BY v) / any_value(sn) AS n
        FROM x, sizes WHERE v IS NOT NULL GROUP BY v))""" if numeric else """(SELECT sum(abs(o - n)) / 2 FROM (
        SELECT count(CASE WHEN NOT latest THEN 1 END) / any_value(so) AS o, count(CASE WHEN latest THEN 1 END) / any_value(sn) AS n
        FROM x, sizes WHERE v IS NOT NULL GROUP BY v))""")
    return f"""
SELECT * FROM (WITH x AS (SELECT latest, {value} AS v FROM periods),
sizes AS (SELECT count(CASE WHEN NOT latest THEN v END) AS so, count(CASE WHEN latest THEN v END) AS sn FROM x)
SELECT '{feature}' AS feature,
       (SELECT avg(CASE WHEN v IS NULL THEN 1.0 ELSE 0 END) FROM x WHERE NOT latest) AS Baseline_Missing_Share,
       (SELECT avg(CASE WHEN v IS NULL THEN 1.0 ELSE 0 END) FROM x WHERE latest) AS Current_Missing_Share,
       {distance} AS Drift)"""


FEATURE_DRIFT_REPORT_SQL = """
WITH stops AS (SELECT Id, any_value(STOP) AS STOP FROM encounters GROUP BY Id),
periods AS (SELECT m.*, row_number() OVER (ORDER BY s.STOP DESC, m.Encounter_Id DESC)
                        <= ceil(0.2 * count(*) OVER ()) AS latest
            FROM ml_feature_matrix m JOIN stops s ON s.Id = m.Encounter_Id)
""" + "\nUNION ALL\n".join([_drift_sql(f, True) for f in NUMERIC_FEATURES] + [_drift_sql(f, False) for f in CATEGORICAL_FEATURES])
