"""Cuts by time, drift of features and readmission episodes against plain versions."""

# All rows built here are made up for the tests.

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from clinical_duck import duck_for
from helpers import assert_same
from wardstat.operators import features, periods, visits
from wardstat.schemas import ENCOUNTERS
from wardstat.sources.tables import read_tables

START = dt.datetime(2020, 1, 1)


def test_episodes_and_payer_rates_match_sql(spark, data_dir):
    e = read_tables(spark, data_dir)["encounters"]
    con = duck_for(data_dir)
    episodes = visits.readmission_episodes(e)
    assert_same(episodes, con.execute(visits.READMISSION_EPISODES_SQL).df())
    assert episodes.agg(F.sum("Visit_Count")).first()[0] == visits.readmission_flag(e).count()
    assert_same(visits.readmission_rate_by_payer(e), con.execute(visits.READMISSION_RATE_BY_PAYER_SQL).df(), ordered=True)


def encounters(spark, rows):
    """``(Id, patient, start day, stop day or None, cost)`` as acute visits."""
    day = lambda d: None if d is None else START + dt.timedelta(days=d)
    full = [{"Id": i, "PATIENT": p, "START": day(a), "STOP": day(b), "TOTAL_CLAIM_COST": c, "ENCOUNTERCLASS": "inpatient"}
            for i, p, a, b, c in rows]
    return spark.createDataFrame([tuple(r.get(f) for f in ENCOUNTERS.fieldNames()) for r in full], ENCOUNTERS)


def test_episodes_chain_over_many_time_chunks(spark):
    # Patient p: 40 visits 25 days apart are one chain of 1,000 days; then exactly 30 days, then more than 30.
    rows = [(f"p{i:02}", "p", 25 * i, 25 * i + 1, 1.5) for i in range(40)]
    rows += [("p40", "p", 39 * 25 + 31, 39 * 25 + 32, None), ("p41", "p", 39 * 25 + 62.5, None, float("nan"))]
    # An earlier visit that ends last, ties on START, an open last visit, and visits without a patient.
    rows += [("q1", "q", 0, 50, 1.0), ("q2", "q", 10, 12, 2.0), ("r1", "r", 5, 6, None), ("r2", "r", 5, None, 3.0),
             ("n1", None, 0, 1, 1.0), ("n2", None, 2, 3, 1.0)]
    got = {r.First_Encounter_Id: r for r in visits.readmission_episodes(encounters(spark, rows)).collect()}
    assert {k: r.Visit_Count for k, r in got.items()} == {"p00": 41, "p41": 1, "q1": 2, "r1": 2, "n1": 2}
    assert got["p00"].Total_Claim_Cost == 60 and got["p41"].Total_Claim_Cost is None
    assert got["q1"].Episode_End == START + dt.timedelta(days=50) and got["r1"].Episode_End is None


@pytest.mark.parametrize("n", [0, 1, 2, 7, 100])
def test_latest_rows_are_exact(spark, n):
    rng = random.Random(n)
    times = [START + dt.timedelta(days=rng.randrange(3), seconds=rng.randrange(2), microseconds=rng.randrange(2)) for _ in range(n)]
    rows = [(t, f"e{i:03}") for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "STOP timestamp, Encounter_Id string").repartition(4)
    got = {r.Encounter_Id for r in df.where(periods.is_latest(periods.latest_cut(df, 0.2))).collect()}
    assert got == {i for _, i in sorted(rows)[n - math.ceil(n / 5):]}


def distance(old, new, numeric):
    old, new = ([v for v in side if v is not None and v == v] for side in (old, new))
    if not old or not new:
        return None
    if numeric:
        return max(abs(sum(x <= v for x in old) / len(old) - sum(x <= v for x in new) / len(new)) for v in old + new)
    return sum(abs(old.count(v) / len(old) - new.count(v) / len(new)) for v in set(old + new)) / 2


@pytest.mark.parametrize("n", [0, 1, 60])
def test_drift_equals_brute_force(spark, n):
    rng, nan = random.Random(n), float("nan")
    rows = [(START + dt.timedelta(hours=i), f"e{i}", rng.choice([1.0, 2.0, 2.0, nan, None, -0.5, 3.0 + i // 50]),
             None if i >= n * 0.8 else 1.0, rng.choice(["a", "A", "", None, "b" if i < 40 else "c"])) for i in range(n)]
    df = spark.createDataFrame(rows, "STOP timestamp, Encounter_Id string, x double, only_old double, c string")
    got = {r.feature: tuple(r)[1:] for r in periods.feature_drift_report(df, numeric=["x", "only_old"], categorical=["c"]).collect()}
    cut = n - math.ceil(n / 5)
    for at, name in ((2, "x"), (3, "only_old"), (4, "c")):
        old, new = [r[at] for r in rows[:cut]], [r[at] for r in rows[cut:]]
        missing = [sum(v is None or v != v for v in s) / len(s) if s else None for s in (old, new)]
        assert got[name] == pytest.approx((*missing, distance(old, new, name != "c")))


def test_drift_report_matches_sql(spark, data_dir):
    matrix = features.ml_feature_matrix(*read_tables(spark, data_dir).values(), keep=("STOP",)).cache()
    assert_same(periods.feature_drift_report(matrix),
                duck_for(data_dir).execute(features.over_matrix_sql(periods.FEATURE_DRIFT_REPORT_SQL)).df())
