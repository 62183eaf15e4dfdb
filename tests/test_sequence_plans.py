"""Two-level sequencing against a single window, and the shape of physical plans."""

# All rows built here are made up for the tests.

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from wardstat.operators import features, sequence, visits
from wardstat.sources.tables import read_tables


def test_sequence_matches_single_window(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        who = rng.choice(["hot"] * 8 + ["a", "b", None])
        start = 1_500_000_000 + rng.randint(0, 400) * 43_200
        rows.append((f"id{i:04d}", who, start))
    df = (spark.createDataFrame(rows, "Id string, PATIENT string, s long")
          .withColumn("START", F.timestamp_seconds("s")).drop("s"))
    got = sequence.sequence_events(df, "PATIENT", "START", "Id", chunk_days=3)
    w = Window.partitionBy("PATIENT").orderBy("START", "Id")
    want = df.select("Id", (F.row_number().over(w) - 1).alias("p"), F.lead("START").over(w).alias("n"))
    a = {r.Id: (r.prior_count, r.next_ts) for r in got.collect()}
    b = {r.Id: (r.p, r.n) for r in want.collect()}
    assert a == b


def test_running_totals_match_cumulative_sum(spark):
    rng = random.Random(9)
    rows = [(rng.choice(["x", "y", None]), rng.randint(0, 100), rng.randint(-2, 3)) for _ in range(400)]
    df = spark.createDataFrame(rows, "k string, t int, v long")
    got = sequence.running_totals(df.withColumn("i", F.monotonically_increasing_id()), "k",
                                  (F.col("t") / 7).cast("long"), [F.col("t"), F.col("i")], ["v"])
    w = Window.partitionBy("k").orderBy("t", "i").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("i", F.monotonically_increasing_id()).withColumn("v", F.sum("v").over(w))
    assert sorted(got.select("i", "v").collect()) == sorted(want.select("i", "v").collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_pairwise_joins_or_python(spark, small_dir):
    t = read_tables(spark, small_dir)
    matrix = features.ml_feature_matrix(t["patients"], t["encounters"], t["conditions"],
                                        t["observations"], t["medications"])
    for df in (matrix, visits.readmission_rate_by_reason(t["encounters"])):
        plan = _plan(df)
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan


def test_scan_prunes_columns(spark, small_dir):
    t = read_tables(spark, small_dir)
    plan = _plan(visits.length_of_stay(t["encounters"]))
    assert "ReadSchema: struct<Id:string,START:timestamp,STOP:timestamp" in plan
