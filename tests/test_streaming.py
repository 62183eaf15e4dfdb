"""Streaming jobs reach the batch result, including across a stop and restart."""

import datetime as dt

import pyspark.sql.functions as F

from helpers import rows
from wardstat.operators import keying, visits
from wardstat.schemas import ENCOUNTERS
from wardstat.sources.tables import read_table
from wardstat.streaming import ingest, labels


def _arrivals(spark, small_dir, root, parts=3):
    e = read_table(spark, small_dir, "encounters")
    part = F.pmod(F.xxhash64("Id", "STOP"), F.lit(parts))
    for i in range(parts):
        e.where(part == i).coalesce(1).write.parquet(f"{root}/src/{i}")
    return e, f"{root}/src/*"


def test_ingest_survives_restart(spark, small_dir, tmp_path):
    e, src = _arrivals(spark, small_dir, str(tmp_path))
    work = str(tmp_path / "work")
    # First run stops after one file; the restart resumes from the checkpoint.
    q = ingest.start_encounter_ingest(spark, src.replace("*", "0"), work)
    q.awaitTermination()
    q = ingest.start_encounter_ingest(spark, src, work)
    q.awaitTermination()
    got = ingest.ingested_encounters(spark, work).toPandas()
    want = keying.key_rows(e).toPandas()
    assert rows(got) == rows(want[got.columns])


def test_labels_match_batch_labels(spark, small_dir, tmp_path):
    e, src = _arrivals(spark, small_dir, str(tmp_path))
    work = str(tmp_path / "work")
    labels.start_readmission_labels(spark, src, work).awaitTermination()
    got = labels.current_labels(spark, work).toPandas()
    want = visits.readmission_base(e).toPandas()
    assert rows(got) == rows(want[got.columns])


def test_labels_follow_conflicting_versions_of_a_visit(spark, tmp_path):
    """Made-up visits: later deliveries bring other versions of visits that have a label."""
    day = lambda n: dt.datetime(2020, 1, n)
    visit = lambda key, patient, n, kind="inpatient", note="stay", cost=5.0: (
        key, day(n), day(n + 1), patient, "org", "doctor", "payer", kind, "1", note, cost, 9.0, 0.0, None)
    deliveries = [
        [visit("a", "p", 1), visit("b", "p", 5), visit("c", "p", 9), visit("d", "q", 1), visit("e", None, 1), visit("f", "q", 3, cost=0.0)],
        [visit("b", "r", 5, kind="wellness"), visit("d", "q", 1), visit("g", "q", 7, kind=None), visit("f", "q", 3, cost=-0.0)],
        [visit("c", "p", 9, note="other stay"), visit("h", "q", 9)],
    ]
    for i, delivery in enumerate(deliveries):
        spark.createDataFrame(delivery, ENCOUNTERS).coalesce(1).write.parquet(f"{tmp_path}/src/{i}")
        labels.start_readmission_labels(spark, f"{tmp_path}/src/*", f"{tmp_path}/work").awaitTermination()
        arrived = spark.createDataFrame(sum(deliveries[:i + 1], []), ENCOUNTERS)
        want = visits.readmission_base(arrived).toPandas()
        assert rows(labels.current_labels(spark, f"{tmp_path}/work").toPandas()[want.columns]) == rows(want)
    assert set(want["Encounter_Id"]) == {"a", "d", "e", "f", "h"}
    assert "DESCRIPTION" not in spark.read.parquet(f"{tmp_path}/work/arrivals").columns
