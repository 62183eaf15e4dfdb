"""A load or a set of reports becomes visible as a whole, or not at all."""

import threading

import pytest
from pyspark.sql import DataFrame

from wardstat.operators.scoring import ROW_COUNT_TABLE, store_predictions
from wardstat.plans import jobs, load
from wardstat.schemas import CLINICAL_TABLES
from wardstat.session import side_by_side
from wardstat.sources.tables import read_tables
from wardstat.sources.warehouse import Warehouse


class StopsAt(Warehouse):
    """A warehouse that fails when the named table is staged."""

    stop = None

    def stage(self, name, df, run):
        if name == self.stop:
            raise InterruptedError(name)
        return super().stage(name, df, run)


def counts(tables):
    return {name: df.count() for name, df in tables.items()}


def test_a_stopped_load_leaves_the_previous_tables(spark, small_dir, tmp_path):
    full = {n: spark.read.parquet(f"{small_dir}/{n}.parquet") for n in CLINICAL_TABLES}
    part = {n: df.limit(0) if n == "observations" else df for n, df in full.items()}
    wh = StopsAt(spark, str(tmp_path / "wh"))
    first = {r.table_name: r.row_count for r in load.load_clinical_warehouse(spark, part, wh).collect()}
    assert first == counts(wh.read_together(load.LOADED_TABLES)) and first["observations"] == 0
    for wh.stop in load.LOADED_TABLES[1:]:
        with pytest.raises(InterruptedError):
            load.load_clinical_warehouse(spark, full, wh)
    before = wh.read_together(load.LOADED_TABLES)
    assert counts(before) == first
    wh.stop = None
    second = {r.table_name: r.row_count for r in load.load_clinical_warehouse(spark, full, wh).collect()}
    assert second == counts(Warehouse(spark, wh.root).read_together(load.LOADED_TABLES)) and second["observations"] > 0
    assert counts(before) == first, "tables opened before stay readable"


def test_a_single_write_after_a_load_is_read_with_it(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    one = lambda x: spark.createDataFrame([(x,)], "x int")
    with pytest.raises(FileNotFoundError):
        wh.read_together(["a"])
    wh.publish({"a": wh.stage("a", one(1), "l1"), "b": wh.stage("b", one(1), "l1")})
    wh.write("b", one(2))
    assert [df.first().x for df in wh.read_together(["a", "b"]).values()] == [1, 2]
    wh.publish({"a": wh.stage("a", one(3), "l2"), "b": wh.stage("b", one(3), "l2")})
    assert [wh.read(t).first().x for t in "ab"] == [3, 3] and len(wh.committed_versions("b")) == 3


PREDICTIONS = ("ENCOUNTER_ID string, PATIENT_ID string, DISCHARGE_DATE timestamp, PREDICTED_READMISSION_CLASS int, "
               "READMISSION_RISK_SCORE double, MODEL_VERSION string")


def test_reports_are_replaced_in_their_place(spark, small_dir, tmp_path, monkeypatch):
    import datetime as dt
    e, p = (spark.read.parquet(f"{small_dir}/{n}.parquet") for n in ("encounters", "patients"))
    visit = e.where("ENCOUNTERCLASS = 'inpatient'").first()
    predicted = lambda n: spark.createDataFrame(
        [(visit.Id, visit.PATIENT, dt.datetime(2020, m + 1, 1), 1, 0.9, "v") for m in range(n)], PREDICTIONS)
    place = tmp_path / "current"
    read = lambda: spark.read.option("header", True).csv(str(place / "monthly_risk_trend")).count()
    jobs.publish_risk_reports(spark, predicted(3), e, p, str(tmp_path))
    names = sorted(f.name for f in place.iterdir())
    assert names == sorted(jobs.REPORTS) and read() == 3
    jobs.publish_risk_reports(spark, predicted(2), e, p, str(tmp_path))
    assert sorted(f.name for f in place.iterdir()) == names and read() == 2
    assert len(list((place / "monthly_risk_trend").glob("*.csv"))) == 1

    def stop(*args):
        raise InterruptedError

    monkeypatch.setattr(jobs, "write_csv_report", stop)
    with pytest.raises(InterruptedError):
        jobs.publish_risk_reports(spark, predicted(1), e, p, str(tmp_path))
    assert read() == 2


def test_storing_predictions_stores_their_number(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    store_predictions(wh, spark.createDataFrame([("e", "p", None, 0, 0.1, "v")] * 3, PREDICTIONS))
    assert wh.read(ROW_COUNT_TABLE).first().row_count == 3


def test_load_keeps_no_table_in_memory(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.delattr(DataFrame, "persist")
    tables = read_tables(spark, small_dir)
    counts = load.load_clinical_warehouse(spark, tables, Warehouse(spark, str(tmp_path)))
    assert {r.table_name for r in counts.where("row_count > 0").collect()} == set(tables)


def test_jobs_side_by_side_overlap_and_keep_their_order(spark):
    both = threading.Barrier(2, timeout=60)
    assert side_by_side(spark, [lambda: (both.wait(), 1)[1], lambda: (both.wait(), 2)[1]]) == [1, 2]
