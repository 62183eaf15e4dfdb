"""CSV extracts, cleaning steps and the versioned warehouse."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardstat.plans import load
from wardstat.schemas import ENCOUNTERS
from wardstat.sources.warehouse import Warehouse


def _encounter_rows(spark):
    # Made-up visits for the test, with awkward text: padding, quotes, commas, 'NA'.
    t = dt.datetime(2020, 1, 1, 8, 0, tzinfo=dt.timezone.utc)
    rows = [("e1", t, None, "p1", None, None, None, "inpatient ", "1", 'say "hi", ok', 1.5, 2.25, None, ""),
            ("e2", t, t, " p2", None, None, None, "Emergency", "2", "line", None, 1e7, 0.1, "NA")]
    return spark.createDataFrame(rows, ENCOUNTERS)


def test_warehouse_keeps_previous_version_until_commit(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.write("t", spark.createDataFrame([(1,)], "x int"))
    assert wh.read("t").collect()[0].x == 1
    failing = spark.range(3).select(F.raise_error(F.lit("stop")).alias("x"))
    with pytest.raises(Exception):
        wh.write("t", failing)
    assert wh.read("t").collect()[0].x == 1
    wh.write("t", spark.createDataFrame([(2,)], "x int"))
    assert wh.read("t").collect()[0].x == 2


def test_load_splits_children_into_loaded_and_quarantined(spark, tmp_path):
    import os
    from wardstat.plans import load
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    names = ["patients", "encounters", "conditions", "observations", "medications"]
    extracts = {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in names}
    wh = Warehouse(spark, str(tmp_path / "wh"))
    load.load_clinical_warehouse(spark, extracts, wh).collect()
    for child in ("conditions", "observations", "medications"):
        loaded = wh.read(child).count()
        quarantined = wh.read(f"quarantine/{child}")
        assert loaded + quarantined.count() == extracts[child].count()
        reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
        assert reasons <= {"PATIENT matches no loaded parent", "ENCOUNTER matches no loaded parent"}
    conflicts = wh.read("quarantine/patients").where("reason = 'conflicting rows for key'").count()
    assert conflicts > 0


@pytest.mark.parametrize("few", [0, 1000])
def test_load_keys_rows_with_few_and_many_repeated_ids(spark, monkeypatch, few):
    monkeypatch.setattr(load, "FEW_IDS", few)
    rows = [("a", 1), ("b", 1), ("b", 1), ("c", 1), ("c", 2), (None, 1)]
    df = spark.createDataFrame(rows, "Id string, x int")
    keyed, rejected = load._split_keyed(df, "patients")
    assert sorted(map(tuple, keyed.collect())) == [("a", 1), ("b", 1)]
    assert sorted(r.reason for r in rejected.collect()) == ["conflicting rows for key"] * 2 + ["null key"]
    tagged = load._tag_references(df, [("Id", spark.createDataFrame([("a",), ("b",)], "Id string"))])
    assert sorted(r.x for r in tagged.where("_reason is not null").collect()) == [1, 2]
