"""Feature semantics on hand-made visits: windows, gaps, intervals and lenient numbers."""

from fixtures import edge_tables
from wardstat.operators import conditions, features, observations, visits

EXPECTED = {
    # Encounter_Id: Age, LOS, Prior, Days, Active, Diab, Hyp, HF, SBP, BMI, Meds, Label
    "e1": (39, 2.5, 0, 30, 2, 1, 1, 0, 130.0, 31.5, 2, 1),
    "e3": (39, 0.25, 1, 30, 1, 1, 0, 0, 60.0, None, 0, 0),
    "e4": (40, 6.0, 2, 0, 2, 1, 0, 1, None, None, 0, 1),
    "e6": (40, 0.25, 4, None, 1, 1, 0, 0, None, None, 0, 0),
    "e8": (19, 1.0, 0, None, 0, 0, 0, 0, None, None, 0, 0),
}
COLS = ["Age", "Length_Of_Stay", "Prior_Visits", "Days_To_Readmission", "Active_Conditions",
        "Has_Diabetes", "Has_Hypertension", "Has_Heart_Failure", "Avg_Systolic_BP", "Discharge_BMI",
        "Unique_Medications_Prescribed", "Target_Readmitted_30D"]


def test_feature_matrix_edge_cases(spark):
    m = features.ml_feature_matrix(*edge_tables(spark))
    got = {r["Encounter_Id"]: tuple(r[c] for c in COLS) for r in m.collect()}
    assert got == EXPECTED


def test_next_admission_includes_urgent_care(spark):
    _, e, *_ = edge_tables(spark)
    rows = {r.Encounter_Id: r for r in visits.next_admission(e).collect()}
    assert rows["e7"].Days_To_Readmission == 11
    assert set(rows) == {"e1", "e3", "e4", "e5", "e6", "e7", "e8"}


def test_readmission_flag_keeps_undischarged(spark):
    _, e, *_ = edge_tables(spark)
    rows = {r.Encounter_Id: r for r in visits.readmission_flag(e).collect()}
    assert rows["e5"].Days_To_Readmission is None and rows["e5"].Is_30_Day_Readmit == 0


def test_chronic_flags_ignore_dates(spark):
    _, e, c, _, _ = edge_tables(spark)
    rows = {r.Encounter_Id: r for r in conditions.chronic_condition_flags(e, c).collect()}
    for i in ["e1", "e2", "e3", "e4", "e5", "e6"]:
        assert (rows[i].Has_Diabetes, rows[i].Has_Hypertension, rows[i].Has_Heart_Failure) == (1, 1, 1)
    assert (rows["e8"].Has_Diabetes, rows["e8"].Has_Hypertension) == (0, 0)


def test_lenient_numbers(spark):
    df = spark.createDataFrame(
        [("131.2 mmHg",), (" 118",), ("refused",), ("NA",), ("",), ("1.2e2",), (None,), ("-.5x",),
         ("+7.",), ("1e",)], "VALUE string")
    from wardstat.functions.numbers import lenient_number
    got = [r[0] for r in df.select(lenient_number("VALUE")).collect()]
    assert got == [131.2, 118.0, 0.0, 0.0, 0.0, 120.0, None, -0.5, 7.0, 1.0]


def test_vitals_skip_visits_without_readings(spark):
    _, e, _, o, _ = edge_tables(spark)
    sbp = {r.Encounter_Id: r.Avg_Systolic_BP for r in observations.avg_systolic_bp(e, o).collect()}
    assert sbp == {"e1": 130.0, "e3": 60.0, "e4": None}
    bmi = {r.Encounter_Id: r.Discharge_BMI for r in observations.max_bmi(e, o).collect()}
    assert bmi == {"e1": 31.5}
