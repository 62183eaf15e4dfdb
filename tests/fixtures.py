"""Small hand-made clinical tables (made up for the tests) covering edge cases."""

import datetime as dt

from wardstat.schemas import CONDITIONS, ENCOUNTERS, MEDICATIONS, OBSERVATIONS, PATIENTS


def _ts(s):
    return None if s is None else dt.datetime.fromisoformat(s.replace("Z", "+00:00"))


def _d(s):
    return None if s is None else dt.date.fromisoformat(s)


def _frame(spark, schema, rows):
    names = schema.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schema)


def edge_tables(spark):
    patients = _frame(spark, PATIENTS, [
        {"Id": "p1", "BIRTHDATE": _d("1980-03-01")},
        {"Id": "p2", "BIRTHDATE": _d("2000-01-01")},
    ])
    enc = [("e1", "p1", "inpatient", "2020-01-01T08:00:00Z", "2020-01-03T20:00:00Z"),
           ("e2", "p1", "wellness", "2020-01-10T08:00:00Z", "2020-01-10T09:00:00Z"),
           ("e3", "p1", "emergency", "2020-02-02T20:00:00Z", "2020-02-03T02:00:00Z"),
           ("e4", "p1", "inpatient", "2020-03-04T14:00:00Z", "2020-03-10T14:00:00Z"),
           ("e5", "p1", "emergency", "2020-03-10T02:00:00Z", None),
           ("e6", "p1", "emergency", "2021-01-01T00:00:00Z", "2021-01-01T06:00:00Z"),
           ("e7", "p2", "urgentcare", "2018-12-20T00:00:00Z", "2018-12-20T06:00:00Z"),
           ("e8", "p2", "inpatient", "2018-12-31T20:00:00Z", "2019-01-01T20:00:00Z")]
    encounters = _frame(spark, ENCOUNTERS, [
        {"Id": i, "PATIENT": p, "ENCOUNTERCLASS": c, "START": _ts(s), "STOP": _ts(e)}
        for i, p, c, s, e in enc])
    conditions = _frame(spark, CONDITIONS, [
        {"PATIENT": "p1", "ENCOUNTER": "e1", "CODE": "c1", "DESCRIPTION": "Prediabetes",
         "START": _d("2020-01-01")},
        {"PATIENT": "p1", "ENCOUNTER": "e1", "CODE": "c2", "DESCRIPTION": "Hypertension",
         "START": _d("2020-01-01"), "STOP": _d("2020-02-02")},
        {"PATIENT": "p1", "ENCOUNTER": "e4", "CODE": "c3",
         "DESCRIPTION": "Chronic congestive heart failure", "START": _d("2020-03-04"),
         "STOP": _d("2021-01-01")},
    ])
    obs = [("e1", "Systolic Blood Pressure", "120"), ("e1", "systolic blood pressure", "140 mmHg"),
           ("e1", "Body Mass Index", "31.5"), ("e1", "Body Mass Index", "30.0"),
           ("e3", "Systolic Blood Pressure", "refused"), ("e3", "Systolic Blood Pressure", "120"),
           ("e3", "body mass index", "25"), ("e4", "Systolic Blood Pressure", None)]
    observations = _frame(spark, OBSERVATIONS, [
        {"PATIENT": "p1", "ENCOUNTER": e, "DESCRIPTION": d, "VALUE": v} for e, d, v in obs])
    medications = _frame(spark, MEDICATIONS, [
        {"PATIENT": "p1", "ENCOUNTER": "e1", "CODE": "m1"},
        {"PATIENT": "p1", "ENCOUNTER": "e1", "CODE": "m1"},
        {"PATIENT": "p1", "ENCOUNTER": "e1", "CODE": "m2"},
        {"PATIENT": "p1", "ENCOUNTER": "e3", "CODE": None},
    ])
    return patients, encounters, conditions, observations, medications
