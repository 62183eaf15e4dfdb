"""The feature, scoring and report jobs, and the whole flow with resume.

Each job reads its inputs from a :class:`~wardstat.sources.warehouse.Warehouse`
and writes new table versions, so a job that stops leaves the previous
results in force and a rerun finishes the replacement.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wardstat.operators import features, quality, reports, scoring
from wardstat.plans import load, training
from wardstat.schemas import CLINICAL_TABLES
from wardstat.sources.extracts import read_csv_report, write_csv_report
from wardstat.sources.warehouse import Warehouse, new_run_id, take_place

FEATURE_TABLE = "ml_feature_matrix"
PREVIEW_TABLE = "feature_preview"
BALANCE_TABLE = "target_distribution"
REFERENCE_CHECK_TABLE = "prediction_reference_check"
ORPHAN_TABLE = "orphan_predictions"


def build_feature_matrix(spark: SparkSession, warehouse: Warehouse,
                         tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Derive and store the feature matrix, its preview and the label balance.

    Returns the stored matrix.  The stored table is replaced on each run.
    """
    t = tables or warehouse.read_together(CLINICAL_TABLES)
    matrix = features.conform_matrix(features.ml_feature_matrix(
        t["patients"], t["encounters"], t["conditions"], t["observations"], t["medications"]))
    run = new_run_id()
    stored = spark.read.parquet(warehouse.write(FEATURE_TABLE, matrix, run))
    warehouse.write(PREVIEW_TABLE, features.feature_preview(stored), run)
    warehouse.write(BALANCE_TABLE, features.target_distribution(stored).coalesce(1), run)
    return stored


def batch_score_predictions(spark: SparkSession, warehouse: Warehouse,
                            model_version: str = "gbt_v1",
                            matrix: DataFrame | None = None) -> DataFrame:
    """Score every matrix row with the newest saved boosted-trees model and
    replace ``readmission_predictions``; returns the stored rows.

    The predictions are checked against encounters and patients, and the
    orphan counts are stored in ``prediction_reference_check``.
    """
    model = training.load_model(warehouse)
    matrix = matrix if matrix is not None else warehouse.read(FEATURE_TABLE)
    loaded = warehouse.read_together(["encounters", "patients"])
    encounters = loaded["encounters"]
    scored = scoring.score_encounters(matrix, model)
    enriched = scoring.enrich_predictions(scored, encounters, model_version)
    stored = scoring.store_predictions(warehouse, enriched)
    check = quality.foreign_key_violations(
        {"readmission_predictions": stored, "encounters": encounters,
         "patients": loaded["patients"]},
        [("readmission_predictions", "ENCOUNTER_ID", "encounters", "Id"),
         ("readmission_predictions", "PATIENT_ID", "patients", "Id")])
    warehouse.write(REFERENCE_CHECK_TABLE, check.coalesce(1))
    return stored


def score_current_admissions(warehouse: Warehouse, tables: dict[str, DataFrame]) -> DataFrame:
    """Readmission risk of the patients still in hospital, by the newest saved boosted-trees model.

    One row per acute visit without a discharge, for staff to act on before there is one.
    """
    open_visits = features.open_visit_features(*[tables[t] for t in CLINICAL_TABLES], keep=("START",))
    return scoring.score_encounters(open_visits.withColumnRenamed("START", "Admission_Date"), training.load_model(warehouse),
                                    keep=("Admission_Date", "Prior_Visits", "Active_Conditions"))


def check_predictions(warehouse: Warehouse, predictions: DataFrame, encounters: DataFrame,
                      patients: DataFrame) -> DataFrame:
    """Store the predictions without a known visit or patient and the number checked; returns the orphans.

    Both tables are written also when there are no orphans.
    """
    orphans = quality.orphan_predictions(predictions, encounters, patients)
    stored = warehouse.spark.read.schema(orphans.schema).parquet(warehouse.write(ORPHAN_TABLE, orphans))
    warehouse.write(f"{ORPHAN_TABLE}_checked", quality.table_row_counts({"predictions": predictions}))
    return stored


REPORTS = ("high_risk_roster", "monthly_risk_trend", "risk_by_encounter_class")


def publish_risk_reports(spark: SparkSession, predictions: DataFrame, encounters: DataFrame,
                         patients: DataFrame, out_dir: str) -> DataFrame:
    """Write the roster (no limit), monthly trend and class summary as CSV.

    ``<out_dir>/current/<report>`` always holds the newest full set.  A run
    writes all its reports elsewhere first; only then does its folder take
    the place of the earlier one, which moves to ``<out_dir>/earlier``.  A run
    that stops before leaves the earlier reports where they are.  Returns
    ``report, row_count`` counted from the files in place.
    """
    built = {
        "high_risk_roster": reports.high_risk_roster(predictions, encounters, patients),
        "monthly_risk_trend": reports.monthly_risk_trend(predictions),
        "risk_by_encounter_class": reports.risk_by_encounter_class(predictions, encounters),
    }
    out_dir, run = out_dir.rstrip("/"), new_run_id()
    for name in REPORTS:
        write_csv_report(built[name], f"{out_dir}/new/run={run}/{name}")
    take_place(spark, f"{out_dir}/new/run={run}", f"{out_dir}/current", f"{out_dir}/earlier/until={run}")
    rows = [(name, read_csv_report(spark, f"{out_dir}/current/{name}", built[name].schema).count()) for name in REPORTS]
    return spark.createDataFrame(rows, "report string, row_count long")


def export_report(spark: SparkSession, report: DataFrame, out_dir: str) -> DataFrame:
    """Write one report as CSV and return it read back by header name with its types."""
    path = write_csv_report(report, f"{out_dir.rstrip('/')}/run={new_run_id()}")
    return read_csv_report(spark, path, report.schema)


STAGES = ("load", "features", "training", "scoring", "reports")


def readmission_end_to_end(spark: SparkSession, extracts: dict[str, DataFrame], work_dir: str,
                           trees: int = 100) -> DataFrame:
    """Load, features, training, scoring and reports over one warehouse.

    A flow run records each finished stage; a rerun after a stop resumes
    the unfinished run from the first stage not yet recorded.  Once all
    stages have finished, the next call starts a new run.  Returns one row
    per stage with ``status`` 'ran' or 'resumed' (finished earlier).
    """
    control = Warehouse(spark, f"{work_dir.rstrip('/')}/flow")
    current = control.read("current_run")
    run = current.first()["run"] if current is not None else None
    if run is None or control.is_done(f"{run}-{STAGES[-1]}"):
        run = new_run_id()
        control.write("current_run", spark.createDataFrame([(run,)], "run string").coalesce(1))
    wh = Warehouse(spark, f"{work_dir.rstrip('/')}/runs/{run}")
    status = []
    for stage in STAGES:
        if control.is_done(f"{run}-{stage}"):
            status.append((stage, "resumed"))
            continue
        if stage == "load":
            load.load_clinical_warehouse(spark, extracts, wh).collect()
        elif stage == "features":
            build_feature_matrix(spark, wh)
        elif stage == "training":
            training.model_comparison(spark, wh.read(FEATURE_TABLE), wh, trees=trees)
        elif stage == "scoring":
            batch_score_predictions(spark, wh)
        elif stage == "reports":
            publish_risk_reports(spark, wh.read(scoring.PREDICTIONS_TABLE), wh.read("encounters"),
                                 wh.read("patients"), f"{wh.root}/reports")
        control.mark_done(f"{run}-{stage}", dt.datetime.now(dt.timezone.utc).isoformat())
        status.append((stage, "ran"))
    return spark.createDataFrame([(run, s, st) for s, st in status],
                                 "run string, stage string, status string")

