"""Named queries over a folder of clinical Parquet tables.

Each function takes a ``SparkSession`` and the folder holding
``patients.parquet``, ``encounters.parquet``, ``conditions.parquet``,
``observations.parquet`` and ``medications.parquet`` and returns a lazy
DataFrame.  Jobs that store results (warehouse loads, models, predictions)
write under the session's shared checkpoint folder
(``spark.checkpoint.dir``), in a sub-folder derived from the data folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from wardstat.operators import (conditions, features, medications, observations, outcomes, periods,
                                population, prepare, quality, visits)
from wardstat.operators import scoring as scoring_ops
from wardstat.plans import jobs, load, training, views
from wardstat.schemas import CLINICAL_TABLES
from wardstat.sources.warehouse import Warehouse, modified
from wardstat.session import checkpoint_dir, prepare_session, side_by_side
from wardstat.sources.tables import read_table, table_path


def _t(spark: SparkSession, data_dir: str, *names: str):
    prepare_session(spark)
    frames = [read_table(spark, data_dir, n) for n in names]
    return frames[0] if len(frames) == 1 else frames


def work_root(spark: SparkSession, data_dir: str) -> str:
    """Stable folder for the stored outputs of jobs run over ``data_dir``."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_dir(spark).rstrip('/')}/wardstat-work/{digest}"


def matrix(spark: SparkSession, data_dir: str, materialize: bool = False) -> DataFrame:
    """The feature matrix of the tables in ``data_dir``.

    ``materialize`` writes it once to the shared checkpoint folder
    (``DataFrame.checkpoint``) for consumers that make several passes.
    """
    p, e, c, o, m = _t(spark, data_dir, "patients", "encounters", "conditions", "observations",
                       "medications")
    out = features.ml_feature_matrix(p, e, c, o, m)
    if materialize:
        checkpoint_dir(spark)
        out = out.checkpoint()
    return out


def labelled_visits(spark: SparkSession, data_dir: str, materialize: bool = False) -> DataFrame:
    """The feature matrix's rows with label, county and age only; ``materialize`` as in :func:`matrix`."""
    out = features.labelled_visits(*_t(spark, data_dir, "patients", "encounters"))
    if materialize:
        checkpoint_dir(spark)
        out = out.checkpoint()
    return out


# ---- visit sequencing

def prior_visits(spark, data_dir):
    return visits.prior_visits(_t(spark, data_dir, "encounters"))


def length_of_stay(spark, data_dir):
    return visits.length_of_stay(_t(spark, data_dir, "encounters"))


def next_admission(spark, data_dir):
    return visits.next_admission(_t(spark, data_dir, "encounters"))


def readmission_flag(spark, data_dir):
    return visits.readmission_flag(_t(spark, data_dir, "encounters"))


def readmission_rate_by_reason(spark, data_dir):
    return visits.readmission_rate_by_reason(_t(spark, data_dir, "encounters"))


def readmission_base(spark, data_dir):
    return visits.readmission_base(_t(spark, data_dir, "encounters"))


def age_at_encounter(spark, data_dir):
    e, p = _t(spark, data_dir, "encounters", "patients")
    return visits.age_at_encounter(e, p)


def high_utilizers(spark, data_dir):
    p, e = _t(spark, data_dir, "patients", "encounters")
    return visits.high_utilizers(p, e)


def readmission_episodes(spark, data_dir):
    return visits.readmission_episodes(_t(spark, data_dir, "encounters"))


def readmission_rate_by_payer(spark, data_dir):
    return visits.readmission_rate_by_payer(_t(spark, data_dir, "encounters"))


def discharge_follow_up(spark, data_dir):
    return outcomes.discharge_follow_up(_t(spark, data_dir, "encounters"))


def time_to_readmission(spark, data_dir):
    return outcomes.time_to_readmission(*_t(spark, data_dir, "patients", "encounters"))


# ---- comorbidities

def active_comorbidities(spark, data_dir):
    return conditions.active_comorbidities(*_t(spark, data_dir, "encounters", "conditions"))


def chronic_condition_flags(spark, data_dir):
    return conditions.chronic_condition_flags(*_t(spark, data_dir, "encounters", "conditions"))


def active_conditions_per_encounter(spark, data_dir):
    return conditions.active_conditions_per_encounter(
        *_t(spark, data_dir, "encounters", "conditions"))


def high_cost_conditions(spark, data_dir):
    return conditions.high_cost_conditions(*_t(spark, data_dir, "conditions", "encounters"))


def approx_condition_patient_counts(spark, data_dir):
    return conditions.approx_condition_patient_counts(_t(spark, data_dir, "conditions"))


# ---- vitals and drugs

def observation_numeric_values(spark, data_dir):
    return observations.observation_numeric_values(_t(spark, data_dir, "observations"))


def avg_systolic_bp(spark, data_dir):
    return observations.avg_systolic_bp(*_t(spark, data_dir, "encounters", "observations"))


def max_bmi(spark, data_dir):
    return observations.max_bmi(*_t(spark, data_dir, "encounters", "observations"))


def vitals_per_encounter(spark, data_dir):
    return observations.vitals_per_encounter(*_t(spark, data_dir, "encounters", "observations"))


def polypharmacy(spark, data_dir):
    return medications.polypharmacy(*_t(spark, data_dir, "encounters", "medications"))


def medications_per_encounter(spark, data_dir):
    return medications.medications_per_encounter(*_t(spark, data_dir, "encounters", "medications"))


# ---- population

def encounter_class_distribution(spark, data_dir):
    return population.encounter_class_distribution(_t(spark, data_dir, "encounters"))


def demographic_stratification(spark, data_dir):
    return population.demographic_stratification(_t(spark, data_dir, "patients"))


# ---- feature matrix and its summaries

def ml_feature_matrix(spark, data_dir):
    return matrix(spark, data_dir)


def feature_preview(spark, data_dir):
    return features.feature_preview(matrix(spark, data_dir))


def target_distribution(spark, data_dir):
    return features.target_distribution(labelled_visits(spark, data_dir))


def readmission_rate_by_county(spark, data_dir):
    return features.readmission_rate_by_county(labelled_visits(spark, data_dir))


def readmission_rate_by_comorbidity(spark, data_dir):
    return features.readmission_rate_by_comorbidity(matrix(spark, data_dir))


def readmission_rate_by_age_band(spark, data_dir):
    return features.readmission_rate_by_age_band(labelled_visits(spark, data_dir))


def length_of_stay_by_class(spark, data_dir):
    return visits.length_of_stay_by_class(_t(spark, data_dir, "encounters"))


def feature_matrix_profile(spark, data_dir):
    return features.feature_matrix_profile(matrix(spark, data_dir, materialize=True))


def _dated_matrix(spark, data_dir) -> DataFrame:
    """The feature matrix with each visit's discharge time ``STOP``."""
    return features.ml_feature_matrix(*_all(spark, data_dir).values(), keep=("STOP",))


def feature_drift_report(spark, data_dir):
    """Drift of each feature between the latest fifth of discharges and the earlier ones."""
    checkpoint_dir(spark)
    return periods.feature_drift_report(_dated_matrix(spark, data_dir).checkpoint())


def register_feature_views(spark, data_dir):
    """The five feature tables as views that SQL can query by name."""
    return views.register_feature_views(warehouse(spark, data_dir), _all(spark, data_dir))


def approx_feature_medians(spark, data_dir):
    return features.approx_feature_medians(matrix(spark, data_dir))


# ---- sources, cleaning and data quality



def _all(spark, data_dir):
    prepare_session(spark)
    return {n: read_table(spark, data_dir, n) for n in CLINICAL_TABLES}


def primary_key_violations(spark, data_dir):
    return quality.primary_key_violations(_all(spark, data_dir))


def foreign_key_violations(spark, data_dir):
    return quality.foreign_key_violations(_all(spark, data_dir))


def table_row_counts(spark, data_dir):
    return quality.table_row_counts(_all(spark, data_dir))


def warehouse(spark, data_dir) -> Warehouse:
    """The work warehouse of the tables in ``data_dir``; changed tables get a new one."""
    state = "\n".join(modified(spark, table_path(data_dir, n)) for n in CLINICAL_TABLES)
    version = hashlib.sha1(state.encode("utf-8")).hexdigest()[:12]
    return Warehouse(spark, f"{work_root(spark, data_dir)}/warehouse-{version}")


def load_clinical_warehouse(spark, data_dir):
    """Full-refresh load of the extracts in ``data_dir`` into the work warehouse."""
    prepare_session(spark)
    extracts = {n: spark.read.parquet(f"{data_dir.rstrip('/')}/{n}.parquet") for n in CLINICAL_TABLES}
    return load.load_clinical_warehouse(spark, extracts, warehouse(spark, data_dir))


# ---- jobs



def _loaded_warehouse(spark, data_dir) -> Warehouse:
    wh = warehouse(spark, data_dir)
    if not wh.exists("medications"):
        load_clinical_warehouse(spark, data_dir).collect()
    return wh


def build_feature_matrix(spark, data_dir):
    """Feature job: the matrix of the tables in ``data_dir``, stored in the work warehouse."""
    prepare_session(spark)
    return jobs.build_feature_matrix(spark, warehouse(spark, data_dir), tables=_all(spark, data_dir))


def _trained_warehouse(spark, data_dir) -> Warehouse:
    """The work warehouse with its tables, the trained models and the feature matrix that training stored."""
    wh = warehouse(spark, data_dir)
    if training.latest_model_path(wh) is None:
        model_comparison(spark, data_dir)
    return _loaded_warehouse(spark, data_dir)


def model_comparison(spark, data_dir):
    """Training job: both models on one stratified split; returns hold-out metrics."""
    prepare_session(spark)
    return side_by_side(spark, [
        lambda: training.model_comparison(spark, matrix(spark, data_dir), warehouse(spark, data_dir)),
        lambda: _loaded_warehouse(spark, data_dir)])[0]


def score_encounters(spark, data_dir):
    """Every matrix row scored by the newest saved boosted-trees model."""
    prepare_session(spark)
    wh = _trained_warehouse(spark, data_dir)
    return scoring_ops.score_encounters(wh.read(training.MATRIX_TABLE), training.load_model(wh))


def batch_score_predictions(spark, data_dir):
    """Scoring job: replace the stored predictions; returns the stored rows."""
    prepare_session(spark)
    wh = _trained_warehouse(spark, data_dir)
    return jobs.batch_score_predictions(spark, wh)


def score_current_admissions(spark, data_dir):
    """Readmission risk of every acute visit that has not ended, by the newest saved model."""
    return jobs.score_current_admissions(_trained_warehouse(spark, data_dir), _all(spark, data_dir))


def risk_score_drivers(spark, data_dir):
    """Every visit's risk score with and without each of its features."""
    wh = _trained_warehouse(spark, data_dir)
    return scoring_ops.risk_score_drivers(wh.read(training.MATRIX_TABLE), training.load_model(wh))


def readmission_end_to_end(spark, data_dir):
    """The whole flow over the extracts in ``data_dir``, resuming an unfinished run."""
    prepare_session(spark)
    extracts = {n: spark.read.parquet(f"{data_dir.rstrip('/')}/{n}.parquet") for n in CLINICAL_TABLES}
    return jobs.readmission_end_to_end(spark, extracts, f"{work_root(spark, data_dir)}/flow")


def select_features(spark, data_dir):
    return prepare.select_features(matrix(spark, data_dir))


def stratified_split(spark, data_dir):
    return prepare.stratified_split(labelled_visits(spark, data_dir, materialize=True)).select(
        "Encounter_Id", "Target_Readmitted_30D", "split")
