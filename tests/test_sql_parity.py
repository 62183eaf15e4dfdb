"""Each operator against its reference SQL, run by DuckDB on the same tables."""

import pytest

from clinical_duck import duck_for
from helpers import assert_same
from wardstat.operators import (conditions, features, medications, observations
                                )
from wardstat.plans import load
from wardstat.sources.tables import read_tables

ORDERED = {"readmission_rate_by_reason", "high_utilizers", "encounter_class_distribution",
           "demographic_stratification", "high_cost_conditions", "target_distribution",
           "readmission_rate_by_county", "readmission_rate_by_age_band", "length_of_stay_by_class"}


def _matrix(t):
    return features.ml_feature_matrix(*(t[n] for n in (
        "patients", "encounters", "conditions", "observations", "medications")))


MATRIX_CASES = {
    "target_distribution": (features.target_distribution, features.TARGET_DISTRIBUTION_SQL),
    "readmission_rate_by_county": (features.readmission_rate_by_county,
                                   features.READMISSION_RATE_BY_COUNTY_SQL),
    "readmission_rate_by_comorbidity": (features.readmission_rate_by_comorbidity,
                                        features.READMISSION_RATE_BY_COMORBIDITY_SQL),
    "feature_matrix_profile": (features.feature_matrix_profile, features.FEATURE_MATRIX_PROFILE_SQL),
    "readmission_rate_by_age_band": (features.readmission_rate_by_age_band,
                                     features.READMISSION_RATE_BY_AGE_BAND_SQL),
}


@pytest.mark.parametrize("name", sorted(MATRIX_CASES))
def test_matrix_summary_matches_sql(spark, data_dir, name):
    build, sql = MATRIX_CASES[name]
    tables = read_tables(spark, data_dir)
    got = build(_matrix(tables))
    assert_same(got, duck_for(data_dir).execute(features.over_matrix_sql(sql)).df(),
                ordered=name in ORDERED)


def test_load_counts_match_sql(spark, data_dir, tmp_path):
    from wardstat.sources.warehouse import Warehouse
    extracts = {n: spark.read.parquet(f"{data_dir}/{n}.parquet") for n in
                ["patients", "encounters", "conditions", "observations", "medications"]}
    audit = load.load_clinical_warehouse(spark, extracts, Warehouse(spark, str(tmp_path / "wh")))
    assert_same(audit, duck_for(data_dir).execute(load.LOAD_CLINICAL_WAREHOUSE_SQL).df())
