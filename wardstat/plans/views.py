"""The feature tables as named views for SQL users."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from wardstat.operators import conditions, features, medications, observations, visits
from wardstat.sources.warehouse import Warehouse

# Each view's rows from the clinical tables and the views above it, which are written by then.
FEATURE_VIEWS: dict[str, Callable[[dict[str, DataFrame]], DataFrame]] = {
    "readmission_base": lambda t: visits.readmission_base(t["encounters"]),
    "active_conditions_per_encounter": lambda t: conditions.active_conditions_per_encounter(t["encounters"], t["conditions"]),
    "medications_per_encounter": lambda t: medications.medications_per_encounter(t["encounters"], t["medications"]),
    "ml_feature_matrix": lambda t: features.visit_features(t["readmission_base"], t["patients"], t["conditions"],
                                                           t["observations"], t["medications"]),
    "vitals_per_encounter": lambda t: observations.vitals_per_encounter(t["encounters"], t["observations"]),
}


def register_feature_views(warehouse: Warehouse, tables: dict[str, DataFrame],
                           permanent: bool = False) -> DataFrame:
    """Create or replace the five feature views and list them with their columns and row counts.

    The rows are computed once and written to the warehouse; the views read the written
    files, so queries on them prune columns and push filters down.  All five are
    written before the first view is replaced.  The views belong to the session; with
    ``permanent`` they go to the current database of the catalog, where every session
    of a shared metastore finds them.
    """
    spark = warehouse.spark
    stored, known = {}, dict(tables)
    for name, build in FEATURE_VIEWS.items():
        stored[name] = warehouse.write(f"views/{name}", build(known))
        known[name] = spark.read.parquet(stored[name])
    rows = []
    for name, path in stored.items():
        if permanent:
            spark.catalog.dropTempView(name)  # it would hide the permanent one
            spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{path}`")
        else:
            spark.read.parquet(path).createOrReplaceTempView(name)
        view = spark.table(name)
        rows.append((name, ",".join(view.columns), view.count()))
    return spark.createDataFrame(rows, "view_name string, column_names string, row_count long").orderBy("view_name")
