"""Full-refresh load of the clinical extracts into warehouse tables.

Steps, in order:

1. take the declared columns of each extract by name (a missing one fails);
2. turn missing-value tokens, NaN and unparseable values into NULL;
3. key the parents: identical repeated rows load once, every row of an Id
   whose rows differ is quarantined;
4. quarantine encounters whose patient is not loaded, then child rows whose
   non-NULL PATIENT or ENCOUNTER matches no loaded parent (children of
   quarantined visits go with them); NULL references load;
5. stage all tables, parents before children, with an empty
   ``readmission_predictions``, plus the quarantined rows with their reason;
6. publish them together, so that a stopped load leaves readers on the
   complete previous one;
7. audit the row counts of the six tables.

Every child row is tagged with a rejection reason by the reference ids that
have no loaded parent, which are found from the ids alone, and goes either to the
table or to its quarantine.  Each of the two reads the extract: that is cheaper than
keeping whole tables in memory or on local disks in between.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.operators.keying import conflicting_keys, key_rows
from wardstat.operators.quality import table_row_counts
from wardstat.operators.scoring import PREDICTIONS_TABLE, empty_predictions
from wardstat.schemas import CLINICAL_TABLES, LOAD_ORDER
from wardstat.session import checkpoint_dir, side_by_side
from wardstat.sources.cleaning import (DEFAULT_RENAMES, conform_schema, normalize_missing,
                                      normalized_sql, rename_columns)
from wardstat.sources.warehouse import Warehouse, new_run_id

QUARANTINE_TABLE = "quarantine"
# Repeated keys, or references without a parent, that every task may hold.
FEW_IDS = 500_000
LOADED_TABLES = LOAD_ORDER + [PREDICTIONS_TABLE]


def clean_extract(df: DataFrame, table: str, renames=None) -> DataFrame:
    """Rename, select declared columns, normalise missing values and conform types."""
    schema = CLINICAL_TABLES[table]
    renamed = rename_columns(df, (renames or DEFAULT_RENAMES).get(table, {}))
    return normalize_missing(conform_schema(renamed, schema))


def _quarantine(df: DataFrame, table: str, reason: str) -> DataFrame:
    payload = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    return df.select(F.lit(table).alias("table_name"), F.lit(reason).alias("reason"),
                     payload.alias("row_json"))


def _few(ids: DataFrame) -> DataFrame | None:
    """``ids`` computed once and sent to every task in joins; None when they are more than ``FEW_IDS``."""
    checkpoint_dir(ids.sparkSession)
    ids = ids.checkpoint()
    return F.broadcast(ids) if ids.count() <= FEW_IDS else None


def _split_keyed(df: DataFrame, table: str, key: str = "Id"):
    """Keyed rows, plus the quarantined rows of conflicting or NULL keys.

    Whole rows are grouped by key only where the key repeats; the others are keyed
    already and need no shuffle.  Where very many keys repeat, all rows are grouped.
    """
    with_key, single = df.where(F.col(key).isNotNull()), None
    repeated = _few(with_key.groupBy(F.col(key).alias("_again")).count().where("count > 1").select("_again"))
    if repeated is not None:
        single = with_key.join(repeated, F.col(key) == F.col("_again"), "left_anti")
        with_key = with_key.join(repeated, F.col(key) == F.col("_again"), "left_semi")
    keyed = key_rows(with_key, key)
    bad_keys = conflicting_keys(with_key, key).select(F.col(key).alias("_bad"))
    conflicts = with_key.join(bad_keys, with_key[key] == bad_keys._bad, "left_semi")
    null_keys = df.where(F.col(key).isNull())
    return (keyed if single is None else single.unionByName(keyed),
            _quarantine(conflicts, table, "conflicting rows for key").unionByName(_quarantine(null_keys, table, "null key")))


def _tag_references(df: DataFrame, checks: list[tuple[str, DataFrame]]) -> DataFrame:
    """Add ``_reason``: NULL when every non-NULL reference has a loaded parent.

    Only the distinct reference ids are compared with the parents' keys.  The few
    without a parent go to every task, so that whole rows need no shuffle.
    """
    reason = F.lit(None).cast("string")
    tagged = df
    for fk, parent_ids in checks:
        ids = df.select(F.col(fk).alias(f"_no_{fk}")).where(F.col(f"_no_{fk}").isNotNull()).distinct()
        orphans = ids.join(parent_ids, ids[f"_no_{fk}"] == parent_ids["Id"], "left_anti")
        few = _few(orphans)
        missing = orphans if few is None else few
        tagged = tagged.join(missing, F.col(fk) == F.col(f"_no_{fk}"), "left")
        reason = F.coalesce(reason, F.when(F.col(f"_no_{fk}").isNotNull(), F.lit(f"{fk} matches no loaded parent")))
    return tagged.select(*df.columns, reason.alias("_reason"))


def _stage_checked(warehouse: Warehouse, table: str, df: DataFrame,
                   checks: list[tuple[str, DataFrame]], run: str,
                   rejected: DataFrame | None = None) -> dict[str, str]:
    """Stage rows with loaded parents as ``table``; quarantine the rest with the reason.

    ``rejected`` holds rows quarantined earlier (conflicting keys) and joins the
    same quarantine table.
    """
    tagged = _tag_references(df, checks)
    path = warehouse.stage(table, tagged.where(F.col("_reason").isNull()).drop("_reason"), run)
    bad = tagged.where(F.col("_reason").isNotNull())
    quarantined = bad.select(F.lit(table).alias("table_name"), F.col("_reason").alias("reason"),
                             F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row_json"))
    if rejected is not None:
        quarantined = rejected.unionByName(quarantined)
    name = f"{QUARANTINE_TABLE}/{table}"
    return {table: path, name: warehouse.stage(name, quarantined, run)}


def load_clinical_warehouse(spark: SparkSession, extracts: dict[str, DataFrame],
                            warehouse: Warehouse, renames=None) -> DataFrame:
    """Load the five extracts into ``warehouse``; returns the row-count audit.

    Quarantined rows go to ``quarantine/<table>`` with ``table_name, reason,
    row_json``.
    """
    run = new_run_id()
    clean = {t: clean_extract(extracts[t], t, renames) for t in LOAD_ORDER}

    patients, conflicts = _split_keyed(clean["patients"], "patients")
    staged = _stage_checked(warehouse, "patients", patients, [], run, conflicts)
    loaded_patients = spark.read.parquet(staged["patients"]).select("Id")

    encounters, conflicts = _split_keyed(clean["encounters"], "encounters")
    staged |= _stage_checked(warehouse, "encounters", encounters,
                             [("PATIENT", loaded_patients)], run, conflicts)
    loaded_encounters = spark.read.parquet(staged["encounters"]).select("Id")

    parents = [("PATIENT", loaded_patients), ("ENCOUNTER", loaded_encounters)]
    for child in side_by_side(spark, [partial(_stage_checked, warehouse, t, clean[t], parents, run)
                                      for t in ("conditions", "observations", "medications")]):
        staged |= child

    staged[PREDICTIONS_TABLE] = warehouse.stage(PREDICTIONS_TABLE, empty_predictions(spark), run)
    warehouse.publish(staged)
    return table_row_counts({t: spark.read.parquet(staged[t]) for t in LOADED_TABLES})


# ---------------------------------------------------------------- reference SQL

def _keyed_sql(name: str) -> str:
    return (f"(SELECT * FROM (SELECT DISTINCT * FROM n_{name}) AS d WHERE Id IN "
            f"(SELECT Id FROM (SELECT DISTINCT * FROM n_{name}) AS x GROUP BY Id HAVING count(*) = 1))")


LOAD_CLINICAL_WAREHOUSE_SQL = f"""
WITH {', '.join(f"n_{t} AS ({normalized_sql(t)})" for t in LOAD_ORDER)},
lp AS {_keyed_sql('patients')},
le AS (SELECT * FROM {_keyed_sql('encounters')} AS k
       WHERE PATIENT IS NULL OR PATIENT IN (SELECT Id FROM lp))
""" + "\nUNION ALL\n".join(
    ["SELECT 'patients' AS table_name, count(*) AS row_count FROM lp",
     "SELECT 'encounters', count(*) FROM le"]
    + [f"SELECT '{c}', count(*) FROM n_{c} WHERE (PATIENT IS NULL OR PATIENT IN (SELECT Id FROM lp))"
       f" AND (ENCOUNTER IS NULL OR ENCOUNTER IN (SELECT Id FROM le))"
       for c in ("conditions", "observations", "medications")]
    + ["SELECT 'readmission_predictions', CAST(0 AS BIGINT)"])
