"""Reading clinical tables from a folder of Parquet files.

A folder holds one ``<table>.parquet`` per table.  Only the declared columns
are selected, so Catalyst prunes everything else at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wardstat.schemas import CLINICAL_TABLES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One clinical table with its declared columns, in declared order."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = CLINICAL_TABLES.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_tables(spark: SparkSession, data_dir: str, names=None) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in (names or CLINICAL_TABLES)}
