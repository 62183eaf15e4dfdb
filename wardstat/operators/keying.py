"""Keying of tables whose declared key may repeat.

Extracts re-send rows: sometimes an exact copy, sometimes a corrected
version with the same Id.  *Keying* keeps one row per Id when all of its rows
are identical and leaves out every row of an Id whose rows differ.

One aggregation per Id does both jobs: the smallest and the largest whole row
of each Id are equal exactly when all its rows are identical (NULLs and NaNs
compare equal).  The aggregation is combined map-side, so an Id repeated
many times is collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _row_bounds(df: DataFrame, key: str) -> DataFrame:
    row = F.struct(*[F.col(c) for c in df.columns])
    return (df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"), F.count(F.lit(1)).alias("_n")))


def key_rows(df: DataFrame, key: str = "Id") -> DataFrame:
    """One row per clean key value; conflicting keys and NULL keys are left out."""
    return (_row_bounds(df, key)
            .where(F.col("_lo").eqNullSafe(F.col("_hi")))
            .select("_lo.*"))


def conflicting_keys(df: DataFrame, key: str = "Id") -> DataFrame:
    """Key values whose rows differ: ``key, row_count``."""
    return (_row_bounds(df, key)
            .where(~F.col("_lo").eqNullSafe(F.col("_hi")))
            .select(key, F.col("_n").alias("row_count")))
