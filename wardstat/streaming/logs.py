"""Append-only, batch-versioned logs written from ``foreachBatch``.

Micro-batch ``b`` writes to ``<root>/batch=<b>/v=<attempt>``.  A batch that
is replayed after a restart writes a newer attempt; readers keep only the
newest committed attempt of each batch, so replays never duplicate rows.
Spark's committer publishes files only on commit, so a half-written
attempt is invisible.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat.sources.warehouse import new_run_id


def append_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/batch={batch_id}/v={new_run_id()}")


def read_log(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows of the newest committed attempt of every batch, with column ``batch``."""
    full = T.StructType(schema.fields + [T.StructField("batch", T.LongType()),
                                         T.StructField("v", T.StringType())])
    try:
        df = spark.read.schema(full).option("basePath", root).parquet(f"{root.rstrip('/')}/batch=*")
    except AnalysisException:
        # No batch has been committed yet.
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("batch", T.LongType())]))
    newest = df.groupBy("batch").agg(F.max("v").alias("_v"))
    return (df.join(F.broadcast(newest), "batch").where(F.col("v") == F.col("_v"))
            .drop("v", "_v"))


def latest_per_key(df: DataFrame, key: str) -> DataFrame:
    """The row of the highest ``batch`` per key value."""
    w = Window.partitionBy(key).orderBy(F.col("batch").desc())
    return df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
