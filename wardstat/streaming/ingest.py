"""Streaming ingest of encounter rows into the keyed encounters table.

Rows may arrive in any order and split.  A streaming aggregation keeps, per
Id, the smallest and largest whole row seen so far (state checkpointed with
the query).  Each micro-batch upserts the Ids it changed into an
append-only log; the table is the newest log entry per Id whose smallest
and largest rows are equal, so an Id that later receives a differing row
is quarantined even if its first version was already published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat.schemas import ENCOUNTERS
from wardstat.streaming.logs import append_batch, latest_per_key, read_log

_ROW = T.StructType([T.StructField(f.name, f.dataType) for f in ENCOUNTERS.fields])
LOG_SCHEMA = T.StructType([T.StructField("Id", T.StringType()), T.StructField("lo", _ROW),
                           T.StructField("hi", _ROW), T.StructField("rows", T.LongType())])


def start_encounter_ingest(spark: SparkSession, source_dir: str, work_dir: str,
                           available_now: bool = True, files_per_trigger: int = 1):
    """Start the ingest stream from Parquet files arriving in ``source_dir``."""
    rows = (spark.readStream.schema(ENCOUNTERS).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_dir))
    row = F.struct(*[F.col(f.name) for f in ENCOUNTERS.fields])
    bounds = (rows.where(F.col("Id").isNotNull()).groupBy("Id")
              .agg(F.min(row).alias("lo"), F.max(row).alias("hi"), F.count(F.lit(1)).alias("rows")))
    log_root = f"{work_dir.rstrip('/')}/encounter_log"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, log_root, batch_id)

    writer = (bounds.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoint/encounter_ingest"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def ingested_encounters(spark: SparkSession, work_dir: str) -> DataFrame:
    """The keyed encounters table as published by the ingest stream so far."""
    log = read_log(spark, f"{work_dir.rstrip('/')}/encounter_log", LOG_SCHEMA)
    current = latest_per_key(log, "Id")
    return current.where(F.col("lo").eqNullSafe(F.col("hi"))).select("lo.*")
