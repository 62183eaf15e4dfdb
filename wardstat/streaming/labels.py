"""Streaming 30-day readmission labels that are revised as visits arrive.

Each micro-batch appends its rows to an arrival log, then recomputes the
labels of the patients it touches: those with a new acute row, or with an
earlier acute row that shares its Id with any new row (a new version of a
visit can change keying for its old patient too).  The recomputation reads
all arrived acute rows of those patients, plus all acute rows of their visit
Ids so that keying is exact, and runs the batch sequencing of
:func:`wardstat.operators.visits.readmission_base`.  The labels table is,
per patient, the labels written by the newest batch that touched it.

Most arriving rows are not acute.  All that they can do to a label is to share
their Id with an acute row, which then has conflicting versions, so only their Ids
are compared.  Of the columns that no label shows, the log keeps a digest, which
still tells versions of a visit apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat.functions.text import is_acute
from wardstat.operators.visits import readmission_base
from wardstat.schemas import ENCOUNTERS
from wardstat.session import checkpoint_dir
from wardstat.streaming.logs import append_batch, latest_per_key, read_log

LABEL_SCHEMA = T.StructType([
    T.StructField("Encounter_Id", T.StringType()), T.StructField("PATIENT", T.StringType()),
    T.StructField("START", T.TimestampType()), T.StructField("STOP", T.TimestampType()),
    T.StructField("ENCOUNTERCLASS", T.StringType()), T.StructField("REASONCODE", T.StringType()),
    T.StructField("TOTAL_CLAIM_COST", T.DoubleType()), T.StructField("Prior_Visits", T.IntegerType()),
    T.StructField("Next_Admission_Date", T.TimestampType()),
    T.StructField("Length_Of_Stay", T.DoubleType()),
    T.StructField("Days_To_Readmission", T.IntegerType()),
    T.StructField("Target_Readmitted_30D", T.IntegerType()),
])
LABEL_INPUTS = ["Id", "PATIENT", "START", "STOP", "ENCOUNTERCLASS", "REASONCODE", "TOTAL_CLAIM_COST"]
ARRIVAL_SCHEMA = T.StructType([ENCOUNTERS[c] for c in LABEL_INPUTS] + [T.StructField("others", T.BinaryType())])
TOUCHED_SCHEMA = T.StructType([T.StructField("PATIENT", T.StringType())])


def _patient_key(df: DataFrame, col: str = "PATIENT") -> DataFrame:
    return df.withColumn("_pk", F.struct(F.col(col).alias("p")))


def _arrival(rows: DataFrame) -> DataFrame:
    """What labels need of encounter rows, with a digest of all other columns."""
    # Adding 0 makes a negative zero a zero: the two are equal, but not as text.
    others = [(F.col(f.name) + F.lit(0.0) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)).alias(f.name)
              for f in ENCOUNTERS.fields if f.name not in LABEL_INPUTS]
    return rows.select(*LABEL_INPUTS, F.unhex(F.sha2(F.to_json(F.struct(*others)), 256)).alias("others"))


def start_readmission_labels(spark: SparkSession, source_dir: str, work_dir: str,
                             available_now: bool = True, files_per_trigger: int = 1):
    """Start the label stream from Parquet encounter files arriving in ``source_dir``."""
    checkpoint_dir(spark)
    root = work_dir.rstrip("/")
    arrivals_root, labels_root, touched_root = (f"{root}/arrivals", f"{root}/labels",
                                                f"{root}/touched")
    rows = (spark.readStream.schema(ENCOUNTERS).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_dir))

    def process(batch: DataFrame, batch_id: int) -> None:
        append_batch(_arrival(batch), arrivals_root, batch_id)
        arrived = read_log(spark, arrivals_root, ARRIVAL_SCHEMA).where((F.col("batch") <= batch_id) & F.col("Id").isNotNull())
        stays = F.coalesce(is_acute("ENCOUNTERCLASS"), F.lit(False))
        acute, others = _patient_key(arrived.where(stays)), arrived.where(~stays)
        new_ids = arrived.where(F.col("batch") == batch_id).select("Id").distinct()
        touched = acute.join(new_ids, "Id", "left_semi").select("_pk").distinct().checkpoint()
        visit_ids = acute.join(touched, "_pk", "left_semi").select("Id").distinct()
        needed = (acute.join(visit_ids, "Id", "left_semi").join(others.select("Id"), "Id", "left_anti")
                  .select(*ARRIVAL_SCHEMA.fieldNames()))
        labels = _patient_key(readmission_base(needed)).join(touched, "_pk", "left_semi").drop("_pk")
        append_batch(labels, labels_root, batch_id)
        append_batch(touched.select(F.col("_pk.p").alias("PATIENT")), touched_root, batch_id)

    writer = (rows.writeStream.foreachBatch(process)
              .option("checkpointLocation", f"{root}/checkpoint/readmission_labels"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def current_labels(spark: SparkSession, work_dir: str) -> DataFrame:
    """Labels as maintained by the stream so far (one row per labelled visit)."""
    root = work_dir.rstrip("/")
    touched = _patient_key(read_log(spark, f"{root}/touched", TOUCHED_SCHEMA))
    newest = latest_per_key(touched, "_pk").select("_pk", F.col("batch").alias("_b"))
    labels = _patient_key(read_log(spark, f"{root}/labels", LABEL_SCHEMA))
    return (labels.join(newest, "_pk").where(F.col("batch") == F.col("_b"))
            .select(*LABEL_SCHEMA.fieldNames()))
