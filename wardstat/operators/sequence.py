"""Ordered sequences and running totals per entity, safe under key skew.

A plain ``Window.partitionBy(patient)`` sends all visits of one patient to
one task.  In clinical extracts a registration catch-all "patient" can own a
tenth of all visits, so that task would hold a tenth of the table.

Both operators here work in two levels instead:

1. Each entity's timeline is cut into fixed-width time chunks.  Windows run
   per ``(entity, chunk)``, so a busy entity is spread over many tasks.
2. A per-``(entity, chunk)`` summary (row count, first timestamp, totals)
   is sequenced per entity.  It has at most one row per chunk of the time
   span (about 1,100 rows per entity for a century in 30-day chunks),
   whatever the number of rows, and supplies the offsets and the next
   chunk's first timestamp across chunk borders.

The summary is joined back on ``(entity, chunk)``, the same key that
partitions the windows, so whole rows are shuffled once; the summary branch
shuffles only narrow key and time columns, and AQE broadcasts the summary
when its measured size allows.  NULL entities
form one group, as in a SQL ``PARTITION BY``.

Both levels read the same input.  Spark would compute it once per branch
(column pruning makes the branches differ, so their shuffles cannot be
reused), so the input is first checkpointed to the session's shared
checkpoint folder: its lineage (keying shuffles and all) runs once, and the
operators are eager in that step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.time import MICROS_PER_DAY
from wardstat.session import checkpoint_dir

DEFAULT_CHUNK_DAYS = 30


def _materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` (eagerly) so that both levels read one computed copy."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def timestamp_chunk(ts: str, chunk_days: int = DEFAULT_CHUNK_DAYS) -> Column:
    """Order-preserving fixed-width time bucket of a timestamp column."""
    width = chunk_days * MICROS_PER_DAY
    micros = F.unix_micros(F.col(ts))
    return ((micros - F.pmod(micros, F.lit(width))) / F.lit(width)).cast("long")


def date_chunk(day: Column, chunk_days: int = DEFAULT_CHUNK_DAYS) -> Column:
    """Order-preserving fixed-width bucket of a date, aligned with ``timestamp_chunk``."""
    n = F.unix_date(day).cast("long")
    return ((n - F.pmod(n, F.lit(chunk_days))) / F.lit(chunk_days)).cast("long")


def sequence_events(df: DataFrame, entity: str, ts: str, tiebreak: str,
                    prior_col: str = "prior_count", next_col: str = "next_ts",
                    chunk_days: int = DEFAULT_CHUNK_DAYS) -> DataFrame:
    """Number each entity's rows in ``(ts, tiebreak)`` order.

    Adds ``prior_col`` (rows of the same entity earlier in that order, an
    int) and ``next_col`` (``ts`` of the following row, NULL for the last).
    ``ts`` must be a timestamp column; ``tiebreak`` should be unique within an
    entity so that the order is total.
    """
    keyed = _materialize(df.withColumn("_ek", F.struct(F.col(entity).alias("k")))
                         .withColumn("_ch", timestamp_chunk(ts, chunk_days)))
    chunk = Window.partitionBy("_ek", "_ch")
    local = chunk.orderBy(F.col(ts).asc_nulls_first(), F.col(tiebreak).asc_nulls_first())
    level1 = (keyed
              .withColumn("_rank", F.row_number().over(local) - 1)
              .withColumn("_lnext", F.lead(ts).over(local))
              .withColumn("_n", F.count(F.lit(1)).over(chunk)))
    # The first row of each chunk carries the chunk's size and first time.
    # This branch re-reads the checkpointed input and shuffles only the
    # narrow key and time columns; whole rows are shuffled once.
    chunks = level1.where(F.col("_rank") == 0).select("_ek", "_ch", "_n",
                                                      F.col(ts).alias("_first"))
    across = Window.partitionBy("_ek").orderBy(F.col("_ch").asc_nulls_first())
    offsets = chunks.select(
        "_ek", "_ch",
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
        F.lead("_first").over(across).alias("_cnext"))
    joined = level1.join(offsets, on=["_ek", "_ch"], how="inner")
    return (joined
            .withColumn(prior_col, (F.col("_before") + F.col("_rank")).cast("int"))
            .withColumn(next_col, F.coalesce(F.col("_lnext"), F.col("_cnext")))
            .drop("_ek", "_ch", "_rank", "_lnext", "_n", "_before", "_cnext"))


def running_totals(df: DataFrame, entity: str, chunk: Column, order: list[Column],
                   values: list[str]) -> DataFrame:
    """Inclusive running sums of ``values`` per entity along ``order``.

    ``chunk`` must be an order-preserving coarsening of ``order`` (rows of
    a lower chunk come first).  Each value column is replaced by its running
    total up to and including the row.
    """
    keyed = _materialize(df.withColumn("_ek", F.struct(F.col(entity).alias("k")))
                         .withColumn("_ch", chunk))
    whole = Window.partitionBy("_ek", "_ch")
    local = whole.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level1 = keyed.select(*[c for c in keyed.columns if c not in values],
                          *[F.sum(v).over(local).alias(v) for v in values],
                          *[F.sum(v).over(whole).alias(f"_t_{v}") for v in values],
                          F.row_number().over(whole.orderBy(*order)).alias("_first"))
    chunks = level1.where(F.col("_first") == 1).select("_ek", "_ch", *[f"_t_{v}" for v in values])
    across = (Window.partitionBy("_ek").orderBy(F.col("_ch").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = chunks.select("_ek", "_ch", *[
        F.coalesce(F.sum(f"_t_{v}").over(across), F.lit(0)).alias(f"_b_{v}") for v in values])
    joined = level1.join(offsets, on=["_ek", "_ch"], how="inner")
    return joined.select(*[c for c in df.columns if c not in values],
                         *[(F.col(v) + F.col(f"_b_{v}")).alias(v) for v in values])
