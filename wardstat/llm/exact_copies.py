"""Groups of documents with the same text, white space aside.

Copies are merged in three stages, so that no task meets all copies of one text,
however many there are: each task merges the copies that it reads itself; the tasks
are dealt into a fixed number of hands and each hand merges the results of its
tasks; what is left, at most one row per hand and text, is merged for good.  Every
stage groups by a checksum and the whole normalised text, so that rows are only ever
merged when their texts are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from wardstat.llm.shared import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Hands that the tasks are dealt into.
HANDS = 32
#: A text is common when more than one in so many documents has it; there are never more common texts than this.
COMMON = 1000
#: Lengths and ids are compared as one number, since Spark merges rows with fixed-width values in memory.
IDS = 1 << 64


def _rank(length: Column, doc_id: Column) -> Column:
    """A number that is larger for longer texts and, at equal length, for smaller ids."""
    return length.cast("decimal(10,0)") * F.expr(f"{IDS}BD") - doc_id.cast("decimal(19,0)")


def _id(rank: Column) -> Column:
    """The id in a number of ``_rank``."""
    rest = F.pmod(-rank, F.expr(f"{IDS}BD"))
    return F.when(rest >= F.expr(f"{IDS // 2}BD"), rest - F.expr(f"{IDS}BD")).otherwise(rest).cast("long")


def copies(docs: DataFrame) -> DataFrame:
    """Every document with the document of the same text that stays.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are not read.
    Texts are equal when nothing but spaces, tabs and line breaks sets them apart.
    The longest original stays, of equally long ones that with the smallest id.  A
    null text counts as empty, and all empty texts are copies of one another.  Rows
    without an id are counted but never stay, so ``keep_id`` is null where none has
    one.  Repeated rows with one id are all marked as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, the
    checksum of the text without white space; no row for an empty table.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", _rank(F.length(text), F.col("doc_id")).alias("rank"),
                       F.regexp_replace(text, WHITE_SPACE, "").alias("norm")) \
        .withColumn("digest", F.unhex(F.sha2("norm", 256)))
    dealt = rows.withColumn("hand", F.spark_partition_id() % HANDS)
    by_hand = dealt.groupBy("digest", "norm", "hand").agg(F.max("rank").alias("rank"), F.count("*").alias("n"))
    # Partitioned by checksum alone, so that the check below costs no further shuffle.
    merged = by_hand.repartition("digest").groupBy("digest", "norm").agg(F.max("rank").alias("rank"), F.sum("n").alias("n"))
    unlike = F.raise_error(F.lit("different texts have the same SHA-256 checksum")).cast("long")
    winners = stored(merged.groupBy("digest").agg(F.max("rank").alias("rank"), F.max("n").alias("n"), F.count("*").alias("texts"))
                     .select("digest", _id(F.col("rank")).alias("keep_id"), F.when(F.col("texts") == 1, F.col("n")).otherwise(unlike).alias("group_size")))
    members = rows.select("doc_id", "digest")
    total = winners.agg(F.sum("group_size")).first()[0] or 0
    is_common = F.col("group_size") > total / COMMON
    seen = members.join(F.broadcast(winners.where(is_common)), "digest", "left")
    found = seen.where("group_size is not null").unionByName(
        seen.where("group_size is null").select("doc_id", "digest").join(winners.where(~is_common), "digest"))
    return found.select("doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    return docs.join(copies(docs).where("kept").select(F.col("doc_id").alias("_stays")), F.col("doc_id") == F.col("_stays"), "left_semi")
