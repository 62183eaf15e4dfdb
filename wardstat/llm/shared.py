"""Helpers the corpus operators share: stored intermediate results and connected components."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wardstat.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder and read it from there.

    Cuts the lineage, so a lost executor costs a reread instead of a recomputation.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Like :func:`stored`, but as compressed columns: for wide rows of which later steps read a few columns each."""
    path = f"{checkpoint_dir(df.sparkSession)}/columns-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_used_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    It deletes them when the driver's garbage collection finds them out of use, which a
    driver with memory to spare may not do before the disks are full.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one, so that names an operator adds cannot clash with them."""
    return docs.select("doc_id", "text", F.struct("doc_id", *[c for c in docs.columns if c not in ("doc_id", "text")]).alias("others"))


def unpacked(columns: list[str]) -> dict[str, Column]:
    """The original columns of a frame that :func:`packed` made, by name."""
    return {c: F.col(c) if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in columns}


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph with the smallest node they reach.

    ``edges`` has long columns ``a`` and ``b``.  Returns ``id`` and
    ``component_id`` for every node of an edge between two different nodes.
    Each pass first links every node's larger neighbours, then its smaller ones,
    with the smallest node in sight, until only stars remain; the number of
    passes grows with the logarithm of the longest path.  Neighbourhoods are only
    ever reduced to their minimum, so a node may have any number of links.
    """
    def tidy(e: DataFrame) -> DataFrame:
        return e.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
            .where("a <> b").distinct()

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(tidy(edges))
    before = state(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        larger = tidy(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .union(least))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(tidy(larger.join(least, "a").select("b", "m").toDF("a", "b").union(least)))
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")) \
        .union(edges.select("b", "b").distinct())


#: Bits of the filter of ``perhaps_in`` at most (8 MB), and bits it keeps for each that is set.
FILTER_BITS, FILTER_SPARE = 1 << 26, 64


def id_filter(ids: DataFrame) -> tuple[Callable[[Column], Column], Callable[[pa.Array], pa.Array]]:
    """A test whether ids may be among the values of ``ids``' only column (long).

    Never false for one that is, and rarely true for others as long as there are
    fewer ids than bits; its size follows the ids up to a bound.  The first function gives the place of an
    id as a column; the second, called inside tasks, tells for places whether their ids
    may be among them.
    """
    place = lambda c: F.pmod(F.xxhash64(c.cast("long")), F.lit(FILTER_BITS))
    spots = ids.select(place(F.col(ids.columns[0])).alias("p"))
    maps = spots.groupBy(F.floor(F.col("p") / 32768).alias("part")).agg(F.bitmap_construct_agg(F.col("p") % 32768).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, own in zip(maps.column("part").to_pylist(), maps.column("bits").to_pylist()):
        bits[part * 4096:(part + 1) * 4096] = np.frombuffer(own, np.uint8)
    used = int(np.bitwise_count(bits).sum())
    while len(bits) > 4096 and 4 * len(bits) >= FILTER_SPARE * used:  # every task's machine stores a copy
        bits = bits[:len(bits) // 2] | bits[len(bits) // 2:]
    shared = ids.sparkSession.sparkContext.broadcast(bits)

    def test(places: pa.Array) -> pa.Array:
        at = places.to_numpy() & (8 * len(shared.value) - 1)
        return pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return place, test


def perhaps_in(ids: DataFrame, column: Column) -> Column:
    """Whether ``column`` may be among the values of ``ids``' only column (see :func:`id_filter`).

    Filters wide rows before a join, so that those without a partner are not shuffled.
    Ahead of a ``mapInArrow`` use the filter inside it instead: Spark runs a Python
    worker for each of the two, which doubles their memory.
    """
    place, known = id_filter(ids)

    @F.arrow_udf("boolean")
    def test(places: pa.Array) -> pa.Array:
        return known(places)

    return test(place(column))
