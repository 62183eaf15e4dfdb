"""Near-copies among embeddings by cross-polytope hashing.

In each of several tables a vector is rotated pseudo-randomly (sign flips and fast
Hadamard transforms) and hashed to the nearest corner of the cross-polytope, that
is to its largest coordinate and its sign; two such hashes make a bucket.  Every
vector also probes its next likely buckets.  Vectors that meet in a bucket are
compared by cosine in double precision.  Equal vectors are reduced to one with a
count first, so that large groups of them are never compared with each other.

With the defaults a pair at a cosine of 0.9 in 64 dimensions meets in one table
with probability 0.75, so about one such pair in a thousand is missed; closer
pairs are missed far less often.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wardstat.llm.shared import connected_components, stored

TABLES, PROBES = 5, 4
#: Vectors of one bucket that are compared in one piece of work; larger buckets are split into pairs of blocks.
BLOCK = 1024
#: Vectors are common when more than one in so many is equal to them; there are never more common ones than this.
COMMON = 1000


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of the rows, whose length is a power of two."""
    rows, n = x.shape
    step = 1
    while step < n:
        pairs = x.reshape(rows, n // (2 * step), 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(rows, n)
        step *= 2
    return x / np.sqrt(n)


def buckets(x: np.ndarray, tables: int = TABLES, probes: int = PROBES, seed: int = 11) -> np.ndarray:
    """Buckets of unit vectors: for each, ``probes`` per table, likeliest first; no two tables share a number."""
    rows, size = len(x), 1 << max(1, int(np.ceil(np.log2(x.shape[1]))))
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    random, found = np.random.default_rng(seed), []
    for table in range(tables):
        corners, gaps = [], []
        for _ in range(2):
            y = x
            for _ in range(3):
                y = hadamard(y * random.choice([-1.0, 1.0], size))
            order = np.argsort(-np.abs(y), 1, kind="stable")[:, :probes]
            value = np.take_along_axis(y, order, 1)
            corners.append(order * 2 + (value > 0))
            gaps.append(np.abs(value[:, :1]) - np.abs(value))
        codes = (table * 2 * size + corners[0][:, :, None]) * 2 * size + corners[1][:, None, :]
        gap = gaps[0][:, :, None] + gaps[1][:, None, :]
        best = np.argsort(gap.reshape(rows, -1), 1, kind="stable")[:, :probes]
        found.append(np.take_along_axis(codes.reshape(rows, -1), best, 1))
    return np.concatenate(found, 1).astype(np.int64)


def _unit_vectors(batch: pa.RecordBatch) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By dimension, the rows and unit vectors of the usable vectors."""
    by_size: dict[int, list] = {}
    for row, v in enumerate(batch.column("v").to_pylist()):
        if v and None not in v:
            by_size.setdefault(len(v), []).append((row, v))
    out = {}
    for size, found in by_size.items():
        x = np.array([v for _, v in found], float)
        with np.errstate(all="ignore"):
            x = x / np.abs(x).max(1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
        good = np.isfinite(x).all(1)
        out[size] = np.array([r for r, _ in found])[good], x[good]
    return out


def _hash(batches):
    for batch in batches:
        for size, (rows, x) in _unit_vectors(batch).items():
            if len(rows):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows)), batch.column("copies").take(pa.array(rows)), pa.array(list(x), pa.list_(pa.float64())),
                     pa.array(list(buckets(x) * 4096 + size % 4096), pa.list_(pa.int64()))], ["id", "copies", "v", "codes"])


def _link(least: float):
    """Compare the vectors of each piece of work; per vector: links counted here, copies included, and the smallest id it reaches."""
    def compare(ids, copies, x, codes, side, code):
        close = x @ x.T >= least
        np.fill_diagonal(close, False)
        if side.any():
            close &= side[:, None] != side[None, :]
        a, b = np.nonzero(np.triu(close))
        if not len(a):
            return None
        links = np.zeros(len(ids), np.int64)
        for k in range(0, len(a), 20_000):  # a pair counts only in the smallest bucket that both are in
            i, j = a[k:k + 20_000], b[k:k + 20_000]
            both = (codes[i][:, :, None] == codes[j][:, None, :]).any(2)
            own = np.where(both, codes[i], np.iinfo(np.int64).max).min(1) == code
            np.add.at(links, i[own], copies[j[own]])
            np.add.at(links, j[own], copies[i[own]])
        reach = ids.copy()
        while True:
            new = reach.copy()
            np.minimum.at(new, a, reach[b])
            np.minimum.at(new, b, reach[a])
            if (new == reach).all():
                break
            reach = new
        used = close.any(1)
        return ids[used], links[used], reach[used]

    def run(batches):
        rest = None
        for batch in _with_end(batches):
            table = rest if batch is None else pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            if table is None or not len(table):
                continue
            table = table.combine_chunks()
            code, cell = table.column("code").to_numpy(), table.column("cell").to_numpy()
            edges = np.flatnonzero(np.concatenate([[True], (code[1:] != code[:-1]) | (cell[1:] != cell[:-1])]))
            last = len(edges) if batch is None else len(edges) - 1
            edges = np.append(edges, len(code))
            ids, copies, side = (table.column(c).to_numpy() for c in ("id", "copies", "side"))
            x, codes = (np.array(table.column(c).combine_chunks().flatten()) for c in ("v", "codes"))
            sizes = table.column("v").combine_chunks().value_lengths().to_numpy()
            begin = np.concatenate([[0], np.cumsum(sizes)])
            codes, found = codes.reshape(len(ids), -1), []
            for k in range(last):
                s, e = edges[k], edges[k + 1]
                if e - s > 1:
                    own = compare(ids[s:e], copies[s:e], x[begin[s]:begin[e]].reshape(e - s, -1), codes[s:e], side[s:e], code[s])
                    if own:
                        found.append(own)
            rest = table.slice(edges[last]) if batch is not None else None
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["id", "links", "reach"])
    return run


def _with_end(batches):
    yield from batches
    yield None


def near_copies(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", least: float = 0.9) -> DataFrame:
    """Link vectors with a cosine of at least ``least`` and group them.

    Returns one row per vector: the id, ``n_links`` (vectors linked to it directly),
    ``component_id`` (the smallest id it reaches) and ``kept`` (whether that is its
    own).  Ids are unique longs.  Vectors that are null, empty or zero, or have null
    or non-finite components, link with nothing; nor do vectors of different length.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("v"))
    usable = rows.where(F.exists("v", lambda c: c != 0) & F.forall("v", lambda c: c.isNotNull() & (F.abs(c) < float("inf"))))
    prints = usable.select("id", F.xxhash64("v").alias("p"), F.xxhash64(F.lit(1), "v").alias("q"))
    firsts = stored(prints.groupBy("p", "q").agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    hashed = stored(usable.join(firsts.select(F.col("first").alias("id"), "copies"), "id")
                    .mapInArrow(_hash, "id long, copies long, v array<double>, codes array<long>"))
    places = hashed.select("id", F.explode("codes").alias("code"))
    full = places.groupBy("code").agg(F.count("*").alias("n")).where("n > 1")

    # A bucket of more than BLOCK vectors becomes blocks, and every pair of blocks a cell of its own.
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    cells = places.join(full, "code").withColumn("parts", parts).withColumn("own", own).select(
        "id", "code", F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
            (F.least(other, "own") * F.col("parts") + F.greatest(other, "own")).alias("cell"),
            F.when(other < F.col("own"), 1).otherwise(0).alias("side"), other.alias("other")))).alias("c")) \
        .select("id", "code", "c.cell", "c.side")
    work = cells.join(hashed, "id").repartition("code", "cell").sortWithinPartitions("code", "cell", "id")
    links = stored(work.mapInArrow(_link(least), "id long, links long, reach long"))

    groups = connected_components(links.select(F.col("id").alias("a"), F.col("reach").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = stored(firsts.withColumnRenamed("first", "id").join(counts, "id", "left").join(groups, "id", "left")
                   .select("p", "q", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                           F.coalesce("component_id", "id").alias("component_id")))

    # Common vectors' results go to all tasks, so that no task gets all copies of one.
    is_common = F.col("copies") > (found.agg(F.sum("copies")).first()[0] or 0) / COMMON
    seen = rows.select("id", F.xxhash64("v").alias("p"), F.xxhash64(F.lit(1), "v").alias("q")) \
        .join(F.broadcast(found.where(is_common)), ["p", "q"], "left")
    out = seen.where("copies is not null").unionByName(
        seen.where("copies is null").select("id", "p", "q").join(found.where(~is_common), ["p", "q"], "left"))
    return out.select(
        F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))
