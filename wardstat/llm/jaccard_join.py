"""Near-copies of documents: a set-similarity join over word shingles.

Two documents link when their sets of distinct word shingles have a Jaccard
similarity of at least the threshold.  Candidates come from signatures that two
similar sets must share:

* All shingles are put in one order, rare ones first.  A set misses at most
  ``spare = n - ceil(t n)`` of its shingles in any similar set, so its first
  ``spare + 1`` shingles are indexed singly when they are all rare.
* Where rare shingles do not fill that prefix, it is extended into the frequent
  class, which is indexed by pairs of neighbouring shingles.  A missing shingle
  breaks two such pairs and an added one breaks a single pair, so
  ``2 (slack - rare) + 1`` pairs, with ``slack = (1 - t) n``, hold at least one
  pair that a similar set has too.  A text passage that very many documents
  quote thus never puts them all in one candidate list by itself.

Groups of copies are linked without comparing all their members.  Documents that share
one of a few sketches (the smallest shingle in some random order) are first compared with
the one among them that has the fewest rare shingles: edits make rare shingles, so it is
the member that is closest to what the others were copied from.  Signatures are then
listed together with the components found so far, and only lists that hold several
components are kept: most signatures of copies are shared within one.  Documents of
different components in a list are compared with each other.  Every link between
components is found, so components are exact.
Short lists are joined with themselves, and small bitmaps of the sets rule out most
of these pairs before any text is moved for the exact comparison.  The members of long
lists are compared block by block inside tasks, which return only what links them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from wardstat.llm.shared import connected_components, drop_used_shuffles, id_filter, perhaps_in, stored, written
from wardstat.llm.texthash import mix, shingle_sets

#: A shingle is frequent from this many documents on, or from the count that
#: keeps the table of frequent shingles, which every task holds, under its bound.
FREQUENT_FROM = 64
FREQUENT_TABLE = 2_000_000
#: Odd factors that put hashes in as many random orders; two similar sets rarely differ in the first of all.
ORDERS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)
#: Members up to which a list is joined with itself; longer ones are compared in blocks
#: of about this many documents and at most about this many shingles.
SHORT_LIST, BLOCK, BLOCK_SHINGLES = 64, 512, 2_000_000
#: Rows whose shingles a task holds at a time.
ROWS = 1000
_PAIR = np.uint64(0xC2B2AE3D27D4EB4F)


def _slices(batches):
    """The batches cut into ``ROWS`` rows, so that what a task holds does not depend on Spark's batch size."""
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            yield batch.slice(start, ROWS)


def _count_frequent(docs: DataFrame, width: int, frequent_from: int) -> tuple[np.ndarray, np.uint64]:
    """Sorted hashes of the frequent shingles, counted over all documents.

    Each batch deals its shingles into ranges of the hash space and ships every
    range as one packed value; a range is then counted as a whole.  No range
    holds more of a common shingle than one entry per document.  Shingles are told
    apart by their range and the next 32 bits: the few that fall together only move
    to another class.  Returns the shift that cuts hashes to this length, too.
    """
    bits = max(6, math.ceil(math.log2(max(docs.count(), 1) / 2000 + 1)))
    parts, shift = 1 << bits, np.uint64(32 - bits)

    def deal(batches):
        for batch in _slices(batches):
            sets = [s for _, s in shingle_sets(batch.column(0), width)]
            every = np.sort(np.concatenate(sets)) if sets else np.zeros(0, np.uint64)
            cuts = np.searchsorted(every, np.arange(parts, dtype=np.uint64) << np.uint64(64 - bits))
            cuts, short = np.append(cuts, len(every)), (every >> shift).astype(np.uint32)
            rows = [(k, short[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], pa.int32()),
                                              pa.array([v for _, v in rows], pa.binary())], ["part", "packed"])

    def count(table: pa.Table) -> pa.Table:
        packed = [np.frombuffer(v, np.uint32) for v in table.column("packed").to_pylist()]
        found, times = np.unique(np.concatenate(packed), return_counts=True)
        often = times >= frequent_from
        found = found.astype(np.int64) + (table.column("part")[0].as_py() << 32)
        return pa.table({"total": pa.array([sum(map(len, packed))], pa.int64()),
                         "shingles": pa.array([found[often]], pa.list_(pa.int64())),
                         "times": pa.array([times[often]], pa.list_(pa.int64()))})

    counted = stored(docs.select("text").mapInArrow(deal, "part int, packed binary").groupBy("part")
                     .applyInArrow(count, "total long, shingles array<long>, times array<long>"))
    total = counted.agg(F.sum("total")).first()[0] or 0
    least = max(frequent_from, math.ceil(total / FREQUENT_TABLE))
    kept = counted.select(F.explode(F.arrays_zip("shingles", "times")).alias("s")) \
        .where(F.col("s.times") >= least).select("s.shingles").toArrow()
    return np.sort(kept.column(0).to_numpy().astype(np.uint64)), shift


def signatures(found: np.ndarray, common: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of one set, from rare shingles and from pairs of common ones.

    Any two different sets at or over the threshold share a signature.  ``common``
    marks the shingles of the frequent class.
    """
    n = len(found)
    slack = (1 - threshold) * n
    if slack + 1e-9 < 1 - threshold or n < threshold / (1 - threshold) - 1e-9:
        return found[:0], found[:0]  # too small to be similar to any set but its equals
    rare, often = found[~common], found[common]
    singles = math.floor(slack + 1e-9) + 1
    if len(rare) >= singles:
        return rare[:singles], found[:0]
    pairs = math.floor(2 * (slack - len(rare)) + 1e-9) + 1
    return rare, mix(often[:-1] * _PAIR + often[1:])[:pairs]


def _mixed_lists(signed: DataFrame, shift: np.uint64) -> DataFrame:
    """Lists of the documents with the same signature, where they are of several components.

    ``signed`` has ``doc_id``, ``part`` (its component so far) and ``signs`` (packed).
    Signatures are dealt into ranges and cut as in :func:`_count_frequent`, so that one
    takes a few bytes on its way.  Returns ``sign``, ``doc_id``, ``part`` and ``members``
    (length of the list).
    """
    bits = 32 - int(shift)
    edges = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)

    def deal(batches):
        for batch in _slices(batches):
            signs = [np.frombuffer(v, np.uint64) for v in batch.column("signs").to_pylist()]
            row, signs = np.repeat(np.arange(len(signs)), [len(s) for s in signs]), np.concatenate(signs)
            order = np.argsort(signs)
            row, signs = row[order], signs[order]
            cuts, short = np.append(np.searchsorted(signs, edges), len(signs)), (signs >> shift).astype(np.uint32)
            ids, parts = (batch.column(c).to_numpy()[row] for c in ("doc_id", "part"))
            ranges = [(k, a, b) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _, _ in ranges], pa.int32())]
                + [pa.array([v[a:b].tobytes() for _, a, b in ranges], pa.binary()) for v in (short, ids, parts)],
                ["range", "signs", "ids", "parts"])

    def gather(table: pa.Table) -> pa.Table:
        signs, ids, parts = (np.concatenate([np.frombuffer(v, t) for v in table.column(c).to_pylist()])
                             for c, t in (("signs", np.uint32), ("ids", np.int64), ("parts", np.int64)))
        order = np.argsort(signs, kind="stable")
        signs, ids, parts = signs[order], ids[order], parts[order]
        first = np.flatnonzero(np.append(True, signs[1:] != signs[:-1]))
        members = np.diff(np.append(first, len(signs)))
        mixed = np.repeat(np.minimum.reduceat(parts, first) < np.maximum.reduceat(parts, first), members)
        whole = signs[mixed].astype(np.int64) + (table.column("range")[0].as_py() << 32)
        return pa.table({"sign": whole, "doc_id": ids[mixed], "part": parts[mixed], "members": np.repeat(members, members)[mixed]})

    return signed.mapInArrow(deal, "range int, signs binary, ids binary, parts binary").groupBy("range") \
        .applyInArrow(gather, "sign long, doc_id long, part long, members long")


def _bitmap(found: np.ndarray) -> np.ndarray:
    """Bits of which every shingle sets one: a power of two, at least 256 and twice the shingles."""
    size = max(256, 1 << (2 * len(found) - 1).bit_length()) if len(found) else 256
    bits = np.zeros(size, bool)
    bits[found & np.uint64(size - 1)] = True
    return np.packbits(bits).view(np.int64)


def _folded(bits: Column, other: Column) -> Column:
    """``bits`` as a bitmap of half its size where ``other`` is smaller."""
    half = (F.size(bits) / 2).cast("int")
    return F.when(F.size(bits) > F.size(other), F.zip_with(
        F.slice(bits, 1, half), F.slice(bits, half + 1, half), lambda x, y: x.bitwiseOR(y))).otherwise(bits)


def _compare(width: int, percent: int):
    def run(batches):
        for batch in batches:
            left = (s for _, s in shingle_sets(batch.column("text_a"), width))
            right = (s for _, s in shingle_sets(batch.column("text_b"), width))
            shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right)], np.int64)
            total = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy() - shared
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(100 * shared >= percent * total)], ["a", "b", "similar"])
    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each set has in common with each."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, value, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, value = row[times[value] > 1], value[times[value] > 1]
    order = np.argsort(value, kind="stable")
    row, value = row[order], np.unique(value[order], return_inverse=True)[1]
    shared, step = np.zeros((len(sets), len(sets))), 4096
    for first in range(0, int(value[-1]) + 1 if len(value) else 0, step):
        a, b = np.searchsorted(value, [first, first + step])
        has = np.zeros((len(sets), step), np.float32)
        has[row[a:b], value[a:b] - first] = 1
        shared += has @ has.T
    np.fill_diagonal(shared, [len(s) for s in sets])
    return shared


def _link_block(percent: int):
    """For the documents of a block that are similar to others in it, the smallest id they reach."""
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        sets = [np.frombuffer(v, np.uint64) for v in table.column("shingles").to_pylist()]
        shared, n = shared_counts(sets), np.array([len(s) for s in sets])
        a, b = np.nonzero(100 * shared >= percent * (n[:, None] + n[None, :] - shared))
        reach, before = ids.copy(), None
        while before is None or (reach != before).any():
            before = reach.copy()
            np.minimum.at(reach, a, before[b])
        linked = reach != ids
        return pa.table({"a": ids[linked], "b": reach[linked]})
    return run


def _link_long_lists(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join the components of documents in long lists.

    ``members`` has a row for each document (``doc_id``, ``n``, ``part``: its component so
    far) in the lists of each head.  Lists with the same head are compared as one, so a
    set moves once and not for every signature.  Documents in the head's own component
    are compared only with those outside it.
    """
    own = members.where("doc_id = head").select("head", F.col("part").alias("main"))
    members = members.join(own, "head", "left").withColumn("outside", ~F.col("part").eqNullSafe(F.col("main")))

    def blocks(which: Column) -> Column:
        return F.ceil(F.greatest(F.count_if(which) / BLOCK, F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)) / BLOCK_SHINGLES))

    dealt = members.groupBy("head").agg(blocks(~F.col("outside")).alias("inner"), blocks(F.col("outside")).alias("outer")).where("outer > 0")
    cells = members.join(dealt, "head").withColumn("block", F.expr(
        "if(outside, inner + pmod(xxhash64(doc_id), outer), pmod(xxhash64(doc_id), greatest(inner, 1)))")) \
        .withColumn("other", F.explode(F.expr("sequence(if(outside, 0, inner), inner + outer - 1)"))) \
        .select("head", "doc_id", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))

    place, known = id_filter(members.select("doc_id"))

    def pack(batches):
        for batch in _slices(batches):
            batch = batch.filter(known(batch.column("place")))
            sets = [s.tobytes() for _, s in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    sets = docs.withColumn("place", place(F.col("doc_id"))).mapInArrow(pack, "doc_id long, shingles binary")
    return cells.join(sets, "doc_id").groupBy("head", "x", "y").applyInArrow(_link_block(percent), "a long, b long")


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80, frequent_from: int = FREQUENT_FROM) -> DataFrame:
    """Group documents whose shingle sets have ``100 * shared >= percent * union``.

    ``docs`` needs a unique ``doc_id`` (long) and ``text``; other columns are
    ignored.  Words are what stands between white space, with A-Z as a-z.  A text
    of fewer than ``width`` words counts as one shingle.  Returns one row per
    document: ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``,
    the smallest ``doc_id`` reachable by links.  Null, empty and blank texts have
    no shingles and stay alone; an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    table, shift = _count_frequent(docs, width, frequent_from)
    drop_used_shuffles(docs.sparkSession)
    frequent = docs.sparkSession.sparkContext.broadcast(table)

    def describe(batches):
        table = frequent.value
        for batch in _slices(batches):
            rows = []
            for _, found in shingle_sets(batch.column("text"), width):
                at = np.minimum(np.searchsorted(table, found >> shift), max(len(table) - 1, 0))
                common = table[at] == found >> shift if len(table) else np.zeros(len(found), bool)
                rows.append((len(found), int(mix(found + np.uint64(len(found))).sum(dtype=np.uint64).view(np.int64)), _bitmap(found),
                             np.count_nonzero(~common), (found[:, None] * ORDERS).min(axis=0).view(np.int64) if len(found) else [],
                             np.concatenate(signatures(found, common, percent / 100)).tobytes()))
            columns = list(zip(*rows)) or [()] * 6
            types = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.int64()), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, types)],
                                             ["doc_id", "n", "print", "bits", "rare", "sketches", "signs"])

    sets = written(docs.mapInArrow(describe, "doc_id long, n long, print long, bits array<long>, rare long, sketches array<long>, signs binary"))
    sizes = sets.select("doc_id", "n", "rare")
    outlines = sets.select("doc_id", "n", "bits")
    # A bit set in one bitmap alone stands for a shingle that the other set lacks.
    # Bitmaps that differ in size by more than one fold rule nothing out.
    apart = F.aggregate(F.zip_with(_folded(F.col("bits_a"), F.col("bits_b")), _folded(F.col("bits_b"), F.col("bits_a")),
                                   lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    most = F.floor((F.col("n_a") + F.col("n_b") - F.coalesce(apart, F.lit(0))) / 2)

    # Equal sets: the smallest id stands for all.
    equal = sets.where("n > 0").groupBy("n", "print").agg(F.min("doc_id").alias("b"), F.count("*").alias("copies"))
    copies = stored(sets.join(equal.where("copies > 1"), ["n", "print"]).where("doc_id <> b").select(F.col("doc_id").alias("a"), "b"))

    firsts = sets.where("n > 0").join(copies, F.col("doc_id") == F.col("a"), "left_anti")

    # Documents with a common sketch are compared with one of them.
    sketched = firsts.select("doc_id", "rare", F.posexplode("sketches").alias("order", "sketch"))
    heads = sketched.groupBy("order", "sketch").agg(F.min(F.struct("rare", "doc_id"))["doc_id"].alias("head"), F.count("*").alias("members"))
    to_heads = sketched.join(heads.where("members > 1"), ["order", "sketch"]).where("doc_id <> head") \
        .select(F.greatest("doc_id", "head").alias("a"), F.least("doc_id", "head").alias("b")).distinct()

    def verified(pairs: DataFrame) -> DataFrame:
        """Pairs of different sets with whether they are similar, from the whole texts."""
        pairs = stored(pairs.join(outlines.toDF("a", "n_a", "bits_a"), "a").join(outlines.toDF("b", "n_b", "bits_b"), "b")
                       .where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
                       .where(100 * most >= percent * (F.col("n_a") + F.col("n_b") - most)).select("a", "b", "n_a", "n_b"))
        left, right = (docs.where(perhaps_in(pairs.select(side), F.col("doc_id"))).toDF(side, f"text_{side}") for side in "ab")
        return stored(pairs.join(left, "a").join(right, "b")
                      .select("a", "b", "n_a", "n_b", "text_a", "text_b")
                      .mapInArrow(_compare(width, percent), "a long, b long, similar boolean"))

    first = verified(to_heads)
    links = first.where("similar").select("a", "b").union(copies)
    groups = stored(connected_components(links))
    drop_used_shuffles(docs.sparkSession)

    # Lists that hold several components: compare their members across components.
    signed = firsts.where("length(signs) > 0").select("doc_id", "signs").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left") \
        .select("doc_id", F.coalesce("component_id", "doc_id").alias("part"), "signs")
    placed = stored(_mixed_lists(signed, shift).join(sizes, "doc_id"))
    drop_used_shuffles(docs.sparkSession)
    short = placed.where(F.col("members") <= SHORT_LIST)
    left, right = (short.select("sign", *(F.col(c).alias(f"{c}_{s}") for c in ("doc_id", "n", "part"))) for s in "ab")
    across = left.join(right, "sign").where(
        f"part_a <> part_b and doc_id_a > doc_id_b and 100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)") \
        .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct() \
        .join(first, ["a", "b"], "left_anti")
    long = placed.where(F.col("members") > SHORT_LIST)
    long = stored(long.join(long.groupBy("sign").agg(F.min(F.struct("rare", "doc_id"))["doc_id"].alias("head")), "sign")
                  .select("head", "doc_id", "part", "n").distinct())
    more = verified(across).where("similar").select("a", "b").union(_link_long_lists(docs, long, width, percent))

    groups = connected_components(groups.toDF("a", "b").union(more)).withColumnRenamed("id", "doc_id")
    return sets.select("doc_id", F.col("n").alias("n_shingles")).join(groups, "doc_id", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near-copies: of each group the smallest ``doc_id`` stays."""
    kept = near_copies(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)
