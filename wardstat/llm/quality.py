"""Quality selection by importance resampling.

Two generative models over hashed words and word pairs, one of good text (the
target) and one of all text as it comes (raw), give every document the log of its
importance weight: the sum over its n-grams of log p_target - log p_raw, less a
constant for each n-gram that labelled documents calibrate.  Adding
Gumbel noise and taking the k largest draws k documents without replacement in
proportion to their weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from wardstat.llm.shared import stored
from wardstat.llm.texthash import ASCII_LOWER, SEPARATORS, hash_spans, mix, runs, text_blocks

#: Number of hash buckets that words and word pairs fall into.
BUCKETS = 1 << 14
#: Labelled documents the target model is fitted on at most, picked by the hash of their id.
LABELLED_ROWS = 50_000

_ALNUM = np.zeros(256, bool)
_ALNUM[[*b"0123456789_", *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_REPEATED = np.uint64(0)


def ngram_buckets(column: pa.Array):
    """For each block of texts, the bucket and the row of every word and word pair.

    Words are runs of letters and digits; runs of other signs count as words too.
    A word that follows itself gives the same pair whatever the word is, so
    stuttering text shows although its words are unknown.
    """
    for block in text_blocks(column):
        data = ASCII_LOWER[block.data]
        alnum = _ALNUM[data]
        change = np.zeros(len(data), bool)
        change[1:] = alnum[1:] != alnum[:-1]
        starts, ends, first = runs(block, ~SEPARATORS[data], change)
        hashes = hash_spans(data, starts, ends)
        row = np.repeat(np.arange(block.rows), np.diff(first))
        pairs = np.where(hashes[:-1] == hashes[1:], _REPEATED, mix(hashes[:-1] * _PAIR + hashes[1:]))
        inside = row[:-1] == row[1:]
        yield block, np.concatenate([hashes, pairs[inside]]) % np.uint64(BUCKETS), \
            np.concatenate([row, row[:-1][inside]])


def _log_ratios(target: np.ndarray, raw: np.ndarray, total: float) -> np.ndarray:
    """Log of target to raw probability, from the target's counts and the raw model's shares.

    ``total`` is the number of n-grams in the target.  One more is added to both the
    number seen and the number expected in each bucket, so rare words that no good
    example has say next to nothing.
    """
    return np.log((target + 1) / (total * raw + 1))


def fit(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> np.ndarray:
    """Log ratio of the target to the raw model for every bucket.

    The raw model is counted over all texts, the target model over labelled documents
    of quality 1.  A few good examples against a large corpus make all texts look
    unlike the target, so the mean ratio that best parts labelled good from bad
    documents (each good one weighed without its own n-grams) is taken off every
    bucket: likelier good texts have sums above 0.  Without good examples all ratios are 0.
    """
    picked = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality") \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(labelled_rows).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = docs.select("doc_id", "text").join(F.broadcast(stored(picked)), "doc_id", "left").select("text", (F.col("quality") == 1).alias("good"))

    def count(batches):
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            good = batch.column("good").fill_null(False).to_numpy(zero_copy_only=False)
            for block, buckets, rows in ngram_buckets(batch.column("text")):
                counts[0] += np.bincount(buckets[good[block.first + rows]], minlength=BUCKETS)
                counts[1] += np.bincount(buckets, minlength=BUCKETS)
        seen = np.flatnonzero(counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, counts[:, seen])], ["bucket", "target", "raw"])

    sums = labelled.mapInArrow(count, "bucket long, target long, raw long") \
        .groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("raw").alias("raw")).toPandas()
    target, raw = np.zeros((2, BUCKETS))
    target[sums["bucket"]], raw[sums["bucket"]] = sums["target"], sums["raw"]
    if not target.any():
        return np.zeros(BUCKETS)
    total, raw = target.sum(), raw / raw.sum()

    def weigh(batches):
        for batch in batches:
            good = batch.column("good").to_numpy(zero_copy_only=False)
            for block, buckets, rows in ngram_buckets(batch.column("text")):
                keys, times = np.unique(rows * BUCKETS + buckets.astype(np.int64), return_counts=True)
                rows, buckets = np.divmod(keys, BUCKETS)
                own = np.where(good[block.first + rows], times, 0)
                ratios = _log_ratios(target[buckets] - own, raw[buckets], total)
                size = np.bincount(rows, times, block.rows)
                has = np.flatnonzero(size)
                means = np.bincount(rows, ratios * times, block.rows)[has] / size[has]
                yield pa.RecordBatch.from_arrays([pa.array(np.floor(means * 1000).astype(np.int64)), pa.array(good[block.first + has].astype(bool))], ["mean", "good"])

    means = labelled.where("good is not null").mapInArrow(weigh, "mean long, good boolean") \
        .groupBy("mean").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).orderBy("mean").toPandas()
    return _log_ratios(target, raw, total) - _cut(*means.to_numpy(float).T) / 1000


def _cut(means: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The value from which on means count as good with the fewest errors, both classes weighing the same.

    ``means`` ascend; ``good`` and ``bad`` count the documents of each.  Halfway
    into the gap where the classes are parted, and the lowest mean if none is bad.
    """
    lost = np.concatenate([[0], np.cumsum(good / max(good.sum(), 1) - bad / max(bad.sum(), 1))])
    at = int(np.argmin(lost))
    return float(means[0] if at == 0 else means[-1] + 1 if at == len(means) else (means[at - 1] + 1 + means[at]) / 2)


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """A document's log importance weight; null for texts without words."""
    @F.arrow_udf("double")
    def weigh(column: pa.Array) -> pa.Array:
        sums, seen = np.zeros(len(column)), np.zeros(len(column), bool)
        for block, buckets, rows in ngram_buckets(column):
            part = slice(block.first, block.first + block.rows)
            sums[part] = np.bincount(rows, ratios[buckets], block.rows)
            seen[part] = np.bincount(rows, minlength=block.rows) > 0
        return pa.array(sums, mask=~seen)

    return weigh(text)


def _order_key(weight: Column, doc_id: Column, seed: int) -> Column:
    """The weight with Gumbel noise, as a long in the same order; one draw per id and seed."""
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return ((weight - F.log(-F.log(uniform))) * float(1 << 24)).cast("long")


def _kth_largest(keys: DataFrame, k: int) -> int:
    """The k-th largest value of the long column ``key``, found 16 bits at a time from counts."""
    prefix = None
    for shift in (48, 32, 16, 0):
        if prefix is not None:
            keys = keys.where(F.shiftright("key", shift + 16) == prefix)
        for row in keys.groupBy(F.shiftright("key", shift).alias("p")).count().orderBy(F.desc("p")).collect():
            prefix = row["p"]
            if k <= row["count"]:
                break
            k -= row["count"]
    return prefix


def resample(docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 0) -> DataFrame:
    """``docs`` with ``log_weight`` (double) and ``selected`` (boolean).

    Draws ``k`` documents; by default as many as are likelier to be good text than
    text as it comes.  ``docs`` needs a unique ``doc_id`` and ``text``, ``labels``
    has ``doc_id`` and ``quality`` (1 good, 0 not; nulls are ignored).  Texts that
    are null or have no words get a null weight and are never selected; documents
    tied for the last place are all selected.  Columns of these two names are replaced.
    """
    weighted = docs.withColumn("log_weight", log_weight(F.col("text"), fit(docs, labels)))
    keys = stored(weighted.where("log_weight is not null")
                  .select((F.col("log_weight") >= 0).alias("likely"), _order_key(F.col("log_weight"), F.col("doc_id"), seed).alias("key")))
    total, likely = keys.agg(F.count("*"), F.count_if("likely")).first()
    k = min(total, likely if k is None else k)
    least = _kth_largest(keys, k) if k > 0 else None
    chosen = F.lit(False) if least is None else \
        F.coalesce(_order_key(F.col("log_weight"), F.col("doc_id"), seed) >= least, F.lit(False))
    return weighted.withColumn("selected", chosen)
