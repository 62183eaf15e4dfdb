"""Languages of multilingual texts, as a mixture inferred for every document.

Each language has a model of letter trigrams.  A document's words are drawn from
a mixture of its languages; expectation-maximisation estimates the shares.  How
many languages a document has is chosen by penalised likelihood: one more is
accepted only if it explains the words better than its penalty costs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from wardstat.llm.texthash import ASCII_LOWER, runs, text_blocks

#: Number of hash buckets that letter trigrams fall into.
BUCKETS = 1 << 15
UNKNOWN = "und"
_LETTER = np.zeros(256, bool)
_LETTER[[*range(97, 123), *range(128, 256)]] = True


def _trigrams(column: pa.Array):
    """Per block of texts: trigram buckets of all bytes, and the letter runs with each text's first one.

    A trigram is centred on its letter; every sign that is no letter counts as a space.
    """
    for block in text_blocks(column):
        data = ASCII_LOWER[block.data]
        letter = _LETTER[data]
        padded = np.zeros(len(data) + 2, np.uint32)
        padded[1:-1] = np.where(letter, data, 32)
        codes = (padded[:-2] * np.uint32(0x9E3779B1) ^ padded[1:-1] * np.uint32(0x85EBCA77) ^ padded[2:] * np.uint32(0xC2B2AE3D))
        codes = (codes ^ codes >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
        yield block, (codes >> np.uint32(17)).astype(np.int32), letter, runs(block, letter)


def learn(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in ``lang`` and their log trigram probabilities, from all texts with a language."""
    def count(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for block, codes, letter, _ in _trigrams(batch.column("text")):
                own = langs[block.first:block.first + block.rows]
                names, which = np.unique(own.astype(str), return_inverse=True)
                which = np.repeat(which, np.diff(block.offsets))
                for k, name in enumerate(names):
                    counts.setdefault(name, np.zeros(BUCKETS, np.int64))
                    counts[name] += np.bincount(codes[letter & (which == k)], minlength=BUCKETS)
        for name, own in counts.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(own[seen])],
                                             ["lang", "bucket", "n"])

    sums = docs.where("lang is not null and text is not null").select(F.col("lang").cast("string"), "text") \
        .mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(sums["lang"].unique())
    counts = np.zeros((len(names), BUCKETS))
    for k, name in enumerate(names):
        own = sums[sums["lang"] == name]
        counts[k, own["bucket"].to_numpy(int)] = own["n"]
    return names, np.log((counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * BUCKETS))


def mixture(likelihood: np.ndarray, first: np.ndarray, allowed: np.ndarray, steps: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of each document and its log likelihood, by expectation-maximisation.

    ``likelihood`` has a row per word and a column per language, ``first`` the first
    word of each document (and the end), ``allowed`` the languages each may use.
    """
    counts = np.diff(first)
    shares = allowed / allowed.sum(1, keepdims=True)
    for _ in range(steps):
        joint = likelihood * np.repeat(shares, counts, 0)
        joint /= joint.sum(1, keepdims=True)
        new = np.add.reduceat(joint, first[:-1]) / counts[:, None]
        done = np.abs(new - shares).max() < 1e-3
        shares = new
        if done:
            break
    return shares, np.add.reduceat(np.log((likelihood * np.repeat(shares, counts, 0)).sum(1)), first[:-1])


def choose(logs: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Shares of the chosen languages of each document (rows with at least one word each)."""
    counts, width = np.diff(first), logs.shape[1]
    top = logs.max(1)
    likelihood = np.exp(np.maximum(logs - top[:, None], -60))
    single = np.add.reduceat(logs - top[:, None], first[:-1])
    best = np.eye(width)[single.argmax(1)]
    if width == 1:
        return best
    score = single.max(1)
    shares, _ = mixture(likelihood, first, np.ones((len(counts), width)))
    rank = (-(shares + best)).argsort(1).argsort(1)
    open_ = np.arange(len(counts))
    for size in range(2, width + 1):
        words = np.repeat(np.isin(np.arange(len(counts)), open_), counts)
        starts = np.concatenate([[0], np.cumsum(counts[open_])])
        shares, found = mixture(likelihood[words], starts, (rank[open_] < size).astype(float))
        found = found - penalty * (size - 1) * np.log(counts[open_] + 1)
        better = found > score[open_]
        open_, shares = open_[better], shares[better]
        score[open_], best[open_] = found[better], shares
        if not len(open_):
            break
    return best


def detect(text: Column, names: list[str], model: np.ndarray, penalty: float = 2.0) -> Column:
    """An array of (lang, share), largest share first, from the whole text.

    Texts that are null or have no letter, and all texts if no language was
    learned, give ``und`` with share 0.  Equal shares are ordered by name.
    """
    @F.arrow_udf("array<struct<lang:string,share:double>>")
    def infer(column: pa.Array) -> pa.Array:
        found = [[{"lang": UNKNOWN, "share": 0.0}]] * len(column)
        for block, codes, _, (starts, ends, first) in _trigrams(column):
            if not len(starts) or not names:
                continue
            edges = np.stack([starts, ends], 1).ravel()
            edges = edges[:-1] if edges[-1] == len(codes) else edges
            logs = np.stack([np.add.reduceat(m[codes], edges)[::2] for m in model], 1)
            rows = np.flatnonzero(np.diff(first))
            shares = choose(logs, np.append(first[rows], len(starts)), penalty)
            for row, own in zip(rows, shares):
                found[block.first + row] = [{"lang": names[k], "share": float(min(own[k], 1.0))}
                                            for k in np.argsort(-own, kind="stable") if own[k] > 0]
        return pa.array(found, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))

    # The models take every byte beyond ASCII for a letter, also those of dashes and emoji.
    return infer(F.when(text.rlike(r"\p{L}"), text))
