"""Benchmark passages in training documents, paraphrases included.

Latent semantic retrieval finds candidates: texts are read in passages of 32
words, their TF-IDF vectors over the benchmark's vocabulary are reduced by a
randomised SVD that is computed over all documents, and every pair of
neighbouring passages is compared by cosine with every stretch of about two
passages of every benchmark item, so that items of any length are found.  A
candidate is a leak if the longest common subsequence of words covers enough of
the item and, for items with an answer, the answer stands nearby too.

The benchmark is a query set: it is processed in blocks of bounded size, and
each block is sent to all tasks.  Documents are only scanned, never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from wardstat.llm.texthash import hash_spans, runs, text_blocks

PASSAGE = 32
#: Stretches of benchmark items that are searched for at once, on average.
STRETCHES_AT_ONCE = 500
#: Latent dimensions beyond one per stretch, and random directions used beyond those.
TOPICS, EXTRA = 64, 32
#: Terms in a larger share of all passages say little about a passage's content.
COMMON = 0.005
#: Candidates have this cosine at least, and this share of the stretch's own vector.
COSINE, CONTAINED = 0.2, 0.35
_INSIDE = np.zeros(256, bool)
_INSIDE[[*b"0123456789", *range(97, 123), *range(128, 256)]] = True


def _words(column: pa.Array):
    """Per block of texts, the hashes of their lower-cased letter and digit runs and each text's first."""
    for block in text_blocks(pc.utf8_lower(column)):
        starts, ends, first = runs(block, _INSIDE[block.data])
        yield block, hash_spans(block.data, starts, ends), first


@dataclass
class Items:
    """Benchmark items as sequences over their own vocabulary."""

    ids: pa.Array
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    answers: list[np.ndarray]
    idf: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def stretches(self) -> tuple[list[np.ndarray], np.ndarray]:
        """The items in stretches of about two passages, and the item of each."""
        parts = [np.array_split(t, max(round(len(t) / (2 * PASSAGE)), 1)) for t in self.terms]
        return [s for own in parts for s in own], np.repeat(np.arange(len(parts)), [len(own) for own in parts])

    @staticmethod
    def read(table: pa.Table) -> Items:
        column = lambda name: [h[a:b] for _, h, f in _words(table.column(name).combine_chunks()) for a, b in zip(f[:-1], f[1:])]
        texts, answers = column("text"), column("answer")
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *texts, *answers]))
        place = lambda words: [np.searchsorted(vocabulary, w) for w in words]
        return Items(table.column("item_id").combine_chunks(), vocabulary, place(texts), place(answers))

    def locate(self, hashes: np.ndarray) -> np.ndarray:
        """Vocabulary positions of words, -1 for words of no item."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, -1)


def _passages(items: Items, column: pa.Array, counted: np.ndarray | None = None):
    """Per block: its words as vocabulary positions, and term counts as (passage, term, count).

    Only terms marked in ``counted`` are counted, by default all.

    Each text's passages are numbered on from the text's ``base``; one number is left
    free after each text, so that no text has a neighbour in another.
    """
    for block, hashes, first in _words(column):
        terms, counts = items.locate(hashes), np.diff(first)
        base = np.concatenate([[0], np.cumsum(-(-counts // PASSAGE) + 1)])
        passage = np.repeat(base[:-1], counts) + (np.arange(len(terms)) - np.repeat(first[:-1], counts)) // PASSAGE
        known = terms >= 0 if counted is None else (terms >= 0) & counted[terms]
        keys, times = np.unique(passage[known] * len(items.vocabulary) + terms[known], return_counts=True)
        yield block, terms, first, base, keys // len(items.vocabulary), keys % len(items.vocabulary), times


def _column_sums(docs: DataFrame, width: int, height: int, add) -> np.ndarray:
    """Sum over all documents of a (height, width) matrix that ``add`` builds up batch by batch."""
    def run(batches):
        total = np.zeros((height, width))
        for batch in batches:
            add(total, batch.column(0))
        used = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(total[used]), pa.list_(pa.float64()))], ["row", "v"])

    parts = docs.select("text").mapInArrow(run, "row long, v array<double>")
    sums = parts.groupBy("row").agg(F.array(*[F.sum(F.col("v")[k]) for k in range(width)]).alias("v")) if width <= 2 else \
        parts.groupBy("row").applyInArrow(_add_up, "row long, v array<double>")
    found = sums.toArrow()
    out = np.zeros((height, width))
    if len(found):
        out[found.column("row").to_numpy()] = np.stack(found.column("v").to_pylist())
    return out


def _add_up(table: pa.Table) -> pa.Table:
    total = np.sum(table.column("v").combine_chunks().flatten().to_numpy().reshape(len(table), -1), 0)
    return pa.table({"row": table.column("row")[:1], "v": pa.array([total], pa.list_(pa.float64()))})


def latent_space(docs: DataFrame, items: Items, seed: int = 7) -> np.ndarray:
    """Term weights in the latent space (vocabulary x rank); sets ``items.idf``.

    One pass counts passages per term.  A second multiplies the TF-IDF matrix A and
    its transpose with random directions, Y = A'(A R), from which the leading right
    singular vectors follow without another pass (Nystroem's method).
    """
    size, stretches = len(items.vocabulary), items.stretches()[0]

    def frequencies(total, column):
        for _, _, _, base, _, terms, _ in _passages(items, column):
            total[:size, 0] += np.bincount(terms, minlength=size)
            total[size, 0] += base[-1]

    counts = _column_sums(docs, 1, size + 1, frequencies)[:, 0]
    items.idf = np.log((counts[size] + 1) / (counts[:size] + 1)) + 1
    weights = np.where(counts[:size] > COMMON * counts[size] + 1, 0, items.idf)
    for own in stretches:
        own = np.unique(own)
        if weights[own].sum() < items.idf[own].sum() / 2:  # mostly common terms, as when many texts quote the item
            weights[own] = items.idf[own]
    rank = min(len(stretches) + TOPICS, size)
    width = min(rank + EXTRA, size)
    directions = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, width)))[0]
    projected = (directions * weights[:, None]).astype(np.float32)

    def multiply(total, column):
        for _, _, _, _, passages, terms, times in _passages(items, column, weights > 0):
            times = times.astype(np.float32)
            if not len(terms):
                continue
            first = np.flatnonzero(np.diff(passages, prepend=-1))
            rows = np.add.reduceat(times[:, None] * projected[terms], first)
            values = times[:, None] * np.repeat(rows, np.diff(first, append=len(terms)), 0)
            order = np.argsort(terms, kind="stable")
            edges = np.flatnonzero(np.diff(terms[order], prepend=-1))
            total[terms[order][edges]] += np.add.reduceat(values[order], edges)

    y = _column_sums(docs, width, size, multiply) * weights[:, None]
    strength = np.linalg.norm(y, 2) + 1
    for own in stretches:  # they count as frequent passages, so that none lies outside the space
        terms, times = np.unique(own, return_counts=True)
        x = times * weights[terms]
        x /= np.linalg.norm(x) + 1e-12
        y[terms] += strength * x[:, None] * (x @ directions[terms])
    shift = 1e-9 * np.linalg.norm(y) + 1e-12
    y += shift * directions
    core = np.linalg.eigh((directions.T @ y + y.T @ directions) / 2)
    root = core[1] / np.sqrt(np.maximum(core[0], shift))
    vectors = np.linalg.svd(y @ root, full_matrices=False)[0][:, :rank]
    return (vectors * weights[:, None]).astype(np.float32)


def common_subsequence(masks: dict[int, int], length: int, words: list[int]) -> int:
    """Length of the longest common subsequence with an item, whose words' positions are bits of ``masks``."""
    free = every = (1 << length) - 1
    for word in words:
        if hit := masks.get(word, 0) & free:
            free = (free + hit | free - hit) & every
    return length - free.bit_count()


def _covered(terms: np.ndarray, item: np.ndarray, idf: np.ndarray, least: float) -> float:
    """The largest share of the item that a stretch of about its length has in the same order.

    0 if the item's words found there, weighted by rarity, are too few.
    """
    own = np.unique(item)
    if idf[own[np.isin(own, terms)]].sum() < least * idf[own].sum():
        return 0.0
    masks: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        masks[word] = masks.get(word, 0) | 1 << k
    span, words = len(item) + len(item) // 4 + 1, terms.tolist()
    starts = range(0, max(len(words) - span, 0) + max(len(item) // 8, 1), max(len(item) // 8, 1))
    return max(common_subsequence(masks, len(item), words[s:s + span]) for s in starts) / len(item)


def _has_run(terms: np.ndarray, answer: np.ndarray) -> bool:
    return any((terms[s:s + len(answer)] == answer).all() for s in np.flatnonzero(terms[:len(terms) - len(answer) + 1] == answer[0]))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.6) -> DataFrame:
    """Benchmark items in documents: ``doc_id``, ``item_id`` and ``covered``, the share of the
    item's words that stand in the document in the same order and close together.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``.  One row per
    document and item from ``least`` on.  Letter case and punctuation do not
    matter.  Items and texts that are null or have no words match nothing; repeated
    items are reported under each of their ids.
    """
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit("")
    benchmark = benchmark.select("item_id", "text", answer.alias("answer")).where("item_id is not null")
    stretches = F.greatest(F.round(F.size(F.split("text", r"[^\p{L}\p{N}]+")) / (2 * PASSAGE)), F.lit(1))
    blocks = -(-int(benchmark.agg(F.sum(stretches)).first()[0] or 0) // STRETCHES_AT_ONCE)
    kind = benchmark.schema["item_id"].dataType.simpleString()
    found = [_search(docs, Items.read(benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).toArrow()), kind, least)
             for k in range(blocks)]
    out = docs.select("doc_id", F.lit(None).cast(kind).alias("item_id"), F.lit(0.0).alias("covered")).limit(0)
    for part in found:
        out = out.union(part)
    return out


def _search(docs: DataFrame, items: Items, kind: str, least: float) -> DataFrame:
    if not len(items.vocabulary):
        return docs.select("doc_id", F.lit(None).cast(kind), F.lit(0.0)).limit(0)
    latent = latent_space(docs, items)
    stretches, owners = items.stretches()
    queries = np.stack([latent[t].sum(0) for t in stretches])
    lengths = np.maximum(np.linalg.norm(queries, axis=1), 1e-12)
    queries /= lengths[:, None]
    # The largest share of any stretch's vector that one occurrence of each term can add.
    adds = np.concatenate([(latent[k:k + 4096] @ (queries / lengths[:, None]).T).max(1, initial=0) for k in range(0, len(latent), 4096)])
    shared = docs.sparkSession.sparkContext.broadcast((items, latent, adds, queries, lengths, owners))

    def search(batches):
        items, latent, adds, queries, lengths, owners = shared.value
        weighty = latent.any(1)
        for batch in batches:
            rows, hits, shares = [], [], []
            for block, terms, first, base, passages, known, times in _passages(items, batch.column("text"), weighty):
                # Passages whose terms cannot add up to a candidate are left out before the projection.
                most = np.bincount(passages, times * adds[known], base[-1] + 1)
                used = np.flatnonzero(most[:-1] + most[1:] >= 0.999 * CONTAINED)
                if not len(used):
                    continue
                needed = np.zeros(len(most), bool)
                needed[used] = needed[used + 1] = True
                row, kept = np.cumsum(needed) - 1, needed[passages]
                passages, known, times = row[passages[kept]], known[kept], times[kept]
                edges = np.flatnonzero(np.diff(passages, prepend=-1))
                vectors = np.zeros((row[-1] + 1, latent.shape[1]), np.float32)
                vectors[passages[edges]] = np.add.reduceat(times[:, None].astype(np.float32) * latent[known], edges)
                pairs = vectors[row[used]] + vectors[row[used + 1]]
                along, norms = pairs @ queries.T, np.linalg.norm(pairs, axis=1)
                near, stretch = np.nonzero((along >= COSINE * norms[:, None]) & (along >= CONTAINED * lengths) & (norms[:, None] > 1e-6))
                places, item = np.unique([used[near], owners[stretch]], axis=1)
                texts = np.searchsorted(base, places, "right") - 1
                best: dict[tuple[int, int], float] = {}
                for place, text, k in zip(places.tolist(), texts.tolist(), item.tolist()):
                    if best.get((text, k), 0) == 1:
                        continue
                    own, start = terms[first[text]:first[text + 1]], (place - base[text]) * PASSAGE
                    reach = max(PASSAGE, len(items.terms[k]))
                    region = own[max(start - reach, 0):start + 2 * PASSAGE + reach]
                    share = _covered(region, items.terms[k], items.idf, least)
                    if share >= least and (not len(items.answers[k]) or _has_run(region, items.answers[k])):
                        best[text, k] = max(share, best.get((text, k), 0))
                for (text, k), share in best.items():
                    rows.append(block.first + text)
                    hits.append(k)
                    shares.append(share)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows, pa.int64())),
                                              items.ids.take(pa.array(hits, pa.int64())), pa.array(shares, pa.float64())],
                                             ["doc_id", "item_id", "covered"])

    id_kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {id_kind}, item_id {kind}, covered double")
