"""SentencePiece encoding and decoding as batched numpy dynamic programming.

A text becomes the sequence of pieces with the highest sum of scores (the Viterbi
path).  Distinct words are grouped by length and advance together, one byte at a
time: substring hashes are looked up among the sorted hashes of all pieces, and
the best score at each position keeps a pointer back to where its piece began.
Words whose length few others share, such as the long runs of scripts without
spaces, are searched for pieces at all their places at once instead.
Bytes that no piece covers use the model's byte pieces, so decoding returns every
text exactly.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from wardstat.llm.texthash import _BYTE_VALUES, _ODD, UnitIds, _powers_up_to, gather, hash_spans, mix, runs, text_blocks

WORDS_AT_ONCE = 20_000
#: Words of one length up to which they are encoded one by one.
FEW = 32
#: Places of the table that tells most substrings that are no piece.
SEEN = 1 << 18
_SPACE, _LINE = 32, 10


class Pieces:
    """The pieces of a SentencePiece model with byte pieces, as arrays that tasks can share."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.bytes: list[bytes] = []
        self.byte_ids = np.full(256, -1, np.int32)
        scores = np.array([model.get_score(i) for i in range(size)])
        normal = []
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.bytes.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.bytes.append(b"")
            else:
                self.bytes.append(piece.replace("▁", " ").encode())
                normal.append(i)
        if (self.byte_ids < 0).any():
            raise ValueError(f"{model_file} has no pieces for single bytes, which unknown letters need")
        if any(b" " in self.bytes[i].lstrip(b" ") or b"\n" in self.bytes[i] for i in normal):
            raise ValueError(f"{model_file} has pieces that go on into the next word, which is not supported")
        data = np.frombuffer(b"".join(self.bytes), np.uint8)
        self.count = np.array([len(b) for b in self.bytes])
        self.first = np.cumsum(self.count) - self.count
        self.data = data
        hashes = hash_spans(data, self.first[normal], (self.first + self.count)[normal])
        order = np.argsort(hashes)
        self.keys, self.ids = hashes[order], np.array(normal, np.int32)[order]
        self.scores = scores[self.ids]
        self.seen = np.zeros(SEEN, bool)
        self.seen[self.keys & np.uint64(SEEN - 1)] = True
        self.lengths = np.unique(self.count[normal])
        self.unknown = scores[normal].min() - 10

    def find(self, sums: np.ndarray, begin: int | np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Which substrings are pieces, and their places among the keys; ``sums`` are differences of running hashes."""
        _, inverses = _powers_up_to(int(np.max(begin, initial=0)))
        key = mix(sums * inverses[begin] + np.array([length], np.uint64) * _ODD)
        likely = np.flatnonzero(self.seen[key & np.uint64(SEEN - 1)])
        at = np.minimum(np.searchsorted(self.keys, key[likely]), len(self.keys) - 1)
        same = self.keys[at] == key[likely]
        return likely[same], at[same]

    def viterbi_one(self, word: np.ndarray) -> list[int]:
        """Best pieces of a single word: its pieces are found at all places first, then the path is followed."""
        n = len(word)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[word] * _powers_up_to(n)[0][:n], out=sums[1:])
        found = [(begin + length, begin, at) for length in self.lengths[self.lengths <= n]
                 for begin, at in [self.find(sums[length:] - sums[:n + 1 - length], np.arange(n + 1 - length), length)]]
        ends, begins, at = (np.concatenate(c) for c in zip(*found))
        order = np.argsort(ends, kind="stable")
        pieces = zip(begins[order].tolist(), self.scores[at[order]].tolist(), self.ids[at[order]].tolist())
        best, back, chosen = [0.0], [0], [0]
        alone = np.where((word & 0xC0) == 0x80, 0.0, self.unknown).tolist()
        for end, (many, cost, own) in enumerate(zip(np.bincount(ends, minlength=n + 1)[1:].tolist(), alone, self.byte_ids[word].tolist())):
            top, start = best[end] + cost, end
            for _ in range(many):
                begin, score, piece = next(pieces)
                if best[begin] + score > top:
                    top, start, own = best[begin] + score, begin, piece
            best.append(top)
            back.append(start)
            chosen.append(own)
        out, place = [], n
        while place:
            out.append(chosen[place])
            place = back[place]
        return out[::-1]

    def viterbi(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best pieces of words of equal length (rows of bytes): all ids in a row, and each word's number of ids."""
        rows, n = words.shape
        if rows <= min(n // 2, FEW):
            each = [self.viterbi_one(word) for word in words]
            return np.array([i for ids in each for i in ids], np.int32), np.array([len(ids) for ids in each], np.int64)
        sums = np.zeros((n + 1, rows), np.uint64)
        np.cumsum((_BYTE_VALUES[words] * _powers_up_to(n)[0][:n]).T, axis=0, out=sums[1:])
        letters = np.ascontiguousarray(words.T)
        best = np.zeros((n + 1, rows))
        back, chosen = np.ones((n + 1, rows), np.int32), np.zeros((n + 1, rows), np.int32)
        for end in range(1, n + 1):
            last = letters[end - 1]
            # An unknown letter costs once, at its first byte; the bytes that continue it are free.
            top = best[end - 1] + np.where((last & 0xC0) == 0x80, 0.0, self.unknown)
            ids, steps = self.byte_ids[last], back[end]
            for length in self.lengths[self.lengths <= end]:
                begin = end - length
                own, at = self.find(sums[end] - sums[begin], begin, length)
                score = best[begin, own] + self.scores[at]
                better = score > top[own]
                own = own[better]
                top[own], ids[own], steps[own] = score[better], self.ids[at[better]], length
            best[end], chosen[end] = top, ids
        out, used = np.full((rows, n), -1, np.int32), np.zeros(rows, np.int64)
        place, open_ = np.full(rows, n), np.arange(rows)
        while len(open_):
            out[open_, n - 1 - used[open_]] = chosen[place[open_], open_]
            used[open_] += 1
            place[open_] -= back[place[open_], open_]
            open_ = open_[place[open_] > 0]
        return out[out >= 0], used

    def encode_units(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for units of any length."""
        length = np.array([len(u) for u in units])
        count, found = np.zeros(len(units), np.int64), []
        order = np.argsort(length, kind="stable")
        edges = np.flatnonzero(np.diff(length[order], prepend=0, append=0))
        for a, b in zip(edges[:-1], edges[1:]):
            for k in range(a, b, WORDS_AT_ONCE):
                rows = order[k:min(k + WORDS_AT_ONCE, b)]
                words = np.frombuffer(b"".join([units[i] for i in rows]), np.uint8).reshape(len(rows), -1)
                ids, count[rows] = self.viterbi(words)
                found.append(ids)
        first = np.zeros(len(units), np.int64)
        first[order] = np.cumsum(count[order]) - count[order]
        return gather(np.concatenate(found), first, count), count


_units: dict[int, UnitIds] = {}


def encode(text: Column, pieces: Pieces) -> Column:
    """The ids of a text's pieces as array<int>: null for a null text, empty for an empty one.

    As usual for these models, a text is read as if a space stood before it.
    """
    @F.arrow_udf("array<int>")
    def run(column: pa.Array) -> pa.Array:
        units = _units.setdefault(hash(pieces.keys.tobytes()), UnitIds(pieces.encode_units))
        ids, counts = [np.zeros(0, np.int32)], []
        for block in text_blocks(column):
            filled = np.diff(block.offsets) > 0
            block.data = np.insert(block.data, block.offsets[:-1][filled], _SPACE)
            block.offsets = block.offsets + np.concatenate([[0], np.cumsum(filled)])
            space, line = block.data == _SPACE, block.data == _LINE
            cuts = line.copy()
            cuts[1:] |= line[:-1] | (space[1:] & ~space[:-1])
            starts, ends, first = runs(block, np.ones(len(block.data), bool), cuts)
            own, count = units(block.data, starts, ends, hash_spans(block.data, starts, ends))
            ids.append(own)
            counts.append(np.diff(np.concatenate([[0], np.cumsum(count)])[first]))
        offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *counts]))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)), mask=column.is_null())

    return run(text)


def decode(ids: Column, pieces: Pieces) -> Column:
    """The text of an array of ids; control pieces have none.  Null stays null.

    Ids that do not come from a text may give bytes that are no UTF-8; those are
    replaced by the replacement sign.
    """
    @F.arrow_udf("string")
    def run(column: pa.Array) -> pa.Array:
        out = []
        for row in column:
            own = np.asarray(row.values) if row.is_valid else None
            text = None if own is None else gather(pieces.data, pieces.first[own], pieces.count[own]).tobytes() if len(own) else b""
            out.append(None if text is None else text.removeprefix(b" ").decode(errors="replace"))
        return pa.array(out, pa.string())

    return run(ids)


def default_model() -> str:
    """The model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
