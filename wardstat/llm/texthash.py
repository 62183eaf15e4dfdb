"""Vectorised word boundaries and 64-bit word hashes over Arrow string columns.

Operators that look at every word of a corpus run these helpers inside
``mapInArrow``.  Texts are processed in blocks of about one megabyte straight
from Arrow's buffers, so no Python object is made per word and a task's memory
does not depend on the number of rows.  A text longer than a block forms a
block of its own and is still read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)

#: Bytes that separate words: the space and the controls from tab to carriage return.
SEPARATORS = np.zeros(256, bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True

#: Maps A-Z to a-z and leaves every other byte as it is.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_BASE = 0xD6E8FEB86659FD93  # odd, so it has an inverse modulo 2**64
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, 0 to n."""
    if len(_powers[0]) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            values = np.full(size, base, np.uint64)
            values[0] = 1
            _powers[k] = np.cumprod(values)
    return _powers[0], _powers[1]


@dataclass
class Block:
    """Neighbouring texts of a column: rows ``first`` to ``first + len(offsets) - 2``."""

    first: int
    data: np.ndarray      # the texts' UTF-8 bytes
    offsets: np.ndarray   # where each text starts in data, and the end

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a string column into blocks; a null text counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), n)
        yield Block(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def runs(block: Block, inside: np.ndarray, cuts: np.ndarray | None = None
         ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of bytes where ``inside`` holds, never across texts.

    ``cuts`` marks bytes that begin a new run although the byte before belongs
    to one.  Returns the runs' starts and ends in the block's data, and for each
    text the number of the first run in it (with the total at the end).
    """
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    if cuts is not None:
        begins |= inside & cuts
    edges = block.offsets[:-1][np.diff(block.offsets) > 0]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | begins[1:]
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, block.offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span; equal bytes have equal hashes anywhere."""
    powers, inverses = _powers_up_to(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64) * _ODD)


def words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words between white space, A-Z as a-z, and each text's first word."""
    data = ASCII_LOWER[block.data]
    starts, ends, first = runs(block, ~SEPARATORS[data])
    return hash_spans(data, starts, ends), first


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each text, its row and the sorted distinct hashes of its word shingles.

    A text with fewer words than ``width`` has its whole word sequence as its
    only shingle; one without words has none.
    """
    for block in text_blocks(column):
        hashes, first = words(block)
        count = max(len(hashes) - width + 1, 0)
        joined = np.zeros(count, np.uint64)
        for k in range(width):
            joined = joined * _ODD + hashes[k:k + count]
        joined = mix(joined)
        for row in range(block.rows):
            a, b = first[row], first[row + 1]
            if b - a >= width:
                found = np.unique(joined[a:b - width + 1])
            elif b > a:
                short = np.uint64(b - a)
                for h in hashes[a:b]:
                    short = mix(np.array([short], np.uint64) * _ODD + h)[0]
                found = np.array([short], np.uint64)
            else:
                found = np.zeros(0, np.uint64)
            yield block.first + row, found


class UnitIds:
    """Token ids per unit of text (such as a word), each distinct unit encoded once.

    ``encode(units)`` gets a list of ``bytes`` and returns all their ids in a row and
    the number of ids of each.  Results are kept for later blocks, up to ``limit`` units.
    """

    def __init__(self, encode, limit: int = 400_000):
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self) -> None:
        self.keys, self.first, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all units in a row, and the number of ids of each."""
        if not len(hashes):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        if len(self.keys) > self.limit:
            self.clear()
        own, where, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, own)
        new = np.ones(len(own), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != own[inside]
        if new.any():
            text = data.tobytes()
            ids, count = self.encode([text[a:b] for a, b in zip(starts[where[new]].tolist(), ends[where[new]].tolist())])
            first = len(self.ids) + np.cumsum(count) - count
            self.ids = np.concatenate([self.ids, ids])
            place = at[new]
            self.keys = np.insert(self.keys, place, own[new])
            self.first, self.count = np.insert(self.first, place, first), np.insert(self.count, place, count)
            at = np.searchsorted(self.keys, own)
        return gather(self.ids, self.first[at][inverse], self.count[at][inverse]), self.count[at][inverse]


def gather(values: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The stretches ``values[first:first + count]``, one after the other."""
    ends = np.cumsum(count)
    return values[np.repeat(first - (ends - count), count) + np.arange(ends[-1] if len(ends) else 0)]
