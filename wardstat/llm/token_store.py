"""Token ids of a corpus in packed binary files with random access.

Every id takes the fewest bits that hold the vocabulary.  A file holds the ids of
a range of documents in ascending ``doc_id`` order:

    8 bytes   b"TOKPACK1"
    n bytes   blocks of BLOCK ids, each packed on its own, highest bit first
    8 d bytes document ids (signed, little-endian, as all that follows)
    8 d bytes for each document, the number of ids in the file up to its end
    8 b bytes for each block, where it begins in the file
    32 bytes  bits per id, number of documents, blocks and ids
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from wardstat.llm.shared import stored
from wardstat.llm.texthash import ASCII_LOWER, SEPARATORS, UnitIds, hash_spans, runs, text_blocks
from wardstat.session import checkpoint_dir

MAGIC = b"TOKPACK1"
BLOCK = 1 << 16

_ALNUM = np.zeros(256, bool)
_ALNUM[[*b"0123456789", *range(65, 91), *range(97, 123)]] = True
_SIGN = np.zeros(256, bool)
_SIGN[[c for c in range(33, 127) if not _ALNUM[c] and c != 39]] = True


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive numbers of ``bits`` bits, highest bit first, filled up to whole bytes."""
    if bits in (8, 16, 32):
        return ids.astype(f">u{bits // 8}").tobytes()
    return np.packbits(np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - bits:]).tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of what ``pack`` returned, as unsigned 32-bit integers."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f">u{bits // 8}", count).astype("<u4")
    own = np.zeros((count, 32), np.uint8)
    own[:, 32 - bits:] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits).reshape(count, bits)
    return np.packbits(own, axis=1).view(">u4").ravel().astype("<u4")


class Writer:
    """Writes one file; documents come in order, each as its ids."""

    def __init__(self, out, bits: int):
        self.out, self.bits, self.waiting = out, bits, np.zeros(0, np.uint32)
        self.at, self.ids, self.blocks, self.docs, self.ends = len(MAGIC), 0, [], [], []
        out.write(MAGIC)

    def add(self, doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        self.docs.append(doc_ids)
        self.ends.append(self.ids + np.cumsum(counts))
        self.ids += len(ids)
        self.waiting = np.concatenate([self.waiting, ids.astype(np.uint32)])
        full = len(self.waiting) // BLOCK * BLOCK
        for k in range(0, full, BLOCK):
            self._block(self.waiting[k:k + BLOCK])
        self.waiting = self.waiting[full:]

    def _block(self, ids: np.ndarray) -> None:
        self.blocks.append(self.at)
        self.at += self.out.write(pack(ids, self.bits))

    def close(self) -> None:
        if len(self.waiting):
            self._block(self.waiting)
        docs = np.concatenate(self.docs)
        for values in (docs, np.concatenate(self.ends), self.blocks, [self.bits, len(docs), len(self.blocks), self.ids]):
            self.out.write(np.asarray(values, "<i8").tobytes())


class Reader:
    """Reads one file; only the blocks asked for are fetched."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        self.bits, docs, blocks, self.ids = self._numbers(size - 32, 4)
        at = size - 32 - 8 * (2 * docs + blocks)
        self.doc_ids, self.ends = self._numbers(at, docs), self._numbers(at + 8 * docs, docs)
        self.blocks = np.append(self._numbers(at + 16 * docs, blocks), at)

    def _numbers(self, at: int, count: int) -> np.ndarray:
        self.source.seek(int(at))
        return np.frombuffer(self.source.read(8 * int(count)), "<i8")

    def read(self, first: int, last: int) -> np.ndarray:
        """Ids number ``first`` to ``last`` (exclusive) of the file."""
        if first >= last:
            return np.zeros(0, "<u4")
        a, b = first // BLOCK, (last - 1) // BLOCK + 1
        self.source.seek(int(self.blocks[a]))
        data = self.source.read(int(self.blocks[b] - self.blocks[a]))
        count = min(b * BLOCK, int(self.ids)) - a * BLOCK
        return unpack(data, int(self.bits), count)[first - a * BLOCK:last - a * BLOCK]

    def documents(self, at_once: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray]]:
        """Every document's id, first position and ids, about ``at_once`` ids in memory at a time."""
        starts, k = np.concatenate([[0], self.ends[:-1]]), 0
        while k < len(self.doc_ids):
            last = max(int(np.searchsorted(self.ends, starts[k] + at_once, "right")), k + 1)
            ids = self.read(int(starts[k]), int(self.ends[last - 1]))
            for i in range(k, last):
                yield int(self.doc_ids[i]), int(starts[i]), ids[starts[i] - starts[k]:self.ends[i] - starts[k]]
            k = last


_units: dict[str, UnitIds] = {}


class WordTokenizer:
    """A ``tokenizers`` vocabulary whose tokens never cross white space, applied to distinct words once.

    Words are cut further between ASCII letters or digits and ASCII signs other than
    the apostrophe, where such a vocabulary always begins a new token, and differ in
    more than the case of A-Z.  Both are left out in texts that may hold special tokens.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            self.source = f.read()
        model = self._model()
        self.size = max(model.get_vocab(with_added_tokens=True).values()) + 1
        self.special = [t.content.lower().encode() for t in model.get_added_tokens_decoder().values()]

    def _model(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        return Tokenizer.from_str(self.source)

    def __call__(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per block of texts: its first row, all ids in a row, and each text's number of ids."""
        key = str(hash(self.source))
        if key not in _units:
            model = self._model()

            def encode(units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
                ids = [e.ids for e in model.encode_batch_fast([u.decode() for u in units], add_special_tokens=False)]
                return np.fromiter((i for own in ids for i in own), np.int32), np.array([len(own) for own in ids])
            _units[key] = UnitIds(encode)
        for block in text_blocks(column):
            data, cuts = ASCII_LOWER[block.data], np.zeros(len(block.data), bool)
            if any(s in (text := data.tobytes()) for s in self.special):
                hashed = block.data
            else:
                hashed, alnum, sign = data, _ALNUM[data], _SIGN[data]
                cuts[1:] = alnum[1:] & sign[:-1] | sign[1:] & alnum[:-1]
            starts, ends, first = runs(block, ~SEPARATORS[data], cuts)
            ids, count = _units[key](block.data, starts, ends, hash_spans(hashed, starts, ends))
            yield block.first, ids, np.diff(np.concatenate([[0], np.cumsum(count)])[first])


def write_tokens(docs: DataFrame, tokenizer: WordTokenizer, end_id: int, folder: str) -> DataFrame:
    """Encode every text, end it with ``end_id`` and write the files; returns one row per file.

    ``docs`` needs a unique ``doc_id`` (long) and ``text``; a null text counts as empty.
    Rows: ``path``, ``base`` (ids in all files before it), ``n_docs``, ``n_tokens``.
    ``folder`` must be reachable from all executors.  A task that runs again writes a
    new file, and only the files of finished tasks are listed.
    """
    bits = max(tokenizer.size - 1, end_id, 1).bit_length()

    def write(batches):
        writer = None
        for batch in batches:
            doc_ids = batch.column("doc_id").to_numpy()
            for first, ids, counts in tokenizer(batch.column("text")):
                if writer is None:
                    files, base = fs.FileSystem.from_uri(folder)
                    files.create_dir(base)
                    name = f"tokens-{uuid.uuid4().hex}.bin"
                    out = files.open_output_stream(f"{base}/{name}")
                    writer, least = Writer(out, bits), int(doc_ids[0])
                ids = np.insert(ids, np.cumsum(counts), end_id)
                writer.add(doc_ids[first:first + len(counts)], counts + 1, ids)
        if writer is not None:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "least": least, "n_docs": sum(map(len, writer.docs)),
                                               "n_tokens": writer.ids}])

    files = stored(docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
                   .mapInArrow(write, "path string, least long, n_docs long, n_tokens long"))
    base, rows = 0, []
    for row in files.orderBy("least").toLocalIterator():
        rows.append((row["path"], base, row["n_docs"], row["n_tokens"]))
        base += row["n_tokens"]
    return docs.sparkSession.createDataFrame(rows, "path string, base long, n_docs long, n_tokens long")


def read_tokens(files: DataFrame) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (ids before it in the corpus), ``n_tokens`` and
    ``ids_crc32``, the checksum of its ids as little-endian unsigned 32-bit integers."""
    def read(batches):
        for batch in batches:
            for path, base in zip(*(batch.column(c).to_pylist() for c in ("path", "base"))):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as source:
                    rows = [(doc, base + start, len(ids), zlib.crc32(ids.tobytes())) for doc, start, ids in Reader(source).documents()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.select("path", "base").repartition(max(files.count(), 1), "path") \
        .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def new_folder(spark) -> str:
    """A fresh folder for token files below the cluster's shared one."""
    shared = checkpoint_dir(spark)
    return f"{shared if '://' in shared or shared.startswith('file:') else 'file://' + shared}/tokens-{uuid.uuid4().hex}"
