"""Web archives in WARC files, and an audit that finds damage in their replicas.

Every record of a file is hashed, ordered ranges of records are hashed over their
records' hashes, ranges of ranges over theirs, and so on up to one root per file.
Two replicas are compared from the roots down: only branches that differ are
followed, so the work after hashing follows the damage and not the archive.

Records are compressed one by one, as the format allows, so that any of them can be
read by itself.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from wardstat.llm.shared import stored

#: Children of a node of the hash tree.
FANOUT = 16
#: Bytes read at a time.
CHUNK = 1 << 22


def record(url: str | None, payload: bytes, date: str) -> bytes:
    """One WARC/1.0 resource record."""
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{url} {hashlib.sha256(payload).hexdigest()}")
    head = ["WARC/1.0", "WARC-Type: resource", f"WARC-Record-ID: <urn:uuid:{name}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {' '.join((url or 'urn:unknown').split())}", "Content-Type: text/html", f"Content-Length: {len(payload)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def write_archive(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write pages as compressed WARC files, one per partition; returns the index of their records.

    ``pages`` has ``page_id``, ``url`` and ``html``; null html gives an empty record.
    Index rows: ``file`` (name in the folder), ``number`` (of the record in the file,
    from 0), ``offset``, ``length`` and ``page_id``.  The last row of a file has no
    ``page_id`` and the length 0: it marks the end, where nothing may follow.  Only
    finished tasks' files are indexed; an empty table gives no file and an empty index.
    """
    columns = ["file", "number", "offset", "length", "page_id"]

    def write(batches):
        out, at, number = None, 0, 0
        for batch in batches:
            rows = []
            for start in range(0, len(batch), 100):
                for row in batch.slice(start, 100).to_pylist():
                    if out is None:
                        files, base = fs.FileSystem.from_uri(folder)
                        files.create_dir(base)
                        name = f"pages-{uuid.uuid4().hex}.warc.gz"
                        out = files.open_output_stream(f"{base}/{name}", compression=None)
                    data = gzip.compress(record(row["url"], (row["html"] or "").encode(), date), mtime=0)
                    out.write(data)
                    rows.append((name, number, at, len(data), row["page_id"]))
                    at, number = at + len(data), number + 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], columns)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (name, number, at, 0)] + [pa.array([None], pa.int64())], columns)

    return stored(pages.select(F.col("page_id").cast("long"), "url", "html")
                  .mapInArrow(write, "file string, number long, offset long, length long, page_id long"))


def hash_tree(index: DataFrame, folder: str) -> list[DataFrame]:
    """The hash tree of a replica, records first and roots last.

    Each level has ``file``, ``node`` and ``hash``.  A record that cannot be read in
    full, because the file is missing or too short, is hashed as far as it goes.  At the
    end of a file everything that follows is hashed.  An empty index has one empty level.
    """
    def read(batches):
        name, source = None, None
        for batch in batches:
            hashes = []
            for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                if file != name:
                    files, base = fs.FileSystem.from_uri(folder)
                    path, name = f"{base}/{file}", file
                    source = files.open_input_file(path) if files.get_file_info(path).type == fs.FileType.File else None
                digest = hashlib.sha256()
                if source is not None and offset < source.size():
                    source.seek(offset)
                    left = length or source.size() - offset
                    while left > 0 and (data := source.read(min(left, CHUNK))):
                        digest.update(data)
                        left -= len(data)
                hashes.append(digest.hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("file"), batch.column("number"), pa.array(hashes, pa.string())], ["file", "node", "hash"])

    levels = [stored(index.select("file", "number", "offset", "length").repartition("file").sortWithinPartitions("file", "offset")
                     .mapInArrow(read, "file string, node long, hash string"))]
    widest = levels[0].agg(F.max("node")).first()[0] or 0
    while widest > 0:
        widest //= FANOUT
        children = F.array_sort(F.collect_list(F.struct("node", "hash")))
        levels.append(levels[-1].withColumn("parent", F.floor(F.col("node") / FANOUT)).groupBy("file", "parent")
                      .agg(F.sha2(F.array_join(F.transform(children, lambda c: c["hash"]), " "), 256).alias("hash"))
                      .withColumnRenamed("parent", "node"))
    return levels


def damaged_records(index: DataFrame, folder: str, replica: str) -> DataFrame:
    """Records whose bytes differ between two copies of an archive.

    Returns their index rows with ``hash`` and ``replica_hash``; no rows if the roots
    agree or the index is empty.  A row without ``page_id`` stands for data added to the
    end of a file.  The index decides what is read, so damage to a record's header or
    length field does not hide the records after it, and a missing file shows as damage
    to all its records.
    """
    differing = None
    for left, right in zip(*(reversed(hash_tree(index, place)) for place in (folder, replica))):
        if differing is not None:
            branches = differing.select("file", F.col("node").alias("parent"))
            left = left.withColumn("parent", F.floor(F.col("node") / FANOUT)).join(branches, ["file", "parent"], "left_semi").drop("parent")
        differing = left.join(right.withColumnRenamed("hash", "replica_hash"), ["file", "node"]).where("hash <> replica_hash")
    return index.join(differing.withColumnRenamed("node", "number"), ["file", "number"])
