"""A folder of versioned Parquet tables with atomic replacement.

Each write of table ``name`` goes to a new folder ``<root>/<name>/v=<run>``.
Spark's output committer writes ``_SUCCESS`` there only after every task
has committed, and readers take the newest version that has it.  A job that
stops half-way therefore leaves the previous version in force, and a rerun
simply writes a newer version.  Earlier versions are kept; nothing is
deleted.

A load of several tables that belong together stages them under
``<root>/_loads/<load>`` and then publishes them: a manifest that names the
folder of each is written last, as one version of ``_sets``.  Readers go by
the newest manifest, so they see all tables of a load at once or none.

Paths go through the Hadoop file-system API, so the root may be local,
HDFS or an object store.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_SUCCESS = "_SUCCESS"
_SETS = "_sets"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def modified(spark: SparkSession, path: str) -> str:
    """A text that changes when the file or folder at ``path`` is written again."""
    fs, p = _fs(spark, path)
    files = fs.listStatus(p)
    return " ".join(sorted(f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}" for f in files))


def take_place(spark: SparkSession, new: str, place: str, earlier: str) -> None:
    """Move folder ``new`` to ``place``; a folder that is there moves to ``earlier`` first.

    Both are single renames, so a reader sees the whole earlier folder or the whole new
    one.  After a stop between the two, ``place`` is missing until the next call.
    """
    fs, target = _fs(spark, place)
    moves = [(place, earlier)] if fs.exists(target) else []
    for source, goal in moves + [(new, place)]:
        source, goal = _fs(spark, source)[1], _fs(spark, goal)[1]
        fs.mkdirs(goal.getParent())
        if not fs.rename(source, goal):
            raise OSError(f"could not move {source} to {goal}")


def new_run_id() -> str:
    """Sortable, unique run identifier (nanosecond clock plus random suffix)."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _run_of(path: str) -> str:
    return path.rsplit("v=", 1)[1]


class Warehouse:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifests: dict[str, dict[str, str]] = {}

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _written(self, name: str) -> list[str]:
        """Committed folders of single writes of ``name``, oldest first."""
        fs, p = _fs(self.spark, self.table_dir(name))
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            child = status.getPath()
            if status.isDirectory() and child.getName().startswith("v="):
                marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, _SUCCESS)
                if fs.exists(marker):
                    out.append(child.toString())
        return sorted(out)

    def _sets(self) -> list[tuple[str, dict[str, str]]]:
        """Published sets, oldest first: run id and the folder of each table."""
        out = []
        for path in self._written(_SETS):
            if path not in self._manifests:
                rows = self.spark.read.parquet(path).collect()
                self._manifests[path] = {r["table_name"]: r["path"] for r in rows}
            out.append((_run_of(path), self._manifests[path]))
        return out

    def _versions(self, name: str, sets) -> list[tuple[str, str]]:
        """Run id and folder of every version of ``name``, oldest first."""
        return sorted([(_run_of(path), path) for path in self._written(name)]
                      + [(run, tables[name]) for run, tables in sets if name in tables])

    def committed_versions(self, name: str) -> list[str]:
        return [path for _, path in self._versions(name, self._sets())]

    def latest(self, name: str) -> str | None:
        versions = self.committed_versions(name)
        return versions[-1] if versions else None

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    def read(self, name: str) -> DataFrame | None:
        path = self.latest(name)
        return self.spark.read.parquet(path) if path else None

    def read_together(self, names) -> dict[str, DataFrame]:
        """The newest version of each table as of one moment.

        Use this for tables that belong together: a load that finishes
        between two calls of :meth:`read` would mix old and new tables.
        A table without a version is an error.
        """
        now = new_run_id()
        sets = [s for s in self._sets() if s[0] < now]
        out = {}
        for name in names:
            versions = [path for run, path in self._versions(name, sets) if run < now]
            if not versions:
                raise FileNotFoundError(f"warehouse table {name} has not been loaded")
            out[name] = self.spark.read.parquet(versions[-1])
        return out

    def stage(self, name: str, df: DataFrame, load: str) -> str:
        """Write a table of ``load`` that nobody reads before :meth:`publish`; returns its folder."""
        path = f"{self.root}/_loads/{load}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def publish(self, staged: dict[str, str]) -> None:
        """Make staged tables (name to folder) the newest versions, all at the same moment."""
        manifest = self.spark.createDataFrame(list(staged.items()), "table_name string, path string")
        self.write(_SETS, manifest.coalesce(1))

    def write(self, name: str, df: DataFrame, run_id: str | None = None) -> str:
        """Write ``df`` as the newest version of ``name``; returns its folder."""
        path = f"{self.table_dir(name)}/v={run_id or new_run_id()}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def mark_done(self, stage: str, detail: str = "") -> None:
        """Record that a job stage finished (a one-row committed table)."""
        marker = self.spark.createDataFrame([(stage, detail)], "stage string, detail string")
        self.write(f"_stages/{stage}", marker.coalesce(1))

    def is_done(self, stage: str) -> bool:
        return self.exists(f"_stages/{stage}")
