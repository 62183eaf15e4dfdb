"""Spark session settings the library relies on.

All timestamps in the clinical extracts are UTC, so every job pins the
session time zone to UTC.  Adaptive query execution is switched on so that
Spark coalesces small shuffle partitions and splits skewed join partitions
at run time (one registration catch-all patient owns a large share of all
visits).
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "wardstat",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               # Let Spark delete checkpoint files of DataFrames that are no longer referenced.
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job needs to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def side_by_side(spark: SparkSession, jobs: list[Callable[[], object]], most: int = 3) -> list:
    """Run independent jobs in threads, at most ``most`` at a time; returns their results in order.

    Many short Spark jobs in a row leave most cores idle, which another chain of jobs can use.
    """
    with ThreadPool(min(most, len(jobs))) as pool:
        return pool.map(lambda job: job(), [inheritable_thread_target(spark)(job) for job in jobs], chunksize=1)


_LOCAL_CHECKPOINT_DIRS: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster names a folder on shared storage there, and jobs keep their
    written tables and lineage checkpoints under it.  Only when the setting
    is absent (a local test session) is one local folder created for the
    application.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        app = sc.applicationId
        if app not in _LOCAL_CHECKPOINT_DIRS:
            _LOCAL_CHECKPOINT_DIRS[app] = tempfile.mkdtemp(prefix="wardstat-ckpt-")
        configured = _LOCAL_CHECKPOINT_DIRS[app]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")
