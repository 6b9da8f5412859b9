"""Session settings and the shared work folder.

Jobs that cut lineage write intermediate tables below the folder named by
``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage; it is read from the session and never replaced.  Only a local session
without the setting (tests, a laptop) gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
ARROW_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "listing-engine") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE and no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Reads ``spark.checkpoint.dir`` (a static setting, fixed when the session
    starts), else the folder given to ``setCheckpointDir``.  A local session
    with neither gets a new private folder, registered as the checkpoint
    folder; a
    cluster session without it is an error, because a machine-local folder is
    not visible to every executor.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running listing jobs on a cluster")
    root = tempfile.mkdtemp(prefix="listing-engine-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name below the checkpoint root for one job output."""
    return os.path.join(checkpoint_root(spark), "work", f"{name}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable with the shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def limit_arrow_rows(spark: SparkSession, rows: int) -> None:
    """Let the session send its Python workers at most ``rows`` rows at once.

    A worker holds one whole batch and its results, so for long texts the session's usual
    batches take most of a worker's memory.  A smaller setting stays.
    """
    now = int(spark.conf.get(ARROW_ROWS_KEY))
    if not 0 < now <= rows:
        spark.conf.set(ARROW_ROWS_KEY, str(rows))
