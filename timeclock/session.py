"""Session settings and the shared working folder.

Jobs write intermediate and output tables below the folder the cluster names
in ``spark.checkpoint.dir``; that folder is shared by all executors, so a lost
executor never takes a table with it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session of the engine should carry.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
}

#: Rows that a task sorts or joins, about; larger tables are dealt over more tasks than the session's default.
TASK_ROWS = 500_000
_PARTITIONS = "spark.sql.shuffle.partitions"
#: Shuffled bytes of about so many rows of punches or attendance; adaptive execution joins partitions up to this size.
TASK_BYTES = 8 << 20
_JOINED_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "timeclock", **conf) -> SparkSession:
    """A session with the engine's settings; for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(SESSION_CONF)
    settings.update(
        {
            "spark.sql.shuffle.partitions": str(shuffle_partitions),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "8g",
            "spark.sql.execution.arrow.pyspark.enabled": "true",
        }
    )
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def deal_shuffles(spark: SparkSession, rows: int) -> None:
    """Let the session's shuffles have a partition for every ``TASK_ROWS`` of ``rows``.

    The number is only ever raised, so that the memory of a task doesn't grow with the
    tables. Adaptive execution joins partitions that turn out small, but for a large table
    only up to ``TASK_BYTES``: its default lets a task have millions of such short rows.
    """
    needed = -(-rows // TASK_ROWS)
    if needed > 1:
        spark.conf.set(_JOINED_BYTES, TASK_BYTES)
    if needed > int(spark.conf.get(_PARTITIONS)):
        spark.conf.set(_PARTITIONS, needed)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by the session, or None."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared folder, choosing a fresh local one only when none is set.

    A cluster always names its shared folder in ``spark.checkpoint.dir``; the
    local fallback exists for single-machine runs and tests, and any other
    master without a shared folder is an error.
    """
    current = checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return spark.sparkContext.getCheckpointDir() or current
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared folder for one run's tables."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"
