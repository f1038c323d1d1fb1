"""Session settings shared by every job, and the shared work folder.

All hour and day boundaries in this library are UTC, so jobs pin the session
time zone.  Intermediate tables, stream checkpoints and sink output go below the
folder the cluster names in ``spark.checkpoint.dir``; only a local session that
has none gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(
    app_name: str = "pushtrail", master: str = "local[*]", shuffle_partitions: int = 8, driver_memory: str = "8g"
) -> SparkSession:
    """A session with the settings the jobs expect: UTC, AQE, Arrow, no UI.

    In local mode the driver heap is the whole cluster's memory, so it is set
    here; a long-lived session also keeps fewer finished jobs in memory.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.retainedJobs", "200")
        .config("spark.ui.retainedStages", "200")
        .config("spark.sql.ui.retainedExecutions", "50")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        # Long-running streams checkpoint in every micro-batch; files that nothing refers to any more are deleted.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone; hour keys and calendar days are UTC by definition."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    It is the session's ``spark.checkpoint.dir``, else the folder given to
    ``setCheckpointDir``.  Without either, a session in local mode gets a fresh local
    folder; on a cluster that would be machine-local, so the setting is required there.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="pushtrail-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one job run."""
    path = os.path.join(checkpoint_root(spark), "pushtrail", f"{name}-{uuid.uuid4().hex[:12]}")
    return path
