"""Session construction and the shared working folder.

Jobs that persist tables (dictionaries, factors, indexes, stream output) write
below the folder the cluster names in ``spark.checkpoint.dir``.  That folder
must be on shared storage, so on a cluster it is read from the session and
never invented.  Only a local session without the setting gets a fresh folder
of its own, which is what tests and single-machine runs need.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int | None = None,
    app_name: str = "medmatch",
    driver_memory: str = "8g",
    extra_conf: dict | None = None,
) -> SparkSession:
    """A session with adaptive execution and skew-join splitting switched on."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, created for local sessions that lack one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder "
            "for checkpoints and written tables"
        )
    local = tempfile.mkdtemp(prefix="medmatch-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain local path; other paths unchanged."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name below the shared folder for one run of one job."""
    base = local_path(shared_dir(spark))
    return os.path.join(base, "runs", f"{job}-{uuid.uuid4().hex[:12]}")
