"""Spark session helpers and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
LAKE_ROOT_CONF = "spark.tidewater.lakeRoot"


def build_session(master: str | None = None, app_name: str = "tidewater",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """Return a session with the settings the library expects.

    Adaptive execution re-plans joins and partition counts at run time, the
    session zone is UTC so wall-clock timestamps never shift, and the web UI
    stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder that every executor can reach: the session's checkpoint folder.

    On a cluster it must be configured (``spark.checkpoint.dir``).  In local
    mode, where the driver's disk is the only disk, a fresh temporary folder
    is made and registered when none is set.
    """
    try:
        sc = spark.sparkContext
    except PySparkNotImplementedError:
        # A Spark Connect session has no SparkContext; the server's setting is authoritative.
        configured = spark.conf.get(CHECKPOINT_CONF, None)
        if configured:
            return configured
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tidewater-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, uniquely named folder under the shared folder (or the lake root)."""
    base = spark.conf.get(LAKE_ROOT_CONF, None) or shared_dir(spark)
    return join_path(base, f"{label}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, *parts: str) -> str:
    """Join path parts with '/', keeping URI schemes such as file: or s3a: intact."""
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out
