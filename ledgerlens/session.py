"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "ledgerlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Adaptive execution is on so shuffles are coalesced and skewed joins split
    at run time; the session zone is UTC because every ledger time is UTC.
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
        # Iterative jobs write checkpoints; Spark removes those no longer referenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Streaming state (days, recipients, seen lines) lives in RocksDB, off the heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Render instants in UTC, the zone all ledger days and months are cut in."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, job state and written tables.

    It is the session's checkpoint folder (``spark.checkpoint.dir``).  Only a
    local session without one gets a fresh folder of its own; a cluster session
    must name one, because a machine-local folder is invisible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_KEY, None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a folder shared by the whole cluster")
    folder = tempfile.mkdtemp(prefix="ledgerlens-")
    sc.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_KEY, folder)
    return folder


def has_shared_dir(spark: SparkSession) -> bool:
    """Whether the session already names or uses a shared folder."""
    return bool(spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_KEY, None))


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the shared folder for one run of ``job``."""
    return os.path.join(shared_dir(spark), "ledgerlens", job, uuid.uuid4().hex)


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder that every run of ``job`` over ``data_dir`` shares, so a new run
    replaces the result of the one before."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "ledgerlens", job, source)
