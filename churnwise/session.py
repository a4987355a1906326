"""Spark session defaults and the shared work folder.

Jobs read ``spark.checkpoint.dir`` from the session for everything they must persist
between stages (checkpoints, model folders, reports written by the composite jobs). On a
cluster that setting must name a shared file system; only a local-mode session may fall
back to a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings every churnwise job relies on: adaptive execution (runtime broadcast choice,
# partition coalescing, skewed-partition splitting), zone-free time arithmetic, no UI and
# a disk-backed state store for streaming.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Checkpoint files go when nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming aggregations keep one state row per key with no watermark; RocksDB keeps
    # that state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    master: str | None = None,
    app_name: str = "churnwise",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or the one already set
    on the SparkContext). A local-mode session without one gets a fresh private folder,
    since there the machine-local disk is the only disk; a cluster session without one is
    an error rather than a silent fall-back to executor-local storage.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # A Spark Connect session has no SparkContext handle; the server-side setting is
        # the only one available.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set on the Spark Connect server session")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
            "so that checkpoints and job outputs survive the loss of an executor"
        )
    local = tempfile.mkdtemp(prefix="churnwise-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str | None:
    """The local file-system path of a ``file:`` URI or plain path, else None."""
    if uri.startswith("file:"):
        stripped = uri[len("file:"):]
        while stripped.startswith("//"):
            stripped = stripped[1:]
        return stripped
    if "://" in uri:
        return None
    return os.path.abspath(uri)


def run_together(spark: SparkSession, tasks: Sequence[Callable[[], object]]) -> list:
    """Run functions that start Spark jobs at the same time; their results in order.

    Spark shares its cores among the jobs, so the short stages of one fill the gaps that the
    other leaves. The first error is raised once all have ended.
    """
    if not tasks:
        return []
    with ThreadPoolExecutor(len(tasks)) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(task)) for task in tasks]
    return [future.result() for future in started]
