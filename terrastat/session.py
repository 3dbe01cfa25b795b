"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "terrastat", checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings every job assumes.

    UTC session time (timestamps compare as instants), adaptive execution for
    runtime coalescing and skew splitting, and the UI off. ``checkpoint_dir`` is
    used only when the cluster names no ``spark.checkpoint.dir`` of its own.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must land intermediate tables (lineage cuts, stream state, published
    snapshots without an explicit target) write below this folder, which on a
    cluster is visible to every executor. On a cluster it is an error when the
    setting is missing: a machine-local fallback would not survive a lost
    executor. A local-mode session (one machine) gets a fresh temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
        path = tempfile.mkdtemp(prefix="terrastat-checkpoints-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path.rstrip("/")


def fresh_subdir(spark: SparkSession, prefix: str) -> str:
    """A new, unique folder name below the shared folder (not created)."""
    return os.path.join(shared_dir(spark), f"{prefix}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or set ``fallback`` when none is set.

    ``spark.checkpoint.dir`` is a static setting, so a session built without it
    only gets the fallback through the context's checkpoint folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        spark.sparkContext.setCheckpointDir(fallback)
        path = fallback
    return path


def run_together(spark: SparkSession, steps: Sequence[Callable[[], Any]], at_once: int = 4) -> list[Any]:
    """The results of steps that each run Spark jobs, a few at a time, so that the last tasks of
    one leave no core idle. The first step that fails stops those that have not begun."""
    with ThreadPoolExecutor(at_once) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
        try:
            return [step.result() for step in running]
        except BaseException:
            pool.shutdown(wait=False, cancel_futures=True)
            raise
