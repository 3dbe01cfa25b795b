"""Versioned tables: each merge writes a new version, committed by a log row.

A table lives below ``table_dir`` as ``versions/<n>-<id>`` Parquet folders and a
``log`` table with one row per committed version and its folder. A merge reads
the latest committed version, merges the new rows into it, writes the next
version into a new folder and only then appends its log row. A stop during the
write leaves an uncommitted folder that readers never see (nothing is
overwritten or removed); re-running a merge of the same rows writes a version
with the same content.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _log(table_dir: str) -> str:
    return os.path.join(table_dir, "log")


def latest_version(spark: SparkSession, table_dir: str) -> tuple[int, str] | None:
    """The highest committed version and its folder, or None for a table never written."""
    try:
        row = (spark.read.parquet(_log(table_dir))
               .agg(F.max_by(F.struct("version", "path"), "version").alias("v")).first())
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return None if row is None or row["v"] is None else (int(row["v"]["version"]), row["v"]["path"])


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The latest committed version of the table, or None."""
    last = latest_version(spark, table_dir)
    return None if last is None else spark.read.parquet(last[1])


def merge_into(spark: SparkSession, table_dir: str, rows: DataFrame,
               merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> DataFrame:
    """Write ``merge(current, rows)`` as the next version, commit it, and return it."""
    last = latest_version(spark, table_dir)
    current = None if last is None else spark.read.parquet(last[1])
    version = 0 if last is None else last[0] + 1
    path = os.path.join(table_dir, "versions", f"{version}-{uuid.uuid4().hex[:12]}")
    merge(current, rows).write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    (spark.createDataFrame([(version, path, stamp)], "version int, path string, committed_at timestamp")
     .write.mode("append").parquet(_log(table_dir)))
    return written
