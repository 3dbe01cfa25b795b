"""Streaming census: keep per-state figures current as deliveries and corrections arrive.

Census rows are delivered over years: late rows for earlier years, corrections
that re-deliver a course-year with revised figures (even moving it to another
state or locality, or out of the product), and exact repeats. The current row of
a course-year is the one with the latest ``loaded_at``.

Each micro-batch of deliveries is applied as a set of DataFrame operations, all
on the JVM side:

1. Enrich the delivered rows (folded label and locality, state checked against
   the broadcast state table, integer seats) and keep the latest row per
   ``(course_id, year)`` of the batch.
2. Look up the stored current version of those keys: the version layers written
   by earlier batches, semi-joined to the batch keys and reduced to the latest
   per key.
3. Keys whose batch row is newer than the stored version change: emit a
   retraction of the old contribution (if it counted) and an addition of the new
   one (if it counts). Older or equal re-deliveries change nothing.
4. Write the deltas, summed per (state, year, locality), to ``changelog`` and
   the changed versions to ``versions``, both in folders named by the batch id
   and replaced when a batch is replayed. A restart from the stream checkpoint
   replays an unfinished batch against the layers of earlier batches only, so
   nothing is lost or counted twice.

The current figures are the changelog summed per key, read as a batch job.

A long-lived stream accumulates one version layer and one changelog folder per
batch. ``compact`` folds the layers and the changelog up to the last batch that the
stream has committed into new base folders, recorded in a base log; later lookups and reads
take the newest base plus the batches after it. Nothing is removed: the folded
folders stay until their owner deletes them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from terrastat.functions.numbers import count_value
from terrastat.functions.text import fold, fold_literal

PRODUCT = "FARMACIA"
KEYS = ["course_id", "year"]
VERSION_COLUMNS = ["course_id", "year", "loaded_us", "counted", "state", "locality_key", "seats"]
VERSION_SCHEMA = ("course_id bigint, year int, loaded_us bigint, counted boolean, state string, "
                  "locality_key string, seats bigint")
CHANGELOG_SCHEMA = "state string, year int, locality_key string, seats bigint, courses bigint"


def enrich(deliveries: DataFrame, states: DataFrame, term: str = PRODUCT) -> DataFrame:
    """Per delivered row: whether it counts (product label, known state) and its figures."""
    known = states.select(F.col("state").alias("_known"))
    rows = deliveries.select(
        "course_id", "year", F.unix_micros("loaded_at").alias("loaded_us"),
        fold("state").alias("state"),
        (F.instr(fold("label"), fold_literal(term)) > 0).alias("_product"),
        fold("locality").alias("locality_key"), count_value("seats").alias("seats"))
    # ``states`` is the state dimension, broadcast by its reader once its size bound is checked.
    rows = rows.join(known, F.col("state") == F.col("_known"), "left")
    counted = F.coalesce(F.col("_product"), F.lit(False)) & F.col("_known").isNotNull()
    return rows.select("course_id", "year", "loaded_us", counted.alias("counted"),
                       "state", "locality_key", "seats")


def latest_per_key(df: DataFrame) -> DataFrame:
    """The row with the greatest ``loaded_us`` per course-year (ties left open)."""
    w = Window.partitionBy(*KEYS).orderBy(F.col("loaded_us").desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def latest_base(spark: SparkSession, work_dir: str, before_batch: int | None = None):
    """The newest compaction (upto batch, versions path, changelog path) usable before a batch."""
    log = _read_or_none(spark, os.path.join(work_dir, "base_log"))
    if log is None:
        return None
    if before_batch is not None:
        log = log.filter(F.col("upto") < before_batch)
    row = log.agg(F.max_by(F.struct("upto", "versions", "changelog"), "upto").alias("b")).first()["b"]
    return None if row is None else (int(row["upto"]), row["versions"], row["changelog"])


def stored_versions(spark: SparkSession, versions_dir: str, before_batch: int,
                    years: list[int] | None = None) -> DataFrame | None:
    """Stored versions of batches before ``before_batch`` (None when there are none).

    Reads the newest compacted base, if any, and the layers written after it.
    Layers are partitioned by batch and census year; ``years`` prunes the
    lookup to the years a batch touches, so a delivery of one year does not
    read the stored versions of the others.
    """
    base = latest_base(spark, os.path.dirname(versions_dir), before_batch)
    layers = _read_or_none(spark, versions_dir)
    parts = []
    if layers is not None:
        lo = -1 if base is None else base[0]
        parts.append(layers.filter((F.col("batch") > lo) & (F.col("batch") < before_batch)))
    if base is not None:
        parts.append(spark.read.parquet(base[1]))
    if not parts:
        return None
    out = parts[0].select(*VERSION_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select(*VERSION_COLUMNS))
    if years is not None:
        out = out.filter(F.col("year").isin(years))
    return out


def version_changes(batch_latest: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Batch rows newer than their stored version, with the stored version as ``p_*``."""
    prev_cols = ["loaded_us", "counted", "state", "locality_key", "seats"]
    renamed = [F.col(c).alias(f"p_{c}") for c in prev_cols]
    if stored is None:
        return batch_latest.select("*", *[F.lit(None).cast(t).alias(f"p_{c}") for c, t in
                                          zip(prev_cols, ["bigint", "boolean", "string", "string", "bigint"])])
    prev = latest_per_key(stored.join(batch_latest.select(*KEYS), KEYS, "left_semi")).select(*KEYS, *renamed)
    joined = batch_latest.join(prev, KEYS, "left")
    return joined.filter(F.col("p_loaded_us").isNull() | (F.col("loaded_us") > F.col("p_loaded_us")))


def deltas_of(changes: DataFrame) -> DataFrame:
    """Retractions of replaced versions and additions of new ones, summed per place."""
    retract = changes.filter(F.coalesce(F.col("p_counted"), F.lit(False))).select(
        F.col("p_state").alias("state"), "year", F.col("p_locality_key").alias("locality_key"),
        (-F.col("p_seats")).alias("seats"), F.lit(-1).cast("bigint").alias("courses"))
    add = changes.filter(F.col("counted")).select(
        "state", "year", "locality_key", "seats", F.lit(1).cast("bigint").alias("courses"))
    return (retract.unionByName(add).groupBy("state", "year", "locality_key")
            .agg(F.sum("seats").alias("seats"), F.sum("courses").alias("courses")))


def batch_applier(work_dir: str, states: DataFrame):
    """foreachBatch function applying one micro-batch of deliveries (see module docstring)."""
    versions_dir = os.path.join(work_dir, "versions")
    changelog_dir = os.path.join(work_dir, "changelog")

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = latest_per_key(enrich(batch, states)).persist()
        years = [r["year"] for r in latest.select("year").distinct().collect()]
        stored = stored_versions(spark, versions_dir, batch_id, years)
        changes = version_changes(latest, stored).persist()
        try:
            deltas_of(changes).write.mode("overwrite").parquet(
                os.path.join(changelog_dir, f"batch={batch_id}"))
            changes.select(*VERSION_COLUMNS).write.mode("overwrite").partitionBy("year").parquet(
                os.path.join(versions_dir, f"batch={batch_id}"))
        finally:
            changes.unpersist()
            latest.unpersist()

    return apply


def stream_path(path: str) -> str:
    """A file stream path for a table: its folder, or a one-file glob for a single local file.

    The file stream source watches folders; a table delivered as one file is
    watched through a glob that matches only that file.
    """
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return os.path.join(folder, name[:-1] + f"[{name[-1]}]")
    return path


def delivery_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Census deliveries as a stream of the Parquet files of ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(stream_path(path))


def start_census_stream(deliveries: DataFrame, states: DataFrame, work_dir: str,
                        available_now: bool = True, interval: str = "1 minute"):
    """Start applying deliveries into ``work_dir``; returns the running query."""
    writer = (deliveries.writeStream.foreachBatch(batch_applier(work_dir, states))
              .option("checkpointLocation", os.path.join(work_dir, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def committed_batch(spark: SparkSession, work_dir: str) -> int | None:
    """The last batch that the stream has finished, by its own commit log."""
    try:
        commits = spark.read.text(os.path.join(work_dir, "checkpoint", "commits"))
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return commits.agg(F.max(F.col("_metadata.file_name").try_cast("int"))).first()[0]


def changelog(spark: SparkSession, work_dir: str, upto: int | None = None) -> DataFrame:
    """Deltas per (state, year, locality): the newest compacted base and the batches after it,
    or those up to ``upto``."""
    base = latest_base(spark, work_dir)
    log = _read_or_none(spark, os.path.join(work_dir, "changelog"))
    cols = ["state", "year", "locality_key", "seats", "courses"]
    if log is None:
        log = spark.createDataFrame([], f"{CHANGELOG_SCHEMA}, batch int")
    if upto is not None:
        log = log.filter(F.col("batch") <= upto)
    if base is None:
        return log.select(*cols)
    return (log.filter(F.col("batch") > base[0]).select(*cols)
            .unionByName(spark.read.parquet(base[2]).select(*cols)))


def compact(spark: SparkSession, work_dir: str) -> int | None:
    """Fold version layers and changelog up to the last committed batch into new bases.

    Returns the batch the bases cover, or None when none is committed or all are folded.
    A batch that the stream was stopped in stays out: the restart writes it anew.
    """
    upto, base = committed_batch(spark, work_dir), latest_base(spark, work_dir)
    if upto is None or (base is not None and base[0] >= upto):
        return None
    versions = stored_versions(spark, os.path.join(work_dir, "versions"), upto + 1)
    if versions is None:
        versions = spark.createDataFrame([], VERSION_SCHEMA)
    tag = f"upto={upto}-{uuid.uuid4().hex[:12]}"
    versions_path = os.path.join(work_dir, "base", "versions", tag)
    changelog_path = os.path.join(work_dir, "base", "changelog", tag)
    latest_per_key(versions).write.mode("errorifexists").partitionBy("year").parquet(versions_path)
    current = changelog(spark, work_dir, upto)
    (current.groupBy("state", "year", "locality_key")
     .agg(F.sum("seats").alias("seats"), F.sum("courses").alias("courses"))
     .write.mode("errorifexists").parquet(changelog_path))
    (spark.createDataFrame([(int(upto), versions_path, changelog_path)],
                           "upto int, versions string, changelog string")
     .write.mode("append").parquet(os.path.join(work_dir, "base_log")))
    return int(upto)


def current_state_seats(spark: SparkSession, work_dir: str) -> DataFrame:
    """Per (state, year) with current rows: seats and course-year count."""
    log = changelog(spark, work_dir)
    return (log.groupBy("state", "year")
            .agg(F.sum("seats").cast("bigint").alias("seats"), F.sum("courses").cast("bigint").alias("courses"))
            .filter(F.col("courses") > 0))


def current_served_localities(spark: SparkSession, work_dir: str, states: DataFrame) -> DataFrame:
    """Per (state, year) with current rows: served and unserved localities."""
    log = changelog(spark, work_dir)
    per_place = log.groupBy("state", "year", "locality_key").agg(F.sum("courses").alias("n"))
    per_state = per_place.groupBy("state", "year").agg(
        F.sum("n").alias("_rows"),
        F.count_if(F.col("locality_key").isNotNull() & (F.col("n") > 0)).alias("served"))
    return (per_state.filter(F.col("_rows") > 0)
            .join(states.select("state", "localities"), "state", "left")
            .select("state", "year", F.col("served").cast("bigint").alias("served"),
                    (F.col("localities") - F.col("served")).cast("bigint").alias("unserved")))
