"""Freshness checks, integrity manifest and the guarded publication of the state table.

A refresh runs only when a source has something new (or when forced). The state table is
written as a new snapshot and validated there; one log row then makes the snapshot and the
provenance of its sources current together. Until that row is written, and for ever if a
check fails, readers see the previous snapshot, and the next run judges its sources by the
previous provenance.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import sys
import uuid

import pandas as pd
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from terrastat.functions.sql_text import retyped
from terrastat.plans.state_indicators import refresh_state_indicators
from terrastat.plans.state_reports import validation_checks
from terrastat.session import fresh_subdir
from terrastat.sources.tables import table

# Executors need not have this package installed: the Python functions of this
# module travel with each task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

AS_OF = "2026-07-26"
# Checks a snapshot must pass before it is recorded as published, in the order of the report.
PUBLISH_CHECKS = ("not_empty", "seats_valid", "banned_word", "total_range", "sources_named", "seat_total")
PUBLICATION_RECORD = ("status string, edition int, extracted_on date, new_sources array<string>, "
                      "failed_checks array<string>, states bigint, seats bigint")
PUBLICATION_LOG = "run long, snapshot string, provenance string, edition int, extracted_on date, sources array<string>"
PROVENANCE_COLUMNS = ("source", "strategy", "edition", "extracted_on")
DECIDING = (200, 206, 404)
FOUND = (200, 206)


def latest_run(probes: DataFrame, as_of: str) -> DataFrame:
    """Probe rows of the latest run per source at or before ``as_of`` (a date)."""
    on_time = probes.filter(F.to_date("probed_at") <= F.to_date(F.lit(as_of)))
    w = Window.partitionBy("source")
    return (on_time.withColumn("_last", F.max("probed_at").over(w))
            .filter(F.col("probed_at") == F.col("_last")).drop("_last"))


def http_date(col: F.Column) -> F.Column:
    """The date of an HTTP date text with its weekday removed; null when unreadable."""
    body = F.regexp_extract(col, r"^\s*(?:[A-Za-z]+,\s*)?(\d{1,2} [A-Za-z]{3} \d{4})", 1)
    return F.when(body != "", F.try_to_date(body, "d MMM yyyy"))


def yearly_status(prov: DataFrame, run: DataFrame, as_of: str) -> DataFrame:
    """Per yearly source: candidate editions and whether each is new, unpublished or unknown."""
    last_year = F.year(F.to_date(F.lit(as_of))) - 1
    first = F.col("edition") + 1
    cands = (prov.filter(F.col("strategy") == "yearly")
             .select("source", F.explode_outer(
                 F.when(F.col("edition").isNotNull() & (first <= last_year),
                        F.sequence(first, last_year))).alias("candidate")))
    decided = (run.filter(F.col("status").isin(list(DECIDING)))
               .groupBy("source", F.col("edition").alias("candidate"))
               .agg(F.min_by("status", "attempt").alias("_status")))
    per = cands.join(decided, ["source", "candidate"], "left")
    verdict = (F.when(F.col("candidate").isNull(), F.lit(None))
               .when(F.col("_status").isin(list(FOUND)), F.lit("new"))
               .when(F.col("_status") == 404, F.lit("unpublished"))
               .otherwise(F.lit("unknown")))
    return per.select("source", "candidate", verdict.alias("verdict"))


def modified_status(prov: DataFrame, run: DataFrame) -> DataFrame:
    """Per modified-date source: new, current or unknown by the first decisive attempt of its
    run, and the date it was ``modified``."""
    deciding = run.filter(F.col("status").isin(list(DECIDING))).groupBy("source").agg(
        F.min_by(F.struct("status", "last_modified"), "attempt").alias("_p"))
    df = prov.filter(F.col("strategy") == "modified").join(deciding, "source", "left")
    recorded = F.try_to_date(F.col("extracted_on"), "yyyy-MM-dd")
    modified = F.when(F.col("_p.status").isin(list(FOUND)), http_date(F.col("_p.last_modified")))
    verdict = (F.when(modified.isNull() | recorded.isNull(), F.lit("unknown"))
               .when(modified > recorded, F.lit("new"))
               .otherwise(F.lit("current")))
    return df.select("source", F.lit(None).cast("int").alias("candidate"), verdict.alias("verdict"), modified.alias("modified"))


def verdicts(prov: DataFrame, probes: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """The verdict on each candidate edition and each modified-date source: ``source``,
    ``candidate``, ``verdict``, ``modified``."""
    run = latest_run(probes, as_of)
    return yearly_status(prov, run, as_of).unionByName(modified_status(prov, run), allowMissingColumns=True)


def source_freshness(prov: DataFrame, probes: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """One row per provenance source: status (new, unknown, current, manual) and new editions."""
    per_source = verdicts(prov, probes, as_of).groupBy("source").agg(
        F.bool_or(F.col("verdict") == "new").alias("_new"),
        F.bool_or(F.col("verdict") == "unknown").alias("_unknown"),
        F.sort_array(F.collect_list(F.when(F.col("verdict") == "new", F.col("candidate"))))
        .alias("_editions"))
    df = prov.select("source", "strategy").join(per_source, "source", "left")
    status = (F.when(F.col("strategy") == "manual", F.lit("manual"))
              .when(F.coalesce(F.col("_new"), F.lit(False)), F.lit("new"))
              .when(F.coalesce(F.col("_unknown"), F.lit(False)), F.lit("unknown"))
              .otherwise(F.lit("current")))
    editions = F.coalesce(F.array_compact(F.col("_editions")), F.array().cast("array<int>"))
    return df.select("source", "strategy", status.alias("status"),
                     editions.cast("array<int>").alias("new_editions"))


def check_source_freshness(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Freshness of every recorded source as of a date, from the probe log."""
    return source_freshness(table(spark, base_dir, "provenance"),
                            table(spark, base_dir, "probe_log"), as_of)


def summary_of(prov: DataFrame, probes: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """One row on the whole check: flags, the items judged new or unknown, and the sources
    that have to be checked by hand. An item is a source, with the edition in question if any."""
    item = F.concat_ws(" ", "source", "candidate")
    judged = verdicts(prov, probes, as_of).agg(*[
        F.array_sort(F.collect_list(F.when(F.col("verdict") == v, item))).alias(f"{v}_items") for v in ("new", "unknown")])
    manual = prov.agg(F.array_sort(F.collect_list(F.when(F.col("strategy") == "manual", F.col("source")))))
    any_new, any_unknown = F.size("new_items") > 0, F.size("unknown_items") > 0
    return judged.select(any_new.alias("any_new"), any_unknown.alias("any_unknown"), (~any_new & ~any_unknown).alias("up_to_date"),
                         "new_items", "unknown_items", manual.scalar().alias("manual_sources"))


def freshness_summary(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Whether any source has something new or could not be verified, and which."""
    return summary_of(table(spark, base_dir, "provenance"), table(spark, base_dir, "probe_log"), as_of)


CHUNK_CHARACTERS = 4_000_000


def _line_chunks(batches):
    """The lines of a sorted part as texts of bounded size, numbered within the part."""
    part = number = size = 0
    lines = []
    for batch in batches:
        for part, line in zip(batch["part"], batch["line"]):
            if size > CHUNK_CHARACTERS:
                yield pd.DataFrame({"part": [part], "number": [number], "text": ["\n".join(lines)]})
                number, size, lines = number + 1, 0, []
            lines.append(line)
            size += len(line)
    if lines:
        yield pd.DataFrame({"part": [part], "number": [number], "text": ["\n".join(lines)]})


def _root_hasher(batches):
    """SHA-256 of the texts of all batches joined by newlines (none trailing)."""
    digest = hashlib.sha256()
    first = True
    for batch in batches:
        for text in batch["text"]:
            digest.update((text if first else "\n" + text).encode("utf-8"))
            first = False
    if not first:
        yield pd.DataFrame({"root": [digest.hexdigest()]})


def content_manifest(files: DataFrame) -> DataFrame:
    """SHA-256 and size per path, and the root hash over sorted ``path:sha256`` lines.

    Per-file hashes are computed where the content lies. The root is one hash of
    the whole path-sorted text, which is sequential by definition. So the lines are
    sorted in parallel, by ranges of paths (binary string order), and packed into
    large chunks; one task then only streams the chunks into the hash. The root
    reaches every row as a scalar subquery.
    """
    hashed = files.select("path", F.sha2(F.col("content"), 256).alias("sha256"),
                          F.length("content").cast("bigint").alias("bytes"))
    lines = (hashed.select("path", F.concat_ws(":", "path", "sha256").alias("line"))
             .repartitionByRange("path").sortWithinPartitions("path").select(F.spark_partition_id().alias("part"), "line"))
    chunks = lines.mapInPandas(_line_chunks, "part int, number int, text string")
    root = chunks.repartition(1).sortWithinPartitions("part", "number").select("text").mapInPandas(_root_hasher, "root string")
    return hashed.withColumn("root", root.scalar())


def build_content_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integrity manifest of the published files (every path, '_' names included)."""
    return content_manifest(table(spark, base_dir, "published_files"))


def folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, content) of the files below ``folder``, paths relative to it.

    Spark's binary file source skips empty files and names starting with '_' or
    '.'; compare with the expected paths (``unread_paths``) to report them.
    """
    root = folder.rstrip("/") + "/"
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder))
    rel = F.regexp_replace(F.col("path"), r"^(file:)?/*", "/")
    prefix = "/" + root.lstrip("/")
    return df.select(F.when(rel.startswith(prefix), F.substring(rel, len(prefix) + 1, 1 << 30))
                     .otherwise(rel).alias("path"), "content")


def unread_paths(manifest: DataFrame, expected: DataFrame) -> DataFrame:
    """Expected paths (column ``path``) that the manifest does not hold."""
    return expected.select("path").distinct().join(manifest.select("path"), "path", "left_anti")


def published(spark: SparkSession, out_dir: str) -> Row | None:
    """The log row of the current publication in ``out_dir``: ``run``, the folders of its
    ``snapshot`` and ``provenance``, ``edition``, ``extracted_on`` and ``sources``."""
    try:
        log = spark.read.schema(PUBLICATION_LOG).parquet(os.path.join(out_dir, "log"))
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return log.agg(F.max_by(F.struct("*"), "run").alias("last")).first().last


def recorded_provenance(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """The provenance that the current publication in ``out_dir`` recorded, and that of the
    ``provenance`` table for all other sources."""
    given = table(spark, base_dir, "provenance").select(*PROVENANCE_COLUMNS)
    last = published(spark, out_dir)
    if last is None:
        return given
    recorded = spark.read.parquet(last.provenance)
    return recorded.unionByName(given.join(recorded.select("source"), "source", "left_anti"))


def renewed_provenance(prov: DataFrame, judged: DataFrame, today: dt.date) -> DataFrame:
    """``prov`` once everything judged new has been taken in ``today``: its newest edition or
    its modification then counts as known, even if the source's clock runs ahead."""
    new = judged.filter(F.col("verdict") == "new").groupBy("source").agg(
        F.max("candidate").alias("_edition"), F.greatest(F.max("modified"), F.lit(today)).alias("_on"))
    return prov.join(new, "source", "left").select(
        "source", "strategy", F.coalesce("_edition", "edition").alias("edition"),
        F.coalesce(F.date_format("_on", "yyyy-MM-dd"), "extracted_on").alias("extracted_on"))


def publish_snapshot(spark: SparkSession, base_dir: str, out_dir: str | None = None, year: int = 2024,
                     as_of: str = AS_OF, force: bool = False, banned_word: str = "test",
                     seat_range: tuple[int, int] | None = None) -> DataFrame:
    """Refresh and publish the state table of ``year``, and return the record of the run.

    ``status`` is ``up_to_date`` if no source has anything new and the run is not forced: then
    nothing is computed. It is ``rejected`` if a check fails, seats outside ``seat_range``
    included: then the previous publication stays current. Else it is ``published``.
    ``out_dir`` keeps all snapshots (default: a new folder below the shared one).
    """
    out_dir = out_dir or fresh_subdir(spark, "publication")
    prov = recorded_provenance(spark, base_dir, out_dir)
    probes = table(spark, base_dir, "probe_log")
    new = sorted(r.source for r in source_freshness(prov, probes, as_of).filter("status = 'new'").collect())

    def record(status: str, *found: object) -> DataFrame:
        return spark.createDataFrame([(status, *found)], PUBLICATION_RECORD)

    if not new and not force:
        return record("up_to_date", None, None, new, None, None, None)
    folder = os.path.join(out_dir, "runs", uuid.uuid4().hex)
    snapshot, provenance = os.path.join(folder, "states"), os.path.join(folder, "provenance")
    refresh_state_indicators(spark, base_dir, year).write.parquet(snapshot)
    written = spark.read.parquet(snapshot)
    n_states, seats = written.agg(F.count("*"), F.coalesce(F.sum("seats"), F.lit(0))).first()
    passed = {r.check: r.passed for r in validation_checks(written, prov, banned_word, "", None).collect()}
    passed["seat_total"] = seat_range is None or seat_range[0] <= seats <= seat_range[1]
    failed = [check for check in PUBLISH_CHECKS if not passed[check]]
    if failed:
        return record("rejected", year, None, new, failed, n_states, seats)
    today = dt.datetime.now(dt.timezone.utc).date()
    renewed_provenance(prov, verdicts(prov, probes, as_of), today).write.parquet(provenance)
    last = published(spark, out_dir)
    sources = sorted(r.source for r in prov.select("source").collect())
    entry = (1 if last is None else last.run + 1, snapshot, provenance, year, today, sources)
    spark.createDataFrame([entry], PUBLICATION_LOG).coalesce(1).write.mode("append").parquet(os.path.join(out_dir, "log"))
    return record("published", year, today, new, failed, n_states, seats)


def _publication_reference_sql(as_of: str = AS_OF) -> dict[str, str]:
    verdict_sql = f"""
WITH run AS (SELECT p.* FROM probe_log p
             JOIN (SELECT source, max(probed_at) AS last FROM probe_log
                   WHERE probed_at::DATE <= DATE '{as_of}' GROUP BY source) m
               ON m.source = p.source AND m.last = p.probed_at),
cand AS (SELECT source, unnest(range(edition + 1, year(DATE '{as_of}'))) AS candidate
         FROM provenance WHERE strategy = 'yearly' AND edition IS NOT NULL),
dec AS (SELECT source, edition AS candidate, arg_min(status, attempt) AS status
        FROM run WHERE status IN (200, 206, 404) GROUP BY 1, 2),
yv AS (SELECT c.source, c.candidate,
              CASE WHEN d.status IN (200, 206) THEN 'new' WHEN d.status = 404 THEN 'unpublished'
                   ELSE 'unknown' END AS verdict
       FROM cand c LEFT JOIN dec d USING (source, candidate)),
last AS (SELECT source, arg_min({{'status': status, 'lm': last_modified}}, attempt) AS a
         FROM run WHERE status IN (200, 206, 404) GROUP BY source),
mv AS (SELECT p.source, NULL::INTEGER AS candidate,
              CASE WHEN NOT coalesce(l.a.status IN (200, 206), false) THEN 'unknown'
                   WHEN try_strptime(regexp_extract(l.a.lm, '^\\s*(?:[A-Za-z]+,\\s*)?(\\d{{1,2}} [A-Za-z]{{3}} \\d{{4}})', 1), '%d %b %Y') IS NULL
                        OR try_strptime(p.extracted_on, '%Y-%m-%d') IS NULL THEN 'unknown'
                   WHEN try_strptime(regexp_extract(l.a.lm, '^\\s*(?:[A-Za-z]+,\\s*)?(\\d{{1,2}} [A-Za-z]{{3}} \\d{{4}})', 1), '%d %b %Y')::DATE
                        > try_strptime(p.extracted_on, '%Y-%m-%d')::DATE THEN 'new'
                   ELSE 'current' END AS verdict
       FROM provenance p LEFT JOIN last l USING (source) WHERE p.strategy = 'modified'),
v AS (SELECT * FROM yv UNION ALL SELECT * FROM mv),"""
    return {
        "freshness_summary": f"""
{verdict_sql}
items AS (SELECT verdict, concat_ws(' ', source, candidate) AS item FROM v),
found AS (SELECT coalesce(list_sort(list(item) FILTER (verdict = 'new')), []) AS new_items,
                 coalesce(list_sort(list(item) FILTER (verdict = 'unknown')), []) AS unknown_items FROM items)
SELECT len(new_items) > 0 AS any_new, len(unknown_items) > 0 AS any_unknown, len(new_items) + len(unknown_items) = 0 AS up_to_date,
       new_items, unknown_items,
       (SELECT coalesce(list_sort(list(source)), []) FROM provenance WHERE strategy = 'manual') AS manual_sources
FROM found""",
        "build_content_manifest": """
WITH h AS (SELECT path, sha256(content) AS sha256, octet_length(content)::BIGINT AS bytes FROM published_files)
SELECT path, sha256, bytes,
       (SELECT sha256(string_agg(path || ':' || sha256, chr(10) ORDER BY path::BLOB)) FROM h) AS root
FROM h""",
        "check_source_freshness": f"""
{verdict_sql}
agg AS (SELECT source, bool_or(verdict = 'new') AS any_new, bool_or(verdict = 'unknown') AS any_unknown,
               list_sort(list(candidate) FILTER (WHERE verdict = 'new' AND candidate IS NOT NULL)) AS eds
        FROM v GROUP BY source)
SELECT p.source, p.strategy,
       CASE WHEN p.strategy = 'manual' THEN 'manual' WHEN coalesce(a.any_new, false) THEN 'new'
            WHEN coalesce(a.any_unknown, false) THEN 'unknown' ELSE 'current' END AS status,
       coalesce(a.eds, []::INTEGER[]) AS new_editions
FROM provenance p LEFT JOIN agg a USING (source)""",
    }


# Reference SQL (DuckDB) of the freshness and manifest jobs, over views named as the tables.
PUBLICATION_REFERENCE_SQL = retyped(_publication_reference_sql(), {
    "check_source_freshness": {"new_editions": "INTEGER[]"}})
