"""Removal of line runs that repeat an earlier document or passage.

A document is a sequence of line ids, and every line starts a suffix of that sequence.
Runs of 1, 2, 4, 8 ... lines get names by prefix doubling, each name made from the two
halves' names; a run of any other length is named by the two overlapping runs that cover
it. Suffixes that share a run of at least ``LEAST_WORDS`` words form one interval of the
suffix array: they have that run's name in common, so a shuffle on names finds the
intervals without putting all suffixes in one order. The first suffix of an interval
stays, and the run is deleted where it starts another one. Runs overlap along a longer
repeated passage, so together they delete the whole of it, up to its last line.

Everything here is DataFrame functions; no step gathers an interval in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.llm.storage import landed
from terrastat.sources.tables import table

#: Shorter repeats, such as headings and licence lines, are left alone.
LEAST_WORDS = 50


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), 0)


def longer_names(names: Column, lines: int) -> Column:
    """Names of runs of ``2 * lines`` lines from the names of runs of ``lines``, by start."""
    return F.transform(names, lambda name, i: F.xxhash64(name, F.get(names, i + lines)))


def run_names(ids: Column, most_lines: int, lines: int = 1) -> Column:
    """Names of all runs of 1, 2, 4 ... lines: an array for each length, shortest first."""
    if 2 * lines > most_lines:
        return F.array(ids)
    return bound(ids, lambda names: F.concat(F.array(names), run_names(longer_names(names, lines), most_lines, 2 * lines)))


def shortest_run(words: Column, start: Column, most_lines: int, least_words: int) -> Column:
    """How many lines from ``start`` on hold ``least_words`` words; 0 if the text ends before."""
    grown = F.aggregate(
        F.slice(words, start + 1, most_lines),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines")),
        lambda run, n: F.when(run.words >= least_words, run).otherwise(
            F.struct((run.words + n).alias("words"), (run.lines + 1).alias("lines"))))
    return F.when(grown.words >= least_words, grown.lines).otherwise(0)


def repeatable_runs(df: DataFrame, text: str, least_words: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``start``, ``lines``, ``name`` of every shortest run with
    enough words, counted from its first line on and from its last line back.

    Lines without words are skipped, so a run never has more lines than words.
    """
    spoken = F.filter(F.transform(F.split(text, "\n"), lambda line, i: F.struct(
        i.alias("place"), F.xxhash64(line).alias("id"), F.regexp_count(line, F.lit(r"\S+")).alias("words"))),
        lambda line: line.words > 0)
    documents = df.select("doc_id", F.xxhash64(text).alias("text_key"), spoken.alias("lines"))
    documents = documents.where(F.aggregate("lines", F.lit(0), lambda n, line: n + line.words) >= least_words)
    size = F.size("lines")
    forward = bound(F.col("lines.words"), lambda words: F.transform(words, lambda _, i: F.struct(
        i.alias("start"), shortest_run(words, i, least_words, least_words).alias("size"))))
    backward = bound(F.reverse(F.col("lines.words")), lambda words: F.transform(words, lambda _, i: bound(
        shortest_run(words, i, least_words, least_words),
        lambda found: F.struct((size - i - found).alias("start"), found.alias("size")))))
    runs = documents.select(
        "doc_id", "text_key", F.col("lines.place").alias("places"), run_names(F.col("lines.id"), least_words).alias("names"),
        F.explode(F.array_distinct(F.concat(forward, backward))).alias("run")).where("run.size > 0")
    level = F.floor(F.log2("run.size") + 1e-9).cast("int")
    names = F.get("names", level)
    half = F.pow(F.lit(2), level).cast("int")
    last = F.col("run.start") + F.col("run.size") - 1
    return runs.select(
        "doc_id", "text_key",
        F.get("places", F.col("run.start")).alias("start"), F.get("places", last).alias("end"),
        F.xxhash64("run.size", F.get(names, F.col("run.start")), F.get(names, last + 1 - half)).alias("name"))


def without_repeated_lines(df: DataFrame, text: str = "text", least_words: int = LEAST_WORDS,
                           removed: str = "removed_lines") -> DataFrame:
    """``df`` without the later copies of repeated line runs in ``text``, and how many lines
    each row lost as a column ``removed``.

    The copy with the smallest ``doc_id``, and within a document the first, stays whole;
    a copy that overlaps it stays too. Lines are equal if all their characters are. Rows
    equal in id and text are one document and stay as they are among themselves. A null
    text stays null; a text may become empty. Other columns pass through. The runs are
    landed once, as they are both grouped and joined.
    """
    runs, _ = landed(repeatable_runs(df, text, least_words), "line-runs")
    place = F.struct("doc_id", "text_key", "start", "end")
    first = runs.groupBy("name").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    repeated = first.where(~F.col("first").eqNullSafe(F.col("last"))).select("name", "first")
    same_text = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    copies = runs.join(repeated, "name").where(~(same_text & (F.col("start") <= F.col("first.end"))))
    lost = copies.groupBy("doc_id", "text_key").agg(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("start", "end")))).alias("lost"))
    lost = lost.select(F.struct("doc_id", "text_key").alias("_of"), F.col("lost").alias("_lost"))

    rows = df.withColumn("_of", F.struct("doc_id", F.xxhash64(text).alias("text_key")))
    joined = rows.join(lost, rows["_of"] == lost["_of"], "left").drop("_of")
    lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_lost"))
    shorter = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    return joined.withColumns({
        text: F.when(F.col("_lost").isNull(), F.col(text)).otherwise(shorter),
        removed: F.coalesce(F.size("_lost"), F.lit(0)),
    }).drop("_lost")


def document_line_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the line runs that repeat an earlier one."""
    return without_repeated_lines(table(spark, base_dir, "documents").select("doc_id", "text"))
