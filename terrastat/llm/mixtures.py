"""Mixing sources to target weights by nested hash thresholds.

A source's target is its share of the mixture by weight, at most ``MOST_REPEATS`` times its
own size; what it cannot take goes to the others. It is met by whole repeats of all its
documents and, for the rest, by the documents whose hash lies below a threshold. Thresholds
are nested: a larger target keeps everything that a smaller one takes.

The threshold comes from histograms. Sizes are summed by source and leading hash bits; the
bucket in which the rest runs out is split by its next bits, and again, until it holds a
single hash. No rows are sorted, and after the first pass only the rows of such buckets are
read. Everything is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrastat.llm.columns import unused
from terrastat.llm.storage import discard, landed
from terrastat.operators.ranking import positions
from terrastat.sources.tables import checked_broadcast, table

WORD = r"[^\x20\x09-\x0D]+"
#: Weights that the sources take in turn, and the size of the mixture against all sizes.
WEIGHTS = (3, 1, 2)
MIXTURE_SHARE = 1.5
MOST_REPEATS = 2
#: Hash bits that one histogram tells apart, and how many histograms use up the hash.
BUCKET_BITS = 12
LEVELS = 5
#: Sources are broadcast up to this many rows, else joined by shuffle.
MOST_BROADCAST = 200_000


def word_count(text: str) -> Column:
    """Words between white space. Null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def hash_key(key: str) -> Column:
    """A hash of ``BUCKET_BITS * LEVELS`` bits, never negative."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mixture"), key), 64 - BUCKET_BITS * LEVELS)


def source_sizes(df: DataFrame, source: str = "source", size: str = "size") -> DataFrame:
    """``source`` and ``source_size``, the summed sizes. Rows without a source are one source."""
    return df.groupBy(F.col(source).alias("source")).agg(F.coalesce(F.sum(size), F.lit(0)).alias("source_size"))


def weighted_in_turn(sources: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """``sources`` with a ``weight``: the given ones in turn, by source name, null last."""
    placed = positions(sources, [], [F.col("source").asc_nulls_last()], out="place")
    turn = F.pmod(F.col("place") - 1, F.lit(len(weights)))
    return placed.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double")).drop("place")


def with_targets(sources: DataFrame, share: float = MIXTURE_SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with ``target``.

    All targets add up to ``share`` times all sizes and are in proportion to the weights,
    but for sources that reach ``most`` times their size. A missing weight is 0.
    """
    weight, most_taken = F.coalesce("weight", F.lit(0.0)), F.col("source_size") * float(most)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:  # each round fills at least one more source
        above = weight * level > most_taken
        sums = sources.agg(F.count_if(above), F.sum(F.when(above, most_taken).otherwise(0.0)),
                           F.sum(F.when(above, 0.0).otherwise(weight))).first()
        if sums[0] == full or not sums[2]:
            return sources.withColumn("target", F.least(weight * level, most_taken))
        full, level = sums[0], (share * total - sums[1]) / sums[2]


def with_thresholds(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``target``) with what meets the target in
    ``rows`` (``source``, ``key``, ``size``): every row ``repeats`` times, rows with a key
    below ``threshold`` once more, and ``left`` of the ``at_threshold`` that the rows at it hold.
    """
    budget = F.round("target").cast("long")
    sources = sources.withColumn("repeats", F.coalesce(F.expr("CAST(round(target) AS BIGINT) div nullif(source_size, 0)"), F.lit(0)))
    found = sources.select("source", (budget - F.col("repeats") * F.col("source_size")).alias("left"))
    paths = []
    for level in range(1, LEVELS + 1):
        bucket = F.shiftright("key", BUCKET_BITS * (LEVELS - level))
        histogram = rows.groupBy("source", bucket.alias("bucket")).agg(
            F.sum("size").alias("at_threshold"), F.min("key").alias("threshold"), F.max("key").alias("last"))
        upto = F.sum("at_threshold").over(Window.partitionBy("source").orderBy("bucket"))
        summed = histogram.withColumn("before", upto - F.col("at_threshold")).alias("h")
        old = checked_broadcast(found.select("source", "left"), MOST_BROADCAST).alias("s")
        found, path = landed(
            summed.join(old, F.col("h.source").eqNullSafe(F.col("s.source")))
            .where((F.col("before") <= F.col("left")) & (F.col("left") < F.col("before") + F.col("at_threshold")))
            .select("h.source", (F.col("left") - F.col("before")).alias("left"), "at_threshold", "threshold", "last", "bucket"),
            "mixture-thresholds")
        if found.where("threshold < last").isEmpty():
            break
        boundary = checked_broadcast(found.select("source", "bucket"), MOST_BROADCAST).alias("b")
        rows, path = landed(rows.alias("r").join(
            boundary, F.col("r.source").eqNullSafe(F.col("b.source")) & (bucket == F.col("b.bucket"))).select("r.*"), "mixture-boundary")
        paths.append(path)
    for path in paths:
        discard(rows.sparkSession, path)
    return (sources.alias("s").join(found.alias("f"), F.col("s.source").eqNullSafe(F.col("f.source")), "left")
            .select("s.*", "left", "at_threshold", "threshold"))


def with_mixture(df: DataFrame, sources: DataFrame, share: float = MIXTURE_SHARE, key: str = "doc_id",
                 source: str = "source", size: str = "size", name: str = "mixture") -> DataFrame:
    """``df`` with a struct column ``name``: ``source_size`` and ``target`` of the row's source,
    and ``taken``, how much of the row's size the mixture takes, repeats counted.

    ``sources`` has ``source``, ``source_size`` and ``weight``. What is taken from a source adds
    up to its target, rounded, so at most one document of a source is taken in part; only
    rows that share a hash, such as repeats of one row, each give a part. Rows of size 0 or null
    give nothing. The same rows give the same mixture at any partitioning. ``df`` is read up
    to three times: land it first if its sizes are costly.
    """
    rows = df.select(F.col(source).alias("source"), hash_key(key).alias("key"), F.coalesce(size, F.lit(0)).alias("size"))
    sources, _ = landed(with_targets(sources, share), "mixture-sources")
    plan, hashed = unused(df, "plan", "hashed")
    met = with_thresholds(rows, sources).select(F.struct("*").alias(plan))
    own, at = F.coalesce(size, F.lit(0)), F.col(f"{plan}.threshold")
    part = F.expr(f"CAST(`{plan}`.left AS DECIMAL(19, 0)) * CAST(coalesce(`{size}`, 0) AS DECIMAL(19, 0)) div `{plan}`.at_threshold")
    taken = F.col(f"{plan}.repeats") * own + F.when(F.col(hashed) < at, own).when(F.col(hashed) == at, part).otherwise(0)
    met = checked_broadcast(met, MOST_BROADCAST)
    joined = df.withColumn(hashed, hash_key(key)).join(met, F.col(source).eqNullSafe(F.col(f"{plan}.source")))
    return joined.withColumn(name, F.struct(
        F.col(f"{plan}.source_size").alias("source_size"), F.col(f"{plan}.target").alias("target"),
        taken.cast("long").alias("taken"))).drop(plan, hashed)


def mixed_texts(df: DataFrame, taken: str, text: str = "text") -> DataFrame:
    """The mixture itself: ``df`` with each text as often as ``taken``, its number of words in the
    mixture, asks for. The last repeat is cut after the words that are left."""
    size, repeat = unused(df, "size", "repeat")
    tail = F.col(taken) - (F.col(repeat) - 1) * F.col(size)
    cut = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), F.lit(1), tail.cast("int")), "")
    return (df.withColumn(size, word_count(text)).where(F.col(taken) > 0)
            .withColumn(repeat, F.explode(F.sequence(F.lit(1), F.ceil(F.col(taken) / F.col(size)).cast("int"))))
            .withColumn(text, F.when(tail < F.col(size), cut).otherwise(F.col(text))).drop(size, repeat))


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mixture of all sources takes."""
    documents = table(spark, base_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    documents, _ = landed(documents, "document-sizes")
    sources, _ = landed(weighted_in_turn(source_sizes(documents)), "source-weights")
    return with_mixture(documents, sources).select("doc_id", "size", "mixture.*")
