"""Benchmark passages in training text, found through a positional inverted index.

The index stores postings of terms: document, position and the words around it, as far
as the searched phrases reach. For each test phrase the rarest of its terms in the
training text is looked up; each of its postings, shifted by the term's place in the
phrase, is a possible start, and the other terms must stand at their own shifted places
there. Proximity searches use the same postings.

Only terms that are some phrase's rarest are stored, so common words cost nothing unless
a phrase has no others. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.llm.columns import unused
from terrastat.llm.storage import landed
from terrastat.sources.tables import checked_broadcast, table

#: Letters, digits and all other characters beyond ASCII make words, in lower case.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASE_WORDS = 13
#: Stands after the last word of every text; no word is empty.
END = ""
#: Test phrases and their terms are broadcast up to this many rows, else joined by shuffle.
MOST_BROADCAST = 500_000


def words(text: str) -> Column:
    """The words of a text, with A to Z in lower case. Null has none."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.regexp_extract_all(lower, F.lit(f"({WORD})"), F.lit(1)), F.array().cast("array<string>"))


def item_phrases(items: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """``phrase`` and ``items``: all windows of ``size`` words, or the whole of a shorter
    item, with the ids of the items that hold them, as strings."""
    split = items.select(F.col("item_id").cast("string").alias("item_id"), words("text").alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (split.where(F.size("words") > 0)
            .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("phrase"))
            .groupBy("phrase").agg(F.collect_set("item_id").alias("items")))


def positions(documents: DataFrame) -> DataFrame:
    """One row per word: ``doc_id``, ``text_key``, ``place`` from 0, ``term``, and all words. A last
    row with the term ``END`` follows, whose place is the number of words."""
    split = documents.select("doc_id", F.xxhash64("text").alias("text_key"), words("text").alias("words"))
    return split.select("*", F.posexplode(F.array_append("words", F.lit(END))).alias("place", "term"))


def rarest_terms(documents: DataFrame, phrases: DataFrame) -> DataFrame:
    """``phrases`` with their rarest ``term`` in ``documents`` and its ``offset`` in the phrase.

    Phrases with a term that no document holds are left out: they occur nowhere.
    """
    terms = phrases.select("phrase", F.posexplode("phrase").alias("offset", "term"))
    vocabulary = checked_broadcast(terms.select("term").distinct(), MOST_BROADCAST)
    counts = positions(documents).select("term").join(vocabulary, "term").groupBy("term").agg(F.count("*").alias("n"))
    counted = terms.join(counts, "term", "left").groupBy("phrase").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "term")).alias("rarest"))
    return phrases.join(counted.where("rarest.n > 0"), "phrase").select("phrase", "items", "rarest.term", "rarest.offset")


def postings(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """The index of ``terms`` (``term``, ``before``, ``after``): a row for each occurrence with
    the words from ``before`` places before it to ``after`` places after it as ``near``,
    and the place where these begin."""
    found = positions(documents).join(checked_broadcast(terms, MOST_BROADCAST), "term")
    begin = F.greatest(F.col("place") - F.col("before"), F.lit(0))
    return found.select("term", "doc_id", "text_key", "place", begin.alias("begin"),
                        F.slice("words", begin + 1, F.col("place") - begin + 1 + F.col("after")).alias("near"))


def phrase_matches(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Exact occurrences of ``phrases`` (with ``term`` and ``offset``): ``doc_id``, ``text_key``,
    ``start``, ``end`` (exclusive) and the phrase's ``items``."""
    start = F.col("place") - F.col("offset")
    return (index.join(checked_broadcast(phrases, MOST_BROADCAST), "term")
            .where((start >= F.col("begin")) & (F.slice("near", F.greatest(start - F.col("begin"), F.lit(0)) + 1, F.size("phrase")) == F.col("phrase")))
            .select("doc_id", "text_key", start.alias("start"), (start + F.size("phrase")).alias("end"), "items"))


def proximity_matches(index: DataFrame, pairs: DataFrame, within: int) -> DataFrame:
    """Occurrences of ``term`` with ``other`` at most ``within`` words away, as far as the
    index's postings reach: ``doc_id``, ``text_key``, ``term``, ``other``, ``place``."""
    here = F.col("place") - F.col("begin")
    around = F.slice("near", F.greatest(here - within, F.lit(0)) + 1, F.least(here, F.lit(within)) + 1 + within)
    others = F.filter(around, lambda word: word == F.col("other"))
    return (index.join(checked_broadcast(pairs, MOST_BROADCAST), "term")
            .where(F.size(others) > F.when(F.col("term") == F.col("other"), 1).otherwise(0))
            .select("doc_id", "text_key", "term", "other", "place"))


def benchmark_hits(documents: DataFrame, items: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_words``, ``n_hit`` and ``items`` of every document; ``n_hit``
    counts the words inside any occurrence of a test item's phrase once.

    The index also holds the end of every text, so that its words are counted on the way.
    """
    phrases, _ = landed(item_phrases(items, size), "test-phrases")
    phrases, _ = landed(rarest_terms(documents, phrases), "rarest-terms")
    reach = phrases.groupBy("term").agg(
        F.max("offset").alias("before"), F.max(F.size("phrase") - 1 - F.col("offset")).alias("after"))
    ends = documents.sparkSession.createDataFrame([(END, 0, 0)], reach.schema)
    index, _ = landed(postings(documents, reach.unionByName(ends)), "postings")
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.when(F.col("start").isNotNull(), F.struct("start", "end")))),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("reached")),
        lambda sofar, hit: F.struct(
            (sofar.words + F.greatest(hit.end - F.greatest(hit.start, sofar.reached), F.lit(0))).alias("words"),
            F.greatest(hit.end, sofar.reached).alias("reached")),
        lambda sofar: sofar.words)
    counted = index.where(F.col("term") == END).select("doc_id", "text_key", F.col("place").alias("n_words"))
    found = phrase_matches(index.where(F.col("term") != END), phrases)
    return counted.unionByName(found, allowMissingColumns=True).groupBy("doc_id", "text_key").agg(
        F.max("n_words").cast("long").alias("n_words"), covered.cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))


def with_contamination(df: DataFrame, items: DataFrame, size: int = PHRASE_WORDS,
                       name: str = "contamination") -> DataFrame:
    """``df`` (``doc_id``, ``text``) with a struct column ``name``: ``n_words``, ``n_hit``, the
    sorted ``items`` found, and whether hits make up a twentieth of the words or more.

    Null and empty texts have no words and are clean, as is everything where ``items`` is
    empty. Rows equal in id and text have equal results. Other columns pass through.
    """
    of, hits = unused(df, "of", "hits")
    found = benchmark_hits(df.select("doc_id", "text"), items, size).select(
        F.struct("doc_id", "text_key").alias(of), F.struct(
            "n_words", "n_hit", "items", ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")).alias(hits))
    rows = df.withColumn(of, F.struct("doc_id", F.xxhash64("text").alias("text_key")))
    return rows.join(found, rows[of] == found[of], "left").drop(of).withColumn(name, F.col(hits)).drop(hits)


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    documents = table(spark, base_dir, "documents").select("doc_id", "text")
    found = with_contamination(documents, table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "contamination.n_words", "contamination.n_hit",
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "contamination.items"), 256).alias("items_sha256"), "contamination.contaminated")
