"""From raw documents to token ids: the stages of a training corpus.

Every stage takes ``(spark, docs, base_dir)`` and returns the documents that go on, with
the columns of ``documents``; the last one returns their encodings. ``run`` writes each
stage's result to the shared folder and starts the next one from there, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.llm.byte_pairs import encoding_digests
from terrastat.llm.decontamination import with_contamination
from terrastat.llm.repeated_lines import without_repeated_lines
from terrastat.llm.resampling import resample
from terrastat.llm.simhash import near_duplicates
from terrastat.llm.storage import landed
from terrastat.sources.tables import table


def select_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that importance resampling draws; toxic text and junk go."""
    drawn = resample(docs, table(spark, base_dir, "labels"), name="_importance")
    return drawn.where("_importance.kept").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without line runs that an earlier one holds. One that loses all its words
    goes; one that had none to begin with stays."""
    cleaned = without_repeated_lines(docs, removed="_removed")
    shorter = cleaned.where((F.col("_removed") == 0) | F.col("text").rlike(r"\S"))
    n_chars = F.when(F.col("_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return shorter.withColumn("n_chars", n_chars.cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each SimHash group, the one with the smallest id."""
    groups = near_duplicates(docs)
    others = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    checked = with_contamination(docs, table(spark, base_dir, "benchmark"), name="_contamination")
    return checked.where("NOT _contamination.contaminated").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the bytes they decode to."""
    return encoding_digests(docs)


STAGES = [
    ("quality classifier", select_quality),
    ("line dedup", remove_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs, _ = landed(stage(spark, docs, base_dir), name.lower().replace(" ", "-"))
    return docs
