"""Drawing the documents whose words are distributed most like those of a target corpus.

The features of a text are its runs of consecutive words, hashed into buckets. A bucket's
gain is the log of how much more frequent it is in the target texts than in all texts; a
document's weight is the sum of its features' gains. Gumbel noise is added, and the highest
sums are drawn, which is sampling without replacement in proportion to the weights.

The texts of a batch are joined with separators that no word holds, and one pass of the word
pattern finds the words of all of them. A word belongs to the text whose range holds its
offset; runs whose ends belong to different texts are masked before anything is counted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.llm.chunks import text_slices
from terrastat.llm.columns import unused
from terrastat.llm.resampling import kth_largest
from terrastat.llm.storage import discard, landed
from terrastat.operators.ranking import positions
from terrastat.sources.tables import table

#: In UTF-8, with A to Z in lower case: letters, digits and everything beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SEPARATOR = b"\n"
LONGEST_RUN = 1
BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
SLICE_CHARACTERS = 4_000_000


def batch_features(texts: Sequence[str], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of words of each text, and for all runs of up to ``longest`` words in all
    texts the number of the text and the bucket, in the order of the texts."""
    encoded = [text.encode() for text in texts]
    starts = np.cumsum([0, *(len(text) + 1 for text in encoded[:-1])])
    joined = SEPARATOR.join(encoded).lower()
    spans = [word.span() for word in WORD.finditer(joined)]
    words = [joined[start:end] for start, end in spans]
    owner = np.searchsorted(starts, np.fromiter((start for start, _ in spans), np.int64, len(spans)), side="right") - 1
    hashes = list(map(crc32, words))
    owners, found = [owner], [np.array(hashes, np.int64) % buckets]
    for length in range(2, longest + 1):
        hashes = [crc32(b" " + word, before) for word, before in zip(words[length - 1:], hashes, strict=False)]
        inside = owner[:len(hashes)] == owner[length - 1:]
        owners.append(owner[:len(hashes)][inside])
        found.append((np.array(hashes, np.int64) % buckets)[inside])
    order = np.argsort(np.concatenate(owners), kind="stable") if longest > 1 else slice(None)
    return np.bincount(owner, minlength=len(texts)), np.concatenate(owners)[order], np.concatenate(found)[order]


def hashed_features(text: str | Column, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> Column:
    """A struct of ``n_words``, ``n_features`` and ``buckets``, the features' buckets as packed
    integers. Null has no words."""
    width = np.min_scalar_type(buckets - 1)

    @F.arrow_udf("n_words long, n_features long, buckets binary")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = []
            for start, end in text_slices(batch, SLICE_CHARACTERS):
                n_words, owners, found = batch_features(batch[start:end].fill_null("").to_pylist(), longest, buckets)
                n_features = np.bincount(owners, minlength=end - start)
                packed = [part.tobytes() for part in np.split(found.astype(width), np.cumsum(n_features)[:-1])]
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(n_words, pa.int64()), pa.array(n_features, pa.int64()), pa.array(packed, pa.binary())],
                    names=["n_words", "n_features", "buckets"]))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
                [("n_words", pa.int64()), ("n_features", pa.int64()), ("buckets", pa.binary())]))

    return features(F.col(text) if isinstance(text, str) else text)


def bucket_counts(df: DataFrame, packed: str, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows fall into each bucket. Each task adds up its own rows; one
    row per bucket reaches the driver."""
    width = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch.column(0):
                total += np.bincount(np.frombuffer(row.as_py(), width), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    summed = df.select(packed).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, np.int64)
    counts[summed.bucket.to_numpy(np.int64)] = summed.n
    return counts


def bucket_gains(counts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log frequency ratio of target to all texts, rounded down. Each bucket
    counts one feature more than it has."""
    features, target_features = float(counts.sum() + len(counts)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * features / ((s + 1.0) * target_features)))
                     for s, t in zip(counts.tolist(), target.tolist(), strict=True)])


def summed_gains(packed: str, gains: np.ndarray) -> Column:
    """The sum of the gains of a row's features."""
    width = np.min_scalar_type(len(gains) - 1)

    @F.arrow_udf("long")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([int(gains[np.frombuffer(row.as_py(), width)].sum()) for row in batch], pa.int64())

    return weigh(F.col(packed))


def noise(key: str, seed: int = SEED) -> Column:
    """Thousandths of standard Gumbel noise, rounded down, the same for a key in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample_towards(df: DataFrame, target: DataFrame, text: str = "text", key: str = "doc_id", percent: int = PERCENT,
                     least_words: int = LEAST_WORDS, longest: int = LONGEST_RUN, buckets: int = BUCKETS,
                     seed: int = SEED, name: str = "resampling") -> DataFrame:
    """``df`` without its texts, with a struct column ``name``: ``n_features``, ``weight``,
    ``score``, which is the weight with noise, and ``rank``, null for rows not drawn.

    Of the rows with ``least_words`` words or more, ``percent`` in a hundred are drawn, highest
    scores first, ties to the smaller key. Rows with equal keys and texts rank next to each
    other, in any order. Texts that are null or have no words weigh 0. An empty ``target``
    has no features, so frequent words then weigh less. Only features are written, never the
    texts; join on ``key`` for the texts of the drawn rows.
    """
    packed, = unused(df, "features")
    others = [c for c in df.columns if c != text]
    features, path = landed(df.select(*others, hashed_features(text, longest, buckets).alias(packed)), "hashed-features")
    target_counts = bucket_counts(target.select(hashed_features(text, longest, buckets).alias("f")).select("f.buckets"), "buckets", buckets)
    gains = bucket_gains(bucket_counts(features, f"{packed}.buckets", buckets), target_counts)
    weighed = features.select(F.struct(*others).alias("row"), F.col(key).alias("key"), f"{packed}.n_words", f"{packed}.n_features",
                              summed_gains(f"{packed}.buckets", gains).alias("weight"), noise(key, seed).alias("noise"))
    scored, _ = landed(weighed.withColumn("score", F.col("weight") + F.col("noise")), "resampling-scores")
    discard(df.sparkSession, path)
    large = F.col("n_words") >= least_words
    drawn = percent * scored.where(large).count() // 100
    result = scored.withColumn("rank", F.lit(None).cast("long"))
    if drawn:
        near = large & (F.col("score") >= kth_largest(scored.where(large), "score", drawn))
        placed = positions(scored.where(near), [], [F.desc("score"), F.asc_nulls_last("key")], out="rank")
        rank = F.when(F.col("rank") <= drawn, F.col("rank").cast("long"))
        result = placed.withColumn("rank", rank).unionByName(result.where(~near))
    return result.select("row.*", F.struct("n_features", "weight", "score", "rank").alias(name))


def document_draw(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tenth of the documents that is drawn as most like the benchmark texts."""
    documents = table(spark, base_dir, "documents").select("doc_id", "text")
    return resample_towards(documents, table(spark, base_dir, "benchmark").select("text")).select("doc_id", "resampling.*")
