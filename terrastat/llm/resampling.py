"""Quality selection by importance resampling.

The importance of a document is how much likelier it is as target text than as raw text.
Target text is what labels call good and not toxic. Raw text is modelled by the hashed words
and word pairs of all documents, labelled or not. Each labelled kind (good or bad, toxic or
not) is such a model too. An n-gram counts for or against a kind only where its frequency
there is several times and significantly different from that in all documents, so neither
rare words nor a kind's mix of languages add noise. Where the labelled kinds, in the shares
that they have among the labels, explain a document better than the raw model does, their
mixture stands for raw text.

Documents are drawn without replacement by Gumbel top-k: noise is added to the log of
the importance and the k largest sums are kept. k is the number of documents
that may well be target text, so a clean corpus keeps everything.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.llm.chunks import ChunkMemory, held, text_slices
from terrastat.llm.storage import discard, landed
from terrastat.sources.tables import table

BUCKETS = 1 << 20
#: Labelled documents that the models of the kinds are fitted on, at most. The model of raw
#: text, the scores and the selection cover every document.
LABELLED_ROWS = 20_000
#: Standard deviations by which a kind's count must differ from that expected from all text,
#: for words and for the far more numerous word pairs.
SIGNIFICANT = (5.0, 12.0)
#: Times that a kind's count must be above or below that expected from all text.
DISTINCT = 3.0
#: Documents that are target text with at least this probability set the number drawn.
POSSIBLE = 0.05
#: Scales the noise against the log of the importance.
TEMPERATURE = 0.1
SLICE_CHARACTERS = 1_000_000
TARGET = "1/0"
#: Texts that a feature must occur in before it can tell kinds apart.
LEAST_TEXTS = 5
#: Multipliers of the hashes whose smallest values tell copies from other texts.
SIGNATURE = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
#: The feature of texts in which one word in ten or more repeats the word before it.
REPETITIVE = 2 * BUCKETS
#: The bucket that counts the texts.
TEXTS = REPETITIVE + 1
#: Buckets whose counts travel together, and how many such blocks hold all buckets.
BLOCK = 1 << 14
BLOCKS = TEXTS // BLOCK + 1


def word_hashes() -> ChunkMemory:
    """Turns texts into the hashes of their words, as little-endian 32-bit integers."""

    def encode(pieces: list[str]) -> list[bytes]:
        words = (p.strip().lower().encode() for p in pieces)
        return [zlib.crc32(w).to_bytes(4, "little") if w else b"" for w in words]

    return ChunkMemory(encode)


def features(texts: list[str]) -> Iterator[tuple[np.ndarray, int]]:
    """For each text the distinct buckets of its words and word pairs, and a signature that
    copies and most near copies share: the smallest pairs under ``SIGNATURE`` hashes."""
    for joined in held(word_hashes)(texts):
        words = np.frombuffer(joined, dtype="<u4")
        pairs = (words[:-1] * np.uint32(2654435761) ^ words[1:]) * np.uint32(40503)
        buckets = [words >> 12, (pairs >> 12) + BUCKETS]
        if 10 * np.count_nonzero(words[:-1] == words[1:]) >= max(len(words), 1):
            buckets.append([REPETITIVE])
        smallest = [(pairs * np.uint32(odd) ^ pairs >> 7).min(initial=0xFFFFFFFF) for odd in SIGNATURE]
        yield np.unique(np.concatenate(buckets)).astype(np.int64), zlib.crc32(np.array(smallest, dtype="<u4").tobytes())


def packed(found: np.ndarray) -> bytes:
    """Sorted buckets as differences, their bytes ordered by significance to compress well."""
    return np.diff(found, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().cumsum(dtype=np.int64)


def feature_counts(df: DataFrame, text: str, kind: str, kinds: list[str]) -> DataFrame:
    """Per ``bucket``, in how many of all texts the feature occurs (``n``), and in how many of
    each of ``kinds``. Copies count once. The bucket ``TEXTS`` counts the texts.

    Each task adds up its texts in arrays and sends these in blocks, so what is shuffled
    for the sums depends on the number of tasks and not on the words of the texts.
    """
    names = [f"_{i}" for i in range(len(kinds))]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch.column(0), SLICE_CHARACTERS):
                part = batch.slice(start, end - start)
                found = list(features(part.column(0).fill_null("").to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(1), pa.array([s for _, s in found], pa.int64()),
                     pa.array([packed(f) for f, _ in found], pa.binary())], names=["kind", "signature", "buckets"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(kinds) + 1, BLOCKS * BLOCK), dtype="<u4")
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                rows = [unpacked(data) if data is not None else None for data in row]
                for total, found in zip(totals, [next(r for r in rows if r is not None), *rows[1:]], strict=True):
                    if found is not None:
                        total[found] += 1
                        total[TEXTS] += 1
        for block in range(BLOCKS):
            part = totals[:, block * BLOCK:(block + 1) * BLOCK]
            if part.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block], pa.int32()), pa.array([zlib.compress(part.tobytes(), 1)])], names=["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = np.frombuffer(zlib.decompress(counts.as_py()), dtype="<u4").reshape(len(kinds) + 1, BLOCK)
                sums[block] = sums.get(block, 0) + part.astype(np.int64)
        for block, total in sums.items():
            used = np.flatnonzero(total[0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(used + block * BLOCK), *(pa.array(row[used]) for row in total)], names=["bucket", "n", *kinds])

    unlabelled = F.min(F.when(F.col("kind").isNull(), F.col("buckets"))).alias("unlabelled")
    texts = (df.select(text, kind).mapInArrow(extract, "kind string, signature long, buckets binary").groupBy("signature")
             .agg(unlabelled, *(F.min(F.when(F.col("kind") == k, F.col("buckets"))).alias(x) for k, x in zip(kinds, names, strict=True)))
             .drop("signature"))
    columns = ", ".join(f"`{x}` long" for x in ("bucket", "n", *kinds))
    return texts.mapInArrow(count, "block int, counts binary").repartition("block").mapInArrow(add, columns)


class KindModel:
    """Each kind's share of the labelled texts, and the log frequency ratios of its telling
    features against all texts: a row for each feature, a column for each kind."""

    def __init__(self, shares: dict[str, float], buckets: np.ndarray, changes: np.ndarray):
        self.kinds, self.shares = list(shares), list(shares.values())
        self.changes = np.concatenate([np.zeros((1, len(shares))), changes])
        self.row_of = np.zeros(REPETITIVE + 1, dtype=np.int32)  # row 0 changes nothing
        self.row_of[buckets] = np.arange(1, len(buckets) + 1)


def telling_change(kind: str, share: float) -> Column:
    """The log of how much more frequent a feature is in a kind, which has ``share`` of all
    texts, than in all texts; 0 if the difference is small or may be chance."""
    expected = F.col("n") * share
    is_pair = (F.col("bucket") >= BUCKETS) & (F.col("bucket") < REPETITIVE)
    least = F.when(is_pair, SIGNIFICANT[1]).otherwise(SIGNIFICANT[0]) * F.sqrt(expected + 1)
    change = F.log((F.col(kind) + 0.5) / (expected + 0.5))
    return F.when((F.abs(F.col(kind) - expected) > least) & (F.abs(change) >= float(np.log(DISTINCT))), change).otherwise(0.0)


def fit_kinds(df: DataFrame, labels: DataFrame, text: str = "text", rows: int = LABELLED_ROWS) -> KindModel | None:
    """Fit on ``df`` (``doc_id``, text) and ``labels`` (``doc_id``, ``quality``, ``toxic``).

    At most ``rows`` labels are used, chosen by a hash of the id; labels with a null in
    any column are left out. The features of all rows of ``df`` are counted as raw text. One
    row per telling feature reaches the driver. None if no text is labelled as target.
    """
    chosen = (labels.dropna(subset=["doc_id", "quality", "toxic"]).dropDuplicates(["doc_id"])
              .select("doc_id", F.concat_ws("/", "quality", "toxic").alias("kind"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    kinds = sorted(r.kind for r in chosen.select("kind").distinct().collect())
    if TARGET not in kinds:
        return None
    texts = df.select("doc_id", F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id", "left")
    counts = feature_counts(texts, "text", "kind", kinds)
    counts, path = landed(counts.where((F.col("bucket") == TEXTS) | (F.col("n") >= LEAST_TEXTS)), "feature-counts")
    total = counts.where(F.col("bucket") == TEXTS).first()
    if total is None or not total[TARGET]:
        return None
    labelled = sum(total[kind] for kind in kinds)
    shares = {kind: total[kind] / labelled for kind in kinds if total[kind]}
    changes = counts.where(F.col("bucket") != TEXTS).select(
        "bucket", *(telling_change(kind, total[kind] / total.n).alias(kind) for kind in shares))
    found = changes.where(F.greatest(*(F.abs(F.col(kind)) for kind in shares), F.lit(0.0)) > 0).toPandas()
    discard(df.sparkSession, path)
    return KindModel(shares, found.bucket.to_numpy().astype(np.int64), found[list(shares)].to_numpy())


def log_likelihoods(model: KindModel, spark: SparkSession, text: Column) -> Column:
    """An array with the log-likelihood of each text under each kind, up to a constant. A
    null or empty text has no features."""
    shared = spark.sparkContext.broadcast((model.row_of, model.changes))

    @F.arrow_udf("array<double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_of, changes = shared.value
        for batch in batches:
            scores: list[np.ndarray] = []
            for start, end in text_slices(batch, SLICE_CHARACTERS):
                texts = batch[start:end].fill_null("").to_pylist()
                scores += [changes[row_of[found]].sum(axis=0) for found, _ in features(texts)]
            yield pa.array(scores, pa.list_(pa.float64()))

    return score(text)


def log_importance(likelihoods: str, shares: list[float], target: int) -> Column:
    """The log of how much likelier a document is as target text than as raw text. The
    log-likelihoods are relative to the model of all documents, whose own is 0."""
    joint = [F.get(likelihoods, i) + float(np.log(share)) for i, share in enumerate(shares)]
    top = F.greatest(*joint, joint[0])
    mixture = top + F.log(sum((F.exp(j - top) for j in joint[1:]), F.exp(joint[0] - top)))
    return F.get(likelihoods, target) - F.greatest(mixture, F.lit(0.0))


def gumbel_noise(*key: Column | str) -> Column:
    """Standard Gumbel noise that is the same for the same row in every attempt of a task."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit("resampling"), *key), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """The k-th largest value, narrowed down by histograms; no row leaves its executor."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / 1024
        bin_of = F.least(F.floor((F.col(column) - low) / width), F.lit(1023))
        bins = (df.where(F.col(column).between(low, high)).groupBy(bin_of.alias("bin"))
                .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
                .orderBy(F.desc("bin")).collect())
        for row in bins:
            if k <= row.n:
                break
            k -= row.n
        if (row.low, row.high) == (low, high):
            return low if k == row.n else high
        low, high = row.low, row.high
    return low


def resample(df: DataFrame, labels: DataFrame, text: str = "text", name: str = "importance") -> DataFrame:
    """``df`` with a struct column ``name``: ``log_weight``, the log of the importance;
    ``key``, with Gumbel noise added; and ``kept``, whether the key is among the k largest.

    k is the number of rows that are target text with a probability of ``POSSIBLE``. Without labelled target text
    every row is kept. Equal rows have equal keys, so ties at the k-th place are all kept.
    The rows are landed once, so that each text is scored once.
    """
    model = fit_kinds(df, labels, text)
    if model is None:
        return df.withColumn(name, F.struct(F.lit(0.0).alias("log_weight"), F.lit(0.0).alias("key"),
                                            F.lit(True).alias("kept")))
    likelihoods = log_likelihoods(model, df.sparkSession, F.col(text))
    scored, _ = landed(df.withColumn(name, likelihoods), "resampling")
    target = model.kinds.index(TARGET)
    log_weight = log_importance(name, model.shares, target)
    posterior = F.exp(log_weight) * model.shares[target]
    key = log_weight / TEMPERATURE + gumbel_noise("doc_id", F.col(name))
    k = scored.where(posterior >= POSSIBLE).count()
    threshold = kth_largest(scored.select(key.alias("key")), "key", k) if k else float("inf")
    return scored.withColumn(name, F.struct(log_weight.alias("log_weight"), key.alias("key"),
                                            (key >= threshold).alias("kept")))


def document_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The importance of every document and whether resampling keeps it."""
    documents = table(spark, base_dir, "documents").select("doc_id", "text")
    return resample(documents, table(spark, base_dir, "labels")).select("doc_id", "importance.*")
