"""Languages of documents as mixtures, by expectation-maximisation over n-grams.

Each language is a distribution of hashed byte n-grams, counted over labelled documents.
A document is a mixture of languages: starting from the best single language, every other
one is tried beside those chosen, with shares estimated by expectation-maximisation. The
one that raises the likelihood most is added, until none gains more than a penalty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.sources.tables import table

BUCKETS = 1 << 16
ROUNDS = 10
#: Log-likelihood that another language must gain, per log of the number of n-grams.
#: Neighbouring n-grams overlap, so the usual half is multiplied by their length and more.
PENALTY = 8.0
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")
_LETTERS = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256))


def ngrams(text: str) -> np.ndarray:
    """The hashed n-grams of a text: ASCII lower-cased, other ASCII than letters as spaces."""
    data = np.frombuffer(b" " + text.encode().lower().translate(_LETTERS) + b"  ", dtype=np.uint8).astype(np.uint32)
    value = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    return (value * np.uint32(2654435761)) >> np.uint32(16)


def ngram_counts(df: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """``language``, ``bucket``, ``n`` over all rows with a language; each task sends one
    row per language and n-gram it has seen."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for value, label in zip(batch.column(0), batch.column(1).to_pylist()):
                total = totals.setdefault(label, np.zeros(BUCKETS, dtype=np.int64))
                total += np.bincount(ngrams(value.as_py()), minlength=BUCKETS)
        for label, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(used)), pa.array(used), pa.array(total[used])], names=["language", "bucket", "n"])

    labelled = df.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(text, language)
    return (labelled.mapInArrow(count, "language string, bucket long, n long")
            .groupBy("language", "bucket").agg(F.sum("n").alias("n")))


class LanguageModel:
    """The n-gram distributions of the known languages, smoothed by half a count."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        table = np.stack([counts[x] for x in self.languages]).T + 0.5 if counts else np.zeros((BUCKETS, 0))
        self.likelihood = (table / table.sum(axis=0)).astype(np.float64)
        self.log_likelihood = np.log(self.likelihood)

    def shares(self, text: str) -> dict[str, float]:
        """The selected languages of a text and their shares, largest first."""
        if not self.languages or not _LETTER.search(text):
            return {}
        found, n = np.unique(ngrams(text), return_counts=True)
        single = n @ self.log_likelihood[found]
        chosen, shares, reached = [int(single.argmax())], np.ones(1), single.max()
        price = PENALTY * np.log(n.sum())
        while len(chosen) < len(self.languages):
            trials = [self._widened(found, n, chosen, shares, other) for other in range(len(self.languages)) if other not in chosen]
            gained, wider, trial = max(trials, key=lambda t: t[0])
            if gained < reached + price:
                break
            chosen, shares, reached = wider, trial, gained
        order = np.argsort(-shares, kind="stable")
        return {self.languages[chosen[i]]: float(shares[i]) for i in order}

    def _widened(self, found: np.ndarray, n: np.ndarray, chosen: list[int], shares: np.ndarray,
                 other: int) -> tuple[float, list[int], np.ndarray]:
        """The log-likelihood, languages and estimated shares with one more language."""
        wider = [*chosen, other]
        likelihood = self.likelihood[np.ix_(found, wider)]
        trial = np.append(shares * 0.7, 0.3)
        for _ in range(ROUNDS):
            mixed = likelihood * trial
            trial = (n / mixed.sum(axis=1)) @ mixed / n.sum()
        return float(n @ np.log(likelihood @ trial)), wider, trial


def fit_languages(df: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """The model of all languages that label a text in ``df``. One number per language and
    n-gram bucket reaches the driver, however many documents there are."""
    counts: dict[str, np.ndarray] = {}
    for label, rows in ngram_counts(df, text, language).toPandas().groupby("language"):
        counts[label] = np.zeros(BUCKETS, dtype=np.int64)
        counts[label][rows.bucket] = rows.n
    return LanguageModel(counts)


def with_languages(df: DataFrame, model: LanguageModel, text: str = "text", name: str = "languages") -> DataFrame:
    """``df`` with a map column ``name`` of each text's languages and their shares, the
    largest first. Null texts, and texts without a letter, have none."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("map<string,double>")
    def infer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [list(shared.value.shares(value.as_py() or "").items()) for value in batch]
            yield pa.array(rows, pa.map_(pa.string(), pa.float64()))

    return df.withColumn(name, infer(F.col(text)))


def document_languages(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """The main language of every document and its share of the text.

    One fold of the documents is held out of training, for measuring the accuracy.
    """
    documents = table(spark, base_dir, "documents").select(
        "doc_id", "text", "lang",
        F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False)).alias("held_out"))
    model = fit_languages(documents.where(~F.col("held_out")))
    found = with_languages(documents.select("doc_id", "held_out", "text"), model)
    return found.select(
        "doc_id", "held_out",
        F.coalesce(F.get(F.map_keys("languages"), 0), F.lit(UNKNOWN)).alias("lang_pred"),
        F.coalesce(F.get(F.map_values("languages"), 0), F.lit(0.0)).alias("score"),
        "languages",
    )
