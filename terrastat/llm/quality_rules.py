"""Rule-based quality filter as a short-circuit cascade.

A document is kept if no rule rejects it, so the order of the rules changes only the
work. The cost and the rejections of every rule are estimated on a sample, rules with
most rejections per second run first, and a document leaves at its first rejection.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.sources.tables import table

SYMBOLS = "#*$%&|<>"
#: Documents on which the order of the rules is estimated. It never changes a verdict.
SAMPLE_ROWS = 1000


class Measures:
    """The measures of one text, each computed when a rule or the caller first asks.

    Words are separated by the six ASCII white-space characters.
    """

    def __init__(self, text: str):
        self.text = text
        self.data = text.encode()
        self.words = self.data.split()

    @cached_property
    def word_chars(self) -> int:
        return len(b"".join(self.words).decode())

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.data.split(b"\n") if line and not line.isspace()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a window of three words that occurs at least twice in the text."""
        if len(self.words) < 4:
            return 0
        numbers: dict[bytes, int] = {}
        ids = np.array([numbers.setdefault(w, len(numbers)) for w in self.words], dtype=np.int64)
        pairs = ids[:-1] * len(numbers) + ids[1:]
        if len(numbers) > 2_000_000:  # three numbers would not fit 64 bits
            pairs = np.unique(pairs, return_inverse=True)[1]
        windows = pairs[:-1] * len(numbers) + ids[2:]
        order = np.argsort(windows)
        same = windows[order][1:] == windows[order][:-1]
        covered = np.zeros(len(ids), dtype=bool)
        for starts in (order[1:][same], order[:-1][same]):
            for offset in range(3):
                covered[starts + offset] = True
        return int(covered.sum())

    @cached_property
    def n_spoken(self) -> int:
        """Words with at least one letter."""
        return sum(w.isalpha() or any(map(str.isalpha, w.decode())) for w in self.words)


#: Each rule tells whether it rejects a document.
RULES: dict[str, Callable[[Measures], bool]] = {
    "too_few_words": lambda m: len(m.words) < 50,
    "repeated_words": lambda m: 100 * m.n_repeat_words > 50 * len(m.words),
    "odd_word_length": lambda m: not 2 * len(m.words) <= m.word_chars <= 20 * len(m.words),
    "symbols": lambda m: 10 * m.n_symbols > len(m.words),
    "repeated_lines": lambda m: 2 * m.n_dup_lines > len(m.lines),
    "words_without_letters": lambda m: 10 * m.n_spoken < 8 * len(m.words),
    "exclamations": lambda m: 10 * m.data.count(b"!!") > len(m.words),
}
BASE_RULES = ("too_few_words", "repeated_words")


def rule_order(df: DataFrame, text: str = "text", rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second on a sample of ``rows`` documents.

    Each rule is timed on fresh measures, as if it ran first.
    """

    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = dict.fromkeys(RULES, 0.0), dict.fromkeys(RULES, 0)
        for batch in batches:
            for value in batch.column(0).fill_null("").to_pylist():
                for name, rejects in RULES.items():
                    measures = Measures(value)
                    start = time.perf_counter()
                    rejected[name] += rejects(measures)
                    seconds[name] += time.perf_counter() - start
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(RULES)), pa.array(list(seconds.values())), pa.array(list(rejected.values()), pa.int64())],
            names=["rule", "seconds", "rejected"])

    sample = df.select(text).limit(rows).mapInArrow(trial, "rule string, seconds double, rejected long")
    found = sample.groupBy("rule").agg(F.try_divide(F.sum("rejected"), F.sum("seconds")).alias("worth")).collect()
    worth = {r.rule: r.worth or 0.0 for r in found}
    return sorted(RULES, key=lambda name: (-worth.get(name, 0.0), name))


def with_quality(df: DataFrame, text: str = "text", name: str = "quality") -> DataFrame:
    """``df`` with a struct column ``name``: the measures of each text, whether a base rule
    failed, the first rule that rejected it, and whether it is kept.

    Null and empty texts have no words and are rejected. Rows do not influence each other.
    """
    order = rule_order(df, text)
    kind = ("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
            "n_repeat_words:bigint,base_failed:boolean,rejected_by:string,kept:boolean>")

    @F.arrow_udf(kind)
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for value in batch:
                m = Measures(value.as_py() or "")
                first = next((rule for rule in order if RULES[rule](m)), None)
                failed = first in BASE_RULES or first is not None and any(RULES[rule](m) for rule in BASE_RULES)
                rows.append((len(m.words), m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words,
                             failed, first, first is None))
            columns = list(zip(*rows)) or [()] * 8
            types = [*[pa.int64()] * 5, pa.bool_(), pa.string(), pa.bool_()]
            yield pa.StructArray.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                       "rejected_by", "kept"])

    return df.withColumn(name, judge(F.col(text)))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return with_quality(table(spark, base_dir, "documents").select("doc_id", "text")).select("doc_id", "quality.*")
