"""Periodic runs: stretches of a text that repeat the same words at least four times.

A run has a smallest period, the distance at which its words repeat, and is as long as that
distance allows. Periods of up to three words are found by comparing every word with those
one, two and three places on. Longer ones are proposed by string synchronising sets: at the
scales 2, 4, 8, ... words, every block of that length gets a hash, and a position belongs to the
set if the smallest hash among the next blocks is at its own place or one block on. That
depends on the words near it alone, so the positions in one repeat of a run are those in
the next. Two positions followed by the same two blocks propose their distance as a period,
which comparing words to both sides then confirms or refutes.

Blocks inside runs of a period below a third of their length would crowd the sets. They are
left out; smaller scales have found those runs already.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrastat.llm.chunks import text_slices

#: A run holds its period at least so often, and has so many words at least.
LEAST_REPEATS = 4
LEAST_LENGTH = 6
DIRECT_PERIODS = 3
SLICE_CHARACTERS = 2_000_000
RUNS = "array<struct<start:long,length:long,period:long>>"


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes of 64-bit integers."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ values >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)


def stretches(equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the consecutive true values."""
    edges = np.flatnonzero(np.diff(equal.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of each window of ``size`` values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:len(values) - (size - width)], values[size - width:])


def same_to_the_right(words: np.ndarray, at: int, period: int) -> int:
    """The end of the stretch from ``at`` whose words equal those ``period`` before."""
    width = 16
    while at < len(words):
        differ = np.flatnonzero(words[at:at + width] != words[at - period:at - period + len(words[at:at + width])])
        if len(differ):
            return at + int(differ[0])
        at, width = min(at + width, len(words)), 2 * width
    return at


class RunFinder:
    """Finds the runs in ``words``, integers that are equal where the words are. Texts of a
    batch can stand in one array with a separator of its own after each."""

    def __init__(self, words: np.ndarray):
        self.words, self.reversed = words, words[::-1]
        self.found: dict[tuple[int, int], int] = {}

    def runs(self, longest_text: int) -> list[tuple[int, int, int]]:
        """``start``, ``length`` and ``period`` of all runs, by start, then period."""
        for period in range(1, DIRECT_PERIODS + 1):
            starts, ends = stretches(self.words[:-period] == self.words[period:])
            long = ends - starts >= (LEAST_REPEATS - 1) * period
            for start, end in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
                self.found.setdefault((start, end + period), period)
        names, scale = mixed(self.words.astype(np.uint64)), 1
        while LEAST_REPEATS * 4 * scale <= longest_text:
            names = mixed(names[:-scale] * np.uint64(3) + names[scale:])
            scale *= 2
            self.confirm(*self.proposals(names, scale))
        return sorted((start, end - start, period) for (start, end), period in self.found.items() if end - start >= LEAST_LENGTH)

    def synchronising_set(self, names: np.ndarray, scale: int) -> np.ndarray:
        """Positions whose own block, or the one after it, has the smallest name among all blocks
        that start from here to there."""
        order = names.copy()
        for (start, end), period in self.found.items():
            if 3 * period <= scale and end - start >= scale + period:
                order[start:end - scale + 1] = np.iinfo(np.uint64).max
        least = window_minimum(order, scale + 1)
        return np.flatnonzero(((least == order[:-scale]) | (least == order[scale:])) & (least < np.iinfo(np.uint64).max))

    def proposals(self, names: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
        """Periods of two to four blocks, each with a position that repeats at that distance,
        in the order of periods and positions."""
        places = self.synchronising_set(names, scale)
        contexts = names[places] + mixed(names[places + scale])
        order = np.argsort(contexts, kind="stable")
        places, contexts = places[order], contexts[order]
        starts, periods = [], []
        # Blocks without a small period recur after more than a third of their length.
        for step in range(1, min(12, len(places) - 1) + 1):
            distance = places[step:] - places[:-step]
            near = (contexts[step:] == contexts[:-step]) & (distance >= 2 * scale) & (distance < 4 * scale)
            starts.append(places[:-step][near])
            periods.append(distance[near])
        if not starts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        start, period = np.concatenate(starts), np.concatenate(periods)
        order = np.lexsort((start, period))
        return start[order], period[order]

    def confirm(self, starts: np.ndarray, periods: np.ndarray) -> None:
        """Extend each proposal as far as its words repeat and keep those that are runs. Where
        a smaller period has the same stretch, that one is the run's."""
        known = (0, 0)  # the period at hand and the end of its last stretch
        for start, period in zip(starts.tolist(), periods.tolist(), strict=True):
            if known[0] == period and start + period < known[1]:
                continue
            end = same_to_the_right(self.words, start + period, period)
            size = len(self.words)
            begin = size - same_to_the_right(self.reversed, size - start, period)
            known = (period, end)
            if end - begin >= LEAST_REPEATS * period:
                self.found.setdefault((begin, end), period)


def batch_runs(texts: Sequence[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words."""
    numbers: dict[bytes, int] = {}
    sizes = [len(words) for words in texts]
    starts = np.cumsum([0, *(size + 1 for size in sizes)])
    joined = np.empty(int(starts[-1]), np.int64)
    for i, words in enumerate(texts):
        joined[starts[i]:starts[i] + sizes[i]] = [numbers.setdefault(word, len(numbers)) for word in words]
        joined[starts[i] + sizes[i]] = -1 - i
    result: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not texts:
        return result
    runs = RunFinder(joined).runs(max(sizes))
    owners = np.searchsorted(starts, [start for start, _, _ in runs], side="right") - 1
    for owner, (start, length, period) in zip(owners.tolist(), runs, strict=True):
        result[owner].append((start - int(starts[owner]), length, period))
    return result


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by spaces, without those that a run holds after its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words).decode()


def periodic_runs(text: str | Column) -> Column:
    """A struct of ``runs``, the periodic runs of a text by start and period, in words from 0,
    and ``collapsed``, the text with each run cut down to its first period and its white
    space to single spaces. Words lie between ASCII white space; null and blank texts have
    none. Equal texts have equal results, whatever batch they are in.
    """
    @F.arrow_udf(f"runs {RUNS}, collapsed string")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        for batch in batches:
            runs: list[pa.Array] = []
            texts: list[str] = []
            for start, end in text_slices(batch, SLICE_CHARACTERS):
                words = [text.encode().split() for text in batch[start:end].fill_null("").to_pylist()]
                found = batch_runs(words)
                texts += [collapsed(*row) for row in zip(words, found, strict=True)]
                runs += [[dict(zip(("start", "length", "period"), run, strict=True)) for run in row] for row in found]
            yield pa.StructArray.from_arrays([pa.array(runs, pa.list_(kind)), pa.array(texts, pa.string())], names=["runs", "collapsed"])

    return find(F.col(text) if isinstance(text, str) else text)


def most_repeated(runs: str) -> Column:
    """The run that repeats its period most often, then the first one; null without runs."""
    def better(best: Column, run: Column) -> Column:
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    return F.when(F.size(runs) > 0, F.aggregate(runs, F.get(runs, 0), better))


def run_summary(documents: DataFrame) -> DataFrame:
    """``doc_id``, the number of runs, the most repeated one, and digests of all runs and of the
    text without repeats, one row for each of ``documents`` (``doc_id``, ``text``)."""
    found = documents.select("doc_id", periodic_runs("text").alias("found")).select("doc_id", "found.*")
    line = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("most", most_repeated("runs")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
