"""Near-duplicate documents by SimHash fingerprints, compared around anchor points.

A fingerprint has 64 bits, each the majority vote of the hashes of the text's word
shingles. Two fingerprints within ``MOST_BITS`` of each other agree, but for one bit at
most, in one of three parts. Each part is covered by anchors: the words of the perfect
Golay code, of which every 23-bit word has one within 3 bits. A fingerprint is copied to
all anchors within 3 + 1 bits of each part, so any two fingerprints to be linked meet at
an anchor. The rest of the bits, where they differ in four places at most, is cut into
five, one of which they share; only fingerprints that also share that are compared.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.llm.components import component_roots
from terrastat.llm.storage import landed
from terrastat.sources.tables import table

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
#: Bits of the three parts, lowest first.
PARTS = (22, 21, 21)
#: Generator polynomial of the binary Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY = 0b110001110101
COVERING_RADIUS = 3


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as an unsigned number; 0 without words.

    Words are separated by ASCII white space and lower-cased from A to Z. A text of fewer
    words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends.tolist()[min(shingle, len(words)) - 1:]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, last)], dtype=">u8")
    votes = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes())


def fingerprints(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a signed 64-bit number."""

    @F.arrow_udf("long")
    def compute(batch: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t.as_py() or "", shingle) for t in batch], dtype=np.uint64)
        return pa.array(found.view(np.int64))

    return compute(text)


def syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator polynomial; code words have 0."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GOLAY << (bit - 11), 0)
    return words


def nearby_differences(radius: int) -> np.ndarray:
    """For every remainder, the differences of up to ``radius`` bits that lead from a word
    with it to a code word; -1 fills the rows."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(radius + 1)
                         for bits in itertools.combinations(range(23), n)], dtype=np.int64)
    of = syndromes(patterns)
    order = np.argsort(of, kind="stable")
    ranks = np.arange(len(of)) - np.searchsorted(of[order], of[order])
    out = np.full((1 << 11, ranks.max() + 1), -1, dtype=np.int64)
    out[of[order], ranks] = patterns[order]
    return out


def anchor_keys(found: np.ndarray, differences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers into ``found`` and the keys under which those fingerprints are compared:
    part, anchor, and place and value of a stretch of the remaining bits."""
    rows, keys = [], []
    low = 0
    for part, bits in enumerate(PARTS):
        own = (found >> np.uint64(low) & np.uint64((1 << bits) - 1)).astype(np.int64)
        rest = (found & np.uint64((1 << low) - 1)) | (found >> np.uint64(low + bits) << np.uint64(low))
        near = differences[syndromes(own)]
        row, column = np.nonzero(near >= 0)
        anchors = own[row] ^ near[row, column]
        edges = np.linspace(0, 64 - bits, MOST_BITS + 2).astype(int)
        for place, (start, end) in enumerate(zip(edges, edges[1:])):
            value = (rest >> np.uint64(start) & np.uint64((1 << (end - start)) - 1)).astype(np.int64)
            keys.append(((part * 8 + place) << 23 | anchors) << 16 | value[row])
            rows.append(row)
        low += bits
    return np.concatenate(rows), np.concatenate(keys)


def roots_of(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Follow ``parents`` from ``nodes`` to the top."""
    found = parents[nodes]
    while (above := parents[found]).tobytes() != found.tobytes():
        found = above
    return found


def links(keys: np.ndarray, found: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect the fingerprints linked under equal, ascending ``keys``.

    Each fingerprint is compared with the next, the second next and so on under its key.
    A group of m linked fingerprints gives m - 1 pairs, not all of them.
    """
    parents = np.arange(len(keys))
    left, lag = parents, 1
    while len(left := left[left + lag < len(keys)]) and len(left := left[keys[left] == keys[left + lag]]):
        close = left[np.bitwise_count(found[left] ^ found[left + lag]) <= most_bits]
        a, b = roots_of(parents, close), roots_of(parents, close + lag)
        while (apart := a != b).any():
            a, b = a[apart], b[apart]
            np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
            a, b = roots_of(parents, a), roots_of(parents, b)
        lag += 1
    tops = roots_of(parents, np.arange(len(keys)))
    linked = np.flatnonzero(tops != np.arange(len(keys)))
    return found[linked], found[tops[linked]]


def fingerprint_links(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``high`` and ``low``: links that connect all fingerprints within ``most_bits`` of each
    other. ``distinct`` holds each fingerprint once, so copies of a text do not meet."""
    if most_bits > MOST_BITS:
        raise ValueError(f"the anchors cover distances of up to {MOST_BITS} bits")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        differences = nearby_differences(COVERING_RADIUS + 1)
        for batch in batches:
            found = batch.column(0).to_numpy().view(np.uint64)
            rows, keys = anchor_keys(found, differences)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(found[rows].view(np.int64))], names=["key", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, found = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for batch in itertools.chain(batches, [None]):
            if batch is not None:  # the last key may go on in the next batch
                keys = np.concatenate([keys, batch.column(0).to_numpy()])
                found = np.concatenate([found, batch.column(1).to_numpy()])
            whole = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            a, b = links(keys[:whole], found[:whole].view(np.uint64), most_bits)
            a, b = a.view(np.int64), b.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], names=["high", "low"])
            keys, found = keys[whole:], found[whole:]

    return (distinct.select("fingerprint").mapInArrow(spread, "key long, fingerprint long")
            .repartition("key").sortWithinPartitions("key")
            .mapInArrow(compare, "high long, low long").distinct())


def near_duplicates(df: DataFrame, text: str = "text", shingle: int = SHINGLE_WORDS,
                    most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed) and ``component_id`` for every row of ``df``.

    ``component_id`` is the smallest ``doc_id`` that is reachable over fingerprints within
    ``most_bits`` of each other. Null, empty and blank texts have fingerprint 0. A null
    ``doc_id`` is only a component's id if all its members have none.
    """
    documents, _ = landed(df.select("doc_id", fingerprints(F.col(text), shingle).alias("fingerprint")), "fingerprints")
    distinct = documents.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = component_roots(fingerprint_links(distinct, most_bits))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    found = rooted.join(least, "root").select("fingerprint", "component_id")
    return documents.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint, in hexadecimal, and its group of near duplicates."""
    found = near_duplicates(table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
