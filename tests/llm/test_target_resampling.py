"""Hashed runs of words, weights against a target corpus, and the draw."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np

from terrastat.llm import target_resampling

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_features(text, longest=1, buckets=10_000):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(str.maketrans(UPPER, LOWER)))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % buckets for run in runs]


def plain_draw(rows, target, least=20, percent=10):
    found = [(i, *plain_features(text)) for i, text in rows]
    s, t = (Counter(b for features in group for b in features) for group in ((f for _, _, f in found), (plain_features(x)[1] for x in target)))
    of_all, of_target = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    weights = [sum(math.floor(1000 * math.log((t[b] + 1) * of_all / ((s[b] + 1) * of_target))) for b in f) for _, _, f in found]
    scored = []
    for (i, n, features), weight in zip(found, weights, strict=True):
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        scored.append([i, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None, n])
    large = sorted((r for r in scored if r[5] >= least), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(large[:percent * len(large) // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in scored)


def test_draw_equals_a_plain_one(spark, sf01):
    documents = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()]
    target = [r.text for r in spark.read.parquet(f"{sf01}/benchmark.parquet").collect()]
    assert sorted(map(tuple, target_resampling.document_draw(spark, sf01).collect())) == plain_draw(documents, target)


def test_runs_of_words_stay_within_their_text():
    texts = ["One two  THREE", "", "two", "Straße ÄÖ-x9 one two", "...", "three one"]
    for longest in (1, 2, 3):
        n_words, owners, found = target_resampling.batch_features(texts, longest, 1000)
        for i, text in enumerate(texts):
            words, features = plain_features(text, longest, 1000)
            assert n_words[i] == words and Counter(found[owners == i].tolist()) == Counter(features)
    assert len(target_resampling.batch_features([], 2, 10)[0]) == 0


def test_odd_rows(spark, odd_documents, no_documents):
    target = odd_documents.where("doc_id = 4").select("text")
    odd = odd_documents.selectExpr("*", "5 AS rank", "6 AS features", "7 AS score")
    rows = target_resampling.resample_towards(odd, target, least_words=1, percent=100).collect()
    assert len(rows) == odd_documents.count() and {r.features for r in rows} == {6}
    assert all((r.resampling.rank is None) == (r.resampling.n_features == 0) for r in rows)
    ranks = sorted(r.resampling.rank for r in rows if r.resampling.rank)
    assert ranks == list(range(1, len(ranks) + 1))
    assert target_resampling.resample_towards(no_documents, target).count() == 0
    assert target_resampling.resample_towards(odd, no_documents.select("text")).count() == len(rows)


def test_gains_follow_the_frequency_ratio():
    gains = target_resampling.bucket_gains(np.array([9, 0, 0]), np.array([0, 9, 0]))
    assert gains[0] < 0 < gains[1] and gains[2] == 0
