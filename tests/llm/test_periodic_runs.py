"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import random
import time

from terrastat.llm import periodic_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= 4 * period:
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items() if end - start >= 6)


def test_random_texts_have_the_runs_of_a_plain_search():
    pick = random.Random(3)
    n_runs = 0
    for _ in range(800):
        texts = []
        for _ in range(pick.randrange(1, 5)):
            words, letters = [], pick.choice([1, 2, 3, 5, 50])
            while len(words) < pick.choice([0, 20, 60, 200]):
                root = [b"%d" % pick.randrange(letters) for _ in range(pick.choice([1, 2, 3, 4, 5, 7, 8, 9, 12, 16, 17, 31]))]
                root += [b"0"] * pick.choice([0, 0, 1, 5, 30])
                words += root * pick.randrange(1, 7) + root[:pick.randrange(len(root))]
            texts.append(words)
        want = [plain_runs(words) for words in texts]
        n_runs += sum(map(len, want))
        assert periodic_runs.batch_runs(texts) == want
    assert n_runs > 1000


def test_very_long_texts_finish():
    began = time.monotonic()
    root = [b"%d" % (i * i % 1009) for i in range(50_000)]
    for words in ([b"a"] * 1_000_000, [b"a", b"b", b"a"] * 300_000, root * 5, [b"x"] + [b"a", b"a", b"b", b"b"] * 200_000):
        runs = periodic_runs.batch_runs([words])[0]
        assert max(length for _, length, _ in runs) >= len(words) - 1
    assert time.monotonic() - began < 60


def test_summary_of_runs(spark, odd_documents, no_documents):
    rows = spark.createDataFrame([(1, "x " + "a b " * 4 + "c c\tc\nc c c"), (2, "one two"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in rows.select("doc_id", periodic_runs.periodic_runs("text").alias("f")).collect()}
    assert [tuple(r) for r in found[1].f.runs] == [(1, 8, 2), (9, 6, 1)] and found[1].f.collapsed == "x a b c"
    assert found[3].f.runs == [] and found[3].f.collapsed == ""
    best = {r.doc_id: r for r in periodic_runs.run_summary(rows).collect()}
    assert (best[1].n_runs, best[1].start, best[1].length, best[1].period, best[1].exponent_milli) == (2, 9, 6, 1, 6000)
    assert best[2].n_runs == 0 and best[2].start is None and best[2].runs_sha256 == best[3].runs_sha256
    assert periodic_runs.run_summary(odd_documents).count() == odd_documents.count()
    assert periodic_runs.run_summary(no_documents).count() == 0
