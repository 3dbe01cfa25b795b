"""Mixing sources: targets, nested thresholds, and the texts of a mixture."""

from __future__ import annotations

import re

import pytest

from terrastat.llm import mixtures


def plain_targets(sizes, weights, share=1.5, most=2):
    """Targets by handing out the excess again until nobody is above the limit."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while open_ and left > 1e-6:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(target[s] - most * sizes[s], 0) for s in names)
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
        open_ = {s for s in open_ if target[s] < most * sizes[s]}
    return target


def test_documents_meet_their_sources_targets(spark, sf01):
    rows = mixtures.document_mixture(spark, sf01).collect()
    documents = {r.doc_id: r for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    sizes, taken = {}, {}
    for r in rows:
        source = documents[r.doc_id].source
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", documents[r.doc_id].text or ""))
        sizes[source] = sizes.get(source, 0) + r.size
        taken[source] = taken.get(source, 0) + r.taken
        assert 0 <= r.taken <= 2 * r.size
    targets = plain_targets(sizes, (3, 1, 2))
    assert len(rows) == len(documents)
    for r in rows:
        source = documents[r.doc_id].source
        assert r.source_size == sizes[source] and r.target == pytest.approx(targets[source])
        assert abs(taken[source] - r.target) <= 0.5
    assert sorted(rows) == sorted(mixtures.document_mixture(spark, sf01).collect())


def test_larger_targets_keep_what_smaller_ones_take(spark):
    rows = spark.createDataFrame([(i, "ab"[i % 3 == 0], i % 17) for i in range(3000)], "doc_id long, source string, size long")
    sources = mixtures.source_sizes(rows).selectExpr("*", "1.0D AS weight")
    taken = [dict(mixtures.with_mixture(rows.repartition(n), sources, share).select("doc_id", "mixture.taken").collect())
             for n, share in ((3, 0.2), (7, 0.5), (2, 1.6))]
    assert all(a[i] <= b[i] for a, b in zip(taken, taken[1:], strict=False) for i in a)


def test_odd_rows(spark, odd_documents, no_documents):
    sized = odd_documents.selectExpr("*", "if(doc_id = 5, NULL, length(text)) AS size", "7 AS plan", "8 AS hashed", "'x' AS mixture_")
    sources = mixtures.weighted_in_turn(mixtures.source_sizes(sized))
    rows = mixtures.with_mixture(sized, sources).collect()
    assert len(rows) == odd_documents.count() and {r.plan for r in rows} == {7}
    for source in ("web", None):
        own = [r.mixture for r in rows if r.source == source]
        assert abs(sum(m.taken for m in own) - own[0].target) <= len(own)
    empty = no_documents.selectExpr("*", "n_chars AS size")
    assert mixtures.with_mixture(empty, mixtures.weighted_in_turn(mixtures.source_sizes(empty))).count() == 0


def test_repeated_rows_share_what_is_left(spark):
    rows = spark.createDataFrame([(1, "a", 10)] * 300 + [(2, None, 0)], "doc_id long, source string, size long")
    sources = mixtures.source_sizes(rows).selectExpr("*", "1.0D AS weight")
    taken = [r.mixture.taken for r in mixtures.with_mixture(rows, sources, 0.5).collect() if r.source]
    assert set(taken) == {5}


def test_texts_of_a_mixture(spark):
    rows = spark.createDataFrame([(1, " a b\n c", 5), (2, "d e", 1), (3, None, 0), (4, "f", 2), (5, "g h", 0)], "doc_id long, text string, taken long")
    found = sorted((r.doc_id, r.text) for r in mixtures.mixed_texts(rows, "taken").collect())
    assert found == [(1, " a b"), (1, " a b\n c"), (2, "d"), (4, "f"), (4, "f")]
