"""Benchmark passages against a plain search of every window in every document."""

from __future__ import annotations

import random
import re

from terrastat.llm.decontamination import postings, proximity_matches, with_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_search(text, items, size=13):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        item_words = words_of(item)
        for i in range(max(len(item_words) - size + 1, 1) if item_words else 0):
            window = item_words[i:i + size]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def test_matches_a_plain_search(spark, odd_documents):
    pick = random.Random(5)
    vocabulary = ["the", "The", "fox", "Über", "42", "a", "of", "x", "run-time"]
    passages = [" ".join(pick.choices(vocabulary, k=n)) for n in (1, 2, 5, 13, 14, 40, 40)]
    items = [*enumerate(passages), (10, passages[3]), (11, None), (12, ""), (13, "?!"), (13, passages[4]), (None, "odd one")]
    texts = [" ".join(pick.choices([*vocabulary, *passages[2:]], k=n)) for n in (3, 30, 30, 200, 200)]
    rows = [(100 + i, t, None, None, None) for i, t in enumerate([*texts, *passages, texts[0], " ".join(["x"] * 5000)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.unionByName(odd_documents, allowMissingColumns=True)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = with_contamination(docs, benchmark).collect()
    assert len(found) == docs.count()
    known = [(i, t) for i, t in items if i is not None]
    for row in found:
        c = row.contamination
        assert (c.n_words, c.n_hit, c["items"], c.contaminated) == plain_search(row.text, known), row.doc_id


def test_nothing_to_search(spark, odd_documents, no_documents):
    benchmark = spark.createDataFrame([(1, "the quick brown fox")], "item_id long, text string")
    assert with_contamination(no_documents, benchmark).count() == 0
    found = with_contamination(odd_documents, benchmark.limit(0))
    assert found.where("contamination.contaminated OR contamination.n_hit > 0").count() == 0
    assert found.count() == odd_documents.count()


def test_proximity_search(spark):
    docs = spark.createDataFrame([(1, "alpha x x beta"), (2, "alpha x x x beta"), (3, "beta alpha alpha"), (4, "alpha")], "doc_id long, text string")
    terms = spark.createDataFrame([("alpha", 5, 5)], "term string, before int, after int")
    pairs = spark.createDataFrame([("alpha", "beta")], "term string, other string")
    found = proximity_matches(postings(docs, terms), pairs, within=3)
    assert sorted((r.doc_id, r.place) for r in found.collect()) == [(1, 0), (3, 1), (3, 2)]
