"""Quality rules, language mixtures and importance resampling."""

from __future__ import annotations

import random
import re
from collections import Counter

from terrastat.llm import languages, quality_rules, resampling


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)


def test_measures(spark, odd_documents, sf0001, no_documents):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").unionByName(odd_documents, allowMissingColumns=True)
    rows = quality_rules.with_quality(docs).select("text", "quality.*").collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_measures(r.text)
        assert r.kept == (r.rejected_by is None) and not (r.kept and r.base_failed)
    assert quality_rules.with_quality(no_documents).count() == 0


def test_order_of_rules_changes_no_verdict(spark, sf0001, monkeypatch):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    verdicts = []
    for order in (list(quality_rules.RULES), list(quality_rules.RULES)[::-1]):
        monkeypatch.setattr(quality_rules, "rule_order", lambda *_, order=order: order)
        found = quality_rules.with_quality(docs).select("doc_id", "quality.base_failed", "quality.kept")
        verdicts.append(sorted(map(tuple, found.collect())))
    assert verdicts[0] == verdicts[1]


def test_held_out_languages(spark, sf01):
    found = languages.document_languages(spark, sf01).join(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held_out = found.where("held_out AND lang IS NOT NULL AND lang_pred <> 'und'").collect()
    assert len(held_out) > 100
    assert sum(r.lang == r.lang_pred for r in held_out) >= 0.95 * len(held_out)


def test_mixtures(spark, odd_documents, no_documents):
    english, german = "the cat and the dog were in the house with me ", "der hund und die katze waren mit mir im haus "
    labelled = spark.createDataFrame([(english * 20, "en"), (german * 20, "de"), ("unlabelled", None), (None, "fr")], "text string, lang string")
    model = languages.fit_languages(labelled)
    assert model.languages == ["de", "en"]
    assert list(model.shares(english * 3)) == ["en"]
    mixed = model.shares(english * 20 + german * 10)
    assert list(mixed) == ["en", "de"] and 0.5 < mixed["en"] < 0.8
    found = languages.with_languages(odd_documents, model).collect()
    assert all(not r.languages for r in found if not r.text or not re.search(r"[^\W\d_]", r.text))
    assert languages.with_languages(odd_documents, languages.fit_languages(no_documents)).where("size(languages) > 0").count() == 0


def test_relative_of_the_main_language_hides_no_other(spark):
    english, russian = "the cat and the dog were in the house with me ", "кошка и собака были со мной в этом доме "
    relative = "the cat and the dog waren in the haus with mir "
    labelled = spark.createDataFrame([(english * 20, "en"), (relative * 20, "xx"), (russian * 20, "ru")], "text string, lang string")
    shares = languages.fit_languages(labelled).shares(english * 20 + russian * 5)
    assert list(shares) == ["en", "ru"] and 0.5 < shares["en"] < 0.9


def test_resampling_prefers_target_text(spark):
    pick = random.Random(2)

    def text(i, kind):
        return " ".join([f"common{pick.randrange(500)}" for _ in range(40)] + [f"{kind}{(i + k) % 7}" for k in range(4)])

    docs = spark.createDataFrame([(i, text(i, "vile" if i % 5 == 0 else "fine")) for i in range(2000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0), int(i % 5 == 0)) for i in range(0, 2000, 2)], "doc_id long, quality int, toxic int")
    found = resampling.resample(docs, labels).select("doc_id", "importance.kept").collect()
    unseen = [r for r in found if r.doc_id % 2]
    assert len(found) == 2000
    assert sum(r.kept for r in unseen if r.doc_id % 5 == 0) <= 4
    assert sum(not r.kept for r in unseen if r.doc_id % 5) <= 16


def test_unlabelled_text_counts_as_raw_text(spark):
    pick = random.Random(5)

    def text(i):
        odd = i % 10 == 1
        return " ".join([f"common{pick.randrange(500)}" for _ in range(40)] + [f"{'vile' if odd else 'fine'}{pick.randrange(7)}" for _ in range(4)])

    docs = spark.createDataFrame([(i, text(i)) for i in range(3000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 3000, 2)], "doc_id long, quality int, toxic int")
    found = resampling.resample(docs, labels).select("doc_id", "importance.kept").collect()
    assert sum(r.kept for r in found if r.doc_id % 10 == 1) <= 6
    assert sum(not r.kept for r in found if r.doc_id % 10 != 1) <= 27


def test_resampling_without_labels_keeps_everything(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(None, 1, 0), (4, None, 0)], "doc_id long, quality int, toxic int")
    assert resampling.resample(odd_documents, labels).where("importance.kept").count() == odd_documents.count()
    assert resampling.resample(no_documents, labels).count() == 0


def test_kth_largest(spark):
    values = [0.5, 0.5, 7.25, -3.0, 1e9, 7.25, 2.0, -1e-9]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in range(1, len(values) + 1):
        assert resampling.kth_largest(df, "v", k) == sorted(values, reverse=True)[k - 1]
