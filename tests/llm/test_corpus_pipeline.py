"""The stages of the corpus pipeline on the smallest table."""

from __future__ import annotations

import corpus_pipeline


def test_stages_pass_documents_on(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns, name
        assert 0.5 * before < docs.count() <= before, name
    encoded = corpus_pipeline.encode(spark, docs, sf0001)
    assert encoded.count() == docs.count()


def test_stages_accept_odd_and_missing_documents(spark, sf0001, odd_documents, no_documents):
    for docs in (odd_documents.select(no_documents.columns), no_documents):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, sf0001).count() <= docs.count()
