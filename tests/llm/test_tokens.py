"""Token ids, counts and files against the tokenizer libraries themselves."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from terrastat.llm import byte_pairs, token_counts, token_files
from terrastat.llm.chunks import SPLIT_PATTERN
from terrastat.llm.huffman import Code, code_lengths


@pytest.fixture(scope="module")
def ranks(vocabulary_dir):
    return byte_pairs.read_ranks(os.path.join(vocabulary_dir, byte_pairs.RANKS))


@pytest.fixture(scope="module")
def json_file(vocabulary_dir):
    return os.path.join(vocabulary_dir, token_files.VOCABULARY)


def test_byte_pairs_match_tiktoken_and_decode_to_the_text(odd_documents, ranks):
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = byte_pairs.with_decoded_bytes(byte_pairs.with_token_ids(odd_documents, ranks), ranks)
    rows = coded.select("text", "token_ids", "decoded").collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_unknown_ids_decode_to_nothing(spark, ranks):
    df = spark.createDataFrame([(1, [ranks[b"a"], 999_999, ranks[b"b"]]), (2, None), (3, [])], "n int, token_ids array<int>")
    found = {r.n: bytes(r.decoded) for r in byte_pairs.with_decoded_bytes(df, ranks).collect()}
    assert found == {1: b"ab", 2: b"", 3: b""}


def test_counts_match_the_library(odd_documents, json_file):
    library = Tokenizer.from_file(json_file)
    rows = token_counts.with_token_counts(odd_documents, json_file).select("text", "n_tokens").collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids)


def test_counts_do_not_depend_on_where_texts_are_cut(json_file, monkeypatch):
    text = "It's a   text with spaces  \n\n and words, 12 345 !!  " * 20 + "x" * 300
    with open(json_file, encoding="utf-8") as file:
        counter = token_counts.TokenCounter(file.read())
    expected = len(Tokenizer.from_file(json_file).encode(text, add_special_tokens=False).ids)
    for size in (1, 2, 7, 64, 100_000):
        monkeypatch.setattr(token_counts, "CHUNK_CHARACTERS", size)
        assert counter([text]) == [expected]


def test_token_file_gives_every_document_back(spark, odd_documents, json_file, workdir):
    token_files.write_token_file(odd_documents, json_file, f"{workdir}/tokens")
    rows = sorted(token_files.read_token_file(spark, f"{workdir}/tokens").collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(json_file)
    expected = sorted(
        (-1 if r.doc_id is None else r.doc_id, tuple([*library.encode(r.text or "", add_special_tokens=False).ids, 0]))
        for r in odd_documents.collect())
    found = [(-1 if r.doc_id is None else r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows]
    assert [f[0] for f in found] == [e[0] for e in expected]
    assert sorted(found) == expected
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()


def test_chunks_are_encoded_together(json_file, monkeypatch):
    with open(json_file, encoding="utf-8") as file:
        encoder = token_files.IdEncoder(file.read())
    alone = []
    encode = encoder.plain.encode
    monkeypatch.setattr(encoder.plain, "encode", lambda strings: alone.extend(strings) or encode(strings))
    text = "It's " + " ".join(f"word{i}, (x{i}) \tété{i}\n\nnext" for i in range(500)) + " \u00a0end."
    ids = Tokenizer.from_file(json_file).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder([text])[0], encoder.width).tolist() == ids
    assert len(alone) < 10


def test_empty_corpora(spark, no_documents, ranks, json_file, workdir):
    assert byte_pairs.with_token_ids(no_documents, ranks).count() == 0
    assert token_counts.with_token_counts(no_documents, json_file).count() == 0
    token_files.write_token_file(no_documents, json_file, f"{workdir}/tokens")
    assert token_files.read_token_file(spark, f"{workdir}/tokens").count() == 0


def test_jobs_over_the_documents_table(spark, sf0001, json_file):
    library = Tokenizer.from_file(json_file)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    start = 0
    for row in token_files.document_token_file(spark, sf0001).orderBy("doc_id").collect():
        ids = np.array([*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("counts", [[5], [0, 0, 3], [1, 1], [10 ** 9, 1, 1, 1, 1, 1], list(range(300)), [2 ** i for i in range(40)]])
def test_code_is_canonical_limited_and_reversible(counts):
    counts = np.array(counts)
    lengths = code_lengths(counts, 12)
    used = lengths[counts > 0].astype(float)
    assert lengths.max() <= 12 and not lengths[counts == 0].any() and (2.0 ** -used).sum() <= 1
    code = Code.of(lengths)
    ids = np.random.default_rng(1).choice(np.flatnonzero(counts), 3000)
    for n in (0, 1, 255, 256, 257, 3000):
        packed, checkpoints = code.pack(ids[:n])
        assert code.unpack(packed, checkpoints, n).tolist() == ids[:n].tolist()


def test_unlimited_lengths_are_optimal():
    lengths = code_lengths(np.array([45, 13, 12, 16, 9, 5]), 10)
    assert lengths.tolist() == [1, 3, 3, 3, 4, 4]
