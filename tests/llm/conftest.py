"""Small documents with everything that real corpora hold, made up for these tests."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

TEXTS = [
    None,
    "",
    "   \n\t ",
    "one",
    "The quick brown fox, it's the fox's 2nd jump -- isn't it?  Yes!\n\nNo   trailing  ",
    "Ünïcödé wörter und 漢字かな交じり文 😀😀    odd​spaces\x85 end",
    "a" * 3000 + " " + "ab" * 1500 + "!" * 900,
    " " * 700 + "x" + "\n" * 500,
    "text with <|endoftext|> inside <|endoftext|>",
    "word " * 30_000,
    "tabs\tand\r\nlines\x0b\x0cmore \x00 nul",
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls, blanks, long and repeated rows, a null id, and columns with clashing names."""
    rows = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(TEXTS)]
    rows += [rows[4], (4, "another text under the same id", None, None, None), (None, "no id", None, None, None)]
    return spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "1 AS token_ids", "2 AS words", "3 AS key", "4 AS term").repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def vocabulary_dir() -> str:
    path = os.environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("TOKENIZER_DIR is not set")
    return path
