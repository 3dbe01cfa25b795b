"""Which lines go, and which stay, on made-up passages."""

from __future__ import annotations

import pytest

from terrastat.llm.repeated_lines import without_repeated_lines


def line(name: str, words: int) -> str:
    return " ".join(f"{name}{i}" for i in range(words))


LONG, SHORT = line("long", 60), line("short", 49)
PARTS = [line("p", 20), line("q", 20), line("r", 20)]


@pytest.mark.parametrize("texts, expected", [
    (["a\n" + LONG, "b\n" + LONG + "\nc"], ["a\n" + LONG, "b\nc"]),
    (["a\n" + SHORT, "b\n" + SHORT], ["a\n" + SHORT, "b\n" + SHORT]),
    (["\n".join(PARTS), "x\n" + "\n".join(PARTS) + "\ny"], ["\n".join(PARTS), "x\ny"]),
    (["\n".join(PARTS[:2]), "\n".join(PARTS[:2])], ["\n".join(PARTS[:2]), "\n".join(PARTS[:2])]),
    ([LONG + "\nmiddle\n" + LONG], [LONG + "\nmiddle\n"[:-1]]),
    ([LONG, LONG, LONG], [LONG, "", ""]),
    (["\n\n".join(PARTS), "z\n" + "\n".join(PARTS)], ["\n\n".join(PARTS), "z"]),
    ([None, "", "\n\n"], [None, "", "\n\n"]),
])
def test_later_copies_go(spark, texts, expected):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = without_repeated_lines(df).orderBy("doc_id").collect()
    assert [r.text for r in found] == expected
    assert all((r.removed_lines > 0) == (r.text != t) for r, t in zip(found, texts))


def test_odd_rows_pass_through(odd_documents, no_documents):
    found = without_repeated_lines(odd_documents)
    assert found.columns == [*odd_documents.columns, "removed_lines"]
    assert found.drop("removed_lines").exceptAll(odd_documents).count() == 0
    assert found.count() == odd_documents.count()
    assert without_repeated_lines(no_documents).count() == 0


def test_a_long_repeat_goes_up_to_its_last_line(spark):
    passage = "\n".join(line(f"w{i}_", 3 + i % 11) for i in range(300))
    df = spark.createDataFrame([(1, "own start\n" + passage), (2, passage + "\nown end"), (3, "both\n" + passage + "\nsides")],
                               "doc_id long, text string")
    assert [r.text for r in without_repeated_lines(df).orderBy("doc_id").collect()] == ["own start\n" + passage, "own end", "both\nsides"]
