"""Personal data against plain regular expressions. All addresses and numbers are made up."""

from __future__ import annotations

import re
import time

from pyspark.sql import functions as F

from terrastat.llm.personal_data import redacted, with_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": all(int(p) <= 255 for p in found.split(".")) if kind == "ip" else None,
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [(kind, m.start(), m.end()) for kind, p in PATTERNS.items() for m in re.finditer(p, text or "") if valid(kind, m[0])]


TEXTS = [
    "mail jo.doe+x@mail.example.org, or a@b, or a@b.c. x@y@z.org; .@-.-",
    "😀 host 10.0.0.1 and 256.1.1.1, 1.2.3.4.5 then 000255.1.1.01 and 99999999999999999999.1.1.1",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112 or 4111111111111111000000",
    "call +49 (30) 1234-5678. or +1 2 or +123456789012345678 or 0301234567",
    "+4111 1111 1111 1111 at 4111111111111111@1.2.3.4",
    "a" * 5000 + "@" + "b." * 2000 + "com",
]


def test_rules_match_plain_expressions(spark, sf0001, odd_documents):
    extra = spark.createDataFrame([(1000 + i, t) for i, t in enumerate([*TEXTS, TEXTS[0]])], "doc_id long, text string")
    docs = (spark.read.parquet(f"{sf0001}/documents.parquet").unionByName(odd_documents, allowMissingColumns=True)
            .unionByName(extra, allowMissingColumns=True))
    rows = with_personal_data(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        rules = [tuple(s) for s in row.personal_data.rules]
        assert rules == plain_spans(row.text), row.doc_id
        assert set(rules) <= {tuple(s) for s in row.personal_data.spans}


def test_nothing_to_learn_from(spark, no_documents):
    assert with_personal_data(no_documents).count() == 0
    one = with_personal_data(spark.createDataFrame([(1, TEXTS[0])], "doc_id long, text string")).first()
    assert one.personal_data.spans == one.personal_data.rules


def test_spans_that_no_rule_accepts_are_added(spark):
    def text(i):
        number, year = f"{200 + i % 700} {1000 + 37 * i % 9000} {100 + i % 900}", 1900 + i % 100
        if i % 4 == 0:
            return f"please call {number} or write to user{i} (at) host{i % 9} (dot) org today, since {year}"
        return f"please call +49 {number} or write to user{i}@host{i % 9}.org today, since {year}, item {i % 90}.{i % 70}.999.{i % 50}"

    docs = spark.createDataFrame([(i, text(i)) for i in range(600)], "doc_id long, text string")
    rows = [r for r in with_personal_data(docs).collect() if r.doc_id % 4 == 0]
    assert not any(r.personal_data.rules for r in rows)
    found = [[r.text[s.start:s.end] for s in r.personal_data.spans] for r in rows]
    assert sum(any("(dot) org" in x for x in f) for f in found) >= 0.9 * len(rows)
    assert sum(any(re.fullmatch(r"[0-9]{3} [0-9]{4} [0-9]{3}", x) for x in f) for f in found) >= 0.9 * len(rows)
    assert not any(re.fullmatch("[0-9]{4}", x) for f in found for x in f)


def test_rare_kinds_are_learnt_from_all_candidates(spark):
    numbers = " and ".join(str(1000 + i) for i in range(100))
    texts = [f"write to user{i}@host.org today" for i in range(80)] + [f"write to user{i} (at) host.org today" for i in range(20)] + [numbers] * 800
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [s.kind for s in r.personal_data.spans] for r in with_personal_data(docs).collect()}
    assert all(found[i] == ["email"] for i in range(100))
    assert not any(found[i] for i in range(100, 900))


def test_redaction(spark):
    df = spark.createDataFrame([(1, "mail a@b.org or call +49 30 123456 now"), (2, None), (3, "clean")], "doc_id long, text string")
    found = with_personal_data(df).select("doc_id", redacted(F.col("text"), F.col("personal_data.spans")).alias("text")).orderBy("doc_id")
    assert [r.text for r in found.collect()] == ["mail [email] or call [phone] now", None, "clean"]


def test_very_long_runs_finish(spark):
    runs = {1: "a" * 1_000_000, 2: "7" * 1_000_000, 3: "a@" + "b" * 1_000_000, 4: "x_" * 300_000 + "me@host.org_you@host.org", 5: "1." * 300_000}
    docs = spark.createDataFrame(list(runs.items()), "doc_id long, text string")
    began = time.monotonic()
    found = {r.doc_id: r.personal_data.rules for r in with_personal_data(docs).collect()}
    assert time.monotonic() - began < 60
    assert [(s.kind, runs[4][s.start:s.end]) for s in found[4]] == [("email", "x_" * 300_000 + "me@host.org"), ("email", "_you@host.org")]
    assert not found[1] and not found[2] and not found[3]
    assert len(found[5]) == 75_000
