"""Fingerprint groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from terrastat.llm.simhash import fingerprint, fingerprint_links, near_duplicates


def plain_fingerprint(text: str | None, size: int = 4) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values: list[int], most_bits: int = 4) -> dict[int, int]:
    root = {v: v for v in values}
    def top(v):
        while root[v] != v:
            v = root[v]
        return v
    for a in root:
        for b in root:
            if (a ^ b).bit_count() <= most_bits:
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {v: top(v) for v in values}


def test_fingerprints(odd_documents):
    for row in odd_documents.select("text").collect():
        assert fingerprint(row.text or "") == plain_fingerprint(row.text)


def test_links_connect_all_close_fingerprints(spark):
    pick = random.Random(3)
    values = [pick.getrandbits(64) for _ in range(60)]
    for _ in range(700):
        value = pick.choice(values)
        for bit in pick.sample(range(64), pick.randint(1, 6)):
            value ^= 1 << bit
        values.append(value)
    values = sorted(set(values) | {0, 2 ** 64 - 1, 0b1111, 0b11111 << 40})
    signed = np.array(values, dtype=np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long").repartition(5)
    links = [(r.high % 2 ** 64, r.low % 2 ** 64) for r in fingerprint_links(df).collect()]
    root = {v: v for v in values}
    def top(v):
        while root[v] != v:
            v = root[v]
        return v
    for a, b in links:
        low, high = sorted((top(a), top(b)))
        root[high] = low
    expected = plain_groups(values)
    assert {v: top(v) for v in values} == expected
    assert len(set(expected.values())) > 30


def test_groups_of_documents(spark, odd_documents, no_documents):
    found = near_duplicates(odd_documents).collect()
    assert len(found) == odd_documents.count()
    by_id = {r.doc_id: r.component_id for r in found}
    assert by_id[0] == by_id[1] == by_id[2] == 0
    assert near_duplicates(no_documents).count() == 0


def test_job_over_the_documents_table(spark, sf0001):
    rows = near_duplicates(spark.read.parquet(f"{sf0001}/documents.parquet")).collect()
    groups = plain_groups([r.fingerprint % 2 ** 64 for r in rows])
    least: dict[int, int] = {}
    for r in rows:
        group = groups[r.fingerprint % 2 ** 64]
        least[group] = min(r.doc_id, least.get(group, r.doc_id))
    assert all(r.component_id == least[groups[r.fingerprint % 2 ** 64]] for r in rows)
