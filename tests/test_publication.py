"""Freshness decisions, integrity manifest and the guarded publication."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from terrastat.plans import publication as pub

PROV = "source string, strategy string, edition int, extracted_on string"
PROBES = ("probed_at timestamp, source string, edition int, attempt int, status int, error string, "
          "last_modified string")


def ts(day: int) -> dt.datetime:
    return dt.datetime(2026, 7, day, 6, 0)


def test_freshness_rules(spark):
    # A made-up probe log covering each decision rule.
    prov = spark.createDataFrame([
        ("census", "yearly", 2023, "2024-10-01"),      # 2024 found on the 2nd attempt, 2025 unpublished
        ("exam", "yearly", 2024, "2025-01-01"),        # 2025: no decisive attempt
        ("noedition", "yearly", None, None),           # no candidates
        ("programme", "modified", None, "2024-12-01"),  # modified after extraction
        ("catalog", "modified", None, "2025-02-30"),   # invalid recorded date
        ("portal", "modified", None, "2026-01-01"),    # not modified since
        ("gone", "modified", None, "2026-01-01"),      # 404
        ("registry", "manual", None, None),
    ], PROV)
    probes = spark.createDataFrame([
        (ts(1), "census", 2024, 1, 404, None, None),    # an older run, superseded
        (ts(8), "census", 2024, 1, None, "Timeout", None),
        (ts(8), "census", 2024, 2, 206, None, None),
        (ts(8), "census", 2025, 1, 404, None, None),
        (ts(8), "exam", 2025, 1, 500, None, None),
        (ts(8), "exam", 2025, 2, None, "ConnectionError", None),
        (ts(8), "programme", None, 1, 200, None, "Mon, 03 Feb 2025 08:00:00 GMT"),
        (ts(8), "catalog", None, 1, 200, None, "Fri, 01 Nov 2024 08:00:00 GMT"),
        (ts(8), "portal", None, 1, 200, None, "Mon, 04 Mar 2024 12:30:00 GMT"),
        (ts(8), "gone", None, 1, 404, None, None),
        (ts(30), "portal", None, 1, 200, None, "Mon, 27 Jul 2026 12:30:00 GMT"),  # after as_of
    ], PROBES)
    got = {r.source: (r.status, r.new_editions) for r in pub.source_freshness(prov, probes, "2026-07-26").collect()}
    assert got == {
        "census": ("new", [2024]), "exam": ("unknown", []), "noedition": ("current", []),
        "programme": ("new", []), "catalog": ("unknown", []), "portal": ("current", []),
        "gone": ("unknown", []), "registry": ("manual", []),
    }
    assert tuple(pub.summary_of(prov, probes, "2026-07-26").first()) == (
        True, True, False, ["census 2024", "programme"], ["catalog", "exam 2025", "gone"], ["registry"])


@pytest.mark.parametrize("chunk", [50, pub.CHUNK_CHARACTERS])
def test_manifest_matches_hashlib(spark, sf0001, monkeypatch, chunk):
    monkeypatch.setattr(pub, "CHUNK_CHARACTERS", chunk)
    got = {r.path: r for r in pub.build_content_manifest(spark, sf0001).collect()}
    table = pq.read_table(os.path.join(sf0001, "published_files.parquet")).to_pylist()
    assert set(got) == {t["path"] for t in table}
    lines = []
    for t in sorted(table, key=lambda t: t["path"].encode("utf-8")):
        digest = hashlib.sha256(t["content"]).hexdigest()
        assert got[t["path"]].sha256 == digest and got[t["path"]].bytes == len(t["content"])
        lines.append(f"{t['path']}:{digest}")
    root = hashlib.sha256("\n".join(lines).encode("utf-8")).hexdigest()
    assert {r.root for r in got.values()} == {root}


def test_unread_paths_reports_skipped_files(spark):
    folder = tempfile.mkdtemp(prefix="terrastat-files-")
    for name, body in (("a.json", b"{}"), ("_draft.json", b"{}"), ("empty.json", b"")):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(body)
    manifest = pub.content_manifest(pub.folder_files(spark, folder))
    expected = spark.createDataFrame([("a.json",), ("_draft.json",), ("empty.json",)], "path string")
    assert sorted(r.path for r in pub.unread_paths(manifest, expected).collect()) == ["_draft.json", "empty.json"]


def test_refused_publication_changes_nothing(spark, sf0001):
    out = tempfile.mkdtemp(prefix="terrastat-publish-")
    refused = pub.publish_snapshot(spark, sf0001, out, seat_range=(0, 1)).first()
    assert refused.status == "rejected" and "seat_total" in refused.failed_checks and refused.extracted_on is None
    assert pub.published(spark, out) is None
    assert sorted(pub.recorded_provenance(spark, sf0001, out).collect(), key=str) == sorted(
        spark.read.parquet(f"{sf0001}/provenance.parquet").collect(), key=str)


def test_published_sources_are_not_new_again(spark, sf01):
    out = tempfile.mkdtemp(prefix="terrastat-publish-")
    first = pub.publish_snapshot(spark, sf01, out).first()
    assert first.status == "published" and first.new_sources and first.failed_checks == []
    assert first.extracted_on == dt.datetime.now(dt.timezone.utc).date()
    current = pub.published(spark, out)
    assert spark.read.parquet(current.snapshot).count() == first.states
    assert tuple(pub.publish_snapshot(spark, sf01, out).first()) == ("up_to_date", None, None, [], None, None, None)
    refused = pub.publish_snapshot(spark, sf01, out, force=True, seat_range=(0, 1)).first()
    assert refused.status == "rejected" and pub.published(spark, out) == current
    assert pub.publish_snapshot(spark, sf01, out, force=True).first().status == "published"
    assert pub.published(spark, out).run == current.run + 1


@pytest.mark.parametrize("text,want", [("Fri, 01 Nov 2024 08:00:00 GMT", dt.date(2024, 11, 1)),
                                       ("01 Nov 2024 08:00:00 GMT", dt.date(2024, 11, 1)),
                                       ("garbage", None), (None, None)])
def test_http_date(spark, text, want):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(pub.http_date(F.col("v")).alias("d")).first().d == want


def test_publication_stops_when_sources_are_current(spark, sf0001):
    import shutil

    import pyarrow as pa

    folder = tempfile.mkdtemp(prefix="terrastat-current-")
    for name in ("course_offers", "states", "state_quality"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    # A made-up provenance and probe log in which every source is current.
    pq.write_table(pa.Table.from_pylist(
        [{"source": "census", "strategy": "yearly", "edition": 2025, "extracted_on": "2026-01-10"},
         {"source": "programme", "strategy": "modified", "edition": None, "extracted_on": "2026-01-10"},
         {"source": "registry", "strategy": "manual", "edition": None, "extracted_on": None}],
        schema=pa.schema([("source", pa.string()), ("strategy", pa.string()), ("edition", pa.int32()),
                          ("extracted_on", pa.string())])), os.path.join(folder, "provenance.parquet"))
    pq.write_table(pa.Table.from_pylist(
        [{"probed_at": dt.datetime(2026, 7, 20, 6), "source": "programme", "edition": None, "attempt": 1,
          "status": 200, "error": None, "last_modified": "Tue, 06 Jan 2026 08:00:00 GMT"}],
        schema=pa.schema([("probed_at", pa.timestamp("us", tz="UTC")), ("source", pa.string()),
                          ("edition", pa.int32()), ("attempt", pa.int32()), ("status", pa.int32()),
                          ("error", pa.string()), ("last_modified", pa.string())])),
        os.path.join(folder, "probe_log.parquet"))
    out = tempfile.mkdtemp(prefix="terrastat-publish-")
    assert pub.publish_snapshot(spark, folder, out).first().status == "up_to_date"
    assert os.listdir(out) == []
    assert pub.publish_snapshot(spark, folder, out, force=True).first().status != "up_to_date"
