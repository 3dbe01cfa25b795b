"""Written outputs: versioned upserts, per-state documents, field enrichment, CSV export."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from terrastat.plans import assessments, census_rows, localities, state_reports
from terrastat.sources.keyed_json import read_keyed_documents, write_keyed_documents
from terrastat.sources.tables import table
from terrastat.sources.versioned import read_current


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_is_order_free_and_idempotent(spark, sf0001):
    offers = table(spark, sf0001, "course_offers")
    q = offers.select(F.percentile_approx(F.unix_micros("loaded_at"), [0.33, 0.66]).alias("q")).first().q
    t = F.unix_micros("loaded_at")
    parts = [offers.filter(t <= q[0]), offers.filter((t > q[0]) & (t <= q[1])), offers.filter(t > q[1])]
    want = rows_of(census_rows.upsert_course_census(spark, sf0001).select("course_id", "year", "loaded_at"))
    for order in ([0, 1, 2], [2, 0, 1]):
        folder = tempfile.mkdtemp(prefix="terrastat-upsert-")
        for i in order:
            census_rows.upsert_deliveries(spark, folder, parts[i])
        census_rows.upsert_deliveries(spark, folder, parts[order[0]])  # a re-run changes nothing
        got = rows_of(read_current(spark, folder).select("course_id", "year", "loaded_at"))
        assert got == want


def test_registry_upsert_matches_batch_dedupe(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="terrastat-registry-")
    listings = table(spark, sf0001, "providers")
    census_rows.upsert_registry(spark, folder, listings)
    census_rows.upsert_registry(spark, folder, listings)
    got = read_current(spark, folder).select("provider", "listed_on", "versions")
    want = census_rows.dedupe_provider_registry(spark, sf0001).select("provider", "listed_on", "versions")
    assert rows_of(got) == rows_of(want)


def test_registry_upsert_counts_listings_of_all_deliveries(spark, sf0001):
    listings = table(spark, sf0001, "providers").withColumn("part", F.pmod(F.xxhash64("name"), F.lit(3)))
    want = rows_of(census_rows.dedupe_provider_registry(spark, sf0001).select("provider", "listed_on", "versions"))
    for order in ((0, 1, 2, 0), (2, 1, 0)):
        folder = tempfile.mkdtemp(prefix="terrastat-registry-")
        for part in order:
            census_rows.upsert_registry(spark, folder, listings.filter(F.col("part") == part).drop("part"))
        assert rows_of(read_current(spark, folder).select("provider", "listed_on", "versions")) == want


def documents_in(folder):
    return {name: open(os.path.join(folder, name, part), encoding="utf-8").read()
            for name in os.listdir(folder) if name.startswith("state=")
            for part in os.listdir(os.path.join(folder, name)) if part.endswith(".txt")}


def test_one_state_is_rebuilt_alone(spark, sf0001):
    out = tempfile.mkdtemp(prefix="terrastat-docs-")
    rows = localities.write_keyed_json(spark, sf0001, out).collect()
    before = documents_in(out)
    entries = {name: json.loads(text) for name, text in before.items()}
    assert sum(map(len, entries.values())) == len(rows)
    assert all(entries[f"state={r.state}"][r.name_key]["locality"] == r.locality for r in rows)
    for r in rows:
        assert len(r.courses) == r.n_courses and sum(c.seats for c in r.courses) == r.seats
    localities.write_keyed_json(spark, sf0001, out, year=2023, state=rows[0].state)
    after = documents_in(out)
    assert [name for name in before if before[name] != after[name]] == [f"state={rows[0].state}"]


def test_keyed_documents_give_odd_text_back(spark):
    # Keys and text made up to hold everything that JSON and lines treat specially.
    rows = [("SP", "A", 'a "b"\n,\r{}\u2028', None), ("SP", "B,", "ção {", 2), ("RJ", "}", None, None), ("MG", "{", ",", 0)]
    out = tempfile.mkdtemp(prefix="terrastat-docs-")
    write_keyed_documents(spark.createDataFrame(rows, "state string, name_key string, note string, n long"), out)
    assert sorted(map(tuple, read_keyed_documents(spark, out, "note:string, n:bigint").collect()), key=str) == sorted(rows, key=str)
    assert all(isinstance(json.loads(text), dict) for text in documents_in(out).values())


def test_last_match_wins_even_with_nulls(spark):
    updates = spark.createDataFrame([("a", 1, 5.0, 1.0), ("a", 2, None, 7.0), ("b", 1, 3.0, None)], "key string, cycle int, x double, y double")
    got = {r.key: tuple(r) for r in assessments.carried_forward(updates, ["key"], "cycle").collect()}
    assert got == {"a": ("a", 2, None, 7.0), "b": ("b", 1, 3.0, None)}


def test_enrich_published_overwrites_matches_only(spark):
    published = spark.createDataFrame([("A", 1.0, "x"), ("B", 2.0, "y")], "state string, cc double, note string")
    fields = spark.createDataFrame([("A", None, 5.0), ("Z", 9.0, 9.0)], "state string, cc double, teaching double")
    got = {r.state: r for r in assessments.enrich_published(published, fields, ["state"]).collect()}
    assert set(got) == {"A", "B"}
    assert got["A"].cc is None and got["A"].teaching == 5.0 and got["A"].note == "x"
    assert got["B"].cc == 2.0 and got["B"].teaching is None


def test_export_csv_is_one_file_read_back(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="terrastat-export-"), "csv")
    df = state_reports.export_csv(spark, sf0001, out_dir=out)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(out, files[0]), encoding="utf-8") as fh:
        header = fh.readline().strip()
    assert header == ";".join(state_reports.EXPORT_COLUMNS)
    assert df.count() == state_reports.state_frame(spark, sf0001).count()


def test_quarantine_writes_clean_and_flagged_rows(spark, sf0001):
    out = tempfile.mkdtemp(prefix="terrastat-quarantine-")
    counts = {r.reason: r.rows for r in census_rows.write_quarantine(spark, sf0001, out).collect()}
    clean = spark.read.parquet(os.path.join(out, "clean"))
    flagged = spark.read.parquet(os.path.join(out, "quarantine"))
    total = table(spark, sf0001, "course_offers").count()
    assert clean.count() + flagged.count() == total
    assert flagged.filter(F.size("reasons") == 0).count() == 0
    exploded = flagged.select(F.explode("reasons").alias("reason")).groupBy("reason").count()
    assert {r.reason: r["count"] for r in exploded.collect()} == counts


def test_modality_selection_never_falls_back_to_totals(spark, sf01):
    from terrastat.plans.assessments import quality_by_modality
    from terrastat.plans.composite import SPLIT_INDICATORS, select_by_modality

    totals = {(r.state, r.indicator): r.value for r in select_by_modality(spark, sf01, "all").collect()}
    chosen = {(r.state, r.indicator): r.value for r in select_by_modality(spark, sf01, "distance").collect()}
    splits = {r.state: r for r in quality_by_modality(spark, sf01).filter(F.col("modality") == "distance").collect()}
    assert set(chosen) == set(totals)
    for (state, indicator), value in chosen.items():
        if indicator in SPLIT_INDICATORS:
            expected = splits[state][indicator] if state in splits else None
            assert value == (None if expected is None else float(expected))
        else:
            assert value == totals[(state, indicator)]
