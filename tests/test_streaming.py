"""Streaming census state: corrections, removals, late years, repeats and restarts.

The deliveries are made up for the test: a few course-years delivered in
separate files, then re-delivered with moved states, a changed label, an older
version arriving late and an exact repeat.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from terrastat.sources.tables import COUNT_COLUMNS, dimension
from terrastat.streaming import census_stream
from terrastat.streaming.census_stream import (
    compact, current_served_localities, current_state_seats, delivery_stream, start_census_stream,
)

TEXT = ["state", "locality", "locality_code", "is_capital", "provider", "label", "modality", "category",
        "organization", "network", *COUNT_COLUMNS]
SCHEMA = pa.schema([("course_id", pa.int64()), ("year", pa.int32()),
                    *[(c, pa.string()) for c in TEXT], ("loaded_at", pa.timestamp("us", tz="UTC"))])


def delivery(folder: str, name: str, rows: list[dict]) -> None:
    full = [{c: r.get(c) for c in SCHEMA.names} for r in rows]
    pq.write_table(pa.Table.from_pylist(full, schema=SCHEMA), os.path.join(folder, name))


def row(course, year, state, locality, seats, label="Farmácia", day=1):
    return {"course_id": course, "year": year, "state": state, "locality": locality, "label": label,
            "seats": seats, "loaded_at": dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc)}


def run(spark, inbox, work, states):
    schema = spark.read.parquet(inbox).schema
    q = start_census_stream(delivery_stream(spark, inbox, schema, max_files=1), states, work)
    q.awaitTermination()
    assert q.exception() is None


def test_stream_applies_corrections_once(spark, sf0001):
    states = dimension(spark, sf0001, "states", ["state", "localities"])
    s1, s2 = [r.state for r in states.orderBy("state").limit(2).collect()]
    root = tempfile.mkdtemp(prefix="terrastat-stream-")
    inbox, work = os.path.join(root, "inbox"), os.path.join(root, "work")
    os.makedirs(inbox)
    delivery(inbox, "d1.parquet", [row(1, 2023, s1, "Alfa", "100", day=2), row(2, 2023, s1, "Beta", "50", day=2)])
    delivery(inbox, "d2.parquet", [row(1, 2023, f" {s2.lower()}", "Gama", "120", day=3),
                                   row(2, 2023, s1, "Beta", "50", label="Direito", day=3),
                                   row(3, 2022, s1, "Álfa ", "30.9", day=3)])
    delivery(inbox, "d3.parquet", [row(3, 2022, s1, "Álfa ", "30.9", day=3), row(1, 2023, s1, "Alfa", "999", day=1)])
    run(spark, inbox, work, states.select("state"))

    seats = {(r.state, r.year): (r.seats, r.courses) for r in current_state_seats(spark, work).collect()}
    assert seats == {(s2, 2023): (120, 1), (s1, 2022): (30, 1)}
    served = {(r.state, r.year): r.served for r in current_served_localities(spark, work, states).collect()}
    assert served == {(s2, 2023): 1, (s1, 2022): 1}

    # A restart over the same files changes nothing; a new delivery is applied once.
    run(spark, inbox, work, states.select("state"))
    assert {(r.state, r.year): (r.seats, r.courses) for r in current_state_seats(spark, work).collect()} == seats
    delivery(inbox, "d4.parquet", [row(4, 2023, s1, "ALFA", "10", day=5)])
    run(spark, inbox, work, states.select("state"))
    after = {(r.state, r.year): (r.seats, r.courses) for r in current_state_seats(spark, work).collect()}
    assert after == {**seats, (s1, 2023): (10, 1)}


def test_compaction_keeps_current_figures(spark, sf0001):
    states = dimension(spark, sf0001, "states", ["state", "localities"])
    s1, s2 = [r.state for r in states.orderBy("state").limit(2).collect()]
    root = tempfile.mkdtemp(prefix="terrastat-compact-")
    inbox, work = os.path.join(root, "inbox"), os.path.join(root, "work")
    os.makedirs(inbox)
    delivery(inbox, "d1.parquet", [row(1, 2023, s1, "Alfa", "100", day=2), row(2, 2023, s1, "Beta", "50", day=2)])
    delivery(inbox, "d2.parquet", [row(1, 2023, s2, "Gama", "120", day=3)])
    run(spark, inbox, work, states.select("state"))
    before = sorted(tuple(r) for r in current_state_seats(spark, work).collect())
    assert compact(spark, work) is not None
    assert sorted(tuple(r) for r in current_state_seats(spark, work).collect()) == before
    # Deliveries after the compaction still retract versions folded into the base.
    delivery(inbox, "d3.parquet", [row(1, 2023, s1, "Alfa", "7", day=4), row(2, 2023, s1, "Beta", "50", label="Direito", day=4)])
    run(spark, inbox, work, states.select("state"))
    after = {(r.state, r.year): (r.seats, r.courses) for r in current_state_seats(spark, work).collect()}
    assert after == {(s1, 2023): (7, 1)}


def test_compaction_after_a_stop_within_a_batch(spark, sf0001, monkeypatch):
    states = dimension(spark, sf0001, "states", ["state", "localities"])
    s1, s2 = [r.state for r in states.orderBy("state").limit(2).collect()]
    root = tempfile.mkdtemp(prefix="terrastat-stopped-")
    inbox, work = os.path.join(root, "inbox"), os.path.join(root, "work")
    os.makedirs(inbox)
    delivery(inbox, "d1.parquet", [row(1, 2023, s1, "Alfa", "100", day=2)])
    run(spark, inbox, work, states.select("state"))

    # The second batch stops after its changelog, before its versions.
    delivery(inbox, "d2.parquet", [row(1, 2023, s2, "Gama", "120", day=3), row(2, 2023, s1, "Beta", "50", day=3)])
    columns = list(census_stream.VERSION_COLUMNS)
    monkeypatch.setattr(census_stream, "VERSION_COLUMNS", [*columns[:-1], "stop_here"])
    query = start_census_stream(delivery_stream(spark, inbox, spark.read.parquet(inbox).schema), states.select("state"), work)
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()
    monkeypatch.setattr(census_stream, "VERSION_COLUMNS", columns)

    assert compact(spark, work) == 0 and compact(spark, work) is None
    run(spark, inbox, work, states.select("state"))
    delivery(inbox, "d3.parquet", [row(2, 2023, s1, "Beta", "70", day=4)])
    run(spark, inbox, work, states.select("state"))
    after = {(r.state, r.year): (r.seats, r.courses) for r in current_state_seats(spark, work).collect()}
    assert after == {(s2, 2023): (120, 1), (s1, 2023): (70, 1)}
