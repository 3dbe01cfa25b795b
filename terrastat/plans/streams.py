"""Streaming jobs over the census deliveries, run to completion over the table.

Each job streams the census Parquet files through the version tracker of
``terrastat.streaming.census_stream`` into a work folder (by default a fresh
folder below the shared checkpoint folder), then reads the current figures
back. Pass a fixed ``work_dir`` and ``available_now=False`` to keep a
long-lived stream: a restart with the same ``work_dir`` resumes from its
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrastat.functions.sql_text import retyped
from terrastat.session import fresh_subdir
from terrastat.sources.tables import dimension, table
from terrastat.streaming.census_stream import (
    current_served_localities, current_state_seats, delivery_stream, start_census_stream,
)


def run_census_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                      max_files: int | None = None, available_now: bool = True) -> str:
    """Apply every census delivery of ``base_dir`` into a work folder; returns the folder.

    With ``available_now`` the call waits until the files present at start are
    applied; otherwise it returns while the stream keeps running.
    """
    work = work_dir or fresh_subdir(spark, "census-stream")
    source = f"{base_dir.rstrip('/')}/course_offers.parquet"
    schema = table(spark, base_dir, "course_offers").schema
    states = dimension(spark, base_dir, "states", ["state"])
    query = start_census_stream(delivery_stream(spark, source, schema, max_files), states, work,
                                available_now=available_now)
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return work


def stream_state_seats(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Current product seats and course-years per (state, year) after all deliveries."""
    return current_state_seats(spark, run_census_stream(spark, base_dir, work_dir, max_files))


def stream_served_localities(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Current served and unserved localities per (state, year) after all deliveries."""
    work = run_census_stream(spark, base_dir, work_dir, max_files)
    states = dimension(spark, base_dir, "states", ["state", "localities"])
    return current_served_localities(spark, work, states)


def _streams_reference_sql() -> dict[str, str]:
    from terrastat.functions.sql_text import pharmacy_rows_sql

    rows = pharmacy_rows_sql(None)
    return {
        "stream_state_seats": f"SELECT st AS state, year, sum(n_seats) AS seats, count(*) AS courses FROM {rows} GROUP BY 1, 2",
        "stream_served_localities": f"""
SELECT r.st AS state, r.year, count(DISTINCT r.loc) AS served, any_value(s.localities) - count(DISTINCT r.loc) AS unserved
FROM {rows} r JOIN states s ON s.state = r.st GROUP BY 1, 2""",
    }


# Reference SQL (DuckDB) of the final state of the streaming jobs, over views named as the tables.
STREAMS_REFERENCE_SQL = retyped(_streams_reference_sql(), {"stream_state_seats": {"seats": "BIGINT"}})
