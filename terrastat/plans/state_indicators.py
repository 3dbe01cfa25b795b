"""The published state table: supply, concentration and the four indices.

One census year's course rows become one row per state: seats, capital seats,
served and unserved localities, providers, HHI and concentration ratios, the
state quality inputs, and the territorial (ict, equity), adequacy (iaf) and
assistance (icon) indices.

Plan shape: the year filter reaches the Parquet scan; the current-row dedupe is
one shuffle on ``(course_id, year)`` with a map-side top-1; the state table is a
broadcast semi join; per-state aggregates are hash aggregates with partial sums;
distinct counts are expanded by Spark into a two-level aggregate; the quality
lookup and states dimension (one row per state) are joined last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.functions.numbers import rnd
from terrastat.functions.sql_text import retype
from terrastat.operators import indices
from terrastat.operators.census import pharmacy_rows
from terrastat.operators.supply import state_supply
from terrastat.sources.quality_table import typed_quality
from terrastat.sources.tables import dimension, table

STATE_COLUMNS = (
    "state", "seats", "capital_seats", "localities", "served", "unserved", "served_names",
    "providers", "hhi", "cr2", "cr10", "cc", "enade", "idd", "assessed_seats", "assisted",
    "ict", "equity", "iaf", "icon",
)


def quality_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """State quality inputs keyed by folded state, the highest ``row_no`` winning."""
    return typed_quality(table(spark, base_dir, "state_quality"), folded=True)


def state_frame(spark: SparkSession, base_dir: str, year: int = 2024, with_names: bool = True) -> DataFrame:
    """All state columns, including modality seat splits used by derived reports."""
    states = dimension(spark, base_dir, "states", ["state", "localities"])
    return with_indices(spark, base_dir, state_supply(pharmacy_rows(spark, base_dir, year=year), states, with_names=with_names))


def with_indices(spark: SparkSession, base_dir: str, supply: DataFrame) -> DataFrame:
    """``supply`` per state with the quality inputs and the four indices."""
    df = supply.join(quality_lookup(spark, base_dir).drop("note"), "state", "left")
    raw_ict = indices.ict(F.col("capital_seats"), F.col("seats"), F.col("served"), F.col("localities"))
    raw_equity = 1 - raw_ict
    q = indices.score_quality(F.col("cc"), F.col("enade"), F.col("idd"))
    return df.withColumns({
        "ict": rnd(raw_ict, 4),
        "equity": rnd(raw_equity, 4),
        "iaf": rnd(indices.iaf(q, F.col("assessed_seats"), F.col("seats"), raw_equity), 1),
        "icon": rnd(indices.icon(F.col("assisted"), F.col("served")), 1),
    })


def refresh_state_indicators(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """One published row per state for a census year (see module docstring)."""
    return state_frame(spark, base_dir, year).select(*STATE_COLUMNS)


def _reference_sql(year: int = 2024) -> str:
    from terrastat.functions.sql_text import comma_sql, fold_sql, pharmacy_rows_sql, rnd_sql, whole_sql

    ict = ("(capital_seats::DOUBLE / nullif(seats, 0)) / 2 "
           "+ (1 - served::DOUBLE / nullif(localities, 0)) / 2")
    q = ("(SELECT avg((s - 1) / 4) FROM (SELECT unnest([cc, enade, idd]) AS s) WHERE s IS NOT NULL)")
    return f"""
WITH r AS {pharmacy_rows_sql(year)},
prov AS (SELECT st, prov, sum(n_seats) AS v FROM r WHERE prov IS NOT NULL GROUP BY st, prov),
ranked AS (SELECT *, row_number() OVER (PARTITION BY st ORDER BY v DESC) AS rk FROM prov),
conc AS (SELECT st, sum(v) AS t, sum(v::DOUBLE * v) AS sq,
                sum(CASE WHEN rk <= 2 THEN v ELSE 0 END) AS t2,
                sum(CASE WHEN rk <= 10 THEN v ELSE 0 END) AS t10 FROM ranked GROUP BY st),
base AS (SELECT st, sum(n_seats) AS seats,
                sum(CASE WHEN trim(is_capital) = '1' THEN n_seats ELSE 0 END) AS capital_seats,
                count(DISTINCT loc) AS served, list_sort(list_distinct(list(loc))) AS served_names,
                count(DISTINCT prov) AS providers FROM r GROUP BY st),
qual AS (SELECT {fold_sql('state')} AS st,
                arg_max({{'cc': {comma_sql('cc')}, 'enade': {comma_sql('enade')}, 'idd': {comma_sql('idd')},
                          'assessed_seats': {whole_sql('assessed_seats')},
                          'assisted': {whole_sql('assisted')}}}, row_no) AS q
         FROM state_quality GROUP BY 1),
j AS (SELECT b.st AS state, b.seats, b.capital_seats, s.localities, b.served,
             s.localities - b.served AS unserved, b.served_names, b.providers,
             CASE WHEN c.t <> 0 THEN c.sq / (c.t::DOUBLE * c.t) END AS hhi,
             CASE WHEN c.t <> 0 THEN c.t2::DOUBLE / c.t END AS cr2,
             CASE WHEN c.t <> 0 THEN c.t10::DOUBLE / c.t END AS cr10,
             qual.q.cc AS cc, qual.q.enade AS enade, qual.q.idd AS idd,
             qual.q.assessed_seats AS assessed_seats, qual.q.assisted AS assisted
      FROM base b JOIN states s ON s.state = b.st
      LEFT JOIN conc c ON c.st = b.st LEFT JOIN qual ON qual.st = b.st),
k AS (SELECT *, {ict} AS raw_ict, {q} AS qscore FROM j)
SELECT state, seats, capital_seats, localities, served, unserved, served_names, providers,
       {rnd_sql('hhi', 4)} AS hhi, {rnd_sql('cr2', 4)} AS cr2, {rnd_sql('cr10', 4)} AS cr10,
       cc, enade, idd, assessed_seats, assisted,
       {rnd_sql('raw_ict', 4)} AS ict, {rnd_sql('1 - raw_ict', 4)} AS equity,
       {rnd_sql('100 * (qscore + assessed_seats::DOUBLE / nullif(seats, 0) + (1 - raw_ict)) / 3', 1)} AS iaf,
       {rnd_sql('assisted::DOUBLE / nullif(served, 0)', 1)} AS icon
FROM k
"""


# Reference SQL (DuckDB) of the state table for 2024, over views named as the tables.
STATE_INDICATORS_SQL = retype(_reference_sql(2024), {"seats": "BIGINT", "capital_seats": "BIGINT"})
