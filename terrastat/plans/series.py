"""Series across census editions: national yearly supply, endpoint growth,
year-on-year state deltas and concentration trends.

All editions are deduplicated in one shuffle on ``(course_id, year)``; yearly and
per-state-year aggregates then reduce with map-side partial sums. Year-on-year
changes use ``lag`` over windows partitioned by (state, indicator), whose
partitions hold one value per edition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrastat.functions.numbers import rnd
from terrastat.functions.sql_text import retyped
from terrastat.operators.census import pharmacy_rows
from terrastat.operators.reshape import long_form
from terrastat.operators.supply import state_supply
from terrastat.sources.tables import dimension


def build_yearly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """National product supply per census year (no state filter)."""
    rows = pharmacy_rows(spark, base_dir, known_states=False)
    seats, mod = F.col("seats"), F.trim(F.col("modality"))
    per = rows.groupBy("year").agg(
        F.count_if(seats > 0).alias("n_courses"),
        F.sum(seats).alias("seats"),
        F.sum(F.when(mod == "1", seats).otherwise(0)).alias("onsite_seats"),
        F.sum(F.when(mod == "2", seats).otherwise(0)).alias("distance_seats"),
        F.sum("enrolled").alias("enrolled"),
        F.sum("entrants").alias("entrants"),
        F.sum("graduates").alias("graduates"),
    )
    return per.withColumn("distance_pct", F.when(
        F.col("seats") != 0, rnd(100.0 * F.col("distance_seats") / F.col("seats"), 1)).otherwise(F.lit(0.0)))


def endpoint_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last-over-first ratios of seats, graduates and enrolled, and the distance-share change."""
    s = build_yearly_series(spark, base_dir)
    ends = s.agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min_by(F.struct("seats", "graduates", "enrolled", "distance_pct"), "year").alias("f"),
        F.max_by(F.struct("seats", "graduates", "enrolled", "distance_pct"), "year").alias("l"),
    )

    def growth(c: str) -> F.Column:
        return F.when(F.col(f"f.{c}") != 0, rnd(F.col(f"l.{c}") / F.col(f"f.{c}"), 1)).alias(f"{c}_ratio")

    return ends.select("first_year", "last_year", growth("seats"), growth("graduates"), growth("enrolled"),
                       rnd(F.col("l.distance_pct") - F.col("f.distance_pct"), 0).alias("distance_pct_change"))


HISTORY_INDICATORS = ("seats", "served", "unserved", "providers", "hhi", "cr2", "ict")
LOWER_IS_BETTER = ("unserved", "hhi", "cr2", "ict")


def state_year_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supply, concentration and ict per state and census year (no quality inputs)."""
    rows = pharmacy_rows(spark, base_dir)
    states = dimension(spark, base_dir, "states", ["state", "localities"])
    sup = state_supply(rows, states, with_names=False, groups=("state", "year"))
    cap = F.when(F.col("seats") != 0, F.col("capital_seats") / F.col("seats"))
    share = F.when(F.col("localities") != 0, F.col("served") / F.col("localities"))
    return sup.withColumn("ict", rnd(cap / 2 + (1 - share) / 2, 4))


def build_history_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state, indicator and year with a previous year: previous, current, delta, trend."""
    long = long_form(state_year_frame(spark, base_dir), ["state", "year"], HISTORY_INDICATORS,
                     value="current")
    w = Window.partitionBy("state", "indicator").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev = F.lag("current").over(w)
    df = (long.withColumn("_py", prev_year).withColumn("previous", prev)
          .filter(F.col("_py") == F.col("year") - 1))
    delta = F.col("current") - F.col("previous")
    lower = F.col("indicator").isin(list(LOWER_IS_BETTER))
    better = F.when(lower, delta < 0).otherwise(delta > 0)
    trend = (F.when(delta.isNull(), F.lit(None).cast("string")).when(delta == 0, F.lit("stable"))
             .when(better, F.lit("improved")).otherwise(F.lit("worsened")))
    return df.select("state", "indicator", "year", "previous", "current",
                     delta.alias("delta"), trend.alias("trend"))


def market_concentration_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Providers, HHI, CR2 and CR10 per state and census year."""
    sup = state_supply(pharmacy_rows(spark, base_dir), None, with_names=False, groups=("state", "year"))
    return sup.select("state", "year", "providers", "hhi", "cr2", "cr10")


def _series_reference_sql() -> dict[str, str]:
    from terrastat.functions.sql_text import count_sql, current_rows_sql, fold_sql, pharmacy_rows_sql, rnd_sql

    all_rows = pharmacy_rows_sql(None)
    series = f"""
(SELECT year, count(*) FILTER (WHERE n_seats > 0) AS n_courses, sum(n_seats) AS seats,
        sum(CASE WHEN trim(modality) = '1' THEN n_seats ELSE 0 END) AS onsite_seats,
        sum(CASE WHEN trim(modality) = '2' THEN n_seats ELSE 0 END) AS distance_seats,
        sum({count_sql('enrolled')}) AS enrolled, sum({count_sql('entrants')}) AS entrants,
        sum({count_sql('graduates')}) AS graduates
 FROM (SELECT *, {count_sql('seats')} AS n_seats FROM {current_rows_sql()}
       WHERE instr({fold_sql('label')}, 'FARMACIA') > 0) GROUP BY year)"""
    with_pct = (f"(SELECT *, CASE WHEN seats <> 0 THEN {rnd_sql('100.0 * distance_seats / seats', 1)} "
                f"ELSE 0.0 END AS distance_pct FROM {series})")
    conc = f"""
(SELECT st AS state, year, count(*) AS providers, sum(v) AS t, sum(v::DOUBLE * v) AS sq,
        sum(CASE WHEN rk <= 2 THEN v ELSE 0 END) AS t2, sum(CASE WHEN rk <= 10 THEN v ELSE 0 END) AS t10
 FROM (SELECT *, row_number() OVER (PARTITION BY st, year ORDER BY v DESC) AS rk
       FROM (SELECT st, year, prov, sum(n_seats) AS v FROM {all_rows} WHERE prov IS NOT NULL GROUP BY 1, 2, 3))
 GROUP BY 1, 2)"""
    panel = f"""
(SELECT b.state, b.year, b.seats::DOUBLE AS seats, b.served::DOUBLE AS served,
        (s.localities - b.served)::DOUBLE AS unserved, coalesce(c.providers, 0)::DOUBLE AS providers,
        CASE WHEN c.t <> 0 THEN {rnd_sql('c.sq / (c.t::DOUBLE * c.t)', 4)} END AS hhi,
        CASE WHEN c.t <> 0 THEN {rnd_sql('c.t2::DOUBLE / c.t', 4)} END AS cr2,
        {rnd_sql('(b.capital_seats::DOUBLE / nullif(b.seats, 0)) / 2 + (1 - b.served::DOUBLE / nullif(s.localities, 0)) / 2', 4)} AS ict
 FROM (SELECT st AS state, year, sum(n_seats) AS seats,
              sum(CASE WHEN trim(is_capital) = '1' THEN n_seats ELSE 0 END) AS capital_seats,
              count(DISTINCT loc) AS served FROM {all_rows} GROUP BY 1, 2) b
 JOIN states s USING (state) LEFT JOIN {conc} c USING (state, year))"""
    long = (f"(SELECT state, year, unnest(['seats', 'served', 'unserved', 'providers', 'hhi', 'cr2', 'ict']) "
            f"AS indicator, unnest([seats, served, unserved, providers, hhi, cr2, ict]) AS v FROM {panel})")
    lower = ", ".join(f"'{i}'" for i in LOWER_IS_BETTER)
    return {
        "build_yearly_series": f"SELECT * FROM {with_pct}",
        "endpoint_growth": f"""
WITH e AS (SELECT min(year) AS first_year, max(year) AS last_year,
                  arg_min({{'s': seats, 'g': graduates, 'e': enrolled, 'd': distance_pct}}, year) AS f,
                  arg_max({{'s': seats, 'g': graduates, 'e': enrolled, 'd': distance_pct}}, year) AS l
           FROM {with_pct})
SELECT first_year, last_year,
       CASE WHEN f.s <> 0 THEN {rnd_sql('l.s::DOUBLE / f.s', 1)} END AS seats_ratio,
       CASE WHEN f.g <> 0 THEN {rnd_sql('l.g::DOUBLE / f.g', 1)} END AS graduates_ratio,
       CASE WHEN f.e <> 0 THEN {rnd_sql('l.e::DOUBLE / f.e', 1)} END AS enrolled_ratio,
       {rnd_sql('l.d - f.d', 0)} AS distance_pct_change
FROM e""",
        "build_history_deltas": f"""
SELECT c.state, c.indicator, c.year, p.v AS previous, c.v AS current, c.v - p.v AS delta,
       CASE WHEN c.v - p.v IS NULL THEN NULL WHEN c.v - p.v = 0 THEN 'stable'
            WHEN (c.indicator IN ({lower}) AND c.v - p.v < 0) OR (c.indicator NOT IN ({lower}) AND c.v - p.v > 0)
            THEN 'improved' ELSE 'worsened' END AS trend
FROM {long} c JOIN {long} p ON p.state = c.state AND p.indicator = c.indicator AND p.year = c.year - 1""",
        "market_concentration_trend": f"""
SELECT b.state, b.year, coalesce(c.providers, 0) AS providers,
       CASE WHEN c.t <> 0 THEN {rnd_sql('c.sq / (c.t::DOUBLE * c.t)', 4)} END AS hhi,
       CASE WHEN c.t <> 0 THEN {rnd_sql('c.t2::DOUBLE / c.t', 4)} END AS cr2,
       CASE WHEN c.t <> 0 THEN {rnd_sql('c.t10::DOUBLE / c.t', 4)} END AS cr10
FROM (SELECT DISTINCT st AS state, year FROM {all_rows}) b LEFT JOIN {conc} c USING (state, year)""",
    }


# Reference SQL (DuckDB) of the yearly series jobs, over views named as the tables.
SERIES_REFERENCE_SQL = retyped(_series_reference_sql(), {
    "build_yearly_series": {c: "BIGINT" for c in ("seats", "onsite_seats", "distance_seats", "enrolled",
                                              "entrants", "graduates")},
})
