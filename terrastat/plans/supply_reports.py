"""Supply reports over current census rows and the authorised-course export.

Skew: one provider holds about a tenth of all rows and a few states most seats.
Every aggregate below is a hash aggregate with map-side partial aggregation, so
hot keys are combined before the shuffle; distinct counts are expanded by Spark
into (key, value) pre-aggregates. The average rank never sorts a whole group:
it ranks the distinct values of a group (bounded by the value domain) and joins
the ranks back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.functions.numbers import count_value, rnd, safe_div
from terrastat.functions.sql_text import retyped
from terrastat.functions.text import fold, upper_trim
from terrastat.operators import statistics as stats
from terrastat.operators.census import (
    current_census, known_state_codes, label_contains, pharmacy_rows, with_counts, with_known_state,
)
from terrastat.plans.census_rows import registry_lookup
from terrastat.plans.state_indicators import state_frame
from terrastat.sources.tables import dimension, table


def owner_hhi(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """HHI over owning groups' seat shares per state, and the number of owners.

    The owner of a row is the current registry owner of its trimmed provider;
    rows without one are outside the totals. States with rows but no owner get
    0 owners and a null index.
    """
    rows = pharmacy_rows(spark, base_dir, year=year)
    owners = registry_lookup(spark, base_dir, ["owner"])
    per_owner = rows.join(owners, "provider_key", "left").groupBy("state", "owner").agg(F.sum("seats").alias("seats"))
    owned = F.when(F.col("owner").isNotNull(), F.col("seats")).cast("double")
    total = F.sum(owned)
    return per_owner.groupBy("state").agg(
        F.count("owner").alias("owners"), rnd(safe_div(F.sum(owned * owned), total * total), 4).alias("owner_hhi"))


def authorized_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Authorised-export rows of known states with folded names and seat counts."""
    df = table(spark, base_dir, "authorized_seats")
    df = with_known_state(df, known_state_codes(spark, base_dir))
    return df.withColumns({"locality_key": fold("locality"), "seats": count_value("seats")})


def distance_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance hubs per state and the distinct localities holding one."""
    hubs = authorized_rows(spark, base_dir).filter(F.col("kind") == "hub")
    return hubs.groupBy("state").agg(F.count(F.lit(1)).alias("hubs"),
                                     F.count_distinct("locality_key").alias("hub_localities"))


def completion_and_density(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """Graduates per hundred enrolled, and combined seats per 100,000 people, per state."""
    rows = pharmacy_rows(spark, base_dir, year=year)
    per_state = rows.groupBy("state").agg(
        F.sum("graduates").alias("_grad"), F.sum("enrolled").alias("_enr"),
        F.sum(F.when(F.trim(F.col("modality")).isin("1", "2"), F.col("seats")).otherwise(0))
        .alias("combined_seats"))
    pop = dimension(spark, base_dir, "states", ["state", "population"])
    df = per_state.join(pop, "state", "left")
    return df.select(
        "state",
        F.when(F.col("_enr") != 0, rnd(100.0 * F.col("_grad") / F.col("_enr"), 1)).alias("completion_pct"),
        "combined_seats",
        F.when(F.col("population") != 0,
               rnd(100000.0 * F.col("combined_seats") / F.col("population"), 1)).alias("seats_per_100k"),
    )


def attribute_to_headquarters(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """On-site seats where offered, distance seats in the provider's headquarters state.

    On-site rows of unknown states are dropped; distance rows whose provider has no
    headquarters count under a null state. Other modalities are ignored.
    """
    cur = label_contains(current_census(spark, base_dir, year=year))
    cur = with_counts(cur, ["seats"]).withColumns({"provider_key": F.trim(F.col("provider")), "state": fold("state")})
    cur = (cur.join(known_state_codes(spark, base_dir), F.col("state") == F.col("_known"), "left")
           .withColumn("_known", F.col("_known").isNotNull()))
    cur = cur.withColumn("_mod", F.trim(F.col("modality")))
    onsite = (cur.filter((F.col("_mod") == "1") & F.col("_known"))
              .select("state", "seats", F.lit(True).alias("_onsite")))
    hq = registry_lookup(spark, base_dir, ["hq_state"])
    distance = (cur.filter(F.col("_mod") == "2").join(hq, "provider_key", "left")
                .select(upper_trim("hq_state").alias("state"), "seats", F.lit(False).alias("_onsite")))
    both = onsite.unionByName(distance)
    on, dist = F.col("_onsite"), ~F.col("_onsite")
    agg = both.groupBy("state").agg(
        F.sum(F.when(on, F.col("seats")).otherwise(0)).alias("onsite_seats"),
        F.sum(F.when(dist, F.col("seats")).otherwise(0)).alias("distance_seats"),
        F.count_if(on).alias("onsite_courses"),
        F.count_if(dist).alias("distance_courses"),
    ).withColumn("combined_seats", F.col("onsite_seats") + F.col("distance_seats"))
    return agg.withColumn("distance_pct", F.when(
        F.col("combined_seats") != 0,
        rnd(100.0 * F.col("distance_seats") / F.col("combined_seats"), 1)).otherwise(F.lit(0.0)))


def provider_footprint(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """Per provider: name, states and localities served, courses, seats and national share."""
    rows = pharmacy_rows(spark, base_dir, year=year).filter(F.col("provider_key").isNotNull())
    per = rows.groupBy("provider_key").agg(
        F.count_distinct("state").alias("states"),
        F.count_distinct("state", "locality_key").alias("localities"),
        F.count(F.lit(1)).alias("courses"),
        F.sum("seats").alias("seats"),
        F.sum(F.when(F.trim(F.col("modality")) == "2", F.col("seats")).otherwise(0)).alias("distance_seats"),
    )
    total = rows.agg(F.sum("seats").alias("_total"))
    names = registry_lookup(spark, base_dir, ["name"])
    return (per.withColumn("_total", total.scalar()).join(names, "provider_key", "left")
            .select(F.col("provider_key").alias("provider"), "name", "states", "localities", "courses",
                    "seats", "distance_seats",
                    F.when(F.col("_total") != 0, rnd(F.col("seats") / F.col("_total"), 6)).alias("share")))


def build_authorized_scenario(spark: SparkSession, base_dir: str) -> DataFrame:
    """Authorised seats, capital seats and localities reached per state."""
    rows = authorized_rows(spark, base_dir)
    states = dimension(spark, base_dir, "states", ["state", "capital", "localities"])
    with_cap = rows.join(states.withColumn("_cap_key", fold("capital")).drop("capital"), "state", "left")
    agg = with_cap.groupBy("state", "localities").agg(
        F.sum("seats").alias("seats"),
        F.sum(F.when(F.col("locality_key") == F.col("_cap_key"), F.col("seats")).otherwise(0))
        .alias("capital_seats"),
        F.count_distinct("locality_key").alias("served"),
    )
    return agg.select("state", "seats", "capital_seats", "served", "localities",
                      (F.col("localities") - F.col("served")).alias("unserved"))


def merge_scenarios(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """Operating and authorised supply side by side over the union of states."""
    operating = state_frame(spark, base_dir, year, with_names=False).select(
        "state", "seats", "capital_seats", "served")
    authorised = build_authorized_scenario(spark, base_dir).select(
        "state", F.col("seats").alias("authorized_seats"),
        F.col("capital_seats").alias("authorized_capital_seats"),
        F.col("served").alias("authorized_served"))
    both = operating.join(authorised, "state", "full_outer")
    locs = dimension(spark, base_dir, "states", ["state", "localities"])
    return both.join(locs, "state", "left").select(
        "state", "localities", "seats", "capital_seats", "served", "authorized_seats",
        "authorized_capital_seats", "authorized_served")


def distance_only_localities(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """Per state, localities with a distance hub but no on-site product course."""
    hubs = (authorized_rows(spark, base_dir).filter(F.col("kind") == "hub")
            .filter(F.col("locality_key").isNotNull())
            .select("state", "locality_key").distinct())
    onsite = (pharmacy_rows(spark, base_dir, year=year)
              .filter(F.trim(F.col("modality")) == "1")
              .filter(F.col("locality_key").isNotNull())
              .select("state", "locality_key"))
    only = hubs.join(onsite, ["state", "locality_key"], "left_anti")
    return only.groupBy("state").agg(F.count(F.lit(1)).alias("n"))


def approx_served_localities(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct served localities per state and year over all product rows.

    HyperLogLog++ sketches are merged map-side, so the estimate costs one pass and
    a shuffle of sketches, not of names; ``rsd`` is the relative standard error.
    """
    df = label_contains(table(spark, base_dir, "course_offers"))
    df = with_known_state(df, known_state_codes(spark, base_dir))
    return df.groupBy("state", "year").agg(
        F.approx_count_distinct(fold("locality"), rsd).alias("served_approx"))


def approx_seat_quantiles(spark: SparkSession, base_dir: str, year: int = 2024,
                          accuracy: int = 10000) -> DataFrame:
    """Exact row count and approximate median and 90th percentile of seats per state.

    Quantile sketches (relative rank error 1/accuracy) are built per partition and
    merged; the returned values are values present in the data.
    """
    rows = pharmacy_rows(spark, base_dir, year=year)
    q = F.percentile_approx("seats", [0.5, 0.9], accuracy)
    return (rows.groupBy("state").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("state", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def ranked_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rows of known states with integer seats: the input of rank and z-score."""
    cur = with_known_state(current_census(spark, base_dir), known_state_codes(spark, base_dir))
    return cur.select("course_id", "year", "state", count_value("seats").alias("seats"))


def average_rank_of(df: DataFrame, groups: list[str], value: str, out: str = "rank") -> DataFrame:
    """Ascending rank from 1 within groups; tied values share the mean of their positions.

    Ranks are computed on the (group, value, count) table, range-partitioned so
    that no group is ranked in one task (``operators.statistics.average_rank``),
    and joined back on (group, value); adaptive execution broadcasts the small
    rank table or splits skewed join partitions.
    """
    return stats.average_rank(df, groups, value, out)


def average_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average rank of seats within state and year, one row per course-year."""
    df = ranked_rows(spark, base_dir)
    return average_rank_of(df, ["state", "year"], "seats").select(
        "course_id", "year", "state", "seats", "rank")


def zscore_of(df: DataFrame, groups: list[str], value: str, out: str = "z") -> DataFrame:
    """(x - group mean) / group sample deviation; a zero or undefined deviation is 1."""
    stats = df.groupBy(*groups).agg(F.avg(value).alias("_m"), F.stddev_samp(value).alias("_s"))
    sd = F.when(F.col("_s").isNull() | F.isnan("_s") | (F.col("_s") == 0), F.lit(1.0)).otherwise(F.col("_s"))
    return (df.join(stats, groups, "left")
            .withColumn(out, (F.col(value) - F.col("_m")) / sd).drop("_m", "_s"))


def zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard score of seats within state and year, one row per course-year."""
    return zscore_of(ranked_rows(spark, base_dir), ["state", "year"], "seats").select(
        "course_id", "year", "state", "seats", "z")


def _supply_reference_sql(year: int = 2024) -> dict[str, str]:
    from terrastat.functions.sql_text import count_sql, current_rows_sql, fold_sql, pharmacy_rows_sql, rnd_sql

    rows = pharmacy_rows_sql(year)
    reg = ("(SELECT trim(provider) AS k, arg_max({'owner': owner, 'hq_state': hq_state, 'name': name}, "
           "listed_on) AS v FROM providers GROUP BY 1)")
    auth = (f"(SELECT {fold_sql('state')} AS state, kind, {fold_sql('locality')} AS loc, "
            f"{count_sql('seats')} AS n_seats FROM authorized_seats "
            f"WHERE {fold_sql('state')} IN (SELECT state FROM states))")
    scenario = f"""
(SELECT a.state, sum(n_seats) AS seats,
        sum(CASE WHEN a.loc = {fold_sql('s.capital')} THEN n_seats ELSE 0 END) AS capital_seats,
        count(DISTINCT a.loc) AS served, s.localities, s.localities - count(DISTINCT a.loc) AS unserved
 FROM {auth} a JOIN states s USING (state) GROUP BY a.state, s.localities)"""
    product_any_state = (f"(SELECT *, {count_sql('seats')} AS n_seats, trim(modality) AS m, trim(provider) AS pk "
                         f"FROM {current_rows_sql(f'year = {year}')} "
                         f"WHERE instr({fold_sql('label')}, 'FARMACIA') > 0)")
    ranked = (f"(SELECT course_id, year, upper(trim(state)) AS state, {count_sql('seats')} AS seats "
              f"FROM {current_rows_sql()} WHERE {fold_sql('state')} IN (SELECT state FROM states))")
    return {
        "owner_hhi": f"""
WITH r AS (SELECT r.st AS state, reg.v.owner AS owner, r.n_seats FROM {rows} r LEFT JOIN {reg} reg ON reg.k = r.prov),
o AS (SELECT state, owner, sum(n_seats) AS v FROM r WHERE owner IS NOT NULL GROUP BY 1, 2),
h AS (SELECT state, count(*) AS owners,
             CASE WHEN sum(v) <> 0 THEN {rnd_sql('sum(v::DOUBLE * v) / (sum(v)::DOUBLE * sum(v))', 4)} END AS owner_hhi
      FROM o GROUP BY 1)
SELECT s.state, coalesce(h.owners, 0) AS owners, h.owner_hhi
FROM (SELECT DISTINCT state FROM r) s LEFT JOIN h USING (state)""",
        "distance_reach": f"""
SELECT state, count(*) AS hubs, count(DISTINCT loc) AS hub_localities FROM {auth} WHERE kind = 'hub' GROUP BY 1""",
        "completion_and_density": f"""
SELECT r.st AS state,
       CASE WHEN sum(n_enrolled) <> 0 THEN {rnd_sql('100.0 * sum(n_graduates) / sum(n_enrolled)', 1)} END
         AS completion_pct,
       sum(CASE WHEN trim(modality) IN ('1', '2') THEN n_seats ELSE 0 END) AS combined_seats,
       CASE WHEN any_value(s.population) <> 0 THEN
         {rnd_sql("100000.0 * sum(CASE WHEN trim(modality) IN ('1', '2') THEN n_seats ELSE 0 END) / any_value(s.population)", 1)}
       END AS seats_per_100k
FROM {rows} r JOIN states s ON s.state = r.st GROUP BY r.st""",
        "attribute_to_headquarters": f"""
WITH x AS (SELECT {fold_sql('state')} AS state, n_seats, true AS onsite FROM {product_any_state}
           WHERE m = '1' AND {fold_sql('state')} IN (SELECT state FROM states)
           UNION ALL
           SELECT upper(trim(reg.v.hq_state)), n_seats, false FROM {product_any_state} p
           LEFT JOIN {reg} reg ON reg.k = p.pk WHERE m = '2'),
a AS (SELECT state, sum(CASE WHEN onsite THEN n_seats ELSE 0 END) AS onsite_seats,
             sum(CASE WHEN NOT onsite THEN n_seats ELSE 0 END) AS distance_seats,
             count(*) FILTER (WHERE onsite) AS onsite_courses, count(*) FILTER (WHERE NOT onsite) AS distance_courses
      FROM x GROUP BY state)
SELECT *, onsite_seats + distance_seats AS combined_seats,
       CASE WHEN onsite_seats + distance_seats <> 0
            THEN {rnd_sql('100.0 * distance_seats / (onsite_seats + distance_seats)', 1)} ELSE 0.0 END AS distance_pct
FROM a""",
        "provider_footprint": f"""
WITH r AS (SELECT * FROM {rows} WHERE prov IS NOT NULL),
t AS (SELECT sum(n_seats) AS total FROM r)
SELECT r.prov AS provider, any_value(reg.v.name) AS name, count(DISTINCT r.st) AS states,
       count(DISTINCT (r.st, r.loc)) FILTER (WHERE r.loc IS NOT NULL) AS localities,
       count(*) AS courses, sum(n_seats) AS seats,
       sum(CASE WHEN trim(modality) = '2' THEN n_seats ELSE 0 END) AS distance_seats,
       CASE WHEN any_value(t.total) <> 0 THEN {rnd_sql('sum(n_seats)::DOUBLE / any_value(t.total)', 6)} END AS share
FROM r LEFT JOIN {reg} reg ON reg.k = r.prov, t GROUP BY r.prov""",
        "build_authorized_scenario": f"SELECT * FROM {scenario}",
        "merge_scenarios": f"""
WITH op AS (SELECT st AS state, sum(n_seats) AS seats,
                   sum(CASE WHEN trim(is_capital) = '1' THEN n_seats ELSE 0 END) AS capital_seats,
                   count(DISTINCT loc) AS served FROM {rows} GROUP BY 1),
au AS (SELECT state, seats AS authorized_seats, capital_seats AS authorized_capital_seats,
              served AS authorized_served FROM {scenario})
SELECT coalesce(op.state, au.state) AS state, s.localities, op.seats, op.capital_seats, op.served,
       au.authorized_seats, au.authorized_capital_seats, au.authorized_served
FROM op FULL OUTER JOIN au ON op.state = au.state LEFT JOIN states s ON s.state = coalesce(op.state, au.state)""",
        "distance_only_localities": f"""
WITH h AS (SELECT DISTINCT state, loc FROM {auth} WHERE kind = 'hub' AND loc IS NOT NULL),
o AS (SELECT DISTINCT st AS state, loc FROM {rows} WHERE trim(modality) = '1' AND loc IS NOT NULL)
SELECT state, count(*) AS n FROM h WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.state = h.state AND o.loc = h.loc)
GROUP BY state""",
        "average_rank": f"""
SELECT course_id, year, state, seats,
       (rank() OVER (PARTITION BY state, year ORDER BY seats)
        + (count(*) OVER (PARTITION BY state, year, seats) - 1) / 2.0)::DOUBLE AS rank
FROM {ranked}""",
        "zscore": f"""
SELECT course_id, year, state, seats,
       (seats - avg(seats) OVER (PARTITION BY state, year))
       / (CASE WHEN coalesce(stddev_samp(seats) OVER (PARTITION BY state, year), 0) = 0 THEN 1.0
               ELSE stddev_samp(seats) OVER (PARTITION BY state, year) END) AS z
FROM {ranked}""",
    }


# Reference SQL (DuckDB) of the supply reports, over views named as the tables.
SUPPLY_REFERENCE_SQL = retyped(_supply_reference_sql(), {
    "completion_and_density": {"combined_seats": "BIGINT"},
    "attribute_to_headquarters": {c: "BIGINT" for c in ("onsite_seats", "distance_seats", "combined_seats")},
    "provider_footprint": {"seats": "BIGINT", "distance_seats": "BIGINT"},
    "build_authorized_scenario": {"seats": "BIGINT", "capital_seats": "BIGINT"},
    "merge_scenarios": {c: "BIGINT" for c in ("seats", "capital_seats", "authorized_seats",
                                             "authorized_capital_seats")},
})
