"""Quality and access enrichments: course assessments and census access profile.

Assessment rows are per course and cycle; weights are participating graduates.
State and locality levels come from one ``groupingSets`` aggregate, so each input
is read and shuffled once for both levels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.functions.numbers import decimal_comma, ratio, rnd, weight_value
from terrastat.functions.sql_text import retyped
from terrastat.functions.text import cut_code, fold
from terrastat.operators.census import (
    current_census, known_state_codes, pharmacy_rows, with_counts, with_known_state,
)
from terrastat.operators.supply import locality_supply
from terrastat.operators.weighted import weighted_mean
from terrastat.sources.tables import dimension, table

ASSESSMENT_CYCLES = (2016, 2019, 2022, 2023)
FACULTY_SHARES = {"pct_masters": "masters", "pct_doctorate": "doctorate", "pct_contract": "contract"}
ASSESSMENT_MEASURES = ("idd", "cc", "cpc", "doctorate", "masters", "contract", "teaching",
                       "infrastructure", "opportunity")


def assessment_rows(spark: SparkSession, base_dir: str, cycle: int | Sequence[int] = 2022,
                    area: str = "FARMACIA", known_states: bool = True) -> DataFrame:
    """Distinct assessment rows of one or more cycles and an area, with parsed measures and weight ``w``.

    Exact repeats count once. Measures with a decimal comma become doubles (blank,
    'SC' or unreadable is null); a null or unreadable weight is 0.
    """
    df = (table(spark, base_dir, "assessments")
          .filter(F.col("cycle").isin([cycle] if isinstance(cycle, int) else list(cycle)))
          .filter(fold("area") == F.lit(area))
          .distinct())
    if known_states:
        df = with_known_state(df, known_state_codes(spark, base_dir))
    return df.withColumns({
        **{m: decimal_comma(m) for m in ASSESSMENT_MEASURES},
        "w": weight_value("participants"),
        "locality_code": cut_code("locality_code"),
    })


def _two_levels(df: DataFrame, aggs: list, locality: str = "locality_code") -> DataFrame:
    """State rows (locality null) and (state, locality) rows in one aggregate.

    Rows with a null locality count at state level only.
    """
    out = df.groupingSets([["state", locality], ["state"]], "state", locality).agg(
        F.grouping_id().alias("_gid"), *aggs)
    return out.filter((F.col("_gid") == 1) | F.col(locality).isNotNull()).withColumn(
        "_state_level", F.col("_gid") == 1).drop("_gid")


def enrich_student_ratings(spark: SparkSession, base_dir: str, cycle: int = 2022) -> DataFrame:
    """Graduate-weighted teaching, infrastructure and opportunity ratings, r2."""
    df = assessment_rows(spark, base_dir, cycle)
    aggs = [rnd(weighted_mean(F.col(m), F.col("w")), 2).alias(m)
            for m in ("teaching", "infrastructure", "opportunity")]
    return _two_levels(df, aggs).select("state", "locality_code", "teaching", "infrastructure",
                                        "opportunity")


def enrich_faculty_qualification(spark: SparkSession, base_dir: str, cycle: int = 2022) -> DataFrame:
    """Weighted master's, doctorate and contract shares ×100 (r1); assessed count per state."""
    df = assessment_rows(spark, base_dir, cycle)
    aggs = [rnd(100 * weighted_mean(F.col(src), F.col("w")), 1).alias(dst)
            for dst, src in FACULTY_SHARES.items()]
    aggs.append(F.count(F.lit(1)).alias("_n"))
    out = _two_levels(df, aggs)
    return out.select("state", "locality_code", "pct_masters", "pct_doctorate", "pct_contract",
                      F.when(F.col("_state_level"), F.col("_n")).alias("n_assessed"))


def assessment_modality(col: str = "modality") -> F.Column:
    """Free-text modality: distance if it contains DIST (upper-cased), else (null too) onsite."""
    return F.when(F.coalesce(F.instr(F.upper(F.col(col)), "DIST") > 0, F.lit(False)),
                  F.lit("distance")).otherwise(F.lit("onsite"))


def quality_by_modality(spark: SparkSession, base_dir: str, cycle: int = 2022,
                        census_year: int = 2024) -> DataFrame:
    """Nine weighted measures, assessed course count and census seats per state and modality."""
    df = assessment_rows(spark, base_dir, cycle).withColumn("modality", assessment_modality())
    w = F.col("w")
    aggs = [rnd(weighted_mean(F.col(m), w), 2).alias(m)
            for m in ("idd", "cc", "cpc", "teaching", "infrastructure", "opportunity")]
    aggs += [rnd(100 * weighted_mean(F.col(src), w), 1).alias(dst)
             for src, dst in (("doctorate", "pct_doctorate"), ("masters", "pct_masters"),
                              ("contract", "pct_contract"))]
    aggs.append(F.count(F.lit(1)).alias("n_courses"))
    measures = df.groupBy("state", "modality").agg(*aggs)
    rows = pharmacy_rows(spark, base_dir, year=census_year)
    mod = F.trim(F.col("modality"))
    seats = (rows.filter(mod.isin("1", "2"))
             .groupBy("state", F.when(mod == "1", F.lit("onsite")).otherwise(F.lit("distance")).alias("modality"))
             .agg(F.sum("seats").alias("seats")))
    grid = (dimension(spark, base_dir, "states", ["state"])
            .select("state", F.explode(F.array(F.lit("onsite"), F.lit("distance"))).alias("modality")))
    out = grid.join(measures, ["state", "modality"], "left").join(seats, ["state", "modality"], "left")
    return out.select("state", "modality", "idd", "cc", "cpc", "teaching", "infrastructure",
                      "opportunity", "pct_doctorate", "pct_masters", "pct_contract",
                      F.coalesce("n_courses", F.lit(0)).alias("n_courses"),
                      F.coalesce("seats", F.lit(0)).cast("bigint").alias("seats"))


def open_outlet_localities(spark: SparkSession, base_dir: str, on: str = "2024-12-31") -> DataFrame:
    """Distinct (state, locality code) of known localities with an outlet open on a date."""
    locs = dimension(spark, base_dir, "localities", ["locality_code", "state"])
    day = F.to_date(F.lit(on))
    return (table(spark, base_dir, "programme_outlets")
            .filter((F.col("opened_on") <= day) & (F.col("closed_on").isNull() | (F.col("closed_on") > day)))
            .select(cut_code("locality_code").alias("locality_code"))
            .join(locs, "locality_code", "inner").select("state", "locality_code").distinct())


def quality_inputs(spark: SparkSession, base_dir: str, cycle: int = 2022, census_year: int = 2024,
                   assisted_on: str = "2024-12-31") -> DataFrame:
    """Mean course score, weighted IDD and CPC, seats in assessed courses, assisted localities."""
    a = assessment_rows(spark, base_dir, cycle)
    scores = a.groupBy("state").agg(
        F.avg("cc").alias("mean_cc"),
        rnd(weighted_mean(F.col("idd"), F.col("w")), 2).alias("idd"),
        rnd(weighted_mean(F.col("cpc"), F.col("w")), 2).alias("cpc"),
    )
    assessed_ids = a.select("course_id").distinct()
    census = with_counts(with_known_state(current_census(spark, base_dir, year=census_year),
                                          known_state_codes(spark, base_dir)), ["seats"])
    seats = (census.join(assessed_ids, "course_id", "left_semi")
             .groupBy("state").agg(F.sum("seats").alias("assessed_seats")))
    assisted = (open_outlet_localities(spark, base_dir, assisted_on)
                .groupBy("state").agg(F.count(F.lit(1)).alias("assisted")))
    states = dimension(spark, base_dir, "states", ["state"])
    return (states.join(scores, "state", "left").join(seats, "state", "left")
            .join(assisted, "state", "left")
            .select("state", "mean_cc", "idd", "cpc", "assessed_seats",
                    F.coalesce("assisted", F.lit(0)).cast("bigint").alias("assisted")))




def assessment_coverage(spark: SparkSession, base_dir: str,
                        cycles: tuple[int, ...] = ASSESSMENT_CYCLES) -> DataFrame:
    """Active product courses per state and cycle year, and how many were assessed."""
    active = (pharmacy_rows(spark, base_dir, years=list(cycles))
              .select("state", F.col("year").alias("cycle"), "course_id").distinct())
    assessed = (table(spark, base_dir, "assessments").filter(F.col("cycle").isin(list(cycles)))
                .select("cycle", "course_id").distinct().withColumn("_assessed", F.lit(True)))
    df = active.join(assessed, ["cycle", "course_id"], "left")
    out = df.groupBy("state", "cycle").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.coalesce(F.col("_assessed"), F.lit(False))).alias("assessed"))
    return out.withColumn("pct", rnd(100.0 * F.col("assessed") / F.col("active"), 1))


ACCESS_MEASURES = ("pct_women", "pct_bbi", "pct_funded", "pct_night", "pct_public")


def enrich_access_profile(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """Access ratios of entrants and seats per state and per (state, folded locality), r1."""
    rows = pharmacy_rows(spark, base_dir, year=year)
    c = F.col
    races = c("entrants_white") + c("entrants_black") + c("entrants_brown") + c("entrants_asian") \
        + c("entrants_indigenous")
    aggs = [
        F.sum("entrants_women").alias("_women"), F.sum("entrants").alias("_entrants"),
        F.sum(c("entrants_black") + c("entrants_brown") + c("entrants_indigenous")).alias("_bbi"),
        F.sum(races).alias("_races"),
        F.sum(c("entrants_loan") + c("entrants_full_grant") + c("entrants_partial_grant")).alias("_funded"),
        F.sum("night_seats").alias("_night"), F.sum(c("day_seats") + c("night_seats")).alias("_daynight"),
        F.sum(F.when(F.trim(c("network")) == "1", c("seats")).otherwise(0)).alias("_public"),
        F.sum("seats").alias("_seats"),
    ]
    out = _two_levels(rows, aggs, locality="locality_key")

    def pct(n: str, d: str) -> F.Column:
        return rnd(ratio(100 * c(n), c(d)), 1)

    return out.select(
        "state", "locality_key",
        pct("_women", "_entrants").alias("pct_women"), pct("_bbi", "_races").alias("pct_bbi"),
        pct("_funded", "_entrants").alias("pct_funded"), pct("_night", "_daynight").alias("pct_night"),
        pct("_public", "_seats").alias("pct_public"))


def enrich_published(published: DataFrame, fields: DataFrame, keys: list[str]) -> DataFrame:
    """Add or overwrite ``fields`` columns on a published table by key.

    A matched row takes the new values, even nulls; unmatched rows keep theirs;
    keys only on the right are dropped. A match marker decides, not ``coalesce``.
    """
    new_cols = [c for c in fields.columns if c not in keys]
    right = fields.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in new_cols],
                          F.lit(True).alias("_matched"))
    joined = published.join(right, keys, "left")
    for col in new_cols:
        old = F.col(col) if col in published.columns else F.lit(None)
        joined = joined.withColumn(col, F.when(F.col("_matched"), F.col(f"_new_{col}")).otherwise(old))
    return joined.drop("_matched", *[f"_new_{c}" for c in new_cols])


def carried_forward(updates: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """What remains of each key after its ``updates`` were applied one after the other by
    ``order``: the last one in full, nulls included. One aggregation, however many there are."""
    fields = F.struct(*[c for c in updates.columns if c not in keys])
    return updates.groupBy(*keys).agg(F.max_by(fields, order).alias("_last")).select(*keys, "_last.*")


def enrich_matched(spark: SparkSession, base_dir: str, year: int = 2024,
                   cycles: Sequence[int] = ASSESSMENT_CYCLES) -> DataFrame:
    """The faculty shares of each locality of ``year`` from the last cycle that assessed it.

    A locality is matched by its state and code. A cycle that assessed it replaces all three
    shares, even by null; localities that no cycle assessed have none, and no ``cycle``.
    """
    shares = {name: 100 * weighted_mean(F.col(measure), F.col("w")) for name, measure in FACULTY_SHARES.items()}
    assessed = (assessment_rows(spark, base_dir, cycles).filter(F.col("locality_code").isNotNull())
                .groupBy("state", "locality_code", "cycle").agg(*[share.alias(name) for name, share in shares.items()]))
    last = carried_forward(assessed, ["state", "locality_code"], "cycle")
    localities = locality_supply(pharmacy_rows(spark, base_dir, year=year)).select("state", "name_key", "locality_code")
    return localities.join(last, ["state", "locality_code"], "left").select(
        "state", "name_key", "locality_code", *shares, "cycle")


def _assessments_reference_sql(cycle: int = 2022, year: int = 2024) -> dict[str, str]:
    from terrastat.functions.sql_text import (
        code_sql, comma_sql, count_sql, current_rows_sql, fold_sql, pharmacy_rows_sql, rnd_sql,
    )

    measures = ", ".join(f"{comma_sql(m)} AS {m}" for m in ASSESSMENT_MEASURES)
    a = (f"(SELECT {fold_sql('state')} AS state, course_id, split_part(locality_code, '.', 1) AS locality_code, "
         f"modality, {measures}, coalesce({comma_sql('participants')}, 0) AS w "
         f"FROM (SELECT DISTINCT * FROM assessments WHERE cycle = {cycle} AND {fold_sql('area')} = 'FARMACIA') "
         f"WHERE {fold_sql('state')} IN (SELECT state FROM states))")

    def wmean(x: str) -> str:
        sw = f"sum(CASE WHEN {x} IS NOT NULL THEN w END)"
        return f"(CASE WHEN {sw} > 0 THEN sum({x} * w) / {sw} ELSE avg({x}) END)"

    def two_levels(select: str, src: str, loc: str) -> str:
        return (f"SELECT state, NULL AS {loc}, {select} FROM {src} GROUP BY state UNION ALL "
                f"SELECT state, {loc}, {select} FROM {src} WHERE {loc} IS NOT NULL GROUP BY state, {loc}")

    ratings = ", ".join(f"{rnd_sql(wmean(m), 2)} AS {m}" for m in ("teaching", "infrastructure", "opportunity"))
    faculty = ", ".join(f"{rnd_sql('100 * ' + wmean(s), 1)} AS {d}" for s, d in
                        (("masters", "pct_masters"), ("doctorate", "pct_doctorate"), ("contract", "pct_contract")))
    modality = "(CASE WHEN coalesce(instr(upper(modality), 'DIST') > 0, false) THEN 'distance' ELSE 'onsite' END)"
    by_mod = ", ".join([f"{rnd_sql(wmean(m), 2)} AS {m}" for m in ("idd", "cc", "cpc", "teaching", "infrastructure",
                                                                    "opportunity")]
                       + [f"{rnd_sql('100 * ' + wmean(s), 1)} AS {d}" for s, d in
                          (("doctorate", "pct_doctorate"), ("masters", "pct_masters"), ("contract", "pct_contract"))])
    cur = current_rows_sql(f"year = {year}")
    product = f"instr({fold_sql('label')}, 'FARMACIA') > 0 AND {fold_sql('state')} IN (SELECT state FROM states)"
    access_counts = ", ".join(f"{count_sql(c)} AS {c}" for c in (
        "seats", "day_seats", "night_seats", "entrants", "entrants_women", "entrants_white", "entrants_black",
        "entrants_brown", "entrants_asian", "entrants_indigenous", "entrants_loan", "entrants_full_grant",
        "entrants_partial_grant"))
    access_rows = (f"(SELECT {fold_sql('state')} AS state, {fold_sql('locality')} AS locality_key, network, "
                   f"{access_counts} FROM {cur} WHERE {product})")

    def pct(n: str, d: str) -> str:
        return f"(CASE WHEN sum({d}) > 0 THEN {rnd_sql(f'100.0 * sum({n}) / sum({d})', 1)} END)"

    access = ", ".join([
        f"{pct('entrants_women', 'entrants')} AS pct_women",
        f"{pct('entrants_black + entrants_brown + entrants_indigenous', 'entrants_white + entrants_black + entrants_brown + entrants_asian + entrants_indigenous')} AS pct_bbi",
        f"{pct('entrants_loan + entrants_full_grant + entrants_partial_grant', 'entrants')} AS pct_funded",
        f"{pct('night_seats', 'day_seats + night_seats')} AS pct_night",
        f"{pct('CASE WHEN trim(network) = ' + chr(39) + '1' + chr(39) + ' THEN seats ELSE 0 END', 'seats')} AS pct_public",
    ])
    cycles = ", ".join(str(c) for c in ASSESSMENT_CYCLES)
    return {
        "enrich_student_ratings": two_levels(ratings, a, "locality_code"),
        "enrich_faculty_qualification": (
            f"SELECT state, NULL AS locality_code, {faculty}, count(*) AS n_assessed FROM {a} GROUP BY state "
            f"UNION ALL SELECT state, locality_code, {faculty}, NULL FROM {a} "
            f"WHERE locality_code IS NOT NULL GROUP BY state, locality_code"),
        "quality_by_modality": f"""
WITH m AS (SELECT state, {modality} AS modality, {by_mod}, count(*) AS n FROM {a} GROUP BY 1, 2),
s AS (SELECT {fold_sql('state')} AS state,
             CASE trim(modality) WHEN '1' THEN 'onsite' ELSE 'distance' END AS modality,
             sum({count_sql('seats')}) AS seats
      FROM {cur} WHERE {product} AND trim(modality) IN ('1', '2') GROUP BY 1, 2),
g AS (SELECT state, unnest(['onsite', 'distance']) AS modality FROM states)
SELECT g.state, g.modality, m.idd, m.cc, m.cpc, m.teaching, m.infrastructure, m.opportunity,
       m.pct_doctorate, m.pct_masters, m.pct_contract, coalesce(m.n, 0) AS n_courses, coalesce(s.seats, 0) AS seats
FROM g LEFT JOIN m USING (state, modality) LEFT JOIN s USING (state, modality)""",
        "quality_inputs": f"""
WITH q AS (SELECT state, avg(cc) AS mean_cc, {rnd_sql(wmean('idd'), 2)} AS idd, {rnd_sql(wmean('cpc'), 2)} AS cpc
           FROM {a} GROUP BY state),
s AS (SELECT upper(trim(state)) AS state, sum({count_sql('seats')}) AS assessed_seats FROM {cur}
      WHERE upper(trim(state)) IN (SELECT state FROM states) AND course_id IN (SELECT course_id FROM {a})
      GROUP BY 1),
o AS (SELECT l.state, count(DISTINCT l.locality_code) AS assisted FROM programme_outlets p
      JOIN localities l ON l.locality_code = split_part(p.locality_code, '.', 1)
      WHERE p.opened_on <= DATE '2024-12-31' AND (p.closed_on IS NULL OR p.closed_on > DATE '2024-12-31')
      GROUP BY 1)
SELECT st.state, q.mean_cc, q.idd, q.cpc, s.assessed_seats, coalesce(o.assisted, 0) AS assisted
FROM states st LEFT JOIN q USING (state) LEFT JOIN s USING (state) LEFT JOIN o USING (state)""",
        "assessment_coverage": f"""
WITH act AS (SELECT DISTINCT {fold_sql('state')} AS state, year AS cycle, course_id
             FROM {current_rows_sql(f'year IN ({cycles})')} WHERE {product}),
ass AS (SELECT DISTINCT cycle, course_id FROM assessments WHERE cycle IN ({cycles}))
SELECT state, cycle, count(*) AS active, count(ass.course_id) AS assessed,
       {rnd_sql('100.0 * count(ass.course_id) / count(*)', 1)} AS pct
FROM act LEFT JOIN ass USING (cycle, course_id) GROUP BY state, cycle""",
        "enrich_access_profile": two_levels(access, access_rows, "locality_key"),
        "enrich_matched": f"""
WITH every AS (SELECT {fold_sql('state')} AS state, split_part(locality_code, '.', 1) AS locality_code, cycle, {measures},
                      coalesce({comma_sql('participants')}, 0) AS w
               FROM (SELECT DISTINCT * FROM assessments WHERE cycle IN ({cycles}) AND {fold_sql('area')} = 'FARMACIA')),
q AS (SELECT state, locality_code, cycle, 100 * {wmean('masters')} AS pct_masters, 100 * {wmean('doctorate')} AS pct_doctorate,
             100 * {wmean('contract')} AS pct_contract
      FROM every WHERE locality_code IS NOT NULL GROUP BY 1, 2, 3
      QUALIFY row_number() OVER (PARTITION BY state, locality_code ORDER BY cycle DESC) = 1),
d AS (SELECT st AS state, loc AS name_key, min({code_sql('locality_code')}) AS locality_code
      FROM {pharmacy_rows_sql(year)} WHERE locality IS NOT NULL GROUP BY 1, 2)
SELECT d.*, pct_masters, pct_doctorate, pct_contract, cycle FROM d LEFT JOIN q USING (state, locality_code)""",
    }


# Reference SQL (DuckDB) of the assessment and access enrichments, over views named as the tables.
ASSESSMENTS_REFERENCE_SQL = retyped(_assessments_reference_sql(), {
    "quality_by_modality": {"seats": "BIGINT"}, "quality_inputs": {"assessed_seats": "BIGINT"}})
