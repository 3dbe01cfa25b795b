"""Locality-level jobs: supply detail, published documents, course lists, trends,
served flags and programme coverage.

Localities are a fixed dimension (about 5,600 rows); the census side grows. Joins
to the dimension broadcast it behind a checked row bound; per-locality windows
partition by locality code, so each window partition holds one locality's years
or courses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrastat.functions.numbers import count_value
from terrastat.functions.sql_text import retyped
from terrastat.functions.text import code_key, cut_code, fold, upper_trim
from terrastat.operators.census import current_census, label_contains, pharmacy_rows
from terrastat.operators.ranking import positions
from terrastat.operators.supply import locality_supply
from terrastat.plans.census_rows import (
    CATEGORY_LABELS, MODALITY_LABELS, ORGANIZATION_LABELS, decoded_codes, registry_lookup,
)
from terrastat.session import fresh_subdir
from terrastat.sources.keyed_json import read_keyed_documents, write_keyed_documents
from terrastat.sources.tables import dimension, table


def build_locality_detail(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """Per state and folded locality name: seats by modality, students, courses, providers."""
    return locality_supply(pharmacy_rows(spark, base_dir, year=year))


COURSE = ("provider:string, name:string, seats:bigint, enrolled:bigint, modality:string, category:string, "
          "organization:string")
LOCALITY_ENTRY = ("locality:string, locality_code:string, seats:bigint, enrolled:bigint, n_courses:bigint, "
                  f"providers:bigint, courses:array<struct<{COURSE}>>")


def localities_with_courses(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """Per state and folded locality name its totals and its courses, most seats first.

    Totals and courses come from the same rows in one aggregation, so they always agree.
    """
    rows = pharmacy_rows(spark, base_dir, year=year).filter(F.col("locality").isNotNull())
    df = decoded_codes(rows.join(registry_lookup(spark, base_dir, ["name"]), "provider_key", "left"))
    fields = [part.split(":")[0].strip() for part in COURSE.split(",")]
    place = [(-F.col("seats")).alias("a"), F.col("provider").isNull().alias("b"), F.col("provider").alias("c"), F.col("course_id").alias("d")]
    listed = df.groupBy("state", F.col("locality_key").alias("name_key")).agg(
        F.min("locality").alias("locality"), F.min(code_key("locality_code")).alias("locality_code"),
        F.sum("seats").alias("seats"), F.sum("enrolled").alias("enrolled"), F.count("*").alias("n_courses"),
        F.size(F.collect_set("provider_key")).cast("bigint").alias("providers"),
        F.array_sort(F.collect_list(F.struct(*place, F.struct(*fields).alias("course")))).alias("placed"))
    return listed.withColumn("courses", F.col("placed.course")).drop("placed")


def write_keyed_json(spark: SparkSession, base_dir: str, out_dir: str | None = None, year: int = 2024,
                     state: str | None = None) -> DataFrame:
    """Publish the localities of each state with their courses as one JSON document, and return
    what all documents in ``out_dir`` hold. ``state`` rebuilds the document of that state alone."""
    out_dir = out_dir or fresh_subdir(spark, "locality-documents")
    rows = localities_with_courses(spark, base_dir, year)
    write_keyed_documents(rows if state is None else rows.filter(F.col("state") == state), out_dir)
    return read_keyed_documents(spark, out_dir, LOCALITY_ENTRY)


def dominant_modality(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """Distance share of seats per locality and its label: distance, onsite or mixed."""
    d = build_locality_detail(spark, base_dir, year)
    share = F.when(F.col("seats") != 0, F.col("distance_seats") / F.col("seats"))
    label = (F.when(share >= 0.6, F.lit("distance")).when(share <= 0.05, F.lit("onsite"))
             .when(share.isNotNull(), F.lit("mixed")))
    return d.select("state", "name_key", share.alias("share"), label.alias("label"))


def locality_course_list(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """Per locality, its course records by descending seats, with provider names.

    Position: seats descending, then provider ascending (nulls last), then
    course_id. Positions are computed on range-partitioned chunks, so a
    locality holding a large share of the courses is still split over tasks.
    """
    rows = pharmacy_rows(spark, base_dir, year=year).filter(F.col("locality").isNotNull())
    names = registry_lookup(spark, base_dir, ["name"])
    df = decoded_codes(rows.join(names, "provider_key", "left")).withColumnRenamed("locality_key", "name_key")
    order = [F.col("seats").desc(), F.col("provider").asc_nulls_last(), F.col("course_id").asc()]
    return positions(df, ["state", "name_key"], order).select(
        "state", "name_key", "course_id", "position", "provider", "name", "seats", "enrolled",
        "modality", "category", "organization")


def locality_availability(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """Per state and folded locality: whether any current product course has a provider
    name in the registry, and whether any has enrolled students.

    Publishers use the flags to leave out locality pages with nothing to show.
    """
    rows = pharmacy_rows(spark, base_dir, year=year).filter(F.col("locality").isNotNull())
    names = registry_lookup(spark, base_dir, ["name"])
    df = rows.join(names, "provider_key", "left")
    return df.groupBy("state", F.col("locality_key").alias("name_key")).agg(
        F.bool_or(F.col("name").isNotNull()).alias("has_named_course"),
        F.bool_or(F.col("enrolled") > 0).alias("has_enrolment"))


def locality_supply_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seats and courses per 7-digit locality code and year, with the change on year - 1."""
    rows = pharmacy_rows(spark, base_dir).withColumn("code", code_key("locality_code"))
    per = (rows.filter(F.col("code").isNotNull())
           .groupBy("code", "year").agg(F.sum("seats").alias("seats"), F.count(F.lit(1)).alias("courses")))
    w = Window.partitionBy("code").orderBy("year")
    prev_year, prev_seats = F.lag("year").over(w), F.lag("seats").over(w)
    previous = F.when(prev_year == F.col("year") - 1, prev_seats)
    return (per.withColumn("previous", previous)
            .withColumn("delta", F.col("seats") - F.col("previous"))
            .select("code", "year", "seats", "courses", "previous", "delta"))


def flag_unserved_localities(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """Every locality marked served or unserved, with matched courses and seats.

    A state in which some row carries a code of that state's localities is matched
    by code; in the other states rows match by folded name. The census is summed once by
    state, code and name; everything after works on those few sums.
    """
    cur = label_contains(current_census(spark, base_dir, year=year))
    cells = (cur.select(upper_trim("state").alias("state"), cut_code("locality_code").alias("code"),
                        fold("locality").alias("name_key"), count_value("seats").alias("seats"))
             .groupBy("state", "code", "name_key").agg(F.count("*").alias("n_courses"), F.sum("seats").alias("seats")))
    locs = dimension(spark, base_dir, "localities", ["locality_code", "state", "name"])
    coded = locs.select("state", F.col("locality_code").alias("code"), F.array("locality_code").alias("by_code"))
    named = locs.groupBy("state", fold("name").alias("name_key")).agg(F.collect_list("locality_code").alias("by_name"))
    found = cells.join(coded, ["state", "code"], "left").join(named, ["state", "name_key"], "left")
    uses_codes = F.count("by_code").over(Window.partitionBy("state")) > 0
    matched = (found.withColumn("chosen", F.when(uses_codes, F.col("by_code")).otherwise(F.col("by_name")))
               .select(F.explode("chosen").alias("locality_code"), "n_courses", "seats").groupBy("locality_code")
               .agg(F.sum("n_courses").alias("n_courses"), F.sum("seats").alias("seats")))
    out = locs.join(matched, "locality_code", "left")
    return out.select(
        "locality_code", "state", "name",
        F.coalesce(F.col("n_courses") > 0, F.lit(False)).alias("served"),
        F.coalesce("n_courses", F.lit(0)).alias("n_courses"),
        F.coalesce("seats", F.lit(0)).cast("bigint").alias("seats"))


def programme_coverage_trend(spark: SparkSession, base_dir: str, first_year: int = 2015,
                             last_year: int = 2024) -> DataFrame:
    """Open outlets and assisted localities per state at each year end, beside served ones."""
    locs = dimension(spark, base_dir, "localities", ["locality_code", "state"])
    outlets = (table(spark, base_dir, "programme_outlets")
               .select(cut_code("locality_code").alias("locality_code"), "opened_on", "closed_on")
               .join(locs, "locality_code", "inner"))
    years = F.explode(F.sequence(F.lit(first_year), F.lit(last_year)))
    open_rows = (outlets.select("*", years.alias("year"))
                 .withColumn("_end", F.make_date(F.col("year"), F.lit(12), F.lit(31)))
                 .filter((F.col("opened_on") <= F.col("_end"))
                         & (F.col("closed_on").isNull() | (F.col("closed_on") > F.col("_end")))))
    assisted = open_rows.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("open_outlets"),
        F.count_distinct("locality_code").alias("assisted"))
    rows = pharmacy_rows(spark, base_dir, years=list(range(first_year, last_year + 1)))
    served = rows.groupBy("state", "year").agg(F.count_distinct("locality_key").alias("served"))
    served_codes = rows.select("year", cut_code("locality_code").alias("locality_code")).distinct()
    both = (open_rows.select("state", "year", "locality_code").distinct()
            .join(served_codes, ["year", "locality_code"], "left_semi")
            .groupBy("state", "year").agg(F.count(F.lit(1)).alias("assisted_served")))
    grid = (dimension(spark, base_dir, "states", ["state"])
            .select("state", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year")))
    out = (grid.join(assisted, ["state", "year"], "left").join(served, ["state", "year"], "left")
           .join(both, ["state", "year"], "left"))
    return out.select("state", "year", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                         for c in ("open_outlets", "assisted", "served", "assisted_served")])



def _localities_reference_sql(year: int = 2024) -> dict[str, str]:
    from terrastat.functions.sql_text import code_sql, count_sql, current_rows_sql, fold_sql, pharmacy_rows_sql

    rows = pharmacy_rows_sql(year)
    detail = f"""
(SELECT st AS state, loc AS name_key, min(locality) AS locality, min({code_sql('locality_code')}) AS locality_code,
        sum(n_seats) AS seats, sum(CASE WHEN trim(modality) = '1' THEN n_seats ELSE 0 END) AS onsite_seats,
        sum(CASE WHEN trim(modality) = '2' THEN n_seats ELSE 0 END) AS distance_seats,
        sum(n_enrolled) AS enrolled, sum(n_entrants) AS entrants, sum(n_graduates) AS graduates,
        count(*) AS n_courses, count(DISTINCT prov) AS providers
 FROM {rows} WHERE locality IS NOT NULL GROUP BY st, loc)"""
    reg = "(SELECT trim(provider) AS k, arg_max({'name': name}, listed_on) AS v FROM providers GROUP BY 1)"

    def decode_sql(col: str, labels: dict[str, str]) -> str:
        whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in labels.items())
        return f"(CASE WHEN {col} IS NULL THEN NULL ELSE (CASE trim({col}) {whens} ELSE '?' END) END)"

    all_rows = pharmacy_rows_sql(None)
    cur = current_rows_sql(f"year = {year}")
    return {
        "locality_availability": f"""
SELECT r.st AS state, r.loc AS name_key, bool_or(reg.v.name IS NOT NULL) AS has_named_course,
       bool_or(r.n_enrolled > 0) AS has_enrolment
FROM {rows} r LEFT JOIN {reg} reg ON reg.k = r.prov WHERE r.locality IS NOT NULL GROUP BY 1, 2""",
        "build_locality_detail": f"SELECT * FROM {detail}",
        "write_keyed_json": f"""
SELECT d.state, d.name_key, d.locality, d.locality_code, d.seats::BIGINT AS seats, d.enrolled::BIGINT AS enrolled, d.n_courses,
       d.providers, list({{'provider': r.provider, 'name': reg.v.name, 'seats': r.n_seats, 'enrolled': r.n_enrolled,
                          'modality': {decode_sql('r.modality', MODALITY_LABELS)},
                          'category': {decode_sql('r.category', CATEGORY_LABELS)},
                          'organization': {decode_sql('r.organization', ORGANIZATION_LABELS)}}}
                         ORDER BY r.n_seats DESC, r.provider ASC NULLS LAST, r.course_id) AS courses
FROM {detail} d JOIN {rows} r ON r.st = d.state AND r.loc = d.name_key LEFT JOIN {reg} reg ON reg.k = r.prov
WHERE r.locality IS NOT NULL GROUP BY ALL""",
        "dominant_modality": f"""
SELECT state, name_key, distance_seats::DOUBLE / nullif(seats, 0) AS share,
       CASE WHEN seats = 0 THEN NULL WHEN distance_seats::DOUBLE / seats >= 0.6 THEN 'distance'
            WHEN distance_seats::DOUBLE / seats <= 0.05 THEN 'onsite' ELSE 'mixed' END AS label
FROM {detail}""",
        "locality_course_list": f"""
SELECT r.st AS state, r.loc AS name_key, r.course_id,
       row_number() OVER (PARTITION BY r.st, r.loc ORDER BY r.n_seats DESC, r.provider ASC NULLS LAST,
                          r.course_id)::INTEGER AS position,
       r.provider, reg.v.name AS name, r.n_seats AS seats, r.n_enrolled AS enrolled,
       {decode_sql('r.modality', MODALITY_LABELS)} AS modality, {decode_sql('r.category', CATEGORY_LABELS)} AS category,
       {decode_sql('r.organization', ORGANIZATION_LABELS)} AS organization
FROM {rows} r LEFT JOIN {reg} reg ON reg.k = r.prov WHERE r.locality IS NOT NULL""",
        "locality_supply_trend": f"""
WITH p AS (SELECT {code_sql('locality_code')} AS code, year, sum(n_seats) AS seats, count(*) AS courses
           FROM {all_rows} WHERE locality_code IS NOT NULL GROUP BY 1, 2)
SELECT p.code, p.year, p.seats, p.courses, q.seats AS previous, p.seats - q.seats AS delta
FROM p LEFT JOIN p q ON q.code = p.code AND q.year = p.year - 1""",
        "flag_unserved_localities": f"""
WITH r AS (SELECT upper(trim(state)) AS state, split_part(locality_code, '.', 1) AS code,
                  {fold_sql('locality')} AS name_key, {count_sql('seats')} AS seats
           FROM {cur} WHERE instr({fold_sql('label')}, 'FARMACIA') > 0),
bc AS (SELECT r.state, l.locality_code, r.seats FROM r JOIN localities l ON l.state = r.state AND l.locality_code = r.code),
cs AS (SELECT DISTINCT state FROM bc),
bn AS (SELECT r.state, l.locality_code, r.seats FROM r JOIN localities l
         ON l.state = r.state AND {fold_sql('l.name')} = r.name_key WHERE r.state NOT IN (SELECT state FROM cs)),
m AS (SELECT locality_code, count(*) AS n, sum(seats) AS s FROM (SELECT * FROM bc UNION ALL SELECT * FROM bn) GROUP BY 1)
SELECT l.locality_code, l.state, l.name, coalesce(m.n > 0, false) AS served, coalesce(m.n, 0) AS n_courses,
       coalesce(m.s, 0) AS seats
FROM localities l LEFT JOIN m USING (locality_code)""",
        "programme_coverage_trend": f"""
WITH y AS (SELECT unnest(range(2015, 2025)) AS year),
o AS (SELECT l.state, l.locality_code, y.year FROM programme_outlets p
      JOIN localities l ON l.locality_code = split_part(p.locality_code, '.', 1), y
      WHERE p.opened_on <= make_date(y.year, 12, 31) AND (p.closed_on IS NULL OR p.closed_on > make_date(y.year, 12, 31))),
a AS (SELECT state, year, count(*) AS open_outlets, count(DISTINCT locality_code) AS assisted FROM o GROUP BY 1, 2),
r AS (SELECT * FROM {all_rows} WHERE year BETWEEN 2015 AND 2024),
s AS (SELECT st AS state, year, count(DISTINCT loc) AS served FROM r GROUP BY 1, 2),
sc AS (SELECT DISTINCT year, split_part(locality_code, '.', 1) AS locality_code FROM r),
b AS (SELECT state, year, count(*) AS assisted_served FROM (SELECT DISTINCT state, year, locality_code FROM o) ob
      WHERE EXISTS (SELECT 1 FROM sc WHERE sc.year = ob.year AND sc.locality_code = ob.locality_code) GROUP BY 1, 2)
SELECT g.state, g.year, coalesce(a.open_outlets, 0) AS open_outlets, coalesce(a.assisted, 0) AS assisted,
       coalesce(s.served, 0) AS served, coalesce(b.assisted_served, 0) AS assisted_served
FROM (SELECT state, year FROM states, y) g LEFT JOIN a USING (state, year) LEFT JOIN s USING (state, year)
LEFT JOIN b USING (state, year)""",
    }


# Reference SQL (DuckDB) of the locality jobs, over views named as the tables.
LOCALITIES_REFERENCE_SQL = retyped(_localities_reference_sql(), {
    "build_locality_detail": {c: "BIGINT" for c in ("seats", "onsite_seats", "distance_seats", "enrolled",
                                                "entrants", "graduates")},
    "locality_supply_trend": {"seats": "BIGINT", "previous": "BIGINT", "delta": "BIGINT"},
    "flag_unserved_localities": {"seats": "BIGINT"},
    "programme_coverage_trend": {"year": "INTEGER"},
})
