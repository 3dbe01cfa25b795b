"""What moved the census figures: between years, between deliveries, and against the export of
authorised courses.

All three compare rows course by course, so each reads the census once and shuffles it by
course; what is compared are single courses, never whole groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.functions.numbers import count_value
from terrastat.functions.sql_text import count_sql, current_rows_sql, fold_sql, pharmacy_rows_sql, retyped
from terrastat.functions.text import fold, fold_literal
from terrastat.operators.census import PHARMACY, current_census, known_state_codes, pharmacy_rows
from terrastat.sources.tables import table


def total(value: Column) -> Column:
    """The sum, 0 without values."""
    return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")


def seat_change_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state and year, the seats of courses opened, closed, expanded and reduced since the
    year before. A course that moves closes in one state and opens in the other.

    Every row stands for its own year and for the year after, as what was there before; a
    course's two rows meet in one small group.
    """
    years = table(spark, base_dir, "course_offers").agg(F.min("year").alias("first"), F.max("year").alias("last"))
    sides = F.array(F.struct("year", F.col("seats").alias("now"), F.lit(None).cast("bigint").alias("before")),
                    F.struct((F.col("year") + 1).alias("year"), F.lit(None).cast("bigint").alias("now"), F.col("seats").alias("before")))
    courses = (pharmacy_rows(spark, base_dir).select("state", "course_id", F.inline(sides))
               .groupBy("state", "year", "course_id").agg(F.max("now").alias("now"), F.max("before").alias("before")))
    now, before, change = F.col("now"), F.col("before"), F.col("now") - F.col("before")
    opened, closed = before.isNull(), now.isNull()
    changes = courses.groupBy("state", "year").agg(
        total(before).alias("previous_seats"),
        F.count_if(opened).alias("opened"), total(F.when(opened, now)).alias("opened_seats"),
        F.count_if(closed).alias("closed"), total(F.when(closed, before)).alias("closed_seats"),
        total(F.when(change > 0, change)).alias("expanded_seats"), total(F.when(change < 0, -change)).alias("reduced_seats"),
        total(now).alias("seats"))
    return changes.filter((F.col("year") > years.select("first").scalar()) & (F.col("year") <= years.select("last").scalar()))


def restatement_report(spark: SparkSession, base_dir: str, term: str = PHARMACY) -> DataFrame:
    """Per state and census year, the figures by the end of the following year beside today's,
    and how many courses entered, were dropped or had their seats revised since.

    Both views come from one aggregation over all deliveries. Distinct rows loaded at the same
    instant are ranked by their content, so that both views choose the same one.
    """
    product = F.coalesce(F.instr(fold("label"), fold_literal(term)) > 0, F.lit(False))
    deadline = F.make_timestamp(F.col("year") + 2, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    version = F.struct("loaded_at", fold("state").alias("state"), fold("locality").alias("locality"),
                       count_value("seats").alias("seats"), product.alias("product"))
    views = table(spark, base_dir, "course_offers").groupBy("course_id", "year").agg(
        F.max(F.when(F.col("loaded_at") < deadline, version)).alias("first"), F.max(version).alias("current"))
    for view in ("first", "current"):
        views = views.withColumn(view, F.when(F.col(f"{view}.product"), F.col(view)))
    no_view = F.lit(None).cast(views.schema["first"].dataType)
    both = F.array(F.struct(F.col("current.state").alias("state"), F.col("first"), F.col("current")))
    apart = F.array(F.struct(F.col("first.state").alias("state"), F.col("first"), no_view.alias("current")),
                    F.struct(F.col("current.state").alias("state"), no_view.alias("first"), F.col("current")))
    courses = views.select("course_id", "year", F.inline(F.when(F.col("first.state") == F.col("current.state"), both).otherwise(apart)))
    known = courses.join(known_state_codes(spark, base_dir), F.col("state") == F.col("_known"), "left_semi")
    first, current = F.col("first").isNotNull(), F.col("current").isNotNull()
    return known.groupBy("state", "year").agg(
        total(F.col("first.seats")).alias("first_seats"), total(F.col("current.seats")).alias("current_seats"),
        F.count_distinct("first.locality").alias("first_served"), F.count_distinct("current.locality").alias("current_served"),
        F.count_if(current & ~first).alias("entered"), F.count_if(first & ~current).alias("dropped"),
        F.count_if(F.col("first.seats") != F.col("current.seats")).alias("revised"))


def reconcile_authorized_courses(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """Every course of the census year or of the authorised export, with what each side says.

    ``over_seats`` are census seats beyond the authorised ones. Export rows without a course
    make one row, which matches nothing.
    """
    census = current_census(spark, base_dir, year=year).select("course_id", count_value("seats").alias("census_seats"))
    export = table(spark, base_dir, "authorized_seats").groupBy("course_id").agg(
        F.bool_and(F.col("status") == "closed").alias("closed"),
        F.sum(F.when(F.col("kind") == "course", count_value("seats"))).alias("authorized_seats"),
        F.count_if(F.col("kind") == "hub").alias("hubs"))
    over = F.col("census_seats") - F.col("authorized_seats")
    return census.join(export, "course_id", "full").select(
        "course_id", F.col("census_seats").isNotNull().alias("operating"), F.col("hubs").isNotNull().alias("listed"),
        "closed", "census_seats", "authorized_seats", F.coalesce("hubs", F.lit(0)).alias("hubs"),
        F.when(over.isNotNull(), F.greatest(over, F.lit(0))).alias("over_seats"))


def view_sql(where: str) -> str:
    """Product courses of known states among the rows loaded in time."""
    return (f"(SELECT year, course_id, {fold_sql('state')} AS state, {fold_sql('locality')} AS locality, {count_sql('seats')} AS seats "
            f"FROM {current_rows_sql(where)} WHERE contains({fold_sql('label')}, 'FARMACIA') "
            f"AND {fold_sql('state')} IN (SELECT state FROM states))")


# What the jobs return, as DuckDB SQL over views named as the tables.
CENSUS_CHANGES_SQL = retyped({
    "seat_change_drivers": f"""
WITH r AS (SELECT st AS state, year, course_id, n_seats AS seats FROM {pharmacy_rows_sql(None)}),
p AS (SELECT state, year + 1 AS year, course_id, seats FROM r WHERE year < (SELECT max(year) FROM course_offers)),
c AS (SELECT coalesce(r.state, p.state) AS state, coalesce(r.year, p.year) AS year, r.seats AS now, p.seats AS before
      FROM r FULL JOIN p ON r.state = p.state AND r.year = p.year AND r.course_id = p.course_id)
SELECT state, year, coalesce(sum(before), 0) AS previous_seats,
       count(*) FILTER (before IS NULL) AS opened, coalesce(sum(now) FILTER (before IS NULL), 0) AS opened_seats,
       count(*) FILTER (now IS NULL) AS closed, coalesce(sum(before) FILTER (now IS NULL), 0) AS closed_seats,
       coalesce(sum(now - before) FILTER (now > before), 0) AS expanded_seats,
       coalesce(sum(before - now) FILTER (now < before), 0) AS reduced_seats, coalesce(sum(now), 0) AS seats
FROM c WHERE year > (SELECT min(year) FROM course_offers) GROUP BY 1, 2""",
    "restatement_report": f"""
WITH c AS (SELECT coalesce(f.state, n.state) AS state, coalesce(f.year, n.year) AS year, f.seats AS s1, n.seats AS s2,
                  f.locality AS l1, n.locality AS l2
           FROM {view_sql("loaded_at < make_timestamptz(year + 2, 1, 1, 0, 0, 0)")} f
           FULL JOIN {view_sql("TRUE")} n ON f.state = n.state AND f.year = n.year AND f.course_id = n.course_id)
SELECT state, year, coalesce(sum(s1), 0) AS first_seats, coalesce(sum(s2), 0) AS current_seats,
       count(DISTINCT l1) AS first_served, count(DISTINCT l2) AS current_served, count(*) FILTER (s1 IS NULL) AS entered,
       count(*) FILTER (s2 IS NULL) AS dropped, count(*) FILTER (s1 <> s2) AS revised
FROM c GROUP BY 1, 2""",
    "reconcile_authorized_courses": f"""
WITH c AS (SELECT course_id, {count_sql('seats')} AS census_seats FROM {current_rows_sql('year = 2024')}),
a AS (SELECT course_id, bool_and(status = 'closed') AS closed, sum({count_sql('seats')}) FILTER (kind = 'course') AS authorized_seats,
             count(*) FILTER (kind = 'hub') AS hubs FROM authorized_seats GROUP BY 1)
SELECT coalesce(c.course_id, a.course_id) AS course_id, census_seats IS NOT NULL AS operating, hubs IS NOT NULL AS listed, closed,
       census_seats, authorized_seats, coalesce(hubs, 0) AS hubs,
       CASE WHEN census_seats > authorized_seats THEN census_seats - authorized_seats
            WHEN census_seats <= authorized_seats THEN 0 END AS over_seats
FROM c FULL JOIN a ON c.course_id = a.course_id""",
}, {
    "seat_change_drivers": dict.fromkeys(("previous_seats", "opened_seats", "closed_seats", "expanded_seats", "reduced_seats", "seats"), "BIGINT"),
    "restatement_report": {"first_seats": "BIGINT", "current_seats": "BIGINT"},
    "reconcile_authorized_courses": {"authorized_seats": "BIGINT", "over_seats": "BIGINT"},
})
