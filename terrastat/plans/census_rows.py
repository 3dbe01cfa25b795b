"""Row-level census jobs: filters, coercion, decoding, keys, merge and quarantine.

All of them are narrow transformations over the census table (no shuffle) except
where a key needs one: the current-row merge shuffles on ``(course_id, year)``,
``normalize_keys`` and the tag and delivery reports are hash aggregates with
map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.functions.numbers import count_value
from terrastat.functions.sql_text import retyped
from terrastat.functions.text import code_key, cut_code, fold, fold_literal, slug, upper_trim, upper_unaccented_literal
from terrastat.operators.census import (
    current_census, known_state_codes, label_contains, latest_rows, with_counts, with_known_state,
)
from terrastat.sources.tables import CENSUS_COLUMNS, COUNT_COLUMNS, DIMENSION_BOUNDS, checked_broadcast, table
from terrastat.sources.versioned import merge_into


class NoMatchingRows(ValueError):
    """Raised when a product filter keeps no row: an ingestion error, not an empty result."""


def filter_folded_text(spark: SparkSession, base_dir: str, term: str = "FARMÁCIA",
                       check_nonempty: bool = True) -> DataFrame:
    """Census rows whose folded label contains the folded term, unchanged, repeats kept.

    The term is literal text (no pattern syntax); an empty term keeps all rows.
    With ``check_nonempty`` a filter that keeps nothing raises ``NoMatchingRows``;
    the check reads at most one row.
    """
    df = label_contains(table(spark, base_dir, "course_offers"), term)
    if check_nonempty and not df.take(1):
        raise NoMatchingRows(f"no course label contains {fold_literal(term)!r}")
    return df.select(*CENSUS_COLUMNS)


def coerce_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Census count columns as bigint: integer part of decimal text, unreadable is 0."""
    df = table(spark, base_dir, "course_offers")
    return with_counts(df).select("course_id", "year", "loaded_at", *COUNT_COLUMNS)


def restrict_to_known_states(spark: SparkSession, base_dir: str,
                             only_state: str | None = None) -> DataFrame:
    """Rows whose trimmed, upper-cased state is a known state; optionally one state."""
    df = with_known_state(table(spark, base_dir, "course_offers"),
                          known_state_codes(spark, base_dir), folded=False)
    if only_state is not None:
        df = df.filter(F.col("state") == F.lit(only_state.strip().upper()))
    return df.select(*CENSUS_COLUMNS)


def normalize_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Join keys per distinct (locality, locality_code): folded name, 7-digit code, slug."""
    pairs = table(spark, base_dir, "course_offers").select("locality", "locality_code").distinct()
    name_key = fold("locality")
    return pairs.select(
        "locality", "locality_code",
        name_key.alias("name_key"),
        code_key("locality_code").alias("code_key"),
        slug(name_key).alias("slug"),
    )


# Census code labels: modality, administrative category, academic organisation.
MODALITY_LABELS = {"1": "onsite", "2": "distance"}
CATEGORY_LABELS = {"1": "federal", "2": "state", "3": "municipal", "4": "private_for_profit",
                   "5": "private_nonprofit", "7": "special"}
ORGANIZATION_LABELS = {"1": "university", "2": "university_centre", "3": "college",
                       "4": "federal_institute", "5": "technical_centre"}


def decode(col: str, labels: dict[str, str]) -> F.Column:
    """Label of a trimmed code; unknown codes give '?', null stays null."""
    pairs = [x for k, v in labels.items() for x in (F.lit(k), F.lit(v))]
    code = F.trim(F.col(col))
    return F.when(code.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.try_element_at(F.create_map(*pairs), code), F.lit("?")))


def decoded_codes(df: DataFrame) -> DataFrame:
    """Replace modality, category and organization codes by their labels."""
    return df.withColumns({
        "modality": decode("modality", MODALITY_LABELS),
        "category": decode("category", CATEGORY_LABELS),
        "organization": decode("organization", ORGANIZATION_LABELS),
    })


def decode_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded modality, category and organisation of every census row."""
    df = table(spark, base_dir, "course_offers")
    return decoded_codes(df).select("course_id", "year", "loaded_at", "modality", "category",
                                    "organization")


def upsert_course_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current course table: the latest-loaded row per (course_id, year), as delivered."""
    return latest_rows(table(spark, base_dir, "course_offers")).select(*CENSUS_COLUMNS)


def merge_deliveries(current: DataFrame | None, deliveries: DataFrame) -> DataFrame:
    """Merge deliveries into a current table: per key, the latest ``loaded_at`` wins.

    Idempotent and order-free: applying a delivery twice, or deliveries in any
    grouping or order, gives the same table, because the merge is a max over
    ``loaded_at`` per key of the union.
    """
    rows = deliveries.select(*CENSUS_COLUMNS)
    if current is not None:
        rows = current.select(*CENSUS_COLUMNS).unionByName(rows)
    return latest_rows(rows)


def upsert_deliveries(spark: SparkSession, table_dir: str, deliveries: DataFrame) -> DataFrame:
    """Merge census deliveries into the current course table stored below ``table_dir``.

    The table is keyed by (course_id, year) and written as a new committed
    version (``terrastat.sources.versioned``); re-applying a delivery, or
    applying deliveries in another grouping or order, gives the same rows.
    """
    return merge_into(spark, table_dir, deliveries.select(*CENSUS_COLUMNS), merge_deliveries)


def merge_listings(current: DataFrame | None, listings: DataFrame) -> DataFrame:
    """Merge registry listings into the provider dimension (latest listing per trimmed code).

    Every provider keeps the fingerprints of all listings it ever had, so ``versions`` counts
    each distinct listing once however often and in whatever order listings are applied.
    """
    cols = ["name", "short_name", "owner", "hq_state", "listed_on"]
    rows = listings.select(F.trim(F.col("provider")).alias("provider"), *cols)
    rows = rows.withColumn("seen", F.array(F.struct(*row_fingerprint(rows))))
    if current is not None:
        rows = current.select("provider", *cols, "seen").unionByName(rows)
    latest = F.max(F.struct("listed_on", *cols[:-1])).alias("_latest")
    merged = rows.groupBy("provider").agg(latest, F.array_distinct(F.flatten(F.collect_list("seen"))).alias("seen"))
    return merged.select("provider", *[F.col(f"_latest.{c}") for c in cols], F.size("seen").cast("bigint").alias("versions"), "seen")


def upsert_registry(spark: SparkSession, dim_dir: str, listings: DataFrame) -> DataFrame:
    """Upsert registry listings into the provider dimension stored below ``dim_dir``."""
    return merge_into(spark, dim_dir, listings, merge_listings)


QUARANTINE_REASONS = ("unknown_state", "null_locality", "bad_code", "bad_seats", "unknown_modality")


def quarantine_reasons(df: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``reasons``: the failed checks of each row, in a fixed order.

    ``states`` is a one-column frame ``_known`` of known codes (broadcast-sized).
    """
    known = df.join(states, upper_trim("state") == F.col("_known"), "left")
    code = cut_code("locality_code")
    seats = F.trim(F.col("seats"))
    checks = [
        F.when(F.col("_known").isNull(), F.lit("unknown_state")),
        F.when(F.col("locality").isNull(), F.lit("null_locality")),
        F.when(~F.coalesce(code.rlike(r"^[0-9]{7}$"), F.lit(False)), F.lit("bad_code")),
        F.when(~F.coalesce(seats.rlike(r"^[0-9]+$"), F.lit(False)), F.lit("bad_seats")),
        F.when(~F.coalesce(F.trim(F.col("modality")).isin("1", "2"), F.lit(False)),
               F.lit("unknown_modality")),
    ]
    return known.withColumn("reasons", F.array_compact(F.array(*checks))).drop("_known")


def quarantine_course_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Census rows failing at least one check, with their reasons (repeats kept)."""
    df = quarantine_reasons(table(spark, base_dir, "course_offers"), known_state_codes(spark, base_dir))
    return (df.filter(F.size("reasons") > 0)
            .select("course_id", "year", "loaded_at", "reasons"))


def write_quarantine(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write clean rows and quarantined rows (with reasons); return counts per reason.

    The checked table is written once to ``out_dir/checked``; clean and quarantined
    tables and the counts are then read from it, so the checks run once.
    """
    checked_path = f"{out_dir.rstrip('/')}/checked"
    quarantine_reasons(table(spark, base_dir, "course_offers"),
                       known_state_codes(spark, base_dir)).write.mode("errorifexists").parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    checked.filter(F.size("reasons") == 0).drop("reasons").write.mode("errorifexists").parquet(
        f"{out_dir.rstrip('/')}/clean")
    checked.filter(F.size("reasons") > 0).write.mode("errorifexists").parquet(
        f"{out_dir.rstrip('/')}/quarantine")
    return (checked.select(F.explode("reasons").alias("reason"))
            .groupBy("reason").count().withColumnRenamed("count", "rows"))


def row_fingerprint(df: DataFrame) -> list[F.Column]:
    """Two independent hashes (64 + 32 bits) of every column of a row.

    Each value is preceded by its null flag, so a null never shifts the
    positions of the following values. Rows are only compared within one
    (course_id, year), a handful of versions, so a collision of 96 bits is out
    of reach at any table size.
    """
    parts = [x for c in df.columns for x in (F.isnull(F.col(c)), F.col(c))]
    return [F.xxhash64(*parts).alias("_h1"), F.hash(*parts).alias("_h2")]


def late_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per census year: rows, late rows, exact repeats, corrected course-years, last load.

    Late means loaded after 31 December of the following year (UTC). Exact
    repeats are rows minus distinct rows over all columns; distinct rows are
    found on a row fingerprint, so the shuffle carries narrow columns
    instead of whole rows. One scan is summed per distinct row, then per
    (course_id, year), then per year.
    """
    df = table(spark, base_dir, "course_offers")
    late_after = F.make_timestamp(F.col("year") + 2, F.lit(1), F.lit(1), F.lit(0), F.lit(0),
                                  F.lit(0), F.lit("UTC"))
    distinct_rows = (df.select("course_id", "year", "loaded_at", *row_fingerprint(df))
                     .groupBy("course_id", "year", "loaded_at", "_h1", "_h2").agg(F.count(F.lit(1)).alias("_n")))
    joined = distinct_rows.groupBy("course_id", "year").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows"),
        F.sum(F.when(F.col("loaded_at") >= late_after, F.col("_n")).otherwise(0)).alias("_late"),
        (F.max("loaded_at") > F.min("loaded_at")).alias("_corrected"), F.max("loaded_at").alias("_last"))
    return (joined.groupBy("year").agg(
        F.sum("_rows").alias("rows"),
        F.sum("_late").alias("late_rows"),
        (F.sum("_rows") - F.sum("_distinct_rows")).alias("repeats"),
        F.count_if("_corrected").alias("corrected"),
        F.count(F.lit(1)).alias("course_years"),
        F.max("_last").alias("last_loaded_at"),
    ))


# Course-area catalog in match order: (tag, aliases). Aliases are matched as
# upper-case, accent-free substrings and are not trimmed.
AREA_ALIASES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("pharmacy", ("farmac",)),
    ("nursing", ("enferm",)),
    ("medicine", ("medic",)),
    ("dentistry", ("odont",)),
    ("nutrition", ("nutri",)),
    ("biomedicine", ("biomed",)),
    ("other health", ("fisio", "psico")),
)


def tag_expression(label: F.Column) -> F.Column:
    """First catalog tag whose alias occurs in the folded label; null if none."""
    folded = fold(label)
    expr = F.lit(None).cast("string")
    for tag, aliases in reversed(AREA_ALIASES):
        hit = None
        for a in aliases:
            key = upper_unaccented_literal(a)
            cond = F.instr(folded, key) > 0
            hit = cond if hit is None else (hit | cond)
        expr = F.when(hit, F.lit(tag)).otherwise(expr)
    return F.when(label.isNotNull(), expr)


def tag_by_alias(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct label text: its area tag and row count."""
    counts = table(spark, base_dir, "course_offers").groupBy("label").agg(
        F.count(F.lit(1)).alias("n"))
    return counts.select("label", tag_expression(F.col("label")).alias("tag"), "n")


def warehouse_preaggregate(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """Seats and courses by state, raw locality and raw provider for labels containing FARM."""
    cur = current_census(spark, base_dir, year=year)
    df = with_known_state(cur.filter(F.instr(F.upper(F.col("label")), "FARM") > 0),
                          known_state_codes(spark, base_dir), folded=False)
    return (df.groupBy("state", "locality", "provider")
            .agg(F.sum(count_value("seats")).alias("seats"), F.count(F.lit(1)).alias("courses")))


def registry_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """One registry row per trimmed provider code: the latest listing, with its version count."""
    reg = table(spark, base_dir, "providers").withColumn("provider", F.trim(F.col("provider")))
    versions = reg.distinct().groupBy("provider").agg(F.count(F.lit(1)).alias("versions"))
    latest = latest_rows(reg, keys=("provider",), order="listed_on")
    return latest.join(versions, "provider")


def dedupe_provider_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """The provider dimension: one current listing per provider and its number of versions."""
    return registry_current(spark, base_dir).select(
        "provider", "name", "short_name", "owner", "hq_state", "listed_on", "versions")


def registry_lookup(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    """Current registry columns keyed by ``provider_key``, broadcast when bounded."""
    reg = registry_current(spark, base_dir).select(F.col("provider").alias("provider_key"), *columns)
    return checked_broadcast(reg, DIMENSION_BOUNDS["providers"],
                             cache_key=f"{base_dir.rstrip('/')}/providers/current")


def lookup_provider_names(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """Current course rows of a year with the registry's name, short name and owner."""
    cur = current_census(spark, base_dir, year=year).withColumn("provider_key", F.trim(F.col("provider")))
    reg = registry_lookup(spark, base_dir, ["name", "short_name", "owner"])
    return (cur.join(reg, "provider_key", "left")
            .select("course_id", "year", "provider", "name", "short_name", "owner"))



def _census_reference_sql() -> dict[str, str]:
    from terrastat.functions.sql_text import code_sql, count_sql, current_rows_sql, fold_sql

    counts = ", ".join(f"{count_sql(c)} AS {c}" for c in COUNT_COLUMNS)
    others = ", ".join(c for c in CENSUS_COLUMNS if c != "state")
    known = "upper(trim(state)) IN (SELECT state FROM states)"

    def decode_sql(col: str, labels: dict[str, str]) -> str:
        whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in labels.items())
        return f"(CASE WHEN {col} IS NULL THEN NULL ELSE (CASE trim({col}) {whens} ELSE '?' END) END)"

    reasons = (
        "list_filter(["
        "CASE WHEN upper(trim(state)) IS NULL OR upper(trim(state)) NOT IN (SELECT state FROM states) "
        "THEN 'unknown_state' END, "
        "CASE WHEN locality IS NULL THEN 'null_locality' END, "
        "CASE WHEN NOT coalesce(regexp_full_match(split_part(locality_code, '.', 1), '[0-9]{7}'), false) "
        "THEN 'bad_code' END, "
        "CASE WHEN NOT coalesce(regexp_full_match(trim(seats), '[0-9]+'), false) THEN 'bad_seats' END, "
        "CASE WHEN NOT coalesce(trim(modality) IN ('1', '2'), false) THEN 'unknown_modality' END"
        "], lambda r: r IS NOT NULL)")
    tag_cases = " ".join(
        "WHEN " + " OR ".join(f"instr({fold_sql('label')}, '{upper_unaccented_literal(a)}') > 0" for a in aliases)
        + f" THEN '{tag}'" for tag, aliases in AREA_ALIASES)
    return {
        "quarantine_course_rows": (
            f"SELECT course_id, year, loaded_at, reasons FROM (SELECT *, {reasons} AS reasons FROM course_offers) "
            f"WHERE len(reasons) > 0"),
        "tag_by_alias": (
            f"SELECT label, CASE WHEN label IS NULL THEN NULL ELSE (CASE {tag_cases} END) END AS tag, count(*) AS n "
            f"FROM course_offers GROUP BY label"),
        "upsert_course_census": f"SELECT * FROM {current_rows_sql()}",
        "filter_folded_text": f"SELECT * FROM course_offers WHERE instr({fold_sql('label')}, 'FARMACIA') > 0",
        "coerce_numeric": f"SELECT course_id, year, loaded_at, {counts} FROM course_offers",
        "restrict_to_known_states": (
            f"SELECT {', '.join('upper(trim(state)) AS state' if c == 'state' else c for c in CENSUS_COLUMNS)} "
            f"FROM course_offers WHERE {known}"),
        "normalize_keys": (
            f"SELECT locality, locality_code, {fold_sql('locality')} AS name_key, "
            f"{code_sql('locality_code')} AS code_key, "
            f"replace(replace({fold_sql('locality')}, ' ', '_'), '/', '-') AS slug "
            f"FROM (SELECT DISTINCT locality, locality_code FROM course_offers)"),
        "decode_codes": (
            f"SELECT course_id, year, loaded_at, {decode_sql('modality', MODALITY_LABELS)} AS modality, "
            f"{decode_sql('category', CATEGORY_LABELS)} AS category, "
            f"{decode_sql('organization', ORGANIZATION_LABELS)} AS organization FROM course_offers"),
        "late_delivery_report": """
SELECT year, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at >= make_timestamp(year + 2, 1, 1, 0, 0, 0)) AS late_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM course_offers d WHERE d.year = c.year)) AS repeats,
       (SELECT count(*) FROM (SELECT course_id FROM course_offers k WHERE k.year = c.year
                              GROUP BY course_id HAVING count(DISTINCT loaded_at) > 1)) AS corrected,
       count(DISTINCT course_id) AS course_years, max(loaded_at) AS last_loaded_at
FROM course_offers c GROUP BY year""",
        "warehouse_preaggregate": (
            f"SELECT upper(trim(state)) AS state, locality, provider, sum({count_sql('seats')}) AS seats, "
            f"count(*) AS courses FROM {current_rows_sql('year = 2024')} "
            f"WHERE instr(upper(label), 'FARM') > 0 AND {known} GROUP BY ALL"),
        "dedupe_provider_registry": """
WITH r AS (SELECT trim(provider) AS provider, name, short_name, owner, hq_state, listed_on FROM providers),
l AS (SELECT provider, arg_max({'name': name, 'short_name': short_name, 'owner': owner,
                               'hq_state': hq_state}, listed_on) AS v, max(listed_on) AS listed_on
      FROM r GROUP BY provider),
n AS (SELECT provider, count(*) AS versions FROM (SELECT DISTINCT * FROM r) GROUP BY provider)
SELECT l.provider, v.name, v.short_name, v.owner, v.hq_state, l.listed_on, n.versions
FROM l JOIN n USING (provider)""",
        "lookup_provider_names": f"""
WITH reg AS (SELECT trim(provider) AS k, arg_max({{'name': name, 'short_name': short_name,
                                                   'owner': owner}}, listed_on) AS v
             FROM providers GROUP BY 1)
SELECT c.course_id, c.year, c.provider, reg.v.name AS name, reg.v.short_name AS short_name,
       reg.v.owner AS owner
FROM {current_rows_sql('year = 2024')} c LEFT JOIN reg ON reg.k = trim(c.provider)""",
    }


# Reference SQL (DuckDB) of the row-level census jobs, over views named as the tables.
CENSUS_REFERENCE_SQL = retyped(_census_reference_sql(), {"warehouse_preaggregate": {"seats": "BIGINT"}})
