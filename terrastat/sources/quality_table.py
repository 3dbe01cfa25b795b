"""State quality inputs as a typed lookup keyed by state.

The raw sheet has one row per state with decimal commas and blanks; a state may
appear twice, and the later row (highest ``row_no``) wins entirely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.functions.numbers import decimal_comma, whole_or_null
from terrastat.functions.text import fold, upper_trim
from terrastat.sources.tables import table


def typed_quality(raw: DataFrame, folded: bool = False) -> DataFrame:
    """Typed quality rows, one per key; the highest ``row_no`` wins a repeated key.

    ``folded`` keys by the accent-folded state (as joins to the state table do);
    otherwise the key is trimmed and upper-cased with accents kept.
    """
    key = fold("state") if folded else upper_trim("state")
    typed = raw.select(
        key.alias("state"),
        decimal_comma("cc").alias("cc"),
        decimal_comma("enade").alias("enade"),
        decimal_comma("idd").alias("idd"),
        whole_or_null("assessed_seats").alias("assessed_seats"),
        whole_or_null("assisted").alias("assisted"),
        F.when(F.trim(F.col("note")) != "", F.col("note")).alias("note"),
        F.col("row_no"),
    )
    # max_by over a struct keeps the whole winning row per key in one aggregate.
    cols = ["cc", "enade", "idd", "assessed_seats", "assisted", "note"]
    best = typed.groupBy("state").agg(
        F.max_by(F.struct(*cols), F.col("row_no")).alias("_r"))
    return best.select("state", *[F.col(f"_r.{c}").alias(c) for c in cols])


def scan_quality_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The state quality inputs keyed by trimmed, upper-cased state."""
    return typed_quality(table(spark, base_dir, "state_quality"))


def _quality_reference_sql() -> str:
    from terrastat.functions.sql_text import comma_sql, whole_sql

    return f"""
SELECT upper(trim(state)) AS state,
       arg_max({{'cc': {comma_sql('cc')}, 'enade': {comma_sql('enade')}, 'idd': {comma_sql('idd')},
                 'assessed_seats': {whole_sql('assessed_seats')}, 'assisted': {whole_sql('assisted')},
                 'note': CASE WHEN trim(note) <> '' THEN note END}}, row_no) AS r
FROM state_quality GROUP BY 1"""


# Reference SQL (DuckDB) of the typed quality lookup, over a view named as the table.
QUALITY_TABLE_SQL = ("SELECT state, r.cc AS cc, r.enade AS enade, r.idd AS idd, r.assessed_seats AS assessed_seats, "
                     "r.assisted AS assisted, r.note AS note FROM (" + _quality_reference_sql() + ")")
