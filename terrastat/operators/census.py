"""Census rows: current version per course-year, product filter, known states, counts.

Course rows are delivered repeatedly: a year arrives from the following October,
some rows arrive late, some course-years are re-delivered with revised figures and
some rows are exact repeats. Every job works on the *current* row of each
``(course_id, year)``: the one with the latest ``loaded_at``.

The dedupe is a ``row_number`` window filtered to 1. Spark plans that as a
partial per-partition top-1 (``WindowGroupLimit``) before the shuffle on the key,
so repeats and superseded versions are dropped map-side. The key is never skewed:
one course-year has a handful of versions at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrastat.functions.numbers import count_value
from terrastat.functions.text import fold, fold_literal, upper_trim
from terrastat.sources.tables import COUNT_COLUMNS, dimension, table

PHARMACY = "FARMACIA"


def latest_rows(df: DataFrame, keys: Sequence[str] = ("course_id", "year"),
                order: str = "loaded_at") -> DataFrame:
    """One row per key: the one with the greatest ``order`` (ties left open)."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def current_census(spark: SparkSession, base_dir: str, year: int | None = None,
                   years: Sequence[int] | None = None) -> DataFrame:
    """Current census rows, optionally for one year or a set of years.

    The year filter runs before the dedupe: ``year`` is part of the key, so the
    predicate is pushed into the Parquet scan.
    """
    df = table(spark, base_dir, "course_offers")
    if year is not None:
        df = df.filter(F.col("year") == F.lit(year))
    elif years is not None:
        df = df.filter(F.col("year").isin(list(years)))
    return latest_rows(df)


def label_contains(df: DataFrame, term: str = PHARMACY, column: str = "label") -> DataFrame:
    """Rows whose folded label contains the folded term as literal text.

    Null labels never match; an empty term keeps every row.
    """
    folded = fold_literal(term)
    if folded == "":
        return df
    return df.filter(F.instr(fold(column), folded) > 0)


def with_known_state(df: DataFrame, states: DataFrame, column: str = "state",
                     folded: bool = True) -> DataFrame:
    """Replace ``column`` by its normalised code and keep rows of known states.

    ``folded`` applies the accent fold (state codes are plain letters, so this only
    matters for dirty input); otherwise the code is trimmed and upper-cased.
    """
    key = fold(column) if folded else upper_trim(column)
    return (df.withColumn(column, key)
            .join(states, F.col(column) == F.col("_known"), "left_semi"))


def known_state_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The known state codes as a one-column broadcast-sized frame ``_known``."""
    return dimension(spark, base_dir, "states", [F.col("state").alias("_known")])


def with_counts(df: DataFrame, columns: Sequence[str] = COUNT_COLUMNS) -> DataFrame:
    """Coerce raw count text into bigint columns (unreadable text is 0)."""
    return df.withColumns({c: count_value(c) for c in columns if c in df.columns})


def pharmacy_rows(spark: SparkSession, base_dir: str, year: int | None = None,
                  years: Sequence[int] | None = None, known_states: bool = True,
                  term: str = PHARMACY) -> DataFrame:
    """Current product rows with folded state, locality key, trimmed provider and counts.

    Columns added: ``locality_key`` (folded locality name, null for null names) and
    ``provider_key`` (trimmed provider code). Count columns become bigint.
    """
    df = label_contains(current_census(spark, base_dir, year=year, years=years), term)
    if known_states:
        df = with_known_state(df, known_state_codes(spark, base_dir))
    df = df.withColumns({
        "locality_key": fold("locality"),
        "provider_key": F.trim(F.col("provider")),
    })
    return with_counts(df)
