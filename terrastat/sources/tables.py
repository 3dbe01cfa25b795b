"""Access to the input tables of a data set folder.

Every table lives as ``<base_dir>/<name>.parquet``. Growing tables (census rows,
assessments, the authorised export, programme outlets, published files) are read
lazily so that filters and projections reach the Parquet scan. Dimension tables
(states, localities, providers) have a fixed, bounded domain; ``dimension`` checks
that bound before a join is allowed to broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Census count columns delivered as text.
COUNT_COLUMNS: tuple[str, ...] = (
    "seats", "day_seats", "night_seats", "enrolled", "entrants", "graduates",
    "entrants_women", "entrants_white", "entrants_black", "entrants_brown",
    "entrants_asian", "entrants_indigenous", "entrants_loan", "entrants_full_grant",
    "entrants_partial_grant",
)

# Census columns in delivery order.
CENSUS_COLUMNS: tuple[str, ...] = (
    "course_id", "year", "state", "locality", "locality_code", "is_capital", "provider",
    "label", "modality", "category", "organization", "network", *COUNT_COLUMNS, "loaded_at",
)

# Upper row bounds of the fixed dimensions; a larger table is joined without a
# broadcast hint and left to the planner's own size checks.
DIMENSION_BOUNDS = {"states": 1_000, "localities": 200_000, "providers": 200_000}

_bound_cache: dict[str, bool] = {}


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def within_bound(df: DataFrame, max_rows: int, cache_key: str | None = None) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (counting at most max_rows + 1)."""
    if cache_key is not None and cache_key in _bound_cache:
        return _bound_cache[cache_key]
    ok = df.limit(max_rows + 1).count() <= max_rows
    if cache_key is not None:
        _bound_cache[cache_key] = ok
    return ok


def checked_broadcast(df: DataFrame, max_rows: int, cache_key: str | None = None) -> DataFrame:
    """Broadcast hint for a side proven to hold at most ``max_rows`` rows.

    Beyond the bound the frame is returned unhinted, so the planner falls back to
    a shuffled join (and adaptive execution may still broadcast at run time).
    """
    return F.broadcast(df) if within_bound(df, max_rows, cache_key) else df


def dimension(spark: SparkSession, base_dir: str, name: str,
              columns: list | None = None) -> DataFrame:
    """A fixed dimension table (optionally projected), broadcast when its row bound holds.

    The hint is applied after the projection so that it sits directly under the
    join that uses it.
    """
    df = table(spark, base_dir, name)
    if columns is not None:
        df = df.select(*columns)
    bound = DIMENSION_BOUNDS.get(name)
    if bound is None:
        return df
    return checked_broadcast(df, bound, cache_key=f"{base_dir.rstrip('/')}/{name}")
