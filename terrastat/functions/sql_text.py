"""SQL text fragments mirroring the Column expressions, for reference SQL in DuckDB.

Reference SQL states what a job returns in a second engine; tests compare the
Spark job with it. The fragments below spell the same folding, count coercion,
decimal-comma parsing and rounding rules as ``text`` and ``numbers``.
"""

from __future__ import annotations

_DECIMAL = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"


def fold_sql(x: str) -> str:
    """Trimmed, upper-cased, accent-free text."""
    return f"trim(strip_accents(upper({x})))"


def count_sql(x: str) -> str:
    """Integer part of trimmed decimal text; unreadable text is 0."""
    t = f"trim({x})"
    return (f"(CASE WHEN regexp_full_match({t}, '{_DECIMAL}') "
            f"THEN coalesce(try_cast(regexp_extract({t}, '^[+-]?[0-9]*', 0) AS BIGINT), 0) "
            f"ELSE 0 END)")


def comma_sql(x: str) -> str:
    """Decimal-comma text as a double; blank or unreadable is null."""
    t = f"replace(trim({x}), ',', '.')"
    return f"(CASE WHEN regexp_full_match({t}, '{_DECIMAL}') THEN try_cast({t} AS DOUBLE) END)"


def whole_sql(x: str) -> str:
    """A trimmed whole number, or null."""
    t = f"trim({x})"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS BIGINT) END)"


def rnd_sql(x: str, places: int) -> str:
    """Half-to-even rounding at ``places`` decimals."""
    scale = 10 ** places
    return f"(round_even(({x}) * {scale}.0, 0) / {scale}.0)"


def code_sql(x: str) -> str:
    """Code cut at '.' and left-padded to 7 digits (longer kept)."""
    cut = f"split_part({x}, '.', 1)"
    return f"(CASE WHEN length({cut}) < 7 THEN lpad({cut}, 7, '0') ELSE {cut} END)"


def current_rows_sql(where: str = "TRUE") -> str:
    """Latest-loaded census row per (course_id, year), optionally filtered first."""
    return (f"(SELECT * FROM course_offers WHERE {where} QUALIFY row_number() OVER "
            f"(PARTITION BY course_id, year ORDER BY loaded_at DESC) = 1)")


def pharmacy_rows_sql(year: int | None = 2024) -> str:
    """Current product rows of known states with folded keys and seat counts."""
    where = "TRUE" if year is None else f"year = {year}"
    return (
        f"(SELECT *, {fold_sql('state')} AS st, {fold_sql('locality')} AS loc, "
        f"trim(provider) AS prov, {count_sql('seats')} AS n_seats, "
        f"{count_sql('enrolled')} AS n_enrolled, {count_sql('entrants')} AS n_entrants, "
        f"{count_sql('graduates')} AS n_graduates "
        f"FROM {current_rows_sql(where)} "
        f"WHERE contains({fold_sql('label')}, 'FARMACIA') "
        f"AND {fold_sql('state')} IN (SELECT state FROM states))"
    )


def retype(sql: str, types: dict[str, str]) -> str:
    """``sql`` with the named output columns cast (DuckDB sums of BIGINT are HUGEINT)."""
    casts = ", ".join(f'CAST("{c}" AS {t}) AS "{c}"' for c, t in types.items())
    return f"SELECT * REPLACE ({casts}) FROM ({sql})"


def retyped(sqls: dict[str, str], types: dict[str, dict[str, str]]) -> dict[str, str]:
    """A dict of reference SQL with some output columns of some queries cast."""
    return {name: retype(sql, types[name]) if name in types else sql for name, sql in sqls.items()}
