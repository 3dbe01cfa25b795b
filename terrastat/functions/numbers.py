"""Numeric coercion of raw text and the rounding rule of published values.

Raw deliveries carry every number as text, with dirt such as ``''``, ``'abc'``,
``'12.7'``, ``' 40'``, ``'1.200'``, ``'-'`` or ``'n/a'``. Two readings exist:

* counts (seats, students): the integer part of the trimmed text read as a decimal
  number with a point; anything unreadable is 0;
* scores and shares: a decimal comma becomes a point; blank, ``SC`` (no score) or
  unreadable text is null, never 0.

Parsing is done with a strict pattern before any cast, because Spark's casts accept
forms such as ``'nan'``, ``'1d'`` or ``'Infinity'`` that are not decimal text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal number with an optional point: 12, -3, 12.7, .5, 4.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# A signed whole number.
WHOLE_TEXT = r"^[+-]?[0-9]+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def count_value(col: Column | str) -> Column:
    """Integer part of trimmed decimal text; empty, null or unreadable is 0.

    '12.7' gives 12, '1.200' gives 1, ' 40' gives 40, '-5.9' gives -5. The integer
    digits are cast directly, so no value goes through floating point.
    """
    t = F.trim(_c(col))
    whole = F.regexp_extract(t, r"^[+-]?[0-9]*", 0)
    value = whole.try_cast("bigint")
    return F.when(t.rlike(DECIMAL_TEXT), F.coalesce(value, F.lit(0))).otherwise(F.lit(0)).cast("bigint")


def whole_or_null(col: Column | str) -> Column:
    """A trimmed whole number, or null when blank or unreadable."""
    t = F.trim(_c(col))
    return F.when(t.rlike(WHOLE_TEXT), t.try_cast("bigint"))


def decimal_comma(col: Column | str) -> Column:
    """Score text with a decimal comma as a double; blank, 'SC' or unreadable is null."""
    t = F.translate(F.trim(_c(col)), ",", ".")
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def weight_value(col: Column | str) -> Column:
    """A weight read like a score, with null or unreadable text taken as 0."""
    return F.coalesce(decimal_comma(col), F.lit(0.0))


def rnd(col: Column | str, places: int) -> Column:
    """Published rounding: ``rint(x * 10^places) / 10^places`` (half to even).

    Null stays null. ``rint`` keeps the computation in doubles, matching the
    rounding used by the published tables.
    """
    scale = float(10 ** places)
    return F.rint(_c(col) * F.lit(scale)) / F.lit(scale)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` in doubles, null when the denominator is null or not positive."""
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` in doubles, null when the denominator is null or zero."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
