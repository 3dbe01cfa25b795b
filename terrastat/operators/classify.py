"""Rule-based classification: bands, map classes, normalised scores, findings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrastat.functions.catalog import BANDS


def _test(value: Column, rule: tuple[str, float] | None) -> Column:
    if rule is None:
        return F.lit(False)
    op, cut = rule
    return {"<": value < cut, "<=": value <= cut, ">=": value >= cut, ">": value > cut}[op]


def band(indicator: Column, value: Column) -> Column:
    """Good, middle or critical from the cut-off table; null value gives null.

    Critical is checked first, then good; otherwise middle.
    """
    expr = F.lit(None).cast("string")
    for key, (good, critical) in BANDS.items():
        per = (F.when(_test(value, critical), F.lit("critical"))
               .when(_test(value, good), F.lit("good"))
               .otherwise(F.lit("middle")))
        expr = F.when(indicator == F.lit(key), per).otherwise(expr)
    return F.when(value.isNotNull(), expr)


def scaled(long: DataFrame, bounds: DataFrame, keys: Sequence[str] = ("indicator",),
           observed_over: Sequence[str] | None = None) -> DataFrame:
    """Add ``n``: the 0-1 position of each value, by catalog bounds or observed range.

    ``long`` has (ids..., indicator, value); ``bounds`` has indicator, lo, hi,
    higher_better (one row per indicator, broadcast-sized). Without bounds the
    observed min and max of that indicator are used (0.5 when constant). The
    observed range is a per-indicator aggregate joined back, not a window.
    ``higher_better`` is carried for the caller to flip.
    """
    stats = long.groupBy(*keys).agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    # ``bounds`` has one row per catalog indicator: a broadcast of fixed size.
    df = long.join(stats, list(keys), "left").join(F.broadcast(bounds), "indicator", "left")
    with_bounds = F.col("lo").isNotNull() & F.col("hi").isNotNull()
    by_bounds = (F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo"))
    by_range = F.when(F.col("_max") == F.col("_min"), F.lit(0.5)).otherwise(
        (F.col("value") - F.col("_min")) / (F.col("_max") - F.col("_min")))
    n = F.when(F.col("value").isNull(), F.lit(None).cast("double")).when(with_bounds, by_bounds).otherwise(by_range)
    return df.withColumn("n", n).withColumn("bounded", with_bounds).drop("_min", "_max")


def clamp01(c: Column) -> Column:
    """Clamp to [0, 1]; null stays null (no ``least``/``greatest`` null skipping)."""
    return F.when(c.isNull(), c).when(c < 0, F.lit(0.0)).when(c > 1, F.lit(1.0)).otherwise(c)


def _tagger(quadrant: str):
    def tag(rule: Column, i: Column) -> Column:
        return F.struct(F.lit(quadrant).alias("quadrant"), rule.alias("rule"),
                        (i + 1).alias("position"))
    return tag


def fired_rules(rules: Sequence[tuple[str, str, Column | None]], fallbacks: dict[str, str]) -> Column:
    """Array of (quadrant, rule, position) structs for the rules whose condition holds.

    ``rules`` is an ordered list of (quadrant, rule id, condition); a ``None``
    condition always fires. ``fallbacks`` maps a quadrant to the rule that fires
    only when no other rule of that quadrant did. Null conditions fire nothing.
    """
    quadrants: dict[str, list[tuple[str, Column]]] = {}
    for quad, rule, cond in rules:
        quadrants.setdefault(quad, []).append((rule, F.lit(True) if cond is None else F.coalesce(cond, F.lit(False))))
    parts = []
    for quad, items in quadrants.items():
        fired = F.array_compact(F.array(*[F.when(c, F.lit(r)) for r, c in items]))
        if quad in fallbacks:
            fired = F.when(F.size(fired) == 0, F.array(F.lit(fallbacks[quad]))).otherwise(fired)
        parts.append(F.transform(fired, _tagger(quad)))
    return F.flatten(F.array(*parts))
