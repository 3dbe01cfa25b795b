"""Composite index, scenario ranking, bands and modality selection, over one row per state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrastat.functions.numbers import rnd
from terrastat.operators.classify import band
from terrastat.operators.reshape import long_form
from terrastat.plans.assessments import quality_by_modality
from terrastat.plans.state_indicators import state_frame
from terrastat.plans.state_panel import state_panel


# Composite dimensions in scenario order: (name, panel column, lower is better).
COMPOSITE_DIMENSIONS: tuple[tuple[str, str, bool], ...] = (
    ("idd", "idd_weighted", False),
    ("pct_doctorate", "pct_doctorate", False),
    ("infrastructure", "infrastructure", False),
    ("equity", "equity", False),
    ("completion", "completion_pct", False),
    ("competition", "owner_hhi", True),
)

# Weight scenarios over the composite dimensions, in dimension order.
SCENARIOS: dict[str, tuple[float, ...]] = {
    "equal": (1, 1, 1, 1, 1, 1),
    "quality": (3, 3, 3, 1, 1, 1),
    "access": (1, 1, 1, 3, 3, 3),
}


def scaled_dimensions(panel: DataFrame) -> DataFrame:
    """Long (state, dimension, s): min-max scaled over states with a value, 0.5 if constant.

    The competition dimension is inverted (1 - s) so that higher is better.
    """
    names = [d for d, _, _ in COMPOSITE_DIMENSIONS]
    wide = panel.select("state", *[F.col(c).alias(d) for d, c, _ in COMPOSITE_DIMENSIONS])
    long = long_form(wide, ["state"], names, name="dimension", value="v")
    over = Window.partitionBy("dimension")  # one row per state
    low, high = F.min("v").over(over), F.max("v").over(over)
    s = F.when(high == low, F.lit(0.5)).otherwise((F.col("v") - low) / F.nullif(high - low, F.lit(0.0)))
    inverted = [d for d, _, low_is_better in COMPOSITE_DIMENSIONS if low_is_better]
    s = F.when(F.col("dimension").isin(inverted), 1 - s).otherwise(s)
    return long.select("state", "dimension", F.when(F.col("v").isNotNull(), s).alias("s"))


def weights_frame(spark: SparkSession, scenarios: dict[str, Sequence[float]]) -> DataFrame:
    """(scenario, dimension, w) rows; weights must lie in 0-5."""
    rows = []
    for name, ws in scenarios.items():
        if len(ws) != len(COMPOSITE_DIMENSIONS) or any(not 0 <= w <= 5 for w in ws):
            raise ValueError(f"scenario {name!r} needs {len(COMPOSITE_DIMENSIONS)} weights in 0-5")
        rows += [(name, d, float(w)) for (d, _, _), w in zip(COMPOSITE_DIMENSIONS, ws)]
    return spark.createDataFrame(rows, "scenario string, dimension string, w double")


def composite_scores(scaled: DataFrame, weights: DataFrame) -> DataFrame:
    """Per scenario and state: 100 * weighted mean of scaled dimensions (r1), and their count."""
    # One row per scenario and dimension, built from the parameters.
    df = scaled.join(F.broadcast(weights), "dimension")
    used = F.col("s").isNotNull() & (F.col("w") > 0)
    sw = F.sum(F.when(used, F.col("w")))
    return df.groupBy("scenario", "state").agg(
        F.when(sw > 0, rnd(100 * F.sum(F.when(used, F.col("w") * F.col("s"))) / sw, 1)).alias("index"),
        F.count_if(used).cast("int").alias("dimensions"))


def composite_index(spark: SparkSession, base_dir: str,
                    weights: Sequence[float] = (1, 1, 1, 1, 1, 1)) -> DataFrame:
    """Composite index per state under one weight vector (default all 1)."""
    scores = composite_scores(scaled_dimensions(state_panel(spark, base_dir, [column for _, column, _ in COMPOSITE_DIMENSIONS])),
                              weights_frame(spark, {"chosen": tuple(weights)}))
    return scores.select("state", "index", "dimensions")


def rank_by_scenario(spark: SparkSession, base_dir: str,
                     scenarios: dict[str, Sequence[float]] | None = None) -> DataFrame:
    """Positions by descending composite index per scenario; null indices are dropped."""
    scores = composite_scores(scaled_dimensions(state_panel(spark, base_dir, [column for _, column, _ in COMPOSITE_DIMENSIONS])),
                              weights_frame(spark, scenarios or SCENARIOS))
    w = Window.partitionBy("scenario").orderBy(F.col("index").desc(), F.col("state").asc())
    return (scores.filter(F.col("index").isNotNull())
            .select("scenario", F.row_number().over(w).alias("position"), "state", "index"))


BAND_INDICATORS = (
    ("ict", "ict"), ("iaf", "iaf"), ("distance_pct", "distance_pct"),
    ("completion_pct", "completion_pct"), ("owner_hhi", "owner_hhi"), ("idd", "idd_weighted"),
    ("pct_doctorate", "pct_doctorate"), ("pct_masters", "pct_masters"),
    ("pct_contract", "pct_contract"), ("teaching", "teaching"),
    ("infrastructure", "infrastructure"), ("opportunity", "opportunity"),
)


def threshold_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good, middle or critical band per state and indicator; null values get a null band."""
    panel = state_panel(spark, base_dir, [column for _, column in BAND_INDICATORS])
    wide = panel.select("state", *[F.col(src).alias(name) for name, src in BAND_INDICATORS])
    long = long_form(wide, ["state"], [n for n, _ in BAND_INDICATORS])
    return long.select("state", "indicator", "value",
                       band(F.col("indicator"), F.col("value")).alias("band"))


TOTAL_INDICATORS = ("seats", "hhi", "ict", "iaf", "icon", "cc", "enade", "idd")
SPLIT_INDICATORS = ("idd", "cc", "seats")


def select_by_modality(spark: SparkSession, base_dir: str, modality: str = "all",
                       year: int = 2024, indicators: Sequence[str] = TOTAL_INDICATORS) -> DataFrame:
    """Indicator values for one modality: split indicators take that modality's value or null.

    ``indicators`` are columns of the state table (long form, one row per state
    and indicator).
    """
    if modality not in ("all", "onsite", "distance"):
        raise ValueError("modality must be all, onsite or distance")
    totals = long_form(state_frame(spark, base_dir, year, with_names=False), ["state"], list(indicators))
    if modality == "all":
        return totals
    splits = long_form(quality_by_modality(spark, base_dir, census_year=year).filter(F.col("modality") == modality),
                       ["state"], SPLIT_INDICATORS, value="_split")
    df = totals.join(splits, ["state", "indicator"], "left")
    is_split = F.col("indicator").isin(list(SPLIT_INDICATORS))
    return df.select("state", "indicator",
                     F.when(is_split, F.col("_split")).otherwise(F.col("value")).alias("value"))



def _composite_reference_sql(year: int = 2024) -> dict[str, str]:
    from terrastat.functions.sql_text import rnd_sql
    from terrastat.plans.assessments import ASSESSMENTS_REFERENCE_SQL as A
    from terrastat.plans.state_indicators import _reference_sql
    from terrastat.plans.supply_reports import SUPPLY_REFERENCE_SQL as S

    panel = f"""
(SELECT s.state, t.seats, t.hhi, t.ict, t.iaf, t.icon, t.cc, t.enade, t.idd, t.equity,
        q.idd AS idd_weighted, f.pct_doctorate, f.pct_masters, f.pct_contract,
        r.teaching, r.infrastructure, r.opportunity, c.completion_pct, o.owner_hhi, h.distance_pct
 FROM states s
 LEFT JOIN ({_reference_sql(year)}) t USING (state)
 LEFT JOIN ({A['quality_inputs']}) q USING (state)
 LEFT JOIN (SELECT * FROM ({A['enrich_faculty_qualification']}) WHERE locality_code IS NULL) f USING (state)
 LEFT JOIN (SELECT * FROM ({A['enrich_student_ratings']}) WHERE locality_code IS NULL) r USING (state)
 LEFT JOIN ({S['completion_and_density']}) c USING (state)
 LEFT JOIN ({S['owner_hhi']}) o USING (state)
 LEFT JOIN (SELECT * FROM ({S['attribute_to_headquarters']}) WHERE state IS NOT NULL) h USING (state))"""
    names = [d for d, _, _ in COMPOSITE_DIMENSIONS]
    sources = [c for _, c, _ in COMPOSITE_DIMENSIONS]
    inverted = ", ".join(f"'{d}'" for d, _, low in COMPOSITE_DIMENSIONS if low)
    dims = (f"(SELECT state, unnest([{', '.join(repr(n) for n in names)}]) AS dimension, "
            f"unnest([{', '.join(f'{c}::DOUBLE' for c in sources)}]) AS v FROM {panel})")
    scaled = f"""
(SELECT state, dimension,
        CASE WHEN v IS NULL THEN NULL
             ELSE (CASE WHEN dimension IN ({inverted}) THEN 1 - s ELSE s END) END AS s
 FROM (SELECT *, CASE WHEN mx = mn THEN 0.5 ELSE (v - mn) / (mx - mn) END AS s
       FROM {dims} JOIN (SELECT dimension, min(v) AS mn, max(v) AS mx FROM {dims} GROUP BY 1) USING (dimension)))"""
    weights = ", ".join(f"('{sc}', '{d}', {float(w)})" for sc, ws in SCENARIOS.items()
                        for d, w in zip(names, ws))
    scores = f"""
(SELECT scenario, state,
        CASE WHEN sum(w) FILTER (WHERE s IS NOT NULL AND w > 0) > 0 THEN
          {rnd_sql('100 * sum(w * s) FILTER (WHERE s IS NOT NULL AND w > 0) / sum(w) FILTER (WHERE s IS NOT NULL AND w > 0)', 1)}
        END AS index,
        (count(*) FILTER (WHERE s IS NOT NULL AND w > 0))::INTEGER AS dimensions
 FROM {scaled} JOIN (VALUES {weights}) wt(scenario, dimension, w) USING (dimension) GROUP BY 1, 2)"""
    band_cols = ", ".join(f"'{n}'" for n, _ in BAND_INDICATORS)
    band_vals = ", ".join(f"{src}::DOUBLE" for _, src in BAND_INDICATORS)

    def cond(rule):
        return "false" if rule is None else f"value {rule[0]} {rule[1]}"

    from terrastat.functions.catalog import BANDS
    band_case = " ".join(
        f"WHEN indicator = '{k}' THEN (CASE WHEN {cond(c)} THEN 'critical' WHEN {cond(g)} THEN 'good' ELSE 'middle' END)"
        for k, (g, c) in BANDS.items())
    totals = ", ".join(f"'{c}'" for c in TOTAL_INDICATORS)
    total_vals = ", ".join(f"{c}::DOUBLE" for c in TOTAL_INDICATORS)
    return {
        "composite_index": f"SELECT state, index, dimensions FROM {scores} WHERE scenario = 'equal'",
        "rank_by_scenario": f"""
SELECT scenario, row_number() OVER (PARTITION BY scenario ORDER BY index DESC, state)::INTEGER AS position,
       state, index FROM {scores} WHERE index IS NOT NULL""",
        "threshold_bands": f"""
SELECT state, indicator, value, CASE WHEN value IS NULL THEN NULL ELSE (CASE {band_case} END) END AS band
FROM (SELECT state, unnest([{band_cols}]) AS indicator, unnest([{band_vals}]) AS value FROM {panel})""",
        "select_by_modality": f"""
SELECT state, unnest([{totals}]) AS indicator, unnest([{total_vals}]) AS value FROM ({_reference_sql(year)})""",
    }


# Reference SQL (DuckDB) of the panel jobs for 2024 (equal weights, modality all).
COMPOSITE_REFERENCE_SQL = _composite_reference_sql()
