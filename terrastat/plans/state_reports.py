"""Reports over the published state table: national and regional figures,
centres, findings, null-input report, availability, bands, classes, formatting,
validation, reconciliation and CSV export.

The state table has one row per state; everything here is a small aggregate or
a narrow transformation of it, joined to the fixed state dimension. The heavy
work — the census scan and dedupe — happens once inside ``state_frame``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrastat.functions.catalog import AVAILABILITY_CATEGORIES, REPORT_DECIMALS, SCALE, scale_frame
from terrastat.functions.numbers import rnd
from terrastat.functions.sql_text import retyped
from terrastat.functions.text import title_case, upper_trim
from terrastat.operators import indices
from terrastat.operators.classify import clamp01, fired_rules, scaled
from terrastat.operators.reshape import long_form
from terrastat.plans.state_indicators import state_frame
from terrastat.session import fresh_subdir
from terrastat.sources.tables import dimension, table


def _zero_sum(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def build_national_summary(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """One national row: seats, modality split, localities, provider-state pairs, density.

    Sums treat null as 0. A provider present in two states counts twice in
    ``provider_state_pairs``. Combined seats fall back to total seats when the
    modality split is 0; ``distance_pct`` is 0 without seats.
    """
    st = state_frame(spark, base_dir, year, with_names=False)
    totals = st.agg(
        _zero_sum("seats").alias("seats"), _zero_sum("onsite_seats").alias("onsite_seats"),
        _zero_sum("distance_seats").alias("distance_seats"), _zero_sum("served").alias("served"),
        _zero_sum("unserved").alias("unserved"), _zero_sum("localities").alias("localities"),
        _zero_sum("providers").alias("provider_state_pairs"),
    )
    pop = dimension(spark, base_dir, "states", ["population"]).agg(
        F.coalesce(F.sum("population"), F.lit(0)).cast("bigint").alias("population"))
    split = F.col("onsite_seats") + F.col("distance_seats")
    df = totals.withColumn("population", pop.scalar()).withColumn(
        "combined_seats", F.when(split != 0, split).otherwise(F.col("seats")))
    return df.select(
        "seats", "onsite_seats", "distance_seats", "combined_seats", "served", "unserved",
        "localities", "provider_state_pairs", "population",
        F.when(F.col("population") != 0,
               rnd(100000.0 * F.col("combined_seats") / F.col("population"), 1)).alias("seats_per_100k"),
        F.when(F.col("combined_seats") != 0,
               rnd(100.0 * F.col("distance_seats") / F.col("combined_seats"), 1))
        .otherwise(F.lit(0.0)).alias("distance_pct"),
    )


CENTRE_INDICATORS = ("seats", "served", "unserved", "providers", "hhi", "cr2", "cr10", "ict",
                     "equity", "iaf", "icon")


def indicator_centres(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """Per indicator: non-null state count, exact median and mean (null when n is 0)."""
    long = long_form(state_frame(spark, base_dir, year, with_names=False), ["state"], CENTRE_INDICATORS)
    return long.groupBy("indicator").agg(
        F.count("value").alias("n"),
        F.median("value").alias("median"),
        F.avg("value").alias("mean"),
    )


def macro_region_context(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """Population, seats and programme outlets per macro-region, ordered by seats."""
    states = dimension(spark, base_dir, "states", ["state", "macro_region", "population"])
    seats = state_frame(spark, base_dir, year, with_names=False).select("state", "seats")
    outlets = (table(spark, base_dir, "programme_outlets")
               .groupBy(upper_trim("state").alias("state")).agg(F.count(F.lit(1)).alias("_outlets")))
    per_state = states.join(seats, "state", "left").join(outlets, "state", "left")
    regions = per_state.groupBy("macro_region").agg(
        F.coalesce(F.sum("population"), F.lit(0)).cast("bigint").alias("population"),
        F.coalesce(F.sum("seats"), F.lit(0)).cast("bigint").alias("seats"),
        F.coalesce(F.sum("_outlets"), F.lit(0)).cast("bigint").alias("outlets"),
    )
    pop, out = F.col("population"), F.col("outlets")
    w = Window.orderBy(F.col("seats").desc(), F.col("macro_region").asc())
    return regions.select(
        "macro_region", "population", "seats", "outlets",
        F.when(pop != 0, rnd(100000.0 * F.col("seats") / pop, 1)).alias("seats_per_100k"),
        F.when(pop != 0, rnd(100000.0 * out / pop, 1)).alias("outlets_per_100k"),
        F.when(out != 0, rnd(F.col("seats") / out, 2)).alias("seats_per_outlet"),
        F.row_number().over(w).alias("position"),
    )


def swot_rules() -> tuple[list, dict[str, str]]:
    """Findings rules in output order; a null indicator fires none."""
    c = F.col
    served_share = F.when(c("localities") != 0, c("served") / c("localities"))
    distance_pct = F.when(c("seats") != 0, 100.0 * c("distance_seats") / c("seats"))
    rules = [
        ("S", "S1", c("ict") < 0.5), ("S", "S2", c("iaf") >= 40), ("S", "S3", c("hhi") < 0.15),
        ("S", "S4", served_share >= 0.3), ("S", "S5", c("idd") >= 2.7),
        ("W", "W1", c("ict") >= 0.75), ("W", "W2", c("iaf") < 25), ("W", "W3", c("unserved") > 0),
        ("W", "W4", c("hhi") >= 0.25), ("W", "W5", c("idd") < 2.0), ("W", "W6", distance_pct >= 70),
        ("O", "O1", None), ("O", "O2", c("icon") > 5), ("O", "O3", None), ("O", "O4", c("iaf") < 50),
        ("T", "T1", c("ict") >= 0.7), ("T", "T2", None), ("T", "T3", c("hhi") >= 0.2),
    ]
    return rules, {"S": "S0", "W": "W0"}


def swot_findings(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """One row per state and fired rule, with its quadrant and position in the quadrant."""
    st = state_frame(spark, base_dir, year, with_names=False)
    rules, fallbacks = swot_rules()
    return (st.select("state", F.explode(fired_rules(rules, fallbacks)).alias("f"))
            .select("state", "f.quadrant", "f.rule", F.col("f.position").cast("int").alias("position")))


def missing_source_report(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """For each null index of a state, the distinct missing inputs behind it.

    Counts that are 0 (seats, served, localities) count as missing; when all three
    scores are null the input is reported once as ``scores``.
    """
    c = F.col
    st = state_frame(spark, base_dir, year, with_names=False)

    def miss(name: str, zero: bool = False) -> F.Column:
        return F.when(c(name).isNull() | ((c(name) == 0) if zero else F.lit(False)), F.lit(name))

    scores = F.when(c("cc").isNull() & c("enade").isNull() & c("idd").isNull(), F.lit("scores"))
    per_index = [
        ("ict", [miss("seats", True), miss("capital_seats"), miss("localities", True), miss("served", True)]),
        ("iaf", [scores, miss("assessed_seats"), miss("seats", True), F.when(c("ict").isNull(), F.lit("ict"))]),
        ("icon", [miss("assisted"), miss("served", True)]),
    ]
    parts = [F.when(c(idx).isNull(), F.struct(F.lit(idx).alias("index_name"),
                                              F.array_compact(F.array(*inputs)).alias("inputs")))
             for idx, inputs in per_index]
    exploded = (st.select("state", F.explode(F.array_compact(F.array(*parts))).alias("p"))
                .select("state", "p.index_name", F.explode("p.inputs").alias("missing_input")))
    return exploded.distinct()


def indicator_availability(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """Per published indicator: its category, non-null state count and availability."""
    keys = [k for k, _ in AVAILABILITY_CATEGORIES]
    long = long_form(state_frame(spark, base_dir, year, with_names=False), ["state"], keys)
    cats = spark.createDataFrame(list(AVAILABILITY_CATEGORIES), "indicator string, category string")
    counts = long.groupBy("indicator").agg(F.count("value").alias("n"))
    # The category table has one row per listed indicator (a fixed, small list).
    return (F.broadcast(cats).join(counts, "indicator", "left")
            .select("indicator", "category", F.coalesce("n", F.lit(0)).alias("n"))
            .withColumn("available", F.col("n") > 0))


def unserved_coverage(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """Share of unserved localities reached by the programme beyond served ones, r3."""
    st = state_frame(spark, base_dir, year, with_names=False)
    return st.select("state", rnd(indices.unserved_coverage(
        F.col("assisted"), F.col("served"), F.col("unserved")), 3).alias("icon_unserved"))


SCALED_INDICATORS = ("ict", "hhi", "cr2", "cr10", "equity", "iaf", "icon", "seats", "served", "unserved")


def scale_classes(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """Map class per state and indicator: 9 classes with catalog bounds, else 7 observed."""
    long = long_form(state_frame(spark, base_dir, year, with_names=False), ["state"], SCALED_INDICATORS)
    df = scaled(long, scale_frame(spark, list(SCALED_INDICATORS)))
    flip = F.coalesce(F.col("higher_better"), F.lit(False))
    n = clamp01(F.col("n"))
    n = F.when(flip, 1 - n).otherwise(n)
    cls = F.when(F.col("bounded"), F.least(F.lit(8), F.floor(9 * n))).otherwise(
        F.least(F.lit(6), F.floor(7 * n)))
    return df.select("state", "indicator", "value",
                     F.when(F.col("value").isNotNull(), cls).cast("int").alias("class"))


def normalize_indicators(spark: SparkSession, base_dir: str, states: Sequence[str] | None = None,
                         year: int = 2024) -> DataFrame:
    """Indicators scaled to 0-1, best at 1: catalog bounds, else the selected states' range."""
    st = state_frame(spark, base_dir, year, with_names=False)
    if states:
        st = st.filter(F.col("state").isin([s.strip().upper() for s in states]))
    long = long_form(st, ["state"], SCALED_INDICATORS)
    df = scaled(long, scale_frame(spark, list(SCALED_INDICATORS)))
    lower_better = F.col("higher_better") == F.lit(False)
    n = F.when(lower_better, 1 - F.col("n")).otherwise(F.col("n"))
    return df.select("state", "indicator", "value", clamp01(n).alias("norm"))


COMPARE_DEFAULT = ("seats", "ict", "iaf", "icon", "hhi")


def compare_states(spark: SparkSession, base_dir: str, states: Sequence[str] | None = None,
                   indicators: Sequence[str] = COMPARE_DEFAULT, sort: str = "state",
                   ascending: bool = True, limit: int | None = None, year: int = 2024) -> DataFrame:
    """Chosen states by chosen indicators, sorted with nulls last in both directions.

    Ties break by state ascending; ``position`` numbers the rows from 1 and a
    limit keeps the first rows (a top-k report, planned as a sorted take).
    """
    st = state_frame(spark, base_dir, year, with_names=False)
    if states:
        st = st.filter(F.col("state").isin([s.strip().upper() for s in states]))
    key = F.col(sort).asc_nulls_last() if ascending else F.col(sort).desc_nulls_last()
    order = [key] if sort == "state" else [key, F.col("state").asc()]
    w = Window.orderBy(*order)
    out = st.select(F.row_number().over(w).alias("position"), "state", *indicators)
    if limit is not None:
        out = out.filter(F.col("position") <= limit)
    return out


def _thousands(c) -> F.Column:
    return F.when(c.isNull(), F.lit("-")).otherwise(F.translate(F.format_number(c, 0), ",", "."))


def _decimals(c, places: int) -> F.Column:
    text = F.format_string(f"%.{places}f", rnd(c, places))
    return F.when(c.isNull(), F.lit("-")).otherwise(F.translate(text, ".", ","))


def format_report(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """Text columns for a printed report: dot thousands, catalog decimals, '-' for null."""
    st = state_frame(spark, base_dir, year, with_names=False)
    names = dimension(spark, base_dir, "states", ["state", "name"])
    df = st.join(names, "state", "left")
    cols = [F.col("state"), title_case("name").alias("name")]
    cols += [_thousands(F.col(c)).alias(c) for c in ("seats", "served", "unserved")]
    cols += [_decimals(F.col(c), REPORT_DECIMALS.get(c, 3)).alias(c)
             for c in ("ict", "equity", "hhi", "iaf", "icon")]
    return df.select(*cols)


def validation_checks(st: DataFrame, provenance: DataFrame, banned_word: str, key_state: str,
                      key_served: int | None, expected_total: int = 5570, tolerance: int = 2) -> DataFrame:
    """Publication checks as (check, observed, passed) rows, from one aggregate each.

    ``key_served`` None compares the key state's served count with itself
    (its computed value), which passes whenever the state is present.
    """
    text_cols = [f.name for f in st.schema.fields if isinstance(f.dataType, T.StringType)]
    arr_cols = [f.name for f in st.schema.fields
                if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StringType)]
    word = banned_word.lower()
    hits = [F.instr(F.lower(F.col(c)), word) > 0 for c in text_cols]
    hits += [F.exists(F.col(c), lambda x: F.instr(F.lower(x), word) > 0) for c in arr_cols]
    any_hit = F.lit(False)
    for h in hits:
        any_hit = any_hit | F.coalesce(h, F.lit(False))
    agg = st.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("seats") < 0).alias("bad_seats"),
        F.count_if(any_hit).alias("banned"),
        F.coalesce(F.sum("localities"), F.lit(0)).alias("total"),
        F.max(F.when(F.col("state") == key_state, F.col("served"))).alias("key_served"),
        F.count_if(F.col("state") == key_state).alias("key_rows"),
    ).withColumn("sources", provenance.agg(F.count("source")).scalar())
    expected = F.col("key_served") if key_served is None else F.lit(key_served)
    def check(name: str, observed: F.Column, passed: F.Column) -> F.Column:
        return F.struct(F.lit(name).alias("check"), observed.cast("string").alias("observed"),
                        passed.alias("passed"))

    checks = F.array(
        check("not_empty", F.col("rows"), F.col("rows") > 0),
        check("seats_valid", F.col("bad_seats"), F.col("bad_seats") == 0),
        check("banned_word", F.col("banned"), F.col("banned") == 0),
        check("key_value", F.col("key_served"),
              F.coalesce((F.col("key_rows") > 0) & (F.col("key_served") == expected), F.lit(False))),
        check("total_range", F.col("total"), F.abs(F.col("total") - expected_total) <= tolerance),
        check("sources_named", F.col("sources"), F.col("sources") > 0),
    )
    return agg.select(F.inline(checks))


def validate_table(spark: SparkSession, base_dir: str, banned_word: str = "test",
                   key_state: str | None = None, key_served: int | None = None,
                   year: int = 2024) -> DataFrame:
    """Publication checks on the state table for a year (see ``validation_checks``).

    The default key state is the first row of the state table, in file order.
    """
    st = state_frame(spark, base_dir, year)
    if key_state is None:
        key_state = (table(spark, base_dir, "states")
                     .select("state", F.col("_metadata.file_path").alias("_f"),
                             F.col("_metadata.row_index").alias("_i"))
                     .orderBy("_f", "_i").first()["state"])
    return validation_checks(st, table(spark, base_dir, "provenance"), banned_word, key_state,
                             key_served)


RECONCILED = ("ict", "equity", "iaf", "icon")


# The indices as the methodology states them, written out apart from the functions that the
# state table uses, so that a slip in either shows.
STATED_INDICES = {
    "ict": "rint(1e4D * stated) / 1e4D",
    "equity": "rint(1e4D * (1 - stated)) / 1e4D",
    "iaf": "rint(1e3D * (score + assessed_seats / nullif(seats, 0) + 1 - stated) / 3) / 10",
    "icon": "rint(10 * assisted / nullif(served, 0)) / 10",
}


def implied_indices(st: DataFrame) -> DataFrame:
    """The indices that a state table's published counts and scores imply, in long form."""
    scores = "array_compact(array(cc, enade, idd))"
    wide = (st.withColumn("stated", F.expr("capital_seats / nullif(seats, 0) / 2D + (localities - served) / nullif(localities, 0) / 2D"))
            .withColumn("score", F.expr(f"(aggregate({scores}, 0D, (a, b) -> a + b) / nullif(size({scores}), 0) - 1) / 4"))
            .select("state", *[F.expr(sql).alias(name) for name, sql in STATED_INDICES.items()]))
    return long_form(wide, ["state"], RECONCILED, value="expected")


def reconcile(computed: DataFrame, expected: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Expected rows joined to computed values; a missing value on either side fails."""
    comp = computed.select("state", "indicator", F.col("value").alias("computed"))
    df = expected.join(comp, ["state", "indicator"], "left")
    ok = F.abs(F.col("computed") - F.col("expected")) <= tolerance
    return df.select("state", "indicator", F.col("expected").cast("double"), "computed",
                     F.coalesce(ok, F.lit(False)).alias("passed"))


def reconcile_expected(spark: SparkSession, base_dir: str, expected: DataFrame | None = None,
                       tolerance: float = 0.05, year: int = 2024) -> DataFrame:
    """Compare the state table's indices with expected values per state and indicator.

    Without an ``expected`` table the expected values follow from the published counts and
    scores by the formulas in ``STATED_INDICES``, so a wrong index function fails.
    """
    st = state_frame(spark, base_dir, year, with_names=False)
    computed = long_form(st, ["state"], RECONCILED)
    if expected is None:
        expected = implied_indices(st)
    return reconcile(computed, expected, tolerance)


EXPORT_COLUMNS = ("state", "seats", "capital_seats", "served", "unserved", "ict", "iaf", "icon",
                  "equity", "hhi", "cr2", "cr10")


def plain_number(c: F.Column, dtype: T.DataType) -> F.Column:
    """Number as plain text with a point: integers without decimals, no exponent."""
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return c.cast("string")
    text = F.regexp_replace(c.cast("decimal(38,10)").cast("string"), "0+$", "")
    return F.regexp_replace(text, r"\.$", ".0")


def export_frame(st: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS) -> DataFrame:
    """The export columns of the state table as text, null kept as null."""
    types = {f.name: f.dataType for f in st.schema.fields}
    return st.select(*[c if c == "state" else plain_number(F.col(c), types[c]).alias(c) for c in columns])


def export_csv(spark: SparkSession, base_dir: str, year: int = 2024,
               single_state: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the state table's export columns as one semicolon CSV and read it back as text.

    The single-state variant adds the three scores. ``out_dir`` defaults to a
    fresh folder below the shared checkpoint folder.
    """
    st = state_frame(spark, base_dir, year, with_names=False)
    cols = list(EXPORT_COLUMNS)
    if single_state is not None:
        st = st.filter(F.col("state") == single_state.strip().upper())
        cols += ["cc", "enade", "idd"]
    path = out_dir or fresh_subdir(spark, "state-export")
    write_csv(export_frame(st, cols), path)
    return (spark.read.option("header", "true").option("sep", ";").option("encoding", "UTF-8")
            .option("inferSchema", "false").csv(path).select(*cols))


def write_csv(df: DataFrame, path: str) -> None:
    """One semicolon-separated UTF-8 file with a header line; nulls as empty fields.

    The export has one row per state, so a single writing task is bounded.
    """
    (df.coalesce(1).write.mode("errorifexists")
     .option("sep", ";").option("header", True).option("nullValue", "").option("emptyValue", "")
     .option("encoding", "UTF-8").csv(path))


def _state_reports_reference_sql(year: int = 2024) -> dict[str, str]:
    from terrastat.functions.sql_text import pharmacy_rows_sql, rnd_sql
    from terrastat.plans.state_indicators import _reference_sql

    st = f"({_reference_sql(year)})"
    mod = (f"(SELECT st AS state, sum(CASE WHEN trim(modality) = '1' THEN n_seats ELSE 0 END) AS onsite_seats, "
           f"sum(CASE WHEN trim(modality) = '2' THEN n_seats ELSE 0 END) AS distance_seats "
           f"FROM {pharmacy_rows_sql(year)} GROUP BY 1)")
    full = f"(SELECT s.*, m.onsite_seats, m.distance_seats FROM {st} s LEFT JOIN {mod} m USING (state))"

    def long(cols) -> str:
        casts = ", ".join(f"{c}::DOUBLE AS {c}" for c in cols)
        return (f"(UNPIVOT (SELECT state, {casts} FROM {st}) ON {', '.join(cols)} "
                f"INTO NAME indicator VALUE value)")

    def long_nulls(cols, src: str = st, value: str = "value") -> str:
        names = ", ".join(f"'{c}'" for c in cols)
        values = ", ".join(f"{c}::DOUBLE" for c in cols)
        return f"(SELECT state, unnest([{names}]) AS indicator, unnest([{values}]) AS {value} FROM {src})"

    catalog = ", ".join(
        f"('{k}', {'NULL' if lo is None else lo}, {'NULL' if hi is None else hi}, "
        f"{'NULL' if hb is None else str(hb).upper()})" for k, (lo, hi, hb) in SCALE.items())
    scaled_rows = f"""
(SELECT l.state, l.indicator, l.value, c.lo, c.hi, c.hb, r.mn, r.mx
 FROM {long_nulls(list(SCALED_INDICATORS))} l
 JOIN (VALUES {catalog}) c(indicator, lo, hi, hb) USING (indicator)
 JOIN (SELECT indicator, min(value) AS mn, max(value) AS mx
       FROM {long_nulls(list(SCALED_INDICATORS))} GROUP BY 1) r USING (indicator))"""
    clamp = "(CASE WHEN {x} < 0 THEN 0.0 WHEN {x} > 1 THEN 1.0 ELSE {x} END)"
    bounded_n = clamp.format(x="((value - lo) / (hi - lo))")
    range_n = "(CASE WHEN mx = mn THEN 0.5 ELSE (value - mn) / (mx - mn) END)"

    def cls(n: str) -> str:
        return f"(CASE WHEN coalesce(hb, false) THEN 1 - {n} ELSE {n} END)"

    cats = ", ".join(f"('{k}', '{c}')" for k, c in AVAILABILITY_CATEGORIES)

    def title(x: str) -> str:
        words = "list_transform(string_split(p, ' '), lambda w: upper(w[1]) || w[2:])"
        return (f"array_to_string(list_transform(string_split(lower({x}), '-'), "
                f"lambda p: array_to_string({words}, ' ')), '-')")

    def dec(x: str, places: int) -> str:
        return f"coalesce(replace(printf('%.{places}f', {rnd_sql(x, places)}), '.', ','), '-')"

    def thousands(x: str) -> str:
        return f"coalesce(replace(format('{{:,}}', {x}), ',', '.'), '-')"

    rules = [
        ("S", "S1", "ict < 0.5"), ("S", "S2", "iaf >= 40"), ("S", "S3", "hhi < 0.15"),
        ("S", "S4", "served::DOUBLE / nullif(localities, 0) >= 0.3"), ("S", "S5", "idd >= 2.7"),
        ("W", "W1", "ict >= 0.75"), ("W", "W2", "iaf < 25"), ("W", "W3", "unserved > 0"),
        ("W", "W4", "hhi >= 0.25"), ("W", "W5", "idd < 2.0"),
        ("W", "W6", "100.0 * distance_seats / nullif(seats, 0) >= 70"),
        ("O", "O1", "TRUE"), ("O", "O2", "icon > 5"), ("O", "O3", "TRUE"), ("O", "O4", "iaf < 50"),
        ("T", "T1", "ict >= 0.7"), ("T", "T2", "TRUE"), ("T", "T3", "hhi >= 0.2"),
    ]
    fired = " UNION ALL ".join(
        f"SELECT state, '{q}' AS quadrant, '{r}' AS rule, {i} AS ord FROM {full} WHERE coalesce({c}, false)"
        for i, (q, r, c) in enumerate(rules))
    fallback = " UNION ALL ".join(
        f"SELECT state, '{q}', '{q}0', 100 FROM {full} s WHERE NOT EXISTS "
        f"(SELECT 1 FROM f WHERE f.state = s.state AND f.quadrant = '{q}')" for q in ("S", "W"))
    miss = []
    for idx, inputs in (("ict", ["seats!", "capital_seats", "localities!", "served!"]),
                        ("iaf", ["scores", "assessed_seats", "seats!", "ict"]),
                        ("icon", ["assisted", "served!"])):
        for inp in inputs:
            name = inp.rstrip("!")
            if name == "scores":
                cond = "cc IS NULL AND enade IS NULL AND idd IS NULL"
            elif inp.endswith("!"):
                cond = f"({name} IS NULL OR {name} = 0)"
            else:
                cond = f"{name} IS NULL"
            miss.append(f"SELECT state, '{idx}' AS index_name, '{name}' AS missing_input FROM {st} "
                        f"WHERE {idx} IS NULL AND {cond}")
    implied = (f"(SELECT state, {rnd_sql('ri', 4)} AS ict, {rnd_sql('1 - ri', 4)} AS equity, "
               f"{rnd_sql('100 * (q + assessed_seats::DOUBLE / nullif(seats, 0) + (1 - ri)) / 3', 1)} AS iaf, "
               f"{rnd_sql('assisted::DOUBLE / nullif(served, 0)', 1)} AS icon FROM "
               f"(SELECT *, (capital_seats::DOUBLE / nullif(seats, 0)) / 2 "
               f"+ (1 - served::DOUBLE / nullif(localities, 0)) / 2 AS ri, "
               f"(SELECT avg((s - 1) / 4) FROM (SELECT unnest([cc, enade, idd]) AS s) WHERE s IS NOT NULL) AS q "
               f"FROM {st}))")

    def plain(x: str) -> str:
        return f"CAST({x} AS VARCHAR)"

    validate = f"""
WITH s AS (SELECT * FROM {st}),
a AS (SELECT count(*) AS n_rows, count(*) FILTER (WHERE seats < 0) AS bad_seats,
             count(*) FILTER (WHERE coalesce(contains(lower(state), 'test'), false)
                              OR coalesce(list_bool_or(list_transform(served_names,
                                                       lambda x: coalesce(contains(lower(x), 'test'), false))), false))
               AS banned,
             coalesce(sum(localities), 0) AS total,
             max(served) FILTER (WHERE state = (SELECT state FROM states LIMIT 1)) AS key_served,
             count(*) FILTER (WHERE state = (SELECT state FROM states LIMIT 1)) AS key_rows
      FROM s),
p AS (SELECT count(source) AS sources FROM provenance)
SELECT * FROM (VALUES ('not_empty', 0), ('seats_valid', 1), ('banned_word', 2), ('key_value', 3),
                      ('total_range', 4), ('sources_named', 5)) c(check_name, k), a, p
"""
    validate = f"""
SELECT check_name AS "check",
       CASE k WHEN 0 THEN n_rows::VARCHAR WHEN 1 THEN bad_seats::VARCHAR WHEN 2 THEN banned::VARCHAR
              WHEN 3 THEN key_served::VARCHAR WHEN 4 THEN total::VARCHAR ELSE sources::VARCHAR END AS observed,
       CASE k WHEN 0 THEN n_rows > 0 WHEN 1 THEN bad_seats = 0 WHEN 2 THEN banned = 0
              WHEN 3 THEN key_rows > 0 AND key_served IS NOT NULL WHEN 4 THEN abs(total - 5570) <= 2
              ELSE sources > 0 END AS passed
FROM ({validate})"""
    return {
        "validate_table": validate,
        "build_national_summary": f"""
WITH t AS (SELECT coalesce(sum(seats), 0) AS seats, coalesce(sum(onsite_seats), 0) AS onsite_seats,
                  coalesce(sum(distance_seats), 0) AS distance_seats, coalesce(sum(served), 0) AS served,
                  coalesce(sum(unserved), 0) AS unserved, coalesce(sum(localities), 0) AS localities,
                  coalesce(sum(providers), 0) AS provider_state_pairs FROM {full}),
p AS (SELECT coalesce(sum(population), 0) AS population FROM states),
c AS (SELECT *, CASE WHEN onsite_seats + distance_seats <> 0 THEN onsite_seats + distance_seats
                     ELSE seats END AS combined_seats FROM t, p)
SELECT seats, onsite_seats, distance_seats, combined_seats, served, unserved, localities,
       provider_state_pairs, population,
       CASE WHEN population <> 0 THEN {rnd_sql('100000.0 * combined_seats / population', 1)} END AS seats_per_100k,
       CASE WHEN combined_seats <> 0 THEN {rnd_sql('100.0 * distance_seats / combined_seats', 1)}
            ELSE 0.0 END AS distance_pct
FROM c""",
        "indicator_centres": f"""
SELECT indicator, count(value) AS n, median(value) AS median, avg(value) AS mean
FROM {long_nulls(list(CENTRE_INDICATORS))} GROUP BY indicator""",
        "macro_region_context": f"""
WITH o AS (SELECT upper(trim(state)) AS state, count(*) AS n FROM programme_outlets GROUP BY 1),
r AS (SELECT s.macro_region, coalesce(sum(s.population), 0) AS population,
             coalesce(sum(t.seats), 0) AS seats, coalesce(sum(o.n), 0) AS outlets
      FROM states s LEFT JOIN {st} t USING (state) LEFT JOIN o USING (state) GROUP BY 1)
SELECT macro_region, population, seats, outlets,
       CASE WHEN population <> 0 THEN {rnd_sql('100000.0 * seats / population', 1)} END AS seats_per_100k,
       CASE WHEN population <> 0 THEN {rnd_sql('100000.0 * outlets / population', 1)} END AS outlets_per_100k,
       CASE WHEN outlets <> 0 THEN {rnd_sql('seats::DOUBLE / outlets', 2)} END AS seats_per_outlet,
       row_number() OVER (ORDER BY seats DESC, macro_region) AS position
FROM r""",
        "missing_source_report": " UNION ".join(miss),
        "indicator_availability": f"""
SELECT c.indicator, c.category, count(l.value) AS n, count(l.value) > 0 AS available
FROM (VALUES {cats}) c(indicator, category)
LEFT JOIN {long([k for k, _ in AVAILABILITY_CATEGORIES])} l USING (indicator)
GROUP BY c.indicator, c.category""",
        "unserved_coverage": f"""
SELECT state, CASE WHEN assisted IS NOT NULL AND unserved IS NOT NULL AND unserved <> 0 THEN
  {rnd_sql("least(1.0, greatest(0, assisted - coalesce(served, 0))::DOUBLE / unserved)", 3)} END AS icon_unserved
FROM {st}""",
        "scale_classes": f"""
SELECT state, indicator, value,
       CASE WHEN value IS NULL THEN NULL
            WHEN lo IS NOT NULL AND hi IS NOT NULL THEN least(8, floor(9 * {cls(bounded_n)}))
            ELSE least(6, floor(7 * {cls(range_n)})) END::INTEGER AS class
FROM {scaled_rows}""",
        "normalize_indicators": f"""
SELECT state, indicator, value,
       CASE WHEN value IS NULL THEN NULL ELSE {clamp.format(x='''(CASE WHEN hb = false THEN 1 - n ELSE n END)''')} END AS norm
FROM (SELECT *, CASE WHEN lo IS NOT NULL AND hi IS NOT NULL THEN (value - lo) / (hi - lo)
                     ELSE {range_n} END AS n FROM {scaled_rows})""",
        "compare_states": f"""
SELECT row_number() OVER (ORDER BY state)::INTEGER AS position, state, seats, ict, iaf, icon, hhi FROM {st}""",
        "format_report": f"""
SELECT t.state, {title('n.name')} AS name, {thousands('seats')} AS seats, {thousands('served')} AS served,
       {thousands('unserved')} AS unserved, {dec('ict', 3)} AS ict, {dec('equity', 3)} AS equity,
       {dec('hhi', 4)} AS hhi, {dec('iaf', 1)} AS iaf, {dec('icon', 1)} AS icon
FROM {st} t LEFT JOIN states n USING (state)""",
        "export_csv": f"""
SELECT state, {', '.join(f'{plain(c)} AS {c}' for c in EXPORT_COLUMNS[1:])} FROM {st}""",
        "swot_findings": f"""
WITH f AS ({fired})
SELECT state, quadrant, rule, row_number() OVER (PARTITION BY state, quadrant ORDER BY ord)::INTEGER AS position
FROM (SELECT * FROM f UNION ALL {fallback})""",
        "reconcile_expected": f"""
WITH c AS {long_nulls(list(RECONCILED), st, "computed")},
e AS {long_nulls(list(RECONCILED), implied, "expected")}
SELECT e.state, e.indicator, e.expected, c.computed,
       coalesce(abs(c.computed - e.expected) <= 0.05, false) AS passed
FROM e LEFT JOIN c USING (state, indicator)""",
    }


# Reference SQL (DuckDB) of the state-table reports for 2024, over views named as the tables.
STATE_REPORTS_SQL = retyped(_state_reports_reference_sql(2024), {
    "build_national_summary": {c: "BIGINT" for c in ("seats", "onsite_seats", "distance_seats", "combined_seats",
                                                 "served", "unserved", "localities", "provider_state_pairs",
                                                 "population")},
    "macro_region_context": {"population": "BIGINT", "seats": "BIGINT", "outlets": "BIGINT",
                             "position": "INTEGER"},
    "compare_states": {"seats": "BIGINT"},
})
