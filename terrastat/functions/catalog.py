"""Indicator catalog: bounds, direction, decimals, category and band cut-offs.

These values define how published indicators are scaled, classed, formatted and
compared; they must stay equal to the published definitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class Indicator:
    key: str
    category: str | None = None
    lo: float | None = None          # lower catalog bound
    hi: float | None = None          # upper catalog bound
    higher_better: bool | None = None  # None: no direction
    decimals: int = 3                 # display decimals


# Catalog bounds and directions of the state indicators.
# Lower is better: ict, both HHIs, cr2, cr10 (0-1); distance % (0-100); unserved (no bounds).
# Higher is better: equity, unserved coverage (0-1); iaf and faculty shares (0-100);
# icon (0-15); completion (0-20); idd, cpc, cc, enade (0-5); ratings (1-6).
CATALOG: tuple[Indicator, ...] = (
    Indicator("seats", "supply", decimals=0),
    Indicator("served", "territory", decimals=0),
    Indicator("unserved", "territory", higher_better=False, decimals=0),
    Indicator("providers", "supply", decimals=0),
    Indicator("hhi", "concentration", 0.0, 1.0, False, 4),
    Indicator("owner_hhi", "concentration", 0.0, 1.0, False, 4),
    Indicator("cr2", "concentration", 0.0, 1.0, False, 4),
    Indicator("cr10", "concentration", 0.0, 1.0, False, 4),
    Indicator("ict", "territory", 0.0, 1.0, False, 3),
    Indicator("equity", "territory", 0.0, 1.0, True, 3),
    Indicator("icon_unserved", "assistance", 0.0, 1.0, True, 3),
    Indicator("iaf", "quality", 0.0, 100.0, True, 1),
    Indicator("pct_masters", "faculty", 0.0, 100.0, True, 1),
    Indicator("pct_doctorate", "faculty", 0.0, 100.0, True, 1),
    Indicator("pct_contract", "faculty", 0.0, 100.0, True, 1),
    Indicator("icon", "assistance", 0.0, 15.0, True, 1),
    Indicator("completion_pct", "students", 0.0, 20.0, True, 1),
    Indicator("distance_pct", "supply", 0.0, 100.0, False, 1),
    Indicator("idd", "quality", 0.0, 5.0, True, 2),
    Indicator("cpc", "quality", 0.0, 5.0, True, 2),
    Indicator("cc", "quality", 0.0, 5.0, True, 2),
    Indicator("enade", "quality", 0.0, 5.0, True, 2),
    Indicator("teaching", "ratings", 1.0, 6.0, True, 2),
    Indicator("infrastructure", "ratings", 1.0, 6.0, True, 2),
    Indicator("opportunity", "ratings", 1.0, 6.0, True, 2),
)

BY_KEY = {i.key: i for i in CATALOG}

# Availability categories of the published state indicators.
AVAILABILITY_CATEGORIES: tuple[tuple[str, str], ...] = (
    ("hhi", "concentration"), ("cr2", "concentration"), ("cr10", "concentration"),
    ("ict", "territory"), ("equity", "territory"), ("served", "territory"),
    ("unserved", "territory"),
    ("cc", "quality"), ("enade", "quality"), ("idd", "quality"), ("iaf", "quality"),
    ("icon", "assistance"),
)

# Band cut-offs per indicator: (good test, critical test), each (operator, value)
# or None. Critical is checked first, then good, otherwise the band is middle.
BANDS: dict[str, tuple[tuple[str, float] | None, tuple[str, float] | None]] = {
    "ict": (("<", 0.5), (">=", 0.75)),
    "iaf": ((">=", 40.0), ("<", 25.0)),
    "distance_pct": (None, (">=", 70.0)),
    "completion_pct": (None, ("<", 9.0)),
    "owner_hhi": (None, (">=", 0.25)),
    "idd": ((">=", 2.7), ("<", 2.0)),
    "pct_doctorate": ((">=", 60.0), ("<", 40.0)),
    "pct_masters": ((">=", 90.0), None),
    "pct_contract": ((">=", 90.0), None),
    "teaching": ((">=", 5.4), ("<", 5.0)),
    "infrastructure": ((">=", 5.3), ("<", 4.8)),
    "opportunity": ((">=", 5.0), ("<", 4.4)),
}

# Scaling catalog of the map classes and comparison table: key -> (lo, hi, higher_better).
SCALE: dict[str, tuple[float | None, float | None, bool | None]] = {
    "ict": (0.0, 1.0, False),
    "hhi": (0.0, 1.0, False),
    "cr2": (0.0, 1.0, False),
    "cr10": (0.0, 1.0, False),
    "equity": (0.0, 1.0, True),
    "iaf": (0.0, 100.0, True),
    "icon": (0.0, 15.0, True),
    "seats": (None, None, None),
    "served": (None, None, None),
    "unserved": (None, None, False),
}

# Display decimals of report columns; any other indicator uses 3.
REPORT_DECIMALS = {"ict": 3, "equity": 3, "hhi": 4, "iaf": 1, "icon": 1}


def catalog_frame(spark: SparkSession) -> DataFrame:
    """The catalog as a small DataFrame (broadcast-sized: one row per indicator)."""
    schema = T.StructType([
        T.StructField("indicator", T.StringType(), False),
        T.StructField("category", T.StringType()),
        T.StructField("lo", T.DoubleType()),
        T.StructField("hi", T.DoubleType()),
        T.StructField("higher_better", T.BooleanType()),
        T.StructField("decimals", T.IntegerType()),
    ])
    rows = [(i.key, i.category, i.lo, i.hi, i.higher_better, i.decimals) for i in CATALOG]
    return spark.createDataFrame(rows, schema)


def scale_frame(spark: SparkSession, keys: list[str] | None = None) -> DataFrame:
    """Scaling bounds and directions as a small DataFrame."""
    schema = T.StructType([
        T.StructField("indicator", T.StringType(), False),
        T.StructField("lo", T.DoubleType()),
        T.StructField("hi", T.DoubleType()),
        T.StructField("higher_better", T.BooleanType()),
    ])
    chosen = keys or list(SCALE)
    rows = [(k, *SCALE.get(k, (None, None, None))) for k in chosen]
    return spark.createDataFrame(rows, schema)
