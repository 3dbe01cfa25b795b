"""Long-form helpers over wide indicator tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def long_form(df: DataFrame, ids: Sequence[str], indicators: Sequence[str],
              name: str = "indicator", value: str = "value") -> DataFrame:
    """Unpivot ``indicators`` into (ids..., indicator, value) rows with double values.

    Nulls are kept as rows with a null value.
    """
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in indicators])
    return cast.unpivot(list(ids), list(indicators), name, value)


def order_index(name: str, keys: Sequence[str]) -> F.Column:
    """Position (from 1) of ``name``'s value in ``keys``; null when absent."""
    expr = F.lit(None).cast("int")
    for i, k in reversed(list(enumerate(keys, start=1))):
        expr = F.when(F.col(name) == F.lit(k), F.lit(i)).otherwise(expr)
    return expr
