"""Territorial, adequacy and assistance indices as Column arithmetic.

Every index is null when an input is null or a denominator is zero: a missing
source is never turned into a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ict(capital_seats: Column, seats: Column, served: Column, localities: Column) -> Column:
    """Territorial concentration: half the capital's seat share plus half the unserved share.

    ``capital_seats / (2 seats) + (1 - served / localities) / 2``.
    """
    cap_share = F.when(seats != 0, capital_seats.cast("double") / seats.cast("double"))
    served_share = F.when(localities != 0, served.cast("double") / localities.cast("double"))
    return cap_share / 2 + (1 - served_share) / 2


def score_quality(*scores: Column) -> Column:
    """Mean of ``(score - 1) / 4`` over the non-null scores; null when all are null."""
    arr = F.array_compact(F.array(*[(s - 1) / 4 for s in scores]))
    n = F.size(arr)
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(n > 0, total / n)


def iaf(quality: Column, assessed_seats: Column, seats: Column, equity: Column) -> Column:
    """Adequacy index ``100 (Q + assessed / seats + equity) / 3`` from unrounded inputs."""
    coverage = F.when(seats != 0, assessed_seats.cast("double") / seats.cast("double"))
    return 100 * (quality + coverage + equity) / 3


def icon(assisted: Column, served: Column) -> Column:
    """Assisted localities per served locality; may exceed 1."""
    return F.when(served != 0, assisted.cast("double") / served.cast("double"))


def unserved_coverage(assisted: Column, served: Column, unserved: Column) -> Column:
    """``min(1, max(0, assisted - served) / unserved)``; null served counts as 0.

    Null when assisted or unserved is null, or unserved is 0. The explicit guard
    keeps ``least``/``greatest`` (which skip nulls) from inventing a value.
    """
    beyond = assisted - F.coalesce(served, F.lit(0))
    share = F.when(beyond > 0, beyond).otherwise(0).cast("double") / unserved.cast("double")
    return F.when(assisted.isNotNull() & unserved.isNotNull() & (unserved != 0),
                  F.when(share > 1, F.lit(1.0)).otherwise(share))
