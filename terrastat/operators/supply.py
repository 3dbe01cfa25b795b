"""Supply aggregates per state and per locality over current product rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrastat.functions.numbers import rnd
from terrastat.functions.text import code_key

# grouping_id values of the three grouping sets over (groups..., provider, locality):
# the id has one bit per non-grouped column, provider before locality.
_BY_PROVIDER, _BY_LOCALITY, _BY_GROUP = 1, 2, 3


def state_supply(rows: DataFrame, states: DataFrame | None, with_names: bool = True,
                 groups: Sequence[str] = ("state",), top: Sequence[int] = (2, 10)) -> DataFrame:
    """Seats, capital seats, served localities, providers and concentration per group.

    ``rows`` are current product rows from ``pharmacy_rows`` (folded ``state``,
    ``locality_key``, ``provider_key`` and bigint counts). ``states`` carries
    ``state`` and ``localities`` (``None`` skips the locality columns).

    One pass: a grouping-sets aggregate computes, in a single shuffle of the rows,
    the per-provider seats, the per-locality presence and the group totals. A
    window per group then ranks providers (its partitions hold one row per
    provider and locality of a group, bounded by the dimensions, not by the data)
    and a last aggregate folds everything into one row per group.

    Zero-seat rows count as service and as providers; null names and providers
    are never counted. ``hhi`` and ``cr<n>`` (share of the n largest providers)
    are over rows with a provider, r4, null when those seats sum to 0.
    """
    groups = list(groups)
    seats = F.col("seats")
    cells = rows.groupingSets(
        [[*groups, "provider_key"], [*groups, "locality_key"], groups],
        *groups, "provider_key", "locality_key",
    ).agg(
        F.grouping_id().alias("_gid"),
        F.sum(seats).alias("_v"),
        F.sum(F.when(F.trim(F.col("is_capital")) == "1", seats).otherwise(0)).alias("_cap"),
        F.sum(F.when(F.trim(F.col("modality")) == "1", seats).otherwise(0)).alias("_on"),
        F.sum(F.when(F.trim(F.col("modality")) == "2", seats).otherwise(0)).alias("_dist"),
    )
    is_firm = (F.col("_gid") == _BY_PROVIDER) & F.col("provider_key").isNotNull()
    is_place = (F.col("_gid") == _BY_LOCALITY) & F.col("locality_key").isNotNull()
    is_total = F.col("_gid") == _BY_GROUP
    w = Window.partitionBy(*groups).orderBy(F.when(is_firm, 0).otherwise(1), F.col("_v").desc())
    ranked = cells.withColumn("_rk", F.row_number().over(w))

    firm_total = F.sum(F.when(is_firm, F.col("_v")))
    aggs = [
        F.sum(F.when(is_total, F.col("_v"))).alias("seats"),
        F.sum(F.when(is_total, F.col("_cap"))).alias("capital_seats"),
        F.count(F.when(is_place, F.lit(1))).alias("served"),
        F.count(F.when(is_firm, F.lit(1))).alias("providers"),
        F.sum(F.when(is_total, F.col("_on"))).alias("onsite_seats"),
        F.sum(F.when(is_total, F.col("_dist"))).alias("distance_seats"),
        F.when(firm_total != 0,
               F.sum(F.when(is_firm, F.col("_v").cast("double") * F.col("_v")))
               / (firm_total.cast("double") * firm_total.cast("double"))).alias("hhi"),
    ]
    for n in top:
        aggs.append(F.when(firm_total != 0,
                           F.sum(F.when(is_firm & (F.col("_rk") <= n), F.col("_v"))).cast("double")
                           / firm_total.cast("double")).alias(f"cr{n}"))
    if with_names:
        aggs.append(F.sort_array(F.collect_list(F.when(is_place, F.col("locality_key"))))
                    .alias("served_names"))
    out = ranked.groupBy(*groups).agg(*aggs)
    out = out.withColumns({c: rnd(c, 4) for c in ["hhi", *[f"cr{n}" for n in top]]})
    if states is None:
        return out
    return (out.join(states.select("state", "localities"), "state", "left")
            .withColumn("unserved", F.col("localities") - F.col("served")))


def locality_supply(rows: DataFrame) -> DataFrame:
    """Per (state, folded name): seats by modality, students, courses and providers.

    Rows with a null locality are dropped. The displayed name is the smallest raw
    spelling and the code the smallest normalised 7-digit code, so case and accent
    variants of one name merge deterministically.
    """
    seats = F.col("seats")
    return (rows.filter(F.col("locality").isNotNull())
            .groupBy(F.col("state"), F.col("locality_key").alias("name_key"))
            .agg(
                F.min("locality").alias("locality"),
                F.min(code_key("locality_code")).alias("locality_code"),
                F.sum(seats).alias("seats"),
                F.sum(F.when(F.trim(F.col("modality")) == "1", seats).otherwise(0)).alias("onsite_seats"),
                F.sum(F.when(F.trim(F.col("modality")) == "2", seats).otherwise(0)).alias("distance_seats"),
                F.sum("enrolled").alias("enrolled"),
                F.sum("entrants").alias("entrants"),
                F.sum("graduates").alias("graduates"),
                F.count(F.lit(1)).alias("n_courses"),
                F.count_distinct("provider_key").alias("providers"),
            ))
