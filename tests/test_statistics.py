"""Statistics on small made-up tables: worked examples, laws and brute-force checks."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

X = [1.0, 2.0, 3.0, 4.0, 5.0]
Y = [2.0, 4.0, 5.0, 4.0, 5.0]


def pairs(spark, xs, ys, grp="g"):
    rows = [(grp, "x", "y", x, y) for x, y in zip(xs, ys)]
    return spark.createDataFrame(rows, "grp string, x string, y string, xv double, yv double")


def test_positions_match_row_number_with_a_hot_group(spark):
    from pyspark.sql import Window

    from terrastat.operators.ranking import positions

    rng = np.random.default_rng(5)
    n = 3000
    groups = np.where(rng.random(n) < 0.6, "hot", rng.choice(["a", "b", "c"], n))
    pdf = pd.DataFrame({"g": groups, "v": rng.integers(0, 50, n), "id": range(n)})
    df = spark.createDataFrame(pdf)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = positions(df, ["g"], order, partitions=7).select("id", "position")
    want = df.select("id", F.row_number().over(Window.partitionBy("g").orderBy(*order)).alias("position"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_positions_of_many_wide_rows(spark, coalesce):
    """A group with a third of a million rows, null groups, and a column that only the result needs."""
    from pyspark.sql import Window

    from terrastat.operators.ranking import positions

    df = spark.range(1_000_000).select(
        "id", F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 7 > 0, (F.col("id") % 1000).cast("string")).alias("g"),
        (F.xxhash64("id") % 50).alias("v"), F.repeat(F.lit("x"), F.lit(40)).alias("wide"))
    order = [F.col("v").desc(), F.col("id").asc()]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        got = positions(df, ["g"], order).select("id", "position", F.length("wide").alias("n"))
        want = df.select("id", F.row_number().over(Window.partitionBy("g").orderBy(*order)).alias("position"), F.lit(40).alias("n"))
        digest = [F.count("*"), F.sum("n"), F.sum(F.xxhash64("id", "position").cast("decimal(20,0)"))]
        assert got.agg(*digest).first() == want.agg(*digest).first()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
