"""Properties: parsing against a plain-Python parser, and results independent of partitioning."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from terrastat.functions.numbers import count_value, decimal_comma
from terrastat.plans.state_indicators import refresh_state_indicators

DECIMAL = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$")


def python_count(text):
    if text is None:
        return 0
    t = text.strip(" ")
    if not DECIMAL.match(t):
        return 0
    whole = re.match(r"^[+-]?[0-9]*", t).group(0)
    try:
        return int(whole)
    except ValueError:
        return 0


def python_decimal_comma(text):
    if text is None:
        return None
    t = text.strip(" ").replace(",", ".")
    return float(t) if DECIMAL.match(t) else None


def random_texts(n=600, seed=17):
    rng = random.Random(seed)
    alphabet = "0123456789.,-+ aSCn/"
    out = [None, "", " ", ".", "-", "+.", "1.", ".5", "007", "12.7", "1.200", " 40 "]
    for _ in range(n):
        out.append("".join(rng.choice(alphabet) for _ in range(rng.randint(0, 7))))
    return out


def test_count_and_decimal_parsing_match_python(spark):
    texts = random_texts()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.c, r.d) for r in df.select("i", count_value("t").alias("c"), decimal_comma("t").alias("d")).collect()}
    for i, t in enumerate(texts):
        c, d = got[i]
        assert c == python_count(t), t
        want = python_decimal_comma(t)
        assert (d is None and want is None) or abs(d - want) < 1e-12, t


def test_state_table_independent_of_partitioning(spark, sf01):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in refresh_state_indicators(spark, sf01).drop("served_names").collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(tuple(r) for r in refresh_state_indicators(spark, sf01).drop("served_names").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
