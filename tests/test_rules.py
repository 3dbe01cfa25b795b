"""Column rules: folding, count coercion, codes, indices and the published golden case."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from terrastat.functions.numbers import count_value, decimal_comma, rnd
from terrastat.functions.text import code_key, fold, slug, title_case
from terrastat.operators import indices
from terrastat.plans import state_reports


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first().o


def test_fold_composed_and_decomposed(spark):
    composed = "  São Conceição  "
    decomposed = unicodedata.normalize("NFD", composed)
    assert one(spark, fold, composed) == "SAO CONCEICAO"
    assert one(spark, fold, decomposed) == "SAO CONCEICAO"
    assert one(spark, fold, None) is None


@pytest.mark.parametrize("text,want", [
    ("12.7", 12), ("1.200", 1), (" 40", 40), ("-5.9", -5), ("", 0), ("abc", 0), ("-", 0),
    ("n/a", 0), (None, 0), ("nan", 0), ("1d", 0), ("Infinity", 0), (".5", 0),
])
def test_count_value(spark, text, want):
    assert one(spark, count_value, text) == want


@pytest.mark.parametrize("text,want", [("3,45", 3.45), ("SC", None), ("", None), (" 2,0 ", 2.0), (None, None)])
def test_decimal_comma(spark, text, want):
    assert one(spark, decimal_comma, text) == want


@pytest.mark.parametrize("text,want", [("5210010.0", "5210010"), ("12345", "0012345"), ("123456789", "123456789"),
                                       (None, None)])
def test_code_key(spark, text, want):
    assert one(spark, code_key, text) == want


def test_slug_and_title_case(spark):
    assert one(spark, slug, "SAO JOAO D/OESTE") == "SAO_JOAO_D-OESTE"
    assert one(spark, title_case, "MATO GROSSO DO SUL-NORTE") == "Mato Grosso Do Sul-Norte"


def test_half_even_rounding(spark):
    assert one(spark, lambda c: rnd(c, 1), 0.25, "double") == 0.2
    assert one(spark, lambda c: rnd(c, 1), 0.35, "double") == 0.4


def test_golden_state_indices(spark):
    # Made-up state from the published self-test: seats 5000, capital 3807, 246
    # localities, 20 served, scores 2.0 / 1.84 / 1.68, 2500 assessed, 226 assisted.
    df = spark.createDataFrame(
        [(5000, 3807, 246, 20, 2.0, 1.84, 1.68, 2500, 226)],
        "seats long, cap long, locs long, served long, cc double, enade double, idd double, "
        "assessed long, assisted long")
    c = F.col
    raw = indices.ict(c("cap"), c("seats"), c("served"), c("locs"))
    q = indices.score_quality(c("cc"), c("enade"), c("idd"))
    r = df.select(rnd(raw, 4).alias("ict"), rnd(1 - raw, 4).alias("equity"),
                  rnd(indices.iaf(q, c("assessed"), c("seats"), 1 - raw), 1).alias("iaf"),
                  rnd(indices.icon(c("assisted"), c("served")), 1).alias("icon")).first()
    assert r.ict == pytest.approx(0.840, abs=0.0005)
    assert r.equity == pytest.approx(0.16, abs=0.0005)
    assert r.iaf == pytest.approx(29.0, abs=0.05)
    assert r.icon == pytest.approx(11.3, abs=0.05)


def test_indices_stay_null_without_sources(spark):
    df = spark.createDataFrame([(None, 0, None, 5, 0)], "assisted long, served long, cc double, unserved long, seats long")
    c = F.col
    r = df.select(indices.icon(c("assisted"), c("served")).alias("icon"),
                  indices.score_quality(c("cc")).alias("q"),
                  indices.unserved_coverage(c("assisted"), c("served"), c("unserved")).alias("cov")).first()
    assert r.icon is None and r.q is None and r.cov is None


def test_unserved_coverage_caps_at_one(spark):
    df = spark.createDataFrame([(50, None, 10), (5, 8, 10)], "assisted long, served long, unserved long")
    got = [r.v for r in df.select(indices.unserved_coverage(F.col("assisted"), F.col("served"),
                                                           F.col("unserved")).alias("v")).collect()]
    assert got == [1.0, 0.0]


def test_reconciliation_finds_a_wrong_formula(spark, sf0001, monkeypatch):
    assert state_reports.reconcile_expected(spark, sf0001).filter("NOT passed AND expected IS NOT NULL").isEmpty()
    monkeypatch.setattr(indices, "icon", lambda assisted, served: 2 * assisted + served)
    failed = state_reports.reconcile_expected(spark, sf0001).filter("NOT passed AND expected IS NOT NULL").collect()
    assert {r.indicator for r in failed} == {"icon"}


def test_stated_indices_of_the_published_example(spark):
    # The made-up state from the published self-test.
    row = [("AA", 5000, 3807, 246, 20, 2.0, 1.84, 1.68, 2500, 226)]
    st = spark.createDataFrame(row, "state string, seats long, capital_seats long, localities long, served long, "
                                    "cc double, enade double, idd double, assessed_seats long, assisted long")
    got = {r.indicator: r.expected for r in state_reports.implied_indices(st).collect()}
    assert got == pytest.approx({"ict": 0.84, "equity": 0.16, "iaf": 29.0, "icon": 11.3}, abs=1e-3)
