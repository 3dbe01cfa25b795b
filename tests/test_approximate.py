"""Approximate jobs against exact answers computed by DuckDB over the same tables."""

from __future__ import annotations

import math

from terrastat.functions.sql_text import fold_sql, pharmacy_rows_sql
from terrastat.plans import supply_reports
from tests.oracle import duck


def test_served_estimates_within_bounds(spark, sf01):
    exact_sql = (f"SELECT {fold_sql('state')} AS state, year, count(DISTINCT {fold_sql('locality')}) AS n "
                 f"FROM course_offers WHERE instr({fold_sql('label')}, 'FARMACIA') > 0 "
                 f"AND {fold_sql('state')} IN (SELECT state FROM states) GROUP BY 1, 2")
    exact = {(s, y): n for s, y, n in duck(sf01).execute(exact_sql).fetchall()}
    got = {(r.state, r.year): r.served_approx for r in supply_reports.approx_served_localities(spark, sf01).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - n) / n for k, n in exact.items() if n > 0]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_are_present_values_near_exact_ranks(spark, sf01):
    con = duck(sf01)
    seats = {}
    for state, v in con.execute(f"SELECT st, n_seats FROM {pharmacy_rows_sql(2024)}").fetchall():
        seats.setdefault(state, []).append(v)
    rows = supply_reports.approx_seat_quantiles(spark, sf01).collect()
    assert {r.state for r in rows} == set(seats)
    for r in rows:
        values = sorted(seats[r.state])
        n = len(values)
        assert r.n == n
        tol = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and any(abs(k - target) <= tol for k in ranks), (r.state, q, got)
