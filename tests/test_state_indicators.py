from terrastat.plans.state_indicators import STATE_INDICATORS_SQL, refresh_state_indicators
from tests.oracle import assert_same


def test_state_table_matches_reference_sql(spark, sf01):
    assert_same(refresh_state_indicators(spark, sf01), STATE_INDICATORS_SQL, sf01)


def test_state_table_laws(spark, sf01):
    rows = refresh_state_indicators(spark, sf01).collect()
    assert rows
    for r in rows:
        assert r.served + r.unserved == r.localities
        if r.ict is not None:
            assert abs(r.ict + r.equity - 1) < 1e-9
        if r.hhi is not None:
            assert r.cr2 <= r.cr10 <= 1.0 + 1e-9
            assert 1.0 / r.providers - 1e-4 <= r.hhi <= 1.0 + 1e-9
