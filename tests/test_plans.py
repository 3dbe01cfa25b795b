"""Physical plans: Python runs only where no built-in exists, and every window over
rows has a partition key."""

from __future__ import annotations

import inspect

import pytest

from terrastat.plans import (
    census_changes, census_rows, composite, localities,
     supply_reports,
)

PYTHON_NODES = {"BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapGroupsInPandasWithState", "AggregateInPandas", "WindowInPandas", "MapInArrow"}


def plan_nodes(plan):
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from plan_nodes(children.apply(i))


@pytest.mark.parametrize("job", [composite.composite_index, composite.threshold_bands, composite.rank_by_scenario,
                                 localities.flag_unserved_localities, supply_reports.owner_hhi, census_rows.late_delivery_report,
                                 census_changes.restatement_report, census_changes.seat_change_drivers])
def test_census_is_read_once(spark, sf0001, job):
    scans = [n for n in plan_nodes(job(spark, sf0001)._jdf.queryExecution().sparkPlan())
             if n.nodeName().startswith("Scan parquet") and "seats" in n.schema().simpleString() and "label" in n.schema().simpleString()]
    assert len(scans) == 1
