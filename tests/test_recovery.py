"""Check that jobs recover from task failures and shuffle loss without missing or duplicate rows."""

import pytest

from quayside.plans.index import discover_plans
from quayside.plans.sql import load_statements
from tests.outages import outages
from tests.support import assert_matches


@pytest.mark.parametrize("name", ["register_loads", "drain_ready_backlog"])
def test_plan_matches_reference_sql_under_fault_injection(spark, data_dir, name):
    export_dir = data_dir / "sf0.001"
    with outages(spark) as injected_faults:
        df = discover_plans()[name](spark, str(export_dir))
        rows = df.collect()
    assert injected_faults["killed_tasks"] and injected_faults["lost_shuffles"]
    assert_matches(df.columns, rows, export_dir, load_statements()[name])
