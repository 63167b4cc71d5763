"""Check each plan against its reference SQL on regular, edge-case and empty exports."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quayside.plans.index import discover_plans
from quayside.plans.sql import load_statements
from quayside.session import ROWS_PER_TASK_KEY
from tests.awkward_export import generate_edge_case_tables, write_export
from tests.support import assert_matches

PLANS = discover_plans()
STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def exports(spark, data_dir, tmp_path_factory):
    return {
        "ordinary": data_dir / "sf0.001",
        "awkward": write_export(
            spark, tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "empty": write_export(spark, tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(request, spark, exports):
    """Run the selected cases concurrently, since small jobs leave most cores idle."""
    sessions = {export: spark.newSession() for export in exports}
    # Force multiple range partitions even for small inputs.
    sessions["awkward"].conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    sessions["awkward"].conf.set("spark.sql.shuffle.partitions", "3")
    sessions["awkward"].conf.set(ROWS_PER_TASK_KEY, "1")

    def run_plan(export, name):
        df = PLANS[name](sessions[export], str(exports[export]))
        return df.columns, df.collect()

    selected = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["export"], item.callspec.params["name"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_plan, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS)
@pytest.mark.parametrize("export", ["ordinary", "awkward", "empty"])
def test_plan(results, exports, export, name):
    columns, rows = results[export, name].result()
    if name in STATEMENTS:
        assert_matches(columns, rows, exports[export], STATEMENTS[name])
    if export == "awkward":
        assert rows


def test_every_sql_statement_has_a_plan():
    assert STATEMENTS.keys() <= PLANS.keys()
