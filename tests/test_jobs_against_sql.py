"""Check that every job expressible in SQL returns the same rows as its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tests.compare import assert_same_rows, get_query_plan, run_sql
from tests.scale import planned_as_large
from threatlens.plans import sql
from threatlens.plans.catalog import JOBS

# Physical plan nodes that compute a Cartesian product or run a row-at-a-time Python UDF.
UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def check_job(session, name, folder):
    result = JOBS[name](session, folder)
    expected = run_sql(folder, sql.load_statement(name))
    plan = get_query_plan(result)
    assert not [node for node in UNSCALABLE_NODES if node in plan]
    assert_same_rows(result, expected)
    return expected.num_rows


@pytest.fixture(scope="module", params=["awkward_dir", "data_dir", "empty_dir"])
def checks(request, spark):
    """Yield a future for each selected job's check. They run concurrently, as each mostly waits on query planning."""
    folder = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    sessions = {
        case["name"]: spark.newSession()
        for case in cases
        if case["checks"] == request.param
    }
    planning_context = (
        planned_as_large(*sessions.values())
        if request.param == "awkward_dir"
        else nullcontext()
    )
    with planning_context, ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(check_job, session, name, folder)
            for name, session in sessions.items()
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.list_sql_jobs())
def test_job_matches_reference_sql(request, checks, name):
    n_rows = checks[name].result()
    assert n_rows > 0 or request.node.callspec.params["checks"] == "empty_dir"
