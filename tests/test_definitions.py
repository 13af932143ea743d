"""Check that jobs with exact results match their SQL definitions and all handle empty input."""

import os
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from matchlake.cli import discover_jobs
from matchlake.plans.definitions import load_job_definitions
from tests.support.checks import assert_matches_definition

CASES = [
    (data, job)
    for data in ("sample", "awkward")
    for job in sorted(load_job_definitions())
]
CASES += [("empty", job) for job in sorted(discover_jobs())]


def check(spark, job, data_dir):
    result_df = discover_jobs()[job](spark, data_dir)
    if job in load_job_definitions():
        assert_matches_definition(result_df, job, data_dir)
    else:
        assert all(row.row_count == 0 for row in result_df.collect())
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


@pytest.fixture(scope="module")
def checks(request, spark, awkward_dir, empty_dir):
    """Run the selected cases in a thread pool, since one job on small data leaves cores idle."""
    data_dirs = {"awkward": awkward_dir, "empty": empty_dir}
    if "TEST_DATA_DIR" in os.environ:
        data_dirs["sample"] = f"{request.getfixturevalue('samples')}/sf0.001"
    selected_cases = [
        test.callspec for test in request.session.items if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (data, job): pool.submit(check, spark.newSession(), job, data_dirs[data])
        for data, job in (
            (case.params["data"], case.params["job"]) for case in selected_cases
        )
        if data in data_dirs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "job"), CASES)
def test_job_result_and_query_plan(request, checks, data, job):
    if data == "sample":
        request.getfixturevalue("samples")
    checks[data, job].result()
