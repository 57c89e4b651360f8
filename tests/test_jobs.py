"""Tests that each deterministic job matches its SQL and pure Python reference results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from linkcast.plans.catalog import all_jobs
from tests.support.answers import ExpectedResults
from tests.support.tables import assert_same_rows, collect_rows

JOBS = all_jobs()

pytestmark = pytest.mark.parametrize("tables", ["generated", "awkward"])


@pytest.fixture(scope="module")
def folders(data_root, awkward_dir):
    return {"generated": str(data_root / "sf0.001"), "awkward": awkward_dir}


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Run the selected jobs concurrently, since planning and waiting dominate on tiny inputs."""

    def run_job(name, dataset):
        result = JOBS[name](spark, folders[dataset])
        return result, collect_rows(result)

    tests = request.session.items
    selected_params = [
        test.callspec.params for test in tests if test.module is request.module
    ]
    cases = dict.fromkeys((case["name"], case["tables"]) for case in selected_params)
    with ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(run_job, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name in vars(ExpectedResults)]
)
def test_job_matches_python_reference(runs, folders, name, tables):
    expected = list(getattr(ExpectedResults(folders[tables]), name)())
    assert expected
    assert_same_rows(runs[name, tables].result()[1], expected)
