"""Fixtures that run each job once per dataset and share the result across tests.

On small tables, stage scheduling overhead dominates the runtime, so the jobs for all selected tests run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from mercastat.jobs import RESULT, run_job
from tests.jobs.runs import Run


@pytest.fixture
def data(request):
    """The dataset selected by ``parametrize_jobs``."""
    return request.getfixturevalue(request.param)


def _case(item):
    return item.callspec.params["job"], item.callspec.params["data"]


@pytest.fixture(scope="session")
def started_runs(request, spark, sample, tmp_path_factory):
    reports_dir = str(tmp_path_factory.mktemp("reports"))

    def execute_job(job, dataset):
        if dataset is not sample:
            return Run(job(spark, dataset.dir).toArrow())
        output = run_job(job, spark, dataset.dir, reports_dir)
        return Run(output.read(RESULT).toArrow(), output)

    cases = dict.fromkeys(
        _case(item) for item in request.session.items if "run" in item.fixturenames
    )
    pool = ThreadPoolExecutor(6)
    yield {
        (job, name): pool.submit(
            inheritable_thread_target(spark)(execute_job),
            job,
            request.getfixturevalue(name),
        )
        for job, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, started_runs, job, data):
    """The completed run for this test's job and dataset."""
    return started_runs[_case(request.node)].result()
