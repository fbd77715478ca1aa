"""Check that each job with reference SQL returns the same rows as that SQL on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import storekeep
from storekeep.plans.expected import read_expected_sql
from storekeep.plans.registry import JOBS
from tests.compare import assert_matches_sql

JOBS_WITH_SQL = sorted(
    {path.stem for path in Path(storekeep.__file__).parent.rglob("*.sql")}.intersection(
        JOBS
    )
)
# The edge-case ("hostile") dataset has no system table dumps.
CASES = [(job, "sample") for job in JOBS_WITH_SQL]
CASES += [(job, "hostile") for job in JOBS_WITH_SQL if job != "system_catalog_extract"]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, hostile_dir):
    """Run the selected comparisons concurrently, since a single job this small leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "hostile": hostile_dir}

    def compare_with_sql(job: str, data: str) -> int:
        return assert_matches_sql(
            JOBS[job](spark, data_dirs[data]), data_dirs[data], read_expected_sql(job)
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["job"], case["data"]): pool.submit(compare_with_sql, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "data"), CASES)
def test_job_matches_reference_sql(comparisons, job, data):
    assert comparisons[job, data].result() > 0
