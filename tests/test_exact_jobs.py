"""Tests that each job with an exact result matches an independent reference implementation.

The reference is a SQL statement where the job can be expressed in SQL, and plain Python otherwise.
"""

import pytest

from tests.helpers import (
    JOBS,
    SQL_STATEMENT_PATHS,
    assert_matches_reference_sql,
    run_checks_in_parallel,
)
from tests.plain import ReferenceJobs, assert_matches_reference

EXACT_JOBS = [
    name for name in JOBS if name in SQL_STATEMENT_PATHS or hasattr(ReferenceJobs, name)
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    reference = ReferenceJobs(data_dir)

    def compare_with_reference(name: str) -> None:
        if name in SQL_STATEMENT_PATHS:
            assert_matches_reference_sql(spark, name, data_dir)
        else:
            assert_matches_reference(spark, name, reference)

    return run_checks_in_parallel(request, compare_with_reference)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_implementation(comparisons, name):
    comparisons[name].result()
