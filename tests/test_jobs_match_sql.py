"""Every batch job equals its DuckDB statement of the result, on small and odd inputs."""

import pytest

from logloom import jobs
from logloom.plans.sql import oracle_queries
from tests.oracle import assert_same_rows, duck

BATCH_JOBS = sorted(n for n in oracle_queries() if hasattr(jobs, n))


@pytest.mark.parametrize("name", BATCH_JOBS)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, base)
    assert_same_rows(df, duck(base), oracle_queries()[name], f"{name} on {folder}")
