"""Tests that compare each job's output with its reference SQL."""

import pytest

from tests.builders import write_tables
from tests.support import assert_rows_equal, run_sql, get_reference_sql, worked_ahead
from tiffin.plans.index import JOBS
from tiffin.schemas import INPUT_SCHEMAS

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if get_reference_sql(name)]


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_dir, odd_dir, tmp_path_factory):
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_SCHEMAS, [])
    )
    data_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}

    def run_job(job: str, data: str = "empty") -> tuple:
        return JOBS[job](spark, data_dirs[data]).toArrow(), data_dirs[data]

    with worked_ahead(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(request, outcomes, job, data):
    result, data_dir = outcomes[request.node.nodeid].result()
    assert_rows_equal(result, run_sql(get_reference_sql(job), data_dir))
    assert len(result) > 0 or data == "empty"


@pytest.mark.parametrize(
    "job", [name for name in JOBS if name not in JOBS_WITH_REFERENCE_SQL]
)
def test_jobs_without_reference_sql_handle_empty_input(request, outcomes, job):
    result, _ = outcomes[request.node.nodeid].result()
    assert_rows_equal(
        result, [(None, None, 0, 0)] if job == "approx_category_reach" else []
    )
