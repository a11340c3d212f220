"""Tests that job results match their reference SQL in DuckDB."""

import duckdb
import pytest

from tests.support import assert_rows_equal
from tiffin.llm import jobs, jobs_sql


@pytest.mark.parametrize(
    ("job", "sql", "table"),
    [
        (jobs.nearest_embeddings, jobs_sql.NEAREST_EMBEDDINGS, "embeddings"),
        (jobs.near_duplicate_groups, jobs_sql.NEAR_DUPLICATE_GROUPS, "documents"),
    ],
    ids=["search", "near duplicates"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql, table):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        assert_rows_equal(job(spark, sample_dir), conn.sql(sql).to_arrow_table())
