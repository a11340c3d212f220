"""Tests that job results are independent of the Spark session configuration."""

import pytest

from tests.support import assert_rows_equal, run_sql, get_reference_sql
from tiffin.plans.index import JOBS


@pytest.mark.parametrize(
    "job",
    [
        "refresh_basic_dashboard",
        "latest_orders",
        "order_funnel_by_hour",
        "feed_health_by_hour",
        "expire_old_rows",
        "ingest_orders_table",
        "stream_join_order_statuses",
    ],
)
def test_results_are_independent_of_session_config(spark, settings, odd_dir, job):
    settings(
        {
            "spark.sql.session.timeZone": "Asia/Kolkata",
            "spark.sql.ansi.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    assert_rows_equal(
        JOBS[job](spark, odd_dir), run_sql(get_reference_sql(job), odd_dir)
    )
