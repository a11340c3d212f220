"""Tests for every streaming job across micro-batch boundaries, out-of-order files, crashes and restarts."""

import random
from pathlib import Path

import pytest

from tests.builders import write_tables
from tests.odd_shop import generate_edge_case_tables
from tests.support import assert_rows_equal, run_sql, get_reference_sql, worked_ahead
from tiffin.plans import streams
from tiffin.plans.index import JOBS
from tiffin.plans.inputs import REPORT_TIME, Inputs
from tiffin.sources.store import Batch
from tiffin.sources.tables import read_stream
from tiffin.streaming import applications, runner
from tiffin.streaming.runner import Progress
from tiffin.warehouse import Warehouse

STREAM_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__ == streams.__name__ and get_reference_sql(name)
]
# For each job, the feed that must be fully loaded before the other feeds start.
PRELOADED_TABLES = {
    "run_order_topology": "product_changes",
    "run_product_feed_jobs": "product_changes",
    "published_feeds_to_tables": "product_changes",
    "stream_enrich_order_items": "product_changes",
    "stream_arrival_alerts": "order_events",
}


def lasting_warehouse(data: Inputs) -> tuple[Warehouse, Progress]:
    """Return a warehouse and stream config with fixed paths, so repeated runs behave like application restarts."""
    return Warehouse(data.spark, f"{data.data_dir}/warehouse"), Progress(
        f"{data.data_dir}/checkpoints"
    )


def remove_last_commits(checkpoint_dir: Path) -> None:
    """Delete each query's latest commit file to simulate a crash between writing output and committing the batch."""
    for commits_dir in checkpoint_dir.glob("*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def resumed_outcomes(request, spark, tmp_path_factory):
    rows_by_table = generate_edge_case_tables(seed=2)
    root = tmp_path_factory.mktemp("restarts")

    def run_incrementally(job: str) -> tuple:
        incremental_tables = {
            name for name in rows_by_table if "seq" in rows_by_table[name][0]
        } - {PRELOADED_TABLES.get(job)}
        data_dir = write_tables(
            root / job,
            **{
                name: rows_by_table[name]
                for name in rows_by_table.keys() - incremental_tables
            },
        )
        # The status feed first lags behind the other feeds and then runs ahead of them.
        split_points = {
            name: (0, 0.1, 0.9, 1) if name == "status_events" else (0, 0.4, 0.6, 1)
            for name in incremental_tables
        }
        for step in range(3):
            bounds = {
                name: [
                    int(fraction * len(rows_by_table[name]))
                    for fraction in split_points[name][step : step + 2]
                ]
                for name in incremental_tables
            }
            write_tables(
                root / job,
                **{
                    name: rows_by_table[name][slice(*bounds[name])]
                    for name in incremental_tables
                },
            )
            result = JOBS[job](spark, data_dir)
            if step == 1:
                remove_last_commits(root / job / "checkpoints")
        return result.toArrow(), data_dir

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Inputs, "new_warehouse", lasting_warehouse)
        with worked_ahead(request, run_incrementally) as futures:
            yield futures


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_output_matches_reference_after_incremental_runs_and_batch_replay(
    request, resumed_outcomes, job
):
    result, data_dir = resumed_outcomes[request.node.nodeid].result()
    assert_rows_equal(result, run_sql(get_reference_sql(job), data_dir))


@pytest.fixture(scope="module")
def unordered_outcomes(request, spark, tmp_path_factory):
    rows_by_table = generate_edge_case_tables(seed=3)
    root = tmp_path_factory.mktemp("unordered")
    crashed_queries = set()

    def read_one_file_per_batch(data: Inputs, name: str):
        return read_stream(data.spark, data.data_dir, name, maxFilesPerTrigger="1")

    def crash_once_on_third_batch(query: str, number: int) -> Batch:
        if number == 2 and query not in crashed_queries:
            crashed_queries.add(query)
            raise OSError("power cut")
        return Batch(query, number)

    def run_on_shuffled_files(job: str) -> tuple:
        shuffled = {
            name: random.Random(name).sample(table, len(table))
            for name, table in rows_by_table.items()
        }
        for part in range(4):
            data_dir = write_tables(
                root / job, **{name: table[part::4] for name, table in shuffled.items()}
            )
        while True:
            try:
                return JOBS[job](spark, data_dir).toArrow(), data_dir
            except Exception as error:
                if "power cut" not in str(error):
                    raise

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Inputs, "new_warehouse", lasting_warehouse)
        patch.setattr(Inputs, "stream", read_one_file_per_batch)
        patch.setattr(runner, "Batch", crash_once_on_third_batch)
        with worked_ahead(request, run_on_shuffled_files) as futures:
            yield futures


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_output_matches_reference_after_out_of_order_files_and_mid_backlog_crash(
    request, spark, unordered_outcomes, job
):
    result, data_dir = unordered_outcomes[request.node.nodeid].result()
    assert_rows_equal(result, run_sql(get_reference_sql(job), data_dir))

    incremental_warehouse = Warehouse(spark, f"{data_dir}/warehouse")
    for name in ("enriched_orders", "order_statuses", "order_topology"):
        assert incremental_warehouse.recent_records(name).periods() in (
            [],
            [20240130],
            [20240130, 20240131],
        )
    if job == "raw_topics_to_user_orders":
        full_load_warehouse = Warehouse(spark, f"{data_dir}/at_once", hourly=True)
        sources = (
            read_stream(spark, data_dir, "topic_records"),
            Inputs(spark, data_dir).products,
        )
        applications.start_warehouse_loads(
            *sources,
            full_load_warehouse,
            Progress(f"{full_load_warehouse.root}/checkpoints"),
        ).wait()
        assert_rows_equal(
            *(
                applications.read_dashboard(warehouse, REPORT_TIME)
                for warehouse in (incremental_warehouse, full_load_warehouse)
            )
        )
        assert_rows_equal(
            *map(
                applications.stored_order_pages,
                (incremental_warehouse, full_load_warehouse),
            )
        )
