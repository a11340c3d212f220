"""Test helpers for comparing results and running reference SQL."""

import importlib
import importlib.util
import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tiffin.plans.index import JOBS
from tiffin.schemas import INPUT_SCHEMAS


def get_reference_sql(job_name: str) -> str | None:
    """Return the job's reference SQL from its sibling ``*_sql`` module, or None if it has none."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), job_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table_name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if files := [
                str(file)
                for file in (path.glob("*.parquet") if path.is_dir() else [path])
            ]:
                conn.read_parquet(files).create_view(table_name)
        return conn.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Convert a result to a sorted list of tuples, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return sorted(
        zip(*(map(_strip_timezone, column.to_pylist()) for column in columns)),
        key=_sort_key,
    )


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that both results contain the same rows, ignoring order and small floating-point differences."""
    if isinstance(expected, list):
        expected_rows = sorted(map(_strip_timezone, expected), key=_sort_key)
    else:
        assert actual.schema.names == expected.schema.names
        expected_rows = to_sorted_rows(expected)
    actual_rows = to_sorted_rows(actual)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def worked_ahead(request, work: Callable) -> Iterator[dict[str, Future]]:
    """Submit ``work`` to a thread pool for each selected test that uses the calling fixture.

    Each call receives that test's parameters. Yields the futures keyed by test node id.
    Small jobs are dominated by single-threaded query planning, so several are run concurrently.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {test.nodeid: pool.submit(work, **test.callspec.params) for test in tests}
        pool.shutdown(cancel_futures=True)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _strip_timezone(value):
    if isinstance(value, dict):
        return tuple(map(_strip_timezone, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_strip_timezone, value))
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(value):
    if isinstance(value, tuple):
        return (1, tuple(map(_sort_key, value)))
    return (0,) if value is None else (1, value)


def _is_close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right
