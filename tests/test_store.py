"""Tests for table storage: atomic commits, compaction, retention and backfill."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, lit, timestamp_seconds

from tests.builders import at, make_df, order
from tests.support import assert_rows_equal, get_executed_plan
from tiffin import workspace
from tiffin.operators.facts import parse_order_timestamps
from tiffin.operators.ranking import newest_row
from tiffin.sources.files import Folder
from tiffin.sources.store import Batch, KeyedTable, Table
from tiffin.warehouse import Warehouse

SCHEMA = "id string, ts timestamp"
DAY = 86400


def rows(spark, **seconds):
    return make_df(
        spark,
        SCHEMA,
        [
            {"id": key, "ts": None if value is None else at(value)}
            for key, value in seconds.items()
        ],
    )


def ids(df) -> str:
    return "".join(sorted(row.id for row in df.collect()))


def list_data_files(table_dir: Path, period: str = "*") -> set[Path]:
    return set(table_dir.glob(f"**/period={period}/*.parquet"))


def test_append_is_idempotent_per_query_and_batch(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    assert ids(table.read()) == ""
    for batch in (Batch("q", 0), Batch("q", 0), Batch("other", 0)):
        table.append(rows(spark, a=0), batch)
    assert ids(table.read()) == "aa"


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, "ts")
    table.append(rows(spark, a=0))
    failing_df = table.read().where(assert_true(col("id") != "a", "disk full").isNull())
    with pytest.raises(Exception, match="disk full"):
        table.replace(table.periods(), failing_df)
    assert ids(table.read()) == "a"


def test_upsert_rewrites_only_affected_partitions_and_limits_file_count(
    spark, tmp_path
):
    merge = partial(newest_row, key=["id"], recency=["ts"], added_up=["versions"])
    table = KeyedTable(
        spark,
        str(tmp_path),
        f"{SCHEMA}, versions bigint",
        "ts",
        key=["id"],
        merge=merge,
    )
    table.upsert(rows(spark, old=-3 * DAY, next_door=0).withColumn("versions", lit(1)))
    unaffected_files = list_data_files(tmp_path, "20240127")
    for batch_id, seconds in enumerate((-DAY, 9, 1, 4, -2 * DAY)):
        table.upsert(
            rows(spark, a=seconds).withColumn("versions", lit(1)), Batch("q", batch_id)
        )
        if batch_id == 0:
            snapshot_df = table.read().where("id = 'a'")

    expected = [("a", at(9), 5), ("next_door", at(0), 1), ("old", at(-3 * DAY), 1)]
    assert_rows_equal(table.read(), expected)
    assert "Aggregate" not in get_executed_plan(table.read())
    assert_rows_equal(snapshot_df, [("a", at(-DAY), 1)])

    table.remove_replaced()
    assert_rows_equal(table.read(), expected)
    assert len(list_data_files(tmp_path)) == len(list(tmp_path.glob("write=*"))) == 2
    assert list_data_files(tmp_path, "20240127") == unaffected_files
    assert table.has(Batch("q", 4))


def test_append_writes_one_plain_parquet_file_per_partition_from_many_tasks(
    spark, tmp_path
):
    seconds = {f"row{i}": i % 3 * DAY for i in range(90)}
    Table(spark, str(tmp_path), SCHEMA, "ts").append(
        rows(spark, **seconds).repartition(8).checkpoint()
    )
    assert len(list_data_files(tmp_path)) == 3
    assert spark.read.parquet(str(tmp_path)).count() == 90


@pytest.mark.parametrize(
    ("count", "days", "files"),
    [(60_000, 2, 8), (60_000, 30, 30), (60, 2, 2), (0, 1, 0)],
)
def test_scanned_input_is_shuffled_only_to_avoid_small_files(
    spark, tmp_path, count, days, files
):
    ts = timestamp_seconds(col("id") % days * DAY).alias("ts")
    four_partition_df = spark.range(0, count, 1, 4).select(col("id").cast("string"), ts)
    table = Table(spark, str(tmp_path), SCHEMA, "ts")
    table.append(four_partition_df, scanned=True)
    assert len(list_data_files(tmp_path)) == files
    assert_rows_equal(table.read(), four_partition_df)


@pytest.mark.parametrize("hourly", [False, True])
def test_read_between_prunes_partitions(spark, tmp_path, hourly):
    Table(spark, str(tmp_path), SCHEMA, "ts", hourly).append(
        rows(spark, a=-2 * DAY, b=-DAY, c=5 - DAY, d=0).coalesce(1)
    )
    result_df = Table(spark, str(tmp_path), SCHEMA, "ts").read_between(
        at(-DAY), at(1 - DAY)
    )
    assert ids(result_df) == "b"
    assert len(result_df.inputFiles()) == 1


@pytest.mark.parametrize("hourly", [False, True])
def test_retention_frees_storage_and_preserves_unexpired_partitions(
    spark, tmp_path, hourly
):
    table = Table(spark, str(tmp_path), SCHEMA, "ts", hourly)
    table.append(rows(spark, a=-2 * DAY, b=-DAY, c=0.001 - DAY, d=0, e=DAY, f=None))
    recent_files = list_data_files(tmp_path, "2024013*")

    table.delete_until(at(-DAY))
    table.remove_replaced()
    assert (
        ids(table.read())
        == ids(spark.read.parquet(*map(str, list_data_files(tmp_path))))
        == "cdef"
    )
    assert list_data_files(tmp_path, "2024013*") == recent_files

    version = table.version()
    table.delete_until(at(-DAY))
    assert table.version() == version


def test_obsolete_files_from_previous_run_are_listed_but_not_deleted(spark, tmp_path):
    Table(spark, str(tmp_path), SCHEMA, "ts").append(rows(spark, a=-2 * DAY, b=0))
    original_files = list_data_files(tmp_path)

    table = Table(spark, str(tmp_path), SCHEMA, "ts")
    table.delete_until(at(-DAY))
    table.remove_replaced()
    assert ids(table.read()) == "b"
    assert list_data_files(tmp_path) == original_files
    assert [Path(folder).name for folder in table.obsolete_folders()] == [
        "period=20240128"
    ]
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).remove_own("write=0000000001")


def test_backfill_rewrites_only_changed_partitions_and_is_idempotent(spark, tmp_path):
    def backfill(*orders):
        return warehouse.merge_orders(
            parse_order_timestamps(make_df(spark, "order_events", list(orders)))
        )

    warehouse = Warehouse(spark, str(tmp_path))
    backfill(
        order("still", -3 * DAY, seq=10),
        order("moved", -2 * DAY, seq=11),
        order("neighbour", 0, seq=12),
    )
    unaffected_files = list_data_files(tmp_path, "20240127")

    second_batch = (
        order("still", 0, seq=1),
        order("moved", 0, seq=20, price=None),
        order("new", 0, seq=21),
    )
    assert backfill(*second_batch) == [20240128, 20240130]
    assert backfill(*second_batch) == []
    assert warehouse.final_orders.periods() == [20240127, 20240130]
    assert list_data_files(tmp_path, "20240127") == unaffected_files
    assert_rows_equal(
        warehouse.final_orders.read().select("order_id", "seq", "price"),
        [
            ("still", 10, 10.0),
            ("neighbour", 12, 10.0),
            ("moved", 20, None),
            ("new", 21, 10.0),
        ],
    )


def test_temp_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in workspace.new_temp_path(
        spark, "job"
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)
