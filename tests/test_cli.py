"""Tests for the command-line interface."""

import os
import signal
import threading
import time
from datetime import UTC, datetime

import pytest

from tests.builders import iso_at, order, ping_event
from tests.support import assert_rows_equal
from tiffin import cli
from tiffin.plans.index import JOBS
from tiffin.sources import messages
from tiffin.sources.feeds import read_events


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS) + len(cli.STREAMS)


def test_run_writes_result_for_as_of_time(spark, tables, tmp_path):
    data_dir = tables(order_events=[order("a", -1000), order("b", 0)])
    cli.main(
        [
            "run",
            "recent_orders",
            "--data",
            data_dir,
            "--as-of",
            iso_at(-990),
            "--out",
            str(tmp_path / "out"),
        ]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")).select("order_id"), [("a",)]
    )


def test_run_defaults_as_of_to_current_time(spark, tables, tmp_path):
    now_iso = datetime.now(UTC).replace(tzinfo=None).isoformat()
    data_dir = tables(
        order_events=[order("old", 0), order("new", 0, created_at=now_iso)]
    )
    cli.main(
        ["run", "recent_orders", "--data", data_dir, "--out", str(tmp_path / "out")]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")).select("order_id"), [("new",)]
    )


def test_run_rejects_unsupported_job_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "price_baskets", "--data", "anywhere", "--user-id", "1"])
    assert "price_baskets does not take user_id" in capsys.readouterr().err


@pytest.mark.parametrize("job", cli.STREAMS)
def test_every_stream_starts_from_its_config(spark, tables, tmp_path, job):
    cli.main(
        ["stream", job, "--data", tables(), "--warehouse", str(tmp_path / "warehouse")]
    )
    assert list(tmp_path.glob("warehouse/checkpoints/*/metadata"))
    assert not spark.streams.active


def test_expire_lists_expired_partitions_from_previous_run(
    spark, tables, tmp_path, capsys
):
    data_dir = tables(courier_pings=[ping_event("a", -2 * 86400), ping_event("a", 0)])
    cli.main(
        ["stream", "position-tables", "--data", data_dir, "--warehouse", str(tmp_path)]
    )
    cli.main(["expire", "--warehouse", str(tmp_path), "--as-of", iso_at(0)])
    assert [
        partition_path.rsplit("/", 1)[1]
        for partition_path in capsys.readouterr().out.split()
    ] == ["period=20240128"]


def test_stream_runs_until_sigterm(spark, tables, tmp_path):
    def stop_after_first_batch() -> None:
        while not list(tmp_path.glob("checkpoints/*/commits/0")):
            time.sleep(0.1)
        os.kill(os.getpid(), signal.SIGTERM)

    threading.Thread(target=stop_after_first_batch, daemon=True).start()
    data_dir = tables(order_events=[order("a", 0)])
    target = str(tmp_path / "feed")
    cli.main(
        [
            "stream",
            "placed-statuses",
            "--data",
            data_dir,
            "--warehouse",
            str(tmp_path),
            "--target",
            target,
            "--interval",
            "1",
        ]
    )
    assert not spark.streams.active
    assert_rows_equal(
        messages.decode_statuses(read_events(spark, target)),
        [("a", "a", iso_at(0), "PLACED_ORDER")],
    )
