"""State eviction for rows that a job retains only to process later records.

Files and topic partitions are read in arbitrary order, so one micro-batch gives no lower bound on the timestamps
in the next. Only once a query has consumed all available input are subsequent records known to have a later
receive time, allowing for the delivery lag to the job. State is evicted only at those points.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, unix_millis

from tiffin.functions.times import HOUR, MILLISECOND, floor_to, from_millis, instant
from tiffin.sources.store import Batch, Table


def forget(table: Table, retention: timedelta, *feeds: DataFrame) -> None:
    """Evict rows timestamped more than ``retention`` before the latest ``received_at`` of every one of ``feeds``."""
    max_received_ms = [
        feed.agg(unix_millis(F.max("received_at"))).first()[0] for feed in feeds
    ]
    if None not in max_received_ms:
        table.delete_until(
            floor_to(from_millis(min(max_received_ms)) - retention, HOUR) - MILLISECOND
        )
        table.remove_replaced()


def append_with_retention_check(
    table: Table,
    rows: DataFrame,
    lookback: timedelta,
    batch: Batch,
    scanned: bool = False,
) -> DataFrame:
    """Append rows, failing if any row's ``lookback`` window overlaps state that has already been evicted."""
    if (eviction_cutoff := table.expired_until()) and not table.has(batch):
        error_message = (
            f"a record needs rows from before {eviction_cutoff:%Y-%m-%d %H:%M:%S}, which were dropped when the job had read "
            "all its input; run it again from the start, or with a longer delivery lag"
        )
        rows = rows.where(
            assert_true(
                col(table.time_column) > instant(eviction_cutoff + lookback),
                error_message,
            ).isNull()
        )
    return table.append(rows, batch, scanned)
