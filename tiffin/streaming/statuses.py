"""The join between the order and status streams, and the jobs that use it.

Both feeds are appended to a time-partitioned state table. Each micro-batch is then a regular batch join: its
records are joined with each other and with stored records that have the same order id and a nearby event time.
Spark's stream-stream join is not used, because its watermark drops valid records when files are read out of order
or one producer has clock skew, and because it cannot split a hot order id across tasks.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, floor, lit, sequence, unix_millis

from tiffin import shop
from tiffin.functions.times import HOUR, from_millis, to_millis, slot
from tiffin.operators import facts
from tiffin.operators.lifecycle import join_statuses
from tiffin.operators.skew import prefilter_by_keys
from tiffin.sources import messages
from tiffin.sources.feeds import Feed, write_events
from tiffin.sources.store import Batch, Table
from tiffin.streaming.forgetting import forget, append_with_retention_check
from tiffin.streaming.ingest import upsert_with_history
from tiffin.streaming.runner import Job, Progress, Sink, start_batches_with_eviction
from tiffin.warehouse import Warehouse


@dataclass(frozen=True)
class StatusJoin:
    """Incremental ``lifecycle.join_statuses`` over micro-batches of ``union_order_and_status_events``.

    Each order version is emitted exactly once. Records received more than ``grace`` after their event time are
    dropped. Every other record is joined with all its matches, regardless of arrival order or batch boundaries.
    """

    recent: Table
    deliver: Sink
    within: timedelta = shop.STATUS_JOIN_WINDOW
    grace: timedelta = shop.STATUS_GRACE

    def __call__(self, records: DataFrame, batch: Batch) -> None:
        new_df = append_with_retention_check(
            self.recent,
            facts.drop_late_records(records, self.grace),
            self.within,
            batch,
            scanned=True,
        )
        if self.recent.periods(without=batch):
            candidates_for_orders = self._possible_partners(
                new_df.where("is_order"), batch
            )
            candidates_for_events = self._possible_partners(
                new_df.where("NOT is_order"), batch
            )
            self.deliver(
                self._pairs(new_df, new_df.union(candidates_for_orders)).union(
                    self._pairs(candidates_for_events, new_df)
                ),
                batch,
            )
        else:
            self.deliver(self._pairs(new_df, new_df), batch)

    def forget(self, delivery_lag: timedelta) -> None:
        """Evict records that no future record can match. Call only after all available input has been read."""
        feeds = (
            self.recent.read().where(predicate)
            for predicate in ("is_order", "NOT is_order")
        )
        forget(self.recent, self.within + self.grace + delivery_lag, *feeds)

    def _possible_partners(self, new_df: DataFrame, batch: Batch) -> DataFrame:
        """Return stored join candidates from the hours that overlap the join windows of ``new_df``.

        A record with clock skew adds only the hours of its own window.
        """
        ts_ms = unix_millis("ts")
        window_ms = to_millis(self.within)
        hour_ms = to_millis(HOUR)
        window_hours = sequence(
            floor((ts_ms - window_ms) / hour_ms), floor((ts_ms + window_ms) / hour_ms)
        )
        hours = sorted(
            row[0] for row in new_df.select(explode(window_hours)).distinct().collect()
        )
        partitions = (
            self.recent.periods(
                from_millis(hours[0] * hour_ms), from_millis(hours[-1] * hour_ms)
            )
            if hours
            else []
        )
        candidates_df = self.recent.read(partitions, without=batch).where(
            slot("ts", HOUR).isin(hours)
        )
        return prefilter_by_keys(candidates_df, new_df, "order_id").select(
            new_df.columns
        )

    def _pairs(self, order_side_df: DataFrame, status_side_df: DataFrame) -> DataFrame:
        return join_statuses(
            order_side_df.where("is_order"),
            status_side_df.where("NOT is_order"),
            self.within,
        )


def union_order_and_status_events(
    order_events: DataFrame, status_events: DataFrame
) -> DataFrame:
    """Parse the timestamps of both feeds and union them, with an ``is_order`` flag marking the source."""
    common_columns = ["seq", "order_id", "ts", "ts_text", "received_at"]
    orders = facts.parse_order_timestamps(order_events).select(
        *common_columns, "created_at", "user_id", "price", "items"
    )
    events = facts.parse_event_timestamps(status_events).select(
        *common_columns, "status", lit(False).alias("is_order")
    )
    return orders.withColumn("is_order", lit(True)).unionByName(
        events, allowMissingColumns=True
    )


def create_publishing_join(warehouse: Warehouse, target: Feed, name: str) -> StatusJoin:
    """Create a join that publishes each order version to ``target`` as an enriched order."""

    def publish(versions_df: DataFrame, batch: Batch) -> None:
        write_events(messages.encode_enriched_orders(versions_df), target, batch)

    return StatusJoin(warehouse.recent_records(name), publish)


def create_warehouse_join(warehouse: Warehouse, name: str) -> StatusJoin:
    """Create a join that maintains ``warehouse.order_statuses`` and ``warehouse.current_orders``."""
    sink = upsert_with_history(warehouse.order_statuses, warehouse.current_orders)
    return StatusJoin(warehouse.recent_records(name), sink)


def start_status_join(
    order_events: DataFrame,
    status_events: DataFrame,
    warehouse: Warehouse,
    target: Feed,
    progress: Progress,
) -> Job:
    """Publish one enriched order for each matching pair of an order record and a status event."""
    join = create_publishing_join(warehouse, target, "enriched_orders")
    return start_batches_with_eviction(
        union_order_and_status_events(order_events, status_events),
        join,
        join.forget,
        progress,
        "enriched_orders",
    )


def start_status_tables(
    order_events: DataFrame,
    status_events: DataFrame,
    warehouse: Warehouse,
    progress: Progress,
) -> Job:
    """Append every version to ``warehouse.order_statuses`` and upsert the latest into ``warehouse.current_orders``."""
    join = create_warehouse_join(warehouse, "order_statuses")
    return start_batches_with_eviction(
        union_order_and_status_events(order_events, status_events),
        join,
        join.forget,
        progress,
        "order_statuses",
    )
