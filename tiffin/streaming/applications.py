"""Two applications that each combine several jobs, and the queries served from their warehouse tables."""

import threading
from collections.abc import Callable, Collection
from datetime import UTC, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tiffin import shop
from tiffin.functions.times import HOUR, MINUTE, floor_to, instant
from tiffin.operators import dashboards, facts, lifecycle, lookups, windows
from tiffin.operators.skew import semi_join
from tiffin.session import run_concurrently
from tiffin.sources import quarantine, topics
from tiffin.sources.feeds import Feed
from tiffin.sources.store import READER_GRACE_PERIOD, Batch
from tiffin.streaming import aggregates, enrichment, ingest, statuses
from tiffin.streaming.runner import (
    Job,
    Progress,
    cached,
    start_and_catch_up,
    start_batches_with_eviction,
)
from tiffin.warehouse import Warehouse


def start_order_topology(
    order_events: DataFrame,
    status_events: DataFrame,
    changes: DataFrame,
    warehouse: Warehouse,
    items_feed: Feed,
    orders_feed: Feed,
    progress: Progress,
) -> Job:
    """Read the order stream once and fan it out to the status join, sliding window totals and item enrichment."""
    status_join = statuses.create_publishing_join(
        warehouse, orders_feed, "order_topology"
    )

    def process_batch(records: DataFrame, batch: Batch) -> None:
        orders = records.where("is_order")
        write_tasks = [
            lambda: status_join(records, batch),
            lambda: aggregates.update_window_totals(orders, warehouse, batch),
            lambda: enrichment.publish_enriched_lines(
                orders, batch, warehouse, items_feed
            ),
        ]
        with cached(records):
            run_concurrently(records.sparkSession, write_tasks)

    events = statuses.union_order_and_status_events(order_events, status_events)
    return Job.of(
        lambda: start_and_catch_up(
            partial(enrichment.start_catalog_log, changes, warehouse), progress
        ),
        lambda: start_batches_with_eviction(
            events, process_batch, status_join.forget, progress, "order_topology"
        ),
    )


def start_warehouse_loads(
    records: DataFrame, products: DataFrame, warehouse: Warehouse, progress: Progress
) -> Job:
    """Decode the raw topics and load the history, current-state, window totals and quarantine tables.

    The static ``products`` table is the initial catalog snapshot, and the product CDC query catches up first.
    A single additional query handles all other loads, so each record is decoded only once.
    """
    quarantine_table = warehouse.quarantine("topics")
    write_positions = ingest.upsert_with_history(
        warehouse.courier_positions, warehouse.current_positions, scanned=True
    )
    status_join = statuses.create_warehouse_join(warehouse, "topics")

    def write_items(orders: DataFrame, batch: Batch) -> None:
        lines = enrichment.enrich_order_lines(orders, warehouse, products)
        warehouse.order_items.append(facts.build_item_facts(lines), batch)

    def process_batch(raw_records: DataFrame, batch: Batch) -> None:
        decoders = (topics.decode_orders, topics.decode_statuses, topics.decode_pings)
        decoded_dfs = [
            quarantine.clear_valid_raw_text(decode(raw_records), "record_value")
            for decode in decoders
        ]
        order_events, status_events, pings = map(quarantine.accepted, decoded_dfs)
        orders = facts.parse_order_timestamps(order_events)
        rejected_dfs = [
            quarantine.rejected(df).select(quarantine_table.schema.names)
            for df in decoded_dfs
        ]
        write_tasks = [
            lambda: status_join(
                statuses.union_order_and_status_events(order_events, status_events),
                batch,
            ),
            lambda: write_positions(
                facts.build_delivery_facts(facts.parse_event_timestamps(pings)), batch
            ),
            lambda: write_items(orders, batch),
            lambda: aggregates.update_window_totals(orders, warehouse, batch),
            lambda: warehouse.orders.append(
                facts.build_order_facts(orders), batch, scanned=True
            ),
            lambda: quarantine_table.append(
                reduce(DataFrame.union, rejected_dfs), batch
            ),
        ]
        with cached(*decoded_dfs):
            run_concurrently(raw_records.sparkSession, write_tasks)

    changelog_sink = partial(enrichment.log_changes, warehouse=warehouse)
    start_catalog_ingest = partial(
        ingest.ingest_topic,
        topics.read_cdc(records),
        changelog_sink,
        warehouse,
        name="catalog",
    )
    events = topics.filter_by_topic(
        records, topics.ORDERS, topics.STATUSES, topics.COURIER_PINGS
    )
    return Job.of(
        lambda: start_and_catch_up(start_catalog_ingest, progress),
        lambda: start_batches_with_eviction(
            events, process_batch, status_join.forget, progress, "topics"
        ),
    )


def read_dashboard(
    warehouse: Warehouse,
    as_of: datetime,
    period: timedelta = HOUR,
    grain: timedelta = MINUTE,
) -> DataFrame:
    """Build the full dashboard from warehouse tables, with a time series of the last ``period`` bucketed by ``grain``."""
    items = warehouse.order_items.read_between(as_of - MINUTE, as_of)
    orders = warehouse.orders.read_between(
        as_of - max(period, dashboards.LIVENESS_WINDOW), as_of
    )
    if (
        len(orders.select("seq").take(dashboards.LATEST_ORDERS_SHOWN))
        < dashboards.LATEST_ORDERS_SHOWN
    ):
        orders = warehouse.orders.read()
    return dashboards.build_enriched_dashboard(
        orders, items, _get_orders_as_of(warehouse, as_of), as_of, period, grain
    )


def read_overview(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return order count and revenue for the current and previous minute, using only the stored window totals."""
    recent_windows = warehouse.window_totals.read_between(
        as_of - 2 * shop.WINDOW_SIZE, as_of
    )
    return windows.overview_from_windows(recent_windows, as_of)


def read_user_orders(warehouse: Warehouse, user_id: int | None = None) -> DataFrame:
    """Return the account page's order list for all users, or the given one, using only ``warehouse.current_orders``."""
    return lookups.get_latest_user_orders(warehouse.current_orders.read(), user_id)


def stored_order_pages(
    warehouse: Warehouse, order_ids: Collection[str] | None = None
) -> DataFrame:
    """Build the order detail document for all orders, or the given ones, from warehouse tables."""
    tables = (
        warehouse.orders,
        warehouse.order_items,
        warehouse.order_statuses,
        warehouse.current_positions,
    )
    return lookups.get_stored_order_detail(
        *(table.read() for table in tables), order_ids
    )


def run_dashboard_refresh_loop(
    load_job: Job,
    warehouse: Warehouse,
    refresh_interval: timedelta,
    stop_event: threading.Event,
    clock: Callable[[], datetime] = partial(datetime.now, UTC),
    period: timedelta = HOUR,
    grain: timedelta = MINUTE,
) -> None:
    """Refresh ``warehouse.dashboard`` while ``load_job`` is running, and apply retention once an hour."""
    last_retention_hour = None
    try:
        while True:
            is_final_refresh = not load_job.is_running()
            as_of = clock()
            if floor_to(as_of, HOUR) != last_retention_hour:
                warehouse.apply_retention(as_of, reader_grace=READER_GRACE_PERIOD)
                last_retention_hour = floor_to(as_of, HOUR)
            dashboard = read_dashboard(warehouse, as_of, period, grain)
            warehouse.dashboard.replace(warehouse.dashboard.periods(), dashboard)
            if is_final_refresh or stop_event.wait(refresh_interval.total_seconds()):
                return
    finally:
        load_job.stop()


def _get_orders_as_of(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return each order's version at ``as_of``. The history table is used only for orders that have changed since."""
    current = warehouse.current_orders.read().drop("versions")
    changed = current.where(col("ts") > instant(as_of))
    if changed.isEmpty():
        return current
    history = semi_join(
        facts.filter_as_of(warehouse.order_statuses.read(), as_of), changed, "order_id"
    )
    return facts.filter_as_of(current, as_of).unionByName(
        lifecycle.current_orders(history)
    )
