"""Jobs that maintain incremental aggregates: sliding window totals, category rankings and signal sessions.

Each micro-batch is aggregated independently and merged into a table. Unlike output delayed by a watermark,
the table always includes the latest windows, and does not depend on micro-batch boundaries.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tiffin import shop
from tiffin.functions.times import MINUTE
from tiffin.operators import couriers, facts, popularity, windows
from tiffin.operators.enrich import enrich_items
from tiffin.operators.skew import semi_join
from tiffin.sources.store import Batch
from tiffin.streaming.forgetting import forget, append_with_retention_check
from tiffin.streaming.runner import (
    Job,
    Progress,
    start_batches,
    start_batches_with_eviction,
)
from tiffin.warehouse import Warehouse


def update_window_totals(
    orders: DataFrame,
    warehouse: Warehouse,
    batch: Batch,
    grace: timedelta = shop.WINDOW_GRACE,
) -> None:
    """Aggregate a micro-batch of timestamped orders and upsert the result into ``warehouse.window_totals``."""
    warehouse.window_totals.upsert(
        windows.compute_hopping_totals(orders, grace=grace), batch
    )


def start_window_totals(
    order_events: DataFrame,
    warehouse: Warehouse,
    progress: Progress,
    grace: timedelta = shop.WINDOW_GRACE,
) -> Job:
    """Maintain the order count and revenue of each sliding window in ``warehouse.window_totals``."""

    def upsert_totals(orders: DataFrame, batch: Batch) -> None:
        update_window_totals(orders, warehouse, batch, grace)

    order_amounts = facts.parse_order_timestamps(order_events).select(
        "ts", "received_at", "price"
    )
    return start_batches(order_amounts, upsert_totals, progress, "window_totals")


def start_category_rankings(
    order_events: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    progress: Progress,
    grace: timedelta = shop.WINDOW_GRACE,
) -> Job:
    """Maintain the top categories per minute in ``warehouse.category_rankings``.

    Each micro-batch appends its category counts, and only the affected minutes are re-ranked.
    A minute's counts are evicted once any unread order would be too late for it; its ranking is then final.
    """
    counts_table = warehouse.category_tallies

    def update_rankings(orders: DataFrame, batch: Batch) -> None:
        items = facts.build_item_facts(
            enrich_items(facts.explode_items(orders), products)
        )
        new_counts = append_with_retention_check(
            counts_table, popularity.category_tallies(items), timedelta(0), batch
        )
        affected_minutes = new_counts.select("minute_start").distinct()
        affected_counts = semi_join(
            counts_table.read(counts_table.periods_of(affected_minutes)),
            affected_minutes,
            "minute_start",
        )
        rankings = popularity.rank_categories_per_minute(affected_counts)
        warehouse.category_rankings.upsert(
            rankings.withColumn("revision", lit(counts_table.version())), batch
        )

    def evict_counts(delivery_lag: timedelta) -> None:
        forget(counts_table, MINUTE + grace + delivery_lag, counts_table.read())

    orders = popularity.drop_late_orders(
        facts.parse_order_timestamps(order_events), grace
    )
    orders = orders.select("order_id", "ts", "received_at", "items")
    return start_batches_with_eviction(
        orders, update_rankings, evict_counts, progress, "category_rankings"
    )


def start_signal_sessions(
    pings: DataFrame,
    warehouse: Warehouse,
    progress: Progress,
    grace: timedelta = shop.STATUS_GRACE,
) -> Job:
    """Sessionize each order's courier pings into ``warehouse.signal_sessions``; late pings can merge sessions."""

    def upsert_sessions(batch_pings: DataFrame, batch: Batch) -> None:
        warehouse.signal_sessions.upsert(
            couriers.build_partial_sessions(batch_pings), batch
        )

    on_time_pings = facts.drop_late_records(facts.parse_event_timestamps(pings), grace)
    return start_batches(
        on_time_pings.select("order_id", "ts"),
        upsert_sessions,
        progress,
        "signal_sessions",
    )
