"""Jobs that maintain the product catalog and publish enriched orders.

A ``products`` argument is a static table. Jobs that track catalog updates take a stream of ``changes``,
or read the published feed (see ``product_feed``).
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, isnotnull, least, lit, timestamp_millis

from tiffin.functions.times import to_millis
from tiffin.operators import catalog, enrich, facts
from tiffin.operators.skew import prefilter_by_keys
from tiffin.sources import messages
from tiffin.sources.feeds import Feed, create_event_writer, write_events
from tiffin.sources.store import Batch
from tiffin.streaming import dimensions
from tiffin.streaming.runner import (
    Job,
    Progress,
    start_and_catch_up,
    start_batches,
    start_writer,
)
from tiffin.warehouse import Warehouse


def start_catalog_upsert(
    changes: DataFrame, warehouse: Warehouse, progress: Progress
) -> Job:
    """Merge inserts, updates and deletes into ``warehouse.products``."""
    return start_batches(changes, warehouse.products.upsert, progress, "products")


def start_catalog_log(
    changes: DataFrame, warehouse: Warehouse, progress: Progress
) -> Job:
    """Write every timestamped change to ``warehouse.product_log``."""
    projected_changes = changes.select("seq", "product_id", "after_row", "ts_ms")
    return start_batches(
        projected_changes,
        partial(log_changes, warehouse=warehouse),
        progress,
        "product_log",
    )


def log_changes(changes: DataFrame, batch: Batch, warehouse: Warehouse) -> None:
    """Write a micro-batch of changes to ``warehouse.product_log``. Tombstones have no timestamp and are dropped."""
    effective_from = timestamp_millis(
        least(greatest("ts_ms", lit(0)), lit(to_millis(datetime.max)))
    )
    timestamped_changes = changes.where(isnotnull("ts_ms"))
    dimensions.write_changes(
        warehouse.product_log,
        timestamped_changes,
        "product_id",
        ["ts_ms", "seq"],
        effective_from,
        batch,
    )


def enrich_order_lines(
    orders: DataFrame, warehouse: Warehouse, initial_products: DataFrame | None = None
) -> DataFrame:
    """Explode a micro-batch of timestamped orders into lines and join each to its product as of the order time.

    ``initial_products`` is the product snapshot from before the first change, if the changelog does not include it.
    """
    lines = facts.explode_items(
        orders.select("seq", "order_id", "created_at", "ts", "items")
    )
    changes = dimensions.get_candidate_changes(
        warehouse.product_log, lines, "product_id", "ts"
    )
    if initial_products is not None:
        snapshot = catalog.snapshot_to_changelog(
            prefilter_by_keys(initial_products, lines, "product_id")
        )
        changes = changes.unionByName(snapshot, allowMissingColumns=True)
    return enrich.enrich_items_asof(lines, changes)


def publish_enriched_lines(
    orders: DataFrame, batch: Batch, warehouse: Warehouse, target: Feed
) -> None:
    """Publish the output of ``enrich_order_lines`` for a micro-batch."""
    write_events(
        messages.encode_enriched_lines(enrich_order_lines(orders, warehouse)),
        target,
        batch,
    )


def start_item_enrichment(
    order_events: DataFrame,
    changes: DataFrame,
    warehouse: Warehouse,
    target: Feed,
    progress: Progress,
) -> Job:
    """Publish each order line with the product version that was current at order time.

    The changelog catches up first and is reloaded for every micro-batch, so changes apply without a
    restart. A change that reaches the changelog after an order was processed does not update that order.
    """
    publish = partial(publish_enriched_lines, warehouse=warehouse, target=target)
    orders = facts.parse_order_timestamps(order_events).select(
        "seq", "order_id", "created_at", "ts", "items"
    )
    return Job.of(
        lambda: start_and_catch_up(
            partial(start_catalog_log, changes, warehouse), progress
        ),
        lambda: start_batches(orders, publish, progress, "enriched_items"),
    )


def start_items_with_product(
    order_events: DataFrame, products: DataFrame, target: Feed, progress: Progress
) -> Job:
    """Publish each order line joined to its product, dropping lines with no matching product."""
    lines = enrich.enrich_items(facts.explode_items(order_events), products)
    return start_writer(
        create_event_writer(messages.encode_enriched_lines(lines), target),
        progress,
        "items_with_product",
    )


def start_legacy_orders_with_product(
    legacy_orders: DataFrame, products: DataFrame, target: Feed, progress: Progress
) -> Job:
    """Publish every single-product order left-joined to its product, which is null if there is no match."""
    records = messages.encode_legacy_orders(
        enrich.enrich_orders_left(legacy_orders, products)
    )
    return start_writer(
        create_event_writer(records, target), progress, "legacy_orders_with_product"
    )


def start_complete_orders(
    order_events: DataFrame, products: DataFrame, target: Feed, progress: Progress
) -> Job:
    """Publish each order as one document with the full product record nested in each line.

    All lines of an order arrive in one record, so each document is complete within its micro-batch and the
    job is stateless.
    """

    def publish(orders: DataFrame, batch: Batch) -> None:
        write_events(
            messages.encode_complete_orders(enrich.complete_orders(orders, products)),
            target,
            batch,
        )

    orders = order_events.select(
        "seq", "order_id", "user_id", "created_at", "price", "items"
    )
    return start_batches(orders, publish, progress, "complete_orders")


def start_placed_statuses(
    order_events: DataFrame, target: Feed, progress: Progress
) -> Job:
    """Publish the initial status event for each incoming order."""
    records = messages.encode_statuses(facts.placed_statuses(order_events))
    return start_writer(
        create_event_writer(records, target), progress, "placed_statuses"
    )
