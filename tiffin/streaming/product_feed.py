"""A job that publishes the catalog as a feed, and three order jobs that look up products only in that feed.

Each order is joined to its products as of the order's ``received_at``: the highest-``seq`` change received by then,
falling back to the initial snapshot. Product inserts, updates and deletes therefore take effect without a restart,
and a replay produces the same results as the live run.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from tiffin.operators import catalog, enrich, facts
from tiffin.sources import messages
from tiffin.sources.feeds import Feed, stream_events, write_events
from tiffin.sources.store import Batch
from tiffin.streaming import dimensions
from tiffin.streaming.runner import (
    Job,
    Progress,
    cached,
    start_and_catch_up,
    start_batches,
)
from tiffin.warehouse import Warehouse


def start_product_feed(
    products: DataFrame, changes: DataFrame, product_feed: Feed, progress: Progress
) -> Job:
    """Publish the product snapshot and then each change, keyed by product ID; a null value is a tombstone."""

    def publish(rows: DataFrame, batch: Batch) -> None:
        write_events(messages.encode_product_changes(rows), product_feed, batch)

    snapshot = catalog.snapshot_to_changelog(products).withColumn(
        "received_at", lit(None).cast("timestamp")
    )
    publish(snapshot, Batch("snapshot", 0))
    return start_batches(changes, publish, progress, "product_feed")


def start_product_feed_jobs(
    order_events: DataFrame,
    legacy_orders: DataFrame,
    product_feed: Feed,
    warehouse: Warehouse,
    legacy_feed: Feed,
    items_feed: Feed,
    complete_feed: Feed,
    progress: Progress,
) -> Job:
    """Publish legacy single-product orders, order lines and complete orders, enriched with products from the feed."""
    changelog = warehouse.published_products

    def write_product_changes(changes: DataFrame, batch: Batch) -> None:
        dimensions.write_changes(
            changelog, changes, "product_id", ["seq"], col("received_at"), batch
        )

    def join_products(rows: DataFrame) -> DataFrame:
        changes = dimensions.get_candidate_changes(
            changelog, rows, "product_id", "received_at"
        )
        return enrich.join_asof_received(
            rows, changes, "product_id", col("after_row"), "product"
        )

    def publish_legacy_orders(orders: DataFrame, batch: Batch) -> None:
        with cached(orders):
            write_events(
                messages.encode_legacy_orders(join_products(orders)), legacy_feed, batch
            )

    def publish_nested_orders(orders: DataFrame, batch: Batch) -> None:
        with cached(orders):
            lines = join_products(facts.explode_items(orders, keep_empty=True))
        write_events(
            messages.encode_enriched_lines(lines.where(isnotnull("product"))),
            items_feed,
            batch,
        )
        documents = enrich.collect_order_items(
            lines.where(isnotnull("order_id")), productId="product_id"
        )
        write_events(messages.encode_complete_orders(documents), complete_feed, batch)

    product_changes = messages.decode_product_changes(
        stream_events(warehouse.spark, product_feed)
    )
    nested_orders = order_events.drop("delivery_lat", "delivery_lon")
    return Job.of(
        lambda: start_and_catch_up(
            partial(
                start_batches,
                product_changes,
                write_product_changes,
                name="published_products",
            ),
            progress,
        ),
        lambda: start_batches(
            legacy_orders, publish_legacy_orders, progress, "legacy_orders_from_feed"
        ),
        lambda: start_batches(
            nested_orders, publish_nested_orders, progress, "orders_from_feed"
        ),
    )
