"""Jobs that load streams into warehouse tables with exactly-once semantics."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from tiffin.functions.times import parse_time
from tiffin.operators import facts
from tiffin.operators.enrich import enrich_items
from tiffin.operators.quality import add_fingerprint
from tiffin.operators.skew import prefilter_by_keys, skew_join
from tiffin.sources import messages, quarantine, topics
from tiffin.sources.feeds import Feed, stream_events
from tiffin.sources.store import Batch, KeyedTable, Table
from tiffin.streaming.runner import Job, Progress, Sink, cached, start_batches
from tiffin.warehouse import Warehouse


def ingest_topic(
    decoded: DataFrame, sink: Sink, warehouse: Warehouse, progress: Progress, name: str
) -> Job:
    """Route a decoded topic's valid records to ``sink`` and its invalid records to ``warehouse.quarantine(name)``."""
    quarantine_table = warehouse.quarantine(name)

    def process_batch(records: DataFrame, batch: Batch) -> None:
        with cached(records):
            quarantine_table.append(quarantine.rejected(records), batch)
            sink(quarantine.accepted(records), batch)

    return start_batches(
        quarantine.clear_valid_raw_text(decoded, "record_value"),
        process_batch,
        progress,
        name,
    )


def start_quarantine(
    rejected: DataFrame, warehouse: Warehouse, progress: Progress, name: str
) -> Job:
    """Append a stream of undecodable topic records to ``warehouse.quarantine(name)``."""
    return start_batches(
        rejected, warehouse.quarantine(name).append, progress, f"quarantine-{name}"
    )


def upsert_with_history(
    history_table: Table, current_table: KeyedTable, scanned: bool = False
) -> Sink:
    """Return a sink that appends to ``history_table`` and upserts into ``current_table``. Rows may be out of order."""

    def write_batch(rows: DataFrame, batch: Batch) -> None:
        appended_rows = history_table.append(rows, batch, scanned)
        current_table.upsert(appended_rows.withColumn("versions", lit(1)), batch)

    return write_batch


def start_orders_ingest(
    records: DataFrame, warehouse: Warehouse, progress: Progress
) -> Job:
    """Load the raw order topic into ``warehouse.orders``."""

    def write_orders(order_events: DataFrame, batch: Batch) -> None:
        warehouse.orders.append(
            facts.build_order_facts(facts.parse_order_timestamps(order_events)),
            batch,
            scanned=True,
        )

    return ingest_topic(
        topics.decode_orders(records), write_orders, warehouse, progress, "orders"
    )


def start_items_ingest(
    records: DataFrame, products: DataFrame, warehouse: Warehouse, progress: Progress
) -> Job:
    """Load order lines from the raw order topic, joined to their products, into ``warehouse.order_items``."""

    def write_items(order_events: DataFrame, batch: Batch) -> None:
        lines = facts.explode_items(facts.parse_order_timestamps(order_events))
        warehouse.order_items.append(
            facts.build_item_facts(enrich_items(lines, products)), batch
        )

    return ingest_topic(
        topics.decode_orders(records), write_items, warehouse, progress, "order_items"
    )


def start_status_log(
    records: DataFrame, warehouse: Warehouse, progress: Progress
) -> Job:
    """Load the raw status topic into ``warehouse.status_log``."""
    decoded = topics.decode_status_log(records)
    return ingest_topic(
        decoded,
        partial(warehouse.status_log.append, scanned=True),
        warehouse,
        progress,
        "status_log",
    )


def start_position_tables(
    pings: DataFrame, warehouse: Warehouse, progress: Progress
) -> Job:
    """Append every ping to ``warehouse.courier_positions`` and upsert the latest into ``warehouse.current_positions``."""
    write_positions = upsert_with_history(
        warehouse.courier_positions, warehouse.current_positions, scanned=True
    )
    return start_batches(
        facts.build_delivery_facts(facts.parse_event_timestamps(pings)),
        write_positions,
        progress,
        "courier_positions",
    )


def start_feed_tables(
    items_feed: Feed, orders_feed: Feed, warehouse: Warehouse, progress: Progress
) -> Job:
    """Load the order topology's two output feeds into the order item, order history and current order tables."""
    items = facts.build_item_facts(
        messages.decode_lines_with_products(stream_events(warehouse.spark, items_feed))
    )
    versions = messages.decode_enriched_orders(
        stream_events(warehouse.spark, orders_feed)
    )
    write_items = partial(warehouse.order_items.append, scanned=True)
    write_versions = upsert_with_history(
        warehouse.order_statuses, warehouse.current_orders, scanned=True
    )
    return Job.of(
        lambda: start_batches(items, write_items, progress, "items_from_feed"),
        lambda: start_batches(versions, write_versions, progress, "versions_from_feed"),
    )


def start_order_dedupe(
    order_events: DataFrame, warehouse: Warehouse, progress: Progress
) -> Job:
    """Deduplicate order records into ``warehouse.distinct_order_events``, keeping the first occurrence by ``seq``.

    A retry can arrive arbitrarily late, so a watermark could never safely evict state. The target table serves as
    the state instead: duplicates share an order time, so only fingerprints in the matching partitions are read.
    If the first occurrence is read after one of its duplicates, it replaces that duplicate.
    """
    table = warehouse.distinct_order_events

    def deduplicate_batch(records: DataFrame, batch: Batch) -> None:
        records = add_fingerprint(records).withColumn("ts", parse_time("created_at"))
        if table.periods():
            existing = prefilter_by_keys(
                table.read(table.periods_of(records)), records, "fingerprint"
            )
            existing = existing.select("fingerprint", col("seq").alias("seen_seq"))
            records = skew_join(
                records,
                existing,
                "fingerprint",
                "left_anti",
                col("seen_seq") <= col("seq"),
            )
        table.upsert(records, batch)

    return start_batches(
        order_events.where(isnotnull("order_id")),
        deduplicate_batch,
        progress,
        "distinct_order_events",
    )
