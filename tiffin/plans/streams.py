"""Entry points that run each streaming job once over the input tables and return its output.

To run a job continuously, or to configure its sources and sinks, use ``tiffin.streaming`` or the command line.
"""

from collections.abc import Collection
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, lit

from tiffin.functions.numbers import sum_money
from tiffin.functions.times import HOUR, MINUTE
from tiffin.operators import catalog, facts, kitchen
from tiffin.plans.inputs import REPORT_TIME, Inputs
from tiffin.sources import messages
from tiffin.sources.feeds import read_events
from tiffin.streaming import (
    aggregates,
    alerts,
    applications,
    delivery_service,
    enrichment,
    ingest,
    product_feed,
    statuses,
)
from tiffin.warehouse import Warehouse


def raw_topics_to_dashboards(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    period: timedelta = HOUR,
    grain: timedelta = MINUTE,
) -> DataFrame:
    """Run end to end: load the warehouse from the raw topics, apply retention and return the full dashboard."""
    warehouse = _load_warehouse_from_topics(Inputs(spark, data_dir), "topic_records")
    warehouse.apply_retention(as_of)
    return applications.read_dashboard(warehouse, as_of, period, grain)


def raw_topics_to_order_pages(
    spark: SparkSession, data_dir: str, order_ids: Collection[str] | None = None
) -> DataFrame:
    """Load the warehouse from the raw topics and build each order's page from the four stored tables."""
    return applications.stored_order_pages(
        _load_warehouse_from_topics(Inputs(spark, data_dir), "topic_records"), order_ids
    )


def raw_topics_to_overview(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Load the warehouse from the raw topics and return sliding-window totals for the current and previous minute."""
    return applications.read_overview(
        _load_warehouse_from_topics(Inputs(spark, data_dir), "topic_records"), as_of
    )


def raw_topics_to_user_orders(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    """Load the warehouse from the raw topics and return the current version of each user's 50 latest orders."""
    return applications.read_user_orders(
        _load_warehouse_from_topics(Inputs(spark, data_dir), "topic_records"), user_id
    )


def raw_topics_to_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse from the raw and catalog CDC topics and return order lines with point-in-time product data."""
    return _load_warehouse_from_topics(
        Inputs(spark, data_dir), "topic_records", "catalog_records"
    ).order_items.read()


def published_feeds_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish enriched lines and orders, load the item and status tables from those feeds, and return their union."""
    data = Inputs(spark, data_dir)
    source_warehouse, checkpoints = data.new_warehouse()
    feeds = source_warehouse.feed("enriched_items"), source_warehouse.feed(
        "enriched_orders"
    )
    streams = map(data.stream, ("order_events", "status_events", "product_changes"))
    applications.start_order_topology(
        *streams, source_warehouse, *feeds, checkpoints
    ).wait()

    target_warehouse, checkpoints = data.new_warehouse()
    ingest.start_feed_tables(*feeds, target_warehouse, checkpoints).wait()
    product_cols = [
        f"product_{name}" for name in ("id", "name", "category", "image", "price")
    ]
    items = target_warehouse.order_items.read().select(
        lit("order_items").alias("table_name"),
        "order_id",
        "ts",
        *product_cols,
        "quantity",
    )
    versions = target_warehouse.order_statuses.read().select(
        lit("order_statuses").alias("table_name"),
        "order_id",
        "ts",
        "status",
        "user_id",
        "price",
        "items",
    )
    return items.unionByName(versions, allowMissingColumns=True)


def run_product_feed_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog as a feed, run its three downstream jobs, and return the union of their order lines."""
    data = Inputs(spark, data_dir)
    warehouse, checkpoints = data.new_warehouse()
    products, *sinks = map(
        warehouse.feed, ("products", "legacy_orders", "order_items", "complete_orders")
    )
    product_feed.start_product_feed(
        data.products, data.stream("product_changes"), products, checkpoints
    ).wait()
    order_streams = map(data.stream, ("order_events", "legacy_orders"))
    product_feed.start_product_feed_jobs(
        *order_streams, products, warehouse, *sinks, checkpoints
    ).wait()

    legacy_events, item_events, complete_events = (
        read_events(spark, sink) for sink in sinks
    )
    documents = facts.final_orders(
        messages.decode_complete_orders(complete_events, with_product_ids=True)
    )
    lines = facts.explode_items(documents.select("seq", "order_id", "items")).select(
        "*", "product.*"
    )
    outputs = {
        "legacy": messages.decode_legacy_orders(legacy_events).withColumn(
            "pos", lit(0)
        ),
        "items": messages.decode_enriched_lines(item_events),
        "complete": lines.withColumnsRenamed(
            {"productId": "product_id", "price": "catalog_price"}
        ),
    }
    output_cols = "seq pos order_id product_id quantity name description category image catalog_price".split()
    labeled_dfs = (
        df.select(lit(name).alias("output_name"), *output_cols)
        for name, df in outputs.items()
    )
    return reduce(DataFrame.union, labeled_dfs)


def run_order_topology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run item enrichment, the status join and the sliding-window totals together, and summarize each output."""
    data = Inputs(spark, data_dir)
    warehouse, checkpoints = data.new_warehouse()
    items_feed = warehouse.feed("enriched_items")
    orders_feed = warehouse.feed("enriched_orders")
    streams = map(data.stream, ("order_events", "status_events", "product_changes"))
    applications.start_order_topology(
        *streams, warehouse, items_feed, orders_feed, checkpoints
    ).wait()

    outputs = {
        "items": (
            messages.decode_enriched_lines(read_events(spark, items_feed)),
            "catalog_price",
        ),
        "statuses": (
            messages.decode_enriched_orders(read_events(spark, orders_feed)),
            "price",
        ),
        "windows": (warehouse.window_totals.read(), "revenue"),
    }
    summaries = [
        df.agg(
            lit(name).alias("output_name"),
            count("*").alias("row_count"),
            sum_money(amount_col).alias("amount"),
        )
        for name, (df, amount_col) in outputs.items()
    ]
    return reduce(DataFrame.union, summaries)


def stream_enrich_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish order lines enriched with the product version as of the order time."""
    data = Inputs(spark, data_dir)
    warehouse, checkpoints = data.new_warehouse()
    feed = warehouse.feed("enriched_items")
    enrichment.start_item_enrichment(
        data.stream("order_events"),
        data.stream("product_changes"),
        warehouse,
        feed,
        checkpoints,
    ).wait()
    return messages.decode_enriched_lines(read_events(spark, feed)).drop("created_at")


def stream_order_items_with_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish order lines joined to the product table."""
    data = Inputs(spark, data_dir)
    warehouse, checkpoints = data.new_warehouse()
    feed = warehouse.feed("items_with_product")
    enrichment.start_items_with_product(
        data.stream("order_events"), data.products, feed, checkpoints
    ).wait()
    return messages.decode_enriched_lines(read_events(spark, feed)).drop("ts")


def stream_legacy_orders_with_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish legacy single-product orders left-joined to the product table."""
    data = Inputs(spark, data_dir)
    warehouse, checkpoints = data.new_warehouse()
    feed = warehouse.feed("legacy_orders_with_product")
    enrichment.start_legacy_orders_with_product(
        data.stream("legacy_orders"), data.products, feed, checkpoints
    ).wait()
    return messages.decode_legacy_orders(read_events(spark, feed))


def stream_complete_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish order documents with full product records nested in their lines, and return the latest per order."""
    data = Inputs(spark, data_dir)
    warehouse, checkpoints = data.new_warehouse()
    feed = warehouse.feed("complete_orders")
    enrichment.start_complete_orders(
        data.stream("order_events"), data.products, feed, checkpoints
    ).wait()
    return (
        facts.final_orders(messages.decode_complete_orders(read_events(spark, feed)))
        .where(isnotnull("items"))
        .drop("seq")
    )


def stream_placed_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the initial ``PLACED_ORDER`` status event for every incoming order."""
    data = Inputs(spark, data_dir)
    warehouse, checkpoints = data.new_warehouse()
    feed = warehouse.feed("placed_statuses")
    enrichment.start_placed_statuses(
        data.stream("order_events"), feed, checkpoints
    ).wait()
    return messages.decode_statuses(read_events(spark, feed))


def stream_travel_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the estimated distance and travel time to the customer's home for each incoming order."""
    data = Inputs(spark, data_dir)
    warehouse, checkpoints = data.new_warehouse()
    feed = warehouse.feed("travel_estimates")
    read_users = partial(data.table, "shop_users")
    delivery_service.start_travel_estimates(
        data.stream("order_events"), read_users, feed, checkpoints
    ).wait()
    return messages.decode_travel_estimates(read_events(spark, feed))


def stream_join_order_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order and status streams within a two-hour window and publish one enriched order per match."""
    data = Inputs(spark, data_dir)
    warehouse, checkpoints = data.new_warehouse()
    feed = warehouse.feed("enriched_orders")
    statuses.start_status_join(
        data.stream("order_events"),
        data.stream("status_events"),
        warehouse,
        feed,
        checkpoints,
    ).wait()
    return messages.decode_enriched_orders(read_events(spark, feed))


def stream_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the product CDC stream to the product table and return the active products."""
    data = Inputs(spark, data_dir)
    warehouse, checkpoints = data.new_warehouse()
    enrichment.start_catalog_upsert(
        data.stream("product_changes"), warehouse, checkpoints
    ).wait()
    return catalog.get_active_products(warehouse.products.read())


def stream_dedupe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store the order stream, dropping producer retries but keeping amendments."""
    data = Inputs(spark, data_dir)
    warehouse, checkpoints = data.new_warehouse()
    ingest.start_order_dedupe(
        data.stream("order_events"), warehouse, checkpoints
    ).wait()
    return warehouse.distinct_order_events.read().select(
        "seq", "order_id", "created_at", "user_id", "price"
    )


def ingest_orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw order topic into the orders table, quarantining invalid messages."""
    data = Inputs(spark, data_dir)
    warehouse, checkpoints = data.new_warehouse()
    ingest.start_orders_ingest(
        data.stream("topic_records"), warehouse, checkpoints
    ).wait()
    return warehouse.orders.read().drop("items")


def ingest_order_items_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw order topic into the order items table with product attributes, quarantining invalid messages."""
    data = Inputs(spark, data_dir)
    warehouse, checkpoints = data.new_warehouse()
    ingest.start_items_ingest(
        data.stream("topic_records"), data.products, warehouse, checkpoints
    ).wait()
    return warehouse.order_items.read()


def decode_status_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw status topic as typed events, keeping tombstones and quarantining malformed JSON."""
    data = Inputs(spark, data_dir)
    warehouse, checkpoints = data.new_warehouse()
    ingest.start_status_log(data.stream("topic_records"), warehouse, checkpoints).wait()
    return warehouse.status_log.read()


def upsert_order_status_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each order's status history, upsert its current state, and return the current rows."""
    data = Inputs(spark, data_dir)
    warehouse, checkpoints = data.new_warehouse()
    statuses.start_status_tables(
        data.stream("order_events"),
        data.stream("status_events"),
        warehouse,
        checkpoints,
    ).wait()
    return warehouse.current_orders.read().drop("order_seq", "status_seq")


def upsert_courier_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each order's courier position history, upsert its latest position, and return the latest positions."""
    data = Inputs(spark, data_dir)
    warehouse, checkpoints = data.new_warehouse()
    ingest.start_position_tables(
        data.stream("courier_pings"), warehouse, checkpoints
    ).wait()
    return warehouse.current_positions.read().drop("seq")


def stream_hopping_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count and revenue per one-minute sliding window, with a one-minute grace period."""
    data = Inputs(spark, data_dir)
    warehouse, checkpoints = data.new_warehouse()
    aggregates.start_window_totals(
        data.stream("order_events"), warehouse, checkpoints
    ).wait()
    return warehouse.window_totals.read()


def stream_popular_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the top five categories per minute as orders arrive."""
    data = Inputs(spark, data_dir)
    warehouse, checkpoints = data.new_warehouse()
    aggregates.start_category_rankings(
        data.stream("order_events"), data.products, warehouse, checkpoints
    ).wait()
    return warehouse.category_rankings.read().drop("revision")


def stream_courier_signal_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize courier pings per order to identify signal dropouts and trackers left running."""
    data = Inputs(spark, data_dir)
    warehouse, checkpoints = data.new_warehouse()
    aggregates.start_signal_sessions(
        data.stream("courier_pings"), warehouse, checkpoints
    ).wait()
    return warehouse.signal_sessions.read()


def stream_stuck_order_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Open an alert for each order that cooks for over a minute, and resolve it on dispatch or delivery."""
    data = Inputs(spark, data_dir)
    warehouse, checkpoints = data.new_warehouse()
    alerts.start_cooking_alerts(
        data.stream("status_events"), warehouse, checkpoints, as_of=as_of
    ).wait()
    return kitchen.get_due_alerts(warehouse.cooking_alerts.read(), as_of)


def stream_arrival_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per order when the courier first comes within 500 metres of the delivery location."""
    data = Inputs(spark, data_dir)
    warehouse, checkpoints = data.new_warehouse()
    alerts.start_arrival_alerts(
        data.stream("courier_pings"), data.order_events, warehouse, checkpoints
    ).wait()
    return warehouse.arrival_alerts.read()


def _load_warehouse_from_topics(data: Inputs, *table_names: str) -> Warehouse:
    warehouse, checkpoints = data.new_warehouse()
    records = reduce(DataFrame.union, map(data.stream, table_names))
    applications.start_warehouse_loads(
        records, data.products, warehouse, checkpoints
    ).wait()
    return warehouse
