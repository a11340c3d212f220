"""Ingestion and export jobs: CSV loads, message decoding and publishing, and retention."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit

from tiffin.operators import catalog, facts, lifecycle
from tiffin.plans.inputs import REPORT_TIME, Inputs
from tiffin.session import run_concurrently
from tiffin.sources import csv_import, messages, quarantine, topics
from tiffin.sources.feeds import read_events, write_events
from tiffin.workspace import new_temp_path


def load_products_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the product CSV lines into a table with sequential IDs, quarantining invalid lines."""
    return _load_csv(spark, data_dir, csv_import.PRODUCTS_CSV_LAYOUT, folder)


def load_users_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the customer CSV lines into a table with sequential IDs, quarantining invalid lines."""
    return _load_csv(spark, data_dir, csv_import.USERS_CSV_LAYOUT, folder)


def validate_topic_records(
    spark: SparkSession, data_dir: str, folder: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine and return invalid order, status and courier messages, or fail fast if ``strict`` is set.

    Accepted and rejected counts per topic are written to ``<folder>/counts``.
    """
    folder = folder or new_temp_path(spark, "validation")
    validated_records = topics.validate_events(
        Inputs(spark, data_dir).table("topic_records")
    ).select("seq", "topic", "reason", "record_value")
    result = quarantine.split_and_quarantine(
        quarantine.fail_on_rejected(validated_records) if strict else validated_records,
        f"{folder}/records",
        "record_value",
    )
    result.counts("topic").write.parquet(f"{folder}/counts")
    return result.rejected


def decode_ping_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Decode raw courier messages into typed positions with a geo point, quarantining invalid records."""
    pings = _quarantine_invalid(
        topics.decode_pings(Inputs(spark, data_dir).table("topic_records")), folder
    )
    return facts.build_delivery_facts(facts.parse_event_timestamps(pings))


def decode_product_changes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Decode CDC envelopes into a typed product changelog, including deletes, and quarantine invalid records."""
    changes = _quarantine_invalid(
        topics.read_cdc(Inputs(spark, data_dir).table("topic_records")), folder
    )
    return changes.select(
        "seq",
        "product_id",
        "op",
        "ts_ms",
        isnull("after_row").alias("is_delete"),
        *catalog.product_attributes(),
    )


def decode_flat_product_changes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Decode flattened CDC messages into a typed product changelog, quarantining invalid records."""
    changes = _quarantine_invalid(
        topics.read_flat_cdc(Inputs(spark, data_dir).table("topic_records")), folder
    )
    return changes.select(
        "seq",
        "product_id",
        isnull("after_row").alias("is_delete"),
        *catalog.product_attributes(),
    )


def encode_order_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish every order record as a keyed JSON message, then read back and decode the messages."""
    folder = folder or new_temp_path(spark, "orders")
    write_events(
        messages.encode_orders(Inputs(spark, data_dir).table("order_events")), folder
    )
    return messages.decode_orders(read_events(spark, folder))


def publish_product_snapshot(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the product table as keyed JSON messages, then read back and decode the messages."""
    folder = folder or new_temp_path(spark, "products")
    write_events(
        messages.encode_products(
            catalog.snapshot_to_changelog(Inputs(spark, data_dir).products)
        ),
        folder,
    )
    return messages.decode_products(read_events(spark, folder))


def expire_old_rows(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Load the four history tables, apply one-day retention, and report row counts before and after."""
    inputs = Inputs(spark, data_dir)
    warehouse, _ = inputs.new_warehouse()
    dfs_by_table = {
        warehouse.orders: facts.build_order_facts(inputs.orders),
        warehouse.order_items: inputs.items,
        warehouse.order_statuses: lifecycle.join_statuses(
            inputs.orders, inputs.statuses
        ),
        warehouse.courier_positions: facts.build_delivery_facts(inputs.pings),
    }
    run_concurrently(
        spark, [partial(table.append, df) for table, df in dfs_by_table.items()]
    )

    tables = warehouse.history_tables()
    counts_before = run_concurrently(
        spark, [table.read().count for table in tables.values()]
    )
    warehouse.apply_retention(as_of)
    reports = [
        table.read().agg(
            lit(name).alias("table_name"),
            lit(count_before).cast("bigint").alias("rows_before"),
            count("*").alias("rows_kept"),
            F.min("ts").alias("oldest_ts"),
        )
        for (name, table), count_before in zip(tables.items(), counts_before)
    ]
    return reduce(DataFrame.union, reports)


def _load_csv(
    spark: SparkSession, data_dir: str, layout: csv_import.CsvLayout, folder: str | None
) -> DataFrame:
    csv_lines = Inputs(spark, data_dir).table("import_lines")
    result = csv_import.load_dimension_csv(
        csv_lines, layout, folder or new_temp_path(spark, "import")
    )
    return result.accepted.drop("created_at", "updated_at")


def _quarantine_invalid(df: DataFrame, folder: str | None) -> DataFrame:
    return quarantine.split_and_quarantine(
        df, folder or new_temp_path(df.sparkSession, "decoded"), "record_value"
    ).accepted
