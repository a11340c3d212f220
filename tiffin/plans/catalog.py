"""Product catalog jobs: snapshots and version history, sales impact, and scraping."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tiffin.functions.times import instant
from tiffin.operators import catalog, enrich, facts, popularity, quality, scraping
from tiffin.operators.skew import find_hot_keys
from tiffin.plans.inputs import REPORT_TIME, Inputs
from tiffin.schemas import PRODUCT_ATTRIBUTES
from tiffin.sources import topics
from tiffin.sources.catalog_export import (
    export_catalog_csv,
    export_catalog_json,
    round_trip_catalog_csv,
)
from tiffin.sources.quarantine import split_and_quarantine
from tiffin.workspace import new_temp_path


def catalog_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Build a point-in-time snapshot of the product table from the changes received up to ``as_of``."""
    changes = Inputs(spark, data_dir).table("product_changes")
    return catalog.changelog_to_snapshot(
        changes.where(col("received_at") <= instant(as_of))
    )


def catalog_from_change_topic(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rebuild the product table from raw CDC envelopes, quarantining invalid messages."""
    decoded = topics.read_cdc(Inputs(spark, data_dir).table("topic_records"))
    return catalog.changelog_to_snapshot(
        split_and_quarantine(
            decoded, folder or new_temp_path(spark, "changes"), "record_value"
        ).accepted
    )


def catalog_drift(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Diff the scanned product table against the changelog to find stale products that need republishing."""
    return catalog.diff_catalogs(
        Inputs(spark, data_dir).products, catalog_snapshot(spark, data_dir, as_of)
    )


def catalog_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product version with its validity period (SCD Type 2)."""
    changes = Inputs(spark, data_dir).table("product_changes")
    return catalog.build_version_history(changes, find_hot_keys(changes, "product_id"))


def category_revenue_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly sales per category at paid and list prices, using the catalog as of order time."""
    inputs = Inputs(spark, data_dir)
    lines = facts.explode_items(facts.final_orders(inputs.orders))
    return popularity.aggregate_category_revenue(
        enrich.enrich_items_asof(lines, inputs.table("product_changes"))
    )


def off_list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products sold at a price other than the list price at order time, with the revenue impact."""
    inputs = Inputs(spark, data_dir)
    lines = facts.explode_items(facts.final_orders(inputs.orders))
    return quality.off_list_prices(
        enrich.enrich_items_asof(lines, inputs.table("product_changes"))
    )


def dropped_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose product was not in the catalog at order time, with the reason."""
    inputs = Inputs(spark, data_dir)
    lines = facts.explode_items(inputs.orders_with("product_id"))
    dropped = enrich.find_dropped_lines(lines, inputs.table("product_changes"))
    return dropped.select("seq", "pos", "order_id", "product_id", "reason")


def scrape_catalog_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Extract products from the menu pages, export them as CSV and quarantine invalid pages."""
    folder = folder or new_temp_path(spark, "catalog")
    products = _scrape_products(spark, data_dir, folder).withColumn(
        "price", col("price").cast("double")
    )
    export_catalog_csv(products, f"{folder}/csv")
    return products.select(
        "file_name", "name", "description", "price", "category", "image"
    )


def scrape_catalog_json(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Extract products with crusts, sizes and prices, export them as JSON Lines and quarantine invalid pages."""
    folder = folder or new_temp_path(spark, "catalog")
    products = _scrape_products(spark, data_dir, folder)
    export_catalog_json(products, f"{folder}/json")
    return products.select(
        "file_name", "category", "price", "crusts", "crust_sizes", "prices"
    )


def pages_to_product_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Bootstrap a new shop's catalog: scrape the menu pages to CSV, then load it, assigning IDs in file name order."""
    folder = folder or new_temp_path(spark, "catalog")
    loaded = round_trip_catalog_csv(
        _scrape_products(spark, data_dir, folder).orderBy("file_name"), folder
    )
    return loaded.accepted.select("product_id", *PRODUCT_ATTRIBUTES)


def pending_product_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return menu pages listed in the sitemaps but not yet downloaded, quarantining malformed sitemaps."""
    inputs = Inputs(spark, data_dir)
    sitemaps = split_and_quarantine(
        scraping.parse_sitemaps(inputs.table("sitemaps")),
        folder or new_temp_path(spark, "sitemaps"),
        "xml_text",
    )
    return scraping.find_pending_pages(sitemaps.accepted, inputs.table("product_pages"))


def _scrape_products(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    pages = Inputs(spark, data_dir).table("product_pages")
    return split_and_quarantine(
        scraping.extract_catalog(pages), f"{folder}/pages", "html"
    ).accepted
