"""Order jobs: flattening, schema unification, backfills, pricing, data quality checks and customer views."""

from collections.abc import Collection
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tiffin.functions.times import instant
from tiffin.operators import baskets, enrich, facts, lookups, quality
from tiffin.plans.inputs import REPORT_DAY, Inputs

_LIVE_FEEDS = {
    "order_events": "created_at",
    "status_events": "updated_at",
    "courier_pings": "updated_at",
}


def order_documents(
    spark: SparkSession, data_dir: str, order_ids: Collection[str] | None = None
) -> DataFrame:
    """Return one nested row per order for the order page: header, products, statuses and courier."""
    inputs = Inputs(spark, data_dir)
    orders = inputs.orders_with("product_id", "quantity")
    return lookups.get_order_detail(
        orders, inputs.products, inputs.statuses, inputs.pings, order_ids
    )


def order_lines(
    spark: SparkSession, data_dir: str, order_ids: Collection[str] | None = None
) -> DataFrame:
    """Return flattened line items for the order page: product name, catalog price, image and quantity."""
    inputs = Inputs(spark, data_dir)
    return lookups.get_order_lines(
        inputs.orders_with("product_id", "quantity"), inputs.products, order_ids
    )


def user_order_lists(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    """Return each user's 50 orders with the most recent status changes, for the account page."""
    inputs = Inputs(spark, data_dir)
    return lookups.get_user_orders(inputs.orders, inputs.statuses, user_id)


def user_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count, total spend, first and last order, and favourite category."""
    inputs = Inputs(spark, data_dir)
    return lookups.summarize_users(
        inputs.users, inputs.orders_with("product_id"), inputs.products
    )


def orders_with_user_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order records with the customer's home coordinates, keeping orders with no matching customer."""
    inputs = Inputs(spark, data_dir)
    orders = enrich.attach_user_location(inputs.order_events, inputs.users)
    return orders.select("seq", "order_id", "user_id", "user_found", "lat", "lon")


def unnest_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode order records into one row per line item, keeping a single row for records with no items."""
    line_items = facts.explode_items(
        Inputs(spark, data_dir).order_events, keep_empty=True
    )
    return line_items.select(
        "seq",
        "pos",
        "order_id",
        "created_at",
        "user_id",
        "product_id",
        "quantity",
        col("paid_price").alias("unit_price"),
    )


def unify_order_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine legacy single-product orders and nested orders into a common schema with one row per order."""
    inputs = Inputs(spark, data_dir)
    return facts.unify_order_formats(
        inputs.orders, facts.parse_order_timestamps(inputs.table("legacy_orders"))
    )


def backfill_orders_table(
    spark: SparkSession, data_dir: str, second_load_from: datetime = REPORT_DAY
) -> DataFrame:
    """Load orders received before ``second_load_from`` into a partitioned table, upsert the rest, and return it."""
    inputs = Inputs(spark, data_dir)
    warehouse, _ = inputs.new_warehouse()
    is_second_load = col("received_at") >= instant(second_load_from)
    warehouse.merge_orders(inputs.orders.where(~is_second_load))
    warehouse.merge_orders(inputs.orders.where(is_second_load))
    return warehouse.final_orders.read()


def price_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group basket lines into nested orders, priced from the catalog."""
    inputs = Inputs(spark, data_dir)
    return enrich.price_orders(inputs.table("basket_lines"), inputs.products)


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose charged total does not reconcile with their line items."""
    return quality.find_total_mismatches(Inputs(spark, data_dir).orders)


def repeated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated or amended orders and the amount by which they overstate dashboard revenue."""
    return quality.repeated_orders(Inputs(spark, data_dir).orders)


def feed_health_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate and late records per hour in the order, status and courier feeds."""
    inputs = Inputs(spark, data_dir)
    reports = [
        quality.compute_feed_health(inputs.table(name), time_column).select(
            lit(name).alias("feed"), "*"
        )
        for name, time_column in _LIVE_FEEDS.items()
    ]
    return reduce(DataFrame.union, reports)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently co-purchased products for each product, with confidence and lift."""
    return baskets.rank_bought_together(
        baskets.baskets(Inputs(spark, data_dir).orders_with("product_id"))
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of any size with at least 0.5% support, as candidates for meal deals."""
    return baskets.mine_frequent_itemsets(
        baskets.baskets(Inputs(spark, data_dir).orders_with("product_id"))
    )
