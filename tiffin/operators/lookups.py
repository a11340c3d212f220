"""Queries for the order and account pages, over all orders or users or for specific ids.

Inputs are timestamped rows (see ``facts``). Id filters are pushed down to the scans.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from tiffin.functions.columns import collect_in_order, coalesce_array, make_struct
from tiffin.functions.numbers import sum_money
from tiffin.operators.couriers import current_positions
from tiffin.operators.enrich import enrich_items, enrich_orders_left
from tiffin.operators.facts import (
    build_delivery_facts,
    explode_items,
    final_orders,
    build_item_facts,
    filter_by_values,
    build_order_facts,
)
from tiffin.operators.lifecycle import get_current_versions, is_near_order
from tiffin.operators.ranking import get_top_k_per_group
from tiffin.operators.skew import skew_join

# Display limits for the order page.
MAX_LINES_SHOWN = 20
MAX_STATUSES_SHOWN = 50

_ORDER_HEADER_COLUMNS = ("order_id", "user_id", "delivery_lat", "delivery_lon")
_LINE_DISPLAY_FIELDS = {
    "product": "product_name",
    "price": "product_price",
    "image": "product_image",
    "quantity": "quantity",
}


def get_order_detail(
    orders: DataFrame,
    products: DataFrame,
    statuses: DataFrame,
    pings: DataFrame,
    order_ids: Collection[str] | None = None,
) -> DataFrame:
    """Return one document per order with its header, first known products, latest statuses and courier position.

    A requested id with no matching order yields null header fields and empty arrays.
    """
    orders, statuses, pings = (
        filter_by_values(feed, "order_id", order_ids)
        for feed in (orders, statuses, pings)
    )
    latest_orders = final_orders(orders)
    lines = enrich_orders_left(
        explode_items(build_order_facts(latest_orders), keep_empty=True), products
    )
    items = build_item_facts(lines.withColumn("is_known", isnotnull("product")))
    order_timestamps = latest_orders.select("order_id", col("ts").alias("order_ts"))
    events = skew_join(
        statuses, order_timestamps, "order_id", "left_semi", is_near_order()
    )
    return _build_order_documents(
        items, events, build_delivery_facts(current_positions(pings)), order_ids
    )


def get_stored_order_detail(
    orders: DataFrame,
    items: DataFrame,
    versions: DataFrame,
    positions: DataFrame,
    order_ids: Collection[str] | None = None,
) -> DataFrame:
    """Build the ``get_order_detail`` result from the stored orders, items, versions and current positions tables."""
    orders, items, versions, positions = (
        filter_by_values(table, "order_id", order_ids)
        for table in (orders, items, versions, positions)
    )
    # The tables hold lines and versions for every order record; keep only those of each order's latest record.
    latest_orders = final_orders(orders).select("seq", *_ORDER_HEADER_COLUMNS)
    latest_seq = latest_orders.select("order_id", "seq")
    events = skew_join(
        versions, latest_seq, "order_id", "left_semi", col("order_seq") == col("seq")
    )
    latest_items = latest_orders.join(items, ["order_id", "seq"], "left").withColumn(
        "is_known", isnotnull("pos")
    )
    return _build_order_documents(
        latest_items,
        events.withColumnRenamed("status_seq", "seq"),
        positions,
        order_ids,
    )


def _build_order_documents(
    items: DataFrame,
    events: DataFrame,
    positions: DataFrame,
    order_ids: Collection[str] | None,
) -> DataFrame:
    """Build one nested document per order.

    ``items`` includes the header columns and comes from one record per order, which bounds the group size.
    """
    known_lines = collect_in_order(
        "pos", make_struct(**_LINE_DISPLAY_FIELDS), col("is_known")
    )
    headers = items.groupBy(*_ORDER_HEADER_COLUMNS).agg(
        F.slice(known_lines, 1, MAX_LINES_SHOWN).alias("products")
    )
    latest_events = get_top_k_per_group(
        events, ["order_id"], [desc("ts"), desc("seq")], MAX_STATUSES_SHOWN
    )
    timelines = latest_events.groupBy("order_id").agg(
        collect_in_order("place", struct("ts", "status")).alias("statuses")
    )
    courier_positions = positions.select(
        "order_id",
        struct("delivery_lat", "delivery_lon", "ts").alias("delivery_status"),
    )

    documents = headers.join(timelines, "order_id", "left").join(
        courier_positions, "order_id", "left"
    )
    if order_ids is not None:
        requested_ids = explode(lit(sorted(set(order_ids))).cast("array<string>"))
        documents = (
            items.sparkSession.range(1)
            .select(requested_ids.alias("order_id"))
            .join(documents, "order_id", "left")
        )
    return documents.withColumns(
        {"products": coalesce_array("products"), "statuses": coalesce_array("statuses")}
    )


def get_order_lines(
    orders: DataFrame,
    products: DataFrame,
    order_ids: Collection[str] | None = None,
    k: int = MAX_LINES_SHOWN,
) -> DataFrame:
    """Return each order's first ``k`` lines with a known product, ranked in ``place``, with catalog prices."""
    items = build_item_facts(
        enrich_items(
            explode_items(
                final_orders(filter_by_values(orders, "order_id", order_ids))
            ),
            products,
        )
    )
    display_lines = items.select(
        "order_id",
        "pos",
        *(col(source).alias(name) for name, source in _LINE_DISPLAY_FIELDS.items())
    )
    return get_top_k_per_group(display_lines, ["order_id"], ["pos"], k).select(
        "order_id", "place", *_LINE_DISPLAY_FIELDS
    )


def get_user_orders(
    orders: DataFrame, statuses: DataFrame, user_id: int | None = None, k: int = 50
) -> DataFrame:
    """Return each user's ``k`` orders with the most recent status change, ranked in ``place``."""
    if user_id is not None:
        # An amendment can reassign an order to another user, so all records of the user's orders are needed.
        user_order_ids = (
            filter_by_values(orders, "user_id", [user_id]).select("order_id").distinct()
        )
        orders, statuses = (
            skew_join(feed, user_order_ids, "order_id", "left_semi")
            for feed in (orders, statuses)
        )
    return get_latest_user_orders(get_current_versions(orders, statuses), user_id, k)


def get_latest_user_orders(
    current_versions: DataFrame, user_id: int | None = None, k: int = 50
) -> DataFrame:
    """Build the ``get_user_orders`` result from each order's current version."""
    user_orders = current_versions.where(
        isnotnull("user_id") if user_id is None else col("user_id") == user_id
    )
    latest_orders = get_top_k_per_group(
        user_orders, ["user_id"], [desc("ts"), "order_id"], k
    )
    return latest_orders.select("user_id", "place", "order_id", "price", "ts")


def summarize_users(
    users: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each user's order count, spend, first and last order time, and top category by line count."""
    latest_orders = (
        final_orders(orders)
        .where(isnotnull("user_id"))
        .select("user_id", "ts", "price", "items")
    )
    lines = enrich_orders_left(explode_items(latest_orders, keep_empty=True), products)
    # Count order-level metrics only on the first line, so one pass computes both totals and categories.
    is_first_line = coalesce("pos", lit(0)) == 0
    per_category = lines.groupBy(
        "user_id", col("product.category").alias("category")
    ).agg(
        count("*").alias("lines"),
        count_if(is_first_line).alias("orders"),
        sum_money(when(is_first_line, col("price"))).alias("spend"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    category_sort_key = when(
        isnotnull("category"),
        make_struct(fewer_lines=-col("lines"), category="category"),
    )
    per_user = per_category.groupBy("user_id").agg(
        F.sum("orders").alias("orders"),
        sum_money("spend").alias("spend"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.min(category_sort_key)["category"].alias("top_category"),
    )
    return (
        users.select("user_id")
        .join(per_user, "user_id", "left")
        .fillna({"orders": 0, "spend": 0.0})
    )
