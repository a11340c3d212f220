"""Enrich orders and order lines with product and user data.

The catalog and user tables grow with the shop, so no join here forces a broadcast of them. Spark
broadcasts them while they are under its size threshold; above it, it shuffles and splits hot keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    struct,
    unix_millis,
    when,
)

from tiffin.functions.columns import collect_in_order, make_struct
from tiffin.functions.lines import line_total
from tiffin.operators.catalog import deduplicate_changes_by_timestamp, product_struct
from tiffin.operators.facts import explode_items, final_orders
from tiffin.operators.skew import (
    carry_forward_split,
    add_running_max,
    skew_join,
    sort_into_range_partitions,
)
from tiffin.workspace import materialize

# Products with at most this many changes use a range join, which compares each line with every version.
MAX_COMPARED_VERSIONS = 256
_MAX_BROADCAST_IDS = 200_000
_ORDER_HEADER_COLUMNS = ("order_id", "seq", "user_id", "created_at", "price")


def enrich_items(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add each line's ``product``; lines with an unknown product are dropped."""
    return skew_join(lines, _build_product_lookup(products), "product_id")


def enrich_orders_left(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product`` to single-product orders or lines; it is null for unknown products."""
    return skew_join(df, _build_product_lookup(products), "product_id", "left")


def _build_product_lookup(products: DataFrame) -> DataFrame:
    return products.select("product_id", product_struct().alias("product"))


def attach_user_location(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``user_found`` and the customer's home ``lat`` and ``lon``, keeping unmatched orders."""
    user_locations = users.select(
        "user_id", lit(True).alias("user_found"), "lat", "lon"
    )
    return skew_join(orders, user_locations, "user_id", "left").fillna(
        {"user_found": False}
    )


def enrich_items_asof(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Add each line's ``product`` as of its ``ts``; lines with no listed product at that time are dropped."""
    return (
        join_catalog_asof(lines, changes)
        .where(col("product").isNotNull())
        .drop("catalog_state")
    )


def find_dropped_lines(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Return exactly the lines that ``enrich_items_asof`` drops, each with a ``reason``."""
    reason = when(col("product_id").isNull(), "no_product_id").otherwise(
        col("catalog_state")
    )
    dropped = join_catalog_asof(lines, changes).where(col("product").isNull())
    return dropped.select(*lines.columns, reason.alias("reason"))


def join_catalog_asof(
    lines: DataFrame,
    changes: DataFrame,
    max_compared_versions: int = MAX_COMPARED_VERSIONS,
) -> DataFrame:
    """As-of join lines to the catalog, adding the ``product`` and its ``catalog_state`` at each line's ``ts``.

    The state is ``listed``, ``deleted``, ``not_yet_created`` or ``unknown``. Most products have few
    versions, so a range join is cheapest for them. It would be quadratic for frequently updated (hot)
    products, which use a sorted union and forward fill instead.
    """
    changes = changes.where(col("ts_ms").isNotNull())
    hot_products = changes.groupBy("product_id").agg(count("*").alias("changes"))
    hot_products = hot_products.where(col("changes") > max_compared_versions).select(
        "product_id"
    )
    if hot_products.isEmpty():
        matched = _asof_by_range_join(lines, changes)
    else:
        hot_products = materialize(hot_products)
        if hot_products.count() <= _MAX_BROADCAST_IDS:
            hot_products = broadcast(hot_products)
        cold_inputs = [
            df.join(hot_products, "product_id", "left_anti") for df in (lines, changes)
        ]
        hot_inputs = [
            df.join(hot_products, "product_id", "left_semi") for df in (lines, changes)
        ]
        matched = _asof_by_range_join(*cold_inputs).unionByName(
            _asof_by_forward_fill(*hot_inputs)
        )

    version = col("version")
    state = (
        when(version.isNull(), "unknown")
        .when(~version["created"], "not_yet_created")
        .when(version["product"].isNull(), "deleted")
        .otherwise("listed")
    )
    return matched.select(
        *lines.columns,
        version["product"].alias("product"),
        state.alias("catalog_state"),
    )


def _asof_by_range_join(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``version`` with a range join on validity intervals, which cover all time for each known product."""
    product_window = Window.partitionBy("product_id").orderBy("ts_ms", "seq")
    with_next_ts = changes.withColumns(
        {
            "next_ms": lead("ts_ms").over(product_window),
            "number": row_number().over(product_window),
        }
    )
    version_interval = make_struct(
        start="ts_ms",
        end="next_ms",
        version=make_struct(created=lit(True), product="after_row"),
    )
    pre_creation_interval = make_struct(
        start=lit(None),
        end="ts_ms",
        version=make_struct(created=lit(False), product=lit(None)),
    )
    intervals = with_next_ts.select(
        "product_id",
        inline(
            when(
                col("number") == 1, array(pre_creation_interval, version_interval)
            ).otherwise(array(version_interval))
        ),
    )
    line_ts_ms = unix_millis("ts")
    start = col("start")
    end = col("end")
    in_interval = (start.isNull() | (start <= line_ts_ms)) & (
        end.isNull() | (line_ts_ms < end)
    )
    return skew_join(lines, intervals, "product_id", "left", in_interval).select(
        *lines.columns, "version"
    )


def _asof_by_forward_fill(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``version`` by forward-filling each change to the timestamps at which its product was ordered."""
    lines = lines.withColumn("ts_ms", unix_millis("ts"))
    lookup_keys = lines.select("product_id", "ts_ms").distinct()
    versions = deduplicate_changes_by_timestamp(changes).select(
        "product_id",
        "ts_ms",
        make_struct(created=lit(True), product="after_row").alias("change"),
    )
    timeline = versions.unionByName(lookup_keys, allowMissingColumns=True)
    filled = carry_forward_split(
        timeline, "product_id", ["ts_ms", isnull("change")], col("change"), "version"
    )
    not_created = make_struct(created=lit(False), product=lit(None))
    version_lookup = filled.where(isnull("change")).withColumn(
        "version", coalesce("version", not_created)
    )
    return lines.join(version_lookup, ["product_id", "ts_ms"]).drop("ts_ms", "change")


def join_asof_received(
    df: DataFrame,
    changes: DataFrame,
    key: str,
    value: Column,
    name: str,
    strictly_before: bool = False,
) -> DataFrame:
    """Add column ``name`` with the ``value`` of the key's highest-``seq`` change as of the row's ``received_at``.

    A change with a null ``received_at`` is part of the initial state. Rows and changes are unioned, sorted and
    range-partitioned evenly, so a key that is hot on both sides has linear cost, spread over all tasks.
    """
    timeline = df.unionByName(
        changes.select(
            key, "received_at", make_struct(seq="seq", value=value).alias("change")
        ),
        allowMissingColumns=True,
    )
    tiebreaker = isnull("change") != lit(strictly_before)
    filled = add_running_max(
        sort_into_range_partitions(timeline, [key, "received_at", tiebreaker, "seq"]),
        key,
        col("change"),
        name,
    )
    return filled.where(isnull("change")).select(
        *df.columns, col(name)["value"].alias(name)
    )


def complete_orders(order_events: DataFrame, products: DataFrame) -> DataFrame:
    """Return each order's latest record with ``items`` as ``(product, quantity)``, preserving line order.

    Lines with an unknown product are dropped, which may leave ``items`` empty.
    """
    orders = final_orders(
        order_events.where(col("order_id").isNotNull()).select(
            *_ORDER_HEADER_COLUMNS, "items"
        )
    )
    return collect_order_items(
        enrich_orders_left(explode_items(orders, keep_empty=True), products)
    )


def collect_order_items(enriched_lines: DataFrame, **extra_fields: str) -> DataFrame:
    """Collect enriched lines into ``items`` per order record, so group size is bounded by the source record."""
    line = make_struct(product="product", quantity="quantity", **extra_fields)
    items = collect_in_order("pos", line, isnotnull("product"))
    return enriched_lines.groupBy(*_ORDER_HEADER_COLUMNS).agg(items.alias("items"))


def price_orders(basket_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate basket lines into one order per basket, with catalog prices and an exact total."""
    lines = basket_lines.select(
        "basket_id", "line_no", "product_id", "quantity"
    ).distinct()
    is_priced = isnotnull("quantity") & isnotnull("price")
    baskets = (
        skew_join(lines, products.select("product_id", "price"), "product_id", "left")
        .groupBy("basket_id")
        .agg(
            collect_in_order(
                "line_no", struct("product_id", "quantity", "price"), is_priced
            ).alias("items"),
            count_if(~is_priced).alias("unpriced_lines"),
        )
    )
    total = when(array_size("items") == 0, 0.0).otherwise(line_total("items"))
    return baskets.select("basket_id", "items", total.alias("total"), "unpriced_lines")
