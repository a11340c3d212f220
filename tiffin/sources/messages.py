"""Serialize (``encode_*``) and deserialize (``decode_*``) the JSON messages that jobs publish, in batch or streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    from_json,
    lit,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)

from tiffin.functions.columns import make_struct
from tiffin.functions.text import to_json_object
from tiffin.functions.times import parse_time
from tiffin.schemas import ITEMS_SCHEMA, PRODUCT_SCHEMA
from tiffin.sources.feeds import build_keyed_records

# Struct casts match fields by position, so casting maps field names between the wire format and the table schema.
_LINE_ITEM_SCHEMA = "struct<productId: string, quantity: int, price: double>"
_ITEMS_SCHEMA = f"array<{_LINE_ITEM_SCHEMA}>"


def encode_orders(order_events: DataFrame) -> DataFrame:
    """Encode orders in the producers' wire format, keyed by order id."""
    value = to_json_object(
        id="order_id",
        createdAt="created_at",
        userId="user_id",
        price="price",
        items=col("items").cast(_ITEMS_SCHEMA),
        deliveryLat="delivery_lat",
        deliveryLon="delivery_lon",
    )
    return build_keyed_records(order_events, "order_id", value)


def decode_orders(records: DataFrame) -> DataFrame:
    """Decode records produced by ``encode_orders``."""
    schema = f"""id string, createdAt string, userId bigint, price double, items {_ITEMS_SCHEMA},
        deliveryLat string, deliveryLon string"""
    return _parse_body(records, schema).select(
        col("key").alias("record_key"),
        *_body_columns(
            order_id="id", created_at="createdAt", user_id="userId", price="price"
        ),
        col("body.items").cast(ITEMS_SCHEMA).alias("items"),
        *_body_columns(delivery_lat="deliveryLat", delivery_lon="deliveryLon"),
    )


def encode_statuses(status_events: DataFrame) -> DataFrame:
    """Encode status events as ``{id, updatedAt, status}``, keyed by order id."""
    return build_keyed_records(
        status_events,
        "order_id",
        to_json_object(id="order_id", updatedAt="updated_at", status="status"),
    )


def decode_statuses(records: DataFrame) -> DataFrame:
    """Decode records produced by ``encode_statuses``."""
    return _parse_body(records, "id string, updatedAt string, status string").select(
        col("key").alias("record_key"),
        *_body_columns(order_id="id", updated_at="updatedAt", status="status"),
    )


def encode_products(changes: DataFrame) -> DataFrame:
    """Encode each change's after image, keyed by product id. Deletes become tombstones (null values)."""
    return build_keyed_records(
        changes, "product_id", to_json("after_row", {"ignoreNullFields": "false"})
    )


def decode_products(records: DataFrame) -> DataFrame:
    """Decode records produced by ``encode_products``, keeping the raw value."""
    schema = "id string, name string, description string, category string, price double, image string"
    return _parse_body(records, schema).select(
        col("key").alias("record_key"), col("value").alias("record_value"), "body.*"
    )


def encode_product_changes(changes: DataFrame) -> DataFrame:
    """Encode changes like ``encode_products``, adding the changelog sequence number and receive time as headers."""
    timestamped_df = changes.withColumn("received_us", unix_micros("received_at"))
    value = to_json("after_row", {"ignoreNullFields": "false"})
    return build_keyed_records(
        timestamped_df, "product_id", value, headers=("seq", "received_us")
    )


def decode_product_changes(records: DataFrame) -> DataFrame:
    """Decode records from ``encode_product_changes`` or ``encode_products``; the latter get ``seq`` -1 to sort first."""
    return _parse_body(records, PRODUCT_SCHEMA).select(
        coalesce("headers.seq", lit(-1)).alias("seq"),
        col("key").alias("product_id"),
        col("body").alias("after_row"),
        timestamp_micros("headers.received_us").alias("received_at"),
    )


def encode_enriched_lines(lines: DataFrame) -> DataFrame:
    """Encode line items as ``{orderId, createdAt, product, orderItem}``, keyed by product id."""
    line_item = make_struct(
        productId="product_id", quantity="quantity", price="paid_price"
    )
    value = to_json_object(
        orderId="order_id",
        createdAt="created_at",
        product="product",
        orderItem=line_item,
    )
    return build_keyed_records(lines, "product_id", value, headers=("seq", "pos"))


def decode_enriched_lines(records: DataFrame) -> DataFrame:
    """Decode and flatten records produced by ``encode_enriched_lines``."""
    schema = f"orderId string, createdAt string, product {PRODUCT_SCHEMA}, orderItem {_LINE_ITEM_SCHEMA}"
    return _parse_body(records, schema).select(
        "headers.seq",
        col("headers.pos").cast("int").alias("pos"),
        *_body_columns(order_id="orderId", created_at="createdAt"),
        parse_time("body.createdAt").alias("ts"),
        *_body_columns(
            product_id="orderItem.productId",
            quantity="orderItem.quantity",
            paid_price="orderItem.price",
        ),
        *_product_columns(),
    )


def decode_lines_with_products(records: DataFrame) -> DataFrame:
    """Decode records from ``encode_enriched_lines``, keeping the ``product`` struct and using its id as ``product_id``."""
    schema = f"orderId string, createdAt string, product {PRODUCT_SCHEMA}, orderItem struct<quantity: int>"
    return _parse_body(records, schema).select(
        "headers.seq",
        col("headers.pos").cast("int").alias("pos"),
        parse_time("body.createdAt").alias("ts"),
        *_body_columns(
            order_id="orderId",
            product_id="product.id",
            product="product",
            quantity="orderItem.quantity",
        ),
    )


def encode_enriched_orders(order_versions: DataFrame) -> DataFrame:
    """Encode ``{id, userId, items, price, status, createdAt}``, keyed by order id; ``createdAt`` is the status time."""
    value = to_json_object(
        id="order_id",
        userId="user_id",
        items=col("items").cast(_ITEMS_SCHEMA),
        price="price",
        status="status",
        createdAt="ts_text",
    )
    return build_keyed_records(
        order_versions, "order_id", value, headers=("order_seq", "status_seq")
    )


def decode_enriched_orders(records: DataFrame) -> DataFrame:
    """Decode records produced by ``encode_enriched_orders``."""
    schema = f"id string, userId bigint, items {_ITEMS_SCHEMA}, price double, status string, createdAt string"
    return _parse_body(records, schema).select(
        "headers.order_seq",
        "headers.status_seq",
        *_body_columns(order_id="id", user_id="userId", price="price"),
        col("body.items").cast(ITEMS_SCHEMA).alias("items"),
        "body.status",
        parse_time("body.createdAt").alias("ts"),
    )


def encode_legacy_orders(orders: DataFrame) -> DataFrame:
    """Encode legacy orders as ``{order, product}``, keyed by product id; ``product`` is null if unmatched."""
    order = make_struct(
        id="order_id",
        createdAt="created_at",
        userId="user_id",
        productId="product_id",
        quantity="quantity",
        total="total",
        status="status",
    )
    return build_keyed_records(
        orders,
        "product_id",
        to_json_object(order=order, product="product"),
        headers=("seq",),
    )


def decode_legacy_orders(records: DataFrame) -> DataFrame:
    """Decode and flatten records produced by ``encode_legacy_orders``."""
    schema = f"""order struct<id: string, createdAt: string, userId: bigint, productId: string, quantity: int,
        total: double, status: string>, product {PRODUCT_SCHEMA}"""
    return _parse_body(records, schema).select(
        "headers.seq",
        *_body_columns(
            order_id="order.id", created_at="order.createdAt", user_id="order.userId"
        ),
        *_body_columns(
            product_id="order.productId",
            quantity="order.quantity",
            total="order.total",
            status="order.status",
        ),
        col("body.product").isNotNull().alias("matched"),
        *_product_columns(),
    )


def encode_complete_orders(orders: DataFrame) -> DataFrame:
    """Encode one document per order, keyed by order id. An order with no line items becomes a tombstone."""
    document = to_json_object(
        id="order_id",
        userId="user_id",
        createdAt="created_at",
        price="price",
        items="items",
    )
    return build_keyed_records(
        orders, "order_id", when(array_size("items") > 0, document), headers=("seq",)
    )


def decode_complete_orders(
    records: DataFrame, with_product_ids: bool = False
) -> DataFrame:
    """Decode records produced by ``encode_complete_orders``.

    The highest ``seq`` is an order's current version, and null ``items`` marks a tombstone.
    """
    item_fields = f"product: {PRODUCT_SCHEMA}, quantity: int" + (
        ", productId: string" if with_product_ids else ""
    )
    schema = f"userId bigint, createdAt string, price double, items array<struct<{item_fields}>>"
    return _parse_body(records, schema).select(
        "headers.seq",
        col("key").alias("order_id"),
        *_body_columns(
            user_id="userId", created_at="createdAt", price="price", items="items"
        ),
    )


def encode_travel_estimates(orders: DataFrame) -> DataFrame:
    """Encode travel estimates as ``{id, userId, distanceM, travelS}``, keyed by order id."""
    value = to_json_object(
        id="order_id", userId="user_id", distanceM="distance_m", travelS="travel_s"
    )
    return build_keyed_records(orders, "order_id", value, headers=("seq",))


def decode_travel_estimates(records: DataFrame) -> DataFrame:
    """Decode records produced by ``encode_travel_estimates``."""
    return _parse_body(
        records, "id string, userId bigint, distanceM double, travelS double"
    ).select(
        "headers.seq",
        *_body_columns(
            order_id="id", user_id="userId", distance_m="distanceM", travel_s="travelS"
        ),
    )


def encode_trips(orders: DataFrame) -> DataFrame:
    """Encode travel estimates with the home coordinates used to compute them, keyed by order id."""
    value = to_json_object(
        id="order_id",
        userId="user_id",
        placedAt="created_at",
        userFound="user_found",
        lat="lat",
        lon="lon",
        distanceM="distance_m",
        travelS="travel_s",
    )
    return build_keyed_records(orders, "order_id", value, headers=("seq",))


def decode_trips(records: DataFrame) -> DataFrame:
    """Decode records produced by ``encode_trips``."""
    schema = """id string, userId bigint, placedAt string, userFound boolean, lat double, lon double,
        distanceM double, travelS double"""
    return _parse_body(records, schema).select(
        "headers.seq",
        *_body_columns(
            order_id="id",
            user_id="userId",
            placed_at="placedAt",
            user_found="userFound",
        ),
        *_body_columns(
            lat="lat", lon="lon", distance_m="distanceM", travel_s="travelS"
        ),
    )


def _parse_body(records: DataFrame, schema: str) -> DataFrame:
    """Parse the JSON ``value`` into a ``body`` struct column; null values stay null."""
    return records.withColumn("body", from_json("value", schema))


def _body_columns(**field_paths: str) -> list[Column]:
    return [col(f"body.{path}").alias(name) for name, path in field_paths.items()]


def _product_columns() -> list[Column]:
    return _body_columns(
        name="product.name",
        description="product.description",
        category="product.category",
        image="product.image",
        catalog_price="product.price",
    )
