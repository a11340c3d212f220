"""Decoders for raw topic records, in batch or streaming DataFrames.

Producers may quote numbers, omit fields or add extra ones, so each field is parsed independently and a
malformed one becomes null. Every decoder keeps the input columns, adds the columns of the typed feed, and
sets a rejection ``reason`` on invalid records (see ``tiffin.sources.quarantine``).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, transform, try_variant_get, when

from tiffin.functions.columns import make_struct, with_column_no_inline
from tiffin.functions.numbers import parse_number, parse_whole
from tiffin.functions.text import get_json_string, parse_json_object
from tiffin.functions.times import parse_time

ORDERS = "orders"
LEGACY_ORDERS = "legacy_orders"
STATUSES = "order_statuses"
COURIER_PINGS = "delivery_statuses"
PRODUCT_ENVELOPES = "products_cdc"
FLAT_PRODUCTS = "products_flat"

_RAW_ITEMS_SCHEMA = "array<struct<productId: variant, quantity: string, price: string>>"
_RAW_PRODUCT_SCHEMA = "struct<id: string, name: string, description: string, category: string, image: string, price: string>"


def filter_by_topic(records: DataFrame, *topics: str) -> DataFrame:
    """Return the records that belong to the given topics."""
    return records.where(col("topic").isin(*topics))


def validate_events(records: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to order, status and courier records, parsing only the fields needed to validate."""
    body = col("body")
    parsed = _parse_body(
        filter_by_topic(records, ORDERS, STATUSES, COURIER_PINGS),
        "id variant, createdAt string, updatedAt string",
    )
    raw_timestamp = when(col("topic") == ORDERS, body["createdAt"]).otherwise(
        body["updatedAt"]
    )
    return parsed.withColumn(
        "reason",
        _event_rejection_reason(get_json_string(body["id"]), parse_time(raw_timestamp)),
    ).drop("body")


def decode_orders(records: DataFrame) -> DataFrame:
    """Decode the order topic into the ``order_events`` schema."""
    return _decode_events(
        filter_by_topic(records, ORDERS),
        "createdAt",
        "userId string, price string, items variant, deliveryLat string, deliveryLon string",
        created_at=col("body.createdAt"),
        user_id=parse_whole("body.userId"),
        price=parse_number("body.price"),
        items=transform(
            col("body.items").try_cast(_RAW_ITEMS_SCHEMA), _parse_line_item
        ),
        delivery_lat=col("body.deliveryLat"),
        delivery_lon=col("body.deliveryLon"),
    )


def decode_legacy_orders(records: DataFrame) -> DataFrame:
    """Decode the single-product order topic into the ``legacy_orders`` schema."""
    return _decode_events(
        filter_by_topic(records, LEGACY_ORDERS),
        "createdAt",
        "userId string, productId variant, quantity string, total string, status string",
        created_at=col("body.createdAt"),
        user_id=parse_whole("body.userId"),
        product_id=_parse_id(col("body.productId")),
        quantity=parse_whole("body.quantity", "int"),
        total=parse_number("body.total"),
        status=col("body.status"),
    )


def decode_statuses(records: DataFrame) -> DataFrame:
    """Decode the status topic into the ``status_events`` schema."""
    return _decode_events(
        filter_by_topic(records, STATUSES),
        "updatedAt",
        "status string",
        updated_at=col("body.updatedAt"),
        status=col("body.status"),
    )


def decode_status_log(records: DataFrame) -> DataFrame:
    """Decode the status topic, keeping tombstones and incomplete events and rejecting only malformed JSON."""
    return decode_statuses(records).withColumns(
        {
            "is_tombstone": col("record_value").isNull(),
            "ts": parse_time("updated_at"),
            "reason": when(col("reason") == "bad_json", col("reason")),
        }
    )


def decode_pings(records: DataFrame) -> DataFrame:
    """Decode the courier topic into the ``courier_pings`` schema."""
    return _decode_events(
        filter_by_topic(records, COURIER_PINGS),
        "updatedAt",
        "deliveryLat string, deliveryLon string, status string",
        updated_at=col("body.updatedAt"),
        delivery_lat=col("body.deliveryLat"),
        delivery_lon=col("body.deliveryLon"),
        status=col("body.status"),
    )


def read_cdc(records: DataFrame) -> DataFrame:
    """Decode CDC envelopes into the ``product_changes`` schema. Deletes and tombstones have a null ``after_row``."""
    envelope_schema = f"struct<before: {_RAW_PRODUCT_SCHEMA}, after: {_RAW_PRODUCT_SCHEMA}, op: string, ts_ms: string>"
    payload = col("payload")
    typed_columns = {
        "op": payload["op"],
        "before_row": _parse_product(payload["before"]),
        "after_row": _parse_product(payload["after"]),
        "ts_ms": parse_whole(payload["ts_ms"]),
    }
    return (
        _decode_changes(filter_by_topic(records, PRODUCT_ENVELOPES), envelope_schema)
        .withColumns(typed_columns)
        .drop("payload")
    )


def read_flat_cdc(records: DataFrame) -> DataFrame:
    """Decode flattened CDC messages, whose payload is the product row, into ``product_id`` and ``after_row``."""
    changes = _decode_changes(
        filter_by_topic(records, FLAT_PRODUCTS), _RAW_PRODUCT_SCHEMA
    )
    return changes.withColumn("after_row", _parse_product(col("payload"))).drop(
        "payload"
    )


def _parse_body(records: DataFrame, fields: str) -> DataFrame:
    # JSON allows duplicate keys, and the last value wins. Spark supports this only through a session config.
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return with_column_no_inline(
        records, "body", parse_json_object("record_value", fields)
    )


def _decode_events(
    records: DataFrame, time_field: str, other_fields: str, **typed_columns: Column
) -> DataFrame:
    """Decode messages that have an ``id`` and a timestamp; ``typed_columns`` extracts other fields from ``body``."""
    body = col("body")
    parsed = _parse_body(records, f"id variant, {time_field} string, {other_fields}")
    validated = with_column_no_inline(
        parsed,
        "reason",
        _event_rejection_reason(
            get_json_string(body["id"]), parse_time(body[time_field])
        ),
    )
    return validated.withColumns(
        {"order_id": body["id"].try_cast("string"), **typed_columns}
    ).drop("body")


def _event_rejection_reason(order_id: Column, ts: Column) -> Column:
    return (
        when(col("record_value").isNull(), "null_value")
        .when(col("body").isNull(), "bad_json")
        .when(order_id.isNull(), "no_id")
        .when(ts.isNull(), "bad_time")
    )


def _decode_changes(records: DataFrame, payload_schema: str) -> DataFrame:
    key = try_variant_get(
        parse_json_object("record_key", "payload variant")["payload"], "$.id", "variant"
    )
    parsed = with_column_no_inline(_parse_body(records, "payload variant"), "key", key)
    is_malformed = col("record_value").isNotNull() & col("body").isNull()
    return (
        parsed.withColumns(
            {
                "product_id": _parse_id(col("key")),
                "payload": col("body.payload").try_cast(payload_schema),
            }
        )
        .withColumn(
            "reason",
            when(col("product_id").isNull(), "no_id").when(is_malformed, "bad_json"),
        )
        .drop("key", "body")
    )


def _parse_id(value: Column) -> Column:
    """Parse an ID that was sent as either a string or an integer."""
    text = value.try_cast("string")
    return when(text.rlike(r"^-?\d+\z"), text).otherwise(get_json_string(value))


def _parse_line_item(raw: Column) -> Column:
    line_item = make_struct(
        product_id=_parse_id(raw["productId"]),
        quantity=parse_whole(raw["quantity"], "int"),
        price=parse_number(raw["price"]),
    )
    return when(raw.isNotNull(), line_item)


def _parse_product(raw: Column) -> Column:
    return raw.withField("price", parse_number(raw["price"]))
