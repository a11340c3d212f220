"""Parse raw feeds into typed rows and filter them. Everything here also works on streams.

Most operators take *timestamped* rows: records with an order id and an event time ``ts``. They come from
``parse_order_timestamps`` and ``parse_event_timestamps``, or directly from a stored table.
"""

from collections.abc import Collection
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    col,
    desc,
    lit,
    posexplode,
    posexplode_outer,
    try_divide,
)

from tiffin import shop
from tiffin.functions.columns import make_struct, with_column_no_inline
from tiffin.functions.geo import is_valid_position, location, point
from tiffin.functions.lines import total_quantity
from tiffin.functions.numbers import parse_number
from tiffin.functions.times import SECOND, as_utc, instant, parse_time, seconds_between
from tiffin.operators.ranking import first_per_group, get_latest_records


def parse_order_timestamps(order_events: DataFrame) -> DataFrame:
    """Parse ``created_at`` into ``ts``, dropping order records without an id or a valid timestamp."""
    return _timed(order_events, "created_at")


def parse_event_timestamps(events: DataFrame) -> DataFrame:
    """Parse ``updated_at`` into ``ts``, dropping status events or courier pings without an order id or a valid timestamp."""
    return _timed(events, "updated_at")


def _timed(df: DataFrame, timestamp_column: str) -> DataFrame:
    with_order_id = df.where(col("order_id").isNotNull()).withColumn(
        "ts_text", col(timestamp_column)
    )
    return with_column_no_inline(
        with_order_id, "ts", parse_time(timestamp_column)
    ).where(col("ts").isNotNull())


def filter_as_of(df: DataFrame, as_of: datetime) -> DataFrame:
    """Keep rows with ``ts`` at or before ``as_of``."""
    if "ts_text" in df.columns:
        df = df.where(col("ts_text") < _format_iso_seconds(as_of + SECOND))
    return df.where(col("ts") <= instant(as_of))


def recent(df: DataFrame, as_of: datetime, period: timedelta) -> DataFrame:
    """Keep rows with ``ts`` in ``(as_of - period, as_of]``.

    ISO strings sort chronologically, so on a raw feed the bounds are also applied to ``ts_text``. Unlike a
    filter on the parsed timestamp, that predicate is pushed down to the scan and skips whole row groups.
    """
    if "ts_text" in df.columns:
        df = df.where(col("ts_text") >= _format_iso_seconds(as_of - period))
    return filter_as_of(df, as_of).where(col("ts") > instant(as_of - period))


def _format_iso_seconds(timestamp: datetime) -> str:
    return as_utc(timestamp).replace(tzinfo=None).isoformat(timespec="seconds")


def drop_late_records(df: DataFrame, allowed_lateness: timedelta) -> DataFrame:
    """Keep rows received at most ``allowed_lateness`` after their event time.

    Using each record's own arrival time makes replays deterministic, regardless of batch boundaries.
    """
    return df.where(
        seconds_between("ts", "received_at") <= allowed_lateness.total_seconds()
    )


def filter_by_values(
    df: DataFrame, column: str, values: Collection | None
) -> DataFrame:
    """Keep rows whose ``column`` is in ``values``, or all rows if ``values`` is None."""
    return df if values is None else df.where(col(column).isin(list(values)))


def final_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate to each order's latest record in the log, which supersedes retries and earlier amendments."""
    return get_latest_records(orders, "order_id")


def parse_coordinates(df: DataFrame) -> DataFrame:
    """Parse the delivery coordinate strings into numeric ``lat`` and ``lon``; malformed values become null."""
    df = with_column_no_inline(df, "lat", parse_number("delivery_lat"))
    return with_column_no_inline(df, "lon", parse_number("delivery_lon"))


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    """Parse ``lat`` and ``lon`` and keep rows with valid coordinates."""
    return parse_coordinates(df).where(is_valid_position(point("lat", "lon")))


def build_order_facts(orders: DataFrame) -> DataFrame:
    """Build rows for the orders table, with numeric coordinates, line count and total quantity."""
    return orders.withColumns(
        {
            "delivery_lat": parse_number("delivery_lat"),
            "delivery_lon": parse_number("delivery_lon"),
            "products_ordered": array_size("items"),
            "total_quantity": total_quantity("items"),
        }
    )


def prune_line_fields(order_events: DataFrame, *fields: str) -> DataFrame:
    """Project each line to ``fields``. Spark cannot prune nested fields from a scan or shuffle once lines are exploded."""
    return order_events.withColumn(
        "items", arrays_zip(*(col("items")[name].alias(name) for name in fields))
    )


def explode_items(orders: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``items`` into one row per line, with the order's other columns, ``pos`` and the line's fields.

    The line's price is renamed to ``paid_price``. With ``keep_empty``, an order without lines keeps one row
    in which ``pos`` and the line fields are null.
    """
    header_columns = [name for name in orders.columns if name != "items"]
    explode = posexplode_outer if keep_empty else posexplode
    lines = orders.select(*header_columns, explode("items").alias("pos", "line"))
    field_names = lines.schema["line"].dataType.names
    fields = [
        col("line")[name].alias("paid_price" if name == "price" else name)
        for name in field_names
    ]
    return lines.select(*header_columns, "pos", *fields)


def build_item_facts(enriched_lines: DataFrame) -> DataFrame:
    """Build rows for the order items table, with each line's product name, category, image and list price."""
    attributes = {
        f"product_{name}": col("product")[name]
        for name in ("name", "category", "image", "price")
    }
    return enriched_lines.withColumns(attributes).drop("product", "paid_price")


def build_delivery_facts(pings: DataFrame) -> DataFrame:
    """Build rows for the courier positions table, with numeric coordinates and a geographic point."""
    return parse_coordinates(pings).select(
        "seq",
        "order_id",
        "ts",
        "status",
        col("lat").alias("delivery_lat"),
        col("lon").alias("delivery_lon"),
        location(point("lat", "lon")).alias("location"),
    )


def placed_statuses(order_events: DataFrame) -> DataFrame:
    """Derive the initial placed status event from each order record, with ``updated_at`` set to ``created_at``."""
    placed = order_events.where(col("order_id").isNotNull())
    return placed.withColumns(
        {"updated_at": col("created_at"), "status": lit(shop.PLACED)}
    )


def merge_status_feeds(
    orders: DataFrame, statuses: DataFrame, pings: DataFrame
) -> DataFrame:
    """Union three timestamped feeds into one activity feed. Placed events come from ``orders``, not ``statuses``."""
    common_columns = ["seq", "order_id", "ts", "status"]
    coordinates = [
        parse_number("delivery_lat").alias("courier_lat"),
        parse_number("delivery_lon").alias("courier_lon"),
    ]
    feeds = [
        placed_statuses(orders).select(lit("placed").alias("feed"), *common_columns),
        statuses.where(~col("status").eqNullSafe(shop.PLACED)).select(
            lit("transition").alias("feed"), *common_columns
        ),
        pings.select(lit("courier").alias("feed"), *common_columns, *coordinates),
    ]
    return reduce(
        lambda merged, feed: merged.unionByName(feed, allowMissingColumns=True), feeds
    )


def unify_order_formats(orders: DataFrame, legacy_orders: DataFrame) -> DataFrame:
    """Union current and legacy orders and deduplicate by order id, preferring the current (nested) format."""
    legacy_line = make_struct(
        product_id="product_id",
        quantity="quantity",
        price=try_divide("total", "quantity"),
    )
    current = orders.withColumn("origin", lit("current"))
    legacy = legacy_orders.withColumns(
        {"origin": lit("legacy"), "price": col("total"), "items": array(legacy_line)}
    )
    columns = ["order_id", "origin", "ts", "user_id", "price", "items", "seq"]
    combined = current.select(columns).unionByName(legacy.select(columns))
    return first_per_group(
        combined, ["order_id"], [col("origin") == "legacy", desc("seq")]
    ).drop("seq")
