"""Courier tracking: positions, trips, route deviation, signal sessions and arrivals. Inputs are timestamped rows.

A tracker that is left running reports the same order id for days, so no step sorts all pings of an order.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    try_divide,
    when,
)

from tiffin import shop
from tiffin.functions.columns import with_column_no_inline
from tiffin.functions.geo import (
    great_circle_m,
    is_valid_position,
    distance_to_route_m,
    point,
)
from tiffin.functions.numbers import sum_or_zero
from tiffin.functions.times import to_millis, millis_between, seconds_between, slot
from tiffin.operators.facts import (
    final_orders,
    filter_valid_coordinates,
    filter_as_of,
    parse_coordinates,
)
from tiffin.operators.ranking import first_per_group, get_latest_records
from tiffin.operators.skew import skew_join

SIGNAL_GAP = timedelta(seconds=30)
ARRIVAL_RADIUS_M = 500
OFF_ROUTE_M = 500
_LEG_DURATION = timedelta(minutes=5)


def current_positions(pings: DataFrame) -> DataFrame:
    """Return each order's latest ping by event time, regardless of arrival order."""
    return first_per_group(pings, ["order_id"], [desc("ts"), desc("seq")])


def destinations(orders: DataFrame) -> DataFrame:
    """Return each order's user and delivery point as ``to_lat`` and ``to_lon``, both null if the point is invalid."""
    is_valid = is_valid_position(point("lat", "lon"))
    coordinates = [
        when(is_valid, col(name)).alias(f"to_{name}") for name in ("lat", "lon")
    ]
    return final_orders(
        parse_coordinates(orders).select("order_id", "seq", "user_id", *coordinates)
    ).drop("seq")


def build_live_map(
    orders: DataFrame,
    statuses: DataFrame,
    pings: DataFrame,
    as_of: datetime,
    origin: shop.GeoPoint = shop.SHOP_LOCATION,
) -> DataFrame:
    """Return the courier position and remaining distance to the customer for each order in transit at ``as_of``.

    The position defaults to ``origin`` if the courier has not reported a valid one yet.
    """
    latest_statuses = first_per_group(
        filter_as_of(statuses, as_of), ["order_id"], [desc("ts"), desc("seq")]
    )
    in_transit = latest_statuses.where(col("status") == shop.DISPATCHED).select(
        "order_id"
    )
    positions = current_positions(
        filter_valid_coordinates(filter_as_of(pings, as_of))
    ).select("order_id", "lat", "lon", "ts")
    trips = in_transit.join(destinations(filter_as_of(orders, as_of)), "order_id").join(
        positions, "order_id", "left"
    )
    courier_position = point(
        coalesce("lat", lit(origin.lat)), coalesce("lon", lit(origin.lon))
    )
    return trips.select(
        "order_id",
        courier_position.lat.alias("courier_lat"),
        courier_position.lon.alias("courier_lon"),
        col("ts").alias("ping_ts"),
        great_circle_m(courier_position, point("to_lat", "to_lon")).alias(
            "remaining_m"
        ),
    )


def summarize_trips(pings: DataFrame) -> DataFrame:
    """Compute each order's ping count, time span, path length, mean speed, longest ping gap and delivered flag.

    Aggregation has two stages: pings into legs of a few minutes, then legs into trips. Pings are deduplicated
    to at most one per millisecond, so both stages sort a bounded number of rows.
    """
    is_delivered = col("status").eqNullSafe(shop.DELIVERED).alias("delivered")
    deduplicated = get_latest_records(
        filter_valid_coordinates(pings).select(
            "order_id", "ts", "seq", "lat", "lon", is_delivered
        ),
        "order_id",
        "ts",
    )
    ping_segments = deduplicated.select(
        "order_id",
        slot("ts", _LEG_DURATION).alias("leg"),
        *(
            col(name).alias(f"{prefix}_{name}")
            for prefix in ("first", "last")
            for name in ("ts", "lat", "lon")
        ),
        lit(1).alias("pings"),
        lit(0.0).alias("path_m"),
        lit(None).cast("double").alias("max_gap_s"),
        "delivered",
    )
    trips = _merge_track_segments(
        _merge_track_segments(ping_segments, "order_id", "leg"), "order_id"
    )
    speed_kmh = try_divide(col("path_m") * 3.6, seconds_between("first_ts", "last_ts"))
    return trips.select(
        "order_id",
        "pings",
        "first_ts",
        "last_ts",
        "path_m",
        speed_kmh.alias("avg_kmh"),
        "max_gap_s",
        "delivered",
    )


def _merge_track_segments(stretches: DataFrame, *key: str) -> DataFrame:
    """Merge each key's track segments into one, adding the distance between consecutive segments."""

    def lag_column(name: str) -> Column:
        return lag(name).over(Window.partitionBy(*key).orderBy("first_ts"))

    with_previous = stretches.withColumns(
        {f"from_{name}": lag_column(f"last_{name}") for name in ("ts", "lat", "lon")}
    )
    gap_distance_m = great_circle_m(
        point("from_lat", "from_lon"), point("first_lat", "first_lon")
    )
    return with_previous.groupBy(*key).agg(
        *(
            min_by(f"first_{name}", "first_ts").alias(f"first_{name}")
            for name in ("ts", "lat", "lon")
        ),
        *(
            max_by(f"last_{name}", "last_ts").alias(f"last_{name}")
            for name in ("ts", "lat", "lon")
        ),
        F.sum("pings").alias("pings"),
        (F.sum("path_m") + sum_or_zero(gap_distance_m)).alias("path_m"),
        F.max(greatest("max_gap_s", seconds_between("from_ts", "first_ts"))).alias(
            "max_gap_s"
        ),
        F.max("delivered").alias("delivered"),
    )


def compute_route_deviation(
    pings: DataFrame,
    orders: DataFrame,
    origin: shop.GeoPoint = shop.SHOP_LOCATION,
    threshold_m: float = OFF_ROUTE_M,
) -> DataFrame:
    """Compute each order's deviation from the straight-line route and count its pings beyond ``threshold_m``."""
    with_destination = skew_join(
        filter_valid_coordinates(pings),
        destinations(orders).where(isnotnull("to_lat")),
        "order_id",
    )
    with_distance = with_destination.withColumn(
        "metres",
        distance_to_route_m(point("lat", "lon"), origin, point("to_lat", "to_lon")),
    )
    return with_distance.groupBy("order_id").agg(
        count("*").alias("pings"),
        avg("metres").alias("avg_m"),
        F.max("metres").alias("max_m"),
        count_if(col("metres") > threshold_m).alias("off_route"),
    )


def find_first_arrivals(
    pings: DataFrame, order_destinations: DataFrame, radius_m: float = ARRIVAL_RADIUS_M
) -> DataFrame:
    """Return each order's first ping, in log order, within ``radius_m`` of its destination (see ``destinations``)."""
    with_destination = skew_join(
        filter_valid_coordinates(pings), order_destinations, "order_id"
    )
    with_distance = with_column_no_inline(
        with_destination,
        "distance_m",
        great_circle_m(point("lat", "lon"), point("to_lat", "to_lon")),
    )
    within_radius = with_distance.where(
        col("distance_m") <= radius_m
    ).withColumnRenamed("seq", "ping_seq")
    fields = ("user_id", "ping_seq", "ts", "distance_m")
    return within_radius.groupBy("order_id").agg(
        *(min_by(name, "ping_seq").alias(name) for name in fields)
    )


def build_partial_sessions(pings: DataFrame, gap: timedelta = SIGNAL_GAP) -> DataFrame:
    """Pre-aggregate each order's pings into time buckets of length ``gap``, as input for ``merge_sessions``."""
    buckets = pings.groupBy("order_id", slot("ts", gap).alias("period"))
    aggregations = (
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count("*").alias("pings"),
    )
    return buckets.agg(*aggregations).drop("period")


def merge_sessions(stretches: DataFrame, gap: timedelta = SIGNAL_GAP) -> DataFrame:
    """Merge each order's partial sessions that overlap or are at most ``gap`` apart.

    The output has the same schema as the input, so it can be merged again. The row count per order depends
    on its time span, not on its number of pings.
    """
    window = Window.partitionBy("order_id").orderBy("first_ts")
    previous_max_ts = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = stretches.withColumn(
        "is_new", millis_between(previous_max_ts, "first_ts") > to_millis(gap)
    )
    sessions = flagged.withColumn("session", count_if("is_new").over(window)).groupBy(
        "order_id", "session"
    )
    aggregations = (
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("pings").alias("pings"),
    )
    return sessions.agg(*aggregations).drop("session")
