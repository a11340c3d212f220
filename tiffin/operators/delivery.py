"""Constant-speed delivery ETAs, expected routes and ETA accuracy. Orders and statuses must have a parsed ``ts``."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    sequence,
)

from tiffin import shop
from tiffin.functions.columns import with_column_no_inline
from tiffin.functions.geo import (
    literal_point,
    great_circle_m,
    is_valid_position,
    point,
    travel_seconds,
)
from tiffin.functions.geodesic import geodesic_m
from tiffin.functions.times import HOUR, SECOND, add_seconds, seconds_between, truncate
from tiffin.operators.facts import parse_coordinates
from tiffin.operators.lifecycle import join_milestones
from tiffin.operators.skew import skew_join, repartition_across_cluster

# Addresses beyond this distance are treated as data errors.
MAX_TRIP_M = 100_000


def estimate_home_trips(
    users: DataFrame,
    origin: shop.GeoPoint = shop.SHOP_LOCATION,
    speed_kmh: float = shop.COURIER_SPEED_KMH,
) -> DataFrame:
    """Return each user's ``lat`` and ``lon`` with ``distance_m`` and ``travel_s`` from ``origin``.

    The estimates are null without valid home coordinates. Distance is computed once per user rather than per order.
    """
    return add_trip_estimates(users.select("user_id", "lat", "lon"), origin, speed_kmh)


def add_trip_estimates(
    df: DataFrame,
    origin: shop.GeoPoint = shop.SHOP_LOCATION,
    speed_kmh: float = shop.COURIER_SPEED_KMH,
) -> DataFrame:
    """Add ``distance_m`` and ``travel_s`` from ``origin`` to each row's ``lat`` and ``lon``; null for invalid coordinates."""
    with_distance = with_column_no_inline(
        df, "distance_m", geodesic_m(origin, point("lat", "lon"))
    )
    return with_distance.withColumn("travel_s", travel_seconds("distance_m", speed_kmh))


def estimate_delivery_eta(
    orders: DataFrame, statuses: DataFrame, trips: DataFrame
) -> DataFrame:
    """Left join dispatched orders to ``estimate_home_trips`` output and add the estimated arrival time as ``eta``."""
    dispatches = join_milestones(orders, statuses, dispatched_at=shop.DISPATCHED)
    eta = add_seconds("dispatched_at", "travel_s").alias("eta")
    return skew_join(dispatches, trips, "user_id", "left").select(
        "order_id",
        "user_id",
        "dispatched_at",
        "lat",
        "lon",
        "distance_m",
        "travel_s",
        eta,
    )


def densify_routes(
    trips: DataFrame,
    origin: shop.GeoPoint = shop.SHOP_LOCATION,
    step: timedelta = SECOND,
    max_trip_m: float = MAX_TRIP_M,
) -> DataFrame:
    """Interpolate each ``estimate_delivery_eta`` trip from origin to home, with one position per ``step``."""
    step_seconds = step.total_seconds()
    routes = trips.where(col("distance_m") <= max_trip_m).select(
        "order_id",
        "dispatched_at",
        (col("lat").cast("double") - origin.lat).alias("north"),
        (col("lon").cast("double") - origin.lon).alias("east"),
        (floor(col("travel_s") / step_seconds) + 1).cast("int").alias("steps"),
    )
    progress = col("step") / col("steps")
    return (
        repartition_across_cluster(routes, "order_id")
        .withColumn("step", explode(sequence(lit(0), "steps")))
        .select(
            "order_id",
            "step",
            add_seconds("dispatched_at", col("step") * step_seconds).alias("ts"),
            (origin.lat + col("north") * progress).alias("lat"),
            (origin.lon + col("east") * progress).alias("lon"),
        )
    )


def get_completed_trips(
    orders: DataFrame, statuses: DataFrame, origin: shop.GeoPoint = shop.SHOP_LOCATION
) -> DataFrame:
    """Return delivered orders that have valid coordinates, with their distance and trip duration (``actual_s``)."""
    destination = point("lat", "lon")
    trips = join_milestones(
        parse_coordinates(orders),
        statuses,
        dispatched_at=shop.DISPATCHED,
        delivered_at=shop.DELIVERED,
    )
    return trips.where(
        is_valid_position(destination) & (col("delivered_at") > col("dispatched_at"))
    ).select(
        "order_id",
        "lat",
        "lon",
        "dispatched_at",
        "delivered_at",
        great_circle_m(literal_point(origin), destination).alias("distance_m"),
        seconds_between("dispatched_at", "delivered_at").alias("actual_s"),
    )


def compute_eta_accuracy(
    trips: DataFrame,
    speed_kmh: float = shop.COURIER_SPEED_KMH,
    max_trip_m: float = MAX_TRIP_M,
) -> DataFrame:
    """Aggregate ``get_completed_trips`` output by dispatch hour into late delivery counts and mean ETA error."""
    error = col("actual_s") - travel_seconds("distance_m", speed_kmh)
    return (
        trips.where(col("distance_m") <= max_trip_m)
        .groupBy(truncate("dispatched_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("deliveries"),
            count_if(error > 0).alias("late"),
            avg(error).alias("avg_error_s"),
            avg(F.abs(error)).alias("avg_abs_error_s"),
        )
    )
