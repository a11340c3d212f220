"""Courier tracking, routing and geospatial jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators import areas, couriers, delivery
from tiffin.plans.inputs import REPORT_TIME, Inputs


def live_courier_map(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the courier's position and remaining distance for each order that is out for delivery."""
    inputs = Inputs(spark, data_dir)
    return couriers.build_live_map(inputs.orders, inputs.statuses, inputs.pings, as_of)


def delivery_eta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the geodesic distance, travel time and arrival time of each dispatched order."""
    inputs = Inputs(spark, data_dir)
    return delivery.estimate_delivery_eta(
        inputs.orders, inputs.statuses, delivery.estimate_home_trips(inputs.users)
    ).drop("lat", "lon")


def expected_route_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the expected courier position at one-second intervals for each dispatched order."""
    inputs = Inputs(spark, data_dir)
    return delivery.densify_routes(
        delivery.estimate_delivery_eta(
            inputs.orders, inputs.statuses, delivery.estimate_home_trips(inputs.users)
        )
    )


def eta_accuracy_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly error between actual travel times and the constant-speed estimate."""
    inputs = Inputs(spark, data_dir)
    return delivery.compute_eta_accuracy(
        delivery.get_completed_trips(inputs.orders, inputs.statuses)
    )


def courier_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the path length, average speed and longest gap between pings for each courier trip."""
    return couriers.summarize_trips(Inputs(spark, data_dir).pings)


def courier_route_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's deviation from the straight-line route to the customer."""
    inputs = Inputs(spark, data_dir)
    return couriers.compute_route_deviation(inputs.pings, inputs.orders)


def users_in_service_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose home location is inside the service area polygon."""
    return areas.filter_within_service_area(Inputs(spark, data_dir).users).select(
        "user_id", "lat", "lon"
    )


def delivery_demand_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, distinct customers and revenue by 0.01-degree grid cell."""
    return areas.aggregate_demand_by_cell(Inputs(spark, data_dir).orders)


def delivery_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent high-demand grid cells into hotspots."""
    return areas.find_hotspots(Inputs(spark, data_dir).orders)
