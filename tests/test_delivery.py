"""Tests for geodesic distances, delivery routes and service areas."""

import math
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.builders import at, event, make_df, order
from tests.support import assert_rows_equal, to_sorted_rows, run_sql
from tiffin import shop
from tiffin.functions.geodesic import ellipsoid_distances
from tiffin.operators import areas
from tiffin.operators.facts import parse_order_timestamps
from tiffin.plans import delivery, streams
from tiffin.plans.inputs_sql import LATEST_ORDERS_CTE, MILESTONES_CTE, PLACED, STATUSES
from tiffin.shop import GeoPoint

EQUATOR_RADIUS_M = 6_378_137
ECCENTRICITY_SQUARED = 0.0066943799901413165
HALF_MERIDIAN_M = 20_003_931.4586


def distance(start: tuple, end: tuple) -> float:
    return float(
        ellipsoid_distances(
            *start, np.array([float(end[0])]), np.array([float(end[1])])
        )[0]
    )


def integrate_geodesic(start: tuple, heading: float, metres: float) -> tuple:
    """Return the end point of a geodesic, integrating its differential equations in Runge-Kutta steps of up to 5 km."""
    steps = math.ceil(metres / 5000)

    def compute_increment(state: np.ndarray) -> np.ndarray:
        lat, _, azimuth = state
        w_squared = 1 - ECCENTRICITY_SQUARED * math.sin(lat) ** 2
        dlat_ds = (
            math.cos(azimuth)
            * w_squared**1.5
            / (EQUATOR_RADIUS_M * (1 - ECCENTRICITY_SQUARED))
        )
        dlon_ds = (
            math.sin(azimuth) * w_squared**0.5 / (EQUATOR_RADIUS_M * math.cos(lat))
        )
        return np.array([dlat_ds, dlon_ds, dlon_ds * math.sin(lat)]) * metres / steps

    state = np.radians([*start, heading])
    for _ in range(steps):
        k1 = compute_increment(state)
        k2 = compute_increment(state + k1 / 2)
        k3 = compute_increment(state + k2 / 2)
        state = state + (k1 + 2 * k2 + 2 * k3 + compute_increment(state + k3)) / 6
    lat, lon, _ = np.degrees(state)
    return lat, (lon + 180) % 360 - 180


@pytest.mark.parametrize("metres", [0.5, 4_571, 9_000_000, 19_900_000, 19_969_000])
@pytest.mark.parametrize("heading", [20, 88, 135, 290])
def test_distance_matches_numerical_integration(metres, heading):
    assert distance(
        shop.SHOP_LOCATION, integrate_geodesic(shop.SHOP_LOCATION, heading, metres)
    ) == pytest.approx(metres, rel=1e-9, abs=1e-6)


@pytest.mark.parametrize(
    ("start", "end", "metres"),
    [
        (shop.SHOP_LOCATION, shop.SHOP_LOCATION, 0),
        ((0, 0), (0, 90), EQUATOR_RADIUS_M * math.pi / 2),
        ((0, 179.5), (0, -179.5), EQUATOR_RADIUS_M * math.pi / 180),
        ((0, 0), (90, 10), HALF_MERIDIAN_M / 2),
        ((0, 0), (0, 180), HALF_MERIDIAN_M),
        (
            shop.SHOP_LOCATION,
            (-shop.SHOP_LOCATION.lat, shop.SHOP_LOCATION.lon - 180),
            HALF_MERIDIAN_M,
        ),
        # The nearly antipodal example in Karney, "Algorithms for geodesics", 2013.
        ((-30, 0), (29.9, 179.8), 19_989_832.8276),
    ],
)
def test_known_distances(start, end, metres):
    assert distance(start, end) == pytest.approx(metres, abs=0.01)


coordinates = st.tuples(st.floats(-90, 90), st.floats(-180, 180))


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(coordinates, coordinates)
def test_distance_is_symmetric_and_at_most_half_a_meridian(start, end):
    assert distance(start, end) == pytest.approx(distance(end, start), abs=0.05)
    assert 0 <= distance(start, end) <= HALF_MERIDIAN_M + 0.01


@pytest.fixture
def dispatches(tables):
    user_locations = {
        1: ("12.97826813", "77.59408889"),
        2: ("12.979", "77.595"),
        3: ("0", "0"),
        4: ("91", "0"),
        5: ("1", None),
    }
    return tables(
        shop_users=[
            {"user_id": key, "lat": Decimal(lat), "lon": lon and Decimal(lon)}
            for key, (lat, lon) in user_locations.items()
        ],
        order_events=[
            order("2", 0, user_id=1),
            *(order(str(key), 0, user_id=key) for key in range(1, 8)),
        ],
        status_events=[
            event(str(key), seconds, shop.DISPATCHED)
            for key in range(1, 7)
            for seconds in (20, 10)
        ],
    )


def test_eta_is_null_without_valid_user_coordinates(spark, dispatches):
    def build_eta_row(key: int, destination: tuple) -> tuple:
        metres = distance(shop.SHOP_LOCATION, destination)
        return str(key), key, at(10), metres, metres * 0.024, at(10 + metres * 0.024)

    eta_rows = [
        build_eta_row(1, (12.97826813, 77.59408889)),
        build_eta_row(2, (12.979, 77.595)),
        build_eta_row(3, (0, 0)),
    ]
    null_eta_rows = [(str(key), key, at(10), None, None, None) for key in (4, 5, 6)]
    assert_rows_equal(
        delivery.delivery_eta(spark, dispatches), eta_rows + null_eta_rows
    )


def test_streaming_estimates_match_batch_estimates(spark, dispatches):
    columns = ["order_id", "user_id", "distance_m", "travel_s"]
    batch_rows = to_sorted_rows(
        delivery.delivery_eta(spark, dispatches).select(columns)
    )
    superseded_row = ("2", *batch_rows[0][1:])
    undispatched_row = ("7", 7, None, None)
    streamed_df = streams.stream_travel_estimates(spark, dispatches)
    assert_rows_equal(
        streamed_df.select(columns), [*batch_rows, superseded_row, undispatched_row]
    )


def test_sample_etas_and_routes_match_brute_force(spark, sample_dir):
    sql = f"""WITH {PLACED}, {STATUSES}, {LATEST_ORDERS_CTE}, {MILESTONES_CTE}
        SELECT order_id, user_id, dispatched_at, u.lat::DOUBLE, u.lon::DOUBLE
        FROM final JOIN milestones USING (order_id) LEFT JOIN shop_users u USING (user_id)
        WHERE dispatched_at IS NOT NULL"""
    expected_etas, expected_routes = [], []
    for order_id, user_id, dispatched_at, *destination in to_sorted_rows(
        run_sql(sql, sample_dir)
    ):
        if None in destination:
            expected_etas.append((order_id, user_id, dispatched_at, None, None, None))
            continue
        metres = distance(shop.SHOP_LOCATION, destination)
        expected_etas.append(
            (
                order_id,
                user_id,
                dispatched_at,
                metres,
                metres * 0.024,
                dispatched_at + timedelta(seconds=metres * 0.024),
            )
        )
        if metres <= 100_000:
            points = np.linspace(
                shop.SHOP_LOCATION, destination, int(metres * 0.024) + 2
            )
            expected_routes.append(
                (
                    order_id,
                    len(points),
                    dispatched_at + timedelta(seconds=len(points) - 1),
                    *points.sum(axis=0),
                )
            )

    assert_rows_equal(delivery.delivery_eta(spark, sample_dir), expected_etas)
    points_by_order = delivery.expected_route_points(spark, sample_dir).groupBy(
        "order_id"
    )
    assert_rows_equal(
        points_by_order.agg(count("*"), F.max("ts"), F.sum("lat"), F.sum("lon")),
        expected_routes,
    )


def test_routes_interpolate_one_point_per_second_from_shop_to_destination(
    spark, dispatches
):
    def build_route_rows(order_id: str, destination: tuple, steps: int) -> list[tuple]:
        points = np.linspace(shop.SHOP_LOCATION, destination, steps + 1).tolist()
        return [
            (order_id, step, at(10 + step), *position)
            for step, position in enumerate(points)
        ]

    # The second destination is 128 metres away, a little over three seconds of travel.
    expected = build_route_rows("1", (12.97826813, 77.59408889), 1) + build_route_rows(
        "2", (12.979, 77.595), 4
    )
    assert_rows_equal(delivery.expected_route_points(spark, dispatches), expected)


def test_polygon_excludes_edges_vertices_and_concavities(spark):
    concave_polygon = [
        GeoPoint(0, 0),
        GeoPoint(0, 0.6),
        GeoPoint(0.6, 0.6),
        GeoPoint(0.3, 0.3),
        GeoPoint(0.6, 0),
    ]
    inside = [("0.1", "0.3"), ("0.3", "0.1"), ("0.3", "0.5"), ("0.4", "0.19999999")]
    outside = [
        ("0", "0.3"),
        ("0.1", "0"),
        ("0.4", "0.2"),
        ("0.3", "0.3"),
        ("0.6", "0.6"),
        ("0.5", "0.3"),
        ("0.1", None),
    ]
    rows = [
        {"lat": Decimal(lat), "lon": lon and Decimal(lon)}
        for lat, lon in inside + outside
    ]
    filtered_df = areas.filter_within_service_area(
        make_df(spark, "shop_users", rows), concave_polygon
    )
    assert_rows_equal(
        filtered_df.select("lat", "lon"),
        [tuple(map(Decimal, position)) for position in inside],
    )


def test_long_chain_of_adjacent_cells_forms_one_hotspot(spark):
    chain = [(abs(step), step) for step in range(-40, 41)]
    points = [
        {"delivery_lat": f"{lat * 0.002:.3f}", "delivery_lon": f"{lon * 0.002:.3f}"}
        for lat, lon in [*chain, (9, 0)] * 2
    ]
    orders_df = parse_order_timestamps(
        make_df(
            spark,
            "order_events",
            [order(str(n), 0, **point) for n, point in enumerate(points)],
        )
    )
    assert_rows_equal(
        areas.find_hotspots(orders_df),
        [(*cell, 2, 0, 0, 162) for cell in chain] + [(9, 0, 2, 9, 0, 2)],
    )
