"""Geometry on latitude and longitude columns, in built-in expressions."""

import math
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import mul
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    greatest,
    least,
    lit,
    nanvl,
    radians,
    signum,
    sin,
    sqrt,
    try_divide,
    when,
)

from tiffin.functions.columns import ColumnOrName, column, make_struct
from tiffin.shop import GeoPoint

EARTH_RADIUS_M = 6_371_008.8
METRES_PER_DEGREE = 111_195


class Point(NamedTuple):
    """A position held in two columns, in decimal degrees."""

    lat: Column
    lon: Column


def point(lat: ColumnOrName, lon: ColumnOrName) -> Point:
    """The position in the given columns."""
    return Point(column(lat), column(lon))


def literal_point(place: GeoPoint) -> Point:
    """The same position on every row."""
    return Point(lit(place.lat), lit(place.lon))


def is_valid_position(position: Point) -> Column:
    """Whether both coordinates are within range; never true if one is null."""
    return (F.abs(position.lat) <= 90) & (F.abs(position.lon) <= 180)


def is_in_bounding_box(
    position: Point, south_west: GeoPoint, north_east: GeoPoint
) -> Column:
    """Whether the position lies in the box or on its border."""
    return position.lat.between(south_west.lat, north_east.lat) & position.lon.between(
        south_west.lon, north_east.lon
    )


def location(position: Point) -> Column:
    """A geographic point as ``struct<lon, lat>``; null unless both coordinates are present."""
    return when(
        position.lat.isNotNull() & position.lon.isNotNull(),
        make_struct(lon=position.lon, lat=position.lat),
    )


def great_circle_m(start: Point, end: Point) -> Column:
    """Metres between two positions on a sphere, by the haversine formula."""
    north = sin(radians(end.lat - start.lat) / 2) ** 2
    east = sin(radians(end.lon - start.lon) / 2) ** 2
    half_chord = sqrt(north + cos(radians(start.lat)) * cos(radians(end.lat)) * east)
    # At the antipode the half chord can exceed 1 by a rounding error.
    return nanvl(asin(half_chord), lit(math.pi / 2)) * (2 * EARTH_RADIUS_M)


def travel_seconds(metres: ColumnOrName, speed_kmh: float) -> Column:
    """How long a distance takes at a constant speed."""
    return column(metres) * 3.6 / speed_kmh


def plane_offset_m(position: Point, origin: GeoPoint) -> tuple[Column, Column]:
    """Metres east and north of ``origin`` on a flat map that is true to scale there."""
    east = (position.lon - origin.lon) * (
        METRES_PER_DEGREE * math.cos(math.radians(origin.lat))
    )
    return east, (position.lat - origin.lat) * METRES_PER_DEGREE


def distance_to_route_m(
    position: Point, origin: GeoPoint, destination: Point
) -> Column:
    """Metres from a position to the nearest point of the straight route, ends included."""
    x, y = plane_offset_m(position, origin)
    route_x, route_y = plane_offset_m(destination, origin)
    along = try_divide(x * route_x + y * route_y, route_x * route_x + route_y * route_y)
    along = least(greatest(along, lit(0.0)), lit(1.0))
    return sqrt((x - along * route_x) ** 2 + (y - along * route_y) ** 2)


def is_in_polygon(position: Point, corners: Sequence[GeoPoint]) -> Column:
    """Whether a position is strictly inside a polygon, which may be concave.

    A ray is cast towards the east. Each edge gives the factor -1 if the ray crosses it, 0 if the
    position lies on it and 1 otherwise, so the product is negative exactly inside. Decimal
    arithmetic makes the test for lying on an edge exact.
    """
    lat, lon = (value.try_cast("decimal(18,15)") for value in position)
    exact = [
        GeoPoint(*(Decimal(repr(value)).quantize(Decimal("1e-15")) for value in corner))
        for corner in corners
    ]
    factors = []
    for edge in zip(exact, exact[1:] + exact[:1]):
        low, high = sorted(edge)
        if low.lat == high.lat:
            factors.append(
                when((lat == low.lat) & lon.between(low.lon, high.lon), 0).otherwise(1)
            )
            continue
        side = signum(
            (lon - low.lon) * (high.lat - low.lat)
            - (lat - low.lat) * (high.lon - low.lon)
        )
        # A ray through a corner counts only for the edges that rise from that corner.
        factors.append(
            when((lat >= low.lat) & (lat < high.lat), side)
            .when((lat == high.lat) & (lon == high.lon), 0)
            .otherwise(1)
        )
    return reduce(mul, factors) < 0
