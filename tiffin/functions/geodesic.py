"""Geodesic distances on the WGS84 ellipsoid, vectorised with numpy.

Uses Vincenty's formulae ("Direct and inverse solutions of geodesics on the ellipsoid", 1975). The
published iteration does not converge for nearly antipodal points; those rows fall back to bisection.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, when

from tiffin.functions.geo import Point, is_valid_position
from tiffin.shop import GeoPoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# WGS84 ellipsoid parameters.
_EQUATORIAL_RADIUS_M = 6_378_137.0
_FLATTENING = 1 / 298.257223563
_POLAR_RADIUS_M = _EQUATORIAL_RADIUS_M * (1 - _FLATTENING)


def geodesic_m(origin: GeoPoint, destination: Point) -> Column:
    """Compute the geodesic distance in metres from ``origin``; null if ``destination`` is null or out of range."""
    origin_lat, origin_lon = origin

    @arrow_udf("double")
    def distance_udf(lat: pa.Array, lon: pa.Array) -> pa.Array:
        lat, lon = (values.to_numpy(zero_copy_only=False) for values in (lat, lon))
        return pa.array(
            ellipsoid_distances(origin_lat, origin_lon, lat, lon), from_pandas=True
        )

    return distance_udf(
        when(is_valid_position(destination), destination.lat.cast("double")),
        destination.lon.cast("double"),
    )


def ellipsoid_distances(
    origin_lat: float, origin_lon: float, lat: np.ndarray, lon: np.ndarray
) -> np.ndarray:
    """Compute distances in metres from one origin to many positions, all given in degrees; NaN propagates."""
    beta1, beta2 = (
        np.arctan((1 - _FLATTENING) * np.tan(np.radians(value)))
        for value in (origin_lat, lat)
    )
    delta_lon = np.abs(lon - origin_lon)
    delta_lon = np.radians(np.minimum(delta_lon, 360 - delta_lon))

    # Iterate to find the longitude difference on the auxiliary sphere that maps to the one on the ellipsoid.
    omega = delta_lon
    for _ in range(7):
        lon_correction, distance_m = _evaluate_arc(beta1, beta2, omega)
        previous_omega = omega
        omega = delta_lon + lon_correction

    unconverged = (np.abs(omega - previous_omega) > 1e-13) | (
        delta_lon > np.pi * (1 - _FLATTENING)
    )
    if unconverged.any():
        distance_m[unconverged] = _solve_by_bisection(
            beta1, beta2[unconverged], delta_lon[unconverged]
        )
    return distance_m


def _solve_by_bisection(
    beta1: float, beta2: np.ndarray, delta_lon: np.ndarray
) -> np.ndarray:
    # The azimuth is undefined for exactly opposite latitudes, so perturb them by a few millimetres.
    beta2 = np.where(
        np.abs(beta1 + beta2) < 1e-9, np.copysign(1e-9, beta1) - beta1, beta2
    )
    low = delta_lon
    high = np.full_like(delta_lon, np.pi)
    for _ in range(56):
        mid = (low + high) / 2
        lon_correction, distance_m = _evaluate_arc(beta1, beta2, mid)
        is_below_target = mid - lon_correction < delta_lon
        low = np.where(is_below_target, mid, low)
        high = np.where(is_below_target, high, mid)
    return distance_m


def _evaluate_arc(
    beta1: float, beta2: np.ndarray, omega: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the longitude correction and the distance in metres for an arc on the auxiliary sphere.

    ``beta1`` and ``beta2`` are the reduced latitudes of the endpoints, and ``omega`` is their longitude difference.
    """
    sin1 = np.sin(beta1)
    cos1 = np.cos(beta1)
    sin2 = np.sin(beta2)
    cos2 = np.cos(beta2)
    sin_sigma = np.hypot(
        cos2 * np.sin(omega), cos1 * sin2 - sin1 * cos2 * np.cos(omega)
    )
    cos_sigma = sin1 * sin2 + cos1 * cos2 * np.cos(omega)
    sigma = np.arctan2(sin_sigma, cos_sigma)
    sin_alpha = cos1 * cos2 * np.sin(omega) / np.where(sin_sigma == 0, 1, sin_sigma)
    cos_sq_alpha = 1 - sin_alpha**2
    cos_2sigma_m = cos_sigma - 2 * sin1 * sin2 / np.where(
        cos_sq_alpha == 0, 1, cos_sq_alpha
    )

    c = _FLATTENING / 16 * cos_sq_alpha * (4 + _FLATTENING * (4 - 3 * cos_sq_alpha))
    lon_correction = (
        (1 - c)
        * _FLATTENING
        * sin_alpha
        * (
            sigma
            + c * sin_sigma * (cos_2sigma_m + c * cos_sigma * (2 * cos_2sigma_m**2 - 1))
        )
    )

    u2 = cos_sq_alpha * ((_EQUATORIAL_RADIUS_M / _POLAR_RADIUS_M) ** 2 - 1)
    a = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    b = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    higher_order_terms = cos_sigma * (
        2 * cos_2sigma_m**2 - 1
    ) - b / 6 * cos_2sigma_m * (4 * sin_sigma**2 - 3) * (4 * cos_2sigma_m**2 - 3)
    return lon_correction, _POLAR_RADIUS_M * a * (
        sigma - b * sin_sigma * (cos_2sigma_m + b / 4 * higher_order_terms)
    )
