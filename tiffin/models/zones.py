"""Cluster delivery points into compact delivery zones with k-means."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    desc,
    floor,
    inline,
    lit,
)

from tiffin.functions.columns import make_struct
from tiffin.functions.geo import is_in_bounding_box, point
from tiffin.operators.facts import final_orders, parse_coordinates
from tiffin.shop import CITY_BOUNDS, GeoPoint
from tiffin.workspace import materialize

_CELL_DEGREES = 0.001
# A centroid has converged once it is within this distance (about 100 metres) of the mean of its points.
_TOLERANCE_DEGREES = 0.001


def assign_delivery_zones(orders: DataFrame, k: int = 8) -> DataFrame:
    """Return each order in the city with its ``zone_id`` and that zone's centroid."""
    city_orders = final_orders(parse_coordinates(orders)).where(
        is_in_bounding_box(point("lat", "lon"), *CITY_BOUNDS)
    )
    points = materialize(city_orders.select("order_id", "lat", "lon"))
    # Empty input yields no centroids, so use a placeholder to get an empty result with the right schema.
    return assign(points, fit(points, k) or [CITY_BOUNDS[0]]).select(
        "order_id", "zone_id", "centre_lat", "centre_lon"
    )


def fit(points: DataFrame, k: int, seed: int = 1) -> list[GeoPoint]:
    """Return ``k`` centroids, or one per distinct point if there are fewer. No cluster is empty.

    K-means runs on grid cells weighted by point count, so its input size is bounded by the area. The
    centroids are then refined on the original points, which usually takes one pass.
    """
    cells = points.groupBy(
        *(floor(col(name) / _CELL_DEGREES) for name in ("lat", "lon"))
    )
    cells = cells.agg(
        array(avg("lat"), avg("lon")).alias("mean"), count("*").alias("weight")
    )
    cells = materialize(cells.select("mean", "weight"))
    centroids = [cell.mean for cell in cells.take(k + 1)]
    if len(centroids) > k:
        kmeans = KMeans(
            k=k, weightCol="weight", tol=_TOLERANCE_DEGREES / 2, maxIter=50, seed=seed
        )
        centroids = kmeans.fit(
            cells.withColumn("features", array_to_vector(col("mean")))
        ).clusterCenters()
    elif (
        len(distinct_points := points.select("lat", "lon").distinct().take(k + 1)) <= k
    ):
        return sorted(GeoPoint(*position) for position in distinct_points)
    return _run_lloyd_iterations(
        points, sorted(GeoPoint(*map(float, centroid)) for centroid in centroids), k
    )


def assign(points: DataFrame, centroids: list[GeoPoint]) -> DataFrame:
    """Add the nearest centroid's ``squared_distance`` (in degrees), 1-based ``zone_id`` and coordinates."""
    candidates = [
        make_struct(
            squared_distance=(col("lat") - centroid.lat) ** 2
            + (col("lon") - centroid.lon) ** 2,
            zone_id=lit(zone_id),
            centre_lat=lit(centroid.lat),
            centre_lon=lit(centroid.lon),
        )
        for zone_id, centroid in enumerate(centroids, 1)
    ]
    return points.select("*", inline(array(array_min(array(*candidates)))))


def _run_lloyd_iterations(
    points: DataFrame, centroids: list[GeoPoint], k: int
) -> list[GeoPoint]:
    """Run Lloyd's algorithm on more than ``k`` distinct points. Terminates since each step lowers the squared error."""
    while True:
        zones = (
            assign(points, centroids)
            .groupBy("zone_id")
            .agg(avg("lat").alias("lat"), avg("lon").alias("lon"))
            .collect()
        )
        means = sorted(GeoPoint(zone.lat, zone.lon) for zone in zones)
        if len(zones) < k:
            farthest_point = (
                assign(points, means)
                .orderBy(desc("squared_distance"), "lat", "lon")
                .first()
            )
            centroids = sorted(
                [*means, GeoPoint(farthest_point.lat, farthest_point.lon)]
            )
        elif any(
            math.dist((zone.lat, zone.lon), centroids[zone.zone_id - 1])
            > _TOLERANCE_DEGREES
            for zone in zones
        ):
            centroids = means
        else:
            return centroids
