"""Geospatial analysis of customers and orders: service area filtering, a demand grid and hotspot detection."""

from collections.abc import Iterable, Sequence
from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, floor, isnotnull, when

from tiffin import shop
from tiffin.functions.geo import is_in_polygon, is_valid_position, point
from tiffin.functions.numbers import sum_money
from tiffin.operators.facts import final_orders, parse_coordinates
from tiffin.workspace import materialize

Cell = tuple[int, int]
_DEGREE_STEP = Decimal("1e-8")


def filter_within_service_area(
    df: DataFrame, vertices: Sequence[shop.GeoPoint] = shop.SERVICE_AREA
) -> DataFrame:
    """Keep rows whose ``lat`` and ``lon`` are strictly inside the polygon. The bounding box filter is pushed down."""
    for name, values in zip(("lat", "lon"), zip(*vertices)):
        low = Decimal(min(values)).quantize(_DEGREE_STEP, ROUND_FLOOR)
        high = Decimal(max(values)).quantize(_DEGREE_STEP, ROUND_CEILING)
        df = df.where(col(name).between(low, high))
    return df.where(is_in_polygon(point("lat", "lon"), vertices))


def assign_grid_cells(orders: DataFrame, cells_per_degree: int) -> DataFrame:
    """Return the orders that have a valid delivery point, with their ``cell_lat`` and ``cell_lon``.

    Cells are computed from the decimal strings, as doubles could round a boundary point into the wrong cell.
    """

    def to_cell_index(column_name: str) -> Column:
        scaled = col(column_name).try_cast("decimal(30,27)") * Decimal(cells_per_degree)
        return when(is_valid_position(point("lat", "lon")), floor(scaled).cast("int"))

    cell_columns = {
        "cell_lat": to_cell_index("delivery_lat"),
        "cell_lon": to_cell_index("delivery_lon"),
    }
    return final_orders(parse_coordinates(orders).withColumns(cell_columns)).where(
        isnotnull("cell_lat")
    )


def aggregate_demand_by_cell(
    orders: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Compute the order count, distinct customers, revenue and share of all orders per grid cell."""
    cells = assign_grid_cells(orders, cells_per_degree).groupBy("cell_lat", "cell_lon")
    cells = materialize(
        cells.agg(
            count("*").alias("orders"),
            count_distinct("user_id").alias("users"),
            sum_money("price").alias("revenue"),
        )
    )
    return cells.withColumn(
        "order_share", col("orders") / cells.agg(F.sum("orders")).scalar()
    )


def find_hotspots(
    orders: DataFrame,
    cells_per_degree: int = 500,
    share_denominator: int = 2000,
    min_orders: int = 2,
) -> DataFrame:
    """Return dense cells, each with the minimum cell and total orders of its hotspot (connected component).

    A cell is dense if it has at least ``min_orders`` and ``1 / share_denominator`` of all orders. This caps the
    dense cells at ``share_denominator`` at any data volume, few enough to collect and label on the driver.
    """
    cells = assign_grid_cells(orders, cells_per_degree).groupBy("cell_lat", "cell_lon")
    cells = materialize(cells.agg(count("*").alias("orders")))
    is_dense = (col("orders") >= min_orders) & (
        col("orders") * share_denominator >= cells.agg(F.sum("orders")).scalar()
    )
    dense_cells = cells.where(is_dense).toArrow()

    positions = list(
        zip(dense_cells["cell_lat"].to_pylist(), dense_cells["cell_lon"].to_pylist())
    )
    hotspot_by_cell = _label_connected_components(positions)
    for axis, name in enumerate(("hotspot_lat", "hotspot_lon")):
        dense_cells = dense_cells.append_column(
            name,
            pa.array([hotspot_by_cell[cell][axis] for cell in positions], pa.int32()),
        )
    total = F.sum("orders").over(Window.partitionBy("hotspot_lat", "hotspot_lon"))
    return orders.sparkSession.createDataFrame(dense_cells).withColumn(
        "hotspot_orders", total
    )


def _label_connected_components(cells: Iterable[Cell]) -> dict[Cell, Cell]:
    """Map each cell to the minimum cell of its connected component, using 8-connectivity (edges and corners)."""
    labels: dict[Cell, Cell | None] = dict.fromkeys(sorted(cells))
    for start in labels:
        frontier = [start]
        while frontier:
            lat, lon = cell = frontier.pop()
            if cell in labels and labels[cell] is None:
                labels[cell] = start
                frontier.extend(
                    product((lat - 1, lat, lat + 1), (lon - 1, lon, lon + 1))
                )
    return labels
