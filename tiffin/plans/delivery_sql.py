"""DuckDB reference queries for the ``delivery`` jobs. Ellipsoidal (geodesic) distances are not covered."""

from tiffin import shop
from tiffin.plans.inputs_sql import (
    LATEST_ORDERS_CTE,
    MILESTONES_CTE,
    HAS_VALID_COORDINATES,
    PINGS,
    PINGS_BY_NOW,
    PLACED,
    PLACED_BY_NOW,
    SHOP_LAT,
    SHOP_LON,
    STATUSES,
    STATUSES_BY_NOW,
    metres,
    seconds,
)

_DESTINATIONS_CTE = f"destinations AS (SELECT order_id, lat AS to_lat, lon AS to_lon FROM final WHERE {HAS_VALID_COORDINATES})"

LIVE_COURIER_MAP = f"""
WITH {PLACED_BY_NOW}, {STATUSES_BY_NOW}, {PINGS_BY_NOW}, {LATEST_ORDERS_CTE}, {_DESTINATIONS_CTE},
on_the_way AS (
    SELECT order_id FROM statuses GROUP BY 1 HAVING first(status ORDER BY ts DESC, seq DESC) = 'OUT_FOR_DELIVERY'),
positions AS (
    SELECT * FROM pings WHERE {HAS_VALID_COORDINATES}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts DESC, seq DESC) = 1)
SELECT order_id, coalesce(lat, {SHOP_LAT}) AS courier_lat, coalesce(lon, {SHOP_LON}) AS courier_lon, ts AS ping_ts,
       {metres('courier_lat', 'courier_lon', 'to_lat', 'to_lon')} AS remaining_m
FROM on_the_way SEMI JOIN final USING (order_id)
LEFT JOIN positions USING (order_id) LEFT JOIN destinations USING (order_id)"""

ETA_ACCURACY_BY_HOUR = f"""
WITH {PLACED}, {STATUSES}, {LATEST_ORDERS_CTE}, {MILESTONES_CTE}, {_DESTINATIONS_CTE},
trips AS (
    SELECT dispatched_at, {seconds('dispatched_at', 'delivered_at')} AS actual_s,
           {metres(SHOP_LAT, SHOP_LON, 'to_lat', 'to_lon')} AS distance_m,
           actual_s - distance_m / 150000 * 3600 AS error_s
    FROM destinations JOIN milestones USING (order_id))
SELECT date_trunc('hour', dispatched_at) AS hour_start, count(*) AS deliveries, count(*) FILTER (error_s > 0) AS late,
       avg(error_s) AS avg_error_s, avg(abs(error_s)) AS avg_abs_error_s
FROM trips WHERE actual_s > 0 AND distance_m <= 100000 GROUP BY 1"""

COURIER_TRIP_SUMMARY = f"""
WITH {PINGS},
kept AS (
    SELECT * FROM pings WHERE {HAS_VALID_COORDINATES} QUALIFY row_number() OVER (PARTITION BY order_id, ts ORDER BY seq DESC) = 1),
hops AS (
    SELECT *, lag(lat) OVER track AS from_lat, lag(lon) OVER track AS from_lon, lag(ts) OVER track AS from_ts
    FROM kept WINDOW track AS (PARTITION BY order_id ORDER BY ts))
SELECT order_id, count(*) AS pings, min(ts) AS first_ts, max(ts) AS last_ts,
       coalesce(fsum({metres('from_lat', 'from_lon', 'lat', 'lon')}), 0) AS path_m,
       path_m / nullif({seconds('first_ts', 'last_ts')}, 0) * 3.6 AS avg_kmh,
       max({seconds('from_ts', 'ts')}) AS max_gap_s,
       count(*) FILTER (status = 'DELIVERED') > 0 AS delivered
FROM hops GROUP BY order_id"""

COURIER_ROUTE_DEVIATION = f"""
WITH {PLACED}, {PINGS}, {LATEST_ORDERS_CTE}, {_DESTINATIONS_CTE},
flat AS (
    SELECT order_id, 111195 * cos(radians({SHOP_LAT})) AS east, (lon - {SHOP_LON}) * east AS x,
           (lat - {SHOP_LAT}) * 111195 AS y,
           (to_lon - {SHOP_LON}) * east AS a, (to_lat - {SHOP_LAT}) * 111195 AS b
    FROM pings JOIN destinations USING (order_id) WHERE {HAS_VALID_COORDINATES}),
measured AS (
    SELECT order_id, CASE WHEN x * a + y * b <= 0 THEN sqrt(x * x + y * y)
                          WHEN x * a + y * b >= a * a + b * b THEN sqrt(pow(x - a, 2) + pow(y - b, 2))
                          ELSE abs(x * b - y * a) / sqrt(a * a + b * b) END AS away
    FROM flat)
SELECT order_id, count(*) AS pings, avg(away) AS avg_m, max(away) AS max_m, count(*) FILTER (away > 500) AS off_route
FROM measured GROUP BY order_id"""

_SERVICE_AREA_EDGES = ", ".join(
    "({}::DOUBLE, {}::DOUBLE, {}::DOUBLE, {}::DOUBLE)".format(*start, *end)
    for start, end in zip(
        shop.SERVICE_AREA, shop.SERVICE_AREA[1:] + shop.SERVICE_AREA[:1]
    )
)

# Winding number test: edge angles sum to +/-2*pi for interior points. A point on an edge has angle pi and is excluded.
USERS_IN_SERVICE_AREA = f"""
SELECT user_id, lat, lon FROM shop_users
WHERE (SELECT abs(sum(angle)) > 6 AND max(abs(angle)) < pi()
       FROM (SELECT atan2((x1 - lon) * (y2 - lat) - (y1 - lat) * (x2 - lon),
                          (x1 - lon) * (x2 - lon) + (y1 - lat) * (y2 - lat)) AS angle
             FROM (VALUES {_SERVICE_AREA_EDGES}) edges(y1, x1, y2, x2)))"""


def _cells_cte(cells_per_degree: int) -> str:
    return f"""cells AS (
        SELECT floor(delivery_lat::DECIMAL(30, 20) * {cells_per_degree})::INT AS cell_lat,
               floor(delivery_lon::DECIMAL(30, 20) * {cells_per_degree})::INT AS cell_lon,
               count(*) AS orders, count(DISTINCT user_id) AS users, coalesce(fsum(price), 0) AS revenue
        FROM final WHERE {HAS_VALID_COORDINATES} GROUP BY 1, 2)"""


DELIVERY_DEMAND_GRID = f"""
WITH {PLACED}, {LATEST_ORDERS_CTE}, {_cells_cte(100)}
SELECT *, orders / sum(orders) OVER () AS order_share FROM cells"""

DELIVERY_HOTSPOTS = f"""
WITH RECURSIVE {PLACED}, {LATEST_ORDERS_CTE}, {_cells_cte(500)},
dense AS (
    SELECT [cell_lat, cell_lon] AS cell, orders
    FROM cells QUALIFY orders >= 2 AND orders * 2000 >= sum(orders) OVER ()),
touching AS (
    SELECT a.cell, b.cell AS neighbour
    FROM dense a JOIN dense b ON abs(a.cell[1] - b.cell[1]) <= 1 AND abs(a.cell[2] - b.cell[2]) <= 1),
linked(cell, reached) AS (
    SELECT cell, cell FROM dense UNION SELECT linked.cell, neighbour
    FROM linked JOIN touching ON touching.cell = reached),
labelled AS (SELECT cell, orders, min(reached) AS hotspot FROM dense JOIN linked USING (cell) GROUP BY 1, 2)
SELECT cell[1] AS cell_lat, cell[2] AS cell_lon, orders, hotspot[1] AS hotspot_lat, hotspot[2] AS hotspot_lon,
       sum(orders) OVER (PARTITION BY hotspot)::BIGINT AS hotspot_orders
FROM labelled"""
