"""DuckDB reference queries for the ``dashboard`` jobs."""

from tiffin.plans.inputs_sql import (
    BASKET_SIZE_COLUMNS,
    DEMAND_AGGREGATES,
    IN_WINDOWS_CTE,
    NOW,
    PLACED,
    PLACED_BY_NOW,
    TOTAL_AGGREGATES,
    lines_cte,
)

_IN_CURRENT_MINUTE = f"ts > {NOW} - INTERVAL 1 MINUTE"
_IN_PREVIOUS_MINUTE = f"ts > {NOW} - INTERVAL 2 MINUTE AND NOT {_IN_CURRENT_MINUTE}"
_NEWEST_CTE = "newest AS (SELECT row_number() OVER (ORDER BY ts DESC, order_id, seq)::INT AS place, * FROM placed)"

RECENT_ORDERS = f"""
WITH {PLACED_BY_NOW}
SELECT seq, order_id, user_id, price, ts FROM placed WHERE ts > {NOW} - INTERVAL 2 MINUTE"""

ORDER_OVERVIEW = f"""
WITH {PLACED_BY_NOW}
SELECT count(*) AS total_orders,
       count(*) FILTER ({_IN_CURRENT_MINUTE}) AS current_orders, count(*) FILTER ({_IN_PREVIOUS_MINUTE}) AS previous_orders,
       coalesce(fsum(price) FILTER ({_IN_CURRENT_MINUTE}), 0) AS current_revenue,
       coalesce(fsum(price) FILTER ({_IN_PREVIOUS_MINUTE}), 0) AS previous_revenue
FROM placed"""

_KPI_COLUMNS = """current_orders AS orders, current_revenue AS revenue,
    current_revenue / nullif(current_orders, 0) AS avg_order_value,
    CASE WHEN previous_orders > 0 THEN current_orders - previous_orders END AS orders_change,
    CASE WHEN previous_revenue > 0 THEN current_revenue - previous_revenue END AS revenue_change,
    CASE WHEN previous_revenue > 0 THEN avg_order_value - previous_revenue / previous_orders END AS avg_change"""

ORDER_OVERVIEW_KPIS = f"""
SELECT {_KPI_COLUMNS}, format('{{:,.2f}}', current_revenue) AS revenue_text FROM ({ORDER_OVERVIEW})"""

MINUTE_KPI_HISTORY = f"""
WITH {PLACED},
minutes AS (SELECT date_trunc('minute', ts), count(*), round(coalesce(fsum(price), 0), 2) FROM placed GROUP BY 1)
SELECT minute_start, {_KPI_COLUMNS}
FROM minutes m(minute_start, current_orders, current_revenue)
LEFT JOIN minutes b(previous_start, previous_orders, previous_revenue)
    ON previous_start = minute_start - INTERVAL 1 MINUTE"""

ORDERS_PER_MINUTE = f"""
WITH {PLACED_BY_NOW}
SELECT date_trunc('minute', ts) AS minute_start, {TOTAL_AGGREGATES}
FROM placed WHERE minute_start > {NOW} - INTERVAL 1 HOUR GROUP BY 1"""

ORDER_SERIES_PRESETS = f"WITH {PLACED_BY_NOW} " + " UNION ALL ".join(
    f"""SELECT {minutes} AS period_minutes, '{grain}' AS grain, date_trunc('{grain}', ts) AS bucket_start, {TOTAL_AGGREGATES}
        FROM placed WHERE ts > {NOW} - INTERVAL {minutes} MINUTE GROUP BY bucket_start"""
    for minutes, grain in (
        (60, "minute"),
        (30, "minute"),
        (10, "second"),
        (5, "second"),
    )
)

ORDER_SERIES_CHART = f"""
WITH series AS (
    SELECT *, row_number() OVER (ORDER BY bucket_start DESC) AS age FROM ({ORDER_SERIES_PRESETS})
    WHERE period_minutes = 60 QUALIFY count(*) OVER () >= 2)
SELECT bucket_start, unnest(['orders', 'revenue']) AS metric, unnest([orders::DOUBLE, revenue]) AS amount,
       age > 1 AS is_complete, age <= 2 AS is_provisional
FROM series"""

HOPPING_ORDER_TOTALS = f"""
WITH {PLACED}, {IN_WINDOWS_CTE}
SELECT window_start, window_end, {TOTAL_AGGREGATES} FROM in_windows GROUP BY 1, 2"""

OVERVIEW_FROM_WINDOWS = f"""
WITH {PLACED_BY_NOW}, {IN_WINDOWS_CTE},
windows AS (SELECT window_start, {TOTAL_AGGREGATES} FROM in_windows GROUP BY 1)
SELECT period, window_start, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue
FROM (VALUES ('current', {NOW}), ('previous', {NOW} - INTERVAL 60 SECOND)) periods(period, latest)
LEFT JOIN windows ON window_start BETWEEN latest - INTERVAL 60 SECOND AND latest
QUALIFY row_number() OVER (PARTITION BY period ORDER BY window_start) = 1"""

LATEST_ORDERS = f"""
WITH {PLACED_BY_NOW}, {_NEWEST_CTE}
SELECT place, strftime(ts, '%H:%M:%S:%g') AS date_time, price, user_id, {BASKET_SIZE_COLUMNS} FROM newest WHERE place <= 10"""

NEWEST_ORDER_USERS = f"""
WITH {PLACED_BY_NOW}, {_NEWEST_CTE}
SELECT place, order_id, user_id, ts FROM newest WHERE place <= 50"""

POPULAR_ITEMS = f"""
WITH {PLACED_BY_NOW}, {lines_cte('placed')},
demand AS (
    SELECT name AS product, image, {DEMAND_AGGREGATES}
    FROM lines JOIN menu_products USING (product_id) WHERE {_IN_CURRENT_MINUTE} GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY line_count DESC, product, image)::INT AS place, product, image, orders, quantity,
       quantity / orders AS quantity_per_order
FROM demand QUALIFY place <= 5"""

POPULAR_CATEGORIES = f"""
WITH {PLACED_BY_NOW}, {lines_cte('placed')},
demand AS (SELECT category, {DEMAND_AGGREGATES} FROM lines JOIN menu_products USING (product_id) WHERE {_IN_CURRENT_MINUTE} GROUP BY 1)
SELECT row_number() OVER (ORDER BY line_count DESC, category)::INT AS place, category, orders, quantity,
       quantity / orders AS quantity_per_order
FROM demand QUALIFY place <= 5"""

POPULAR_ITEMS_PER_MINUTE = f"""
WITH {PLACED}, {lines_cte('placed')},
demand AS (
    SELECT date_trunc('minute', ts) AS minute_start, name AS product, image, {DEMAND_AGGREGATES}
    FROM lines JOIN menu_products USING (product_id) GROUP BY 1, 2, 3)
SELECT minute_start, row_number() OVER (PARTITION BY minute_start ORDER BY line_count DESC, product, image)::INT
       AS place,
       product, image, line_count, orders, quantity
FROM demand QUALIFY place <= 5"""

REFRESH_BASIC_DASHBOARD = f"""
WITH {PLACED_BY_NOW}, {_NEWEST_CTE},
overview AS ({ORDER_OVERVIEW}),
panels(panel, label, metric, amount) AS (
    SELECT 'kpi', 'current', unnest(['orders', 'revenue', 'average']),
           unnest([current_orders, current_revenue, current_revenue / nullif(current_orders, 0)])
    FROM overview
    UNION ALL
    SELECT 'kpi', 'previous', unnest(['orders', 'revenue', 'average']),
           unnest([previous_orders, previous_revenue, coalesce(previous_revenue / nullif(previous_orders, 0), 0)])
    FROM overview
    UNION ALL
    SELECT 'series', strftime(minute_start, '%Y-%m-%d %H:%M:%S'), unnest(['orders', 'revenue']),
           unnest([orders, revenue])
    FROM ({ORDERS_PER_MINUTE})
    UNION ALL
    SELECT 'latest', place::VARCHAR, 'price', price FROM newest WHERE place <= 10)
SELECT * FROM panels WHERE (SELECT current_orders + previous_orders > 0 FROM overview)"""
