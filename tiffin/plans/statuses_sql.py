"""DuckDB reference queries that define the expected output of the ``statuses`` jobs."""

from tiffin.plans.inputs_sql import (
    LATEST_ORDERS_CTE,
    NOW,
    PINGS,
    PLACED,
    PLACED_BY_NOW,
    STATUSES,
    STATUSES_BY_NOW,
    VERSIONS_CTE,
    percentiles,
    seconds,
    parse_timestamp,
)

OPEN_ORDERS = f"""
WITH {PLACED_BY_NOW}, {STATUSES_BY_NOW}, {VERSIONS_CTE}
SELECT order_id, user_id, price, status, ts, {seconds('ts', NOW)} AS age_s
FROM versions WHERE place = 1 AND status NOT IN ('DELIVERED', 'OUT_FOR_DELIVERY')"""

STATUS_AGE_STATS = f"""
SELECT status, count(*) AS orders, min(age_s) AS min_s, avg(age_s) AS avg_s, {percentiles('age_s', 50, 75, 90, 99)},
       max(age_s) AS max_s
FROM ({OPEN_ORDERS}) GROUP BY status"""

STUCK_ORDERS = f"""
SELECT row_number() OVER (ORDER BY ts, order_id)::INT AS place, order_id, price, ts, age_s AS time_in_status_s
FROM ({OPEN_ORDERS}) WHERE status = 'BEING_COOKED' AND age_s > 60 QUALIFY place <= 10"""

ORDER_STATUS_TIMELINES = f"""
WITH {PLACED}, {STATUSES}, {VERSIONS_CTE}
SELECT order_id, place, ts, status, user_id, price FROM versions WHERE place <= 50"""

STATUS_DURATION_STATS = f"""
WITH {STATUSES},
stays AS (
    SELECT * FROM statuses WHERE status IS NOT NULL
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY ts, seq)),
steps AS (
    SELECT status AS from_status, lead(status) OVER later AS to_status, {seconds('ts', 'lead(ts) OVER later')} AS stay_s
    FROM stays WINDOW later AS (PARTITION BY order_id ORDER BY ts, seq))
SELECT from_status, to_status, count(*) AS transitions, avg(stay_s) AS avg_s, {percentiles('stay_s', 50, 90, 99)},
       max(stay_s) AS max_s
FROM steps WHERE to_status IS NOT NULL GROUP BY 1, 2"""

ORDER_FUNNEL_BY_HOUR = f"""
WITH {PLACED}, {STATUSES}, {LATEST_ORDERS_CTE},
reached AS (
    SELECT o.order_id, o.ts, list(status) AS seen, min(s.ts) FILTER (status = 'DELIVERED') AS delivered_at
    FROM final o LEFT JOIN statuses s ON o.order_id = s.order_id AND abs({seconds('o.ts', 's.ts')}) <= 7200
    GROUP BY 1, 2)
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS orders,
       count(*) FILTER (list_contains(seen, 'ORDER_CONFIRMED')) AS confirmed,
       count(*) FILTER (list_contains(seen, 'BEING_PREPARED')) AS prepared,
       count(*) FILTER (list_contains(seen, 'BEING_COOKED')) AS cooked,
       count(*) FILTER (list_contains(seen, 'OUT_FOR_DELIVERY')) AS dispatched,
       count(delivered_at) AS delivered, avg({seconds('ts', 'delivered_at')}) AS avg_delivery_s
FROM reached GROUP BY 1"""

STATUS_BACKLOG_BY_MINUTE = f"""
WITH {STATUSES},
stays AS (
    SELECT status, ts, lead(ts, 1, 'infinity') OVER (PARTITION BY order_id ORDER BY ts, seq) AS until_ts FROM statuses),
minutes AS (SELECT TIMESTAMP '2024-01-29 20:01:00' + to_minutes(range) AS at_minute FROM range(1440)),
grid AS (
    SELECT at_minute,
           unnest(['PLACED_ORDER', 'ORDER_CONFIRMED', 'BEING_PREPARED', 'BEING_COOKED', 'OUT_FOR_DELIVERY']) AS status
    FROM minutes),
waiting AS (
    SELECT at_minute, status, count(*) AS n
    FROM minutes JOIN stays ON ts <= at_minute AND at_minute < until_ts GROUP BY 1, 2)
SELECT at_minute, status, coalesce(n, 0) AS orders FROM grid LEFT JOIN waiting USING (at_minute, status)"""

UNJOINED_STATUS_EVENTS = f"""
WITH {PLACED},
nearest AS (
    SELECT s.seq, s.order_id, s.status, s.ts, min(abs({seconds('o.ts', 's.ts')})) AS gap_s
    FROM (SELECT *, {parse_timestamp('updated_at')} AS ts FROM status_events) s
    LEFT JOIN placed o USING (order_id) GROUP BY ALL)
SELECT seq, order_id, status,
       CASE WHEN order_id IS NULL THEN 'no_id' WHEN ts IS NULL THEN 'bad_time' WHEN gap_s IS NULL THEN 'no_order'
            ELSE 'outside_window' END AS reason, gap_s
FROM nearest WHERE gap_s IS NULL OR gap_s > 7200"""

MERGE_STATUS_FEEDS = f"""
WITH {PLACED}, {STATUSES}, {PINGS}
SELECT 'courier' AS feed, seq, order_id, ts, status, lat AS courier_lat, lon AS courier_lon FROM pings
UNION ALL SELECT 'placed', seq, order_id, ts, 'PLACED_ORDER', NULL, NULL FROM placed
UNION ALL SELECT 'transition', seq, order_id, ts, status, NULL, NULL
FROM statuses WHERE status IS DISTINCT FROM 'PLACED_ORDER'"""
