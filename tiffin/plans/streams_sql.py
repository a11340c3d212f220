"""DuckDB batch queries that define the expected output of the ``streams`` jobs once all input is processed."""

from tiffin.plans.catalog_sql import product_snapshot_sql
from tiffin.plans.inputs_sql import (
    BASKET_SIZE_COLUMNS,
    DEMAND_AGGREGATES,
    LATEST_ORDERS_CTE,
    IN_WINDOWS_CTE,
    LINES_AS_OF_CTE,
    LOCATION_COLUMN,
    NOW,
    HAS_VALID_COORDINATES,
    PINGS,
    PINGS_IN_GRACE,
    PLACED,
    PLACED_IN_GRACE,
    STATUSES_BY_NOW,
    STATUSES_IN_GRACE,
    TOTAL_AGGREGATES,
    VERSIONS_CTE,
    accepted,
    json_field,
    lines_cte,
    metres,
    parse_number,
    seconds,
    parse_timestamp,
    topic,
    parse_integer,
)

STREAM_ENRICH_ORDER_ITEMS = f"""
WITH {PLACED}, {lines_cte('placed')}, {LINES_AS_OF_CTE}
SELECT seq, pos, order_id, ts, product_id, quantity, paid_price, after_row.name, after_row.description,
       after_row.category, after_row.image, after_row.price AS catalog_price
FROM lines_as_of WHERE after_row IS NOT NULL"""

STREAM_JOIN_ORDER_STATUSES = f"""
WITH {PLACED_IN_GRACE}, {STATUSES_IN_GRACE}, {VERSIONS_CTE}
SELECT * EXCLUDE (place) FROM versions"""

STREAM_HOPPING_ORDER_TOTALS = f"""
WITH {PLACED}, {IN_WINDOWS_CTE}
SELECT window_start, window_end, {TOTAL_AGGREGATES}
FROM in_windows WHERE {seconds('window_end', 'received_at')} < 60 GROUP BY 1, 2"""

RUN_ORDER_TOPOLOGY = " UNION ALL ".join(
    f"SELECT '{name}' AS output_name, count(*) AS row_count, coalesce(fsum({amount_col}), 0) AS amount FROM ({query})"
    for name, amount_col, query in (
        ("items", "catalog_price", STREAM_ENRICH_ORDER_ITEMS),
        ("statuses", "price", STREAM_JOIN_ORDER_STATUSES),
        ("windows", "revenue", STREAM_HOPPING_ORDER_TOTALS),
    )
)

STREAM_ORDER_ITEMS_WITH_PRODUCT = f"""
WITH {lines_cte('order_events')}
SELECT seq, pos, order_id, created_at, product_id, quantity, paid_price, name, description, category, image,
       p.price AS catalog_price
FROM lines JOIN menu_products p USING (product_id)"""

STREAM_LEGACY_ORDERS_WITH_PRODUCT = """
SELECT seq, order_id, created_at, user_id, o.product_id, quantity, total, status, p.product_id IS NOT NULL AS matched,
       name, description, category, image, price AS catalog_price
FROM legacy_orders o LEFT JOIN menu_products p ON o.product_id = p.product_id"""

STREAM_COMPLETE_ORDERS = f"""
WITH placed AS (SELECT * FROM order_events WHERE order_id IS NOT NULL), {LATEST_ORDERS_CTE}, {lines_cte('final')}
SELECT order_id, user_id, created_at, lines.price,
       list({{'product': {{'id': product_id, 'name': name, 'description': description, 'category': category,
                         'image': image, 'price': p.price}}, 'quantity': quantity}} ORDER BY pos) AS items
FROM lines JOIN menu_products p USING (product_id) GROUP BY 1, 2, 3, 4"""

STREAM_PLACED_STATUSES = """
SELECT order_id AS record_key, order_id, created_at AS updated_at, 'PLACED_ORDER' AS status
FROM order_events WHERE order_id IS NOT NULL"""

STREAM_CATALOG_UPSERT = product_snapshot_sql("true")

STREAM_DEDUPE_ORDERS = """
SELECT min(seq) AS seq, order_id, created_at, user_id, price FROM order_events WHERE order_id IS NOT NULL
GROUP BY order_id, created_at, user_id, price, items, delivery_lat, delivery_lon"""

_DECODED_ORDERS_CTES = f"""{topic('orders')}, {accepted('createdAt')},
decoded AS (
    SELECT seq, order_id, ts, {parse_integer(json_field('userId'), 'BIGINT')} AS user_id, {parse_number(json_field('price'))} AS price,
           {parse_number(json_field('deliveryLat'))} AS delivery_lat, {parse_number(json_field('deliveryLon'))} AS delivery_lon,
           CASE WHEN json_type(body, '$.items') = 'ARRAY' THEN
               [{{'product_id': {json_field('productId', 'raw')}, 'quantity': {parse_integer(json_field('quantity', 'raw'), 'INT')},
                 'price': {parse_number(json_field('price', 'raw'))}}} FOR raw IN json_extract(body, '$.items[*]')] END AS items
    FROM accepted)"""

INGEST_ORDERS_TABLE = f"""
WITH {_DECODED_ORDERS_CTES}
SELECT seq, order_id, user_id, delivery_lat, delivery_lon, price, {BASKET_SIZE_COLUMNS}, ts FROM decoded"""

INGEST_ORDER_ITEMS_TABLE = f"""
WITH {_DECODED_ORDERS_CTES}, {lines_cte('decoded')}
SELECT seq, pos, order_id, product_id, name AS product_name, category AS product_category, image AS product_image,
       p.price AS product_price, quantity, ts
FROM lines JOIN menu_products p USING (product_id)"""

DECODE_STATUS_RECORDS = f"""
WITH {topic('order_statuses')}
SELECT seq, record_key, record_value IS NULL AS is_tombstone, {json_field('id')} AS order_id,
       {json_field('updatedAt')} AS updated_at, {json_field('status')} AS status, {parse_timestamp('updated_at')} AS ts
FROM records WHERE record_value IS NULL OR body IS NOT NULL"""

UPSERT_ORDER_STATUS_TABLE = f"""
WITH {PLACED_IN_GRACE}, {STATUSES_IN_GRACE}, {VERSIONS_CTE}
SELECT order_id, user_id, price, items, status, ts, count(*) OVER (PARTITION BY order_id) AS versions
FROM versions QUALIFY place = 1"""

UPSERT_COURIER_POSITIONS = f"""
WITH {PINGS}
SELECT order_id, ts, status, lat AS delivery_lat, lon AS delivery_lon, {LOCATION_COLUMN},
       count(*) OVER (PARTITION BY order_id) AS versions
FROM pings QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts DESC, seq DESC) = 1"""

STREAM_POPULAR_CATEGORIES = f"""
WITH {PLACED}, {lines_cte('placed')},
demand AS (
    SELECT date_trunc('minute', ts) AS minute_start, category, {DEMAND_AGGREGATES} FROM lines JOIN menu_products USING (product_id)
    WHERE {seconds('minute_start', 'received_at')} < 120 GROUP BY 1, 2)
SELECT minute_start, row_number() OVER (PARTITION BY minute_start ORDER BY line_count DESC, category)::INT AS place,
       category, line_count, orders, quantity
FROM demand QUALIFY place <= 5"""

STREAM_COURIER_SIGNAL_SESSIONS = f"""
WITH {PINGS_IN_GRACE},
gaps AS (SELECT *, {seconds('lag(ts) OVER (PARTITION BY order_id ORDER BY ts)', 'ts')} AS gap_s FROM pings),
numbered AS (SELECT *, count(*) FILTER (gap_s > 30) OVER (PARTITION BY order_id ORDER BY ts) AS nth FROM gaps)
SELECT order_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS pings FROM numbered GROUP BY order_id, nth"""

STREAM_STUCK_ORDER_ALERTS = f"""
WITH {STATUSES_BY_NOW}
SELECT order_id, min(ts) FILTER (status = 'BEING_COOKED') AS cooking_from,
       min(ts) FILTER (status IN ('OUT_FOR_DELIVERY', 'DELIVERED')) AS resolved_at,
       {seconds('cooking_from', f'coalesce(resolved_at, {NOW})')} AS cooking_s
FROM statuses GROUP BY order_id HAVING cooking_s > 60"""

STREAM_ARRIVAL_ALERTS = f"""
WITH {PLACED}, {PINGS}, {LATEST_ORDERS_CTE}
SELECT order_id, user_id, p.seq AS ping_seq, p.ts, {metres('p.lat', 'p.lon', 'o.lat', 'o.lon')} AS distance_m
FROM (FROM pings WHERE {HAS_VALID_COORDINATES}) p JOIN (FROM final WHERE {HAS_VALID_COORDINATES}) o USING (order_id)
WHERE distance_m <= 500 QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY p.seq) = 1"""

PUBLISHED_FEEDS_TO_TABLES = f"""
(WITH {PLACED}, {lines_cte('placed')}, {LINES_AS_OF_CTE}
 SELECT 'order_items' AS table_name, order_id, ts, after_row.id AS product_id, after_row.name AS product_name,
        after_row.category AS product_category, after_row.image AS product_image, after_row.price AS product_price,
        quantity
 FROM lines_as_of WHERE after_row IS NOT NULL)
UNION ALL BY NAME
SELECT 'order_statuses' AS table_name, order_id, ts, status, user_id, price, items
FROM ({STREAM_JOIN_ORDER_STATUSES})"""

RUN_PRODUCT_FEED_JOBS = f"""
WITH {lines_cte('order_events')},
asked AS (
    SELECT 'items' AS output_name, seq, pos, order_id, product_id, quantity, received_at FROM lines
    UNION ALL SELECT 'legacy', seq, 0, order_id, product_id, quantity, received_at FROM legacy_orders),
seen AS (
    SELECT a.*, CASE WHEN c.seq IS NOT NULL THEN c.after_row WHEN m.product_id IS NOT NULL
        THEN {{'id': m.product_id, 'name': name, 'description': description, 'category': category, 'image': image,
              'price': price}} END AS product
    FROM asked a LEFT JOIN menu_products m ON m.product_id = a.product_id
    LEFT JOIN product_changes c ON c.product_id = a.product_id AND c.received_at <= a.received_at
    QUALIFY row_number() OVER (PARTITION BY output_name, a.seq, pos ORDER BY c.seq DESC) = 1),
published AS (FROM seen WHERE output_name = 'legacy' OR product IS NOT NULL),
complete AS (
    SELECT * REPLACE ('complete' AS output_name, row_number() OVER (PARTITION BY seq ORDER BY pos)::INT - 1 AS pos)
    FROM published WHERE output_name = 'items'
    AND seq IN (SELECT max(seq) FROM order_events WHERE order_id IS NOT NULL GROUP BY order_id))
SELECT output_name, seq, pos, order_id, product_id, quantity, product.name, product.description, product.category,
       product.image, product.price AS catalog_price
FROM (FROM published UNION ALL FROM complete)"""

_RAW_ORDERS_SUBQUERY = f"(WITH {_DECODED_ORDERS_CTES} SELECT decoded.*, received_at FROM decoded JOIN topic_records USING (seq))"
_RAW_STATUSES_SUBQUERY = f"""(
    WITH {topic('order_statuses')}, {accepted('updatedAt')}
    SELECT seq, order_id, ts, {json_field('status')} AS status, received_at FROM accepted JOIN topic_records USING (seq))"""

RAW_TOPICS_TO_OVERVIEW = f"""
WITH placed AS {_RAW_ORDERS_SUBQUERY}, {IN_WINDOWS_CTE},
totals AS (SELECT window_start, {TOTAL_AGGREGATES} FROM in_windows WHERE {seconds('window_end', 'received_at')} < 60 GROUP BY 1)
SELECT period, window_start, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue
FROM (VALUES ('current', 0), ('previous', 60)) periods(period, age)
LEFT JOIN totals ON {seconds('window_start', NOW)} BETWEEN age AND age + 60
QUALIFY row_number() OVER (PARTITION BY period ORDER BY window_start) = 1"""

RAW_TOPICS_TO_USER_ORDERS = f"""
WITH placed AS (FROM {_RAW_ORDERS_SUBQUERY} WHERE {seconds('ts', 'received_at')} <= 14400),
statuses AS (FROM {_RAW_STATUSES_SUBQUERY} WHERE {seconds('ts', 'received_at')} <= 14400), {VERSIONS_CTE}
SELECT * FROM (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, order_id)::INT AS place,
           order_id, price, ts
    FROM (SELECT * EXCLUDE (place) FROM versions WHERE place = 1 AND user_id IS NOT NULL))
WHERE place <= 50"""
