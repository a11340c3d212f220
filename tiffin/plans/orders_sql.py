"""DuckDB reference queries that define the expected output of the ``orders`` jobs."""

from tiffin.plans.inputs_sql import (
    BASKET_SIZE_COLUMNS,
    LATEST_ORDERS_CTE,
    PINGS,
    PLACED,
    STATUSES,
    VERSIONS_CTE,
    lines_cte,
    seconds,
    parse_timestamp,
    timestamped_cte,
)

ORDER_DOCUMENTS = f"""
WITH {PLACED}, {STATUSES}, {PINGS}, {LATEST_ORDERS_CTE}, {lines_cte('final')},
shown AS (
    SELECT order_id, list({{'product': name, 'price': p.price, 'image': image, 'quantity': quantity}} ORDER BY pos)
           AS entries
    FROM lines JOIN menu_products p USING (product_id) GROUP BY 1),
timelines AS (
    SELECT order_id, list({{'ts': s.ts, 'status': status}} ORDER BY s.ts DESC, s.seq DESC) AS entries
    FROM final o JOIN statuses s USING (order_id) WHERE abs({seconds('o.ts', 's.ts')}) <= 7200 GROUP BY 1),
positions AS (
    SELECT order_id, first({{'delivery_lat': lat, 'delivery_lon': lon, 'ts': ts}} ORDER BY ts DESC, seq DESC)
           AS delivery_status
    FROM pings GROUP BY 1)
SELECT order_id, user_id, lat AS delivery_lat, lon AS delivery_lon, coalesce(shown.entries[:20], []) AS products,
       coalesce(timelines.entries[:50], []) AS statuses, delivery_status
FROM final LEFT JOIN shown USING (order_id) LEFT JOIN timelines USING (order_id) LEFT JOIN positions USING (order_id)"""

ORDER_LINES = f"""
WITH {PLACED}, {LATEST_ORDERS_CTE}, {lines_cte('final')}
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY pos)::INT AS place, name AS product, p.price,
       image, quantity
FROM lines JOIN menu_products p USING (product_id) QUALIFY place <= 20"""

USER_ORDER_LISTS = f"""
WITH {PLACED}, {STATUSES}, {VERSIONS_CTE},
latest AS (SELECT * EXCLUDE (place) FROM versions WHERE place = 1 AND user_id IS NOT NULL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, order_id)::INT AS place, order_id, price, ts
FROM latest QUALIFY place <= 50"""

USER_ORDER_SUMMARY = f"""
WITH {PLACED}, {LATEST_ORDERS_CTE}, {lines_cte('final')},
favourites AS (
    SELECT user_id, category FROM lines JOIN menu_products USING (product_id) WHERE category IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category) = 1)
SELECT user_id, count(order_id) AS orders, coalesce(fsum(price), 0) AS spend, min(ts) AS first_ts, max(ts) AS last_ts,
       any_value(category) AS top_category
FROM shop_users LEFT JOIN final USING (user_id) LEFT JOIN favourites USING (user_id) GROUP BY user_id"""

ORDERS_WITH_USER_LOCATION = """
SELECT seq, order_id, o.user_id, u.user_id IS NOT NULL AS user_found, lat, lon
FROM order_events o LEFT JOIN shop_users u ON o.user_id = u.user_id"""

UNNEST_ORDER_ITEMS = f"""
WITH {lines_cte('order_events')}
SELECT seq, pos, o.order_id, o.created_at, o.user_id, product_id, quantity, paid_price AS unit_price
FROM order_events o LEFT JOIN lines USING (seq)"""

UNIFY_ORDER_FORMATS = f"""
WITH {PLACED}, {LATEST_ORDERS_CTE}, {timestamped_cte('legacy', 'legacy_orders', 'created_at')}
SELECT order_id, 'current' AS origin, ts, user_id, price, items FROM final
UNION ALL
SELECT order_id, 'legacy', ts, user_id, total,
       [{{'product_id': product_id, 'quantity': quantity, 'price': total / nullif(quantity, 0)}}]
FROM legacy ANTI JOIN final USING (order_id) QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1"""

BACKFILL_ORDERS_TABLE = f"WITH {PLACED}, {LATEST_ORDERS_CTE} SELECT order_id, seq, ts, user_id, price, {BASKET_SIZE_COLUMNS} FROM final"

PRICE_BASKETS = """
WITH priced AS (
    SELECT *, quantity IS NOT NULL AND price IS NOT NULL AS is_priced
    FROM (SELECT DISTINCT * FROM basket_lines) LEFT JOIN menu_products USING (product_id))
SELECT basket_id,
       coalesce(list({'product_id': product_id, 'quantity': quantity, 'price': price} ORDER BY line_no)
                FILTER (is_priced), []) AS items,
       round(coalesce(sum(quantity * price::DECIMAL(24, 8)), 0), 2)::DOUBLE AS total,
       count(*) FILTER (NOT is_priced) AS unpriced_lines
FROM priced GROUP BY basket_id"""

ORDER_TOTAL_MISMATCHES = f"""
WITH {PLACED}, {LATEST_ORDERS_CTE}, {lines_cte('final')},
sums AS (
    SELECT order_id, CASE WHEN count(quantity * paid_price) = count(*)
                     THEN round(sum(quantity * paid_price::DECIMAL(24, 8)), 2) END AS exact
    FROM lines GROUP BY 1)
SELECT order_id,
       CASE WHEN coalesce(len(items), 0) = 0 THEN 'no_lines' WHEN exact IS NULL THEN 'incomplete_line'
            WHEN price IS NULL THEN 'no_total'
            WHEN abs(price::DECIMAL(24, 8) - exact) > 0.005 THEN 'differs' END AS problem,
       price AS charged, exact::DOUBLE AS line_total
FROM final LEFT JOIN sums USING (order_id) WHERE problem IS NOT NULL"""

REPEATED_ORDERS = f"""
WITH {PLACED}
SELECT order_id, count(*) - count(DISTINCT (created_at, user_id, price, items, delivery_lat, delivery_lon)) AS retries,
       count(*) - retries - 1 AS amendments, last(price ORDER BY seq) AS final_price,
       coalesce(fsum(price), 0) - coalesce(final_price, 0) AS excess_revenue
FROM placed GROUP BY order_id HAVING count(*) > 1"""

FEED_HEALTH_BY_HOUR = " UNION ALL ".join(
    f"""SELECT '{table}' AS feed, date_trunc('hour', make_timestamp(epoch_us(received_at))) AS hour_start,
               count(*) AS records, count(*) FILTER (lag_s IS NULL) AS unusable, count(*) FILTER (nth > 1) AS resent,
               count(*) FILTER (lag_s > 60) AS late_60s, count(*) FILTER (lag_s > 14400) AS late_4h,
               max(lag_s) AS max_lag_s
        FROM (SELECT received_at, row_number() OVER (PARTITION BY order_id, {ts_col}, {payload_cols} ORDER BY seq) AS nth,
                     CASE WHEN order_id IS NOT NULL THEN {seconds(parse_timestamp(ts_col), 'received_at')} END AS lag_s
              FROM {table})
        GROUP BY hour_start"""
    for table, ts_col, payload_cols in (
        (
            "order_events",
            "created_at",
            "user_id, price, items, delivery_lat, delivery_lon",
        ),
        ("status_events", "updated_at", "status"),
        ("courier_pings", "updated_at", "delivery_lat, delivery_lon, status"),
    )
)

_BASKET_MEMBERS_CTES = f"""{PLACED}, {LATEST_ORDERS_CTE}, {lines_cte('final')},
members AS (SELECT DISTINCT order_id, product_id FROM lines WHERE product_id IS NOT NULL),
total AS (SELECT count(DISTINCT order_id) AS n FROM members)"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {_BASKET_MEMBERS_CTES},
counts AS (SELECT product_id, count(*) AS baskets FROM members GROUP BY 1),
pairs AS (
    SELECT a.product_id, b.product_id AS other_id, count(*) AS together
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY 1, 2 HAVING together >= 3)
SELECT p.product_id, row_number() OVER (PARTITION BY p.product_id ORDER BY together DESC, other_id)::INT AS place,
       other_id, together, together / own.baskets AS confidence,
       confidence * (SELECT n FROM total) / other.baskets AS lift
FROM pairs p JOIN counts own ON own.product_id = p.product_id JOIN counts other ON other.product_id = other_id
QUALIFY place <= 5"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE {_BASKET_MEMBERS_CTES},
held(order_id, product_ids) AS (
    SELECT DISTINCT order_id, []::VARCHAR[] FROM members
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id) AS grown
    FROM held JOIN members USING (order_id) WHERE len(product_ids) = 0 OR product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) * 200 >= (SELECT greatest(n, 1000) FROM total))
SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS baskets, count(*) / (SELECT n FROM total) AS support
FROM held WHERE len(product_ids) >= 2 GROUP BY product_ids"""
