"""DuckDB reference queries for the ``loading`` jobs. CSV parsing and exact JSON serialization are not covered."""

from tiffin.plans.inputs_sql import (
    LOCATION_COLUMN,
    NOW,
    PINGS,
    PLACED,
    STATUSES,
    VERSIONS_CTE,
    accepted,
    json_field,
    lines_cte,
    parse_number,
    parse_timestamp,
    topic,
    parse_integer,
)

VALIDATE_TOPIC_RECORDS = f"""
WITH {topic('orders|order_statuses|delivery_statuses')},
dated AS (
    SELECT *, CASE topic WHEN 'orders' THEN {json_field('createdAt')} ELSE {json_field('updatedAt')} END AS time_text
    FROM records)
SELECT seq, topic,
       CASE WHEN record_value IS NULL THEN 'null_value' WHEN body IS NULL THEN 'bad_json'
            WHEN json_type(body, '$.id') IS DISTINCT FROM 'VARCHAR' THEN 'no_id'
            WHEN {parse_timestamp('time_text')} IS NULL THEN 'bad_time' END AS reason, record_value
FROM dated WHERE reason IS NOT NULL"""

DECODE_PING_RECORDS = f"""
WITH {topic('delivery_statuses')}, {accepted('updatedAt')},
points AS (SELECT *, {parse_number(json_field('deliveryLat'))} AS lat, {parse_number(json_field('deliveryLon'))} AS lon FROM accepted)
SELECT seq, order_id, ts, {json_field('status')} AS status, lat AS delivery_lat, lon AS delivery_lon, {LOCATION_COLUMN}
FROM points"""


def _decode_changes_sql(name: str, row_path: str, envelope_columns: str = "") -> str:
    string_columns = ", ".join(
        f"{json_field(f'{row_path}.{field}')} AS {field}"
        for field in ("name", "description", "category", "image")
    )
    return f"""
    WITH {topic(name)}
    SELECT seq, CASE WHEN json_valid(record_key) THEN {json_field('payload.id', 'record_key')} END AS product_id,
           {envelope_columns} json_type(body, '$.{row_path}') IS DISTINCT FROM 'OBJECT' AS is_delete,
           {string_columns}, {parse_number(json_field(f'{row_path}.price'))} AS price
    FROM records WHERE product_id IS NOT NULL AND (record_value IS NULL OR body IS NOT NULL)"""


DECODE_PRODUCT_CHANGES = _decode_changes_sql(
    "products_cdc",
    "payload.after",
    f"{json_field('payload.op')} AS op, {parse_integer(json_field('payload.ts_ms'), 'BIGINT')} AS ts_ms,",
)

DECODE_FLAT_PRODUCT_CHANGES = _decode_changes_sql("products_flat", "payload")

ENCODE_ORDER_RECORDS = """
SELECT order_id AS record_key, order_id, created_at, user_id, price, items, delivery_lat, delivery_lon
FROM order_events"""

EXPIRE_OLD_ROWS = (
    f"WITH {PLACED}, {STATUSES}, {PINGS}, {VERSIONS_CTE}, {lines_cte('placed')} "
    + " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, count(*) AS rows_before,
               count(*) FILTER (ts > {NOW} - INTERVAL 1 DAY) AS rows_kept,
               min(ts) FILTER (ts > {NOW} - INTERVAL 1 DAY) AS oldest_ts
        FROM {from_clause}"""
        for name, from_clause in (
            ("orders", "placed"),
            ("order_items", "lines JOIN menu_products USING (product_id)"),
            ("order_statuses", "versions"),
            ("courier_positions", "pings"),
        )
    )
)
