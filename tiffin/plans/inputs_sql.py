"""DuckDB CTEs and expression builders shared by the ``*_sql`` modules.

The SQL favours clarity and correctness over performance, and shares no code with the Spark jobs.
"""

NOW = "TIMESTAMP '2024-01-30 20:00:30'"
SHOP_LAT = "12.978268132410502::DOUBLE"
SHOP_LON = "77.59408889388118::DOUBLE"


def parse_timestamp(expr: str) -> str:
    """Return SQL that parses an ISO 8601 string as a timestamp truncated to milliseconds, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST(left({expr}, 23) AS TIMESTAMP) END"


def parse_number(expr: str, data_type: str = "DOUBLE") -> str:
    """Return SQL that casts a decimal string to ``data_type``, or null if invalid."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS {data_type}) END"


def seconds(start: str, end: str) -> str:
    """Return SQL for the elapsed seconds between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def metres(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return SQL for the haversine distance in metres between two points."""
    return f"""(2 * 6371008.8 * asin(sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"""


def percentiles(expr: str, *percents: int) -> str:
    """Return SQL percentile aggregates, each taking the sorted value at zero-based index floor(n * percent / 100)."""
    return ", ".join(
        f"list({expr} ORDER BY {expr})[count(*) * {p} // 100 + 1] AS p{p}_s"
        for p in percents
    )


def timestamped_cte(
    name: str, table: str, time_column: str, condition: str = "true"
) -> str:
    """Build a CTE of the records that have an order ID and a valid timestamp ``ts``, and satisfy ``condition``."""
    coordinate_columns = (
        ""
        if table in ("status_events", "legacy_orders")
        else f", {parse_number('delivery_lat')} AS lat, {parse_number('delivery_lon')} AS lon"
    )
    return f"""{name} AS (
        SELECT * FROM (SELECT *, {parse_timestamp(time_column)} AS ts {coordinate_columns} FROM {table})
        WHERE order_id IS NOT NULL AND ts IS NOT NULL AND {condition})"""


def lines_cte(orders_table: str) -> str:
    """Build the ``lines`` CTE, which unnests ``items`` into one row per line item."""
    return f"""lines AS (
        SELECT * EXCLUDE (line), line.product_id, line.quantity, line.price AS paid_price
        FROM (SELECT * EXCLUDE (items), unnest(items) AS line, generate_subscripts(items, 1)::INT - 1 AS pos
              FROM {orders_table}))"""


def _feed_ctes(condition: str) -> tuple[str, str, str]:
    return (
        timestamped_cte("placed", "order_events", "created_at", condition),
        timestamped_cte("statuses", "status_events", "updated_at", condition),
        timestamped_cte("pings", "courier_pings", "updated_at", condition),
    )


PLACED, STATUSES, PINGS = _feed_ctes("true")
PLACED_BY_NOW, STATUSES_BY_NOW, PINGS_BY_NOW = _feed_ctes(f"ts <= {NOW}")
PLACED_IN_GRACE, STATUSES_IN_GRACE, PINGS_IN_GRACE = _feed_ctes(
    f"{seconds('ts', 'received_at')} <= 14400"
)

LATEST_ORDERS_CTE = "final AS (SELECT * FROM placed QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1)"

VERSIONS_CTE = f"""versions AS (
    SELECT o.seq AS order_seq, s.seq AS status_seq, order_id, o.user_id, o.price, o.items, s.status, s.ts,
           row_number() OVER (PARTITION BY order_id ORDER BY s.ts DESC, s.seq DESC, o.seq DESC)::INT AS place
    FROM placed o JOIN statuses s USING (order_id)
    WHERE abs({seconds('o.ts', 's.ts')}) <= 7200)"""

MILESTONES_CTE = """milestones AS (
    SELECT order_id, min(ts) FILTER (status = 'OUT_FOR_DELIVERY') AS dispatched_at,
           min(ts) FILTER (status = 'DELIVERED') AS delivered_at, min(ts) FILTER (status = 'BEING_COOKED') AS cooked_at
    FROM statuses GROUP BY order_id)"""

LINES_AS_OF_CTE = """lines_as_of AS (
    SELECT l.*, c.after_row, c.ts_ms
    FROM lines l LEFT JOIN product_changes c ON c.product_id = l.product_id AND c.ts_ms <= epoch_ms(l.ts)
    QUALIFY row_number() OVER (PARTITION BY l.seq, l.pos ORDER BY c.ts_ms DESC, c.seq DESC) = 1)"""

IN_WINDOWS_CTE = """in_windows AS (
    SELECT *, date_trunc('second', ts) - to_seconds(back) AS window_start,
           window_start + INTERVAL 60 SECOND AS window_end
    FROM (SELECT ts, received_at, price, unnest(range(60)) AS back FROM placed))"""

HAS_VALID_COORDINATES = "(abs(lat) <= 90 AND abs(lon) <= 180)"
TOTAL_AGGREGATES = "count(*) AS orders, coalesce(fsum(price), 0) AS revenue"
BASKET_SIZE_COLUMNS = """len(items)::INT AS products_ordered,
    CASE WHEN items IS NOT NULL THEN coalesce(list_sum([line.quantity FOR line IN items]), 0) END::BIGINT
        AS total_quantity"""
DEMAND_AGGREGATES = "count(*) AS line_count, count(DISTINCT order_id) AS orders, coalesce(sum(quantity), 0)::BIGINT AS quantity"
LOCATION_COLUMN = "CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN {'lon': lon, 'lat': lat} END AS location"


def topic(name: str, table: str = "topic_records") -> str:
    """Build the ``records`` CTE for topics matching ``name``; ``body`` is null unless the value is a JSON object."""
    return f"""records AS (
        SELECT *, CASE WHEN json_valid(record_value) THEN CASE WHEN json_type(record_value) = 'OBJECT'
                  THEN record_value::JSON END END AS body
        FROM {table} WHERE topic SIMILAR TO '{name}')"""


def json_field(path: str, json_column: str = "body") -> str:
    """Return SQL that extracts a JSON field as a string."""
    return f"json_extract_string({json_column}, '$.{path}')"


def parse_integer(expr: str, data_type: str) -> str:
    """Return SQL that casts an integer string to ``data_type``, or null if invalid."""
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+(\.0*)?') THEN TRY_CAST({expr} AS {data_type}) END"


def accepted(time_field: str) -> str:
    """Build the ``accepted`` CTE, which filters ``records`` to rows with a string ID and a valid timestamp."""
    return f"""accepted AS (
        SELECT * FROM (SELECT seq, body, {json_field('id')} AS order_id, {parse_timestamp(json_field(time_field))} AS ts FROM records)
        WHERE json_type(body, '$.id') = 'VARCHAR' AND ts IS NOT NULL)"""
