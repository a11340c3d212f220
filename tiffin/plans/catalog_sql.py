"""DuckDB reference queries for the ``catalog`` jobs, except those that need HTML or XML parsing."""

from tiffin.plans.inputs_sql import (
    LATEST_ORDERS_CTE,
    LINES_AS_OF_CTE,
    NOW,
    PLACED,
    lines_cte,
)
from tiffin.plans.loading_sql import DECODE_PRODUCT_CHANGES
from tiffin.schemas import PRODUCT_ATTRIBUTES

_ATTRIBUTE_COLUMNS = "after_row.name, after_row.description, after_row.category, after_row.image, after_row.price"


def product_snapshot_sql(condition: str) -> str:
    """Return a query for the product snapshot built from the changes matching ``condition``."""
    return f"""
    SELECT product_id, seq, {_ATTRIBUTE_COLUMNS} FROM product_changes WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq DESC) = 1 AND after_row IS NOT NULL"""


CATALOG_SNAPSHOT = product_snapshot_sql(f"epoch_us(received_at) <= epoch_us({NOW})")

CATALOG_FROM_CHANGE_TOPIC = f"""
SELECT product_id, seq, name, description, category, image, price FROM ({DECODE_PRODUCT_CHANGES})
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq DESC) = 1 AND NOT is_delete"""

_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN m.{name} IS DISTINCT FROM c.{name} THEN '{name}' END"
    for name in PRODUCT_ATTRIBUTES
)

CATALOG_DRIFT = f"""
SELECT product_id,
       CASE WHEN m.product_id IS NULL THEN 'added' WHEN c.seq IS NULL THEN 'removed' ELSE 'changed' END AS difference,
       CASE WHEN difference = 'changed' THEN [f FOR f IN [{_CHANGED_FIELDS}] IF f IS NOT NULL] END AS changed_fields,
       m.price AS scanned_price, c.price AS current_price
FROM menu_products m FULL JOIN ({CATALOG_SNAPSHOT}) c USING (product_id)
WHERE difference <> 'changed' OR len(changed_fields) > 0"""

CATALOG_VERSION_HISTORY = f"""
WITH kept AS (
    SELECT * FROM product_changes WHERE ts_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, ts_ms ORDER BY seq DESC) = 1)
SELECT product_id, make_timestamp(ts_ms * 1000) AS valid_from,
       make_timestamp(lead(ts_ms) OVER (PARTITION BY product_id ORDER BY ts_ms) * 1000) AS valid_to, {_ATTRIBUTE_COLUMNS}
FROM kept QUALIFY after_row IS NOT NULL"""

CATEGORY_REVENUE_BY_HOUR = f"""
WITH {PLACED}, {LATEST_ORDERS_CTE}, {lines_cte('final')}, {LINES_AS_OF_CTE}
SELECT date_trunc('hour', ts) AS hour_start, after_row.category, count(DISTINCT order_id) AS orders,
       count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(fsum(quantity * paid_price), 0) AS paid_revenue,
       coalesce(fsum(quantity * after_row.price), 0) AS list_revenue
FROM lines_as_of WHERE after_row IS NOT NULL GROUP BY 1, 2"""

OFF_LIST_PRICES = f"""
WITH {PLACED}, {LATEST_ORDERS_CTE}, {lines_cte('final')}, {LINES_AS_OF_CTE},
gaps AS (SELECT *, paid_price::DECIMAL(24, 8) - after_row.price::DECIMAL(24, 8) AS gap FROM lines_as_of)
SELECT product_id, count(gap) AS line_count, count(*) FILTER (abs(gap) > 0.005) AS off_list_lines,
       coalesce(sum(gap * quantity) FILTER (abs(gap) > 0.005), 0)::DOUBLE AS revenue_effect
FROM gaps GROUP BY product_id HAVING off_list_lines > 0"""

DROPPED_ORDER_LINES = f"""
WITH {PLACED}, {lines_cte('placed')}, {LINES_AS_OF_CTE}
SELECT seq, pos, order_id, product_id,
       CASE WHEN product_id IS NULL THEN 'no_product_id' WHEN ts_ms IS NOT NULL THEN 'deleted'
            WHEN product_id IN (SELECT product_id FROM product_changes WHERE ts_ms IS NOT NULL) THEN 'not_yet_created'
            ELSE 'unknown' END AS reason
FROM lines_as_of WHERE after_row IS NULL"""
