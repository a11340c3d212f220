"""Explicit schemas for the input tables. Schema inference is never used."""

LINE_SCHEMA = "struct<product_id: string, quantity: int, price: double>"
ITEMS_SCHEMA = f"array<{LINE_SCHEMA}>"
PRODUCT_SCHEMA = "struct<id: string, name: string, description: string, category: string, image: string, price: double>"
PRODUCT_ATTRIBUTES = ("name", "description", "category", "image", "price")
_TOPIC_SCHEMA = "seq bigint, topic string, record_key string, record_value string, received_at timestamp"

# The first seven tables are message logs: ``seq`` is a record's unique offset in its log, and
# ``received_at`` is its ingestion time. Any other message field may be null or malformed.
INPUT_SCHEMAS = {
    "order_events": f"""
        seq bigint, order_id string, created_at string, user_id bigint, price double, items {ITEMS_SCHEMA},
        delivery_lat string, delivery_lon string, received_at timestamp""",
    "status_events": "seq bigint, order_id string, updated_at string, status string, received_at timestamp",
    "courier_pings": """
        seq bigint, order_id string, updated_at string, delivery_lat string, delivery_lon string,
        status string, received_at timestamp""",
    "legacy_orders": """
        seq bigint, order_id string, created_at string, user_id bigint, product_id string, quantity int,
        total double, status string, received_at timestamp""",
    "product_changes": f"""
        seq bigint, product_id string, op string, before_row {PRODUCT_SCHEMA}, after_row {PRODUCT_SCHEMA}, ts_ms bigint,
        received_at timestamp""",
    "topic_records": _TOPIC_SCHEMA,
    "catalog_records": _TOPIC_SCHEMA,
    "menu_products": "product_id string, name string, description string, category string, image string, price double",
    "shop_users": """
        user_id bigint, first_name string, last_name string, email string, residence string,
        lat decimal(11,8), lon decimal(11,8), created_at timestamp, updated_at timestamp""",
    "basket_lines": "basket_id bigint, line_no int, product_id string, quantity int",
    "import_lines": "line_id bigint, dest_table string, file_name string, line_no int, line_text string",
    "product_pages": "file_name string, html string",
    "sitemaps": "sitemap_id bigint, xml_text string",
}

# Changelog of customer sign-ups and location updates.
USER_CHANGES_SCHEMA = (
    "seq bigint, user_id bigint, lat double, lon double, received_at timestamp"
)

# Metadata columns added by the log. Records that match on all other columns are duplicates.
LOG_COLUMNS = ("seq", "received_at")
