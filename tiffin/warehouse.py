"""Definitions and maintenance of the tables that the jobs write under one root directory."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, isnull

from tiffin import shop
from tiffin.operators.couriers import merge_sessions
from tiffin.operators.dashboards import PANEL_COLUMN_TYPES
from tiffin.operators.facts import final_orders, build_order_facts
from tiffin.operators.kitchen import merge_watches
from tiffin.operators.ranking import first_per_group, newest_row
from tiffin.operators.skew import prefilter_by_keys
from tiffin.operators.windows import add_window_totals
from tiffin.schemas import (
    INPUT_SCHEMAS,
    ITEMS_SCHEMA,
    PRODUCT_SCHEMA,
    USER_CHANGES_SCHEMA,
)
from tiffin.session import run_concurrently
from tiffin.sources.files import Folder
from tiffin.sources.store import KeyedTable, MergeFunction, Table
from tiffin.workspace import materialize

_ORDER_VERSION_SCHEMA = f"""order_id string, user_id bigint, price double, items {ITEMS_SCHEMA}, status string, ts timestamp,
    order_seq bigint, status_seq bigint"""
_POSITION_SCHEMA = """order_id string, ts timestamp, status string, delivery_lat double, delivery_lon double,
    location struct<lon: double, lat: double>, seq bigint"""
_EXPIRING_TABLES = (
    *(
        "orders",
        "order_items",
        "order_statuses",
        "courier_positions",
        "current_orders",
        "current_positions",
    ),
    *(
        "status_log",
        "window_totals",
        "category_rankings",
        "cooking_alerts",
        "signal_sessions",
    ),
)


class Warehouse:
    """The warehouse tables. Enable ``hourly`` partitioning once an hour of data produces reasonably sized files."""

    def __init__(self, spark: SparkSession, root: str, hourly: bool = False) -> None:
        self.spark = spark
        self.root = root
        self._hourly = hourly
        self._quarantines: dict[str, Table] = {}

    @cached_property
    def orders(self) -> Table:
        """All valid order records, including re-sent ones."""
        schema = f"""seq bigint, order_id string, user_id bigint, delivery_lat double, delivery_lon double,
            price double, products_ordered int, total_quantity bigint, ts timestamp, items {ITEMS_SCHEMA}"""
        return self._timed("orders", schema)

    @cached_property
    def final_orders(self) -> Table:
        """One row per order; see ``merge_orders``."""
        schema = """order_id string, seq bigint, ts timestamp, user_id bigint, price double,
            products_ordered int, total_quantity bigint"""
        return Table(self.spark, f"{self.root}/final_orders", schema, "ts")

    @cached_property
    def distinct_order_events(self) -> KeyedTable:
        """The order feed, deduplicated by fingerprint."""
        schema = f"{INPUT_SCHEMAS['order_events']}, ts timestamp, fingerprint binary"
        merge = partial(first_per_group, key=["fingerprint"], order=["seq"])
        return self._keyed(
            "distinct_order_events", schema, "ts", ["fingerprint", "ts"], merge
        )

    @cached_property
    def order_items(self) -> Table:
        """All order line items with a known product."""
        schema = """seq bigint, pos int, order_id string, product_id string, product_name string,
            product_category string, product_image string, product_price double, quantity int, ts timestamp"""
        return self._timed("order_items", schema)

    @cached_property
    def status_log(self) -> Table:
        """The status topic's records, parsed into typed columns but otherwise unchanged."""
        schema = """seq bigint, record_key string, is_tombstone boolean, order_id string, updated_at string,
            status string, ts timestamp"""
        return self._timed("status_log", schema)

    @cached_property
    def order_statuses(self) -> Table:
        """The full version history of each order."""
        return self._timed("order_statuses", _ORDER_VERSION_SCHEMA)

    @cached_property
    def current_orders(self) -> KeyedTable:
        """The latest version and the version count of each order."""
        merge = partial(
            newest_row,
            key=["order_id"],
            recency=["ts", "status_seq", "order_seq"],
            added_up=["versions"],
        )
        return self._keyed(
            "current_orders",
            f"{_ORDER_VERSION_SCHEMA}, versions bigint",
            "ts",
            ["order_id"],
            merge,
        )

    @cached_property
    def courier_positions(self) -> Table:
        """All valid courier pings."""
        return self._timed("courier_positions", _POSITION_SCHEMA)

    @cached_property
    def current_positions(self) -> KeyedTable:
        """The latest ping and the ping count of each order."""
        merge = partial(
            newest_row, key=["order_id"], recency=["ts", "seq"], added_up=["versions"]
        )
        return self._keyed(
            "current_positions",
            f"{_POSITION_SCHEMA}, versions bigint",
            "ts",
            ["order_id"],
            merge,
        )

    @cached_property
    def product_log(self) -> Table:
        """The change log of timestamped catalog changes; see ``streaming.dimensions``."""
        return self._change_log(
            "product_log",
            f"seq bigint, product_id string, after_row {PRODUCT_SCHEMA}, ts_ms bigint",
        )

    @cached_property
    def published_products(self) -> Table:
        """All records of the product feed; see ``streaming.dimensions``."""
        schema = f"seq bigint, product_id string, after_row {PRODUCT_SCHEMA}, received_at timestamp"
        return self._change_log("published_products", schema)

    @cached_property
    def user_homes(self) -> Table:
        """The change log of customer home locations; see ``streaming.dimensions``."""
        return self._change_log("user_homes", USER_CHANGES_SCHEMA)

    @cached_property
    def products(self) -> KeyedTable:
        """The latest change per product. Tombstones are kept so an older change cannot restore a deleted product."""
        schema = f"product_id string, seq bigint, after_row {PRODUCT_SCHEMA}"
        merge = partial(newest_row, key=["product_id"], recency=["seq"])
        return self._keyed("products", schema, None, ["product_id"], merge)

    @cached_property
    def window_totals(self) -> KeyedTable:
        """Order count and revenue per sliding window."""
        schema = "window_start timestamp, window_end timestamp, orders bigint, revenue double"
        return self._keyed(
            "window_totals", schema, "window_start", ["window_start"], add_window_totals
        )

    @cached_property
    def category_tallies(self) -> Table:
        """The partial aggregates from which ``category_rankings`` is recomputed."""
        schema = """minute_start timestamp, category string, order_id string, line_count bigint, quantity bigint,
            received_at timestamp"""
        return self._timed("category_tallies", schema, "minute_start")

    @cached_property
    def category_rankings(self) -> KeyedTable:
        """The latest revision of the top categories per minute."""
        schema = """minute_start timestamp, place int, category string, line_count bigint, orders bigint,
            quantity bigint, revision bigint"""
        merge = partial(newest_row, key=["minute_start", "place"], recency=["revision"])
        return self._keyed(
            "category_rankings",
            schema,
            "minute_start",
            ["minute_start", "place"],
            merge,
        )

    @cached_property
    def cooking_alerts(self) -> KeyedTable:
        """The latest alert state of each order that has started cooking."""
        schema = "order_id string, cooking_from timestamp, resolved_at timestamp, ts timestamp, state string"
        return self._keyed("cooking_alerts", schema, "ts", ["order_id"], merge_watches)

    @cached_property
    def arrival_alerts(self) -> KeyedTable:
        """One alert per order, for the first ping that places the courier near the destination."""
        schema = "order_id string, user_id bigint, ping_seq bigint, ts timestamp, distance_m double"
        merge = partial(first_per_group, key=["order_id"], order=["ping_seq"])
        return self._keyed("arrival_alerts", schema, "ts", ["order_id"], merge)

    @cached_property
    def signal_sessions(self) -> KeyedTable:
        """Sessions of uninterrupted courier pings for each order."""
        schema = "order_id string, first_ts timestamp, last_ts timestamp, pings bigint"
        return self._keyed(
            "signal_sessions", schema, "last_ts", ["order_id"], merge_sessions
        )

    @cached_property
    def dashboard(self) -> Table:
        """The latest snapshot of the full dashboard."""
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in PANEL_COLUMN_TYPES.items()
        )
        return Table(self.spark, f"{self.root}/dashboard", schema)

    def quarantine(self, job_name: str) -> Table:
        """Return the dead-letter table of topic records that a streaming job rejected."""
        if job_name not in self._quarantines:
            schema = f"{INPUT_SCHEMAS['topic_records']}, reason string"
            self._quarantines[job_name] = self._timed(
                f"quarantine/{job_name}", schema, "received_at"
            )
        return self._quarantines[job_name]

    def recent_records(self, job_name: str) -> Table:
        """Return a job's join state table: the order records and status events that it may still need."""
        schema = f"""is_order boolean, seq bigint, order_id string, ts timestamp, ts_text string,
            user_id bigint, price double, items {ITEMS_SCHEMA}, status string, received_at timestamp"""
        return self._timed(f"recent_records/{job_name}", schema)

    def feed(self, name: str) -> str:
        """Create and return the default output directory for a published feed."""
        return Folder(self.spark, self.root).make(f"feeds/{name}")

    def history_tables(self) -> dict[str, Table]:
        """Return the four history tables, which have limited retention, keyed by name."""
        return {
            "orders": self.orders,
            "order_items": self.order_items,
            "order_statuses": self.order_statuses,
            "courier_positions": self.courier_positions,
        }

    def expiring_tables(self) -> list[Table]:
        """Return the existing tables subject to retention: history, derived and quarantine tables.

        Change logs, distinct orders and arrival alerts are exempt, because arbitrarily late records may refer to them.
        """
        folder = Folder(self.spark, self.root)
        existing_tables = [
            getattr(self, name)
            for name in folder.names("*")
            if name in _EXPIRING_TABLES
        ]
        return [
            *existing_tables,
            *(
                self.quarantine(name.split("/")[1])
                for name in folder.names("quarantine/*")
            ),
        ]

    def apply_retention(
        self,
        as_of: datetime,
        retention: timedelta = shop.RETENTION,
        reader_grace: timedelta = timedelta(0),
    ) -> None:
        """Delete rows older than ``retention`` from the ``expiring_tables`` and reclaim their storage.

        Idempotent and safe to rerun after an interruption. See ``Table.remove_replaced`` for which files are deleted.
        """

        def delete_expired_rows(table: Table) -> None:
            table.delete_until(as_of - retention)
            table.remove_replaced(reader_grace)

        run_concurrently(
            self.spark,
            [partial(delete_expired_rows, table) for table in self.expiring_tables()],
        )

    def merge_orders(self, orders: DataFrame) -> list[int]:
        """Upsert timestamped order records into ``final_orders`` and return the day partitions that changed.

        The record with the highest ``seq`` replaces the order's whole row, which can move it to another partition.
        Only partitions that gain or lose a row are rewritten; only three columns are read from the others.
        """
        table = self.final_orders
        incoming_df = final_orders(build_order_facts(orders).select(table.schema.names))
        if not table.periods():
            table.append(incoming_df)
            return table.periods()

        existing_df = prefilter_by_keys(table.read(), orders, "order_id")
        existing_df = existing_df.select(
            "order_id", col("seq").alias("stored_seq"), col("ts").alias("stored_ts")
        )
        is_newer = isnull("stored_seq") | (col("seq") > col("stored_seq"))
        upserts_df = materialize(
            incoming_df.join(existing_df, "order_id", "left").where(is_newer)
        )
        affected_days = table.periods_of(
            upserts_df.select(
                explode(array_compact(array("ts", "stored_ts"))).alias("ts")
            )
        )
        if affected_days:
            unchanged_df = table.read(affected_days).join(
                upserts_df, "order_id", "left_anti"
            )
            table.replace(
                affected_days,
                unchanged_df.unionByName(upserts_df.select(table.schema.names)),
            )
        return affected_days

    def _timed(self, name: str, schema: str, time_column: str = "ts") -> Table:
        return Table(
            self.spark, f"{self.root}/{name}", schema, time_column, self._hourly
        )

    def _change_log(self, name: str, schema: str) -> Table:
        return self._timed(name, f"{schema}, superseded_at timestamp", "superseded_at")

    def _keyed(
        self,
        name: str,
        schema: str,
        time_column: str | None,
        key: Sequence[str],
        merge: MergeFunction,
    ) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.root}/{name}",
            schema,
            time_column,
            self._hourly,
            key=key,
            merge=merge,
        )
