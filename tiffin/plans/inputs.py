"""Input table accessors and default reporting timestamps shared by the jobs."""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators import enrich, facts
from tiffin.sources.tables import read_stream, read_table
from tiffin.streaming.runner import Progress
from tiffin.warehouse import Warehouse
from tiffin.workspace import new_temp_path

REPORT_TIME = datetime(2024, 1, 30, 20, 0, 30, tzinfo=UTC)
REPORT_DAY = datetime(2024, 1, 30, tzinfo=UTC)

# Spark session config: set to "true" to partition new tables by hour instead of by day.
HOURLY_TABLES_CONF_KEY = "spark.tiffin.hourlyTables"


@dataclass(frozen=True)
class Inputs:
    """Tables under ``data_dir``. Each property lists its files once, so all its consumers see the same snapshot."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a raw table as a batch DataFrame."""
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        return read_stream(self.spark, self.data_dir, name)

    @cached_property
    def order_events(self) -> DataFrame:
        """Raw order events."""
        return self.table("order_events")

    @cached_property
    def orders(self) -> DataFrame:
        """Order records with parsed timestamps."""
        return facts.parse_order_timestamps(self.order_events)

    def orders_with(self, *line_fields: str) -> DataFrame:
        """Return order records with parsed timestamps, pruning the nested line items to ``line_fields``."""
        return facts.parse_order_timestamps(
            facts.prune_line_fields(self.order_events, *line_fields)
        )

    @cached_property
    def statuses(self) -> DataFrame:
        """Status events with parsed timestamps."""
        return facts.parse_event_timestamps(self.table("status_events"))

    @cached_property
    def pings(self) -> DataFrame:
        """Courier pings with parsed timestamps."""
        return facts.parse_event_timestamps(self.table("courier_pings"))

    @cached_property
    def products(self) -> DataFrame:
        """The product dimension table."""
        return self.table("menu_products")

    @cached_property
    def users(self) -> DataFrame:
        """The user dimension table."""
        return self.table("shop_users")

    @cached_property
    def items(self) -> DataFrame:
        """Line item facts for the timestamped order records, enriched with product attributes."""
        order_lines = facts.explode_items(self.orders_with("product_id", "quantity"))
        return facts.build_item_facts(enrich.enrich_items(order_lines, self.products))

    def new_warehouse(self) -> tuple[Warehouse, Progress]:
        """Create an empty warehouse and a stream config with a new checkpoint location under the same root."""
        root = new_temp_path(self.spark, "warehouse")
        partition_by_hour = (
            self.spark.conf.get(HOURLY_TABLES_CONF_KEY, "false").lower() == "true"
        )
        return Warehouse(self.spark, root, partition_by_hour), Progress(
            f"{root}/checkpoints"
        )
