"""Rankings and sales aggregates for products and categories. ``items`` is the output of ``facts.build_item_facts``.

Groups are ranked by order line count. Distinct order counts are exact; Spark computes them by first
adding the order ID to the grouping key, which spreads a best-selling product across all tasks.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_distinct, desc

from tiffin.functions.numbers import sum_money, sum_or_zero
from tiffin.functions.times import HOUR, MINUTE, seconds_between, truncate
from tiffin.operators.facts import recent
from tiffin.operators.ranking import top, get_top_k_per_group

_PRODUCT_COLUMNS = ("product", "image")
_CATEGORY_COLUMNS = ("category",)


def popular_items(
    items: DataFrame, as_of: datetime, period: timedelta = MINUTE, k: int = 5
) -> DataFrame:
    """Return the ``k`` most ordered products in the last ``period``, grouped by product name and image."""
    return _rank_most_ordered(recent(items, as_of, period), _PRODUCT_COLUMNS, k)


def popular_categories(
    items: DataFrame, as_of: datetime, period: timedelta = MINUTE, k: int = 5
) -> DataFrame:
    """Return the ``k`` most ordered categories in the last ``period``."""
    return _rank_most_ordered(recent(items, as_of, period), _CATEGORY_COLUMNS, k)


def _rank_most_ordered(
    items: DataFrame, group_cols: Sequence[str], k: int
) -> DataFrame:
    ranked = top(
        _add_grouping_columns(items).groupBy(*group_cols).agg(*_demand_aggregates()),
        _line_count_ordering(group_cols),
        k,
    )
    return ranked.drop("line_count").withColumn(
        "quantity_per_order", col("quantity") / col("orders")
    )


def rank_items_per_minute(items: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most ordered products for each minute."""
    return _rank_per_minute(
        _add_grouping_columns(items)
        .groupBy("minute_start", *_PRODUCT_COLUMNS)
        .agg(*_demand_aggregates()),
        _PRODUCT_COLUMNS,
        k,
    )


def drop_late_orders(orders: DataFrame, grace_period: timedelta) -> DataFrame:
    """Keep only orders received less than ``grace_period`` after the end of their event-time minute."""
    return orders.where(
        seconds_between(truncate("ts", MINUTE), "received_at")
        < (MINUTE + grace_period).total_seconds()
    )


def category_tallies(items: DataFrame) -> DataFrame:
    """Pre-aggregate line count and quantity by minute, category and order: the state needed for an exact ranking."""
    grouped = _add_grouping_columns(items).groupBy(
        "minute_start", "category", "order_id"
    )
    line_count, _, quantity = _demand_aggregates()
    return grouped.agg(line_count, quantity, F.max("received_at").alias("received_at"))


def rank_categories_per_minute(partial_counts: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most ordered categories per minute, merging ``category_tallies`` from any number of batches."""
    demand = partial_counts.groupBy("minute_start", *_CATEGORY_COLUMNS).agg(
        *_demand_aggregates(lines=F.sum("line_count"))
    )
    return _rank_per_minute(demand, _CATEGORY_COLUMNS, k)


def aggregate_category_revenue(enriched_lines: DataFrame) -> DataFrame:
    """Aggregate sales by hour and category, at both the paid price and the list price."""
    grouped = enriched_lines.groupBy(
        truncate("ts", HOUR).alias("hour_start"),
        col("product.category").alias("category"),
    )
    line_count, order_count, quantity = _demand_aggregates()
    return grouped.agg(
        order_count,
        line_count,
        quantity,
        sum_money("paid_price", times="quantity").alias("paid_revenue"),
        sum_money("product.price", times="quantity").alias("list_revenue"),
    )


def _add_grouping_columns(items: DataFrame) -> DataFrame:
    column_mapping = {
        "product_name": "product",
        "product_image": "image",
        "product_category": "category",
    }
    return items.withColumnsRenamed(column_mapping).withColumn(
        "minute_start", truncate("ts", MINUTE)
    )


def _demand_aggregates(lines: Column | None = None) -> list[Column]:
    return [
        (count("*") if lines is None else lines).alias("line_count"),
        count_distinct("order_id").alias("orders"),
        sum_or_zero("quantity").alias("quantity"),
    ]


def _line_count_ordering(group_cols: Sequence[str]) -> list[Column]:
    return [desc("line_count"), *map(asc_nulls_last, group_cols)]


def _rank_per_minute(demand: DataFrame, group_cols: Sequence[str], k: int) -> DataFrame:
    ranked = get_top_k_per_group(
        demand, ["minute_start"], _line_count_ordering(group_cols), k
    )
    return ranked.select(
        "minute_start", "place", *group_cols, "line_count", "orders", "quantity"
    )
