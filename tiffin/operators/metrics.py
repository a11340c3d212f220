"""Order counts and revenue over time. Inputs are orders with parsed timestamps; duplicates are not removed."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    format_number,
    inline,
    isnotnull,
    lit,
    row_number,
    try_divide,
    when,
)

from tiffin.functions.columns import make_struct
from tiffin.functions.numbers import change, sum_money
from tiffin.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    format_utc,
    instant,
    slot,
    time_bucket_start,
    truncate,
)
from tiffin.operators.facts import build_order_facts, recent, filter_as_of
from tiffin.operators.ranking import top

GRAINS = {"minute": MINUTE, "second": SECOND}
# Dashboard time range presets, as (period in minutes, series grain).
SERIES_PRESETS = ((60, "minute"), (30, "minute"), (10, "second"), (5, "second"))
# Lookback window to search for the latest orders before falling back to a full history scan.
_LATEST_ORDERS_LOOKBACK = timedelta(minutes=30)


def totals() -> list[Column]:
    """Return the aggregate expressions for order count (``orders``) and ``revenue``."""
    return [count("*").alias("orders"), sum_money("price").alias("revenue")]


def compute_overview(
    orders: DataFrame, as_of: datetime, period: timedelta = MINUTE
) -> DataFrame:
    """Return one row with the all-time order count, plus orders and revenue for the current and previous ``period``."""
    is_current = col("ts") > instant(as_of - period)
    is_previous = ~is_current & (col("ts") > instant(as_of - 2 * period))
    return filter_as_of(orders, as_of).agg(
        count("*").alias("total_orders"),
        count_if(is_current).alias("current_orders"),
        count_if(is_previous).alias("previous_orders"),
        sum_money(when(is_current, col("price"))).alias("current_revenue"),
        sum_money(when(is_previous, col("price"))).alias("previous_revenue"),
    )


def compute_period_overview(
    orders: DataFrame, as_of: datetime, period: timedelta = MINUTE
) -> DataFrame:
    """Return ``compute_overview`` without the all-time count, so only two periods are scanned."""
    return compute_overview(recent(orders, as_of, 2 * period), as_of, period).drop(
        "total_orders"
    )


def compute_overview_kpis(overview: DataFrame) -> DataFrame:
    """Compute an overview's KPIs, their period-over-period change, and the formatted revenue."""
    return overview.select(
        *_kpi_columns(), format_number("current_revenue", 2).alias("revenue_text")
    )


def minute_kpi_history(orders: DataFrame) -> DataFrame:
    """Compute KPIs for every minute with orders, compared with the previous calendar minute."""
    minute_totals = orders.groupBy(slot("ts", MINUTE).alias("minute")).agg(
        count("*").alias("current_orders"),
        F.round(sum_money("price"), 2).alias("current_revenue"),
    )
    # A null-safe join adds no implicit not-null filter, so both sides reuse one scan of the orders.
    previous_totals = minute_totals.toDF(
        "previous_minute", "previous_orders", "previous_revenue"
    )
    joined = minute_totals.join(
        previous_totals, col("minute").eqNullSafe(col("previous_minute") + 1), "left"
    )
    return joined.select(
        time_bucket_start("minute", MINUTE).alias("minute_start"), *_kpi_columns()
    )


def _kpi_columns() -> list[Column]:
    avg_order_value = try_divide("current_revenue", "current_orders")
    return [
        col("current_orders").alias("orders"),
        col("current_revenue").alias("revenue"),
        avg_order_value.alias("avg_order_value"),
        change("current_orders", "previous_orders").alias("orders_change"),
        change("current_revenue", "previous_revenue").alias("revenue_change"),
        change(
            avg_order_value, try_divide("previous_revenue", "previous_orders")
        ).alias("avg_change"),
    ]


def build_order_series(
    orders: DataFrame,
    as_of: datetime,
    period: timedelta = HOUR,
    grain: timedelta = MINUTE,
) -> DataFrame:
    """Aggregate orders and revenue by ``bucket_start`` over the last ``period``; the oldest bucket may be partial."""
    return (
        recent(orders, as_of, period)
        .groupBy(truncate("ts", grain).alias("bucket_start"))
        .agg(*totals())
    )


def orders_per_minute(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Return orders and revenue for each minute that started within the last hour."""
    series = build_order_series(orders, as_of).where(
        col("bucket_start") > instant(as_of - HOUR)
    )
    return series.withColumnRenamed("bucket_start", "minute_start")


def build_preset_series(
    orders: DataFrame,
    as_of: datetime,
    presets: Sequence[tuple[int, str]] = SERIES_PRESETS,
) -> DataFrame:
    """Compute ``build_order_series`` for several presets in a single scan of the longest period."""
    buckets = [
        make_struct(
            period_minutes=lit(minutes),
            grain=lit(grain),
            bucket_start=when(
                col("ts") > instant(as_of - minutes * MINUTE),
                truncate("ts", GRAINS[grain]),
            ),
        )
        for minutes, grain in presets
    ]
    max_period = max(minutes for minutes, _ in presets) * MINUTE
    bucketed = recent(orders, as_of, max_period).select(
        "price", inline(array(*buckets))
    )
    return (
        bucketed.where(isnotnull("bucket_start"))
        .groupBy("period_minutes", "grain", "bucket_start")
        .agg(*totals())
    )


def melt_series(series: DataFrame) -> DataFrame:
    """Unpivot a series into long format for charting: ``bucket_start``, ``metric`` and ``amount``."""
    return series.unpivot("bucket_start", ["orders", "revenue"], "metric", "amount")


def mark_open_bucket(points: DataFrame) -> DataFrame:
    """Flag each metric's completed buckets, and the last two points that form its provisional chart segment.

    Metrics with fewer than two points cannot be drawn as a line and are dropped.
    The number of points per metric is bounded by period and grain.
    """
    metric_window = Window.partitionBy("metric")
    ranked = points.withColumns(
        {
            "age": row_number().over(metric_window.orderBy(desc("bucket_start"))),
            "length": count("*").over(metric_window),
        }
    )
    return ranked.where(col("length") >= 2).select(
        *points.columns,
        (col("age") > 1).alias("is_complete"),
        (col("age") <= 2).alias("is_provisional")
    )


def get_latest_orders(orders: DataFrame, as_of: datetime, k: int) -> DataFrame:
    """Return the latest ``k`` records, ranked by ``place``. Only the lookback window is scanned if it has enough."""
    candidates = recent(orders, as_of, _LATEST_ORDERS_LOOKBACK)
    if len(candidates.select("seq").take(k)) < k:
        candidates = filter_as_of(orders, as_of)
    return top(candidates, [desc("ts"), "order_id", "seq"], k)


def get_recent_users(orders: DataFrame, as_of: datetime, k: int = 50) -> DataFrame:
    """Return the order and user IDs of the latest orders. Users are not deduplicated."""
    return get_latest_orders(orders, as_of, k).select(
        "place", "order_id", "user_id", "ts"
    )


def latest_orders(orders: DataFrame, as_of: datetime, k: int = 10) -> DataFrame:
    """Return the latest orders with their time of day, price, user and basket size."""
    return build_order_facts(get_latest_orders(orders, as_of, k)).select(
        "place",
        format_utc("ts", "HH:mm:ss:SSS").alias("date_time"),
        "price",
        "user_id",
        "products_ordered",
        "total_quantity",
    )
