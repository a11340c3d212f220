"""Batch jobs that analyze the order status lifecycle, from placement to delivery."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tiffin import shop
from tiffin.operators import facts, lifecycle
from tiffin.operators.skew import find_hot_keys
from tiffin.plans.inputs import REPORT_TIME, Inputs


def open_orders(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return orders not yet dispatched or delivered, with their current status and time in that status."""
    return lifecycle.get_open_orders(
        _load_current_versions(spark, data_dir, as_of), as_of
    )


def status_age_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Compute exact percentiles of the time open orders have spent in their current status, per status."""
    return lifecycle.compute_status_age_stats(
        _load_current_versions(spark, data_dir, as_of), as_of
    )


def stuck_orders(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    status: str = shop.COOKING,
    threshold: timedelta = shop.COOKING_LIMIT,
) -> DataFrame:
    """Return the ten orders furthest over ``threshold`` in ``status`` (by default, cooking for over a minute)."""
    return lifecycle.find_stuck_orders(
        _load_current_versions(spark, data_dir, as_of), as_of, status, threshold
    )


def order_status_timelines(
    spark: SparkSession, data_dir: str, order_id: str | None = None
) -> DataFrame:
    """Return the 50 latest versions of each order, ranked newest first."""
    data = Inputs(spark, data_dir)
    order_ids = None if order_id is None else [order_id]
    timelines = lifecycle.build_status_timeline(
        *(
            facts.filter_by_values(df, "order_id", order_ids)
            for df in (data.orders, data.statuses)
        )
    )
    return timelines.select("order_id", "place", "ts", "status", "user_id", "price")


def status_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and durations per status transition, to identify slow, skipped and repeated stages."""
    data = Inputs(spark, data_dir)
    return lifecycle.compute_transition_stats(
        data.statuses, find_hot_keys(data.table("status_events"), "order_id")
    )


def order_funnel_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of orders that reached each stage and the mean delivery time, by order hour."""
    data = Inputs(spark, data_dir)
    return lifecycle.compute_hourly_funnel(data.orders, data.statuses)


def status_backlog_by_minute(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Count the orders in each stage at every minute of the 24 hours up to ``as_of``."""
    return lifecycle.compute_backlog(Inputs(spark, data_dir).statuses, as_of)


def unjoined_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status events with no matching order in the two-hour join window, with the reason for each."""
    data = Inputs(spark, data_dir)
    return lifecycle.find_unmatched_statuses(data.orders, data.table("status_events"))


def merge_status_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union order placements, status changes and courier pings into one activity feed."""
    data = Inputs(spark, data_dir)
    return facts.merge_status_feeds(data.orders, data.statuses, data.pings)


def _load_current_versions(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    data = Inputs(spark, data_dir)
    return lifecycle.get_current_versions(data.orders, data.statuses, as_of)
