"""Dashboard jobs and their individual metrics, both point-in-time and historical."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tiffin.functions.times import HOUR, MINUTE
from tiffin.operators import dashboards, facts, lifecycle, metrics, popularity, windows
from tiffin.plans.inputs import REPORT_TIME, Inputs
from tiffin.streaming.applications import read_overview


def refresh_basic_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return KPIs, orders per minute and latest orders in one DataFrame; empty if there are no recent orders."""
    return dashboards.build_basic_dashboard(Inputs(spark, data_dir).orders, as_of)


def refresh_enriched_dashboard(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    period: timedelta = HOUR,
    grain: timedelta = MINUTE,
) -> DataFrame:
    """Return KPIs, time series, best sellers, wait times, and stuck and latest orders in one DataFrame."""
    inputs = Inputs(spark, data_dir)
    current_versions = lifecycle.get_current_versions(
        inputs.orders, inputs.statuses, as_of
    )
    return dashboards.build_enriched_dashboard(
        inputs.orders, inputs.items, current_versions, as_of, period, grain
    )


def recent_orders(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return order records from the last two minutes, used as a liveness check for the feed."""
    orders = facts.recent(
        Inputs(spark, data_dir).orders, as_of, dashboards.LIVENESS_WINDOW
    )
    return orders.select("seq", "order_id", "user_id", "price", "ts")


def order_overview(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the all-time order count, plus order count and revenue for the current and previous minute."""
    return metrics.compute_overview(Inputs(spark, data_dir).orders, as_of)


def order_overview_kpis(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the current minute's order count, revenue and average order value, with minute-over-minute deltas."""
    return metrics.compute_overview_kpis(
        metrics.compute_period_overview(Inputs(spark, data_dir).orders, as_of)
    )


def minute_kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute KPIs and their minute-over-minute deltas over the full history."""
    return metrics.minute_kpi_history(Inputs(spark, data_dir).orders)


def orders_per_minute(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Aggregate order count and revenue by minute over the last hour."""
    return metrics.orders_per_minute(Inputs(spark, data_dir).orders, as_of)


def order_series_presets(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the order time series for each preset dashboard period, at minute or second grain."""
    return metrics.build_preset_series(Inputs(spark, data_dir).orders, as_of)


def order_series_chart(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return chart points for the last hour, flagging the incomplete minute so it can be drawn as a dashed line."""
    return metrics.mark_open_bucket(
        metrics.melt_series(
            metrics.build_order_series(Inputs(spark, data_dir).orders, as_of)
        )
    )


def hopping_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count and revenue over one-minute hopping windows, including all late-arriving orders."""
    return windows.compute_hopping_totals(Inputs(spark, data_dir).orders)


def overview_from_windows(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Materialize the hopping window totals, then read the current and previous minute from those aggregates."""
    inputs = Inputs(spark, data_dir)
    warehouse, _ = inputs.new_warehouse()
    warehouse.window_totals.append(
        windows.compute_hopping_totals(facts.filter_as_of(inputs.orders, as_of))
    )
    return read_overview(warehouse, as_of)


def latest_orders(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the ten most recent orders, with price and basket size."""
    return metrics.latest_orders(Inputs(spark, data_dir).orders, as_of)


def newest_order_users(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the order and user IDs of the 50 most recent orders, used to populate the UI selectors."""
    return metrics.get_recent_users(Inputs(spark, data_dir).orders, as_of)


def popular_items(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the top five products by order line count in the last minute."""
    return popularity.popular_items(Inputs(spark, data_dir).items, as_of)


def popular_categories(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the top five categories by order line count in the last minute."""
    return popularity.popular_categories(Inputs(spark, data_dir).items, as_of)


def popular_items_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products per minute over the full history."""
    return popularity.rank_items_per_minute(Inputs(spark, data_dir).items)
