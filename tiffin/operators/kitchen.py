"""Alerts for orders that exceed the cooking time limit."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnull, when

from tiffin import shop
from tiffin.functions.times import instant, seconds_between


def compute_cooking_alert_states(
    statuses: DataFrame, limit: timedelta = shop.COOKING_LIMIT
) -> DataFrame:
    """Return each order's cooking start and resolution times, the later of the two as ``ts``, and its alert ``state``.

    The state is ``open`` until the order is dispatched or delivered, then ``closed`` if that took longer than
    ``limit`` and ``withdrawn`` otherwise. It is null for a resolved order whose cooking event has not arrived yet.
    """
    is_cooking = col("status") == shop.COOKING
    events = statuses.where(
        col("status").isin(shop.COOKING, shop.DISPATCHED, shop.DELIVERED)
    )
    timestamp_columns = {
        "cooking_from": when(is_cooking, col("ts")),
        "resolved_at": when(~is_cooking, col("ts")),
    }
    return merge_watches(events.withColumns(timestamp_columns), limit)


def merge_watches(
    watches: DataFrame, limit: timedelta = shop.COOKING_LIMIT
) -> DataFrame:
    """Merge partial ``compute_cooking_alert_states`` results from different events into one row per order."""
    orders = watches.groupBy("order_id").agg(
        *(F.min(name).alias(name) for name in ("cooking_from", "resolved_at"))
    )
    exceeded_limit = (
        seconds_between("cooking_from", "resolved_at") > limit.total_seconds()
    )
    state = (
        when(isnull("resolved_at"), "open")
        .when(exceeded_limit, "closed")
        .when(~exceeded_limit, "withdrawn")
    )
    return orders.withColumns(
        {"ts": greatest("cooking_from", "resolved_at"), "state": state}
    )


def get_due_alerts(
    alert_states: DataFrame, as_of: datetime, limit: timedelta = shop.COOKING_LIMIT
) -> DataFrame:
    """Return the ``compute_cooking_alert_states`` alerts due at ``as_of``, with the cooking duration as ``cooking_s``.

    An open alert becomes due on elapsed time alone, so orders with no further events are also detected.
    """
    cooking_seconds = seconds_between(
        "cooking_from", coalesce("resolved_at", instant(as_of))
    )
    due_alerts = alert_states.where(
        (col("state") != "withdrawn") & (cooking_seconds > limit.total_seconds())
    )
    return due_alerts.select(
        "order_id", "cooking_from", "resolved_at", cooking_seconds.alias("cooking_s")
    )
