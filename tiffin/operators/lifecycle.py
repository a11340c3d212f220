"""Order lifecycle operators: versions, current state, wait times, status transitions, funnel and backlog.

A *version* is a status event joined to an order record with the same id within a time tolerance. Its ``ts``
is the status event time. Inputs are timestamped rows (see ``facts``) unless noted otherwise.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    avg,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    sequence,
    struct,
    unix_millis,
    when,
)

from tiffin import shop
from tiffin.functions.columns import make_struct, with_column_no_inline
from tiffin.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_to,
    instant,
    to_millis,
    millis_between,
    parse_time,
    seconds_between,
    slot,
    time_bucket_start,
    truncate,
)
from tiffin.operators.facts import final_orders, filter_as_of
from tiffin.operators.percentiles import compute_duration_stats
from tiffin.operators.ranking import first_per_group, top, get_top_k_per_group
from tiffin.operators.skew import ForwardFillFn, apply_with_forward_fill, skew_join

FUNNEL_STAGES = {
    "confirmed": shop.CONFIRMED,
    "prepared": shop.PREPARING,
    "cooked": shop.COOKING,
    "dispatched": shop.DISPATCHED,
    "delivered": shop.DELIVERED,
}


def is_near_order(tolerance: timedelta = shop.STATUS_JOIN_WINDOW) -> Column:
    """Return whether ``ts`` is at most ``tolerance`` before or after ``order_ts``."""
    return F.abs(millis_between("order_ts", "ts")) <= to_millis(tolerance)


def latest_version_ordering() -> list[Column]:
    """Return the sort keys that put an order's current version first, even if events arrived out of order."""
    return [desc("ts"), desc("status_seq"), desc("order_seq")]


def join_statuses(
    orders: DataFrame,
    statuses: DataFrame,
    tolerance: timedelta = shop.STATUS_JOIN_WINDOW,
) -> DataFrame:
    """Join status events to order records to produce all versions. Duplicate records produce duplicate versions.

    The join key includes a time bucket: each order record is assigned to the one or two buckets its join window
    overlaps. An id that recurs for months is therefore compared with only a few hours of events.
    """
    bucket_ms = max(4 * to_millis(tolerance), 1)
    first_bucket, last_bucket = (
        floor((unix_millis("order_ts") + to_millis(offset)) / bucket_ms)
        for offset in (-tolerance, tolerance)
    )
    bucketed_orders = orders.select(
        "order_id",
        col("seq").alias("order_seq"),
        col("ts").alias("order_ts"),
        "user_id",
        "price",
        "items",
    ).withColumn("slot", explode(sequence(first_bucket, last_bucket)))
    timestamp_columns = [name for name in ("ts", "ts_text") if name in statuses.columns]
    events = statuses.select(
        "order_id", col("seq").alias("status_seq"), "status", *timestamp_columns
    )
    join_condition = (
        col("slot") == floor(unix_millis("ts") / bucket_ms)
    ) & is_near_order(tolerance)
    return skew_join(
        events, bucketed_orders, "order_id", condition=join_condition
    ).drop("order_ts", "slot")


def build_status_timeline(
    orders: DataFrame,
    statuses: DataFrame,
    k: int = 50,
    tolerance: timedelta = shop.STATUS_JOIN_WINDOW,
) -> DataFrame:
    """Return each order's ``k`` latest versions, ranked in ``place``.

    They can only come from the order's ``k`` latest events that match any record, so those are selected first.
    This keeps the cost linear rather than quadratic for an id that is hot in both feeds.
    """
    matched = skew_join(
        statuses,
        _compute_order_time_spans(orders, tolerance),
        "order_id",
        "left_semi",
        _is_near_span(tolerance),
    )
    latest_events = get_top_k_per_group(
        matched, ["order_id"], [desc("ts"), desc("seq")], k
    )
    return get_top_k_per_group(
        join_statuses(orders, latest_events, tolerance),
        ["order_id"],
        latest_version_ordering(),
        k,
    )


def get_current_versions(
    orders: DataFrame, statuses: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return each order's current version, or its version at ``as_of`` if given."""
    if as_of is not None:
        orders = filter_as_of(orders, as_of)
        statuses = filter_as_of(statuses, as_of)
    return build_status_timeline(orders, statuses, k=1).drop("place")


def current_orders(history: DataFrame) -> DataFrame:
    """Return each order's current version from the stored version history."""
    return first_per_group(history, ["order_id"], latest_version_ordering())


def get_open_orders(current_versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return orders not yet dispatched or delivered, with the seconds since their last status change as ``age_s``."""
    open_orders = current_versions.where(
        ~col("status").isin(shop.DISPATCHED, shop.DELIVERED)
    )
    return open_orders.select(
        "order_id",
        "user_id",
        "price",
        "status",
        "ts",
        seconds_between("ts", instant(as_of)).alias("age_s"),
    )


def compute_status_age_stats(current_versions: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the count and time-in-status statistics of open orders, per status."""
    age_ms = millis_between("ts", instant(as_of))
    stats = compute_duration_stats(
        get_open_orders(current_versions, as_of), ["status"], age_ms, (50, 75, 90, 99)
    )
    return stats.withColumnRenamed("n", "orders")


def find_stuck_orders(
    current_versions: DataFrame,
    as_of: datetime,
    status: str = shop.COOKING,
    threshold: timedelta = shop.COOKING_LIMIT,
    k: int = 10,
) -> DataFrame:
    """Return the ``k`` orders that have been in ``status`` longest, among those exceeding ``threshold``."""
    stuck = current_versions.where(
        (col("status") == status) & (col("ts") < instant(as_of - threshold))
    )
    oldest = top(stuck.select("order_id", "price", "ts"), ["ts", "order_id"], k)
    return oldest.withColumn("time_in_status_s", seconds_between("ts", instant(as_of)))


def milestones(statuses: DataFrame, **stages: str) -> DataFrame:
    """Return each order's earliest timestamp per status. ``stages`` maps output column names to statuses."""
    stage_events = statuses.where(col("status").isin(*stages.values()))
    earliest_timestamps = [
        F.min(when(col("status") == status, col("ts"))).alias(name)
        for name, status in stages.items()
    ]
    return stage_events.groupBy("order_id").agg(*earliest_timestamps)


def join_milestones(orders: DataFrame, statuses: DataFrame, **stages: str) -> DataFrame:
    """Join each order's latest record to its milestone timestamps, keeping only orders that reached all ``stages``."""
    return final_orders(orders).join(
        milestones(statuses, **stages).dropna(), "order_id"
    )


def find_unmatched_statuses(
    orders: DataFrame,
    status_events: DataFrame,
    tolerance: timedelta = shop.STATUS_JOIN_WINDOW,
) -> DataFrame:
    """Return raw status events that match no order record, with a ``reason`` and the ``gap_s`` to the nearest record."""
    events = with_column_no_inline(
        status_events, "ts", parse_time("updated_at")
    ).select("seq", "order_id", "status", "ts")
    spans = _compute_order_time_spans(orders, tolerance)
    unmatched = skew_join(
        events, spans, "order_id", "left_anti", _is_near_span(tolerance)
    )
    # An unmatched event lies outside every span, so its nearest record is at a span boundary.
    gap = least(
        F.abs(seconds_between("ts", "first_ts")),
        F.abs(seconds_between("ts", "last_ts")),
    )
    # Each step is partitioned differently, so a hot key split by one join is not shuffled back into one partition.
    event_columns = (
        any_value(name).alias(name) for name in ("order_id", "status", "ts")
    )
    with_gap = (
        unmatched.join(spans, "order_id", "left")
        .groupBy("seq")
        .agg(*event_columns, F.min(gap).alias("gap_s"))
    )
    reason = (
        when(isnull("order_id"), "no_id")
        .when(isnull("ts"), "bad_time")
        .when(isnull("gap_s"), "no_order")
        .otherwise("outside_window")
    )
    return with_gap.select("seq", "order_id", "status", reason.alias("reason"), "gap_s")


def _compute_order_time_spans(orders: DataFrame, tolerance: timedelta) -> DataFrame:
    """Return the first and last timestamp of each order's records per time bucket of length ``tolerance``.

    An event is within ``tolerance`` of one of those records if and only if it is within ``tolerance`` of their
    span. An id has at most one span per bucket, regardless of its record count.
    """
    buckets = orders.groupBy("order_id", slot("ts", tolerance).alias("period"))
    return buckets.agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    ).drop("period")


def _is_near_span(tolerance: timedelta) -> Column:
    return (millis_between("ts", "first_ts") <= to_millis(tolerance)) & (
        millis_between("last_ts", "ts") <= to_millis(tolerance)
    )


def compute_transition_stats(
    statuses: DataFrame, hot_order_ids: Sequence[str]
) -> DataFrame:
    """Compute the count of each status transition and statistics on the time spent in the preceding status.

    Events for ``hot_order_ids`` (see ``skew.find_hot_keys``) are split across tasks.
    """

    def add_previous_status(
        events: DataFrame, forward_fill: ForwardFillFn
    ) -> DataFrame:
        events = forward_fill(
            events, "order_id", ["ts", "seq"], col("status"), "last_status"
        )
        status_changes = events.where(
            ~col("status").eqNullSafe(col("last_status"))
        ).drop("last_status")
        return forward_fill(
            status_changes,
            "order_id",
            ["ts", "seq"],
            struct("status", "ts"),
            "previous",
        )

    events = statuses.where(isnotnull("status")).select(
        "order_id", "ts", "seq", "status"
    )
    transitions = apply_with_forward_fill(
        events, "order_id", hot_order_ids, add_previous_status
    ).select(
        col("previous.status").alias("from_status"),
        col("status").alias("to_status"),
        millis_between("previous.ts", "ts").alias("stay_ms"),
    )
    stats = compute_duration_stats(
        transitions, ["from_status", "to_status"], col("stay_ms"), (50, 90, 99)
    )
    return stats.withColumnRenamed("n", "transitions").drop("min_s")


def compute_hourly_funnel(
    orders: DataFrame,
    statuses: DataFrame,
    tolerance: timedelta = shop.STATUS_JOIN_WINDOW,
) -> DataFrame:
    """Compute the order count, the count reaching each stage and the mean delivery time, per hour of order placement."""
    placed = final_orders(orders).select("order_id", col("ts").alias("order_ts"))
    stage_events = statuses.where(col("status").isin(*FUNNEL_STAGES.values()))
    events = skew_join(
        stage_events, placed, "order_id", condition=is_near_order(tolerance)
    )
    stage_timestamps = events.groupBy("order_id", "order_ts").agg(
        *(
            F.min(when(col("status") == status, col("ts"))).alias(name)
            for name, status in FUNNEL_STAGES.items()
        )
    )
    combined = placed.withColumn("placed", col("order_ts")).unionByName(
        stage_timestamps, allowMissingColumns=True
    )
    return combined.groupBy(truncate("order_ts", HOUR).alias("hour_start")).agg(
        count("placed").alias("orders"),
        *(count(name).alias(name) for name in FUNNEL_STAGES),
        (avg(millis_between("order_ts", "delivered")) / 1000).alias("avg_delivery_s"),
    )


def compute_backlog(
    statuses: DataFrame, as_of: datetime, period: timedelta = DAY
) -> DataFrame:
    """Count the orders in each non-terminal stage at every minute boundary of the last ``period``.

    Each status change becomes +1 for the new stage and -1 for the old one, and a running sum gives
    the backlog. Only an order's latest event per minute is kept, which bounds its window partition size.
    """
    stages = shop.LIFECYCLE[:-1]
    last_minute = to_millis(as_of) // to_millis(MINUTE)
    first_minute = last_minute - period // MINUTE + 1
    effective_minute = greatest(
        ceil(unix_millis("ts") / to_millis(MINUTE)), lit(first_minute)
    )
    events = filter_as_of(statuses, floor_to(as_of, MINUTE)).withColumn(
        "minute", effective_minute
    )
    latest_per_minute = first_per_group(
        events, ["order_id", "minute"], [desc("ts"), desc("seq")]
    )
    status_deltas = latest_per_minute.withColumn(
        "left", lag("status").over(Window.partitionBy("order_id").orderBy("minute"))
    ).select(
        "minute",
        inline(
            array(
                make_struct(status="status", step=lit(1)),
                make_struct(status="left", step=lit(-1)),
            )
        ),
    )
    minute_spine = statuses.sparkSession.range(
        first_minute, last_minute + 1, numPartitions=1
    ).select(
        col("id").alias("minute"),
        explode(lit(list(stages))).alias("status"),
        lit(0).alias("step"),
    )
    dense_deltas = status_deltas.where(col("status").isin(*stages)).unionByName(
        minute_spine
    )
    return (
        dense_deltas.groupBy("minute", "status")
        .agg(F.sum("step").alias("step"))
        .select(
            time_bucket_start("minute", MINUTE).alias("at_minute"),
            "status",
            F.sum("step")
            .over(Window.partitionBy("status").orderBy("minute"))
            .alias("orders"),
        )
    )
