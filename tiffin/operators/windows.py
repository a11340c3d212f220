"""Order count and revenue over sliding windows."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from tiffin import shop
from tiffin.functions.columns import make_struct
from tiffin.functions.numbers import sum_money
from tiffin.functions.times import instant, to_millis, slot, time_bucket_start
from tiffin.operators.metrics import totals
from tiffin.operators.skew import repartition_across_cluster

_WINDOWS_PER_BLOCK = 1024


def compute_hopping_totals(
    orders: DataFrame,
    size: timedelta = shop.WINDOW_SIZE,
    slide: timedelta = shop.WINDOW_SLIDE,
    grace: timedelta | None = None,
) -> DataFrame:
    """Compute order count and revenue for each non-empty window ``[window_start, window_end)``.

    If ``grace`` is set, an order counts toward a window only if it was received before ``window_end + grace``.

    Orders that belong to the same windows are pre-aggregated into panes, so the fan-out into overlapping
    windows scales with the time span rather than the order count. The fan-out happens after the last shuffle.
    """

    def first_window_ending_after(ts_col: str, delay: timedelta) -> Column:
        return (
            floor((unix_millis(ts_col) - to_millis(size + delay)) / to_millis(slide))
            + 1
        )

    first_window = first_window_ending_after("ts", timedelta(0))
    if grace is not None:
        first_window = greatest(
            first_window, first_window_ending_after("received_at", grace)
        )
    panes = (
        orders.groupBy(first_window.alias("first"), slot("ts", slide).alias("last"))
        .agg(*totals())
        .where("first <= last")
    )

    first_block, last_block = (
        floor(col(bound) / _WINDOWS_PER_BLOCK) for bound in ("first", "last")
    )
    blocks = repartition_across_cluster(
        panes.withColumn("block", explode(sequence(first_block, last_block))), "block"
    )
    block_start = col("block") * _WINDOWS_PER_BLOCK
    window_indices = sequence(
        greatest("first", block_start),
        least("last", block_start + (_WINDOWS_PER_BLOCK - 1)),
    )
    windows = (
        blocks.withColumn("window", explode(window_indices))
        .groupBy("block", "window")
        .agg(*_total_aggregates())
    )
    return windows.select(
        time_bucket_start("window", slide).alias("window_start"),
        timestamp_millis(col("window") * to_millis(slide) + to_millis(size)).alias(
            "window_end"
        ),
        "orders",
        "revenue",
    )


def add_window_totals(windows: DataFrame) -> DataFrame:
    """Merge partial totals computed from disjoint sets of orders into one row per window."""
    return windows.groupBy("window_start", "window_end").agg(*_total_aggregates())


def _total_aggregates() -> list[Column]:
    return [F.sum("orders").alias("orders"), sum_money("revenue").alias("revenue")]


def overview_from_windows(
    windows: DataFrame, as_of: datetime, size: timedelta = shop.WINDOW_SIZE
) -> DataFrame:
    """Return a ``current`` and a ``previous`` row with the earliest window starting in each period, or zeros if none.

    Empty windows are not stored, so the two windows may overlap after a gap in orders.
    """
    start = col("window_start")
    periods = {
        "current": (as_of - size, as_of),
        "previous": (as_of - 2 * size, as_of - size),
    }
    earliest_windows = windows.agg(
        *(
            F.min(
                when(
                    start.between(*map(instant, bounds)),
                    struct(start, "orders", "revenue"),
                )
            ).alias(name)
            for name, bounds in periods.items()
        )
    )
    unpivoted = earliest_windows.select(
        inline(array(*(make_struct(period=lit(name), window=name) for name in periods)))
    )
    return unpivoted.select("period", "window.*").fillna({"orders": 0, "revenue": 0.0})
