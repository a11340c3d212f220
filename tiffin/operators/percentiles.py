"""Exact percentiles of durations for a few very large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    expr,
    lit,
    shiftright,
    struct,
    when,
)

# Histogram buckets are 2**14 ms wide, so durations of up to a day span about 5,000 buckets.
_RANGE_BITS = 14


def compute_duration_stats(
    df: DataFrame, key: Sequence[str], duration_ms: Column, percentiles: Sequence[int]
) -> DataFrame:
    """Compute the count ``n`` and, in seconds, ``min_s``, ``avg_s``, each ``p<percentile>_s`` and ``max_s`` per key.

    A percentile is the value at zero-based position ``floor(n * percentile / 100)`` in ascending order.

    No group is fully sorted or loaded into a single task. A histogram identifies the bucket containing
    each target position, and only the distinct values in those buckets are then searched.
    """
    # Neither column is nullable, so the join adds no not-null filter and both sides reuse one shuffle.
    group_cols = struct(*key).alias("group"), coalesce(duration_ms, lit(0)).alias("ms")
    value_counts = df.where(duration_ms.isNotNull()).groupBy(*group_cols).count()
    value_counts = value_counts.withColumn("range", shiftright("ms", _RANGE_BITS))

    group_window = Window.partitionBy("group")
    histogram = (
        value_counts.groupBy("group", "range")
        .agg(
            F.sum("count").alias("size"),
            F.sum(col("ms").cast("double") * col("count")).alias("sum"),
            F.min("ms").alias("min"),
            F.max("ms").alias("max"),
        )
        .select(
            "group",
            "range",
            "size",
            (F.sum("size").over(group_window.orderBy("range")) - col("size")).alias(
                "before"
            ),
            F.sum("size").over(group_window).alias("n"),
            F.min("min").over(group_window).alias("min"),
            F.sum("sum").over(group_window).alias("sum"),
            F.max("max").over(group_window).alias("max"),
        )
    )

    offsets = {
        percentile: expr(f"least(n * {int(percentile)} div 100, n - 1) - before")
        for percentile in percentiles
    }
    target_buckets = histogram.where(
        exists(
            array(*offsets.values()),
            lambda offset: (offset >= 0) & (offset < col("size")),
        )
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("group", "range").orderBy("ms")
    ) - col("count")
    candidates = value_counts.join(target_buckets, ["group", "range"]).withColumn(
        "passed", preceding_count
    )
    stats = candidates.groupBy("group").agg(
        F.max("n").alias("n"),
        (F.max("min") / 1000).alias("min_s"),
        (F.max("sum") / F.max("n") / 1000).alias("avg_s"),
        *(
            (F.max(when(col("passed") <= offset, col("ms"))) / 1000).alias(
                f"p{percentile}_s"
            )
            for percentile, offset in offsets.items()
        ),
        (F.max("max") / 1000).alias("max_s"),
    )
    return stats.select("group.*", *stats.columns[1:])
