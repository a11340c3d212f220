"""Skew-tolerant joins and window operations that stay parallel when one key has a large share of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from tiffin.functions.columns import ColumnOrName
from tiffin.workspace import materialize

# Keys with more rows than this are split across tasks before sorting.
HOT_KEY_MIN_ROWS = 50_000
_MAX_HOT_KEYS = 5_000
# Up to this many rows, a batch's join keys take at most a few megabytes to broadcast.
MAX_BROADCAST_ROWS = 50_000
_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)

ForwardFillFn = Callable[
    [DataFrame, str, Sequence[ColumnOrName], Column, str], DataFrame
]


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on ``key`` and an optional ``condition`` so that adaptive query execution (AQE) can split hot keys.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. The common "aggregate by key, join, aggregate by key"
    pattern breaks this. Adding the key's hash to the join keys gives the join its own partitioning, and
    restores partial aggregation before the next shuffle. A side that turns out to be small is still broadcast.
    """
    join_condition = (col(key) == col("right_key")) & (
        xxhash64(key) == xxhash64("right_key")
    )
    if condition is not None:
        join_condition &= condition
    return left.join(
        right.withColumnRenamed(key, "right_key"), join_condition, how
    ).drop("right_key")


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, key: str, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Filter a large table to the keys in ``batch``, or return it unchanged if the batch exceeds ``max_rows``.

    The keys are broadcast, so joining a small batch does not shuffle the whole table.
    """
    exceeds_limit = batch.select().offset(max_rows).take(1)
    return (
        table
        if exceeds_limit
        else table.join(broadcast(batch.select(key)), key, "left_semi")
    )


def semi_join(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Left semi join a large table with ``batch`` on ``key``, shuffling the table only if the batch is large."""
    prefiltered = prefilter_by_keys(table, batch, key)
    return (
        skew_join(table, batch.select(key).distinct(), key, "left_semi")
        if prefiltered is table
        else prefiltered
    )


def find_hot_keys(rows: DataFrame, key: str, min_rows: int = HOT_KEY_MIN_ROWS) -> list:
    """Return the most frequent keys with more than ``min_rows`` rows, using a fixed-size sketch in a single pass.

    Null keys are ignored. A missed key has under 0.05% of the rows and affects only performance, not correctness.
    """
    top_keys = expr(f"approx_top_k(`{key}`, {_MAX_HOT_KEYS}, {2 * _MAX_HOT_KEYS})")
    counts = rows.where(isnotnull(key)).agg(top_keys.alias("counts"))
    return counts.select(
        F.filter("counts", lambda entry: entry["count"] > min_rows)["item"]
    ).first()[0]


def apply_with_forward_fill(
    rows: DataFrame,
    key: str,
    hot_keys: Sequence,
    transform: Callable[[DataFrame, ForwardFillFn], DataFrame],
) -> DataFrame:
    """Apply ``transform`` separately to regular and hot keys, passing it the forward-fill function to use.

    It receives ``carry_forward`` for regular keys and the more expensive ``carry_forward_split`` for ``hot_keys``.
    """
    if not hot_keys:
        return transform(rows, carry_forward)
    is_hot = coalesce(col(key).isin(*hot_keys), lit(False))
    regular_result = transform(rows.where(~is_hot), carry_forward)
    return regular_result.unionByName(
        transform(rows.where(is_hot), carry_forward_split)
    )


def carry_forward(
    rows: DataFrame, key: str, order: Sequence[ColumnOrName], value: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the last non-null ``value`` from the key's preceding rows, sorted by ``order``."""
    return rows.withColumn(name, _previous_non_null(value, [key], order))


def carry_forward_split(
    rows: DataFrame, key: str, order: Sequence[ColumnOrName], value: Column, name: str
) -> DataFrame:
    """Skew-safe ``carry_forward``: range-partition the rows and seed each partition with the preceding value."""
    partitioned = sort_into_range_partitions(rows, [key, *order])
    carry_over = (
        partitioned.groupBy(key, "part")
        .agg(max_by(value, when(value.isNotNull(), col("row"))).alias("last"))
        .select(
            key,
            "part",
            _previous_non_null(col("last"), [key], ["part"]).alias("handed_on"),
        )
    )
    return (
        partitioned.join(carry_over, [key, "part"])
        .withColumn(
            name,
            coalesce(_previous_non_null(value, [key, "part"], ["row"]), "handed_on"),
        )
        .select(*rows.columns, name)
    )


def add_running_max(
    partitioned: DataFrame, key: str, value: Column, name: str
) -> DataFrame:
    """Add the running maximum of ``value`` per key as column ``name``. Expects ``sort_into_range_partitions`` output."""
    return _add_running_aggregate(partitioned, key, F.max, greatest, value, name)


def add_running_sum(
    partitioned: DataFrame, key: str, value: Column, name: str
) -> DataFrame:
    """Add the running sum of ``value`` per key as column ``name``. Expects ``sort_into_range_partitions`` output."""
    return _add_running_aggregate(
        partitioned,
        key,
        F.sum,
        lambda local_sum, offset: local_sum + zeroifnull(offset),
        value,
        name,
    )


def add_global_row_number(
    rows: DataFrame, order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a 1-based global row number by ``order`` as column ``name``, without moving all rows to one partition."""
    partitioned = sort_into_range_partitions(rows, order)
    partition_sizes = partitioned.groupBy("part").agg(
        count("*").alias("size"), F.max("row").alias("last_row")
    )
    # This global window sees only one row per shuffle partition, regardless of input size.
    offsets = partition_sizes.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - col("last_row")).alias("shift"),
    )
    return partitioned.join(broadcast(offsets), "part").select(
        *rows.columns, (col("row") + col("shift")).alias(name)
    )


def repartition_across_cluster(rows: DataFrame, *key: ColumnOrName) -> DataFrame:
    """Repartition to full cluster parallelism before an expensive per-row step.

    Spark sizes tasks by input size, so a small input that fans out or parses slowly would otherwise run in one task.
    """
    spark = rows.sparkSession
    partition_counts = (
        int(spark.conf.get(setting, None) or 0) for setting in _PARTITION_SETTINGS
    )
    return rows.repartition(
        max(spark.sparkContext.defaultParallelism, *partition_counts), *key
    )


def sort_into_range_partitions(
    rows: DataFrame, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort, adding the partition ID as ``part`` and consecutive IDs within it as ``row``.

    Range boundaries come from sampling, so the result is materialized to keep the IDs stable across task retries.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.withColumns(
            {"part": spark_partition_id(), "row": monotonically_increasing_id()}
        )
    )


def _add_running_aggregate(
    partitioned: DataFrame,
    key: str,
    agg_fn: Callable,
    combine_fn: Callable,
    value: Column,
    name: str,
) -> DataFrame:
    """Compute a running aggregate within each partition and combine it with the key's preceding partitions."""
    preceding_partitions = (
        Window.partitionBy(key)
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(key, "part")
        .orderBy("row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partition_totals = partitioned.groupBy(key, "part").agg(
        agg_fn(value).alias("total")
    )
    carry_over = partition_totals.select(
        key, "part", agg_fn("total").over(preceding_partitions).alias("handed_on")
    )
    joined = partitioned.join(carry_over, [key, "part"], "left")
    return joined.select(
        *partitioned.columns,
        combine_fn(agg_fn(value).over(running_window), col("handed_on")).alias(name),
    )


def _previous_non_null(
    value: Column, key: Sequence[str], order: Sequence[ColumnOrName]
) -> Column:
    preceding_rows = (
        Window.partitionBy(*key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return last(value, ignorenulls=True).over(preceding_rows)
