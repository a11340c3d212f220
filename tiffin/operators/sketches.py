"""Approximate aggregations using fixed-size sketches, which are built per task and then merged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    percentile_approx,
    xxhash64,
)

from tiffin import shop
from tiffin.functions.times import HOUR, seconds_between, truncate, utc_date
from tiffin.operators.lifecycle import join_milestones

# 2**15 registers give a standard error of about 0.6% in at most 32 kB.
_HLL_BITS = 15


def build_reach_sketches(enriched_lines: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of order IDs and user IDs per category and day."""
    lines = enriched_lines.where(isnotnull("product.category"))
    return lines.groupBy(
        col("product.category").alias("category"), utc_date("ts").alias("order_date")
    ).agg(
        # Hash the ID first because the sketch ignores empty strings.
        hll_sketch_agg(xxhash64("order_id"), _HLL_BITS).alias("orders"),
        hll_sketch_agg("user_id", _HLL_BITS).alias("users"),
    )


def reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and users per category and day, with all subtotals, from ``build_reach_sketches``."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("orders", "users")
    ]
    grouping_sets = [["category", "order_date"], ["category"], ["order_date"]]
    subtotals = sketches.groupingSets(grouping_sets, "category", "order_date").agg(
        *estimates
    )
    # Unlike an empty grouping set, a global aggregate returns the grand total row even for empty input.
    return subtotals.unionByName(sketches.agg(*estimates), allowMissingColumns=True)


def estimate_delivery_percentiles(
    orders: DataFrame,
    statuses: DataFrame,
    percentiles: Sequence[int] = (50, 75, 90, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate delivery time percentiles per order hour, with a relative rank error of at most ``1 / accuracy``."""
    with_milestones = join_milestones(orders, statuses, delivered_at=shop.DELIVERED)
    delivered = with_milestones.where(col("delivered_at") > col("ts"))
    estimates = percentile_approx(
        seconds_between("ts", "delivered_at"), [p / 100 for p in percentiles], accuracy
    )
    by_hour = delivered.groupBy(truncate("ts", HOUR).alias("hour_start"))
    return by_hour.agg(
        count("*").alias("deliveries"),
        *(estimates[i].alias(f"p{p}_s") for i, p in enumerate(percentiles)),
    )


def estimate_best_sellers(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find daily heavy hitters: every product with at least ``min_share`` of the lines, and none below half of that.

    The frequent-items sketch tracks 100 times as many products as can qualify, which keeps its error
    below ``min_share / 20``.
    """
    max_candidates = int(2 / min_share)
    daily_top_k = (
        lines.where(isnotnull("product_id"))
        .groupBy(utc_date("ts").alias("order_date"))
        .agg(
            expr(
                f"approx_top_k(product_id, {max_candidates}, {50 * max_candidates})"
            ).alias("leaders"),
            count("*").alias("day_lines"),
        )
    )
    candidates = daily_top_k.select(
        "order_date", inline("leaders").alias("product_id", "line_count"), "day_lines"
    )
    return candidates.where(col("line_count") >= col("day_lines") * (0.75 * min_share))
