"""Market basket analysis. A *basket* is the set of products in one order."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    sequence,
    sort_array,
)

from tiffin.functions.columns import make_struct
from tiffin.functions.lines import distinct_products
from tiffin.operators.facts import final_orders
from tiffin.operators.ranking import get_top_k_per_group
from tiffin.operators.skew import skew_join
from tiffin.workspace import materialize

# Longer baskets are split into chunks of this size, so one row explodes into at most _TILE_SIZE ** 2 pairs.
_TILE_SIZE = 256


def baskets(orders: DataFrame) -> DataFrame:
    """Return each order's non-empty basket as sorted ``products``, materialized because it is read several times."""
    order_baskets = final_orders(
        orders.select("order_id", "seq", distinct_products("items").alias("products"))
    )
    return materialize(order_baskets.where(array_size("products") > 0).drop("seq"))


def mine_frequent_itemsets(
    order_baskets: DataFrame, min_support: float = 0.005, min_baskets: int = 5
) -> DataFrame:
    """Mine itemsets of two or more products that meet both support thresholds, using parallel FP-growth."""
    total_baskets = order_baskets.count()
    min_count = max(min_baskets, math.ceil(total_baskets * Fraction(str(min_support))))
    if min_count > total_baskets:
        order_baskets = order_baskets.limit(0)
    # FPGrowth converts minSupport back to a count by rounding up; subtracting 0.5 keeps that count exact.
    fp_growth = FPGrowth(
        itemsCol="products",
        minSupport=(min_count - 0.5) / max(total_baskets, min_count),
    )
    itemsets = fp_growth.fit(order_baskets).freqItemsets.where(array_size("items") >= 2)
    return itemsets.select(
        sort_array("items").alias("product_ids"),
        array_size("items").alias("set_size"),
        col("freq").alias("baskets"),
        (col("freq") / total_baskets).alias("support"),
    )


def count_baskets_per_product(order_baskets: DataFrame) -> DataFrame:
    """Count the ``baskets`` that contain each product."""
    items = order_baskets.select(explode("products").alias("product_id"))
    return items.groupBy("product_id").agg(count("*").alias("baskets"))


def count_co_occurrences(
    order_baskets: DataFrame, min_co_occurrences: int
) -> DataFrame:
    """Count the product pairs that share at least ``min_co_occurrences`` baskets.

    Returns ``product_id``, ``other_id`` and ``together``, with each pair in both directions. Pairs are
    generated within each order record, so the cost is linear in the number of orders and no self-join
    is needed. These optimizations keep outlier baskets cheap without changing the result:

    - The ``min_co_occurrences - 1`` longest baskets are never exploded into pairs. Any qualifying pair
      also occurs in another basket, and is then looked up in them.
    - Other long baskets are pruned of products too infrequent to qualify, and are split into tiles that
      are distributed across tasks.
    - Identical baskets are deduplicated and exploded once, weighted by their count.
    """
    sizes = order_baskets.select("order_id", array_size("products").alias("size"))
    longest = sizes.orderBy(desc("size"), "order_id").take(min_co_occurrences)
    is_longest = col("order_id").isin(
        [basket.order_id for basket in longest[: min_co_occurrences - 1]]
    )
    remaining = order_baskets.where(~is_longest).select("order_id", "products")
    if longest and longest[-1].size > _TILE_SIZE:
        remaining = _prune_long_baskets(
            remaining,
            count_baskets_per_product(order_baskets).where(
                col("baskets") >= min_co_occurrences
            ),
        )
    pair_counts = _count_pairs(remaining.where(array_size("products") > 1))

    # Safe to broadcast: the lookup is no larger than the few excluded order records.
    longest_lookup = order_baskets.where(is_longest).select(
        "order_id", explode("products").alias("product_id")
    )
    longest_lookup = broadcast(
        longest_lookup.groupBy("product_id").agg(collect_list("order_id"))
    )
    for side in ("low", "high"):
        pair_counts = pair_counts.join(
            longest_lookup.toDF(side, f"{side}_in"), side, "left"
        )
    total_count = col("together") + coalesce(
        array_size(array_intersect("low_in", "high_in")), lit(0)
    )
    symmetric_pairs = array(
        make_struct(product_id="low", other_id="high"),
        make_struct(product_id="high", other_id="low"),
    )
    return pair_counts.where(total_count >= min_co_occurrences).select(
        inline(symmetric_pairs), total_count.alias("together")
    )


def _prune_long_baskets(
    order_baskets: DataFrame, frequent_products: DataFrame
) -> DataFrame:
    is_long = array_size("products") > _TILE_SIZE
    items = order_baskets.where(is_long).select(
        "order_id", explode("products").alias("product_id")
    )
    frequent_items = skew_join(
        items, frequent_products, "product_id", "left_semi"
    ).groupBy("order_id")
    return order_baskets.where(~is_long).union(
        frequent_items.agg(sort_array(collect_list("product_id")))
    )


def _count_pairs(order_baskets: DataFrame) -> DataFrame:
    basket_size = array_size("products")
    tile_size = lit(_TILE_SIZE)
    tiles = (
        order_baskets.withColumn(
            "row", explode(sequence(lit(1), basket_size, tile_size))
        )
        .withColumn("column", explode(sequence("row", basket_size, tile_size)))
        .groupBy(
            F.slice("products", col("row"), tile_size).alias("lows"),
            F.slice("products", col("column"), tile_size).alias("highs"),
        )
        .count()
    )
    pairs = (
        tiles.withColumn("low", explode("lows"))
        .withColumn("high", explode("highs"))
        .where("low < high")
    )
    return pairs.groupBy("low", "high").agg(F.sum("count").alias("together"))


def rank_bought_together(
    order_baskets: DataFrame, k: int = 5, min_co_occurrences: int = 3
) -> DataFrame:
    """Return each product's top ``k`` co-purchased products, with the confidence and lift of each rule."""
    basket_counts = count_baskets_per_product(order_baskets)
    pairs = count_co_occurrences(order_baskets, min_co_occurrences)
    top_pairs = get_top_k_per_group(
        pairs, ["product_id"], [desc("together"), "other_id"], k
    )
    confidence = col("together") / col("baskets")
    lift = confidence * order_baskets.agg(count("*")).scalar() / col("other_baskets")
    rules = skew_join(
        top_pairs.join(basket_counts, "product_id"),
        basket_counts.toDF("other_id", "other_baskets"),
        "other_id",
    )
    return rules.select(
        "product_id",
        "place",
        "other_id",
        "together",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )
